"""State functions for ``applyInPandasWithState`` that judge requests trip by trip.

Trips are dealt to a fixed number of buckets, and a bucket is one group of the
stream, so that a batch costs a few calls of Python and not one for every trip.
A bucket's state holds each of its trips: the last ``seq`` and what the machine
needs to go on.  State never expires: an ended or cancelled trip must stay so
for every later request.

New requests of a batch come in chunks and unsorted; they are judged by trip and
``seq``, from the state that earlier batches left.  A busy trip can bring millions, so a
request is held as three numbers: its ``seq``, its trip and which of the distinct rows it is.  The rules are the batch rules of
:mod:`coachline.operators.fold`, applied through the same machines, so stream
and batch cannot drift apart.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pandas as pd

from coachline.functions.workers import ship_with_job
from coachline.operators.fold import Steps, distinct_rows

ship_with_job(__name__)

#: A bucket's trips as a JSON list of ``[trip_id, last seq, *state]``.
STATE = "trips string"
#: Rows of a frame of outcomes.
OUT_ROWS = 100_000
#: Stands for no trip.
NONE = -(1 << 63)


class CancelMachine:
    """The trip's upper-cased status as stored, then CANCELLED from the first accepted request on."""

    columns = ["_found", "_status"]
    result = "accepted boolean, reason string, code int"

    def begin(self, row: tuple) -> tuple:
        return (row[1].upper() if row[1] is not None else None,)

    def step(self, state: tuple, row: tuple) -> tuple[tuple, tuple]:
        if not row[0]:
            return (False, "TRIP_NOT_FOUND", -20001), state
        if state[0] == "CANCELLED":
            return (False, "ALREADY_CANCELLED", -20002), state
        if state[0] == "END":
            return (False, "ALREADY_ENDED", -20003), state
        return (True, None, None), ("CANCELLED",)


def values(column: pd.Series) -> list:
    """A column's Python values, None for nulls; whole numbers with nulls among them arrive as floats."""
    if column.dtype.kind == "f":
        return [None if x != x else int(x) for x in column.tolist()]
    return column.tolist()


def bucket_judge(machine, fixed: list[str] | None = None):
    """Judge a bucket's new requests with ``machine``.

    Where the column ``_fixed`` is true, the verdict doesn't depend on earlier requests:
    it is in the columns ``fixed``, one for each column of the machine's result.
    """
    fields = [part.split() for part in machine.result.split(", ")]
    types = {"int": "Int32", "long": "Int64", "boolean": "bool", "string": "object"}
    width = len(machine.columns)
    columns = [*machine.columns, *(["_fixed", *fixed] if fixed else [])]

    def step(state: tuple, row: tuple) -> tuple[tuple, tuple]:
        return (row[width + 1 :], state) if fixed and row[width] else machine.step(state, row[:width])

    def held(pdfs: Iterator[pd.DataFrame]) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[tuple]]:
        """``seq``, trip and row number of all requests by trip and ``seq``, each once, and the distinct rows."""
        parts, numbers = [], {}
        for new in pdfs:
            if new.empty:
                continue
            coded = {c: pd.factorize(new[c])[0] + 1 for c in dict.fromkeys(columns)}
            first, row = distinct_rows(list(coded.values()))
            found = zip(*(values(new[c].iloc[first]) for c in columns))
            number = np.array([numbers.setdefault(r, len(numbers)) for r in found])
            parts.append((new["seq"].to_numpy(np.int64), new["trip_id"].fillna(NONE).to_numpy(np.int64), number[row]))
        seq, trip, row = (np.concatenate(x) for x in zip(*parts)) if parts else np.zeros((3, 0), np.int64)
        order = np.lexsort((seq, trip))
        seq, trip, row = seq[order], trip[order], row[order]
        new = np.ones(len(seq), dtype=bool)
        new[1:] = (seq[1:] != seq[:-1]) | (trip[1:] != trip[:-1])
        return seq[new], trip[new], row[new], list(numbers)

    def judge(key, pdfs: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        trips = {trip: (last, tuple(rest)) for trip, last, *rest in json.loads(state.get[0])} if state.exists else {}
        seqs, ids, codes, rows = held(pdfs)
        steps, kept, verdicts = Steps(step), [], []
        starts = np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1]])).tolist() if len(ids) else []
        for low, high in zip(starts, [*starts[1:], len(ids)]):
            trip = int(ids[low]) if ids[low] != NONE else None
            last, now = trips.get(trip) or (None, machine.begin(rows[codes[low]][:width]))
            if last is not None:
                low += int(np.searchsorted(seqs[low:high], last, "right"))
            if low < high:
                found, now = steps.run(now, codes[low:high].tolist(), rows)
                trips[trip] = int(seqs[high - 1]), now
                kept.append(np.arange(low, high))
                verdicts.append(np.array(found))
        if kept:
            state.update((json.dumps([(trip, last, *now) for trip, (last, now) in trips.items()]),))
            kept, verdicts = np.concatenate(kept), np.concatenate(verdicts)
            known = [pd.Series(c, dtype=types[kind]) for (_, kind), c in zip(fields, zip(*steps.numbers))]
            for at in range(0, len(kept), OUT_ROWS):
                some, which = kept[at : at + OUT_ROWS], verdicts[at : at + OUT_ROWS]
                trip = pd.Series(ids[some], dtype="Int64")
                out = {"seq": seqs[some], "trip_id": trip.mask(trip == NONE)}
                yield pd.DataFrame(out | {name: c.take(which).array for (name, _), c in zip(fields, known)})

    return judge
