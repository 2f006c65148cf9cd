"""Sequential judgment of requests per trip, in slices that may cut a trip.

Ticket issue, status changes, replays and merges depend on what happened to
the same trip before: a rejected ticket request uses no seats, so a later
smaller one can pass, and a status change sees the status left by the last
accepted change.  A running sum or ``lag`` cannot express that; it is a fold
in ``seq`` order.

All rows are sorted by trip and ``seq`` and cut into slices of equal size, so
that one busy trip spreads over as many slices as it needs:

1. for trips that a slice border cuts, each part is folded from *every* state
   it could start in (there are few), which yields its transition table;
2. the tables of a trip, one per slice at most, are chained in order, which
   tells the true state at every border;
3. every slice is folded on its own, its first trip from that state.

The result is exactly that of one fold per trip, wherever the borders fall.

A machine says what a fold does.  Its ``columns`` are what it reads of a row,
``begin`` gives a trip's first state, ``states`` all that it can be in,
``step`` judges a row and gives the next state.  Parts of a state that no
judgment depends on start as ``KEEP`` in a table and are filled in by ``resume``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coachline.functions.workers import ship_with_job
from coachline.session import written

# Status classes of the status machine, by upper-cased text.
PLANNING, SCHEDULED, END, CANCELLED, OTHER = 0, 1, 2, 3, 4
STATUS_CLASSES = {"PLANNING": PLANNING, "SCHEDULED": SCHEDULED, "END": END, "CANCELLED": CANCELLED}
#: Rows in a slice, which one task holds at once.
SLICE_ROWS = 250_000
KEEP = "\0keep"

ship_with_job(__name__)


def status_class(c: Column) -> Column:
    """The status class of a text column, OTHER when unknown."""
    u = F.upper(c)
    expr = F.lit(OTHER)
    for name, code in STATUS_CLASSES.items():
        expr = F.when(u == F.lit(name), F.lit(code)).otherwise(expr)
    return expr


def resume(start: tuple, end: tuple) -> tuple:
    """The state after a part of a trip: what the part left alone stays as at its start."""
    return tuple(a if b == KEEP else b for a, b in zip(start, end))


class IssueMachine:
    """Seats start at the trip's unsold seats and grow by each accepted quantity."""

    columns = ["quantity", "_sreason", "_scode", "_s0", "_cap"]
    result = "accepted boolean, reason string, code int, seats_before int"

    def begin(self, row: tuple) -> tuple:
        return (row[3],)

    def states(self, row: tuple) -> list[tuple]:
        return [(s,) for s in range(row[3], max(row[3], row[4]) + 1)]

    def step(self, state: tuple, row: tuple) -> tuple[tuple, tuple]:
        (seats,), (quantity, reason, code, _, capacity) = state, row
        if reason is not None:
            return (False, reason, code, seats), state
        if seats + quantity > capacity:
            return (False, "OVER_CAPACITY", -20006, seats), state
        return (True, None, None, seats), (seats + quantity,)


def status_fault(status: int, new: int, passengers: int, seats: int, least: int) -> tuple[str, int] | None:
    """Why a trip may not go from one status class to another, or None."""
    if status == END:
        return "ALREADY_ENDED", -20008
    if new == END and passengers < least:
        return "TOO_FEW_TO_END", -20009
    if new == SCHEDULED and status == PLANNING and seats < least:
        return "TOO_FEW_SEATS", -20009
    if new == SCHEDULED and status != PLANNING and passengers < least:
        return "TOO_FEW_PASSENGERS", -20010
    return None


class StatusMachine:
    """The trip status as stored, then as set by each accepted change."""

    columns = ["_new_cat", "new_status", "_sreason", "_scode", "_pax", "_seats", "_st", "_st_text"]
    result = "accepted boolean, reason string, code int, old_status string, settles boolean"

    def __init__(self, min_passengers: int = 15):
        self.min_passengers = min_passengers

    def begin(self, row: tuple) -> tuple:
        return row[6], row[7]

    def states(self, row: tuple) -> list[tuple]:
        return [(status, KEEP) for status in (PLANNING, SCHEDULED, END, CANCELLED, OTHER)]

    def step(self, state: tuple, row: tuple) -> tuple[tuple, tuple]:
        (status, text), (new, new_text, reason, code, passengers, seats, _, _) = state, row
        fault = (reason, code) if reason is not None else status_fault(status, new, passengers, seats, self.min_passengers)
        if fault is not None:
            return (False, *fault, text, False), state
        return (True, None, None, text, status == SCHEDULED and new == END), (new, new_text)


def distinct_rows(columns: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct row of these codes first stands, and for every row its number among them."""
    row, size = np.zeros(len(columns[0]), np.int64), 1
    for codes in columns:
        width = int(codes.max(initial=0)) + 1
        if size * width >= 1 << 62:
            found, row = np.unique(row, return_inverse=True)
            size = len(found)
        row, size = row * width + codes, size * width
    _, first, row = np.unique(row, return_index=True, return_inverse=True)
    return first, row


def coded_rows(table: pa.Table, columns: list[str]) -> tuple[list[int], list[tuple]]:
    """A number for every row, and the distinct rows that the numbers stand for."""
    coded = [table[c].combine_chunks().dictionary_encode(null_encoding="encode").indices.to_numpy() for c in columns]
    first, row = distinct_rows(coded)
    return row.tolist(), list(zip(*(table[c].take(pa.array(first)).to_pylist() for c in columns)))


class Steps:
    """A machine's steps. Equal rows come again and again, so what a row makes of a state is worked out once."""

    def __init__(self, step):
        self.step, self.states, self.numbers = step, {}, {}

    def at(self, state: tuple) -> tuple[tuple, dict]:
        return self.states.setdefault(state, (state, {}))

    def run(self, state: tuple, codes: list[int], rows: list[tuple]) -> tuple[list[int], tuple]:
        """The numbers of the verdicts on ``codes``, which stand for ``rows``, and the state after them."""
        (now, moves), out = self.at(state), []
        for code in codes:
            if code not in moves:
                verdict, after = self.step(now, rows[code])
                moves[code] = self.numbers.setdefault(verdict, len(self.numbers)), self.at(after)
            number, (now, moves) = moves[code]
            out.append(number)
        return out, now


def in_order(table: pa.Table) -> pa.Table:
    """Requests by trip and ``seq``; one that was delivered again is there once."""
    table = table.sort_by([("trip_id", "ascending"), ("seq", "ascending")])
    trips, seqs = table["trip_id"].to_numpy(), table["seq"].to_numpy()
    new = np.ones(len(seqs), dtype=bool)
    new[1:] = (seqs[1:] != seqs[:-1]) | (trips[1:] != trips[:-1])
    return table if new.all() else table.filter(pa.array(new))


def transitions(machine):
    """The end state of a trip's rows in one slice, for every state they could start in."""

    def step(ends: tuple, row: tuple) -> tuple[None, tuple]:
        after = {s: machine.step(s, row)[1] for s in set(ends)}
        return None, tuple(after[s] for s in ends)

    def run(table: pa.Table) -> pa.Table:
        table = in_order(table)
        codes, rows = coded_rows(table, machine.columns)
        starts = machine.states(rows[codes[0]])
        _, ends = Steps(step).run(tuple(starts), codes, rows)
        known = {"begin": machine.begin(rows[codes[0]]), "ends": list(zip(starts, ends))}
        return pa.table({"trip_id": table["trip_id"][:1], "_slice": table["_slice"][:1], "known": [repr(known)]})

    return run


def judge(machine, borders: dict[int, tuple[int, tuple]]):
    """Fold whole slices; ``borders`` has the trip and state that a slice goes on with."""
    kinds = machine.result.split(", ")
    types = {"boolean": pa.bool_(), "string": pa.string(), "int": pa.int32(), "long": pa.int64()}

    def run(table: pa.Table) -> pa.Table:
        table = in_order(table)
        cut, carried = borders.get(table["_slice"][0].as_py(), (None, None))
        codes, rows = coded_rows(table, machine.columns)
        trips, steps, out = table["trip_id"].to_numpy(), Steps(machine.step), []
        starts = [0, *(np.flatnonzero(trips[1:] != trips[:-1]) + 1).tolist()]
        for low, high in zip(starts, [*starts[1:], len(codes)]):
            state = carried if trips[low] == cut else machine.begin(rows[codes[low]])
            out += steps.run(state, codes[low:high], rows)[0]
        verdicts, at = zip(*steps.numbers), pa.array(out, pa.int32())
        judged = {k.split()[0]: pa.array(c, types[k.split()[1]]).take(at) for k, c in zip(kinds, verdicts)}
        return pa.table({"seq": table["seq"], "trip_id": table["trip_id"], **judged})

    return run


def cut_trips(sliced: DataFrame) -> DataFrame:
    """Trips in more than one slice. Slices are sorted, so these are the first or last trip of each; there are fewer than slices."""
    ends = sliced.groupBy("_slice").agg(F.array_distinct(F.array(F.min("trip_id"), F.max("trip_id"))).alias("trips"))
    return ends.select(F.explode("trips").alias("trip_id")).groupBy("trip_id").count().filter("count > 1").select("trip_id")


def fold_requests(rows: DataFrame, machine, slices: int | None = None) -> DataFrame:
    """Judge ``rows`` per trip in ``seq`` order: ``seq``, ``trip_id`` and the machine's result.

    ``rows`` has a trip and a ``seq`` in every row, and the machine's columns; they are read twice.
    A repeated ``seq`` is one request: its rows sort into the same slice, which keeps one.  The sorted slices are written first, so that every step sees the
    same borders.  Each slice then goes to the task of its own number: a hash would put several into some, and
    judging costs far more time than their bytes suggest.  There are as many as keep each at about ``SLICE_ROWS`` rows, one per shuffle
    partition at least, unless ``slices`` says otherwise.  What comes to Spark's driver is at most two transition tables per slice.
    """
    least = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n = slices or max(least, rows.count() // SLICE_ROWS + 1)
    kept = rows.select("trip_id", "seq", *machine.columns)
    sliced = written(kept.repartitionByRange(n, "trip_id", "seq").withColumn("_slice", F.spark_partition_id()), "slices")
    tables = (
        sliced.join(F.broadcast(cut_trips(sliced)), "trip_id", "left_semi")
        .repartitionById(n, "_slice")
        .groupBy("_slice", "trip_id")
        .applyInArrow(transitions(machine), "trip_id long, _slice int, known string")
    )
    borders, state, before = {}, None, None
    for part in sorted(tables.collect(), key=lambda r: (r.trip_id, r["_slice"])):
        known = literal(part.known)
        if part.trip_id == before:
            borders[part["_slice"]] = (part.trip_id, state)
        else:
            before, state = part.trip_id, known["begin"]
        state = resume(state, follow(dict(known["ends"]), state))
    return sliced.repartitionById(n, "_slice").groupBy("_slice").applyInArrow(judge(machine, borders), f"seq long, trip_id long, {machine.result}")


def literal(text: str):
    from ast import literal_eval

    return literal_eval(text)


def follow(ends: dict[tuple, tuple], state: tuple) -> tuple:
    """The end that belongs to a state; starts with ``KEEP`` stand for any value there."""
    if state in ends:
        return ends[state]
    return next(end for start, end in ends.items() if all(a in (KEEP, b) for a, b in zip(start, state)))
