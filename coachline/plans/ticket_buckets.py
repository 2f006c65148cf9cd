"""Tickets and their booking details stored in buckets by ticket.

These are the station's two largest related tables, and most questions join
them.  Stored in the same number of buckets, each sorted by ticket, they are
grouped and joined by ticket where they lie: no row is shuffled.

The files stay where they were written.  A later session names them again with
:func:`open_buckets`.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coachline.functions.columns import is_active_detail, money
from coachline.sources.schemas import BOOKING_DETAILS, TICKETS

SCHEMAS = {"tickets": TICKETS, "booking_details": BOOKING_DETAILS}


def store_buckets(tables, folder: str, buckets: int) -> None:
    """Write both tables under ``folder``, one file per bucket, without repeated booking details.

    Of details with equal booking and ticket one is kept, since they are copies.
    """
    for name, schema in SCHEMAS.items():
        rows = tables[name].select(*schema.fieldNames()).repartition(buckets, "ticket_id")
        if name == "booking_details":
            rows = rows.dropDuplicates(["ticket_id", "booking_id"])
        writer = rows.write.format("parquet").bucketBy(buckets, "ticket_id").sortBy("ticket_id")
        writer.option("path", f"{folder}/{name}").saveAsTable(f"{name}_{uuid.uuid4().hex}")


def open_buckets(spark: SparkSession, folder: str, buckets: int) -> dict[str, DataFrame]:
    """The tables that :func:`store_buckets` wrote into ``folder`` with this number of buckets."""
    out = {}
    for name, schema in SCHEMAS.items():
        table = f"{name}_{uuid.uuid4().hex}"
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
        spark.sql(
            f"CREATE TABLE {table} ({columns}) USING parquet "
            f"CLUSTERED BY (ticket_id) SORTED BY (ticket_id) INTO {buckets} BUCKETS LOCATION '{folder}/{name}'"
        )
        out[name] = spark.table(table)
    return out


def resold_tickets(tickets: DataFrame, details: DataFrame) -> DataFrame:
    """Tickets that were sold more than once: their sales, those still active, and the fares of these.

    ``details`` has one row per booking and ticket.
    """
    sold = details.groupBy("ticket_id").agg(
        F.count(F.lit(1)).alias("sales"), F.count_if(is_active_detail()).alias("active_sales")
    )
    return sold.filter("sales > 1").join(tickets, "ticket_id").select(
        "ticket_id", "trip_id", "seat_no", "sales", "active_sales", money(F.col("price") * F.col("active_sales")).alias("active_fares")
    )
