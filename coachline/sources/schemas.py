"""Declared schemas of the station tables, the two raw feeds and the audit table.

Money and distances are decimals, every timestamp is ``timestamp_ntz``.  Keys,
foreign keys and limits are declared here once and reused by readers, the
quality checks and the writers.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LONG = LongType()
INT = IntegerType()
STR = StringType()
TS = TimestampNTZType()


def dec(p: int, s: int = 2) -> DecimalType:
    return DecimalType(p, s)


def _struct(*cols: tuple) -> StructType:
    return StructType([StructField(name, typ, True) for name, typ in cols])


COMPANIES = _struct(
    ("company_id", LONG),
    ("company_name", STR),
    ("contact_no", STR),
    ("company_address", STR),
    ("company_revenue", dec(12)),
)
BUSES = _struct(
    ("bus_id", LONG),
    ("bus_capacity", INT),
    ("bus_plate", STR),
    ("bus_type", STR),
    ("bus_cc", INT),
    ("travelled_distance", dec(10)),
    ("joined_date", TS),
    ("company_id", LONG),
)
TRIPS = _struct(
    ("trip_id", LONG),
    ("trip_date_time", TS),
    ("start_terminal", STR),
    ("end_terminal", STR),
    ("distance", dec(10)),
    ("available_seats", INT),
    ("trip_status", STR),
    ("bus_id", LONG),
)
TICKETS = _struct(
    ("ticket_id", LONG),
    ("seat_no", STR),
    ("price", dec(7)),
    ("trip_id", LONG),
)
BOOKINGS = _struct(
    ("booking_id", LONG),
    ("booking_date_time", TS),
    ("member_id", LONG),
    ("payment_id", LONG),
)
BOOKING_DETAILS = _struct(
    ("booking_id", LONG),
    ("ticket_id", LONG),
    ("passenger_name", STR),
    ("passenger_ic", STR),
    ("status", STR),
    ("extension_id", LONG),
    ("refund_id", LONG),
)
PAYMENTS = _struct(
    ("payment_id", LONG),
    ("payment_date_time", TS),
    ("payment_amount", dec(10)),
    ("payment_method", STR),
)
EXTENSIONS = _struct(
    ("extension_id", LONG),
    ("extend_from", TS),
    ("extend_to", TS),
    ("apply_date", TS),
    ("extension_fees", dec(5)),
)
REFUNDS = _struct(
    ("refund_id", LONG),
    ("refund_date_time", TS),
    ("refund_amount", dec(10)),
    ("refund_method", STR),
)
DRIVER_LISTS = _struct(
    ("trip_id", LONG),
    ("driver_id", LONG),
    ("start_time", TS),
    ("end_time", TS),
)
TRIP_REQUESTS = _struct(
    ("seq", LONG),
    ("requested_at", TS),
    ("kind", STR),
    ("trip_id", LONG),
    ("price", dec(7)),
    ("quantity", INT),
    ("new_status", STR),
    ("user_id", STR),
)
TRIP_CHANGES = _struct(
    ("seq", LONG),
    ("changed_at", TS),
    ("action", STR),
    ("user_id", STR),
    ("before", TRIPS),
    ("after", TRIPS),
)
DETAIL_CHANGES = _struct(
    ("seq", LONG),
    ("changed_at", TS),
    ("action", STR),
    ("user_id", STR),
    ("before", BOOKING_DETAILS),
    ("after", BOOKING_DETAILS),
)

# The seven tracked trip fields, each with a base and a ``new_`` column.
AUDIT_FIELDS = [
    ("trip_date_time", TS),
    ("start_terminal", STR),
    ("end_terminal", STR),
    ("distance", dec(10)),
    ("available_seats", INT),
    ("trip_status", STR),
    ("bus_id", LONG),
]
TRIPS_AUDIT = _struct(
    ("trips_audit_id", LONG),
    ("trip_id", LONG),
    *[c for name, typ in AUDIT_FIELDS for c in ((name, typ), ("new_" + name, typ))],
    ("user_id", STR),
    ("trans_date", TS),
    ("trans_time", STR),
    ("trans_action", STR),
)

# The ten station tables and the two raw feeds, in load order.
STATION_SCHEMAS: dict[str, StructType] = {
    "companies": COMPANIES,
    "buses": BUSES,
    "trips": TRIPS,
    "tickets": TICKETS,
    "bookings": BOOKINGS,
    "booking_details": BOOKING_DETAILS,
    "payments": PAYMENTS,
    "extensions": EXTENSIONS,
    "refunds": REFUNDS,
    "driver_lists": DRIVER_LISTS,
}
FEED_SCHEMAS: dict[str, StructType] = {
    "trip_requests": TRIP_REQUESTS,
    "trip_changes": TRIP_CHANGES,
}
ALL_SCHEMAS: dict[str, StructType] = {**STATION_SCHEMAS, **FEED_SCHEMAS}
# What arrives after a snapshot was taken: newer calls and changes, the next trips, and agencies' sales.
ARRIVAL_SCHEMAS: dict[str, StructType] = {
    "request_feed": TRIP_REQUESTS,
    "trips_next": TRIPS,
    "detail_landing": StructType(BOOKING_DETAILS.fields[:4]),
    "detail_changes": DETAIL_CHANGES,
}
READABLE: dict[str, StructType] = {**ALL_SCHEMAS, **ARRIVAL_SCHEMAS}

# Declared keys.  Every other station table is keyed on its first column.
PRIMARY_KEYS: dict[str, list[str]] = {
    name: [schema.fields[0].name] for name, schema in STATION_SCHEMAS.items()
}
PRIMARY_KEYS["booking_details"] = ["booking_id", "ticket_id"]
PRIMARY_KEYS["driver_lists"] = ["trip_id", "driver_id"]

# Declared foreign keys: (child table, child column, parent table, parent column).
FOREIGN_KEYS: list[tuple[str, str, str, str]] = [
    ("buses", "company_id", "companies", "company_id"),
    ("trips", "bus_id", "buses", "bus_id"),
    ("tickets", "trip_id", "trips", "trip_id"),
    ("bookings", "payment_id", "payments", "payment_id"),
    ("booking_details", "booking_id", "bookings", "booking_id"),
    ("booking_details", "ticket_id", "tickets", "ticket_id"),
    ("booking_details", "extension_id", "extensions", "extension_id"),
    ("booking_details", "refund_id", "refunds", "refund_id"),
    ("driver_lists", "trip_id", "trips", "trip_id"),
]

# Columns that may be null; every other station column is required.
NULLABLE: dict[str, set[str]] = {"booking_details": {"extension_id", "refund_id"}}

# Declared text lengths, in characters.
TEXT_LIMITS: dict[str, dict[str, int]] = {
    "companies": {"company_name": 100, "contact_no": 20, "company_address": 255},
    "buses": {"bus_plate": 20, "bus_type": 50},
    "trips": {"start_terminal": 100, "end_terminal": 100, "trip_status": 20},
    "tickets": {"seat_no": 10},
    "booking_details": {"passenger_name": 50, "passenger_ic": 20, "status": 20},
    "payments": {"payment_method": 50},
    "refunds": {"refund_method": 50},
}
# Declared integer digits of whole-number columns.
INTEGER_DIGITS: dict[str, dict[str, int]] = {
    "buses": {"bus_capacity": 3, "bus_cc": 4},
    "trips": {"available_seats": 3},
}
# Declared integer digits (precision minus scale) of money and distance columns.
DECIMAL_INTEGER_DIGITS: dict[str, dict[str, int]] = {
    "companies": {"company_revenue": 10},
    "buses": {"travelled_distance": 8},
    "trips": {"distance": 8},
    "tickets": {"price": 5},
    "payments": {"payment_amount": 8},
    "extensions": {"extension_fees": 3},
    "refunds": {"refund_amount": 8},
}
