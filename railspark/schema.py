"""Declared schema of the rail ticketing database.

Tables are always read under these declarations, never with inferred types.
The relations and the string limits are the rules that the source database
enforces on insert and that the validation jobs re-check on stored files.
"""

from __future__ import annotations

from graphlib import CycleError, TopologicalSorter

from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_L, _I, _S, _D, _T = LongType(), IntegerType(), StringType(), DateType(), TimestampNTZType()


def _struct(*cols: tuple[str, DataType]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in cols])


# Column names and types of the twelve tables, in physical column order.
TABLES: dict[str, StructType] = {
    "stations": _struct(("station_id", _L), ("name", _S), ("location", _S)),
    "trains": _struct(("train_id", _L), ("type_id", _I), ("number", _I), ("name", _S)),
    "carriages": _struct(
        ("carriage_id", _L), ("train_id", _L), ("number", _I), ("carriage_class_id", _I)
    ),
    "seats": _struct(
        ("seat_id", _L), ("carriage_id", _L), ("number", _I), ("description", _S),
        ("availability", _S),
    ),
    "schedules": _struct(
        ("schedule_id", _L), ("train_id", _L), ("route_id", _L), ("departure_time", _T),
        ("arrival_time", _T),
    ),
    "stationvisit": _struct(
        ("station_visit_id", _L), ("schedule_id", _L), ("station_id", _L),
        ("station_order", _I), ("arrival_time", _T), ("departure_time", _T),
    ),
    "passengers": _struct(
        ("passenger_id", _L), ("full_name", _S), ("date_of_birth", _D), ("gender", _S),
        ("document_number", _S), ("age_category_id", _I),
    ),
    "accounts": _struct(
        ("account_id", _L), ("email", _S), ("phone", _S), ("password_hash", _S),
        ("passenger_id", _L),
    ),
    "prices": _struct(
        ("price_id", _L), ("schedule_id", _L), ("carriage_class_id", _I),
        ("age_category_id", _I), ("price", _I),
    ),
    "payments": _struct(("payment_id", _L), ("amount", _I), ("payment_method_id", _I)),
    "bookings": _struct(
        ("booking_id", _L), ("customer_id", _L), ("from_station_id", _L),
        ("to_station_id", _L), ("booking_date", _D), ("payment_id", _L), ("status_id", _I),
        ("schedule_id", _L), ("changed_at", _T),
    ),
    "bookedseats": _struct(
        ("booked_seats_id", _L), ("booking_id", _L), ("passenger_id", _L), ("seat_id", _L)
    ),
}

TABLE_NAMES: tuple[str, ...] = tuple(TABLES)

# Tables of systems around the database.
FEEDS: dict[str, StructType] = {
    "pricelistings": _struct(("price_id", _L), ("listed_at", _T)),
    "subscriptions": _struct(
        ("subscription_id", _L), ("account_id", _L), ("schedule_id", _L), ("created_at", _T)
    ),
    "passengerimports": _struct(
        ("import_id", _L), ("full_name", _S), ("date_of_birth", _D), ("gender", _S),
        ("document_number", _S), ("age_category_id", _I),
    ),
}

# Tables of the database that are delivered without rows.
EMPTY_TABLES: dict[str, StructType] = {
    "traintypes": _struct(("train_types_id", _L), ("name", _S), ("description", _S)),
    "carriageclasses": _struct(("carriage_class_id", _L), ("name", _S), ("description", _S)),
    "agecategories": _struct(("age_category_id", _L), ("name", _S)),
    "paymentmethods": _struct(("payment_method_id", _L), ("name", _S), ("description", _S)),
    "bookingstatus": _struct(("booking_status_id", _L), ("name", _S)),
    "routes": _struct(
        ("route_id", _L), ("from_station_id", _L), ("to_station_id", _L), ("distance", _I)
    ),
    "reviews": _struct(
        ("review_id", _L), ("account_id", _L), ("train_id", _L), ("stars", _I), ("commentary", _S)
    ),
    "notifications": _struct(
        ("notifications_id", _L), ("account_id", _L), ("message", _S), ("status", _S), ("datetime", _T)
    ),
    "travelhistory": _struct(
        ("travel_history_id", _L), ("passenger_id", _L), ("train_id", _L), ("date", _D)
    ),
}
ALL_SCHEMAS: dict[str, StructType] = {**TABLES, **FEEDS, **EMPTY_TABLES}

# Foreign keys as (child table, child column, parent table); the parent key is
# always the parent's first column.
RELATIONS: tuple[tuple[str, str, str], ...] = (
    ("carriages", "train_id", "trains"),
    ("seats", "carriage_id", "carriages"),
    ("schedules", "train_id", "trains"),
    ("stationvisit", "schedule_id", "schedules"),
    ("stationvisit", "station_id", "stations"),
    ("accounts", "passenger_id", "passengers"),
    ("prices", "schedule_id", "schedules"),
    ("bookings", "customer_id", "passengers"),
    ("bookings", "from_station_id", "stations"),
    ("bookings", "to_station_id", "stations"),
    ("bookings", "payment_id", "payments"),
    ("bookings", "schedule_id", "schedules"),
    ("bookedseats", "booking_id", "bookings"),
    ("bookedseats", "passenger_id", "passengers"),
    ("bookedseats", "seat_id", "seats"),
)

# Declared string lengths in characters; every other string column is varchar(255).
STRING_LIMITS: dict[tuple[str, str], int] = {
    ("passengers", "gender"): 1,
    ("passengers", "document_number"): 10,
    ("accounts", "phone"): 20,
}
DEFAULT_STRING_LIMIT = 255

# Status codes of bookings.status_id; 1 and 2 hold a seat.
PAID, RESERVED, REFUNDED, CANCELLED, EXPIRED = 1, 2, 3, 4, 5
HOLDING_STATUSES = (PAID, RESERVED)


def key_of(table: str) -> str:
    """The first column, the table's serial key."""
    return TABLES[table].fieldNames()[0]


def string_limits(table: str) -> dict[str, int]:
    """Declared maximum length of every string column of a table."""
    return {
        f.name: STRING_LIMITS.get((table, f.name), DEFAULT_STRING_LIMIT)
        for f in TABLES[table].fields
        if isinstance(f.dataType, StringType)
    }


def relations_of(table: str) -> list[tuple[str, str, str]]:
    return [r for r in RELATIONS if r[0] == table]


def write_order(
    tables: list[str] | tuple[str, ...] = TABLE_NAMES,
    relations: tuple[tuple[str, str, str], ...] = RELATIONS,
) -> list[str]:
    """Tables ordered so that every parent comes before its children.

    Raises ``ValueError`` naming the tables of a foreign-key cycle, since such
    tables could never be loaded one after the other.
    """
    wanted = set(tables)
    graph: dict[str, set[str]] = {t: set() for t in tables}
    for child, _, parent in relations:
        if child in wanted and parent in wanted and child != parent:
            graph[child].add(parent)
    sorter = TopologicalSorter(graph)
    try:
        # static_order is deterministic for a given insertion order
        return list(sorter.static_order())
    except CycleError as err:
        cycle = err.args[1]
        raise ValueError(f"foreign-key cycle among tables: {' -> '.join(cycle)}") from err


def descendants(table: str, relations: tuple[tuple[str, str, str], ...] = RELATIONS) -> list[str]:
    """Tables reachable from ``table`` by following relations from parent to child."""
    children: dict[str, set[str]] = {}
    for child, _, parent in relations:
        children.setdefault(parent, set()).add(child)
    seen: list[str] = []
    todo = sorted(children.get(table, ()))
    while todo:
        t = todo.pop(0)
        if t not in seen and t != table:
            seen.append(t)
            todo.extend(sorted(children.get(t, ())))
    return seen
