"""Declared schemas and constraints of the rental business's source tables.

The nightly export delivers one Parquet file per table. Files are always read with these
schemas, never inferred, so a column of the wrong type fails the read instead of turning
into nulls. Identifiers are ``bigint``; timestamps are UTC instants.
"""

from __future__ import annotations

from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
SHORT = T.ShortType()
STRING = T.StringType()
BOOL = T.BooleanType()
TS = T.TimestampType()
DATE = T.DateType()
MONEY = T.DecimalType(10, 2)


def _schema(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Schemas as the files deliver them.
RAW_SCHEMAS: dict[str, T.StructType] = {
    "payment": _schema(
        ("payment_id", LONG), ("customer_id", LONG), ("staff_id", LONG), ("rental_id", LONG),
        ("amount", T.DecimalType(5, 2)), ("payment_date", TS),
    ),
    "rental": _schema(
        ("rental_id", LONG), ("rental_date", TS), ("inventory_id", LONG), ("customer_id", LONG),
        ("return_date", TS), ("staff_id", LONG), ("last_update", TS),
    ),
    "inventory": _schema(
        ("inventory_id", LONG), ("film_id", LONG), ("store_id", LONG), ("last_update", TS),
    ),
    "film": _schema(
        ("film_id", LONG), ("title", STRING), ("description", STRING), ("release_year", INT),
        ("language_id", LONG), ("original_language_id", LONG), ("rental_duration", SHORT),
        ("rental_rate", T.DecimalType(4, 2)), ("length", SHORT),
        ("replacement_cost", T.DecimalType(5, 2)), ("rating", STRING),
        ("special_features", T.ArrayType(STRING)), ("last_update", TS),
    ),
    "film_category": _schema(("film_id", LONG), ("category_id", LONG), ("last_update", TS)),
    "category": _schema(("category_id", LONG), ("name", STRING), ("last_update", TS)),
    "film_actor": _schema(("actor_id", LONG), ("film_id", LONG), ("last_update", TS)),
    "actor": _schema(
        ("actor_id", LONG), ("first_name", STRING), ("last_name", STRING), ("last_update", TS),
    ),
    "renter": _schema(
        ("customer_id", LONG), ("store_id", LONG), ("first_name", STRING), ("last_name", STRING),
        ("email", STRING), ("address_id", LONG), ("activebool", BOOL), ("create_date", DATE),
        ("last_update", TS), ("active", INT),
    ),
    "staff": _schema(
        ("staff_id", LONG), ("first_name", STRING), ("last_name", STRING), ("address_id", LONG),
        ("email", STRING), ("store_id", LONG), ("active", BOOL), ("username", STRING),
        ("password", STRING), ("picture", T.BinaryType()), ("last_update", TS),
    ),
    "store": _schema(
        ("store_id", LONG), ("manager_staff_id", LONG), ("address_id", LONG), ("last_update", TS),
    ),
    "address": _schema(
        ("address_id", LONG), ("address", STRING), ("address2", STRING), ("district", STRING),
        ("city_id", LONG), ("city", STRING), ("country_id", LONG), ("country", STRING),
        ("postal_code", STRING), ("phone", STRING), ("last_update", TS),
    ),
}

SOURCE_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)

# Delivered beside them: language names, and the recorded changes of stores, staff and cities,
# each with the full state from its effective date on.
_CHANGE = (("change_id", LONG), ("effective_date", DATE), ("recorded_at", TS))
SIDE_SCHEMAS: dict[str, T.StructType] = {
    "language": _schema(("language_id", LONG), ("name", STRING), ("last_update", TS)),
    "store_change": _schema(("store_id", LONG), ("manager_staff_id", LONG), ("address_id", LONG), *_CHANGE),
    "staff_change": _schema(("staff_id", LONG), ("store_id", LONG), *_CHANGE),
    "city_change": _schema(
        ("city_id", LONG), ("city", STRING), ("country_id", LONG), ("country", STRING), *_CHANGE
    ),
}

# Source key of each table: rows equal in it are replayed copies of one another.
SOURCE_KEYS: dict[str, tuple[str, ...]] = {
    "payment": ("payment_id", "payment_date"),
    "rental": ("rental_id",),
    "inventory": ("inventory_id",),
    "film": ("film_id",),
    "film_category": ("film_id", "category_id"),
    "category": ("category_id",),
    "film_actor": ("actor_id", "film_id"),
    "actor": ("actor_id",),
    "renter": ("customer_id",),
    "staff": ("staff_id",),
    "store": ("store_id",),
    "address": ("address_id",),
}

# Primary and unique keys the source schema declares, in the order they are checked.
UNIQUE_KEYS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("payment", ("payment_id", "payment_date")),
    ("rental", ("rental_id",)),
    ("rental", ("rental_date", "inventory_id", "customer_id")),
    ("inventory", ("inventory_id",)),
    ("film", ("film_id",)),
    ("film_category", ("film_id", "category_id")),
    ("category", ("category_id",)),
    ("film_actor", ("actor_id", "film_id")),
    ("actor", ("actor_id",)),
    ("renter", ("customer_id",)),
    ("staff", ("staff_id",)),
    ("store", ("store_id",)),
    ("store", ("manager_staff_id",)),
    ("address", ("address_id",)),
)

# Columns the source schema lets be null; every other source column is required.
NULLABLE_COLUMNS: dict[str, frozenset[str]] = {
    "rental": frozenset({"return_date"}),
    "film": frozenset(
        {"description", "release_year", "original_language_id", "length", "rating",
         "special_features"}
    ),
    "renter": frozenset({"email", "last_update", "active"}),
    "staff": frozenset({"email", "password", "picture"}),
    "address": frozenset({"address2", "postal_code"}),
}

# References between source tables: (child, column, parent, parent column).
REFERENCES: tuple[tuple[str, str, str, str], ...] = (
    ("payment", "customer_id", "renter", "customer_id"),
    ("payment", "staff_id", "staff", "staff_id"),
    ("payment", "rental_id", "rental", "rental_id"),
    ("rental", "inventory_id", "inventory", "inventory_id"),
    ("rental", "customer_id", "renter", "customer_id"),
    ("rental", "staff_id", "staff", "staff_id"),
    ("inventory", "film_id", "film", "film_id"),
    ("inventory", "store_id", "store", "store_id"),
    ("film_category", "film_id", "film", "film_id"),
    ("film_category", "category_id", "category", "category_id"),
    ("film_actor", "film_id", "film", "film_id"),
    ("film_actor", "actor_id", "actor", "actor_id"),
    ("renter", "store_id", "store", "store_id"),
    ("renter", "address_id", "address", "address_id"),
    ("staff", "store_id", "store", "store_id"),
    ("staff", "address_id", "address", "address_id"),
    ("store", "address_id", "address", "address_id"),
)

# All references along which keys change: the ones above, and films to their languages.
KEY_REFERENCES = REFERENCES + (
    ("film", "language_id", "language", "language_id"),
    ("film", "original_language_id", "language", "language_id"),
)
# References that refuse a change of the keys they hold; through all others new keys are carried on.
FIXED_REFERENCES = frozenset({
    ("payment", "customer_id"), ("payment", "staff_id"), ("payment", "rental_id"), ("staff", "store_id"),
})

# Film ratings the schema's rating type allows, and the year domain's bounds.
MPAA_RATINGS: tuple[str, ...] = ("G", "PG", "PG-13", "R", "NC-17")
YEAR_RANGE: tuple[int, int] = (1901, 2155)

# Warehouse table schemas.
DIM_DATE = _schema(
    ("date_id", DATE), ("year", INT), ("quarter", INT), ("month", INT), ("month_name", STRING),
    ("week", INT), ("day", INT), ("day_name", STRING), ("is_weekend", BOOL),
)
DIM_CATEGORY = _schema(
    ("category_sk", LONG), ("category_id", LONG), ("category_name", STRING),
    ("last_update", T.TimestampNTZType()),
)
DIM_GEOGRAPHY = _schema(
    ("geography_sk", LONG), ("city_id", LONG), ("city", STRING), ("country_id", LONG),
    ("country", STRING), ("effective_from", DATE), ("effective_to", DATE), ("is_current", BOOL),
    ("record_hash", STRING),
)
DIM_STORE = _schema(
    ("store_sk", LONG), ("store_id", LONG), ("manager_staff_id", LONG), ("address_id", LONG),
    ("city_id", LONG), ("city", STRING), ("country_id", LONG), ("country", STRING),
    ("effective_from", DATE), ("effective_to", DATE), ("is_current", BOOL),
    ("record_hash", STRING),
)
FACT_REVENUE = _schema(
    ("revenue_id", LONG), ("payment_id", LONG), ("payment_ts", T.TimestampNTZType()),
    ("date_id", DATE), ("category_sk", LONG), ("store_sk", LONG), ("geography_sk", LONG),
    ("revenue_amount", MONEY),
)
FACT_COLUMNS: tuple[str, ...] = tuple(FACT_REVENUE.fieldNames())
