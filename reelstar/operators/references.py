"""Changes of keys and rows that keep every reference between the source tables whole.

Both jobs work on tables of a ``TableStore``. They first write new versions of all tables they
change and then make them current with one commit, so a refused or stopped change leaves every
table as it was.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstar.operators.maintenance import cascade_keys
from reelstar.schemas import FIXED_REFERENCES, KEY_REFERENCES, SOURCE_KEYS
from reelstar.sources.tables import TableStore

REFUSED = "refused_key_changes"


class KeyChangeRefused(RuntimeError):
    """Raised when new keys can't be carried into every reference; ``references`` names those that block."""

    def __init__(self, table: str, references: list[str]):
        super().__init__(f"keys of {table} stay as they are: {', '.join(references)}")
        self.table, self.references = table, references


def key_of(table: str) -> str:
    """The column of a table that others refer to."""
    return SOURCE_KEYS[table][0] if table in SOURCE_KEYS else f"{table}_id"


def _reached(table: str) -> list[tuple[str, str]]:
    """Every (table, column) that holds keys of ``table``, directly or through a key that is itself such a reference."""
    found, new = [], [(table, key_of(table))]
    while new:
        parent = new.pop()
        fresh = [(child, column) for child, column, *to in KEY_REFERENCES if tuple(to) == parent]
        new += [reference for reference in fresh if reference not in found]
        found += [reference for reference in fresh if reference not in found]
    return found


def change_keys(store: TableStore, table: str, key_map: DataFrame) -> None:
    """Give rows of ``table`` new keys and carry them into every table that refers to them.

    ``key_map`` holds one row per changed key, ``old_key`` and ``new_key``; keys that no row has are
    ignored. Raises ``KeyChangeRefused``, and changes nothing, if a reference of ``FIXED_REFERENCES``
    holds a changed key, or if two rows would share a key afterwards.
    """
    changed = key_map.where(~F.col("old_key").eqNullSafe(F.col("new_key")))
    key, references = key_of(table), _reached(table)
    used = store.read(table).select(F.col(key).alias("old_key")).join(changed, "old_key", "left")
    holders = [
        store.read(child).join(changed, F.col(column) == F.col("old_key"), "left_semi").select(F.lit(f"{child}.{column}").alias("reference"))
        for child, column in references if (child, column) in FIXED_REFERENCES
    ]
    blocking = [rows.first().reference for rows in holders if not rows.isEmpty()]
    if blocking:
        raise KeyChangeRefused(table, blocking)
    if not used.groupBy(F.coalesce("new_key", "old_key")).count().where("count > 1").isEmpty():
        raise KeyChangeRefused(table, [f"two rows would share one {table}.{key}"])
    columns: dict[str, list[str]] = {table: [key]}
    for child, column in references:
        columns.setdefault(child, []).append(column)
    staged = []
    for name, changing in columns.items():
        rows = store.read(name)
        for column in changing:
            rows = cascade_keys(rows, column, changed)
        staged.append(store.stage(name, rows))
    store.commit_staged(staged)


def change_all_keys(store: TableStore, changes: Mapping[str, DataFrame]) -> DataFrame:
    """Apply a change of keys to each of several tables, each wholly or not at all.

    Returns the refused ones as ``table_name`` and ``reference``, which are also stored as
    ``refused_key_changes``.
    """
    refused = []
    for table, key_map in changes.items():
        try:
            change_keys(store, table, key_map)
        except KeyChangeRefused as refusal:
            refused += [(table, reference) for reference in refusal.references]
    store.replace(REFUSED, store.spark.createDataFrame(refused, "table_name string, reference string").coalesce(1))
    return store.read(REFUSED)


def key_usage(store: TableStore, references: list[tuple[str, str]]) -> DataFrame:
    """Rows for each value that a reference holds: ``reference``, ``key_value``, ``child_rows``; nulls are left out."""
    columns: dict[str, list[str]] = {}
    for table, column in references:
        columns.setdefault(table, []).append(column)
    counted = None
    for table, names in columns.items():  # one pass over each table, however many references it has
        pairs = F.explode(F.array(*[F.struct(F.lit(f"{table}.{c}").alias("reference"), F.col(c).alias("key_value")) for c in names]))
        rows = store.read(table).select(pairs.alias("held")).select("held.*").where("key_value is not null")
        counts = rows.groupBy("reference", "key_value").agg(F.count("*").alias("child_rows"))
        counted = counts if counted is None else counted.unionByName(counts)
    return counted


#: What the purge removes from, in its order, with the column that identifies a removed row.
PURGED = {"inventory": "inventory_id", "film": "film_id", "actor": "actor_id", "category": "category_id"}


def purge_catalogue(store: TableStore) -> DataFrame:
    """Remove copies that were never rented, then films without a copy, then actors and categories without a film.

    A removed film takes its category and actor rows with it; such rows of films that are not in
    ``film`` stay, and so does whatever they refer to. Returns the removed rows of the four main
    tables as ``table_name`` and ``row_id``. A second run removes nothing.
    """
    before = {table: store.read(table) for table in ("inventory", "film", "film_category", "film_actor", "actor", "category")}
    staged, after = [], {}

    def keep(table: str, rows: DataFrame) -> None:
        """Write what stays; later steps read it as written."""
        staged.append(store.stage(table, rows.select(*before[table].columns)))
        after[table] = store.read_path(staged[-1][2], before[table].schema)

    used = lambda table, column: after[table].select(column).distinct()
    keep("inventory", before["inventory"].join(store.read("rental").select("inventory_id").distinct(), "inventory_id", "left_semi"))
    keep("film", before["film"].join(used("inventory", "film_id"), "film_id", "left_semi"))
    gone = before["film"].join(after["film"], "film_id", "left_anti").select("film_id")
    for parent in ("actor", "category"):
        keep(f"film_{parent}", before[f"film_{parent}"].join(gone, "film_id", "left_anti"))
        keep(parent, before[parent].join(used(f"film_{parent}", f"{parent}_id"), f"{parent}_id", "left_semi"))
    store.commit_staged(staged)
    removed = None
    for table, key in PURGED.items():
        rows = before[table].join(after[table], key, "left_anti").select(F.lit(table).alias("table_name"), F.col(key).alias("row_id"))
        removed = rows if removed is None else removed.unionByName(rows)
    return removed
