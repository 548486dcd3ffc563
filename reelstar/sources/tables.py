"""Stored warehouse tables: versioned Parquet folders with an append-only commit log.

Plain Parquet folders have no atomic replace: an overwrite deletes the old files before the
new ones exist, so a failed refresh would leave a mix or nothing. Here every replace writes
a complete new version folder, and only then appends one small commit record. Readers take
the newest committed version, so they see either the old table or the new one, never a mix,
and a job that stopped part way leaves nothing visible. Appends add a new segment folder to
the current version, committed the same way. Nothing is ever deleted; earlier versions stay
where they were written.

The log is cut into numbered parts. Each part starts with a manifest of all current segments and
takes the commits after it, up to ``COMMITS_PER_PART``; then a new part begins. Readers open the
newest part only and read all segments of a table in one scan, so neither gets slower with the
number of commits ever made. One writer at a time is assumed.

Layout under ``root``::

    <table>/v-<version>/_segment=<name>/part-*.parquet   (optionally partitioned below)
    _commits/log-<number>/part-*.json                    (a manifest, then one record per commit)
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("table", T.StringType()),
        T.StructField("version", T.StringType()),
        T.StructField("segment", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("committed_ns", T.LongType()),
    ]
)

#: Commits after the manifest in one part of the log.
COMMITS_PER_PART = 50
SEGMENT = "_segment"


def _stamp() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


class TableStore:
    """Versioned tables under ``root`` (any folder every executor can reach)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._log: list | None = None

    def _listed(self, folder: str) -> list[str]:
        """Names in a folder; none if it does not exist."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
        files = path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        return sorted(f.getPath().getName() for f in files.listStatus(path)) if files.exists(path) else []

    def _log_parts(self) -> list[str]:
        return [name for name in self._listed(f"{self.root}/_commits") if name.startswith("log-")]

    def _newest_part(self) -> tuple[str | None, int]:
        """The newest part of the log that has its manifest, and the number of files in it."""
        for name in reversed(self._log_parts()):
            files = sum(file.startswith("part-") for file in self._listed(f"{self.root}/_commits/{name}"))
            if files:
                return name, files
        return None, 0

    def _commits(self) -> list:
        """Records of all current segments and of the latest commits, read once per store
        instance and again after this instance commits."""
        if self._log is None:
            part, _ = self._newest_part()
            try:  # without parts, the commits lie in the folder itself or there are none
                self._log = self.spark.read.schema(COMMIT_SCHEMA).json(f"{self.root}/_commits/{part or ''}").collect()
            except AnalysisException:
                self._log = []
        return self._log

    def _commit(self, table: str, version: str, segment: str, path: str, kind: str) -> None:
        self._commit_records([(table, version, segment, path, kind)])

    def _commit_records(self, records: list[tuple[str, str, str, str, str]]) -> None:
        """Append commit records as one file: they become visible together."""
        now = time.time_ns()
        record = [(*r, now) for r in records]
        part, files = self._newest_part()
        if part is None or files > COMMITS_PER_PART:
            current = {table: self.current(table)[0] for table in {r["table"] for r in self._commits()}}
            record = [tuple(r) for r in self._commits() if current[r["table"]] == r["version"]] + record
            last = max((int(name.removeprefix("log-")) for name in self._log_parts()), default=0)
            part = f"log-{last + 1:09d}"
        (
            self.spark.createDataFrame(record, COMMIT_SCHEMA)
            .coalesce(1)
            .write.mode("append")
            .json(f"{self.root}/_commits/{part}")
        )
        self._log = None

    def current(self, table: str) -> tuple[str | None, list[str]]:
        """The current version of ``table`` and the folders of its committed segments."""
        rows = [r for r in self._commits() if r["table"] == table]
        replaces = [r for r in rows if r["kind"] == "replace"]
        if not replaces:
            return None, []
        version = max(replaces, key=lambda r: r["committed_ns"])["version"]
        paths = sorted(r["path"] for r in rows if r["version"] == version)
        return version, paths

    def exists(self, table: str) -> bool:
        return self.current(table)[0] is not None

    def _write(self, df: DataFrame, path: str, partition_by: tuple[str, ...]) -> None:
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)

    def replace(
        self, table: str, df: DataFrame, partition_by: tuple[str, ...] = (), segment: str = "0"
    ) -> str:
        """Write ``df`` as a new version of ``table`` (one segment, named ``segment``) and
        make it current."""
        version = _stamp()
        path = f"{self.root}/{table}/v-{version}/{SEGMENT}={segment}"
        self._write(df, path, partition_by)
        self._commit(table, version, segment, path, "replace")
        return path

    def stage(self, table: str, df: DataFrame, partition_by: tuple[str, ...] = ()) -> tuple[str, str, str]:
        """Write ``df`` as a new, not yet visible version of ``table``.

        Returns (table, version, path); ``commit_staged`` makes staged versions current and
        ``read_path`` reads one before that.
        """
        version = _stamp()
        path = f"{self.root}/{table}/v-{version}/{SEGMENT}=0"
        self._write(df, path, partition_by)
        return table, version, path

    def commit_staged(self, staged: list[tuple[str, str, str]], segment: str = "0") -> None:
        """Make staged versions current together: one commit record file for all of them."""
        self._commit_records([(table, version, segment, path, "replace") for table, version, path in staged])

    def read_path(self, path: str, schema: T.StructType | None = None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)

    def adopt(self, tables: dict[str, str]) -> None:
        """Make Parquet files or folders that lie elsewhere the current versions of tables, without copying them."""
        self.commit_staged([(table, _stamp(), path) for table, path in tables.items()])

    def replace_many(self, tables: dict[str, DataFrame]) -> None:
        """Replace several tables at once: all are written first, then one commit record file
        makes every new version current together, so readers never see a mix of old and new
        tables from one load."""
        self.commit_staged([self.stage(table, df) for table, df in tables.items()])

    def append(
        self,
        table: str,
        df: DataFrame,
        partition_by: tuple[str, ...] = (),
        segment: str | None = None,
    ) -> str:
        """Add ``df`` as a new segment of the current version of ``table``.

        With a ``segment`` name the append happens at most once: if that segment is already
        committed to the current version nothing is written (a replayed micro-batch, say).
        Each attempt writes to its own folder, so a stopped attempt never blocks a retry.
        """
        version, _ = self.current(table)
        if version is None:
            raise FileNotFoundError(f"table {table!r} has no committed version to append to")
        if segment is not None and self.has_segment(table, segment):
            return ""
        name = segment or _stamp()
        path = f"{self.root}/{table}/v-{version}/{SEGMENT}={name}-{uuid.uuid4().hex[:8]}"
        self._write(df, path, partition_by)
        self._commit(table, version, name, path, "append")
        return path

    def stage_append(
        self, table: str, df: DataFrame, segment: str, partition_by: tuple[str, ...] = ()
    ) -> tuple[str, str, str, str, str]:
        """Write ``df`` as a segment that is not yet visible; returns its record for ``commit_appends``."""
        version, _ = self.current(table)
        if version is None:
            raise FileNotFoundError(f"table {table!r} has no committed version to append to")
        path = f"{self.root}/{table}/v-{version}/{SEGMENT}={segment}-{uuid.uuid4().hex[:8]}"
        self._write(df, path, partition_by)
        return table, version, segment, path, "append"

    def commit_appends(
        self, appended: list[tuple[str, str, str, str, str]], staged: Sequence[tuple[str, str, str]] = ()
    ) -> None:
        """Make staged segments, and whole staged versions of other tables, current together."""
        self._commit_records(appended + [(table, version, "0", path, "replace") for table, version, path in staged])

    def append_together(self, parts: dict[str, tuple[DataFrame, tuple[str, ...]]], segment: str) -> None:
        """Append one segment to several tables; all are written first and one record commits them."""
        self.commit_appends([self.stage_append(table, df, segment, by) for table, (df, by) in parts.items()])

    def has_segment(self, table: str, segment: str) -> bool:
        version, _ = self.current(table)
        return any(
            r["table"] == table and r["version"] == version and r["segment"] == segment
            for r in self._commits()
        )

    def read(self, table: str, schema: T.StructType | None = None) -> DataFrame:
        """The current version of ``table``; an error if it was never committed."""
        version, paths = self.current(table)
        if not paths:
            raise FileNotFoundError(f"table {table!r} has no committed version under {self.root}")
        base = f"{self.root}/{table}/v-{version}"
        segments = [p for p in paths if p.startswith(f"{base}/{SEGMENT}=")]
        reader = lambda: self.spark.read.schema(schema) if schema is not None else self.spark.read
        parts = [reader().option("basePath", base).parquet(*segments).drop(SEGMENT)] if segments else []
        for path in sorted(set(paths) - set(segments)):  # adopted files
            parts.append(reader().parquet(path))
        table_df = parts[0]
        for part in parts[1:]:
            table_df = table_df.unionByName(part)
        return table_df


def with_month(df: DataFrame, date_col: str, name: str) -> DataFrame:
    """Add the first day of ``date_col``'s month as ``name`` (a partition column)."""
    return df.withColumn(name, F.trunc(F.col(date_col), "month"))
