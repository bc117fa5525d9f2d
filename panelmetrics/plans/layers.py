"""Stored layers: month-partitioned Parquet tables under one root folder.

``raw``, ``staging`` and ``analytics`` each hold tables laid out as
``{root}/{layer}/{table}/version=.../report_month=YYYY-MM-DD/``.  Parquet tables
have no MERGE or DELETE, so an upsert joins the touched months and writes them
anew, as a new version, beside the stored ones.  A small file then names the
version that each month is read from.  That file appears as a whole or not at
all, so a write of many months takes effect as one unit: a run that stops
before it leaves the old table as it was, and readers never see half a write.
Untouched months are never rewritten.  Replaced versions stay on disk, where
``read(..., at=...)`` finds them, until the operator of the store removes them.

Months are the unit of every rewrite.  The set of touched months has one row
per calendar month, so it stays tiny whatever the data volume (the whole
``DateType`` range is under 120,000 months) and is safe to broadcast.
"""

from __future__ import annotations

import datetime as _dt
import json
import logging
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, nullcontext

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelmetrics import schema as S
from panelmetrics.functions import exprs as X
from panelmetrics.session import shared_dir

log = logging.getLogger(__name__)

LAYERS = ("raw", "staging", "analytics")
# Folder name of the partition whose month is null.
NULL_MONTH = "__HIVE_DEFAULT_PARTITION__"
# Month files that a task may have open at once; with more, it sorts its rows.
OPEN_MONTHS = 128


class ConcurrentWriteError(RuntimeError):
    """Another run changed the table while this one was writing."""


def raw_partition_month(date_col) -> "F.Column":
    """Raw partition of a date: its month inside 2020-01..2026-12, else null
    (the catch-all partition)."""
    return F.when(
        date_col.between(F.lit(S.RAW_PARTITION_FIRST), F.lit(S.RAW_PARTITION_LAST)),
        X.month_start(date_col),
    )


def with_partition(df: DataFrame, layer: str, table: str) -> DataFrame:
    """Add ``report_month`` computed from the table's date column."""
    _, _, date_col = S.STORED_TABLES[(layer, table)]
    if layer == "raw":
        month = raw_partition_month(F.col(date_col))
    else:
        month = X.month_start(F.col(date_col))
    return df.withColumn(S.PARTITION_COLUMN, month)


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Within it, a task keeps a file open for each month instead of sorting its
    rows by month first, which spills where a task reads many rows."""
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, OPEN_MONTHS)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


class LayerStore:
    """The three layers of one deployment, rooted at a shared folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.declared = False

    # ---------------------------------------------------------- locations

    def path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def schema(self, layer: str, table: str) -> T.StructType:
        schema, _, _ = S.STORED_TABLES[(layer, table)]
        return T.StructType(list(schema.fields) + [T.StructField(S.PARTITION_COLUMN, T.DateType())])

    def _file_system(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _exists(self, path: str) -> bool:
        p, fs = self._file_system(path)
        return fs.exists(p)

    def _names(self, path: str) -> list[str]:
        """Names of the entries of a folder (none if it is absent)."""
        p, fs = self._file_system(path)
        return sorted(s.getPath().getName() for s in fs.listStatus(p)) if fs.exists(p) else []

    # ---------------------------------------------------------- versions

    def snapshot(self, layer: str, table: str) -> int:
        """Number of the table's latest write, 0 before the first one."""
        return max((int(n) for n in self._names(f"{self.path(layer, table)}/_snapshots") if n.isdigit()), default=0)

    def _folders(self, layer: str, table: str, at: int) -> dict[str, str]:
        """Month -> version folder that holds it, after write number ``at``."""
        if not at:
            return {}
        p, fs = self._file_system(f"{self.path(layer, table)}/_snapshots/{at:010d}")
        stream = fs.open(p)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def _commit(self, layer: str, table: str, at: int, folders: dict[str, str]) -> None:
        """Make ``folders`` the table's content, unless someone else wrote
        number ``at`` first.  The rename never replaces a file."""
        top = f"{self.path(layer, table)}/_snapshots"
        draft, fs = self._file_system(f"{top}/.{uuid.uuid4().hex}")
        out = fs.create(draft, False)
        try:
            out.write(bytearray(json.dumps(folders, sort_keys=True).encode()))
        finally:
            out.close()
        sc = self.spark.sparkContext
        hadoop = sc._jvm.org.apache.hadoop.fs
        files = hadoop.FileContext.getFileContext(fs.getUri(), sc._jsc.hadoopConfiguration())
        try:
            files.rename(fs.makeQualified(draft), fs.makeQualified(hadoop.Path(f"{top}/{at:010d}")), sc._gateway.new_array(getattr(hadoop, "Options$Rename"), 0))
        except Py4JJavaError as error:
            if "FileAlreadyExists" in str(error.java_exception):
                raise ConcurrentWriteError(f"{layer}.{table} was changed by another run") from error
            raise
        if self.declared:
            self._register(layer, table)

    # ---------------------------------------------------------- catalog

    def declare(self) -> None:
        """Idempotently declare the namespaces and the five tables.

        Existing tables and their data are left untouched, wherever they lie;
        no table is ever dropped.
        """
        for layer in LAYERS:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}`")
        for (layer, table) in S.TABLES:
            name = f"`{layer}`.`{table}`"
            location = self.path(layer, table)
            cols = ", ".join(
                f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema(layer, table).fields
            )
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet "
                f"PARTITIONED BY ({S.PARTITION_COLUMN}) LOCATION '{location}'"
            )
        self.declared = True
        for (layer, table) in S.TABLES:
            self._register(layer, table)

    def _register(self, layer: str, table: str) -> None:
        """Point the catalog's month partitions at the folders in use.  Tables
        that the catalog has elsewhere are left alone."""
        declared = self._location(layer, table) if (layer, table) in S.TABLES else None
        if (declared or "").rstrip("/").split(":", 1)[-1] != self.path(layer, table).split(":", 1)[-1]:
            return
        name = f"`{layer}`.`{table}`"
        known = {r[0].split("=", 1)[1] for r in self.spark.sql(f"SHOW PARTITIONS {name}").collect()}
        folders = self._folders(layer, table, self.snapshot(layer, table))
        for month in known - set(folders):
            self.spark.sql(f"ALTER TABLE {name} DROP PARTITION ({self._month_spec(month)})")
        for month, version in folders.items():
            spec, place = self._month_spec(month), self._folder(layer, table, month, version)
            self.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS PARTITION ({spec}) LOCATION '{place}'")
            self.spark.sql(f"ALTER TABLE {name} PARTITION ({spec}) SET LOCATION '{place}'")

    @staticmethod
    def _month_spec(month: str) -> str:
        return f"{S.PARTITION_COLUMN}=" + ("null" if month == NULL_MONTH else f"DATE'{month}'")

    def _folder(self, layer: str, table: str, month: str, version: str) -> str:
        return f"{self.path(layer, table)}/version={version}/{S.PARTITION_COLUMN}={month}"

    def _location(self, layer: str, table: str) -> str | None:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED `{layer}`.`{table}`").where(
            F.col("col_name") == "Location"
        ).collect()
        return rows[0]["data_type"] if rows else None

    def describe(self) -> DataFrame:
        """(layer, table_name, column_name, data_type, is_partition) of every
        declared table, read from the catalog."""
        parts = []
        for (layer, table) in S.TABLES:
            cols = self.spark.sql(f"DESCRIBE TABLE `{layer}`.`{table}`")
            parts.append(
                cols.where(~F.col("col_name").startswith("#") & (F.col("col_name") != ""))
                .select(
                    F.lit(layer).alias("layer"),
                    F.lit(table).alias("table_name"),
                    F.col("col_name").alias("column_name"),
                    F.col("data_type"),
                    (F.col("col_name") == S.PARTITION_COLUMN).alias("is_partition"),
                )
                .distinct()
            )
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    # ---------------------------------------------------------- reading

    def read(self, layer: str, table: str, at: int | None = None) -> DataFrame:
        """The stored table (empty, with its schema, if nothing was written),
        as it is now or as write number ``at`` left it.  Later writes don't
        change what the returned rows are."""
        schema = self.schema(layer, table)
        folders = self._folders(layer, table, self.snapshot(layer, table) if at is None else at)
        if not folders:
            return self.spark.createDataFrame([], schema)
        paths = [self._folder(layer, table, month, version) for month, version in sorted(folders.items())]
        rows = self.spark.read.schema(schema).option("basePath", self.path(layer, table)).parquet(*paths)
        return rows.select(*schema.names)

    def read_months(self, layer: str, table: str, months: DataFrame, at: int | None = None) -> DataFrame:
        """Stored rows of the months listed in ``months`` (column report_month).

        The months, one row per calendar month, are collected and become a
        literal partition filter, so the other months' files are never read.
        """
        listed = {r[0] for r in months.select(S.PARTITION_COLUMN).distinct().collect()}
        month = F.col(S.PARTITION_COLUMN)
        wanted = month.isin(sorted(listed - {None}))
        return self.read(layer, table, at).where(wanted | month.isNull() if None in listed else wanted)

    # ---------------------------------------------------------- writing

    def write_months(self, layer: str, table: str, df: DataFrame, emptied: Iterable[_dt.date | None] = (),
                     gathered: bool = False) -> None:
        """Replace every month present in ``df`` with its rows, and leave the
        months ``emptied`` without any unless ``df`` has some; all as one unit.
        Other months are not touched.

        Rows are brought together by month first, so a month has as many files
        as its size asks for, not one from every task.  Rows that come straight
        from another table's months are ``gathered`` already: they stay where they
        are, in the order in which that table has them."""
        _, key, _ = S.STORED_TABLES[(layer, table)]
        cols = [f.name for f in self.schema(layer, table).fields]
        before = self.snapshot(layer, table)
        version = f"{before + 1:010d}-{uuid.uuid4().hex[:8]}"
        folder = f"{self.path(layer, table)}/version={version}"
        rows = df.select(*cols)
        if not gathered:
            rows = rows.hint("rebalance", F.col(S.PARTITION_COLUMN)).sortWithinPartitions(S.PARTITION_COLUMN, *key)
        with unsorted_writes(self.spark) if gathered else nullcontext():
            rows.write.partitionBy(S.PARTITION_COLUMN).option("compression", "zstd").parquet(folder)
        written = {name.split("=", 1)[1]: version for name in self._names(folder) if "=" in name}
        gone = {month.isoformat() if month else NULL_MONTH for month in emptied}
        kept = {m: v for m, v in self._folders(layer, table, before).items() if m not in gone}
        self._commit(layer, table, before + 1, kept | written)

    def replace_months(self, layer: str, table: str, df: DataFrame, months: list[_dt.date],
                       gathered: bool = False) -> None:
        """Replace the listed months with the rows of ``df`` in them; a listed
        month without rows ends up empty (as a delete-then-insert would)."""
        month_set = sorted({_dt.date(m.year, m.month, 1) for m in months})
        self.write_months(layer, table, df.where(F.col(S.PARTITION_COLUMN).isin(month_set)), month_set, gathered)

    def upsert(self, layer: str, table: str, updates: DataFrame) -> None:
        """Insert new keys and overwrite every value of matched keys; stored
        keys absent from ``updates`` survive.  Only touched months are
        rewritten.  The updates are computed once, into a checkpoint."""
        _, key, _ = S.STORED_TABLES[(layer, table)]
        shared_dir(self.spark)
        updates = updates.checkpoint()
        months = updates.select(S.PARTITION_COLUMN).distinct()
        stored = self.read_months(layer, table, months)
        merged = stored.join(updates.select(*key), list(key), "left_anti").unionByName(
            updates.select(*stored.columns)
        )
        self.write_months(layer, table, merged)


def stable_root(spark: SparkSession, data_dir: str, label: str = "layers") -> str:
    """A root below the shared folder that is the same for every run over
    ``data_dir`` (so declaring twice finds the same tables)."""
    import hashlib

    digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/{label}-{digest}"


def query_layers(store: LayerStore, sql: str, params: dict | None = None) -> DataFrame:
    """Run caller-supplied SQL over the stored layers with bound named
    parameters (``:name``); values are never spliced into the text.

    The text names the tables in braces, such as ``{raw_case_counts}`` or
    ``{analytics_state_metrics}``.  They are read by path, so no catalog entry
    is needed or changed.
    """
    frames = {f"{layer}_{table}": store.read(layer, table) for layer, table in S.TABLES}
    return store.spark.sql(sql, args=params or {}, **{n: df for n, df in frames.items() if f"{{{n}}}" in sql})
