"""Feed files: scanning delivered CSVs, the delivery manifest and parsing.

A feed line arrives with every cell as text.  :func:`parse_feed_lines` maps
the nine feed headers to canonical names and types, turning missing-value
tokens and unparsable values into nulls, all with built-in expressions.
"""

from __future__ import annotations

import csv
import io
import re
import sys
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelmetrics import schema as S
from panelmetrics.functions import exprs as X

PARSED_COLUMNS = ["file_name", "line_no", *S.FEED_COLUMNS.values()]


class MissingColumnsError(ValueError):
    """Raised when a feed lacks one of the required columns."""


def required_columns(df: DataFrame, names=S.REQUIRED_HEADERS) -> DataFrame:
    """Fail, naming the absent ones, unless all ``names`` are columns of ``df``.

    Extra columns are allowed.  The check reads only the schema, so it runs
    before any job starts.
    """
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise MissingColumnsError(f"feed lacks required columns: {', '.join(missing)}")
    return df


def parse_feed_lines(lines: DataFrame) -> DataFrame:
    """Typed feed lines: one row per input row, repeats included.

    Dates must be real ``YYYY-MM-DD`` days; counts must be an optional minus
    and digits, optionally followed by ``.0…``, and fit in 32 bits; other
    cells keep their exact text.  Missing-value tokens become null.
    ``file_name`` and ``line_no`` pass through.
    """
    required_columns(lines)
    return lines.select(*typed_cells())


def typed_cells() -> list[Column]:
    """The columns of :func:`parse_feed_lines`, the same for all feed lines."""
    h = {v: k for k, v in S.FEED_COLUMNS.items()}
    cols = [F.col("file_name"), F.col("line_no").cast("long").alias("line_no")]
    cols.append(X.parse_iso_date(F.col(h["report_date"])).alias("report_date"))
    for name in ("county_fips", "county_name", "state_name"):
        cols.append(X.missing_to_null(F.col(h[name])).alias(name))
    for name in S.COUNT_COLUMNS:
        cols.append(X.parse_count(F.col(h[name])).alias(name))
    cols.append(X.missing_to_null(F.col(h["data_source"])).alias("data_source"))
    return cols


def _csv_records(spark: SparkSession, paths) -> DataFrame:
    """``file_name``, ``line_no`` and ``record`` of each record in CSV files.

    Files are read in splits, so a split can begin inside a quoted cell.  Each
    split counts its records for both cases.  A running sum over the splits of
    a file (one row per split) then tells which case holds, and the number of
    its first record.  Only records with line breaks are put together again.
    """
    split, blank = Window.partitionBy("file_name", "_block"), F.col("value").isin("", "\r")
    text = spark.read.option("lineSep", "\n").text(paths).select(
        "value",
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
        F.regexp_count("value", F.lit('"')).alias("_quotes"),
    )
    so_far = split.orderBy("_row").rowsBetween(Window.unboundedPreceding, 0)
    lines = text.withColumn("_inside", (F.sum("_quotes").over(so_far) - F.col("_quotes")) % 2)
    for case in (0, 1):
        starts = ((F.col("_inside") == case) & ~blank).cast("long")
        lines = lines.withColumn(f"_starts{case}", starts).withColumn(f"_number{case}", F.sum(starts).over(so_far))

    earlier = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = lines.groupBy("file_name", "_block").agg(*(F.sum(c).alias(c) for c in ("_quotes", "_starts0", "_starts1")))
    splits = splits.withColumn("_case", F.coalesce(F.sum("_quotes").over(earlier), F.lit(0)) % 2)
    records = F.when(F.col("_case") == 0, F.col("_starts0")).otherwise(F.col("_starts1"))
    splits = splits.select("file_name", "_block", "_case", F.coalesce(F.sum(records).over(earlier), F.lit(0)).alias("_first"))

    within = F.when(F.col("_case") == 0, F.col("_number0")).otherwise(F.col("_number1"))
    inside = F.col("_inside") != F.col("_case")
    placed = lines.join(splits, ["file_name", "_block"]).where(inside | ~blank).select(
        "file_name", (F.col("_first") + within).alias("line_no"), "_block", "_row", "value", (inside | (F.col("_quotes") % 2 == 1)).alias("_part")
    )
    parts = F.array_sort(F.collect_list(F.struct("_block", "_row", "value")))
    joined = placed.where("_part").groupBy("file_name", "line_no").agg(F.array_join(F.transform(parts, lambda p: p["value"]), "\n").alias("value"))
    every = placed.where("not _part").select("file_name", "line_no", "value").unionByName(joined)
    return every.select("file_name", "line_no", F.regexp_replace("value", "\r$", "").alias("record"))


def csv_scan(spark: SparkSession, paths, sep: str = ",") -> DataFrame:
    """Scan headered feed CSVs by path, binding each file's cells by its own header.

    Files name their columns in different orders, and Spark's CSV reader binds
    every file by the first header's positions.  So records are found first
    and their cells taken at the places that their file's header gives.  Quoted
    cells may hold separators, doubled quotes and line breaks, and large files
    are still read by many tasks.  Lines end with LF or CRLF; quotes stand
    around whole cells only.

    Output: ``file_name`` (the path), ``line_no`` (the record's position, the
    header being 1; empty lines don't count) and the required feed columns as
    text, null for an empty cell and where the header lacks the column.
    """
    records = _csv_records(spark, paths)
    options = {"sep": sep, "escape": '"', "multiLine": "true", "maxCharsPerColumn": "-1"}

    def with_cells(rows: DataFrame, width: int, name: str) -> DataFrame:
        # The row is a column of its own: else each of its cells parses the record again.
        row = F.from_csv("record", F.lit(", ".join(f"c{i} string" for i in range(width))), options)
        cells = F.array(*(F.col(f"_row.c{i}") for i in range(width)))
        return rows.withColumn("_row", row).withColumn(name, cells).drop("_row", "record")

    headers = records.where("line_no = 1")
    width = headers.agg(F.max(F.regexp_count("record", F.lit(re.escape(sep))))).first()[0] or 0
    names = with_cells(headers, width + 1, "_names").drop("line_no")
    bound = with_cells(records.where("line_no > 1").join(names, "file_name"), width + 1, "_cells")
    places = {h: F.array_position("_names", F.lit(h)).cast("int") for h in S.REQUIRED_HEADERS}
    return bound.select("file_name", "line_no", *(F.nullif(F.when(p > 0, F.get("_cells", p - 1)), F.lit("")).alias(h) for h, p in places.items()))


#: Records of a delivered file handed on at a time.
CSV_BATCH = 10_000


def _records(text: str | None):
    """Records of a CSV text, the header first; empty lines are skipped."""
    csv.field_size_limit(sys.maxsize)
    return filter(None, csv.reader(io.StringIO(text or "", newline="")))


def csv_lines(files: DataFrame) -> DataFrame:
    """Records of delivered files (``file_name``, ``csv_text``) with every cell
    as text, ready for :func:`parse_feed_lines`.

    Columns are found by each file's own header; one that the header lacks, or
    that a short record does not reach, is null.  Quoted cells may hold
    commas, quotes and line breaks.  ``line_no`` is the record's position, the
    header being 1.
    """
    names = ["file_name", "line_no", *S.REQUIRED_HEADERS]

    def scanned(batches):
        for batch in batches:
            for file_name, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                records = _records(text.as_py())
                header = next(records, [])
                places = [header.index(h) if h in header else sys.maxsize for h in S.REQUIRED_HEADERS]
                line_no = 2
                while rows := list(islice(records, CSV_BATCH)):
                    cells = [pa.array([r[p] if p < len(r) else None for r in rows], pa.string()) for p in places]
                    numbers = pa.array(range(line_no, line_no + len(rows)), pa.int64())
                    yield pa.RecordBatch.from_arrays([pa.array([file_name] * len(rows), pa.string()), numbers, *cells], names)
                    line_no += len(rows)

    texts = ", ".join(f"`{h}` string" for h in S.REQUIRED_HEADERS)
    return files.select("file_name", "csv_text").mapInArrow(scanned, f"file_name string, line_no bigint, {texts}")


def csv_manifest(manifest: DataFrame, files: DataFrame) -> DataFrame:
    """``manifest`` with header and size as the delivered files have them; both
    are null for a listed file that was not delivered."""

    def headed(batches):
        for batch in batches:
            headers = [",".join(next(_records(text.as_py()), [])) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(headers, pa.string())], ["file_name", "header_line"])

    headers = files.select("file_name", "csv_text").mapInArrow(headed, "file_name string, header_line string")
    sizes = files.select("file_name", F.coalesce(F.octet_length("csv_text"), F.lit(0)).cast("long").alias("byte_size"))
    return manifest.drop("header_line", "byte_size").join(headers.join(sizes, "file_name"), "file_name", "left")


def file_manifest(spark: SparkSession, paths) -> DataFrame:
    """Path, size in bytes and size in mebibytes of input files.

    Only file metadata is read (the ``content`` column is never selected).
    Fails when no input file exists.
    """
    files = spark.read.format("binaryFile").load(paths).select("path", "length")
    return files.select(
        F.col("path").alias("file_name"),
        F.col("length").alias("byte_size"),
        X.ratio(F.col("length"), F.lit(1024 * 1024), precision=12).alias("size_mb"),
    )


def feed_manifest(manifest: DataFrame, lines: DataFrame) -> DataFrame:
    """Each listed feed file with its size in MiB, whether it arrived, and its
    line count (repeated lines counted).  Listed files that never arrived are
    reported, not skipped."""
    counts = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("line_count"))
    return manifest.join(counts, "file_name", "left").select(
        "file_name",
        F.when(
            F.col("byte_size").isNotNull(),
            X.ratio(F.col("byte_size"), F.lit(1024 * 1024), precision=12),
        ).alias("size_mb"),
        F.col("byte_size").isNotNull().alias("present"),
        F.coalesce(F.col("line_count"), F.lit(0)).cast("long").alias("line_count"),
    )


def assert_some_file_present(manifest: DataFrame) -> None:
    """Fail when no listed file of a load has arrived (one-row aggregate)."""
    present = manifest.agg(F.count_if(F.col("byte_size").isNotNull()).alias("n")).first()["n"]
    if not present:
        raise FileNotFoundError("no file of this load has arrived")
