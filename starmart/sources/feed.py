"""Parse raw delivery-feed lines into 27-column staging rows.

A delivery file holds comma-separated records in the staging layout. A
field may be enclosed in double quotes, with ``""`` standing for a quote
inside it; a quoted field ends at the next lone quote, which must be
followed by a comma or the line end.

A line is unreadable (``quoting``) when a quote is never closed, text
follows a closing quote, or an unquoted field contains a quote; or
(``field_too_long``) when a field exceeds 255 UTF-8 bytes. Unreadable lines
go to the rejects and the load goes on. Line 1 of each file (the header) and
lines empty after removing a final carriage return are skipped; a header
repeated inside a file is an ordinary row.

The whole parse is JVM-side: one anchored regex decides whether the line is
well formed, ``regexp_extract_all`` cuts it into fields, and column
expressions unquote them, so lines stream through whole-stage code
generation with no Python and no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from starmart.schemas import STAGING_COLUMNS

MAX_FIELD_BYTES = 255

# One field: quoted ("" escapes a quote; possessive so bad lines fail fast) or bare.
_FIELD = r'(?:"(?:[^"]|"")*+"|[^",]*+)'
WELL_FORMED = rf"^{_FIELD}(?:,{_FIELD})*+$"
# Each field preceded by a comma, once a leading comma is added to the line.
_FIELD_AFTER_COMMA = r',("(?:[^"]|"")*+"|[^",]*+)'


def _line_text() -> Column:
    return F.regexp_replace(F.col("line"), r"\r\z", "")


def parse_lines(lines: DataFrame, keep: Sequence[Column | str] = ()) -> DataFrame:
    """Every data line with its fields parsed and a reject reason.

    Input columns: line_id, file_name, line_no, line. Output: line_id,
    file_name, line_no, raw_line, ``_fields`` (all fields, unquoted, empty
    as NULL) and ``reason`` (NULL for readable lines), and the ``keep`` columns.
    """
    text = _line_text()
    data = lines.where((F.col("line_no") > 1) & (text != ""))
    well_formed = text.rlike(WELL_FORMED)
    raw_fields = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_FIELD_AFTER_COMMA), 1)
    fields = F.transform(
        raw_fields,
        lambda f: F.nullif(
            F.when(f.startswith('"'), F.regexp_replace(F.substring(f, 2, 1 << 30), '"$', "")).otherwise(f),
            F.lit(""),
        ),
    )
    fields = F.transform(fields, lambda f: F.when(f.isNotNull(), F.regexp_replace(f, '""', '"')))
    parsed = data.select(
        "line_id",
        "file_name",
        "line_no",
        F.col("line").alias("raw_line"),
        well_formed.alias("_ok"),
        F.when(well_formed, fields).alias("_fields"),
        *keep,
    )
    too_long = F.exists(F.col("_fields"), lambda f: F.octet_length(f) > MAX_FIELD_BYTES)
    reason = F.when(~F.col("_ok"), F.lit("quoting")).when(too_long, F.lit("field_too_long"))
    return parsed.withColumn("reason", reason).drop("_ok")


def staging_rows(parsed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Readable lines as line_id, file_name, line_no and the 27 staging columns (and the ``keep`` columns)."""
    ok = parsed.where(F.col("reason").isNull())
    return ok.select(
        "line_id",
        "file_name",
        "line_no",
        *[F.get(F.col("_fields"), i).alias(c) for i, c in enumerate(STAGING_COLUMNS)],
        *keep,
    )


def reject_rows(parsed: DataFrame) -> DataFrame:
    """Unreadable lines as line_id, file_name, line_no, raw_line, reason."""
    return parsed.where(F.col("reason").isNotNull()).select(
        "line_id", "file_name", "line_no", "raw_line", "reason"
    )


# Reference SQL (DuckDB dialect) for the parse, over the ``extract_lines`` table.
_SQL_FIELD = r'(?:"(?:[^"]|"")*"|[^",]*)'
PARSED_LINES_SQL = rf"""
WITH l AS (
  SELECT line_id, file_name, line_no, line AS raw_line, regexp_replace(line, '\r$', '') AS t
  FROM extract_lines
),
d AS (SELECT * FROM l WHERE line_no > 1 AND t <> ''),
p AS (
  SELECT *, regexp_full_match(t, '{_SQL_FIELD}(?:,{_SQL_FIELD})*') AS ok,
         list_transform(regexp_extract_all(',' || t, ',("(?:[^"]|"")*"|[^",]*)', 1),
                        lambda f: nullif(CASE WHEN starts_with(f, '"')
                                         THEN replace(f[2:length(f) - 1], '""', '"') ELSE f END, '')) AS fields
  FROM d
),
r AS (
  SELECT *, CASE WHEN NOT ok THEN 'quoting'
                 WHEN list_bool_or(list_transform(fields, lambda f: coalesce(strlen(f) > 255, false)))
                 THEN 'field_too_long' END AS reason
  FROM p
)
"""


def field_sql(column: str) -> str:
    """A staging column of the parsed lines ``r``."""
    return f"fields[{STAGING_COLUMNS.index(column) + 1}]"


EXTRACT_CSV_INGEST_SQL = PARSED_LINES_SQL + "SELECT line_id, file_name, line_no, " + ", ".join(
    f"{field_sql(c)} AS {c}" for c in STAGING_COLUMNS
) + " FROM r WHERE reason IS NULL ORDER BY line_id"
EXTRACT_CSV_REJECTS_SQL = PARSED_LINES_SQL + (
    "SELECT line_id, file_name, line_no, raw_line, reason FROM r WHERE reason IS NOT NULL ORDER BY line_id"
)


def read_feed_files(spark, path: str, received_at=None) -> DataFrame:
    """Delivery files under ``path`` as lines: line_id, file_name, line_no, line, received_at.

    Files are read with the text source, split across tasks like any large
    input. Line numbers come from each split's position inside its file:
    every split is stored with its rows' positions, splits are counted, and a
    running sum over a file's split counts (one row per split) gives each
    split its first line number. No file is ever read by a single task.
    ``received_at`` defaults to the file's modification time.
    """
    from starmart.sources.tables import materialize

    raw = spark.read.format("text").load(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("_mtime"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_pos"),
    )
    # Stored with their positions, so re-reading cannot re-split the files differently.
    lines = materialize(raw, "feed_lines")
    splits = lines.groupBy("_path", "_start").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_base"))
    before = Window.partitionBy("_path").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.withColumn("_first", F.coalesce(F.sum("_n").over(before), F.lit(0)) + 1)
    numbered = lines.join(F.broadcast(offsets.select("_path", "_start", "_base", "_first")), ["_path", "_start"])
    line_no = (F.col("_first") + F.col("_pos") - F.col("_base")).cast("int")
    stamp = F.col("_mtime") if received_at is None else F.lit(received_at)
    return numbered.select(
        F.xxhash64("_path", line_no).alias("line_id"),
        "file_name",
        line_no.alias("line_no"),
        "line",
        stamp.cast("timestamp_ntz").alias("received_at"),
    )
