"""Monthly CSV exports: validate raw lines, keep the newest export, load the rows.

Exports arrive as raw text lines (`line_id, export_id, file_path,
exported_at, line_no, line`). A file can be exported again; only the newest
export of each file counts (greatest `exported_at`, ties to the greater
`export_id`), so an older export is replaced, never added.

Line 1 of an export is its header. A data line is valid when it has exactly
seven CSV fields, an ISO date naming a real day, and plain decimal amount and
cashback that fit DECIMAL(12,2) after rounding half away from zero to cents.
Invalid lines are quarantined with the first rule they break.

Everything is column expressions over the lines, so parsing runs inside
whole-stage code generation and scales with the number of lines. The newest
export per file is found from a per-export aggregate (one row per export),
which is frozen and broadcast when a count proves it small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.functions import csv_fields as C
from ledgerlens.operators.joins import broadcast_if_small
from ledgerlens.schema import LEDGER_COLUMNS
from ledgerlens.sources.catalog import write_ledger_table
from ledgerlens.session import freeze

# Largest number of exports whose winners list is broadcast to the lines.
MAX_BROADCAST_EXPORTS = 2_000_000

QUARANTINE_DDL = "line_id BIGINT, export_id BIGINT, file_path STRING, line_no INT, line STRING, reason STRING"

REASONS = ("empty", "field_count", "bad_date", "bad_amount", "bad_cashback")


def latest_exports(lines: DataFrame) -> DataFrame:
    """(file_path, export_id) of the newest export of every file.

    Lines are first reduced to one row per export (partial aggregation keeps
    one row per export and task), then to one row per file.
    """
    exports = lines.groupBy("export_id").agg(
        F.first("file_path").alias("file_path"), F.max("exported_at").alias("exported_at")
    )
    newest = exports.groupBy("file_path").agg(
        F.max(F.struct("exported_at", "export_id")).alias("_w")
    )
    return newest.select("file_path", F.col("_w.export_id").alias("export_id"))


def newest_export_lines(lines: DataFrame) -> DataFrame:
    """The lines that belong to the newest export of their file."""
    winners = broadcast_if_small(freeze(latest_exports(lines)), MAX_BROADCAST_EXPORTS)
    return lines.join(winners.select("export_id"), "export_id", "left_semi")


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Data lines (line_no > 1) with their parsed fields and first failed rule.

    Adds the seven ledger columns (NULL where a rule fails) and `reason`,
    NULL for a valid line.

    A line is split once. Its parsed values come out of a one-row `inline`
    generator, which the optimizer does not see through: a later filter on
    `reason` stays above it instead of being rewritten into a copy of the
    whole split-and-parse expression per reference, so every regular
    expression runs once per line and each stage compiles to small code.
    """
    data = lines.where(F.col("line_no") > 1)
    staged = data.withColumn("_text", C.drop_trailing_cr(F.col("line")))
    staged = staged.withColumn("_raw", C.split_fields(F.col("_text")))
    staged = staged.withColumn("_f", C.field_texts(F.col("_raw")))

    def field(i: int) -> Column:
        return F.try_element_at(F.col("_f"), F.lit(i + 1))

    values = F.struct(
        F.size("_raw").alias("_n"),
        C.is_iso_date(field(0)).alias("_date_ok"),
        C.parse_date(field(0)).alias("date"),
        field(1).alias("category"),
        field(2).alias("payment_mode"),
        field(3).alias("description"),
        C.parse_money(F.coalesce(field(4), F.lit(""))).alias("amount_paid"),
        C.parse_money(F.coalesce(field(5), F.lit(""))).alias("cashback"),
        field(6).alias("month"),
    )
    parsed = staged.select(*lines.columns, "_text", F.inline(F.array(values)))
    reason = (
        F.when(F.col("_text") == "", F.lit("empty"))
        .when(F.col("_n") != 7, F.lit("field_count"))
        .when(~F.col("_date_ok"), F.lit("bad_date"))
        .when(F.col("amount_paid").isNull(), F.lit("bad_amount"))
        .when(F.col("cashback").isNull(), F.lit("bad_cashback"))
    )
    return parsed.select(*lines.columns, *LEDGER_COLUMNS, reason.alias("reason"))


def valid_rows(parsed: DataFrame) -> DataFrame:
    """Ledger rows (seven columns plus line_id) of the valid parsed lines."""
    return parsed.where(F.col("reason").isNull()).select(*LEDGER_COLUMNS, "line_id")


def load_csv_exports(lines: DataFrame) -> DataFrame:
    """Ledger rows of the valid data lines of every file's newest export."""
    return valid_rows(parsed_lines(newest_export_lines(lines)))


_SQL_PARSED = r"""
WITH w AS (
  SELECT file_path, arg_max(export_id, (exported_at, export_id)) AS export_id
  FROM (SELECT DISTINCT file_path, export_id, exported_at FROM expense_exports) GROUP BY file_path
), l AS (
  SELECT e.line_id, e.export_id, e.file_path, e.line_no, e.line,
         regexp_replace(e.line, '\r$', '') AS t
  FROM expense_exports e JOIN w USING (export_id) WHERE e.line_no > 1
), f AS (
  SELECT *,
         list_transform(regexp_extract_all(',' || t, ',("(?:[^"]|"")*"|[^,]*)', 1),
           lambda x: CASE WHEN regexp_full_match(x, '"(?:[^"]|"")*"')
                     THEN replace(x[2:length(x) - 1], '""', '"') ELSE x END) AS v
  FROM l
), p AS (
  SELECT *,
    CASE WHEN regexp_full_match(v[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(v[1], '%Y-%m-%d') END AS d,
    CASE WHEN regexp_full_match(v[5], '-?[0-9]+(\.[0-9]+)?')
         THEN TRY_CAST(round(CAST(regexp_extract(v[5], '^(-?[0-9]+)', 1) || '.' ||
              rpad(left(regexp_extract(v[5], '\.([0-9]+)$', 1), 3), 3, '0') AS DECIMAL(38,3)), 2) AS DECIMAL(12,2)) END AS a,
    CASE WHEN regexp_full_match(v[6], '-?[0-9]+(\.[0-9]+)?')
         THEN TRY_CAST(round(CAST(regexp_extract(v[6], '^(-?[0-9]+)', 1) || '.' ||
              rpad(left(regexp_extract(v[6], '\.([0-9]+)$', 1), 3), 3, '0') AS DECIMAL(38,3)), 2) AS DECIMAL(12,2)) END AS c
  FROM f
), r AS (
  SELECT *, CASE WHEN t = '' THEN 'empty' WHEN len(v) <> 7 THEN 'field_count'
                 WHEN d IS NULL THEN 'bad_date' WHEN a IS NULL THEN 'bad_amount'
                 WHEN c IS NULL THEN 'bad_cashback' END AS reason
  FROM p
)
"""

LOAD_CSV_EXPORTS_SQL = _SQL_PARSED + """
SELECT CAST(d AS DATE) AS date, nullif(v[2], '') AS category, nullif(v[3], '') AS payment_mode,
       nullif(v[4], '') AS description, a AS amount_paid, c AS cashback, nullif(v[7], '') AS month,
       line_id
FROM r WHERE reason IS NULL
"""

QUARANTINE_EXPORT_LINES_SQL = _SQL_PARSED + """
SELECT line_id, export_id, file_path, line_no, line, reason FROM r WHERE reason IS NOT NULL
"""


def quarantine_export_lines(lines: DataFrame) -> DataFrame:
    """Invalid data lines of every file's newest export, with the first rule broken."""
    parsed = parsed_lines(newest_export_lines(lines))
    return parsed.where(F.col("reason").isNotNull()).select(
        "line_id", "export_id", "file_path", "line_no", "line", "reason"
    )


def quarantine_summary(lines: DataFrame) -> DataFrame:
    """Per file of the newest exports and broken rule: how many lines, and the first one.

    A compact data-quality report for whoever fixes the exporting system:
    one row per (file_path, reason), with the line count and the smallest
    line number, largest count first.
    """
    bad = quarantine_export_lines(lines)
    return (
        bad.groupBy("file_path", "reason")
        .agg(F.count(F.lit(1)).alias("line_count"), F.min("line_no").alias("first_line_no"))
        .orderBy(F.col("line_count").desc(), "file_path", "reason")
    )


QUARANTINE_SUMMARY_SQL = _SQL_PARSED + """
SELECT file_path, reason, count(*) AS line_count, min(line_no) AS first_line_no
FROM r WHERE reason IS NOT NULL
GROUP BY file_path, reason
ORDER BY line_count DESC, file_path, reason
"""


def export_history(lines: DataFrame) -> DataFrame:
    """Every export of every file, oldest first, with what each replacement changed.

    Columns: file_path, export_id, exported_at, export_number (1 for the
    file's first export, by exported_at then export_id), valid_rows,
    quarantined_lines, row_change (valid rows minus those of the file's
    previous export; NULL for the first) and is_current (the newest export,
    whose rows are the loaded ones).

    All lines are parsed once and reduced to one row per export by partial
    aggregation; the window per file then sees one row per export.
    """
    exports = lines.groupBy("export_id").agg(
        F.first("file_path").alias("file_path"), F.max("exported_at").alias("exported_at")
    )
    counts = parsed_lines(lines).groupBy("export_id").agg(
        F.count_if(F.col("reason").isNull()).alias("valid_rows"),
        F.count_if(F.col("reason").isNotNull()).alias("quarantined_lines"),
    )
    per_export = exports.join(counts, "export_id", "left").select(
        "file_path",
        "export_id",
        "exported_at",
        F.coalesce(F.col("valid_rows"), F.lit(0)).alias("valid_rows"),
        F.coalesce(F.col("quarantined_lines"), F.lit(0)).alias("quarantined_lines"),
    )
    order = Window.partitionBy("file_path").orderBy("exported_at", "export_id")
    newest_first = Window.partitionBy("file_path").orderBy(F.col("exported_at").desc(), F.col("export_id").desc())
    return (
        per_export.withColumn("export_number", F.row_number().over(order))
        .withColumn("row_change", F.col("valid_rows") - F.lag("valid_rows").over(order))
        .withColumn("is_current", F.row_number().over(newest_first) == 1)
        .select(
            "file_path", "export_id", "exported_at", "export_number",
            "valid_rows", "quarantined_lines", "row_change", "is_current",
        )
        .orderBy("file_path", "export_number")
    )


_SQL_PARSED_ALL = _SQL_PARSED.replace(
    "FROM expense_exports e JOIN w USING (export_id) WHERE", "FROM expense_exports e WHERE"
)
assert _SQL_PARSED_ALL != _SQL_PARSED

EXPORT_HISTORY_SQL = _SQL_PARSED_ALL + """
, x AS (SELECT export_id, any_value(file_path) AS file_path, max(exported_at) AS exported_at
        FROM expense_exports GROUP BY export_id),
c AS (SELECT export_id, count(*) FILTER (WHERE reason IS NULL) AS valid_rows,
             count(*) FILTER (WHERE reason IS NOT NULL) AS quarantined_lines FROM r GROUP BY export_id),
e AS (SELECT x.file_path, x.export_id, x.exported_at, coalesce(c.valid_rows, 0) AS valid_rows,
             coalesce(c.quarantined_lines, 0) AS quarantined_lines
      FROM x LEFT JOIN c USING (export_id))
SELECT file_path, export_id, exported_at,
       row_number() OVER (PARTITION BY file_path ORDER BY exported_at, export_id) AS export_number,
       valid_rows, quarantined_lines,
       valid_rows - lag(valid_rows) OVER (PARTITION BY file_path ORDER BY exported_at, export_id) AS row_change,
       row_number() OVER (PARTITION BY file_path ORDER BY exported_at DESC, export_id DESC) = 1 AS is_current
FROM e ORDER BY file_path, export_number
"""


def load_exports_into_table(
    lines: DataFrame,
    table: str,
    database: str | None = None,
    location: str | None = None,
    database_location: str | None = None,
) -> DataFrame:
    """Make the newest exports' valid rows, with their line_id, the content of a table partitioned by year_month.

    `lines` holds all export lines so far. The table is replaced as a whole, so a rerun or a
    restart after a failure ends with the same rows, none twice, and a month that only a replaced
    export had is gone. Invalid lines of the same exports become the content of `<table>_quarantine` beside it,
    each with the first rule that it breaks; returns that table.
    """
    spark = lines.sparkSession
    parsed = parsed_lines(newest_export_lines(lines))
    name = write_ledger_table(
        valid_rows(parsed), table, mode="replace", database=database, location=location,
        database_location=database_location,
    )
    quarantine = f"{name[:-1]}_quarantine`"
    where = f" LOCATION '{location.rstrip('/')}_quarantine'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {quarantine} ({QUARANTINE_DDL}) USING parquet{where}")
    bad = parsed.where(F.col("reason").isNotNull())
    bad.select("line_id", "export_id", "file_path", "line_no", "line", "reason").write.insertInto(quarantine, overwrite=True)
    return spark.table(quarantine)
