"""How reported sales grew as later extract files arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from starmart.functions.numeric import cents, exact_ratio, resum
from starmart.functions.parsing import month_label
from starmart.plans.star import CLASSIFIED_SQL, Star, exact_ratio_sql


def sales_restatement(star: Star, extract: DataFrame) -> DataFrame:
    """Per order month and extract file: the lines that the file added, and the month's sales as known after it.

    Files follow one another by the time they were extracted, then by name. A
    month starts with the first file that has lines of it and goes on to the
    last file of all, so a month is final where ``pct_of_final`` stays at 100.
    """
    # One row per file, and one per month and file.
    order = Window.orderBy("_at", "extract_file")
    files = extract.groupBy("extract_file").agg(F.min("extracted_at").alias("_at")).select("extract_file", F.row_number().over(order).alias("_n"))
    added = star.facts.groupBy(month_label(F.col("order_date")).alias("month"), "extract_file").agg(
        F.count("*").alias("added_lines"), F.sum("sales").alias("_s")
    )
    begun = added.join(files, "extract_file").groupBy("month").agg(F.min("_n").alias("_first"))
    spine = begun.join(F.broadcast(files), F.col("_n") >= F.col("_first")).select("month", "extract_file", "_n")
    month = Window.partitionBy("month")
    known = spine.join(added, ["month", "extract_file"], "left").select(
        "month", "extract_file", "_n", F.coalesce("added_lines", F.lit(0)).alias("added_lines"),
        F.coalesce(F.sum("_s").over(month.orderBy("_n")), F.lit(0)).cast("decimal(20,2)").alias("known_sales"),
        F.coalesce(F.sum("_s").over(month), F.lit(0)).cast("decimal(20,2)").alias("_final"),
    )
    return known.orderBy("month", "_n").select(
        "month", "extract_file", "added_lines", "known_sales", exact_ratio(cents(F.col("known_sales")) * 100, cents(F.col("_final")), 2).alias("pct_of_final")
    )


SALES_RESTATEMENT_SQL = "WITH " + CLASSIFIED_SQL.strip() + f""",
files AS (SELECT extract_file, row_number() OVER (ORDER BY min(extracted_at), extract_file) AS n FROM order_extract GROUP BY extract_file),
loaded AS (SELECT strftime(od, '%Y-%m') AS month, extract_file, n, v_sales FROM classified JOIN files USING (extract_file) WHERE outcome = 'loaded'),
spine AS (SELECT m.month, f.extract_file, f.n FROM (SELECT month, min(n) AS first FROM loaded GROUP BY month) m JOIN files f ON f.n >= m.first),
t AS (
  SELECT month, extract_file, (SELECT count(*) FROM loaded l WHERE l.month = s.month AND l.n = s.n) AS added,
         (SELECT coalesce(sum(v_sales), 0) FROM loaded l WHERE l.month = s.month AND l.n <= s.n) AS known,
         (SELECT coalesce(sum(v_sales), 0) FROM loaded l WHERE l.month = s.month) AS final
  FROM spine s
)
SELECT month, extract_file, added::BIGINT AS added_lines, known::DECIMAL(20,2) AS known_sales,
       ({exact_ratio_sql('known * 100', 'final', 2)})::DECIMAL(12,2) AS pct_of_final
FROM t
"""
