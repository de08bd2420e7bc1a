"""Order lines delivered more than once, which the warehouse keeps and counts each time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from starmart.plans.load import classify
from starmart.plans.star import CLASSIFIED_SQL
from starmart.schemas import STAGING_COLUMNS


def repeated_line_audit(extract: DataFrame) -> DataFrame:
    """Per extract file: loaded lines, repeats of lines of this and of other files, and the sales they count twice.

    Copies agree in every delivered column. The one extracted first is the
    original. Copies are counted per file before they are compared, so a line
    repeated very often costs one row per file.
    """
    # A digest of the whole line keeps its text out of the shuffles; lines that do not load have none.
    line = F.when(F.col("outcome") == "loaded", F.sha2(F.to_json(F.struct(*STAGING_COLUMNS)), 256))
    counted = classify(extract).groupBy(line.alias("_line"), "extracted_at", "extract_file").agg(
        F.count("*").alias("_n"), F.max("v_sales").alias("_sales")
    )
    loaded = F.col("_line").isNotNull()
    original = F.min(F.struct("extracted_at", "extract_file")).over(Window.partitionBy("_line"))
    marked = counted.withColumn("_first", original).withColumns({
        "_own": F.struct("extracted_at", "extract_file") == F.col("_first"),
        "_same": F.col("extract_file") == F.col("_first.extract_file"),
    }).withColumn("_repeats", F.when(loaded, F.col("_n") - F.col("_own").cast("int")).otherwise(0))
    return marked.groupBy("extract_file").agg(
        F.sum(F.when(loaded, F.col("_n")).otherwise(0)).alias("loaded_lines"),
        F.sum(F.when(F.col("_same"), F.col("_repeats")).otherwise(0)).alias("repeats_same_file"),
        F.sum(F.when(~F.col("_same"), F.col("_repeats")).otherwise(0)).alias("repeats_other_file"),
        F.coalesce(F.sum(F.when(loaded, F.col("_repeats") * F.col("_sales"))), F.lit(0)).cast("decimal(20,2)").alias("overstated_sales"),
    ).orderBy("extract_file")


REPEATED_LINE_AUDIT_SQL = "WITH " + CLASSIFIED_SQL.strip() + f""",
copies AS (
  SELECT extract_file, v_sales, row_number() OVER w AS n, first_value(extract_file) OVER w AS origin
  FROM classified WHERE outcome = 'loaded'
  WINDOW w AS (PARTITION BY {", ".join(STAGING_COLUMNS)} ORDER BY extracted_at, extract_file)
)
SELECT f.extract_file, count(c.n) AS loaded_lines, count(*) FILTER (WHERE n > 1 AND origin = f.extract_file) AS repeats_same_file,
       count(*) FILTER (WHERE n > 1 AND origin <> f.extract_file) AS repeats_other_file,
       coalesce(sum(v_sales) FILTER (WHERE n > 1), 0)::DECIMAL(20,2) AS overstated_sales
FROM (SELECT DISTINCT extract_file FROM order_extract) f LEFT JOIN copies c ON c.extract_file = f.extract_file
GROUP BY f.extract_file
"""
