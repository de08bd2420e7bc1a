"""Save the seven export datasets as CSV folders for spreadsheet users.

Each dataset is written as header-first CSV with every value quoted and
``""`` for a quote inside a value, one folder per dataset, replacing any
previous export. The result lists each dataset with the number of rows
read back from its folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from starmart.plans import reports
from starmart.plans.reports import EXPORTS
from starmart.plans.star import Star

# NULL is written as \N and empty text as ""; values keep their spaces and line breaks.
CSV_OPTIONS = {
    "header": "true", "quoteAll": "true", "escape": '"', "multiLine": "true", "nullValue": "\\N", "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def _texts(df: DataFrame, change) -> DataFrame:
    """``df`` with text that starts with a backslash changed."""
    texts = {c: F.col(c) for c, kind in df.dtypes if kind == "string"}
    return df.withColumns({name: F.when(c.startswith("\\"), change(c)).otherwise(c) for name, c in texts.items()}) if texts else df


def write_csv(df: DataFrame, path: str) -> None:
    # Such text gets one more backslash, so the text \N is not taken for NULL.
    df = _texts(df, lambda text: F.concat(F.lit("\\"), text))
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    return _texts(spark.read.options(**CSV_OPTIONS).schema(schema).csv(path), lambda text: F.substring(text, 2, 1 << 30))


def export_reports(star: Star, target: str) -> DataFrame:
    spark = star.facts.sparkSession
    counts = []
    for name, build in EXPORTS.items():
        df = build(star)
        path = f"{target}/{name}"
        # A single file per dataset: these reports have at most one row per month or group.
        write_csv(df.coalesce(1), path)
        counts.append((name, read_csv(spark, path, df.schema).count()))
    return spark.createDataFrame(counts, "dataset string, row_count bigint").select(
        "dataset", F.col("row_count").cast("long")
    )


# Reference SQL (DuckDB dialect): rows per saved dataset.
REPORT_EXPORT_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS dataset, (SELECT count(*) FROM ({sql}))::BIGINT AS row_count"
    for name, sql in [
        ("category_performance", reports.EXPORT_CATEGORY_PERFORMANCE_SQL),
        ("regional_performance", reports.EXPORT_REGIONAL_PERFORMANCE_SQL),
        ("monthly_trend", reports.EXPORT_MONTHLY_TREND_SQL),
        ("customer_segments", reports.EXPORT_CUSTOMER_SEGMENTS_SQL),
        ("quarterly_performance", reports.EXPORT_QUARTERLY_PERFORMANCE_SQL),
        ("top_products", reports.EXPORT_TOP_PRODUCTS_SQL),
        ("top_customers", reports.EXPORT_TOP_CUSTOMERS_SQL),
    ]
)
