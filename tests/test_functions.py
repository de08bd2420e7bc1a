"""Division, rounding and conversion helpers on their edge cases."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from starmart.functions.numeric import div0, percent, ratio, rounded
from starmart.functions.parsing import date_key, to_date_mdy, to_decimal


def test_guarded_division(spark):
    df = spark.createDataFrame(
        [(Decimal("1.00"), Decimal("3.00")), (Decimal("5.00"), Decimal("0.00")), (None, Decimal("2.00")),
         (Decimal("1.00"), None)],
        "n decimal(10,2), d decimal(10,2)",
    )
    got = df.select(
        rounded(ratio(F.col("n"), F.col("d")), 2).alias("r"),
        rounded(div0(F.col("n"), F.col("d")), 2).alias("z"),
        rounded(percent(F.col("n"), F.col("d")), 2).alias("p"),
    ).collect()
    assert [tuple(r) for r in got] == [
        (Decimal("0.33"), Decimal("0.33"), Decimal("33.33")),
        (None, Decimal("0.00"), None),  # zero divisor: NULL in reports, 0 in measures
        (None, None, None),  # missing numerator stays missing
        (None, Decimal("0.00"), None),
    ]


def test_rounding_is_half_away_from_zero(spark):
    df = spark.createDataFrame([(Decimal("0.125"),), (Decimal("-0.125"),), (Decimal("2.675"),)], "v decimal(10,3)")
    assert [r.x for r in df.select(rounded(F.col("v"), 2).alias("x")).collect()] == [
        Decimal("0.13"), Decimal("-0.13"), Decimal("2.68"),
    ]


def test_strict_conversion(spark):
    # Made-up field text, including the damaged forms delivered files contain.
    texts = ["12.5", "-0", ".5", "5.", "1,204.50", "n/a", "12.5.1", "1e5", " 12", "+3", "123456789.99", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(to_decimal(F.col("t"), 10, 2).alias("v")).collect()]
    assert got == [Decimal("12.50"), Decimal("0.00"), Decimal("0.50"), Decimal("5.00"),
                   None, None, None, None, None, None, None, None]
    dates = ["8/5/2013", "08/05/2013", "2/29/2012", "2/30/2012", "13/1/2013", "2012-03-05", "1/1/20111", "0/12/2011"]
    ddf = spark.createDataFrame([(t,) for t in dates], "t string")
    keys = [r.k for r in ddf.select(date_key(to_date_mdy(F.col("t"))).alias("k")).collect()]
    assert keys == [20130805, 20130805, 20120229, None, None, None, None, None]
