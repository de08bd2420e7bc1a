"""Physical plans: JVM-only expressions, pruned scans, broadcast dimensions."""

from __future__ import annotations

import pytest

from starmart import jobs
from starmart.plans import incremental, product_insights
from starmart.plans.star import star_for
from starmart.sources.extract import read_table

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")

PLANNED = [
    "overall_metrics", "sales_by_category", "sales_by_region", "sales_by_segment", "chart_monthly_trend",
    "export_top_products", "export_top_customers", "category_scorecard", "monthly_time_intelligence",
    "measure_product_rank", "executive_summary", "fact_sales", "fact_quarantine", "check_column_limits",
    "check_unique", "duplicate_products", "extract_csv_rejects", "approx_monthly_customer_count",
]


def plan_of(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", PLANNED)
def test_no_python_in_plan(spark, sf0001, capsys, name):
    text = plan_of(getattr(jobs, name)(spark, sf0001), capsys)
    assert not any(op in text for op in PYTHON_OPERATORS), name


def test_report_prunes_columns_and_broadcasts(spark, sf0001, capsys):
    text = plan_of(jobs.sales_by_category(spark, sf0001), capsys)
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text
    fact_scan = [line for line in text.splitlines() if "ReadSchema" in line and "sales" in line]
    assert fact_scan and all("order_id" not in line and "ship_date" not in line for line in fact_scan)


def test_partial_aggregation_before_shuffle(spark, sf0001, capsys):
    text = plan_of(jobs.sales_by_segment(spark, sf0001), capsys)
    head = text.split("\n\n")[0]
    # A partial HashAggregate sits below the first Exchange of the fact side.
    assert head.index("HashAggregate") < head.rindex("Exchange")


def test_cube_levels_do_not_multiply_customers(spark, sf0001):
    star = star_for(spark, sf0001)
    plan = product_insights.dashboard_cube(star)._jdf.queryExecution().optimizedPlan().toString()
    expands = [line for line in plan.splitlines() if "Expand" in line]
    assert expands and not any(star.customer_column in line for line in expands)


def test_feed_deliveries_parse_without_a_join(spark, sf0001):
    lines = read_table(spark, sf0001, "extract_lines")
    assert "Join" not in incremental.feed_deliveries(lines)._jdf.queryExecution().optimizedPlan().toString()


def test_one_pass_numbers_all_new_members_together(spark, sf0001, tmp_path, monkeypatch):
    numbered, assign = [], incremental.assign_keys
    monkeypatch.setattr(incremental, "assign_keys", lambda *given, **named: numbered.append(1) or assign(*given, **named))
    load = incremental.IncrementalLoad(spark, str(tmp_path))
    load.run(read_table(spark, sf0001, "order_extract"), files_per_step=10_000)
    assert len(numbered) == 1
    for name, (_, _, key) in incremental.DIMENSIONS.items():
        keys = sorted(r[0] for r in load.dimension(name).select(key).collect())
        assert keys == list(range(1, len(keys) + 1))
