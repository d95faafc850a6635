"""Physical-plan properties the jobs rely on at scale."""

import re

from storelens.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_sales_jobs_read_only_the_columns_they_use(spark, sf_medium):
    plan = _plan(jobs.monthly_kpis(spark, sf_medium))
    scans = re.findall(r"FileScan parquet \[([^\]]*)\]", plan)
    feed = [cols for cols in scans if "feed_seq" in cols]
    assert feed and all("region_hint" not in c and "ingested_at" not in c and "revenue" not in c for c in feed)


def test_keep_first_shuffles_the_feed_once(spark, sf_medium):
    plan = _plan(jobs.clean_orders(spark, sf_medium))
    assert len(re.findall(r"Exchange hashpartitioning\(order_id", plan)) == 1
    assert "Join" not in plan and "Window" not in plan


def test_rankings_use_a_top_k(spark, sf_medium):
    assert "TakeOrderedAndProject" in _plan(jobs.top_products(spark, sf_medium))
    assert "WindowGroupLimit" in _plan(jobs.top_products_by_category(spark, sf_medium))
