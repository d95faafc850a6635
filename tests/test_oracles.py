"""Batch jobs against independent DuckDB SQL over the same tables."""

import math

import duckdb
import pandas as pd
import pytest

from storelens.operators import reference_sql as SQL
from storelens.plans import jobs

CASES = {
    "clean_orders": SQL.CLEAN_ORDERS_SQL,
    "typed_order_scan": SQL.TYPED_ORDER_SCAN_SQL,
    "coerce_dates": SQL.COERCE_DATES_SQL,
    "coerce_numerics": SQL.COERCE_NUMERICS_SQL,
    "dedup_keep_first": SQL.DEDUP_KEEP_FIRST_SQL,
    "drop_missing_keys": SQL.DROP_MISSING_KEYS_SQL,
    "filter_positive": SQL.FILTER_POSITIVE_SQL,
    "derive_revenue": SQL.DERIVE_REVENUE_SQL,
    "clean_customers": SQL.CLEAN_CUSTOMERS_SQL,
    "order_rejects": SQL.ORDER_REJECTS_SQL,
    "orphan_orders": SQL.ORPHAN_ORDERS_SQL,
    "monthly_kpis": SQL.MONTHLY_KPIS_SQL,
    "mom_growth": SQL.MOM_GROWTH_SQL,
    "top_products": SQL.TOP_PRODUCTS_SQL,
    "top_products_by_category": SQL.TOP_PRODUCTS_BY_CATEGORY_SQL,
    "customer_segments": SQL.CUSTOMER_SEGMENTS_SQL,
    "customer_revenue": SQL.CUSTOMER_REVENUE_SQL,
    "inventory_risk": SQL.INVENTORY_RISK_SQL,
    "inventory_risk_by_category": SQL.INVENTORY_RISK_BY_CATEGORY_SQL,
    "headline_metrics": SQL.HEADLINE_METRICS_SQL,
    "data_quality_summary": SQL.DATA_QUALITY_SUMMARY_SQL,
    "category_monthly_kpis": SQL.CATEGORY_MONTHLY_KPIS_SQL,
    "region_monthly_kpis": SQL.REGION_MONTHLY_KPIS_SQL,
    "status_mix_monthly": SQL.STATUS_MIX_MONTHLY_SQL,
    "category_revenue_mix": SQL.CATEGORY_REVENUE_MIX_SQL,
    "repeat_purchase_rate": SQL.REPEAT_PURCHASE_RATE_SQL,
    "customer_cohort_retention": SQL.CUSTOMER_COHORT_RETENTION_SQL,
    "order_corrections": SQL.ORDER_CORRECTIONS_SQL,
    "feed_quality_alerts": SQL.FEED_QUALITY_ALERTS_SQL,
    "reorder_plan": SQL.REORDER_PLAN_SQL,
    "bought_together": SQL.BOUGHT_TOGETHER_SQL,
    "product_recommendations": SQL.PRODUCT_RECOMMENDATIONS_SQL,
    "sales_cube": SQL.SALES_CUBE_SQL,
    "profit_bridge": SQL.PROFIT_BRIDGE_SQL,
    "revenue_restatements": SQL.REVENUE_RESTATEMENTS_SQL,
    "daily_revenue": SQL.DAILY_REVENUE_SQL,
    "daily_series": SQL.DAILY_SERIES_SQL,
    "lag_calendar_features": SQL.LAG_CALENDAR_FEATURES_SQL,
    "chronological_split": SQL.CHRONOLOGICAL_SPLIT_SQL,
    "seasonal_naive_metrics": SQL.SEASONAL_NAIVE_METRICS_SQL,
    "category_daily_series": SQL.CATEGORY_DAILY_SERIES_SQL,
    "product_daily_series": SQL.PRODUCT_DAILY_SERIES_SQL,
    "category_lag_features": SQL.CATEGORY_LAG_FEATURES_SQL,
    "product_lag_features": SQL.PRODUCT_LAG_FEATURES_SQL,
    "peak_month": SQL.PEAK_MONTH_SQL,
    "latest_month": SQL.LATEST_MONTH_SQL,
    "revenue_mix": SQL.REVENUE_MIX_SQL,
    "at_risk_inventory": SQL.AT_RISK_INVENTORY_SQL,
    "customer_order_history": SQL.CUSTOMER_ORDER_HISTORY_SQL,
    "orders_in_date_range": SQL.ORDERS_IN_DATE_RANGE_SQL,
    "publish_tables": SQL.PUBLISHED_MONTHS_SQL,
    "run_etl": SQL.RUN_ETL_SQL,
    "export_clean_orders": SQL.CLEAN_ORDERS_SQL,
    "incremental_order_load": SQL.CLEAN_ORDERS_SQL,
}


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if hasattr(value, "isoformat"):
        return pd.Timestamp(value).isoformat()
    return value


def _sorted(records):
    return sorted((tuple(_norm(v) for v in r) for r in records), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    folder = f"{data_root}/{request.param}"
    con = duckdb.connect()
    for name in ("order_feed", "customer_master", "product_catalog", "stock_snapshot"):
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    return folder, con


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, tables, name):
    folder, con = tables
    got = _sorted(getattr(jobs, name)(spark, folder).collect())
    expected = _sorted(con.sql(CASES[name]).fetchall())
    assert got == expected
