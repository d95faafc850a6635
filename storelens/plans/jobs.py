"""Runnable jobs over a folder of raw tables.

Every job takes a Spark session and the folder holding the four raw tables
(``order_feed``, ``customer_master``, ``product_catalog``, ``stock_snapshot``
as Parquet or CSV) and returns a DataFrame. Jobs that write (published tables,
exports, saved models, streaming checkpoints and sinks, incremental state)
keep their files in a workspace under the session's checkpoint folder,
one per input folder, so repeated runs over the same input find their state.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.money import cents_to_money, to_cents
from storelens.operators import anomaly, cleaning, feed_quality, forecast, generate, kpis, reports, sales_analysis, timeseries
from storelens.plans import etl
from storelens.plans.incremental import IncrementalOrderLoad
from storelens.session import checkpoint_root, full_path, ship_package, stage_table
from storelens.sources.published import TableStore, read_published_orders
from storelens.sources.raw import input_files, raw_table_path, raw_table_paths, read_raw
from storelens.streaming import orders as streaming

# Version of the on-disk layout of job state; state written by another layout
# version lives in a different folder and is never read.
STATE_LAYOUT = "v4"

# Parameters of the parameterised reports.
TOP_PRODUCTS_LIMIT = 10
HISTORY_CUSTOMER_ID = 10000001
RANGE_START, RANGE_END = "2025-03-01", "2025-04-01"


def workspace(spark: SparkSession, base_dir: str, *parts: str) -> str:
    """A folder for one input folder's written state, under the checkpoint root."""
    digest = hashlib.sha1(full_path(spark, base_dir).encode("utf-8")).hexdigest()[:12]
    return "/".join([checkpoint_root(spark), "storelens", STATE_LAYOUT, digest, *parts])


def prepare(spark: SparkSession) -> None:
    """Make this package importable by workers."""
    ship_package(spark)


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    prepare(spark)
    return read_raw(spark, raw_table_path(spark, base_dir, name), name)


def _feed(spark, base_dir):
    return _table(spark, base_dir, "order_feed")


def _customers(spark, base_dir):
    return _table(spark, base_dir, "customer_master")


def _catalog(spark, base_dir):
    return _table(spark, base_dir, "product_catalog")


def _stock(spark, base_dir):
    return _table(spark, base_dir, "stock_snapshot")


def _clean(spark, base_dir):
    return cleaning.clean_orders(_feed(spark, base_dir))


def _sales(spark, base_dir):
    """Clean orders with only the columns sales figures use, so scans stay narrow."""
    return cleaning.clean_orders(_feed(spark, base_dir), keep=("status",))


def _raw(spark, base_dir) -> etl.RawTables:
    return etl.RawTables(
        _feed(spark, base_dir), _customers(spark, base_dir), _catalog(spark, base_dir), _stock(spark, base_dir)
    )


def _store(spark, base_dir) -> TableStore:
    return TableStore(spark, workspace(spark, base_dir, "published"))


def _model_store(spark, base_dir, name: str = "daily_revenue_forecaster") -> str:
    return workspace(spark, base_dir, "models", name)


# ---------------------------------------------------------------- cleaning


def clean_orders(spark, base_dir):
    return _clean(spark, base_dir)


def typed_order_scan(spark, base_dir):
    return cleaning.typed_order_scan(_feed(spark, base_dir))


def coerce_dates(spark, base_dir):
    return cleaning.coerce_dates(_feed(spark, base_dir))


def coerce_numerics(spark, base_dir):
    return cleaning.coerce_numerics(_feed(spark, base_dir))


def dedup_keep_first(spark, base_dir):
    return cleaning.dedup_keep_first(_feed(spark, base_dir))


def drop_missing_keys(spark, base_dir):
    return cleaning.drop_missing_keys(_feed(spark, base_dir))


def filter_positive(spark, base_dir):
    return cleaning.filter_positive(_feed(spark, base_dir))


def derive_revenue(spark, base_dir):
    return cleaning.derive_revenue(_feed(spark, base_dir))


def clean_customers(spark, base_dir):
    return cleaning.clean_customers(_customers(spark, base_dir))


def order_rejects(spark, base_dir):
    """Rejected feed records, written to a quarantine table and read back."""
    path = workspace(spark, base_dir, "quarantine", "order_rejects")
    cleaning.order_rejects(_feed(spark, base_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def order_corrections(spark, base_dir):
    return feed_quality.order_corrections(_feed(spark, base_dir))


def feed_quality_alerts(spark, base_dir):
    return feed_quality.feed_quality_alerts(_feed(spark, base_dir))


def orphan_orders(spark, base_dir):
    return cleaning.orphan_orders(_sales(spark, base_dir), _catalog(spark, base_dir), _customers(spark, base_dir))


# ---------------------------------------------------------------- KPIs


def monthly_kpis(spark, base_dir):
    return kpis.monthly_kpis(_sales(spark, base_dir))


def monthly_kpis_approx(spark, base_dir):
    return kpis.monthly_kpis_approx(_sales(spark, base_dir))


def mom_growth(spark, base_dir):
    return kpis.mom_growth(_sales(spark, base_dir))


def top_products(spark, base_dir):
    return kpis.top_products(_sales(spark, base_dir), _catalog(spark, base_dir), TOP_PRODUCTS_LIMIT)


def top_products_by_category(spark, base_dir):
    return kpis.top_products_by_category(_sales(spark, base_dir), _catalog(spark, base_dir))


def customer_segments(spark, base_dir):
    return kpis.customer_segments(_sales(spark, base_dir), _customers(spark, base_dir))


def customer_revenue(spark, base_dir):
    return kpis.customer_revenue(_sales(spark, base_dir), _customers(spark, base_dir))


def inventory_risk(spark, base_dir):
    return kpis.inventory_risk(_stock(spark, base_dir))


def reorder_plan(spark, base_dir):
    # Units per product and day are read twice: for the last day, and for the days up to it.
    units = stage_table(kpis.daily_units(_sales(spark, base_dir)), "daily-units")
    return kpis.reorder_plan(units, _stock(spark, base_dir))


def inventory_risk_by_category(spark, base_dir):
    return kpis.inventory_risk_by_category(_stock(spark, base_dir), _catalog(spark, base_dir))


def headline_metrics(spark, base_dir):
    return kpis.headline_metrics(_sales(spark, base_dir))


def data_quality_summary(spark, base_dir):
    return kpis.data_quality_summary(
        _customers(spark, base_dir), _catalog(spark, base_dir), _sales(spark, base_dir), _stock(spark, base_dir)
    )


def category_monthly_kpis(spark, base_dir):
    return kpis.category_monthly_kpis(_sales(spark, base_dir), _catalog(spark, base_dir))


def region_monthly_kpis(spark, base_dir):
    return kpis.region_monthly_kpis(_sales(spark, base_dir), _customers(spark, base_dir))


def status_mix_monthly(spark, base_dir):
    return kpis.status_mix_monthly(_sales(spark, base_dir))


def repeat_purchase_rate(spark, base_dir):
    return kpis.repeat_purchase_rate(_sales(spark, base_dir), _customers(spark, base_dir))


def customer_cohort_retention(spark, base_dir):
    return kpis.customer_cohort_retention(_sales(spark, base_dir), _customers(spark, base_dir))


def customer_lifetime_value(spark, base_dir):
    return kpis.customer_lifetime_value(_sales(spark, base_dir), _customers(spark, base_dir))


def category_revenue_mix(spark, base_dir):
    return kpis.category_revenue_mix(_sales(spark, base_dir), _catalog(spark, base_dir))


def bought_together(spark, base_dir):
    # Read three times: for pairs of products, and for how many bought each product and by each customer.
    buyers = stage_table(sales_analysis.product_buyers(_sales(spark, base_dir), _catalog(spark, base_dir)), "product-buyers")
    return sales_analysis.bought_together(buyers)


def product_recommendations(spark, base_dir):
    buyers = stage_table(sales_analysis.product_buyers(_sales(spark, base_dir), _catalog(spark, base_dir)), "product-buyers")
    return sales_analysis.product_recommendations(buyers, sales_analysis.bought_together(buyers))


def sales_cube(spark, base_dir):
    return sales_analysis.sales_cube(_sales(spark, base_dir), _customers(spark, base_dir), _catalog(spark, base_dir))


def profit_bridge(spark, base_dir):
    return sales_analysis.profit_bridge(_sales(spark, base_dir), _catalog(spark, base_dir))


def revenue_restatements(spark, base_dir):
    orders = cleaning.clean_orders(_feed(spark, base_dir), keep=("status", "ingested_at"))
    return sales_analysis.revenue_restatements(orders)


# ---------------------------------------------------------------- series


def _with_category(spark, base_dir):
    return _sales(spark, base_dir).join(_catalog(spark, base_dir).select("product_id", "category"), "product_id")


def daily_revenue(spark, base_dir):
    return timeseries.daily_revenue(_sales(spark, base_dir)).orderBy("date")


def daily_series(spark, base_dir):
    return timeseries.daily_series(_sales(spark, base_dir)).orderBy("date")


def lag_calendar_features(spark, base_dir):
    return timeseries.lag_calendar_features(timeseries.daily_series(_sales(spark, base_dir)))


def chronological_split(spark, base_dir):
    return timeseries.chronological_split(_series(spark, base_dir))


def category_daily_series(spark, base_dir):
    return timeseries.daily_series(_with_category(spark, base_dir), ("category",))


def product_daily_series(spark, base_dir):
    return timeseries.daily_series(_sales(spark, base_dir), ("product_id",), with_units=True)


def category_lag_features(spark, base_dir):
    series = timeseries.daily_series(_with_category(spark, base_dir), ("category",))
    return timeseries.keyed_split_features(series, ("category",))


def product_lag_features(spark, base_dir):
    series = timeseries.daily_series(_sales(spark, base_dir), ("product_id",))
    return timeseries.keyed_split_features(series, ("product_id",))


def seasonal_naive_metrics(spark, base_dir):
    """Holdout error of predicting each test day by the same weekday a week earlier."""
    split = timeseries.chronological_split(_series(spark, base_dir))
    test = split.filter(F.col("split") == "test").withColumn("prediction", F.col("lag_7"))
    metrics = forecast.regression_metrics(test)
    return metrics.select(F.col("rows").alias("test_rows"), "mae", "rmse", "r2")


# ---------------------------------------------------------------- anomalies


def _series(spark, base_dir):
    return etl.shared_daily_series(_sales(spark, base_dir))


def detect_anomalies(spark, base_dir):
    return anomaly.detect_anomalies(_series(spark, base_dir))


def category_anomalies(spark, base_dir):
    series = timeseries.daily_series(_with_category(spark, base_dir), ("category",))
    return anomaly.detect_anomalies(series, ("category",))


def product_anomalies(spark, base_dir):
    series = timeseries.daily_series(_sales(spark, base_dir), ("product_id",))
    return anomaly.detect_anomalies(series, ("product_id",))


def recent_anomalies(spark, base_dir):
    return reports.recent_anomalies(anomaly.detect_anomalies(_series(spark, base_dir)))


def anomaly_drivers(spark, base_dir):
    # Revenue per product and day gives both the series to judge and the products behind its unusual days.
    product_days = stage_table(timeseries.daily_revenue(_sales(spark, base_dir), ("product_id",)), "product-days")
    total = product_days.groupBy("date").agg(cents_to_money(F.sum(to_cents(F.col("revenue")))).alias("revenue"))
    days = stage_table(anomaly.detect_anomalies(timeseries.fill_daily_gaps(total)), "judged-days")
    return sales_analysis.anomaly_drivers(days, product_days)


# ---------------------------------------------------------------- forecasting


def train_forecaster(spark, base_dir):
    """Always fit, save with metadata, and report split sizes and holdout error."""
    series = _series(spark, base_dir)
    trained = forecast.train_forecaster(timeseries.chronological_split(series))
    forecast.save_forecaster(trained, _model_store(spark, base_dir))
    return trained.metadata.select("training_rows", "test_rows", "mae", "rmse", "r2")


def _saved_forecaster(spark, base_dir):
    series = _series(spark, base_dir)
    model, metadata = forecast.load_or_train(
        spark, _model_store(spark, base_dir), lambda: timeseries.chronological_split(series)
    )
    return model, metadata, series


def model_store(spark, base_dir):
    _, metadata, _ = _saved_forecaster(spark, base_dir)
    return metadata


def forecast_model_metrics(spark, base_dir):
    _, metadata, _ = _saved_forecaster(spark, base_dir)
    return metadata.select("mae", "rmse", "r2")


def holdout_predictions(spark, base_dir):
    model, _, series = _saved_forecaster(spark, base_dir)
    test = timeseries.chronological_split(series).filter(F.col("split") == "test")
    return forecast.predict(model, test).select("date", "revenue", "prediction").orderBy("date")


def regression_metrics(spark, base_dir):
    return forecast.regression_metrics(holdout_predictions(spark, base_dir)).select("mae", "rmse", "r2")


def forecast_next_7_days(spark, base_dir):
    model, _, series = _saved_forecaster(spark, base_dir)
    return forecast.forecast_next_days(model, series, checkpoint=True)


def forecast_backtest(spark, base_dir):
    """The seven-day forecast from every day of the test period, by a model that never saw it."""
    series = _series(spark, base_dir)
    split = timeseries.chronological_split(series)
    model = forecast.fit_forecaster(split.filter(F.col("split") == "train"))
    return forecast.backtest(model, series, split.filter(F.col("split") == "test"))


def forecast_table(spark, base_dir):
    return reports.forecast_table(forecast_next_7_days(spark, base_dir))


def _pooled_forecast(spark, base_dir, orders: DataFrame, key: str, store_name: str) -> DataFrame:
    # The keyed series feeds the split, the fit and the forecast state; it is
    # written once as a table in the shared workspace, which also cuts lineage.
    path = workspace(spark, base_dir, "series", key)
    timeseries.daily_series(orders, (key,)).write.mode("overwrite").parquet(path)
    series = spark.read.parquet(path)
    features = timeseries.keyed_split_features(series, (key,))
    trained = forecast.train_forecaster(features.drop(key))
    forecast.save_forecaster(trained, _model_store(spark, base_dir, store_name))
    return forecast.forecast_recursive(trained.model, series, (key,), checkpoint=True)


def category_forecast(spark, base_dir):
    return _pooled_forecast(spark, base_dir, _with_category(spark, base_dir), "category", "category_forecaster")


def product_forecast(spark, base_dir):
    return _pooled_forecast(spark, base_dir, _sales(spark, base_dir), "product_id", "product_forecaster")


# ---------------------------------------------------------------- reports


def peak_month(spark, base_dir):
    return reports.peak_month(kpis.monthly_kpis(_sales(spark, base_dir)))


def latest_month(spark, base_dir):
    return reports.latest_month(kpis.monthly_kpis(_sales(spark, base_dir)))


def revenue_mix(spark, base_dir):
    return reports.revenue_mix(kpis.customer_segments(_sales(spark, base_dir), _customers(spark, base_dir)))


def at_risk_inventory(spark, base_dir):
    return reports.at_risk_inventory(_stock(spark, base_dir))


def executive_summary(spark, base_dir):
    model, _, series = _saved_forecaster(spark, base_dir)
    monthly = kpis.monthly_kpis(_sales(spark, base_dir))
    anomalies = anomaly.detect_anomalies(series)
    upcoming = forecast.forecast_next_days(model, series, checkpoint=True)
    return reports.executive_summary(monthly, anomalies, upcoming)


# ---------------------------------------------------------------- generation


def generate_orders(spark, base_dir):
    return generate.generate_orders(_catalog(spark, base_dir))


def generate_inventory(spark, base_dir):
    return generate.generate_inventory(_catalog(spark, base_dir))


def inject_noise(spark, base_dir):
    # The input is read twice (all rows, and the seeded pick), so it is cleaned
    # once and written.
    return generate.inject_noise(stage_table(_clean(spark, base_dir), "clean-orders"))


# ---------------------------------------------------------------- loads and publishing


# Table beside the published ones that tells which input files they were made from.
INPUT_FILES = "input_files"


def _load(spark, base_dir, load) -> DataFrame:
    """Run a job that publishes the raw tables, and note the input files it began with."""
    store = _store(spark, base_dir)
    files = spark.createDataFrame(input_files(spark, base_dir).collect(), "files long, bytes long, changed timestamp")
    result = load(store, _raw(spark, base_dir))
    store.publish(INPUT_FILES, files)
    return result


def publish_tables(spark, base_dir):
    return _load(spark, base_dir, etl.publish_tables)


def load_raw_csv(spark, base_dir):
    """Clean and publish the tables of a folder of raw CSV files; returns the published orders."""
    publish_tables(spark, base_dir)
    return read_published_orders(_store(spark, base_dir))


def run_etl(spark, base_dir):
    export = workspace(spark, base_dir, "exports", "orders_clean")
    return _load(spark, base_dir, lambda store, raw: etl.run_etl(store, raw, export))


def export_clean_orders(spark, base_dir):
    return etl.export_clean_orders(spark, _clean(spark, base_dir), workspace(spark, base_dir, "exports", "orders_clean"))


def _published(spark, base_dir) -> TableStore:
    """The published tables, published again if the input files have changed since."""
    store = _store(spark, base_dir)
    if not store.exists(INPUT_FILES) or store.read(INPUT_FILES).collect() != input_files(spark, base_dir).collect():
        publish_tables(spark, base_dir)
    return store


def customer_order_history(spark, base_dir):
    return etl.customer_order_history(_published(spark, base_dir), HISTORY_CUSTOMER_ID)


def orders_in_date_range(spark, base_dir):
    return etl.orders_in_date_range(_published(spark, base_dir), RANGE_START, RANGE_END)


def refresh_and_retrain(spark, base_dir):
    export, model = workspace(spark, base_dir, "exports", "orders_clean"), _model_store(spark, base_dir)
    return _load(spark, base_dir, lambda store, raw: etl.refresh_and_retrain(store, raw, export, model))


def first_run(spark, base_dir, **sizes: int):
    """Generate raw CSV tables in the folder if it has no orders, then load, publish and train; rows per table."""
    prepare(spark)
    store, export = _store(spark, base_dir), workspace(spark, base_dir, "exports", "orders_clean")
    etl.run_pipeline(spark, base_dir, store, export, _model_store(spark, base_dir), **sizes)
    return etl.published_counts(store)


def dashboard_refresh(spark, base_dir):
    store = _published(spark, base_dir)
    reports_store = TableStore(spark, workspace(spark, base_dir, "reports"))
    return etl.dashboard_refresh(store, reports_store, _model_store(spark, base_dir))


def incremental_order_load(spark, base_dir):
    """Merge every pending delivery day of the feed into the published orders, and return these."""
    store = _store(spark, base_dir)
    IncrementalOrderLoad(store).apply(_feed(spark, base_dir))
    return read_published_orders(store)


# ---------------------------------------------------------------- streaming


def _stream_paths(spark, base_dir):
    root = workspace(spark, base_dir, "stream")
    return f"{root}/clean", f"{root}/checkpoints"


def stream_clean_orders(spark, base_dir):
    state, checkpoints = _stream_paths(spark, base_dir)
    feed = streaming.read_feed_stream(spark, raw_table_paths(base_dir)["order_feed"])
    streaming.start_clean_orders(feed, state, f"{checkpoints}/clean").awaitTermination()
    return streaming.read_clean_sink(spark, state)


def stream_daily_revenue(spark, base_dir):
    state, checkpoints = _stream_paths(spark, base_dir)
    stream_clean_orders(spark, base_dir)
    result = f"{state}_daily_revenue"
    streaming.start_daily_revenue(streaming.read_clean_stream(spark, state), result, f"{checkpoints}/daily").awaitTermination()
    return streaming.read_daily_revenue(spark, result)


def stream_monthly_kpis(spark, base_dir):
    state, checkpoints = _stream_paths(spark, base_dir)
    stream_clean_orders(spark, base_dir)
    result = f"{state}_monthly_kpis"
    for query in streaming.start_monthly_kpis(streaming.read_clean_stream(spark, state), result, f"{checkpoints}/monthly"):
        query.awaitTermination()
    return streaming.read_monthly_kpis(spark, result)


