"""Report-ready tables derived from KPIs, forecasts and anomaly flags.

These shape small results (months, segments, seven forecast days, flagged
days, at-risk items) for display. They run on aggregated inputs; nothing
here touches order lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.money import round_half_even
from storelens.operators.kpis import risk_status, stock_margin


def peak_month(monthly: DataFrame) -> DataFrame:
    """The month with the most revenue; the earliest month wins a tie."""
    return monthly.orderBy(F.desc("revenue"), F.asc("month")).limit(1).select("month", "revenue")


def latest_month(monthly: DataFrame) -> DataFrame:
    """The most recent month with sales: revenue, orders and growth."""
    return monthly.orderBy(F.desc("month")).limit(1).select("month", "revenue", "orders", "mom_growth_pct")


def growth_text(col: str = "mom_growth_pct"):
    """Growth as signed text with one decimal ('+3.1%'), or 'not available'.

    The value is first rounded half to even to one decimal, so the printed
    digit never depends on the formatter's own tie rule. The sign is that of
    the unrounded value, so a small decline prints as '-0.0%'.
    """
    rounded = round_half_even(F.col(col), 1)
    sign = F.when(F.col(col) < 0, F.lit("-")).otherwise(F.lit("+"))
    text = F.concat(sign, F.format_string("%.1f", F.abs(rounded)), F.lit("%"))
    return F.when(F.col(col).isNull(), F.lit("not available")).otherwise(text)


def executive_summary(monthly: DataFrame, anomalies: DataFrame, forecast: DataFrame) -> DataFrame:
    """One business-summary row; no row when there are no months.

    Peak and latest month come from the monthly KPIs, the anomaly count from
    the flagged days and the forecast total from the seven-day forecast. The
    three inputs are each reduced to one row and combined by a keyed join.
    """
    ranked = monthly.select(
        "month",
        "revenue",
        "orders",
        "mom_growth_pct",
        F.row_number().over(Window.orderBy(F.desc("revenue"), F.asc("month"))).alias("_peak_rank"),
        F.row_number().over(Window.orderBy(F.desc("month"))).alias("_latest_rank"),
    )
    peak = ranked.filter(F.col("_peak_rank") == 1).select(
        F.lit(1).alias("_k"), F.col("month").alias("peak_month"), F.col("revenue").alias("peak_revenue")
    )
    latest = ranked.filter(F.col("_latest_rank") == 1).select(
        F.lit(1).alias("_k"),
        F.col("month").alias("latest_month"),
        F.col("revenue").alias("latest_revenue"),
        F.col("orders").alias("latest_orders"),
        growth_text().alias("growth_text"),
    )
    flagged = anomalies.agg(F.count_if(F.col("anomaly")).alias("anomaly_count")).select(
        F.lit(1).alias("_k"), F.col("anomaly_count").cast("long").alias("anomaly_count")
    )
    total = forecast.agg(F.sum("forecast_revenue").alias("forecast_total")).select(
        F.lit(1).alias("_k"), F.coalesce(F.col("forecast_total"), F.lit(0.0)).cast("double").alias("forecast_total")
    )
    return (
        peak.join(latest, "_k")
        .join(flagged, "_k")
        .join(total, "_k")
        .select(
            "peak_month",
            "peak_revenue",
            "latest_month",
            "latest_revenue",
            F.col("latest_orders").cast("long").alias("latest_orders"),
            "growth_text",
            "anomaly_count",
            "forecast_total",
        )
    )


def revenue_mix(segments: DataFrame) -> DataFrame:
    """Each segment's share of total completed revenue (NULL when the total is 0).

    Runs on one row per segment.
    """
    total = F.sum("revenue").over(Window.partitionBy())
    share = F.when(total != 0, F.col("revenue") / total)
    return segments.select("segment", "revenue", share.cast("double").alias("share"))


def forecast_table(forecast: DataFrame) -> DataFrame:
    """The forecast for display: ISO date text and values rounded to cents."""
    return forecast.orderBy("date").select(
        F.date_format("date", "yyyy-MM-dd").alias("date"),
        round_half_even(F.col("forecast_revenue"), 2).alias("forecast_revenue"),
    )


def recent_anomalies(anomalies: DataFrame, count: int = 20) -> DataFrame:
    """The latest ``count`` flagged days, shown oldest first with ISO date text."""
    latest = anomalies.filter(F.col("anomaly")).orderBy(F.desc("date")).limit(int(count))
    return latest.orderBy("date").select(
        F.date_format("date", "yyyy-MM-dd").alias("date"), "revenue", "anomaly", "anomaly_score"
    )


def at_risk_inventory(stock: DataFrame, count: int = 20) -> DataFrame:
    """The ``count`` at-risk items with the smallest stock margin, ties by product id."""
    labelled = stock.withColumn("risk_status", risk_status()).filter(F.col("risk_status") == "At Risk")
    return (
        labelled.orderBy(stock_margin().asc(), F.asc("product_id"))
        .limit(int(count))
        .select("product_name", "current_stock", "reorder_point", "lead_time_days", "risk_status")
    )
