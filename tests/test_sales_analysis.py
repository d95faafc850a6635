"""Analyses of completed orders on small made-up tables."""

from __future__ import annotations

import random
from datetime import date, timedelta
from storelens.plans import jobs

from .conftest import rows

ORDERS = "order_id long, customer_id long, product_id long, order_date timestamp_ntz, quantity double, revenue double, status string"


def most_shuffled_rows(plan) -> int:
    """The most rows that one shuffle of an executed plan has written."""
    kind = plan.getClass().getSimpleName()
    if kind == "AdaptiveSparkPlanExec":
        return most_shuffled_rows(plan.executedPlan())
    if kind.endswith("QueryStageExec"):
        return most_shuffled_rows(plan.plan())
    written, children = plan.metrics().get("shuffleRecordsWritten"), plan.children()
    below = [most_shuffled_rows(children.apply(i)) for i in range(children.size())]
    return max([written.get().value() if written.isDefined() else 0, *below])


def test_drivers_add_up_to_the_anomalous_days(spark, sf_small):
    anomalous = {r.date: r.revenue for r in jobs.detect_anomalies(spark, sf_small).where("anomaly").collect()}
    total = {}
    for r in jobs.anomaly_drivers(spark, sf_small).collect():
        total[r.date] = round(total.get(r.date, 0) + r.revenue, 2)
    assert anomalous and total == anomalous
