"""Business KPIs over clean orders.

Only the exact status text 'Completed' counts as a sale; returns and
cancellations are ignored, not subtracted. Revenue sums are exact cent sums.

Fact rows are aggregated before any join with a dimension table, so joins
carry one row per product or customer instead of one per order line, and
the hot products and customers of a long-tailed feed are combined map-side.
Windows without a partition key run only on already aggregated monthly rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.money import cents_to_money, growth_pct, round_half_even, to_cents
from storelens.operators.cleaning import clean_customers

COMPLETED = "Completed"


def is_completed() -> Column:
    """The status test every sales figure uses: the exact text 'Completed'."""
    return F.coalesce(F.col("status") == F.lit(COMPLETED), F.lit(False))


def completed_orders(orders: DataFrame) -> DataFrame:
    return orders.filter(is_completed())


def order_month(col: str = "order_date") -> Column:
    return F.date_format(F.col(col), "yyyy-MM")


def with_growth(monthly: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add prev_month and mom_growth_pct against the preceding month row.

    The preceding row is the previous month *with sales*, which may be more
    than one calendar month earlier. Runs on aggregated month rows only.
    """
    w = Window.partitionBy(*keys).orderBy("month") if keys else Window.orderBy("month")
    return monthly.withColumn("prev_month", F.lag("month").over(w)).withColumn(
        "mom_growth_pct", growth_pct(F.col("revenue"), F.lag("revenue").over(w))
    )


def _totals_by_customer(orders: DataFrame, keys: Sequence[Column | str], *totals: Column) -> DataFrame:
    """Sums, orders and customers per group of completed orders, in two steps.

    Clean orders have one row per order id, so orders are counted as rows; the
    first step leaves one row per customer, so customers are too. Two distinct
    counts in one aggregate would make Spark copy every row for each of them.
    """
    sums = [F.sum(total).alias(f"_total_{i}") for i, total in enumerate(totals)]
    return completed_orders(orders).groupBy(*keys, "customer_id").agg(*sums, F.count(F.lit(1)).alias("orders"))


def _monthly_aggregate(orders: DataFrame, keys: Sequence[str]) -> DataFrame:
    per_customer = _totals_by_customer(
        orders, [*keys, order_month().alias("month")], to_cents(F.col("revenue")), F.col("quantity").cast("double")
    )
    return per_customer.groupBy(*keys, "month").agg(
        F.sum("_total_0").alias("_cents"),
        F.sum("_total_1").alias("units"),
        F.sum("orders").alias("orders"),
        F.count("customer_id").alias("customers"),
    )


def _finish_monthly(agg: DataFrame, keys: Sequence[str]) -> DataFrame:
    base = agg.select(
        *keys,
        "month",
        cents_to_money(F.col("_cents")).alias("revenue"),
        F.col("units").cast("double").alias("units"),
        F.col("orders").cast("long").alias("orders"),
        F.col("customers").cast("long").alias("customers"),
    ).withColumn("avg_order_value", round_half_even(F.col("revenue") / F.col("orders"), 2))
    grown = with_growth(base, keys)
    return grown.select(
        *keys, "month", "revenue", "units", "orders", "customers", "avg_order_value", "mom_growth_pct"
    ).orderBy(*keys, "month")


def monthly_kpis(orders: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Completed-order KPIs per calendar month ('yyyy-MM') with sales.

    revenue (exact cents), units, exact distinct orders and customers, average
    order value rounded half to even to cents, and growth against the
    previous month that has sales (NULL first and after a zero month).
    ``keys`` computes the same per group (category, region, ...).
    """
    return _finish_monthly(_monthly_aggregate(orders, keys), keys)


def monthly_kpis_approx(orders: DataFrame, keys: Sequence[str] = (), rsd: float = 0.01) -> DataFrame:
    """monthly_kpis with HyperLogLog++ estimates for the two distinct counts.

    Revenue, units and growth stay exact. Memory per group is fixed by
    ``rsd`` instead of growing with the number of distinct ids.
    """
    monthly = completed_orders(orders).groupBy(*keys, order_month().alias("month")).agg(
        F.sum(to_cents(F.col("revenue"))).alias("_cents"),
        F.sum(F.col("quantity").cast("double")).alias("units"),
        F.approx_count_distinct("order_id", rsd).alias("orders"),
        F.approx_count_distinct("customer_id", rsd).alias("customers"),
    )
    return _finish_monthly(monthly, keys)


def mom_growth(orders: DataFrame) -> DataFrame:
    """Monthly completed revenue with the month each growth value compares against."""
    kpis = monthly_kpis(orders)
    prev = with_growth(kpis.select("month", "revenue"))
    return prev.select("month", "revenue", "prev_month", "mom_growth_pct").orderBy("month")


def product_sales(orders: DataFrame) -> DataFrame:
    """Completed revenue (exact cents) and units per product id."""
    return (
        completed_orders(orders)
        .groupBy("product_id")
        .agg(
            F.sum(to_cents(F.col("revenue"))).alias("_cents"),
            F.sum(F.col("quantity").cast("double")).alias("units"),
        )
        .select("product_id", cents_to_money(F.col("_cents")).alias("revenue"), "units")
    )


def _catalog_products(catalog: DataFrame) -> DataFrame:
    return catalog.select("product_id", "product_name", "category")


def top_products(orders: DataFrame, catalog: DataFrame, limit: int = 10) -> DataFrame:
    """Best products by completed revenue, ties by product id.

    Products are never merged by name, and orders for ids missing from the
    catalog drop out. A negative limit means no limit.
    """
    ranked = (
        product_sales(orders)
        .join(_catalog_products(catalog), "product_id", "inner")
        .orderBy(F.desc("revenue"), F.asc("product_id"))
    )
    limit = int(limit)
    if limit >= 0:
        ranked = ranked.limit(limit)
    return ranked.select("product_name", "category", "revenue", "units")


def top_products_by_category(orders: DataFrame, catalog: DataFrame, per_category: int = 5) -> DataFrame:
    """The best products by completed revenue within each catalog category.

    Spark plans a per-partition group limit ahead of the shuffle, so only
    each partition's local leaders travel.
    """
    w = Window.partitionBy("category").orderBy(F.desc("revenue"), F.asc("product_id"))
    ranked = (
        product_sales(orders)
        .join(_catalog_products(catalog), "product_id", "inner")
        .withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= int(per_category))
    )
    return ranked.select(
        "category", F.col("rank").cast("int").alias("rank"), "product_id", "product_name", "revenue", "units"
    ).orderBy("category", "rank")


def customer_sales(orders: DataFrame) -> DataFrame:
    """Per customer: completed orders, units, exact revenue, first and last order."""
    return (
        completed_orders(orders)
        .groupBy("customer_id")
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.sum(F.col("quantity").cast("double")).alias("units"),
            F.sum(to_cents(F.col("revenue"))).alias("_cents"),
            F.min("order_date").alias("first_order"),
            F.max("order_date").alias("last_order"),
        )
    )


def customer_revenue(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per customer account, buyers or not, with completed-order totals."""
    sales = customer_sales(orders)
    joined = customers.select("customer_id", "segment", "region").join(sales, "customer_id", "left")
    return joined.select(
        "customer_id",
        "segment",
        "region",
        F.coalesce(F.col("orders"), F.lit(0)).cast("long").alias("orders"),
        F.coalesce(F.col("units"), F.lit(0.0)).alias("units"),
        cents_to_money(F.coalesce(F.col("_cents"), F.lit(0))).alias("revenue"),
        F.col("first_order").cast("timestamp_ntz").alias("first_order"),
        F.col("last_order").cast("timestamp_ntz").alias("last_order"),
    )


def customer_segments(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers and completed revenue per segment, counting every customer.

    The completed-status test applies to the orders before the outer join,
    so customers who never bought still count, with revenue 0.
    """
    per_customer = (
        completed_orders(orders).groupBy("customer_id").agg(F.sum(to_cents(F.col("revenue"))).alias("_cents"))
    )
    joined = customers.select("customer_id", "segment").join(per_customer, "customer_id", "left")
    return (
        joined.groupBy("segment")
        .agg(
            F.count_distinct("customer_id").alias("customers"),
            F.coalesce(F.sum("_cents"), F.lit(0)).alias("_cents"),
        )
        .select("segment", F.col("customers").cast("long").alias("customers"), cents_to_money(F.col("_cents")).alias("revenue"))
        .orderBy(F.desc("revenue"), F.asc("segment"))
    )


def stock_margin() -> Column:
    return F.col("current_stock") - F.col("reorder_point")


def risk_status() -> Column:
    """'At Risk' at or below the reorder point; 'Healthy' otherwise, NULL stock included."""
    return F.when(F.coalesce(F.col("current_stock") <= F.col("reorder_point"), F.lit(False)), F.lit("At Risk")).otherwise(
        F.lit("Healthy")
    )


def inventory_risk(stock: DataFrame, keep_product_id: bool = False) -> DataFrame:
    """Every stock row labelled by risk, smallest stock margin first (NULLs first)."""
    cols = ["product_name", "current_stock", "reorder_point", "lead_time_days"]
    labelled = stock.withColumn("risk_status", risk_status()).orderBy(
        stock_margin().asc_nulls_first(), F.asc("product_id")
    )
    if keep_product_id:
        return labelled.select("product_id", *cols, "risk_status")
    return labelled.select(*cols, "risk_status")


def inventory_risk_by_category(stock: DataFrame, catalog: DataFrame) -> DataFrame:
    """At-risk and healthy stock counts per catalog category (unknown products: NULL)."""
    categories = catalog.select("product_id", "category")
    labelled = stock.withColumn("risk_status", risk_status()).join(categories, "product_id", "left")
    return (
        labelled.groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("items"),
            F.count(F.when(F.col("risk_status") == "At Risk", 1)).alias("at_risk"),
            F.count(F.when(F.col("risk_status") == "Healthy", 1)).alias("healthy"),
        )
        .select("category", *[F.col(c).cast("long").alias(c) for c in ("items", "at_risk", "healthy")])
        .orderBy("category")
    )


def daily_units(orders: DataFrame) -> DataFrame:
    """Completed units per product and day."""
    by_day = completed_orders(orders).groupBy("product_id", F.to_date("order_date").alias("day"))
    return by_day.agg(F.sum("quantity").alias("units"))


def reorder_plan(units: DataFrame, stock: DataFrame) -> DataFrame:
    """Which stocked items run out before a delivery ordered today arrives, and what to order.

    ``units`` are ``daily_units``. Demand is that of the 28 days up to the last
    day with a sale of any product. order_units is the smallest order that
    leaves more than the reorder point on arrival. Items without a known stock
    or lead time have NULL where it is needed.
    """
    last_day = units.agg(F.max("day").alias("last_day"))
    recent = (
        units.join(F.broadcast(last_day), F.datediff("last_day", "day") < 28)
        .groupBy("product_id")
        .agg(F.sum("units").alias("units_28d"))
    )
    sold, left = F.col("units_28d"), F.col("current_stock") - F.col("lead_demand")
    enough = F.floor(F.col("reorder_point") - left)  # or one or two more, as doubles round
    order = F.when(left + enough > F.col("reorder_point"), enough).when(
        left + (enough + 1) > F.col("reorder_point"), enough + 1
    )
    return (
        stock.select("product_id", "current_stock", "reorder_point", "lead_time_days")
        .join(recent, "product_id", "left")
        .withColumn("units_28d", F.coalesce(sold, F.lit(0.0)))
        .withColumn("lead_demand", sold * F.col("lead_time_days") / 28)
        .withColumn("days_of_cover", F.when(sold != 0, F.col("current_stock") * 28 / sold))
        .withColumn("runs_out", F.col("lead_demand") > F.col("current_stock"))
        .withColumn("order_units", F.greatest(F.coalesce(order, enough + 2), F.when(left.isNotNull(), 0)).cast("long"))
    )


def headline_metrics(orders: DataFrame) -> DataFrame:
    """One row of completed-order totals; zeros when nothing completed."""
    agg = _totals_by_customer(orders, [], to_cents(F.col("revenue"))).agg(
        F.coalesce(F.sum("_total_0"), F.lit(0.0)).alias("_cents"),
        F.coalesce(F.sum("orders"), F.lit(0)).cast("long").alias("orders"),
        F.count("customer_id").alias("customers"),
    )
    revenue = cents_to_money(F.col("_cents"))
    return agg.select(
        revenue.alias("revenue"),
        "orders",
        "customers",
        F.coalesce(F.try_divide(revenue, F.col("orders")), F.lit(0.0)).cast("double").alias("avg_order_value"),
    )


def data_quality_summary(
    customers: DataFrame, products: DataFrame, orders: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Plain row counts of the four published tables, as one row."""
    tagged = None
    for name, df in (
        ("customers", customers),
        ("products", products),
        ("orders", orders),
        ("inventory_items", inventory),
    ):
        counted = df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("table"), "n")
        tagged = counted if tagged is None else tagged.unionByName(counted)
    names = ["customers", "products", "orders", "inventory_items"]
    return tagged.agg(
        *[F.coalesce(F.sum(F.when(F.col("table") == n, F.col("n"))), F.lit(0)).cast("long").alias(n) for n in names]
    )


def category_monthly_kpis(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """monthly_kpis per catalog category; orders of unknown products drop out."""
    with_category = orders.join(catalog.select("product_id", "category"), "product_id", "inner")
    return monthly_kpis(with_category, keys=("category",))


def region_monthly_kpis(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Completed revenue, orders and customers per customer region and month.

    Orders are first reduced to one row per (customer, month); only those
    rows meet the customer master, so the join never sees a hot customer's
    raw order lines. An order id belongs to one customer, so per-customer
    distinct order counts add up to the exact distinct count.
    """
    per_customer_month = (
        completed_orders(orders)
        .groupBy("customer_id", order_month().alias("month"))
        .agg(
            F.sum(to_cents(F.col("revenue"))).alias("_cents"),
            F.count_distinct("order_id").alias("_orders"),
        )
    )
    regions = customers.select("customer_id", "region")
    joined = per_customer_month.join(regions, "customer_id", "left")
    agg = joined.groupBy("region", "month").agg(
        F.sum("_cents").alias("_cents"),
        F.sum("_orders").alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
    )
    return (
        agg.select(
            "region",
            "month",
            cents_to_money(F.col("_cents")).alias("revenue"),
            F.col("orders").cast("long").alias("orders"),
            F.col("customers").cast("long").alias("customers"),
        )
        .withColumn("avg_order_value", round_half_even(F.col("revenue") / F.col("orders"), 2))
        .orderBy("region", "month")
    )


def status_mix_monthly(orders: DataFrame) -> DataFrame:
    """Orders and revenue per month and status, with each status' share of the month's orders.

    Every clean order counts here, whatever its status, so cancellation and
    return rates can be read next to the completed-order KPIs. Status is
    grouped exactly as stored.
    """
    per_status = orders.groupBy(order_month().alias("month"), "status").agg(
        F.count(F.lit(1)).alias("orders"), F.sum(to_cents(F.col("revenue"))).alias("_cents")
    )
    month_total = F.sum("orders").over(Window.partitionBy("month"))
    return per_status.select(
        "month",
        "status",
        F.col("orders").cast("long").alias("orders"),
        cents_to_money(F.col("_cents")).alias("revenue"),
        (F.col("orders") / month_total).cast("double").alias("order_share"),
    ).orderBy("month", "status")


def category_revenue_mix(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each catalog category's share of a month's completed revenue.

    Orders are reduced to one row per product and month before the catalog
    lookup; unknown products drop out, a NULL category is its own group.
    Shares are NULL in a month whose total is 0.
    """
    per_product = (
        completed_orders(orders)
        .groupBy("product_id", order_month().alias("month"))
        .agg(F.sum(to_cents(F.col("revenue"))).alias("_cents"))
    )
    per_category = (
        per_product.join(catalog.select("product_id", "category"), "product_id", "inner")
        .groupBy("category", "month")
        .agg(F.sum("_cents").alias("_cents"))
    )
    month_total = F.sum("_cents").over(Window.partitionBy("month"))
    return per_category.select(
        "category",
        "month",
        cents_to_money(F.col("_cents")).alias("revenue"),
        F.when(month_total != 0, F.col("_cents") / month_total).cast("double").alias("share"),
    ).orderBy("month", "category")


def repeat_purchase_rate(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per month and customer segment: buyers, repeat buyers and their share.

    A buyer has at least one completed order in the month, a repeat buyer at
    least two. Orders are reduced to one row per (customer, month) before the
    customer master is joined, so the join carries one row per buyer and
    month. Customers missing from the master fall into segment NULL.
    """
    per_buyer = (
        completed_orders(orders)
        .groupBy("customer_id", order_month().alias("month"))
        .agg(F.count_distinct("order_id").alias("_orders"))
    )
    segments = customers.select("customer_id", "segment")
    joined = per_buyer.join(segments, "customer_id", "left")
    agg = joined.groupBy("month", "segment").agg(
        F.count(F.lit(1)).alias("buyers"), F.count(F.when(F.col("_orders") >= 2, 1)).alias("repeat_buyers")
    )
    return agg.select(
        "month",
        "segment",
        F.col("buyers").cast("long").alias("buyers"),
        F.col("repeat_buyers").cast("long").alias("repeat_buyers"),
        (F.col("repeat_buyers") / F.col("buyers")).cast("double").alias("repeat_rate"),
    ).orderBy("month", "segment")


def customer_cohort_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Share of each signup-month cohort that buys in each order month.

    The cohort is the month of a customer's signup date (parsed as in customer
    cleaning; unreadable dates form the NULL cohort) and its size counts every
    customer in it, buyers or not. For each order month with completed orders
    by the cohort: active_customers (distinct buyers) and retention (their
    share of the cohort). Months before the cohort's own have a negative
    months_since_signup and no retention: those buyers had not signed up yet.
    Orders are first reduced to distinct (customer,
    month) pairs, so joins carry one row per buyer and month; orders of
    customers missing from the master are left out.
    """
    cohorts = clean_customers(customers).select(
        "customer_id", F.date_format("signup_date", "yyyy-MM").alias("cohort_month")
    )
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    buyers = completed_orders(orders).select("customer_id", order_month().alias("order_month")).distinct()
    active = (
        buyers.join(cohorts, "customer_id", "inner")
        .groupBy("cohort_month", "order_month")
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    renamed = sizes.withColumnRenamed("cohort_month", "_cohort")
    joined = active.join(renamed, F.col("cohort_month").eqNullSafe(F.col("_cohort")), "inner")
    since = F.months_between(F.to_date("order_month", "yyyy-MM"), F.to_date("cohort_month", "yyyy-MM")).cast("int")
    share = (F.col("active_customers") / F.col("cohort_size")).cast("double")
    return joined.select(
        "cohort_month",
        "order_month",
        since.alias("months_since_signup"),
        F.col("cohort_size").cast("long").alias("cohort_size"),
        F.col("active_customers").cast("long").alias("active_customers"),
        F.when(F.coalesce(since >= 0, F.lit(True)), share).alias("retention"),
    ).orderBy("cohort_month", "order_month")


def customer_lifetime_value(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Completed revenue per customer and months since signup, and its running total.

    Month 0 is the signup month and always has a row, so a cohort's size is
    its number of those. Purchases before it keep rows of their own, with
    negative months, and stay out of lifetime_revenue. A customer without a
    readable signup date has one row with the total revenue. Orders are summed
    per customer and month before they meet the customer master.
    """
    accounts = clean_customers(customers).select("customer_id", F.col("signup_date").alias("_signup"))
    sales = (
        completed_orders(orders)
        .groupBy("customer_id", F.trunc("order_date", "month").alias("_bought"))
        .agg(F.sum(to_cents(F.col("revenue"))).alias("_cents"))
    )
    months = (F.year("_bought") - F.year("_signup")) * 12 + F.month("_bought") - F.month("_signup")
    bought = accounts.join(sales, "customer_id").select("customer_id", "_signup", months.alias("_months"), "_cents")
    start = F.when(F.col("_signup").isNotNull(), 0).alias("_months")
    rows = bought.unionByName(accounts.select("customer_id", "_signup", start, F.lit(0.0).alias("_cents")))
    monthly = rows.groupBy("customer_id", "_signup", "_months").agg(F.sum("_cents").alias("_cents"))
    since_signup = F.when(F.col("_months") >= 0, F.col("_cents"))
    so_far = Window.partitionBy("customer_id").orderBy("_months")
    return monthly.select(
        "customer_id",
        F.date_format("_signup", "yyyy-MM").alias("signup_month"),
        F.col("_months").cast("int").alias("months_since_signup"),
        cents_to_money(F.col("_cents")).alias("revenue"),
        F.when(F.col("_months") >= 0, cents_to_money(F.sum(since_signup).over(so_far))).alias("lifetime_revenue"),
    )
