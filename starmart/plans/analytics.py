"""Revenue, delivery and customer analytics over the typed fact and the stage.

All measures are exact: amounts are DECIMAL(18,2) and sums DECIMAL(28,2).
Every job aggregates first (partial aggregation happens on each partition
before the shuffle), so hot customers, items or regions collapse to one row
per partition before any data moves.  Windows only run over aggregated rows:
per-group rankings, running totals and moving averages see one row per group
and day, never raw lines.  Scalars such as the latest order date are computed
by a one-row aggregate and used as literals.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.dates import parse_dmy
from starmart.functions.parsing import parse_comma_amount
from starmart.context import checkpoint_root
from starmart.operators.joins import DEFAULT_BROADCAST_ROWS, has_at_most
from starmart.operators.ranking import global_position, top_k_per_group
from starmart.plans.sales_model import dim_time, stage_of, typed_fact_of

SUM_TYPE = T.DecimalType(28, 2)


def _zero() -> Column:
    return F.lit(0).cast(SUM_TYPE)


def _sum(col: str | Column) -> Column:
    return F.sum(col).cast(SUM_TYPE)


def _sum0(col: str | Column) -> Column:
    return F.coalesce(F.sum(col), _zero()).cast(SUM_TYPE)


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def _count() -> Column:
    return F.count(F.lit(1))


def latest(df: DataFrame, col: str) -> dt.date | None:
    """Greatest non-NULL value of ``col`` (one-row aggregate)."""
    return df.agg(F.max(col)).first()[0]


# Ranked revenue ---------------------------------------------------------------


def revenue_by_sales_rep(typed: DataFrame) -> DataFrame:
    """Every sales rep with exact net revenue, line count and position (revenue
    descending, NULL revenue last, ties by rep in code-point order, NULL rep last)."""
    per_rep = typed.groupBy("sales_rep").agg(
        _sum("net_amount").alias("revenue"), _count().alias("line_count")
    )
    order = (F.desc_nulls_last("revenue"), F.asc_nulls_last("sales_rep"))
    return global_position(per_rep, order).select("sales_rep", "revenue", "line_count", "position")


def sales_rep_rank_within_region(typed: DataFrame) -> DataFrame:
    """Rank of every rep in its region by revenue; NULL revenue ranks last, ties share."""
    pairs = typed.groupBy("region_code", "sales_rep").agg(_sum("net_amount").alias("revenue"))
    w = Window.partitionBy("region_code").orderBy(F.desc_nulls_last("revenue"))
    return pairs.withColumn("rank", F.rank().over(w).cast("int"))


def top_items_by_revenue(typed: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` items with the highest net revenue in each order year, with
    positions, revenue and line counts (ties by item number)."""
    rows = typed.where(
        F.col("order_date").isNotNull()
        & F.col("net_amount").isNotNull()
        & F.col("item_number").isNotNull()
        & (F.col("item_number") != "0")
    )
    per_item = rows.groupBy(F.year("order_date").alias("year"), "item_number").agg(
        _sum("net_amount").alias("revenue"), _count().alias("lines")
    )
    top = top_k_per_group(
        per_item, ["year"], [F.desc("revenue"), F.asc("item_number")], k,
        salt_by=["item_number"],
    )
    return top.select("year", F.col("position").cast("int"), "item_number", "revenue", "lines")


def top_customers_per_region(typed: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` customers with the highest net revenue in each region (NULL a
    region), with positions (ties by customer key)."""
    per_customer = (
        typed.where(F.col("net_amount").isNotNull())
        .groupBy("region_code", "customer_key")
        .agg(_sum("net_amount").alias("revenue"))
    )
    top = top_k_per_group(
        per_customer, ["region_code"], [F.desc("revenue"), F.asc_nulls_last("customer_key")], k,
        salt_by=["customer_key"],
    )
    return top.select("region_code", F.col("position").cast("int"), "customer_key", "revenue")


# Delivery ------------------------------------------------------------------------


def on_time_delivery_rate(typed: DataFrame) -> DataFrame:
    """Lines delivered on or before the promised date, per region and promised
    month, as counts and a rate."""
    rows = typed.where(F.col("promised_date").isNotNull() & F.col("actual_date").isNotNull())
    out = rows.groupBy(
        "region_code",
        F.year("promised_date").alias("year"),
        F.month("promised_date").alias("month"),
    ).agg(
        _count().alias("lines"),
        F.count(F.when(F.col("actual_date") <= F.col("promised_date"), 1)).alias("on_time"),
    )
    return out.withColumn("rate", F.col("on_time") / F.col("lines"))


def _nearest_rank(col: str, q: float) -> Column:
    # Smallest value v with at least q * n values <= v; the buffer is a
    # frequency map of distinct values, merged across partitions.
    return F.expr(f"percentile_disc({q}) WITHIN GROUP (ORDER BY {col})")


def delivery_delay_quantiles(typed: DataFrame) -> DataFrame:
    """Nearest-rank 50th, 90th and 99th percentiles of order-to-delivery days
    per region."""
    rows = typed.where(F.col("actual_date").isNotNull() & F.col("order_date").isNotNull())
    delays = rows.select("region_code", F.datediff("actual_date", "order_date").alias("delay"))
    return delays.groupBy("region_code").agg(
        _count().alias("lines"),
        _nearest_rank("delay", 0.5).cast("int").alias("p50"),
        _nearest_rank("delay", 0.9).cast("int").alias("p90"),
        _nearest_rank("delay", 0.99).cast("int").alias("p99"),
    )


# Item classes ----------------------------------------------------------------------


def discount_share_by_item_class(typed: DataFrame) -> DataFrame:
    """Gross sales, discounts and the discount share of gross per item class."""
    out = typed.groupBy("item_class").agg(
        _count().alias("lines"),
        _sum0("gross_amount").alias("gross"),
        _sum0("discount").alias("discount"),
    )
    return out.withColumn("share", _ratio(F.col("discount"), F.col("gross")))


def margin_by_item_class(stage: DataFrame) -> DataFrame:
    """Net sales, cost, margin and margin rate per item class, over stage rows."""
    out = stage.groupBy("item_class").agg(
        _count().alias("lines"),
        _sum0(parse_comma_amount("sales_amount")).alias("net_total"),
        _sum0(parse_comma_amount("sales_cost_amount")).alias("cost_total"),
        _sum0(parse_comma_amount("sales_margin_amount")).alias("margin_total"),
    )
    return out.withColumn("margin_rate", _ratio(F.col("margin_total"), F.col("net_total")))


def lower_median_by(df: DataFrame, group: str, value: str, name: str) -> DataFrame:
    """Per ``group``, the ceil(n/2)-th smallest ``value`` (NULL group kept).

    Built from a distributed histogram (one row per group and distinct
    value) and a running count over it; the window sorts and can spill, so a
    group holding a large share of the rows never needs its values in memory.
    """
    hist = df.groupBy(group, value).agg(F.count(F.lit(1)).alias("__n"))
    w = Window.partitionBy(group).orderBy(value)
    ranked = hist.withColumn(
        "__cum", F.sum("__n").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ).withColumn("__total", F.sum("__n").over(Window.partitionBy(group)))
    return ranked.groupBy(group).agg(
        F.min(F.when(F.col("__cum") >= F.ceil(F.col("__total") / 2), F.col(value))).alias(name)
    )


def _per_group_side(stats: DataFrame) -> DataFrame:
    """A one-row-per-group table, written once to the checkpoint folder and
    broadcast when a bounded count shows it is small, so the rows of a group
    holding much of the data are not funnelled into one join task; beyond the
    bound the join is left to the planner (sort-merge with skew splitting)."""
    checkpoint_root(stats.sparkSession)
    written = stats.checkpoint(eager=True)
    return F.broadcast(written) if has_at_most(written, DEFAULT_BROADCAST_ROWS) else written


def amount_outliers_by_item_class(typed: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Rows far from their class median by more than ``threshold`` MADs.

    Median and MAD are exact lower medians (the ceil(n/2)-th smallest value);
    the per-class statistics are one row per class and join back to the rows.
    """
    rows = typed.where(F.col("net_amount").isNotNull()).select(
        "order_number", "line_number", "invoice_number", "item_class", "net_amount"
    )
    checkpoint_root(typed.sparkSession)
    rows = rows.checkpoint()  # read for the medians, the deviations and the result
    medians = _per_group_side(lower_median_by(rows, "item_class", "net_amount", "class_median"))
    with_median = rows.join(medians, rows["item_class"].eqNullSafe(medians["item_class"])).drop(
        medians["item_class"]
    )
    deviation = F.abs(F.col("net_amount") - F.col("class_median"))
    mads = _per_group_side(lower_median_by(with_median.withColumn("__dev", deviation),
                                           "item_class", "__dev", "class_mad"))
    scored = with_median.join(
        mads, with_median["item_class"].eqNullSafe(mads["item_class"])
    ).drop(mads["item_class"])
    outliers = scored.where(
        (F.col("class_mad") > 0) & (deviation > F.lit(threshold) * F.col("class_mad"))
    )
    amount = T.DecimalType(18, 2)
    return outliers.select(
        "order_number", "line_number", "invoice_number", "item_class", "net_amount",
        F.col("class_median").cast(amount).alias("class_median"),
        F.col("class_mad").cast(amount).alias("class_mad"),
        ((F.col("net_amount") - F.col("class_median")).cast("double")
         / F.col("class_mad").cast("double")).alias("robust_z"),
    )


# Invoices and orders -------------------------------------------------------------


def invoice_totals(typed: DataFrame) -> DataFrame:
    """Lines, distinct orders and customers, quantity and net amount per invoice."""
    return typed.groupBy("invoice_number").agg(
        _count().alias("lines"),
        F.countDistinct("order_number").alias("orders"),
        F.countDistinct("customer_key").alias("customers"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("quantity"),
        _sum0("net_amount").alias("net"),
    )


def multi_invoice_orders(fact: DataFrame) -> DataFrame:
    """Orders billed on more than one invoice, with the sorted invoice numbers."""
    per_order = fact.where(F.col("order_number").isNotNull()).groupBy("order_number").agg(
        F.array_sort(F.collect_set("invoice_number")).alias("invoice_numbers"),
        _count().alias("lines"),
    )
    return (
        per_order.withColumn("invoice_count", F.size("invoice_numbers").cast("bigint"))
        .where(F.col("invoice_count") > 1)
        .select("order_number", "invoice_count", "invoice_numbers", "lines")
    )


def invoice_date_lag_profile(dim_time_rows: DataFrame) -> DataFrame:
    """Days from order date key to invoice date over dim_time pairs, with how
    often the pair crosses a month or a year."""
    d = parse_dmy("date_key")
    i = parse_dmy("invoice_date")
    both = d.isNotNull() & i.isNotNull()
    return (
        dim_time_rows.select(
            F.datediff(i, d).alias("lag_days"),
            (both & (F.trunc(i, "month") != F.trunc(d, "month"))).alias("month_change"),
            (both & (F.year(i) != F.year(d))).alias("year_change"),
        )
        .groupBy("lag_days")
        .agg(
            _count().alias("pairs"),
            F.count(F.when(F.col("month_change"), 1)).alias("month_changes"),
            F.count(F.when(F.col("year_change"), 1)).alias("year_changes"),
        )
    )


# Managers, reps, places ----------------------------------------------------------


def sales_manager_portfolio(stage: DataFrame) -> DataFrame:
    """Customers, regions, lines and net sales per regional sales manager."""
    return stage.groupBy("regional_sales_mgr").agg(
        F.countDistinct("customer_key").alias("customers"),
        F.countDistinct("region_code").alias("regions"),
        _count().alias("lines"),
        _sum0(parse_comma_amount("sales_amount")).alias("net"),
    )


def sales_rep_customer_reach(fact: DataFrame) -> DataFrame:
    """Distinct customers, regions and orders, and lines, per sales rep."""
    return fact.groupBy("sales_rep").agg(
        F.countDistinct("customer_key").alias("customers"),
        F.countDistinct("region_code").alias("regions"),
        F.countDistinct("order_number").alias("orders"),
        _count().alias("lines"),
    )


def city_revenue(stage: DataFrame) -> DataFrame:
    """Net sales per country, state and city, with the city's share of its
    country's net sales."""
    per_city = stage.groupBy("country", "state", "city").agg(
        _count().alias("lines"), _sum0(parse_comma_amount("sales_amount")).alias("revenue")
    )
    country_total = F.sum("revenue").over(Window.partitionBy("country"))
    return per_city.withColumn("country_share", _ratio(F.col("revenue"), country_total))


# Time series -------------------------------------------------------------------------


def monthly_revenue(typed: DataFrame) -> DataFrame:
    """Net revenue, lines, distinct invoices and customers per order month (NULL
    order dates form one row)."""
    return typed.groupBy(
        F.year("order_date").alias("year"), F.month("order_date").alias("month")
    ).agg(
        _sum("net_amount").alias("revenue"),
        _count().alias("lines"),
        F.countDistinct("invoice_number").alias("invoices"),
        F.countDistinct("customer_key").alias("customers"),
    )


def revenue_rollup_region_quarter(typed: DataFrame) -> DataFrame:
    """Net revenue per region, year and quarter, rolled up to region-year,
    region and a grand total (levels 0 to 3)."""
    out = typed.rollup(
        "region_code",
        F.year("order_date").alias("year"),
        F.quarter("order_date").alias("quarter"),
    ).agg(
        _sum("net_amount").alias("revenue"),
        _count().alias("lines"),
        F.grouping_id().alias("__gid"),
    )
    # Rollup levels drop columns from the right: grouping ids 0, 1, 3, 7.
    level = F.when(F.col("__gid") == 0, 0).when(F.col("__gid") == 1, 1).when(
        F.col("__gid") == 3, 2).otherwise(3)
    return out.select(level.alias("level"), "region_code", "year", "quarter", "revenue", "lines")


def revenue_cube_division_region_year(stage: DataFrame) -> DataFrame:
    """Net revenue and lines for every subset of division, region code and
    invoice year over stage rows, with the grouping id."""
    out = stage.cube("division", "region_code", "invoice_year").agg(
        F.grouping_id().cast("int").alias("grouping_id"),
        _sum(parse_comma_amount("sales_amount")).alias("revenue"),
        _count().alias("lines"),
    )
    return out.select("grouping_id", "division", "region_code", "invoice_year", "revenue", "lines")


def region_quarter_pivot(typed: DataFrame) -> DataFrame:
    """Quarterly net revenue per region and order year, one column per quarter."""
    rows = typed.where(F.col("order_date").isNotNull()).select(
        "region_code",
        F.year("order_date").alias("year"),
        F.quarter("order_date").alias("quarter"),
        "net_amount",
    )
    pivoted = rows.groupBy("region_code", "year").pivot("quarter", [1, 2, 3, 4]).agg(
        _sum("net_amount")
    )
    return pivoted.select(
        "region_code", "year", *[F.col(str(q)).cast(SUM_TYPE).alias(f"q{q}") for q in range(1, 5)]
    )


def yoy_revenue_growth_by_region(typed: DataFrame) -> DataFrame:
    """Net revenue per region and order year with the previous year's revenue
    and the growth between them."""
    yearly = typed.where(F.col("order_date").isNotNull()).groupBy(
        "region_code", F.year("order_date").alias("year")
    ).agg(_sum("net_amount").alias("revenue"))
    prev = yearly.select(
        F.col("region_code").alias("__region"),
        (F.col("year") + 1).alias("__year"),
        F.col("revenue").alias("prev_revenue"),
    )
    joined = yearly.join(
        prev,
        yearly["region_code"].eqNullSafe(prev["__region"]) & (yearly["year"] == prev["__year"]),
        "left",
    )
    growth = F.when(
        F.col("prev_revenue") != 0,
        (F.col("revenue") - F.col("prev_revenue")).cast("double")
        / F.col("prev_revenue").cast("double"),
    )
    return joined.select("region_code", "year", "revenue", "prev_revenue", growth.alias("growth"))


def running_revenue_by_customer(typed: DataFrame) -> DataFrame:
    """Each customer's net revenue per order day and its running total."""
    daily = typed.where(F.col("order_date").isNotNull()).groupBy("customer_key", "order_date").agg(
        _sum0(F.coalesce("net_amount", _zero())).alias("day_revenue")
    )
    w = Window.partitionBy("customer_key").orderBy("order_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily.withColumn("cumulative_revenue", F.sum("day_revenue").over(w).cast(SUM_TYPE))


def moving_average_daily_revenue(typed: DataFrame) -> DataFrame:
    """Net revenue for every day between the first and last order date, with
    the mean over that day and up to six days before it."""
    rows = typed.where(F.col("order_date").isNotNull())
    daily = rows.groupBy(F.col("order_date").alias("day")).agg(
        _sum0(F.coalesce("net_amount", _zero())).alias("revenue")
    )
    bounds = rows.agg(F.min("order_date"), F.max("order_date")).first()
    spark = typed.sparkSession
    if bounds[0] is None:
        return spark.createDataFrame([], "day date, revenue decimal(28,2), avg_7d double")
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(bounds[0]), F.lit(bounds[1]))).alias("day")
    )
    filled = days.join(daily, "day", "left").select(
        "day", F.coalesce("revenue", _zero()).cast(SUM_TYPE).alias("revenue")
    )
    # One row per calendar day: a bounded series, averaged in order.
    w = Window.orderBy("day").rowsBetween(-6, Window.currentRow)
    return filled.withColumn("avg_7d", F.avg(F.col("revenue").cast("double")).over(w))


# Customers -------------------------------------------------------------------------


def customer_rfm(typed: DataFrame) -> DataFrame:
    """Recency (days before the latest order date), frequency (distinct
    orders) and monetary value (net revenue) per customer."""
    as_of = latest(typed, "order_date")
    per_customer = typed.groupBy("customer_key").agg(
        F.max("order_date").alias("last_order_date"),
        F.countDistinct("order_number").alias("frequency"),
        _sum("net_amount").alias("monetary"),
    )
    recency = F.datediff(F.lit(as_of).cast("date"), F.col("last_order_date"))
    return per_customer.select(
        "customer_key", "last_order_date", recency.cast("int").alias("recency_days"),
        "frequency", "monetary",
    )


def dormant_customers(typed: DataFrame, days: int = 180) -> DataFrame:
    """Customers whose last order is more than ``days`` days before the latest
    order date in the data."""
    rows = typed.where(F.col("order_date").isNotNull())
    as_of = latest(rows, "order_date")
    last = rows.groupBy("customer_key").agg(F.max("order_date").alias("last_order_date"))
    since = F.datediff(F.lit(as_of).cast("date"), F.col("last_order_date")).cast("int")
    return last.withColumn("days_since", since).where(F.col("days_since") > days)


def _customer_months(typed: DataFrame) -> DataFrame:
    return (
        typed.where(F.col("order_date").isNotNull() & F.col("customer_key").isNotNull())
        .select("customer_key", F.trunc("order_date", "month").alias("month"))
        .distinct()
    )


def new_vs_returning_customers(typed: DataFrame) -> DataFrame:
    """Active customers per order month, split into first-time and returning."""
    active = _customer_months(typed)
    first = active.groupBy("customer_key").agg(F.min("month").alias("first_month"))
    tagged = active.join(first, "customer_key")
    out = tagged.groupBy("month").agg(
        _count().alias("active"),
        F.count(F.when(F.col("month") == F.col("first_month"), 1)).alias("new"),
    )
    return out.select(
        F.year("month").alias("year"), F.month("month").alias("month"), "active", "new",
        (F.col("active") - F.col("new")).alias("returning"),
    )


def cohort_retention(typed: DataFrame) -> DataFrame:
    """For each cohort of first order month, the share of its customers active
    in each later month up to the last month in the data."""
    active = _customer_months(typed)
    last_month = latest(active, "month")
    spark = typed.sparkSession
    if last_month is None:
        return spark.createDataFrame(
            [], "cohort_month date, month_offset int, cohort_size bigint, active bigint, "
                "retention double"
        )
    first = active.groupBy("customer_key").agg(F.min("month").alias("cohort_month"))
    tagged = active.join(first, "customer_key").withColumn(
        "month_offset", F.months_between("month", "cohort_month").cast("int")
    )
    counts = tagged.groupBy("cohort_month", "month_offset").agg(_count().alias("active"))
    sizes = first.groupBy("cohort_month").agg(_count().alias("cohort_size"))
    # One row per cohort and month up to the last month: cohorts x months, bounded.
    grid = sizes.withColumn(
        "month_offset",
        F.explode(F.sequence(
            F.lit(0),
            F.months_between(F.lit(last_month).cast("date"), F.col("cohort_month")).cast("int"),
        )),
    )
    out = grid.join(counts, ["cohort_month", "month_offset"], "left").withColumn(
        "active", F.coalesce("active", F.lit(0)).cast("bigint")
    )
    return out.select(
        "cohort_month", F.col("month_offset").cast("int"), "cohort_size", "active",
        (F.col("active") / F.col("cohort_size")).alias("retention"),
    )


# Jobs over a folder of raw tables ---------------------------------------------------


def _typed_job(fn):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return fn(typed_fact_of(spark, folder))

    job.__name__ = f"run_{fn.__name__}"
    job.__doc__ = fn.__doc__
    return job


def _stage_job(fn):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return fn(stage_of(spark, folder))

    job.__name__ = f"run_{fn.__name__}"
    job.__doc__ = fn.__doc__
    return job


def _fact_job(fn):
    from starmart.plans.sales_model import fact_of

    def job(spark: SparkSession, folder: str) -> DataFrame:
        return fn(fact_of(spark, folder))

    job.__name__ = f"run_{fn.__name__}"
    job.__doc__ = fn.__doc__
    return job


run_revenue_by_sales_rep = _typed_job(revenue_by_sales_rep)
run_sales_rep_rank_within_region = _typed_job(sales_rep_rank_within_region)
run_top_items_by_revenue = _typed_job(top_items_by_revenue)
run_top_customers_per_region = _typed_job(top_customers_per_region)
run_on_time_delivery_rate = _typed_job(on_time_delivery_rate)
run_delivery_delay_quantiles = _typed_job(delivery_delay_quantiles)
run_discount_share_by_item_class = _typed_job(discount_share_by_item_class)
run_margin_by_item_class = _stage_job(margin_by_item_class)
run_amount_outliers_by_item_class = _typed_job(amount_outliers_by_item_class)
run_invoice_totals = _typed_job(invoice_totals)
run_multi_invoice_orders = _fact_job(multi_invoice_orders)
run_sales_manager_portfolio = _stage_job(sales_manager_portfolio)
run_sales_rep_customer_reach = _fact_job(sales_rep_customer_reach)
run_city_revenue = _stage_job(city_revenue)
run_monthly_revenue = _typed_job(monthly_revenue)
run_revenue_rollup_region_quarter = _typed_job(revenue_rollup_region_quarter)
run_revenue_cube_division_region_year = _stage_job(revenue_cube_division_region_year)
run_region_quarter_pivot = _typed_job(region_quarter_pivot)
run_yoy_revenue_growth_by_region = _typed_job(yoy_revenue_growth_by_region)
run_running_revenue_by_customer = _typed_job(running_revenue_by_customer)
run_moving_average_daily_revenue = _typed_job(moving_average_daily_revenue)
run_customer_rfm = _typed_job(customer_rfm)
run_dormant_customers = _typed_job(dormant_customers)
run_new_vs_returning_customers = _typed_job(new_vs_returning_customers)
run_cohort_retention = _typed_job(cohort_retention)


def run_invoice_date_lag_profile(spark: SparkSession, folder: str) -> DataFrame:
    """The lag profile over the dim_time rows of the stage built from ``folder``."""
    return invoice_date_lag_profile(dim_time(stage_of(spark, folder)))
