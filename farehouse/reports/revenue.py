"""Revenue reports by month, day, vendor, payment type, charge type, distance and total amount.

Each report aggregates the trips first. Shares, ranks and period-over-period comparisons use window
functions over those aggregates, whose size is bounded by the number of dates and distinct codes.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    rank,
    struct,
    unix_date,
    when,
    year,
)

from farehouse.functions.conversions import finite_or_null, safe_divide
from farehouse.functions.money import (
    CHARGES,
    cents_to_amount,
    to_cents,
    revenue,
    sum_amounts,
    sum_cents,
    trip_revenue_rollup_aggs,
    trip_revenue_aggs,
)
from farehouse.functions.times import month_number, pickup_date, pickup_month
from farehouse.operators.ordered import cumulative_value_counts
from farehouse.services import FILE_COLUMNS
from farehouse.warehouse.dimensions import PAYMENTS, VENDORS

DISPUTE_PAYMENT_TYPE = 4
BAND_LIMITS = (0, 1, 2, 5, 10, 20, 100)


def monthly_kpis(trips: DataFrame) -> DataFrame:
    """Compute monthly trips, passengers and revenue per service, with month-over-month and year-over-year growth."""
    monthly_stats = trips.groupBy("taxi_type", pickup_month()).agg(
        count("*").alias("trips"),
        expr("coalesce(sum(passenger_count), 0) AS passengers"),
        revenue(),
        avg(finite_or_null("trip_distance")).alias("avg_distance"),
    )
    month_window = Window.partitionBy("taxi_type").orderBy("month")

    def compute_growth(months_back: int) -> Column:
        prior_revenue = F.max("revenue").over(
            month_window.rangeBetween(-months_back, -months_back)
        )
        return when(
            col("month").isNotNull() & (prior_revenue > 0),
            safe_divide("revenue", prior_revenue) - 1,
        )

    return monthly_stats.withColumn("month", month_number("pickup_month")).select(
        "taxi_type",
        "pickup_month",
        "trips",
        "passengers",
        "revenue",
        safe_divide("revenue", "trips").alias("revenue_per_trip"),
        "avg_distance",
        compute_growth(1).alias("growth_on_month"),
        compute_growth(12).alias("growth_on_year"),
    )


def daily_trend(trips: DataFrame) -> DataFrame:
    """Compute daily revenue with its 7-day moving average, year-to-date total and prior-year same-weekday value.

    ``trips`` must be fact rows with ``file_year`` and ``file_month``. The result has one row per day of
    each month for which the service has a file; trips on other days only contribute to the window metrics.
    """
    valid_trips = trips.filter("pickup_datetime IS NOT NULL")
    file_months = (
        trips.select("taxi_type", *FILE_COLUMNS)
        .distinct()
        .filter("file_month BETWEEN 1 AND 12")
    )
    date_spine = file_months.selectExpr(
        "taxi_type", "make_date(file_year, file_month, 1) AS start"
    ).selectExpr(
        "taxi_type",
        "explode(sequence(start, last_day(start))) AS pickup_date",
        "0L AS trips",
        "true AS shown",
    )
    daily_totals = (
        valid_trips.groupBy("taxi_type", pickup_date())
        .agg(*trip_revenue_aggs())
        .unionByName(date_spine, allowMissingColumns=True)
        .groupBy("taxi_type", "pickup_date")
        .agg(*trip_revenue_rollup_aggs(), bool_or("shown").alias("shown"))
        .withColumn("day", unix_date("pickup_date"))
    )
    day_window = Window.partitionBy("taxi_type").orderBy("day")
    ytd_window = Window.partitionBy("taxi_type", year("pickup_date")).orderBy("day")
    revenue_sum = F.sum("revenue")
    trend_df = daily_totals.withColumns(
        {
            "revenue_7d_avg": revenue_sum.over(day_window.rangeBetween(-6, 0)).cast(
                "double"
            )
            / 7,
            "revenue_ytd": revenue_sum.over(ytd_window).cast("decimal(28, 2)"),
            "revenue_year_ago": coalesce(
                F.max("revenue").over(day_window.rangeBetween(-364, -364)), lit(0)
            ),
        }
    )
    return trend_df.filter("shown").drop("shown", "day")


def vendor_scorecard(trips: DataFrame) -> DataFrame:
    """Compute each vendor's monthly market share, revenue rank, and store-and-forward and dispute rates."""
    vendor_stats = trips.groupBy(pickup_month(), "vendor_id").agg(
        *trip_revenue_aggs(),
        expr("count_if(store_and_fwd_flag = 'Y') / count(*) AS forwarded_share"),
        expr(
            f"count_if(payment_type = {DISPUTE_PAYMENT_TYPE}) / count(*) AS disputed_share"
        ),
    )
    month_window = Window.partitionBy("pickup_month")
    return VENDORS.label(vendor_stats).select(
        "pickup_month",
        "vendor_id",
        "vendor_name",
        "trips",
        "revenue",
        safe_divide("trips", F.sum("trips").over(month_window)).alias("market_share"),
        "forwarded_share",
        "disputed_share",
        rank().over(month_window.orderBy(desc("revenue"))).alias("revenue_rank"),
    )


def payment_mix(trips: DataFrame) -> DataFrame:
    """Aggregate trips, fares and tips by service, month and payment type."""
    with_cents = trips.withColumns(
        {"fare": to_cents("fare_amount"), "tip": to_cents("tip_amount")}
    )
    payment_totals = with_cents.groupBy(
        "taxi_type", pickup_month(), "payment_type"
    ).agg(
        count("*").alias("trips"),
        sum_cents("fare").alias("fares"),
        sum_cents("tip").alias("tips"),
        expr("count_if(tip > 0) AS tipped_trips"),
    )
    return PAYMENTS.label(payment_totals).select(
        "taxi_type",
        "pickup_month",
        "payment_type",
        "payment_desc",
        "trips",
        safe_divide(
            "trips",
            F.sum("trips").over(Window.partitionBy("taxi_type", "pickup_month")),
        ).alias("trip_share"),
        "fares",
        "tips",
        when(col("fares") > 0, safe_divide("tips", "fares")).alias("tip_rate"),
        "tipped_trips",
    )


def charge_breakdown(trips: DataFrame) -> DataFrame:
    """Aggregate collected, refunded and net amounts by service, month and charge type."""
    charge_cents = trips.select(
        "taxi_type", pickup_month(), *[to_cents(name).alias(name) for name in CHARGES]
    )
    aggs = [
        struct(
            expr(f"count_if({name} > 0) AS charged_trips"),
            sum_cents(expr(f"greatest({name}, 0)")).alias("collected"),
            sum_cents(expr(f"greatest(-{name}, 0)")).alias("refunded"),
        ).alias(name)
        for name in CHARGES
    ]
    group_keys = ["taxi_type", "pickup_month"]
    charge_totals = (
        charge_cents.groupBy(*group_keys)
        .agg(*aggs)
        .unpivot(group_keys, list(CHARGES), "charge", "totals")
    )
    net_expr = (
        "CAST(totals.collected - totals.refunded AS decimal(28, 2)) AS net_amount"
    )
    return charge_totals.selectExpr(*group_keys, "charge", "totals.*", net_expr)


def distance_bands(trips: DataFrame) -> DataFrame:
    """Compute trips, revenue and revenue per mile by service and distance band. Upper bounds are inclusive."""
    cases = " ".join(
        f"WHEN miles <= {upper} THEN '{lower}-{upper}'"
        for lower, upper in pairwise(BAND_LIMITS)
    )
    band = f"""CASE WHEN miles IS NULL OR miles < 0 THEN 'unknown' WHEN miles = 0 THEN 'zero'
                    {cases} ELSE '{BAND_LIMITS[-1]}+' END AS band"""
    with_miles = trips.withColumn("miles", finite_or_null("trip_distance"))
    band_totals = with_miles.groupBy("taxi_type", expr(band)).agg(
        *trip_revenue_aggs(), expr("sum(miles) FILTER (WHERE miles >= 0) AS miles")
    )
    return band_totals.select(
        "taxi_type",
        "band",
        "trips",
        safe_divide(
            "trips", F.sum("trips").over(Window.partitionBy("taxi_type"))
        ).alias("trip_share"),
        "revenue",
        "miles",
        safe_divide("revenue", "miles").alias("revenue_per_mile"),
    )


def revenue_deciles(trips: DataFrame) -> DataFrame:
    """Split each service's paid trips into deciles by total amount to show revenue concentration.

    Uses cumulative counts instead of ranking individual trips. Trips with the same amount occupy a
    contiguous range of ranks, which is split across the deciles it overlaps.
    """
    paid_trips = trips.select(
        "taxi_type", to_cents("total_amount").alias("cents")
    ).filter("cents > 0")
    ranges = cumulative_value_counts(paid_trips, ["taxi_type"], "cents").selectExpr(
        "taxi_type",
        "cents",
        "copies_so_far - copies AS start",
        "copies_so_far AS stop",
        "copies_total AS n",
    )
    exploded = ranges.withColumn(
        "decile",
        expr("explode(sequence(10 * start div n + 1, 10 * (stop - 1) div n + 1))"),
    )
    overlap = expr(
        "least(stop, (decile * n + 9) div 10) - greatest(start, ((decile - 1) * n + 9) div 10)"
    )
    allocations = exploded.withColumns(
        {"trips": overlap, "total": cents_to_amount("cents")}
    ).filter("trips > 0")
    deciles = allocations.groupBy(
        "taxi_type", col("decile").cast("int").alias("decile")
    ).agg(
        F.sum("trips").alias("trips"),
        F.min("total").alias("min_total"),
        F.max("total").alias("max_total"),
        sum_amounts(expr("total * trips")).alias("revenue"),
    )
    service_window = Window.partitionBy("taxi_type")
    running_total = F.sum("revenue").over(service_window.orderBy("decile"))
    return deciles.withColumn(
        "cumulative_share",
        safe_divide(running_total, F.sum("revenue").over(service_window)),
    )
