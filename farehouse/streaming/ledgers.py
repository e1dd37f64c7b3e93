"""Streaming per-trip ledgers: current amounts, and charges matched to their reversals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc_nulls_last, expr

from farehouse.functions.money import cents_to_amount, to_cents, revenue, sum_amounts
from farehouse.functions.times import file_month_number, trip_partition
from farehouse.operators.keyed import first_row_per_key
from farehouse.streaming.feed import Feed
from farehouse.streaming.live_table import MONTH_COLUMN, LiveTable


class CurrentAmounts(LiveTable):
    """Row count and net total for the latest revision of each trip key, regardless of arrival order.

    Files without a ``revision`` are the originals, which are older than every revision.
    """

    name = "current_amounts"
    schema = (
        "code_trip bigint, revision int, row_count bigint, net_total decimal(28, 2)"
    )
    roaming_key = ("code_trip",)

    def select(self, feed: Feed) -> DataFrame:
        staged_df = feed.staged(self.spark)
        revision = expr(
            "revision" if "revision" in staged_df.columns else "int(NULL) AS revision"
        )
        return staged_df.select(trip_partition(), "code_trip", revision, "total_amount")

    def summarise(self, batch_df: DataFrame) -> DataFrame:
        by_revision = batch_df.groupBy(MONTH_COLUMN, "code_trip", "revision")
        return by_revision.agg(
            count("*").alias("row_count"), revenue().alias("net_total")
        )

    def combine(self, partials_df: DataFrame) -> DataFrame:
        # Each key now has at most two rows per revision, so aggregation and deduplication can share one shuffle.
        by_revision = partials_df.repartition("code_trip").groupBy(
            MONTH_COLUMN, "code_trip", "revision"
        )
        totals_df = by_revision.agg(
            F.sum("row_count").alias("row_count"),
            sum_amounts("net_total").alias("net_total"),
        )
        return first_row_per_key(
            totals_df, ["code_trip"], [desc_nulls_last("revision")]
        )


class ReversalMatches(LiveTable):
    """Charge and reversal counts per trip key and amount, regardless of arrival order."""

    name = "reversal_ledger"
    schema = "code_trip bigint, cents bigint, charges bigint, reversals bigint, first_charged int, first_reversed int"
    roaming_key = ("code_trip",)

    def select(self, feed: Feed) -> DataFrame:
        columns = [
            to_cents("total_amount").alias("billed"),
            file_month_number().alias("file"),
        ]
        return (
            feed.staged(self.spark)
            .select(trip_partition(), "code_trip", *columns)
            .filter("billed != 0")
        )

    def summarise(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy(
            MONTH_COLUMN, "code_trip", F.abs("billed").alias("cents")
        ).agg(
            expr("count_if(billed > 0) AS charges"),
            expr("count_if(billed < 0) AS reversals"),
            expr("min(IF(billed > 0, file, NULL)) AS first_charged"),
            expr("min(IF(billed < 0, file, NULL)) AS first_reversed"),
        )

    def combine(self, partials_df: DataFrame) -> DataFrame:
        return partials_df.groupBy(MONTH_COLUMN, "code_trip", "cents").agg(
            *[F.sum(name).alias(name) for name in ("charges", "reversals")],
            *[F.min(name).alias(name) for name in ("first_charged", "first_reversed")],
        )

    def read(self) -> DataFrame:
        """Return entries with both a charge and a reversal, with the lag in months between their earliest files."""
        matched_df = (
            super()
            .read()
            .filter("charges > 0 AND reversals > 0")
            .withColumn("amount", cents_to_amount("cents"))
        )
        return matched_df.selectExpr(
            "code_trip",
            "amount",
            "charges",
            "reversals",
            "least(charges, reversals) AS matched_pairs",
            "first_reversed - first_charged AS lag_months",
        )
