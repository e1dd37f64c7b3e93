"""Data quality checks for a dataset's files and trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from farehouse.operators.conform import fact_rows, union_all
from farehouse.operators.keyed import MIN_ARRIVAL, filter_first_arrivals
from farehouse.quality import billing, columns, duplicates, feeds, files, reconciliation
from farehouse.scratch import materialize
from farehouse.services import FILE_COLUMNS, GREEN, SERVICES, YELLOW
from farehouse.sources.dataset import LAYOUTS, Dataset
from farehouse.sources.resends import file_month_predicate, latest_revisions
from farehouse.warehouse.fact import KEY


def raw_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each monthly file's row count and how well its pickup dates match the file's month."""
    return files.file_inventory(Dataset(spark, data_dir).staged_files())


def raw_file_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five raw rows from each green monthly file and log each file's schema."""
    return files.preview_table(Dataset(spark, data_dir).raw(GREEN))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each raw layout differs from the declared schema and any data loss from converting it."""
    data = Dataset(spark, data_dir)
    return union_all(
        files.schema_drift(data.table(name), service, name)
        for name, service in LAYOUTS.items()
    )


def monthly_value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month drift in each file's fares, tips and distances."""
    return files.value_drift(Dataset(spark, data_dir).staged_files())


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each fact column per service: nulls, distinct values, minimum, maximum and negative values."""
    return columns.column_profile(Dataset(spark, data_dir).trips())


def orphan_code_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report codes used by trips that have no matching dimension row."""
    data = Dataset(spark, data_dir)
    return columns.orphan_codes(data.trips(), data.zones())


def repeated_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate trip keys and their causes."""
    return duplicates.repeated_keys(Dataset(spark, data_dir).trips())


def reversal_netting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report charges offset by reversals and those still outstanding, per service and month."""
    return duplicates.net_reversals(Dataset(spark, data_dir).trips())


def near_duplicate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate trips whose timestamps differ by up to one minute."""
    return duplicates.near_duplicates(Dataset(spark, data_dir).trips())


def fare_total_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report totals that do not equal the sum of their charges, per vendor and file."""
    data = Dataset(spark, data_dir)
    return billing.find_total_mismatches(
        union_all(data.staged(service) for service in SERVICES)
    )


def route_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips whose fare is an outlier for their route."""
    return billing.fare_outliers(Dataset(spark, data_dir).trips())


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lag, in months, before late-arriving trips appear in the source files."""
    return feeds.late_arrivals(Dataset(spark, data_dir).trips(keep=list(FILE_COLUMNS)))


def late_trip_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each month's current completeness and its final trip count, including late-arriving rows."""
    return feeds.expected_late_trips(
        Dataset(spark, data_dir).trips(keep=list(FILE_COLUMNS))
    )


def vendor_feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps longer than six hours in which a vendor reported no pickups."""
    return feeds.feed_gaps(Dataset(spark, data_dir).trips())


def resend_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trips added, removed or changed by the latest revision of each re-sent month."""
    data = Dataset(spark, data_dir)
    resent_df = latest_revisions(data.staged_resends())
    return reconciliation.diff_resends(
        data.staged(YELLOW).filter(file_month_predicate(resent_df)), resent_df
    )


def fact_source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile append-only loads of every revision against the currently published source files."""
    data = Dataset(spark, data_dir)
    original_df = data.staged(YELLOW)
    resends_df = data.staged_resends()
    revision = coalesce("revision", lit(MIN_ARRIVAL))
    loaded_df = filter_first_arrivals(
        union_all([original_df, resends_df]), KEY, arrival=revision, store=materialize
    )
    published_df = union_all(
        [
            original_df.filter(~file_month_predicate(resends_df)),
            latest_revisions(resends_df),
        ]
    )
    return reconciliation.reconcile(
        fact_rows(loaded_df, YELLOW), fact_rows(published_df, YELLOW)
    )
