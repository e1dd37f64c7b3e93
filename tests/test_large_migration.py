"""Tests for shuffle volume when adding columns to the fact table, using synthetic data."""

from pyspark.sql.functions import isnan, lit

from farehouse.warehouse.migration import add_fees
from tests.event_log import recorded
from tests.samples import row_multiset, generate_fact_rows


def test_rows_without_fees_are_migrated_without_a_shuffle(spark, warehouse, tmp_path):
    source_df = generate_fact_rows(spark, 0, 20_000).selectExpr(
        "*",
        "IF(vendor_id % 100 = 0, 1.5D, NULL) AS ehail_fee",
        "IF(vendor_id = 7, double('NaN'), NULL) AS district_fee",
    )
    warehouse.fact.append(source_df)
    with recorded(spark, tmp_path) as metrics:
        add_fees(warehouse.fact, source_df, lit(1))
    compare_columns = ["vendor_id", "ehail_fee", isnan("district_fee")]
    assert row_multiset(warehouse.fact.read(), *compare_columns) == row_multiset(
        source_df, *compare_columns
    )
    assert metrics.shuffled_rows < 10_000
