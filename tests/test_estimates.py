"""Check estimates, samples and previews against exact results, within their documented tolerances."""

from bisect import bisect_right
from math import ceil, floor, sqrt

from farehouse.plans.quality.queries import raw_file_preview
from farehouse.plans.reports.queries import (
    approx_distinct_trips,
    approx_fare_quantiles,
    stratified_trip_sample,
)
from tests.comparison import to_arrow_table, query_trips

TRIPS_WITH_BOROUGH_SQL = (
    "trips LEFT JOIN zone_lookup ON locationid = pickup_location_id"
)


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact_counts = query_trips(
        data_dir,
        """SELECT taxi_type, period, count(*), count(DISTINCT code_trip),
                  count(DISTINCT pickup_location_id || '>' || dropoff_location_id)
           FROM (SELECT *, unnest([strftime(pickup_month, '%Y-%m'), strftime(pickup_month, '%Y'), 'all']) AS period
                 FROM trips WHERE pickup_month IS NOT NULL)
           GROUP BY ALL""",
    )
    for actual, expected in zip(
        sorted(approx_distinct_trips(spark, data_dir).collect()),
        sorted(exact_counts),
        strict=True,
    ):
        assert actual[:3] == expected[:3]
        assert all(
            abs(estimate - count) <= max(2, 0.05 * count)
            for estimate, count in zip(actual[3:], expected[3:])
        )


def test_fare_quantiles_are_within_rank_error_tolerance(spark, data_dir):
    query = "SELECT taxi_type, pickup_location_id, list_sort(list(fare_amount)) FROM trips WHERE isfinite(fare_amount)"
    fares_by_group = {
        (service, zone): fares
        for service, zone, fares in query_trips(data_dir, f"{query} GROUP BY ALL")
    }
    actual = {
        row[:2]: row[2:] for row in approx_fare_quantiles(spark, data_dir).collect()
    }
    assert actual.keys() == fares_by_group.keys()
    for group, (count, *quantiles) in actual.items():
        assert count == len(fares_by_group[group]) and quantiles == sorted(quantiles)
        for probability, fare in zip((0.5, 0.9, 0.99), quantiles):
            assert (
                fare
                in fares_by_group[group][
                    max(floor((probability - 0.005) * count) - 1, 0) : ceil(
                        (probability + 0.005) * count
                    )
                ]
            )


def test_sample_has_expected_number_of_source_rows_per_stratum(spark, data_dir):
    sample = to_arrow_table(stratified_trip_sample(spark, data_dir))
    unmatched_sql = f"""SELECT * EXCLUDE (stratum_rows, sample_weight) FROM drawn
                   EXCEPT ALL SELECT fact.*, borough FROM {TRIPS_WITH_BOROUGH_SQL}"""
    assert query_trips(data_dir, unmatched_sql, drawn=sample) == []
    sizes_sql = "SELECT taxi_type, pickup_borough, stratum_rows, count(*), sample_weight FROM drawn GROUP BY ALL"
    strata = query_trips(
        data_dir,
        f"SELECT taxi_type, borough, count(*) FROM {TRIPS_WITH_BOROUGH_SQL} GROUP BY ALL",
    )
    expected = {
        (service, borough, n, ceil(n / 100), n / ceil(n / 100))
        for service, borough, n in strata
    }
    assert set(query_trips(data_dir, sizes_sql, drawn=sample)) == expected


def test_sample_matches_stratum_distribution(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    sample = to_arrow_table(stratified_trip_sample(spark, data_dir))
    for column in ("pickup_datetime", "total_amount"):
        sorted_values_sql = (
            f"list({column} ORDER BY {column}) FILTER ({column} IS NOT NULL)"
        )
        query = f"""SELECT part, whole
                    FROM (SELECT taxi_type, pickup_borough AS borough, {sorted_values_sql} AS part FROM drawn GROUP BY ALL)
                    JOIN (SELECT taxi_type, borough, {sorted_values_sql} AS whole FROM {TRIPS_WITH_BOROUGH_SQL} GROUP BY ALL)
                        USING (taxi_type, borough)"""
        for sample_values, population in query_trips(data_dir, query, drawn=sample):
            ks_statistic = max(
                abs(
                    bisect_right(sample_values, x) / len(sample_values)
                    - bisect_right(population, x) / len(population)
                )
                for x in population
            )
            assert ks_statistic <= 3 / sqrt(len(sample_values))


def test_preview_returns_up_to_five_source_rows_and_logs_schema_per_file(
    spark, data_dir, caplog
):
    with caplog.at_level("INFO", "farehouse"):
        preview = to_arrow_table(raw_file_preview(spark, data_dir))
    columns = ", ".join(name for name in preview.column_names if name != "preview_no")
    unmatched_sql = (
        f"SELECT {columns} FROM shown EXCEPT ALL SELECT {columns} FROM green_trips"
    )
    assert query_trips(data_dir, unmatched_sql, shown=preview) == []
    row_numbers_sql = "SELECT file_year, file_month, list_sort(list(preview_no)) FROM shown GROUP BY ALL"
    expected_sql = "SELECT file_year, file_month, range(1, least(count(*), 5) + 1) FROM green_trips GROUP BY ALL"
    expected = query_trips(data_dir, expected_sql)
    assert sorted(query_trips(data_dir, row_numbers_sql, shown=preview)) == sorted(
        expected
    )
    assert caplog.text.count("lpep_pickup_datetime:timestamp_ntz") == len(expected)
