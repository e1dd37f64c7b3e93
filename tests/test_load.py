"""Tests for the end-to-end load, request queue and backfill."""

from pathlib import Path

import pytest

from farehouse.errors import InvalidRequestError, NoFilesError
from farehouse.services import YELLOW
from farehouse.session import create_local_df
from farehouse.warehouse import load
from farehouse.warehouse.dimensions import dimension_listing
from farehouse.warehouse.fact import FactTable
from farehouse.warehouse.load import (
    LoadResult,
    RetryPolicy,
    backfill,
    load_fact,
    load_year,
    read_staged_trips,
)
from farehouse.warehouse.requests import run_requests
from tests.event_log import recorded
from tests.samples import (
    row_multiset,
    corrupt_data_page,
    staged,
    make_trip,
    values,
    write_month,
    make_zones_df,
)

NO_DELAY_RETRY = RetryPolicy(delay_seconds=0)


def test_loads_are_incremental_and_idempotent(spark, warehouse, source):
    write_month(source, 1, [make_trip(), make_trip()])
    write_month(source, 3, [make_trip(3)])
    write_month(warehouse.raw_zone, 4, [make_trip(4)])
    write_month(source, 1, [make_trip()], YELLOW)
    zones_df = make_zones_df(spark)
    assert load_year(warehouse, source, zones_df) == LoadResult(1, 2, 2)
    assert load_year(warehouse, source, zones_df, " Yellow ", "2022") == LoadResult(
        1, 1, 1
    )
    assert load_year(warehouse, source, zones_df) == LoadResult(1, 2, 0)
    assert row_multiset(warehouse.fact.read(), "taxi_type") == {
        ("Green",): 2,
        ("Yellow",): 1,
    }
    assert len(row_multiset(dimension_listing(warehouse), "dimension")) == 5


@pytest.mark.parametrize(
    "service, error", [("shuttle", InvalidRequestError), ("green", NoFilesError)]
)
def test_load_with_invalid_service_or_no_files_writes_nothing(
    spark, warehouse, source, service, error
):
    with pytest.raises(error):
        load_year(warehouse, source, make_zones_df(spark), service)
    assert not Path(warehouse.root).exists()


def test_fact_load_skips_uncommitted_staging_table(spark, warehouse):
    warehouse.staging("green").replace(staged(spark, [make_trip()]))
    warehouse.staging("yellow").replace(staged(spark, [make_trip()], YELLOW))
    Path(warehouse.staging("yellow").path, "_SUCCESS").unlink()
    load_fact(warehouse)
    assert values(warehouse.fact.read(), "taxi_type") == ["Green"]


def test_load_without_staging_is_empty(warehouse):
    assert warehouse.fact.read([load_fact(warehouse)]).isEmpty()


def make_flaky_action(errors: list[Exception], then=lambda *args: "done"):
    def action(*args):
        if errors:
            raise errors.pop()
        return then(*args)

    return action


def test_step_is_retried_twice_unless_error_is_non_retryable():
    assert NO_DELAY_RETRY.run("step", make_flaky_action([OSError()] * 2)) == "done"
    with pytest.raises(OSError):
        NO_DELAY_RETRY.run("step", make_flaky_action([OSError()] * 3))
    with pytest.raises(NoFilesError):
        NO_DELAY_RETRY.run("step", make_flaky_action([NoFilesError("none")]))


def test_queue_continues_after_request_exhausts_retries(
    spark, warehouse, source, monkeypatch
):
    write_month(source, 1, [make_trip()])
    monkeypatch.setattr(
        load, "stage_files", make_flaky_action([OSError()] * 4, then=load.stage_files)
    )
    request_rows = [(2, None, None), (1, "green", "2022")]
    requests_df = create_local_df(
        spark, request_rows, "request_id bigint, service_arg string, year_arg string"
    )
    report_df = run_requests(
        warehouse, source, make_zones_df(spark), requests_df, NO_DELAY_RETRY
    )
    assert report_df.select("request_id", "status", "fact_rows").collect() == [
        (1, "failed", 0),
        (2, "loaded", 1),
    ]


def make_requests_df(spark, *services):
    rows = [(request_id, service, None) for request_id, service in enumerate(services)]
    return create_local_df(
        spark, rows, "request_id bigint, service_arg string, year_arg string"
    )


def test_request_failure_at_any_step_leaves_tables_unchanged(
    spark, warehouse, source, monkeypatch
):
    def snapshot_tables():
        return [
            row_multiset(df)
            for df in (
                read_staged_trips(warehouse),
                dimension_listing(warehouse),
                warehouse.fact.read(),
            )
        ]

    def inject_failure_after(step):
        def action(*args, **kwargs):
            step(*args, **kwargs)
            raise OSError("made-up failure")

        return action

    write_month(source, 1, [make_trip()], YELLOW)
    load_year(warehouse, source, make_zones_df(spark), YELLOW)
    write_month(source, 2, [make_trip(1), make_trip(2)], YELLOW)
    initial_snapshot = snapshot_tables()
    new_zones_df = make_zones_df(spark, [(1, "New", "New", "Core")])
    steps = [
        (load, "land_year"),
        (load, "stage_files"),
        (load, "rebuild_dimensions"),
        (FactTable, "append_new"),
    ]
    failures = [
        (target, name, inject_failure_after(getattr(target, name)))
        for target, name in steps
    ]
    for failure in [*failures, (FactTable, "commit", make_flaky_action([OSError()]))]:
        with monkeypatch.context() as patch:
            patch.setattr(*failure)
            report_df = run_requests(
                warehouse,
                source,
                new_zones_df,
                make_requests_df(spark, "yellow"),
                RetryPolicy(retries=0),
            )
        assert (
            values(report_df, "status") == ["failed"]
            and snapshot_tables() == initial_snapshot
        )
    write_month(source, 1, [make_trip()])
    report_df = run_requests(
        warehouse, source, new_zones_df, make_requests_df(spark, "green")
    )
    assert report_df.select("staged_rows", "appended_rows", "fact_rows").collect() == [
        (1, 1, 2)
    ]


def test_committed_load_is_never_reported_as_failed(
    spark, warehouse, source, monkeypatch
):
    write_month(source, 1, [make_trip()])
    monkeypatch.setattr(warehouse, "take_over", make_flaky_action([OSError()]))
    report_df = run_requests(
        warehouse, source, make_zones_df(spark), make_requests_df(spark, "green")
    )
    assert report_df.select("status", "fact_rows").collect() == [("loaded", 1)]


def test_queue_does_not_rescan_loaded_staging_tables(
    spark, warehouse, source, tmp_path, configure
):
    configure({"spark.sql.maxMetadataStringLength": "10000"})
    write_month(source, 1, [make_trip(), make_trip(), {}])
    write_month(source, 1, [make_trip(), make_trip(pickup=None)], YELLOW)
    with recorded(spark, tmp_path) as metrics:
        report_df = run_requests(
            warehouse,
            source,
            make_zones_df(spark),
            make_requests_df(spark, "green", "yellow", "green"),
        )
    assert report_df.select("staged_rows", "appended_rows", "fact_rows").collect() == [
        (3, 3, 3),
        (2, 2, 5),
        (3, 0, 5),
    ]
    assert not any(
        f"{warehouse.staging(name).path}]" in plan
        for name in ("green", "yellow")
        for plan in metrics.plans
    )


def test_first_successful_request_loads_previously_staged_trips(
    spark, warehouse, source, monkeypatch
):
    warehouse.staging("yellow").replace(
        staged(spark, [make_trip(), make_trip(), {}], YELLOW)
    )
    write_month(source, 1, [make_trip()])
    monkeypatch.setattr(
        FactTable, "commit", make_flaky_action([OSError()], then=FactTable.commit)
    )
    requests_df = make_requests_df(spark, "shuttle", "yellow", "green", "green")
    report_df = run_requests(
        warehouse, source, make_zones_df(spark), requests_df, RetryPolicy(retries=0)
    )
    expected = [("rejected", 0), ("no_files", 0), ("failed", 0), ("loaded", 4)]
    assert report_df.select("status", "appended_rows").collect() == expected


def test_next_request_loads_staging_rows_left_by_failed_replace(
    spark, warehouse, source, monkeypatch
):
    warehouse.staging("green").replace(staged(spark, [make_trip(1)]))
    write_month(source, 1, [make_trip()])
    write_month(source, 1, [], YELLOW)
    monkeypatch.setattr(
        warehouse, "take_over", make_flaky_action([OSError()], then=warehouse.take_over)
    )
    report_df = run_requests(
        warehouse,
        source,
        make_zones_df(spark),
        make_requests_df(spark, "green", "yellow", "yellow"),
    )
    assert report_df.select("status", "appended_rows").collect() == [
        ("loaded", 1),
        ("loaded", 1),
        ("loaded", 0),
    ]


def test_backfill_loads_each_trip_from_earliest_year_and_skips_corrupt_files(warehouse):
    raw_zone = warehouse.raw_zone
    write_month(raw_zone, 11, [make_trip(total_amount=1.0)], year=2021)
    write_month(raw_zone, 12, [make_trip(total_amount=-1.0)], year=2021)
    write_month(
        raw_zone, 2, [make_trip(total_amount=99.0), make_trip(1, total_amount=2.0)]
    )
    corrupt_data_page(write_month(raw_zone, 5, [make_trip(2)]))
    write_month(raw_zone, 7, [make_trip(total_amount=3.0)], YELLOW)
    for _ in range(2):
        assert [file.month for file in backfill(warehouse) if file.fault] == [5]
        assert values(warehouse.fact.read()) == [-1.0, 1.0, 2.0, 3.0]
