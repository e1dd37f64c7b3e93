"""End-to-end CLI tests, from monthly source files to reports."""

import pytest

from farehouse.cli import main
from tests.samples import make_trip, values, write_month


@pytest.fixture
def zones(tmp_path) -> str:
    path = tmp_path / "zones.csv"
    path.write_text(
        '"LocationID","Borough","Zone","service_zone"\n74,"Northside","Old Harbour","Core"\n'
    )
    return str(path)


def test_load_and_report(spark, warehouse, source, zones, tmp_path):
    write_month(source, 1, [make_trip(), make_trip(1)])
    assert (
        main(
            [
                "load",
                "--warehouse",
                warehouse.root,
                "--source",
                source,
                "--zones",
                zones,
            ]
        )
        == 0
    )
    assert (
        main(
            [
                "report",
                "service_split",
                "--warehouse",
                warehouse.root,
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert values(spark.read.parquet(str(tmp_path / "out")), "green_pickups") == [2]


def test_custom_airport_labels_and_publish(spark, warehouse, source, zones, tmp_path):
    write_month(source, 1, [make_trip()])
    steps = [
        ["load", "--source", source, "--zones", zones],
        [
            "report",
            "airport_trips",
            "--airport-labels",
            "EWR",
            "Core",
            "--output",
            str(tmp_path / "out"),
        ],
        ["publish", "--prefix", f"{tmp_path}/star/"],
    ]
    assert [main([*step, "--warehouse", warehouse.root]) for step in steps] == [
        0
    ] * len(steps)
    assert values(spark.read.parquet(str(tmp_path / "out")), "airport_id") == [74]
    assert len(list((tmp_path / "star").iterdir())) == 6


def test_pipeline_steps_run_individually(spark, warehouse, source, zones, tmp_path):
    write_month(source, 1, [make_trip()])
    pending_dir, archive_dir, export_dir = (
        str(tmp_path / name) for name in ("pending", "archive", "outside")
    )
    steps = [
        ["land", "--source", source],
        ["stage"],
        ["dimensions", "--zones", zones],
        ["append-valid"],
        ["pending", "--output", pending_dir],
        ["append", "--match", "identity"],
        ["archive", "--archive", archive_dir],
        ["export", "--target", export_dir, "--option", "compression=gzip"],
        ["truncate", "staging_green"],
    ]
    assert [main([*step, "--warehouse", warehouse.root]) for step in steps] == [
        0
    ] * len(steps)
    assert values(warehouse.quarantine.read(), "reason") == ["unknown_zone"]
    for path in (warehouse.fact.path, pending_dir, archive_dir, export_dir):
        assert values(spark.read.parquet(path)) == [12.0]
    assert warehouse.staging("green").read().isEmpty()


def test_stream_resumes_from_previous_run(warehouse, source):
    for month in (1, 2):
        write_month(source, month, [make_trip(month)])
        assert (
            main(
                [
                    "stream",
                    "fact_trips",
                    "--warehouse",
                    warehouse.root,
                    "--source",
                    source,
                ]
            )
            == 0
        )
    assert values(warehouse.fact.load_history(), "row_count") == [1, 1]


def test_preview_shows_first_rows_of_each_file(spark, source, tmp_path, caplog):
    write_month(source, 1, [make_trip()] * 7)
    write_month(source, 3, [make_trip()])
    assert main(["preview", "--source", source, "--output", str(tmp_path / "out")]) == 0
    assert values(spark.read.parquet(str(tmp_path / "out")), "preview_no") == [
        1,
        1,
        2,
        3,
        4,
        5,
    ]
    assert caplog.text.count("vendorid:bigint") == 2


@pytest.mark.parametrize(
    "command, complaint",
    [
        (["stage", "--service", "shuttle"], "unknown service"),
        (["dimensions", "--zones", "no-such-zones.csv"], "no zone list"),
        (["report", "monthly_kpis"], "nothing has been loaded"),
    ],
)
def test_invalid_request_exits_with_error(warehouse, caplog, command, complaint):
    assert main([*command, "--warehouse", warehouse.root]) == 1
    assert complaint in caplog.text
