"""Tests for the data types, column names and keys of staging and fact rows."""

import struct
from datetime import datetime, timedelta
from math import inf, nan

import pyarrow as pa
import pytest
import xxhash

from farehouse.errors import InvalidInputError, InvalidRequestError
from farehouse.functions.keys import KEY_INPUTS
from farehouse.operators.conform import FACT_COLUMNS, staged_rows
from farehouse.services import GREEN, SERVICES, YELLOW, parse_service, parse_year
from farehouse.sources.dataset import Dataset
from tests.comparison import to_tuples
from tests.samples import (
    make_fact_df,
    make_raw_schema,
    make_raw_table,
    staged,
    make_trip,
    values,
)

GREEN_KEY = -8574272198651600766


@pytest.mark.parametrize(
    "service, changes, key",
    [
        (GREEN, {}, GREEN_KEY),
        (
            GREEN,
            {"total_amount": -12.0, "payment_type": 4, "passenger_count": 1.9},
            GREEN_KEY,
        ),
        (YELLOW, {}, 7672215072832610289),
        (GREEN, {"passenger_count": None}, -7466315849111520005),
        (GREEN, {"dolocationid": None}, -4634268683660661034),
        (GREEN, {"pulocationid": None, "dolocationid": 74}, -4634268683660661034),
    ],
)
def test_trip_keys_are_stable(spark, service, changes, key):
    assert values(
        make_fact_df(spark, [make_trip(**changes)], service), "code_trip"
    ) == [key]


@pytest.mark.parametrize("service", SERVICES)
def test_key_is_chained_xxh64(spark, awkward_dir, service):
    formats = ["<q", "<q", "<q", "<i", "<d", "<i", "<i", None]
    for *inputs, key in to_tuples(
        Dataset(spark, awkward_dir).staged(service).select(*KEY_INPUTS, "code_trip")
    ):
        expected = 42
        for value, fmt in zip(inputs, formats):
            if isinstance(value, datetime):
                value = (value - datetime(1970, 1, 1)) // timedelta(microseconds=1)
            if value is not None:
                expected = xxhash.xxh64_intdigest(
                    struct.pack(fmt, value + 0) if fmt else value.encode(), expected
                )
        assert key % 2**64 == expected


def test_key_is_independent_of_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    assert values(staged(spark, [make_trip()]), "code_trip") == [GREEN_KEY]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_integer_cast_truncates_toward_zero_or_returns_null(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    counts = [
        1.9,
        -1.9,
        2147483647.9,
        -2147483648.9,
        2147483648.0,
        -2147483649.0,
        nan,
        inf,
    ]
    staged_df = staged(spark, [make_trip(passenger_count=count) for count in counts])
    assert values(staged_df, "passenger_count") == [None] * 4 + [
        -2147483648,
        -1,
        1,
        2147483647,
    ]


def test_staging_normalizes_column_case_and_types_and_keeps_extra_columns(spark):
    schema = make_raw_schema(
        GREEN, vendorid=None, VendorID=pa.string(), **{"odd.`name`": pa.float64()}
    )
    raw_df = spark.createDataFrame(
        make_raw_table(GREEN, [make_trip(VendorID="2", **{"odd.`name`": 0.5})], schema)
    )
    row = staged_rows(raw_df, GREEN).first()
    assert (row["vendorid"], row["odd.`name`"], row["code_trip"]) == (2, 0.5, GREEN_KEY)


def test_missing_required_column_is_named_in_error(spark):
    raw_df = spark.createDataFrame(make_raw_table(GREEN, [make_trip()]))
    with pytest.raises(InvalidInputError, match="tpep_pickup_datetime"):
        staged_rows(raw_df, YELLOW)


def test_both_services_conform_to_fact_schema(spark):
    green_df, yellow_df = (
        make_fact_df(spark, [make_trip(airport_fee=1.25, trip_type=2)], service)
        for service in SERVICES
    )
    assert green_df.dtypes == yellow_df.dtypes == list(FACT_COLUMNS.items())
    combined_df = green_df.union(yellow_df).select(
        "taxi_type", "airport_fee", "trip_type"
    )
    assert combined_df.collect() == [("Green", None, 2), ("Yellow", 1.25, None)]


def test_argument_parsing_ignores_padding_and_case():
    assert (parse_service(" YelloW "), parse_year(" 2021 "), parse_year(2022)) == (
        YELLOW,
        2021,
        2022,
    )


@pytest.mark.parametrize(
    "text", ["", "shuttle", "2o23", "22", "20222", "２０２２", "2022\n", "../green"]
)
def test_invalid_arguments_are_rejected(text):
    for parse in (parse_service, parse_year):
        with pytest.raises(InvalidRequestError):
            parse(text)
