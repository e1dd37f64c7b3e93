"""Tests for scratch table scoping and cleanup."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from farehouse.scratch import make_iteration_materializer, materialize, scratch_scope
from farehouse.session import run_in_parallel
from farehouse.sources import filesystem


def stored_file(spark):
    return materialize(spark.range(1, numPartitions=1)).inputFiles()[0]


def files_exist(spark, *paths):
    return [filesystem.exists(spark, path) for path in paths]


def test_scope_deletes_only_its_own_tables(spark):
    unscoped_file = stored_file(spark)
    with scratch_scope(spark):
        outer_file = stored_file(spark)
        with scratch_scope(spark):
            inner_file = stored_file(spark)
        second_outer_file = stored_file(spark)
        assert files_exist(spark, outer_file, inner_file, second_outer_file) == [
            True,
            False,
            True,
        ]
    assert files_exist(
        spark, unscoped_file, outer_file, second_outer_file, stored_file(spark)
    ) == [True, False, False, True]


def test_scope_cleans_up_on_exception(spark):
    with pytest.raises(ZeroDivisionError), scratch_scope(spark):
        scoped_file = stored_file(spark)
        raise ZeroDivisionError
    assert files_exist(spark, scoped_file) == [False]
    assert "_work-" not in stored_file(spark)


def test_scope_propagates_to_parallel_jobs_but_not_unrelated_threads(spark):
    with scratch_scope(spark), ThreadPoolExecutor(1) as pool:
        (scoped_file,) = run_in_parallel(spark, stored_file, [spark])
        unscoped_file = pool.submit(stored_file, spark).result()
    assert files_exist(spark, scoped_file, unscoped_file) == [False, True]


def test_iteration_materializer_created_outside_scope_retains_its_tables(spark):
    materialize_iteration = make_iteration_materializer(spark)
    with scratch_scope(spark):
        retained_df = materialize_iteration(materialize(spark.range(3)))
    assert retained_df.count() == 3
