"""Test each customer job against its reference SQL."""

import importlib
import inspect
import pkgutil
from pathlib import Path

import pytest

from chronodim import customers
from chronodim.customers import Job, expected_sql
from tests.support import (
    to_multiset,
    connect_duckdb,
    get_file_mtimes,
    get_physical_plan,
)


def jobs_with_sql() -> list[Job]:
    module_infos = pkgutil.walk_packages(customers.__path__, f"{customers.__name__}.")
    modules = [importlib.import_module(module.name) for module in module_infos]
    return [
        function
        for module in modules
        for _, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and expected_sql(function)
    ]


parametrize_all_jobs = pytest.mark.parametrize(
    "job", jobs_with_sql(), ids=lambda job: job.__name__
)


def assert_matches_sql(spark, job: Job, data_dir: str, **options) -> None:
    result_df = job(spark, data_dir, **options)
    expected = connect_duckdb(data_dir).execute(expected_sql(job))
    assert result_df.columns == [column[0] for column in expected.description]
    assert to_multiset(result_df) == to_multiset(expected.fetchall())
    assert_scalable_plan(get_physical_plan(result_df))


def assert_scalable_plan(plan: str) -> None:
    assert not [
        node for node in ("Cartesian", "NestedLoop", "BatchEvalPython") if node in plan
    ]


def test_every_sql_file_belongs_to_a_job():
    files = Path(customers.__file__).parent.rglob("*.sql")
    assert sorted(file.stem for file in files) == sorted(
        job.__name__ for job in jobs_with_sql()
    )


@parametrize_all_jobs
def test_matches_sql_on_dirty_data_and_retry_is_idempotent(
    spark, job, rough_dir, tmp_path, written_plans
):
    job_params = inspect.signature(job).parameters
    options = {
        k: v
        for k, v in {"target": str(tmp_path), "run_id": "one"}.items()
        if k in job_params
    }
    assert_matches_sql(spark, job, rough_dir, **options)
    assert_scalable_plan("".join(written_plans))
    if options:
        mtimes_before = get_file_mtimes(tmp_path)
        assert_matches_sql(spark, job, rough_dir, **options)
        assert mtimes_before and get_file_mtimes(tmp_path) == mtimes_before


@pytest.mark.parametrize(
    "name", ["scd2_backfill", "scd2_temporal_join", "fact_key_audit"]
)
def test_timeline_jobs_match_sql_with_hot_key_splitting(
    spark, name, rough_dir, small_slices
):
    (job,) = (job for job in jobs_with_sql() if job.__name__ == name)
    assert_matches_sql(spark, job, rough_dir)


@pytest.mark.exhaustive
@parametrize_all_jobs
def test_matches_sql_on_dirty_data_with_hot_key_splitting(
    spark, job, rough_dir, small_slices
):
    assert_matches_sql(spark, job, rough_dir)


@pytest.mark.exhaustive
@parametrize_all_jobs
def test_matches_sql_on_sample_warehouse(spark, job, sample_dir):
    assert_matches_sql(spark, job, sample_dir)


@pytest.mark.exhaustive
@parametrize_all_jobs
def test_matches_sql_on_empty_tables(spark, job, empty_dir):
    assert_matches_sql(spark, job, empty_dir)
