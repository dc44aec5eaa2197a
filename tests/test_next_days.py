"""Tests for the customer jobs on subsequent daily loads and on invalid input.

All customer data is synthetic.
"""

from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from chronodim.customers.history.event_time import scd2_incremental_materialize
from chronodim.customers.intake.jobs import source_lines_ingest, stage_source
from chronodim.customers.loads import overwrite, versioned
from chronodim.customers.loads.daily import daily_load_gated
from chronodim.customers.model import (
    TABLE_SCHEMAS,
    LOG_LOAD_TIME,
    PROFILE,
    SNAPSHOT_TIME,
    WAREHOUSE,
)
from chronodim.customers.streams.jobs import stream_scd4_feed_load
from chronodim.errors import DataCheckFailed, SchemaDrift
from chronodim.plans import daily
from chronodim.plans.gated import QUARANTINE, get_quarantine_store
from tests.rough_data import DirtyDataGenerator, write_warehouse
from tests.support import (
    arrow_table,
    to_multiset,
    day,
    get_file_mtimes,
    lose_connection,
)

SCHEMA_DRIFT_CASES = {
    "missing": ("city STRING, ", ""),
    "retyped": ("city STRING", "city INT"),
    "added": ("city STRING", "city STRING, zip STRING"),
}


def customer(key, plan="free", **overrides):
    attributes = {"email": "a@example.com", "plan_tier": plan, "updated_at": day(0)}
    return {
        "customer_id": key,
        "update_id": key,
        "extracted_at": day(1),
        **attributes,
        **overrides,
    }


def days_after_snapshot(days):
    return SNAPSHOT_TIME + timedelta(days=days)


@pytest.fixture
def data(tmp_path_factory):
    """Return a factory that writes the given tables to a new warehouse and returns its path."""
    return lambda **tables: write_warehouse(tmp_path_factory.mktemp("data"), tables)


def with_one_drifted_file(data_dir, table, drift):
    (data_dir / f"{table}.parquet").mkdir()
    schemas = [
        TABLE_SCHEMAS[table],
        TABLE_SCHEMAS[table].replace(*SCHEMA_DRIFT_CASES[drift]),
        TABLE_SCHEMAS[table],
    ]
    for n, schema in enumerate(schemas):
        rows = arrow_table([customer(n)], schema)
        pq.write_table(rows, data_dir / f"{table}.parquet" / f"{n} a.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    ("job", "table", "drift"),
    [
        *(
            (scd2_incremental_materialize, "src_customers_daily", drift)
            for drift in SCHEMA_DRIFT_CASES
        ),
        *((daily_load_gated, "src_customers", drift) for drift in SCHEMA_DRIFT_CASES),
        (overwrite.scd1_merge, "src_customers", "missing"),
        (versioned.scd2_dedup_merge, "src_customer_updates", "retyped"),
    ],
)
def test_schema_drift_in_single_file_fails_job(spark, tmp_path, job, table, drift):
    with pytest.raises(SchemaDrift, match="1%20a.parquet"):
        job(
            spark,
            with_one_drifted_file(tmp_path, table, drift),
            str(tmp_path / "target"),
        )
    assert not get_file_mtimes(tmp_path / "target")


def test_restaging_overwrites_table(spark, data, tmp_path):
    stage_source(spark, data(src_customer_updates=[customer(1)]), str(tmp_path))
    staged_df = stage_source(
        spark, data(src_customer_updates=[customer(2)]), str(tmp_path)
    )
    assert [row.customer_id for row in staged_df.collect()] == [2]


@pytest.mark.parametrize(
    ("job", "plans"),
    [
        (overwrite.scd1_merge, ["starter"]),
        (overwrite.scd4_history_merge, ["free", "starter"]),
        (versioned.scd2_hashdiff_merge, ["free", "starter"]),
    ],
)
def test_new_run_id_loads_changes_and_ignores_unchanged_input(
    spark, data, tmp_path, job, plans
):
    first_dir, second_dir = (
        data(src_customers=[customer(1, plan)]) for plan in ("free", "starter")
    )
    job(spark, first_dir, str(tmp_path))
    loaded_rows = job(
        spark, second_dir, str(tmp_path), "second", days_after_snapshot(1)
    ).collect()
    assert sorted(row.plan_tier for row in loaded_rows) == plans
    assert to_multiset(
        job(spark, second_dir, str(tmp_path), "third", days_after_snapshot(2))
    ) == to_multiset(loaded_rows)


def test_raw_lines_are_parsed_and_written_in_one_job(spark, rough_dir, written_plans):
    source_lines_ingest(spark, rough_dir)
    assert len(written_plans) == 1


@pytest.mark.parametrize(
    ("tables", "strict"),
    [
        ({"src_customers": [customer(1), customer(1)]}, False),
        ({"src_customers": [customer(None)]}, False),
        ({"dim_customer_scd3": [customer(1, customer_key=n) for n in (1, 2)]}, False),
        ({"src_customers": [customer(1), customer(2, email=None)]}, True),
    ],
    ids=["repeated key", "null key", "repeated in a target", "strict"],
)
def test_quality_gate_fails_run_before_writing(spark, data, tmp_path, tables, strict):
    with pytest.raises(DataCheckFailed):
        daily_load_gated(spark, data(**tables), str(tmp_path), strict=strict)
    assert not get_file_mtimes(tmp_path)


def test_quarantined_customer_is_unchanged_after_retry(
    spark, data, tmp_path, monkeypatch
):
    target_dir = str(tmp_path)
    daily_load_gated(spark, data(src_customers=[customer(1), customer(2)]), target_dir)
    second_dir = data(src_customers=[customer(1, "x" * 51, email=None)])
    with monkeypatch.context() as patcher, pytest.raises(ConnectionError):
        patcher.setattr(daily, "load_type2", lose_connection)
        daily_load_gated(
            spark, second_dir, target_dir, "second", days_after_snapshot(1)
        )

    assert sorted(
        daily_load_gated(
            spark, second_dir, target_dir, "second", days_after_snapshot(2)
        ).collect()
    ) == [
        ("quarantine", 1, "not_null:email"),
        ("quarantine", 1, "too_long:plan_tier"),
        ("scd2", 2, "closed"),
    ]
    warehouse = daily.Warehouse(spark, target_dir, WAREHOUSE)
    versions_df = warehouse.read("scd2").select("customer_id", "plan_tier", "valid_to")
    assert to_multiset(versions_df) == to_multiset(
        [(1, "free", None), (2, "free", days_after_snapshot(1))]
    )
    assert to_multiset(
        get_quarantine_store(warehouse).read(QUARANTINE).select("plan_tier")
    ) == to_multiset([("x" * 51,)])


def test_change_feed_load_matches_replay_in_commit_order(spark, rough_dir):
    tables = DirtyDataGenerator(seed=1).tables()
    changes = {r["change_id"]: r for r in tables["src_customers_stream"]}.values()
    changes = [record for record in changes if record["change_action"] == "INSERT"]
    expected_current = {
        row["customer_id"]: dict(row) for row in tables["dim_customer_scd4_current"]
    }
    max_existing_key = max(row["customer_key"] for row in expected_current.values())
    for change in sorted(
        changes, key=lambda record: (record["committed_at"], record["change_id"])
    ):
        row = expected_current.setdefault(
            change["customer_id"], {**change, "dbt_updated_at": LOG_LOAD_TIME}
        )
        if any(row[name] != change[name] for name in PROFILE):
            row.update(
                {name: change[name] for name in PROFILE}, dbt_updated_at=LOG_LOAD_TIME
            )

    result_df = stream_scd4_feed_load(spark, rough_dir)
    assert max(to_multiset(result_df.select("table_name", "row_key")).values()) == 1
    history_cols = ["change_id", "customer_id", *PROFILE]
    current_cols = ["customer_id", "email", *PROFILE]
    history_df = result_df.where("table_name = 'history'").select(history_cols)
    assert to_multiset(history_df) == to_multiset(
        [change[name] for name in history_cols] for change in changes
    )
    existing_key_expr = f"if(row_key <= {max_existing_key}, row_key, NULL)"
    current_df = result_df.where("table_name = 'current'").selectExpr(
        *current_cols, "stamped_at", existing_key_expr
    )
    expected_cols = [*current_cols, "dbt_updated_at", "customer_key"]
    assert to_multiset(current_df) == to_multiset(
        list(map(row.get, expected_cols)) for row in expected_current.values()
    )
