"""Test reports on three synthetic customers against hand-calculated expected rows."""

from datetime import date, datetime, timedelta

import pytest

from chronodim.customers.feeds import jobs as feeds
from chronodim.customers.history.upkeep import scd4_drop_retries
from chronodim.customers.reads.jobs import scd2_hybrid_view
from chronodim.customers.reports import lifecycle, revenue
from tests.rough_data import write_warehouse
from tests.support import to_multiset

JAN, FEB, MID_FEB, MAR = (
    datetime(2024, *month_day) for month_day in ((1, 10), (2, 10), (2, 20), (3, 10))
)
FEBRUARY = date(2024, 2, 1)
MARCH = date(2024, 3, 1)
NEW_YEAR = date(2024, 1, 1)


def version(customer_key, customer_id, city, plan, start, end):
    return (
        customer_key,
        customer_id,
        "a@example.com",
        city,
        plan,
        "active",
        "",
        start,
        end,
        not end,
        start,
    )


def record(change_id, customer_id, plan, action, is_update, committed_at):
    return (
        change_id,
        customer_id,
        None,
        None,
        plan,
        None,
        JAN,
        action,
        is_update,
        committed_at,
    )


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Write the test warehouse and return its path.

    Customer 1 has a cosmetic city change, then upgrades. Customer 2 is deleted and reinserted.
    """
    tables = {
        "dim_customer_scd2": [
            version(1, 1, "Oslo", "free", JAN, FEB),
            version(2, 1, "oslo ", "free", FEB, MAR),
            version(3, 1, None, "starter", MAR, None),
            version(4, 2, "Rome", "free", JAN, MID_FEB),
            version(5, 2, "Rome", "free", MAR, None),
        ],
        "usage_charges": [
            (n, 1, "usage", 10, ts, ts) for n, ts in enumerate([FEB, MID_FEB, MAR])
        ],
        "src_customer_updates": [(7, 1, None, None, "enterprise", None, MID_FEB, MAR)],
        "src_customers": [(1, None, None, "free", None, JAN)],
        "src_customers_stream": [
            record(1, 1, "starter", "DELETE", True, FEB),
            record(2, 1, "enterprise", "INSERT", True, FEB),
            record(3, 2, "free", "DELETE", False, FEB),
            record(4, 3, "free", "INSERT", False, FEB),
            record(5, 3, "starter", "INSERT", True, MID_FEB),
            record(6, 3, "starter", "DELETE", False, MAR),
        ],
        "dim_customer_scd4_history": [
            (
                key,
                1,
                "Oslo",
                "free",
                "active",
                JAN + timedelta(minutes=minutes),
                "pipeline",
            )
            for key, minutes in ((1, 0), (2, 5), (3, 5000))
        ],
    }
    return write_warehouse(tmp_path_factory.mktemp("worked"), tables)


def test_restates_only_charges_between_update_and_next_version(spark, data_dir):
    restated_df = revenue.fact_restatement(spark, data_dir)
    assert to_multiset(restated_df) == to_multiset(
        [(1, 1, MID_FEB, 10, 2, "free", 7, "enterprise")]
    )


def test_cohort_retention_reflects_churn_and_reactivation(spark, data_dir):
    assert to_multiset(lifecycle.cohort_retention(spark, data_dir)) == to_multiset(
        [(NEW_YEAR, 1, 2, 2, 1.0), (NEW_YEAR, 2, 2, 1, 0.5), (NEW_YEAR, 3, 2, 2, 1.0)]
    )


def test_daily_counts_change_at_version_boundaries(spark, data_dir):
    counts = lifecycle.daily_customer_counts(spark, data_dir).collect()

    def get_counts(*month_day):
        return {
            r.plan_tier: r.customers
            for r in counts
            if r.snapshot_date == date(2024, *month_day)
        }

    assert [
        get_counts(1, 9),
        get_counts(1, 10),
        get_counts(2, 19),
        get_counts(2, 20),
    ] == [{}, *[{"free": 2}] * 2, {"free": 1}]
    assert get_counts(3, 10) == get_counts(3, 31) == {"free": 1, "starter": 1}


def test_plan_spells_span_city_changes_and_split_at_gaps(spark, data_dir):
    assert sorted(lifecycle.plan_spells(spark, data_dir).collect()) == [
        (1, 1, "free", JAN, MAR, 2),
        (1, 2, "starter", MAR, None, 1),
        (2, 1, "free", JAN, MID_FEB, 1),
        (2, 2, "free", MAR, None, 1),
    ]


def test_transition_matrix_counts_only_plan_changes(spark, data_dir):
    transitions_df = lifecycle.plan_transition_matrix(spark, data_dir)
    assert to_multiset(transitions_df) == to_multiset(
        [(NEW_YEAR, "free", "starter", 1, 1, 1.0)]
    )


def test_change_profile_counts_cosmetic_single_column_and_to_null_changes(
    spark, data_dir
):
    assert sorted(lifecycle.column_change_profile(spark, data_dir).collect()) == [
        (FEBRUARY, "city", 1, 1, 0, 0, 1, 1),
        (MARCH, "city", 1, 1, 1, 0, 0, 0),
        (MARCH, "plan_tier", 1, 1, 0, 0, 0, 0),
    ]


def test_hybrid_view_adds_previous_and_current_plan_to_each_version(spark, data_dir):
    plan_columns = [
        "customer_key",
        "prev_plan_tier",
        "plan_changed_at",
        "current_plan_tier",
    ]
    assert sorted(scd2_hybrid_view(spark, data_dir).select(plan_columns).collect()) == [
        (1, None, None, "starter"),
        (2, None, None, "starter"),
        (3, "free", MAR, "starter"),
        (4, None, None, "free"),
        (5, None, None, "free"),
    ]


def test_feed_integrity_check_detects_each_type_of_missing_record(spark, data_dir):
    assert sorted(feeds.feed_integrity_check(spark, data_dir).collect()) == [
        (1, "stale_image", 1),
        (3, "delete_of_absent", 2),
        (5, "insert_over_existing", 3),
        (5, "unpaired_update", 3),
    ]


def test_insert_then_delete_produces_no_net_change(spark, data_dir):
    net_changes_df = feeds.feed_net_changes(spark, data_dir)
    assert to_multiset(
        net_changes_df.select("customer_id", "change_action", "is_update", "plan_tier")
    ) == to_multiset(
        [
            (1, "DELETE", True, "starter"),
            (1, "INSERT", True, "enterprise"),
            (2, "DELETE", False, "free"),
        ]
    )


def test_deduplicates_history_entries_only_within_retry_window(spark, data_dir):
    assert to_multiset(
        scd4_drop_retries(spark, data_dir).select("history_key")
    ) == to_multiset([(1,), (3,)])
