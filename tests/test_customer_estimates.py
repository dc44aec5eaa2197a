"""Test customer jobs that have no reference SQL, using brute force, error bounds and held-out labels."""

from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from chronodim.analytics.sizing import approx_distinct_keys
from chronodim.customers.history.event_time import late_arrival_rekey_facts
from chronodim.customers.model import PLAN_TIERS
from chronodim.customers.reports import capacity, lifecycle
from tests.rough_data import DirtyDataGenerator, write_warehouse
from tests.support import to_multiset, connect_duckdb

STATE_AS_OF_SQL = """
    SELECT customer_id, plan_tier, account_status FROM dim_customer_scd2
    WHERE valid_from <= $t AND $t < coalesce(valid_to, 'infinity')
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY valid_from DESC, customer_key DESC) = 1"""


@pytest.fixture(params=["sample_dir", "rough_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def large_dir(data_root) -> str:
    """Return the path of a dataset large enough to switch sketches from exact to estimation mode."""
    return str(data_root / "sf0.1")


def test_approx_touched_customers_is_within_five_percent(spark, large_dir):
    cursor = connect_duckdb(large_dir).execute(
        """SELECT received_at::DATE, list(customer_id) FROM src_customer_updates
           WHERE customer_id IS NOT NULL GROUP BY 1"""
    )
    ids_by_date = dict(cursor.fetchall())
    result = capacity.approx_touched_customers(spark, large_dir).collect()
    assert {row.received_date: row.deliveries for row in result} == {
        day: len(customer_ids) for day, customer_ids in ids_by_date.items()
    }
    for row in result:
        for window_days in capacity.LOAD_INTERVAL_DAYS:
            window = (
                row.received_date - timedelta(days=offset)
                for offset in range(window_days)
            )
            exact_count = len(
                {
                    customer_id
                    for day in window
                    for customer_id in ids_by_date.get(day, [])
                }
            )
            assert abs(row[f"customers_{window_days}d"] - exact_count) <= max(
                0.05 * exact_count, 2
            )


def test_approx_distinct_keys_ignores_duplicates_and_partitioning(spark):
    log_df = spark.range(20_000, numPartitions=1).selectExpr(
        "id", "TIMESTAMP_NTZ '2024-01-01' AS at"
    )
    baseline, with_duplicates = (
        to_multiset(approx_distinct_keys(df, "id", "at", [1, 7]).drop("deliveries"))
        for df in (log_df, log_df.union(log_df).repartition(5))
    )
    assert baseline == with_duplicates


def test_arrival_lag_percentiles_are_observed_values_within_rank_error(
    spark, large_dir
):
    cursor = connect_duckdb(large_dir).execute(
        """SELECT date_trunc('week', received_at)::DATE,
               list(floor((epoch_us(received_at) - epoch_us(updated_at)) / 1e6)::BIGINT)
           FROM (SELECT DISTINCT * FROM src_customer_updates)
           WHERE updated_at IS NOT NULL GROUP BY 1"""
    )
    lags = {week: np.array(values) for week, values in cursor.fetchall()}
    result = capacity.approx_arrival_lag(spark, large_dir).collect()
    assert sorted(row[:3] for row in result) == [
        (week, p, len(lags[week]))
        for week in sorted(lags)
        for p in capacity.LAG_PERCENTILES
    ]
    for week, percentile, count, lag in result:
        ranks = np.flatnonzero(np.sort(lags[week]) == lag) + 1
        assert abs(ranks - count * percentile / 100).min() <= 0.002 * count + 1


def test_volatile_customers_match_exact_heavy_hitters(spark, data_dir):
    cursor = connect_duckdb(data_dir).execute(
        """SELECT customer_id, count(*) FROM src_customer_updates
           WHERE customer_id IS NOT NULL GROUP BY 1"""
    )
    counts = dict(cursor.fetchall())
    total = sum(counts.values())
    heavy_hitters = [
        (key, n, total)
        for key, n in counts.items()
        if n >= capacity.VOLATILE_SHARE * total
    ]
    assert to_multiset(
        capacity.approx_volatile_customers(spark, data_dir)
    ) == to_multiset(heavy_hitters)


def test_forecast_matches_reference_markov_chain(spark, data_dir):
    def get_segment(plan, status):
        return (
            "churned"
            if status == "churned"
            else plan if plan in PLAN_TIERS else "other"
        )

    db = connect_duckdb(data_dir)
    month_starts = (
        np.arange("2023-04", "2024-05", dtype="datetime64[M]")
        .astype("datetime64[s]")
        .tolist()
    )
    monthly_segments = [
        {
            key: get_segment(*state)
            for key, *state in db.execute(STATE_AS_OF_SQL, {"t": start}).fetchall()
        }
        for start in month_starts
    ]
    transitions = defaultdict(Counter)
    for current_month, next_month in zip(monthly_segments, monthly_segments[1:]):
        for key, origin in current_month.items():
            transitions[origin][next_month.get(key, "absent")] += 1

    expected = {}
    mix = Counter(monthly_segments[-1].values())
    for horizon in range(lifecycle.FORECAST_MONTHS + 1):
        next_mix = Counter()
        for origin in [*PLAN_TIERS, "other", "churned", "absent"]:
            expected[horizon, origin] = mix[origin]
            destinations = transitions[origin] or Counter([origin])
            for destination, count in destinations.items():
                next_mix[destination] += mix[origin] * count / destinations.total()
        mix = next_mix

    forecast = lifecycle.plan_mix_forecast(spark, data_dir).collect()
    assert len(forecast) == len(expected)
    assert {row[:2]: row.expected_customers for row in forecast} == pytest.approx(
        expected
    )


def labelled_population(db, as_of):
    return db.execute(
        f"""SELECT *, customer_id IN (
                SELECT customer_id FROM dim_customer_scd2 WHERE account_status = 'churned'
                    AND valid_from > $t AND valid_from <= $t + INTERVAL 180 DAY)
            FROM ({STATE_AS_OF_SQL}) WHERE account_status IN ('active', 'suspended')""",
        {"t": as_of},
    ).fetchall()


def roc_auc(labels, scores) -> float:
    labels, scores = np.array(labels), np.array(scores)
    negative_scores = np.sort(scores[~labels])
    ranks = [
        np.searchsorted(negative_scores, scores[labels], side)
        for side in ("left", "right")
    ]
    return np.mean(ranks) / len(negative_scores)


def test_churn_scores_cover_at_risk_population(spark, data_dir):
    scored = lifecycle.churn_risk_scores(spark, data_dir).collect()
    expected = labelled_population(connect_duckdb(data_dir), lifecycle.SCORING_TIME)
    assert to_multiset(row[:4] for row in scored) == to_multiset(expected)
    assert all(0 < row.churn_score < 1 for row in scored)


def test_churn_holdout_auc_is_comparable_to_segment_baseline(spark, large_dir):
    outcomes = defaultdict(list)
    for _, *segment, churned in labelled_population(
        connect_duckdb(large_dir), lifecycle.TRAINING_TIME
    ):
        outcomes[*segment].append(churned)
    overall_rate = np.concatenate(list(outcomes.values())).mean()
    segment_rates = {segment: np.mean(labels) for segment, labels in outcomes.items()}

    scored = lifecycle.churn_risk_scores(spark, large_dir).collect()
    labels = [row.churned for row in scored]
    baseline_auc = roc_auc(
        labels, [segment_rates.get(row[1:3], overall_rate) for row in scored]
    )
    assert baseline_auc > 0.55
    assert roc_auc(labels, [row.churn_score for row in scored]) > baseline_auc - 0.02


def test_churn_scores_have_no_future_data_leakage(spark, rough_dir, tmp_path):
    tables = DirtyDataGenerator(seed=1).tables()
    cutoff = lifecycle.SCORING_TIME
    versions = [
        row for row in tables["dim_customer_scd2"] if row["valid_from"] <= cutoff
    ]
    for version in versions:
        if version["valid_to"] and version["valid_to"] > cutoff:
            version.update(valid_to=None, is_current=True)
    charges = [row for row in tables["usage_charges"] if row["posted_at"] <= cutoff]
    as_of_dir = write_warehouse(
        tmp_path, {"dim_customer_scd2": versions, "usage_charges": charges}
    )

    with_future, without_future = (
        to_multiset(lifecycle.churn_risk_scores(spark, directory).drop("churned"))
        for directory in (rough_dir, as_of_dir)
    )
    assert with_future == without_future


def test_rekeyed_charges_reference_version_valid_at_charge_time(spark, sample_dir):
    result = late_arrival_rekey_facts(spark, sample_dir).collect()
    cursor = connect_duckdb(sample_dir).execute(
        """SELECT charge_id, arg_max(customer_key, (valid_from, customer_key))
           FROM usage_charges c LEFT JOIN dim_customer_scd2 d ON d.customer_id = c.customer_id
               AND valid_from <= charged_at AND charged_at < coalesce(valid_to, 'infinity')
           GROUP BY charge_id"""
    )
    assert to_multiset(
        (row.charge_id, row.previous_key) for row in result
    ) == to_multiset(cursor.fetchall())
    assert 0 < sum(row.repointed for row in result) < len(result)
    for row in result:
        assert row.repointed == (row.customer_key != row.previous_key)
        if row.customer_key is None:
            assert row.previous_key is None
        else:
            assert row.valid_from <= row.charged_at
            assert row.valid_to is None or row.charged_at < row.valid_to
