"""Customer lifecycle reports on plan and status transitions over time."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from chronodim.analytics import changes, churn, population
from chronodim.customers.model import KEY, PLAN_TIERS, TYPE2, read
from chronodim.functions.time import instant
from chronodim.operators.maintenance import scd2_spells

# Date range of the stored history, and the month boundaries used by monthly reports.
FIRST_LOAD = datetime(2022, 1, 1, 12)
LAST_LOAD_DAY = date(2024, 3, 31)
LAST_MONTH = date(2024, 4, 1)
RATES_SINCE = date(2023, 4, 1)
FORECAST_MONTHS = 24

# The training label window ends before the scoring time to prevent data leakage.
CHURN = churn.ChurnSpec(
    "account_status", ("active", "suspended"), "churned", timedelta(days=180)
)
TRAINING_TIME = datetime(2023, 4, 1)
SCORING_TIME = datetime(2023, 10, 1)

SEGMENT_COLUMNS = ("plan_tier", "account_status")


def plan_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's contiguous periods on the same plan."""
    return scd2_spells(read(spark, data_dir, "dim_customer_scd2"), TYPE2, ["plan_tier"])


def plan_transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between plans per quarter."""
    dim = read(spark, data_dir, "dim_customer_scd2")
    return changes.transition_matrix(
        dim, TYPE2, "plan_tier", "quarter"
    ).withColumnsRenamed(
        {
            "period_start": "quarter_start",
            "from_value": "from_plan",
            "to_value": "to_plan",
            "key_count": "customers",
        }
    )


def column_change_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each attribute's monthly changes to help decide which attributes to version."""
    profile = changes.column_change_profile(
        read(spark, data_dir, "dim_customer_scd2"), TYPE2
    )
    return profile.withColumnRenamed("key_count", "customers")


def daily_customer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by plan and status as of noon on each day of the dimension's history."""
    dim = read(spark, data_dir, "dim_customer_scd2")
    counts = population.daily_counts(
        dim, TYPE2, SEGMENT_COLUMNS, FIRST_LOAD, LAST_LOAD_DAY
    )
    return counts.withColumnRenamed("key_count", "customers")


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each monthly signup cohort active at the start of each later month."""
    dim = read(spark, data_dir, "dim_customer_scd2")
    is_active = expr("account_status = 'active'")
    cohorts = population.cohort_retention(dim, TYPE2, is_active, LAST_MONTH)
    return cohorts.withColumnRenamed("active", "active_customers")


def plan_mix_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast customers by plan for two years, assuming last year's monthly transition rates."""
    segment = (
        when(col("account_status") == "churned", "churned")
        .when(col("plan_tier").isin(*PLAN_TIERS), col("plan_tier"))
        .otherwise("other")
    )
    dim = read(spark, data_dir, "dim_customer_scd2")
    transitions = population.monthly_moves(dim, TYPE2, segment, RATES_SINCE, LAST_MONTH)
    forecast = population.project_mix(
        transitions, [*PLAN_TIERS, "other", "churned"], FORECAST_MONTHS
    )
    return forecast.withColumnRenamed("expected", "expected_customers")


def churn_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer's 180-day churn risk and return it with the actual outcome."""
    dim = read(spark, data_dir, "dim_customer_scd2")
    charges = read(spark, data_dir, "usage_charges")

    def build_dataset(as_of: datetime) -> DataFrame:
        billing = (
            charges.where(
                col("posted_at").between(
                    instant(as_of - churn.RECENT_WINDOW), instant(as_of)
                )
            )
            .selectExpr(*KEY, "charge_id", "charge_type = 'refund' AS is_refund")
            .distinct()
            .groupBy(*KEY)
            .agg(expr("count(*) AS charges"), expr("count_if(is_refund) AS refunds"))
        )
        return churn.build_churn_features(
            dim, TYPE2, CHURN, SEGMENT_COLUMNS, as_of
        ).join(billing, list(KEY), "left")

    features = [*churn.HISTORY_FEATURES, "charges", "refunds"]
    scores = churn.churn_scores(
        build_dataset(TRAINING_TIME),
        build_dataset(SCORING_TIME),
        SEGMENT_COLUMNS,
        features,
    )
    return scores.select(*KEY, *SEGMENT_COLUMNS, "churned", "churn_score")
