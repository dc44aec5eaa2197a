"""Revenue reports by the customer's plan at charge time."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from chronodim.customers.loads.versioned import scd2_hashdiff_merge
from chronodim.customers.model import (
    CHARGE,
    KEY,
    SNAPSHOT_TIME,
    TYPE2,
    with_update_tiebreaker,
    read,
    read_charges,
)
from chronodim.functions.time import truncate_to_date
from chronodim.operators import facts
from chronodim.operators.dedupe import last_per_group
from chronodim.operators.joins import lookup_join

REVENUE = "coalesce(sum(amount), 0) AS revenue"


def revenue_by_plan_at_charge(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_id: str = "snapshot",
    load_time: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Load the Type 2 table from the snapshot, then aggregate monthly charges by plan."""
    charges = read_charges(spark, data_dir)
    dim = scd2_hashdiff_merge(spark, data_dir, target, run_id, load_time)
    return (
        facts.scd2_point_in_time_join(
            charges, CHARGE, dim, TYPE2, ["customer_key", "plan_tier"]
        )
        .groupBy(
            truncate_to_date("month", "charged_at").alias("charge_month"),
            expr("customer_key IS NOT NULL AS matched"),
            "plan_tier",
        )
        .agg(
            expr("count(*) AS charges"),
            expr("count(DISTINCT customer_id) AS customers"),
            expr(REVENUE),
        )
    )


def revenue_as_was_vs_as_is(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by charge-time and current plan to show what Type 1 would misattribute."""
    charges = read_charges(spark, data_dir)
    dim = read(spark, data_dir, "dim_customer_scd2")
    type1 = read(spark, data_dir, "dim_customer_scd1")
    current_plans = last_per_group(
        type1.selectExpr(*KEY, "customer_key", "plan_tier AS plan_now"),
        KEY,
        ["customer_key"],
    )
    customer_revenue = (
        facts.scd2_point_in_time_join(charges, CHARGE, dim, TYPE2, ["plan_tier"])
        .groupBy(*KEY, expr("plan_tier AS plan_then"))
        .agg(expr("count(*) AS charges"), expr(REVENUE))
    )
    return (
        lookup_join(customer_revenue, current_plans, KEY)
        .groupBy("plan_then", "plan_now")
        .agg(
            expr("sum(charges) AS charges"),
            expr("CAST(sum(revenue) AS DECIMAL(22, 2)) AS revenue"),
        )
    )


def fact_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find charges whose booked plan would be restated by updates that are not yet loaded."""
    charges = read_charges(spark, data_dir)
    dim = read(spark, data_dir, "dim_customer_scd2")
    updates = read(spark, data_dir, "src_customer_updates")
    spec = with_update_tiebreaker(TYPE2)
    return facts.find_restated_facts(
        charges, CHARGE, dim, updates, spec, "plan_tier"
    ).selectExpr(
        *charges.columns,
        "booked.customer_key",
        "booked.plan_tier AS booked_plan",
        "restated.update_id",
        "restated.plan_tier AS restated_plan",
    )
