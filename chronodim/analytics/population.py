"""Population counts, cohort retention and forecasts from Type 2 history.

These reports avoid joining keys to a calendar. Each effective period is converted to a range of
report dates, and counts are incremented at the start of the range and decremented at its end.
"""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    date_add,
    expr,
    greatest,
    lead,
    least,
    lit,
    struct,
)

from chronodim.functions.columns import quote
from chronodim.functions.time import instant, seconds_between
from chronodim.operators.joins import union_all
from chronodim.operators.periods import effective_periods
from chronodim.spec import DimSpec

ABSENT = "absent"
_SECONDS_PER_DAY = 24 * 60 * 60


def daily_counts(
    dim: DataFrame,
    spec: DimSpec,
    columns: Sequence[str],
    start_time: datetime,
    end_date: date,
) -> DataFrame:
    """Return ``key_count`` grouped by ``snapshot_date`` and ``columns``.

    Keys are counted at ``start_time`` and at the same time each day through ``end_date``.
    """
    num_days = (end_date - start_time.date()).days + 1

    def ceil_day_index(time_column: str) -> Column:
        return ceil(
            seconds_between(instant(start_time), col(time_column)) / _SECONDS_PER_DAY
        )

    ranges = effective_periods(dim, spec, columns).select(
        *(expr(f"version.{quote(name)}") for name in columns),
        greatest(ceil_day_index("valid_from"), lit(0)).cast("int").alias("_from"),
        least(ceil_day_index("valid_to"), lit(num_days)).cast("int").alias("_until"),
    )
    window = Window.partitionBy(*columns).orderBy("_tick")
    window_columns = {
        "key_count": F.sum("_net").over(window),
        "_next": lead("_tick").over(window),
    }
    snapshot_date = date_add(lit(start_time.date()), "_day").alias("snapshot_date")
    return (
        _net_changes(_steps(ranges, columns), columns)
        .withColumns(window_columns)
        .where("key_count > 0")
        .withColumn("_day", expr("explode(sequence(_tick, _next - 1))"))
        .select(snapshot_date, *columns, "key_count")
    )


def cohort_retention(
    dim: DataFrame, spec: DimSpec, is_active: Column, last_month: date
) -> DataFrame:
    """Compute each monthly cohort's retention at every later month start through ``last_month``.

    A key's cohort is the month of its first version. Retention is the fraction of the cohort that
    satisfies ``is_active``, a predicate on a version's columns.
    """
    last_index = _month_number(last_month)
    cohorts = dim.groupBy(*spec.keys).agg(
        expr(f"{_month_number_sql('min(valid_from)')} AS _cohort")
    )
    periods = effective_periods(dim.withColumn("_active", is_active), spec, ["_active"])
    # Periods are disjoint, so the join input has at most one row per key and month start.
    ranges = _month_ranges(periods.where("version._active"), 0, last_index).join(
        cohorts, list(spec.keys)
    )
    calendar = (
        cohorts.where(f"_cohort < {last_index}")
        .groupBy("_cohort")
        .agg(expr("count(*) AS cohort_size"))
        .selectExpr(
            "*",
            f"explode(sequence(_cohort + 1, {last_index})) AS _tick",
            "0 AS _change",
        )
    )
    deltas = union_all([_steps(ranges, ["_cohort"]), calendar])
    return (
        _net_changes(deltas, ["_cohort"], expr("max(cohort_size) AS cohort_size"))
        .withColumn(
            "active", F.sum("_net").over(Window.partitionBy("_cohort").orderBy("_tick"))
        )
        .where("cohort_size IS NOT NULL")
        .selectExpr(
            "make_date(_cohort div 12, _cohort % 12 + 1, 1) AS cohort_month",
            "_tick - _cohort AS months_since",
            "cohort_size",
            "active",
            "active / cohort_size AS retention",
        )
    )


def monthly_moves(
    dim: DataFrame, spec: DimSpec, segment: Column, first_month: date, last_month: date
) -> DataFrame:
    """Count transitions from ``segment`` to ``next_segment`` between consecutive month starts.

    ``segment`` labels each version. A key with no valid version is ``absent``, and transitions out
    of that state are not counted. Rows with a null ``next_segment`` count keys at ``last_month``.
    """
    first_index = _month_number(first_month)
    last_index = _month_number(last_month)
    periods = effective_periods(dim.withColumn("_segment", segment), spec, ["_segment"])
    # Periods are disjoint, so each window partition has at most one row per month.
    next_period = lead(struct("_from", "version._segment")).over(
        Window.partitionBy(*spec.keys).orderBy("_from")
    )
    return (
        _month_ranges(periods, first_index, last_index)
        .withColumn("_next", next_period)
        .selectExpr(
            "version._segment AS segment",
            f"""stack(2,
                version._segment, _until - _from - 1,
                CASE WHEN _next._from = _until THEN _next._segment
                     WHEN _until <= {last_index} THEN '{ABSENT}' END, 1
            ) AS (next_segment, moves)""",
        )
        .groupBy("segment", "next_segment")
        .agg(expr("sum(moves) AS moves"))
    )


def project_mix(
    transitions: DataFrame, segments: Sequence[str], months: int
) -> DataFrame:
    """Forecast the ``expected`` key count per segment and ``months_ahead`` with a Markov chain.

    ``transitions`` is the output of :func:`monthly_moves`. ``absent`` and any segment with no
    observed outgoing transitions are treated as absorbing states.
    """
    states = lit([*segments, ABSENT])
    observed = transitions.agg(expr("collect_list(struct(*)) AS seen")).withColumn(
        "names", states
    )

    def sum_if_sql(condition: str) -> str:
        return f"aggregate(seen, 0D, (sum, m) -> sum + if({condition}, m.moves, 0))"

    outgoing_sql = sum_if_sql("m.segment = a AND m.next_segment IS NOT NULL")
    rate_sql = f"try_divide({sum_if_sql('m.segment = a AND m.next_segment = b')}, {outgoing_sql})"
    chain = observed.selectExpr(
        "names",
        f"transform(names, a -> {sum_if_sql('m.segment = a AND m.next_segment IS NULL')}) AS start",
        f"transform(names, b -> transform(names, a -> coalesce({rate_sql}, double(a = b)))) AS inflows",
    )
    next_counts_sql = """transform(inflows, rates -> aggregate(
        zip_with(element_at(mixes, -1), rates, (size, rate) -> size * rate),
        0D, (sum, inflow) -> sum + inflow))"""
    forecast_sql = f"""aggregate(array_repeat(0, {months}), CAST(array(start) AS ARRAY<ARRAY<DOUBLE>>),
        (mixes, month) -> array_append(mixes, {next_counts_sql}))"""
    return chain.selectExpr(
        "names", f"posexplode({forecast_sql}) AS (months_ahead, mix)"
    ).selectExpr(
        "months_ahead", "inline(arrays_zip(names, mix)) AS (segment, expected)"
    )


def _month_number(day: date) -> int:
    return day.year * 12 + day.month - 1


def _month_number_sql(time_expr: str) -> str:
    return f"(year(to_date({time_expr})) * 12 + month(to_date({time_expr})) - 1)"


def _month_ranges(periods: DataFrame, first_index: int, last_index: int) -> DataFrame:
    """Return periods that contain a month start, with the month indexes as ``[_from, _until)``."""

    def ceil_month_sql(time_column: str) -> str:
        return _month_number_sql(f"{time_column} - INTERVAL 1 MICROSECOND") + " + 1"

    return periods.selectExpr(
        "*",
        f"greatest({ceil_month_sql('valid_from')}, {first_index}) AS _from",
        f"least({ceil_month_sql('valid_to')}, {last_index + 1}) AS _until",
    ).where("_from < _until")


def _steps(ranges: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    return ranges.where("_from < _until").selectExpr(
        *map(quote, group_columns), "stack(2, _from, 1, _until, -1) AS (_tick, _change)"
    )


def _net_changes(
    deltas: DataFrame, group_columns: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Sum deltas per group and report date, which bounds the input size of the running sums."""
    return deltas.groupBy(*group_columns, "_tick").agg(
        expr("sum(_change) AS _net"), *extra_aggs
    )
