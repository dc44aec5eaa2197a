"""Churn prediction using point-in-time features to avoid data leakage."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_diff,
    lit,
    log,
    log1p,
    max_by,
    when,
    zeroifnull,
)

from chronodim.functions.columns import pack_struct
from chronodim.functions.time import is_valid_at, instant
from chronodim.session import checkpoint_rows
from chronodim.spec import DimSpec

RECENT_WINDOW = timedelta(days=90)
HISTORY_FEATURES = (
    "tenure_days",
    "settled_days",
    "versions",
    "recent_versions",
    "earlier_churns",
)

# Segment size at which the segment's churn rate and the overall rate are weighted equally.
SMOOTHING_MEMBERS = 5
# Number of churners in the training set at which regularization roughly halves feature weights.
SMOOTHING_CHURNERS = 100


@dataclass(frozen=True)
class ChurnSpec:
    """Defines churn as ``status`` changing from ``at_risk`` to ``churned`` within ``horizon``."""

    status: str
    at_risk: tuple[str, ...]
    churned: str
    horizon: timedelta


def build_churn_features(
    dim: DataFrame,
    spec: DimSpec,
    churn: ChurnSpec,
    columns: Sequence[str],
    as_of: datetime,
) -> DataFrame:
    """Build features and a ``churned`` label for each key that is at risk at ``as_of``.

    Features are the point-in-time values of ``columns`` plus HISTORY_FEATURES. Only the label uses
    versions that start after ``as_of``.
    """
    cutoff = instant(as_of)
    has_started = col("valid_from") <= cutoff
    is_churned = col(churn.status) == churn.churned
    state = pack_struct(dict.fromkeys([*columns, churn.status]))
    features = dim.groupBy(*spec.keys).agg(
        max_by(state, when(is_valid_at(as_of), pack_struct(spec.version_order))).alias(
            "_state"
        ),
        date_diff(cutoff, F.min("valid_from")).alias("tenure_days"),
        date_diff(cutoff, F.max(when(has_started, col("valid_from")))).alias(
            "settled_days"
        ),
        count_if(has_started).alias("versions"),
        count_if(
            has_started & (col("valid_from") > instant(as_of - RECENT_WINDOW))
        ).alias("recent_versions"),
        count_if(has_started & is_churned).alias("earlier_churns"),
        count_if(
            ~has_started
            & is_churned
            & (col("valid_from") <= instant(as_of + churn.horizon))
        )
        .cast("boolean")
        .alias("churned"),
    )
    return features.where(col("_state")[churn.status].isin(*churn.at_risk)).select(
        *spec.keys, "_state.*", *HISTORY_FEATURES, "churned"
    )


def churn_scores(
    training: DataFrame,
    scoring: DataFrame,
    segment_columns: Sequence[str],
    features: Sequence[str],
) -> DataFrame:
    """Fit a model on ``training`` only and return ``scoring`` with a ``churn_score`` column.

    The model is a ridge logistic regression on the non-negative ``features``. It uses the log-odds
    of each segment's smoothed churn rate as an offset, so it learns deviations from that baseline.
    """
    training = checkpoint_rows(training)
    row_count, churn_count = training.selectExpr(
        "count(*)", "count_if(churned)"
    ).first()
    overall_rate = (churn_count + 0.5) / (row_count + 1)
    smoothed_rate = (count_if("churned") + SMOOTHING_MEMBERS * overall_rate) / (
        count("*") + SMOOTHING_MEMBERS
    )
    rates = training.groupBy(pack_struct(segment_columns).alias("_segment")).agg(
        smoothed_rate.alias("_rate")
    )
    rate = coalesce("_rate", lit(overall_rate))
    inputs = {
        "_log_odds": log(rate / (1 - rate)),
        "_features": array_to_vector(
            array(*(log1p(zeroifnull(name)) for name in features))
        ),
    }

    def with_rates(df: DataFrame) -> DataFrame:
        return df.withColumn("_segment", pack_struct(segment_columns)).join(
            rates, "_segment", "left"
        )

    if churn_count in (0, row_count):
        return with_rates(scoring).select(*scoring.columns, rate.alias("churn_score"))
    regression = GeneralizedLinearRegression(
        family="binomial",
        labelCol="_label",
        featuresCol="_features",
        offsetCol="_log_odds",
        predictionCol="churn_score",
        regParam=SMOOTHING_CHURNERS / churn_count,
        tol=1e-3,
    )
    labelled = with_rates(training).withColumns(inputs)
    model = regression.fit(
        checkpoint_rows(labelled.selectExpr(*inputs, "double(churned) AS _label"))
    )
    scored = model.transform(with_rates(scoring).withColumns(inputs))
    return scored.select(*scoring.columns, "churn_score")
