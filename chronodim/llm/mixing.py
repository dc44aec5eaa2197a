"""Mix sources to target weights by upsampling and downsampling documents.

Implemented entirely with DataFrame expressions. Sources are aggregated to one row each before any
shuffle, so skew across sources does not matter::

    sources = source_sizes(document_sizes(docs))
    rates = source_rates(sources.withColumn("weight", ...))
    mix = mix_sources(docs, rates)

Null is treated as a regular source, null text has size 0, and duplicate rows are all counted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_repeat,
    coalesce,
    col,
    explode,
    expr,
    floor,
    get,
    isnull,
    least,
    lit,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from chronodim.llm.expressions import aliased_columns, restore_columns, split_words
from chronodim.llm.runtime import broadcast_or_shuffle, stored
from chronodim.operators.timeline import RunningCount, Timeline


def document_sizes(
    docs: DataFrame,
    size: Column | None = None,
    key: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Materialize each row's ``key``, ``source`` and ``size`` (word count by default)."""
    size = F.size(split_words("text")) if size is None else coalesce(size, lit(0))
    columns = col(key).alias("key"), col(source_col).alias("source")
    return stored(docs.select(*columns, size.cast("long").alias("size")))


def source_sizes(sizes: DataFrame) -> DataFrame:
    """Aggregate :func:`document_sizes` into a total ``source_size`` per ``source``."""
    return stored(sizes.groupBy("source").agg(F.sum("size").alias("source_size")))


def assign_round_robin_weights(
    sources: DataFrame, weights: Sequence[float]
) -> DataFrame:
    """Assign ``weight`` round-robin from ``weights`` to sources in code point order, nulls last."""
    flagged = sources.withColumn("unnamed", isnull("source"))
    ranked = (
        Timeline.of(flagged, [], ["unnamed", "source"]).scan(rank=RunningCount()).rows
    )
    index = ((col("rank") - 1) % len(weights)).cast("int")
    return ranked.withColumn("weight", get(lit(list(weights)), index)).drop(
        "unnamed", "rank"
    )


def source_rates(
    sources: DataFrame, fraction: float = 1.0, max_rate: float = 3.0
) -> DataFrame:
    """Add each source's ``target`` size and sampling ``rate`` from ``source_size`` and ``weight``.

    A budget of ``fraction`` times the total size is allocated by weight. Each target is capped at
    ``max_rate`` times its source's size, and the excess is redistributed by weight until no source
    exceeds its cap. A source with no size or weight gets 0 for both columns. Each iteration
    collects only three sums to the driver.
    """
    sources = stored(sources.fillna({"weight": 0}))
    max_target = col("source_size") * float(max_rate)
    scale = 0.0
    while True:
        is_capped = col("weight") * scale >= max_target
        total, capped_size, uncapped_weight = sources.select(
            F.sum("source_size"),
            F.sum(when(is_capped, col("source_size")).otherwise(0)),
            F.sum(when(~is_capped, col("weight").cast("decimal(28, 12)"))),
        ).first()
        new_scale = (
            (fraction * total - max_rate * capped_size) / float(uncapped_weight)
            if uncapped_weight
            else 0
        )
        if new_scale <= scale:
            break
        scale = new_scale
    target = least(col("weight") * scale, max_target)
    rate = coalesce(try_divide(target, "source_size"), lit(0.0))
    return sources.withColumns({"target": target, "rate": rate})


def with_best_seeds(
    sizes: DataFrame, rates: DataFrame, seeds: Sequence[int]
) -> DataFrame:
    """Add to ``rates`` the ``seed`` whose sampled size is closest to each source's target.

    A large source gets close to its target with any seed. In a small one, a few long documents
    dominate the result, and trying several seeds removes most of that sampling error.
    """
    df = sizes.withColumnRenamed("source", "origin")
    joined = df.join(broadcast_or_shuffle(rates), expr("origin <=> source"))

    def evaluate_seed(seed: int) -> Column:
        sampled_size = F.sum(
            col("size") * _sample_copy_count(col("key"), col("rate"), lit(seed))
        )
        return struct(
            F.abs(sampled_size - col("target")).alias("miss"), lit(seed).alias("seed")
        )

    best_seed = array_min(array(*map(evaluate_seed, seeds)))["seed"]
    return stored(joined.groupBy(*rates.columns).agg(best_seed.alias("seed")))


def mix_sources(
    docs: DataFrame, rates: DataFrame, key: str = "doc_id", source_col: str = "source"
) -> DataFrame:
    """Emit each row floor(rate) times, plus one more copy with probability rate - floor(rate).

    Sampling hashes ``key`` with the source's ``seed`` (0 if ``rates`` has no such column), so it is
    deterministic across reruns and task retries. Within a source, rows with equal keys (including
    null) get the same number of copies. Rows whose source is missing from ``rates`` are dropped.
    The result has exactly the columns of ``docs``.
    """
    seed = col("seed") if "seed" in rates.columns else lit(0)
    rate_lookup = broadcast_or_shuffle(
        rates.select("source", "rate", seed.alias("seed"))
    )
    df = docs.select(
        *aliased_columns(docs), col(key).alias("key"), col(source_col).alias("origin")
    )
    n_copies = _sample_copy_count(col("key"), col("rate"), col("seed"))
    return (
        df.join(rate_lookup, expr("origin <=> source"))
        .withColumn("copy", explode(array_repeat(lit(True), n_copies)))
        .select(restore_columns(docs))
    )


def _sample_copy_count(key: Column, rate: Column, seed: Column) -> Column:
    uniform = shiftrightunsigned(xxhash64(key, seed.cast("long")), 11) / 2.0**53
    return floor(rate).cast("int") + (uniform < rate - floor(rate)).cast("int")
