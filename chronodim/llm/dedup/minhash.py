"""Near-duplicate detection using MinHash LSH with star-topology candidate pairs.

1. Compute a sketch of every text in one pass, and deduplicate texts with identical shingle sets.
2. Hash each signature band to a bucket. Members are paired only with the bucket's minimum id (its
   centre), so a bucket of any size yields fewer candidate pairs than it has members.
3. Verify the candidates against the full shingle sets, and compute connected components.
4. Two members of a bucket may be similar to each other but not to its centre. If a bucket still
   spans several components, an exact prefix filter finds the missing edges. It also starts with
   star pairs, and compares a set with a whole component only if those are inconclusive.

Any two similar texts that share a bucket therefore end up in the same component. No step collects
a bucket in one task: buckets are aggregated before the shuffle, and Spark can split skewed joins.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    desc,
    explode,
    expr,
    first,
    floor,
    row_number,
)

from chronodim.llm.batches import to_list_array, row_slices
from chronodim.llm.dedup.groups import find_connected_components, with_component
from chronodim.llm.dedup.sketches import ShingleSets
from chronodim.llm.expressions import aliased_columns, restore_columns
from chronodim.llm.runtime import ship_package, broadcast_or_shuffle, stored
from chronodim.operators.dedupe import last_per_group
from chronodim.operators.joins import lookup_join


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Texts of similarity ``s`` share no bucket with probability ``(1 - s ** rows) ** bands``: with
    the defaults, 8 in a million at 0.8 and about one in a billion at 0.85.

    Attributes:
        shingle_words: The number of consecutive words in a shingle.
        similarity: The minimum Jaccard similarity for two shingle sets to match.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    bands: int = 64
    rows: int = 8

    def __post_init__(self) -> None:
        if not 0 < self.similarity <= 1:
            raise ValueError("the similarity must be above 0 and at most 1")

    def is_similar(self, overlap: Column, union_size: Column) -> Column:
        """Check the Jaccard threshold, using integer arithmetic to keep the boundary inclusive."""
        numerator, denominator = self._threshold()
        return overlap.cast("long") * denominator >= union_size.cast("long") * numerator

    def largest_partner(self, size: Column, overlap: Column) -> Column:
        """Return the maximum size of a set that matches one of ``size``, given ``overlap``."""
        numerator, denominator = self._threshold()
        return (
            floor(overlap.cast("long") * (numerator + denominator) / numerator) - size
        )

    def _threshold(self) -> tuple[int, int]:
        return (
            Fraction(str(self.similarity))
            .limit_denominator(1_000_000)
            .as_integer_ratio()
        )


def near_duplicate_groups(
    docs: DataFrame,
    method: MinHash = MinHash(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per integer ``key`` with ``n_shingles``, ``component_id`` and ``kept``.

    The component id is the minimum key in the connected component, and that document is kept.
    Texts that are null or have no words never match. Rows that share a key count as one
    document, which matches if any of their texts does. Rows with a null key never match, and
    produce a single kept row with a null component. Other columns are ignored.
    """
    return _build_groups(docs, method, key, text).select(
        col("id").alias(key),
        col("size").alias("n_shingles"),
        col("component").alias("component_id"),
        expr("id <=> component AS kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    method: MinHash = MinHash(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep one row per group from :func:`near_duplicate_groups`, and all rows with a null key."""
    groups = _build_groups(docs, method, key, text)
    duplicates = stored(
        groups.where("id != component OR id IS NOT NULL AND n_rows > 1")
    )
    rows = docs.select(*aliased_columns(docs), col(key).alias("id"))
    deduplicated = rows.join(
        broadcast_or_shuffle(duplicates.select("id")), "id", "left_anti"
    )

    repeated_ids = duplicates.where("id = component").select("id")
    if not repeated_ids.isEmpty():
        repeated_rows = rows.join(broadcast_or_shuffle(repeated_ids), "id", "left_semi")
        deduplicated = deduplicated.unionByName(
            last_per_group(repeated_rows, ["id"], [])
        )
    return deduplicated.select(restore_columns(docs))


def _build_groups(docs: DataFrame, method: MinHash, key: str, text: str) -> DataFrame:
    ship_package(docs.sparkSession)
    texts = docs.select(col(key).cast("long").alias("id"), col(text).alias("text"))
    sketches = stored(_compute_sketches(texts, method))
    valid_sketches = sketches.where("id IS NOT NULL AND size > 0")
    representatives = valid_sketches.groupBy("fingerprint").agg(
        F.min("id").alias("anchor"), first("buckets").alias("buckets")
    )
    members = valid_sketches.selectExpr("id AS member", "fingerprint")
    exact_matches = lookup_join(
        members, representatives.drop("buckets"), ["fingerprint"], "inner"
    )
    exact_edges = stored(
        exact_matches.where("member != anchor").select("member", "anchor")
    )

    star_pairs = stored(
        _spokes(
            representatives.selectExpr("anchor AS id", "explode(buckets) AS bucket")
        )
    )
    candidate_ids = stored(
        star_pairs.selectExpr("explode(array(id, centre)) AS id").distinct()
    )
    sets = stored(
        _build_shingle_sets(
            texts.join(broadcast_or_shuffle(candidate_ids), "id", "left_semi"), method
        )
    )
    candidates = star_pairs.selectExpr("id AS member", "centre AS anchor")
    components = find_connected_components(
        exact_edges.union(stored(_confirmed(candidates, sets, method)))
    )

    unresolved = stored(_unresolved_members(with_component(star_pairs, components)))
    if not unresolved.isEmpty():
        prefixes = stored(
            _prefix_shingles(sets.join(broadcast_or_shuffle(unresolved), "id"), method)
        )
        components = _merge_similar_components(components, prefixes, sets, method)

    key_stats = sketches.groupBy("id").agg(
        F.max("size").alias("size"), expr("count(*) AS n_rows")
    )
    return with_component(key_stats, components)


def _compute_sketches(texts: DataFrame, method: MinHash) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, batch_texts in row_slices(batches):
            sets = ShingleSets.of(batch_texts, method.shingle_words)
            buckets = sets.buckets(method.bands, method.rows)
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "size": sets.sizes,
                    "fingerprint": sets.fingerprints(),
                    "buckets": to_list_array(
                        buckets.ravel(), np.arange(len(batch) + 1) * method.bands
                    ),
                }
            )

    return texts.mapInArrow(
        sketch_batches, "id long, size long, fingerprint binary, buckets array<long>"
    )


def _build_shingle_sets(texts: DataFrame, method: MinHash) -> DataFrame:
    """Build the full shingle sets. ``variant`` distinguishes different texts with the same id."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, batch_texts in row_slices(batches):
            sets = ShingleSets.of(batch_texts, method.shingle_words)
            shingles = to_list_array(sets.hashes.view(np.int64), sets.bounds)
            yield pa.record_batch({"id": batch["id"], "shingles": shingles})

    sets = texts.mapInArrow(shingle_batches, "id long, shingles array<long>")
    return sets.withColumn("variant", F.hash("shingles")).dropDuplicates(
        ["id", "variant"]
    )


def _spokes(entries: DataFrame) -> DataFrame:
    """Pair the minimum id of each ``bucket``, as ``centre``, with every other member."""
    centres = (
        entries.groupBy("bucket")
        .agg(F.min("id").alias("centre"), expr("count(*) > 1 AS is_shared"))
        .where("is_shared")
        .drop("is_shared")
    )
    return lookup_join(entries, centres, ["bucket"], "inner").where("id != centre")


def _confirmed(pairs: DataFrame, sets: DataFrame, method: MinHash) -> DataFrame:
    """Return the pairs whose full shingle sets meet the similarity threshold.

    Member sets are joined first, so that the partition of a hot anchor key is large enough for
    adaptive query execution to detect the skew and split it.
    """
    overlap = F.size(array_intersect("own", "other"))
    return (
        pairs.distinct()
        .join(sets.selectExpr("id AS member", "shingles AS own"), "member")
        .join(sets.selectExpr("id AS anchor", "shingles AS other"), "anchor")
        .where(method.is_similar(overlap, F.size("own") + F.size("other") - overlap))
        .select("member", "anchor")
    )


def _unresolved_members(star_pairs: DataFrame) -> DataFrame:
    """Return the non-centre members of buckets where those members span multiple components."""
    mixed_buckets = (
        star_pairs.groupBy("bucket")
        .agg(expr("min(component) != max(component) AS is_mixed"))
        .where("is_mixed")
    )
    return (
        lookup_join(star_pairs, mixed_buckets, ["bucket"], "inner")
        .select("id", "component")
        .distinct()
    )


def _prefix_shingles(sets: DataFrame, method: MinHash) -> DataFrame:
    """Return each set's prefix: enough of its rarest shingles that any similar set shares one.

    With shingles sorted rarest first, the suffix length at each shingle bounds the overlap with a
    set that shares no earlier shingle. ``reach`` is the maximum size at which such a set can
    still match. Boilerplate, which causes dissimilar texts to share a bucket, sorts last.
    """
    sized_sets = sets.withColumn("size", F.size("shingles"))
    shingles = sized_sets.withColumn("shingle", explode("shingles")).drop("shingles")
    shared_shingles = shingles.groupBy("shingle").count().where("count > 1")
    frequency_window = Window.partitionBy("id", "variant").orderBy(
        desc("count"), "shingle"
    )
    size, suffix_length = col("size"), col("rest")
    return (
        lookup_join(shingles, shared_shingles, ["shingle"], "inner")
        .withColumn("rest", row_number().over(frequency_window))
        .where(method.is_similar(suffix_length, size))
        .withColumn("reach", method.largest_partner(size, suffix_length))
        .select("shingle", "id", "component", "size", "reach")
    )


def _merge_similar_components(
    components: DataFrame, prefixes: DataFrame, sets: DataFrame, method: MinHash
) -> DataFrame:
    """Merge all components connected by a pair of similar sets that share a prefix shingle.

    For each shingle, a set is first compared with the smallest indexed set, which merges a group
    of near duplicates as one star. It is then compared with the smallest set of each component
    within its size bound, and with the other members only if it is still outside that component.
    """

    def merge_verified(current: DataFrame, candidates: DataFrame) -> DataFrame:
        edges = _verify_candidate_pairs(candidates, sets, method)
        return (
            current
            if edges.isEmpty()
            else find_connected_components(edges.union(current))
        )

    smallest = expr(
        "min(struct(partner_size, partner, other, partner_reach)) AS smallest"
    )
    centres = (
        _indexing_prefixes(prefixes)
        .groupBy("shingle")
        .agg(smallest)
        .select("shingle", "smallest.*")
    )
    star_components = merge_verified(
        components, _meetings(prefixes, centres, ["shingle"])
    )
    if star_components is not components:
        prefixes = stored(with_component(prefixes.drop("component"), star_components))

    prefix_index = _indexing_prefixes(prefixes)
    representatives = prefix_index.groupBy("shingle", "other").agg(
        expr("min(struct(partner_size, partner)).partner AS partner"),
        expr("min(partner_size) AS partner_size"),
        expr("max(partner_reach) AS partner_reach"),
        expr("count(*) > 1 AS has_more"),
    )
    representative_pairs = stored(_meetings(prefixes, representatives, ["shingle"]))
    if representative_pairs.isEmpty():
        return star_components
    merged = merge_verified(star_components, representative_pairs)
    unresolved = _filter_unmerged_pairs(
        representative_pairs.where("has_more"), merged
    ).select(*prefixes.columns, "other")
    return merge_verified(
        merged, _meetings(unresolved, prefix_index, ["shingle", "other"])
    )


def _indexing_prefixes(prefixes: DataFrame) -> DataFrame:
    """Return the prefix entries that can be the smaller side of a pair (``size <= reach``).

    Dissimilar texts that share a template have no such entries for it, so they are never paired.
    """
    return prefixes.where("size <= reach").selectExpr(
        "shingle",
        "id AS partner",
        "component AS other",
        "size AS partner_size",
        "reach AS partner_reach",
    )


def _meetings(seekers: DataFrame, partners: DataFrame, keys: list[str]) -> DataFrame:
    """Pair sets with equal-sized or smaller sets in other components, within both size bounds."""
    size_filter = "partner_size <= least(size, reach) AND size <= partner_reach"
    return lookup_join(seekers, partners, keys, "inner").where(
        f"component != other AND {size_filter}"
    )


def _verify_candidate_pairs(
    candidates: DataFrame, sets: DataFrame, method: MinHash
) -> DataFrame:
    """Verify each candidate pair, shuffling only the shingle sets involved."""
    pair_exprs = "greatest(id, partner) AS member", "least(id, partner) AS anchor"
    pairs = stored(candidates.selectExpr(*pair_exprs).distinct())
    if pairs.isEmpty():
        return pairs
    candidate_ids = broadcast_or_shuffle(
        pairs.selectExpr("explode(array(member, anchor)) AS id").distinct()
    )
    return stored(
        _confirmed(pairs, sets.join(candidate_ids, "id", "left_semi"), method)
    )


def _filter_unmerged_pairs(candidates: DataFrame, components: DataFrame) -> DataFrame:
    """Return the candidates whose ``component`` and ``other`` are not merged in ``components``."""
    return (
        candidates.join(components.toDF("component", "own_now"), "component", "left")
        .join(components.toDF("other", "other_now"), "other", "left")
        .where("coalesce(own_now, component) != coalesce(other_now, other)")
    )
