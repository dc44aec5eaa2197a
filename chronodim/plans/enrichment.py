"""Point-in-time lookups for many small batches of facts against one dimension."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from chronodim.operators.facts import FactSpec, join_periods, prune_periods
from chronodim.operators.periods import effective_periods
from chronodim.session import checkpoint_rows
from chronodim.sources.parts import KEY_BUCKETS, PartitionSpec
from chronodim.sources.store import Run, StoreSnapshot
from chronodim.spec import DimSpec


class PeriodTable:
    """A dimension's precomputed effective periods, stored by key bucket and ``valid_to``."""

    def __init__(
        self,
        name: str,
        spec: DimSpec,
        columns: Sequence[str],
        buckets: int = KEY_BUCKETS,
    ):
        self._name = name
        self._spec = spec
        self._columns = columns
        self._parts = PartitionSpec.by_key(spec.keys, ["valid_to"], buckets)

    def store(self, run: Run, dim: DataFrame) -> None:
        run.replace(
            self._name, effective_periods(dim, self._spec, self._columns), self._parts
        )

    def enrich(
        self, snapshot: StoreSnapshot, facts_df: DataFrame, fact_spec: FactSpec
    ) -> DataFrame:
        """Enrich each fact with the columns of the dimension version valid at its event time.

        A single scan reads only the facts' key buckets, and only periods ending after the earliest
        fact. Periods that no fact can match are pruned before hot key detection and the join.
        """
        keys = self._spec.keys
        earliest = self._parts.earliest(
            facts_df.dropna(subset=[*keys, fact_spec.time]), fact_spec.time
        )
        recent_df = self._parts.since(
            partial(snapshot.read, self._name), "valid_to", earliest
        )
        pruned_df = checkpoint_rows(prune_periods(facts_df, fact_spec, recent_df, keys))
        return join_periods(facts_df, fact_spec, pruned_df, keys, self._columns)
