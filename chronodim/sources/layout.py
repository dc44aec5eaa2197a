"""A Type 2 table layout that speeds up lookups, much like database indexes.

Current and closed rows are stored in separate partitions, each bucketed by key. Reading current
rows prunes the closed partition, a single-key lookup scans one bucket, and joining on the key does
not shuffle the dimension.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.types import StructType

from chronodim.functions.columns import quoted
from chronodim.spec import DimSpec

ROWS_PER_BUCKET = 5_000_000
MIN_BUCKETS = 8
MAX_BUCKETS = 65_536


def choose_bucket_count(dim: DataFrame) -> int:
    """Choose a count giving a few million rows per bucket, since a join reads each in one task."""
    return min(max(dim.count() // ROWS_PER_BUCKET, MIN_BUCKETS), MAX_BUCKETS)


@dataclass(frozen=True)
class LookupTable:
    """An external table ``name`` whose files at ``location`` outlive the catalog entry."""

    name: str
    location: str
    spec: DimSpec
    buckets: int

    def write(self, dim: DataFrame) -> DataFrame:
        """Create the table from ``dim``, then read it back."""
        keys = self.spec.keys
        bucket = pmod(F.hash(*keys), lit(self.buckets))
        # Range partitioning spreads a hot key's bucket across several tasks instead of just one.
        repartitioned_df = dim.repartitionByRange(
            "is_current", bucket, *keys, *self.spec.version_order
        )
        (
            repartitioned_df.write.partitionBy("is_current")
            .bucketBy(self.buckets, *keys)
            .sortBy(*keys)
            .saveAsTable(self.name, format="parquet", path=self.location)
        )
        return dim.sparkSession.table(self.name).select(*dim.columns)

    def open(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read the table, first registering it in the session catalog if needed."""
        if not spark.catalog.tableExists(self.name):
            keys = quoted(self.spec.keys)
            spark.sql(f"""CREATE TABLE {self.name} ({schema.toDDL()}) USING parquet
                    PARTITIONED BY (is_current)
                    CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {self.buckets} BUCKETS
                    LOCATION {self.location!r}""")
            spark.catalog.recoverPartitions(self.name)
        return spark.table(self.name).select(*schema.names)
