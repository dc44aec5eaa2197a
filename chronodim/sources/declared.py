"""Sources declared by location, format and schema. Data is never loaded with an inferred schema."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chronodim.errors import SchemaDrift
from chronodim.sources.footers import read_file_schemas

# Spark's text format defaults trim values, truncate timestamps to milliseconds, drop NUL characters
# and rewrite line breaks. A CSV source with CRLF line endings must set lineSep explicitly.
_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]"}
_LOSSLESS_OPTIONS = {
    "json": {**_TIMESTAMP_OPTIONS, "ignoreNullFields": "false"},
    "csv": {
        **_TIMESTAMP_OPTIONS,
        "header": "true",
        "enforceSchema": "false",
        "multiLine": "true",
        "lineSep": "\n",
        "escape": '"',
        "charToEscapeQuoteEscaping": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}


@dataclass(frozen=True)
class Source:
    """An input table with an explicit schema.

    Attributes:
        location: A path, or a table name for the formats ``table`` (the session catalog)
            and ``jdbc`` (with connection details in ``options``).
        columns: The schema as a DDL string.
        options: Reader and writer options. They override the lossless CSV and JSON defaults.
    """

    location: str
    columns: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the declared columns. A text record that does not match them fails the read."""
        if self.format == "table":
            return (
                spark.read.options(**self.options).table(self.location).to(self.schema)
            )
        if self.format == "jdbc":
            options = {
                "dbtable": self.location,
                "preferTimestampNTZ": "true",
                **self.options,
            }
            return spark.read.load(format="jdbc", **options).to(self.schema)
        return spark.read.load(
            self.location, self.format, self.columns, **self._read_options()
        )

    def read_checked(self, spark: SparkSession, exact: bool = False) -> DataFrame:
        """Like :meth:`read`, but raise :class:`SchemaDrift` if the files do not match the schema.

        Parquet, ORC and JSON read a missing column as null, which a load would treat as a change
        to every row. Each Parquet or ORC file must therefore have the declared columns and types,
        checked by reading its footer. For JSON, each column must appear somewhere in the data,
        which requires a full scan. Other formats fail on read. With ``exact``, undeclared columns
        also count as drift.
        """
        df = self.read(spark)
        if self.format == "json":
            names = spark.read.load(self.location, self.format, **self.options).columns
            declared_types = dict(df.dtypes)
            file_schemas = {
                self.location: {name: declared_types.get(name, "any") for name in names}
            }
        elif self.format in ("parquet", "orc"):
            file_schemas = read_file_schemas(spark, df.inputFiles(), self.format)
        else:
            file_schemas = {}
        for file, actual in file_schemas.items():
            expected = {column for column in df.dtypes if f"/{column[0]}=" not in file}
            missing = expected - actual.items()
            extra = actual.keys() - set(df.columns)
            if missing or (exact and extra):
                raise SchemaDrift(
                    f"{file} lacks {sorted(missing)} and adds {sorted(extra)}"
                )
        return df

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read files arriving at the source location as a streaming DataFrame."""
        options = self._read_options()
        return spark.readStream.load(
            self.location, self.format, self.columns, **options
        )

    def export(self, df: DataFrame) -> None:
        """Write ``df`` to a new directory so it round-trips losslessly through :meth:`read`."""
        options = {**_LOSSLESS_OPTIONS.get(self.format, {}), **self.options}
        df.to(self.schema).write.save(self.location, self.format, **options)

    def _read_options(self) -> dict[str, str]:
        options = {"mode": "FAILFAST", **_LOSSLESS_OPTIONS.get(self.format, {})}
        if self.format == "csv":
            # Null is written as an empty field and '' as a quoted empty field. The reader only
            # distinguishes them if nullValue is a sentinel that never occurs in the data.
            options["nullValue"] = uuid.uuid4().hex
        return {**options, **self.options}
