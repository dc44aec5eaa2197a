"""Read the physical schemas of data files, regardless of the schema a reader declares."""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

FOOTER_READERS = 32

_parquet_schema_cache: dict[str, dict[str, str]] = {}


def read_file_schemas(
    spark: SparkSession, files: Sequence[str], file_format: str
) -> dict[str, dict[str, str]]:
    """Return the column types of one representative file per distinct schema in ``files``.

    Schema merging would hide a file with a missing column, so every footer is read.
    """
    reader = _FooterReader(spark, file_format)
    with ThreadPoolExecutor(FOOTER_READERS) as pool:
        file_schemas = zip(files, pool.map(reader.columns, files))
        file_by_schema = {
            tuple(columns.items()): file for file, columns in file_schemas
        }
    return {file: dict(columns) for columns, file in file_by_schema.items()}


class _FooterReader:
    def __init__(self, spark: SparkSession, file_format: str):
        self._spark, self._format = spark, file_format
        self._settings = spark._jsc.hadoopConfiguration()
        self._uri = spark._jvm.java.net.URI
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        parquet = spark._jvm.org.apache.parquet
        self._read_footer = parquet.hadoop.ParquetFileReader.readFooter
        self._schema_only = (
            parquet.format.converter.ParquetMetadataConverter.SKIP_ROW_GROUPS
        )

    def columns(self, file: str) -> dict[str, str]:
        """Return column types, cached per Parquet schema because inference runs a Spark job."""
        path = self._path(self._uri(file))
        if self._format != "parquet":
            return self._inferred(path.toString())
        footer = self._read_footer(self._settings, path, self._schema_only)
        schema = footer.getFileMetaData().getSchema().toString()
        if schema not in _parquet_schema_cache:
            _parquet_schema_cache[schema] = self._inferred(path.toString())
        return _parquet_schema_cache[schema]

    def _inferred(self, path: str) -> dict[str, str]:
        return dict(self._spark.read.load(path, self._format).dtypes)
