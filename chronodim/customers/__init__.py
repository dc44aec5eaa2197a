"""The customer warehouse: prebuilt jobs for CRM extracts, dimensions and billing facts.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. ``data_dir`` contains the tables
declared in :mod:`chronodim.customers.model`, which jobs never modify. Jobs that write output take
a separate ``target`` location, which defaults to a new directory under ``spark.checkpoint.dir``.
Rerunning with the same target and ``run_id`` either resumes the run or is a no-op; a new ``run_id``
and ``load_time`` load the next input incrementally. A file is rejected before anything is written
if a declared column is missing or has a different type.

Where a job's result can be expressed in plain SQL, a file of the same name next to the job contains
a reference query in DuckDB's dialect. The tests compare the job's output against that query.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]


def expected_sql(job: Job) -> str | None:
    """Return the reference SQL query for ``job``, or None if it has none."""
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None
