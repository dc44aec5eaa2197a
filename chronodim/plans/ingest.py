"""Ingest raw JSON lines into a typed source table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from chronodim.operators.joins import lookup_join
from chronodim.sources.lines import (
    ACCEPTED,
    LineFormat,
    parse_lines,
    require_no_drift,
    detect_schema_drift,
)
from chronodim.sources.store import Run


def ingest_lines(
    run: Run,
    table: str,
    quarantine_table: str,
    lines: DataFrame,
    line_format: LineFormat,
    *,
    refuse_drift: bool = True,
) -> None:
    """Append accepted lines to ``table`` as typed rows, and the rest to ``quarantine_table``.

    A single job parses each line once and writes both tables. Quarantined rows keep the raw text
    and ``verdict``. With ``refuse_drift``, schema drift in any file fails the run before it
    writes. Otherwise, unknown fields are ignored and missing fields are null.
    """
    if refuse_drift:
        require_no_drift(lines, line_format)
    parsed_df = parse_lines(lines, line_format)
    run.append_apart(
        parsed_df.withColumn("raw_line", expr(f"if({ACCEPTED}, NULL, raw_line)")),
        expr(ACCEPTED),
        passing=(table, parsed_df.drop("raw_line", "verdict").columns),
        failing=(quarantine_table, [*lines.columns, "verdict"]),
    )


def ingest_loadable_files(
    run: Run,
    table: str,
    quarantine_table: str,
    report_table: str,
    lines: DataFrame,
    line_format: LineFormat,
    *,
    strict: bool = False,
) -> None:
    """Ingest files that match the declared columns, and skip files with schema drift entirely.

    One row per file is appended to ``report_table``, describing any drift. With ``strict``, drift
    in any file fails the whole run before it writes.
    """
    if strict:
        require_no_drift(lines, line_format)
    drifted_files = run.append(
        report_table, detect_schema_drift(lines, line_format)
    ).where("NOT loadable")
    loadable_lines = lookup_join(lines, drifted_files, ["file_name"], "left_anti")
    ingest_lines(
        run, table, quarantine_table, loadable_lines, line_format, refuse_drift=False
    )
