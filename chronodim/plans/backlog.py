"""Process a backlog of extracts in order."""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from chronodim.functions.time import instant
from chronodim.operators.extracts import list_extract_times, check_completeness
from chronodim.sources.store import Run, Store

Backlog = Sequence[tuple[datetime, DataFrame]]
ExtractStep = Callable[[Run, DataFrame], object]


def extract_run_id(extract_ts: datetime) -> str:
    """Return the run ID for the extract taken at ``extract_ts``."""
    return f"extract-{extract_ts:%Y%m%dT%H%M%S.%f}"


def catch_up(store: Store, backlog: Backlog, step: ExtractStep) -> list[datetime]:
    """Apply ``step`` to each extract in order, in a separate run at the extract's timestamp.

    Extracts that are already loaded are skipped, so it is safe to retry after a failure. A new
    extract older than the last run is rejected. Returns the timestamps of the extracts applied.
    """

    def load_extract(extract_ts: datetime, extract_df: DataFrame) -> bool:
        return store.run_once(
            extract_run_id(extract_ts), extract_ts, lambda run: step(run, extract_df)
        )

    return [
        extract_ts
        for extract_ts, extract_df in backlog
        if load_extract(extract_ts, extract_df)
    ]


def validate_extracts(
    run: Run,
    extracts_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    max_missing_percent: float,
) -> None:
    """Split extracts by completeness into ``released`` and ``held``, with reasons in ``verdicts``."""
    results_df = check_completeness(extracts_df, keys, time_col, max_missing_percent)
    accepted_times = list_extract_times(
        run.replace("verdicts", results_df).where("accepted"), time_col
    )
    is_accepted = col(time_col).isin(
        [instant(extract_ts) for extract_ts in accepted_times]
    )
    run.replace("released", extracts_df.where(is_accepted))
    run.replace("held", extracts_df.where(~is_accepted))
