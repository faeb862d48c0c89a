"""Operators for daily snapshots, where a record may have zero, one or several rows per day.

Operators that track a record over time first deduplicate it to one row per day. The number of
days then bounds its window partition, regardless of how often the record was delivered.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pactline.functions.columns import all_of
from pactline.functions.text import is_filled
from pactline.operators.ordered import is_evenly_distributed
from pactline.operators.ranking import greatest_row, filter_top_ranks
from pactline.operators.sieve import Sieve
from pactline.sources.schemas import SNAPSHOT_TS


def record_history_window() -> WindowSpec:
    """Return a window partitioned by ``id`` and ordered by ``snapshot_day``."""
    return Window.partitionBy("id").orderBy("snapshot_day")


def get_latest_state(
    history: DataFrame, columns: Sequence[str], per: Sequence[str] = ()
) -> DataFrame:
    """Return each record's latest snapshot, overall or per period. Ties take the max ``columns``.

    Selecting a row sorts each task's entire input. For the overall latest, older rows are
    therefore pre-filtered using each record's maximum timestamp.
    """
    if not per:
        latest_timestamps = history.groupBy("id").agg(
            F.max(SNAPSHOT_TS).alias(SNAPSHOT_TS)
        )
        history = Sieve.of(latest_timestamps).passing(history)
    return greatest_row(history, ["id", *per], [SNAPSHOT_TS, *columns])


def get_daily_states(history: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the latest state for each record and snapshot day."""
    return get_latest_state(history, columns, per=["snapshot_day"]).drop(SNAPSHOT_TS)


def get_daily_states_for_window(
    history: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Like ``get_daily_states`` with timestamps, tuned for a downstream ``record_history_window``.

    Duplicates are rare, so deduplication and the window share one shuffle and sort. A separate
    deduplication shuffle is used only if a record has enough rows to overload its task.
    """
    if not is_evenly_distributed(history, ["id"]):
        return get_latest_state(history, columns, per=["snapshot_day"])
    day = F.struct("snapshot_day")
    order_by = ["snapshot_day", SNAPSHOT_TS, *columns]
    next_day = F.lead(day).over(Window.partitionBy("id").orderBy(*order_by))
    flagged = history.select(
        "id", *order_by, day.eqNullSafe(next_day).alias("_outdated")
    )
    return flagged.filter(~F.col("_outdated")).drop("_outdated")


def collapse_state_runs(states: DataFrame, tracked_columns: Sequence[str]) -> DataFrame:
    """Return the first row of each run of daily states with unchanged ``tracked_columns``.

    Days without a snapshot don't break a run. ``days_seen`` counts the run's snapshot days.
    """
    window = record_history_window()
    state = F.struct(*tracked_columns)
    flagged = states.withColumns(
        {
            "_repeats": state.eqNullSafe(F.lag(state).over(window)),
            "_position": F.row_number().over(window),
            "_days": F.count("*").over(Window.partitionBy("id")),
        }
    )
    next_position = F.coalesce(F.lead("_position").over(window), F.col("_days") + 1)
    days_seen = (next_position - F.col("_position")).alias("days_seen")
    return flagged.filter(~F.col("_repeats")).select(*states.columns, days_seen)


def get_first_complete_values(history: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each record's distinct values on the ``first_day`` all ``columns`` were populated."""
    complete_rows = history.filter(all_of(map(is_filled, columns)))
    first_seen = complete_rows.groupBy("id", *columns).agg(
        F.min("snapshot_day").alias("first_day")
    )
    return filter_top_ranks(first_seen, ["id"], "first_day")
