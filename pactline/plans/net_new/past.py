"""Point-in-time versions of the net-new and churn report, and restatements of past months."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pactline.functions.columns import is_true, alias_columns
from pactline.functions.dates import is_month_end, month_start
from pactline.operators.calendar import explode_date_range
from pactline.operators.multisets import union_by_name
from pactline.operators.packed import unpack_without_shuffle
from pactline.operators.ranking import greatest_row
from pactline.operators.sieve import Sieve
from pactline.plans.net_new.chain import pack_account_history
from pactline.plans.net_new.report import net_new_churn_report
from pactline.rules import DEFAULT_RULES, Rules
from pactline.session import run_concurrently
from pactline.sources import schemas
from pactline.sources.crm import Crm, Source, open_crm
from pactline.sources.schemas import ACCOUNT_HISTORY, SNAPSHOT_TS, Table
from pactline.sources.scratch import materialize, materialize_all

_HISTORY_TABLES = {
    schemas.CONTRACTS: schemas.CONTRACT_HISTORY,
    schemas.OPPORTUNITIES: schemas.OPPORTUNITY_HISTORY,
    schemas.ACCOUNTS: schemas.ACCOUNT_HISTORY,
    schemas.USERS: schemas.USER_HISTORY,
    schemas.ORDERS: schemas.ORDER_HISTORY,
}
# Columns missing from the snapshots. Their history comes from the audit trail.
_AUDITED_COLUMNS = {
    schemas.CONTRACTS: ("sbqq__opportunity",),
    schemas.ORDERS: ("contract_id", "type", "activateddate"),
}
# Each measure's flag column and the date column that determines its reporting month.
_MEASURES = {
    "net_new": ("net_new_qualify", "effective_startdate"),
    "churn": ("churn_qualify", "contract_enddate"),
}


def net_new_report_as_of(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    as_of: date = date(2021, 2, 28),
) -> DataFrame:
    """Rebuild the net-new and churn report as of the end of a past day.

    Each record is restored from its latest snapshot on or before ``as_of``, using the audit trail
    for columns that snapshots lack. Records created or first snapshotted later are excluded.
    """
    crm = open_crm(spark, source)
    crm_as_of = _build_crm_as_of(
        crm, _get_records_as_of(crm, [as_of]), crm.account_history, as_of
    )
    return net_new_churn_report(spark, crm_as_of, rules)


def net_new_restatements(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare original and current net-new and churn counts for each month end in the history.

    ``accounts_then`` comes from the report as of the month's last day. Accounts counted in only
    one of the two reports were added or removed by late-arriving data and corrections.
    """
    crm = open_crm(spark, source)
    date_bounds = crm.contract_history.agg(
        *alias_columns(first=F.min("snapshot_day"), last=F.max("snapshot_day"))
    )
    month_ends = materialize(
        explode_date_range(date_bounds, "first", "last", "day").filter(
            is_month_end("day")
        )
    )
    as_of_dates = [row.day for row in month_ends.collect()]
    records = _get_records_as_of(crm, as_of_dates)
    account_history = unpack_without_shuffle(pack_account_history(crm)).withColumn(
        "load_day", F.date_sub("snapshot_day", "lag")
    )

    def get_accounts_as_of(as_of: date) -> DataFrame:
        report = net_new_churn_report(
            spark, _build_crm_as_of(crm, records, account_history, as_of), rules
        )
        reported_accounts = _get_accounts_by_measure(report, "then")
        return materialize(
            reported_accounts.filter(F.col("month_start") == as_of.replace(day=1))
        )

    keys = ["month_start", "measure"]
    current_accounts = _get_accounts_by_measure(
        net_new_churn_report(spark, crm, rules), "now"
    )
    combined = union_by_name(
        [current_accounts, *run_concurrently(spark, get_accounts_as_of, as_of_dates)]
    )
    account_flags = combined.groupBy(*keys, "sf_account_id").agg(
        *(F.bool_or(F.col("report") == label).alias(label) for label in ("then", "now"))
    )
    month_spine = month_ends.select(
        *alias_columns(
            month_start=month_start("day"), measure=F.explode(F.lit(list(_MEASURES)))
        )
    )
    counts = alias_columns(
        accounts_then=F.count_if("then"),
        accounts_now=F.count_if("now"),
        accounts_added=F.count_if(F.col("now") & ~F.col("then")),
        accounts_removed=F.count_if(F.col("then") & ~F.col("now")),
        difference=F.count_if("now") - F.count_if("then"),
    )
    return month_spine.join(
        account_flags.groupBy(keys).agg(*counts), keys, "left"
    ).fillna(0)


def _get_accounts_by_measure(report: DataFrame, label: str) -> DataFrame:
    """Return the accounts that qualify for each measure and month, tagged with ``label``."""
    measure_structs = [
        F.struct(
            *alias_columns(
                month_start=F.when(F.col(flag_col), month_start(date_col)),
                measure=F.lit(measure),
            )
        )
        for measure, (flag_col, date_col) in _MEASURES.items()
    ]
    accounts = report.select(
        "sf_account_id", F.inline(F.array(*measure_structs))
    ).dropna()
    return accounts.withColumn("report", F.lit(label))


def _get_records_as_of(crm: Crm, as_of_dates: Sequence[date]) -> dict[Table, DataFrame]:
    """Reconstruct each table for every ``as_of`` date, sharing the joins across all dates."""
    cutoff_dates = F.lit(as_of_dates).cast("array<date>")

    def reconstruct_table(table: Table) -> DataFrame:
        records = (
            crm[table]
            .distinct()
            .join(_get_last_snapshots_by_period(crm, table, cutoff_dates), "id", "left")
            .join(_get_first_changes_by_period(crm, table, cutoff_dates), "id", "left")
            .withColumn("as_of", F.explode(cutoff_dates))
        )
        return _revert_field_changes(
            _restore_from_snapshots(records, table), table
        ).select(*table.columns, "as_of")

    return dict(
        zip(_HISTORY_TABLES, materialize_all(*map(reconstruct_table, _HISTORY_TABLES)))
    )


def _build_crm_as_of(
    crm: Crm, records: dict[Table, DataFrame], account_history: DataFrame, as_of: date
) -> Crm:
    matches_date = F.col("as_of") == as_of
    tables = {
        table: df.filter(matches_date).drop("as_of") for table, df in records.items()
    }
    history_as_of = account_history.filter(F.col("snapshot_day") <= as_of)
    return crm.with_tables({**tables, ACCOUNT_HISTORY: history_as_of})


def _period_index(day: Column, cutoff_dates: Column) -> Column:
    return F.size(F.filter(cutoff_dates, lambda cutoff: cutoff < day))


def _get_last_snapshots_by_period(
    crm: Crm, table: Table, cutoff_dates: Column
) -> DataFrame:
    """Collect each record's last snapshot per period between cutoff dates into ``states``.

    Timestamp ties are broken on all snapshot columns, including those that are not restored.
    """
    history_table = _HISTORY_TABLES[table]
    keys = ["id", "period"]
    state_cols = [SNAPSHOT_TS, *history_table.texts[1:]]
    snapshots = crm[history_table].withColumn(
        "period", _period_index(F.col("snapshot_day"), cutoff_dates)
    )
    max_timestamps = (
        snapshots.groupBy(keys)
        .agg(F.max(SNAPSHOT_TS).alias(SNAPSHOT_TS))
        .drop("period")
    )
    latest = greatest_row(Sieve.of(max_timestamps).passing(snapshots), keys, state_cols)
    return latest.groupBy("id").agg(
        F.collect_list(F.struct(state_cols)).alias("states")
    )


def _get_first_changes_by_period(
    crm: Crm, table: Table, cutoff_dates: Column
) -> DataFrame:
    """Collect each record's creation and first change per field and period into ``changes``."""
    change_date = F.col("changed_ts").cast("date")
    field = F.col("field")
    change = F.struct("changed_ts", "change_id", "old_value")
    table_changes = crm.field_changes.filter(F.col("table_name") == table.name)
    first_changes = {
        name: F.min(F.when(field == name, change))
        for name in _AUDITED_COLUMNS.get(table, ())
    }
    summary = F.struct(
        *alias_columns(
            day=F.min(change_date),
            is_created=F.bool_or(field == "created"),
            **first_changes
        )
    )
    later_changes = table_changes.withColumn(
        "period", _period_index(change_date, cutoff_dates)
    ).filter(F.col("period") > 0)
    period_summaries = later_changes.groupBy(
        *alias_columns(id="record_id"), "period"
    ).agg(summary.alias("summary"))
    return period_summaries.groupBy("id").agg(
        F.collect_list("summary").alias("changes")
    )


def _restore_from_snapshots(records: DataFrame, table: Table) -> DataFrame:
    states_as_of = F.filter(
        "states", lambda state: state[SNAPSHOT_TS].cast("date") <= F.col("as_of")
    )
    has_snapshot = F.col("state").isNotNull()
    restored_cols = {
        name: F.when(has_snapshot, F.col("state")[name]).otherwise(F.col(name))
        for name in _HISTORY_TABLES[table].texts[1:]
        if name in table.texts
    }
    with_state = records.withColumn("state", F.array_max(states_as_of))
    return with_state.filter(has_snapshot | F.col("states").isNull()).withColumns(
        restored_cols
    )


def _revert_field_changes(records: DataFrame, table: Table) -> DataFrame:
    later_changes = F.filter("changes", lambda period: period["day"] > F.col("as_of"))
    first_changes = {
        name: F.array_min(later_changes[name])
        for name in _AUDITED_COLUMNS.get(table, ())
    }
    restored_cols = {
        name: F.when(change.isNull(), F.col(name)).otherwise(change["old_value"])
        for name, change in first_changes.items()
    }
    return records.filter(
        ~is_true(F.array_contains(later_changes["is_created"], True))
    ).withColumns(restored_cols)
