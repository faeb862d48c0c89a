"""Filter and rank contract snapshots to select each account's current contract.

A snapshot has two dates. End date comparisons and account lookups use its ``snapshot_day``.
Ranking uses its ``load_day``, which is earlier if the snapshot was taken from stale data.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pactline.functions.columns import first_match, is_true, alias_columns
from pactline.functions.contracts import (
    contract_number,
    effective_end_text,
    is_active,
    is_non_test_snapshot,
    is_within_grace_period,
)
from pactline.functions.dates import lenient_date
from pactline.functions.text import is_blank
from pactline.operators.multisets import union_by_name
from pactline.operators.ordered import DenseRank, has_large_group, with_window_values
from pactline.operators.packed import (
    flag_by_day,
    max_by_day,
    is_stacked,
    join_by_day,
    join_stacked,
    filter_to_daily_max,
    filter_to_listed_values,
    find_keys_with_shared_ids,
    find_skewed_keys,
    merge_days,
    pack_days,
    shift_days,
    union_by_key,
    unpack_days,
    with_daily_max_values,
)
from pactline.operators.sieve import Sieve
from pactline.plans.daily.partners import get_partner_days
from pactline.rules import DEFAULT_RULES, Rules
from pactline.session import max_group_rows, sort_task_count
from pactline.sources.checks import validate_date_strings
from pactline.sources.crm import Crm, Source, days_stale, open_crm
from pactline.sources.overrides import MAX_END, with_override
from pactline.sources.schemas import CONTRACT_HISTORY
from pactline.sources.scratch import materialize

# A task that evaluates whole accounts with windows holds several sort buffers at once.
_MAX_CONCURRENT_SORTS = 4


def latest_open_end(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the latest end date in each started contract's group, per snapshot day.

    A group is an account's started contracts with the same status. End dates are compared as
    strings, and blank means open-ended. A future or backfilled contract cannot displace a running one.
    """
    crm = open_crm(spark, source)
    end_dates = unpack_days(_get_latest_end_dates(_versions(crm, rules), crm, rules))
    return end_dates.select(
        *alias_columns(
            contract_id="id", snapshot_day="snapshot_day", max_end_dt="enddate"
        )
    )


def current_contract_candidates(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Rank each account's daily current contract candidates by descending contract number.

    See ``daily_exclusion_reasons`` for the checks that a snapshot must pass to be included.
    """
    crm = open_crm(spark, source)
    versions = _versions(crm, rules)
    candidates = _filter_candidates(
        versions, _pack_partner_days(crm, rules), crm, rules
    )
    distinct_candidates = merge_days(
        candidates, "id", "accountid", "status", *_ranking_columns()
    )
    number_desc = F.desc_nulls_first("number")
    ranked = with_window_values(
        unpack_days(distinct_candidates).withColumn(
            "load_day", F.date_sub("snapshot_day", "days_stale")
        ),
        ["accountid", "load_day"],
        [number_desc, "id", "snapshot_day", "status"],
        has_large_group(versions, ["accountid"]),
        contract_rank=DenseRank("number", number_desc),
    )
    return ranked.select(
        *alias_columns(contract_id="id"),
        "accountid",
        "snapshot_day",
        "load_day",
        "status",
        "contract_rank",
    )


def daily_exclusion_reasons(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count contract snapshots per snapshot day and outcome. The first failed check is reported:

    - ``sub_status``: it is null, or the contract was converted into another
    - ``test_account``: the snapshot is not marked as non-test
    - ``created_date``: the contract wasn't created by the load day
    - ``not_partner``: no snapshot of that day shows the account as a partner
    - ``status_or_grace``: the contract is neither activated nor in its grace period
    - ``not_latest_end``: it has an end date, but not the latest for its account and status

    Snapshots that pass all checks are ``current`` or, with a lower contract number, ``outranked``.
    """
    crm = open_crm(spark, source)
    predicates = {
        f"passes_{name}": check for name, check in _snapshot_predicates(rules).items()
    }
    snapshots = crm.contract_history.groupBy(
        "id",
        "accountid",
        "enddate",
        "snapshot_day",
        *alias_columns(**_ranking_columns(), **predicates),
    )
    versions = _versions(crm, rules)
    partners = materialize(_pack_partner_days(crm, rules))
    current_versions = select_current_versions(versions, partners, crm, rules)
    flagged = flag_by_day(pack_days(snapshots.count()), partners, "is_partner")
    flagged = flag_by_day(
        flagged, _get_latest_end_dates(versions, crm, rules), "ends_last"
    )
    flagged = flag_by_day(
        flagged, merge_days(current_versions, "accountid", *_ranking_columns()), "wins"
    )
    checks = {
        "sub_status": "passes_sub_status",
        "test_account": "passes_test_account",
        "created_date": "passes_created_date",
        "not_partner": "is_partner",
        "status_or_grace": "passes_status_or_grace",
        "not_latest_end": is_blank("enddate") | F.col("ends_last"),
        "outranked": "wins",
    }
    outcome = first_match(
        [(~is_true(check), name) for name, check in checks.items()], "current"
    )
    classified = materialize(flagged.withColumn("outcome", outcome))
    row_counts = unpack_days(classified).withColumnRenamed("count", "rows")
    contracts = unpack_days(
        merge_days(classified, "outcome", F.col("id").alias("contract"))
    )
    return (
        union_by_name([row_counts, contracts])
        .groupBy("snapshot_day", "outcome")
        .agg(
            *alias_columns(row_count=F.sum("rows"), contract_count=F.count("contract"))
        )
    )


def get_current_contracts(crm: Crm, rules: Rules, *columns: str) -> DataFrame:
    """Return current contract snapshots, packed by day. A contract may have several versions a day.

    The result has ``id``, ``accountid``, ``status`` and ``enddate``, plus any extra ``columns``.
    """
    versions = _versions(crm, rules, *columns)
    return select_current_versions(
        versions, materialize(_pack_partner_days(crm, rules)), crm, rules
    )


def select_current_versions(
    versions: DataFrame, partners: DataFrame, crm: Crm, rules: Rules
) -> DataFrame:
    """Select current contracts from materialized ``pack_contract_history`` rows and partner days."""
    return union_by_name(build_current_version_parts(versions, partners, crm, rules))


def build_current_version_parts(
    versions: DataFrame, partners: DataFrame, crm: Crm, rules: Rules
) -> list[DataFrame]:
    """Return current versions joined to partner versions, as DataFrames with disjoint accounts.

    A typical account is shuffled once and evaluated in a single task. Skewed accounts, and accounts
    that share a contract on the same day, fall back to joins. This triggers Spark jobs to count rows.
    """
    version_counts = versions.groupBy("accountid").count()
    fallback_key_dfs = [
        version_counts.filter(F.col("count") > max_group_rows(crm.spark)).drop("count"),
        find_keys_with_shared_ids(versions, "accountid"),
        find_skewed_keys(partners, "accountid"),
    ]
    fallback_filter = Sieve.of(union_by_name(fallback_key_dfs)).stored()
    num_partitions = sort_task_count(
        crm.spark, _MAX_CONCURRENT_SORTS * (versions.count() + partners.count())
    )
    if fallback_filter.words.isEmpty():
        return [
            _select_current_with_windows(versions, partners, crm, rules, num_partitions)
        ]
    return [
        _select_current_with_windows(
            fallback_filter.rest(versions),
            fallback_filter.rest(partners),
            crm,
            rules,
            num_partitions,
        ),
        _select_current_with_joins(
            fallback_filter.passing(versions),
            fallback_filter.passing(partners),
            crm,
            rules,
        ),
    ]


def pack_contract_history(crm: Crm, rules: Rules, *columns: str) -> DataFrame:
    """Filter, flag and pack the contract history in a single scan, keeping any extra ``columns``."""
    if rules.strict_dates:
        date_columns = {name: name for name in CONTRACT_HISTORY.date_texts}
        validate_date_strings(crm.contract_history, "id", date_columns)
    predicates = _snapshot_predicates(rules)
    derived_columns = alias_columns(
        **_ranking_columns(),
        has_started=lenient_date("startdate") <= F.col("load_day"),
        is_eligible=predicates["test_account"] & predicates["status_or_grace"],
    )
    selected_columns = dict.fromkeys(["id", "accountid", "status", "enddate", *columns])
    filtered_history = crm.contract_history.filter(
        predicates["sub_status"] & predicates["created_date"]
    )
    return pack_days(
        filtered_history.select("snapshot_day", *selected_columns, *derived_columns)
    )


def _ranking_columns() -> dict[str, Column]:
    """Return the contract number to rank by and the offset from load day to snapshot day."""
    return {"number": contract_number("name"), "days_stale": days_stale()}


def _snapshot_predicates(rules: Rules) -> dict[str, Column]:
    """Return the predicates that depend only on the snapshot row itself."""
    has_ended = F.col("status").isin(*rules.ended_statuses)
    in_grace = has_ended & is_within_grace_period(
        lenient_date(effective_end_text()), rules
    )
    return {
        "sub_status": F.col("sub_status") != rules.conversion_sub_status,
        "test_account": is_non_test_snapshot(),
        "created_date": lenient_date("createddate") <= F.col("load_day"),
        "status_or_grace": is_active(rules) | in_grace,
    }


def _versions(crm: Crm, rules: Rules, *columns: str) -> DataFrame:
    return materialize(pack_contract_history(crm, rules, *columns))


def _select_current_with_windows(
    versions: DataFrame,
    partners: DataFrame,
    crm: Crm,
    rules: Rules,
    num_partitions: int,
) -> DataFrame:
    """Compute the rows of ``_select_current_with_joins`` with windows and one shuffle by account."""
    filtered_versions = _with_comparison_end_date(
        versions.filter("has_started or is_eligible"), crm, rules
    )
    combined = union_by_key(filtered_versions, partners, "accountid", num_partitions)
    with_latest_end = with_daily_max_values(
        combined, ["accountid", "status"], "latest", F.col("has_started")
    )
    has_no_end_date = is_stacked() | is_blank("enddate")
    latest_or_open = filter_to_listed_values(
        with_latest_end, ["accountid", "id"], "enddate", "latest", has_no_end_date
    )
    candidates = join_stacked(
        latest_or_open.filter(is_stacked() | F.col("is_eligible")), "accountid"
    )
    return _shift_to_snapshot_day(
        filter_to_daily_max(_shift_to_load_day(candidates), ["accountid"], "standing")
    )


def _select_current_with_joins(
    versions: DataFrame, partners: DataFrame, crm: Crm, rules: Rules
) -> DataFrame:
    current_versions = _select_top_candidates(
        _filter_candidates(versions, merge_days(partners, "accountid"), crm, rules)
    )
    return join_by_day(current_versions, partners, ["accountid"])


def _filter_candidates(
    versions: DataFrame, partners: DataFrame, crm: Crm, rules: Rules
) -> DataFrame:
    """Restrict each version to the days on which it passes all eligibility checks."""
    eligible = versions.filter("is_eligible")
    is_open_ended = is_blank("enddate")
    end_dates = _get_latest_end_dates(versions, crm, rules)
    latest_ending = join_by_day(
        eligible.filter(~is_open_ended), end_dates, ["id", "enddate"]
    )
    latest_or_open = eligible.filter(is_open_ended).unionByName(latest_ending)
    return join_by_day(latest_or_open, partners, ["accountid"])


def _select_top_candidates(candidates: DataFrame) -> DataFrame:
    """Select the top-ranked candidates per account and load day."""
    by_load_day = _shift_to_load_day(candidates)
    max_rank_keys = max_by_day(by_load_day, ["accountid"], "standing")
    return _shift_to_snapshot_day(
        join_by_day(by_load_day, max_rank_keys, ["accountid", "standing"])
    )


def _shift_to_load_day(candidates: DataFrame) -> DataFrame:
    """Shift to load days and add ``standing``, a contract number sort key with nulls highest."""
    rank_key = F.struct(
        *alias_columns(missing=F.col("number").isNull(), number="number")
    )
    return shift_days(candidates.withColumn("standing", rank_key), -F.col("days_stale"))


def _shift_to_snapshot_day(current_versions: DataFrame) -> DataFrame:
    return shift_days(current_versions.drop("standing"), F.col("days_stale"))


def _get_latest_end_dates(versions: DataFrame, crm: Crm, rules: Rules) -> DataFrame:
    """Return the latest ``enddate`` of each started contract's account and status, packed by day."""
    started = versions.filter("has_started")
    group_keys = ["accountid", "status"]
    latest_end_dates = max_by_day(
        _with_comparison_end_date(started, crm, rules), group_keys, "latest"
    )
    joined = join_by_day(started, latest_end_dates, group_keys)
    return merge_days(joined, "id", F.col("latest").alias("enddate"))


def _with_comparison_end_date(versions: DataFrame, crm: Crm, rules: Rules) -> DataFrame:
    """Add ``latest``, the end date to compare after applying overrides and the open-end default."""
    overridden = with_override(versions, crm.overrides, MAX_END, "accountid")
    fixed_end_date = F.coalesce(F.col(MAX_END.column).cast("string"), "enddate")
    end_date = F.when(is_blank("enddate"), rules.open_end.isoformat()).otherwise(
        fixed_end_date
    )
    return overridden.withColumn("latest", end_date).drop(MAX_END.column)


def _pack_partner_days(crm: Crm, rules: Rules) -> DataFrame:
    return pack_days(get_partner_days(crm, rules))
