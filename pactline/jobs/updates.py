"""Incremental jobs that apply one batch of source data to a stored table.

Each batch ID is committed atomically with the rows that the batch changes. A replayed batch is
skipped, or is a no-op if it is too old to still be tracked. An interrupted batch leaves the
table unchanged.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame

from pactline.jobs.reports import NET_NEW
from pactline.operators.joins import drop_matching, keep_matching
from pactline.operators.multisets import union_by_name
from pactline.operators.snapshots import get_latest_state
from pactline.plans.daily.history import HISTORY_DAY, build_history_for_days
from pactline.plans.daily.load_days import DAY_PAIR_COLUMNS, LoadDayIndex
from pactline.plans.net_new.report import net_new_churn_report
from pactline.rules import DEFAULT_RULES, Rules
from pactline.sources import schemas
from pactline.sources.crm import Crm, on_days
from pactline.sources.schemas import CONTRACT_HISTORY, LOAD_TS
from pactline.sources.scratch import materialize, materialize_all, scratch_scope
from pactline.sources.stored import StoredTable


def update_daily_history(
    crm: Crm,
    days: Collection[date],
    output: str,
    batch_id: str,
    rules: Rules = DEFAULT_RULES,
) -> StoredTable:
    """Restate the daily history at ``output`` after snapshots of ``days`` are loaded into ``crm``.

    The days may be new, late-arriving or corrected. They are overwritten along with the days
    that share a load day with them. A small index table next to the history tracks those, so no
    update scans snapshots of other days. Unaffected days keep the first orders and overrides
    that were current when they were last restated.
    """
    history = StoredTable(crm.spark, output, HISTORY_DAY, laid_out=True)
    if batch_id not in history.steps():
        day_pairs = StoredTable(crm.spark, f"{output}/load_days")
        new_pairs = on_days(crm.contract_history, days).select(*DAY_PAIR_COLUMNS)
        day_pairs.replace(day_pairs.with_stored(new_pairs).distinct())
        load_days = LoadDayIndex.of(day_pairs.read())
        affected_days = load_days.with_rivals(days)
        with scratch_scope():
            restated = build_history_for_days(crm, rules, affected_days, load_days)
            history.replace_days(restated, affected_days, batch_id)
    return history


def update_net_new_report(
    crm: Crm,
    contracts: DataFrame,
    orders: DataFrame,
    output: str,
    batch_id: str,
    rules: Rules = DEFAULT_RULES,
) -> StoredTable:
    """Restate the report at ``output`` after ``contracts`` and ``orders`` are loaded into ``crm``.

    A new record changes ranks and adjacent rows throughout its chain, so all rows of its account
    are recomputed. Only the buckets of affected accounts are rewritten; other files are untouched.
    """
    report = NET_NEW.table(crm.spark, output)
    if batch_id not in report.steps():
        with scratch_scope():
            accounts = materialize(_find_affected_accounts(crm, contracts, orders))
            restated = net_new_churn_report(
                crm.spark, _filter_by_accounts(crm, accounts), rules
            )
            keys = accounts.toDF("sf_account_id")

            def replace_account_rows(
                existing: DataFrame, updates: DataFrame
            ) -> DataFrame:
                return drop_matching(existing, keys).unionByName(updates)

            report.merge(
                keep_matching(restated, keys), replace_account_rows, batch_id, keys
            )
    return report


def update_latest_contracts(
    snapshots: DataFrame, output: str, batch_id: str
) -> StoredTable:
    """Upsert contract snapshots into the table at ``output``, keeping the latest row per contract.

    The result does not depend on the order in which batches are applied.
    """
    contracts = StoredTable(snapshots.sparkSession, output, key="id")

    def get_latest_records(*dfs: DataFrame) -> DataFrame:
        tie_breakers = [
            LOAD_TS,
            *(name for name in CONTRACT_HISTORY.texts if name != "id"),
        ]
        return get_latest_state(union_by_name(dfs), tie_breakers).select(
            CONTRACT_HISTORY.columns
        )

    if batch_id not in contracts.steps():
        with scratch_scope():
            contracts.merge(
                materialize(get_latest_records(snapshots)), get_latest_records, batch_id
            )
    return contracts


def _filter_by_accounts(crm: Crm, accounts: DataFrame) -> Crm:
    """Filter the CRM to the records needed to build the given accounts' contract chains."""
    contracts, account_opp_ids = materialize_all(
        keep_matching(crm.contracts, accounts),
        keep_matching(crm.opportunities, accounts).select("id"),
    )
    opp_ids = account_opp_ids.union(contracts.select("sbqq__opportunity"))
    contract_orders = keep_matching(
        crm.orders, contracts.select("id").toDF("contract_id")
    )
    opp_orders = keep_matching(crm.orders, account_opp_ids.toDF("opportunityid"))
    opportunities, orders = materialize_all(
        keep_matching(crm.opportunities, opp_ids),
        contract_orders.union(opp_orders).distinct(),
    )
    return crm.with_tables(
        {
            schemas.CONTRACTS: contracts,
            schemas.OPPORTUNITIES: opportunities,
            schemas.ORDERS: orders,
            schemas.ACCOUNT_HISTORY: keep_matching(
                crm.account_history, accounts.toDF("id")
            ),
        }
    )


def _find_affected_accounts(
    crm: Crm, contracts: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return the distinct account IDs affected by the given contracts and orders.

    An order is attributed to the account of its contract or opportunity, not to its own account.
    """
    affected_dfs = [
        contracts,
        keep_matching(crm.contracts, orders.select("contract_id").toDF("id")),
        keep_matching(crm.opportunities, orders.select("opportunityid").toDF("id")),
    ]
    return union_by_name(df.select("accountid") for df in affected_dfs).distinct()
