"""Daily contract history: each partner's current contract and pending orders per day."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pactline.functions.columns import alias_columns
from pactline.functions.dates import is_month_end_or_current_month, lenient_date
from pactline.functions.text import default_if_blank
from pactline.operators.multisets import union_by_name
from pactline.operators.packed import (
    count_unpacked_rows,
    join_by_day,
    left_join_by_day,
    merge_days,
    pack_days_with_duplicates,
    pack_days,
    unpack_by_span,
    unpack_days,
    unpack_without_shuffle,
    unpack_for_write,
)
from pactline.operators.sieve import Sieve
from pactline.plans.daily.candidates import (
    pack_contract_history,
    build_current_version_parts,
)
from pactline.plans.daily.load_days import LoadDayIndex, get_required_snapshot_days
from pactline.plans.daily.partners import (
    ACCOUNT_DAY_KEY,
    get_owner_snapshots,
    get_partner_snapshots,
)
from pactline.plans.daily.pending import pack_pending_orders
from pactline.plans.orders import with_first_orders
from pactline.rules import DEFAULT_RULES, Rules
from pactline.sources.crm import Crm, Source, is_on_days, open_crm
from pactline.sources.scratch import materialize, materialize_all

# Despite its name, this column holds the snapshot day and not the load day.
HISTORY_DAY = "cds_insert_date"
HISTORY_COLUMNS = (
    HISTORY_DAY,
    "contract_id",
    "sf_account_id",
    "status",
    "latest_contract_start_date",
    "latest_contract_end_date",
    "date_of_cancellation",
    "createddate",
    "currencyisocode",
    "paymentmethod",
    "paymentterms",
    "contract_name",
    "parent_id",
    "msp_company_name",
    "parent_nebula_account_id",
    "owner_name",
    "mspbillingtype1",
    "geo",
    "partner_consultant",
    "partner_consultant_assigned_date",
    "msp_type",
    "dynamicusage_tier",
    "partner_tier",
    "orderid",
    "contract_rank",
)
_CONTRACT_ONLY_COLUMNS = (
    "contract_id",
    "status",
    "latest_contract_end_date",
    "date_of_cancellation",
    "createddate",
    "contract_name",
    "contract_rank",
)


def current_contract_daily(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each partner's current contract per snapshot day, with that day's account and owner.

    Rows are distinct. There is usually one per account and day; tied contract numbers, tied first
    orders, conflicting snapshots and differing load days produce additional rows.
    """
    crm = open_crm(spark, source)
    contracts = _build_contract_rows(
        *materialize_all(*_pack_contracts_and_partners(crm, rules)), crm, rules
    )
    return _select_history_columns(unpack_days(contracts))


def pending_orders_daily(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return partner orders that are won and activated but not yet effective, per snapshot day.

    Duplicate snapshots of the order, its deal, its account or the owner each duplicate the row.
    """
    crm = open_crm(spark, source)
    return _format_pending_rows(
        unpack_without_shuffle(
            _enrich_pending_orders(
                materialize(_pack_pending_for_history(crm, rules)), crm, rules
            )
        )
    )


def daily_contract_history(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the union of ``current_contract_daily`` and ``pending_orders_daily``."""
    return _build_history(open_crm(spark, source), F.lit(True), rules)


def month_end_contract_history(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the daily contract history for month ends and every day in the month of ``as_of``.

    A month end without a snapshot does not fall back to a nearby day.
    """
    crm = open_crm(spark, source)
    day_filter = is_month_end_or_current_month("snapshot_day", rules.as_of)
    ranking_crm = crm.on_days(
        get_required_snapshot_days(crm.contract_history, day_filter)
    )
    return _build_history(ranking_crm, day_filter, rules)


def build_history_for_days(
    crm: Crm, rules: Rules, days: Collection[date], load_day_index: LoadDayIndex
) -> DataFrame:
    """Build the daily contract history for ``days``, reading only the snapshots they depend on."""
    return _build_history(
        crm.on_days(load_day_index.with_rivals(days)), is_on_days(days), rules
    )


def build_history_parts(crm: Crm, rules: Rules) -> tuple[DataFrame, DataFrame]:
    """Build the daily contract history as packed contract rows and unpacked pending order rows."""
    contracts, pending_orders = _build_parts(crm, crm, rules)
    return contracts, _format_ranked_pending_rows(
        unpack_without_shuffle(_enrich_pending_orders(pending_orders, crm, rules))
    )


def _build_history(ranking_crm: Crm, day_filter: Column, rules: Rules) -> DataFrame:
    """Build history rows for the days matching ``day_filter``, partitioned for writing by day.

    ``ranking_crm`` must also cover every snapshot day that shares a load day with those days.
    """
    target_crm = ranking_crm.where_history(day_filter)
    contracts, pending_orders = _build_parts(ranking_crm, target_crm, rules)
    current_contracts = _select_history_columns(
        unpack_for_write(contracts).filter(day_filter)
    )
    orders = unpack_by_span(
        _enrich_pending_orders(pending_orders, target_crm, rules),
        count_unpacked_rows(pending_orders),
    )
    return union_by_name([current_contracts, _format_ranked_pending_rows(orders)])


def _build_parts(
    ranking_crm: Crm, target_crm: Crm, rules: Rules
) -> tuple[DataFrame, DataFrame]:
    *packed_dfs, pending_orders = materialize_all(
        *_pack_contracts_and_partners(ranking_crm, rules),
        _pack_pending_for_history(target_crm, rules)
    )
    return _build_contract_rows(*packed_dfs, ranking_crm, rules), pending_orders


def _select_history_columns(contracts: DataFrame) -> DataFrame:
    return contracts.withColumnRenamed("snapshot_day", HISTORY_DAY).select(
        *HISTORY_COLUMNS
    )


def _pack_contracts_and_partners(crm: Crm, rules: Rules) -> tuple[DataFrame, DataFrame]:
    """Pack contract versions with their first orders, and partner versions with their owners."""
    passthrough_columns = [
        "createddate",
        "currencyisocode",
        "paymentmethod",
        "paymentterms",
    ]
    columns_to_transform = [
        "name",
        "mspbillingtype",
        "startdate",
        "date_of_cancellation",
    ]
    partners = left_join_by_day(
        pack_days(get_partner_snapshots(crm, rules)),
        pack_days(get_owner_snapshots(crm)),
        ["ownerid"],
    )
    contracts = pack_contract_history(
        crm, rules, *passthrough_columns, *columns_to_transform
    )
    contracts_with_orders = with_first_orders(
        contracts.withColumnRenamed("id", "contract_id"), crm, rules
    )
    return contracts_with_orders.withColumnRenamed("contract_id", "id"), partners


def _build_contract_rows(
    versions: DataFrame, partners: DataFrame, crm: Crm, rules: Rules
) -> DataFrame:
    """Build contract rows by joining packed data, so only the final rows need unpacking."""
    return union_by_name(
        map(
            _to_history_attributes,
            build_current_version_parts(versions, partners, crm, rules),
        )
    )


def _to_history_attributes(winners: DataFrame) -> DataFrame:
    formatted = winners.withColumns(
        {
            "contract_id": F.col("id"),
            "sf_account_id": F.col("accountid"),
            "contract_name": F.col("name"),
            "latest_contract_start_date": lenient_date("startdate"),
            "latest_contract_end_date": lenient_date("enddate"),
            "date_of_cancellation": lenient_date("date_of_cancellation"),
            "mspbillingtype1": default_if_blank(
                "mspbillingtype", "account_billing_type"
            ),
            "contract_rank": F.lit(1).cast("long"),
        }
    )
    return merge_days(formatted, *HISTORY_COLUMNS[1:])


def _pack_pending_for_history(crm: Crm, rules: Rules) -> DataFrame:
    """Pack pending orders ahead of the account lookup."""
    renamed_columns = alias_columns(
        orderid="id", paymentmethod="payment_method", paymentterms="sbqq__paymentterm"
    )
    passthrough_columns = ["accountid", "currencyisocode", "msp_billing_type"]
    return pack_pending_orders(
        crm, rules, *passthrough_columns, *renamed_columns
    ).filter(F.col("accountid").isNotNull())


def _enrich_pending_orders(
    pending_orders: DataFrame, crm: Crm, rules: Rules
) -> DataFrame:
    """Join accounts and owners, pruning account snapshots with a Bloom filter before packing."""
    account_day_filter = Sieve.of(
        unpack_without_shuffle(pending_orders).select(ACCOUNT_DAY_KEY)
    )
    partners = pack_days_with_duplicates(
        account_day_filter.passing(get_partner_snapshots(crm, rules))
    )
    owners = pack_days_with_duplicates(
        get_owner_snapshots(crm).filter(F.col("ownerid").isNotNull())
    )
    return left_join_by_day(
        join_by_day(pending_orders, partners, ["accountid"]), owners, ["ownerid"]
    )


def _format_pending_rows(orders: DataFrame) -> DataFrame:
    derived_columns = alias_columns(
        cds_insert_date="snapshot_day",
        sf_account_id="accountid",
        latest_contract_start_date="effective_date",
        mspbillingtype1=default_if_blank("msp_billing_type", "account_billing_type"),
    )
    output_columns = [
        name for name in HISTORY_COLUMNS if name not in _CONTRACT_ONLY_COLUMNS
    ]
    return orders.select("*", *derived_columns).select(output_columns)


def _format_ranked_pending_rows(orders: DataFrame) -> DataFrame:
    return _format_pending_rows(orders).withColumn("contract_rank", F.lit(1))
