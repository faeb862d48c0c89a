"""Management metrics derived from the daily contract history.

These need only a few columns, so they use the current contract and pending order snapshots directly
and skip the joins with owners and first orders, which never add or remove an account.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pactline.functions.columns import alias_columns, sum_if, zero_if_null
from pactline.functions.contracts import is_active
from pactline.functions.dates import is_month_end
from pactline.functions.text import default_if_blank, label_blank
from pactline.operators.calendar import with_calendar_position
from pactline.operators.multisets import union_by_name
from pactline.operators.packed import (
    max_by_day,
    join_by_day,
    merge_days,
    pack_days,
    unpack_days,
)
from pactline.plans.daily.candidates import get_current_contracts
from pactline.plans.daily.load_days import get_required_snapshot_days
from pactline.plans.daily.partners import (
    ACCOUNT_DAY_KEY,
    filter_to_partner_days,
    get_partner_snapshots,
)
from pactline.plans.daily.pending import get_pending_snapshots
from pactline.rules import DEFAULT_RULES, Rules
from pactline.sources.crm import Source, open_crm
from pactline.sources.scratch import materialize

# An account is counted under its highest-priority status on each day.
_PENDING, _IN_GRACE, _ACTIVE = range(3)


def active_partners_daily(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count partners per day, region and billing type, with precedence active, in grace, pending."""
    crm = open_crm(spark, source)
    contracts = get_current_contracts(crm, rules, "mspbillingtype").withColumn(
        "standing", F.when(is_active(rules), _ACTIVE).otherwise(_IN_GRACE)
    )
    orders = get_pending_snapshots(crm, rules).select(
        "id",
        *ACCOUNT_DAY_KEY,
        *alias_columns(mspbillingtype="msp_billing_type", standing=F.lit(_PENDING))
    )
    partners = get_partner_snapshots(crm, rules).select(
        *ACCOUNT_DAY_KEY, "geo", "account_billing_type"
    )
    segment_columns = {
        "geo": label_blank("geo"),
        "billing_type": label_blank(
            default_if_blank("mspbillingtype", "account_billing_type")
        ),
    }
    contracts_and_orders = union_by_name([contracts, pack_days(orders)])
    segmented = join_by_day(
        contracts_and_orders, pack_days(partners), ["accountid"]
    ).withColumns(segment_columns)
    accounts = unpack_days(
        max_by_day(segmented, ["accountid", *segment_columns], "standing")
    )
    status_by_metric = {
        "active_accounts": _ACTIVE,
        "grace_accounts": _IN_GRACE,
        "pending_accounts": _PENDING,
    }
    return accounts.groupBy(
        *alias_columns(cds_insert_date="snapshot_day"), *segment_columns
    ).agg(
        *(
            F.count_if(F.col("standing") == status).alias(name)
            for name, status in status_by_metric.items()
        )
    )


def partner_base_rollforward(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Roll the partner base forward between month ends: opening + new + returned - lost = closing.

    The base is every account in the daily history on that day, including pending orders.
    """
    crm = open_crm(spark, source)
    day_filter = is_month_end("snapshot_day")
    month_end_crm = crm.where_history(day_filter)
    ranking_crm = crm.on_days(
        get_required_snapshot_days(crm.contract_history, day_filter)
    )
    contracts = unpack_days(get_current_contracts(ranking_crm, rules)).filter(
        day_filter
    )
    orders = filter_to_partner_days(
        get_pending_snapshots(month_end_crm, rules), month_end_crm, rules
    )
    partner_base = union_by_name([contracts, orders]).select(
        "accountid", *alias_columns(month_end="snapshot_day")
    )
    return _roll_forward(partner_base.distinct())


def current_contract_spells(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the contiguous periods in which a contract was its account's current contract.

    A day on which no account has a current contract, such as a missed load, does not split a period.
    """
    contracts = get_current_contracts(open_crm(spark, source), rules)
    key_columns = {"sf_account_id": "accountid", "contract_id": "id"}
    contract_days = unpack_days(
        materialize(merge_days(contracts, *alias_columns(**key_columns))), *key_columns
    )
    numbered_days = with_calendar_position(contract_days, contract_days, "snapshot_day")
    row_number = F.row_number().over(
        Window.partitionBy(*key_columns).orderBy("snapshot_day")
    )
    # Gaps and islands: a contract's cumulative count of missed days is constant within a period.
    periods = numbered_days.withColumn(
        "missed", F.col("day_number") - row_number
    ).groupBy(*key_columns, "missed")
    bounds = alias_columns(
        first_day=F.min("snapshot_day"), last_day=F.max("snapshot_day")
    )
    return periods.agg(*bounds, F.count("*").alias("day_count")).drop("missed")


def _roll_forward(partner_base: DataFrame) -> DataFrame:
    """Count each month end's accounts by when they were last in the partner base."""
    last_seen = F.lag("month_end").over(
        Window.partitionBy("accountid").orderBy("month_end")
    )
    transitions = partner_base.withColumn("last_seen", last_seen).groupBy(
        "month_end", "last_seen"
    )
    # From here on there is at most one row per pair of month ends.
    date_window = Window.orderBy(F.unix_date("month_end"))
    previous_month_end = F.max("month_end").over(
        date_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    metric_conditions = {
        "new_accounts": F.col("last_seen").isNull(),
        "returned_accounts": F.col("last_seen") < F.col("previous"),
        "kept_accounts": F.col("last_seen") == F.col("previous"),
        "closing_accounts": F.lit(True),
    }
    monthly_counts = (
        transitions.count()
        .withColumn("previous", previous_month_end)
        .groupBy("month_end")
        .agg(
            *(
                sum_if(condition, "count").alias(name)
                for name, condition in metric_conditions.items()
            )
        )
    )
    opening_count = zero_if_null(
        F.lag("closing_accounts").over(Window.orderBy("month_end"))
    )
    return monthly_counts.select(
        "month_end",
        opening_count.alias("opening_accounts"),
        "new_accounts",
        "returned_accounts",
        (opening_count - F.col("kept_accounts")).alias("lost_accounts"),
        "closing_accounts",
    )
