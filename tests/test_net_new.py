"""Tests for the net-new and churn report rules, with a separate account for each case."""

from collections import defaultdict
from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException

from pactline import Rules, plans
from pactline.sources import schemas
from tests.support.compare import assert_matches_definition
from tests.support.tables import (
    account,
    account_snapshot,
    contract,
    deal,
    order,
    write_tables,
)

CONVERTED = "Converted to Evergreen"

CONTRACTS = [
    contract("with_deal", 1),
    contract("reason_null", 1, sub_status=None),
    contract("reason_empty", 1),
    contract("reason_empty", 1),
    contract("migrated", 1, sub_status="Migration"),
    contract("transferred", 1, sub_status="2-Tier Parent Switch"),
    contract("short_lived", 1, status="Cancelled", date_of_cancellation="2021-01-31"),
    contract(
        "lost",
        1,
        status="Cancelled",
        date_of_cancellation="2021-02-01",
        enddate="2022-01-09",
    ),
    contract(
        "refunded_late",
        1,
        status="Expired",
        sub_status="Refunded",
        enddate="2021-03-01",
    ),
    contract("gap_89", 1, startdate="2020-01-01", enddate="2020-10-13"),
    contract("gap_89", 2),
    contract("gap_90", 1, startdate="2020-01-01", enddate="2020-10-12"),
    contract("gap_90", 2),
    contract("converted_first", 1, startdate="2020-06-01", sub_status=CONVERTED),
    contract("converted_first", 2),
    contract("converted_later", 1, startdate="2019-09-01", enddate="2020-08-31"),
    contract("converted_later", 2, startdate="2020-09-01", sub_status=CONVERTED),
    contract("converted_later", 3),
    contract("after_trial", 1, mspbillingtype="Trial"),
    contract("after_trial", 2),
    contract("tied_orders", 1),
    contract("undated_order", 1),
    *(
        contract("ends", n, enddate=end)
        for n, end in enumerate(["2020-06-30", "2020-07-01", None])
    ),
    contract("usage_po", 1, sbqq__opportunity="usage"),
    contract("flagged_test", 1),
    contract("flag_unset", 1),
    contract("deal_dates", 1, sbqq__opportunity="won"),
    contract("deal_dates", 2, sbqq__opportunity="migration"),
    contract("deal_dates", 3, sbqq__opportunity="open"),
    contract("deal_dates", 4, sbqq__opportunity="unreadable"),
    contract("child_with_tier", 1),
    contract("child_without_tier", 1),
    contract("filled_from_next", 1, startdate="2020-02-01"),
    contract("filled_from_next", 2),
    contract("two_timestamps", 1),
    contract("direct_by_type", 1),
    contract("overridden", 1),
    contract("overridden", 2),
]
SPECIAL_ACCOUNTS = {
    "only_deal": {},
    "flagged_test": {"test_account": True},
    "flag_unset": {"test_account": None},
    "two_timestamps": {"parentid": "distributor"},
    "direct_by_type": {"parentid": "distributor"},
    "distributor": {},
}
PENDING_ORDER_FIELDS = {
    "activateddate": "2021-02-02",
    "effectivedate": "2021-03-01",
    "contract_id": "",
}
TABLES = {
    schemas.CONTRACTS: CONTRACTS,
    schemas.ACCOUNTS: [
        account(id, **SPECIAL_ACCOUNTS.get(id, {}))
        for id in sorted(
            {row["accountid"] for row in CONTRACTS} | set(SPECIAL_ACCOUNTS)
        )
    ],
    schemas.OPPORTUNITIES: [
        deal("second", accountid="with_deal", closedate="2021-02-01"),
        deal("first", accountid="only_deal", closedate="2021-02-01"),
        deal("usage", po="Monthly USAGE 4"),
        deal("won", closedate="2020-12-20"),
        deal(
            "migration", closedate="2020-12-20", name="The Evergreen Migration of 2020"
        ),
        deal("open", closedate="2020-12-20", stagename="Proposal"),
        # Synthetic malformed date.
        deal("unreadable", closedate="2020-12-32"),
    ],
    schemas.ORDERS: [
        order("waiting-1", "with_deal", opportunityid="second", **PENDING_ORDER_FIELDS),
        order(
            "waiting-2", "distributor", opportunityid="first", **PENDING_ORDER_FIELDS
        ),
        *(
            order(
                id,
                account_id,
                type="New",
                contract_id=f"{account_id}/1",
                activateddate=day,
            )
            for id, account_id, day in [
                ("tie-1", "tied_orders", "2021-01-05"),
                ("tie-2", "tied_orders", "2021-01-05"),
                ("later", "tied_orders", "2021-01-06"),
                ("undated", "tied_orders", ""),
                ("alone", "undated_order", ""),
                ("unflagged", "flag_unset", "2021-01-05"),
            ]
        ),
    ],
    schemas.ACCOUNT_HISTORY: [
        account_snapshot(
            "child_with_tier",
            "2021-03-01",
            msp_type="X CHILD",
            dynamicusage_tier="Gold",
        ),
        account_snapshot(
            "child_with_tier",
            "2021-03-02",
            msp_type="Direct",
            dynamicusage_tier="Silver",
        ),
        account_snapshot(
            "child_without_tier",
            "2021-01-10",
            msp_type="Strategic Child",
            partner_tier1="Gold",
        ),
        account_snapshot(
            "filled_from_next", "2021-01-10", partner_tier1="Silver", geo="EMEA"
        ),
        account_snapshot(
            "two_timestamps", "2021-01-10", "2021-01-09", msp_type="", geo="NA"
        ),
        account_snapshot(
            "two_timestamps", "2021-01-11", "2021-01-10 23:59:59", geo="APAC"
        ),
        account_snapshot(
            "direct_by_type", "2021-01-10", msp_type="Non-Strategic Master"
        ),
    ],
    schemas.OVERRIDES: [
        {"kind": "strategic_parent", "record_id": "distributor"},
        {"kind": "net_new_contract", "record_id": "overridden/2"},
        {"kind": "net_new_contract", "record_id": "migrated/1"},
        {
            "kind": "effective_start",
            "record_id": "overridden",
            "override_date": date(2021, 4, 1),
        },
        {
            "kind": "effective_start",
            "record_id": "converted_first",
            "override_date": date(2020, 5, 5),
        },
    ],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("net_new"), TABLES)


@pytest.fixture(scope="module")
def reported(spark, folder):
    """Return a lookup of an account's values in a column, sorted by contract ID (nulls last)."""
    rows_by_account = defaultdict(list)
    rows = plans.net_new_churn_report(spark, folder).collect()
    for row in sorted(
        rows, key=lambda row: (row.contract_id or "~", row.orderid or "")
    ):
        rows_by_account[row.sf_account_id].append(row)
    return lambda account_id, column: [
        row[column] for row in rows_by_account[account_id]
    ]


@pytest.mark.parametrize(
    ("account_id", "flags"),
    [
        ("with_deal", [True, False]),
        ("only_deal", [True]),
        ("reason_null", [False]),
        ("reason_empty", [True]),
        ("migrated", [False]),
        ("transferred", [False]),
        ("short_lived", [False]),
        ("lost", [True]),
        ("gap_89", [True, False]),
        ("gap_90", [True, True]),
        ("converted_first", [True, True]),
        ("converted_later", [True, False, True]),
        ("after_trial", [False]),
        ("overridden", [True, True]),
    ],
)
def test_net_new_qualification(reported, account_id, flags):
    assert reported(account_id, "net_new_qualify") == flags


def test_churn_requires_loss_reason_and_crossing_month_boundary(reported):
    assert reported("lost", "churn_qualify") == [True]
    assert reported("lost", "contract_enddate") == [date(2021, 2, 1)]
    assert reported("short_lived", "churn_qualify") == [False]
    assert reported("refunded_late", "churn_qualify") == [False]
    assert reported("only_deal", "churn_qualify") == [False]


def test_effective_start_uses_won_deal_close_date_except_for_migrations(reported):
    start_date = date(2021, 1, 10)
    close_date = date(2020, 12, 20)
    assert reported("deal_dates", "effective_startdate") == [
        close_date,
        start_date,
        start_date,
        None,
    ]


def test_start_inherited_from_conversion_takes_precedence_over_override(reported):
    assert (
        reported("converted_later", "effective_startdate")[1:] == [date(2020, 9, 1)] * 2
    )
    override_date = date(2020, 5, 5)
    inherited_date = date(2020, 6, 1)
    assert reported("converted_first", "effective_startdate") == [
        override_date,
        inherited_date,
    ]
    assert reported("overridden", "effective_startdate") == [date(2021, 4, 1)] * 2


def test_includes_all_earliest_orders_for_non_test_accounts(reported):
    assert reported("tied_orders", "orderid") == ["tie-1", "tie-2"]
    assert reported("undated_order", "orderid") == ["alone"]
    assert reported("flag_unset", "orderid") == [None]


def test_excludes_old_usage_po_and_test_account_contracts(reported):
    assert reported("ends", "contract_id") == ["ends/1", "ends/2"]
    assert reported("usage_po", "contract_id") == []
    assert reported("flagged_test", "contract_id") == []


def test_child_accounts_use_first_usage_tier_or_default(reported):
    assert reported("child_with_tier", "partner_tier") == ["Gold"]
    assert reported("child_without_tier", "partner_tier") == ["Registered"]


def test_tier_and_region_are_backfilled_from_next_contract(reported):
    assert reported("filled_from_next", "partner_tier") == ["Silver"] * 2
    assert reported("filled_from_next", "geo") == ["EMEA"] * 2


def test_region_uses_load_date_and_fallback_type_uses_snapshot_date(reported):
    assert reported("two_timestamps", "geo") == ["APAC"]
    assert reported("two_timestamps", "msp_type_new") == [""]


def test_account_type_falls_back_to_parent_only_when_msp_type_is_unknown(reported):
    assert reported("two_timestamps", "parent_company_name") == ["Company distributor"]
    assert reported("two_timestamps", "msp_account_type") == ["Strategic"]
    assert reported("direct_by_type", "msp_account_type") == ["Direct"]
    assert reported("child_without_tier", "msp_account_type") == ["Strategic"]
    assert reported("lost", "msp_account_type") == ["Direct"]


def test_rules_are_configurable(spark, folder):
    rules = Rules(return_gap_days=89, billing_types=("Usage", "Trial"))
    rows_by_id = {
        row.contract_id: row
        for row in plans.net_new_flags(spark, folder, rules).collect()
    }
    assert (
        rows_by_id["gap_89/2"].rule_number,
        rows_by_id["after_trial/1"].rule_number,
    ) == (5, 3)


def test_strict_mode_error_identifies_contract_with_malformed_start_date(spark, folder):
    message = "'2020-12-32' in effective start of deal_dates/4"
    with pytest.raises(SparkRuntimeException, match=message):
        plans.net_new_churn_report(spark, folder, Rules(strict_dates=True))


def test_report_matches_sql_definition(spark, folder):
    report_df = plans.net_new_churn_report(spark, folder)
    assert_matches_definition(report_df, "net_new_churn_report", folder)
