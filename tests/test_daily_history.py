"""Business rule tests for the daily contract history, using one account per scenario."""

from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException

from pactline import Rules, plans
from pactline.sources import schemas
from tests.support.compare import assert_matches_definition
from tests.support.tables import (
    account_snapshot,
    contract_snapshot,
    deal,
    order,
    snapshot,
    write_tables,
)

DAY, NEXT_DAY = "2021-02-28", "2021-03-01"
CANCELLED_FIELDS = {"status": "Cancelled", "date_of_cancellation": "2020-12-31"}

CONTRACTS = [
    contract_snapshot("later_end", 1, DAY, enddate="2023-01-31"),
    contract_snapshot("later_end", 2, DAY, enddate="2022-01-31"),
    contract_snapshot("open_end", 1, DAY),
    contract_snapshot("open_end", 2, DAY, enddate="2030-01-31"),
    contract_snapshot("future_dated", 1, DAY, enddate="2021-12-31"),
    contract_snapshot("future_dated", 2, DAY, startdate=NEXT_DAY, enddate="2022-12-31"),
    contract_snapshot("future_open", 1, DAY, enddate="2021-12-31"),
    contract_snapshot("future_open", 2, DAY, startdate=NEXT_DAY),
    contract_snapshot("backfilled", 1, DAY, createddate=NEXT_DAY),
    contract_snapshot("grace_midnight", 1, DAY, **CANCELLED_FIELDS),
    contract_snapshot("grace_over", 1, f"{DAY} 00:00:01", **CANCELLED_FIELDS),
    contract_snapshot("any_status", 1, DAY),
    contract_snapshot("any_status", 2, DAY, enddate="2021-06-30", **CANCELLED_FIELDS),
    contract_snapshot("sub_statuses", 1, DAY),
    contract_snapshot("sub_statuses", 2, DAY, sub_status=None),
    contract_snapshot("sub_statuses", 3, DAY, sub_status="Converted to Evergreen"),
    contract_snapshot("flag_unset", 1, DAY, test_account=None),
    contract_snapshot("no_number", 1, DAY, name=None),
    contract_snapshot("no_number", 2, DAY),
    contract_snapshot("tied", 1, DAY, name="A 00000009"),
    contract_snapshot("tied", 2, DAY, name="B 00000009"),
    contract_snapshot("capped", 1, DAY, enddate="2021-08-31"),
    contract_snapshot("capped", 2, DAY, enddate="2024-08-31"),
    contract_snapshot("stale_rival", 1, DAY),
    contract_snapshot("stale_rival", 2, NEXT_DAY, DAY),
    contract_snapshot("moved_from", 1, DAY, enddate="2023-01-31"),
    contract_snapshot("moved_from", 2, DAY, enddate="2022-01-31"),
    contract_snapshot("moved_to", 2, DAY, enddate="2022-01-31", id="moved_from/2"),
    *[contract_snapshot("repeated", 1, DAY, mspbillingtype="")] * 2,
]
TABLES = {
    schemas.CONTRACT_HISTORY: [*CONTRACTS, contract_snapshot("no_account", 1, DAY)],
    schemas.ACCOUNT_HISTORY: [
        account_snapshot(id, day, ownerid="owner", mspbillingtype="Upfront")
        for id in sorted({row["accountid"] for row in CONTRACTS})
        for day in (DAY, NEXT_DAY)
    ],
    schemas.USER_HISTORY: [snapshot({"id": "owner", "name": "Owner One"}, DAY)] * 3,
    schemas.ORDER_HISTORY: [
        snapshot(
            order("waiting", "repeated", opportunityid="won", effectivedate=NEXT_DAY),
            day,
        )
        for day in (DAY, DAY, NEXT_DAY)
    ],
    schemas.OPPORTUNITY_HISTORY: [
        snapshot(deal("won", closedate="2021-02-10"), day) for day in (DAY, NEXT_DAY)
    ],
    schemas.OVERRIDES: [
        {"kind": "max_end", "record_id": "capped", "override_date": date(2021, 8, 31)}
    ],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("daily"), TABLES)


@pytest.fixture(scope="module")
def history(spark, folder) -> list:
    return plans.daily_contract_history(spark, folder).collect()


def current_contract_numbers(rows: list, account_id: str) -> list[int]:
    ids = [
        row.contract_id
        for row in rows
        if row.sf_account_id == account_id and row.contract_id
    ]
    return sorted(int(id.rpartition("/")[2]) for id in ids)


@pytest.mark.parametrize(
    ("account_id", "numbers"),
    [
        ("later_end", [1]),
        ("open_end", [1]),
        ("future_dated", [1]),
        ("future_open", [2]),
        ("backfilled", []),
        ("grace_midnight", [1]),
        ("grace_over", []),
        ("any_status", [2]),
        ("sub_statuses", [1]),
        ("flag_unset", []),
        ("no_account", []),
        ("no_number", [1]),
        ("tied", [1, 2]),
        ("capped", [1]),
        ("stale_rival", [2]),
        ("moved_from", [2]),
        ("repeated", [1]),
    ],
)
def test_current_contract(history, account_id, numbers):
    assert current_contract_numbers(history, account_id) == numbers


def test_duplicate_snapshots_fan_out_pending_order_until_effective_date(history):
    pending = [row for row in history if row.contract_id is None]
    assert [row.cds_insert_date for row in pending] == [date(2021, 2, 28)] * 2 * 3


def test_owner_and_fallback_billing_type_come_from_account(history):
    rows = [row for row in history if row.sf_account_id == "repeated"]
    assert {
        (row.owner_name, row.mspbillingtype1, row.contract_rank) for row in rows
    } == {("Owner One", "Upfront", 1)}


def test_month_end_ranking_includes_non_month_end_snapshots(spark, folder):
    rows = plans.month_end_contract_history(spark, folder).collect()
    assert {row.cds_insert_date for row in rows} == {date(2021, 2, 28)}
    assert current_contract_numbers(rows, "stale_rival") == []


def test_as_of_date_determines_current_month(spark, folder):
    rows = plans.month_end_contract_history(
        spark, folder, Rules(as_of=date(2021, 3, 20))
    ).collect()
    assert current_contract_numbers(rows, "stale_rival") == [2]


def test_grace_period_is_configurable_and_strict_mode_accepts_blanks(spark, folder):
    df = plans.current_contract_daily(
        spark, folder, Rules(grace_months=3, strict_dates=True)
    )
    assert current_contract_numbers(df.collect(), "grace_over") == [1]


def test_strict_mode_raises_on_invalid_date_in_excluded_snapshot(spark, tmp_path):
    # Synthetic malformed date.
    draft = contract_snapshot("draft", 1, DAY, status="Draft", enddate="next year")
    folder = write_tables(tmp_path, {schemas.CONTRACT_HISTORY: [draft]})
    with pytest.raises(
        SparkRuntimeException, match="'next year' in enddate of draft/1"
    ):
        plans.daily_contract_history(spark, folder, Rules(strict_dates=True))


def test_daily_history_matches_sql_definition(spark, folder):
    df = plans.daily_contract_history(spark, folder)
    assert_matches_definition(df, "daily_contract_history", folder)
