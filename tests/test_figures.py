"""Tests for metrics derived from both reports, using small inputs and hand-computed results."""

import pytest

from pactline import plans
from tests.support.compare import assert_rows
from tests.support.tables import (
    account,
    account_snapshot,
    contract,
    contract_snapshot,
    deal,
    order,
    snapshot,
)


@pytest.fixture
def business(crm_of) -> str:
    """Write three partners acquired in January; one churns in February and returns 60 days later."""
    return crm_of(
        users=[{"id": "u", "name": "Ute"}],
        accounts=[
            *(account(id, parentid="p", ownerid="u") for id in "ab"),
            account("c"),
        ],
        opportunities=[deal("d", ownerid="u", closedate="2021-01-10")],
        contracts=[
            contract(
                "a", 1, status="Expired", enddate="2021-02-09", sbqq__opportunity="d"
            ),
            contract("a", 2, startdate="2021-04-10"),
            contract("b", 1),
            contract("c", 1),
        ],
        account_history=[
            account_snapshot("a", "2021-01-10", geo="NA", partner_tier1="Gold"),
            account_snapshot("a", "2021-01-10", geo="", partner_tier1="Silver"),
            account_snapshot("b", "2021-01-10", geo="NA", msp_type="Strategic Master"),
        ],
    )


def test_monthly_subtotals_count_distinct_accounts(spark, business):
    assert_rows(
        plans.monthly_net_new_churn(spark, business),
        """
        2021-01-01 | 0 | - | - | 3 | 0 | 3
        2021-01-01 | 1 | Direct | - | 2 | 0 | 2
        2021-01-01 | 2 | Direct | NA | 1 | 0 | 1
        2021-01-01 | 2 | Direct | Unknown | 2 | 0 | 2
        2021-01-01 | 1 | Strategic | - | 1 | 0 | 1
        2021-01-01 | 2 | Strategic | NA | 1 | 0 | 1
        2021-02-01 | 0 | - | - | 0 | 1 | -1
        2021-02-01 | 1 | Direct | - | 0 | 1 | -1
        2021-02-01 | 2 | Direct | NA | 0 | 1 | -1
        2021-02-01 | 2 | Direct | Unknown | 0 | 1 | -1
        """,
    )


@pytest.mark.parametrize(
    "figure, expected",
    [
        (
            plans.owner_net_new_ranking,
            "2021-01-01 | Unassigned | 2 | 0 | 0 | 1 \n 2021-01-01 | Ute | 1 | 1 | 1 | 2",
        ),
        (plans.parent_company_scorecard, "p | - | 2 | 1 | 2 | 1 | 0.5 | 2021-01-10"),
        (plans.churn_reasons_by_tier, "Silver | Usage | Not given | 1 | 1 | 30"),
    ],
    ids=["owners", "parents", "reasons"],
)
def test_conflicting_snapshots_do_not_double_count_bookings(
    spark, business, figure, expected
):
    assert_rows(figure(spark, business), expected)


def test_reactivation_counts_as_new_when_gap_meets_threshold(spark, business):
    sensitivity = plans.net_new_gap_sensitivity(spark, business).filter(
        "month_start = '2021-04-01'"
    )
    assert_rows(
        sensitivity.drop("month_start"),
        """
        30 | 1 | 1 | 1
        60 | 1 | 1 | 1
        90 | 1 | 0 | 0
        180 | 1 | 0 | 0
        365 | 1 | 0 | 0
        """,
    )


def test_partner_base_metrics_handle_missing_month_end(spark, crm_of):
    days = ["2021-01-31", "2021-02-28", "2021-04-30"]
    grace_period_fields = {"status": "Expired", "enddate": "2021-02-01"}
    crm = crm_of(
        account_history=[account_snapshot(id, day) for id in "abc" for day in days],
        contract_history=[
            contract_snapshot("a", 1, days[0]),
            contract_snapshot("a", 1, days[2]),
            contract_snapshot("b", 1, days[1], **grace_period_fields),
            contract_snapshot("b", 1, days[2]),
        ],
        opportunity_history=[snapshot(deal("d", closedate="2021-02-01"), days[1])],
        order_history=[
            snapshot(
                order(id, id, opportunityid="d", effectivedate="2021-03-01"), days[1]
            )
            | {"msp_billing_type": "Usage"}
            for id in "bc"
        ],
    )
    assert_rows(
        plans.active_partners_daily(spark, crm),
        """
        2021-01-31 | Unknown | Usage | 1 | 0 | 0
        2021-02-28 | Unknown | Usage | 0 | 1 | 1
        2021-04-30 | Unknown | Usage | 2 | 0 | 0
        """,
    )
    assert_rows(
        plans.partner_base_rollforward(spark, crm),
        """
        2021-01-31 | 0 | 1 | 0 | 0 | 1
        2021-02-28 | 1 | 2 | 0 | 1 | 2
        2021-04-30 | 2 | 0 | 1 | 1 | 2
        """,
    )
    assert_rows(
        plans.current_contract_spells(spark, crm),
        """
        a | a/1 | 2021-01-31 | 2021-01-31 | 1
        a | a/1 | 2021-04-30 | 2021-04-30 | 1
        b | b/1 | 2021-02-28 | 2021-04-30 | 2
        """,
    )


def test_exclusion_reason_is_first_failed_check(spark, crm_of):
    day = "2021-03-01"
    field_overrides = [
        {"sub_status": None, "test_account": "true"},
        {"test_account": None, "status": "Draft"},
        {"createddate": "2021-03-02"},
        {"status": "Draft"},
        {"enddate": "2021-12-31"},
        {},
        {},
    ]
    history = [
        contract_snapshot("a", n, day, **fields)
        for n, fields in enumerate(field_overrides)
    ]
    history += [history[-1], contract_snapshot("unknown", 1, day, status="Draft")]
    crm = crm_of(
        contract_history=history, account_history=[account_snapshot("a", day)] * 2
    )
    assert_rows(
        plans.daily_exclusion_reasons(spark, crm).drop("snapshot_day"),
        """
        sub_status | 1 | 1
        test_account | 1 | 1
        created_date | 1 | 1
        not_partner | 1 | 1
        status_or_grace | 1 | 1
        not_latest_end | 1 | 1
        outranked | 1 | 1
        current | 2 | 1
        """,
    )


def test_classifies_pending_order_outcomes(spark, crm_of):
    days = ["2021-03-01", "2021-03-04"]
    effective_dates = dict.fromkeys(["gone", "draft", "signed", "due"], "2021-05-12")
    effective_dates["next"] = "2021-05-13"
    crm = crm_of(
        account_history=[account_snapshot("a", day) for day in days],
        opportunity_history=[
            snapshot(deal("d", closedate="2021-02-01"), day) for day in days
        ],
        order_history=[
            snapshot(
                order(id, "a", opportunityid="d", effectivedate=effective_date), day
            )
            for id, effective_date in effective_dates.items()
            for day in days * 2
        ],
        contracts=[contract("a", 1)],
        orders=[
            order("draft", "a", status=None, contract_id="a/1"),
            order("signed", "a", contract_id="a/1"),
            order("due", "a", contract_id="deleted"),
            order("next", "a"),
        ],
    )
    assert_rows(
        plans.pending_order_outcomes(spark, crm),
        """
        gone | 2021-03-01 | 2021-03-04 | 2 | 2021-05-12 | missing
        draft | 2021-03-01 | 2021-03-04 | 2 | 2021-05-12 | withdrawn
        signed | 2021-03-01 | 2021-03-04 | 2 | 2021-05-12 | contracted
        due | 2021-03-01 | 2021-03-04 | 2 | 2021-05-12 | overdue
        next | 2021-03-01 | 2021-03-04 | 2 | 2021-05-13 | waiting
        """,
    )
