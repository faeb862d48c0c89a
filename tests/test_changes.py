"""Tests for the change history reports, using small inputs and hand-computed expected results."""

from pactline import plans
from tests.support.compare import assert_rows
from tests.support.tables import (
    account_snapshot,
    contract,
    contract_snapshot,
    deal,
    snapshot,
)


def test_versions_span_missing_days_and_distinguish_null_from_empty(spark, crm_of):
    regions = [(1, None), (3, None), (4, ""), (6, "NA"), (6, "APAC"), (9, None)]
    history = [
        account_snapshot("a", f"2021-03-0{day}", geo=geo) for day, geo in regions
    ]
    versions_df = plans.account_versions(spark, crm_of(account_history=history))
    assert_rows(
        versions_df.select(
            "version_number", "geo", "valid_from", "valid_to", "days_seen"
        ),
        """
        1 | - | 2021-03-01 | 2021-03-03 | 2
        2 |  | 2021-03-04 | 2021-03-05 | 1
        3 | NA | 2021-03-06 | 2021-03-08 | 1
        4 | - | 2021-03-09 | - | 1
        """,
    )


def test_transfer_matches_contract_with_nearest_end_date_in_either_direction(
    spark, crm_of
):
    parent_by_day = {"01": None, "02": "", "10": "p", "20": "q", "30": ""}
    end_dates = {3: "2021-03-08", 2: "2021-03-12", 4: "2021-03-29", 1: ""}
    transfer_fields = {"sub_status": "2-Tier Parent Switch"}
    crm = crm_of(
        account_history=[
            *(
                account_snapshot("a", f"2021-03-{day}", parentid=p)
                for day, p in parent_by_day.items()
            ),
            account_snapshot("b", "2021-03-01", parentid="p"),
            account_snapshot("b", "2021-03-02", parentid="q", partner_type="Reseller"),
            account_snapshot("b", "2021-03-03", parentid="r"),
        ],
        contracts=[
            contract("a", n, enddate=end, **transfer_fields)
            for n, end in end_dates.items()
        ]
        + [contract("a", 5, enddate="2021-03-20")],
    )
    assert_rows(
        plans.partner_transfers(spark, crm),
        """
        a | 2021-03-10 | - | p | direct_to_two_tier | a/2 | -2
        a | 2021-03-20 | p | q | parent_switch | a/2 | 8
        a | 2021-03-30 | q | - | two_tier_to_direct | a/4 | 1
        b | 2021-03-03 | q | r | parent_switch | - | -
        """,
    )


def test_contract_status_changes_and_change_feed(spark, crm_of):
    crm = crm_of(
        contract_history=[
            contract_snapshot("a", 1, "2021-03-01"),
            contract_snapshot("a", 1, "2021-03-02", sub_status=None),
            contract_snapshot("a", 1, "2021-03-05 04:00", status="Expired"),
            contract_snapshot(
                "a", 1, "2021-03-05 05:00", status="Cancelled", sub_status="Renewed"
            ),
            contract_snapshot("b", 1, "2021-03-06"),
            contract_snapshot("a", 1, "2021-03-07", status=None, sub_status=None),
            contract_snapshot("b", 1, "2021-03-07", "2021-03-04"),
        ]
    )
    assert_rows(
        plans.contract_status_changes(spark, crm),
        """
        a/1 | 2021-03-05 | Activated | Cancelled | Renewed | 4
        a/1 | 2021-03-07 | Cancelled | - | - | 2
        """,
    )
    assert_rows(
        plans.contract_change_feed(spark, crm),
        """
        a/1 | 2021-03-01 | insert | -
        a/1 | 2021-03-02 | update | sub_status
        a/1 | 2021-03-05 | update | status,sub_status
        a/1 | 2021-03-06 | delete | -
        b/1 | 2021-03-06 | insert | -
        a/1 | 2021-03-07 | insert | -
        """,
    )


def test_grace_period_ends_at_midnight_on_clamped_cutoff_date(spark, crm_of):
    cancelled_fields = {
        "status": "Cancelled",
        "date_of_cancellation": "2020-12-31",
        "enddate": "2021-06-30",
    }
    timestamps = [
        ("2021-02-28", "2021-02-28 00:00:01"),
        ("2021-03-01", "2021-02-28 00:00:00"),
        ("2021-03-01", "2021-03-01"),
        ("2021-03-02", "2021-03-02"),
    ]
    history = [
        contract_snapshot("a", 1, snapshot_ts, load_ts, **cancelled_fields)
        for snapshot_ts, load_ts in timestamps
    ]
    assert_rows(
        plans.grace_period_contracts(spark, crm_of(contract_history=history)),
        "a/1 | 2020-12-31 | 2021-02-28 | 1 | 2021-03-01 | 2",
    )


def test_tier_migrations_only_compare_consecutive_months(spark, crm_of):
    tiers = [("a", "01-31", "Gold"), ("a", "02-01", "Silver"), ("a", "02-02", "")]
    tiers += [("b", "01-05", "Gold"), ("b", "02-05", "Gold"), ("b", "04-05", "Silver")]
    history = [
        account_snapshot(id, f"2021-{day}", partner_tier1=tier)
        for id, day, tier in tiers
    ]
    assert_rows(
        plans.tier_migration_matrix(spark, crm_of(account_history=history)),
        "2021-02-01 | Gold | Unknown | 1 | 0.5 \n 2021-02-01 | Gold | Gold | 1 | 0.5",
    )


def test_stages_and_close_dates_can_move_backwards(spark, crm_of):
    # The malformed date is synthetic test data.
    states = [
        (1, "Proposal", "2021-03-31"),
        (2, "", "TBD"),
        (4, "Negotiation", "2021-04-30"),
        (5, "Proposal", "2021-04-30"),
        (9, "Negotiation", "2021-04-01"),
    ]
    crm = crm_of(
        opportunity_history=[
            snapshot(
                deal("d", stagename=stage, closedate=close_date), f"2021-03-0{day}"
            )
            for day, stage, close_date in states
        ]
    )
    assert_rows(
        plans.opportunity_stage_funnel(spark, crm),
        "Proposal | Negotiation | 2 | 1 | 3.5 | 4 \n Negotiation | Proposal | 1 | 1 | 1 | 1",
    )
    slips_df = plans.close_date_slips(spark, crm)
    assert_rows(slips_df, "d | 1 | 1 | 2021-03-31 | 2021-04-01 | 1 | True")


def test_age_quantiles_include_duplicates_and_exclude_future_start_dates(spark, crm_of):
    start_dates = ["2021-03-10"] * 4 + [
        "2021-03-09",
        "2021-03-08",
        "2021-03-01",
        "2021-03-11",
    ]
    history = [
        contract_snapshot(
            "a", 1, "2021-03-10", startdate=start_date, mspbillingtype="usage"
        )
        for start_date in start_dates
    ]
    quantiles_df = plans.contract_age_quantiles(spark, crm_of(contract_history=history))
    assert_rows(quantiles_df, "2021-03-01 | Other | 7 | 0 | 9 | 9")
