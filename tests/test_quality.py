"""Data quality audit tests with hand-computed results. Malformed values are synthetic."""

from datetime import date

from pactline import plans
from tests.support.compare import assert_rows
from tests.support.tables import (
    account,
    account_snapshot,
    contract,
    contract_snapshot,
    order,
    snapshot,
)


def test_load_health_status_at_thresholds(spark, crm_of):
    loads = {1: "abcdef", 2: "abc", 4: "a", 5: "aab", 6: "aabb"}
    users = [
        snapshot({"id": id}, f"2021-03-0{day}")
        for day, ids in loads.items()
        for id in ids
    ]
    users[0] = snapshot({"id": "a"}, "2021-03-01", "2021-02-28 23:59")
    health_df = plans.snapshot_load_health(spark, crm_of(user_history=users))
    assert health_df.count() == 5 * 6
    assert_rows(
        health_df.filter("table_name = 'sf_user_cds_history'").drop("table_name"),
        """
        2021-03-01 | 6 | 6 | 1 | - | ok
        2021-03-02 | 3 | 3 | 0 | 6 | ok
        2021-03-03 | 0 | 0 | 0 | 3 | missing
        2021-03-04 | 1 | 1 | 0 | 3 | short
        2021-03-05 | 3 | 2 | 0 | 1 | ok
        2021-03-06 | 4 | 2 | 0 | 2 | doubled
        """,
    )


def test_join_coverage_counts_dropped_rows_and_fan_out(spark, crm_of):
    day = "2021-03-01"
    owners = [("twice", "u"), ("twice", "gone"), ("ownerless", None)]
    crm = crm_of(
        contract_history=[
            contract_snapshot(id, 1, day) for id in ("twice", "ownerless", "late")
        ],
        account_history=[
            account_snapshot(id, day, ownerid=owner) for id, owner in owners
        ]
        + [account_snapshot("late", "2021-03-02", ownerid="u")],
        user_history=[snapshot({"id": "u"}, day)] * 2,
    )
    assert_rows(
        plans.snapshot_join_coverage(spark, crm), "2021-03-01 | 3 | 1 | 1 | 1 | 5"
    )


def test_date_audit_assigns_each_string_to_one_category(spark, crm_of):
    date_strings = [
        None,
        "",
        "",
        " ",
        "2021-02-30",
        "2021-03-01 ",
        "2020-02-29",
        "2021-01-05",
    ]
    contracts = [
        contract("a", n, startdate=value) for n, value in enumerate(date_strings)
    ]
    audit_df = plans.date_text_audit(spark, crm_of(contracts=contracts))
    assert audit_df.count() == 13
    assert_rows(
        audit_df.filter("column_name = 'startdate'"),
        """
        sf_contract_cds | startdate | 1 | 2 | 2 | 3 | 2020-02-29 | 2021-01-05
        sf_contract_cds_history | startdate | 0 | 0 | 0 | 0 | - | -
        """,
    )


def test_canonical_spelling_uses_distinct_record_count_then_code_point(spark, crm_of):
    spellings = [
        "draft",
        "Draft",
        "  ",
        " ",
        "expired",
        "expired",
        "Expired",
        "\tExpired",
    ]
    contracts = [contract("a", n, status=status) for n, status in enumerate(spellings)]
    assert_rows(
        plans.picklist_variants(spark, crm_of(contracts=contracts + contracts[:1])),
        """
        sf_contract_cds | status | draft | 1 | Draft | 1
        sf_contract_cds | status | Expired | 1 | expired | 2
        """,
    )


def test_orphan_check_ignores_blank_references_and_is_case_sensitive(spark, crm_of):
    crm = crm_of(
        accounts=[account("a", parentid="", ownerid=None)],
        contracts=[contract("A", 1)] * 2 + [contract("a", 1)],
        orders=[order("o", "a", contract_id="a/1", opportunityid="gone")],
    )
    assert_rows(
        plans.orphan_references(spark, crm),
        """
        sf_contract_cds | accountid | A/1 | A
        sf_order_cds | opportunityid | o | gone
        """,
    )


def test_detects_gaps_between_snapshots_and_counts_outage_days(spark, crm_of):
    days_by_id = {"a": [1, 1, 5, 6], "b": [2], "c": [5, 6]}
    history = [
        account_snapshot(id, f"2021-03-0{day}")
        for id in days_by_id
        for day in days_by_id[id]
    ]
    gaps_df = plans.account_snapshot_gaps(spark, crm_of(account_history=history))
    assert_rows(gaps_df, "a | 2021-03-02 | 2021-03-04 | 3 | 2")


def test_flags_out_of_order_duplicate_and_malformed_contract_numbers(spark, crm_of):
    contracts = [
        contract("a", 1, startdate="2021-02-01"),
        contract("a", 2, startdate="2021-02-01"),
        contract("a", 3, startdate="2021-01-31"),
        contract("a", 4, startdate="TBD"),
        contract("b", 1, startdate="2021-03-01"),
        contract("b", 2, name="00000001"),
        contract("b", 3, name="1234567"),
        contract("", 1, name=None),
    ]
    assert_rows(
        plans.contract_number_audit(spark, crm_of(contracts=contracts + contracts[:1])),
        """
        a/3 | out_of_order | a | 00000003
        b/1 | shared | b | 00000001
        b/2 | shared | b | 00000001
        b/3 | malformed | b | 1234567
        """,
    )


def test_drift_treats_empty_as_null_and_ignores_closed_contracts(spark, crm_of):
    common_fields = {"name": "Company a", "mspbillingtype": "Usage"}
    crm = crm_of(
        accounts=[account("a", parentid="", ownerid="u1"), account("new")],
        account_history=[
            account_snapshot("a", "2021-03-01", ownerid="u9", **common_fields),
            account_snapshot("a", "2021-03-02", ownerid="u1", **common_fields),
            account_snapshot("a", "2021-03-02", ownerid="u2", **common_fields),
            account_snapshot("old", "2021-03-01"),
        ],
        contracts=[
            contract("a", 1),
            contract("a", 2),
            contract("a", 3, status="Expired"),
        ],
        contract_history=[
            contract_snapshot("a", 1, "2021-03-01", enddate="2021-09-30")
        ],
    )
    assert_rows(
        plans.account_history_drift(spark, crm),
        "a | ownerid | u1 | u2 \n new | only_current | - | - \n old | only_history | - | -",
    )
    assert_rows(
        plans.contract_history_drift(spark, crm),
        "a/1 | enddate | - | 2021-09-30 \n a/2 | only_current | - | -",
    )


def test_flags_accounts_active_1_to_89_days_after_churn(spark, crm_of):
    days = ["2021-01-01", "2021-01-02", "2021-03-31", "2021-04-01"]
    churned_contract = contract(
        "a", 1, status="Expired", startdate="2020-01-01", enddate="2021-01-01"
    )
    crm = crm_of(
        accounts=[account("a")],
        contracts=[churned_contract],
        account_history=[account_snapshot("a", day) for day in [*days, "2021-02-01"]],
        contract_history=[contract_snapshot("a", 2, day) for day in days]
        + [contract_snapshot("a", 1, "2021-02-01")],
    )
    result_df = plans.churned_but_still_active(spark, crm)
    assert_rows(result_df, "a/1 | a | 2021-01-01 | 2021-01-02 | 2 | a/2")


def test_churn_is_backdated_only_if_recorded_after_month_end(spark, crm_of):
    churn_fields = {
        "status": "Expired",
        "startdate": "2020-01-01",
        "enddate": "2021-02-10",
    }
    recorded_dates = {
        "in_time": "2021-02-28",
        "late": "2021-03-01",
        "unseen": "2021-03-01",
    }
    crm = crm_of(
        accounts=[account(id) for id in recorded_dates],
        contracts=[contract(id, 1, **churn_fields) for id in recorded_dates],
        contract_history=[
            contract_snapshot(id, 1, day, **churn_fields)
            for id, day in recorded_dates.items()
        ]
        + [contract_snapshot(id, 1, "2021-02-01") for id in ("in_time", "late")],
    )
    assert_rows(
        plans.backdated_churn(spark, crm),
        "late/1 | late | 2021-02-10 | 2021-03-01 | 19",
    )


def test_override_audit_reports_each_error_type(spark, crm_of):
    entries = [
        ("a", "strategic_parent", None),
        ("a", "max_end", None),
        ("a", "Max_End", date(2021, 1, 1)),
        ("a", "net_new_contract", None),
    ]
    overrides = [
        dict(zip(("record_id", "kind", "override_date"), entry)) for entry in entries
    ]
    assert_rows(
        plans.override_audit(
            spark, crm_of(accounts=[account("a")], overrides=overrides)
        ),
        """
        a | strategic_parent | - | ok
        a | max_end | - | missing_date
        a | Max_End | 2021-01-01 | unknown_kind
        a | net_new_contract | - | missing_record
        """,
    )


def test_known_company_requires_recent_prior_contract_on_another_account(spark, crm_of):
    terms = {
        "back": [("2018-01-01", "2018-12-31"), ("2021-01-10", "")],
        "back2": [("2019-06-01", "2020-12-31")],
        "own": [("2019-02-01", "2020-06-30"), ("2020-08-01", "")],
        "own2": [("2018-02-01", "2019-01-31")],
        "day89": [("2020-09-27", "")],
        "day892": [("2019-01-01", "2020-06-30")],
        "day90": [("2020-09-28", "")],
        "day902": [("2019-01-01", "2020-06-30")],
        "same": [("2021-01-10", "")],
        "same2": [("2021-01-10", "")],
    }
    crm = crm_of(
        accounts=[account(id, name=f"Company {id.removesuffix('2')}") for id in terms],
        contracts=[
            contract(id, number, startdate=start, enddate=end)
            for id in terms
            for number, (start, end) in enumerate(terms[id])
        ],
    )
    assert_rows(
        plans.net_new_of_known_companies(spark, crm),
        "back | back | 2021-01-10 | 2020-12-31 \n day89 | day89 | 2020-09-27 | 2020-06-30",
    )
