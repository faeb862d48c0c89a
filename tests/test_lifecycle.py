"""Tests for retention and renewal metrics, using small inputs and hand-computed results."""

from pactline import plans
from tests.support.compare import assert_rows
from tests.support.tables import account, contract, deal


def test_cohort_retention_includes_reactivated_accounts(spark, crm_of):
    crm = crm_of(
        accounts=[
            account("a"),
            account("b", test_account=None),
            account("t", test_account=True),
        ],
        contracts=[
            contract("a", 1, enddate="2021-01-31"),
            contract("a", 2, startdate="2021-04-30"),
            contract("b", 1, enddate="2021-03-30"),
            contract("t", 1),
        ],
    )
    assert_rows(
        plans.cohort_retention(spark, crm),
        """
        2021-01-01 | 0 | 2 | 2 | 1
        2021-01-01 | 1 | 2 | 1 | 0.5
        2021-01-01 | 2 | 2 | 0 | 0
        2021-01-01 | 3 | 2 | 1 | 0.5
        """,
    )


def test_renewal_starts_0_to_89_days_after_end_date(spark, crm_of):
    next_start_dates = {"early": "2020-12-31", "same": "2021-01-01", "89": "2021-03-31"}
    next_start_dates["90"] = "2021-04-01"
    renewal_due_fields = {"startdate": "2020-01-01", "enddate": "2021-01-01"}
    single_day_fields = {
        "startdate": "2021-02-01",
        "enddate": "2021-02-01",
        "mspbillingtype": "",
    }
    crm = crm_of(
        accounts=[account(id) for id in [*next_start_dates, "brief"]],
        contracts=[contract(id, 1, **renewal_due_fields) for id in next_start_dates]
        + [contract(id, 2, startdate=start) for id, start in next_start_dates.items()]
        + [contract("brief", 1, **single_day_fields)],
    )
    assert_rows(
        plans.monthly_renewal_rate(spark, crm),
        "2021-01-01 | Usage | 4 | 2 | 0.5 | True \n 2021-02-01 | Unknown | 1 | 0 | 0 | False",
    )


def test_reports_partners_expiring_in_0_to_90_days(spark, crm_of):
    end_dates = {
        "past": ["2021-05-11"],
        "today": ["2021-05-12"],
        "open": ["2021-06-01", ""],
    }
    end_dates |= {
        "90": ["2021-06-01", "2021-08-10", "2021-08-10"],
        "91": ["2021-08-11"],
    }
    crm = crm_of(
        accounts=[account(id) for id in end_dates],
        contracts=[
            contract(id, n, enddate=end)
            for id in end_dates
            for n, end in enumerate(end_dates[id])
        ],
        opportunities=[
            deal("open", accountid="90", type="Renewal", stagename="Proposal"),
            deal("won", accountid="90", type="Renewal"),
        ],
    )
    assert_rows(
        plans.expiring_partners(spark, crm),
        """
        today | Company today | - | 2021-05-12 | 0 | 1 | 0
        90 | Company 90 | - | 2021-08-10 | 90 | 2 | 1
        """,
    )


def test_evergreen_conversions_resolve_to_original_contract(spark, crm_of):
    converted_fields = {"sub_status": "Converted to Evergreen"}
    contracts = [
        contract("a", 1, **converted_fields),
        contract("a", 2, startdate="", **converted_fields),
        contract("a", 3, startdate="2021-01-09"),
        contract("a", 4, **converted_fields),
    ]
    assert_rows(
        plans.evergreen_conversion_origins(
            spark, crm_of(contracts=contracts + contracts[:1])
        ),
        """
        a/2 | a | a/1 | 1 | - | 2021-01-10 | -
        a/3 | a | a/1 | 2 | 2021-01-09 | 2021-01-10 | -1
        """,
    )


def test_survival_curve_counts_contracts_at_risk_until_censored(spark, crm_of):
    contracts = [
        contract("a", 1, status="Expired", enddate="2021-02-09"),
        contract("a", 2, status="Expired", enddate="2021-02-09", sub_status=None),
        contract("a", 3, status="Expired", enddate="2021-03-11"),
        contract("a", 4, status="Cancelled", enddate="2021-05-13"),
    ]
    assert_rows(
        plans.contract_survival_curve(spark, crm_of(contracts=contracts)),
        "Usage | 30 | 4 | 1 | 0.75 \n Usage | 60 | 2 | 1 | 0.375",
    )
