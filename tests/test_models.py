"""Tests for the models on holdout dates and with insufficient training data."""

from datetime import date, timedelta

import pytest

from pactline import Crm, models
from pactline.models.outcomes import DEFAULT_HORIZON
from pactline.models.scorecard import build_feature_columns, with_probability
from pactline.sources import schemas
from pactline.sources.crm import snapshot_days
from tests.support.compare import to_multiset
from tests.support.settings import session_with
from tests.support.tables import (
    account,
    account_snapshot,
    contract,
    contract_snapshot,
    deal,
    snapshot,
    write_tables,
)


def area_under_curve(rows: list) -> float:
    positives = [probability for _, probability, label in rows if label]
    negatives = [probability for _, probability, label in rows if not label]
    concordant = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    return concordant / len(positives) / len(negatives)


def open_crm_through_day(spark, folder: str, last_day: date) -> Crm:
    crm = Crm.from_folder(spark, folder)
    return crm.on_days(
        {day for day in snapshot_days(crm.contract_history) if day <= last_day}
    )


@pytest.mark.parametrize(
    ("model", "least_area"),
    [(models.churn_risk_model, 0.7), (models.deal_win_model, 0.75)],
)
def test_model_meets_min_auc_without_data_leakage(
    spark, large_sample, model, least_area
):
    rows = model(spark, large_sample).collect()
    cutoff_rows = model(
        spark, open_crm_through_day(spark, large_sample, DEFAULT_HORIZON.cutoff)
    ).collect()
    probabilities = {id: probability for id, probability, _ in rows}
    assert area_under_curve(rows) >= least_area
    assert len(probabilities) == len(rows)
    assert probabilities == pytest.approx(
        {id: probability for id, probability, _ in cutoff_rows}
    )


def test_churn_is_labeled_only_within_horizon(spark, tmp_path):
    end_dates = {
        "last_day": "2021-05-12",
        "too_late": "2021-05-13",
        "same_day": "2021-03-31",
    }
    history = [
        contract_snapshot(id, 1, "2021-03-31", startdate=None) for id in end_dates
    ] * 2
    history += [
        contract_snapshot(id, 1, day, status="Expired") for id, day in end_dates.items()
    ]
    folder = write_tables(tmp_path, {schemas.CONTRACT_HISTORY: history})
    result_df = models.churn_risk_model(spark, folder)
    assert to_multiset(result_df) == to_multiset(
        (f"{id}/1", 0.5, id == "last_day") for id in end_dates
    )


def test_deal_win_model_scores_unseen_feature_values(spark, tmp_path):
    history = [
        snapshot(deal("won", stagename="Negotiation"), "2021-02-17"),
        snapshot(deal("won"), "2021-03-01"),
        snapshot(deal("stuck", stagename="Prospecting"), "2021-02-17"),
        snapshot(deal("stuck", stagename="Prospecting"), "2021-03-31"),
        # Synthetic malformed date.
        snapshot(
            deal("odd", stagename="Negotiation", type=None, closedate="TBD"),
            "2021-03-31",
        ),
    ]
    folder = write_tables(tmp_path, {schemas.OPPORTUNITY_HISTORY: history})
    probabilities = {
        id: probability
        for id, probability, _ in models.deal_win_model(spark, folder).collect()
    }
    assert set(probabilities) == {"stuck", "odd"}
    assert 0 < probabilities["stuck"] < probabilities["odd"] < 1


def test_forecast_is_within_tolerance_without_data_leakage(spark, large_sample):
    forecast_df = models.active_partner_forecast(spark, large_sample)
    rows = forecast_df.collect()
    error = sum(abs(row.forecast_accounts - row.actual_accounts) for row in rows)
    assert error <= 0.03 * sum(row.actual_accounts for row in rows)
    cutoff_df = models.active_partner_forecast(
        spark, open_crm_through_day(spark, large_sample, date(2021, 4, 14))
    )
    assert to_multiset(cutoff_df) == to_multiset(
        (day, accounts, 0) for day, accounts, _ in rows
    )


def test_forecast_is_robust_to_partial_missing_and_duplicate_loads(spark, tmp_path):
    loads = {n: range(20) for n in range(-20, 2) if n != -5} | {
        0: range(6),
        -2: [*range(20)] * 2,
    }
    account_days = [
        (f"a{id}", f"{date(2021, 4, 14) + timedelta(n)}")
        for n in loads
        for id in loads[n]
    ]
    tables = {
        schemas.ACCOUNT_HISTORY: [
            account_snapshot(id, day) for id, day in account_days
        ],
        schemas.CONTRACT_HISTORY: [
            contract_snapshot(id, 1, day) for id, day in account_days
        ],
    }
    rows = sorted(
        models.active_partner_forecast(spark, write_tables(tmp_path, tables)).collect()
    )
    assert [row.forecast_accounts for row in rows] == pytest.approx([20] * 28)
    assert [row.actual_accounts for row in rows] == [20] + [0] * 27


def test_segments_recover_synthetic_partner_clusters(spark, tmp_path):
    contracts, history = [], []
    for n in range(1, 9):
        renewed_fields = {
            "startdate": f"2018-0{n}-01",
            "sub_status": "Renewed",
            "mspbillingtype": "Upfront",
        }
        contracts += [
            contract(f"loyal{n}", number, **renewed_fields)
            for number in range(4 + n % 2)
        ]
        contracts += [contract(f"new{n}", 1, startdate="2021-04-01")]
        contracts += [contract(f"rising{n}", 1, startdate=f"2020-0{n}-01")]
        history += [
            account_snapshot(f"rising{n}", f"2021-03-0{day + 1}", partner_tier1=tier)
            for day, tier in enumerate(["Silver", "", "Gold"])
        ]
    accounts = [account(id) for id in sorted({row["accountid"] for row in contracts})]
    tables = {
        schemas.ACCOUNTS: accounts,
        schemas.CONTRACTS: contracts,
        schemas.ACCOUNT_HISTORY: history,
    }
    rows = models.partner_segments(
        spark, write_tables(tmp_path, tables), segments=3
    ).collect()
    actual = to_multiset(
        (row.account_id[:-1], row.segment, row.tier_ups) for row in rows
    )
    assert actual == {("new", 1, 0): 8, ("rising", 2, 1): 8, ("loyal", 3, 0): 8}
    names = {row.segment: row.segment_name for row in rows}
    assert (names[1], names[2]) == (
        "newcomers, billed by usage",
        "rising, billed by usage",
    )


@pytest.mark.parametrize("partners", [[], ["alone"]])
def test_fewer_partners_than_segments(spark, tmp_path, partners):
    tables = {
        schemas.ACCOUNTS: [account(id) for id in partners],
        schemas.CONTRACTS: [contract(id, 1) for id in partners],
    }
    result_df = models.partner_segments(spark, write_tables(tmp_path, tables))
    assert to_multiset(result_df.select("account_id", "segment")) == to_multiset(
        (id, 1) for id in partners
    )


def test_segments_do_not_depend_on_partitioning(spark, large_sample):
    configs = [{"spark.sql.shuffle.partitions": count} for count in ("4", "7")]
    configs[1]["spark.sql.adaptive.coalescePartitions.enabled"] = "false"
    sessions = [session_with(spark, config) for config in configs]
    first_df, second_df = (
        models.partner_segments(session, large_sample) for session in sessions
    )
    assert to_multiset(first_df) == to_multiset(second_df)


def test_rare_categories_affect_probability_with_high_cardinality_feature(spark):
    rows = [("far", f"region {n}", False) for n in range(300) for _ in range(60)]
    rows += [("near", f"region {n}", True) for n in range(50)] + [
        ("far", "island", True)
    ] * 50
    train_df = spark.createDataFrame(rows, "end string, geo string, lost boolean")
    train_df = train_df.select(
        "*", *build_feature_columns({"end": "end"}, {"geo": "geo"})
    )
    scored_rows = with_probability(train_df.distinct(), train_df, "lost").collect()
    probabilities = {(row.end, row.geo): row.chance for row in scored_rows}
    baseline = probabilities["far", "region 0"]
    assert (
        min(probabilities["near", "region 0"], probabilities["far", "island"])
        > 5 * baseline
    )


def test_forecast_uses_snapshots_long_before_cutoff(spark, crm_of):
    account_days = [(id, day) for id in "abc" for day in ("2020-12-01", "2020-12-02")]
    crm = crm_of(
        account_history=[account_snapshot(id, day) for id, day in account_days],
        contract_history=[contract_snapshot(id, 1, day) for id, day in account_days],
    )
    forecast = models.active_partner_forecast(spark, crm).collect()
    assert [row.forecast_accounts for row in forecast] == pytest.approx([3] * 28)
