"""Tests for reports that are not defined by a single SQL statement."""

from pactline import plans
from pactline.definitions import sql_definition
from tests.support.compare import to_multiset, connect_duckdb


def test_override_impact_matches_full_report_diff(spark, messy):
    expected = []
    for kind in ("effective_start", "net_new_contract", "strategic_parent", "max_end"):
        report_name = (
            "daily_contract_history" if kind == "max_end" else "net_new_churn_report"
        )
        conn = connect_duckdb(messy)
        report = conn.sql(sql_definition(report_name))
        account_index, with_overrides = report.columns.index(
            "sf_account_id"
        ), to_multiset(report.fetchall())
        delete_result = conn.execute(
            "DELETE FROM manual_overrides WHERE kind = ?", [kind]
        )
        [(override_count,)] = delete_result.fetchall()
        without_overrides = to_multiset(
            conn.sql(sql_definition(report_name)).fetchall()
        )
        added, removed = (
            with_overrides - without_overrides,
            without_overrides - with_overrides,
        )
        affected_accounts = {row[account_index] for row in added + removed}
        assert affected_accounts, f"the tables should give {kind} an effect"
        expected.append(
            (
                kind,
                override_count,
                added.total(),
                removed.total(),
                len(affected_accounts),
            )
        )
    assert to_multiset(plans.override_impact(spark, messy)) == to_multiset(expected)
