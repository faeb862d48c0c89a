"""Tests that both reports return the same rows when executor shuffle output is lost mid-run."""

import pytest

from pactline import plans
from tests.support.compare import assert_matches_definition
from tests.support.losses import losing_shuffles
from tests.support.settings import LARGE_SCALE_SETTINGS, session_with


@pytest.mark.parametrize(
    "report", [plans.net_new_churn_report, plans.daily_contract_history]
)
def test_report_recovers_from_lost_shuffle_output(spark, messy, report):
    session = session_with(spark, LARGE_SCALE_SETTINGS)
    with losing_shuffles(session):
        assert assert_matches_definition(report(session, messy), report.__name__, messy)
