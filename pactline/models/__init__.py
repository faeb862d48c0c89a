"""Prediction and clustering models trained on the snapshots with Spark MLlib."""

from pactline.models.forecast import active_partner_forecast
from pactline.models.outcomes import churn_risk_model, deal_win_model
from pactline.models.segments import partner_segments

__all__ = [
    "active_partner_forecast",
    "churn_risk_model",
    "deal_win_model",
    "partner_segments",
]
