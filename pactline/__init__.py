"""Partner-contract analytics on Spark: net-new business, churn and the daily current contract."""

from pactline.rules import Rules
from pactline.sources.crm import Crm

__all__ = ["Crm", "Rules"]
