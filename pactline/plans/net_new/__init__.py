"""Net-new and churn classification of partner contracts, and the metrics derived from it."""
