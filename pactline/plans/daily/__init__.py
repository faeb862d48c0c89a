"""Each partner's current contract per day, and the metrics derived from it."""
