"""Partner lifecycle metrics from contract terms: coverage, retention, renewals and conversions."""
