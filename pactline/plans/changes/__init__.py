"""Change tracking for accounts, contracts and deals, derived from daily snapshots."""
