"""CRM table readers and storage for result and intermediate tables."""
