"""Data quality checks for source issues that silently add, remove or change report rows."""
