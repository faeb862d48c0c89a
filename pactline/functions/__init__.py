"""Row-level business rules as ``Column`` expressions, using only built-in Spark functions."""
