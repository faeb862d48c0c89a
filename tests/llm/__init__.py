"""Tests for the corpus operators. All texts, pages and toxic examples are synthetic."""
