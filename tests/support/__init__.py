"""Test helpers for building small CRM datasets and comparing results."""
