"""Reusable column expressions: JSON value typing, DDL parsing and threshold flags."""
