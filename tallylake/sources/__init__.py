"""Readers for delivered CSV files, stored exports, Bronze snapshots and relational orders."""
