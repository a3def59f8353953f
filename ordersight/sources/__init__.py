"""Readers of the raw exports, clean-table and document stores, JDBC transfer."""
