"""Bars, transactions and articles, parsed from the raw tables with their load order columns.

The staging models expose the contents of each document. Downstream jobs also need the current
version of a record that was loaded more than once, so that deduplication is centralized here.
"""
