"""Batch jobs and reports, grouped by subject.

Each package's modules operate on DataFrames and take their settings as arguments. Its
``queries`` module runs them against a directory of archive tables, and its ``sql`` directory
holds equivalent SQL queries used by the tests.
"""
