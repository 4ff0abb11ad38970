"""Idempotent writes to output tables and the search index, so reruns neither lose nor duplicate rows."""
