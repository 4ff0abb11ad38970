"""Approximate aggregations in bounded memory."""
