"""Maintenance of stored readings: enrichment, export, deduplication, rebinning and daily summaries."""
