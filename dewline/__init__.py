"""Collect, enrich and analyse temperature and humidity readings with Apache Spark."""

__version__ = "0.1.0"
