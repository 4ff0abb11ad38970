"""Readers for the archive, the raw feeds and the message topic."""
