"""Batch ingestion of raw messages, history lines and replies into typed readings."""
