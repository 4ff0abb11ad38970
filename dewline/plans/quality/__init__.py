"""Data quality checks for sensors and their feeds."""
