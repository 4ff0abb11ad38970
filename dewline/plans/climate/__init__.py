"""Climate reports on daily, seasonal and yearly variation."""
