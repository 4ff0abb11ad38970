"""Dashboard panels, filters and saved dashboard definitions."""
