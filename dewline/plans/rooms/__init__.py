"""Indoor conditions: humidity, insulation and limit compliance."""
