"""Operators that prepare training data for language models. Nothing else in dewline depends on them."""
