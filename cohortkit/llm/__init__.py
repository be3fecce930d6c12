"""Operators that prepare text, page and vector collections for model training."""
