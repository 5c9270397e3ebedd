"""Relational operators of the rate pipeline: models, control tables, quality checks."""
