"""Column functions: arithmetic, labels, dates and JSON helpers."""
