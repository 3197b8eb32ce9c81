"""Data quality checks for a period close: source validity and completeness, and score coverage and sensitivity."""
