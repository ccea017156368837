"""Data quality checks that explain which rows the monthly job drops, duplicates or fails to reject."""
