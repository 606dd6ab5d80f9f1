"""Data quality checks to run on the exports before reporting."""
