"""Collection analytics by customer and period, and analyst-defined filters on a saved report."""
