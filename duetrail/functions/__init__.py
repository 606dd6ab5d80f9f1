"""Column expressions for join keys, timestamps, money and spreadsheet cells."""
