"""Data quality checks for rows dropped by cleaning, invalid rows that pass it, and duplicate records."""
