"""DataFrame operators that take their column names and thresholds as arguments."""
