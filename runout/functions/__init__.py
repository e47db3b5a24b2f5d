"""Column-expression helpers: arithmetic, calendar, statistics and arrays."""
