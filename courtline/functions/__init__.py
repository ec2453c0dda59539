"""Column-level helpers: JSON value tests, statistic maps, names and metrics."""
