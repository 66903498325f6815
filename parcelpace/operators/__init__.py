"""DataFrame operators that handle skewed data and return exact results."""
