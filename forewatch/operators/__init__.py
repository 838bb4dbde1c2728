"""DataFrame transformations for time series, windows, features and alert metrics."""
