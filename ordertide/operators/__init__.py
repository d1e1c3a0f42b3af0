"""DataFrame transformations for time series, feature engineering, random forests and downstream analyses."""
