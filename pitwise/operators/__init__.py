"""DataFrame operators and fitted estimators."""
