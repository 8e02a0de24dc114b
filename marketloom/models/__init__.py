"""Regression, forecasting and clustering models fitted on the feature tables."""
