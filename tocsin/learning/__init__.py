"""Models for imputation, forecasting and clustering."""
