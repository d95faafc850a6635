"""Cleaning, KPIs, time series, forecasting, anomaly detection and reports."""
