"""Forecasting, clustering and anomaly detection models fitted on the cleaned feeds."""
