"""Analyses beyond the dashboard's totals: leaders, vote shares, swings, turnout, outliers and fast estimates."""
