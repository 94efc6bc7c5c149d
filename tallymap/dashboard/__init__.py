"""Queries for the results map: seven filters, their option lists, ranked tables, totals and markers."""
