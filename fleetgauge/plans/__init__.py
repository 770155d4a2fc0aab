"""Compositions of operators: report rows and chart series."""
