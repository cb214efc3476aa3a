"""Descriptive statistics of prices: profiles, distributions and rank correlations."""
