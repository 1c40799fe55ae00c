"""Estimators trained on the lot history.

Models are fitted by aggregation, using integer and decimal sums so that predictions are deterministic
regardless of partitioning. Each trains only on lots dated before a cutoff.
"""
