"""Boosted-tree churn models, including preprocessing and calibration."""
