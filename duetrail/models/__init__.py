"""Prediction and clustering models trained on historical collections.

Per-customer and per-account parameters stay in distributed DataFrames. Only a few portfolio-level
statistics are collected to the driver.
"""
