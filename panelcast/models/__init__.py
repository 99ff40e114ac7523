"""Boosted-tree models on Spark MLlib: presets, training, persistence, backtesting and tuning."""
