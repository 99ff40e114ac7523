"""Forecasting of large panels of daily time series on Apache Spark."""

from panelcast.panel import Panel
from panelcast.settings import Settings, load_settings

__all__ = ["Panel", "Settings", "load_settings"]
