"""Tallyport: a merchandise-trade warehouse with mirror reconciliation, built on PySpark."""

__version__ = "0.1.0"
