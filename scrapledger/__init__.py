"""Spark jobs that load, transform, reconcile and report yearly statistics on scrapped vehicles."""

__version__ = "0.1.0"
