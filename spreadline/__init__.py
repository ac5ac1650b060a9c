"""Collect, detect, store, serve and analyse cross-exchange price spreads with Spark."""

__version__ = "0.1.0"
