"""Build a labelled, audited Spark warehouse from coded health-survey data."""

__version__ = "0.1.0"
