"""Market analytics for public construction tenders and contractor ratings, on Spark."""

__version__ = "0.1.0"
