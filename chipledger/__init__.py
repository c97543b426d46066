"""A Spark warehouse for CPU benchmark results: from fetched pages to the published score report."""

__version__ = "0.1.0"
