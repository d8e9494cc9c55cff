"""feedcraft: batch and streaming data-quality, enrichment and reporting jobs on Spark DataFrames."""

__version__ = "0.1.0"
