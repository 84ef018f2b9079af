"""Transform ordered play-by-play logs into typed tables, audits and baseball statistics with Spark."""

__version__ = "0.1.0"
