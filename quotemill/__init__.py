"""Market-quote ingestion, leaderboards and company-network analysis on Spark."""

__version__ = "0.1.0"
