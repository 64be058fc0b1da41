"""Leaderboards and other summaries over the staged quotes."""
