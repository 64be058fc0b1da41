"""Audits of the quote feed and models fitted to its history."""
