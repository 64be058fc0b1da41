"""The staged quote table: cleaned quotes with their cap-weighted index contribution."""
