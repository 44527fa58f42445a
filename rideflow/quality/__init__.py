"""Data quality reports on the feed, the landing store, bronze and silver."""
