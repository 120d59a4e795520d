"""Data quality checks that gate publishing, and feed monitoring."""
