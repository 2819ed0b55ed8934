"""Data quality reports on missing, duplicate, malformed and late-arriving data in the feeds."""
