"""Readers and writers: landing tables, curated tables, exports and legacy file layouts."""
