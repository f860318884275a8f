"""Structured Streaming versions of the listing ingest, the current-listings
table and the latest-registration table."""
