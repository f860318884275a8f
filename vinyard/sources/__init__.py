"""Readers, writers and the stage store."""

from vinyard.sources.feed import read_gzip_csv, read_listing_feed, read_typed_csv
from vinyard.sources.tables import (
    StageStore,
    read_columns,
    read_matching,
    read_partitions,
    read_table,
    write_partitioned,
    write_table,
)

__all__ = [
    "StageStore", "read_columns", "read_gzip_csv", "read_listing_feed", "read_matching",
    "read_partitions", "read_table", "read_typed_csv", "write_partitioned", "write_table",
]
