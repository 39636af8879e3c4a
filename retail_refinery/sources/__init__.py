"""Readers and writers for raw exports and cleaned tables."""

from retail_refinery.sources.raw import RawTables, read_order_feed, read_raw_table, read_raw_tables
from retail_refinery.sources.csv import read_csv, write_csv
from retail_refinery.sources.tables import output_root, read_table, write_table

__all__ = [
    "RawTables",
    "read_order_feed",
    "read_raw_table",
    "read_raw_tables",
    "read_csv",
    "write_csv",
    "output_root",
    "read_table",
    "write_table",
]
