"""Structured Streaming jobs: current orders from the snapshot feed, per-order totals and
per-seller sales from item files, hourly status counts and CSV order-file ingestion. Each
keeps its progress in a checkpoint folder and writes through an exactly-once change log."""
