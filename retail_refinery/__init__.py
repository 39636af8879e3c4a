"""Retail Refinery: Spark jobs that turn raw marketplace exports into clean, checked tables.

The package is organised by role:

* ``functions``  column expressions shared by every job (missing text, parsing, exact money sums)
* ``sources``    readers and writers for the raw and cleaned tables (Parquet and CSV)
* ``operators``  generic DataFrame -> DataFrame building blocks (cleaning, features, joins,
                 aggregates, profiling, data-quality checks, change-feed handling)
* ``plans``      the cleaning jobs and the reports built from the operators
* ``streaming``  Structured Streaming versions of the feed and item jobs
"""

__version__ = "0.1.0"
