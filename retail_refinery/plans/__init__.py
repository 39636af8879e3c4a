"""Cleaning jobs, reports, change-feed jobs and the incremental refresh.

Each module offers DataFrame-level functions (``clean_orders(orders, items, customers)``)
and entry points of ``(spark, tables_dir)`` named ``*_job``, ``*_report`` or ``*_view`` that
read the raw tables of a folder. Reports whose result can be stated exactly also carry a
DuckDB statement of it (constants ending in ``_SQL``) that the tests compare against.
"""
