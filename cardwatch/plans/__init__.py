"""Detectors and reports, as functions from DataFrames to DataFrames.

Functions named after a job take ``(spark, tables_dir)`` and read the stored
tables they need from that folder; the others take and return DataFrames so
they compose with ``DataFrame.transform``.
"""
