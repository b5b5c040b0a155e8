"""Complaint analytics on Spark.

The package turns a raw, dirty complaint feed into a clean complaint table and a
star-schema warehouse, and answers operational, statistical, text and model
questions over them.  Every operator is a function from DataFrames to
DataFrames so Catalyst sees one lazy plan; jobs in :mod:`complaintlake.plans`
wire operators to tables stored as Parquet.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
