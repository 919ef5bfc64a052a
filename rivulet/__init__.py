"""rivulet: Spark-native event ingestion, lake-table loading and analytics.

Operators take and return DataFrames and run no actions unless their
docstring says so; sources and sinks are thin adapters over Spark's readers
and writers; ``plans`` composes them into the jobs a data team runs.
"""

__all__ = ["session", "schemas", "sources", "functions", "operators",
           "streaming", "sinks", "plans"]
