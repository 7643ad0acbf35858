"""tessera: PySpark jobs for text search, activity analytics, page-view logs,
people and catalog records, attendance sets, and a validated vote ingest that
runs both as a batch load and as a resumable stream.

Every job is a DataFrame-to-DataFrame function built from Spark SQL
expressions, so Catalyst prunes columns, pushes filters into the Parquet scan
and plans the shuffles. Query entry points live in ``tessera.plans`` (batch)
and ``tessera.streaming`` (Structured Streaming); reusable pieces live in
``tessera.operators``, ``tessera.functions`` and ``tessera.sources``.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
