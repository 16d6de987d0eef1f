"""storelens: clickstream analytics for an online store's raw web-analytics export, on Spark.

The library turns the nested daily export (one row per collected event) into sessions,
closed conversion funnels, range retention, normalized landing pages, navigation paths,
commerce rollups and experiment readouts. Every job is a lazy DataFrame plan built from
built-in Spark expressions, so Catalyst prunes columns, pushes time filters into the
Parquet scan and keeps the work inside whole-stage code generation.

Layout:
    functions   Column expressions (URL normalization, page types, local time, rates).
    sources     Readers for the export tables with declared schemas.
    operators   DataFrame -> DataFrame building blocks (sessions, funnels, paths, ...).
    plans       Job entry points: each takes (spark, data_dir) and returns a DataFrame.
    streaming   Structured Streaming ingestion and continuously updated rollups.
"""

__version__ = "0.1.0"
