"""cabstack: repeatable loading and analysis of taxi trip records on Spark.

The package reads monthly trip files (Parquet, or CSV lines as they land),
gives rows content keys, merges them insert-only into partitioned tables,
checks data quality and answers trip, zone and revenue questions.  Side
jobs reshape product JSON payloads and retrieve release notes by lexical
similarity.  Everything is expressed as DataFrame / Spark SQL plans so
Catalyst can prune, push down and pick join strategies.

Layout:
    schemas     service column lists and the three type profiles
    session     shared work folders and session defaults
    sources     table, file, CSV-line and JSON readers
    functions   column expressions (labels, keys, dates, JSON fields)
    operators   DataFrame -> DataFrame building blocks
    plans       named jobs: (spark, root, **params) -> DataFrame
    streaming   Structured Streaming loaders over landed files
"""

__version__ = "0.1.0"
