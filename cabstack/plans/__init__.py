"""Named jobs: job(spark, root, **params) -> DataFrame, with SQL statements of their results."""
