"""Named jobs: ``job(spark, root, **params) -> DataFrame`` over stored tables."""
