"""propsift: Spark jobs for home-listing crawls.

The package turns stored search-result pages and extracted listing cards into
typed, deduplicated listing zones (raw, interim, processed), checks them with
declared quality rules, computes market statistics and trains price models.

Layout:

* ``functions``  -- Column -> Column expressions (parsers, taggers, address
  resolution, area repair, quality rules).  All run inside the JVM.
* ``operators``  -- DataFrame -> DataFrame building blocks (admission, dedup,
  validation, statistics, features, models, HTML card extraction).
* ``sources``    -- declared schemas and zone readers / writers.
* ``plans``      -- whole jobs over a folder of tables: ``fn(spark, tables_dir)``.
* ``streaming``  -- Structured Streaming ingest with checkpointed progress.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
