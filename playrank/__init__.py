"""playrank: an implicit-feedback game recommender built on Spark DataFrames.

It turns library snapshots (who owns which game, and how long they played it)
into per-game standardised ratings, reproducible splits, implicit ALS models
and a ranked recommendation feed that leaves out owned and delisted games and
sits beside a two-week trending chart.

Sub-packages:

* ``functions`` - column expressions (id rebasing, seeded hashes, vector math).
* ``sources``   - table readers with explicit schemas, JSON payload parsers,
  tab-separated and JDBC extracts, snapshot tables.
* ``operators`` - DataFrame-to-DataFrame building blocks (preparation, splits,
  scaling, factor scoring, catalog, serving cuts, trending, sketches).
* ``plans``     - composed jobs: training, validation, the feed, upserts.
* ``streaming`` - Structured Streaming jobs over play sessions, library
  responses and recommendation requests.
* ``jobs``      - one function per job taking ``(spark, tables_dir)``.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "jobs"]
