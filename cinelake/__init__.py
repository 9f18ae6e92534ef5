"""cinelake: DataFrame and Structured Streaming jobs for a film and TV catalog lake.

Raw API responses (discover and now-playing pages, detail and watch-offer documents, reference lists,
change and search logs) are typed, deduplicated, enriched, checked and joined into one serving table
that answers filtered, ranked searches. Every job is a lazy Spark plan; Python runs only in small
Arrow-batched helpers where no built-in operator fits.

Layout:

- ``sources``    readers for landed tables and documents, and table sinks
- ``functions``  Column -> Column helpers (names, nested lists, display formatting)
- ``operators``  DataFrame -> DataFrame building blocks (dedup, lookups, offers, quality, ...)
- ``plans``      the catalog jobs, each a function of (spark, tables_dir)
- ``streaming``  Structured Streaming versions of the incremental jobs
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
