"""kosakata: build, enrich, report on and maintain a lexicon from a news corpus with Spark.

The package is a set of DataFrame functions. Each takes DataFrames (or a folder of
Parquet tables) and returns a lazy DataFrame, so jobs compose with
``DataFrame.transform`` and Catalyst sees one plan from the scan to the sink.

Layout:

* ``sources``   readers and writers: tables, topics, archives, CSV, snapshots.
* ``functions`` column expressions and small per-row helpers (text rules, HTML).
* ``operators`` the building blocks: cleaning, tokens, extraction, enrichment,
  graph, sentences, evaluation, reports.
* ``plans``     multi-step jobs with side outputs: corpus, lexicon, refresh.
* ``streaming`` Structured Streaming versions of the topic jobs.
* ``jobs``      one function per named query, taking ``(spark, folder)``.
"""

__version__ = "0.1.0"
