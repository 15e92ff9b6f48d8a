"""One function per named query, each taking ``(spark, folder)`` (plus models for
the queries in ``modelled``) and returning a DataFrame."""
