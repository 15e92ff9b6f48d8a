"""Readers and writers: input tables, topics, the article archive, CSV exports,
text outputs, stored snapshots, batch tables and the report table."""
