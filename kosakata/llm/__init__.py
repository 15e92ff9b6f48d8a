"""Preparing training text: filtering, de-duplication, scoring, tokenising.

Every operator takes DataFrames and returns a DataFrame with one row per document
(or page). ``kosakata.llm.jobs`` applies them to the tables of a folder.
"""
