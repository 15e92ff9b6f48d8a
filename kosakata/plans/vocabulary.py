"""Building and storing the vocabulary of a corpus, with its side outputs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from kosakata.operators import quality, vocabulary
from kosakata.sources import reports, textio
from kosakata.sources.store import materialize


@dataclass
class StoredVocabulary:
    vocabulary: DataFrame
    table_path: str
    export_path: str
    reports_path: str


def build_and_store_vocabulary(ds, folder: str, single_sorted_file: bool = False) -> StoredVocabulary:
    """Vocabulary of all of ``ds``'s article records as batch 0.

    Side outputs under ``folder``: the vocabulary table (``vocabulary/``), the
    token export (``tokens/``) and the token funnel report (``reports/``). The corpus
    is tokenised once: the vocabulary and the report read the stored token arrays.
    """
    arrays = materialize(ds.token_records.select("doc_id", "tokens", "final_tokens"))
    table = vocabulary.vocabulary_table(ds.spark, f"{folder}/vocabulary")
    table.write_batch(vocabulary.build_vocabulary(arrays), 0)
    stored = table.read()
    textio.export_tokens(stored, f"{folder}/tokens", single_sorted_file)
    funnel = quality.token_funnel(arrays, ds.stopwords, ds.english)
    reports.write_reports(reports.totals_as_report(funnel, "token_funnel"), f"{folder}/reports", ["token_funnel"])
    return StoredVocabulary(stored, table.path, f"{folder}/tokens", f"{folder}/reports")
