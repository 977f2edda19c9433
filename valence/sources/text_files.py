"""Turn corpora and word lists kept as text files into the tables that the jobs read."""

from __future__ import annotations

from pyspark.sql import SparkSession

from valence.sources.corpus import read_corpus_files
from valence.sources.lexicon import read_wordlist_files
from valence.sources.tables import table_path


def import_text_files(spark: SparkSession, tables_dir: str, corpus_root: str, positive_words: str,
                      negative_words: str, stop_words: str) -> str:
    """Write the ``reviews``, ``lexicon_entries`` and ``stop_words`` tables and return ``tables_dir``.

    ``corpus_root`` holds ``<corpus>/<split>-<pos|neg>.txt`` with one document a
    line; the word lists have one word a line. Tables that exist already are
    left as they are and raise an error.
    """
    tables = {
        "reviews": read_corpus_files(spark, corpus_root),
        "lexicon_entries": read_wordlist_files(spark, positive_words, negative_words),
        "stop_words": spark.read.option("lineSep", "\n").text(stop_words).toDF("word"),
    }
    for name, rows in tables.items():
        rows.write.parquet(table_path(tables_dir, name))
    return tables_dir
