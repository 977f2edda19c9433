"""Labelled corpus lines.

A corpus is a set of files ``<corpus>/<split>-<pos|neg>.txt`` with one document
per line. The split and label come from the path only. Lines of any other file
(for example ``<corpus>/unsup.txt``) are set aside in a quarantine table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Exact, case-sensitive form of a labelled file path (\z: the very end, not
# before a trailing line break as $ would allow).
LABELLED_PATH_PATTERN = r"^([^/]+)/(train|test)-(pos|neg)\.txt\z"


def _parts(path_col):
    return (F.regexp_extract(path_col, LABELLED_PATH_PATTERN, 1),
            F.regexp_extract(path_col, LABELLED_PATH_PATTERN, 2),
            F.regexp_extract(path_col, LABELLED_PATH_PATTERN, 3))


def is_labelled_path(path) -> F.Column:
    """True when ``path`` names a labelled corpus file; null paths are not labelled."""
    col = F.col(path) if isinstance(path, str) else path
    return F.coalesce(col.rlike(LABELLED_PATH_PATTERN), F.lit(False))


def load_corpus(lines: DataFrame) -> DataFrame:
    """Labelled lines with corpus, split and numeric label (pos = 1, neg = 0).

    ``lines`` has ``doc_id``, ``path`` and ``text``. Blank lines and repeated
    texts stay separate documents; the text is unchanged.
    """
    corpus, split, polarity = _parts(F.col("path"))
    return (lines.where(is_labelled_path("path"))
            .select("doc_id",
                    corpus.alias("corpus"),
                    split.alias("split"),
                    F.when(polarity == "pos", 1).otherwise(0).cast("int").alias("label"),
                    "text"))


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """Lines whose path is not a labelled corpus file."""
    return lines.where(~is_labelled_path("path")).select("doc_id", "path", "text")


def unlabelled_lines(lines: DataFrame) -> DataFrame:
    """doc_id, corpus, text of the lines that belong to a corpus without a label (``<corpus>/unsup.txt``)."""
    corpus = F.regexp_extract("path", r"^([^/]+)/unsup\.txt\z", 1)
    return lines.select("doc_id", corpus.alias("corpus"), "text").where("corpus <> ''")


def write_corpus(lines: DataFrame, corpus_dir: str, quarantine_dir: str) -> None:
    """Write the corpus partitioned by corpus, split and label, and the rest aside.

    Partitioning lets a training job read only its corpus and split.
    """
    (load_corpus(lines).write.mode("overwrite")
     .partitionBy("corpus", "split", "label").parquet(corpus_dir))
    quarantined_lines(lines).write.mode("overwrite").parquet(quarantine_dir)


def read_written_corpus(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """The written corpus. Corpus names stay strings, whatever they look like."""
    return (spark.read.schema("doc_id bigint, text string, corpus string, split string, label int").parquet(corpus_dir)
            .select("doc_id", "corpus", "split", "label", "text"))


def read_corpus_files(spark: SparkSession, root: str) -> DataFrame:
    """Corpus lines straight from text files under ``root`` (``<corpus>/<file>.txt``).

    Lines split on '\\n' only. ``doc_id`` is unique per line but not a line
    number; write the result out before joining on it. A file may also be a
    folder of part files, as Spark writes them.
    """
    raw = (spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true")
           .text(f"{root.rstrip('/')}/*/*.txt")
           .select(F.col("value").alias("text"), F.col("_metadata.file_path").alias("file_path")))
    rel = F.regexp_extract("file_path", r"([^/]+/[^/]+\.txt)(/part-[^/]+)?\z", 1)
    return raw.select(F.monotonically_increasing_id().alias("doc_id"), rel.alias("path"), "text")
