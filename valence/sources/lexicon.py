"""Opinion word lists.

Lists arrive line by line, one file per polarity. Comment lines (starting with
';') and empty lines are dropped; every other line is a word kept byte for byte,
so entries with capitals, trailing spaces or carriage returns stay as written
(and never equal a post token, which has none of those).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

POLARITIES = ("positive", "negative")

# Lexicons above this many distinct entries are joined with a shuffle instead
# of being replicated to every task.
BROADCAST_MAX_WORDS = 2_000_000


def load_lexicon(entries: DataFrame) -> DataFrame:
    """Distinct (polarity, word) pairs from raw lexicon lines.

    ``entries`` has at least ``polarity`` and ``word``. A word may appear under
    both polarities.
    """
    word = F.col("word")
    return (entries
            .where(word.isNotNull() & (word != "") & ~word.startswith(";"))
            .where(F.col("polarity").isin(*POLARITIES))
            .select("polarity", "word")
            .distinct())


def read_wordlist_files(spark: SparkSession, positive_path: str, negative_path: str) -> DataFrame:
    """Raw lexicon lines from two text files, one word per line.

    Lines are split on '\\n' only, so a carriage return stays part of its word.
    """
    def lines(path, polarity):
        return (spark.read.option("lineSep", "\n").text(path)
                .select(F.lit(polarity).alias("polarity"), F.col("value").alias("word")))
    return lines(positive_path, "positive").unionByName(lines(negative_path, "negative"))


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_WORDS) -> DataFrame:
    """Broadcast ``df`` only after checking it holds at most ``max_rows`` rows.

    Larger inputs are returned unhinted, so the join shuffles (or AQE picks a
    broadcast from measured sizes).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
