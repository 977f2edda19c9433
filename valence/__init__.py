"""valence: polarity analytics on Apache Spark.

Scores posts against opinion word lists (batch and Structured Streaming),
filters and publishes post streams, and trains and evaluates word-feature and
embedding classifiers on labelled corpora. Every job is a DataFrame plan; see
README.md for the module map.
"""

__all__ = ["session"]
