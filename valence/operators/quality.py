"""Data-quality reports for posts, broker records, corpus lines and word lists.

Each report gives one row per problem found, so a monitoring job can count or
route them. Repeat detection uses a grouped minimum and a join instead of a
window over each repeated value, so one value repeated very many times is
collapsed map-side instead of landing whole in one task. Texts and payloads are
checked where they are read; only flags and digests are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valence.functions.text import corpus_tokens, is_valid_utf8
from valence.sources.corpus import is_labelled_path


def _first_reason(*pairs) -> F.Column:
    expr = None
    for cond, reason in pairs:
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr


def status_validation(statuses: DataFrame) -> DataFrame:
    """status_id, reason for every problem of every distinct post.

    Reasons: null_text, empty_text, no_language, half_location, bad_location,
    null_island, redelivered. A clean post has no rows.
    """
    text, lang, lon, lat = F.col("text"), F.col("lang"), F.col("lon"), F.col("lat")
    checks = [
        (text.isNull(), "null_text"),
        (text.isNotNull() & (F.regexp_replace(text, r"[ \t\n\r]", "") == ""), "empty_text"),
        (lang.isNull() | (lang == "und"), "no_language"),
        (lon.isNull() != lat.isNull(), "half_location"),
        ((lon < -180) | (lon > 180) | (lat < -90) | (lat > 90), "bad_location"),
        ((lon == 0) & (lat == 0), "null_island"),
    ]
    found = F.array_compact(F.array(*[F.when(c, F.lit(r)) for c, r in checks]))
    # Copies of a post are identical, so any copy's problems are the post's; texts stay in the scan.
    per_post = statuses.select("status_id", found.alias("found")).groupBy("status_id").agg(
        F.first("found").alias("found"), F.count(F.lit(1)).alias("copies"))
    repeated = F.when(F.col("copies") > 1, F.array(F.lit("redelivered"))).otherwise(F.array().cast("array<string>"))
    return per_post.select("status_id", F.explode(F.concat("found", repeated)).alias("reason"))


def message_validation(records: DataFrame) -> DataFrame:
    """topic, partition, issue, records, first_offset, last_offset.

    Each record gets its first issue: null_value, empty_value, invalid_utf8,
    retry (an earlier offset of the same topic and partition carries the same
    key and value; null keys compare equal), else ok.
    """
    value = F.col("value")
    unusable = _first_reason(
        (value.isNull(), "null_value"),
        (F.length(value) == 0, "empty_value"),
        (~F.coalesce(is_valid_utf8(value), F.lit(False)), "invalid_utf8"),
    )
    # A null key leaves its digest out, which no other key does.
    content = F.concat(F.coalesce(F.sha2("key", 256), F.lit("")), F.sha2("value", 256))
    checked = records.select("topic", "partition", "offset", unusable.alias("issue"),
                             F.when(unusable.isNull(), content).alias("content"))
    usable = checked.where(F.col("issue").isNull()).drop("issue")
    repeated = (usable.groupBy("topic", "partition", "content")
                .agg(F.min("offset").alias("first_seen"), F.max("offset").alias("last_seen"))
                .where(F.col("last_seen") > F.col("first_seen")).drop("last_seen"))
    judged = usable.join(repeated, ["topic", "partition", "content"], "left").select(
        "topic", "partition", "offset",
        F.when(F.col("offset") > F.col("first_seen"), "retry").otherwise("ok").alias("issue"))
    return (checked.where(F.col("issue").isNotNull()).drop("content").unionByName(judged)
            .groupBy("topic", "partition", "issue")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.min("offset").alias("first_offset"),
                 F.max("offset").alias("last_offset")))


def corpus_issues(lines: DataFrame) -> DataFrame:
    """doc_id, path, reason for corpus lines that are unusable or suspect.

    First reason wins: unlabelled (an unsup.txt file), bad_path (any other
    unlabelled path), blank (no tokens), repeat (same text as a labelled line
    of the same corpus with a smaller doc_id). The first three need only the
    line itself; only labelled, non-blank lines take part in the repeat join,
    so the many blank lines never pile onto one join key.
    """
    corpus = F.regexp_extract("path", r"^([^/]+)/", 1)
    keyed = lines.select("doc_id", "path", "text", is_labelled_path("path").alias("labelled"),
                         corpus.alias("corpus"),
                         (F.size(corpus_tokens("text")) == 0).alias("blank"))
    row_reason = _first_reason(
        (F.col("path").endswith("/unsup.txt"), "unlabelled"),
        (~F.col("labelled"), "bad_path"),
        (F.col("blank"), "blank"),
    )
    by_row = keyed.select("doc_id", "path", row_reason.alias("reason")).where(F.col("reason").isNotNull())
    candidates = keyed.where(F.col("labelled") & ~F.col("blank")).select(
        "doc_id", "path", "corpus", F.sha2("text", 256).alias("digest"))
    firsts = candidates.groupBy("corpus", "digest").agg(F.min("doc_id").alias("first_doc"))
    repeats = (candidates.join(firsts, ["corpus", "digest"])
               .where(F.col("doc_id") > F.col("first_doc"))
               .select("doc_id", "path", F.lit("repeat").alias("reason")))
    return by_row.unionByName(repeats)


def lexicon_overlap(lexicon: DataFrame) -> DataFrame:
    """word, issue, polarities for words in both lists or that can never match a token.

    Post tokens are lower-case ASCII with no spaces, so a word with a capital
    A-Z, a space or a non-ASCII code point never matches.
    """
    per_word = lexicon.groupBy("word").agg(F.countDistinct("polarity").cast("int").alias("polarities"))
    never = F.col("word").rlike(r"[A-Z ]|[^\x00-\x7F]")
    issues = F.array(F.when(F.col("polarities") > 1, F.lit("both_lists")),
                     F.when(never, F.lit("never_matches")))
    return (per_word.select("word", F.explode(F.filter(issues, lambda i: i.isNotNull())).alias("issue"),
                            "polarities"))
