"""Post filters and subscription routing.

Filters run before de-duplication: copies of a post are identical rows, so a
filter gives the same answer on every copy, and only the surviving rows are
shuffled to collapse repeats.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valence.functions.text import LOWER_ASCII, UPPER_ASCII, fold_word, tweet_tokens
from valence.operators.scoring import dedup_statuses
from valence.sources.lexicon import bounded_broadcast

WHOLE_GLOBE = (-180.0, -90.0, 180.0, 90.0)

# Grid cells of this level are about a tenth of a degree wide.
FINEST_LEVEL = 12


def language_match(languages: list[str]) -> Column:
    """lang equals one of ``languages`` exactly; null never matches."""
    return F.coalesce(F.col("lang").isin(*languages), F.lit(False))


def box_match(west: float, south: float, east: float, north: float) -> Column:
    """Point inside the box, bounds inclusive; null coordinates never pass."""
    lon, lat = F.col("lon"), F.col("lat")
    return F.coalesce(lon.isNotNull() & lat.isNotNull()
                      & lon.between(float(west), float(east))
                      & lat.between(float(south), float(north)), F.lit(False))


def track_match(words: list[str], tokens: Column | None = None) -> Column:
    """Some whole post token (as the scorer sees it) equals a tracked word."""
    tokens = tokens if tokens is not None else tweet_tokens("text")
    wanted = F.array(*[F.lit(w) for w in sorted({fold_word(w) for w in words})])
    return F.coalesce(F.arrays_overlap(tokens, wanted), F.lit(False))


def language_filter(statuses: DataFrame, languages: list[str] = ("en",)) -> DataFrame:
    """status_id, created_at, lang, text of posts in ``languages``, one row per post."""
    kept = statuses.where(language_match(list(languages)))
    return dedup_statuses(kept, ["created_at", "lang", "text"])


def bbox_filter(statuses: DataFrame, west: float = -180.0, south: float = -90.0,
                east: float = 180.0, north: float = 90.0) -> DataFrame:
    """status_id, lon, lat of posts located inside the box."""
    kept = statuses.where(box_match(west, south, east, north))
    return dedup_statuses(kept, ["lon", "lat"])


def keyword_filter(statuses: DataFrame, words: list[str]) -> DataFrame:
    """status_id, text, matched: posts with a tracked word as a whole token."""
    if not words:
        raise ValueError("keyword_filter needs at least one word")
    wanted = F.array(*[F.lit(w) for w in sorted({fold_word(w) for w in words})])
    matched = F.array_sort(F.array_intersect(tweet_tokens("text"), wanted))
    kept = (statuses.select("status_id", "text", matched.alias("matched"))
            .where(F.size("matched") > 0))
    return kept.dropDuplicates(["status_id"])


def publish_filter(statuses: DataFrame, languages: list[str] = ("en",),
                   box: tuple[float, float, float, float] = WHOLE_GLOBE,
                   track: list[str] | None = None) -> DataFrame:
    """Rows that pass the language, box and optional tracked-word tests, with text."""
    cond = language_match(list(languages)) & box_match(*box) & F.col("text").isNotNull()
    if track:
        cond = cond & track_match(track)
    return statuses.where(cond)


def _cell(level: int | Column, lon: Column, lat: Column) -> tuple[Column, Column]:
    """The grid cell of a point. Cells of level 0 span the globe, and those of each further level half as much."""
    size = 360 / F.pow(F.lit(2.0), F.lit(level) if isinstance(level, int) else level)
    return F.floor((lon + 180) / size), F.floor((lat + 90) / size)


def _key(kind: str, *parts: Column) -> Column:
    return F.concat_ws("\u0000", F.lit(kind), *(part.cast("string") for part in parts))


def subscription_index(subscriptions: DataFrame) -> DataFrame:
    """The active subscriptions under the keys by which posts find them.

    Each is listed under its tracked words if it has any, else under the few grid
    cells that its box touches, else under its languages.
    """
    box = F.col("bbox")
    span = F.greatest(box["east"] - box["west"], box["north"] - box["south"], F.lit(360 / 2**FINEST_LEVEL))
    level = F.greatest(F.least(F.floor(F.log2(360 / span)), F.lit(FINEST_LEVEL)), F.lit(0)).cast("int")
    (west, south), (east, north) = _cell(level, box["west"], box["south"]), _cell(level, box["east"], box["north"])
    cells = F.flatten(F.transform(F.sequence(west, east), lambda x: F.transform(F.sequence(south, north), lambda y: _key("cell", level, x, y))))
    words = F.transform(F.filter("track", lambda w: w.isNotNull()), lambda w: _key("word", F.translate(w, UPPER_ASCII, LOWER_ASCII)))
    languages = F.transform(F.filter("languages", lambda v: v.isNotNull()), lambda v: _key("language", v))
    keys = (F.when(F.col("track").isNotNull(), words)
            .when(box.isNotNull(), F.when((box["west"] <= box["east"]) & (box["south"] <= box["north"]), cells))
            .when(F.col("languages").isNotNull(), languages).otherwise(F.array(_key("any"))))
    return subscriptions.where("active").select("sub_id", "topic", "bbox", "languages", F.explode(F.array_distinct(keys)).alias("key"))


def subscription_match(statuses: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """sub_id, topic, status_id for every active subscription a post passes.

    Posts look subscriptions up in :func:`subscription_index` by their words,
    grid cells and language, so a post only meets subscriptions that share one
    of these with it. The remaining tests filter these pairs, and repeated
    deliveries collapse on the narrow pair rows rather than on the post texts.
    """
    index = bounded_broadcast(subscription_index(subscriptions), 100_000)
    lon, lat, box = F.col("lon"), F.col("lat"), F.col("bbox")
    cells = F.when(lon.between(-180, 180) & lat.between(-90, 90),
                   F.array(*(_key("cell", F.lit(level), *_cell(level, lon, lat)) for level in range(FINEST_LEVEL + 1))))
    keys = [F.transform(tweet_tokens("text"), lambda w: _key("word", w)), cells, F.array(_key("language", F.col("lang")), _key("any"))]
    probes = statuses.select("status_id", "lang", "lon", "lat", F.explode(F.concat(*(F.coalesce(k, F.array().cast("array<string>")) for k in keys))).alias("key"))
    in_box = box.isNull() | (lon.between(box["west"], box["east"]) & lat.between(box["south"], box["north"]))
    spoken = F.col("languages").isNull() | F.array_contains("languages", F.col("lang"))
    return probes.join(index, "key").where(in_box & spoken).select("sub_id", "topic", "status_id").dropDuplicates(["sub_id", "status_id"])
