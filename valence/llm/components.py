"""Connected components of a link table, kept in Spark from end to end."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valence.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b); a component is named by its smallest id.

    Each round gives every id the smallest name among its neighbours and then
    follows names to their own names, so long chains shorten by half or more.
    Rounds are written to the shared checkpoint folder.
    """
    both = cut_lineage(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct().toDF("id", "other"))
    names = both.groupBy("id").agg(F.least("id", F.min("other")).alias("component"))
    names = cut_lineage(names)
    while True:
        near = both.join(names.toDF("other", "name"), "other").groupBy("id").agg(F.min("name").alias("name"))
        reached = names.join(near, "id").select("id", F.least("component", "name").alias("component"))
        followed = reached.join(names.toDF("component", "further"), "component", "left").select(
            "id", F.coalesce("further", "component").alias("component"))
        followed = cut_lineage(followed)
        changed = followed.join(names.toDF("id", "before"), "id").where("component <> before").limit(1).count()
        names = followed
        if not changed:
            return names
