"""Group film ids that are connected through shared title keys.

Credits are joined to films on the title key, so these films inherit one another's cast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmood.operators.joins import skew_join
from reelmood.runtime import materialize, scratch_tables


def identity_groups(films: DataFrame) -> DataFrame:
    """Return, for each film id, its group's minimum id, film count and title key count."""
    film_keys = films.filter(F.col("id").isNotNull()).select(
        F.col("id").alias("node"), F.nullif("id_imdb", F.lit("")).alias("title_key")
    )
    min_ids = film_keys.dropna().groupBy("title_key").agg(F.min("node").alias("parent"))
    # Linking each id to its key's minimum id gives the same components as linking all pairs.
    edges = skew_join(film_keys, min_ids, "title_key").filter(
        F.col("node") != F.col("parent")
    )
    roots = connected_components(edges.select("node", "parent").distinct())

    # Attribute each title key to its minimum id so it is counted exactly once in its group.
    key_counts = min_ids.select(F.col("parent").alias("node"), F.lit(1).alias("keys"))
    nodes = film_keys.select("node", F.lit(0).alias("keys")).unionByName(key_counts)
    members = (
        nodes.groupBy("node")
        .agg(F.sum("keys").alias("keys"))
        .join(roots, "node", "left")
        .withColumns(
            {"movie_id": F.col("node"), "group_id": F.coalesce("parent", "node")}
        )
    )
    group_sizes = members.groupBy("group_id").agg(
        F.count("*").alias("group_films"), F.sum("keys").alias("group_title_keys")
    )
    return skew_join(members, group_sizes, "group_id").select(
        "movie_id", "group_id", "group_films", "group_title_keys"
    )


def connected_components(edges: DataFrame, path: str | None = None) -> DataFrame:
    """Map each non-root node to the minimum node of its connected component.

    `edges` must be distinct and point from a `node` to a smaller `parent`.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The iteration count is logarithmic in chain length, and
    adjacency lists are never collected. Only the result is left in storage, at `path` if given.
    """
    with scratch_tables(edges.sparkSession, "components") as scratch:
        edges = scratch.store(edges)
        while not _is_star_forest(edges):
            edges = scratch.store(_small_star(_large_star(edges)))
        return materialize(edges, path)


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's minimum parent, if there is one."""
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    joined = skew_join(edges, grandparents, "parent", "left")
    return joined.select("node", F.coalesce("least", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its other parents to the node's minimum parent."""
    child = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    joined = skew_join(edges, _min_parents(edges), "node")
    return joined.select(child.alias("node"), F.col("least").alias("parent")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child node appears in exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("parent", "node")).alias("is_child", "id")
    )
    degrees = endpoints.groupBy("id").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("links")
    )
    return degrees.filter((F.col("is_child") == 1) & (F.col("links") > 1)).isEmpty()
