"""Near-duplicate detection using a Chosen Path similarity join on MinHash signatures."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmood.functions.arrow_text import iter_slices
from reelmood.llm.chosen_path import LEVELS_PER_SHUFFLE, SIGNATURE_SIZE, Forest
from reelmood.llm.rows import restore_columns, row_key, alias_passthrough_columns
from reelmood.llm.shingles import ShingleSets
from reelmood.operators.frames import top_n_per_group, total, union_all
from reelmood.operators.identity import connected_components
from reelmood.operators.joins import skew_join
from reelmood.runtime import ScratchTables, materialize, scratch_tables

_PIVOTS_PER_SET = 2

# A set uses one unit of tile capacity per this many bytes of text.
_BYTES_PER_LOAD = 16 << 10


@dataclass(frozen=True)
class NearDedupSettings:
    """Similarity threshold and search parameters for near-duplicate detection.

    Two documents match if their sets of `shingle_words`-word shingles have a Jaccard similarity
    of at least `min_percent` percent. `recall` is the worst-case probability of finding such a
    pair. A node is compared by brute force once splitting it could separate at most `leaf_size`
    sets from its largest component. Each task compares two blocks of `tile_size` sets at a time.
    """

    shingle_words: int = 5
    min_percent: int = 80
    recall: float = 0.999
    leaf_size: int = 128
    tile_size: int = 256

    def __post_init__(self) -> None:
        if not (0 < self.min_percent <= 100 and 0 < self.recall < 1):
            raise ValueError("min_percent must lie in (0, 100] and recall in (0, 1)")
        if min(self.shingle_words, self.leaf_size, self.tile_size) < 1:
            raise ValueError(
                "shingle_words, leaf_size and tile_size must be at least 1"
            )


def group_near_duplicates(
    docs: DataFrame, settings: NearDedupSettings = NearDedupSettings()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each row of `docs`.

    `component_id` is the smallest ID in the row's connected component, and `kept` is true when it
    equals the row's own ID. Identical shingle sets are deduplicated first, so exact duplicates add
    no comparisons. Every match is verified on the full sets rather than estimated.

    Texts that are null or have no words match nothing. Each row is grouped by its own text, so
    duplicate rows get the same result, while rows that only share an ID may not. Rows with a null
    ID are grouped as usual. If all IDs in a group are null, its `component_id` is null and all its
    rows are marked as kept.
    """
    groups = _assign_groups(docs, settings)
    doc_id = F.col("row_key.doc_id")
    min_id = F.col("first_key.doc_id")
    return groups.select(
        doc_id,
        "n_shingles",
        min_id.alias("component_id"),
        doc_id.eqNullSafe(min_id).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: NearDedupSettings = NearDedupSettings()
) -> DataFrame:
    """Keep exactly one row per `group_near_duplicates` group, choosing the smallest ID.

    Rows with the same ID and text are deduplicated to one.
    """
    canonical = _assign_groups(docs, settings).filter(
        F.col("row_key") == F.col("first_key")
    )
    df = alias_passthrough_columns(docs, "doc_id", "text").withColumn(
        "row_key", row_key()
    )
    deduped = df.dropDuplicates(["row_key"]).join(
        canonical.select("row_key").distinct(), "row_key"
    )
    return restore_columns(deduped, docs)


def _assign_groups(docs: DataFrame, settings: NearDedupSettings) -> DataFrame:
    """Return each row's `row_key`, `n_shingles` and `first_key` (its group's canonical key)."""
    min_key = F.min_by(
        "row_key", F.struct(F.isnull("row_key.doc_id"), "row_key")
    ).alias("row_key")
    with scratch_tables(docs.sparkSession, "near-dedup") as scratch:
        summaries = scratch.store(_summarize_shingle_sets(docs, settings.shingle_words))
        sets = summaries.dropna(subset="set_id").groupBy("set_id")
        sets = sets.agg(
            min_key, F.first("signature").alias("signature"), F.count("*").alias("rows")
        )
        # Materialize immediately so vertex IDs stay stable across task retries.
        sets = scratch.store(sets.withColumn("vertex", F.monotonically_increasing_id()))

        components = _ChosenPathJoin(docs, sets, settings, scratch).components()
        endpoints = F.explode(F.array("node", "parent")).alias("vertex")
        members = components.select(
            F.col("parent").alias("component"), endpoints
        ).distinct()
        members = scratch.store(members.join(sets.drop("signature"), "vertex"))
        component_keys = members.groupBy("component").agg(min_key)
        near_duplicates = skew_join(
            members.drop("row_key"), component_keys, "component"
        )
        duplicates = union_all([near_duplicates, sets.filter(F.col("rows") > 1)])
        canonical = (
            duplicates.groupBy("set_id")
            .agg(min_key)
            .withColumnRenamed("row_key", "first_key")
        )
        group_key = F.coalesce("first_key", "row_key").alias("first_key")
        return materialize(
            skew_join(summaries, canonical, "set_id", "left").select(
                "row_key", "n_shingles", group_key
            )
        )


def _summarize_shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    def summarize_slice(texts: pa.Array) -> pa.Array:
        sets = ShingleSets.of(texts, width)
        signatures = [
            signature.tobytes() for signature in sets.signatures(SIGNATURE_SIZE)
        ]
        hash_arrays = (
            pa.array(values, pa.binary()) for values in (sets.identities(), signatures)
        )
        field_names = ["n_shingles", "set_id", "signature"]
        return pa.StructArray.from_arrays([sets.sizes, *hash_arrays], field_names)

    @F.arrow_udf("n_shingles long, set_id binary, signature binary")
    def summarize(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [summarize_slice(chunk) for chunk in iter_slices(texts, 1 << 19)]
        )

    summaries = docs.select(row_key().alias("row_key"), summarize("text").alias("set"))
    return summaries.select("row_key", "set.*")


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the `component` of each row's `vertex`. An isolated vertex is its own component."""
    joined = df.join(components.withColumnRenamed("node", "vertex"), "vertex", "left")
    return joined.withColumn("component", F.coalesce("parent", "vertex")).drop("parent")


class _ChosenPathJoin:
    """Finds the connected components of the similarity graph without enumerating all its edges."""

    def __init__(
        self,
        docs: DataFrame,
        sets: DataFrame,
        settings: NearDedupSettings,
        scratch: ScratchTables,
    ):
        self._docs = docs
        self._sets = sets
        self._settings = settings
        self._scratch = scratch
        threshold = settings.min_percent / 100
        self._forest = Forest.reaching(
            settings.recall, threshold, sets.count(), settings.leaf_size
        )

    def components(self) -> DataFrame:
        """Map each matched vertex (`node`) to the smallest vertex in its component (`parent`)."""
        members = self._shared_first_nodes()
        texts = self._texts_of(members)
        is_large = F.col("size") > self._settings.leaf_size
        large_nodes = members.filter(is_large)
        leaves = [
            members.filter(~is_large).select(F.col("pivot").alias("main"), "vertex")
        ]
        components = members.select("node", F.col("pivot").alias("parent")).limit(0)
        if not large_nodes.isEmpty():
            components = self._connect(self._links(_group_by_pivot(large_nodes), texts))
            leaves += self._leaves(large_nodes.select("node", "vertex"), components)

        # Leaves with the same main component overlap heavily across trees, so merge them into one
        # candidate group (the `circle` column).
        candidates = (
            union_all(leaves).select(F.col("main").alias("circle"), "vertex").distinct()
        )
        is_open = F.col("component") != F.col("circle")
        candidates = _with_component(candidates, components).withColumn(
            "is_open", is_open
        )
        return self._connect(self._links(candidates, texts).unionByName(components))

    def _connect(self, edges: DataFrame) -> DataFrame:
        return connected_components(edges.distinct(), self._scratch.new_path())

    def _shared_first_nodes(self) -> DataFrame:
        members = self._forest.first_nodes(self._sets)
        nodes = members.groupBy("node")
        nodes = nodes.agg(F.count("*").alias("size"), F.min("vertex").alias("pivot"))
        return self._scratch.store(
            skew_join(members, nodes.filter(F.col("size") > 1), "node")
        )

    def _texts_of(self, members: DataFrame) -> DataFrame:
        """Look up one text per set that shares a node. Most sets share none and are skipped."""
        member_keys = self._sets.select("vertex", "row_key").join(
            members, "vertex", "left_semi"
        )
        texts = self._docs.select(row_key().alias("row_key"), "text")
        texts = skew_join(texts, member_keys, "row_key").dropDuplicates(["vertex"])
        load = F.ceil(F.octet_length("text") / _BYTES_PER_LOAD)
        load = F.least(load, F.lit(self._settings.tile_size)).alias("load")
        return self._scratch.store(texts.select("vertex", "text", load))

    def _leaves(self, members: DataFrame, components: DataFrame) -> list[DataFrame]:
        """Split nodes while it saves work, up to the maximum depth, and return the leaves."""
        leaves = []
        nodes = self._unsettled(members, components)
        for depth in range(
            self._forest.first_depth, self._forest.last_depth, LEVELS_PER_SHUFFLE
        ):
            to_split = self._scratch.store(self._worth_branching(nodes, depth))
            if to_split.isEmpty():
                break
            leaves.append(skew_join(nodes, to_split, "node", "left_anti"))
            frontier = skew_join(nodes, to_split, "node", "left_semi").groupBy("vertex")
            frontier = frontier.agg(F.collect_list("node").alias("nodes")).join(
                self._sets, "vertex"
            )
            nodes = self._unsettled(self._forest.descend(frontier), components)
        return [*leaves, nodes]

    def _worth_branching(self, nodes: DataFrame, depth: int) -> DataFrame:
        """Return the nodes where a split can separate more than `max(leaf_size, n_open / 2)` sets.

        A set that collides with a component in many nodes is similar enough to stay with it down
        to the maximum depth. Splitting to separate them would only multiply the paths of both.
        """
        n_collisions = F.count("*").over(Window.partitionBy("main", "vertex"))
        open_sets = nodes.filter(F.col("component") != F.col("main")).withColumn(
            "met", n_collisions
        )
        separable = open_sets.filter(
            F.col("met") < self._forest.inseparable_meetings(depth)
        )
        should_split = F.col("count") > F.greatest(
            F.lit(self._settings.leaf_size), F.col("n_open") / 2
        )
        return (
            separable.groupBy("node", "n_open")
            .count()
            .filter(should_split)
            .select("node")
        )

    def _unsettled(self, members: DataFrame, components: DataFrame) -> DataFrame:
        """Return the members of nodes that span more than one component.

        Adds `main`, the node's largest component, and `n_open`, the number of sets outside it.
        """
        members = _with_component(members, components)
        nodes = members.groupBy("node", "component").count().groupBy("node")
        nodes = nodes.agg(
            F.min_by("component", F.struct(-F.col("count"), "component")).alias("main"),
            (F.sum("count") - F.max("count")).alias("n_open"),
        )
        return self._scratch.store(
            skew_join(members, nodes.filter(F.col("n_open") > 0), "node")
        )

    def _links(self, candidates: DataFrame, texts: DataFrame) -> DataFrame:
        """Find edges by comparing each `is_open` candidate with the rest of its group, in tiles."""
        candidates = self._scratch.store(
            candidates.join(texts.select("vertex", "load"), "vertex")
        )
        tiles = _assign_tiles(candidates, self._settings.tile_size).join(
            texts, "vertex"
        )
        tiles = tiles.select(
            "circle", F.explode("tiles").alias("tile"), "component", "text"
        )

        # Assign each group's tiles to tasks round-robin; hash partitioning would skew the load.
        n_tasks = int(tiles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        task_id = F.pmod(F.hash("circle") + F.col("tile"), F.lit(n_tasks)).cast("int")
        partitioned = tiles.withColumn("task", task_id).repartitionById(n_tasks, "task")
        width = self._settings.shingle_words
        min_percent = self._settings.min_percent
        return partitioned.groupBy("task", "circle", "tile").applyInArrow(
            lambda tile: _link_tile(tile, width, min_percent), "node long, parent long"
        )


def _group_by_pivot(large_nodes: DataFrame) -> DataFrame:
    """Group each set in `large_nodes` with the pivots it shares the most nodes with.

    A large cluster of near duplicates never splits into small nodes. Comparing against pivots
    connects the cluster in linear time and avoids pairwise comparisons between its members.
    """
    pivot_counts = large_nodes.groupBy("vertex", F.col("pivot").alias("circle")).count()
    top_pivots = top_n_per_group(
        pivot_counts, "vertex", [F.desc("count"), "circle"], _PIVOTS_PER_SET
    )
    candidates = top_pivots.select(
        "circle", F.explode(F.array("vertex", "circle")).alias("vertex")
    )
    return candidates.distinct().withColumns(
        {"component": F.col("vertex"), "is_open": F.col("vertex") == F.col("circle")}
    )


def _assign_tiles(candidates: DataFrame, tile_size: int) -> DataFrame:
    """Add a `tiles` column with the IDs of the tiles each candidate is assigned to.

    In a large group, the `is_open` members and the remaining members are split into separate
    chunks. A tile is a pair of chunks, at least one of which holds open members.
    """

    def count_chunks(condition: Column) -> Column:
        return F.ceil(total(F.when(condition, F.col("load"))) / tile_size)

    is_open = F.col("is_open")
    fits = F.sum("load") <= 2 * tile_size
    sizes = candidates.groupBy("circle").agg(
        fits.alias("fits"),
        count_chunks(is_open).alias("n_open"),
        count_chunks(~is_open).alias("n_other"),
    )
    n_open = F.col("n_open")
    n_other = F.col("n_other")
    key_hash = F.xxhash64("circle", "vertex")
    chunk = F.when(is_open, F.pmod(key_hash, n_open)).otherwise(
        n_open + F.pmod(key_hash, n_other)
    )
    n_pairable = F.when(is_open, n_open + n_other).otherwise(n_open)
    paired_chunks = F.array_remove(F.sequence(F.lit(0), n_pairable - 1), chunk)

    def get_tile_id(chunk_a: Column, chunk_b: Column) -> Column:
        return F.greatest(chunk_a, chunk_b) * n_open + F.least(chunk_a, chunk_b)

    tiles = F.when(F.col("fits"), F.array(F.lit(0)))
    tiles = tiles.otherwise(
        F.transform(paired_chunks, lambda other: get_tile_id(chunk, other))
    )
    return skew_join(candidates, sizes.filter(n_open > 0), "circle").withColumn(
        "tiles", tiles
    )


def _link_tile(tile: pa.Table, width: int, min_percent: int) -> pa.Table:
    """Return edges that connect components with similar sets in a tile, at most one per member."""
    tile = tile.sort_by("component")
    components = tile["component"].to_numpy()
    sets = ShingleSets.of(tile["text"].combine_chunks(), width)
    overlap = sets.intersections()
    adjacency = 100 * overlap >= min_percent * (
        sets.sizes[:, None] + sets.sizes - overlap
    )
    adjacency |= components[:, None] == components

    roots, prev_roots = np.arange(len(tile)), None
    while not np.array_equal(roots, prev_roots):
        prev_roots = roots
        min_roots = np.where(adjacency, roots, len(tile)).min(axis=1)
        roots = min_roots[min_roots]
    is_merged = components != components[roots]
    nodes, first_indices = np.unique(components[is_merged], return_index=True)
    return pa.table(
        {"node": nodes, "parent": components[roots][is_merged][first_indices]}
    )
