"""Random trees for the chosen-path similarity join.

Each node samples a few MinHash signature positions and routes each of its sets to one child per
position, keyed by the set's token at that position. With 1 / threshold positions on average, two
sets at the threshold share one child per level in expectation, while less similar sets soon diverge.

See Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmood.functions.arrow_text import parent_indices
from reelmood.llm.hashing import concat_ranges, mix64
from reelmood.llm.spans import Bytes

SIGNATURE_SIZE = 256
LEVELS_PER_SHUFFLE = 4

# Assumed token match probabilities for unrelated sets and for sets from the same template.
_UNRELATED, _TEMPLATED = 1 / 32, 1 / 2

_MAX_TREES = 10_000
_SETS_PER_BATCH = 2048


@dataclass(frozen=True)
class Forest:
    """A forest of `trees` independent trees whose nodes are first emitted at `first_depth`.

    Roots are numbered from 1 and sample exactly one position each, since variance in their fan-out
    would affect every pair.
    """

    threshold: float
    trees: int
    first_depth: int
    last_depth: int

    @classmethod
    def reaching(
        cls, recall: float, threshold: float, n_sets: int, leaf_size: int
    ) -> Forest:
        """Return the smallest forest that achieves `recall` for pairs at `threshold` similarity.

        The bound applies at the last depth. Recall is much higher for pairs that are more similar
        or whose node shrinks to leaf size earlier.
        """
        first_depth = max(math.ceil(math.log(max(n_sets, 1), 1 / _UNRELATED)), 3)
        leaf_depth = math.log(max(n_sets / leaf_size, 1), 1 / _TEMPLATED)
        n_shuffles = max(math.ceil((leaf_depth - first_depth) / LEVELS_PER_SHUFFLE), 0)
        last_depth = first_depth + n_shuffles * LEVELS_PER_SHUFFLE
        for n_trees in range(1, _MAX_TREES):
            forest = cls(threshold, n_trees, first_depth, last_depth)
            if forest.recall(threshold, last_depth) >= recall:
                return forest
        raise ValueError(
            f"a recall of {recall} is out of reach at a similarity of {threshold}"
        )

    def recall(self, similarity: float, depth: int) -> float:
        """Return the probability that two sets of Jaccard `similarity` share a node at `depth`."""
        n_matches = np.arange(SIGNATURE_SIZE + 1)
        binomial_coeffs = np.array(
            [float(math.comb(SIGNATURE_SIZE, count)) for count in n_matches]
        )
        match_pmf = (
            binomial_coeffs
            * similarity**n_matches
            * (1 - similarity) ** (SIGNATURE_SIZE - n_matches)
        )
        n_positions, p_extra_position = divmod(1 / self.threshold, 1)
        p_collision = match_rate = n_matches / SIGNATURE_SIZE
        for _ in range(depth - 1):
            p_diverge = (1 - p_collision) ** n_positions * (
                1 - p_extra_position * p_collision
            )
            p_collision = match_rate * (1 - p_diverge)
        return float(1 - match_pmf @ (1 - p_collision) ** self.trees)

    def inseparable_meetings(self, depth: int) -> float:
        """Return the number of shared nodes at `depth` that predicts one at the last depth."""

        def expected_paths(depth: int) -> float:
            return self.trees / self.threshold ** (depth - 1)

        return expected_paths(depth) / expected_paths(self.last_depth) ** (
            depth / self.last_depth
        )

    def first_nodes(self, sets_df: DataFrame) -> DataFrame:
        """Return one row per `vertex` and `node` that its `signature` reaches at `first_depth`."""
        roots = F.sequence(F.lit(1).cast("long"), F.lit(self.trees))
        return self.descend(sets_df.withColumn("nodes", roots), self.first_depth)

    def descend(
        self, sets_df: DataFrame, levels: int = LEVELS_PER_SHUFFLE
    ) -> DataFrame:
        """Descend `levels` from each set's current `nodes`, returning (`node`, `vertex`) rows."""

        def branch_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), _SETS_PER_BATCH):
                    yield self._branch(batch.slice(start, _SETS_PER_BATCH), levels)

        sets_df = sets_df.select("vertex", "signature", "nodes")
        return sets_df.mapInArrow(branch_batches, "node long, vertex long")

    def _branch(self, batch: pa.RecordBatch, levels: int) -> pa.RecordBatch:
        signatures = Bytes.of(batch["signature"]).data.reshape(-1, SIGNATURE_SIZE)
        row_indices = parent_indices(batch["nodes"])
        nodes = batch["nodes"].flatten().to_numpy().view(np.uint64)
        for _ in range(levels):
            # Seed from the node id so that every task samples the same positions.
            seeds = mix64(mix64(nodes, 1), 2)
            n_positions = (1 / self.threshold + seeds / 2.0**64).astype(np.int64)
            n_positions[nodes <= self.trees] = 1
            branch_indices = concat_ranges(
                np.zeros_like(n_positions), n_positions
            ).view(np.uint64)
            row_indices = np.repeat(row_indices, n_positions)
            branch_hashes = mix64(
                mix64(np.repeat(seeds, n_positions) + branch_indices, 3), 4
            )
            nodes = (
                branch_hashes + signatures[row_indices, branch_hashes % SIGNATURE_SIZE]
            )
        return pa.record_batch(
            {"node": nodes.view(np.int64), "vertex": batch["vertex"].take(row_indices)}
        )
