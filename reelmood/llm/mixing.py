"""Corpus sampling to match target token shares by source, language and topic simultaneously.

Uses only built-in Spark expressions.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmood.errors import NotConvergedWarning
from reelmood.functions.random import uniform_draw
from reelmood.llm.rows import restore_columns, alias_passthrough_columns, word_count
from reelmood.operators.frames import total, union_all
from reelmood.operators.joins import skew_join
from reelmood.runtime import (
    ScratchTables,
    run_concurrently,
    materialize,
    scratch_tables,
)

# Substrings used to infer a topic when the corpus has no topic labels.
TOPIC_MARKERS = {
    "code": (" = ", "://", "();"),
    "legal": ("License", "licensed", "Copyright"),
    "correspondence": ("@",),
    "listing": (" | ",),
}

MAX_CELLS_IN_ONE_TASK = 100_000

_SWEEPS_PER_JOB = 6
_MAX_WEIGHT = 1e12


@dataclass(frozen=True)
class TemperedTarget:
    """Temperature sampling target that weights each level by `tokens ** exponent`.

    An exponent of 1 preserves the observed distribution, and 0 makes it uniform.
    """

    exponent: float


Target = Mapping[object, float] | TemperedTarget


def balance_corpus(
    docs: DataFrame, exponent: float = 0.7, keep_share: float = 0.7
) -> DataFrame:
    """Run `mix_to_targets` with a `TemperedTarget` for `source`, `lang` and `topic`.

    Also adds `topic`, inferred by `topic_by_markers`, and `n_tokens`, approximated by word count.
    """
    new_cols = {"topic": topic_by_markers("text"), "n_tokens": word_count("text")}
    df = restore_columns(
        alias_passthrough_columns(docs, "text").withColumns(new_cols), docs, *new_cols
    )
    targets = dict.fromkeys(["source", "lang", "topic"], TemperedTarget(exponent))
    return mix_to_targets(df, targets, keep_share=keep_share)


def topic_by_markers(
    text: Column | str,
    markers: Mapping[str, Sequence[str]] = TOPIC_MARKERS,
    default: str = "general",
) -> Column:
    """Return the first topic with a marker in `text`, or `default` for no match or null text."""
    matches = (
        F.when(F.contains(text, F.lit(marker)), topic)
        for topic, substrings in markers.items()
        for marker in substrings
    )
    return F.coalesce(*matches, F.lit(default))


def mix_to_targets(
    docs: DataFrame,
    targets: Mapping[str, Target],
    tokens_col: str = "n_tokens",
    keep_share: float = 0.5,
    seed: int = 0,
    tolerance: float = 1e-4,
    max_sweeps: int = 60,
) -> DataFrame:
    """Sample `keep_share` of all tokens so each column in `targets` matches its target shares.

    A target is a `TemperedTarget` or a mapping from level (column value) to relative weight, where
    unlisted levels get 0. Sampling is without replacement, so a level with too few tokens for its
    share is kept in full and the shortfall is distributed proportionally across the other levels.

    Tokens are summed per cell (combination of levels). Iterative proportional fitting then rescales
    the cell weights to each column's targets in turn, until every level is within `tolerance` of
    its share. A cell's weight, capped at 1, is the sampling probability of its documents.

    Returns all rows of `docs` with `probability`, a `kept` flag and `fit_error`, the maximum
    absolute difference between an expected share and its target. If the targets conflict, fitting
    stops after `max_sweeps` with a `NotConvergedWarning`.

    Null is treated as a regular level, and null or negative values in `tokens_col` count as 0. The
    random draw depends only on `seed`, `doc_id` and `text`, so reruns are deterministic and
    duplicate rows are kept or dropped together.
    """
    if not targets or not 0 < keep_share <= 1 or max_sweeps < 1:
        raise ValueError("need a target, a keep_share in (0, 1] and at least one sweep")
    levels = [f"level_{i}" for i in range(len(targets))]
    # Wrap each level in a struct to make the join keys null-safe.
    wrapped = (F.struct(F.col(name).alias("value")) for name in targets)
    cell = F.struct(
        *(value.alias(level) for value, level in zip(wrapped, levels, strict=True))
    )
    token_sum = F.sum(F.greatest(tokens_col, F.lit(0))).cast("double")

    with scratch_tables(docs.sparkSession, "mixing") as scratch:
        cells = docs.groupBy(cell.alias("cell")).agg(token_sum.alias("tokens"))
        cells = scratch.store(cells.select("cell.*", "tokens"))
        n_cells, n_tokens = cells.agg(F.count("*"), total("tokens")).first()
        raking = _Raking(
            levels, n_cells <= MAX_CELLS_IN_ONE_TASK, keep_share * n_tokens, scratch
        )
        cells = raking.with_wanted_tokens(cells, targets.values())
        cells = cells.withColumn("weight", F.lit(float(keep_share)))
        cells, error = raking.fit(cells, tolerance, max_sweeps)
        probability = _probability().alias("_probability")
        cell_probs = materialize(
            cells.select(F.struct(*levels).alias("_cell"), probability)
        )
    if error > tolerance:
        message = f"the targets are missed by a share of {error:.2g} after {max_sweeps} sweeps"
        warnings.warn(message, NotConvergedWarning, stacklevel=2)

    df = alias_passthrough_columns(docs, "doc_id", "text", *targets).withColumn(
        "_cell", cell
    )
    df = df.withColumn("_draw", uniform_draw("doc_id", "text", seed=seed))
    new_cols = {
        "probability": F.col("_probability"),
        "kept": F.col("_draw") < F.col("_probability"),
        "fit_error": F.lit(error),
    }
    return restore_columns(
        skew_join(df, cell_probs, "_cell").withColumns(new_cols), docs, *new_cols
    )


def _target_weight(level: str, target: Target) -> Column:
    if isinstance(target, TemperedTarget):
        return F.when(
            F.col("available") > 0, F.pow("available", target.exponent)
        ).otherwise(0.0)
    if not all(0 <= weight < math.inf for weight in target.values()):
        raise ValueError("target weights must be finite and not negative")
    value = F.col(level)["value"]
    cases = (
        F.when(value.eqNullSafe(name), float(weight)) for name, weight in target.items()
    )
    return F.coalesce(*cases, F.lit(0.0))


def _probability() -> Column:
    return F.least("weight", F.lit(1.0))


@dataclass(frozen=True)
class _Raking:
    """Iterative proportional fitting (raking) of cell weights to a token `budget`.

    A small cell table (`few` is true) is fitted in a single task, with several sweeps per job.
    A larger one uses a distributed aggregation and join at every step.
    """

    levels: Sequence[str]
    few: bool
    budget: float
    scratch: ScratchTables

    def with_wanted_tokens(
        self, cells: DataFrame, targets: Iterable[Target]
    ) -> DataFrame:
        pairs = zip(self.levels, targets, strict=True)
        jobs = (
            partial(self._wanted_tokens, cells, level, target)
            for level, target in pairs
        )
        for target_tokens in run_concurrently(cells.sparkSession, jobs):
            cells = skew_join(cells, target_tokens, target_tokens.columns[0])
        return cells

    def fit(
        self, cells: DataFrame, tolerance: float, max_sweeps: int
    ) -> tuple[DataFrame, float]:
        sweeps_per_job = _SWEEPS_PER_JOB if self.few else 1
        for completed_sweeps in range(0, max_sweeps, sweeps_per_job):
            steps = [*self.levels] * min(sweeps_per_job, max_sweeps - completed_sweeps)
            cells = self.scratch.store(reduce(self._scale, steps, self._placed(cells)))
            error = self._error(cells)
            if error <= tolerance:
                break
        return cells, error

    def _placed(self, cells: DataFrame) -> DataFrame:
        return cells.coalesce(1) if self.few else cells

    def _wanted_tokens(self, cells: DataFrame, level: str, target: Target) -> DataFrame:
        """Compute each level's target token count as `min(available, weight * factor)`.

        The factor is shared by all levels and increases until no additional level hits its cap.
        """
        sizes = (
            self._placed(cells).groupBy(level).agg(F.sum("tokens").alias("available"))
        )
        available = F.col("available")
        weight = _target_weight(level, target)
        factor = 0.0
        while True:
            target_tokens = F.least(available, weight * factor)
            uncapped_weight = F.when(target_tokens < available, weight)
            allocated, slope = sizes.agg(
                total(target_tokens), total(uncapped_weight)
            ).first()
            if not slope or math.isclose(allocated, self.budget):
                return sizes.select(level, target_tokens.alias(f"wanted_{level}"))
            factor += (self.budget - allocated) / slope

    def _scale(self, cells: DataFrame, level: str) -> DataFrame:
        """Rescale each level to its target. Only cells with weight < 1 can cover a shortfall."""
        expected = F.col("tokens") * _probability()
        target = F.col(f"wanted_{level}")
        sums = F.sum(expected), F.sum(F.when(F.col("weight") < 1, expected))
        if self.few:
            df, (marginal, uncapped) = cells, (
                agg.over(Window.partitionBy(level)) for agg in sums
            )
        else:
            cells = self.scratch.store(cells)
            marginal = F.col("drawn")
            uncapped = F.col("free")
            level_totals = cells.groupBy(level).agg(*sums).toDF(level, "drawn", "free")
            df = skew_join(cells, level_totals, level)
        growth = F.try_divide(
            target - marginal, F.when(target > marginal, uncapped).otherwise(marginal)
        )
        weight = F.least(
            F.col("weight") * (1 + F.coalesce(growth, F.lit(0.0))), F.lit(_MAX_WEIGHT)
        )
        return df.withColumn("weight", weight).select(cells.columns)

    def _error(self, cells: DataFrame) -> float:
        def compute_errors(level: str) -> DataFrame:
            error = F.sum(F.col("tokens") * _probability()) - F.first(f"wanted_{level}")
            return (
                self._placed(cells)
                .groupBy(level)
                .agg(F.abs(error).alias("gap"))
                .select("gap")
            )

        max_error = (
            union_all(map(compute_errors, self.levels)).agg(F.max("gap")).first()[0]
        )
        return max_error / self.budget if self.budget else 0.0
