"""Approximate aggregations with known error, for queries that would need a large shuffle."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmood.functions import arrow_text
from reelmood.functions.random import uniform_draw
from reelmood.functions.sentiment import POSITIVE
from reelmood.models.base import SentimentModel
from reelmood.operators.joins import count_by_key, skew_join
from reelmood.runtime import materialize
from reelmood.schemas import CLASS_COLUMN

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def distinct_counts_by_year(cast_facts: DataFrame) -> DataFrame:
    """Estimate distinct cast members, reviews and cast-review pairs per release year and overall.

    The fact table is scanned once; the grand total (null `year`) merges the yearly sketches.
    """
    pair_hash = F.when(
        F.col("review_id").isNotNull(), F.xxhash64("cast_id", "review_id")
    )
    hashes = {
        "cast_members": F.xxhash64("cast_id"),
        "review_count": F.when(F.col("review_id").isNotNull(), F.xxhash64("review_id")),
        "cast_review_pairs": pair_hash,
    }
    yearly_sketches = cast_facts.groupBy(F.year("date_id").alias("year")).agg(
        F.count("*").alias("fact_rows"),
        *(
            F.hll_sketch_agg(value, _SKETCH_BITS).alias(name)
            for name, value in hashes.items()
        ),
    )
    return yearly_sketches.rollup("year").agg(
        F.sum("fact_rows").alias("fact_rows"),
        *(F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name) for name in hashes),
    )


def percentiles(
    df: DataFrame,
    value_col: str,
    percents: Sequence[int],
    count: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group and percentile, with the exact group size in column `count`.

    Each percentile is an observed value with a rank error of at most 1/10,000 of the group size.
    """
    quantiles = F.percentile_approx(
        value_col, [percent / 100 for percent in percents], 10_000
    )
    group_stats = df.groupBy(*by).agg(
        F.count("*").alias(count), quantiles.alias("found")
    )
    exploded = group_stats.select(
        *by, count, F.posexplode("found").alias("index", value_col)
    )
    percentile = F.array(*map(F.lit, percents))[F.col("index")]
    return exploded.select(*by, percentile.alias("percentile"), count, value_col)


def frequent_words(
    df: DataFrame, text_col: str = "text", min_support: float = 1e-4
) -> DataFrame:
    """Find all words with a relative frequency of at least `min_support`.

    False positives are possible, but none below 0.75 * `min_support`. Each batch emits only its
    locally frequent words, so the long tail is never shuffled. This undercounts `frequency` by at
    most `total_tokens` * `min_support` / 4; `total_tokens` is exact.
    """
    tolerance = min_support / 4

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            chunk
            for batch in batches
            for chunk in arrow_text.iter_slices(batch[text_col])
        ):
            words = arrow_text.tokenize(chunk).flatten()
            counts = pc.value_counts(words)
            frequent = counts.filter(
                pc.greater(counts.field("counts"), int(len(words) * tolerance))
            )
            tail_count = (
                len(words) - pc.sum(frequent.field("counts"), min_count=0).as_py()
            )
            yield pa.record_batch(
                {
                    "word": frequent.field("values"),
                    "frequency": frequent.field("counts"),
                }
            )
            yield pa.record_batch(
                {"word": pa.nulls(1, words.type), "frequency": [tail_count]}
            )

    counts = materialize(
        df.select(text_col)
        .mapInArrow(count_batches, "word string, frequency bigint")
        .groupBy("word")
        .agg(F.sum("frequency").alias("frequency"))
    )
    counts = counts.withColumn("total_tokens", counts.agg(F.sum("frequency")).scalar())
    is_frequent = F.col("frequency") >= F.col("total_tokens") * (
        min_support - tolerance
    )
    return counts.filter(F.col("word").isNotNull() & is_frequent)


def sampled_positive_share(
    dim_films: DataFrame,
    dim_reviews: DataFrame,
    model: SentimentModel,
    size: int = 400,
    seed: int = 0,
) -> DataFrame:
    """Estimate each release year's positive share from a uniform sample of `size` fact rows.

    Sampling has three stages, each shuffling only what the previous stage selected: films weighted
    by fact count, then their reviews keyed by the non-text columns, then texts among rows with the
    same key. The sample depends only on row values, not on row order or file layout.
    """
    key_cols = (name for name in dim_reviews.columns if name != "text")
    reviews = dim_reviews.select("film_id", F.xxhash64(*key_cols).alias("key"), "text")
    film_years = dim_films.groupBy("film_id", F.year("date_id").alias("year")).agg(
        F.count("*").alias("film_rows")
    )
    films = skew_join(film_years, count_by_key(reviews, "film_id", "count"), "film_id")

    sample = _draw(
        films.withColumn("wanted", F.lit(size)), ["year"], "film_id", size, seed
    )
    for join_keys, unit_col in ((["film_id"], "key"), (["film_id", "key"], "text")):
        # The broadcast is small: at most `size` narrow rows per calendar year.
        units = (
            reviews.join(F.broadcast(sample), join_keys)
            .groupBy(*sample.columns, unit_col)
            .count()
        )
        sample = _draw(units, ["year", *join_keys], unit_col, size, seed)

    positive_count = F.sum(
        F.col("wanted") * (F.col(CLASS_COLUMN) == POSITIVE).cast("int")
    )
    stats = (
        model.classify(sample.select("year", "wanted", "text"))
        .groupBy("year")
        .agg(
            F.sum("wanted").alias("sampled_rows"),
            (positive_count / F.sum("wanted")).alias("positive_share"),
        )
    )
    return (
        films.groupBy("year")
        .agg(F.sum(_fact_count()).alias("fact_rows"))
        .join(stats, "year")
    )


def _fact_count() -> Column:
    return F.col("film_rows") * F.col("count")


def _draw(
    units: DataFrame, keys: list[str], unit_col: str, size: int, seed: int
) -> DataFrame:
    """Sample `wanted` fact rows (at most `size`) per `keys` group and count them by `unit_col`.

    Each fact row gets an exponential arrival time, so the earliest form a uniform sample without
    replacement. A sampling unit's times are cumulative sums of intervals generated in order, so
    further times are only needed for units whose first arrival is among the earliest.
    """

    def draw_interval(index: Column) -> Column:
        return -F.log(uniform_draw(*keys, unit_col, index.cast("long"), seed=seed)) / (
            _fact_count() - index
        )

    def take_earliest(df: DataFrame) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(keys).orderBy("time", unit_col))
        # Spark applies the constant limit in each task before the shuffle.
        ranked = df.withColumn("place", rank).filter(F.col("place") <= size)
        return ranked.filter(F.col("place") <= F.col("wanted"))

    candidates = take_earliest(units.withColumn("time", draw_interval(F.lit(0))))
    indices = F.sequence(
        F.lit(0), F.least(_fact_count() - 1, F.col("wanted") - F.col("place"))
    )
    time = F.sum(draw_interval(F.col("turn"))).over(
        Window.partitionBy(*keys, unit_col).orderBy("turn")
    )
    sample = take_earliest(
        candidates.withColumn("turn", F.explode(indices)).withColumn("time", time)
    )
    return sample.groupBy(*keys, unit_col, "film_rows").agg(
        F.count("*").alias("wanted")
    )
