"""Build fact tables from a stream of reviews.

These fact tables are append-only, so each fact takes the class of its own review row. No watermark
is set, because late data must never be dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelmood.models.base import SentimentModel
from reelmood.operators import star
from reelmood.operators.joins import anti_join
from reelmood.schemas import FILM_FACTS, STAR
from reelmood.sources.stored import Table
from reelmood.streaming.batches import MicroBatch, StreamRunner


def start_film_facts(
    reviews: DataFrame,
    dim_films: DataFrame,
    model: SentimentModel,
    facts: Table,
    unmatched: Table,
    runner: StreamRunner,
) -> StreamingQuery:
    """Append film facts. Reviews without a dated film go to `unmatched` pending a full refresh."""
    film_ids = dim_films.select(F.col("film_id").cast("bigint").alias("movie_id"))

    def process_batch(batch: MicroBatch) -> None:
        scored = model.classify(star.build_review_dimension(batch.rows))
        batch.append(facts, star.film_facts(dim_films, scored))
        batch.append(
            unmatched,
            anti_join(batch.rows, film_ids, "movie_id").select(reviews.columns),
        )

    return runner.start(reviews, process_batch)


def start_cast_facts(
    reviews: DataFrame,
    dim_films: DataFrame,
    dim_cast: DataFrame,
    model: SentimentModel,
    facts: Table,
    runner: StreamRunner,
) -> StreamingQuery:
    """Append cast facts. Each review is scored once, before the join to its film's credits."""

    def process_batch(batch: MicroBatch) -> None:
        film_facts = star.film_facts(dim_films, model.classify(batch.rows))
        batch.append(facts, star.cast_facts(dim_cast, film_facts))

    return runner.start(star.build_review_dimension(reviews), process_batch)


def start_facts_from_two_streams(
    films: DataFrame,
    reviews: DataFrame,
    model: SentimentModel,
    facts: Table,
    runner: StreamRunner,
    salts: int = 8,
) -> StreamingQuery:
    """Append film facts from a stream-stream join of films and reviews arriving in any order.

    `ready_at` is the later of the two fetch times, and `waited` is true if the film's is later.
    The join state holds IDs and classes but no review text. AQE cannot split skewed stateful
    partitions, so the join key is salted with `salts` values and each film is replicated per salt.
    """
    runner.pin(facts.spark, "salts", salts)
    salted_films = star.dated(films).select(
        "film_id",
        F.col("release_date").alias("date_id"),
        F.col("fetched_at").alias("film_fetched_at"),
        F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("salt"),
    )
    # The input partition ID spreads even exact duplicates, and is stable across task retries.
    salt = F.pmod(
        F.hash("review_id", "fetched_at", F.spark_partition_id()), F.lit(salts)
    )
    scored = model.classify(
        star.build_review_dimension(reviews, "fetched_at")
    ).withColumn("salt", salt)
    joined = scored.join(salted_films, ["film_id", "salt"]).select(
        *STAR[FILM_FACTS].columns,
        F.greatest("fetched_at", "film_fetched_at").alias("ready_at"),
        (F.col("film_fetched_at") > F.col("fetched_at")).alias("waited"),
    )
    return runner.start_stateful(
        joined, lambda batch: batch.append(facts, batch.rows), "append"
    )
