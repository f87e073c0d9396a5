"""Physical plan tests for scalability on large, skewed inputs."""

import re

import pytest
from pyspark.sql import functions as F

from reelmood.dataset import Dataset
from reelmood.models import queries as text_queries
from reelmood.models.lookup import WordLookup
from reelmood.operators import joins, queries
from reelmood.operators.joins import broadcast_if_small, fanout_join, skew_join
from reelmood.plans.queries import classify_facts
from reelmood.plans.warehouse import Warehouse
from reelmood.quality import census
from reelmood.quality import queries as audits
from reelmood.schemas import CAST_FACTS
from reelmood.sources.stored import Table
from tests.compare import assert_matches_sql, to_sorted_rows

# Make Spark plan small inputs as if they were large.
LARGE_INPUT_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
}


def get_final_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan")[0]
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_splits_hot_key_when_plain_join_does_not(spark, settings, how):
    settings(LARGE_INPUT_CONFIG | {"spark.sql.shuffle.partitions": "32"})
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000).alias("key")
    df = spark.range(0, 90_000, 1, 8).select(
        key, F.md5(F.col("id").cast("string")).alias("load")
    )
    counts_df = df.groupBy("key").count().filter("count > 1 AND key <> 1")

    def get_aggregate_plan(joined_df) -> str:
        return get_final_plan(
            joined_df.groupBy("key").agg(F.max(F.hash(*joined_df.columns)))
        )

    assert "skew=true" not in get_aggregate_plan(df.join(counts_df, "key", how))
    assert "skew=true" in get_aggregate_plan(skew_join(df, counts_df, "key", how))


def test_skew_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError):
        skew_join(spark.range(1), spark.range(1).select(F.col("id").cast("int")), "id")


def test_fanout_join_distributes_hot_key_with_identical_rows(spark):
    def make_skewed_df(name: str, hot_rows: int):
        key = F.when(F.col("id") < hot_rows, 0).otherwise(
            F.nullif(F.col("id") % 9, F.lit(0))
        )
        return spark.range(0, hot_rows + 50, 1, 1).select(
            key.alias("key"), F.lit(1).alias(name)
        )

    left = make_skewed_df("review", 2000)
    right = make_skewed_df("credit", 300)
    joined_df = fanout_join(left, right, "key", rows_per_task=20_000)
    assert joined_df.columns == ["key", "review", "credit"]
    expected_df = left.join(right, "key")
    assert to_sorted_rows(joined_df.groupBy("key").count()) == to_sorted_rows(
        expected_df.groupBy("key").count()
    )
    partition_counts = joined_df.groupBy(F.spark_partition_id()).count()
    assert partition_counts.agg(F.max("count")).first()[0] < 2000 * 300 / 5


def test_fanout_join_emits_each_pair_once_across_tile_shapes(spark):
    size_bucket = F.floor(F.log2(F.col("id") + 1))
    left = spark.range(300).select(
        size_bucket.alias("key"), F.col("id").alias("review")
    )
    right = spark.range(1100).select(
        (10 - size_bucket).alias("key"), F.col("id").alias("credit")
    )
    joined_df = fanout_join(left, right, "key", rows_per_task=200)
    assert to_sorted_rows(joined_df) == to_sorted_rows(left.join(right, "key"))


@pytest.mark.parametrize(
    "query",
    [
        queries.fact_cast,
        queries.top_cast_raw,
        queries.cast_sentiment_rollup,
        audits.uncovered_keys,
    ],
    ids=lambda query: query.__name__,
)
def test_results_match_sql_with_broadcast_disabled(spark, settings, odd_dir, query):
    settings(LARGE_INPUT_CONFIG)
    result = query(spark, odd_dir)
    assert not re.search("Broadcast|Cartesian", get_final_plan(result))
    assert_matches_sql(result, query, odd_dir)


@pytest.mark.parametrize(
    "query",
    [
        text_queries.score_reviews,
        text_queries.encode_tokens,
        text_queries.pad_sequences,
    ],
    ids=lambda query: query.__name__,
)
def test_token_lookup_runs_once_without_shuffle(spark, small_dir, query):
    plan = get_final_plan(query(spark, small_dir))
    assert "Exchange" not in plan
    assert plan.count("look_up_tokens(") == 1
    assert "struct<content:string,id:string>" in plan


@pytest.mark.parametrize(
    "query",
    [
        queries.fact_cast,
        queries.film_sentiment_by_title,
        queries.cast_sentiment_by_name,
        queries.worst_films,
        queries.film_rankings_raw,
        queries.sentiment_density,
        queries.cast_sentiment_rollup,
        audits.check_class_domain,
    ],
    ids=lambda query: query.__name__,
)
@pytest.mark.parametrize("options", [{}, LARGE_INPUT_CONFIG], ids=["small", "large"])
def test_reused_scores_are_not_recomputed(
    spark, settings, odd_dir, query, options, scored
):
    settings(options)
    query(spark, odd_dir).collect()
    reviews = spark.read.parquet(f"{odd_dir}/reviews.parquet")
    assert 0 < scored.value <= reviews.count()


@pytest.fixture
def scored(spark, monkeypatch):
    """Return an accumulator that counts the texts passed to the word lookup."""
    counter = spark.sparkContext.accumulator(0)
    make_lookup_fn = WordLookup._prober

    def make_counting_lookup_fn(lookup, last):
        lookup_fn = make_lookup_fn(lookup, last)
        return lambda texts: counter.add(len(texts)) or lookup_fn(texts)

    monkeypatch.setattr(WordLookup, "_prober", make_counting_lookup_fn)
    return counter


def test_scans_use_predicate_pushdown_and_column_pruning(spark, settings, small_dir):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_final_plan(queries.dim_cast(spark, small_dir))
    assert "In(category, [actor,actress])" in plan
    assert "IsNotNull(release_date)" in plan
    assert "struct<id:bigint,release_date:timestamp_ntz,id_imdb:string>" in plan


def test_rankings_apply_top_n_limit_per_partition(spark, small_dir):
    assert "TakeOrderedAndProject" in get_final_plan(
        queries.top_films(spark, small_dir)
    )
    per_year_plan = get_final_plan(queries.top_films_per_year(spark, small_dir))
    assert re.search(r"WindowGroupLimit .* Partial", per_year_plan)


def test_broadcast_hint_is_added_only_within_size_limit(spark):
    keys_df = spark.range(100).select(F.col("id").cast("string"))
    assert broadcast_if_small(keys_df, max_bytes=1000) is keys_df
    assert broadcast_if_small(keys_df, max_bytes=100_000) is not keys_df


def test_film_fact_scans_reviews_once_and_shuffles_them_twice(spark, settings, odd_dir):
    settings(LARGE_INPUT_CONFIG)
    plan = get_final_plan(queries.fact_film(spark, odd_dir))
    film_nodes = 1
    assert (plan.count("FileScan"), plan.count("Exchange")) == (
        1 + film_nodes,
        2 + film_nodes,
    )


def test_film_fact_avoids_window_on_skewed_review_id(
    spark, settings, odd_dir, monkeypatch
):
    settings(LARGE_INPUT_CONFIG)
    monkeypatch.setattr(joins, "JOINED_ROWS_PER_TASK", 1)
    result = queries.fact_film(spark, odd_dir)
    assert "Window" not in get_final_plan(result)
    assert_matches_sql(result, queries.fact_film, odd_dir)


def test_cast_ranking_computes_cast_dimension_once(spark, settings, odd_dir):
    settings(LARGE_INPUT_CONFIG)
    plan = (
        queries._name_sentiment(spark, odd_dir)
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    assert plan.count("Relation [tconst") == 1


def test_fanout_join_splits_hot_film_key_with_few_credits(spark):
    hot_key = (F.col("id") % 1).alias("key")
    reviews = spark.range(0, 20_000, 1, 1).select(hot_key, "id")
    credits = spark.range(4).select(hot_key, F.col("id").alias("credit"))
    joined_df = fanout_join(reviews, credits, "key", rows_per_task=4000)
    partition_counts = joined_df.groupBy(F.spark_partition_id()).count()
    max_rows, total_rows = partition_counts.agg(F.max("count"), F.sum("count")).first()
    assert total_rows == 80_000 and max_rows < total_rows / 3


def test_heavily_duplicated_films_and_people_use_fanout_join(
    spark, odd_dir, tmp_path, monkeypatch
):
    join_keys = []

    def spy_fanout_join(left, right, key):
        join_keys.append(key)
        return fanout_join(left, right, key, rows_per_task=15)

    monkeypatch.setattr(joins, "_MODEST_REPEATS", 1)
    monkeypatch.setattr(joins, "fanout_join", spy_fanout_join)
    dataset = Dataset(spark, odd_dir)
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.build_in_one_pass(dataset, dataset.word_model)
    assert join_keys == ["tconst", "cast_id", "film_id"]
    assert_matches_sql(warehouse.star().cast_facts, queries.fact_cast, odd_dir)


def test_scoring_does_not_shuffle_stored_facts(
    spark, settings, odd_dir, tmp_path, monkeypatch
):
    settings(LARGE_INPUT_CONFIG)
    dataset = Dataset(spark, odd_dir)
    warehouse = Warehouse(spark, str(tmp_path))
    plans = []
    original_write = Table._write

    def spy_write(table, df, buckets):
        if table.path.endswith(CAST_FACTS):
            plans.append(get_final_plan(df))
        return original_write(table, df, buckets)

    monkeypatch.setattr(Table, "_write", spy_write)
    warehouse.build(dataset, dataset.word_model)
    refresh_plan, update_plan = plans
    assert refresh_plan.index("Generate") < refresh_plan.index("Exchange")
    assert update_plan.index("Bucketed: true") < update_plan.index("Exchange")
    assert update_plan.count("Exchange") == 1
    assert_matches_sql(
        census.profile_facts_by_class(warehouse.star()), classify_facts, odd_dir
    )
    assert_matches_sql(warehouse.star().cast_facts, queries.fact_cast, odd_dir)


@pytest.mark.parametrize(
    "query",
    [audits.check_class_domain, audits.observed_classes, audits.stale_fact_audit],
)
def test_distinct_value_checks_do_not_build_cast_facts(
    spark, tiny_dir, monkeypatch, query
):
    monkeypatch.delattr("reelmood.operators.star.cast_facts")
    query(spark, tiny_dir)
