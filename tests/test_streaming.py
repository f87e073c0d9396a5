"""Tests for streaming correctness regardless of arrival order, batching, restarts and crashes."""

import gzip
import random
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from reelmood.catalog import all_queries
from reelmood.dataset import Dataset
from reelmood.errors import ReelmoodError
from reelmood.functions.sentiment import net_sentiment
from reelmood.sources.stored import Table
from reelmood.streaming import facts, queries
from reelmood.streaming.batches import StreamRunner
from reelmood.streaming.ingest import ReviewIngest
from reelmood.streaming.monitors import DailySentiment
from reelmood.streaming.versions import CurrentReviews, YearlySentiment
from tests import made_up
from tests.compare import assert_matches_sql, to_sorted_rows

STREAMED_TABLES = {
    name: ["reviews"] for name in all_queries() if name.startswith("stream_")
} | {
    "stream_late_films": ["reviews", "films"],
    "stream_review_files": ["feed_lines"],
}


class DeliverySimulator:
    """Simulate streaming input by writing selected tables to a folder in randomly ordered batches."""

    def __init__(self, folder, tables, streamed_tables, num_batches):
        self.folder = folder
        self.pending = [{} for _ in range(num_batches)]
        folder.mkdir()
        made_up.write_tables(folder, tables, skip=streamed_tables)
        for name in streamed_tables:
            shuffled_rows = random.Random(1).sample(tables[name], len(tables[name]))
            for i, batch in enumerate(self.pending):
                batch[name] = shuffled_rows[i::num_batches]

    def deliver_next(self):
        for name, rows in self.pending.pop().items():
            table_dir = self.folder / f"{name}.parquet"
            table_dir.mkdir(exist_ok=True)
            pq.write_table(
                made_up.make_arrow_table(name, rows),
                table_dir / f"{len(self.pending)}.parquet",
            )


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_stream_is_exactly_once_with_crash_after_each_commit(
    spark, tmp_path, monkeypatch, name
):
    query = getattr(queries, name)
    original_publish = Table._publish
    source = DeliverySimulator(
        tmp_path / "data",
        made_up.make_edge_case_tables(seed=1),
        STREAMED_TABLES[name],
        3,
    )

    def run_and_verify():
        assert_matches_sql(
            query(spark, source.folder, f"{tmp_path}/work"), query, source.folder
        )

    def publish_then_fail(table, version, commit):
        original_publish(table, version, commit)
        raise OSError("made-up crash")

    source.deliver_next()
    run_and_verify()

    source.deliver_next()
    crash_count = 0
    with monkeypatch.context() as patch:
        patch.setattr(Table, "_publish", publish_then_fail)
        for _ in range(5):
            try:
                run_and_verify()
                break
            except StreamingQueryException as error:
                assert "made-up crash" in str(error)
                crash_count += 1
    assert 1 <= crash_count <= 3

    source.deliver_next()
    run_and_verify()


def test_unmatched_reviews_are_stored_with_all_columns(spark, tmp_path, tiny_dir):
    dataset = Dataset(spark, tiny_dir)
    table = Table(spark, f"{tmp_path}/facts")
    unmatched = Table(spark, f"{tmp_path}/unmatched")
    runner = StreamRunner(f"{tmp_path}/checkpoint", interval="1 second")
    query = facts.start_film_facts(
        dataset.stream("reviews"),
        dataset.star.dim_films,
        dataset.word_model,
        table,
        unmatched,
        runner,
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert to_sorted_rows(unmatched.read()) == to_sorted_rows(
        dataset.reviews.filter("id = 'r8'")
    )


def test_raw_files_are_ingested_incrementally(spark, tmp_path, tiny_dir):
    dataset = Dataset(spark, tiny_dir)
    ingest = ReviewIngest(spark, f"{tmp_path}/ingest")
    landing_dir = tmp_path / "landing"
    runner = StreamRunner(f"{tmp_path}/checkpoint")
    landing_dir.mkdir()
    files = {
        "a.json": b'{"movie_id": 1, "content": "bad"}\n\nmade-up junk\n',
        "b.json.gz": gzip.compress(b'{"movie_id": 2}\n{"movie_id": 99}\n'),
    }
    for name, content in files.items():
        (landing_dir / name).write_bytes(content)
        query = ingest.start_on_folder(
            str(landing_dir), dataset.star.dim_films, dataset.word_model, runner
        )
        query.awaitTermination()
    assert to_sorted_rows(ingest.accounts()) == [
        ("a.json", 3, 1, 1, 1, 0, 1, -1),
        ("b.json.gz", 2, 0, 0, 2, 1, 1, 1),
    ]
    assert to_sorted_rows(ingest.quarantine.read()) == [
        ("a.json", 3, "made-up junk", "bad_json")
    ]
    assert [row[1:] for row in to_sorted_rows(ingest.facts.read())] == [
        ("1", None, -1),
        ("2", None, 1),
    ]


def test_stateful_stream_supports_recurrent_model(spark, tmp_path, odd_dir):
    dataset = Dataset(spark, odd_dir)
    daily = DailySentiment(spark, f"{tmp_path}/daily")
    model = dataset.recurrent_model(5)
    runner = StreamRunner(f"{tmp_path}/log", state_partitions=2)
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    daily.start(dataset.stream("reviews"), model, runner).awaitTermination()
    expected_df = model.classify(dataset.reviews, "content").agg(net_sentiment())
    assert to_sorted_rows(daily.read().groupBy().sum("sentiment")) == to_sorted_rows(
        expected_df
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_partitions


def test_salted_join_rejects_restart_with_different_salt_count(
    spark, tmp_path, tiny_dir
):
    dataset = Dataset(spark, tiny_dir)
    table = Table(spark, f"{tmp_path}/facts")
    inputs = dataset.stream("films"), dataset.stream("reviews"), dataset.word_model
    runner = StreamRunner(f"{tmp_path}/checkpoint")
    facts.start_facts_from_two_streams(
        *inputs, table, runner, salts=2
    ).awaitTermination()
    assert table.read().count() == 7
    with pytest.raises(ReelmoodError, match="salts=2"):
        facts.start_facts_from_two_streams(*inputs, table, runner, salts=3)


def test_upsert_breaks_ties_by_content_across_out_of_order_batches(spark, tmp_path):
    folder = made_up.write_tables(tmp_path, {}, skip=["reviews"])
    (tmp_path / "reviews.parquet").mkdir()
    january = datetime(2021, 1, 5)
    march = datetime(2021, 3, 5)
    events = [
        (january, "z bad"),
        (march, "m good"),
        (january, "zz bad"),
        (march, "a bad"),
    ]
    for batch_id, (fetched_at, content) in enumerate(events):
        row = {"id": "r", "content": content, "fetched_at": fetched_at}
        file = tmp_path / "reviews.parquet" / f"{batch_id}.parquet"
        pq.write_table(made_up.make_arrow_table("reviews", [row]), file)
        latest_df = queries.stream_review_upsert(spark, folder, f"{tmp_path}/work")
    assert to_sorted_rows(latest_df) == [("r", None, march, 1, 4)]


def test_review_update_retracts_previous_count_when_release_date_changes(
    spark, tmp_path
):
    tables = made_up.make_tiny_tables()
    tables["reviews"] = tables["reviews"][:1] * 2
    source = DeliverySimulator(tmp_path / "data", tables, ["reviews"], 2)
    dataset = Dataset(spark, source.folder)
    yearly = YearlySentiment(spark, f"{tmp_path}/yearly")
    films = dataset.star.dim_films
    for dim_films in (
        films,
        films.selectExpr("film_id", "date_id + INTERVAL 1 YEAR AS date_id"),
    ):
        source.deliver_next()
        reviews = dataset.stream("reviews")
        runner = StreamRunner(f"{tmp_path}/checkpoint")
        yearly.start(reviews, dim_films, dataset.word_model, runner).awaitTermination()
    assert to_sorted_rows(yearly.read()) == [(2020, 1, 1, 0, 1)]


@pytest.mark.parametrize(
    "name", ["stream_review_upsert", "stream_year_sentiment", "stream_film_rankings"]
)
def test_micro_batch_avoids_history_scan_and_keeps_state_on_disk(
    spark, tmp_path, monkeypatch, name
):
    tables = made_up.make_tiny_tables()
    folder = made_up.write_tables(tmp_path, tables, skip=["reviews"])
    (tmp_path / "reviews.parquet").mkdir()
    read_row_counts = []
    original_read_parts = Table._read_parts

    def run_batch(count: int) -> None:
        rows = [tables["reviews"][0] | {"id": f"r{i}"} for i in range(count)]
        pq.write_table(
            made_up.make_arrow_table("reviews", rows),
            f"{folder}/reviews.parquet/{count}",
        )
        getattr(queries, name)(spark, folder, f"{tmp_path}/work", state_partitions=2)

    def spy_read_parts(table, parts, schema):
        read_row_counts.append(original_read_parts(table, parts, schema).count())
        return original_read_parts(table, parts, schema)

    run_batch(500)
    monkeypatch.setattr(Table, "_read_parts", spy_read_parts)
    monkeypatch.setattr(CurrentReviews, "read", lambda _: None)
    run_batch(3)
    assert sum(read_row_counts) < 10
    partitions = list(tmp_path.glob("work/checkpoint/state/0/[0-9]*"))
    assert len(partitions) == 2 and all(
        any(path.glob("*.changelog")) for path in partitions
    )


def _deliver_reviews(folder, batch_id, rows):
    (folder / "reviews.parquet").mkdir(exist_ok=True)
    columns = "id", "movie_id", "content", "fetched_at"
    table = made_up.make_arrow_table(
        "reviews", [dict(zip(columns, row, strict=True)) for row in rows]
    )
    pq.write_table(table, folder / "reviews.parquet" / f"{batch_id}.parquet")


def _state_operators(spark, folder):
    operators = spark.read.format("state-metadata").load(f"{folder}/checkpoint")
    return {row.operatorName for row in operators.collect()}


def test_repeatedly_updated_review_counts_once_without_python_state(spark, tmp_path):
    query = queries.stream_year_sentiment
    work_dir = f"{tmp_path}/work"
    folder = made_up.write_tables(
        tmp_path, made_up.make_tiny_tables(), skip=["reviews"]
    )
    # Synthetic updates: "a" changes class, arrives late, leaves its year and returns; "b" tests ties.
    batches = [
        [("a", 1, "good", 2), ("b", 1, "bad", 1)],
        [("a", 3, "bad", 3), ("a", 1, "bad", 4), ("b", 1, "bad", 1)],
        [("a", 3, "good", 1), ("b", 1, "good", 1), ("b", 3, None, 1)],
        [("a", None, "good", 5), ("b", 3, "good", 1)],
        [("a", 1, "good", 6), ("b", None, "good", 1)],
    ]
    for batch_id, rows in enumerate(batches):
        _deliver_reviews(
            tmp_path, batch_id, [(*row, datetime(2021, 1, day)) for *row, day in rows]
        )
        assert_matches_sql(
            query(spark, folder, work_dir, state_partitions=2), query, folder
        )
    assert _state_operators(spark, work_dir) == {"stateStoreSave"}


def test_redelivered_review_applies_max_class_to_all_its_films_without_python_state(
    spark, tmp_path
):
    query = queries.stream_film_rankings
    work_dir = f"{tmp_path}/work"
    folder = made_up.write_tables(
        tmp_path, made_up.make_tiny_tables(), skip=["reviews"]
    )
    # Synthetic batches. Film 99 is unmatched, but that row still increases the review's max class.
    batches = [
        [("a", 1, "bad"), ("a", 2, "bad"), ("b", None, "good")] * 50,
        [("a", 1, "bad"), ("a", 99, "good"), ("b", 1, "bad")],
        [("a", 1, "good"), ("a", 3, "bad"), ("b", 1, "bad")],
    ]
    for batch_id, rows in enumerate(batches):
        _deliver_reviews(
            tmp_path, batch_id, [(*row, datetime(2021, 1, 1)) for row in rows]
        )
        assert_matches_sql(
            query(spark, folder, work_dir, state_partitions=2), query, folder
        )
    assert _state_operators(spark, work_dir) == {"dedupe", "stateStoreSave"}
