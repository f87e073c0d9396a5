"""Check that an incremental load into an existing warehouse matches a full rebuild."""

import pytest

from reelmood.dataset import Dataset
from reelmood.operators.star import DerivedStarSchema, StagingFrames
from reelmood.plans.increment import ingest_delivery
from reelmood.plans.loading import store_staging
from reelmood.plans.queries import warehouse_increment
from reelmood.plans.warehouse import Warehouse
from reelmood.schemas import CAST_FACTS, CLASS_COLUMN, STAGING
from reelmood.sources import records
from reelmood.sources.stored import Table
from tests.compare import sort_rows, to_sorted_rows


def figures(df) -> dict[int | None, tuple[int, int]]:
    totals_by_year = {}
    for row in df.toArrow().to_pylist():
        year = row["date_id"].year if "date_id" in row else None
        count, net = totals_by_year.get(year, (0, 0))
        totals_by_year[year] = count + 1, net + row.get(CLASS_COLUMN, 0)
    return totals_by_year


def test_incremental_load_matches_full_rebuild(spark, tmp_path, data_dir):
    dataset = Dataset(spark, data_dir)

    def union_with_feed(source: str):
        feed_df = records.accepted(
            records.parse_feed(dataset.feed_lines, source), STAGING[source]
        )
        combined_df = dataset.read(source).select(feed_df.columns).union(feed_df)
        return spark.createDataFrame(combined_df.toArrow(), combined_df.schema)

    actual = to_sorted_rows(warehouse_increment(spark, data_dir, str(tmp_path)))
    stored_tables = Warehouse(spark, str(tmp_path)).star().tables()
    expected = []
    rebuilt = DerivedStarSchema(
        StagingFrames(*map(union_with_feed, STAGING)), dataset.word_model
    )
    for name, df in rebuilt.tables().items():
        assert to_sorted_rows(stored_tables[name]) == to_sorted_rows(df)
        old_totals = figures(dataset.scored_star.tables()[name])
        for year, (count, net) in figures(stored_tables[name]).items():
            old_count, old_net = old_totals.get(year, (0, 0))
            sums = (old_net, net) if CLASS_COLUMN in df.columns else (None, None)
            expected.append((name, year, old_count, count, *sums))
    assert actual == sort_rows(expected)


def test_interrupted_ingestion_resumes_without_duplicates(
    spark, tmp_path, tiny_dir, monkeypatch
):
    dataset = Dataset(spark, tiny_dir)
    warehouse = Warehouse(spark, f"{tmp_path}/tables")
    store_staging(dataset, warehouse.staging)
    warehouse.build_in_one_pass(dataset, dataset.word_model)
    files = {
        "films": '{"id": 4, "release_date": "2021-01-01", "id_imdb": "tt4"}\nmade-up junk',
        "people": "header\nnm9\tEd\t\t\t\t",
    }
    for source, content in files.items():
        (tmp_path / "delivery" / source).mkdir(parents=True)
        (tmp_path / "delivery" / source / "new").write_text(content)
    ingest_args = (
        warehouse.path,
        f"{tmp_path}/delivery",
        dataset.path("model_words"),
        "incremented",
    )
    original_publish = Table._publish

    def fail_on_cast_facts(table, version, commit):
        if table.path.endswith(CAST_FACTS):
            raise OSError("made-up crash")
        original_publish(table, version, commit)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up crash"):
        patch.setattr(Table, "_publish", fail_on_cast_facts)
        ingest_delivery(spark, *ingest_args)
    assert ingest_delivery(spark, *ingest_args) == 0

    for name, df in (
        DerivedStarSchema(warehouse.staging, dataset.word_model).tables().items()
    ):
        assert to_sorted_rows(spark.table(f"incremented.{name}")) == to_sorted_rows(df)
    assert warehouse.star().cast_facts.count() == dataset.star.cast_facts.count() + 3
    assert warehouse.scores().read().count() == dataset.reviews.count()
    quarantined = to_sorted_rows(warehouse.staging.table("films").quarantine())
    assert quarantined == [("films/new", 2, "made-up junk", "bad_json")]
