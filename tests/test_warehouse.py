"""Tests for warehouse jobs: loading, building, resuming, reporting, backfilling and merging."""

import shutil
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from reelmood.dataset import Dataset
from reelmood.definitions import get_query_sql, with_shared_views
from reelmood.errors import MissingModelError, QualityError, RejectedLinesError
from reelmood.operators import queries as analyses
from reelmood.plans import feeds, queries
from reelmood.plans.backfill import backfill, runs_table
from reelmood.plans.build import build_warehouse
from reelmood.plans.loading import load_staging, summarize_load
from reelmood.plans.report import ReportSql, publish_report, report_table
from reelmood.plans.warehouse import ScoreTarget, TextSource, Warehouse
from reelmood.quality import census
from reelmood.quality.comparison import find_missing_target_keys, find_missing_star_keys
from reelmood.quality.queries import check_no_missing_ids
from reelmood.schemas import CAST_FACTS, STAGING, STAR
from reelmood.sources.landing import landed
from reelmood.sources.staging import StagingArea
from reelmood.sources.stored import Table
from tests import brute_force, made_up
from tests.compare import (
    assert_matches_sql,
    sort_rows,
    to_sorted_rows,
    run_sql,
    sql_rows,
)

AS_OF = datetime(2021, 2, 1)


def expected_query_rows(query, data_dir):
    return to_sorted_rows(run_sql(get_query_sql(query), data_dir))


def expected_report(data_dir):
    rankings = {
        "headline": analyses.headline_film,
        "top_films": analyses.top_films,
        "worst_films": analyses.worst_films,
        "top_cast": analyses.top_cast,
    }
    rows = [
        (name, *row)
        for name in rankings
        for row in expected_query_rows(rankings[name], data_dir)
    ]
    for position, point, density in expected_query_rows(
        analyses.sentiment_density, data_dir
    ):
        rows.append(("density", position, None, point, density))
    for position, (year, net) in enumerate(
        expected_query_rows(analyses.year_sentiment, data_dir), 1
    ):
        rows.append(("years", position, str(year), net, None))
    return rows


def unpack_without_spark(data_dir, output_dir):
    """Unpack the archives into feed lines and staging tables, and return the output directory."""
    tables = {
        "feed_lines": brute_force.unpacked_lines(
            brute_force.table(data_dir, "archives")
        )
    }
    made_up.write_tables(output_dir, tables)
    for source, spec in STAGING.items():
        statement = with_shared_views(
            f"SELECT {', '.join(spec.columns)} FROM feed_{source}"
        )
        tables[source] = run_sql(statement, output_dir).to_pylist()
    made_up.write_tables(output_dir, tables)
    shutil.copyfile(
        f"{data_dir}/model_words.parquet", output_dir / "model_words.parquet"
    )
    return str(output_dir)


def list_committed_tables(root_dir):
    return {
        str(path.parent.relative_to(root_dir))
        for path in root_dir.rglob("_commit.json")
    }


def expected_load_summary(data_dir, unpacked_dir):
    for source, key in zip(STAGING, ["id", "id", "tconst", "nconst"], strict=True):
        archives = [
            row
            for row in brute_force.table(data_dir, "archives")
            if row["source"] == source
        ]
        invalid = sum(brute_force.extract_members(row) is None for row in archives)
        rejects_sql = f"""SELECT count(reason)
                      FROM (FROM checked_json UNION ALL BY NAME FROM checked_tsv)
                      WHERE source = '{source}'"""
        counts_sql = (
            f"SELECT count(*), ({rejects_sql}), count(DISTINCT {key}) FROM {source}"
        )
        yield source, len(archives) - invalid, invalid, *sql_rows(
            counts_sql, unpacked_dir
        )[0]


def test_staging_load_accounts_for_every_archive_and_line(on_all_tables, tmp_path):
    for data_dir, result in on_all_tables(queries.staging_load).items():
        expected = expected_load_summary(
            data_dir, unpack_without_spark(data_dir, tmp_path)
        )
        assert to_sorted_rows(result) == sort_rows(expected)


def test_staging_load_is_idempotent_and_quarantines_invalid_input(
    spark, tmp_path, odd_dir
):
    staging = StagingArea(spark, str(tmp_path))
    with landed(Dataset(spark, odd_dir).archives) as landing:
        load_staging(landing, staging)
        first_summary = to_sorted_rows(summarize_load(staging))
        load_staging(landing, staging)
        with pytest.raises(RejectedLinesError):
            load_staging(landing, staging, strict=True)
    assert to_sorted_rows(summarize_load(staging)) == first_summary
    quarantine_counts = staging.quarantined_archives().groupBy("status").count()
    assert to_sorted_rows(quarantine_counts) == [("unreadable", 4), ("unsafe", 5)]
    assert (
        to_sorted_rows(staging.table("films").quarantine().select("line"))
        == [("not json",)] * 2
    )
    assert to_sorted_rows(staging.reviews.select("content")) == [("bad",), ("good �",)]


def test_failed_quality_gate_blocks_report(spark, tmp_path, tiny_dir):
    (tmp_path / "in" / "reviews").mkdir(parents=True)
    orphan_zip = made_up.make_zip(("r.json", '{"id": "orphan", "movie_id": 1}'))
    (tmp_path / "in" / "reviews" / "r.zip").write_bytes(orphan_zip)
    paths = [
        f"{tmp_path}/in",
        f"{tiny_dir}/model_words.parquet",
        f"{tmp_path}/w",
        f"{tmp_path}/r",
    ]

    result = build_warehouse(spark, *paths, AS_OF, run_id="once")
    assert to_sorted_rows(
        result.filter("section <> 'table'").select("label", "value")
    ) == [
        ("cast_in_cast_fact", 0),
        ("reviews_in_film_fact", 1),
    ]
    commits = list_committed_tables(tmp_path)
    with pytest.raises(QualityError, match="orphan"):
        build_warehouse(spark, *paths, AS_OF, strict_gates=True, run_id="once")
    assert list_committed_tables(tmp_path) == commits
    assert not (tmp_path / "r").exists()


def test_build_fails_fast_when_model_is_missing(spark, tmp_path):
    with pytest.raises(MissingModelError):
        build_warehouse(spark, *(f"{tmp_path}/{name}" for name in "abcd"), AS_OF)
    assert not any(tmp_path.iterdir())


def test_created_and_refreshed_tables_match_declared_schemas(spark, tmp_path, tiny_dir):
    warehouse = Warehouse(spark, str(tmp_path))
    for step in (warehouse.create, lambda: warehouse.refresh(Dataset(spark, tiny_dir))):
        step()
        for name, df in warehouse.star().tables().items():
            assert df.dtypes == list(STAR[name].columns.items())
    warehouse.create()
    result = warehouse.sql(
        "SELECT count(*) FROM dim_films WHERE title = :title", title="Alpha"
    )
    assert to_sorted_rows(result) == [(2,)]


def test_restart_reruns_only_interrupted_step(spark, tmp_path, odd_dir, monkeypatch):
    data = Dataset(spark, odd_dir)
    original_publish = Table._publish

    def fail_before_scored_cast_commit(table, version, commit):
        if table.path.endswith(CAST_FACTS) and "classify" in commit.notes["steps"]:
            raise OSError("made-up crash")
        original_publish(table, version, commit)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up crash"):
        patch.setattr(Table, "_publish", fail_before_scored_cast_commit)
        Warehouse(spark, str(tmp_path)).build(data, data.word_model, "night")

    commits = list_committed_tables(tmp_path)
    restarted = Warehouse(spark, str(tmp_path))
    assert restarted.star().cast_facts.filter("review_sentiment_class <> 0").isEmpty()
    restarted.build(data, data.word_model, "night")
    assert list_committed_tables(tmp_path) - commits == {f"{CAST_FACTS}/version-3"}
    assert_matches_sql(
        census.profile_facts_by_year(restarted.star()),
        queries.warehouse_resume,
        odd_dir,
    )

    restarted.classify(data.word_model)
    assert_matches_sql(
        census.profile_facts_by_class(restarted.star()), queries.classify_facts, odd_dir
    )


def test_classify_supports_custom_source_and_target_tables(spark, tmp_path, tiny_dir):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.table("blurbs").replace(
        spark.createDataFrame([(1, "bad")], "n int, body string")
    )
    warehouse.table("moods").replace(
        spark.createDataFrame([(1, 0), (2, 7)], "blurb int, mood int")
    )
    source = TextSource("blurbs", "n", "body")
    target = ScoreTarget("moods", "blurb", "mood")
    warehouse.classify(Dataset(spark, tiny_dir).word_model, source, [target])
    assert to_sorted_rows(warehouse.table("moods").read()) == [(1, -1), (2, 7)]


def test_republishing_overwrites_only_report_with_same_timestamp(
    spark, tmp_path, tiny_dir
):
    star = Dataset(spark, tiny_dir).scored_star
    report_dir = str(tmp_path)
    later = datetime(2021, 2, 2)
    for as_of, scale in [(AS_OF, 2.5), (later, 2.5), (AS_OF, 5)]:
        publish_report(star, report_dir, as_of, scale)
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "1612137600",
        "1612224000",
    ]
    for as_of, score in [(AS_OF, 10.0), (later, 5.0)]:
        report = report_table(spark, report_dir, as_of)
        assert to_sorted_rows(report.read().filter("section = 'headline'"))[0][2:] == (
            "Alpha",
            3.0,
            score,
        )
        assert as_of.date().isoformat() in report.notes["title"]


def test_incremental_backfill_matches_full_backfill(spark, tmp_path, odd_dir):
    data = Dataset(spark, odd_dir)
    runs = runs_table(spark, str(tmp_path))
    jan_2, jan_3 = date(2021, 1, 2), date(2021, 1, 3)
    backfill(data.films, data.reviews, data.word_model, runs, first=jan_3)
    backfill(data.films, data.reviews.limit(0), data.word_model, runs, jan_2, jan_2)
    assert runs.read().filter(F.col("run_date") == jan_2).first()["review_rows"] == 0
    backfill(data.films, data.reviews, data.word_model, runs, jan_2, jan_2)
    assert_matches_sql(runs.read(), queries.daily_backfill, odd_dir)
    assert [path.name for path in tmp_path.glob("version-3/run_date=*")] == [
        "run_date=2021-01-02"
    ]


def test_backfill_carries_totals_forward_on_day_without_new_data(
    spark, tmp_path, tiny_dir
):
    data = Dataset(spark, tiny_dir)
    runs = runs_table(spark, str(tmp_path))
    day = date(2021, 3, 1)
    backfill(data.films, data.reviews, data.word_model, runs, day, day)
    assert to_sorted_rows(runs.read()) == [(day, 4, 8, 7, -1, 1)]


def test_feed_merge_is_idempotent(spark, tmp_path, odd_dir):
    data = Dataset(spark, odd_dir)
    facts = Table(spark, f"{tmp_path}/facts")
    catalogue = Table(spark, f"{tmp_path}/catalogue")
    facts.replace(data.scored_star.film_facts)
    catalogue.replace(feeds.build_film_catalogue(data.films))
    staging = StagingArea(spark, f"{tmp_path}/delivery")
    for source in ("reviews", "films"):
        staging.table(source).load(data.feed_lines.filter(F.col("source") == source))
        assert not staging.table(source).quarantine().isEmpty()
    reviews = staging.table("reviews")
    films = staging.table("films")

    def merge():
        merged = feeds.merge_reviews(
            facts, reviews, data.star.dim_films, data.word_model
        )
        return to_sorted_rows(merged), to_sorted_rows(
            feeds.merge_films(catalogue, films).drop("outcome")
        )

    assert merge() == merge()


def test_score_batches_apply_incrementally_and_tolerate_last_batch_replay(
    spark, tmp_path, odd_dir
):
    data = Dataset(spark, odd_dir)
    facts = Table(spark, str(tmp_path))
    facts.replace(data.star.film_facts)
    reviews = data.reviews.filter("content IS NOT NULL")
    texts = reviews.selectExpr(
        "id AS review_id", "content AS text", "to_date(fetched_at) AS day"
    )
    scores = data.word_model.classify(texts)
    days = [day for (day,) in to_sorted_rows(scores.select("day").distinct())]
    for day in [*days, days[-1]]:
        feeds.apply_score_batches(facts, scores.filter(F.col("day") == day), "day")
    assert_matches_sql(facts.read(), queries.apply_scores, odd_dir)


def test_failed_strict_load_leaves_staging_tables_unchanged(spark, tmp_path):
    staging = StagingArea(spark, f"{tmp_path}/staging")

    def write_archives(film: str, review: str) -> str:
        for source, line in [("films", film), ("reviews", review)]:
            (tmp_path / "in" / source).mkdir(parents=True, exist_ok=True)
            (tmp_path / "in" / source / "a.zip").write_bytes(
                made_up.make_zip(("b.json", line))
            )
        return f"{tmp_path}/in"

    load_staging(write_archives('{"id": 1}', "{}"), staging, strict=True)
    with pytest.raises(
        RejectedLinesError, match=r"a.zip/b.json: 'made-up junk' \(line 2\)"
    ):
        load_staging(
            write_archives('{"id": 2}', "{}\nmade-up junk"), staging, strict=True
        )
    assert to_sorted_rows(staging.films.select("id")) == [(1,)]


def test_report_accepts_custom_aggregate_sql(spark, tmp_path, tiny_dir):
    custom_sql = ReportSql(
        films="SELECT title, count(*) FROM dim_films GROUP BY title",
        years="SELECT year, count(*) FROM dim_dates GROUP BY year",
        cast="SELECT full_name, count(*) FROM dim_cast GROUP BY full_name",
    )
    report = publish_report(
        Dataset(spark, tiny_dir).star, str(tmp_path), AS_OF, 1, custom_sql
    )
    first_rows = {
        row[0]: row[2:] for row in to_sorted_rows(report.filter("position = 1"))
    }
    assert first_rows["worst_films"] == ("Beta", 1, 1.5) and first_rows["top_cast"] == (
        "Ash",
        2,
        2,
    )
    assert first_rows["years"] == ("2019", 1, None)


def test_catalog_reflects_current_scored_tables(on_all_tables):
    views = {
        n: n.removeprefix("fact_").replace("review_sentiments", "facts") for n in STAR
    }
    statement = " UNION ALL ".join(
        f"SELECT '{name}', '{column}', '{dtype}', count(*), count(DISTINCT {column}) FROM {view}"
        for name, view in views.items()
        for column, dtype in STAR[name].columns.items()
    )
    for data_dir, result in on_all_tables(queries.warehouse_catalog).items():
        assert len(result) == 21 and to_sorted_rows(result) == sql_rows(
            statement, data_dir
        )


def test_warehouse_comparison_finds_missing_keys_without_writing(
    spark, tmp_path, tiny_dir
):
    source, target = (
        Warehouse(spark, f"{tmp_path}/{side}") for side in ("source", "target")
    )
    source.refresh(Dataset(spark, tiny_dir))
    target.create()
    commits = list_committed_tables(tmp_path)
    assert find_missing_star_keys(spark, target.path, source.path).isEmpty()
    title_queries = {"titles": ("SELECT title FROM dim_films", "SELECT 'Beta'")}
    missing = to_sorted_rows(
        find_missing_target_keys(spark, source.path, target.path, title_queries)
    )
    assert missing == [("titles", "Alpha", 2), ("titles", "Delta", 1)]
    with pytest.raises(QualityError, match="Alpha"):
        find_missing_target_keys(
            spark, source.path, target.path, title_queries, strict=True
        )
    assert list_committed_tables(tmp_path) == commits
