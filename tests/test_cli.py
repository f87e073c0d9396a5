"""End-to-end tests for the CLI commands, in typical workflow order."""

from reelmood.catalog import all_queries
from reelmood.cli import main
from reelmood.models.store import load_model
from reelmood.sources.inputs import InputTables
from reelmood.sources.landing import land_downloads
from tests.compare import to_sorted_rows


def test_train_build_check_and_query(spark, tmp_path, odd_dir, capsys):
    landing, model, warehouse, reports = (
        f"--{name}={tmp_path}/{name}"
        for name in ("landing", "model", "warehouse", "reports")
    )
    land_downloads(InputTables(spark, odd_dir).archives, f"{tmp_path}/landing")
    build_args = ["build", landing, model, warehouse, reports, "--as-of=2021-02-01"]

    assert main(build_args) == 1
    assert "no saved model" in capsys.readouterr().err
    assert main(["train", landing, model, "--max-length=30"]) == 0
    assert main([*build_args, "--one-pass"]) == 0
    assert main(["report", warehouse, reports, "--as-of=2021-02-02"]) == 0
    assert len(list((tmp_path / "reports").iterdir())) == 2
    assert main(["accept", warehouse, "--strict"]) == 1
    assert "count_films" in capsys.readouterr().err

    titles_sql = "SELECT DISTINCT title FROM dim_films"
    assert main(["check-ids", warehouse, titles_sql, "SELECT 'One'"]) == 1
    assert "misses 1 ids: ['Two']" in capsys.readouterr().err
    assert main(["sql", warehouse, titles_sql, f"--output={tmp_path}/out"]) == 0
    assert to_sorted_rows(spark.read.parquet(f"{tmp_path}/out")) == [("One",), ("Two",)]


def test_lists_and_runs_builtin_queries(spark, tiny_dir, capsys):
    assert main(["list"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(all_queries())
    assert main(["query", "headline_film", f"--data={tiny_dir}"]) == 0
    assert "Alpha" in capsys.readouterr().out


def test_stream_rerun_is_idempotent(spark, tmp_path, tiny_dir):
    stream_args = [
        "stream",
        "stream_film_facts",
        f"--data={tiny_dir}",
        f"--folder={tmp_path}/work",
    ]
    for output in ("first", "second"):
        assert main([*stream_args, f"--output={tmp_path}/{output}"]) == 0
        assert spark.read.parquet(f"{tmp_path}/{output}").count() == 7


def test_backfill(spark, tmp_path, tiny_dir, capsys):
    path_args = [f"--data={tiny_dir}", f"--model={tiny_dir}/model_words.parquet"]
    assert main(["backfill", *path_args, f"--warehouse={tmp_path}"]) == 0
    assert "2021-01-02" in capsys.readouterr().out


def test_train_passes_hyperparameters_to_network(spark, tmp_path, odd_dir, capsys):
    land_downloads(InputTables(spark, odd_dir).archives, f"{tmp_path}/landing")
    train_args = [
        "train",
        f"--landing={tmp_path}/landing",
        f"--model={tmp_path}/model",
        "--units=3",
    ]
    assert main(train_args) == 1
    assert "do not apply here: units" in capsys.readouterr().err
    extra_args = [
        "--dimensions=5",
        "--epochs=1",
        "--batch-size=2",
        "--replicas=2",
        "--learning-rate=0.1",
    ]
    assert main([*train_args, "--kind=recurrent", *extra_args]) == 0
    assert load_model(spark, f"{tmp_path}/model").network.kernel.shape == (5, 4 * 3)
