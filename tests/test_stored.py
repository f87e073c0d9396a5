from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from reelmood.errors import MissingTableError, ReelmoodError
from reelmood.runtime import (
    run_concurrently,
    materialize,
    scratch_folder,
    get_shared_folder,
    tidy_run,
)
from reelmood.sources.files import HadoopFileSystem
from reelmood.sources.stored import KeyedTable, Table
from tests.compare import to_sorted_rows


def test_self_overwrite_preserves_existing_reader_snapshot(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    snapshot_df = table.replace(spark.range(2), {"step": 1})
    table.replace(table.read().select((F.col("id") + 10).alias("id")))
    assert to_sorted_rows(table.read()) == [(10,), (11,)]
    assert to_sorted_rows(snapshot_df) == [(0,), (1,)]
    assert table.notes == {}


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.append(spark.range(1), {"first": True})
    failing_df = spark.range(9).filter(
        F.assert_true(F.col("id") < 8, "made-up failure").isNull()
    )
    with pytest.raises(Exception, match="made-up failure"):
        table.append(failing_df)
    table.append(spark.range(5, 6), {"second": True})
    assert to_sorted_rows(table.read()) == [(0,), (5,)]
    assert table.notes == {"first": True, "second": True}


def test_append_rejects_schema_mismatch(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.append(spark.range(1))
    with pytest.raises(TypeError):
        table.append(spark.range(1).select(F.col("id").cast("string")))
    assert to_sorted_rows(table.read()) == [(0,)]


def test_table_does_not_exist_until_committed(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "version-1"))
    table = Table(spark, str(tmp_path))
    assert not table.exists()
    with pytest.raises(MissingTableError):
        table.read()


def test_upsert_keeps_latest_row_per_key_across_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], max_parts=2)
    expected = {}
    for i, updates in enumerate([{"a": 1, None: 2}, {"a": None}, {"b": 3}, {None: 4}]):
        table.upsert(
            spark.createDataFrame(updates.items(), "key string, value int"), {"n": i}
        )
        expected |= updates
        assert dict(to_sorted_rows(table.read())) == expected
        assert table.read().count() == len(expected)
        assert table.notes == {"n": i}


def test_writer_deletes_only_its_own_superseded_versions(spark, tmp_path):
    Table(spark, str(tmp_path)).replace(spark.range(1))
    table = Table(spark, str(tmp_path))
    for size in (2, 3, 4):
        table.replace(spark.range(size))
    table.discard_own_superseded(keep_writes=2)
    assert [folder[-1] for folder in table.superseded_folders()] == ["1", "3"]
    assert table.read().count() == 4


def test_scratch_folder_is_under_shared_folder_and_deleted_on_exit(spark):
    with scratch_folder(spark, "test") as folder:
        assert folder.startswith(get_shared_folder(spark))
        spark.range(1).write.parquet(f"{folder}/rows")
    assert not HadoopFileSystem(spark, folder).exists(folder)


def test_preexisting_folder_cannot_be_deleted(spark, tmp_path):
    fs = HadoopFileSystem(spark, str(tmp_path))
    with pytest.raises(FileExistsError):
        fs.claim_folder(str(tmp_path))
    with pytest.raises(PermissionError):
        fs.release_folder(str(tmp_path))
    assert tmp_path.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ReelmoodError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///work/"}, sparkContext=context
    )
    assert get_shared_folder(session) == "hdfs:///work"


def test_direct_parquet_read_fails_instead_of_mixing_versions(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(spark.range(2))
    table.replace(spark.range(2))
    with pytest.raises(AnalysisException):
        spark.read.parquet(str(tmp_path))


def test_other_session_reads_latest_version_of_registered_table(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    other_session = spark.newSession()
    for write, size, total in [
        (table.replace, 3, 3),
        (table.append, 2, 5),
        (table.replace, 0, 0),
    ]:
        write(spark.range(size))
        table.register("numbers")
        assert to_sorted_rows(other_session.sql("SELECT count(id) FROM numbers")) == [
            (total,)
        ]


def test_compaction_merges_small_appends_without_rewriting_large_part(spark, tmp_path):
    table = Table(spark, str(tmp_path), max_parts=3)
    table.append(spark.range(100_000))
    for i in range(5):
        table.append(spark.range(i, i + 1, 1, 1))
    folders = {file.split("/")[-2] for file in table.read().inputFiles()}
    assert "version-1" in folders and len(folders) == 3
    assert table.read().count() == 100_005


def test_temporary_files_are_deleted_after_run(spark):
    with tidy_run(spark):
        (df,) = run_concurrently(spark, [lambda: materialize(spark.range(3))])
        file = df.inputFiles()[0]
        assert HadoopFileSystem(spark, file).exists(file)
    assert not HadoopFileSystem(spark, file).exists(file)
