"""Tests for archive extraction and corpus parsing. The corrupt files are synthetic."""

import csv
import gzip
import hashlib
import io
import random
import zipfile

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.sql import functions as F

from reelmood.errors import MissingLandingError
from reelmood.sources import archives, queries
from reelmood.sources.corpus import (
    filter_valid_records,
    read_labelled_records,
    read_corpus,
    count_skipped,
)
from reelmood.sources.landing import list_archives
from reelmood.sources.members import DamagedArchiveError, open_members
from reelmood.sources.listing import list_files
from tests import brute_force, made_up
from tests.compare import sort_rows, to_sorted_rows
from tests.made_up import make_zip


def read_files_under(root):
    paths = (
        path
        for path in root.rglob("*")
        if path.is_file() and "_drafts" not in path.parts
    )
    return {str(path.relative_to(root)): path.read_bytes() for path in paths}


def run_unpack(spark, tmp_path, content, **list_options):
    (tmp_path / "in" / "films").mkdir(parents=True, exist_ok=True)
    (tmp_path / "in" / "films" / "a.zip").write_bytes(content)
    archives_df = list_archives(spark, str(tmp_path / "in"), **list_options)
    manifest_df = archives.unpack_archives(archives_df, str(tmp_path / "deep" / "out"))
    return to_sorted_rows(
        manifest_df.select("member_name", "status")
    ), read_files_under(tmp_path / "deep")


def read_valid_csv_records(content):
    records = read_labelled_records(io.BytesIO(content), len(content))
    return [
        (record["text"], record["sentiment"])
        for record in records
        if "reason" not in record
    ]


def test_manifest_matches_brute_force(spark, data_dir):
    expected = []
    for download in brute_force.table(data_dir, "archives"):
        members = brute_force.extract_members(download)
        if members is None:
            expected.append((download["archive_id"], None, "unreadable", None, None))
        for name, content in (members or {}).items():
            details = ("ok", len(content), hashlib.sha256(content).hexdigest())
            if brute_force.is_unsafe(name):
                details = ("unsafe", None, None)
            expected.append((download["archive_id"], name, *details))
    assert to_sorted_rows(queries.expand_archives(spark, data_dir)) == sort_rows(
        expected
    )


@pytest.mark.parametrize("bytes_per_task", [1 << 20, 150])
def test_unpack_preserves_member_names_and_blocks_path_traversal(
    spark, tmp_path, bytes_per_task
):
    content = make_zip(
        ("a.json", "old"), ("d/b.gz", "2"), ("../../../x", "3"), ("a.json", "1")
    )
    for _ in range(2):
        manifest, files = run_unpack(
            spark, tmp_path, content, bytes_per_task=bytes_per_task
        )
        assert manifest == [
            ("../../../x", "unsafe"),
            ("a.json", "ok"),
            ("d/b.gz", "ok"),
        ]
        assert files == {"out/films/a.zip/a.json": b"1", "out/films/a.zip/d/b.gz": b"2"}


@pytest.mark.parametrize("bytes_per_task", [1 << 20, 100])
def test_corrupt_member_rejects_entire_archive(spark, tmp_path, bytes_per_task):
    members = [("a", "fine"), ("b", "payload"), ("c", "payload")]
    content = make_zip(*members, method=zipfile.ZIP_STORED).replace(
        b"payload", b"pAyload"
    )
    manifest, files = run_unpack(
        spark, tmp_path, content, bytes_per_task=bytes_per_task
    )
    assert manifest == [(None, "unreadable")]
    assert files == {}


def test_unpack_tasks_are_idempotent_on_retry(spark, tmp_path, monkeypatch):
    def fail_first_attempt(task):
        def wrapper(*args):
            yield from task(*args)
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("made-up loss of an executor")

        return wrapper

    for name in ("_draft_all", "_move_all"):
        monkeypatch.setattr(archives, name, fail_first_attempt(getattr(archives, name)))
    manifest, files = run_unpack(spark, tmp_path, make_zip(("a", "1"), ("b", "2")))
    assert manifest == [("a", "ok"), ("b", "ok")]
    assert files == {"out/films/a.zip/a": b"1", "out/films/a.zip/b": b"2"}


@pytest.mark.parametrize(
    "method", [zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2, zipfile.ZIP_LZMA]
)
def test_corrupt_or_truncated_zip_raises_only_damaged_archive_error(tmp_path, method):
    content = make_zip(("a.json", "text " * 50), ("é", "x"), method=method)
    file = tmp_path / "a.zip"
    for offset in range(len(content)):
        flipped = (
            content[:offset] + bytes([content[offset] ^ 0xFF]) + content[offset + 1 :]
        )
        for corrupted in (flipped, content[:offset], content[offset:]):
            file.write_bytes(corrupted)
            try:
                with open_members(f"file:{file}", file.name) as members:
                    actual = {
                        member.name: b"".join(member.chunks()) for member in members
                    }
            except DamagedArchiveError:
                actual = None
            assert actual == brute_force.extract_members(
                {"file_name": file.name, "content": corrupted}
            )


def test_storage_error_is_not_reported_as_corruption(tmp_path):
    with pytest.raises(FileNotFoundError), open_members(
        f"file:{tmp_path}/gone.zip", "gone.zip"
    ):
        pass


def test_missing_landing_directory_raises(spark, tmp_path):
    with pytest.raises(MissingLandingError):
        list_archives(spark, str(tmp_path / "misspelt"))


def test_list_archives_ignores_marker_and_unrelated_files(spark, tmp_path):
    (tmp_path / "films").mkdir()
    for name in ("README", "films/_SUCCESS", "films/.a.zip.crc", "films/a.zip"):
        (tmp_path / name).touch()
    archives_df = list_archives(spark, str(tmp_path)).select("source", "archive")
    assert to_sorted_rows(archives_df) == [("films", "a.zip")]


@given(
    st.lists(st.tuples(st.text('a ,"\\\r\n\0é'), st.integers(0, 1))),
    st.sampled_from(["\n", "\r\n"]),
)
def test_csv_records_round_trip(rows, line_ending):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_ending).writerows(
        [("text", "sentiment"), *rows]
    )
    actual = read_valid_csv_records(buffer.getvalue().encode())
    assert actual == [(text or None, label) for text, label in rows]


@pytest.mark.parametrize(
    ("content", "expected"),
    [
        (b"", []),
        (b'sentiment,text\n1,a\n0,"open', [("a", 1)]),
        (b'text,sentiment\na,"1', []),
        (b'text,sentiment\n5" tall,"0"\na\rb,1', [('5" tall', 0), ("a\rb", 1)]),
        (
            b"text,sentiment\na, 1\nb,1.0\n\nc,01\n" + b"x" * 200_000 + b",1",
            [("x" * 200_000, 1)],
        ),
    ],
    ids=[
        "empty",
        "by name",
        "open label",
        "loose quote and return",
        "bad labels and long text",
    ],
)
def test_csv_edge_cases(content, expected):
    assert read_valid_csv_records(content) == expected


def test_only_malformed_csv_records_are_dropped(spark, odd_dir):
    actual = to_sorted_rows(queries.read_labelled_csv(spark, odd_dir))
    assert actual == [(10, None, 0), (10, 'bad, "very"\nbad', 1), (10, "good", 0)]


def test_supplied_corpus_matches_stdlib_csv_reader(spark, small_dir):
    expected = []
    for download in brute_force.table(small_dir, "archives"):
        content = (brute_force.extract_members(download) or {}).get("train.csv", b"")
        for record in csv.reader(io.StringIO(content.decode(), newline="")):
            if record[1:] in (["0"], ["1"]):
                expected.append(
                    (download["archive_id"], record[0] or None, int(record[1]))
                )
    assert to_sorted_rows(queries.read_labelled_csv(spark, small_dir)) == sort_rows(
        expected
    )


def test_long_member_name_is_preserved_unless_filesystem_rejects_it(spark, tmp_path):
    valid_name = "/".join(["d" * 200] * 4)
    too_long = "e" * 300
    _, files = run_unpack(
        spark,
        tmp_path,
        make_zip((valid_name, "1"), (too_long, "2"), (f"{too_long}f/g", "3")),
    )
    assert files.pop(f"out/films/a.zip/{valid_name}") == b"1"
    assert sorted(files.values()) == [b"2", b"3"]


def test_long_archive_name_is_preserved_in_manifest(spark, tmp_path):
    name = "n" * 300
    films = "films", f"{name}.zip", make_zip(("a", "1"))
    people = "people", f"{name}.gz", gzip.compress(b"2")
    input_dir = made_up.write_tables(
        tmp_path, {"archives": made_up.make_downloads(films, people)}
    )
    manifest = to_sorted_rows(
        queries.expand_archives(spark, input_dir, f"{tmp_path}/out")
    )
    assert [row[1:4] for row in manifest] == [("a", "ok", 1), (name, "ok", 1)]
    assert sorted(read_files_under(tmp_path / "out").values()) == [b"1", b"2"]


def test_source_subdirectories_are_listed_in_parallel(spark, tmp_path):
    for i in range(40):
        (tmp_path / str(i)).mkdir()
        (tmp_path / str(i) / "a.zip").touch()
    files_df = list_files(spark, [f"file:{tmp_path}"])
    assert files_df.count() == 40
    assert files_df.select(F.input_file_name()).distinct().count() > 1


@pytest.mark.parametrize("bytes_per_task", [23, 170])
def test_parallel_csv_read_matches_single_task_read(spark, tmp_path, bytes_per_task):
    rng = random.Random(bytes_per_task)
    fragments = [
        '"a\n,1\n",0\n',
        '"\n""\n",1\n',
        '5" tall,0\n',
        '"\n',
        ",1\n",
        f'"{"x" * 30}\n",0\n',
    ]
    content = "\ufefftext,sentiment\n" + "".join(
        rng.choices(fragments, k=2 * bytes_per_task)
    )
    (tmp_path / "training").mkdir()
    (tmp_path / "training" / "a.zip").write_bytes(make_zip(("train.csv", content)))

    single_task_df = read_corpus(spark, str(tmp_path))
    parallel_df = read_corpus(spark, str(tmp_path), bytes_per_task=bytes_per_task)
    actual = to_sorted_rows(parallel_df.withColumn("task", F.spark_partition_id()))
    assert [row[:-1] for row in actual] == to_sorted_rows(single_task_df)
    assert len({row[-1] for row in actual}) > 4


def test_read_corpus_reports_skip_reasons(spark, tmp_path):
    contents = [
        make_zip(("train.csv", 'Text,Sentiment\nfine,0\nx,2\nx\n"open,1\n')),
        make_zip(("train.csv", "body,label\nlost,0\n")),
        make_zip(("test.csv", "text,sentiment\n")),
        b"made-up junk",
    ]
    (tmp_path / "training").mkdir()
    for i, content in enumerate(contents):
        (tmp_path / "training" / f"{i}.zip").write_bytes(content)
    corpus_df = read_corpus(spark, str(tmp_path))
    assert to_sorted_rows(filter_valid_records(corpus_df).select("text")) == [("fine",)]
    reasons = [
        "bad_label",
        "field_count",
        "open_quote",
        "bad_header",
        "no_member",
        "unreadable",
    ]
    assert count_skipped(corpus_df) == dict.fromkeys(reasons, 1)
