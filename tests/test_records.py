"""Tests for parsing and loading raw lines. The malformed lines are synthetic."""

import gzip
from datetime import date, datetime
from decimal import Decimal

import pytest

from reelmood.errors import RejectedLinesError
from reelmood.schemas import STAGING, SourceSpec
from reelmood.sources import profiling, queries, records
from reelmood.sources.inputs import InputTables
from reelmood.sources.lines import read_lines
from reelmood.sources.staging import StagingTable
from tests import made_up
from tests.compare import assert_rows_equal, to_sorted_rows, sql_rows

FILMS = STAGING["films"]
PEOPLE = STAGING["people"]

VALID_FILMS = {
    "{}": {},
    ' {"id": -0}\r': {"id": 0},
    '{"error": {"code": 429}, "ID": 1, "_end": 3}': {},
    '{"id": 9223372036854775807, "adult": true}': {"id": 2**63 - 1, "adult": True},
    '{"id": "x", "id": 2, "title": "a", "title": null}': {"id": 2},
    '{"title": 12, "overview": {"a": [true]}}': {
        "title": "12",
        "overview": '{"a":[true]}',
    },
    '{"title": "\\ud83c\\udfac \\"\\n"}': {"title": '🎬 "\n'},
    '{"genre_ids": [18, 35]}': {"genre_ids": "[18,35]"},
    '{"release_date": ""}': {},
    '{"release_date": "2018-11-04"}': {"release_date": datetime(2018, 11, 4)},
    '{"popularity": -9999.9999994}': {"popularity": Decimal("-9999.999999")},
    '{"popularity": 0.0000005, "vote_average": 7}': {
        "popularity": Decimal("0.000001"),
        "vote_average": Decimal(7),
    },
    '{"popularity": 1.5e2}': {"popularity": Decimal(150)},
    '{"title": 12345678901234567890.123456789}': {
        "title": "12345678901234567890.123456789"
    },
    '{"title": 1e999, "overview": -0, "id": 3}': {
        "title": "1e999",
        "overview": "-0",
        "id": 3,
    },
    '{"genre_ids": [1.50, {"a 2.0": 2E-3}], "title": "\\"2.50\\" 7"}': {
        "genre_ids": '[1.50,{"a 2.0":2E-3}]',
        "title": '"2.50" 7',
    },
}
BAD_JSON = [
    "\t",
    "null",
    "12",
    '[{"id": 1}]',
    '{"id": 1} x',
    '{"id": 1}]',
    '{"id": 1},{"_end": "0"}]',
    '{"id": 1}{"id": 2}',
    '{"id": 1,}',
    "{'id': 1}",
    '{"id": 01}',
    '{"popularity": NaN}',
    '{"title": "cut off',
    '{"title": "raw\ttab"}',
    '{"unknown": [1,',
    '{"id": [1,}]}',
    '{"title": {1}, "id": 1}',
]
BAD_VALUES = [
    '{"id": "1"}',
    '{"id": ""}',
    '{"id": 1.0}',
    '{"id": 1e2}',
    '{"id": true}',
    '{"id": [1]}',
    '{"id": {"a": 1, "a": 2}}',
    '{"id": 9223372036854775808}',
    '{"id": 2, "id": "x"}',
    '{"video": "false"}',
    '{"video": 0}',
    '{"popularity": "1.5"}',
    '{"popularity": true}',
    '{"popularity": [1]}',
    '{"popularity": 9999.9999995}',
    '{"popularity": 1e999}',
    '{"release_date": "2021-02-30"}',
    '{"release_date": "2021-2-3"}',
    '{"release_date": "2021-02-03\\n"}',
    '{"release_date": "2021-02-03 10:00"}',
    '{"release_date": " "}',
    '{"release_date": 20210203}',
]


def make_lines_df(spark, lines, source="films"):
    rows = [(source, "file", line_no, line) for line_no, line in enumerate(lines, 1)]
    return spark.createDataFrame(
        rows, "source string, file_name string, line_no long, line string"
    )


def test_json_fields_are_typed_and_matched_by_exact_name(spark):
    parsed_df = records.parse_lines(make_lines_df(spark, VALID_FILMS), FILMS)
    actual = {
        row.pop("line"): {
            name: value for name, value in row.items() if value is not None
        }
        for row in records.accepted(parsed_df, FILMS, "line").toArrow().to_pylist()
    }
    assert actual == VALID_FILMS


@pytest.mark.parametrize(
    ("texts", "reason"), [(BAD_JSON, "bad_json"), (BAD_VALUES, "bad_value")]
)
def test_invalid_json_lines_are_rejected_with_reason(spark, texts, reason):
    rejected_df = records.rejected(
        records.parse_lines(make_lines_df(spark, [*texts, "", "  "]), FILMS)
    )
    assert {row.line: row.reason for row in rejected_df.collect()} == dict.fromkeys(
        texts, reason
    )


@pytest.mark.parametrize("source", STAGING)
def test_loaded_records_match_reference_sql(spark, tmp_path, data_dir, source):
    table = StagingTable(spark, str(tmp_path), STAGING[source])
    table.load(InputTables(spark, data_dir).feed_lines.filter(f"source = '{source}'"))
    expected = sql_rows(
        f"SELECT {', '.join(STAGING[source].columns)} FROM feed_{source}", data_dir
    )
    assert_rows_equal(to_sorted_rows(table.rows()), expected)


def test_tsv_load_skips_only_first_line_of_each_file(spark, tmp_path):
    folder = tmp_path / "files"
    header = "a\tb\tc\td\te\tf"
    folder.mkdir()
    edge_case_line = 'n1\t"Ash\t\\N\t\t x \t\r'
    (folder / "1.tsv.gz").write_bytes(
        gzip.compress(f"{header}\n{edge_case_line}\n".encode())
    )
    (folder / "2.tsv").write_bytes(f"{header}\n{header}\n\t\t\t\t\t\n\t\n".encode())
    (folder / "3.tsv").write_bytes(b"\nn\xff\t1\t2\t3\t4\t5")
    table = StagingTable(spark, str(tmp_path / "table"), PEOPLE)
    table.load_files(str(folder))
    assert to_sorted_rows(table.rows()) == [
        (None,) * 6,
        tuple("abcdef"),
        ("n1", '"Ash', None, None, " x ", "\r"),
        ("n�", *"12345"),
    ]
    assert to_sorted_rows(table.quarantine()) == [("2.tsv", 4, "\t", "field_count")]


def test_split_file_skips_header_once_and_preserves_line_numbers(spark, tmp_path):
    file = tmp_path / "people.tsv"
    file.write_text("".join(f"{line_no}\t\t\t\t\t\n" for line_no in range(1, 1001)))
    table = StagingTable(spark, str(tmp_path / "table"), PEOPLE)
    table.load(read_lines(spark, str(file), bytes_per_task=1000))
    actual = sorted(
        (int(row.nconst), row.line_no) for row in table.rows("line_no").collect()
    )
    assert actual == [(line_no, line_no) for line_no in range(2, 1001)]


def test_byte_order_mark_is_rejected_on_any_line(spark, tmp_path):
    texts = {
        1: '\ufeff{"id": "a"}',
        2: '{"id": "b"}',
        4: '\ufeff{"id": "c"}',
        20_000: "\ufeff{}",
    }
    metadata = {
        "file_name": "reviews/a",
        "source": "reviews",
        "landed_at": datetime(2021, 2, 1),
    }
    lines = [
        metadata | {"line_no": line_no, "line": text} for line_no, text in texts.items()
    ]
    folder = made_up.write_tables(tmp_path, {"feed_lines": lines})
    table_path = f"{tmp_path}/table"

    assert to_sorted_rows(
        queries.load_reviews_json(spark, folder, table_path).select("id")
    ) == [("b",)]
    rejects = [
        ("reviews/a", line_no, texts[line_no], "bad_json") for line_no in (1, 4, 20_000)
    ]
    assert (
        to_sorted_rows(StagingTable(spark, table_path, STAGING["reviews"]).quarantine())
        == rejects
    )
    assert to_sorted_rows(queries.load_rejects(spark, folder).drop("source")) == rejects


def test_load_overwrites_table_unless_strict_validation_fails(spark, tmp_path):
    table = StagingTable(spark, str(tmp_path), FILMS)
    table.load(make_lines_df(spark, ['{"id": 1}', "junk"]))
    table.load(make_lines_df(spark, ['{"id": 2}']), strict=True)
    with pytest.raises(RejectedLinesError, match="bad_json in file: 'junk'"):
        table.load(make_lines_df(spark, ['{"id": 3}', "junk"]), strict=True)
    assert to_sorted_rows(table.rows().select("id")) == [(2,)]
    assert table.quarantine().isEmpty()


@pytest.mark.parametrize(
    ("file_format", "lines"),
    [
        ("json", ['{"n": 1, "share": 0.5, "day": "2020-01-02"}', '{"n": 2147483648}']),
        ("tsv", ["header", "1\t0.5\t2020-01-02", "2147483648\t\t"]),
    ],
)
def test_load_supports_custom_source_spec(spark, tmp_path, file_format, lines):
    spec = SourceSpec(
        {"n": "int", "share": "double", "day": "date"}, file_format=file_format
    )
    table = StagingTable(spark, str(tmp_path), spec)
    table.load(make_lines_df(spark, lines))
    assert to_sorted_rows(table.rows()) == [(1, 0.5, date(2020, 1, 2))]
    assert to_sorted_rows(table.quarantine().select("line", "reason")) == [
        (lines[-1], "bad_value")
    ]


def test_files_can_be_previewed_without_a_schema(spark, tmp_path):
    (tmp_path / "p.tsv.gz").write_bytes(
        gzip.compress(b"key\tName\nshort\n1\tAsh\n2\tBo\n")
    )
    actual = to_sorted_rows(
        profiling.preview_files(spark, str(tmp_path), "people", records=1)
    )
    assert actual == [("people", 1, "p.tsv.gz", 3, ["Name", "key"], "1\tAsh")]


def test_schema_inference_uses_literal_syntax_and_last_duplicate_key(spark):
    lines = [
        '{"big": 99999999999999999999999999999999999999999, "whole": 1.0}',
        '{"twice": 1, "twice": "1"}',
        '{"big": -1, "whole": 1, "power": 1e2, "text": "true", "none": 1, "none": null}',
        '{"text": "[1]", "mixed": [], "nested": {"a": 1, "a": 2}}',
        '{"mixed": {}, "_end": "x"}',
    ]
    assert to_sorted_rows(
        profiling.infer_fields(make_lines_df(spark, lines)).drop("source")
    ) == [
        ("_end", "string", 1, 0),
        ("big", "integer", 2, 0),
        ("mixed", "mixed", 2, 0),
        ("nested", "object", 1, 0),
        ("none", "null", 1, 1),
        ("power", "number", 1, 0),
        ("text", "string", 2, 0),
        ("twice", "string", 1, 0),
        ("whole", "number", 2, 0),
    ]
