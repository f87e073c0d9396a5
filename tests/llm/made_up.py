"""Small synthetic corpora for tests."""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Doc = tuple[int | None, str | None]

_FIELDS = [
    ("doc_id", pa.int64()),
    *((name, pa.string()) for name in ("text", "source", "lang")),
]

# Column names the operators use internally, plus one that needs quoting.
INTERNAL_COLUMN_NAMES = [
    "row_key",
    "block",
    "dropped",
    "blob",
    "weight",
    "_cell",
    "_given_0",
    "a.b",
]


def generate_text(seed: int, n_words: int) -> str:
    """Generate seeded random words, so that texts with different seeds share no passages."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices("abcdefghé", k=rng.randint(3, 8))) for _ in range(n_words)
    )
    return " ".join(words)


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    words, rng = text.split(" "), random.Random(seed)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def make_edge_case_docs() -> list[Doc]:
    """Build documents that cover edge cases.

    Includes nulls, blanks, duplicate rows and IDs, unusual whitespace, periodic text and a
    very long text.
    """
    passage = generate_text(1, 70)
    page = generate_text(2, 120)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (4, "One"),
        (5, "one\n"),
        (6, "É x\x1cy \U0001f600 \x00"),
        (7, f"{generate_text(3, 30)} {passage}\n{generate_text(4, 9)}"),
        (-8, f"  {passage}\t\t{generate_text(5, 40)} "),
        (9, passage.replace(" ", "\n ")),
        (10, page),
        (10, page),
        (11, page.upper().replace("É", "é")),
        (12, apply_random_edits(page, 1, 1)),
        (13, generate_text(6, 60)),
        (13, generate_text(7, 60)),
        (None, page),
        (None, None),
        (14, "a" * 700),
        (15, "ab cd " * 200),
        (16, f"{generate_text(8, 40_000)} {passage}"),
        (17, "é" + "\U0001f600" * 49 + "xyzé"),
        (18, "ũ" + "\U0001f600" * 49 + "xyzè"),
        (2**62, f"# {generate_text(9, 45)} | <b> {generate_text(9, 45)}"),
    ]


def make_duplicate_heavy_docs() -> list[Doc]:
    """Return short documents from `make_edge_case_docs` plus many exact duplicate rows.

    Some of the duplicates share a passage with the edge-case documents.
    """
    duplicate_docs = [
        (-20, f"{generate_text(3, 30)} {generate_text(10, 50)}"),
        (20, generate_text(2, 80)),
        (None, generate_text(11, 60)),
    ]
    return make_edge_case_docs()[:17] + [*duplicate_docs, (None, None)] * 40


def make_docs_df(
    spark: SparkSession, rows: list[tuple], n_columns: int = 2
) -> DataFrame:
    """Build a DataFrame from (`doc_id`, `text`) tuples with optional `source` and `lang` fields."""
    schema = pa.schema(_FIELDS[: len(rows[0]) if rows else n_columns])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema)).coalesce(2)


def with_conflicting_columns(docs_df: DataFrame, *output_columns: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal columns and `output_columns`."""
    return docs_df.select(
        "*",
        *(
            F.lit("mine").alias(name)
            for name in (*INTERNAL_COLUMN_NAMES, *output_columns)
        ),
    )


def assert_conflicting_columns_preserved(rows: list) -> None:
    assert {row[name] for row in rows for name in INTERNAL_COLUMN_NAMES} == {"mine"}
