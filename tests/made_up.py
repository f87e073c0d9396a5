"""Small input tables for tests. All films, people, reviews and corrupt files are synthetic."""

from __future__ import annotations

import gzip
import io
import json
import random
import warnings
import zipfile
from collections.abc import Collection
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from reelmood.sources.inputs import INPUT_SCHEMAS

Rows = list[dict]

WEIGHTS = {
    "<oov>": 0,
    "good": 900,
    "bad": -800,
    "it's": 5,
    "café": 300,
    "dull": -100,
    "the": 0,
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,6)": pa.decimal128(10, 6),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    "?!",
    "good",
    "bad",
    "Bad, BAD; good",
    "It's GOOD,really<br />good!",
    "dull\tdull\nCAFÉ",
    "bad\rgood bad good 🎬 dull",
    "<oov> the dull",
    "bad " * 40 + "good " * 30,
    "good " * 600 + "the " * 499 + "dull",
    "x" * 40_001 + " bad",
]


def make_arrow_table(name: str, rows: Rows) -> pa.Table:
    columns = (column.split(" ") for column in INPUT_SCHEMAS[name].split(", "))
    return pa.Table.from_pylist(
        rows, pa.schema({c: _ARROW_TYPES[dtype] for c, dtype in columns})
    )


def write_tables(
    data_dir: Path, tables: dict[str, Rows], skip: Collection[str] = ()
) -> str:
    """Write the input tables and a small model as Parquet. Tables not provided are empty."""
    for name in INPUT_SCHEMAS.keys() - skip:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )

    rng = np.random.default_rng(1)
    embedding_dim, units = 4, 3

    def random_floats(*shape: int) -> pa.Array:
        dtype = pa.float32()
        for _ in shape[1:]:
            dtype = pa.list_(dtype)
        return pa.array(rng.normal(size=shape).tolist(), dtype)

    words = {
        "word": list(WEIGHTS),
        "token_id": range(1, len(WEIGHTS) + 1),
        "weight": pa.array(WEIGHTS.values(), pa.int32()),
        "embedding": random_floats(len(WEIGHTS), embedding_dim),
    }
    layers = {
        "kernel": random_floats(1, embedding_dim, 4 * units),
        "recurrent_kernel": random_floats(1, units, 4 * units),
        "bias": random_floats(1, 4 * units),
        "dense_kernel": random_floats(1, units, 2),
        "dense_bias": random_floats(1, 2),
    }
    pq.write_table(pa.table(words), data_dir / "model_words.parquet")
    pq.write_table(pa.table(layers), data_dir / "model_network.parquet")
    return str(data_dir)


def make_zip(
    *members: tuple[str, bytes | str], method: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with warnings.catch_warnings(), zipfile.ZipFile(buffer, "w", method) as archive:
        warnings.simplefilter("ignore")
        for name, content in members:
            archive.writestr(name, content)
    return buffer.getvalue()


def make_downloads(*files: tuple[str, str, bytes | None]) -> Rows:
    """Build `archives` rows from (source, file name, content), with `landed_at` around 07:00."""
    delay_secs = [0, 1e-6, -1, 1.9, 200_000]
    return [
        {
            "archive_id": i - 1,
            "source": source,
            "file_name": name,
            "due_date": date(2021, 1, 1 + i % 3),
            "landed_at": datetime(2021, 1, 1 + i % 3, 7)
            + timedelta(0, delay_secs[i % 5]),
            "content": content,
        }
        for i, (source, name, content) in enumerate(files)
    ]


def make_tiny_tables() -> dict[str, Rows]:
    """Build tables with a duplicate title, null release date, null IMDb ID and unmatched actor."""
    metadata = {"fetched_at": datetime(2021, 1, 1, 12)}
    films = [
        (1, "Alpha", datetime(2019, 3, 1), "tt1"),
        (2, "Beta", datetime(2019, 3, 1), "tt2"),
        (3, "Alpha", datetime(2020, 7, 15), "tt3"),
        (4, "Gamma", None, "tt4"),
        (5, "Delta", datetime(2020, 1, 2), None),
    ]
    reviews = [(1, "good")] * 2 + [(2, "bad")] * 4 + [(3, "good"), (4, "good")]
    credits = [
        ("tt1", "nm1", "actor"),
        ("tt1", "nm2", "actress"),
        ("tt1", "nm9", "actor"),
        ("tt2", "nm3", "actor"),
        ("tt2", "nm4", "director"),
        ("tt3", "nm1", "actor"),
        ("tt4", "nm2", "actress"),
    ]
    people = [("nm1", "Ash"), ("nm2", "Bo"), ("nm3", "Cy"), ("nm4", "Di")]
    review_rows = [(f"r{i}", *review) for i, review in enumerate(reviews, 1)]
    return {
        "films": [
            row | metadata
            for row in _rows_to_dicts("id title release_date id_imdb", films)
        ],
        "reviews": [
            row | metadata for row in _rows_to_dicts("id movie_id content", review_rows)
        ],
        "credits": _rows_to_dicts("tconst nconst category", credits),
        "people": _rows_to_dicts("nconst primaryname", people),
    }


def make_edge_case_tables(seed: int = 0) -> dict[str, Rows]:
    """Sample rows from small sets of edge-case values to produce many duplicate keys and ties."""
    rng = random.Random(seed)

    def sample_rows(count: int, **choices: list) -> Rows:
        sampled = [
            {name: rng.choice(choices[name]) for name in choices} for _ in range(count)
        ]
        return sampled + sampled[: count // 6]

    film_ids = [None, -3, 2**40, *range(5, 21)]
    title_keys = [None, "", *(f"tt{n}" for n in range(14))]
    person_keys = [None, "n" * 33, *(f"nm{n}" for n in range(14))]
    review_ids = [None, None, "", "R1", "é" * 17, *(f"r{n}" for n in range(45))]
    names = [None, "", "Ann", "ann", "Ann ", "Ａ", "🎬", "ß" * 129, *"BCDEFGH"]
    # DST gap: 2018-11-04 starts at 01:00 in the test session's time zone.
    dates = [
        None,
        *(datetime(*day) for day in [(1999, 12, 31), (2000, 1, 1), (2018, 11, 4)]),
    ]
    dates += [datetime(2018, 11, 5), datetime(2020, 2, 29), datetime(2021, 1, 1)]
    midnights = [datetime(2021, 1, day) for day in (2, 3, 9)]
    times = [
        midnight - timedelta(microseconds=n) for midnight in midnights for n in (0, 1)
    ]
    genres = [
        None,
        "[]",
        "[1,2]",
        "[2, 2,-7]",
        '[1,"2"]',
        "[1.0]",
        "[3] x",
        "[null]",
        "4",
        "[[5]]",
    ]
    genres += ["[6,,7]", "[08]", " [ 9 ] "]
    categories = ["actor"] * 4 + ["actress"] * 4 + ["Actor", "actress ", "writer", None]
    corpus = sample_rows(40, text=EDGE_CASE_TEXTS, sentiment=[0, 0, 1, 1, 2, None])
    return {
        "films": sample_rows(
            30,
            id=film_ids,
            title=names,
            release_date=dates,
            id_imdb=title_keys,
            genre_ids=genres,
            vote_average=[None, Decimal(0), Decimal("7.333333"), Decimal("9.1")],
            fetched_at=times,
        ),
        "reviews": sample_rows(
            90,
            id=review_ids,
            movie_id=[*film_ids, 99],
            content=EDGE_CASE_TEXTS,
            fetched_at=times,
        ),
        "credits": sample_rows(
            70, tconst=[*title_keys, "tt99"], nconst=person_keys, category=categories
        ),
        "people": sample_rows(20, nconst=person_keys, primaryname=names),
        "labelled_reviews": [
            row | {"row_id": 60 - 3 * n} for n, row in enumerate(corpus)
        ],
        "feed_lines": _make_edge_case_feed(
            films=sample_rows(
                12,
                id=[*film_ids, 99, 100],
                title=names,
                release_date=[None, "", "2018-11-04", "2021-02-30"],
                id_imdb=title_keys,
            ),
            reviews=sample_rows(
                24,
                id=[*review_ids, "new"],
                movie_id=[*film_ids, 99],
                content=EDGE_CASE_TEXTS,
            ),
        ),
        "archives": _make_edge_case_archives(),
    }


def _rows_to_dicts(columns: str, rows: list[tuple]) -> Rows:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def _make_edge_case_feed(films: Rows, reviews: Rows) -> Rows:
    bad_lines = [
        "",
        "  ",
        "\t",
        "[]",
        "null",
        '{"id": 5} x',
        '{"id": 5',
        "{}",
        '{"error": {"code": 1}}',
    ]
    files = {
        "films/a": [
            *map(json.dumps, films[:7]),
            *bad_lines,
            '{"id": "5"}',
            '{"popularity": 10000}',
        ],
        "films/b": [
            *map(json.dumps, films[7:]),
            '{"id": 7, "genre_ids": [1, 2], "popularity": 1.5}',
        ],
        "reviews/a": [
            *map(json.dumps, reviews[:15]),
            *bad_lines,
            '{"movie_id": 5.5, "rating": null}',
        ],
        "reviews/b": [json.dumps(row, ensure_ascii=False) for row in reviews[15:]],
        "reviews/blank": [""],
        "credits/a": [
            "f\te\td\tc\tb\ta",
            'tt1\t1\tnm77\tactor\t\\N\t"open',
            "",
            "a\tb",
            "\t" * 5,
        ],
        "credits/b": [
            "",
            *(f"tt{n}\t\tnm77\tactress\t \t\\n" for n in range(9)),
            "\t" * 6,
        ],
        "people/a": ["nconst\tname\t3\t4\t5\t5", 'nm77\t"New\t\\N\t\t\t', "   "],
        "notes/a": ["not a source"],
    }
    return [
        {
            "file_name": name,
            "line_no": line_no,
            "source": name.split("/")[0],
            "landed_at": datetime(2021, 2, 2 if name.endswith("a") else 1),
            "line": line,
        }
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]


def _make_edge_case_archives() -> Rows:
    film = '{"id": 1, "title": "One", "release_date": "2010-05-06", "id_imdb": "tt1"}\n'
    films = make_zip(
        ("export/", ""),
        ("export/_hidden.json", film + "not json\n\n"),
        ("twice.json", "replaced"),
        ("twice.json", '{"id": 2, "title": "Two", "release_date": "2011-01-01"}'),
        ("empty.json", ""),
        ("notes.txt", film),
        ("../escape.json", film),
        ("/absolute.json", film),
    )
    reviews = make_zip(
        ("a b/c:d*.json", b'{"id": "r1", "movie_id": 1, "content": "good \xff"}\r\n'),
        ("r.json", '{"id": "r2", "movie_id": 2, "content": "bad"}\n{"movie_id": "2"}'),
    )
    credits = gzip.compress(b"h\nt\t1\ntt1\t1\tnm1\tactor\t\\N\ta\rb\n")
    corpus = 'text,sentiment\ngood,0\n"bad, ""very""\nbad",1\n,0\n'
    corpus += 'x,2\nx\nx,0,1\n"never closed,1\nlost,0\n'
    path_conflicts = make_zip(("a", "1"), ("a/b", "2"), ("a//b", "3"), ("é" * 200, "4"))
    return make_downloads(
        ("films", "films.zip", films),
        ("films", "films.zip", films),
        ("films", "cut.zip", films[:-30]),
        ("films", "null.zip", None),
        ("films", "hollow.zip", make_zip()),
        ("reviews", "_é 10:00 100%.zip", reviews),
        ("credits", "credits.tsv.gz", credits),
        ("credits", "../credits.tsv.gz", credits),
        ("credits", "cut.tsv.gz", credits[:-4]),
        ("people", "people.tsv.gz.gz", gzip.compress(b"\nnm1\tAsh\t\t\t\t")),
        ("people", "empty.tsv.gz", b""),
        (
            "training",
            "corpus.zip",
            make_zip(("train.csv", corpus), ("test.csv", corpus)),
        ),
        ("training", "nested.zip", make_zip(("data/train.csv", corpus))),
        ("training", "train.csv.gz", gzip.compress(corpus.encode())),
        ("posters", "posters.zip", path_conflicts),
    )
