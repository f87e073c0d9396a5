"""Column types, keys and length limits for the staging tables and the star schema."""

from __future__ import annotations

import re
from dataclasses import dataclass
from typing import Literal

_VARCHAR = re.compile(r"varchar\((\d+)\)")
_NOT_NULL = " not null"


@dataclass(frozen=True)
class TableSpec:
    """A table definition: ordered columns with their SQL types, plus primary and foreign keys.

    Parquet does not enforce keys, length limits or `not null`; `quality.constraints` audits them.
    """

    declared: dict[str, str]
    primary_key: tuple[str, ...] = ()
    foreign_keys: tuple[str, ...] = ()

    @property
    def columns(self) -> dict[str, str]:
        """The Spark storage type of each column."""
        return {
            name: _VARCHAR.sub("string", sql_type).removesuffix(_NOT_NULL)
            for name, sql_type in self.declared.items()
        }

    @property
    def widths(self) -> dict[str, int]:
        """The maximum length of each varchar column, in UTF-8 bytes."""
        matches = {
            name: _VARCHAR.match(sql_type) for name, sql_type in self.declared.items()
        }
        return {name: int(match[1]) for name, match in matches.items() if match}

    @property
    def required(self) -> list[str]:
        return [
            name
            for name, sql_type in self.declared.items()
            if sql_type.endswith(_NOT_NULL)
        ]

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {spark_type}" for name, spark_type in self.columns.items()
        )


@dataclass(frozen=True, kw_only=True)
class SourceSpec(TableSpec):
    """A table loaded from files, with columns mapped by name (JSON Lines) or position (TSV)."""

    file_format: Literal["json", "tsv"]


# The fields of the four sources, with their staging types and length limits.
STAGING = {
    "films": SourceSpec(
        {
            "id": "bigint",
            "video": "boolean",
            "vote_count": "bigint",
            "vote_average": "decimal(10,6)",
            "title": "varchar(256)",
            "release_date": "timestamp_ntz",
            "original_language": "varchar(10)",
            "original_title": "varchar(256)",
            "genre_ids": "varchar(1024)",
            "backdrop_path": "varchar(1024)",
            "adult": "boolean",
            "overview": "varchar(10000)",
            "poster_path": "varchar(1024)",
            "popularity": "decimal(10,6)",
            "id_imdb": "varchar(32)",
        },
        file_format="json",
    ),
    "reviews": SourceSpec(
        {
            "author": "varchar(256)",
            "content": "varchar(40000)",
            "id": "varchar(40)",
            "url": "varchar(256)",
            "movie_id": "bigint",
        },
        file_format="json",
    ),
    "credits": SourceSpec(
        {
            "tconst": "varchar(40)",
            "ordering": "varchar(10)",
            "nconst": "varchar(40)",
            "category": "varchar(256)",
            "job": "varchar(1024)",
            "characters": "varchar(1024)",
        },
        file_format="tsv",
    ),
    "people": SourceSpec(
        {
            "nconst": "varchar(40)",
            "primaryname": "varchar(256)",
            "birthyear": "varchar(10)",
            "deathyear": "varchar(10)",
            "primaryprofession": "varchar(256)",
            "knownfortitles": "varchar(256)",
        },
        file_format="tsv",
    ),
}

FILM_FACTS = "fact_film_review_sentiments"
CAST_FACTS = "fact_cast_review_sentiments"
DIMENSIONS = ("dim_dates", "dim_films", "dim_cast", "dim_reviews")

# The column that holds a review's sentiment class in both fact tables.
CLASS_COLUMN = "review_sentiment_class"

# The columns and keys of the four dimension tables and two fact tables.
STAR = {
    "dim_dates": TableSpec(
        {
            "date_id": "timestamp_ntz not null",
            "year": "int not null",
            "month": "int not null",
            "day": "int",
        },
        primary_key=("date_id",),
    ),
    "dim_films": TableSpec(
        {
            "film_id": "varchar(32) not null",
            "date_id": "timestamp_ntz not null",
            "title": "varchar(256) not null",
        },
        primary_key=("film_id",),
        foreign_keys=("date_id",),
    ),
    "dim_cast": TableSpec(
        {
            "cast_id": "varchar(32) not null",
            "film_id": "varchar(32) not null",
            "full_name": "varchar(256) not null",
        },
        primary_key=("cast_id",),
        foreign_keys=("film_id",),
    ),
    "dim_reviews": TableSpec(
        {
            "review_id": "varchar(32) not null",
            "film_id": "varchar(32) not null",
            "text": "varchar(40000) not null",
        },
        primary_key=("review_id",),
        foreign_keys=("film_id",),
    ),
    FILM_FACTS: TableSpec(
        {
            "date_id": "timestamp_ntz not null",
            "film_id": "varchar(32) not null",
            "review_id": "varchar(32) not null",
            CLASS_COLUMN: "int not null",
        },
        primary_key=("date_id", "film_id", "review_id"),
        foreign_keys=("date_id", "film_id", "review_id"),
    ),
    CAST_FACTS: TableSpec(
        {
            "date_id": "timestamp_ntz not null",
            "cast_id": "varchar(32) not null",
            "review_id": "varchar(32) not null",
            CLASS_COLUMN: "int not null",
        },
        primary_key=("date_id", "cast_id", "review_id"),
        foreign_keys=("date_id", "cast_id", "review_id"),
    ),
}

# A foreign key references the dimension whose primary key has the same name.
DIMENSION_BY_KEY = {STAR[name].primary_key[0]: name for name in DIMENSIONS}
