"""Reader for the labelled training corpus, stored as CSV files inside ZIP archives.

Quoted fields may contain newlines, so a task that starts mid-file cannot tell whether its first
line starts a record. For large files, each task first computes its split's final quote state for
both possible initial states. A window function then resolves each split's actual initial state.
"""

from __future__ import annotations

import codecs
import csv
import itertools
import re
import sys
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from reelmood.functions.sentiment import NEGATIVE_LABEL, POSITIVE_LABEL
from reelmood.operators.frames import union_all
from reelmood.runtime import new_work_folder
from reelmood.sources import archives
from reelmood.sources.landing import list_archives
from reelmood.sources.lines import read_line_blocks, open_share
from reelmood.sources.listing import BYTES_PER_TASK, FileSplits

TRAINING_SOURCE = "training"

_LABELS = {str(label): label for label in (POSITIVE_LABEL, NEGATIVE_LABEL)}
_RECORDS_PER_BATCH = 5000
_RECORD_SCHEMA = pa.schema(
    {"archive": pa.string(), "offset": pa.int64()}
    | {"text": pa.string(), "sentiment": pa.int32(), "reason": pa.string()}
)

_FIELD = rb'(?:"(?:[^"]++|"")*+"|(?!"))[^,\n]*+'
_CLOSED_FIELDS = re.compile(rb"%s(?:[,\n]%s)*+" % (_FIELD, _FIELD))

# Decoded UTF-8 never contains a lone surrogate, so this placeholder cannot collide with the data.
_CARRIAGE_RETURN_PLACEHOLDER = "\ud800"


def read_corpus(
    spark: SparkSession,
    landing_dir: str,
    member_name: str = "train.csv",
    bytes_per_task: int = BYTES_PER_TASK,
) -> DataFrame:
    """Read the CSV file `member_name` from each training ZIP.

    Returns `archive`, `row_id`, `text`, `sentiment` and `reason`. `reason` is null for valid
    records. Otherwise it identifies what was skipped: a record ('field_count', 'bad_label'), the
    rest of a member ('open_quote'), a member ('bad_header') or an archive ('unreadable',
    'no_member').
    """
    archives_df = list_archives(spark, landing_dir, [TRAINING_SOURCE])
    manifest = archives.extract_archives(
        archives_df, new_work_folder(spark, "corpus"), only=member_name
    )
    is_corpus = F.col("member_name").eqNullSafe(member_name) & ~F.col(
        "archive"
    ).endswith(".gz")
    files = archives.list_member_files(manifest.where(is_corpus)).select(
        "archive", "uri", "size"
    )
    splits = _with_quote_state(FileSplits(files, bytes_per_task))
    records = splits.mapInArrow(_read_splits, from_arrow_schema(_RECORD_SCHEMA))

    is_unreadable = F.bool_or(F.col("status") == archives.UNREADABLE)
    skip_reason = F.when(is_unreadable, "unreadable").when(
        ~F.bool_or(is_corpus), "no_member"
    )
    skipped = manifest.groupBy("archive").agg(skip_reason.alias("reason")).dropna()
    row_id = F.xxhash64("archive", "offset").alias("row_id")
    return union_all([records, skipped]).select(
        "archive", row_id, "text", "sentiment", "reason"
    )


def filter_valid_records(corpus: DataFrame) -> DataFrame:
    return corpus.where(F.isnotnull("sentiment")).drop("reason")


def count_skipped(corpus: DataFrame) -> dict[str, int]:
    """Count skipped records, members and archives by reason."""
    return dict(corpus.where(F.isnotnull("reason")).groupBy("reason").count().collect())


def read_labelled_records(
    file: BinaryIO, end: int, in_quotes: bool = False
) -> Iterator[dict]:
    """Yield records starting between the current offset and `end`, mapping fields by header."""
    start = file.tell()
    file.seek(0)
    _, header = next(_read_csv_records(file, end=1), (0, None))
    columns = [name.strip().lower() for name in header or []]
    if sorted(columns) != ["sentiment", "text"]:
        if start == 0:
            yield {"reason": "bad_header"}
        return
    if start:
        file.seek(start)
    for offset, fields in _read_csv_records(file, end, in_quotes):
        if fields is None:
            yield {"offset": offset, "reason": "open_quote"}
        elif len(fields) != len(columns):
            yield {"offset": offset, "reason": "field_count"}
        elif (label := fields[columns.index("sentiment")]) not in _LABELS:
            yield {"offset": offset, "reason": "bad_label"}
        else:
            text = fields[columns.index("text")].replace(
                _CARRIAGE_RETURN_PLACEHOLDER, "\r"
            )
            yield {"offset": offset, "text": text or None, "sentiment": _LABELS[label]}


def _read_csv_records(
    file: BinaryIO, end: int, in_quotes: bool = False
) -> Iterator[tuple]:
    """Yield `(offset, fields)` for each record. `fields` is None for an unterminated quote."""
    at_end_of_file = False

    def decode_lines() -> Iterator[str]:
        nonlocal at_end_of_file
        if in_quotes:
            yield '"'
        encoding = "utf-8" if file.tell() else "utf-8-sig"
        for line in file:
            # The csv module would end a record at any carriage return, not only before a line feed.
            escaped = line.decode(encoding, "replace").replace(
                "\r", _CARRIAGE_RETURN_PLACEHOLDER
            )
            yield escaped.replace(f"{_CARRIAGE_RETURN_PLACEHOLDER}\n", "\r\n")
            encoding = "utf-8"
        at_end_of_file = True

    csv.field_size_limit(sys.maxsize)
    reader = csv.reader(decode_lines())
    if in_quotes and file.tell() < end:
        next(reader)
    while (offset := file.tell()) < end and (fields := next(reader, None)) is not None:
        yield offset, None if at_end_of_file else fields


def _with_quote_state(shares: FileSplits) -> DataFrame:
    """Add an `in_quotes` flag for splits whose first line continues a quoted field."""
    df = shares.rows
    if not shares.any_file_is_split:
        return df.withColumn("in_quotes", F.lit(False))
    df = df.withColumn(
        "ends", F.arrow_udf(_quote_states, "array<int>")(F.struct(df.columns))
    )
    end_if_unquoted = F.col("ends")[0]
    end_if_quoted = F.col("ends")[1]

    # Each split preserves the incoming quote state, inverts it, or resets it to a fixed value.
    preceding = (
        Window.partitionBy("uri")
        .orderBy("share")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    df = df.withColumn(
        "flips", F.count_if(end_if_unquoted > end_if_quoted).over(preceding)
    )
    reset_state = F.when(
        end_if_unquoted == end_if_quoted, end_if_unquoted - F.col("flips")
    )
    state = F.coalesce(
        F.last(reset_state, ignorenulls=True).over(preceding), F.lit(0)
    ) + F.col("flips")
    return shares.dealt(df.withColumn("in_quotes", state % 2 == 1))


def _quote_states(shares: pa.Array) -> pa.Array:
    """Return whether each split ends inside quotes, as `[if starting outside, if inside]`."""

    def get_end_states(split: dict) -> list[int]:
        states = [0, 1]
        if split["share"] < split["shares"] - 1:
            for block_index, block in enumerate(read_line_blocks(split)):
                if split["share"] == block_index == 0:
                    block = block.removeprefix(codecs.BOM_UTF8)
                states = [
                    int(not _CLOSED_FIELDS.fullmatch(b'"' * s + block)) for s in states
                ]
        return states

    return pa.array(map(get_end_states, shares.to_pylist()), pa.list_(pa.int32()))


def _read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_records() -> Iterator[dict]:
        for split in (split for batch in batches for split in batch.to_pylist()):
            with open_share(split) as (file, end):
                for record in read_labelled_records(file, end, split["in_quotes"]):
                    yield record | {"archive": split["archive"]}

    records = iter_records()
    while chunk := list(itertools.islice(records, _RECORDS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, _RECORD_SCHEMA)
