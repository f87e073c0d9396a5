"""Compare text windows across a corpus without exploding to one Spark row per window.

Documents are hash-partitioned into blocks of a few megabytes, and window hashes are sharded by
value. A block sends each shard one row of request arrays and receives one row with a response
bitmap. Ids and positions need not be shuffled, since a block can recompute its requests. Requests
are deduplicated per block, so even a passage in a third of the corpus does not create a hot shard.

The texts are shuffled once: every pass reuses the shuffle output, which Spark recomputes if lost.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Generator, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelmood.llm.hashing import counts_to_offsets, is_run_start
from reelmood.llm.rows import restore_columns, row_key, alias_passthrough_columns
from reelmood.operators.frames import total, union_all
from reelmood.operators.joins import skew_join
from reelmood.runtime import materialize

_MIN_BLOCK_BYTES = 8 << 20
_MIN_BYTES_PER_SHARD = 100
_ROW_BYTES = 64
_HOT_KEY_FRACTION = 1 / 8
_RESPONSE_SCHEMA = "block int, step int, shard int, n_bits long, bits binary"


class ShardRequests(NamedTuple):
    """Columns with one value per request, and the ascending hashes that route them to shards."""

    routes: np.ndarray
    columns: dict[str, np.ndarray | pa.Array]


class ExchangeStep(NamedTuple):
    """One request/response round between blocks and shards.

    `columns` maps request column names to SQL types. `answer` receives those columns for all
    requests to one shard, and returns a boolean or a list of booleans per request.
    """

    columns: dict[str, str]
    answer: Callable[..., pa.Array]
    blocks_per_shard: int


BlockProcessor = Callable[
    [pa.Array, pa.Array], Generator[ShardRequests | dict, np.ndarray, None]
]


def rewrite_in_blocks(
    docs: DataFrame,
    script: BlockProcessor,
    steps: Sequence[ExchangeStep],
    result_ddl: str,
    block_bytes: int | None,
) -> DataFrame:
    """Run `script` on every block of `docs` and add the columns declared in `result_ddl`.

    `script(doc_ids, texts)` is a deterministic generator. For each of the `steps` it yields
    `ShardRequests` and receives the concatenated responses. Finally it yields a dict with the new
    `text` and the result columns. These must not change when a row that already occurs twice gains
    more duplicates.

    Task memory is proportional to `block_bytes`. The default is 8 MB. Above a terabyte it grows
    with the square root of the corpus size, to 100 MB at 100 TB, so that each block still batches
    many requests per shard. The memory bound holds even if a third of the rows have the same id
    and text, as duplicates with null ids do, because only two of them enter a block.
    """
    rows = alias_passthrough_columns(docs, "doc_id", "text")
    row_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + _ROW_BYTES
    key_stats = rows.groupBy(row_key().alias("row_key"))
    key_stats = key_stats.agg(
        F.count("*").alias("copies"), F.sum(row_bytes).alias("bytes")
    )
    duplicate_bytes = F.when(F.col("copies") > 2, F.col("bytes"))
    total_bytes, max_duplicate_bytes = key_stats.agg(
        total("bytes"), F.max(duplicate_bytes)
    ).first()
    default_block_bytes = max(
        math.isqrt(_MIN_BYTES_PER_SHARD * total_bytes), _MIN_BLOCK_BYTES
    )
    block_bytes = block_bytes or default_block_bytes
    n_blocks = max(math.ceil(total_bytes / block_bytes), 1)

    added = StructType.fromDDL(result_ddl)
    rewrite = partial(
        _rewrite, script=script, steps=steps, added=added, n_blocks=n_blocks
    )
    hot_key_threshold = _HOT_KEY_FRACTION * block_bytes
    if (max_duplicate_bytes or 0) <= hot_key_threshold:
        return restore_columns(rewrite(rows), docs, *added.names)
    hot_keys_df = materialize(
        key_stats.where(duplicate_bytes > hot_key_threshold).select("row_key")
    )
    return restore_columns(
        _rewrite_with_representatives(rows, hot_keys_df, rewrite, added.names),
        docs,
        *added.names,
    )


def _rewrite_with_representatives(
    rows: DataFrame,
    hot_keys_df: DataFrame,
    rewrite: Callable[[DataFrame], DataFrame],
    result_columns: Sequence[str],
) -> DataFrame:
    """Rewrite `rows` using two representatives per hot key, then join their results back."""
    keyed_df = rows.withColumn("row_key", row_key())
    hot_df = skew_join(keyed_df, hot_keys_df, "row_key", "left_semi")
    regular_df = skew_join(keyed_df, hot_keys_df, "row_key", "left_anti").drop(
        "row_key"
    )
    representatives_df = materialize(
        hot_df.select("row_key", "doc_id", "text").distinct()
    )
    rewritten_df = rewrite(
        union_all([regular_df, representatives_df, representatives_df])
    )

    hot_results_df = rewritten_df.where(F.isnotnull("row_key")).select(
        "row_key", "text", *result_columns
    )
    hot_df = skew_join(
        hot_df.drop("text"), hot_results_df.dropDuplicates(["row_key"]), "row_key"
    )
    return union_all([rewritten_df.where(F.isnull("row_key")), hot_df])


def _rewrite(
    rows: DataFrame,
    script: BlockProcessor,
    steps: Sequence[ExchangeStep],
    added: StructType,
    n_blocks: int,
) -> DataFrame:
    block_id = F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_blocks)).cast("int")
    blocks = _Blocks(rows.withColumn("block", block_id), n_blocks, script, replies=[])

    for step_index, step in enumerate(steps):
        n_shards = math.ceil(n_blocks / step.blocks_per_shard)
        arrays_ddl = ", ".join(
            f"{name} array<{data_type}>" for name, data_type in step.columns.items()
        )
        requests_df = blocks.replay(
            _make_request_builder(n_shards), f"block int, shard int, {arrays_ddl}"
        )
        shards = requests_df.repartitionById(n_shards, "shard").groupBy("shard")
        blocks.hear(
            shards.applyInArrow(
                _make_request_handler(step_index, step), _RESPONSE_SCHEMA
            )
        )

    schema = StructType([*rows.schema, *added]).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def build_output(block: pa.Table, results: dict) -> pa.Table:
        columns = {
            name: results[name] if name in results else block[name]
            for name in schema.names
        }
        return pa.table(columns).cast(arrow_schema)

    return blocks.replay(build_output, schema)


class _Blocks(NamedTuple):
    """Documents partitioned into `count` blocks, with each step's shard responses in `replies`."""

    rows: DataFrame
    count: int
    script: BlockProcessor
    replies: list[DataFrame]

    def hear(self, responses_df: DataFrame) -> None:
        """Record a step's responses. Later passes reuse their shuffle, so shards run only once."""
        self.replies.append(self._by_block(responses_df))

    def replay(
        self,
        emit: Callable[[pa.Table, ShardRequests | dict], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        """Replay `script` on each block with the recorded responses, and `emit` its next output."""
        script, n_steps = self.script, len(self.replies)

        def process_block(block: pa.Table, responses: pa.Table | None) -> pa.Table:
            block = block.sort_by([("doc_id", "ascending"), ("text", "ascending")])
            generator = script(
                block["doc_id"].combine_chunks(), block["text"].combine_chunks()
            )
            output = next(generator)
            for step_index in range(n_steps):
                output = generator.send(
                    _unpack_responses(
                        responses.filter(pc.equal(responses["step"], step_index))
                    )
                )
            return emit(block, output)

        blocks = self._by_block(self.rows).groupBy("block")
        if not self.replies:
            return blocks.applyInArrow(lambda block: process_block(block, None), schema)
        # Spark reshuffles the texts unless the planner sees that both sides are co-partitioned.
        grouped_responses = self._by_block(union_all(self.replies)).groupBy("block")
        return blocks.cogroup(grouped_responses).applyInArrow(process_block, schema)

    def _by_block(self, rows: DataFrame) -> DataFrame:
        return rows.repartitionById(self.count, "block")


def _make_request_builder(
    n_shards: int,
) -> Callable[[pa.Table, ShardRequests], pa.Table]:
    def build_requests(block: pa.Table, requests: ShardRequests) -> pa.Table:
        shard_ids = ((requests.routes >> 32) * n_shards >> 32).astype(np.int32)
        shard_starts = np.flatnonzero(is_run_start(shard_ids))
        offsets = np.append(shard_starts, len(shard_ids)).astype(np.int32)
        arrays = {
            n: pa.ListArray.from_arrays(offsets, v) for n, v in requests.columns.items()
        }
        block_ids = pa.repeat(block["block"][0], len(shard_starts))
        return pa.table(
            {"block": block_ids, "shard": shard_ids[shard_starts], **arrays}
        )

    return build_requests


def _make_request_handler(
    step_index: int, step: ExchangeStep
) -> Callable[[pa.Table], pa.Table]:
    def handle_requests(requests: pa.Table) -> pa.Table:
        arrays = [requests[name].combine_chunks() for name in step.columns]
        responses = step.answer(*(column.flatten() for column in arrays))
        offsets = counts_to_offsets(arrays[0].value_lengths().to_numpy())
        parts = [responses[start:stop] for start, stop in pairwise(offsets)]
        if not pa.types.is_boolean(responses.type):
            parts = [part.flatten() for part in parts]
        return pa.table(
            {
                "block": requests["block"],
                "step": np.full(len(requests), step_index, np.int32),
                "shard": requests["shard"],
                "n_bits": [len(part) for part in parts],
                "bits": [np.packbits(np.asarray(part)).tobytes() for part in parts],
            }
        )

    return handle_requests


def _unpack_responses(responses: pa.Table) -> np.ndarray:
    """Unpack a block's response bitmaps into one boolean array in request order."""
    parts = [
        np.unpackbits(
            np.frombuffer(response["bits"], np.uint8), count=response["n_bits"]
        )
        for response in responses.sort_by("shard").to_pylist()
    ]
    return np.concatenate([np.zeros(0, np.uint8), *parts]).view(bool)
