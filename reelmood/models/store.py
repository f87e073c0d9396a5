"""Save and load classifiers together with their tokenizers and settings."""

from __future__ import annotations

import json

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from reelmood.errors import MissingModelError
from reelmood.models.base import DEFAULT_MAX_LENGTH
from reelmood.models.onnx_model import load_onnx_model
from reelmood.models.sequence_model import RecurrentModel, SequenceModel
from reelmood.models.vocabulary import Tokenizer
from reelmood.models.word_model import WordModel
from reelmood.operators.frames import union_all
from reelmood.sources.files import HadoopFileSystem
from reelmood.sources.stored import CommitMetadata, Table

# Externally trained word tables are plain Parquet, with weights stored as integer thousandths.
EXPORTED_WORDS_SCHEMA = (
    "word string, token_id bigint, weight int, embedding array<float>"
)
EXPORTED_WEIGHT_SCALE = 1000


def save_model(
    model: WordModel | RecurrentModel, path: str, metadata: CommitMetadata | None = None
) -> None:
    """Atomically overwrite the model at `path`, so readers see matching vocabulary and weights."""
    if isinstance(model, WordModel):
        df = model.words
        settings = {"kind": "word", "weight_scale": model.weight_scale}
    else:
        df = union_all(model.to_tables())
        settings = {"kind": "recurrent"}
    settings["max_length"] = model.max_length
    Table(df.sparkSession, path).replace(df.coalesce(1), (metadata or {}) | settings)


def load_model(spark: SparkSession, path: str) -> WordModel | SequenceModel:
    """Load a model written by `save_model` or exported by an external trainer.

    An export is either a `*.parquet` word table or a `*.onnx` network. A network needs two sidecar
    files: `<name>.words.parquet` with its vocabulary and `<name>.json` with its `max_length`.
    """
    fs = HadoopFileSystem(spark, path)
    stem = path.removesuffix(".onnx")
    if stem != path and fs.exists(path):
        tokenizer = Tokenizer(spark.read.parquet(f"{stem}.words.parquet"))
        max_length = json.loads(fs.read_text(f"{stem}.json"))["max_length"]
        return load_onnx_model(tokenizer, max_length, path)
    table = Table(spark, path)
    settings = table.notes
    if settings.get("kind") == "word":
        return WordModel(table.read(), settings["max_length"], settings["weight_scale"])
    if settings.get("kind") == "recurrent":
        df, is_word = table.read(), F.isnotnull("word")
        return RecurrentModel.from_tables(
            df.filter(is_word), df.filter(~is_word), settings["max_length"]
        )
    if path.endswith(".parquet") and fs.exists(path):
        return load_exported_word_model(spark, path)
    raise MissingModelError(f"no saved model at {path}; train one before scoring")


def load_exported_word_model(spark: SparkSession, path: str) -> WordModel:
    words = spark.read.schema(EXPORTED_WORDS_SCHEMA).parquet(path)
    return WordModel(words, DEFAULT_MAX_LENGTH, EXPORTED_WEIGHT_SCALE)


def load_exported_recurrent_model(
    spark: SparkSession, words_path: str, layers_path: str, max_length: int
) -> RecurrentModel:
    words = spark.read.schema(EXPORTED_WORDS_SCHEMA).parquet(words_path)
    return RecurrentModel.from_tables(
        words, spark.read.parquet(layers_path), max_length
    )
