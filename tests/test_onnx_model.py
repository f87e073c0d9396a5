import math

import pytest

from reelmood.dataset import Dataset
from reelmood.models.store import load_model
from reelmood.schemas import CLASS_COLUMN
from tests.compare import to_sorted_rows


def encode_protobuf(*fields: tuple[int, int | bytes]) -> bytes:
    """Encode (field number, value) pairs as a protobuf message. Supports only one-byte varints."""
    return b"".join(
        (
            bytes([field_number << 3, value])
            if isinstance(value, int)
            else bytes([field_number << 3 | 2, len(value)]) + value
        )
        for field_number, value in fields
    )


def make_minimal_onnx_model() -> bytes:
    """Build a minimal ONNX model: one Softmax node with the expected input and output."""
    float_tensor = encode_protobuf((1, encode_protobuf((1, 1))))
    node = encode_protobuf((1, b"ids"), (2, b"p"), (4, b"Softmax"))
    inputs, outputs = (
        encode_protobuf((1, name), (2, float_tensor)) for name in (b"ids", b"p")
    )
    graph = encode_protobuf((1, node), (2, b"test"), (11, inputs), (12, outputs))
    return encode_protobuf((1, 8), (7, graph), (8, encode_protobuf((2, 13))))


def test_onnx_model_receives_padded_token_ids(spark, tmp_path, tiny_dir):
    pytest.importorskip("onnxruntime")
    (tmp_path / "network.onnx").write_bytes(make_minimal_onnx_model())
    (tmp_path / "network.json").write_text('{"max_length": 2}')
    Dataset(spark, tiny_dir).word_model.words.write.parquet(
        f"{tmp_path}/network.words.parquet"
    )
    model = load_model(spark, f"{tmp_path}/network.onnx")
    texts_df = spark.createDataFrame(
        [(None,), ("good",), ("the good bad",)], "text string"
    )
    assert to_sorted_rows(
        model.predict(texts_df).select("text", "p_negative", CLASS_COLUMN)
    ) == [
        (None, 0.5, 1),
        ("good", pytest.approx(1 / (1 + math.exp(2 - 0))), 1),
        ("the good bad", pytest.approx(1 / (1 + math.exp(2 - 3))), -1),
    ]
