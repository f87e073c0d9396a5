"""Inference with an externally trained model exported to ONNX."""

from __future__ import annotations

import numpy as np

from reelmood.models.sequence_model import Predictor, SequenceModel
from reelmood.models.vocabulary import Tokenizer
from reelmood.runtime import validate_model_size

_INPUT_TYPES = {
    "tensor(float)": np.float32,
    "tensor(int32)": np.int32,
    "tensor(int64)": np.int64,
}


def load_onnx_model(tokenizer: Tokenizer, max_length: int, path: str) -> SequenceModel:
    """Load the ONNX model at `path`, which maps padded ids to positive and negative probabilities.

    Requires the optional `onnxruntime` package on the executors.
    """
    spark = tokenizer.words.sparkSession
    file_df = spark.read.format("binaryFile").load(path)
    validate_model_size(file_df.select("length").first()[0])
    broadcast = spark.sparkContext.broadcast(bytes(file_df.first()["content"]))

    def load_predictor() -> Predictor:
        import onnxruntime

        # Use a single thread, since Spark already runs one task per core.
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        session = onnxruntime.InferenceSession(
            broadcast.value, options, ["CPUExecutionProvider"]
        )
        (input_spec,) = session.get_inputs()
        return lambda ids: session.run(
            None, {input_spec.name: ids.astype(_INPUT_TYPES[input_spec.type])}
        )[0]

    return SequenceModel(tokenizer, max_length, load_predictor)
