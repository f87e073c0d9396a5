"""Brute-force Python reference implementations for logic that cannot be expressed in SQL."""

from __future__ import annotations

import gzip
import io
import zipfile
from collections import Counter

import numpy as np
import pyarrow.parquet as pq

PUNCTUATION = '!"#$%&()*+,-./:;<=>?@[\\]^_`{|}~\t\n'


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def examples(data_dir: str) -> list[dict]:
    return [
        row for row in table(data_dir, "labelled_reviews") if row["sentiment"] in (0, 1)
    ]


def tokens(text: str | None) -> list[str]:
    normalized = "".join(
        " " if char in PUNCTUATION else char for char in (text or "").lower()
    )
    return [token for token in normalized.split(" ") if token]


def vocabulary(rows: list[dict], vocab_size: int = 9998) -> list[str]:
    sorted_rows = sorted(rows, key=lambda row: row["row_id"])
    counts = Counter(word for row in sorted_rows for word in tokens(row["text"]))
    return [word for word, _ in counts.most_common(vocab_size)]


def count_matrix(rows: list[dict], vocab: list[str]) -> np.ndarray:
    word_index = {word: index for index, word in enumerate(vocab)}
    matrix = np.zeros((len(rows), len(vocab)))
    for row_index, row in enumerate(rows):
        for word in tokens(row["text"])[-500:]:
            if word in word_index:
                matrix[row_index, word_index[word]] += 1
    return matrix


def loss_gradient(
    features: np.ndarray, rows: list[dict], weights: np.ndarray
) -> np.ndarray:
    labels = np.array([row["sentiment"] for row in rows])
    p_negative = 1 / (1 + np.exp(features @ weights))
    return features.T @ (labels - p_negative) / max(len(rows), 1)


def lstm_probabilities(embeddings: list, weights: dict[str, np.ndarray]) -> np.ndarray:
    def sigmoid(x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-x))

    hidden = cell = np.zeros(len(weights["recurrent_kernel"]))
    for vector in embeddings:
        gates = (
            vector @ weights["kernel"]
            + hidden @ weights["recurrent_kernel"]
            + weights["bias"]
        )
        input_gate, forget_gate, candidate, output_gate = np.split(gates, 4)
        cell = sigmoid(forget_gate) * cell + sigmoid(input_gate) * np.tanh(candidate)
        hidden = sigmoid(output_gate) * np.tanh(cell)
    exp_logits = np.exp(hidden @ weights["dense_kernel"] + weights["dense_bias"])
    return exp_logits / exp_logits.sum()


def extract_members(download: dict) -> dict[str, bytes] | None:
    """Return a downloaded archive's members, or None if it cannot be fully extracted."""
    name = download["file_name"]
    content = download["content"]
    if not content:
        return None
    try:
        if name.endswith(".gz"):
            return {name[:-3]: gzip.decompress(content)}
        archive = zipfile.ZipFile(io.BytesIO(content))
        return {
            e.filename: archive.read(e) for e in archive.infolist() if not e.is_dir()
        }
    except Exception:
        return None


def is_unsafe(name: str) -> bool:
    return name.startswith("/") or "/../" in f"/{name}/"


def unpacked_lines(downloads: list[dict]) -> list[dict]:
    """Return the expected input lines for a staging load, as feed table rows."""
    rows = []
    for download in downloads:
        for name, content in (extract_members(download) or {}).items():
            is_json = download["source"] in ("films", "reviews")
            if is_unsafe(name) or (is_json and not name.endswith(".json")):
                continue
            for line_no, line in enumerate(
                content.decode(errors="replace").split("\n"), 1
            ):
                location = {
                    "file_name": f"{download['archive_id']}/{name}",
                    "line_no": line_no,
                }
                rows.append(download | location | {"line": line})
    return rows
