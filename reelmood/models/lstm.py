"""Forward and backward passes of the recurrent classifier (embedding, LSTM, softmax) for one batch.

Tokens are packed in time-major order with the longest sequence first. Each time step then operates
on a leading block of rows, so no computation is spent on padding.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from reelmood.functions.text import PADDING_ID


class Network(NamedTuple):
    """Model weights. LSTM kernel columns form four gate blocks: input, forget, candidate, output."""

    embedding: np.ndarray
    kernel: np.ndarray
    recurrent_kernel: np.ndarray
    bias: np.ndarray
    dense_kernel: np.ndarray
    dense_bias: np.ndarray


def initialize_network(
    vocab_size: int, dimensions: int, units: int, seed: int
) -> Network:
    """Create small embeddings, Glorot kernels, an orthogonal recurrent kernel and unit forget bias."""
    rng = np.random.default_rng(seed)

    def glorot(fan_in: int, fan_out: int) -> np.ndarray:
        return rng.uniform(-1, 1, (fan_in, fan_out)) * np.sqrt(6 / (fan_in + fan_out))

    weights = Network(
        embedding=rng.uniform(-0.05, 0.05, (vocab_size, dimensions)),
        kernel=glorot(dimensions, 4 * units),
        recurrent_kernel=np.linalg.qr(rng.normal(size=(4 * units, units)))[0].T,
        bias=np.repeat([0, 1, 0, 0], units),
        dense_kernel=glorot(units, 2),
        dense_bias=np.zeros(2),
    )
    return Network(*(np.ascontiguousarray(weight, np.float32) for weight in weights))


def make_predictor(network: Network) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function from padded ids to probabilities, with input projections precomputed."""
    input_projections = network.embedding @ network.kernel + network.bias

    def predict(padded_ids: np.ndarray) -> np.ndarray:
        order, _, ids, steps = _pack_sequences(padded_ids)
        hidden, cell = np.zeros(
            (2, len(order), len(network.dense_kernel)), input_projections.dtype
        )
        for n, span in steps:
            preacts = hidden[:n] @ network.recurrent_kernel
            preacts += input_projections[ids[span]]
            in_gate, forget_gate, candidate, out_gate = _activate(
                preacts, np.empty_like(preacts).reshape(4, n, -1)
            )
            cell = forget_gate * cell[:n] + in_gate * candidate
            hidden[:n] = out_gate * np.tanh(cell)
        return _softmax(hidden @ network.dense_kernel + network.dense_bias)[
            np.argsort(order)
        ]

    return predict


class Workspace:
    """Scratch buffers with one row per token, reused across training passes.

    Reuse saves the OS from mapping and zeroing megabytes of memory for every batch.
    """

    def __init__(self) -> None:
        self._memory = np.empty(0)

    def arrays(
        self, n_rows: int, widths: list[int], dtype: np.dtype
    ) -> list[np.ndarray]:
        """Return an uninitialised array for each width, valid until the next call."""
        ends = n_rows * np.cumsum(widths)
        if len(self._memory) < ends[-1] or self._memory.dtype != dtype:
            self._memory = np.empty(ends[-1], dtype)
        buffers = np.split(self._memory, ends)[:-1]
        return [
            buf.reshape(n_rows, width)
            for buf, width in zip(buffers, widths, strict=True)
        ]


def backpropagate(
    network: Network,
    padded_ids: np.ndarray,
    labels: np.ndarray,
    dropout: float,
    rng: np.random.Generator,
    workspace: Workspace | None = None,
) -> tuple[np.ndarray, Network]:
    """Run a training pass and return the probabilities and the mean cross-entropy gradients.

    Each sequence uses the same input and recurrent `dropout` masks at every time step.
    """
    order, rows, ids, steps = _pack_sequences(padded_ids)
    dtype = network.kernel.dtype
    dimensions = len(network.kernel)
    units = len(network.dense_kernel)
    input_mask, recurrent_mask = (
        ((rng.random((len(order), size)) >= dropout) / (1 - dropout)).astype(dtype)
        for size in (dimensions, units)
    )
    inputs, d_inputs, token_mask, prev_hidden, cells, tanh_cells, preacts = (
        workspace or Workspace()
    ).arrays(len(ids), [dimensions] * 3 + [units] * 3 + [4 * units], dtype)
    np.take(input_mask, rows, axis=0, out=token_mask, mode="clip")
    np.multiply(network.embedding[ids], token_mask, out=inputs)
    np.matmul(inputs, network.kernel, out=preacts)
    (hidden, cell), cache = np.zeros((2, len(order), units), dtype), []
    for n, span in steps:
        step_preacts = preacts[span] + network.bias
        prev_cell = cell[:n]
        np.multiply(hidden[:n], recurrent_mask[:n], out=prev_hidden[span])
        step_preacts += prev_hidden[span] @ network.recurrent_kernel
        # Reuse the pre-activation buffer for the gates (each contiguous) and later their gradients.
        in_gate, forget_gate, candidate, out_gate = gates = _activate(
            step_preacts, preacts[span].reshape(4, n, units)
        )
        cell = np.multiply(forget_gate, prev_cell, out=cells[span])
        cell += in_gate * candidate
        np.multiply(out_gate, np.tanh(cell, out=tanh_cells[span]), out=hidden[:n])
        cache.append((n, span, prev_cell, gates))
    probabilities = _softmax(hidden @ network.dense_kernel + network.dense_bias)

    d_logits = (probabilities - np.eye(2, dtype=dtype)[labels[order]]) / len(order)
    d_hidden = d_logits @ network.dense_kernel.T
    d_cell = np.zeros_like(hidden)
    d_preacts = preacts
    recurrent_kernel_t = network.recurrent_kernel.T.copy()
    for n, span, prev_cell, gates in reversed(cache):
        in_gate, forget_gate, candidate, out_gate = gates
        d_cell_total = d_cell[:n] + d_hidden[:n] * out_gate * (
            1 - tanh_cells[span] ** 2
        )
        d_gates = np.empty_like(gates)
        np.multiply(d_cell_total, candidate, out=d_gates[0])
        np.multiply(d_cell_total, prev_cell, out=d_gates[1])
        np.multiply(d_cell_total, in_gate, out=d_gates[2])
        np.multiply(d_hidden[:n] * tanh_cells[span], out_gate, out=d_gates[3])
        np.multiply(d_cell_total, forget_gate, out=d_cell[:n])
        d_gates[:2] *= gates[:2]
        candidate *= candidate
        d_gates *= np.subtract(1, gates, out=gates)
        d_preacts[span].reshape(n, 4, units)[:] = d_gates.swapaxes(0, 1)
        np.multiply(
            d_preacts[span] @ recurrent_kernel_t, recurrent_mask[:n], out=d_hidden[:n]
        )

    np.matmul(d_preacts, network.kernel.T, out=d_inputs)
    d_inputs *= token_mask
    d_embedding = [
        np.bincount(ids, column, len(network.embedding)) for column in d_inputs.T
    ]
    return probabilities[np.argsort(order)], Network(
        embedding=np.array(d_embedding, dtype).T.copy(),
        kernel=inputs.T @ d_preacts,
        recurrent_kernel=prev_hidden.T @ d_preacts,
        bias=d_preacts.sum(axis=0),
        dense_kernel=hidden.T @ d_logits,
        dense_bias=d_logits.sum(axis=0),
    )


def _pack_sequences(
    padded_ids: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, list]:
    """Pack padded sequences in time-major order, longest first.

    Returns the sort order, each token's row in that order, the token ids, and a
    (batch size, token slice) pair for each time step.
    """
    order = np.argsort(-(padded_ids != PADDING_ID).sum(axis=1), kind="stable")
    positions, rows = np.nonzero(padded_ids[order].T != PADDING_ID)
    batch_sizes = np.bincount(positions)
    steps = [
        (n, slice(end - n, end))
        for n, end in zip(batch_sizes, np.cumsum(batch_sizes), strict=True)
    ]
    return order, rows, padded_ids[order[rows], positions], steps


def _activate(preacts: np.ndarray, gates: np.ndarray) -> np.ndarray:
    """Write the four gate activations into `gates`, using tanh(x) = 2 sigmoid(2x) - 1."""
    gates[:] = preacts.reshape(len(preacts), 4, -1).swapaxes(0, 1)
    candidate = gates[2]
    candidate *= 2
    with np.errstate(over="ignore"):
        np.exp(np.negative(gates, out=gates), out=gates)
    gates += 1
    np.divide(1, gates, out=gates)
    candidate *= 2
    candidate -= 1
    return gates


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
