"""Brute-force reference implementations of the corpus operators."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict
from itertools import combinations, groupby
from pathlib import Path

import pyarrow.parquet as pq

SPACES = " \t\n\x0b\x0c\r"


def table_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(Path(data_dir, f"{table}.parquet"), columns=list(columns))
    return [tuple(row.values()) for row in rows.to_pylist()]


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def words(text: str | None) -> list[str]:
    return re.findall(f"[^{SPACES}]+", text or "")


def lowercase_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def sliding_windows(items, width: int) -> list:
    items = tuple(items) if isinstance(items, list) else items
    return [items[start : start + width] for start in range(len(items) - width + 1)]


def coverage_mask(size: int, starts, width: int) -> list[bool]:
    mask = [False] * size
    for start in starts:
        mask[start : start + width] = [True] * width
    return mask


def runs(mask: list[bool]) -> list[tuple[int, int]]:
    spans, offset = [], 0
    for flag, run in groupby(mask):
        size = len(list(run))
        spans += [(offset, offset + size)] * flag
        offset += size
    return spans


def shingle_set(text: str | None, width: int) -> set[tuple]:
    tokens = words(lowercase_ascii(text))
    return set(sliding_windows(tokens, min(width, len(tokens)))) if tokens else set()


def near_duplicate_groups(docs, width: int, min_percent: int) -> list[tuple]:
    shingle_sets = [shingle_set(text, width) for _, text in docs]
    labels = list(range(len(docs)))
    for a, b in combinations(range(len(docs)), 2):
        if labels[a] != labels[b] and shingle_sets[a]:
            if 100 * len(shingle_sets[a] & shingle_sets[b]) >= min_percent * len(
                shingle_sets[a] | shingle_sets[b]
            ):
                labels = [
                    labels[a] if label == labels[b] else label for label in labels
                ]
    ids_by_label = defaultdict(list)
    for (doc_id, _), label in zip(docs, labels, strict=True):
        ids_by_label[label] += [doc_id] * (doc_id is not None)
    component_ids = [min(ids_by_label[label], default=None) for label in labels]
    return [
        (doc_id, len(shingles), component_id, doc_id == component_id)
        for (doc_id, _), shingles, component_id in zip(
            docs, shingle_sets, component_ids, strict=True
        )
    ]


def quality_measures(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = sliding_windows(tokens, 3)
    counts = Counter(trigrams)
    n_repeated_tokens = sum(
        coverage_mask(
            len(tokens), (i for i, t in enumerate(trigrams) if counts[t] > 1), 3
        )
    )
    return (
        len(tokens),
        sum(map(len, tokens)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        n_repeated_tokens,
        len(tokens) < 50 or 100 * n_repeated_tokens > 50 * len(tokens),
    )


def without_common_lines(docs, min_docs: int, reference_docs=None) -> list[tuple]:
    """Return (`doc_id`, cleaned text, line count, dropped line count) for each document.

    Document frequencies come from `reference_docs`, falling back to `docs`.
    """
    docs_by_line = defaultdict(set)
    for doc_id, text in reference_docs or docs:
        for line in lowercase_ascii(text).split("\n"):
            docs_by_line[line.strip(SPACES)].add(text if doc_id is None else doc_id)
    common_lines = {
        key for key, ids in docs_by_line.items() if key and len(ids) >= min_docs
    }
    results = []
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if lowercase_ascii(line).strip(SPACES) not in common_lines
        ]
        results.append(
            (
                doc_id,
                text and "\n".join(kept_lines),
                len(lines),
                len(lines) - len(kept_lines),
            )
        )
    return results


def without_repeated_passages(docs, width: int) -> list[tuple]:
    """Return (`doc_id`, word count, removed word count, removed spans, kept words) per document."""
    min_id_by_window = {}
    for doc_id, text in sorted(
        (d for d in docs if d[0] is not None), key=lambda doc: doc[0]
    ):
        for window in sliding_windows(words(text), width):
            min_id_by_window.setdefault(window, doc_id)
    results = []
    for doc_id, text in docs:
        tokens = words(text)
        windows = [] if doc_id is None else sliding_windows(tokens, width)
        removal_mask = coverage_mask(
            len(tokens),
            (i for i, w in enumerate(windows) if min_id_by_window[w] < doc_id),
            width,
        )
        kept_words = [
            word
            for word, removed in zip(tokens, removal_mask, strict=True)
            if not removed
        ]
        results.append(
            (doc_id, len(tokens), sum(removal_mask), runs(removal_mask), kept_words)
        )
    return results


def without_repeated_bytes(docs, length: int) -> list[tuple]:
    """Return (`doc_id`, byte count, removed byte count, removed spans, kept bytes) per document."""
    contents = [(text or "").encode() for _, text in docs]
    counts = Counter(
        window for content in contents for window in sliding_windows(content, length)
    )
    results = []
    for (doc_id, _), content in zip(docs, contents, strict=True):
        starts = (
            i
            for i, window in enumerate(sliding_windows(content, length))
            if counts[window] > 1
        )
        removal_mask = coverage_mask(len(content), starts, length)
        kept_bytes = bytes(
            byte
            for byte, removed in zip(content, removal_mask, strict=True)
            if not removed
        )
        results.append(
            (doc_id, len(content), sum(removal_mask), runs(removal_mask), kept_bytes)
        )
    return results


def find_base_secrets(text: str | None) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    text = text or ""
    spans = [
        *(
            ("assign", *m.span())
            for m in re.finditer(assignment_pattern, text, re.I | re.A)
            if len(m[2]) >= 6
        ),
        *(
            ("access", *m.span())
            for m in re.finditer("AKIA[A-Z0-9]+", text)
            if len(m[0]) >= 20
        ),
        *(
            ("hex", *m.span())
            for m in re.finditer("[0-9a-f]+", text)
            if len(m[0]) >= 24
        ),
    ]
    return sorted(spans, key=lambda span: span[1])
