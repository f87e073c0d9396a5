"""Incremental secret scanning of file versions. Each distinct blob is scanned once per rule.

Implemented entirely with built-in Spark expressions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmood.llm.rows import restore_columns, alias_passthrough_columns
from reelmood.operators.frames import total
from reelmood.operators.joins import skew_join
from reelmood.runtime import materialized
from reelmood.sources.stored import Table

MAX_BROADCAST_PAIRS = 200_000


class Rule(NamedTuple):
    """A detection rule that finds leftmost, non-overlapping matches of a Java regex.

    `pattern` must not produce empty matches. A match is reported only if its `secret_group` has at
    least `min_length` characters.
    """

    kind: str
    pattern: str
    secret_group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """A hash of the rule definition, so any change to the rule triggers a rescan."""
        return hashlib.sha256(repr(tuple(self)).encode()).hexdigest()[:16]


# Secret assignments, cloud access keys and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)"""
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        secret_group=2,
        min_length=6,
    ),
    Rule("access", "AKIA[A-Z0-9]{16,}"),
    Rule("hex", "[0-9a-f]{24,}"),
)

# Credentials with a recognisable format.
FORMAT_RULES = (
    Rule("private_key", "-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("url_password", r"://[^\s:/@]{1,256}:[^\s:/@]{3,256}@"),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("bearer", "Bearer [A-Za-z0-9._~+/=-]{20,}"),
)

DEFAULT_RULES = BASE_RULES + FORMAT_RULES


class BlobLedger:
    """A table at `path` that tracks which rule versions have scanned each blob, and their findings.

    Blobs are keyed by the SHA-256 of their content and findings are stored as offsets, so the
    ledger contains no secrets. Each scan is recorded atomically with its findings.

    The methods take `file_versions`: one row per version of each file, with a `text` column and any
    others, such as path and commit. Null text is treated as empty. Duplicate rows are allowed.
    """

    def __init__(
        self, spark: SparkSession, path: str, rules: Sequence[Rule] = DEFAULT_RULES
    ):
        if not rules or len({rule.kind for rule in rules}) < len(rules):
            raise ValueError("give one or more rules, each of a kind of its own")
        self._table = Table(spark, path)
        self._rules = list(rules)

    def scan(self, file_versions: DataFrame) -> DataFrame:
        """Update the ledger and return all rows of `file_versions` with their `findings`.

        Findings are (`kind`, `start`, `end`) in code points, end exclusive, sorted by start and
        then by rule order. Findings from outdated or removed rules are excluded.
        """
        self.update(file_versions)
        current = F.filter(
            "findings", lambda finding: F.array_contains(self._versions(), finding.rule)
        )
        findings_df = self._table.read().select(
            "blob", F.explode(current).alias("found")
        )
        rule_index = (
            F.array_position(self._versions(), F.col("found.rule"))
            .cast("int")
            .alias("number")
        )
        sorted_spans = F.sort_array(
            F.collect_set(F.struct("found.start", rule_index, "found.end"))
        )
        kinds = F.lit([rule.kind for rule in self._rules])
        findings = F.transform(
            sorted_spans,
            lambda span: F.struct(
                F.element_at(kinds, span.number).alias("kind"),
                span.start.alias("start"),
                span.end.alias("end"),
            ),
        )
        df = alias_passthrough_columns(file_versions, "text").withColumn(
            "blob", _content_hash()
        )
        df = skew_join(
            df,
            findings_df.groupBy("blob").agg(findings.alias("findings")),
            "blob",
            "left",
        )
        df = df.withColumn("findings", F.coalesce("findings", F.array()))
        return restore_columns(df, file_versions, "findings")

    def update(self, file_versions: DataFrame) -> int:
        """Scan the (blob, rule version) pairs missing from the ledger and return their count."""
        blobs = file_versions.select(_content_hash().alias("blob"), "text")
        with materialized(self._unseen(blobs)) as unseen:
            n_pairs = unseen.agg(total(F.size("rules"))).first()[0]
            if n_pairs <= MAX_BROADCAST_PAIRS:
                # Broadcast small deltas to avoid shuffling texts that were already scanned.
                pending = blobs.join(F.broadcast(unseen), "blob").dropDuplicates(
                    ["blob"]
                )
            else:
                pending = blobs.dropDuplicates(["blob"]).join(unseen, "blob")
            if n_pairs or not self._table.exists():
                self._table.append(self._scanned(pending))
        return n_pairs

    def _versions(self) -> Column:
        return F.lit([rule.version for rule in self._rules])

    def _unseen(self, blobs: DataFrame) -> DataFrame:
        """Return each distinct `blob` that still needs scanning, with its pending `rules`."""
        distinct_blobs = blobs.select("blob").distinct()
        if not self._table.exists():
            return distinct_blobs.withColumn("rules", self._versions())
        entries = self._table.read().groupBy("blob")
        seen = entries.agg(F.flatten(F.collect_list("rules")).alias("seen"))
        pending_rules = F.array_except(self._versions(), F.coalesce("seen", F.array()))
        unseen = distinct_blobs.join(seen, "blob", "left").select(
            "blob", pending_rules.alias("rules")
        )
        return unseen.filter(F.size("rules") > 0)

    def _scanned(self, pending: DataFrame) -> DataFrame:
        """Scan blobs into ledger rows. End offsets are running sums of gap and match lengths."""
        matches = pending.select(
            "blob", "rules", F.inline_outer(F.concat(*map(_matches, self._rules)))
        )
        match_window = Window.partitionBy("blob", "rule").orderBy("number")
        with_offsets = matches.withColumn(
            "end", F.sum(F.col("gap") + F.col("length")).over(match_window)
        )
        finding = F.struct(
            "rule", (F.col("end") - F.col("length")).alias("start"), "end"
        )
        return with_offsets.groupBy("blob").agg(
            F.first("rules").alias("rules"),
            F.collect_list(F.when(F.col("counts"), finding)).alias("findings"),
        )


def _content_hash() -> Column:
    return F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))


def _matches(rule: Rule) -> Column:
    """Return the length of each match in `text` and its preceding gap, if the rule is pending."""
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.split("text", pattern).alias("gap"),
        F.regexp_extract_all("text", pattern, 0).alias("match"),
        F.regexp_extract_all("text", pattern, rule.secret_group).alias("secret"),
    )
    matches = F.transform(
        parts,
        lambda part, index: F.struct(
            F.lit(rule.version).alias("rule"),
            index.alias("number"),
            F.length(part.gap).alias("gap"),
            F.length(part.match).alias("length"),
            (F.length(part.secret) >= rule.min_length).alias("counts"),
        ),
    )
    rule_applies = F.array_contains("rules", rule.version) & F.rlike("text", pattern)
    return F.when(rule_applies, matches).otherwise(F.array())
