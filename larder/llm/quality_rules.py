"""Quality rules as a bitmask ledger.

Every rule is evaluated once per document.  The ledger keeps the measurements and one integer
whose bit ``i`` says that rule ``i`` failed.  A policy is a named, versioned set of rules: to
apply one, or to ask what a document set would look like without one of its rules, only the
integers are read again, never the texts.

NULL and empty texts have no words, so they fail ``few_words``.  Repeated rows are judged alike,
an empty table gives an empty ledger, and columns of the input never clash with those of the
ledger, because ``apply_policy`` returns the input's columns alone.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.common import ROW, packed, unpacked, utf8
from larder.llm.text_measures import measures


@dataclass(frozen=True)
class Rule:
    """A document fails when ``fails`` (SQL over the measurements) is true."""

    name: str
    fails: str


# The position of a rule is its bit in stored ledgers: append new rules, never move old ones.
RULES = (
    Rule("few_words", "n_words < 10"),
    Rule("repeated_phrases", "100 * n_repeat_words > 20 * n_words"),
    Rule("symbols", "100 * n_symbols > 20 * n_words"),
    Rule("exclamations", "100 * n_exclaims > 25 * n_words"),
    Rule("capitals", "n_ascii_letters >= 20 and 100 * n_upper > 45 * n_ascii_letters"),
    Rule("repeated_lines", "n_lines >= 4 and 100 * n_dup_lines > 50 * n_lines"),
    Rule("few_distinct_words", "n_words >= 50 and 100 * n_distinct_words < 2 * n_words"),
    Rule("mostly_digits", "100 * n_digits > 60 * n_bytes"),
)

BASE = "base"
CURRENT = "2"
# Versions stay as published, so that an earlier selection can be made again from its ledger.
POLICIES = {
    BASE: ("few_words", "repeated_phrases"),
    "1": ("few_words", "repeated_phrases", "symbols", "repeated_lines"),
    CURRENT: tuple(rule.name for rule in RULES),
}


def policy_mask(version: str, rules: tuple[Rule, ...] = RULES) -> int:
    """The bits of the rules that a policy holds."""
    return sum(1 << i for i, rule in enumerate(rules) if rule.name in POLICIES[version])


def failure_bits(measured: str, rules: tuple[Rule, ...] = RULES) -> Column:
    """The failed rules of a struct of measurements, as one integer."""
    bits = F.lit(0).cast("bigint")
    for i, rule in enumerate(rules):
        fails = F.expr(re.sub(r"\b(n_\w+)", rf"{measured}.\1", rule.fails))
        bits = bits.bitwiseOR(F.when(fails, F.lit(1 << i)).otherwise(F.lit(0)).cast("bigint"))
    return bits


def ledger(docs: DataFrame) -> DataFrame:
    """doc_id, the measurements and ``failed_rules`` of every document."""
    measured = docs.select("doc_id", measures(utf8()).alias("measured"))
    return measured.select("doc_id", "measured.*", failure_bits("measured").alias("failed_rules"))


def passes(failed_rules: Column, version: str = CURRENT) -> Column:
    """True where no rule of the policy failed."""
    return failed_rules.bitwiseAND(F.lit(policy_mask(version))) == 0


def apply_policy(docs: DataFrame, version: str = CURRENT) -> DataFrame:
    """The documents that the policy keeps, with the columns they came with."""
    measured = packed(docs).withColumn("measured", measures(utf8(f"{ROW}.text")))
    return unpacked(measured.where(passes(failure_bits("measured"), version)))


def ablation(kept_ledger: DataFrame, version: str = CURRENT) -> DataFrame:
    """For each rule of a policy: how many documents fail it, how many fail nothing else, and how
    many the policy would keep without it.  One aggregation over the stored bits."""
    mask = policy_mask(version)
    held = [(i, r.name) for i, r in enumerate(RULES) if mask >> i & 1]
    failed = F.col("failed_rules").bitwiseAND(F.lit(mask))
    count = lambda condition: F.coalesce(F.sum(condition.cast("bigint")), F.lit(0))
    totals = kept_ledger.agg(*[
        F.struct(
            F.lit(name).alias("rule"),
            count(failed.bitwiseAND(F.lit(1 << i)) != 0).alias("n_failed"),
            count(failed == (1 << i)).alias("n_failed_only_this"),
            count(failed.bitwiseAND(F.lit(mask & ~(1 << i))) == 0).alias("n_kept_without"),
        ).alias(name)
        for i, name in held
    ])
    return totals.select(F.inline(F.array(*[F.col(name) for _, name in held])))
