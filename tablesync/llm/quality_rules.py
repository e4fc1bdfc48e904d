"""Quality rules whose cutoffs are chosen so that few good documents are lost.

Each rule rejects documents whose value lies above a cutoff.  Documents labelled good
show how many good ones a cutoff would reject.  A cutoff is used only if an exact
binomial test on them shows, for its stratum, that the true share stays below the
allowed one.  Cutoffs of one rule are tried from loose to strict up to the first that
fails, which needs no correction; the chance of error is divided over rules and strata.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tablesync.llm.tables import quoted, replacing
from tablesync.llm.words import SPACES, Texts, find_words, mixed, shingles, slices, span_hashes

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Value of each rule, and its cutoffs from loose to strict.
RULES = {
    "symbols_per_word": (lambda c: c["n_symbols"] / c["n_words"], [2.0, 1.5, 1.0, 0.7, 0.5, 0.3, 0.2, 0.1]),
    "duplicate_lines": (lambda c: c["n_dup_lines"] / c["n_lines"], [0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.2]),
    "repeated_words": (lambda c: c["n_repeat_words"] / c["n_words"], [0.29, 0.25, 0.2, 0.15, 0.1]),
    "word_length": (lambda c: c["word_chars"] / c["n_words"], [40.0, 30.0, 25.0, 20.0, 16.0, 13.0]),
}


def _repeats(keys: np.ndarray) -> np.ndarray:
    """Which keys occur twice or more."""
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
    return twice[at] == keys


def _count(texts: Texts) -> np.ndarray:
    data, bounds, n = texts.data, texts.bounds, len(texts.bounds) - 1
    words = find_words(texts)

    def per_text(marks: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(marks)])
        return total[bounds[1:]] - total[bounds[:-1]]

    breaks = np.flatnonzero(data == 10)
    start = np.sort(np.concatenate([bounds[:-1], breaks + 1]))
    end = np.sort(np.concatenate([bounds[1:], breaks]))
    owner = np.repeat(np.arange(n), np.diff(np.searchsorted(breaks, bounds)) + 1)
    worded = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    start, end, owner = start[worded], end[worded], owner[worded]
    lines = np.unique(np.stack([owner.astype(np.uint64), span_hashes(data, start, end)]), axis=1) if len(start) else np.zeros((2, 0))
    n_lines = np.bincount(owner, minlength=n)

    window, first = shingles(words, WINDOW)
    repeated = first[_repeats(window ^ mixed(words.text[first].astype(np.uint64) + np.uint64(1)))]
    depth = np.zeros(len(words.text) + 1, np.int64)
    np.add.at(depth, repeated, 1)
    np.subtract.at(depth, repeated + WINDOW, 1)
    covered = np.cumsum(depth[:-1]) > 0

    return np.stack([
        np.bincount(words.text, minlength=n),
        per_text(~SPACES[data] & ((data & 0xC0) != 0x80)),
        per_text(SYMBOLS[data]),
        n_lines - np.bincount(lines[0].astype(np.int64), minlength=n),
        np.bincount(words.text[covered], minlength=n),
        n_lines,
    ])


@F.arrow_udf(StructType([StructField(c, LongType()) for c in COUNTS]))
def text_counts(texts: pa.Array) -> pa.Array:
    """Count words, symbols and repetition in whole texts; null gives zeros."""
    parts = [_count(part) for part in slices(texts)]
    counts = np.concatenate(parts, axis=1) if parts else np.zeros((len(COUNTS), 0), np.int64)
    return pa.StructArray.from_arrays([pa.array(c.astype(np.int64)) for c in counts], names=list(COUNTS))


def base_failed(c: Column) -> Column:
    return (c["n_words"] < MIN_WORDS) | (100 * c["n_repeat_words"] > MAX_REPEAT_PERCENT * c["n_words"])


def binomial_at_most(k: int, n: int, p: float) -> float:
    """P(X <= k) for X ~ Binomial(n, p), summed from the largest term down; exact for k below n p."""
    if k >= n * p:
        return 1.0
    log_term = math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1) + k * math.log(p) + (n - k) * math.log1p(-p)
    term = total = math.exp(log_term)
    while k > 0 and term > 1e-17 * total:
        term *= k * (1 - p) / ((n - k + 1) * p)
        k, total = k - 1, total + term
    return min(total, 1.0)


def choose_cutoffs(counted: DataFrame, labels: DataFrame, key: str, stratum: str, max_loss: float = 0.02, error: float = 0.05) -> dict:
    """Cutoffs as {stratum: {rule: cutoff}} from ``counted`` (key, stratum, counts) and
    ``labels`` (key, quality: 1 is good).

    With probability ``1 - error``, no rule rejects more than ``max_loss`` of the good
    documents of a stratum that has enough of them to prove it; a rule without a proven
    cutoff is off there.  All labelled documents together are a stratum as well, under the
    name None.  Its cutoffs serve where a stratum has too few good documents to prove any, up
    to the strictest at which these few lose no more than ``max_loss``.  Without enough labels
    at all, nothing is rejected.  One row of counts for each stratum reaches the driver.  A
    document is good if any of its labels says so.
    """
    good = labels.where("quality = 1").select(F.col(quoted(key)).alias("_key")).distinct()
    held = counted.join(good, F.col(quoted(key)) == F.col("_key"), "left_semi").where(~base_failed(F.col("counts")))
    names = [(rule, cutoff) for rule, (_, cutoffs) in RULES.items() for cutoff in cutoffs]
    over = [F.count_if(RULES[rule][0](F.col("counts")) > cutoff) for rule, cutoff in names]
    by = F.coalesce(F.col(quoted(stratum)), F.lit("")).alias("stratum")
    found = {row["stratum"]: (row["n"], row["over"]) for row in held.groupBy(by).agg(F.count("*").alias("n"), F.array(*over).alias("over")).collect()}
    found[None] = (sum(n for n, _ in found.values()), [sum(x) for x in zip(*(x for _, x in found.values()), strict=True)] or [0] * len(names))
    chance = error / (len(RULES) * len(found))
    chosen: dict = {name: {} for name in found}
    for name in sorted(found, key=lambda name: name is not None):
        n, lost = found[name]
        counts = dict(zip(names, lost, strict=True))
        too_few = name is not None and binomial_at_most(0, n, max_loss) > chance
        for rule, (_, cutoffs) in RULES.items():
            for cutoff in cutoffs:
                if too_few:
                    fails = cutoff < chosen[None].get(rule, math.inf) or counts[rule, cutoff] > max_loss * n
                else:
                    fails = binomial_at_most(counts[rule, cutoff], n, max_loss) > chance
                if fails:
                    break
                chosen[name][rule] = cutoff
    return chosen


def verdict(counts: Column, stratum: Column, cutoffs: dict) -> Column:
    """True for documents that pass the fixed limits and the cutoffs of their stratum.

    Strata without cutoffs of their own, not even an empty set, are held to those of all documents.
    """

    def passes(rules: dict) -> Column:
        return ~F.greatest(F.lit(False), F.lit(False), *(RULES[rule][0](counts) > cutoff for rule, cutoff in rules.items()))

    kept = passes(cutoffs.get(None, {}))
    for name, rules in cutoffs.items():
        if name is not None:
            kept = F.when(F.coalesce(stratum, F.lit("")) == name, passes(rules)).otherwise(kept)
    return F.when(base_failed(counts), False).otherwise(kept)


def judge(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", stratum: str = "lang") -> DataFrame:
    """Add ``counts`` and ``kept`` to every document.

    Null text counts as empty and fails; a null stratum is a stratum of its own; an
    empty table gives an empty result.  Columns named counts or kept are replaced.
    """
    counted = replacing(docs, counts=text_counts(F.col(quoted(text))))
    cutoffs = choose_cutoffs(counted, labels, key, stratum)
    return replacing(counted, kept=verdict(F.col("counts"), F.col(quoted(stratum)), cutoffs))
