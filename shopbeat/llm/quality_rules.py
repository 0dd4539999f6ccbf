"""Quality rules whose cutoffs are proven on labelled documents to reject few good ones.

Each rule rejects documents that score above a cutoff. All rules are tightened together, a cutoff at a time
in a fixed order from the loosest to the strictest. Within a stratum (a language) a step is accepted while an
exact binomial test on the labelled good documents shows, at the family's confidence, that all cutoffs so far
reject no more than the allowed share of them; the first failure ends the stratum. Testing in a fixed order
needs no correction over steps, and strata share the error level by Bonferroni. Every accepted step keeps the
promise, so the one is used that best tells the labelled good documents from all others.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from shopbeat.llm import textarrays as ta

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")
_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
_REPEAT = 8

#: Rule -> (score in SQL over the measures, cutoffs from loose to strict).
RULES: dict[str, tuple[str, tuple[float, ...]]] = {
    "symbols": ("n_symbols / n_words", (5, 3, 2, 1.5, 1, 0.7, 0.5, 0.3, 0.2, 0.1, 0.05)),
    "repeated_lines": ("n_dup_lines / n_lines", (0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.2)),
    "repeated_words": ("n_repeat_words / n_words", (0.28, 0.25, 0.2, 0.15, 0.1)),
    "long_words": ("word_chars / n_words", (40, 30, 25, 20, 16, 13, 11, 10)),
    "short_words": ("n_words / word_chars", (0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.35)),
}

#: ``(rule, cutoff)`` in the order in which cutoffs are tried: each rule passes evenly from its first to its last.
STEPS = tuple((rule, cutoff) for _, rule, cutoff in sorted(
    ((nth + 1) / len(cutoffs), rule, cutoff) for rule, (_, cutoffs) in RULES.items() for nth, cutoff in enumerate(cutoffs)))


@dataclass(frozen=True)
class FittedRules:
    """Accepted cutoffs: stratum -> rule -> cutoff."""

    cutoffs: dict[str | None, dict[str, float]]

    def rejects(self, stratum: str, measures: str) -> Column:
        """True where a rule of the document's stratum rejects it."""
        verdict = F.lit(False)
        for value, rules in self.cutoffs.items():
            hit = F.lit(False)
            for rule, cutoff in rules.items():
                hit = hit | (F.expr(_scored(rule, measures)) > cutoff)
            verdict = F.when(F.col(stratum).eqNullSafe(F.lit(value)), hit).otherwise(verdict)
        return verdict


def _scored(rule: str, measures: str) -> str:
    top, bottom = RULES[rule][0].split(" / ")
    return f"coalesce(try_divide({measures}.{top}, {measures}.{bottom}), 0)"


def _repeated(hashes: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value: whether its row has an equal one anywhere, and whether an earlier one."""
    own = ta.mixed(hashes + ta.mixed(row.astype(np.uint64)))
    order = np.argsort(own, kind="stable")
    same = own[order][1:] == own[order][:-1]
    several, earlier = np.zeros(len(own), bool), np.zeros(len(own), bool)
    earlier[order[1:]] = same
    several[order[1:]] = same
    several[order[:-1]] |= same
    return several, earlier


def measure(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """The measures of every row of a slice, in the order of ``MEASURES``."""

    def per_row(marks: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(marks))[bounds])

    starts, ends, rows = ta.word_bounds(data, bounds, ~ta.WHITE)
    hashes = ta.SpanHashes(data)
    counts = np.diff(rows)

    newline = np.zeros(256, bool)
    newline[10] = True
    line_starts, line_ends, lines = ta.word_bounds(data, bounds, ~newline)
    worded = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[worded], line_ends[worded]
    lines = np.append(0, np.cumsum(worded))[lines]
    _, again = _repeated(hashes.spans(line_starts, line_ends), np.repeat(np.arange(len(counts)), np.diff(lines)))

    windows = np.maximum(counts - _REPEAT + 1, 0)
    at = ta.ranges(rows[:-1], windows)
    words = ta.SpanHashes(hashes.spans(starts, ends))
    several, _ = _repeated(words.spans(at, at + _REPEAT), np.repeat(np.arange(len(counts)), windows))
    inside = ta.covered(at[several], np.full(int(several.sum()), _REPEAT), len(starts))
    return (
        counts,
        per_row(~ta.WHITE[data] & ((data & 0xC0) != 0x80)),
        per_row(_SYMBOLS[data]),
        np.diff(lines),
        np.diff(np.append(0, np.cumsum(again))[lines]),
        np.diff(np.append(0, np.cumsum(inside))[rows]),
    )


def with_measures(documents: DataFrame) -> DataFrame:
    """The documents with a struct column ``measures``, in place of any column of that name."""
    documents = documents.drop("measures")
    names = [*documents.columns, "measures"]
    at = names.index("text")
    struct = StructType([StructField(name, LongType()) for name in MEASURES])
    schema = StructType([*documents.schema.fields, StructField("measures", struct)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [measure(data, bounds) for _, data, bounds in ta.text_slices(batch.column(at))]
            if found:
                columns = [pa.array(np.concatenate(x)) for x in zip(*found, strict=True)]
                values = pa.StructArray.from_arrays(columns, list(MEASURES))
                yield pa.RecordBatch.from_arrays([*batch.columns, values], names)

    return documents.mapInArrow(run, schema)


def base_failed(measures: str = "measures") -> Column:
    """Too short, or too much of the text inside repeated windows of eight words."""
    return F.expr(f"{measures}.n_words < 20 or 100 * {measures}.n_repeat_words > 30 * {measures}.n_words")


def _binomial_tail(rejected: int, total: int, rate: float) -> float:
    """Chance of at most ``rejected`` in ``total`` draws at ``rate``."""
    if total == 0:
        return 1.0
    logs = [math.lgamma(total + 1) - math.lgamma(k + 1) - math.lgamma(total - k + 1)
            + k * math.log(rate) + (total - k) * math.log1p(-rate) for k in range(rejected + 1)]
    top = max(logs)
    return math.exp(top) * sum(math.exp(x - top) for x in logs)


def _first_step(measures: str) -> Column:
    """The first of ``STEPS`` that rejects a document; null if none does."""
    return F.array_min(F.array(*(
        F.when(F.expr(_scored(rule, measures)) > cutoff, F.lit(nth)) for nth, (rule, cutoff) in enumerate(STEPS))))


def fit_rules(documents: DataFrame, labels: DataFrame, stratum: str = "lang", false_rejects: float = 0.01,
              error: float = 0.05) -> FittedRules:
    """Cutoffs that together reject at most ``false_rejects`` of a stratum's good documents.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good). The statement holds for all strata at once with
    probability ``1 - error``. Every labelled document counts; one short row per stratum that has enough
    labels for any cutoff reaches the driver (at the defaults 299, or 436 with four strata).
    """
    good = labels.where("quality = 1").select("doc_id").distinct()
    enough = math.ceil(math.log(error) / math.log1p(-false_rejects))
    measured = with_measures(documents.select("doc_id", "text", F.col(stratum).alias("stratum")))
    measured = measured.where(~base_failed()).select("doc_id", "stratum", _first_step("measures").alias("step"))
    good_one = F.col("good").isNotNull()
    rows = (
        measured.join(good.withColumn("good", F.lit(True)), "doc_id", "left").groupBy("stratum", "step")
        .agg(F.count_if(good_one).alias("good"), F.count_if(~good_one).alias("rest")).groupBy("stratum")
        .agg(F.sum("good").alias("good"), F.sum("rest").alias("rest"), F.collect_list(F.struct("step", "good", "rest")).alias("steps"))
        .where(F.col("good") >= enough).collect()
    )
    fitted: dict[str | None, dict[str, float]] = {}
    for row in rows:
        counts = {step["step"]: step for step in row["steps"]}
        good_gone = rest_gone = best = chosen = 0
        for nth in range(len(STEPS)):
            if nth in counts:
                good_gone += counts[nth]["good"]
                rest_gone += counts[nth]["rest"]
            if _binomial_tail(good_gone, row["good"], false_rejects) > error / len(rows):
                break
            gain = rest_gone / max(row["rest"], 1) - good_gone / row["good"]
            if gain > best:
                best, chosen = gain, nth + 1
        if chosen:
            fitted[row["stratum"]] = dict(STEPS[:chosen])
    return FittedRules(fitted)


def judge(documents: DataFrame, rules: FittedRules, stratum: str = "lang") -> DataFrame:
    """The documents with ``measures(...)``, ``base_failed`` and ``kept``.

    ``documents`` has ``doc_id``, ``text`` and the stratum column. A null text reads as empty and fails, and
    input columns named like the new ones are replaced. A stratum without cutoffs (a rare or null one) is
    judged by the base rules alone.
    """
    measured = with_measures(documents).withColumn("base_failed", base_failed())
    return measured.withColumn("kept", ~F.col("base_failed") & ~rules.rejects(stratum, "measures"))
