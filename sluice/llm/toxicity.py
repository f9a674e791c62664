"""Toxicity scores: logistic regression over hashed word n-grams and skip-grams, trained by FTRL-proximal.

Features are words, word pairs and pairs around one skipped word, hashed into
a fixed number of weights. Per-coordinate learning rates and an L1 penalty
(McMahan et al., "Ad click prediction: a view from the trenches", 2013) leave
few weights that aren't zero, so the model is a small broadcast. Each update
builds on the last, so one task fits a bounded sample of the labelled rows.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.batches import raw_texts, sliced

WEIGHT_BITS = 20
BIAS = 0  # the weight that every text uses
PUNCTUATION_TO_SPACE = bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))


@dataclass(frozen=True)
class Training:
    """About ``max_rows`` labelled rows are used for fitting, chosen by a hash of their id."""

    max_rows: int = 20_000
    passes: int = 3
    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 2.0
    l2: float = 1.0


def features(text: bytes) -> np.ndarray:
    """Weight numbers of a text's words, adjacent pairs and pairs around one word, with repeats."""
    words = text.lower().translate(PUNCTUATION_TO_SPACE).split()
    if not words:
        return np.empty(0, np.int64)
    one = np.fromiter(map(crc32, words), np.uint64, len(words)) + np.uint64(1)
    two = one[:-1] * np.uint64(0x9E3779B97F4A7C15) + one[1:]
    skip = one[:-2] * np.uint64(0xC2B2AE3D27D4EB4F) + one[2:]
    mixed = np.concatenate((one, two, skip)) * np.uint64(0xD6E8FEB86659FD93)
    return (mixed >> np.uint64(64 - WEIGHT_BITS)).astype(np.int64)


def ftrl(examples: list[tuple[int, np.ndarray]], how: Training) -> np.ndarray:
    """Weights after ``how.passes`` over (label, feature numbers) in the given order."""
    z, n = np.zeros(1 << WEIGHT_BITS), np.zeros(1 << WEIGHT_BITS)

    def weights(at):
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - np.where(at == BIAS, 0, how.l1), 0)
        return -shrunk / ((how.beta + np.sqrt(n[at])) / how.alpha + how.l2)

    for _ in range(how.passes):
        for label, at in examples:
            w = weights(at)
            slope = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            z[at] += slope - (np.sqrt(n[at] + slope * slope) - np.sqrt(n[at])) / how.alpha * w
            n[at] += slope * slope
    return weights(np.arange(1 << WEIGHT_BITS))


def train(labelled: DataFrame, how: Training = Training(), id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> np.ndarray:
    """Fit on ``labelled`` rows (id, text, 0/1 label); rows without a label are left out.

    About ``how.max_rows`` rows are used, all if there are fewer. Without any row all weights are
    zero, and every score is one half.
    """
    order = F.xxhash64(F.col(id_col).cast("string"))
    rows = labelled.where(F.col(label_col).isNotNull())
    share = how.max_rows / max(rows.count(), 1)
    cut = int(min(share, 1) * (2**63 - 1))  # a threshold on the hash needs no sort
    chosen = rows.where(order.bitwiseAND(F.lit(2**63 - 1)) <= cut).select(
        order.alias("turn"), F.col(label_col).cast("int").alias("label"), F.col(text_col).alias("text")
    )

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            found = [np.unique(np.append(features(x), BIAS)).astype(np.int32) for x in raw_texts(batch)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("turn", "label")), pa.array(found, pa.list_(pa.int32()))], ["turn", "label", "at"])

    def fit(table: pa.Table) -> pa.Table:
        order = pc.sort_indices(table, sort_keys=[("turn", "ascending"), ("label", "ascending")]).to_pylist()
        labels, at = table.column("label").to_pylist(), [x.values.to_numpy() for x in table.column("at")]  # views, not copies
        w = ftrl([(labels[i], at[i]) for i in order], how)
        kept = np.flatnonzero(w)
        return pa.table({"at": pa.array(kept.astype(np.int32)), "weight": pa.array(w[kept])})

    examples = chosen.mapInArrow(extract, "turn long, label int, at array<int>")
    found = examples.groupBy().applyInArrow(fit, "at int, weight double").toArrow()
    out = np.zeros(1 << WEIGHT_BITS, np.float32)
    out[found.column("at").to_numpy()] = found.column("weight").to_numpy()
    return out


def _scorer(docs: DataFrame, weights: np.ndarray):
    used = np.flatnonzero(weights)
    model = docs.sparkSession.sparkContext.broadcast((used, weights[used]))

    def scores(texts: list[bytes]) -> np.ndarray:
        dense = np.zeros(1 << WEIGHT_BITS, np.float32)
        dense[model.value[0]] = model.value[1]
        sums = np.zeros(len(texts))
        for i, text in enumerate(texts):
            at = features(text)
            sums[i] = dense[np.unique(np.append(at[dense[at] != 0], BIAS))].sum(dtype=np.float64)
        return 1 / (1 + np.exp(-sums))

    return scores


def score(docs: DataFrame, weights: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score``: how likely the whole text is toxic, 0 to 1. Null texts score as empty ones."""
    scores = _scorer(docs, weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores(raw_texts(batch)))], ["doc_id", "score"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "doc_id long, score double")


def drop_toxic(docs: DataFrame, weights: np.ndarray, threshold: float = 0.5, text_col: str = "text") -> DataFrame:
    """The rows whose text scores below ``threshold``, with all their columns."""
    scores = _scorer(docs, weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, text_col):
            yield batch.filter(pa.array(scores(raw_texts(batch, text_col)) < threshold))

    return docs.mapInArrow(run, docs.schema)
