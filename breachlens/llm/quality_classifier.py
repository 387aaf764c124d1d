"""Text quality from a generalised additive model with pairwise interactions.

The model is a sum of lookup tables: one over the bins of each feature and a few
over the bins of two features together.  It is fitted by boosting in cycles: each
turn a shallow tree over one feature is fitted to what is still unexplained and
added, damped, to that feature's table, so no feature takes credit for another.
Pairs are then ranked by how much a table over both would still explain, and the
best are boosted the same way.  Scoring looks up a text's bins and adds.

The model learns from at most ``SAMPLE`` labelled documents, those with the
smallest hashes of their ids; it is a few kilobytes, whatever the corpus.  A null
text counts as empty, and every text gets a score.  With labels of one kind only,
or none, all texts get the share of good labels (0.5 if there are none).  Repeated
rows score alike, and texts of any length are measured whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from breachlens.llm.batches import map_batches, pieces, raw_texts, remainder_is_one
from breachlens.llm.quality_rules import measure_texts

SAMPLE = 20_000
BINS, PAIR_BINS, PAIRS = 32, 8, 4
CYCLES, RATE, LEAVES = 150, 0.1, 3
DIGITS, MARKS = b"0123456789", b".,;:!?"
FEATURES = ("symbol_share", "dup_line_share", "stutter_share", "capital_share", "repeat_share", "digit_share",
            "mark_share", "word_length", "length")


def features_of(column: pa.Array) -> np.ndarray:
    """A row of features for each text, in the order of ``FEATURES``."""
    found = measure_texts(column)
    letters = np.maximum(found["word_chars"], 1)
    texts = raw_texts(column)
    without = [np.array([len(text) - len(text.translate(None, kind)) for text in texts]) for kind in (DIGITS, MARKS)]
    words = np.maximum(found["n_words"], 1)
    return np.column_stack([
        *[found[name] for name in FEATURES[:4]], found["n_repeat_words"] / words, *[own / letters for own in without],
        found["word_chars"] / words, np.log1p(found["n_words"])]).reshape(len(column), len(FEATURES))


class AdditiveModel(NamedTuple):
    start: float
    edges: list[np.ndarray]  # of each feature's bins
    tables: np.ndarray  # feature, bin
    pairs: list[tuple[int, int]]
    pair_tables: np.ndarray  # pair, coarse bin of one feature, of the other

    def scores(self, features: np.ndarray) -> np.ndarray:
        bins = binned(features, self.edges)
        total = self.start + self.tables[np.arange(len(self.edges)), bins].sum(1)
        for (a, b), table in zip(self.pairs, self.pair_tables):
            total += table[coarse(bins[:, a]), coarse(bins[:, b])]
        return 1 / (1 + np.exp(-total))


def binned(features: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    return np.column_stack([np.searchsorted(own, features[:, i]) for i, own in enumerate(edges)])


def coarse(bins: np.ndarray) -> np.ndarray:
    return bins * PAIR_BINS // BINS


def bin_edges(values: np.ndarray) -> np.ndarray:
    """Edges between bins: half at even ranks, half at even steps of the range,
    so that rare but telling values get bins of their own."""
    ranks = np.quantile(values, np.linspace(0, 1, BINS // 2 + 1)[1:-1])
    steps = np.linspace(values.min(), values.max(), BINS // 2 + 2)[1:-1]
    return np.unique(np.concatenate([ranks, steps]))[:BINS - 1]


def leaf_values(gradient: np.ndarray, weight: np.ndarray, leaves: int = LEAVES) -> np.ndarray:
    """A shallow tree over ordered bins: split where it explains most, leaf by
    leaf; each bin gets its leaf's Newton step."""
    parts = [(0, len(gradient))]
    sums = np.concatenate([[0], np.cumsum(gradient)]), np.concatenate([[0], np.cumsum(weight)])

    def worth(a, b):
        return (sums[0][b] - sums[0][a]) ** 2 / (sums[1][b] - sums[1][a] + 1)

    while len(parts) < leaves:
        gains = [(float((gain := worth(a, cuts) + worth(cuts, b) - worth(a, b)).max()), a, b, a + 1 + int(gain.argmax()))
                 for a, b in parts if len(cuts := np.arange(a + 1, b))]
        if not gains or max(gains)[0] <= 1e-12:
            break
        _, a, b, cut = max(gains)
        parts.remove((a, b))
        parts += [(a, cut), (cut, b)]
    values = np.zeros(len(gradient))
    for a, b in parts:
        values[a:b] = (sums[0][b] - sums[0][a]) / (sums[1][b] - sums[1][a] + 1)
    return values


def fit(features: np.ndarray, good: np.ndarray) -> AdditiveModel:
    """Fit main effects, then the best pairs, to 0/1 labels."""
    share = (good.sum() + 0.5) / (len(good) + 1)
    start = float(np.log(share / (1 - share)))
    width = features.shape[1]
    tables, pair_tables = np.zeros((width, BINS)), np.zeros((0, PAIR_BINS, PAIR_BINS))
    if len(set(good.tolist())) < 2:
        return AdditiveModel(start, [np.zeros(0)] * width, tables, [], pair_tables)
    edges = [bin_edges(features[:, i]) for i in range(width)]
    bins = binned(features, edges)
    total = np.full(len(good), start)

    def unexplained(codes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        return (np.bincount(codes, good - chance, size), np.bincount(codes, chance * (1 - chance), size))

    for _ in range(CYCLES):
        for i in range(width):
            step = RATE * leaf_values(*unexplained(bins[:, i], BINS))
            tables[i] += step
            total += step[bins[:, i]]
    cells = {(a, b): coarse(bins[:, a]) * PAIR_BINS + coarse(bins[:, b]) for a in range(width) for b in range(a)}
    gains = {}
    for pair, codes in cells.items():
        gradient, weight = unexplained(codes, PAIR_BINS ** 2)
        gains[pair] = float((gradient ** 2 / (weight + 1)).sum())
    pairs = sorted(gains, key=gains.__getitem__, reverse=True)[:PAIRS]
    pair_tables = np.zeros((len(pairs), PAIR_BINS, PAIR_BINS))
    for _ in range(CYCLES // 3):
        for number, pair in enumerate(pairs):
            gradient, weight = (part.reshape(PAIR_BINS, PAIR_BINS) for part in unexplained(cells[pair], PAIR_BINS ** 2))
            # a tree over one feature, then one over the other within each of its halves
            cut = max(range(1, PAIR_BINS), key=lambda at: abs(gradient[:at].sum() - gradient[at:].sum()))
            step = np.vstack([np.tile(leaf_values(gradient[rows].sum(0), weight[rows].sum(0), 2), (size, 1))
                              for rows, size in ((slice(cut), cut), (slice(cut, None), PAIR_BINS - cut))]) * RATE
            pair_tables[number] += step
            total += step.reshape(-1)[cells[pair]]
    return AdditiveModel(start, edges, tables, pairs, pair_tables)


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", sample: int = SAMPLE) -> AdditiveModel:
    """Fit the model to a bounded sample of the labelled documents.  ``labels``
    has one ``quality`` (0 or 1) per id; of repeated ids the smallest counts."""
    marks = (labels.where(F.col("quality").isin(0, 1)).groupBy(F.col(key).alias("id"))
             .agg(F.min("quality").cast("int").alias("good")).orderBy(F.xxhash64("id"), "id").limit(sample))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            rows = features_of(piece.column("text"))
            yield pa.RecordBatch.from_arrays([piece.column("good"), pa.array(rows.tolist(), pa.list_(pa.float64()))],
                                             ["good", "features"])

    # At most ``sample`` ids and labels of a few bytes each are broadcast.
    chosen = docs.select(F.col(key).alias("id"), "text").join(F.broadcast(marks), "id").select("good", "text")
    rows = map_batches(chosen, run, "good int, features array<double>").limit(2 * sample).collect()
    features = np.array([row["features"] for row in rows], float).reshape(len(rows), len(FEATURES))
    return fit(features, np.array([row["good"] for row in rows], np.int64))


def classify(docs: DataFrame, model: AdditiveModel, columns: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``score`` (0 to 1) and ``predicted`` for every document, beside ``columns``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            scores = model.scores(features_of(piece.column("text")))
            yield pa.RecordBatch.from_arrays(
                [*[piece.column(name) for name in columns], pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))],
                [*columns, "score", "predicted"])

    kinds = [f"`{name}` {docs.schema[name].dataType.simpleString()}" for name in columns]
    return map_batches(docs.select(*columns, "text"), run, ", ".join([*kinds, "score double", "predicted int"]))


def keep_likely_good(docs: DataFrame, labels: DataFrame, key: str = "doc_id") -> DataFrame:
    """The documents whose score is at least 0.5, with all their columns."""
    model = train(docs, labels, key)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            yield piece.filter(pa.array(model.scores(features_of(piece.column("text"))) >= 0.5))

    return map_batches(docs, run, docs.schema)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document by a model of two thirds of the labelled ones."""
    docs, labels = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "labels"))
    model = train(docs, labels.where(~remainder_is_one("doc_id", 3)))
    marked = docs.select("doc_id", "text", remainder_is_one("doc_id", 3).alias("held_out"))
    return classify(marked, model, ("doc_id", "held_out"))
