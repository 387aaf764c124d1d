"""Benchmark passages in training documents, found by latent semantic retrieval.

Documents and benchmark items are compared as passages of ``PASSAGE`` words with
TF-IDF weights.  A randomised singular value decomposition of all passages gives a
space of few dimensions: random mixtures of the benchmark's passages are multiplied
once by the matrix of all passages and its transpose, summed over the cluster, and
made orthogonal.  (Cosines do not depend on how such a basis is turned, so the last
small decomposition is left out.)  In this space every passage of every document is
compared with those of the benchmark.

Passages with a cosine of at least ``COSINE`` are candidates.  A candidate counts
if the longest common subsequence of the item and the text around the passage has
at least ``COMMON`` of the item's words, and if the answer is there too: at least
half the words of the item's answer, or, without one, of its rarest words.  So
paraphrases with some words changed, added or left out are found.  Documents that
lack the answers of all items can hold no leak and are left out of the comparison.

The words around a short item hide it from a comparison of whole passages.  So items
shorter than a passage are also sought as quotes: wherever a document has at least
``QUOTED`` of an item's words close together, the common subsequence is taken there.
This leaves no verbatim copy out, whatever the size of the benchmark.

A document may quote only a part of a long item.  Items of two passages or more are
therefore also sought in parts a little shorter than a passage, each in the same way as a
short item, so ``PART + HALF`` consecutive words of an item are always found.  The common
share is then that of the part.

Items under ``LEAST_WORDS`` words turn up by chance.  They count only word for word,
and only with an answer of their own near by that has a word the item lacks; without
such an answer they match nothing, nor do null and empty texts.

The benchmark is a stated set of queries, taken in sets of at most ``ITEMS`` items and
``TERMS`` distinct words.  Only its own words matter to any of the steps, so each
document is read once for each set and kept as the places of those words.  Repeated
items and documents are all reported.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from breachlens.llm.batches import map_batches, pieces, raw_texts, words_of, written

ITEMS = 2_000
PASSAGE = 32
HALF = PASSAGE // 2
#: Words of a part of a long item.
PART = PASSAGE - 1
LEAST_WORDS = 5
COSINE = 0.5
COMMON = 0.6
#: Share of a short item's words that a quote has; fewer could meet by chance.
QUOTED = 0.75
RANK = 96
#: Distinct words of a set of items, which bounds what is broadcast.  An item with
#: more is a set of its own.
TERMS = 1 << 15
RARE = 4
#: Words in up to so many documents, or one in a thousand, are equally rare.  Else the
#: very words that a paraphrase leaves out would be the rarest, and be missed in it.
FEW = 8
#: Words in more than about a seventh of the documents (e to this power) carry no
#: weight in the vectors, unless they are among the rarest of an item.
TELLING = 2.0


class Query:
    """A set of benchmark items with their words numbered."""

    def __init__(self, items: list):
        self.ids = [item["item_id"] for item in items]
        words = [words_of((item["text"] or "").encode()) for item in items]
        parts = [(number, own[start:start + PART]) for number, own in enumerate(words) if len(own) >= 2 * PASSAGE
                 for start in (*range(0, len(own) - PART, HALF), len(own) - PART)]
        #: The item that each text is, or is a part of; whole items come first.
        self.source = [*range(len(items)), *(number for number, _ in parts)]
        words += [own for _, own in parts]
        answers = [words_of((items[number]["answer"] or "").encode()) for number in self.source]
        #: Very short items with an answer that tells them from chance.
        self.brief = [number for number, (own, answer) in enumerate(zip(words, answers))
                      if 0 < len(own) < LEAST_WORDS and set(answer) - set(own)]
        known = {word for own in words for word in own}.union(*(answers[number] for number in self.brief))
        self.terms = {word: number for number, word in enumerate(sorted(known))}
        self.items = [np.array([self.terms[word] for word in own], np.int64) for own in words]
        self.answers = [{self.terms[word] for word in own if word in self.terms} for own in answers]
        self.bits = [common_bits(own.tolist()) for own in self.items]
        self.sought = np.array([len(own) >= LEAST_WORDS for own in words], bool)
        self.sought[self.brief] = True

    def weigh(self, documents: int, holding: np.ndarray) -> None:
        """Weights by how few documents hold a word; the rarest words stand in for a missing answer."""
        rarity = np.log((documents + 1) / (holding + 1)) + 1e-3
        rank = np.maximum(holding, max(FEW, documents // 1000))
        rarest = [sorted(set(own.tolist()), key=lambda term: (rank[term], term))[:RARE] for own in self.items]
        self.answers = [own or set(terms) for own, terms in zip(self.answers, rarest)]
        telling = rarity >= TELLING
        telling[[term for terms in rarest for term in terms]] = True
        self.weights = np.where(telling, rarity, 0).astype(np.float32)
        self.answer_terms = np.array([term for own in self.answers for term in sorted(own)], np.int64)
        self.answer_edges = np.cumsum([0, *map(len, self.answers)])

        self.quotable = np.array([number for number, own in enumerate(self.items)
                                  if LEAST_WORDS <= len(own) < PASSAGE], np.int64)
        lengths = np.array([len(self.items[number]) for number in self.quotable], np.int64)
        self.quote_terms = np.concatenate([np.zeros(0, np.int64), *[self.items[number] for number in self.quotable]])
        self.quote_starts = np.cumsum(lengths) - lengths
        self.quote_needs = np.ceil(QUOTED * lengths).astype(np.int64)

    def brief_quotes(self, places: np.ndarray, terms: np.ndarray) -> Iterator[int]:
        """Very short items that stand in a document word for word, with their answer near by."""
        held = set(terms.tolist()) if self.brief else set()
        for item in self.brief:
            own = self.items[item]
            if not held.issuperset(own.tolist()):
                continue
            starts = places[terms == own[0]]
            for offset, term in enumerate(own.tolist()):
                starts = starts[np.isin(starts + offset, places[terms == term])]
            if any(self.common_share(item, places, terms, start, start + len(own)) for start in starts.tolist()):
                yield item

    def quotes(self, places: np.ndarray, terms: np.ndarray) -> Iterator[tuple[int, float]]:
        """Short items quoted in a document, with the share of their words in common."""
        if not len(self.quotable) or not len(terms):
            return
        held = np.zeros(len(self.terms), np.uint8)
        held[terms] = 1
        counts = np.add.reduceat(held[self.quote_terms], self.quote_starts, dtype=np.int64)
        for number in np.flatnonzero(counts >= self.quote_needs).tolist():
            item, need = int(self.quotable[number]), int(self.quote_needs[number])
            own, answer = self.items[item], self.answers[item]
            if 2 * sum(held[term] for term in answer) < len(answer):
                continue
            at = places[np.isin(terms, own)]
            width = len(own) + len(own) // 4
            last = at[need - 1:]
            starts = at[:len(last)][last - at[:len(last)] < width]
            best, after = 0.0, -1
            for start in starts.tolist():
                if start >= after:
                    after = start + width
                    best = max(best, self.common_share(item, places, terms, start, after + width))
            if best >= QUOTED:
                yield item, best

    def common_share(self, item: int, places: np.ndarray, terms: np.ndarray, start: int, end: int) -> float:
        """Share of the item's words in common with a stretch of text; 0 without the answer in or near it."""
        first, last, near, far = np.searchsorted(places, [start, end, start - PASSAGE, end + PASSAGE])
        answer = self.answers[item]
        if 2 * len(answer.intersection(terms[near:far].tolist())) < len(answer):
            return 0.0
        length = len(self.items[item])
        return common_length(self.bits[item], length, terms[first:last].tolist()) / length

    def answered(self, terms: np.ndarray, edges: np.ndarray) -> np.ndarray:
        """For each document and item, whether the whole document has half the answer's words."""
        held = np.zeros((len(edges) - 1, max(1, len(self.terms))), bool)
        held[np.repeat(np.arange(len(held)), np.diff(edges)), terms] = True
        sums = np.zeros((len(held), len(self.answer_terms) + 1), np.int32)
        np.cumsum(held[:, self.answer_terms], axis=1, out=sums[:, 1:])
        enough = 2 * np.diff(sums[:, self.answer_edges], axis=1) >= np.diff(self.answer_edges)
        return enough & self.sought

    def passages(self) -> tuple[np.ndarray, np.ndarray]:
        """TF-IDF rows of the items' passages, and the item of each."""
        spans = [(number, start) for number, own in enumerate(self.items[:len(self.ids)]) if len(own) >= LEAST_WORDS
                 for start in range(0, max(1, len(own) - HALF), HALF)]
        rows = np.zeros((len(spans), max(1, len(self.terms))), np.float32)
        for row, (number, start) in zip(rows, spans):
            own = self.items[number][start:start + PASSAGE]
            np.add.at(row, own, self.weights[own])
        return unit(rows), np.array([number for number, _ in spans], np.int64)


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def common_bits(words: list[int]) -> dict[int, int]:
    """For each word a number with a bit set at every place that holds it."""
    bits: dict[int, int] = {}
    for place, word in enumerate(words):
        bits[word] = bits.get(word, 0) | 1 << place
    return bits


def common_length(bits: dict[int, int], length: int, other: list[int]) -> int:
    """Length of the longest common subsequence, all places of one text at a time."""
    full = (1 << length) - 1
    row = full
    for word in other:
        match = row & bits.get(word, 0)
        row = ((row + match) | (row - match)) & full
    return length - row.bit_count()


def encoded(docs: DataFrame, query: Query, key: str) -> DataFrame:
    """The documents as places and numbers of the benchmark's words."""
    terms = docs.sparkSession.sparkContext.broadcast(query.terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            found = []
            for text in raw_texts(piece.column("text")):
                numbers = np.array([terms.value.get(word, -1) for word in words_of(text)], np.int32)
                places = np.flatnonzero(numbers >= 0).astype(np.int32)
                found.append((places, numbers[places]))
            yield pa.RecordBatch.from_arrays(
                [piece.column("id"), piece.column("text_key"),
                 *[pa.array([own[side] for own in found], pa.list_(pa.int32())) for side in (0, 1)]],
                ["id", "text_key", "places", "terms"])

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("id"), F.xxhash64("text").alias("text_key"), "text")
    return written(map_batches(rows, run, f"id {kind}, text_key long, places array<int>, terms array<int>"), "encoded")


def flat(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All places and terms of a batch in a row, and where each document begins."""
    columns = [batch.column(name) for name in ("places", "terms")]
    places, terms = (column.flatten().to_numpy(zero_copy_only=False) for column in columns)
    lengths = np.array([len(own) for own in columns[0]], np.int64)
    return places, terms.astype(np.int64), np.concatenate([[0], np.cumsum(lengths)])


def weighty(places: np.ndarray, terms: np.ndarray, edges: np.ndarray, weights: np.ndarray,
            documents: np.ndarray | bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The same without words that carry no weight, and only for the marked documents."""
    kept = (weights[terms] > 0) & np.repeat(np.broadcast_to(documents, len(edges) - 1), np.diff(edges))
    return places[kept], terms[kept], np.concatenate([[0], np.cumsum(kept)])[edges]


def slices(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def half_passages(places: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each run of words in one half passage begins; its document and number."""
    owner = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
    half = places.astype(np.int64) // HALF
    begins = np.flatnonzero(np.r_[True, (owner[1:] != owner[:-1]) | (half[1:] != half[:-1])][:len(places)])
    return begins, owner[begins], half[begins]


def document_counts(docs: DataFrame, query: Query) -> tuple[int, np.ndarray]:
    """The number of documents, and of those that hold each word."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding = np.zeros(len(query.terms) + 1, np.int64)
        for batch in slices(batches):
            for own in batch.column("terms"):
                holding[np.unique(own.values.to_numpy(zero_copy_only=False))] += 1
            holding[-1] += batch.num_rows
        some = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(holding[some])], ["term", "documents"])

    counts = np.zeros(len(query.terms) + 1, np.int64)
    for row in map_batches(docs.select("terms"), run, "term long, documents long").groupBy("term").agg(
            F.sum("documents").alias("documents")).collect():
        counts[row["term"]] = row["documents"]
    return int(counts[-1]), counts[:-1]


def latent_basis(docs: DataFrame, query: Query, passages: np.ndarray) -> np.ndarray:
    """Orthogonal directions that span the passages of benchmark and documents."""
    mixtures = np.random.default_rng(0).standard_normal((len(passages), RANK)).astype(np.float32)
    start = passages.T @ mixtures
    shipped = docs.sparkSession.sparkContext.broadcast((start, query.weights))

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        test, weights = shipped.value
        total = np.zeros_like(test)
        for batch in slices(batches):
            places, terms, edges = weighty(*flat(batch), weights)
            if not len(terms):
                continue
            begins, _, _ = half_passages(places, edges)
            values = weights[terms]
            norms = np.sqrt(np.maximum(np.add.reduceat(values ** 2, begins), 1e-9))
            images = np.add.reduceat(test[terms] * values[:, None], begins) / norms[:, None] ** 2
            sizes = np.diff(np.r_[begins, len(terms)])
            order = np.argsort(terms, kind="stable")
            firsts = np.flatnonzero(np.r_[True, np.diff(terms[order]) > 0])
            spread = np.repeat(np.arange(len(begins)), sizes)[order]
            total[terms[order][firsts]] += np.add.reduceat(images[spread] * values[order, None], firsts)
        parts = np.array_split(total, 64)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(64)), pa.array([part.tobytes() for part in parts])],
                                         ["part", "sums"])

    def add(parts: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(own.as_py(), np.float32) for own in parts.column("sums"))
        return pa.table({"part": parts.column("part")[:1], "sums": pa.array([np.asarray(total, np.float32).tobytes()])})

    summed = map_batches(docs.select("places", "terms"), multiply, "part long, sums binary").groupBy("part").applyInArrow(
        add, "part long, sums binary").orderBy("part").collect()
    corpus = np.frombuffer(b"".join(row["sums"] for row in summed), np.float32)
    corpus = corpus.reshape(start.shape) if len(corpus) else np.zeros_like(start)
    own = passages.T @ (passages @ start)
    both = sum(part / max(float(np.linalg.norm(part)), 1e-9) for part in (corpus, own))
    return np.linalg.qr(both)[0].astype(np.float32)


def search(docs: DataFrame, query: Query, kind: str, item_kind: str) -> DataFrame:
    """Documents and the items they hold, with the share of common words."""
    query.weigh(*document_counts(docs, query))
    passages, item_of = query.passages()
    basis = latent_basis(docs, query, passages)
    shipped = docs.sparkSession.sparkContext.broadcast((query, basis, unit(passages @ basis), item_of))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, basis, targets, item_of = shipped.value
        for batch in slices(batches):
            places, terms, edges = flat(batch)
            found: dict[tuple[int, int], float] = {}
            answered = asked.answered(terms, edges)
            at, telling, bounds = weighty(places, terms, edges, asked.weights, answered.any(1))
            if len(telling) and len(targets):
                begins, owner, half = half_passages(at, bounds)
                sums = np.add.reduceat(basis[telling] * asked.weights[telling][:, None], begins)
                joined = sums.copy()
                adjoining = np.flatnonzero((owner[1:] == owner[:-1]) & (half[1:] == half[:-1] + 1))
                joined[adjoining] += sums[adjoining + 1]
                for first in range(0, len(joined), 4096):
                    near = unit(joined[first:first + 4096]) @ targets.T >= COSINE
                    rows, columns = np.nonzero(near)
                    likely = answered[owner[first + rows], item_of[columns]]
                    for row, column in zip(rows[likely].tolist(), columns[likely].tolist()):
                        pair = (int(owner[first + row]), int(item_of[column]))
                        if pair not in found or found[pair] < COMMON:
                            span = slice(edges[pair[0]], edges[pair[0] + 1])
                            found[pair] = max(found.get(pair, 0.0), common_share(
                                asked, pair[1], places[span], terms[span], int(half[first + row]) * HALF))
            for document in np.flatnonzero(answered.any(1)).tolist():
                span = slice(edges[document], edges[document + 1])
                for own, share in asked.quotes(places[span], terms[span]):
                    pair = document, asked.source[own]
                    found[pair] = max(found.get(pair, 0.0), share)
                found.update(((document, item), 1.0) for item in asked.brief_quotes(places[span], terms[span]))
            leaks = [(document, item, share) for (document, item), share in found.items() if share >= COMMON]
            rows = pa.array([document for document, _, _ in leaks], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(rows), batch.column("text_key").take(rows),
                 pa.array([asked.ids[item] for _, item, _ in leaks], item_type),
                 pa.array([share for _, _, share in leaks], pa.float64())], ["id", "text_key", "item_id", "common_share"])

    item_type = pa.array(query.ids).type if any(own is not None for own in query.ids) else pa.int64()
    return map_batches(docs, run, f"id {kind}, text_key long, item_id {item_kind}, common_share double")


def common_share(query: Query, item: int, places: np.ndarray, terms: np.ndarray, start: int) -> float:
    """Share of the item's words in common with the text around a passage; 0 without the answer."""
    length = len(query.items[item])
    around = slice(*np.searchsorted(places, [start - length, start + PASSAGE + length]))
    other = terms[around].tolist()
    answer = query.answers[item]
    if 2 * len(answer.intersection(other)) < len(answer):
        return 0.0
    return common_length(query.bits[item], length, other) / length


def item_sets(items: Iterable) -> Iterator[list]:
    """Consecutive items in sets of bounded size."""
    own, words = [], set()
    for item in items:
        more = {word for name in ("text", "answer") for word in words_of((item[name] or "").encode())}
        if own and (len(own) == ITEMS or len(words | more) > TERMS):
            yield own
            own, words = [], set()
        own.append(item)
        words |= more
    if own:
        yield own


def find_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id") -> DataFrame:
    """``id``, ``text_key``, ``item_id`` and ``common_share`` of each benchmark
    item in each document.  ``benchmark`` has item_id, text and perhaps answer."""
    answer = F.col("answer").cast("string") if "answer" in benchmark.columns else F.lit(None).cast("string")
    kinds = docs.schema[key].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString()
    found = docs.sparkSession.createDataFrame(
        [], f"id {kinds[0]}, text_key long, item_id {kinds[1]}, common_share double")
    for items in item_sets(benchmark.select("item_id", "text", answer.alias("answer")).toLocalIterator()):
        query = Query(items)
        found = found.union(search(encoded(docs, query, key), query, *kinds))
    return found


def drop_leaking_documents(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id") -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    leaking = written(find_leaks(docs, benchmark, key).select("text_key").distinct(), "leaks")
    return docs.join(leaking, F.xxhash64(docs["text"]) == leaking["text_key"], "left_anti")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items in all documents."""
    docs, benchmark = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return find_leaks(docs, benchmark).select(F.col("id").alias("doc_id"), "item_id", "common_share")
