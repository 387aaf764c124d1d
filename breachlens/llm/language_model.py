"""Language-model scores from a weighted backoff automaton over the corpus.

The model has a state for each word and each pair of neighbouring words seen in
training.  A state's arcs are the words that followed it, weighted by a smoothed
probability.  The failure arc of a pair leads to its last word, that of a word to
the root, which knows every word:

    P(w | u v) = (count(u v w) + PRIORS[1] * P(w | v)) / (count(u v) + PRIORS[1])
    P(w | v)   = (count(v w) + PRIORS[0] * P(w)) / (count(v) + PRIORS[0])
    P(w)       = (count(w) + 0.5) / (N + 0.5 * (V + 1))

Without an arc the first term vanishes, so a failure arc weighs
PRIOR / (count(state) + PRIOR) and the next state adds its own weight.  Texts begin
in a start state at each level.  After a step the state is that of the words just
read, so all steps of a block of texts are taken as array operations, left to
right, and summed by text.

The automaton grows with the corpus and is never held in one place.  Texts are
dealt into blocks of bounded size.  Each block asks for the counts of just those
words, pairs and triples that it contains, along with how often its own training
texts contain them.  The questions are dealt by key range to shards, which add up
each key's counts in the other blocks and answer in the order of the question.  With
the answers each block builds its part of the automaton and scores its texts.
Keys are 56-bit hashes; a common word is one key per block, so none is hot.

Null texts count as empty: one end token.  Documents with a null id belong to
the training part.  Without any training text every word is equally unlikely.
Repeated rows are each counted and scored.  A text longer than a block is a block
of its own.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from breachlens.llm.batches import map_batches, number_words, pieces, raw_texts, remainder_is_one

#: Weight of a failure arc's state against a state's own counts, in words: for
#: states of one word, then of two.  Held-out texts are about likeliest near these.
PRIORS = (2000.0, 20.0)
BLOCK_BYTES = 16 << 20
STEPS = 1 << 19
END = b""
START = np.uint64(0x9E3779B97F4A7C15)
SMOOTHING = 0.5
#: Low bits that keys leave out. Among 10^13 distinct keys, an unseen one is taken
#: for another once in 7,000 times.
SPARE_BITS = np.uint64(8)


def hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter((xxhash.xxh64_intdigest(word) for word in words), np.uint64, len(words))


def hash_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One well-mixed 64-bit key for each ordered pair of word hashes."""
    mixed = (left ^ (left >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + right
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(31))


def tokenized(column: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts in a row, each text closed by an end token, and
    the number of tokens of each text."""
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    hashes, lengths = [], []
    for chunk in chunks:
        for piece in pieces([pa.RecordBatch.from_arrays([chunk], ["text"])]):
            split = [text.lower().split() for text in raw_texts(piece.column("text"))]
            numbers, words = number_words([word for own in split for word in (*own, END)])
            hashes.append(hash_words(words)[numbers])
            lengths += [len(own) + 1 for own in split]
    return np.concatenate([np.empty(0, np.uint64), *hashes]), np.array(lengths, np.int64)


class Steps:
    """The automaton's steps through a block of texts.  ``arcs`` has, for every
    token and number of words of context, the arc taken as a place in ``keys``."""

    def __init__(self, texts: pa.ChunkedArray | pa.Array, contexts: int):
        hashes, self.lengths = tokenized(texts)
        firsts = np.cumsum(self.lengths) - self.lengths
        self.first = np.zeros(len(hashes), bool)
        self.first[firsts] = True
        found, self.arcs, read = [], [], hashes
        for context in range(contexts + 1):
            if context:
                read = np.roll(read, 1)
                read[firsts] = START + np.uint64(context)
                read = hash_pairs(read, hashes)
            keys, arcs = distinct(read >> SPARE_BITS)
            found.append(keys)
            self.arcs.append(arcs)
        del hashes, read
        keys = np.concatenate(found)
        order = np.argsort(keys, kind="stable")
        places = np.empty(len(keys), np.int32)
        places[order] = np.arange(len(keys), dtype=np.int32)
        self.keys = keys[order]
        for context, own in enumerate(np.split(places, np.cumsum([len(keys) for keys in found])[:-1])):
            self.arcs[context] = own[self.arcs[context]]
        # A text starts as often as one ends, so start states have the end token's count.
        self.end = np.searchsorted(self.keys, hash_words([END]) >> SPARE_BITS)[0]

    def counts(self, training: np.ndarray) -> np.ndarray:
        """How often the training texts of this block take each key."""
        taught = np.repeat(training, self.lengths)
        return sum(np.bincount(arcs[taught], minlength=len(self.keys)) for arcs in self.arcs)

    def scores(self, counts: np.ndarray, tokens: int, vocabulary: int,
               priors: tuple[float, ...]) -> dict[str, np.ndarray]:
        """Log10 probabilities of the texts, given the keys' counts in all training texts."""
        owner = np.repeat(np.arange(len(self.lengths), dtype=np.int32), self.lengths)
        known, base, score = np.zeros((3, len(self.lengths)))
        for start in range(0, len(owner), STEPS):  # in parts, to bound the memory
            steps = np.arange(start, min(start + STEPS, len(owner)))
            seen = counts[self.arcs[0][steps]]
            root = weight = np.log10((seen + SMOOTHING) / (tokens + SMOOTHING * (vocabulary + 1)))
            for prior, states, arcs in zip(priors, self.arcs, self.arcs[1:]):
                followed = counts[arcs[steps]]
                total = counts[np.where(self.first[steps], self.end, states[steps - 1])] + prior
                weight = np.where(followed > 0, np.log10((followed + prior * 10 ** weight) / total),
                                  np.log10(prior / total) + weight)
            for sums, values in ((known, seen > 0), (base, root), (score, weight)):
                sums += np.bincount(owner[steps], values, len(sums))
        return {"n_tokens": self.lengths, "n_known": known.astype(np.int64), "base_score": base, "score": score}


def packed(numbers: np.ndarray) -> bytes:
    """64-bit numbers compressed by byte places, of which the high ones are mostly zero."""
    places = np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, 8).T)
    return pa.compress(places.tobytes(), codec="zstd", asbytes=True)


def unpacked(data: bytes, size: int, kind: type) -> np.ndarray:
    places = np.frombuffer(pa.decompress(data, 8 * size, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(places.reshape(8, -1).T).view(kind).ravel()


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    coded = pa.array(values).dictionary_encode()
    return (coded.dictionary.to_numpy(zero_copy_only=False),
            coded.indices.to_numpy(zero_copy_only=False))


def shards_of(keys: np.ndarray, shards: int) -> np.ndarray:
    """The key range that each key falls into; ranges follow the order of keys."""
    return ((keys >> np.uint64(24)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)


def training_size(docs: DataFrame) -> tuple[int, int, int]:
    """Tokens and distinct tokens of the training texts, and bytes of all texts."""
    def run(batches):
        for piece in pieces(batches):
            taught = piece.filter(pa.array(~np.array(piece.column("held_out").to_pylist(), bool)))
            hashes, _ = tokenized(taught.column("text"))
            found = distinct(hashes)[0]
            size = sum(map(len, raw_texts(piece.column("text"))))
            first = np.arange(max(len(found), 1)) == 0
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.view(np.int64) if len(found) else np.array([None]), pa.int64()),
                 pa.array(np.where(first, len(hashes), 0)), pa.array(np.where(first, size, 0))],
                ["word", "tokens", "bytes"])

    found = map_batches(docs.select("text", "held_out"), run, "word long, tokens long, bytes long")
    words = found.groupBy("word").agg(F.sum("tokens").alias("tokens"), F.sum("bytes").alias("bytes"))
    row = words.agg(F.sum("tokens"), F.count("word"), F.sum("bytes")).first()
    return row[0] or 0, row[1], row[2] or 0


def score_texts(docs: DataFrame, key: str = "doc_id", priors: tuple[float, ...] = PRIORS,
                block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Score every row of ``docs`` (``key``, ``text`` and ``held_out``) with the
    model learnt from the rows that are not held out.  States hold as many words
    as there are ``priors``."""
    docs = docs.select(F.col(key).alias("id"), "text", "held_out")
    tokens, vocabulary, size = training_size(docs)
    blocks = math.ceil(size / block_bytes) or 1
    kind = docs.schema["id"].dataType.simpleString()
    docs = docs.withColumn("block", F.expr(f"int(pmod(xxhash64(id, text), {blocks}))"))

    def counted(texts: pa.Table) -> tuple[Steps, np.ndarray]:
        steps = Steps(texts.column("text"), len(priors))
        return steps, steps.counts(~np.array(texts.column("held_out").to_pylist(), bool))

    def ask(texts: pa.Table) -> pa.Table:
        steps, counts = counted(texts)
        cuts = np.searchsorted(shards_of(steps.keys, blocks), np.arange(blocks + 1))
        spans = [slice(a, z) for a, z in zip(cuts, cuts[1:]) if a < z]
        gaps = [np.diff(steps.keys[span], prepend=np.uint64(0)) for span in spans]
        return pa.table({
            "shard": pa.array(shards_of(steps.keys[[span.start for span in spans]], blocks), pa.int32()),
            "block": pa.array([texts.column("block")[0].as_py()] * len(spans), pa.int32()),
            "size": pa.array([len(own) for own in gaps], pa.int32()),
            "gaps": pa.array(map(packed, gaps), pa.binary()),
            "counts": pa.array([packed(counts[span]) for span in spans], pa.binary())})

    def answer(questions: pa.Table) -> pa.Table:
        sizes = questions.column("size").to_pylist()
        keys = [np.cumsum(unpacked(own, size, np.uint64), dtype=np.uint64)
                for own, size in zip(questions.column("gaps").to_pylist(), sizes)]
        counts = np.concatenate([unpacked(own, size, np.int64)
                                 for own, size in zip(questions.column("counts").to_pylist(), sizes)])
        known, places = distinct(np.concatenate(keys))
        elsewhere = np.bincount(places, counts, len(known)).astype(np.int64)[places] - counts
        parts = np.split(elsewhere, np.cumsum(sizes)[:-1])
        return pa.table({"shard": questions.column("shard"), "block": questions.column("block"),
                         "size": questions.column("size"), "elsewhere": pa.array(map(packed, parts), pa.binary())})

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        steps, counts = counted(texts)
        answers = answers.sort_by("shard")
        counts += np.concatenate([unpacked(own, size, np.int64) for own, size in zip(
            answers.column("elsewhere").to_pylist(), answers.column("size").to_pylist())])
        found = steps.scores(counts, tokens, vocabulary, priors)
        return pa.table({"id": texts.column("id"), "held_out": texts.column("held_out"), **found})

    asked = docs.groupBy("block").applyInArrow(ask, "shard int, block int, size int, gaps binary, counts binary")
    answered = asked.groupBy("shard").applyInArrow(answer, "shard int, block int, size int, elsewhere binary")
    scored = docs.groupBy("block").cogroup(answered.groupBy("block")).applyInArrow(
        score, f"id {kind}, held_out boolean, n_tokens long, n_known long, base_score double, score double")
    return scored.select(F.col("id").alias(key), "held_out", "n_tokens", "n_known",
                         F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log10 probability of every document under a model of four fifths of them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return score_texts(docs.select("doc_id", "text", remainder_is_one("doc_id", 5).alias("held_out")))
