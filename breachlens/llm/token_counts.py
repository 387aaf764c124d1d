"""Token counts under a unigram model, shared over the prefixes of all words.

A word's best segmentation is found left to right: the best score of a prefix is
that of a shorter prefix plus the score of the piece between them.  Words with a
common beginning share these prefix scores.  The distinct words of a batch are
therefore taken in sorted order, which walks their trie branch by branch: the
scores along the current branch are kept, and only new letters cost work.  Each
word's number of pieces is then looked up for all its occurrences, and remembered
for the batches that follow.

Words are split at white space and start with the mark for a blank.  A character
outside the vocabulary counts as one piece per UTF-8 byte.  Of equally good
segmentations the one with fewer pieces counts.  Null and empty texts have none.
Repeated rows are each counted.  Texts of any length are counted whole, in time that
grows with their distinct words.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from breachlens.llm.batches import map_batches, number_words, pieces, raw_texts, sum_by_text

BLANK = "▁"
PIECE_FILE = "piece_bpe_32k.model"
#: A character outside the vocabulary scores this much less than the rarest piece.
UNKNOWN = 10.0
#: Words whose counts a task remembers before it starts anew.
REMEMBERED = 300_000


def piece_scores(folder: str | None = None) -> dict[str, float]:
    """Log-probabilities of the pieces in a vocabulary ordered from common to
    rare, by Zipf's law: the r-th piece has a share in proportion to 1 / r."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECE_FILE))
    pieces_ = [model.id_to_piece(number) for number in range(model.get_piece_size())
               if not (model.is_control(number) or model.is_unknown(number) or model.is_byte(number))]
    spread = math.log(math.log(len(pieces_) + 2))
    return {piece: -math.log(rank + 2) - spread for rank, piece in enumerate(pieces_)}


def segment_words(words: Iterable[str], scores: dict[str, float]) -> dict[str, tuple[float, int]]:
    """Score and number of pieces of each word's best segmentation."""
    longest = max(map(len, scores), default=1)
    unknown = min(scores.values(), default=0.0) - UNKNOWN
    found: dict[str, tuple[float, int]] = {}
    branch: list[tuple[float, int]] = [(0.0, 0)]  # score and minus the pieces, by prefix length
    before = ""
    for word in sorted(words):
        shared = len(os.path.commonprefix((before, word)))
        del branch[shared + 1:]
        for end in range(shared + 1, len(word) + 1):
            score, count = branch[end - 1]
            best = (score + unknown, count - len(word[end - 1].encode("utf-8", "replace")))
            for start in range(max(0, end - longest), end):
                known = scores.get(word[start:end])
                if known is not None:
                    score, count = branch[start]
                    if (option := (score + known, count - 1)) > best:
                        best = option
            branch.append(best)
        found[word] = (branch[-1][0], -branch[-1][1])
        before = word
    return found


def count_tokens(docs: DataFrame, scores: dict[str, float], key: str = "doc_id") -> DataFrame:
    """Words, tokens and log-probability of every document."""
    shipped = docs.sparkSession.sparkContext.broadcast(scores)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, tuple[float, int]] = {}
        for piece in pieces(batches):
            split = [text.split() for text in raw_texts(piece.column("text"))]
            lengths = np.array([len(words) for words in split], np.int64)
            numbers, words = number_words([word for own in split for word in own])
            words = [BLANK + word.decode("utf-8", "replace") for word in words]
            if len(known) > REMEMBERED:
                known = {}
            known |= segment_words(set(words) - known.keys(), shipped.value)
            results = np.array([known[word] for word in words]).reshape(len(words), 2)[numbers]
            yield pa.RecordBatch.from_arrays(
                [piece.column(key), pa.array(lengths),
                 pa.array(sum_by_text(results[:, 1], lengths).astype(np.int64)),
                 pa.array(sum_by_text(results[:, 0], lengths))], [key, "n_words", "n_tokens", "log_probability"])

    kind = docs.schema[key].dataType.simpleString()
    return map_batches(docs.select(key, "text"), run,
                       f"`{key}` {kind}, n_words long, n_tokens long, log_probability double")


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number of unigram tokens of every document."""
    return count_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), piece_scores())
