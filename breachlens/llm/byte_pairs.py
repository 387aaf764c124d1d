"""Byte-pair encoding by backtracking, and decoding by an offset table.

The encoder finds all vocabulary tokens in a piece of text with an Aho-Corasick
automaton and takes the longest at each place, left to right.  A token is
accepted only if it is compatible with the token before it: merging the two
tokens' text alone must give just these two.  A sequence whose neighbours are
all compatible is the one that the merge rules produce, so whenever no token
fits, the encoder steps back and shortens the one before.  Each position is
given up at most once, so the work grows linearly with the text.

Encoding and decoding agree with the tokenizer file's own library, including
special tokens that occur in a text.  A null text counts as an empty one.  Repeated
rows are each encoded, and texts of any length are encoded whole.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from tokenizers import pre_tokenizers

from breachlens.llm.batches import map_batches, pieces

TOKENIZER_FILE = "byte_bpe_50k.json"
#: How byte-level tokenizers cut a text before merging: English contractions,
#: then runs of letters, digits or other signs with one blank before, then white space.
WORDS = regex.compile(r"'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Characters outside the blocks of common living scripts, punctuation and
#: pictures.  Some were assigned lately, and the tokenizer library may sort them
#: by another version of Unicode, so texts that have any are cut by the library.
UNCOMMON = regex.compile(r"[^\x00-\u0557\u0590-\u087F\u0900-\u0C5B\u1E00-\u207F\u20A0-\uA7CD\uAC00-\uD7A3"
                         r"\uF900-\uFFFF\U0001F000-\U0001FAFF]")
#: Words that each Python worker remembers before it starts a new memory; the
#: one before is kept, so common words stay known.
REMEMBERED = 300_000
NEVER = float("inf")


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in the vocabulary:
    visible Latin-1 characters for themselves, the others from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [byte for byte in range(256) if byte not in visible]
    return {byte: chr(byte) for byte in visible} | {byte: chr(0x100 + i) for i, byte in enumerate(hidden)}


class BytePairs:
    """Encoder and decoder of one tokenizer file (its JSON text)."""

    def __init__(self, definition: str):
        known = json.loads(definition)
        self.vocabulary: dict[str, int] = known["model"]["vocab"]
        merges = [tuple(pair.split(" ") if isinstance(pair, str) else pair) for pair in known["model"]["merges"]]
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        self.halves = {left + right: (left, right) for left, right in reversed(merges)}
        self.edges: tuple[dict, dict] = ({}, {})
        self.special = {token["content"]: token["id"] for token in known.get("added_tokens", [])}
        self.specials = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) or "(?!)")
        letters = byte_letters()
        self.to_letters = {byte: letters[byte] for byte in range(256)}
        self.automaton = ahocorasick.Automaton()
        for token in self.vocabulary:
            self.automaton.add_word(token, token)
        self.automaton.make_automaton()
        self.most_letters = max(map(len, self.vocabulary), default=0)
        self.cut = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)
        self.compatible: dict[tuple[str, str], bool] = {}
        self.remembered: dict[str, list[int]] = {}
        self.older: dict[str, list[int]] = {}
        self._index_bytes({letter: byte for byte, letter in letters.items()})

    def _index_bytes(self, to_byte: dict[str, int]) -> None:
        """All tokens' bytes in one string; token i lies between offsets i and i + 1."""
        spelled = {number: bytes(to_byte[letter] for letter in token) for token, number in self.vocabulary.items()}
        spelled |= {number: token.encode() for token, number in self.special.items()}
        ordered = [spelled.get(number, b"") for number in range(max(spelled, default=-1) + 1)]
        self.spelling = np.frombuffer(b"".join(ordered), np.uint8)
        self.offsets = np.concatenate([[0], np.cumsum([len(token) for token in ordered])]).astype(np.int64)

    def merged(self, letters: str) -> list[str]:
        """The merge rules applied literally, lowest rank first; for short strings."""
        parts = list(letters)
        while len(parts) > 1:
            rank, place = min((self.ranks.get(pair, len(self.ranks)), i) for i, pair in enumerate(zip(parts, parts[1:])))
            if rank == len(self.ranks):
                break
            parts[place:place + 2] = [parts[place] + parts[place + 1]]
        return parts

    def edge(self, token: str, side: int) -> list[tuple[str, float]]:
        """The symbols that stand at one end of the token while merges build it
        up, from a single letter to the token, each with the rank that ends it."""
        known = self.edges[side].get(token)
        if known is None:
            known, symbol, ends = [], token, NEVER
            while True:
                known.append((symbol, ends))
                if symbol not in self.halves:
                    break
                ends = self.ranks[self.halves[symbol]]
                symbol = self.halves[symbol][side]
            known.reverse()
            self.edges[side][token] = known
        return known

    def fits(self, left: str, right: str) -> bool:
        """Whether the two tokens, side by side, stay apart under the merge rules:
        no merge across their border comes before those that build the tokens up."""
        known = self.compatible.get((left, right))
        if known is None:
            lefts, rights, i, j = self.edge(left, 1), self.edge(right, 0), 0, 0
            while True:
                (last, left_ends), (first, right_ends) = lefts[i], rights[j]
                across = self.ranks.get((last, first), NEVER)
                if across < left_ends and across <= right_ends:
                    known = False
                    break
                if left_ends == right_ends == NEVER:
                    known = True
                    break
                i, j = (i + 1, j) if left_ends <= right_ends else (i, j + 1)
            self.compatible[left, right] = known
        return known

    def longest(self, letters: str, at: int) -> int:
        """Length that no token starting at ``at`` exceeds, read off the automaton."""
        return self.automaton.longest_prefix(letters[at:at + self.most_letters])

    def encode_word(self, letters: str) -> list[int]:
        """Backtracking over the longest matches of one word."""
        vocabulary, fits, end = self.vocabulary, self.fits, len(letters)
        chosen: list[str] = []
        dead: set[int] = set()
        at, size = 0, self.longest(letters, 0)
        while at < end:
            while size:
                token = letters[at:at + size]
                if token in vocabulary and at + size not in dead and (not chosen or fits(chosen[-1], token)):
                    break
                size -= 1
            if size:
                chosen.append(token)
                at += size
                size = self.longest(letters, at)
            elif chosen:
                dead.add(at)
                size = len(chosen.pop())
                at -= size
                size -= 1
            else:  # a byte that the vocabulary lacks
                return [vocabulary[part] for part in self.merged(letters) if part in vocabulary]
        return [vocabulary[token] for token in chosen]

    def encode(self, text: str) -> list[int]:
        ids: list[int] = []
        start = 0
        for special in self.specials.finditer(text):
            self._encode_plain(text[start:special.start()], ids)
            ids.append(self.special[special.group()])
            start = special.end()
        self._encode_plain(text[start:] if start else text, ids)
        return ids

    def _encode_plain(self, text: str, ids: list[int]) -> None:
        if not text.isascii() and UNCOMMON.search(text):
            for letters, _ in self.cut.pre_tokenize_str(text):
                ids += self.encode_word(letters)
            return
        remembered = self.remembered
        for word in WORDS.findall(text):
            known = remembered.get(word)
            if known is None:
                known = self.older.get(word)
                if known is None:
                    known = self.encode_word("".join(map(self.to_letters.__getitem__, word.encode())))
                if len(word) <= 64:
                    if len(remembered) >= REMEMBERED:
                        self.older, remembered = remembered, {}
                        self.remembered = remembered
                        self.compatible.clear()
                    remembered[word] = known
            ids += known

    def decode(self, ids: np.ndarray) -> bytes:
        """The text of the ids as UTF-8; bytes that form no character become U+FFFD."""
        starts = self.offsets[ids]
        lengths = self.offsets[ids + 1] - starts
        places = np.repeat(starts - np.cumsum(lengths) + lengths, lengths)
        places += np.arange(len(places))
        return self.spelling[places].tobytes().decode("utf-8", "replace").encode()


@lru_cache(maxsize=2)
def loaded(definition: str) -> BytePairs:
    return BytePairs(definition)


def encode_documents(docs: DataFrame, definition: str, key: str = "doc_id") -> DataFrame:
    """Token ids and decoded text of every document: key, ids, decoded."""
    return _per_text(docs, definition, key, "ids array<int>, decoded string", lambda ids, decoded: [
        pa.array(ids, pa.list_(pa.int32())), pa.array(decoded, pa.binary()).cast(pa.string())])


def digest_documents(docs: DataFrame, definition: str, key: str = "doc_id") -> DataFrame:
    """Token count and SHA-256 of the ids and of the decoded text, to compare
    tokenized corpora without moving them."""
    def digests(ids: list[np.ndarray], decoded: list[bytes]) -> list[pa.Array]:
        listed = [",".join(map(str, own.tolist())).encode() for own in ids]
        return [pa.array([len(own) for own in ids], pa.int64()),
                pa.array([hashlib.sha256(text).hexdigest() for text in listed]),
                pa.array([hashlib.sha256(text).hexdigest() for text in decoded])]

    return _per_text(docs, definition, key, "n_tokens long, ids_sha256 string, decoded_sha256 string", digests)


def _per_text(docs: DataFrame, definition: str, key: str, columns: str, finish) -> DataFrame:
    names = [column.split()[0] for column in columns.split(", ")]
    shipped = docs.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = loaded(shipped.value)
        for piece in pieces(batches):
            ids = [np.array(pairs.encode(text or ""), np.int64) for text in piece.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [piece.column(key), *finish(ids, [pairs.decode(own) for own in ids])], [key, *names])

    kind = docs.schema[key].dataType.simpleString()
    return map_batches(docs.select(key, "text"), run, f"`{key}` {kind}, {columns}")


def read_definition(folder: str | None = None) -> str:
    """The tokenizer file, by default from the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count and digests of every document after encoding and decoding."""
    return digest_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), read_definition())
