"""Helpers shared by the corpus operators: Arrow batches of bounded text and
tables written to the shared folder.

Texts are handled as UTF-8 bytes, so that malformed characters never stop a
job, and a null text counts as an empty one.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from breachlens.session import job_dir, ship_package

#: Bytes of text handled at once; a longer text is handled alone.
PIECE_BYTES = 2 << 20
#: Separators are ASCII characters other than letters and digits; A-Z become a-z.
FOLD = bytes(byte + 32 if 0x41 <= byte <= 0x5A else byte if byte > 0x7F or chr(byte).isalnum() else 0x20
             for byte in range(256))


def map_batches(frame: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema) -> DataFrame:
    """``frame.mapInArrow`` with this package available to the Python workers."""
    ship_package(frame.sparkSession)
    return frame.mapInArrow(function, schema)


def pieces(batches: Iterable[pa.RecordBatch], column: str = "text",
           limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a piece has about ``limit`` bytes of text at most."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(sizes(batch.column(column)))
        cuts = np.flatnonzero(np.diff(ends // limit)) + 1
        edges = [0, *cuts.tolist(), batch.num_rows]
        for start, end in zip(edges, edges[1:]):
            yield batch.slice(start, end - start)


def sizes(column: pa.Array) -> np.ndarray:
    return pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)


def raw_texts(column: pa.Array) -> list[bytes]:
    """The texts as UTF-8 bytes; null gives an empty text."""
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]


def words_of(text: bytes) -> list[bytes]:
    """Lower-case words of letters and digits; other ASCII characters separate them."""
    return text.translate(FOLD).split()


def number_words(words: list[bytes]) -> tuple[np.ndarray, list[bytes]]:
    """Number equal words alike: an index for each word, and the distinct words."""
    coded = pa.array(words, pa.binary()).dictionary_encode()
    return coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), coded.dictionary.to_pylist()


def sum_by_text(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of ``values``, one for each text's length."""
    owner = np.repeat(np.arange(len(lengths)), lengths)
    return np.bincount(owner, weights=values, minlength=len(lengths))


def remainder_is_one(key: str, divisor: int):
    """True for rows whose crc32 of the id, written as text, leaves remainder 1.
    A null id counts as another remainder."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % divisor == 1, F.lit(False))


def written(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` to the shared folder and read it back, which cuts its
    lineage: a lost executor costs a read of files, not a second computation."""
    spark = frame.sparkSession
    path = job_dir(spark, "corpus", f"{name}-{uuid.uuid4().hex}")
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
