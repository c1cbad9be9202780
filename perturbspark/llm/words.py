"""Vectorised tokenization of text batches into flat NumPy arrays, avoiding per-word Python loops in tasks.

A word is a maximal sequence of characters other than ASCII whitespace. A null text has no words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from perturbspark.runtime import register_module_by_value

register_module_by_value(__name__)

WHITE_SPACE = b" \t\n\x0b\x0c\r"
ASCII_LOWER_CASE = bytes(range(256)).lower()
SLICE_BYTES = 1 << 19
BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 << 20

_PREFIX_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_LONG_SPAN_THRESHOLD = 32
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def limit_arrow_batch_bytes(spark: SparkSession) -> None:
    """Limit Arrow batches to `BATCH_BYTES`, unless the session already sets a limit.

    Several copies of each batch are held outside the executor heap, so the default costs hundreds of megabytes.
    """
    if spark.conf.get(BATCH_LIMIT, None) is None:
        spark.conf.set(BATCH_LIMIT, str(BATCH_BYTES))


def text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Split a batch at text boundaries into slices of about `SLICE_BYTES` to limit a task's working memory."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    split_points = (
        np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES)) + 1
    )
    for start, end in pairwise([0, *split_points, len(texts)]):
        yield texts.slice(start, end - start)


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column
) -> Column:
    """Apply `func` as an Arrow UDF, one slice of texts at a time. It must return one value per text."""

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(text_slice) for text_slice in text_slices(texts)])

    limit_arrow_batch_bytes(SparkSession.active())
    return F.arrow_udf(process_batch, return_type)(text)


def word_count(text: Column) -> Column:
    """Count the words in each value of a text column."""
    return apply_text_udf(
        lambda texts: pa.array(TokenizedTexts.of(texts).counts), "long", text
    )


def utf8_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes and their offsets: the start of each text, then the end of the last."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def byte_mask(data: bytes, byte_set: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes of `data` that are in `byte_set`."""
    return np.frombuffer(
        data.translate(bytes(byte in byte_set for byte in range(256))), np.bool_
    )


def binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array of the spans between consecutive byte offsets, without copying `data`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on 64-bit integers that mixes every input bit across the output."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def span_hashes(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each span of `data`. Identical spans have the same hash across batches."""
    uint64_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))

    def read_block(spans: np.ndarray | slice, offset: int) -> np.ndarray:
        return (
            uint64_view[starts[spans] + offset]
            & _PREFIX_BYTE_MASKS[np.minimum(lengths[spans] - offset, 8)]
        )

    hashes = splitmix64(
        read_block(slice(None), 0) + lengths.astype(np.uint64) * _GOLDEN_RATIO
    )
    remaining_spans = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_SPAN_THRESHOLD, 8):
        hashes[remaining_spans] = splitmix64(
            hashes[remaining_spans] ^ read_block(remaining_spans, offset)
        )
        remaining_spans = remaining_spans[lengths[remaining_spans] > offset + 8]
    for span in remaining_spans:
        hashes[span] = xxhash.xxh3_64_intdigest(
            data[starts[span] : starts[span] + lengths[span]]
        )
    return hashes


def ngram_hashes(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every n-gram of `ngram_size` consecutive items, indexed by start position."""
    n_ngrams = max(len(hashes) - ngram_size + 1, 0)
    combined = hashes[:n_ngrams].copy()
    for offset in range(1, ngram_size):
        combined *= _GOLDEN_RATIO
        combined += hashes[offset : offset + n_ngrams]
    return splitmix64(combined)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges `[start, start + length)` into one array."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of tokenized texts. Text `i` contains the words at indices `bounds[i]:bounds[i + 1]`."""

    data: bytes
    text_offsets: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, translation_table: bytes | None = None
    ) -> TokenizedTexts:
        """Split texts into words after applying the optional 256-byte `translation_table`."""
        data, offsets = utf8_bytes(texts)
        data = data.translate(translation_table)
        in_word = ~byte_mask(data, WHITE_SPACE)
        continues_word = np.zeros(len(data) + 1, np.bool_)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(
            data, offsets, starts, ends - starts, np.searchsorted(starts, offsets)
        )

    @property
    def n_texts(self) -> int:
        return len(self.bounds) - 1

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(self.n_texts), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return span_hashes(self.data, self.starts, self.lengths)

    def count_bytes(self, byte_set: bytes) -> np.ndarray:
        """Count the bytes of each text that are in `byte_set`."""
        return np.diff(
            np.searchsorted(
                np.flatnonzero(byte_mask(self.data, byte_set)), self.text_offsets
            )
        )
