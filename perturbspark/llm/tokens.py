"""Batch tokenization with a `tokenizers` file, deduplicating words so each is encoded once per group of texts."""

from __future__ import annotations

import json
import os
import string
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from perturbspark.errors import SettingsError
from perturbspark.llm.words import (
    binary_array,
    byte_mask,
    concat_ranges,
    text_slices,
    utf8_bytes,
)
from perturbspark.runtime import register_module_by_value

register_module_by_value(__name__)

TOKEN_ID = np.dtype("<u4")

_CHUNKS_PER_CALL = 256
_CHUNKS_PER_GROUP = 7_000_000
# Fixed memory overhead of each buffered text, even an empty one, measured in chunks.
_CHUNKS_PER_WAITING_TEXT = 25
_PRINTABLE_ASCII = bytes(range(0x21, 0x7F))
# UTF-8 lead bytes of U+00C0 to U+07FF, a range of two-byte characters that contains no whitespace.
_PRINTABLE_LEAD_BYTES = bytes(range(0xC3, 0xE0))


def tokenizer_path(name: str) -> str:
    """Resolve a file name against the directory in the `TOKENIZER_DIR` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise SettingsError(
            "name a tokenizer file, or set TOKENIZER_DIR to the folder that holds it"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class _DictionaryEncodedSlice(NamedTuple):
    """A slice of texts with chunks stored as indices (`numbers`) into a dictionary of `n_distinct` entries."""

    n_distinct: int
    numbers: np.ndarray
    first_chunks: np.ndarray


class TextEncoder:
    """Produces the same ids as `Tokenizer.encode(text, add_special_tokens=False)`, without truncation or padding.

    A byte-level BPE tokenizer never merges across pre-tokenizer boundaries. For such a tokenizer, texts are split
    into chunks at positions where its regex is guaranteed to split too, and the ids of duplicate chunks are reused.
    Other tokenizers fall back to encoding full texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = (
            _token_bytes(self._tokenizer)
            if _supports_chunked_encoding(json.loads(tokenizer_json))
            else None
        )

    def encode(self, batches: Iterable[pa.Array]) -> Iterator[np.ndarray]:
        """Yield the token ids of each text in input order. A null text yields an empty array."""
        if self._token_bytes is None:
            for text in chain.from_iterable(batches):
                yield np.array(
                    self._tokenizer.encode(
                        text.as_py() or "", add_special_tokens=False
                    ).ids,
                    TOKEN_ID,
                )
            return
        slices = map(_split_into_chunks, chain.from_iterable(map(text_slices, batches)))
        while group := _dictionary_encode_next_group(slices):
            pa.default_memory_pool().release_unused()
            yield from self._encode_group(*group)

    def _encode_group(
        self,
        distinct_chunks: pa.Array,
        index_map: np.ndarray,
        slices: list[_DictionaryEncodedSlice],
    ) -> Iterator[np.ndarray]:
        ids, token_offsets = self._encode_chunks(distinct_chunks)
        token_counts = np.diff(token_offsets)
        for n_distinct, local_indices, chunk_offsets in slices:
            group_indices = index_map[local_indices]
            index_map = index_map[n_distinct:]
            flat_ids = ids[
                concat_ranges(token_offsets[group_indices], token_counts[group_indices])
            ]
            text_offsets = np.concatenate(
                [[0], np.cumsum(token_counts[group_indices])]
            )[chunk_offsets]
            yield from (flat_ids[start:end] for start, end in pairwise(text_offsets))

    def _encode_chunks(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all chunks and the `len(chunks) + 1` offsets that delimit them."""
        encoded = [np.empty(0, TOKEN_ID)]
        for start in range(0, len(chunks), _CHUNKS_PER_CALL):
            words = (
                chunks.slice(start, _CHUNKS_PER_CALL)
                .view(pa.string())
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            (encoding,) = self._tokenizer.encode_batch_fast(
                [words], is_pretokenized=True, add_special_tokens=False
            )
            encoded.append(np.array(encoding.ids, TOKEN_ID))
        ids = np.concatenate(encoded)
        chunk_ends = np.cumsum(pc.binary_length(chunks).to_numpy(), dtype=np.int64)
        return ids, np.concatenate(
            [
                [0],
                np.searchsorted(
                    np.cumsum(self._token_bytes[ids]), chunk_ends, side="right"
                ),
            ]
        )


def _dictionary_encode_next_group(
    slices: Iterator[tuple[pa.Array, np.ndarray]],
) -> tuple[pa.Array, np.ndarray, list[_DictionaryEncodedSlice]] | None:
    """Dictionary-encode the next group of slices, or return None if `slices` is exhausted.

    Returns the merged dictionary, a map from per-slice dictionary entries to merged indices, and the encoded slices.
    """
    dictionaries, encoded_slices, n_chunks = [], [], 0
    for chunks, chunk_offsets in slices:
        encoded = chunks.dictionary_encode()
        dictionaries.append(encoded.dictionary)
        local_indices = encoded.indices.to_numpy().astype(
            np.min_scalar_type(len(encoded.dictionary))
        )
        encoded_slices.append(
            _DictionaryEncodedSlice(
                len(encoded.dictionary), local_indices, chunk_offsets
            )
        )
        n_chunks += len(chunks) + _CHUNKS_PER_WAITING_TEXT * len(chunk_offsets)
        if n_chunks >= _CHUNKS_PER_GROUP:
            break
    if not encoded_slices:
        return None
    merged = pa.chunked_array(dictionaries).dictionary_encode().combine_chunks()
    return merged.dictionary, merged.indices.to_numpy(), encoded_slices


def _split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat array of chunks and return it with the `len(texts) + 1` offsets that delimit each text.

    Splits occur between a printable character and whitespace, after a single newline between printable characters,
    and between a letter and punctuation other than the apostrophe.
    """
    data, offsets = utf8_bytes(texts)
    is_printable = byte_mask(data, _PRINTABLE_ASCII)
    is_newline = byte_mask(data, b"\n")
    is_printable_end = is_printable.copy()
    is_printable_end[1:] |= byte_mask(data, _PRINTABLE_LEAD_BYTES)[:-1]
    is_punctuation = byte_mask(data, b".,;:!?#*$%&")
    is_boundary = np.zeros(len(data) + 1, np.bool_)
    is_boundary[1:-1] = is_printable_end[:-1] & byte_mask(data, b" \n")[1:]
    is_boundary[1:-1] |= (
        byte_mask(data, string.ascii_letters.encode())[:-1] & is_punctuation[1:]
    )
    is_boundary[2:-1] |= is_printable_end[:-2] & is_newline[1:-1] & is_printable[2:]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


def _supports_chunked_encoding(config: dict) -> bool:
    """Return whether the tokenizer is plain byte-level BPE whose added tokens are unaffected by chunk boundaries."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    added_tokens = config.get("added_tokens", [])
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and "merges" in model
        and not any(
            map(
                model.get,
                (
                    "dropout",
                    "unk_token",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                ),
            )
        )
        and sum(len(token) == 1 for token in model["vocab"]) >= 256
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and all(
            len(_split_into_chunks(pa.array([token["content"]]))[0]) == 1
            for token in added_tokens
        )
        and all(
            token["content"].isascii() and token["content"] == token["content"].strip()
            for token in added_tokens
        )
    )


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray:
    """Return each token's length in bytes, indexed by id. Byte-level tokens represent each byte as one character."""
    vocabulary = tokenizer.get_vocab()
    lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    lengths[list(vocabulary.values())] = [len(token) for token in vocabulary]
    return lengths
