"""Tests for tokenization and sequence packing."""

import zlib
from collections import Counter
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from perturbspark.llm import jobs
from perturbspark.llm.packing import (
    PackSettings,
    Piece,
    fill_windows,
    solve_subset_sum,
    pack_documents,
)
from perturbspark.llm.tokens import TextEncoder, tokenizer_path
from tests.llm.texts import DOCS_SCHEMA, EDGE_CASE_TEXTS, make_prose

FRAGMENTS = [*"ab Z  \n\n\r\t.,!?#'s7é× \u0085 ́😀", "'ll", "<|endoftext|>", "..."]


@pytest.fixture(scope="module")
def path():
    return tokenizer_path(jobs.DEFAULT_TOKENIZER)


@pytest.fixture(scope="module")
def tokenizer(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module", params=[jobs.DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = Path(tokenizer_path(request.param)).read_text()
    return TextEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@given(
    texts=st.lists(
        st.none()
        | st.text()
        | st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join)
    )
)
@example(texts=list(EDGE_CASE_TEXTS))
@settings(deadline=None, max_examples=300)
def test_token_ids_match_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    batches = [pa.array(batch, pa.string()) for batch in (texts[:2], texts[2:])]
    assert [ids.tolist() for ids in encoder.encode(batches)] == expected


@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 6), max_size=4),
    st.integers(0, 100),
)
@settings(deadline=None)
def test_subset_sum_solution_is_optimal(length_counts, capacity):
    selected = solve_subset_sum(length_counts.items(), capacity)
    totals = (
        np.dot(list(length_counts), counts)
        for counts in product(*[range(n + 1) for n in length_counts.values()])
    )
    assert selected <= Counter(length_counts) and sum(selected.elements()) == max(
        total for total in totals if total <= capacity
    )


def test_fills_windows_where_greedy_packing_leaves_gaps():
    pieces = [
        Piece(i, 0, length, np.zeros(length))
        for i, length in enumerate([5, 4, 4, 3, 2, 2] * 50)
    ]
    windows = list(fill_windows(pieces, PackSettings(window=10)))
    assert len(windows) == 100 and sorted(
        piece.doc_id for window in windows for piece in window
    ) == list(range(300))


def test_packs_every_token_exactly_once(table, cluttered, path, tokenizer):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (9, "twice"), (9, "twice")]
    rows += [(i, make_prose(i, i)) for i in range(10, 90)]
    docs = cluttered(table(rows, DOCS_SCHEMA)).repartition(2)
    pack_settings = PackSettings(window=64, pool_tokens=500)
    sequences = (
        pack_documents(docs, path, pack_settings, F.col("doc_id") / 50)
        .coalesce(1)
        .collect()
    )
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)

    packed_tokens = Counter()
    for sequence in sequences:
        ids, offset = np.frombuffer(sequence.token_ids, "<u4"), 0
        for doc_id, start, length, doc_tokens, piece_offset in sequence.pieces:
            assert piece_offset == offset and sequence.phase == (
                None if doc_id is None else doc_id // 50
            )
            packed_tokens.update(
                (doc_id, doc_tokens, start + i, ids[piece_offset + i])
                for i in range(length)
            )
            offset += length
        assert offset == sequence.n_tokens and not ids[offset:].any()
        assert len(ids) == (offset if offset.bit_count() == 1 else 64)
    encoded = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1])
        for doc_id, text in rows
    ]
    assert packed_tokens == Counter(
        (doc_id, len(ids), *indexed_token)
        for doc_id, ids in encoded
        for indexed_token in enumerate(ids)
    )


def test_empty_input_returns_no_sequences(table, path):
    assert pack_documents(table([], DOCS_SCHEMA), path).isEmpty()


def test_job_reports_checksums_and_has_low_padding_overhead(
    spark, sample_data, tokenizer
):
    texts = dict(
        jobs.read_corpus_table(spark, sample_data, "documents")
        .select("doc_id", "text")
        .collect()
    )
    pieces = jobs.pack_corpus(spark, sample_data).collect()
    assert {piece.doc_id for piece in pieces} == texts.keys()
    for piece in pieces:
        ids = np.array(
            [*tokenizer.encode(texts[piece.doc_id], add_special_tokens=False).ids, 1],
            "<u4",
        )
        assert (piece.ids_crc32, piece.doc_tokens) == (
            zlib.crc32(ids[piece.start :][: piece.length]),
            len(ids),
        )
    assert sum(piece.length for piece in pieces) > 0.98 * 2048 * len(
        {piece.sequence_id for piece in pieces}
    )
