"""Pack documents into training sequences by minimum bin slack (Gupta and Ho 1999; Fleszar and Hindi 2002).

Only documents longer than the context window are split, into full windows and one remainder. Each window starts with
the longest remaining piece, and a subset-sum search over the other lengths finds the pieces that fill it best. Each
task packs its own input using a bounded pool, so no tokens are shuffled and input order is roughly preserved.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter, deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count, groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from perturbspark.errors import SettingsError
from perturbspark.llm.tokens import TOKEN_ID, TextEncoder
from perturbspark.llm.words import limit_arrow_batch_bytes
from perturbspark.runtime import register_module_by_value

register_module_by_value(__name__)

SEQUENCE_SCHEMA = (
    "phase long, sequence_id long, n_tokens long, token_ids binary, "
    "pieces array<struct<doc_id long, start long, length long, doc_tokens long, offset long>>"
)

_SEQUENCES_PER_BATCH = 128


@dataclass(frozen=True)
class PackSettings:
    """Sequence packing settings: context window size, end-of-document token id and padding token id.

    Each task buffers up to `pool_tokens` tokens to pack from. A larger pool improves packing efficiency, and a smaller
    one better preserves input order.
    """

    window: int = 2048
    end_id: int = 1
    pad_id: int = 0
    pool_tokens: int = 4_000_000

    def __post_init__(self) -> None:
        if (
            not 1 <= self.window <= self.pool_tokens
            or min(self.end_id, self.pad_id) < 0
        ):
            raise SettingsError(
                "window must be 1 to pool_tokens, and end_id and pad_id not negative"
            )


class Piece(NamedTuple):
    """A contiguous slice of a document's token `ids`, beginning at token offset `start`."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    settings: PackSettings = PackSettings(),
    phase: Column | None = None,
) -> DataFrame:
    """Tokenize and pack `docs` (`doc_id`, `text`), returning one row per sequence with schema `SEQUENCE_SCHEMA`.

    `token_ids` holds little-endian unsigned 32-bit ids, padded to the window size unless `n_tokens` is a power of two.
    `pieces` records each piece's document, token range and offset. Documents with different `phase` numbers, such as
    curriculum stages, never share a sequence. `sequence_id` is unique and monotonically increasing within a task.
    `tokenizer_file` only needs to be readable on the driver.

    Null or empty text produces only the end token, and invalid UTF-8 becomes the replacement character. Texts are
    never truncated. Document ids may be null, rows are not deduplicated, and pieces of equal length are packed in
    input order. Empty input produces no sequences.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()
    schema = StructType.fromDDL(SEQUENCE_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = count()
        pieces = _tokenize_into_pieces(batches, TextEncoder(tokenizer_json), settings)
        sequences = (
            {
                "phase": phase_id,
                "sequence_id": (partition << 32) + next(counter),
                **_build_sequence(window, settings),
            }
            for (partition, phase_id), group in groupby(pieces, key=itemgetter(0))
            for window in fill_windows(map(itemgetter(1), group), settings)
        )
        while rows := list(islice(sequences, _SEQUENCES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    limit_arrow_batch_bytes(docs.sparkSession)
    texts = docs.select(
        F.spark_partition_id().alias("partition"),
        (F.lit(0) if phase is None else phase).cast("long").alias("phase"),
        F.col("doc_id").cast("long"),
        F.make_valid_utf8("text").alias("text"),
    )
    return texts.mapInArrow(pack_partition, schema)


def piece_manifest(sequences: DataFrame, with_ids: bool = False) -> DataFrame:
    """Explode the output of `pack_documents` into one row per piece, with a CRC-32 checksum of its packed token ids.

    Set `with_ids` to also include each piece's `token_ids`.
    """

    def add_token_ids(piece: Column) -> Column:
        first_byte = piece["offset"] * TOKEN_ID.itemsize + 1
        n_bytes = piece["length"] * TOKEN_ID.itemsize
        return piece.withField(
            "token_ids", F.substring("token_ids", first_byte, n_bytes)
        )

    pieces = sequences.select(
        "phase", "sequence_id", F.inline(F.transform("pieces", add_token_ids))
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    columns = [
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "phase",
    ]
    return pieces.select(*columns, "token_ids") if with_ids else pieces.select(*columns)


def solve_subset_sum(
    length_counts: Iterable[tuple[int, int]], capacity: int
) -> Counter[int]:
    """Return how many pieces of each length best fill `capacity`, given the available (length, count) pairs.

    Uses a bitset in which bit `s` is set if the sum `s` is reachable. Pieces of one length are added in groups of
    1, 2, 4 and so on, which can form any count. The search stops at an exact fit, so earlier lengths are preferred.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    steps = []
    for length, n_pieces in length_counts:
        remaining = min(n_pieces, capacity // length)
        group_size = 1
        while remaining:
            group_size = min(group_size, remaining)
            steps.append((reachable, length, group_size))
            reachable |= (reachable << length * group_size) & capacity_mask
            remaining = remaining - group_size
            group_size = 2 * group_size
        if reachable >> capacity:
            break
    total = reachable.bit_length() - 1
    selected = Counter()
    for prev_reachable, length, group_size in reversed(steps):
        if not prev_reachable >> total & 1:
            selected[length] += group_size
            total -= length * group_size
    return selected


def fill_windows(
    pieces: Iterable[Piece], settings: PackSettings
) -> Iterator[list[Piece]]:
    """Bin-pack pieces of at most window size, draining the pool to half when full and flushing it at the end."""
    pool = _PiecePool()
    for piece in pieces:
        if len(piece.ids) == settings.window:
            yield [piece]
            continue
        pool.add(piece)
        if pool.n_tokens >= settings.pool_tokens:
            while pool.n_tokens > settings.pool_tokens // 2:
                yield pool.take_window(settings.window)
    while pool.n_tokens:
        yield pool.take_window(settings.window)


class _PiecePool:
    """A buffer of pieces waiting to be packed, with one FIFO queue per length."""

    def __init__(self) -> None:
        self.n_tokens = 0
        self._queues: dict[int, deque[Piece]] = {}
        self._lengths: list[int] = []

    def add(self, piece: Piece) -> None:
        length = len(piece.ids)
        if length not in self._queues:
            self._queues[length] = deque()
            insort(self._lengths, length)
        self._queues[length].append(piece)
        self.n_tokens += length

    def take_window(self, window_size: int) -> list[Piece]:
        longest = self._take(self._lengths[-1])
        capacity = window_size - len(longest.ids)
        candidate_lengths = reversed(
            self._lengths[: bisect_right(self._lengths, capacity)]
        )
        selected = solve_subset_sum(
            ((length, len(self._queues[length])) for length in candidate_lengths),
            capacity,
        )
        return [longest, *map(self._take, sorted(selected.elements(), reverse=True))]

    def _take(self, length: int) -> Piece:
        piece = self._queues[length].popleft()
        if not self._queues[length]:
            del self._queues[length], self._lengths[bisect_left(self._lengths, length)]
        self.n_tokens -= length
        return piece


def _tokenize_into_pieces(
    batches: Iterable[pa.RecordBatch], encoder: TextEncoder, settings: PackSettings
) -> Iterator[tuple[tuple[int, int], Piece]]:
    """Yield ((partition, phase), piece) pairs. Ids are copied so a remainder does not keep its document in memory."""
    end_token = np.array([settings.end_id], TOKEN_ID)
    row_metadata = deque()

    def extract_texts(batch: pa.RecordBatch) -> pa.Array:
        row_metadata.extend(
            zip(*[batch[name].to_pylist() for name in ("partition", "phase", "doc_id")])
        )
        return batch["text"]

    for text_ids in encoder.encode(map(extract_texts, batches)):
        (partition, phase, doc_id), ids = row_metadata.popleft(), np.concatenate(
            [text_ids, end_token]
        )
        for start in range(0, len(ids), settings.window):
            yield (partition, phase), Piece(
                doc_id, start, len(ids), ids[start : start + settings.window].copy()
            )


def _build_sequence(pieces: list[Piece], settings: PackSettings) -> dict:
    piece_metadata, n_tokens = [], 0
    for piece in pieces:
        piece_metadata.append(
            (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, n_tokens)
        )
        n_tokens += len(piece.ids)
    padding = np.full(
        0 if n_tokens.bit_count() == 1 else settings.window - n_tokens,
        settings.pad_id,
        TOKEN_ID,
    )
    token_ids = np.concatenate([*(piece.ids for piece in pieces), padding])
    return {
        "n_tokens": n_tokens,
        "token_ids": token_ids.tobytes(),
        "pieces": piece_metadata,
    }
