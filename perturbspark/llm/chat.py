"""Format conversations into training windows within a token budget, using only built-in expressions.

Conversations are split at turn boundaries using prefix sums of token counts, greedily packing turns into each window.
Later windows start with context: the conversation's system turn and its most recent turns. Context is excluded from
the loss, so every assistant message is a training target exactly once.

Conversations are partitioned into blocks of consecutive turns, regardless of how turns are numbered. Each block's
context is replicated into it up front, so even a very large conversation is distributed across many tasks. Text is
shuffled once; only conversations longer than one block are first sorted and materialized to rank their turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from perturbspark.errors import SettingsError
from perturbspark.llm import chat_template as template
from perturbspark.llm.words import limit_arrow_batch_bytes
from perturbspark.operators.joins import join_null_safe, broadcast_if_small
from perturbspark.runtime import materialize

SYSTEM, ASSISTANT = "system", "assistant"
# Collecting a conversation into one row holds several copies of it in task memory.
MAX_COLLECTED_BYTES = 16 * 2**20


@dataclass(frozen=True)
class ChatSettings:
    """Settings for splitting conversations into training windows.

    A window holds up to `budget` tokens, counted by `count_tokens` plus the template's control tokens. It repeats up
    to `history_turns` earlier turns, totalling at most `history_tokens` tokens. A window never extends past the end
    of its block of `block_turns` turns.
    """

    budget: int = 2048
    history_turns: int = 2
    history_tokens: int = 512
    block_turns: int = 512
    count_tokens: Callable[[Column], Column] = template.estimate_tokens

    def __post_init__(self) -> None:
        if (
            self.budget < 1
            or self.history_tokens < 0
            or not 0 <= self.history_turns < self.block_turns - 1
        ):
            raise SettingsError(
                "budget must be positive, the history not negative, and a block longer than it"
            )


def format_conversations(
    turns: DataFrame, settings: ChatSettings = ChatSettings()
) -> DataFrame:
    """Return one row per training window of the conversations in `turns` (`conv_id`, `turn`, `role`, `text`).

    `window` is the sort key within a `conv_id`. `text` is the formatted window, whose first `n_context` turns repeat
    earlier ones. `loss_spans` gives the zero-based `start` and the `length` of each target, in code points.
    `n_tokens` is the window's token count. Text is never truncated: a turn that does not fit alongside the system turn
    gets its own window, flagged `over_budget`.

    Null roles and texts are treated as empty, and rows with a null `conv_id` form one conversation. Null turn numbers
    sort last, ties are broken by role and text, and duplicate rows are preserved. Only the first system turn is
    repeated as context, and system turns never count as history. Empty input produces no windows.
    """
    blocked_turns = _assign_turn_blocks(turns, settings)
    blocks = _with_context(blocked_turns, settings).groupBy("conv_id", "block")
    turn = F.struct(
        "number", "tokens_so_far", "limit", "role", "rendered", "text_length", "context"
    )
    collected = blocks.agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    indexed = collected.withColumn("openers", _window_start_indexes(F.col("turns")))
    spans = indexed.select(
        "conv_id",
        "block",
        F.explode(_window_spans(F.col("turns"), F.col("openers"))).alias("span"),
    )

    span, first_turn = F.col("span"), F.col("span")[0]
    context_text = F.array_join(first_turn["context"], "")
    n_tokens = (
        F.element_at(span, -1)["tokens_so_far"] - first_turn["limit"] + settings.budget
    )
    return spans.select(
        "conv_id",
        F.struct("block", first_turn["number"].alias("first_turn")).alias("window"),
        F.concat(context_text, F.array_join(span["rendered"], "")).alias("text"),
        F.size(first_turn["context"]).alias("n_context"),
        _loss_spans(span, F.length(context_text)).alias("loss_spans"),
        n_tokens.alias("n_tokens"),
        (n_tokens > settings.budget).alias("over_budget"),
    )


def conversation_digests(
    windows: DataFrame, max_gathered_bytes: int = MAX_COLLECTED_BYTES
) -> DataFrame:
    """Compute digests of `format_conversations` output to verify that nothing was lost, changed or trained on twice.

    Returns, per `conv_id`: `n_turns`; `turns_sha256` over each turn's role, newline, text, newline; `loss_chars` and
    `loss_sha256` of the unescaped text in the loss spans; `formatted_chars`; `n_windows`. Spark's SHA-256 is not
    incremental, so conversations with more than `max_gathered_bytes` of formatted text are instead sorted and
    streamed through `hashlib`, with the same result.
    """
    small, large = _split_by_size(
        windows, F.sum(F.octet_length("text")), max_gathered_bytes
    )
    digests = _compute_digests_in_memory(_parse_windows(small))
    return (
        digests
        if large is None
        else digests.unionByName(_compute_digests_streaming(_parse_windows(large)))
    )


def _parse_windows(windows: DataFrame) -> DataFrame:
    """Parse each window into the `lines` of its non-context turns and its concatenated `targets`."""
    text, newline = F.col("text"), F.lit("\n")
    new_turns = F.filter(
        template.parse_turns(text), lambda _, index: index >= F.col("n_context")
    )
    lines = F.transform(
        new_turns, lambda turn: F.concat(turn["role"], newline, turn["text"], newline)
    )
    targets = F.transform(
        "loss_spans",
        lambda s: template.unescape(F.substring(text, s["start"] + 1, s["length"])),
    )
    return windows.select(
        "conv_id",
        "window",
        "text",
        lines.alias("lines"),
        F.array_join(targets, "").alias("targets"),
    )


def _compute_digests_in_memory(parsed_windows: DataFrame) -> DataFrame:
    conversations = parsed_windows.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("window", "lines", "targets"))).alias(
            "windows"
        ),
        F.sum(F.length("text")).alias("formatted_chars"),
    )
    all_lines = F.flatten(F.col("windows.lines"))
    all_targets = F.array_join(F.col("windows.targets"), "")
    return conversations.select(
        "conv_id",
        F.size(all_lines).cast("long").alias("n_turns"),
        F.sha2(F.array_join(all_lines, ""), 256).alias("turns_sha256"),
        F.length(all_targets).cast("long").alias("loss_chars"),
        F.sha2(all_targets, 256).alias("loss_sha256"),
        "formatted_chars",
        F.size("windows").cast("long").alias("n_windows"),
    )


def _compute_digests_streaming(parsed_windows: DataFrame) -> DataFrame:
    """Compute the same result as `_compute_digests_in_memory`, holding only one batch of windows at a time."""

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keyed_rows = (
            pair
            for batch in batches
            for pair in zip(batch["conv_id"], batch.to_pylist())
        )
        for conv_id, windows in groupby(keyed_rows, lambda pair: pair[0]):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = loss_chars = formatted_chars = n_windows = 0
            for _, window in windows:
                turns_hash.update(b"".join(window["lines"]))
                loss_hash.update(window["targets"])
                n_turns += len(window["lines"])
                loss_chars += window["loss_chars"]
                formatted_chars += window["formatted_chars"]
                n_windows += 1
            values = (
                n_turns,
                turns_hash.hexdigest(),
                loss_chars,
                loss_hash.hexdigest(),
                formatted_chars,
                n_windows,
            )
            yield pa.record_batch(
                [pa.repeat(value, 1) for value in (conv_id, *values)],
                names=schema.names,
            )

    schema = _compute_digests_in_memory(parsed_windows).schema
    encoded = parsed_windows.select(
        "conv_id",
        "window",
        F.col("lines").cast("array<binary>").alias("lines"),
        F.col("targets").cast("binary").alias("targets"),
        F.length("targets").alias("loss_chars"),
        F.length("text").alias("formatted_chars"),
    )
    limit_arrow_batch_bytes(parsed_windows.sparkSession)
    return (
        encoded.repartition("conv_id")
        .sortWithinPartitions("conv_id", "window")
        .mapInArrow(digest_partition, schema)
    )


def _turn_order() -> list[Column]:
    return [F.asc_nulls_last("turn"), F.col("role"), F.col("text")]


def _split_by_size(
    df: DataFrame, size_expr: Column, max_size: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split into conversations whose aggregate `size_expr` is at most `max_size` and the rest (None if empty)."""
    sizes = df.groupBy("conv_id").agg(size_expr.alias("size"))
    large_ids = materialize(
        sizes.filter(F.col("size") > max_size).select(
            F.col("conv_id").alias("large_id")
        )
    )
    if large_ids.isEmpty():
        return df, None
    lookup = broadcast_if_small(large_ids)
    join_condition = F.col("conv_id").eqNullSafe(F.col("large_id"))
    return df.join(lookup, join_condition, "left_anti"), df.join(
        lookup, join_condition, "left_semi"
    )


def _assign_turn_blocks(turns: DataFrame, settings: ChatSettings) -> DataFrame:
    """Assign each turn a `block`, and add the earlier turns each block needs as context, flagged `is_copy`."""
    normalized = turns.select(
        "conv_id",
        F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    small, large = _split_by_size(normalized, F.count("*"), settings.block_turns)
    unsplit = small.withColumns(
        {"block": F.lit(0).cast("long"), "is_copy": F.lit(False)}
    )
    return (
        unsplit
        if large is None
        else unsplit.unionByName(_replicate_context_turns(_rank_turns(large), settings))
    )


def _rank_turns(turns: DataFrame) -> DataFrame:
    """Add each turn's zero-based `rank` within its conversation.

    Turns are counted within sorted range partitions, so the per-conversation window only processes partition counts.
    """
    sort_keys = ["conv_id", *_turn_order()]
    index_columns = {
        "slice": F.spark_partition_id(),
        "place": F.monotonically_increasing_id(),
    }
    indexed = materialize(
        turns.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(index_columns)
    )
    counts = indexed.groupBy("conv_id", "slice").agg(
        F.count("*").alias("n"), F.min("place").alias("first_place")
    )
    n_preceding = F.sum("n").over(
        Window.partitionBy("conv_id").orderBy("slice")
    ) - F.col("n")
    offsets = materialize(
        counts.select(
            "conv_id", "slice", (n_preceding - F.col("first_place")).alias("shift")
        )
    )
    with_offsets = join_null_safe(
        indexed, broadcast_if_small(offsets), ["conv_id", "slice"]
    )
    return with_offsets.select(
        *turns.columns, (F.col("place") + F.col("shift")).alias("rank")
    )


def _replicate_context_turns(ranked: DataFrame, settings: ChatSettings) -> DataFrame:
    """Split into blocks, copying each block's last turns to the next and the first system turn to all later blocks."""
    turns = ranked.withColumn("block", F.floor(F.col("rank") / settings.block_turns))
    is_system = F.col("role") == SYSTEM
    is_copy = F.col("is_copy")
    is_block_tail = (
        F.col("rank") % settings.block_turns
        >= settings.block_turns - settings.history_turns
    )
    copy_flags = F.when(is_block_tail & ~is_system, F.lit([False, True])).otherwise(
        F.lit([False])
    )
    exploded = turns.withColumn("is_copy", F.explode(copy_flags)).withColumn(
        "block", F.col("block") + is_copy.cast("long")
    )

    first_turn = F.min(F.struct("rank", "block", "turn", "role", "text")).alias("first")
    first_system_turns = turns.filter(is_system).groupBy("conv_id").agg(first_turn)
    blocks = join_null_safe(
        turns.select("conv_id", "block").distinct(), first_system_turns, ["conv_id"]
    )
    system_copies = blocks.filter(F.col("block") > F.col("first.block")).select(
        "conv_id",
        "block",
        "first.turn",
        "first.role",
        "first.text",
        F.lit(True).alias("is_copy"),
    )
    return exploded.drop("rank").unionByName(system_copies)


def _with_context(turns: DataFrame, settings: ChatSettings) -> DataFrame:
    """Return each non-replicated turn with the `context` and `limit` of a window starting at that turn.

    The window fits all turns whose prefix sum `tokens_so_far` is at most `limit`.
    """
    role = template.escape(F.col("role"))
    text = template.escape(F.col("text"))
    tokens = (
        settings.count_tokens(role)
        + settings.count_tokens(text)
        + template.CONTROL_TOKENS_PER_TURN
    )
    # Render after the shuffle to avoid shuffling both the raw and the rendered text.
    turn_window = Window.partitionBy("conv_id", "block").orderBy(
        F.desc("is_copy"), *_turn_order()
    )
    rendered = turns.withColumn("number", F.row_number().over(turn_window)).withColumns(
        {
            "rendered": template.render_turn(role, text),
            "text_length": F.length(text),
            "tokens": tokens.cast("long"),
        }
    )

    by_number = Window.partitionBy("conv_id", "block").orderBy("number")
    cumulative_window = by_number.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    context_turn = F.struct("number", "tokens", "rendered")
    is_system = F.col("role") == SYSTEM
    lags = range(1, settings.history_turns + 1)
    recent_turns = [
        F.lag(F.when(~is_system, context_turn), lag).over(by_number) for lag in lags
    ]
    with_totals = rendered.withColumns(
        {
            "tokens_so_far": F.sum("tokens").over(cumulative_window),
            "system": F.first(F.when(is_system, context_turn), ignorenulls=True).over(
                cumulative_window
            ),
            "recent": F.array_compact(
                F.array(*recent_turns, F.when(F.lit(False), context_turn))
            ),
        }
    ).filter(~F.col("is_copy"))

    system_turn = F.when(F.col("system.number") < F.col("number"), F.col("system"))
    turn_budget = settings.budget - F.coalesce(system_turn["tokens"], F.lit(0))
    history_budget = F.least(
        F.lit(settings.history_tokens), turn_budget - F.col("tokens")
    )
    history = F.filter(
        "recent",
        lambda _, index: _array_sum(F.slice("recent.tokens", 1, index + 1))
        <= history_budget,
    )
    return with_totals.withColumn("history", F.reverse(history)).withColumns(
        {
            "context": F.array_compact(
                F.array_prepend("history.rendered", system_turn["rendered"])
            ),
            "limit": F.col("tokens_so_far")
            - F.col("tokens")
            + turn_budget
            - _array_sum(F.col("history.tokens")),
        }
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)


def _window_start_indexes(turns: Column) -> Column:
    """Return the indexes where windows start: the first turn, and each turn exceeding the current window's limit."""

    def accumulate_starts(starts: Column, index: Column) -> Column:
        current_start = F.element_at(starts, -1)
        exceeds_limit = (index > current_start) & (
            turns[index]["tokens_so_far"] > turns[current_start]["limit"]
        )
        return F.when(exceeds_limit, F.array_append(starts, index)).otherwise(starts)

    return F.aggregate(
        F.sequence(F.lit(0), F.size(turns) - 1), F.array(F.lit(0)), accumulate_starts
    )


def _window_spans(turns: Column, starts: Column) -> Column:
    def slice_window(start: Column, index: Column) -> Column:
        return F.slice(
            turns,
            start + 1,
            F.coalesce(F.get(starts, index + 1), F.size(turns)) - start,
        )

    return F.transform(starts, slice_window)


def _loss_spans(new_turns: Column, context_length: Column) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        end = acc["end"] + F.length(turn["rendered"])
        length = turn["text_length"]
        target = F.struct(
            (end - len(template.TURN_END) - length).alias("start"),
            length.alias("length"),
        )
        spans = F.when(
            turn["role"] == ASSISTANT, F.array_append(acc["spans"], target)
        ).otherwise(acc["spans"])
        return F.struct(end.alias("end"), spans.alias("spans"))

    empty_spans = F.array().cast("array<struct<start int, length int>>")
    initial = F.struct(context_length.alias("end"), empty_spans.alias("spans"))
    return F.aggregate(new_turns, initial, accumulate_spans, lambda acc: acc["spans"])
