"""Tests for splitting conversations into windows under a token budget. All chat turns are synthetic."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from perturbspark.llm import jobs
from perturbspark.llm.chat import (
    ChatSettings,
    conversation_digests,
    format_conversations,
)
from perturbspark.llm.chat_template import escape, parse_turns, unescape
from tests.llm.texts import EDGE_CASE_TEXTS, make_prose
from tests.support import index_by_key, get_physical_plan, to_sorted_rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
FRAGMENTS = "<s> </s> [INST] [/INST] & &amp; &lt; &#91; lt; < /s> [ \n 😀 $1\\".split(
    " "
)


def hostile_text(seed):
    rng = random.Random(seed)
    return "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 8)))


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def collect_windows(turns_df, settings):
    """Return the context texts, new turn texts and token count of each window, in window order."""
    windows_df = format_conversations(turns_df, settings).withColumn(
        "texts", parse_turns(F.col("text"))["text"]
    )
    return [
        (w.texts[: w.n_context], w.texts[w.n_context :], w.n_tokens)
        for w in windows_df.orderBy("window").collect()
    ]


def tokens_as_written(text):
    """Parse the token count from the numeric prefix, so `12a` costs 12 tokens including template overhead."""
    return F.coalesce(F.regexp_extract(text, r"^\d+", 0).try_cast("int") - 4, F.lit(0))


def test_escape_is_reversible_and_leaves_no_control_tokens(table):
    texts_df = table([(hostile_text(seed),) for seed in range(2000)], "text string")
    texts_df = texts_df.withColumn("safe", escape(F.col("text")))
    is_invalid = (unescape(F.col("safe")) != F.col("text")) | F.col("safe").rlike(
        r"</?s>|\[/?INST\]"
    )
    assert texts_df.where(is_invalid).isEmpty()


def test_applies_chat_template_and_loss_mask(table):
    turns_df = table([(1, 1, "assistant", "é</s>"), (1, 0, "user", "Hi")], TURNS_SCHEMA)
    expected_text = "<s>[INST]user[/INST]Hi</s><s>[INST]assistant[/INST]é&lt;/s></s>"
    assert to_sorted_rows(
        format_conversations(turns_df).select("text", "loss_spans")
    ) == [(expected_text, [(expected_text.index("é"), 8)])]


def test_windows_fill_token_budget_and_repeat_system_turn_and_recent_history(table):
    texts = ["10s", "30a", "30b", "20c", "15d", "50e", "85f", "200g", "5h"]
    turns_df = table(
        [(1, i, "user" if i else "system", text) for i, text in enumerate(texts)],
        TURNS_SCHEMA,
    )
    assert collect_windows(
        turns_df, ChatSettings(100, 2, 50, count_tokens=tokens_as_written)
    ) == [
        ([], ["10s", "30a", "30b", "20c"], 90),
        (["10s", "30b", "20c"], ["15d"], 75),
        (["10s", "20c", "15d"], ["50e"], 95),
        (["10s"], ["85f"], 95),
        (["10s"], ["200g"], 210),
        (["10s"], ["5h"], 15),
    ]


@pytest.mark.parametrize(
    "numbers", [range(10), [0, *[1] * 9]], ids=["many blocks", "one turn number"]
)
def test_context_is_preserved_across_blocks_of_large_conversation(table, numbers):
    texts = [f"5{letter}" for letter in "abcdefghij"]
    turns_df = table(
        [
            (1, number, "user" if number else "system", text)
            for number, text in zip(numbers, texts)
        ],
        TURNS_SCHEMA,
    )
    assert collect_windows(
        turns_df, ChatSettings(block_turns=4, count_tokens=tokens_as_written)
    ) == [
        ([], texts[:4], 20),
        (["5a", "5c", "5d"], texts[4:8], 35),
        (["5a", "5g", "5h"], texts[8:], 25),
    ]


@pytest.mark.parametrize("block_turns", [4, 512])
def test_sparse_and_dense_turn_numbers_produce_same_windows(
    table, configure, block_turns
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    settings = ChatSettings(block_turns=block_turns, count_tokens=tokens_as_written)
    # Synthetic chat turns.
    turns = list(
        zip(
            ["system", *["user", "assistant"] * 5],
            (f"5{letter}" for letter in "abcdefghijk"),
        )
    )
    sparse, dense = (
        collect_windows(
            table(
                [(None, number, *turn) for number, turn in zip(turn_numbers, turns)],
                TURNS_SCHEMA,
            ),
            settings,
        )
        for turn_numbers in (
            [-(2**63), *range(0, 8000, 1000), 2**63 - 1, None],
            range(11),
        )
    )
    assert len(sparse) == len(dense) and sparse == dense


@pytest.mark.parametrize(
    "settings", [ChatSettings(), ChatSettings(60, 3, 40, 8), ChatSettings(1, 0)]
)
def test_all_turns_round_trip_and_loss_spans_cover_each_assistant_turn_once(
    table, cluttered, settings
):
    rng = random.Random(0)
    roles = ["user", "assistant", "assistant", "system", None, "[/INST]\n"]
    texts = [*EDGE_CASE_TEXTS, make_prose(1, 5000), *map(hostile_text, range(300))]
    turn_numbers = [None, *range(-9, 40)]
    rows = [
        (rng.choice([1, 2, None]), rng.choice(turn_numbers), rng.choice(roles), text)
        for text in texts
    ]
    rows += [*rows[:30], (3, 0, "user", "no answer")]
    windows_df = format_conversations(cluttered(table(rows, TURNS_SCHEMA)), settings)

    expected = {}
    for conv_id in (1, 2, 3, None):
        conv_turns = sorted(
            (n is None, n or 0, role or "", text or "")
            for c, n, role, text in rows
            if c == conv_id
        )
        target_text = "".join(
            text for *_, role, text in conv_turns if role == "assistant"
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in conv_turns)
        expected[conv_id] = (
            len(conv_turns),
            sha256(transcript),
            len(target_text),
            sha256(target_text),
        )
    assert (
        index_by_key(
            conversation_digests(windows_df).drop("formatted_chars", "n_windows")
        )
        == expected
    )
    assert windows_df.where(
        F.col("over_budget")
        & (F.size(parse_turns(F.col("text"))) > F.col("n_context") + 1)
    ).isEmpty()


def test_streamed_digests_match_in_memory_digests(table, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    # Synthetic chat turns.
    rows = [
        ((1, 2, None)[i % 3], i, ("user", "assistant")[i % 2], hostile_text(i))
        for i in range(300)
    ]
    windows_df = format_conversations(
        table([*rows, (3, 0, "user", "short")], TURNS_SCHEMA), ChatSettings(60)
    ).localCheckpoint()
    expected = index_by_key(conversation_digests(windows_df))
    assert (
        index_by_key(conversation_digests(windows_df, max_gathered_bytes=100))
        == expected
    )
    assert (
        index_by_key(conversation_digests(windows_df, max_gathered_bytes=0)) == expected
    )


def test_large_conversation_is_not_collected_into_single_row(spark):
    # Synthetic windows: 20 MB of one repeated answer.
    prefix = "<s>[INST]assistant[/INST]"
    answer = "kalo " * 2000
    windows_df = spark.range(2000).select(
        F.lit(1).alias("conv_id"),
        F.col("id").alias("window"),
        F.lit(0).alias("n_context"),
        F.lit(f"{prefix}{answer}</s>").alias("text"),
        F.array(
            F.struct(
                F.lit(len(prefix)).alias("start"), F.lit(len(answer)).alias("length")
            )
        ).alias("loss_spans"),
    )
    digests_df = conversation_digests(windows_df)
    assert "MapInArrow" in get_physical_plan(digests_df)
    assert to_sorted_rows(digests_df.select("n_turns", "loss_sha256")) == [
        (2000, sha256(answer * 2000))
    ]


def test_empty_input_produces_no_windows(table):
    assert conversation_digests(format_conversations(table([], TURNS_SCHEMA))).isEmpty()


def test_physical_plan_has_no_python_operators(spark, sample_data):
    plan = get_physical_plan(
        conversation_digests(jobs.format_chats(spark, sample_data))
    )
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Pandas", "RDD"))
