"""Chat template rendering and parsing with built-in column expressions.

A turn is rendered as `<s>[INST]role[/INST]text</s>`. Within a role or text, the first character of each of these four
control tokens is escaped as an HTML entity, so a message cannot terminate its own turn or inject another.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

TURN_START = "<s>[INST]"
ROLE_END = "[/INST]"
TURN_END = "</s>"
CONTROL_TOKENS_PER_TURN = 4

# (character, lookahead pattern that triggers escaping, replacement entity)
_ESCAPES = (
    ("&", "amp;|lt;|#91;", "&amp;"),
    ("<", "/?s>", "&lt;"),
    ("[", r"/?INST\]", "&#91;"),
)


def escape(text: Column) -> Column:
    """Escape all control tokens in `text`."""
    for character, lookahead, entity in _ESCAPES:
        text = F.regexp_replace(text, f"{re.escape(character)}(?={lookahead})", entity)
    return text


def unescape(text: Column) -> Column:
    """Restore the original text from the output of `escape`."""
    for character, _, entity in reversed(_ESCAPES):
        text = F.replace(text, F.lit(entity), F.lit(character))
    return text


def render_turn(escaped_role: Column, escaped_text: Column) -> Column:
    """Render one turn with the chat template."""
    return F.concat(
        F.lit(TURN_START), escaped_role, F.lit(ROLE_END), escaped_text, F.lit(TURN_END)
    )


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text into an array of turns, each with an unescaped `role` and `text`."""

    def parse_turn(turn: Column) -> Column:
        role = F.substr(
            F.substring_index(turn, ROLE_END, 1), F.lit(len(TURN_START) + 1)
        )
        return F.struct(
            unescape(role).alias("role"),
            unescape(F.substring_index(turn, ROLE_END, -1)).alias("text"),
        )

    return F.transform(F.array_remove(F.split(formatted, TURN_END), ""), parse_turn)


def estimate_tokens(text: Column) -> Column:
    """Estimate tokens without a vocabulary: one per run of up to four ASCII letters or other non-space character."""
    return F.regexp_count(text, F.lit(r"[A-Za-z]{1,4}|[^ ]"))
