"""Format conversations as training texts with a loss mask."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_remove,
    col,
    collect_list,
    concat,
    decode,
    encode,
    length,
    lit,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    when,
)

from forecourt.llm.columns import null_to_empty
from forecourt.llm.reply_trees import select_best_branches


@dataclass(frozen=True)
class ChatTemplate:
    """A template for turns: ``turn_start``, the role, ``role_end``, the text and ``turn_end``.

    These markers and the tokenizer's ``reserved`` tokens must be escaped in roles and texts, or a
    message could inject a fake turn. Escaping inserts a backslash after the token's first
    character, adding one more if it is already escaped. All other text is left unchanged.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "<|im_sep|>"
    turn_end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")
    learned_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        # Reject control tokens that could overlap or form across a text/marker boundary.
        first_chars = {token[:1] for token in self.controls}
        for token in self.controls:
            is_prefix = sum(other.startswith(token) for other in self.controls) > 1
            if (
                len(token) < 2
                or "\\" in token
                or is_prefix
                or first_chars & set(token[1:])
            ):
                raise ValueError(
                    f"the control string {token!r} cannot be escaped safely"
                )

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.turn_start, self.role_end, self.turn_end, *self.reserved)

    def escape(self, text: Column) -> Column:
        """Escape all control tokens in ``text``."""
        return regexp_replace(text, self._openers(), r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Reverse :meth:`escape`."""
        return regexp_replace(text, rf"({self._openers()})\\", "$1")

    def turns(self, formatted: Column) -> Column:
        """Parse a formatted conversation into the ``role`` and ``text`` of each turn."""

        def parse_turn(turn: Column) -> Column:
            role = substring_index(turn, self.role_end, 1)
            text = substring_index(
                substring_index(turn, self.role_end, -1), self.turn_end, 1
            )
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return transform(
            array_remove(split(formatted, re.escape(self.turn_start)), ""), parse_turn
        )

    def learned_texts(self, formatted: Column, loss_spans: Column) -> Column:
        """Extract and unescape the texts covered by ``loss_spans``.

        Spans are sliced from fixed-width UTF-32 to avoid scanning from the start. Each is decoded
        together with the preceding character so that a leading byte order mark is preserved.
        """

        def extract_span(utf32: Column, span: Column) -> Column:
            span_bytes = substring(utf32, 4 * span["start"] - 3, 4 * span["length"] + 4)
            return self.unescape(substr(decode(span_bytes, "UTF-32"), lit(2)))

        encoded = array(encode(formatted, "UTF-32"))
        return transform(
            encoded, lambda utf32: transform(loss_spans, partial(extract_span, utf32))
        )[0]

    def _openers(self) -> str:
        """Build a regex matching the first character of a control token at any escape depth."""
        parts = ((re.escape(token[0]), re.escape(token[1:])) for token in self.controls)
        return "|".join(rf"{first}(?=\\*{rest})" for first, rest in parts)


def format_conversations(
    messages: DataFrame, template: ChatTemplate = ChatTemplate(), num_branches: int = 1
) -> DataFrame:
    """Format the top ``num_branches`` paths through each reply tree, one row per path.

    See :func:`forecourt.llm.reply_trees.select_best_branches` for the input schema and the
    handling of null ids, ties and duplicate rows; extra columns are ignored. The result has
    ``conv_id``, ``branch``, ``branch_score``, the ``formatted`` text and its ``loss_spans``: the
    zero-based ``start`` and the ``length``, in code points, of each text from ``learned_roles``.

    Null roles and texts are treated as empty. Nothing is truncated, so a path must fit in one row.
    """
    branch_cols = ["conv_id", "branch", "branch_score"]
    role, text = (template.escape(null_to_empty(name)) for name in ("role", "text"))
    markers = [lit(template.turn_start), lit(template.role_end), lit(template.turn_end)]
    turns = (
        select_best_branches(messages, num_branches)
        .withColumn("text", text)
        .select(
            *branch_cols,
            "position",
            concat(markers[0], role, markers[1], "text", markers[2]).alias("turn"),
            when(col("role").isin(*template.learned_roles), length("text")).alias(
                "length"
            ),
        )
    )
    turn_end = F.sum(length("turn")).over(
        Window.partitionBy(*branch_cols[:2]).orderBy("position")
    )
    start = (turn_end - len(template.turn_end) - col("length")).cast("int")
    span = when(col("length").isNotNull(), struct(start.alias("start"), "length"))
    return (
        turns.withColumn("span", span)
        .groupBy(*branch_cols)
        .agg(
            sort_array(collect_list(struct("position", "turn", "span"))).alias("turns")
        )
        .select(
            *branch_cols,
            array_join("turns.turn", "").alias("formatted"),
            array_compact("turns.span").alias("loss_spans"),
        )
    )
