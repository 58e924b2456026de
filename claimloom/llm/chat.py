"""Format conversations for training, with turn order validation, text escaping and a per-segment loss mask."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    floor,
    greatest,
    lag,
    lead,
    lit,
    regexp_replace,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimloom.llm.frames import join_lookup, sanitize_text
from claimloom.storage.scratch import materialize

# Initial state of the turn order state machine. Every other state is the role of the previous turn.
START_STATE = None
TURNS_PER_BLOCK = 256

_TRANSITIONS = {
    START_STATE: ("system", "user"),
    "system": ("user",),
    "user": ("assistant",),
    "assistant": ("user", "tool"),
    "tool": ("assistant", "tool"),
}
_DIGEST_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, valid boolean"


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as ``turn_start``, role, ``role_end``, text, ``turn_end``, ``separator``.

    ``transitions`` maps each state to the roles allowed next, and ``final_roles`` lists the roles that may end a
    conversation. The loss mask covers the text of ``trained_roles``, plus the end marker if ``train_turn_end`` is set.

    Text is escaped so that it cannot inject a turn marker or a ``reserved`` string: a backslash is inserted after
    the first character of each, and existing backslashes are doubled. In a role, every character other than a
    letter, digit or underscore is prefixed with a backslash. ``unescape`` reverses both kinds of escaping.
    """

    turn_start: str = "<turn>"
    role_end: str = "\n"
    turn_end: str = "</turn>"
    separator: str = "\n"
    reserved: tuple[str, ...] = ("<|endoftext|>",)
    transitions: Mapping[str | None, tuple[str, ...]] = field(
        default_factory=_TRANSITIONS.copy
    )
    final_roles: tuple[str, ...] = ("assistant",)
    trained_roles: tuple[str, ...] = ("assistant",)
    train_turn_end: bool = False

    def __post_init__(self) -> None:
        if any(len(marker) < 2 or "\\" in marker for marker in self.control_strings):
            raise ValueError(
                "a control string needs two or more characters and no backslash"
            )
        if any(
            marker[0] in other[1:]
            for marker in self.control_strings
            for other in (self.turn_start, self.turn_end)
        ):
            raise ValueError(
                "a control string must not begin with a character that occurs inside a turn marker"
            )
        if not re.match(r"[^\w\\]", self.role_end):
            raise ValueError(
                "role_end must begin with a character that a role cannot hold unescaped"
            )

    @property
    def control_strings(self) -> tuple[str, ...]:
        return (self.turn_start, self.turn_end, *self.reserved)

    def allows(self, state: Column, role: Column) -> Column:
        conditions = (
            state.eqNullSafe(source) & role.isin(list(roles))
            for source, roles in self.transitions.items()
        )
        return greatest(lit(False), *conditions)

    def segments(self, role: Column, text: Column) -> Column:
        """Return a turn's header, body and footer segments, each with its ``text`` and ``loss`` flag."""
        control_pattern = "|".join(f"\\Q{marker}\\E" for marker in self.control_strings)
        header = concat(
            lit(self.turn_start),
            regexp_replace(role, r"\W", r"\\$0"),
            lit(self.role_end),
        )
        is_trained = role.isin(list(self.trained_roles))
        parts = (
            (header, lit(False)),
            (
                regexp_replace(text, rf"(?s)(?={control_pattern}|\\).", r"$0\\"),
                is_trained,
            ),
            (lit(self.turn_end + self.separator), is_trained & self.train_turn_end),
        )
        return array(
            *(struct(part.alias("text"), loss.alias("loss")) for part, loss in parts)
        )

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse formatted turns back into (role, text) pairs using only the markers."""
        turns = []
        for raw_turn in formatted.split(self.turn_start)[1:]:
            role = re.match(r"(?s)(?:\w|\\.)*", raw_turn)[0]
            text = raw_turn[len(role) + len(self.role_end) :].partition(self.turn_end)[
                0
            ]
            turns.append((unescape(role), unescape(text)))
        return turns


DEFAULT_TEMPLATE = ChatTemplate()
CHATML = ChatTemplate(
    turn_start="<|im_start|>", turn_end="<|im_end|>", train_turn_end=True
)


def unescape(text: str) -> str:
    return re.sub(r"(?s)\\(.)", r"\1", text)


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    *,
    key: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """Return one row per turn: ``key``, ``turn``, ``role``, ``segments`` (``text`` and ``loss``) and ``fault``.

    Concatenating the segment texts in ``turn_order`` gives the formatted conversation. ``fault`` is
    ``unexpected_role`` for an invalid transition, otherwise ``unfinished`` for a last turn whose role is not in
    ``final_roles``, otherwise null. Invalid turns are still formatted, and validation continues from their role.

    Null texts and roles are treated as empty, and rows with a null key form one conversation. Rows with a
    duplicate turn number and role are all kept and get the same fault. Validation does not read the texts,
    so they are shuffled only if the faults table is too large to broadcast.
    """
    step_key = struct(
        col(key).alias("id"),
        col(turn).alias("turn"),
        xxhash64(sanitize_text(role)).alias("role"),
    )
    rows = turns.select(
        step_key.alias("step"),
        sanitize_text(role).alias("role"),
        sanitize_text(text).alias("text"),
    )
    faults = materialize(_validate_transitions(rows, template), "chat-faults")
    return join_lookup(rows, faults, "step", spread_by="text").select(
        col("step.id").alias(key),
        "step.turn",
        "role",
        template.segments(col("role"), col("text")).alias("segments"),
        "fault",
    )


def turn_order() -> list[Column]:
    """Return the sort keys for a conversation's formatted turns: turn number (nulls last), role, then text."""
    return [asc_nulls_last("turn"), col("role"), col("segments")[1]["text"]]


def digest_formatted_chats(
    formatted: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    *,
    key: str = "conv_id",
) -> DataFrame:
    """Re-parse and hash the output of ``format_chats`` to verify that no content was lost or injected.

    Returns, per conversation: ``n_turns``, ``turns_sha256`` (of role, LF, text, LF per turn), ``loss_chars`` and
    ``loss_sha256`` (of the unescaped text included in the loss), ``formatted_chars`` and ``valid`` (no faults).
    SHA-256 cannot be partially aggregated, so a single task streams each conversation one turn at a time.
    """
    schema = StructType([formatted.schema[key], *StructType.fromDDL(_DIGEST_SCHEMA)])
    arrow_schema = to_arrow_schema(schema)

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        digests = (
            {key: conv_id, **_digest_conversation(turns, template)}
            for conv_id, turns in groupby(rows, itemgetter(key))
        )
        for chunk in batched(digests, 10_000):
            yield pa.RecordBatch.from_pylist(list(chunk), arrow_schema)

    sorted_turns = formatted.repartition(key).sortWithinPartitions(key, *turn_order())
    return sorted_turns.select(key, "segments", "fault").mapInArrow(
        digest_partition, schema
    )


def _validate_transitions(rows: DataFrame, template: ChatTemplate) -> DataFrame:
    """Run the turn order state machine and return each invalid ``step`` with its ``fault``.

    Conversations are partitioned into blocks of turn numbers so that long ones are distributed across tasks.
    Each block starts from the final state of the previous block.
    """
    block_id = coalesce(floor(col("step.turn") / TURNS_PER_BLOCK), lit(2**63 - 1))
    with_block = rows.select(
        struct("step.id").alias("chat"), block_id.alias("block"), "step", "role"
    )
    step_counts = with_block.groupBy(*with_block.columns).count()
    chat_window = Window.partitionBy("chat").orderBy("block")
    blocks = with_block.groupBy("chat", "block").agg(
        F.max(struct("step.turn", "role")).alias("last")
    )
    block_states = blocks.withColumns(
        {
            "entry_state": lag("last.role").over(chat_window),
            "next_block": lead("block").over(chat_window),
        }
    )
    block_window = Window.partitionBy("chat", "block").orderBy("step.turn", "role")
    step_states = step_counts.withColumns(
        {
            "state": lag("role").over(block_window),
            "next_role": lead("role").over(block_window),
        }
    )

    role = col("role")
    is_count_valid = (col("count") == 1) | template.allows(role, role)
    is_last = col("next_role").isNull() & col("next_block").isNull()
    fault = when(
        ~(template.allows(coalesce("state", "entry_state"), role) & is_count_valid),
        "unexpected_role",
    ).when(is_last & ~role.isin(list(template.final_roles)), "unfinished")
    return (
        step_states.join(block_states, ["chat", "block"])
        .select("step", fault.alias("fault"))
        .dropna(subset="fault")
    )


def _digest_conversation(
    formatted_turns: Iterable[dict], template: ChatTemplate
) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    totals = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0, "valid": True}
    for turn in formatted_turns:
        formatted = "".join(segment["text"] for segment in turn["segments"])
        for role, text in template.parse(formatted):
            turns_hash.update(f"{role}\n{text}\n".encode())
            totals["n_turns"] += 1
        loss_text = unescape(
            "".join(segment["text"] for segment in turn["segments"] if segment["loss"])
        )
        loss_hash.update(loss_text.encode())
        totals["loss_chars"] += len(loss_text)
        totals["formatted_chars"] += len(formatted)
        totals["valid"] &= turn["fault"] is None
    return {
        **totals,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
