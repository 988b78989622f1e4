"""Repair conversation roles at minimum cost and render the result with a chat template.

Long conversations are split into parts so that no task holds an entire one. Each part yields a
small table of transition costs between entry and exit states. The shortest path through these
tables is the optimal repair of the whole conversation. Each part then renders its own segment.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from claimtide.llm.columns import text_or_empty, expand_struct
from claimtide.llm.turn_repair import (
    ASSISTANT,
    START,
    STATES,
    USER,
    RepairCosts,
    closing,
    normalize_role,
    find_min_cost_repairs,
    backtrack,
)
from claimtide.operators.sequences import Sequences, running_sum, total

_RENDERED_SCHEMA = (
    "struct<text: string, roles: array<string>, reply_spans: array<struct<start: int, end: int>>,"
    " n_turns: long, n_merged: long, n_relabelled: long, n_inserted: long, repair_cost: long>"
)
_TRANSITIONS_SCHEMA = "array<struct<entry: string, exit: string, cost: long>>"


@dataclass(frozen=True)
class ChatFormat:
    """Chat template (ChatML by default) and role repair costs."""

    opening: str = "<|im_start|>{role}\n"
    ending: str = "<|im_end|>\n"
    joiner: str = "\n\n"
    must_end_with_reply: bool = True
    costs: RepairCosts = RepairCosts()

    def closing(self, state: str) -> tuple[str, ...]:
        """Return the roles of the empty messages needed to end a conversation after `state`."""
        return closing(
            state, (ASSISTANT,) if self.must_end_with_reply else (USER, ASSISTANT)
        )

    def best_end(self, costs: dict[str, int]) -> str:
        """Return the final state that minimizes its path cost in `costs` plus its closing cost."""
        return min(
            costs,
            key=lambda s: (costs[s] + self.costs.insert * len(self.closing(s)), s),
        )


def format_conversations(
    turns: DataFrame,
    chat_format: ChatFormat = ChatFormat(),
    conv_id: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    part_turns: int = 1000,
) -> DataFrame:
    """Render conversations as one row per zero-based `part` of up to `part_turns` turns.

    Concatenating the `text` of all parts gives the full rendered conversation. `roles` lists the
    roles of messages that start in a part, and `reply_spans` holds the code point ranges of `text`
    written by the assistant. `n_turns`, `n_merged`, `n_relabelled`, `n_inserted` and `repair_cost`
    summarize the repair. Turns are never dropped or truncated, and their text is not escaped.

    Turns are ordered by number (nulls last), then by role and text. Duplicate rows are kept as
    separate turns. Null or unknown roles are inferred, null text is treated as empty, and turns
    with a null `conv_id` form one conversation. Other input columns are ignored, and empty input
    produces empty output.
    """
    rendered_type = to_arrow_type(DataType.fromDDL(_RENDERED_SCHEMA))

    def render(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(
                (_render(chat_format, **part.as_py()) for part in batch), rendered_type
            )

    parts = _parts(turns, conv_id, turn, role, text, part_turns)
    boundaries = _find_boundary_states(parts.where(F.col("last_part") > 0), chat_format)
    is_last = (F.col("part") == F.col("last_part")).alias("is_last")
    result = F.arrow_udf(render, _RENDERED_SCHEMA)(
        F.struct("turns", "entry", "exit", is_last)
    )
    rendered = expand_struct(
        parts.join(boundaries, ["conversation", "part"], "left"), result
    )
    return rendered.select(
        F.col("conversation.id").alias(conv_id), "part", *rendered_type.names
    )


def _parts(
    turns: DataFrame, conv_id: str, turn: str, role: str, text: str, part_turns: int
) -> DataFrame:
    """Collect ordered `turns` by `conversation` and `part`, along with the `last_part` index."""
    order = ["unnumbered", "turn", "role", "text"]
    distinct_turns = turns.groupBy(
        F.struct(F.col(conv_id).alias("id")).alias("conversation"),
        F.col(turn).isNull().alias("unnumbered"),
        F.col(turn).alias("turn"),
        F.col(role).alias("role"),
        F.make_valid_utf8(text_or_empty(text)).alias("text"),
    ).agg(F.count("*").alias("copies"))
    copies = F.col("copies")
    with_offsets = Sequences.of(distinct_turns, ["conversation"], order).scan(
        end=running_sum(copies), length=total(copies)
    )
    start = F.col("end") - copies
    end = F.col("end")
    part = F.col("part")
    part_ids = F.sequence(F.floor(start / part_turns), F.floor((end - 1) / part_turns))
    copies_in_part = F.least(end, (part + 1) * part_turns) - F.greatest(
        start, part * part_turns
    )
    turn_struct = F.struct(end, "role", "text", copies_in_part.alias("copies"))
    return (
        with_offsets.rows.withColumn("part", F.explode(part_ids))
        .groupBy("conversation", "part")
        .agg(
            F.sort_array(F.collect_list(turn_struct)).alias("turns"),
            F.floor((F.max("length") - 1) / part_turns).alias("last_part"),
        )
    )


def _find_boundary_states(parts: DataFrame, chat_format: ChatFormat) -> DataFrame:
    """Find each part's `entry` and `exit` states on the minimum-cost repair path."""
    transitions_type = to_arrow_type(DataType.fromDDL(_TRANSITIONS_SCHEMA))

    def compute_transitions(turns: list[dict]) -> list[tuple[str, str, int]]:
        roles = [
            normalize_role(turn["role"])
            for turn in turns
            for _ in range(turn["copies"])
        ]
        return [
            (entry, state, cost)
            for entry in STATES
            for state, (cost, _) in find_min_cost_repairs(
                roles, entry, chat_format.costs
            ).items()
        ]

    def summarize(batch: pa.Array) -> pa.Array:
        return pa.array(
            (compute_transitions(turns.as_py()) for turns in batch), transitions_type
        )

    def find_shortest_path(summaries: pa.Table) -> pa.Table:
        summaries, best = summaries.sort_by("part"), {START: (0, None)}
        for transitions in summaries["passages"]:
            next_best = {}
            for entry, state, cost in map(dict.values, transitions.as_py()):
                if entry in best and (
                    state not in next_best
                    or best[entry][0] + cost < next_best[state][0]
                ):
                    next_best[state] = (best[entry][0] + cost, (state, best[entry][1]))
            best = next_best
        exits = backtrack(
            best[chat_format.best_end({s: cost for s, (cost, _) in best.items()})][1]
        )
        keys = summaries.select(["conversation", "part"])
        return keys.append_column("entry", [[START, *exits[:-1]]]).append_column(
            "exit", [exits]
        )

    without_text = F.transform("turns", lambda turn: turn.dropFields("text"))
    summaries = parts.select(
        "conversation",
        "part",
        F.arrow_udf(summarize, _TRANSITIONS_SCHEMA)(without_text).alias("passages"),
    )
    key_type = parts.schema["conversation"].dataType.simpleString()
    schema = f"conversation {key_type}, part long, entry string, exit string"
    return summaries.groupBy("conversation").applyInArrow(find_shortest_path, schema)


def _render(
    chat_format: ChatFormat,
    turns: list[dict],
    entry: str | None,
    exit: str | None,
    is_last: bool,
) -> dict:
    messages = [
        (normalize_role(t["role"]), t["text"])
        for t in turns
        for _ in range(t["copies"])
    ]
    repairs = find_min_cost_repairs(
        [role for role, _ in messages], entry or START, chat_format.costs
    )
    last_role = exit or chat_format.best_end(
        {s: cost for s, (cost, _) in repairs.items()}
    )
    cost, edits = repairs[last_role]
    closing_roles = chat_format.closing(last_role) if is_last else ()

    fragments, roles, spans, length = [], [], [], 0

    def open_message(role: str) -> str:
        is_first = entry in (None, START) and not roles
        roles.append(role)
        return chat_format.ending * (not is_first) + chat_format.opening.format(
            role=role
        )

    for (_, content), edit in zip(messages, edits):
        headers = map(open_message, (*edit.inserted, edit.role))
        prefix = chat_format.joiner if edit.merged else "".join(headers)
        fragments += [prefix, content]
        length += len(prefix) + len(content)
        if edit.role == ASSISTANT and content:
            spans.append((length - len(content), length))
    fragments += [*map(open_message, closing_roles), chat_format.ending * is_last]
    return {
        "text": "".join(fragments),
        "roles": roles,
        "reply_spans": spans,
        "n_turns": len(messages),
        "n_merged": sum(edit.merged for edit in edits),
        "n_relabelled": sum(
            edit.role != original for (original, _), edit in zip(messages, edits)
        ),
        "n_inserted": sum(len(edit.inserted) for edit in edits) + len(closing_roles),
        "repair_cost": cost + chat_format.costs.insert * len(closing_roles),
    }
