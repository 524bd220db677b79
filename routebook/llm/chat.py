"""Repair conversation role sequences at minimum cost and render them for training."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from routebook.llm.arrays import RaggedArray, slice_batches
from routebook.llm.frames import (
    compute_arrow_columns,
    id_column,
    with_join_hint,
    stored,
    text_column,
)
from routebook.operators.keyed import lookup
from routebook.operators.ranking import with_running_totals
from routebook.shipping import register_module_by_value

register_module_by_value(__name__)

_START, _ANY_FINAL = 0, -1
_SLICE_TURNS = 2**12
_RENDERED_SCHEMA = (
    "conv_id long, part long, n_turns long, merges long, relabels long, insertions long, cost long, "
    "roles array<string>, text string, loss_spans array<struct<start: long, stop: long>>"
)


@dataclass(frozen=True)
class TurnRules:
    """Valid role transitions and the cost of each repair operation.

    ``opens`` lists the roles that may start a conversation, ``follows`` maps each role to its allowed
    successors, and ``closes`` lists the roles that may end a conversation.
    """

    opens: Sequence[str] = ("system", "user")
    follows: Mapping[str, Sequence[str]] = field(
        default_factory=lambda: {
            "system": ["user"],
            "user": ["assistant"],
            "assistant": ["user"],
        }
    )
    closes: Sequence[str] = ("assistant",)
    merge_cost: int = 3
    insert_cost: int = 4
    relabel_cost: int = 5


@dataclass(frozen=True)
class ChatTemplate:
    """The message prefix and suffix, the separator for merged turns, and the roles included in the training loss."""

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    joiner: str = "\n\n"
    loss_roles: Sequence[str] = ("assistant",)


def format_conversations(
    turns_df: DataFrame,
    rules: TurnRules = TurnRules(),
    template: ChatTemplate = ChatTemplate(),
    *,
    part_turns: int = 1000,
) -> DataFrame:
    """Repair each conversation to satisfy ``rules`` at minimum cost, then render it.

    ``turns_df`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. A repair merges a turn
    into the previous message, relabels a turn, or inserts an empty message; no text is dropped or reordered.

    Returns one row per ``conv_id`` and ``part``: ``n_turns``, the ``merges``, ``relabels`` and ``insertions`` with
    their ``cost``, the ``roles`` of the messages started in the part, the ``text``, and the ``loss_spans``: the
    character ranges covering the content and suffix of messages included in the training loss.

    Turns are ordered by ``turn`` with nulls first, then by role in the order of the rules, then by text.
    Rows are deduplicated, and null text is treated as empty. Roles are trimmed and lower-cased; null or unknown
    roles are always relabelled. Rows with a null ``conv_id`` form one conversation. Empty input returns no rows.

    A conversation of up to ``part_turns`` turns is returned as part 0. Longer ones are split into consecutive
    parts whose texts concatenate to the full conversation. The repair is still globally optimal: each part is
    reduced to a state-to-state cost matrix, and only these small matrices are combined to pick the boundary states.
    """
    automaton = Automaton(rules)
    role_index = F.array_position(
        F.lit(automaton.roles[1:]), F.lower(F.trim(F.col("role").cast("string")))
    )
    turn = F.struct(
        id_column("turn"), F.zeroifnull(role_index).alias("role"), text_column()
    )
    df = turns_df.select(id_column("conv_id"), turn.alias("turn"))
    long_ids_df = stored(
        df.groupBy("conv_id").count().where(F.col("count") > part_turns).drop("count")
    )

    if long_ids_df.isEmpty():
        parts_df = _group_whole_conversations(df)
    else:
        short_df, long_df = (
            lookup(df, with_join_hint(long_ids_df, 16), ["conv_id"], how)
            for how in ("anti", "semi")
        )
        parts_df = _group_whole_conversations(short_df).unionByName(
            _split_conversations(long_df, automaton, part_turns)
        )
    schema = StructType.fromDDL(_RENDERED_SCHEMA)
    render = partial(
        _render_parts,
        automaton=automaton,
        template=template,
        schema=to_arrow_schema(schema),
    )
    return parts_df.mapInArrow(render, schema)


def _group_whole_conversations(df: DataFrame) -> DataFrame:
    conversations_df = df.groupBy("conv_id").agg(
        F.sort_array(F.collect_set("turn")).alias("turns")
    )
    return conversations_df.withColumns(
        {"part": F.lit(0), "states": F.lit([_START, _ANY_FINAL])}
    )


def _split_conversations(
    df: DataFrame, automaton: Automaton, part_turns: int
) -> DataFrame:
    """Split conversations into parts, each with its ``turns`` and optimal entry and exit ``states``."""
    numbered_df = with_running_totals(
        df.distinct(), ["conv_id"], ["turn"], position=F.lit(1)
    )
    part = F.floor((F.col("position") - 1) / part_turns).alias("part")
    parts_df = stored(
        numbered_df.groupBy("conv_id", part).agg(
            F.sort_array(F.collect_list("turn")).alias("turns")
        )
    )

    cost_cols = compute_arrow_columns(
        automaton.part_costs, [F.col("turns.role")], "costs array<double>", _SLICE_TURNS
    )
    ordered_costs = F.flatten(
        F.sort_array(F.collect_list(F.struct("part", "costs")))["costs"]
    )
    costs_df = (
        parts_df.withColumns(cost_cols)
        .groupBy("conv_id")
        .agg(ordered_costs.alias("costs"))
    )
    state_cols = compute_arrow_columns(
        automaton.part_states,
        [F.col("costs")],
        "states array<array<long>>",
        _SLICE_TURNS,
    )
    states_df = costs_df.select(
        "conv_id", F.posexplode(state_cols["states"]).alias("part", "states")
    )
    return lookup(parts_df, states_df, ["conv_id", "part"])


class Automaton:
    """Turn rules compiled to transition cost tables. A state is the last message's role index, or 0 initially."""

    def __init__(self, rules: TurnRules) -> None:
        self.rules = rules
        self.roles = [None, *rules.follows]
        num_states = len(self.roles)
        successors = [
            list(map(self.roles.index, names))
            for names in (rules.opens, *rules.follows.values())
        ]
        paths = [_find_shortest_paths(state, successors) for state in range(num_states)]
        final_states = list(map(self.roles.index, rules.closes))

        # Roles of the messages to open for each (state, role) transition; empty for a merge.
        self.openings: dict[tuple[int, int], list[int]] = {}
        transition_costs = np.full((num_states, num_states), np.inf)
        for state, role in product(range(num_states), range(1, num_states)):
            candidates = [(rules.merge_cost, [])] if state == role else []
            if path := paths[state].get(role):
                candidates.append((rules.insert_cost * (len(path) - 1), path))
            transition_costs[state, role], self.openings[state, role] = min(
                candidates, default=(np.inf, [])
            )
        # Indexed by [input role, previous state, next state].
        self._steps = (
            transition_costs + rules.relabel_cost * (1 - np.eye(num_states))[:, None, :]
        )

        closing_paths = [
            (
                [[]]
                if state in final_states
                else [
                    paths[state][final]
                    for final in final_states
                    if final in paths[state]
                ]
            )
            for state in range(num_states)
        ]
        if not all(closing_paths):
            raise ValueError("a closing role must be reachable from every role")
        self.endings = [min(candidates, key=len) for candidates in closing_paths]
        self._ending_costs = rules.insert_cost * np.array(list(map(len, self.endings)))

    def cheapest_roles(
        self,
        input_roles: Sequence[int],
        start_state: int = _START,
        end_state: int = _ANY_FINAL,
    ) -> list[int]:
        """Return each turn's role in the minimum-cost repair from ``start_state`` to ``end_state``."""
        return self._cheapest_path(
            self._steps[list(input_roles)], start_state, end_state
        )[1:]

    def part_costs(self, batch: pa.RecordBatch) -> list[pa.Array]:
        """Compute the flattened matrix of minimum state-to-state costs for each list of input roles."""
        matrices = []
        for input_roles in RaggedArray.of_lists(batch[0]):
            min_costs, *steps = self._steps[input_roles]
            for step in steps:
                min_costs = (min_costs[:, :, None] + step).min(axis=1)
            matrices.append(min_costs.ravel())
        return [pa.array(matrices)]

    def part_states(self, batch: pa.RecordBatch) -> list[pa.Array]:
        """Compute each part's optimal entry and exit states from its conversation's sequence of cost matrices."""
        boundary_states = []
        for costs in RaggedArray.of_lists(batch[0]):
            path = self._cheapest_path(
                costs.reshape(-1, len(self.roles), len(self.roles)), _START, _ANY_FINAL
            )
            boundary_states.append(list(zip(path, [*path[1:-1], _ANY_FINAL])))
        return [pa.array(boundary_states, pa.list_(pa.list_(pa.int64())))]

    def _cheapest_path(
        self, steps: np.ndarray, start_state: int, end_state: int
    ) -> list[int]:
        """Find the minimum-cost state path with the Viterbi algorithm. Ties go to the role listed first."""
        min_costs = np.where(np.arange(len(self.roles)) == start_state, 0, np.inf)
        backpointers = []
        for step in steps:
            path_costs = min_costs[:, None] + step
            backpointers.append(path_costs.argmin(axis=0))
            min_costs = path_costs.min(axis=0)
        path = [
            (
                int((min_costs + self._ending_costs).argmin())
                if end_state == _ANY_FINAL
                else end_state
            )
        ]
        for predecessors in reversed(backpointers):
            path.append(int(predecessors[path[-1]]))
        return path[::-1]


def _find_shortest_paths(
    state: int, successors: list[list[int]]
) -> dict[int, list[int]]:
    """Map each role reachable from ``state`` to the shortest message sequence ending in that role."""
    paths = {}
    queue = [[role] for role in successors[state]]
    while queue:
        path = queue.pop(0)
        if path[-1] not in paths:
            paths[path[-1]] = path
            queue += [[*path, role] for role in successors[path[-1]]]
    return paths


def _render_parts(
    batches: Iterator[pa.RecordBatch],
    automaton: Automaton,
    template: ChatTemplate,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "turns", _SLICE_TURNS):
        parts = [
            part | _render(part["turns"], *part["states"], automaton, template)
            for part in batch.to_pylist()
        ]
        yield pa.RecordBatch.from_pylist(parts, schema)


def _render(
    turns: list[dict],
    state: int,
    end_state: int,
    automaton: Automaton,
    template: ChatTemplate,
) -> dict:
    buffer = _RenderBuffer(template, automaton.roles[state])
    merges = relabels = 0
    for turn, role in zip(
        turns,
        automaton.cheapest_roles([turn["role"] for turn in turns], state, end_state),
    ):
        for message_role in automaton.openings[state, role]:
            buffer.open(automaton.roles[message_role])
        is_merged = not automaton.openings[state, role]
        buffer.write(template.joiner * is_merged + turn["text"])
        state = role
        merges = merges + is_merged
        relabels = relabels + (role != turn["role"])
    if end_state == _ANY_FINAL:
        for message_role in automaton.endings[state]:
            buffer.open(automaton.roles[message_role])
        buffer.write(template.closing)

    rules = automaton.rules
    insertions = len(buffer.roles) + merges - len(turns)
    cost = (
        merges * rules.merge_cost
        + relabels * rules.relabel_cost
        + insertions * rules.insert_cost
    )
    stats = {
        "n_turns": len(turns),
        "merges": merges,
        "relabels": relabels,
        "insertions": insertions,
        "cost": cost,
    }
    return stats | {
        "roles": buffer.roles,
        "text": "".join(buffer.chunks),
        "loss_spans": buffer.loss_spans,
    }


@dataclass
class _RenderBuffer:
    """Accumulates rendered text and loss spans. ``role`` is the role of the currently open message."""

    template: ChatTemplate
    role: str | None
    length: int = 0
    chunks: list[str] = field(default_factory=list)
    roles: list[str] = field(default_factory=list)
    loss_spans: list[dict[str, int]] = field(default_factory=list)

    def open(self, role: str) -> None:
        if self.role:
            self.write(self.template.closing)
        self.role = None
        self.write(self.template.opening.format(role=role))
        self.role = role
        self.roles.append(role)

    def write(self, text: str) -> None:
        if self.role in self.template.loss_roles and text:
            if not self.loss_spans or self.loss_spans[-1]["stop"] < self.length:
                self.loss_spans.append({"start": self.length})
            self.loss_spans[-1]["stop"] = self.length + len(text)
        self.chunks.append(text)
        self.length += len(text)
