"""Parse plain-text transcripts into canonical chat turns, inferring roles with a hidden Markov model.

The hidden state of a line is its role and whether it starts or continues a turn. Line features (see
``transcript_lines``) are conditionally independent given the state. Viterbi decoding runs over the whole transcript,
so a quoted role marker does not start a turn, and speakers with ordinary names are still assigned roles.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.documents import sanitize_text
from riskframe.llm.ragged import lengths_to_offsets
from riskframe.llm.shards import apply_arrow_kernel
from riskframe.llm.transcript_lines import FEATURE_SIZES, ROLES, parse_lines

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

# State 2 * r starts a turn of role r, and state 2 * r + 1 continues it.
_NUM_STATES = 2 * len(ROLES)
# The count matrix has one column per state. Its rows are the previous states, the start state, and all feature values.
_START_STATE = _NUM_STATES
_FEATURE_ROW_OFFSETS = _START_STATE + 1 + lengths_to_offsets(FEATURE_SIZES)
_SMOOTHING = 0.1
# Layout varies between corpora, so mix in a uniform distribution with this weight to keep it from outweighing a marker.
_LAYOUT_UNCERTAINTY = 0.2
_TURNS_TYPE = "array<struct<role: string, content: string>>"


@dataclass(frozen=True)
class RoleModel:
    """HMM over speaker roles. ``table`` holds transition, start and emission log probabilities, one column per state."""

    table: np.ndarray

    @classmethod
    def fit(cls, labelled_df: DataFrame, column: str = "segments") -> "RoleModel":
        """Fit the model from transition and emission counts aggregated over all labelled transcripts.

        ``column`` holds each transcript split into turns: an array of ``role`` and ``text``, with the markers still
        in the text. Nulls and turns with a role other than ``system``, ``user`` or ``assistant`` are ignored.
        With no training data, all roles are equally likely.
        """
        segments = F.transform(
            column,
            lambda turn: F.array(
                *(F.make_valid_utf8(turn[f]) for f in ("role", "text"))
            ),
        )
        counts_df = labelled_df.select(segments.alias("segments")).mapInArrow(
            _count_events, "cell bigint, events bigint"
        )
        counts = np.full((_FEATURE_ROW_OFFSETS[-1], _NUM_STATES), _SMOOTHING)
        for flat_index, event_count in (
            counts_df.groupBy("cell").sum("events").collect()
        ):
            counts.flat[flat_index] += event_count
        prev_state, next_state = np.indices((_START_STATE + 1, _NUM_STATES))
        transitions = counts[: _START_STATE + 1] * (
            (next_state % 2 == 0) | (next_state // 2 == prev_state // 2)
        )
        markers, *layout = (
            part / part.sum(axis=0)
            for part in np.split(counts, _FEATURE_ROW_OFFSETS)[1:-1]
        )
        emissions = [
            markers,
            *(
                (1 - _LAYOUT_UNCERTAINTY) * part + _LAYOUT_UNCERTAINTY / len(part)
                for part in layout
            ),
        ]
        with np.errstate(divide="ignore"):
            return cls(
                np.log(
                    np.vstack(
                        [
                            transitions / transitions.sum(axis=1, keepdims=True),
                            *emissions,
                        ]
                    )
                )
            )

    def format(self, transcripts: DataFrame, column: str = "transcript") -> DataFrame:
        """Add ``turns``, an array of ``role`` and ``content``, and their canonical rendering as ``chat``.

        Only each turn's marker and surrounding whitespace are stripped. A null or blank transcript yields no turns
        and an empty rendering. Rows are parsed independently. Ties between roles are broken in the order system, user,
        assistant.
        """
        turns = apply_arrow_kernel(self._parse_all, _TURNS_TYPE, sanitize_text(column))
        return transcripts.withColumn("turns", turns).withColumn(
            "chat", render_turns(F.col("turns"))
        )

    def _parse_all(self, transcripts: pa.Array) -> pa.Array:
        turns = [
            self._parse(text) if text.strip() else []
            for text in transcripts.to_pylist()
        ]
        return pa.array(
            turns, pa.list_(pa.struct({"role": "string", "content": "string"}))
        )

    def _parse(self, transcript: str) -> list[tuple[str, str]]:
        lines = list(parse_lines(transcript.strip()))
        emissions = self.table[
            np.array([line.features for line in lines]) + _FEATURE_ROW_OFFSETS[:-1]
        ].sum(axis=1)
        turns = []
        for line, state in zip(
            lines,
            viterbi(self.table[_START_STATE], self.table[:_START_STATE], emissions),
            strict=True,
        ):
            if state % 2 == 0:
                turns.append((ROLES[state // 2], [line.text[line.content_start :]]))
            else:
                turns[-1][1].append(line.text)
        return [(role, "\n".join(content).strip()) for role, content in turns]


def viterbi(
    start: np.ndarray, transitions: np.ndarray, emissions: np.ndarray
) -> list[int]:
    """Return the most likely state sequence. Inputs are log probabilities; ``emissions`` has one row per step."""
    scores = start + emissions[0]
    backpointers = np.zeros(emissions.shape, np.int16)
    for step in range(1, len(emissions)):
        path_scores = scores[:, None] + transitions
        backpointers[step], scores = (
            path_scores.argmax(axis=0),
            path_scores.max(axis=0) + emissions[step],
        )
    states = [int(scores.argmax())]
    for step in range(len(emissions) - 1, 0, -1):
        states.append(int(backpointers[step, states[-1]]))
    return states[::-1]


def render_turns(turns: Column) -> Column:
    """Render turns as ChatML, escaping ``<|`` in the content as ``< |`` so that it cannot inject a turn boundary."""

    def render_turn(turn: Column) -> Column:
        content = F.replace(turn["content"], F.lit("<|"), F.lit("< |"))
        return F.concat(
            F.lit(TURN_START),
            turn["role"],
            F.lit("\n"),
            content,
            F.lit(f"{TURN_END}\n"),
        )

    return F.array_join(F.transform(turns, render_turn), "")


def _count_events(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the flattened count matrix for one partition, with one row per cell."""
    counts = np.zeros(_FEATURE_ROW_OFFSETS[-1] * _NUM_STATES, np.int64)
    for batch in batches:
        for segments in batch.column(0):
            counts += np.bincount(
                np.fromiter(_iter_event_indices(segments.as_py() or []), np.int64),
                minlength=len(counts),
            )
    yield pa.record_batch({"cell": np.arange(len(counts)), "events": counts})


def _iter_event_indices(segments: list[list[str | None]]) -> Iterator[int]:
    """Yield the flat count matrix index of each emission and transition in a labelled transcript."""
    turns = [(role, text) for role, text in segments if text is not None]
    states = [
        2 * ROLES.index(role) + (line_index > 0) if role in ROLES else None
        for role, text in turns
        for line_index in range(text.count("\n") + 1)
    ]
    lines = parse_lines("\n".join(text for _, text in turns))
    offsets = _FEATURE_ROW_OFFSETS[:-1].tolist()
    for line, state, prev_state in zip(
        lines, states, [_START_STATE, *states], strict=False
    ):
        if state is not None:
            yield from (
                (offset + value) * _NUM_STATES + state
                for offset, value in zip(offsets, line.features, strict=True)
            )
            if prev_state is not None:
                yield prev_state * _NUM_STATES + state
