"""Parse plain-text chat transcripts into role-labelled turns and render them in a canonical format.

A hidden Markov model processes a transcript line by line. The hidden state is the role and whether the line starts
a turn; the observations are the line's speaker marker and shape. Viterbi decoding finds the most likely state
sequence, which also assigns roles to speakers with arbitrary names and rejects false-positive markers.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from enum import IntEnum
from functools import partial
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from ringside.llm.tasks import Batches, apply_string_udf, prepare, to_utf8_bytes
from ringside.sources.scratch import stage

ROLES = ("system", "user", "assistant")
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

# States 0-2 start a turn for each role and 3-5 continue one. An extra transition row holds the initial distribution.
_NUM_STATES = 2 * len(ROLES)
_START_STATE = _NUM_STATES
_PRIOR_LINES = 200
_TURN_START_LOG_MASK = np.repeat([0, -np.inf], len(ROLES))


class _Cue(IntEnum):
    """The speaker feature derived from the start of a line."""

    (
        SYSTEM,
        USER,
        ASSISTANT,
        FIRST_NAME,
        SECOND_NAME,
        STRAY_MARKER,
        BARE_PARAGRAPH,
        NOTHING,
    ) = range(8)


# Common aliases for each role, in the order of ROLES.
_ROLE_NAMES = (
    "system sys developer context système sistema 系统",
    "user human me customer client q question prompt instruction utilisateur benutzer nutzer usuario 用户",
    "assistant ai bot model agent support a answer response assistent asistente 助手",
)
_CUE_BY_NAME = {
    name: _Cue(role) for role, names in enumerate(_ROLE_NAMES) for name in names.split()
}
_SPEAKER_SLOT_BY_ROLE = {_Cue.USER: _Cue.FIRST_NAME, _Cue.ASSISTANT: _Cue.SECOND_NAME}

_NAME = r"([^\W\d_][\w.-]{0,24}(?: [A-Z\d][\w.-]{0,24})?)"
_MARKER_STYLES = (
    re.escape(TURN_START) + r"N\s*$",
    r"\#{1,4} N(?::|\s*$)",
    r"\*\*N(?::\*\*|\*\*:)",
    r"\[N\]:?",
    r"<\|N\|>",
    r"<N>",
    r"N ?(?::(?=\s|$)|：)",
    r"N>(?=\s|$)",
)
_TIMESTAMP_PREFIX = r"(?:[\[(]?\d\d?:\d\d(?::\d\d)?[\])]? )?"
_MARKER = re.compile(
    f"{_TIMESTAMP_PREFIX}(?:{'|'.join(style.replace('N', _NAME) for style in _MARKER_STYLES)}) ?"
)

# Each line feature has its own columns in the emission matrix: cue, preceding blank line, length, last character.
_FEATURE_SIZES = (len(_Cue), 2, 4, 4)
_FEATURE_OFFSETS = np.cumsum((0, *_FEATURE_SIZES[:-1]))
_ENDINGS = {"?": 1, ".": 2, "!": 2, ":": 3}

# (1-based marker style index, speaker name)
_Speaker = tuple[int, str]
_NO_SPEAKER = (0, "")


class _Context(NamedTuple):
    """Transcript-level context needed to decode one part. The defaults apply to an unsplit transcript."""

    speakers: list[dict] | None = None
    first_style: int = 0
    after_gap: bool = True
    state_before: int = _START_STATE
    last_state: int | None = None


_DEFAULT_CONTEXT = _Context()


class _ParsedLines(NamedTuple):
    """The start offset, text offset (after any marker), speaker and features of each non-blank line."""

    starts: list[int]
    text_starts: list[int]
    speakers: list[_Speaker]
    features: np.ndarray

    @classmethod
    def of(cls, transcript: str, context: _Context = _DEFAULT_CONTEXT) -> _ParsedLines:
        starts, markers, shapes = [], [], []
        offset = 0
        after_gap = context.after_gap
        in_fence = False
        for line in transcript.split("\n"):
            if text := line.strip():
                marker = None if in_fence else _MARKER.match(line)
                starts.append(offset)
                markers.append(marker)
                length_bucket = min((len(text) // 32).bit_length(), 3)
                shapes.append(
                    (
                        after_gap and not in_fence,
                        length_bucket,
                        _ENDINGS.get(text[-1], 0),
                    )
                )
                in_fence ^= line.count("```") % 2 == 1 and (
                    in_fence or transcript.find("```", offset + len(line)) >= 0
                )
            offset = offset + len(line) + 1
            after_gap = not text
        speakers = [
            (
                (marker.lastindex, marker[marker.lastindex].lower())
                if marker
                else _NO_SPEAKER
            )
            for marker in markers
        ]
        cues = _infer_cues(speakers, [shape[0] for shape in shapes], context)
        features = np.array(
            [(cue, *shape) for cue, shape in zip(cues, shapes, strict=True)], np.intp
        )
        text_starts = [
            start + (marker.end() if marker else 0)
            for start, marker in zip(starts, markers, strict=True)
        ]
        return cls(
            starts,
            text_starts,
            speakers,
            features.reshape(-1, len(_FEATURE_SIZES)) + _FEATURE_OFFSETS,
        )


def _infer_cues(
    speakers: list[_Speaker], after_gap: list[bool], context: _Context
) -> list[_Cue]:
    """Infer each line's cue, assuming one marker style: the first line's, or else the one most used with role names."""
    if context.speakers is None:
        speaker_counts, first_style = Counter(speakers), (
            speakers[0][0] if speakers else 0
        )
    else:
        speaker_counts = Counter(
            {
                (entry["style"], entry["name"]): entry["lines"]
                for entry in context.speakers
            }
        )
        first_style = context.first_style
    del speaker_counts[_NO_SPEAKER]
    role_counts_by_style = Counter(
        style for style, name in speaker_counts.elements() if name in _CUE_BY_NAME
    )
    style = first_style or max(
        role_counts_by_style, key=role_counts_by_style.get, default=None
    )
    if style is None:
        return [_Cue.BARE_PARAGRAPH if gap else _Cue.NOTHING for gap in after_gap]

    cues = {
        s: _CUE_BY_NAME[s[1]]
        for s in speaker_counts
        if s[0] == style and s[1] in _CUE_BY_NAME
    }
    unknown_speakers = [s for s in speaker_counts if s[0] == style and s not in cues]
    # Fill the slots of roles that are never named with the most frequent unknown speakers, in order of appearance.
    open_slots = [
        slot
        for role, slot in _SPEAKER_SLOT_BY_ROLE.items()
        if role not in cues.values()
    ]
    top_speakers = sorted(unknown_speakers, key=speaker_counts.get, reverse=True)[
        : len(open_slots)
    ]
    cues |= zip(
        sorted(top_speakers, key=unknown_speakers.index), open_slots, strict=False
    )
    return [
        _Cue.NOTHING if speaker == _NO_SPEAKER else cues.get(speaker, _Cue.STRAY_MARKER)
        for speaker in speakers
    ]


def _prior_counts() -> np.ndarray:
    """Return the prior pseudocounts, one row per state: transition counts followed by emission counts."""
    next_turn = [[1, 40, 4], [0.5, 4, 45], [0.5, 35, 3]]
    transitions = np.vstack(
        [
            np.tile(np.hstack([next_turn, 55 * np.eye(len(ROLES))]), (2, 1)),
            [20, 75, 5, 0, 0, 0],
        ]
    )
    cues = [
        [90, 0.001, 0.001, 0.5, 0.01, 3, 0.5, 0.02],
        [0.001, 70, 0.001, 18, 1, 0.3, 10, 0.01],
        [0.001, 0.001, 70, 1, 18, 0.3, 10, 0.01],
        *[[0.005, 0.005, 0.005, 0.005, 0.005, 3, 2, 95]] * len(ROLES),
    ]
    uniform_shapes = np.repeat(100 / np.array(_FEATURE_SIZES[1:]), _FEATURE_SIZES[1:])
    emissions = np.hstack([cues, np.tile(uniform_shapes, (_NUM_STATES, 1))])
    return (
        np.hstack([transitions, np.vstack([emissions, np.ones(emissions.shape[1])])])
        * _PRIOR_LINES
        / 100
    )


@dataclass(frozen=True)
class RoleModel:
    """A hidden Markov model of speaker roles, stored as transition and emission log probabilities."""

    transitions: np.ndarray
    emissions: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray | float = 0.0) -> RoleModel:
        """Build a model from the prior and observed `counts`. The prior alone suits transcripts with common markers."""
        transitions, emissions = np.hsplit(_prior_counts() + counts, [_NUM_STATES])
        totals = np.repeat(
            np.add.reduceat(emissions, _FEATURE_OFFSETS, axis=1), _FEATURE_SIZES, axis=1
        )
        with np.errstate(divide="ignore"):
            transitions = np.log(transitions / transitions.sum(axis=1, keepdims=True))
        return cls(transitions, np.log(emissions / totals)[:_NUM_STATES].T)

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        text_col: str = "transcript",
        passes: int = 2,
        parts: TranscriptParts | None = None,
    ) -> RoleModel:
        """Fit a model to all transcripts in `df` with unsupervised Viterbi training, starting from the prior.

        Each pass decodes every transcript and counts transitions and emissions. Only that fixed-size count matrix
        leaves the executors. With `parts`, rows of the same transcript are decoded jointly.
        """
        prepare(df.sparkSession)
        model = cls.from_counts()
        for _ in range(passes):
            texts_df = _with_context(df, model, parts).select(
                to_utf8_bytes(text_col).alias("text"), "_context"
            )
            counts_df = (
                texts_df.mapInArrow(
                    partial(_accumulate_counts, model), "cell long, seen double"
                )
                .groupBy("cell")
                .sum("seen")
            )
            counts = np.zeros_like(_prior_counts())
            for cell, count in counts_df.collect():
                counts.flat[cell] = count
            model = cls.from_counts(counts)
        return model

    def viterbi(
        self, features: np.ndarray, context: _Context = _DEFAULT_CONTEXT
    ) -> np.ndarray:
        """Return the most likely state sequence, with one state per line."""
        likelihoods = self.emissions[features].sum(axis=1)
        states = np.zeros(len(features), np.intp)
        backpointers = np.zeros(likelihoods.shape, np.intp)
        if not len(features):
            return states
        best_scores = (
            self.transitions[context.state_before]
            + _TURN_START_LOG_MASK
            + likelihoods[0]
        )
        for line in range(1, len(features)):
            path_scores = best_scores[:, None] + self.transitions[:_NUM_STATES]
            backpointers[line], best_scores = (
                path_scores.argmax(axis=0),
                path_scores.max(axis=0) + likelihoods[line],
            )
        states[-1] = (
            best_scores.argmax() if context.last_state is None else context.last_state
        )
        for line in range(len(features) - 1, 0, -1):
            states[line - 1] = backpointers[line, states[line]]
        return states

    def crossings(self, part: str, context: _Context) -> np.ndarray:
        """Return the best path score through `part` for each (preceding state, final state) pair, as a flat array."""
        likelihoods = self.emissions[_ParsedLines.of(part, context).features].sum(
            axis=1
        )
        best_scores = self.transitions + _TURN_START_LOG_MASK + likelihoods[0]
        for likelihood in likelihoods[1:]:
            best_scores = (
                best_scores[:, :, None] + self.transitions[:_NUM_STATES]
            ).max(axis=1) + likelihood
        return best_scores.ravel()

    def turns(
        self, transcript: str, context: _Context = _DEFAULT_CONTEXT
    ) -> list[tuple[str, str]]:
        """Return the role and trimmed text of each turn. Only the markers that start and end a turn are removed."""
        lines = _ParsedLines.of(transcript, context)
        states = self.viterbi(lines.features, context)
        start_lines = np.flatnonzero(states < len(ROLES)).tolist()
        ends = [*(lines.starts[line] for line in start_lines[1:]), len(transcript)]
        turns = []
        for line, end in zip(start_lines, ends, strict=False):
            end_marker = (
                TURN_END
                if transcript.startswith(TURN_START, lines.starts[line])
                else ""
            )
            content = (
                transcript[lines.text_starts[line] : end]
                .strip()
                .removesuffix(end_marker)
                .rstrip()
            )
            turns.append((ROLES[states[line]], content))
        return turns


@dataclass(frozen=True)
class TranscriptParts:
    """Links the parts of long transcripts split across rows, so that split points do not affect role assignment.

    Marker style and speaker slots are resolved once per transcript, and a single Viterbi path spans all of its parts.
    The texts are never combined: only speaker counts and a small score matrix per part are aggregated.
    """

    id_col: str
    part_col: str
    seated: DataFrame

    @classmethod
    def of(
        cls, df: DataFrame, id_col: str, part_col: str, text_col: str = "transcript"
    ) -> TranscriptParts:
        """Group rows into transcripts by `id_col`, which may be null, ordered by `part_col`.

        Each part must have an integer part number that is unique within its transcript, and start at a turn boundary.
        """
        chat = F.struct(F.col(id_col).alias("id")).alias("chat")
        part = F.col(part_col).cast("long").alias("part")
        texts_df = df.select(chat, part, F.col(text_col).alias("text"))
        keys = ["chat", "part"]
        multipart_chats_df = texts_df.groupBy("chat").count().where("count > 1")
        parts_df = texts_df.join(
            stage(texts_df.select(keys).join(multipart_chats_df, "chat", "semi")),
            keys,
            "semi",
        )
        schema = "speakers array<struct<style: int, name: string, lines: long, place: int>>, ends_in_gap boolean"
        nested_df = parts_df.select(
            *keys,
            apply_string_udf(parts_df, "text", _summarize_part, schema).alias(
                "outline"
            ),
        )
        summary_df = stage(nested_df.select(*keys, "outline.*")).where(
            "size(speakers) > 0"
        )
        after_gap = F.lag("ends_in_gap", 1, True).over(
            Window.partitionBy("chat").orderBy("part")
        )
        context_df = summary_df.select(*keys, after_gap.alias("after_gap")).join(
            _aggregate_chat_speakers(summary_df), "chat"
        )
        return cls(id_col, part_col, texts_df.join(stage(context_df), keys))

    def contexts(self, model: RoleModel) -> DataFrame:
        """Return the `_context` for each (`_id`, `_part`), excluding blank parts and unsplit transcripts."""
        context_cols = ["speakers", "first_style", "after_gap"]
        path_scores = _apply_context_udf(
            model.crossings, "array<double>", "text", F.struct(*context_cols)
        )
        scored_df = stage(
            self.seated.select("chat", "part", path_scores.alias("crossings"))
        )
        schema = scored_df.selectExpr(
            "chat", "part", "0L AS state_before", "0L AS last_state"
        ).schema
        states_df = scored_df.groupBy("chat").applyInArrow(
            _decode_boundary_states, schema
        )
        context = F.struct(*context_cols, "state_before", "last_state").alias(
            "_context"
        )
        joined_df = self.seated.join(states_df, ["chat", "part"])
        return stage(
            joined_df.select(
                F.col("chat.id").alias("_id"), F.col("part").alias("_part"), context
            )
        )


def _summarize_part(part: str) -> tuple[list[tuple[int, str, int, int]], bool]:
    """Return each speaker with their line count and order of appearance, and whether `part` ends with a blank line."""
    speaker_counts = Counter(_ParsedLines.of(part).speakers)
    speakers = [
        (*speaker, num_lines, index)
        for index, (speaker, num_lines) in enumerate(speaker_counts.items())
    ]
    return speakers, part.count("\n", len(part.rstrip())) > 1


def _aggregate_chat_speakers(summary_df: DataFrame) -> DataFrame:
    """Return, per `chat`, the first line's marker style and the role-eligible `speakers` in order of appearance."""
    by_speaker = summary_df.select("chat", "part", F.inline("speakers")).groupBy(
        "chat", "style", "name"
    )
    totals_df = by_speaker.agg(
        F.sum("lines").alias("lines"), F.min(F.struct("part", "place")).alias("first")
    )
    first_styles_df = totals_df.groupBy("chat").agg(
        F.min_by("style", "first").alias("first_style")
    )
    # Keep every known role name. Rank the other names within each style and keep enough to fill the speaker slots.
    role_name = F.when(F.col("name").isin(*_CUE_BY_NAME), F.col("name"))
    window = Window.partitionBy("chat", "style", role_name).orderBy(
        F.desc("lines"), "first"
    )
    eligible_df = totals_df.withColumn("rank", F.row_number().over(window)).where(
        F.col("rank") <= len(_SPEAKER_SLOT_BY_ROLE)
    )
    speakers = F.array_sort(F.collect_list(F.struct("first", "style", "name", "lines")))
    return (
        eligible_df.groupBy("chat")
        .agg(speakers.alias("speakers"))
        .join(first_styles_df, "chat")
    )


def _decode_boundary_states(parts: pa.Table) -> pa.Table:
    """Run Viterbi over the parts of one transcript, treating each part as a single step."""
    parts = parts.sort_by("part")
    part_scores = (
        parts["crossings"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(parts), -1, _NUM_STATES)
    )
    states = np.zeros(len(part_scores), np.int64)
    backpointers = np.zeros((len(part_scores), _NUM_STATES), np.intp)
    best_scores = part_scores[0, _START_STATE]
    for part in range(1, len(part_scores)):
        path_scores = best_scores[:, None] + part_scores[part, :_NUM_STATES]
        backpointers[part], best_scores = path_scores.argmax(axis=0), path_scores.max(
            axis=0
        )
    states[-1] = best_scores.argmax()
    for part in range(len(part_scores) - 1, 0, -1):
        states[part - 1] = backpointers[part, states[part]]
    prev_states = np.append(_START_STATE, states[:-1])
    return (
        parts.drop_columns("crossings")
        .append_column("state_before", [prev_states])
        .append_column("last_state", [states])
    )


def _with_context(
    df: DataFrame, model: RoleModel, parts: TranscriptParts | None
) -> DataFrame:
    """Add the `_context` column, which is null for unsplit transcripts."""
    if parts is None:
        return df.withColumn("_context", F.lit(None).cast("struct<after_gap: boolean>"))
    join_condition = F.col(parts.id_col).eqNullSafe(F.col("_id")) & (
        F.col(parts.part_col) == F.col("_part")
    )
    return df.join(parts.contexts(model), join_condition, "left").drop("_id", "_part")


def _decode_with_context(
    texts: pa.Array, contexts: pa.Array
) -> Iterator[tuple[str, _Context]]:
    for text, context in zip(texts.to_pylist(), contexts.to_pylist(), strict=True):
        yield text.decode(errors="replace"), (
            _Context(**context) if context else _DEFAULT_CONTEXT
        )


def _apply_context_udf(
    func: Callable[[str, _Context], Any],
    result_type: str,
    text_col: str,
    context: Column,
) -> Column:
    """Like `apply_string_udf`, but also pass each text's context to `func`."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(texts: pa.Array, contexts: pa.Array) -> pa.Array:
        return pa.array(
            [func(*args) for args in _decode_with_context(texts, contexts)], arrow_type
        )

    return F.arrow_udf(apply, spark_type)(to_utf8_bytes(text_col), context)


def _accumulate_counts(model: RoleModel, batches: Batches) -> Batches:
    counts = np.zeros_like(_prior_counts())
    for batch in batches:
        for transcript, context in _decode_with_context(
            batch["text"], batch["_context"]
        ):
            features = _ParsedLines.of(transcript, context).features
            states = model.viterbi(features, context)
            np.add.at(counts, (np.append(context.state_before, states)[:-1], states), 1)
            np.add.at(counts, (states[:, None], _NUM_STATES + features), 1)
    yield pa.record_batch({"cell": np.arange(counts.size), "seen": counts.ravel()})


def parse_transcripts(
    df: DataFrame,
    model: RoleModel,
    text_col: str = "transcript",
    output_col: str = "turns",
    parts: TranscriptParts | None = None,
) -> DataFrame:
    """Add or replace `output_col` with the turns (`role`, `content`) of each full transcript.

    Null, empty and blank transcripts have no turns. Transcripts without markers are split at blank lines where a new
    turn is likely. Ties are broken in `ROLES` order. Returns one row per input row.
    With `parts`, each row gets the turns that fall within its part of the transcript.
    """
    prepare(df.sparkSession)
    turns_type = "array<struct<role: string, content: string>>"
    parsed = _apply_context_udf(model.turns, turns_type, text_col, F.col("_context"))
    return (
        _with_context(df, model, parts).withColumn(output_col, parsed).drop("_context")
    )


def render_chat(turns: Column | str) -> Column:
    """Render `turns` as ChatML, inserting a space into any control tokens in the content to prevent turn injection."""

    def render_turn(turn: Column) -> Column:
        content = F.regexp_replace(
            F.coalesce(turn["content"], F.lit("")), r"<(?=\|im_(start|end)\|>)", "< "
        )
        return F.concat(
            F.lit(TURN_START),
            turn["role"],
            F.lit("\n"),
            content,
            F.lit(f"{TURN_END}\n"),
        )

    return F.array_join(F.transform(turns, render_turn), "")
