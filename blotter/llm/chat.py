"""Formats conversations for fine-tuning, with a loss mask aligned by token offsets.

Each conversation is rendered in full and tokenized once. The spans of the turns to train on are
then intersected with the token spans by binary search. This keeps the mask correct however the
tokenizer splits the text, which tokenizing turn by turn cannot guarantee.
"""

import itertools
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.batches import (
    arrow_schema,
    to_record_batch,
    chunk_by_size,
    cache_per_worker,
    rows_of,
    split_batches,
)
from blotter.llm.corpus import null_to_empty
from blotter.llm.token_offsets import Vocabulary, load_vocabulary
from blotter.operators.joins import lookup

# The control strings that open and close a turn of each role.
ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
}
# For any other role, the first two markers enclose the role name and the third closes the turn.
OTHER_ROLE_MARKERS = ("[ROLE]", "[/ROLE]", "[/TURN]")
SEGMENT_TURNS = 2048

_FORMATTED_SCHEMA = (
    "conv_id bigint, segment bigint, whole boolean, formatted string, ids array<int>, "
    "token_starts array<int>, token_stops array<int>, loss_mask array<boolean>"
)
_BATCH_CHARS = 512 * 1024


class ChatTemplate:
    """Delimits turns with control strings and escapes any that occur in message text.

    In message text, a backslash is inserted after the first character of each control string, and
    existing backslashes are doubled. ``reserved`` lists additional strings to escape, such as a
    vocabulary's special tokens.
    """

    def __init__(
        self,
        markers: Mapping[str, tuple[str, str]] = ROLE_MARKERS,
        reserved: Iterable[str] = (),
    ):
        self.markers = dict(markers)
        self.controls = sorted(
            set(reserved).union(OTHER_ROLE_MARKERS, *markers.values())
        )
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )
        control_pattern = "|".join(
            map(re.escape, sorted(self.controls, key=len, reverse=True))
        )
        self._control = re.compile(f"({control_pattern})")
        prefix_patterns = (
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.controls
        )
        self._needs_escape = re.compile("|".join([r"\\", *prefix_patterns]))

    def escape(self, text: str) -> str:
        """Escape the text so that it contains no control strings."""
        return self._needs_escape.sub(r"\g<0>\\", text)

    def unescape(self, text: str) -> str:
        """Reverse :meth:`escape`."""
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def render(self, role: str, text: str) -> tuple[str, str, str]:
        """Return a turn's opening marker, escaped text and closing marker."""
        role_start, role_end, turn_end = OTHER_ROLE_MARKERS
        fallback_markers = role_start + self.escape(role) + role_end, turn_end
        opening, closing = self.markers.get(role, fallback_markers)
        return opening, self.escape(text), closing

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Yield the role and text of each turn in a formatted conversation."""
        roles = {opening: role for role, (opening, _) in self.markers.items()}
        parts = iter(self._control.split(formatted)[1:])
        for opening in parts:
            role = roles.get(opening)
            if role is None:
                role, _ = self.unescape(next(parts)), next(parts)
            text, _, _ = itertools.islice(parts, 3)
            yield role, self.unescape(text)


def format_conversations(
    turns: DataFrame,
    vocabulary: str | Vocabulary,
    markers: Mapping[str, tuple[str, str]] = ROLE_MARKERS,
    train_roles: Sequence[str] = ("assistant",),
    learn_closing: bool = False,
    segment_turns: int = SEGMENT_TURNS,
) -> DataFrame:
    """Format and tokenize ``conv_id, turn, role, text`` rows into one row per conversation.

    Returns ``conv_id``, ``segment``, ``whole``, the ``formatted`` text, and the per-token arrays
    ``ids``, ``token_starts`` and ``token_stops`` (in code points) and ``loss_mask``. The mask
    covers the messages of ``train_roles``, plus their closing markers if ``learn_closing`` is set.
    ``vocabulary`` may be a file path. Control strings are added to it as special tokens, so no
    token crosses a message boundary.

    A conversation with more than ``segment_turns`` turns is split by turn number into several rows
    with ``whole`` set to false. Concatenating their texts and ids in ``segment`` order reconstructs
    the full conversation.

    Null texts and roles become empty strings. Rows with a null ``conv_id`` are dropped. Null turns
    sort last, ties are broken by role and text, and duplicate rows are kept as separate turns. Text
    is never truncated. Other columns are ignored, and empty input yields no rows.
    """
    if isinstance(vocabulary, str):
        vocabulary = load_vocabulary(vocabulary)
    template = ChatTemplate(markers, vocabulary.special_tokens())
    build_encoder = type(vocabulary).prepared
    get_encoder = cache_per_worker(
        turns.sparkSession, build_encoder, vocabulary, template.controls
    )
    schema = arrow_schema(_FORMATTED_SCHEMA)

    def format_segment(key: tuple, rows: Iterable[tuple]) -> tuple:
        parts, spans, length = [], [], 0
        for *_, role, text in rows:
            opening, body, closing = template.render(role, text)
            start = length + len(opening)
            length = start + len(body) + len(closing)
            parts += opening, body, closing
            if role in train_roles:
                spans.append((start, length if learn_closing else start + len(body)))
        formatted = "".join(parts)
        ids, starts, stops = get_encoder().encode(formatted)
        return *key, formatted, ids, starts, stops, overlaps_any(starts, stops, spans)

    def format_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row for batch in split_batches(batches, "text") for row in rows_of(batch)
        )
        results = itertools.starmap(
            format_segment, itertools.groupby(rows, lambda row: row[:3])
        )
        for chunk in chunk_by_size(
            results, lambda result: len(result[3]), _BATCH_CHARS
        ):
            yield to_record_batch(chunk, schema)

    return (
        _assign_segments(turns, segment_turns)
        .repartition("conv_id", "segment")
        .sortWithinPartitions(
            "conv_id", "segment", F.asc_nulls_last("turn"), "role", "text"
        )
        .select("conv_id", "segment", "whole", "role", "text")
        .mapInArrow(format_partition, _FORMATTED_SCHEMA)
    )


def overlaps_any(
    starts: np.ndarray, stops: np.ndarray, spans: Sequence[tuple[int, int]]
) -> np.ndarray:
    """Return a mask of the tokens that overlap any of the sorted, disjoint ``spans``."""
    sentinel = np.iinfo(np.int64).max
    span_starts, span_stops = np.array(
        [*(s for s in spans if s[0] < s[1]), [sentinel] * 2]
    ).T
    return span_starts[span_stops.searchsorted(starts, "right")] < stops


def extract_masked_texts(
    formatted: str, starts: np.ndarray, stops: np.ndarray, mask: np.ndarray
) -> list[str]:
    """Return the still-escaped text of each contiguous run of tokens where ``mask`` is true."""
    run_starts, run_stops = (
        np.flatnonzero(np.diff(np.r_[False, mask, False])).reshape(-1, 2).T
    )
    return [
        formatted[start:stop]
        for start, stop in zip(starts[run_starts], stops[run_stops - 1])
    ]


def _assign_segments(turns: DataFrame, segment_turns: int) -> DataFrame:
    turns = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("bigint"),
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    turn_ranges = turns.groupBy("conv_id").agg(
        F.ceil(F.count("*") / segment_turns).alias("segments"),
        F.min("turn").cast("double").alias("low"),
        F.max("turn").cast("double").alias("high"),
    )
    relative_position = (F.col("turn") - F.col("low")) / (
        F.col("high") - F.col("low") + 1
    )
    return lookup(
        turns, turn_ranges.where("segments > 1"), ["conv_id"], "turn"
    ).withColumns(
        {
            "segment": F.coalesce(
                F.floor(relative_position * F.col("segments")), "segments", F.lit(0)
            ),
            "whole": F.isnull("segments"),
        }
    )
