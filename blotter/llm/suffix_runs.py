"""Executor-side suffix partitioning and sorting for :mod:`blotter.llm.suffix_dedup`.

A *window* is a suffix truncated to ``width`` bytes. Its *anchor* is the minimum hash of its
fixed-length substrings (a minimizer; Roberts et al., 2004). Equal windows have equal anchors, as do
most adjacent windows, which are therefore shuffled as one *run* of bytes rather than individually.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard

from blotter.llm.batches import (
    chunk_by_size,
    changes,
    find_equal_runs,
    concat_ranges,
    rows_of,
    split_batches,
)

CHUNK_BYTES = 2 * 1024 * 1024
SORT_BATCH_SIZE = 1 << 16
DIGIT_BYTES = 4
# A run's key is its bucket, followed by this many additional bits of its anchor.
TAG_BITS = 24

_HASH_BATCH_SIZE = 1 << 15
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Runs(NamedTuple):
    """A columnar batch of document segments, with their positions, partition keys and bytes."""

    doc_ids: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    keys: np.ndarray
    data: pa.LargeBinaryArray

    def take(self, index: np.ndarray) -> "Runs":
        """Return the runs at the given indices."""
        return Runs(*(column[index] for column in self[:-1]), self.data.take(index))

    def where(self, mask: np.ndarray) -> "Runs":
        """Filter the runs by a boolean mask."""
        return self.take(np.flatnonzero(mask))


class Spans(NamedTuple):
    """Byte ranges of documents."""

    doc_ids: np.ndarray
    starts: np.ndarray
    stops: np.ndarray

    def merged(self) -> "Spans":
        """Merge overlapping and adjacent spans, and return them in sorted order."""
        order = np.lexsort((self.starts, self.doc_ids))
        doc_ids, starts, stops = (column[order] for column in self)
        # Offset each document into a disjoint range, so one running maximum works for all of them.
        doc_offsets = changes(doc_ids).cumsum() << 32
        max_stops = np.maximum.accumulate(doc_offsets + stops)
        is_start = np.ones(len(order), bool)
        is_start[1:] = (doc_offsets + starts)[1:] > max_stops[:-1]
        return Spans(
            doc_ids[is_start],
            starts[is_start],
            (max_stops - doc_offsets)[np.roll(is_start, -1)],
        )


def iter_chunks(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[list[tuple[int, int, bytes]]]:
    """Regroup ``(doc_id, start, data)`` rows into size-bounded chunks that cover each window once."""
    parts = (
        (doc_id, start + offset, data[offset : offset + CHUNK_BYTES + width - 1])
        for batch in split_batches(batches, "data")
        for doc_id, start, data in rows_of(batch)
        for offset in range(0, len(data) - width + 1, CHUNK_BYTES)
    )
    return chunk_by_size(parts, lambda part: len(part[-1]), CHUNK_BYTES)


def split_into_runs(
    chunk: list[tuple[int, int, bytes]], width: int, anchor_bytes: int, buckets: int
) -> Runs:
    """Split a chunk into runs of consecutive windows that share an anchor."""
    doc_ids, starts, texts = zip(*chunk)
    joined = b"".join(texts)
    boundaries = np.cumsum([0, *map(len, texts)])
    anchors = _compute_anchors(joined, width, anchor_bytes)

    is_start = changes(anchors)
    is_start[boundaries[:-1]] = True
    run_starts = np.flatnonzero(is_start)
    text_indices = boundaries.searchsorted(run_starts, "right") - 1
    run_stops = np.minimum(
        np.r_[run_starts[1:], len(anchors)] + width - 1, boundaries[text_indices + 1]
    )
    has_window = run_stops - run_starts >= width
    run_starts, run_stops, text_indices = (
        run_starts[has_window],
        run_stops[has_window],
        text_indices[has_window],
    )

    keys = _mix_bits(_mix_bits(anchors[run_starts])) % np.uint64(buckets << TAG_BITS)
    data = [joined[a:b] for a, b in zip(run_starts.tolist(), run_stops.tolist())]
    return Runs(
        np.array(doc_ids)[text_indices],
        np.array(starts)[text_indices] + run_starts - boundaries[text_indices],
        run_stops - run_starts,
        keys.astype(np.int64),
        pa.array(data, pa.large_binary()),
    )


def flag_duplicate_runs(runs: Runs) -> np.ndarray:
    """Flag runs that duplicate a run with a smaller ``doc_id`` and therefore need no sorting."""
    codes = runs.data.dictionary_encode().indices.to_numpy()
    min_doc_ids = np.full(len(codes), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, codes, runs.doc_ids)
    return runs.doc_ids > min_doc_ids[codes]


def serialize_runs(runs: Runs, shift: int) -> Iterator[tuple[int, bytes, bytes]]:
    """Yield one compressed block of run metadata and bytes for each value of ``keys >> shift``."""
    compress = zstandard.ZstdCompressor(level=3).compress
    runs = runs.take(runs.keys.argsort())
    data = memoryview(_runs_to_bytes(runs))
    boundaries = np.r_[0, runs.lengths.cumsum()]
    # Delta-encode the keys and group metadata bytes by significance for better compression.
    key_deltas = np.where(
        changes(runs.keys >> shift), runs.keys, np.diff(runs.keys, prepend=0)
    )
    metadata = np.stack([runs.doc_ids, runs.starts, runs.lengths, key_deltas], axis=1)
    metadata_bytes = metadata.astype("<i8").view(np.uint8)
    for a, b in find_equal_runs(runs.keys >> shift):
        block = compress(metadata_bytes[a:b].T.tobytes()), compress(
            data[boundaries[a] : boundaries[b]]
        )
        yield int(runs.keys[a] >> shift), *block


def deserialize_runs(blocks: Iterable[tuple[bytes, bytes]]) -> Runs:
    """Decode compressed blocks into a single batch of runs."""
    decompress = zstandard.ZstdDecompressor().decompress
    metadata_bytes, data = bytearray(), bytearray()
    for compressed_metadata, compressed_data in blocks:
        byte_planes = np.frombuffer(decompress(compressed_metadata), np.uint8).reshape(
            4 * 8, -1
        )
        metadata = byte_planes.T.copy().view("<i8")
        metadata[:, -1] = metadata[:, -1].cumsum()
        metadata_bytes += metadata.tobytes()
        data += decompress(compressed_data)
    doc_ids, starts, lengths, keys = (
        np.frombuffer(metadata_bytes, "<i8").reshape(-1, 4).T
    )
    buffers = [None, pa.py_buffer(np.r_[0, lengths.cumsum()]), pa.py_buffer(data)]
    texts = pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers)
    return Runs(doc_ids, starts, lengths, keys, texts)


def find_duplicate_windows(runs: Runs, width: int) -> Iterator[Spans]:
    """Yield spans covering the windows that also occur in a run with a smaller ``doc_id``."""
    digits = _overlapping_view(_runs_to_bytes(runs), f">u{DIGIT_BYTES}")
    offsets = runs.lengths.cumsum() - runs.lengths

    # The key is the leading digit. All windows of a run share it, so this pass sorts whole runs.
    order = np.lexsort((runs.doc_ids, runs.keys))
    groups, is_cross_doc = _find_cross_document_groups(
        runs.keys[order], runs.doc_ids[order]
    )
    order = order[is_cross_doc]
    groups = groups[is_cross_doc]
    counts = runs.lengths[order] - width + 1
    windows_before_group = (counts.cumsum() - counts)[groups.searchsorted(groups)]

    for a, b in find_equal_runs(windows_before_group // SORT_BATCH_SIZE):
        run_indices = order[a:b].repeat(counts[a:b])
        suffixes = concat_ranges(offsets[order[a:b]], counts[a:b])
        doc_ids = runs.doc_ids[run_indices]
        matches, match_groups = radix_sort(
            digits, suffixes, groups[a:b].repeat(counts[a:b]), doc_ids, width
        )
        duplicates = matches[
            doc_ids[matches] > doc_ids[matches[match_groups.searchsorted(match_groups)]]
        ]
        duplicates.sort()
        starts = (
            suffixes[duplicates]
            - offsets[run_indices[duplicates]]
            + runs.starts[run_indices[duplicates]]
        )
        # Merge consecutive windows of a run into one span.
        is_start = changes(run_indices[duplicates]) | changes(
            duplicates - np.arange(len(duplicates))
        )
        yield Spans(
            doc_ids[duplicates][is_start],
            starts[is_start],
            starts[np.roll(is_start, -1)] + width,
        )


def radix_sort(
    digits: np.ndarray,
    suffixes: np.ndarray,
    groups: np.ndarray,
    doc_ids: np.ndarray,
    depth: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of each group by their first ``depth`` bytes, most significant first.

    Each pass splits the groups by one more digit and drops groups confined to a single document.
    Returns the indices of the remaining suffixes, in order, and their groups, whose members share
    their first ``depth`` bytes. The passes are stable, so each group stays ordered by ``doc_ids``.
    """
    active = np.arange(len(suffixes))
    for offset in range(0, depth, DIGIT_BYTES):
        excess_bits = 8 * max(0, offset + DIGIT_BYTES - depth)
        keys = (
            groups << (8 * DIGIT_BYTES)
            | digits[suffixes[active] + offset] >> excess_bits
        )
        order = keys.argsort(kind="stable")
        active = active[order]
        groups, is_cross_doc = _find_cross_document_groups(keys[order], doc_ids[active])
        active = active[is_cross_doc]
        groups = groups[is_cross_doc]
    return active, groups


def _find_cross_document_groups(
    keys: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each row's group and whether that group spans multiple documents.

    Rows must be sorted by key and document.
    """
    is_start = changes(keys)
    group_starts = np.flatnonzero(is_start)
    groups = is_start.cumsum() - 1
    return (
        groups,
        (doc_ids[group_starts] != doc_ids[np.roll(group_starts, -1) - 1])[groups],
    )


def _compute_anchors(data: bytes, width: int, anchor_bytes: int) -> np.ndarray:
    """Compute the anchor of the window at each position, in batches that fit the CPU cache."""
    words = _overlapping_view(data, "<u8")
    anchors = np.empty(len(data) - width + 1, np.uint64)
    num_candidates = width - anchor_bytes + 1
    for start in range(0, len(anchors), _HASH_BATCH_SIZE):
        batch = anchors[start : start + _HASH_BATCH_SIZE]
        hashes = np.zeros(len(batch) + num_candidates - 1, np.uint64)
        for offset in range(0, anchor_bytes, 8):
            excess_bits = 8 * max(0, offset + 8 - anchor_bytes)
            hashes ^= (
                words[start + offset : start + offset + len(hashes)] << excess_bits
            )
            hashes = _mix_bits(hashes)
        covered = 1
        while covered < num_candidates:
            step = min(covered, num_candidates - covered)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            covered += step
        batch[:] = hashes
    return anchors


def _mix_bits(values: np.ndarray) -> np.ndarray:
    product = values * _HASH_MULTIPLIER
    product ^= product >> 32
    return product


def _overlapping_view(data: bytes, dtype: str) -> np.ndarray:
    """Return a strided view with one ``dtype`` value starting at each byte offset."""
    return np.ndarray(len(data), dtype, data + bytes(8), strides=1)


def _runs_to_bytes(runs: Runs) -> bytes:
    return (
        runs.data.buffers()[2][: runs.lengths.sum()].to_pybytes()
        if len(runs.data)
        else b""
    )
