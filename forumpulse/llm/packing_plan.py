"""Plan which piece lengths are packed into the same sequence, using only the length histogram.

Based on Krell et al., "Efficient sequence packing without cross-contamination" (2021). The plan's size and cost depend
only on the window size, not on the number of documents.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from forumpulse.llm import nnls
from forumpulse.llm.arrays import sizes_to_offsets


@dataclass(frozen=True)
class PackingOptions:
    """Sequence packing settings.

    ``window``: tokens per sequence.
    ``depth``: maximum number of pieces in a candidate pattern.
    ``classes``: number of classes that lengths are rounded up to when enumerating candidates. The number of candidates
    grows as ``classes ** (depth - 1)``.
    ``most_padding``: maximum padding fraction. The pieces of sequences that would exceed it are instead concatenated
    and split at window boundaries. Set to 1 to disable this fallback.
    """

    window: int = 4096
    depth: int = 3
    classes: int = 512
    most_padding: float = 0.01

    def __post_init__(self):
        if min(self.window, self.depth, self.classes) < 1:
            raise ValueError(
                f"window, depth and classes must be at least 1, got {self}"
            )


@dataclass(frozen=True, order=True)
class PackingPattern:
    """A layout repeated ``sequences`` times, with (length, copies) pairs in ``contents`` and ``free`` unused tokens."""

    free: int
    sequences: int
    contents: tuple[tuple[int, int], ...] = ()


@dataclass(frozen=True)
class PackingPlan:
    """A mapping from each piece's position, in ascending length order, to its output address.

    Positions are divided into contiguous slots. The pieces in a slot have equal length and are assigned, ``copies`` at
    a time, to the same offset in consecutive sequences. An address is ``sequence * window + offset``.
    """

    window: int
    first_positions: np.ndarray
    first_addresses: np.ndarray
    lengths: np.ndarray
    copies: np.ndarray

    def addresses(self, positions: np.ndarray) -> np.ndarray:
        slot = self.first_positions.searchsorted(positions, "right") - 1
        sequence, copy = np.divmod(
            positions - self.first_positions[slot], self.copies[slot]
        )
        return (
            self.first_addresses[slot]
            + sequence * self.window
            + copy * self.lengths[slot]
        )


def plan_packing(histogram: np.ndarray, options: PackingOptions) -> PackingPlan:
    """Build a plan covering every piece. ``histogram[n]`` counts the pieces of ``n`` tokens, up to the window size."""
    remaining = histogram.copy()
    patterns = [*least_squares_patterns(remaining, options)]
    return _build_plan(patterns + best_fit_patterns(remaining, options.window), options)


def integer_partitions(
    total: int, num_parts: int, max_part: int
) -> Iterator[tuple[int, ...]]:
    """Yield every partition of ``total`` into ``num_parts`` non-increasing integers between 0 and ``max_part``."""
    if num_parts == 1:
        yield (total,)
        return
    for first in range(min(total, max_part), -(-total // num_parts) - 1, -1):
        for rest in integer_partitions(total - first, num_parts - 1, first):
            yield first, *rest


def least_squares_patterns(
    remaining: np.ndarray, options: PackingOptions
) -> Iterator[PackingPattern]:
    """Yield patterns that fill a window, with repeat counts fitted to the histogram by non-negative least squares.

    Packed pieces are subtracted from ``remaining`` in place.
    """
    class_width = -(-options.window // options.classes)
    capacity = options.window // class_width
    class_counts = np.append(
        0,
        remaining[1 : capacity * class_width + 1]
        .reshape(capacity, class_width)
        .sum(axis=1),
    )
    candidates = np.array([*integer_partitions(capacity, options.depth, capacity)])
    # Weight residuals by length, because short leftover pieces easily fit into gaps.
    repeats = np.rint(
        nnls.solve(candidates, class_counts, weights=np.arange(capacity + 1.0))
    ).astype(np.int64)

    for index in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
        pending_repeats = int(repeats[index])
        while pending_repeats and (
            contents := _select_longest_pieces(
                candidates[index], class_width, remaining
            )
        ):
            sequences = min(
                pending_repeats,
                *(int(remaining[length]) // copies for length, copies in contents),
            )
            for length, copies in contents:
                remaining[length] -= copies * sequences
            pending_repeats -= sequences
            yield PackingPattern(
                options.window - sum(length * copies for length, copies in contents),
                sequences,
                contents,
            )


def _select_longest_pieces(
    classes: np.ndarray, class_width: int, remaining: np.ndarray
) -> tuple[tuple[int, int], ...]:
    """Select the longest remaining piece for each class, as (length, copies) pairs.

    Return an empty tuple if a class is exhausted, which can happen because repeat counts are rounded.
    """
    selected: Counter[int] = Counter()
    for upper in (classes[classes > 0] * class_width).tolist():
        length = next(
            (
                length
                for length in range(upper, upper - class_width, -1)
                if remaining[length] > selected[length]
            ),
            None,
        )
        if length is None:
            return ()
        selected[length] += 1
    return tuple(selected.items())


def best_fit_patterns(histogram: np.ndarray, window: int) -> list[PackingPattern]:
    """Apply best-fit decreasing bin packing, filling identical sequences in bulk."""
    patterns: list[PackingPattern] = []
    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        while remaining:
            index = bisect_left(patterns, PackingPattern(free=length, sequences=0))
            best_fit = (
                patterns.pop(index)
                if index < len(patterns)
                else PackingPattern(window, remaining)
            )
            copies = min(best_fit.free // length, remaining)
            num_used = min(best_fit.sequences, remaining // copies)
            insort(
                patterns,
                PackingPattern(
                    best_fit.free - length * copies,
                    num_used,
                    (*best_fit.contents, (length, copies)),
                ),
            )
            if best_fit.contents and num_used < best_fit.sequences:
                insort(
                    patterns,
                    PackingPattern(
                        best_fit.free, best_fit.sequences - num_used, best_fit.contents
                    ),
                )
            remaining -= num_used * copies
    return patterns


def _build_plan(patterns: list[PackingPattern], options: PackingOptions) -> PackingPlan:
    slots = []
    address = 0
    for pattern in sorted(patterns):
        within_padding_limit = pattern.free <= options.most_padding * options.window
        end = address + pattern.sequences * options.window
        for length, copies in pattern.contents:
            num_pieces = copies * pattern.sequences
            contiguous_copies = copies if within_padding_limit else num_pieces
            slots.append((length, address, contiguous_copies, num_pieces))
            address += length * contiguous_copies
        if within_padding_limit:
            address = end
    lengths, addresses, copies, num_pieces = (
        np.array(sorted(slots), np.int64).reshape(-1, 4).T
    )
    return PackingPlan(
        options.window, sizes_to_offsets(num_pieces)[:-1], addresses, lengths, copies
    )
