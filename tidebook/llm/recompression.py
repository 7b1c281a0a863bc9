"""Recompression: rewrite word sequences so that identical passages get identical interior symbols.

Each round first replaces every run of a repeated symbol with a single new symbol. It then partitions
the alphabet into left and right symbols, and merges every left symbol followed by a right one into a
new symbol (Jez, "Recompression: a simple and powerful technique for word equations", 2016).

A new symbol is identified by a hash of what it replaces, and one bit of that hash picks its side. Every
task therefore produces the same symbols in every round, with no dictionary to shuffle between rounds.

Whether a round keeps a boundary depends only on the two adjacent symbols. Tracing that dependency back
gives each symbol a *context*: the span of words that produces the symbol wherever the span occurs.
"""

from typing import NamedTuple

import numpy as np

from tidebook.llm.arrays import combine_hashes, is_run_start, hash_spans

# On average, each round removes a quarter of the boundaries between distinct symbols.
_GROWTH_FACTOR = 4 / 3


class Parse(NamedTuple):
    """Symbol hashes, and the range of words that determined each boundary, including the two outer ones."""

    names: np.ndarray
    decided_from: np.ndarray
    decided_to: np.ndarray


class Anchors(NamedTuple):
    """Anchor hashes, each covering the windows whose start position is in ``[starts, ends)``."""

    names: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def get_num_rounds(window_size: int) -> int:
    """Return the number of rounds that makes a typical context about half a window, so several fit in one."""
    rounds, symbol_length, margin = 0, 1.0, 0.0
    while (
        symbol_length * _GROWTH_FACTOR + 2 * (margin + symbol_length) <= window_size / 2
    ):
        rounds, symbol_length, margin = (
            rounds + 1,
            symbol_length * _GROWTH_FACTOR,
            margin + symbol_length,
        )
    return rounds


def recompress(word_hashes: np.ndarray, rounds: int) -> Parse:
    """Apply ``rounds`` rounds of recompression to a sequence of word hashes and return the parse."""
    boundaries = np.arange(len(word_hashes) + 1, dtype=np.int32)
    parse = Parse(word_hashes, boundaries, boundaries)
    for round_index in range(rounds):
        parse = _recompress_round(parse, round_index, len(word_hashes))
    return parse


def _recompress_round(parse: Parse, round_index: int, n_words: int) -> Parse:
    run_starts = np.flatnonzero(is_run_start(parse.names))
    symbols = parse.names[run_starts]
    # A run inherits the side of its repeated symbol, so its length cannot affect how its neighbours are paired.
    is_left = (symbols >> np.uint64(round_index) & np.uint64(1)).astype(bool)
    run_lengths = np.diff(run_starts, append=len(parse.names))
    repeated = np.flatnonzero(run_lengths > 1)
    symbols[repeated] = combine_hashes(symbols[repeated], run_lengths[repeated])

    pair_starts = np.flatnonzero(is_left[:-1] & ~is_left[1:])
    symbols[pair_starts] = combine_hashes(
        symbols[pair_starts], symbols[pair_starts + 1]
    )
    remaining_indexes = np.delete(np.arange(len(run_starts)), pair_starts + 1)

    remaining_boundaries = np.append(run_starts[remaining_indexes], len(parse.names))
    # The two outer boundaries depend on words outside the sequence, which no window contains.
    decided_from = np.insert(parse.decided_from[:-1], 0, -1)[remaining_boundaries]
    decided_to = np.append(parse.decided_to[1:], np.int32(n_words + 1))[
        remaining_boundaries
    ]
    return Parse(symbols[remaining_indexes], decided_from, decided_to)


def select_anchors(
    word_hashes: np.ndarray, bounds: np.ndarray, window_size: int
) -> Anchors:
    """Assign one anchor to every window of every text, so that identical windows get the same anchor hash.

    Each window selects the top-level symbol with the minimum hash among those whose context lies inside
    it. Adjacent windows usually select the same one, so there are far fewer anchors than windows. The
    anchor hash combines the symbol and its context. Windows without such a symbol, for example inside a
    long run, all get the hash 0.
    """
    parse = recompress(word_hashes, get_num_rounds(window_size))
    context_starts = parse.decided_from[:-1]
    context_ends = parse.decided_to[1:]
    eligible_starts = context_ends - window_size
    eligible_ends = context_starts + 1

    starts = eligible_starts.copy()
    ends = eligible_ends.copy()
    for distance in range(1, min(window_size, len(starts))):
        left = slice(None, -distance)
        right = slice(distance, None)
        if not (eligible_starts[right] < eligible_ends[left]).any():
            break
        left_is_min = parse.names[left] <= parse.names[right]
        starts[right] = np.maximum(
            starts[right], np.where(left_is_min, eligible_ends[left], 0)
        )
        ends[left] = np.minimum(
            ends[left], np.where(left_is_min, len(word_hashes), eligible_starts[right])
        )

    selected = np.flatnonzero((starts < ends) & (context_starts >= 0))
    text_indexes = bounds.searchsorted(context_starts[selected], "right") - 1
    starts = np.maximum(starts[selected], bounds[text_indexes])
    ends = np.minimum(ends[selected], bounds[text_indexes + 1] - window_size + 1)
    is_nonempty = starts < ends
    selected = selected[is_nonempty]
    starts = starts[is_nonempty]
    ends = ends[is_nonempty]
    anchor_hashes = combine_hashes(
        parse.names[selected],
        hash_spans(word_hashes, context_starts[selected], context_ends[selected]),
    )

    uncovered_starts, uncovered_ends = _find_uncovered_ranges(
        starts, ends, bounds, window_size
    )
    return Anchors(
        np.append(anchor_hashes, np.zeros(len(uncovered_starts), np.uint64)),
        np.append(starts, uncovered_starts),
        np.append(ends, uncovered_ends),
    )


def _find_uncovered_ranges(
    starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ranges of window start positions not covered by the given disjoint ranges."""
    has_full_window = np.diff(bounds) >= window_size
    gap_starts = np.sort(np.append(ends, bounds[:-1][has_full_window]))
    gap_ends = np.sort(np.append(starts, bounds[1:][has_full_window] - window_size + 1))
    is_nonempty = gap_starts < gap_ends
    return gap_starts[is_nonempty], gap_ends[is_nonempty]
