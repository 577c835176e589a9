"""Suffix arrays in numpy by Larsson-Sadakane refinement.

Suffixes start grouped by their first symbols.  Each round doubles the sorted
depth: a suffix's group is refined by the group of the suffix ``depth``
positions later, and only groups with more than one member are touched again.
"""

from __future__ import annotations

import numpy as np

_FIELD = 21                      # bits per field of a packed sort key
LONGEST = (1 << _FIELD) - 2      # symbols in an array whose keys fit one 64-bit word


def group_starts(sorted_keys: np.ndarray) -> np.ndarray:
    """For each slot of a sorted array, the first slot that holds the same key."""
    first = np.arange(len(sorted_keys))
    first[1:][sorted_keys[1:] == sorted_keys[:-1]] = 0
    return np.maximum.accumulate(first)


def refine(order: np.ndarray, rank: np.ndarray, slots: np.ndarray, depth: int) -> np.ndarray:
    """Sort the suffixes in ``slots`` to twice ``depth``, in place; return the slots still tied."""
    suffix = order[slots]
    later = suffix + depth
    inside = later < len(rank)
    second = np.where(inside, rank[np.where(inside, later, 0)] + 1, 0)
    group = rank[suffix]
    if len(rank) <= LONGEST:
        packed = (group << (2 * _FIELD)) | (second << _FIELD) | np.arange(len(slots))
        packed.sort()
        by = packed & ((1 << _FIELD) - 1)
        key = packed >> _FIELD
    else:
        by = np.lexsort((second, group))
        key = group[by] * (len(rank) + 2) + second[by]
    order[slots] = suffix[by]
    new = slots[group_starts(key)]
    rank[order[slots]] = new
    tied = np.zeros(len(slots), np.bool_)
    same = new[1:] == new[:-1]
    tied[1:] = same
    tied[:-1] |= same
    return slots[tied]


def suffix_array(first_keys: np.ndarray, first_depth: int = 1, enough: int | None = None
                 ) -> tuple[np.ndarray, np.ndarray, list[tuple[int, np.ndarray]]]:
    """Sort all suffixes of a sequence.

    ``first_keys`` holds for each position a key that orders its first
    ``first_depth`` symbols.  Refinement ends when no two suffixes tie, or once
    the sorted depth reaches ``enough``.  Returns the suffix array, each
    suffix's rank (the slot where its group starts), and the ranks at every
    depth on the way, for measuring common prefixes.
    """
    if 0 < len(first_keys) <= LONGEST and first_keys.min() >= 0 and first_keys.max() >> (63 - _FIELD) == 0:
        packed = (first_keys.astype(np.int64) << _FIELD) | np.arange(len(first_keys))      # key and place in one word
        packed.sort()
        order = packed & ((1 << _FIELD) - 1)
    else:
        order = np.argsort(first_keys, kind="stable")        # ties in text order keep later prefix walks short
    starts = group_starts(first_keys[order])
    rank = np.empty(len(order), np.int64)
    rank[order] = starts
    tied = np.zeros(len(order), np.bool_)
    tied[1:] = starts[1:] == starts[:-1]
    tied[:-1] |= tied[1:].copy()
    slots = np.flatnonzero(tied)
    depth, levels = first_depth, [(first_depth, rank.copy())]
    while len(slots) and (enough is None or depth < enough):
        slots = refine(order, rank, slots, depth)
        depth *= 2
        levels.append((depth, rank.copy()))
    return order, rank, levels


def common_prefix(levels: list[tuple[int, np.ndarray]], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Length of the longest common prefix of each pair of distinct suffixes.

    Equal ranks at a depth mean that many equal symbols, so the length is built
    from the deepest level down.
    """
    size = len(levels[0][1])
    length = np.zeros(len(left), np.int64)
    for depth, rank in reversed(levels):
        a, b = left + length, right + length
        inside = np.maximum(a, b) < size
        same = inside & (rank[np.where(inside, a, 0)] == rank[np.where(inside, b, 0)])
        length += depth * same
    return length
