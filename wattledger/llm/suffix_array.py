"""Suffix array construction by grouping, following Baier, "Linear-time Suffix Sorting" (2016).

The first phase sorts the suffixes into groups with the same Lyndon prefix, the part of a suffix
before the next smaller suffix starts. The second phase sorts within each group. The algorithm needs
neither lexicographic renaming nor recursion.

The steps for a single text are sequential, so the work is vectorized across texts: each numpy call
advances all of them by one step. This is most efficient when the texts have similar lengths.
"""

from __future__ import annotations

import numpy as np

from wattledger.llm.arrays import (
    group_start_mask,
    sizes_to_offsets,
    concat_ranges,
    runs,
)


def build_suffix_arrays(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the suffix array of each text delimited by ``offsets``, as positions in ``data``."""
    offsets = np.unique(offsets)
    groups = _SuffixGroups(data, offsets)
    next_smaller = _group_by_lyndon_prefix(groups, offsets)
    return _order_groups(groups.of, next_smaller, offsets)


class _SuffixGroups:
    """An ordered partition of the suffixes, initially grouped by first byte.

    Each group occupies consecutive slots of ``members``, and its id is its first slot.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray) -> None:
        keys = (np.arange(len(offsets) - 1) << 8).repeat(np.diff(offsets)) | data
        self.members = _packed_argsort(keys)
        group_starts, group_sizes = runs(group_start_mask(keys[self.members]))
        self.of, self.slot, self.size = np.empty((3, len(data)), np.int64)
        self.of[self.members] = group_starts.repeat(group_sizes)
        self.slot[self.members] = np.arange(len(data))
        self.size[group_starts] = group_sizes

    def promote(self, suffixes: np.ndarray, ranks: np.ndarray) -> None:
        """Move suffixes to new groups directly after their own, one per rank, in rank order."""
        keys = self.of[suffixes] << 32 | ranks
        order = keys.argsort(kind="stable")
        suffixes, keys = suffixes[order], keys[order]
        old_group_ids = keys >> 32

        run_starts, moved_counts = runs(group_start_mask(old_group_ids))
        source_groups = old_group_ids[run_starts]
        self.size[source_groups] = remaining_counts = (
            self.size[source_groups] - moved_counts
        )
        target_slots = concat_ranges(source_groups + remaining_counts, moved_counts)

        source_slots = self.slot[suffixes]
        self.members[source_slots] = -1
        displaced = self.members[target_slots]
        displaced = displaced[displaced >= 0]
        self.members[target_slots] = suffixes
        free_slots = source_slots[self.members[source_slots] < 0]
        self.members[free_slots] = displaced
        self.slot[displaced] = free_slots
        self.slot[suffixes] = target_slots

        run_starts, group_sizes = runs(group_start_mask(keys))
        new_group_ids = target_slots[run_starts]
        self.of[suffixes] = new_group_ids.repeat(group_sizes)
        self.size[new_group_ids] = group_sizes


def _group_by_lyndon_prefix(groups: _SuffixGroups, offsets: np.ndarray) -> np.ndarray:
    """Refine the groups in descending order and return each suffix's next smaller suffix.

    Each text's unprocessed suffixes form a circular linked list in text order. Its sentinel is the
    text's empty suffix, indexed after all non-empty suffixes. A run of members of the highest group
    that are adjacent in the list share the run's predecessor as their previous smaller suffix. Its
    prefix is extended by one copy of theirs per member, which promotes it above the rest of its
    own group.
    """
    num_suffixes = offsets[-1]
    starts, ends = offsets[:-1], offsets[1:]
    sentinels = num_suffixes + np.arange(len(starts))
    prev_links, next_links = np.arange(num_suffixes + len(sentinels)) + np.array(
        [[-1], [1]]
    )
    prev_links[starts] = next_links[ends - 1] = sentinels

    while len(starts):
        highest_groups = groups.of[groups.members[ends - 1]]
        members = groups.members[concat_ranges(highest_groups, ends - highest_groups)]
        members.sort(kind="stable")
        predecessors = prev_links[members]
        run_starts, run_lengths = runs(
            np.concatenate(([True], predecessors[1:] != members[:-1]))
        )
        previous_smaller = predecessors[run_starts]
        successors = next_links[members[run_starts + run_lengths - 1]]
        next_links[previous_smaller], prev_links[successors] = (
            successors,
            previous_smaller,
        )

        is_nonempty = previous_smaller < num_suffixes
        groups.promote(previous_smaller[is_nonempty], run_lengths[is_nonempty])
        is_active = highest_groups > starts
        starts = starts[is_active]
        ends = highest_groups[is_active]
    return next_links[:num_suffixes]


def _order_groups(
    group_ids: np.ndarray, next_smaller: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Sort the suffixes within each group by induced sorting, filling it from the front.

    Suffixes with the same Lyndon prefix sort in the order of their next smaller suffixes. Suffixes
    are scanned in ascending order, and each induces those that have it as their next smaller suffix.
    """
    num_suffixes = offsets[-1]
    text_lengths = np.diff(offsets)
    by_next_smaller = _packed_argsort(next_smaller)
    counts = np.bincount(next_smaller, minlength=num_suffixes + len(text_lengths))
    run_starts = sizes_to_offsets(counts)

    longest_first = np.argsort(-text_lengths)
    text_starts = offsets[longest_first]
    current = num_suffixes + longest_first
    suffix_array = np.empty(num_suffixes, np.int64)
    next_free_slot = np.arange(num_suffixes)
    for rank, num_active in enumerate(
        len(text_lengths) - np.bincount(text_lengths).cumsum()[:-1]
    ):
        induced = by_next_smaller[concat_ranges(run_starts[current], counts[current])]
        groups = group_ids[induced]
        slots = next_free_slot[groups]
        suffix_array[slots], next_free_slot[groups] = induced, slots + 1
        current = suffix_array[text_starts[:num_active] + rank]
    return suffix_array


def _packed_argsort(keys: np.ndarray) -> np.ndarray:
    """Argsort 31-bit keys by sorting packed (key, index) pairs, much faster than ``argsort``."""
    return np.sort(keys << 32 | np.arange(len(keys))) & 0xFFFFFFFF
