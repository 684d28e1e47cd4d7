"""Suffix sorting in linear time without recursion, by grouping on Lyndon prefixes (Baier, CPM 2016)."""

import numpy as np

from orderlake.llm import arrays


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start index of each suffix in lexicographic order. A suffix sorts before its extensions."""
    group_ids, previous_smaller = _group_by_lyndon_prefix(symbols)
    return np.array(_order_within_groups(group_ids, previous_smaller), np.int64)


def _group_by_lyndon_prefix(symbols: np.ndarray) -> tuple[list[int], list[int]]:
    """Return each suffix's group id and the nearest smaller suffix to its left (-1 if there is none).

    Suffixes share a group if their longest Lyndon prefixes are equal. A group's id is its start index in the suffix
    array. Groups are initialized by first symbol and processed in descending order. By the time a group is processed,
    its prefix is complete and extends the prefixes of its members' previous-smaller suffixes, which therefore move to
    the end of their own groups.
    """
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    starts = np.flatnonzero(arrays.run_starts(symbols[order]))
    initial_sizes = np.zeros(n, np.int64)
    initial_groups = np.full(n + 1, -1)
    initial_sizes[starts] = np.diff(starts, append=n)
    initial_groups[order] = np.repeat(starts, initial_sizes[starts])
    # The extra entry in ``group_ids`` is a sentinel at index -1 that terminates every leftward scan.
    group_ids = initial_groups.tolist()
    sizes = initial_sizes.tolist()
    ordered = order.tolist()
    previous_smaller = [-1] * n
    members: list[list[int] | None] = [None] * n
    for start in starts.tolist():
        members[start] = ordered[start : start + sizes[start]]

    for group in range(n - 1, -1, -1):
        if not sizes[group]:
            continue
        child_counts: dict[int, int] = {}
        for suffix in members[group]:
            if group_ids[suffix] == group:
                parent = suffix - 1
                while group_ids[parent] >= group:
                    parent = previous_smaller[parent]
                previous_smaller[suffix] = parent
                if parent >= 0 and sizes[group_ids[parent]] > 1:
                    child_counts[parent] = child_counts.get(parent, 0) + 1
        members[group] = None
        if not child_counts:
            continue
        subgroups: dict[tuple[int, int], list[int]] = {}
        for parent, count in child_counts.items():
            subgroups.setdefault((count, group_ids[parent]), []).append(parent)
        # Appending the prefix more times gives a larger result, so those parents take the highest positions first.
        for key in sorted(subgroups, reverse=True):
            old_group, parents = key[1], subgroups[key]
            sizes[old_group] -= len(parents)
            new_group = old_group + sizes[old_group]
            sizes[new_group], members[new_group] = len(parents), parents
            for parent in parents:
                group_ids[parent] = new_group
    return group_ids, previous_smaller


def _order_within_groups(
    group_ids: list[int], previous_smaller: list[int]
) -> list[int]:
    """Induce the order within each group from the already sorted suffixes that follow the shared prefix."""
    n = len(previous_smaller)
    # The empty suffix sorts first and seeds the induction. Entries are written before the loop reaches them.
    suffixes = [n] * (n + 1)
    next_free = list(range(1, n + 1))
    for sorted_suffix in suffixes:
        suffix = sorted_suffix - 1
        while (group := group_ids[suffix]) >= 0:
            suffixes[next_free[group]] = suffix
            next_free[group] += 1
            group_ids[suffix] = -1
            suffix = previous_smaller[suffix]
    return suffixes[1:]
