"""Non-recursive suffix array construction (GSACA; Baier, 2016) for batches of short texts.

The algorithm is sequential within a text, so it is vectorized across texts: each numpy operation
processes one group, or one suffix, from every text.
"""

import numpy as np


def build_suffix_arrays(data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated suffix arrays of the texts concatenated in ``data``, whose lengths
    are given by ``sizes``."""
    # Prepend a sentinel smaller than any byte so that every suffix has a previous smaller suffix.
    ends = np.cumsum(sizes + 1)
    starts = ends - sizes - 1
    text_ids = np.repeat(np.arange(len(sizes)), sizes + 1)
    symbols = np.insert(data.astype(np.int64) + 1, starts - np.arange(len(sizes)), 0)
    group, previous_smaller = _group_by_lyndon_prefix(
        text_ids * 257 + symbols, starts, ends
    )
    order = _emit_groups(group, previous_smaller, starts, ends)
    return np.delete(order - text_ids - 1, starts)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + count)`` for each pair in ``starts`` and ``counts``."""
    ends = np.cumsum(counts)
    return np.repeat(starts - ends + counts, counts) + np.arange(ends[-1])


def _group_by_lyndon_prefix(
    symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's group id (the group's first slot) and its previous smaller suffix.

    Suffixes are initially grouped by first symbol, and groups are processed in descending order.
    Each member's prefix is appended to that of its previous smaller suffix, which then sorts above
    the rest of its own group. On return, a group's members share the same longest Lyndon prefix.
    """
    positions = np.arange(len(symbols))
    order = np.argsort(symbols, kind="stable")
    inverse_order, group, group_end = (np.empty_like(order) for _ in range(3))
    inverse_order[order] = positions
    run_starts, run_lengths = _find_runs(symbols[order])
    group[order] = np.repeat(run_starts, run_lengths)
    group_end[run_starts] = run_starts + run_lengths
    prefix_end = positions + 1
    # The suffix whose prefix was most recently extended to each position. Avoids pointer chasing.
    suffix_by_prefix_end = np.arange(-1, len(symbols))
    previous_smaller = np.empty_like(order)
    is_moving = np.zeros(len(symbols), bool)

    upper, lower = ends, starts + 1
    while (active := upper > lower).any():
        upper, lower = upper[active], lower[active]
        group_start = group[order[upper - 1]]
        members = np.sort(order[concat_ranges(group_start, upper - group_start)])
        upper = group_start

        # Adjacent members share the same previous smaller suffix.
        predecessors = suffix_by_prefix_end[members]
        sibling_starts = np.flatnonzero(group[predecessors] != group[members])
        sibling_ends = np.append(sibling_starts[1:], len(members))
        parents = predecessors[sibling_starts]
        child_counts = sibling_ends - sibling_starts
        previous_smaller[members] = np.repeat(parents, child_counts)
        prefix_end[parents] = extended_ends = prefix_end[members[sibling_ends - 1]]
        suffix_by_prefix_end[extended_ends] = parents

        # Move parents into new groups at the end of their old groups, by ascending child count.
        sort_key = group[parents] * len(symbols) + child_counts
        parent_order = np.argsort(sort_key, kind="stable")
        parents = parents[parent_order]
        old_groups = group[parents]
        run_starts, run_lengths = _find_runs(old_groups)
        group_end[old_groups[run_starts]] -= run_lengths
        boundary = group_end[old_groups]
        slots = concat_ranges(boundary[run_starts], run_lengths)
        is_moving[parents] = True
        occupants = order[slots]
        vacated = inverse_order[parents]
        displaced = occupants[~is_moving[occupants]]
        vacated = vacated[vacated < boundary]
        is_moving[parents] = False
        order[vacated], inverse_order[displaced] = displaced, vacated
        order[slots], inverse_order[parents] = parents, slots
        run_starts, run_lengths = _find_runs(sort_key[parent_order])
        new_groups = slots[run_starts]
        group[parents] = np.repeat(new_groups, run_lengths)
        group_end[new_groups] = new_groups + run_lengths
    return group, previous_smaller


def _emit_groups(
    group: np.ndarray,
    previous_smaller: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> np.ndarray:
    """Sort each group's members by the suffix that follows their common prefix.

    Scans the array in ascending suffix order. The suffixes whose prefix ends at the current suffix
    form one chain of previous-smaller pointers, and each takes the next free slot in its group.
    """
    order = np.arange(len(group))
    next_free = np.arange(len(group))
    is_placed = np.zeros(len(group), bool)
    is_placed[starts] = True
    cursor, suffix = starts, ends - 1
    while len(cursor):
        is_new = ~is_placed[suffix]
        new_suffixes = suffix[is_new]
        groups = group[new_suffixes]
        order[next_free[groups]] = new_suffixes
        next_free[groups] += 1
        is_placed[new_suffixes] = True
        suffix[is_new] = previous_smaller[new_suffixes]
        chain_ended = is_placed[suffix]
        cursor = cursor + chain_ended
        if not (active := cursor < ends).all():
            cursor, ends = cursor[active], ends[active]
            suffix = suffix[active]
            chain_ended = chain_ended[active]
        suffix = np.where(chain_ended, order[cursor] - 1, suffix)
    return order


def _find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    boundaries = np.flatnonzero(is_boundary)
    return boundaries[:-1], boundaries[1:] - boundaries[:-1]
