"""Suffixes of a text in order, built from groups in linear steps.

The Lyndon prefix of a suffix ends where the next smaller suffix begins.
Suffixes are grouped by their Lyndon prefix, found from the end of the text by
pointers to the nearest smaller suffix. Within a group, suffixes follow the
order of those next smaller ones. These always come earlier, so one pass over
the growing order puts every suffix in its place, with no renaming and no
recursion.
"""

from __future__ import annotations


def suffix_order(text: bytes) -> list[int]:
    """The starts of all suffixes of `text` in lexicographic order."""
    n = len(text)
    smaller = [n] * n  # where the next smaller suffix begins
    below: list[list[int]] = [[] for _ in range(n + 1)]  # suffixes by their next smaller one
    groups: dict[bytes, list[int]] = {}
    for i in range(n - 1, -1, -1):
        end = i + 1
        while end < n and text[i:end] < text[end : smaller[end]]:
            end = smaller[end]
        smaller[i] = end
        below[end].append(i)
        groups.setdefault(text[i:end], []).append(i)

    place, free = [0] * n, 0
    heads = []
    for k, prefix in enumerate(sorted(groups)):
        heads.append(free)
        for i in groups[prefix]:
            place[i] = k
        free += len(groups[prefix])
    order = [n] * n
    for at in range(-1, n):
        for i in below[n if at < 0 else order[at]]:
            k = place[i]
            order[heads[k]] = i
            heads[k] += 1
    return order
