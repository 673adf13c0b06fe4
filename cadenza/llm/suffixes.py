"""Suffix order of many short byte strings by linear grouping."""

from __future__ import annotations


def sort_suffixes(strings: list[bytes]) -> tuple[bytes, list[int]]:
    """All non-empty suffixes of the strings in lexicographic order, as places in the joined text.

    The text joins the strings with one byte after each, which belongs to no suffix. Suffixes
    with the same longest Lyndon prefix form a group. A prefix ends where the next smaller suffix
    starts; it is found from the right by joining neighbouring prefixes, which also yields for
    every suffix the previous smaller one. Groups are ranked by their prefix. Within a group the
    order is that of the suffixes that follow the prefixes, all of them smaller: so going through
    the result in order, each suffix hands the next free place of their groups to those that it
    follows, which the previous-smaller pointers list. Nothing is renamed or sorted again.
    """
    text = b"\0".join([*strings, b""])
    end_of, before = [-1] * (len(text) + 1), [-1] * (len(text) + 1)
    ends, hi = [], -1
    for string in strings:
        lo, hi = hi + 1, hi + 1 + len(string)
        ends.append(hi)
        for i in range(hi - 1, lo - 1, -1):
            end = i + 1
            while end < hi and text[i:end] < text[end:end_of[end]]:
                before[end] = i
                end = end_of[end]
            end_of[i] = end
    prefixes = [text[i:e] if e > 0 else b"" for i, e in enumerate(end_of)]
    sizes: dict[bytes, int] = {}
    for prefix in prefixes:
        sizes[prefix] = sizes.get(prefix, 0) + 1
    sizes.pop(b"", None)
    total = sum(sizes.values())
    free, place = sizes, total
    for prefix in sorted(sizes, reverse=True):
        place -= sizes[prefix]
        free[prefix] = place
    order = [0] * total

    def follow(end: int) -> None:
        i = end - 1
        while i >= 0 and end_of[i] == end:
            prefix = prefixes[i]
            order[free[prefix]] = i
            free[prefix] += 1
            i = before[i]

    for end in ends:
        follow(end)
    for i in order:
        follow(i)
    return text, order
