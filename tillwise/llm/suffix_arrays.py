"""Suffix arrays of byte strings by two-stage sorting, and what they say about repeats.

Only suffixes smaller than their successors are sorted directly, by their first bytes. The
others follow from them: buckets of first bytes are scanned in order, and each suffix found
puts the one before it at the front of its own bucket.
"""

from __future__ import annotations

import numpy as np

#: Ends every string; it never occurs in UTF-8.
END = 255


def _words(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on, as one number that sorts like them."""
    padded = np.concatenate([text, np.full(8, END, np.uint8)])
    pair = (padded[:-1].astype(np.uint16) << np.uint16(8)) | padded[1:]
    four = (pair[:-2].astype(np.uint32) << np.uint32(16)) | pair[2:]
    return ((four[:-4].astype(np.uint64) << np.uint64(32)) | four[4:])[: len(text)]


def _smaller_than_next(text: np.ndarray) -> np.ndarray:
    """Whether the suffix from each place on is smaller than the next one; in a run of equal
    bytes the byte after the run decides."""
    change = np.flatnonzero(text[1:] != text[:-1])
    decided = np.searchsorted(change, np.arange(len(text)))
    last = decided == len(change)
    at = change[np.where(last, 0, decided)] if len(change) else np.zeros(len(text), np.int64)
    following = text[np.minimum(at + 1, len(text) - 1)]
    return last | (text < following)


def _sort_directly(words: np.ndarray, places: np.ndarray, depth: int) -> np.ndarray:
    """The places in the order of the ``depth`` bytes from them on, eight at a time; only
    places that are still equal go on."""
    key = words[places]
    order = np.argsort(key)
    places, key = places[order], key[order]
    new = np.concatenate([[True], key[1:] != key[:-1]])
    for step in range(8, depth, 8):
        tied = ~new
        tied[:-1] |= ~new[1:]
        at = np.flatnonzero(tied)
        if not len(at):
            break
        group = np.cumsum(new[at])
        key = words[np.minimum(places[at] + step, len(words) - 1)]
        order = np.lexsort((key, group))
        places[at], key = places[at][order], key[order]
        new[at[1:]] |= key[1:] != key[:-1]
    return places


def suffix_array(text: np.ndarray, wanted: np.ndarray, depth: int) -> np.ndarray:
    """The places where ``wanted`` holds, in the order of the ``depth`` bytes from them on.

    ``text`` ends with END. Suffixes that none of the wanted ones depends on are left out.
    """
    direct = _smaller_than_next(text)
    if not wanted.any():
        return np.empty(0, np.int64)
    stops = np.flatnonzero(direct)
    edges = np.flatnonzero(np.diff(np.concatenate([[0], wanted.view(np.int8), [0]])))
    change = np.zeros(len(text) + 1, np.int32)
    np.add.at(change, edges[::2], 1)
    np.add.at(change, stops[np.searchsorted(stops, edges[1::2] - 1)] + 1, -1)
    needed = np.cumsum(change[:-1]) > 0

    sorted_directly = _sort_directly(_words(text), np.flatnonzero(needed & direct), depth)
    first = text[sorted_directly]
    borders = np.searchsorted(first, np.arange(257))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    out = []
    for byte in range(256):
        front = np.concatenate(induced[byte]) if induced[byte] else np.empty(0, np.int64)
        bucket = [front]
        while len(front):
            before = front[front > 0] - 1
            front = before[(text[before] == byte) & needed[before]]
            bucket.append(front)
        bucket.append(sorted_directly[borders[byte] : borders[byte + 1]])
        bucket = np.concatenate(bucket)
        out.append(bucket)
        before = bucket[bucket > 0] - 1
        value = text[before]
        before = before[(value > byte) & (value < END) & needed[before]]
        value = text[before]
        order = np.argsort(value, kind="stable")
        before, value = before[order], value[order]
        starts = np.flatnonzero(np.concatenate([[True], value[1:] != value[:-1]])) if len(value) else []
        for a, b in zip(starts, [*starts[1:], len(value)]):
            induced[value[a]].append(before[a:b])
        induced[byte] = []
    order = np.concatenate(out)
    return order[wanted[order]]


def common_prefix_reaches(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Whether each suffix but the first shares ``length`` bytes (8 or more) with the one
    before it in the array."""
    words = _words(text)
    same = np.arange(1, len(order))
    for step in [*range(0, length - 8, 8), length - 8]:
        same = same[words[order[same] + step] == words[order[same - 1] + step]]
    out = np.zeros(max(0, len(order) - 1), bool)
    out[same - 1] = True
    return out


def repeat_groups(text: np.ndarray, wanted: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The wanted places in suffix order, and the number of the group of equal strings of
    ``length`` bytes that each belongs to."""
    order = suffix_array(text, wanted, length)
    group = np.zeros(len(order), np.int64)
    np.cumsum(~common_prefix_reaches(text, order, length), out=group[1:])
    return order, group
