"""Brute-force reference implementations of the corpus operators."""

import math
from collections import Counter, defaultdict

import xxhash


def split_words(text):
    return (text or "").encode().split()


def remove_duplicate_windows(rows, width):
    """Return the words of each (id, text) row, minus windows that also occur under a smaller id."""

    def get_windows(text):
        words = split_words(text)
        return [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]

    min_doc_ids = {}
    for doc_id, text in rows:
        for window in get_windows(text) if doc_id is not None else []:
            min_doc_ids[window] = min(min_doc_ids.get(window, doc_id), doc_id)
    deduplicated = []
    for doc_id, text in rows:
        removed = set()
        for i, window in enumerate(get_windows(text) if doc_id is not None else []):
            if min_doc_ids[window] < doc_id:
                removed.update(range(i, i + width))
        deduplicated.append(
            [word for i, word in enumerate(split_words(text)) if i not in removed]
        )
    return deduplicated


def simhash(text, shingle_words=3):
    """Return the unsigned 64-bit SimHash fingerprint of a text."""
    words = [word.lower() for word in split_words(text)]
    starts = range(max(len(words) - shingle_words + 1, 1)) if words else []
    hashes = [
        xxhash.xxh64(b" ".join(words[i : i + shingle_words]), 42).intdigest()
        for i in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(fingerprints, radius):
    """Return connected components, linking unsigned fingerprints within the Hamming radius."""
    unvisited, components = set(fingerprints), set()
    while unvisited:
        component = [unvisited.pop()]
        for member in component:
            neighbours = {
                other for other in unvisited if (member ^ other).bit_count() <= radius
            }
            unvisited -= neighbours
            component.extend(neighbours)
        components.add(frozenset(component))
    return components


def ppm_bits(training_texts, text, order):
    """Return a text's code length in bits under static byte-level PPM-C with exclusion."""
    padding = b"\xff" * order
    context_counts = defaultdict(Counter)
    for data in (padding + training_text.encode() for training_text in training_texts):
        for i in range(order, len(data)):
            for length in range(order + 1):
                context_counts[data[i - length : i]][data[i]] += 1

    data, bits = padding + text.encode(), 0.0
    for i in range(order, len(data)):
        excluded = set()
        for length in range(order, -1, -1):
            counts = context_counts.get(data[i - length : i])
            if not counts:
                continue
            total = len(counts) + sum(
                n for byte, n in counts.items() if byte not in excluded
            )
            bits += math.log2(total / counts.get(data[i], len(counts)))
            if data[i] in counts:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def substring_distance(pattern, text):
    """Return the minimum edit distance between the pattern and any substring of the text."""
    column = list(range(len(pattern) + 1))
    min_distance = column[-1]
    for symbol in text:
        prev, column = column, [0]
        for i, pattern_symbol in enumerate(pattern):
            column.append(
                min(
                    prev[i] + (pattern_symbol != symbol), prev[i + 1] + 1, column[i] + 1
                )
            )
        min_distance = min(min_distance, column[-1])
    return min_distance
