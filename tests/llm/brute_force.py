"""Naive reference implementations of the text operators, used to validate the production versions."""

import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}


def compute_text_statistics(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 50 or 2 * len(repeated) > len(words),
    )


def filter_frequent_lines(rows, limits):
    """Remove frequent lines per host from (key, text, host) rows, returning (key, clean_text, n_removed, depleted)."""

    def normalise(line):
        return " ".join(WORD.findall(re.sub("[0-9]+", "0", line.lower())))

    documents = {(key, text or "", host) for key, text, host in rows}
    host_sizes = Counter(host for _, _, host in documents)
    doc_freq = Counter(
        (host, line)
        for _, text, host in documents
        for line in set(map(normalise, text.split("\n")))
    )

    def is_boilerplate(line, host):
        n = doc_freq[host, normalise(line)]
        frequent = n > limits.max_documents or (
            n >= limits.min_documents and n > limits.max_share * host_sizes[host]
        )
        return frequent and normalise(line) != ""

    results = []
    for key, text, host in rows:
        lines = (text or "").split("\n")
        removed = [normalise(line) for line in lines if is_boilerplate(line, host)]
        clean = (
            None
            if text is None
            else "\n".join(line for line in lines if not is_boilerplate(line, host))
        )
        size = sum(len(normalise(line)) for line in lines)
        results.append(
            (
                key,
                clean,
                len(removed),
                size == 0 or sum(map(len, removed)) > limits.max_removed_share * size,
            )
        )
    return results


def shingle_set(text, n):
    words = WORD.findall((text or "").encode().lower().decode())
    return {
        tuple(words[start : start + n])
        for start in range(max(len(words) - n + 1, bool(words)))
    }


def find_component_roots(nodes, edges):
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def jaccard_components(rows, n, similarity):
    """Return (key, set size, component) for each (key, text) row by comparing every pair that shares a shingle."""
    sets = {key: shingle_set(text, n) for key, text in rows}
    inverted_index = defaultdict(list)
    for key, shingles in sets.items():
        for shingle in shingles:
            inverted_index[shingle].append(key)
    overlaps = Counter(
        pair for keys in inverted_index.values() for pair in combinations(keys, 2)
    )
    threshold = Fraction(str(similarity))
    edges = [
        (a, b)
        for (a, b), size in overlaps.items()
        if size >= threshold * (len(sets[a]) + len(sets[b]) - size)
    ]
    return [
        (key, len(sets[key]), root)
        for key, root in find_component_roots(sets, edges).items()
    ]


def pattern_secrets(text):
    matches = [
        (match.start(), priority, kind, match.end())
        for priority, (kind, (pattern, group, min_length)) in enumerate(
            SECRET_PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def substring_distance(pattern, text):
    costs = [0] * (len(text) + 1)
    for pattern_char in pattern:
        next_costs = [costs[0] + 1]
        for j, text_char in enumerate(text):
            next_costs.append(
                min(
                    costs[j] + (pattern_char != text_char),
                    costs[j + 1] + 1,
                    next_costs[-1] + 1,
                )
            )
        costs = next_costs
    return min(costs)


def enumerate_segmentations(normalised_text, processor):
    """Return every segmentation of a normalised text into in-vocabulary pieces, as tuples of piece ids."""
    if not normalised_text:
        return [()]
    prefixes = (
        (end, processor.piece_to_id(normalised_text[:end]))
        for end in range(1, len(normalised_text) + 1)
    )
    return [
        (piece_id, *rest)
        for end, piece_id in prefixes
        if not processor.is_unknown(piece_id)
        for rest in enumerate_segmentations(normalised_text[end:], processor)
    ]
