"""Brute-force reference implementations of the corpus operators."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping
from fractions import Fraction
from itertools import combinations, groupby

Corpus = Mapping[int, str | None]


def without_repeated_lines(
    texts: Corpus, min_lines: int = 1, min_chars: int = 20
) -> dict:
    """Return each document's deduplicated text and its counts of removed lines and line runs."""
    seen, result = set(), {}
    for doc_id, text in sorted(texts.items()):
        first, *rest = (text or "").split("\n")
        lines = [first]
        for line in rest:
            if line.strip(" \t\r"):
                lines.append(line)
            else:
                lines[-1] += "\n" + line
        stripped_lines, removed = [line.strip(" \t\r\n") for line in lines], set()
        for start, end in combinations(range(len(lines) + 1), 2):
            run = tuple(stripped_lines[start:end])
            if all(run) and len(run) >= min_lines and sum(map(len, run)) >= min_chars:
                removed.update(range(start, end) if run in seen else ())
                seen.add(run)
        deduplicated_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        run_count = sum(i - 1 not in removed for i in removed)
        result[doc_id] = (
            deduplicated_text if removed else text,
            len(removed),
            run_count,
        )
    return result


def shingles(text: str | None, size: int = 5) -> set[tuple]:
    """Return the distinct word n-grams, lowercasing only ASCII letters."""
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}


def jaccard_groups(texts: Corpus, threshold: float = 0.75, size: int = 5) -> dict:
    """Return each document's shingle count, component ID and degree in the similarity graph."""
    sets = {doc_id: shingles(text, size) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in sets.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    min_jaccard = Fraction(str(threshold))
    edges = [
        (a, b)
        for (a, b), n in overlaps.items()
        if n >= min_jaccard * (len(sets[a]) + len(sets[b]) - n)
    ]
    component_ids = components(sets, edges)
    degrees = Counter(node for edge in edges for node in edge)
    return {
        doc_id: (len(sets[doc_id]), component_ids[doc_id], degrees[doc_id])
        for doc_id in sets
    }


def remove_repeated_bytes(texts: Corpus, window: int = 400) -> dict:
    """Remove every occurrence of each repeated byte window.

    Return each document's original size in bytes, removed spans and remaining bytes.
    """
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    window_hashes = {
        doc_id: [
            hash(data[offset : offset + window])
            for offset in range(len(data) - window + 1)
        ]
        for doc_id, data in encoded.items()
    }
    hash_counts = Counter(h for hashes in window_hashes.values() for h in hashes)
    result = {}
    for doc_id, data in encoded.items():
        mask = bytearray(len(data))
        for offset, window_hash in enumerate(window_hashes[doc_id]):
            if hash_counts[window_hash] > 1:
                mask[offset : offset + window] = b"x" * window
        remaining = b"".join(
            data[slice(*gap.span())] for gap in re.finditer(b"\0+", mask)
        )
        result[doc_id] = (
            len(data),
            [run.span() for run in re.finditer(b"x+", mask)],
            remaining,
        )
    return result


def substring_distance(item: str, text: str) -> int:
    """Return the minimum edit distance to any substring of ``text``, using dynamic programming."""
    row = [0] * (len(text) + 1)
    for i, item_char in enumerate(item, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (item_char != text_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row)


def common_prefix_length(first: Iterable, second: Iterable) -> int:
    """Return the length of the longest common prefix."""
    runs = groupby(a == b for a, b in zip(first, second))
    return next((sum(run) for _, run in runs), 0)


def ordered_turns(rows: Iterable[tuple]) -> dict[int, list[tuple[str, str]]]:
    """Group (conv_id, turn, role, text) rows into ordered (role, text) pairs per conversation."""
    sortable = [
        (c, turn is not None, turn, role or "", text or "")
        for c, turn, role, text in rows
    ]
    conversations = defaultdict(list)
    for conv_id, _, _, role, text in sorted(
        row for row in sortable if row[0] is not None
    ):
        conversations[conv_id].append((role, text))
    return dict(conversations)


def trie_nodes(conversations: Mapping[int, list[tuple[str, str]]]) -> list[tuple]:
    """Return the expected trie report row for each distinct conversation prefix."""
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    child_counts = Counter(prefix[:-1] for prefix in ids_by_prefix if prefix)
    leaf_counts, saved_chars = Counter(), Counter()
    for prefix, ids in ids_by_prefix.items():
        for ancestor in (prefix[:depth] for depth in range(len(prefix) + 1)):
            leaf_counts[ancestor] += not child_counts[prefix]
            saved_chars[ancestor] += (
                (len(ids) - 1) * len(prefix[-1][1]) if prefix else 0
            )

    def make_row(prefix: tuple, ids: list[int]) -> tuple:
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in ids
            if len(conversations[conv_id]) == len(prefix)
        )
        parent = ids_by_prefix[prefix[:-1]][0] if prefix else None
        totals = (
            len(ids),
            child_counts[prefix],
            leaf_counts[prefix],
            saved_chars[prefix],
        )
        return (
            ids[0],
            len(prefix),
            parent,
            *totals,
            hashlib.sha256(terminal_ids.encode()).hexdigest(),
        )

    return [make_row(prefix, ids) for prefix, ids in ids_by_prefix.items()]
