"""Naive pure-Python reference implementations of the operators, used as test oracles."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from itertools import combinations, product

import numpy as np
import xxhash

_WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def split_words(text: str | None) -> list[str]:
    return _WORD_PATTERN.findall(text or "")


def windows(words: list[str], length: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]


def _find_repeated_positions(
    words: list[str], length: int, ngram_counts: Counter
) -> set[int]:
    starts = (
        start
        for start, ngram in enumerate(windows(words, length))
        if ngram_counts[ngram] > 1
    )
    return {pos for start in starts for pos in range(start, start + length)}


def remove_repeated_ngrams(texts: list[str | None], length: int) -> list[list[str]]:
    tokenized = [split_words(text) for text in texts]
    ngram_counts = Counter(
        ngram for words in tokenized for ngram in windows(words, length)
    )
    repeated = [
        _find_repeated_positions(words, length, ngram_counts) for words in tokenized
    ]
    return [
        [w for i, w in enumerate(words) if i not in positions]
        for words, positions in zip(tokenized, repeated)
    ]


def compute_text_metrics(text: str | None) -> dict[str, int]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            _find_repeated_positions(words, 8, Counter(windows(words, 8)))
        ),
    }


def fingerprint(text: str | None) -> int:
    words = [word.encode().lower() for word in split_words(text)]
    shingles = windows(words, min(3, len(words))) if words else []
    hashes = [
        f"{xxhash.xxh64_intdigest(b' '.join(shingle), 42):064b}" for shingle in shingles
    ]
    bits = ("01"[2 * column.count("1") > len(hashes)] for column in zip(*hashes))
    return int("".join(bits) or "0", 2)


def find_connected_components(
    fingerprints: dict[int, int], radius: int = 3
) -> dict[int, int]:
    """Map each ID to the smallest ID in its connected component, comparing all pairs."""
    pairs = combinations(fingerprints, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]
    labels = {doc_id: doc_id for doc_id in fingerprints}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def water_fill(sizes: dict, weights: dict, budget: float, max_epochs: float) -> dict:
    """Allocate the budget by weight, repeatedly capping sources and redistributing the excess."""
    targets, uncapped = dict.fromkeys(sizes, 0.0), {s for s in sizes if weights.get(s)}
    while uncapped and budget > 0:
        total_weight = sum(weights[source] for source in uncapped)
        for source in uncapped:
            targets[source] += budget * weights[source] / total_weight
        capped = {
            source
            for source in uncapped
            if targets[source] > max_epochs * sizes[source]
        }
        budget = sum(targets[source] - max_epochs * sizes[source] for source in capped)
        targets |= {source: max_epochs * sizes[source] for source in capped}
        uncapped -= capped
    return targets


def build_trie_nodes(
    conversations: dict[int, list[tuple[str, str]]],
) -> dict[tuple[int, int], tuple]:
    """Build the prefix trie's nodes, keyed by (smallest member ID, depth).

    Each value holds the parent, the member, child and leaf counts, the tokens saved, and the IDs
    of the conversations that end at the node.
    """
    members = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
            children[tuple(turns[:depth])].update(turns[depth : depth + 1])
    totals, nodes = {}, {}
    for prefix in sorted(members, key=len, reverse=True):
        member_ids, child_totals = members[prefix], [
            totals[(*prefix, turn)] for turn in children[prefix]
        ]
        saved_tokens = (len(member_ids) - 1) * len(prefix[-1][1]) if prefix else 0
        totals[prefix] = sum(n for n, _ in child_totals) or 1, saved_tokens + sum(
            n for _, n in child_totals
        )
        terminal_ids = [
            conv_id
            for conv_id in member_ids
            if len(conversations[conv_id]) == len(prefix)
        ]
        parent = members[prefix[:-1]][0] if prefix else None
        nodes[member_ids[0], len(prefix)] = (
            parent,
            len(member_ids),
            len(child_totals),
            *totals[prefix],
            terminal_ids,
        )
    return nodes


def find_spelling_groups(counts: dict[str, int], dominance: float = 5) -> set[tuple]:
    """Group spelling variants by enumerating all candidates at edit distance 1.

    Returns tuples of (word, preferred form, root, count, neighbour count, preferred form's count).
    """
    alphabet = {"", *"".join(counts)}
    neighbours, forms = {}, {}
    for word in counts:
        splits = [
            (word[:i], word[i + skip :])
            for i in range(len(word) + 1)
            for skip in (0, 1)
        ]
        edits = {head + letter + tail for head, tail in splits for letter in alphabet}
        neighbours[word] = (edits & counts.keys()) - {word}
        best = min(
            neighbours[word],
            key=lambda candidate: (-counts[candidate], candidate),
            default=None,
        )
        forms[word] = (
            best if best and counts[best] >= dominance * counts[word] else None
        )

    def find_root(word: str) -> str:
        return find_root(forms[word]) if forms[word] else word

    return {
        (w, f, find_root(w), counts[w], len(neighbours[w]), counts.get(f))
        for w, f in forms.items()
    }


def compute_ftrl_scores(
    examples: list[tuple[str, int]], texts: list[str], epochs: int = 16
) -> list[float]:
    """Train FTRL-Proximal (alpha=3, beta=1, L1=1 per epoch, no feature hashing) and score texts."""
    z, n = defaultdict(float), defaultdict(float)

    def extract_features(text: str) -> dict:
        words = re.findall(r"[^\W_]+", text.lower())
        return {"bias": 1} | {
            (offsets, *(window[i] for i in offsets)): 0.25 if len(offsets) > 1 else 1
            for offsets in ((0,), (0, 1), (0, 1, 2), (0, 2), (0, 3))
            for window in windows(words, offsets[-1] + 1)
        }

    def get_weight(feature: object) -> float:
        magnitude = max(abs(z[feature]) - epochs * (feature != "bias"), 0)
        return -math.copysign(magnitude, z[feature]) * 3 / (1 + math.sqrt(n[feature]))

    def predict(features: dict) -> float:
        return 1 / (
            1
            + math.exp(
                -sum(get_weight(feature) * value for feature, value in features.items())
            )
        )

    rng = np.random.default_rng(0)
    for index in (i for _ in range(epochs) for i in rng.permutation(len(examples))):
        features = extract_features(examples[index][0])
        error = predict(features) - examples[index][1]
        for feature, value in features.items():
            new_n = n[feature] + (error * value) ** 2
            z[feature] += error * value - (
                math.sqrt(new_n) - math.sqrt(n[feature])
            ) / 3 * get_weight(feature)
            n[feature] = new_n
    return [predict(extract_features(text)) for text in texts]


def leaks(
    texts: list[str], items: list[str]
) -> dict[tuple[int, int], tuple[float, int, int]]:
    """Map each contaminated (doc, item) pair to (best BM25 score, passage start, shared word count)."""
    term_freqs = [
        Counter(windows(tokens, min(3, len(tokens))))
        for tokens in map(str.split, items)
    ]
    avg_length = sum(tf.total() for tf in term_freqs) / len(term_freqs)
    doc_freqs = Counter(term for tf in term_freqs for term in tf)
    idf = {
        term: math.log(1 + (len(term_freqs) - n + 0.5) / (n + 0.5))
        for term, n in doc_freqs.items()
    }

    def bm25(tf: Counter, query: set) -> float:
        length_norm = 1.2 * (0.25 + 0.75 * tf.total() / avg_length)
        return sum(
            idf[t] * tf[t] * 2.2 / (tf[t] + length_norm) for t in query & tf.keys()
        )

    matches = {}
    for (doc_id, text), (item_id, item) in product(enumerate(texts), enumerate(items)):
        doc_words, item_words = text.split(), item.split()
        ngram_size = min(8, len(item_words))
        n_shared = len(
            _find_repeated_positions(
                item_words, ngram_size, Counter(windows(doc_words, ngram_size) * 2)
            )
        )
        if 2 * n_shared >= len(item_words):
            query_terms = windows(doc_words, min(3, len(item_words)))
            starts = range(0, len(doc_words), 64)
            scores = [
                round(
                    bm25(term_freqs[item_id], set(query_terms[start : start + 128])), 6
                )
                for start in starts
            ]
            matches[doc_id, item_id] = (
                max(scores),
                64 * scores.index(max(scores)),
                n_shared,
            )
    return matches
