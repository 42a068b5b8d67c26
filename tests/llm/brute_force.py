"""Single-machine reference implementations of the corpus operators."""

import math
import re
import string
from collections import Counter
from fractions import Fraction
from functools import cache
from itertools import combinations
from unicodedata import category

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text, fold=False):
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER if fold else {})
    )


def ngrams(items, n):
    return [tuple(items[start : start + n]) for start in range(len(items) - n + 1)]


def is_similar(a, b, threshold):
    return bool(a and b) and Fraction(len(a & b), len(a | b)) >= Fraction(
        str(threshold)
    )


def base_measures(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    counts = Counter(word_ngrams := ngrams(words, 8))
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(word_ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def passes_quality_filters(text, blocklist):
    n_words, n_chars, n_symbols, _, n_repeated = base_measures(text)
    if n_words < 20 or 100 * n_repeated > 30 * n_words:
        return False
    lines = [line for line in text.split("\n") if split_words(line)]
    category_counts = Counter(map(category, "".join(split_words(text))))
    n_blocklisted = sum(
        word in blocklist for word in re.findall(r"[^\W\d_]+", text.lower())
    )
    return not (
        n_symbols > 0.1 * n_words
        or not 3 <= n_chars / n_words <= 12
        or category_counts["Lu"] > 0.5 * n_chars
        or sum(
            n
            for char_category, n in category_counts.items()
            if char_category[0] not in "LM"
        )
        > 0.4 * n_chars
        or (
            len(set(lines)) < 0.7 * len(lines)
            and sum(map(len, set(lines))) < 0.8 * sum(map(len, lines))
        )
        or len(set(split_words(text))) < math.sqrt(n_words)
        or n_blocklisted > max(1, 0.005 * n_words)
    )


def components(nodes, edges):
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def near_duplicate_groups(texts, threshold, shingle_size):
    tokenized = [split_words(text, fold=True) for text in texts]
    shingles = [
        set(ngrams(words, min(shingle_size, len(words)))) if words else set()
        for words in tokenized
    ]
    edges = [
        (a, b)
        for a, b in combinations(range(len(shingles)), 2)
        if is_similar(shingles[a], shingles[b], threshold)
    ]
    component_ids = components(range(len(shingles)), edges)
    return [
        (doc_id, len(shingles[doc_id]), component_id, doc_id == component_id)
        for doc_id, component_id in component_ids.items()
    ]


def removed_lines(texts, threshold):
    """Return, for each text, the indices of lines that are near-duplicates of an earlier line in the corpus."""
    seen, duplicate_indices = set(), []
    for text in texts:
        duplicate_indices.append([])
        for index, line in enumerate((text or "").split("\n")):
            tokens = frozenset(split_words(line))
            if any(is_similar(tokens, other, threshold) for other in seen):
                duplicate_indices[-1].append(index)
            seen.add(tokens)
    return duplicate_indices


def without_repeats(rows, min_length):
    """Remove substrings of at least ``min_length`` bytes that also occur in a document with a lower ID.

    Takes ``(doc_id, text)`` rows and returns ``(doc_id, n_bytes, n_removed, spans, kept)`` tuples.
    """
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids = {}
    results = []
    for doc_id, data in sorted(row for row in encoded if row[0] is not None):
        for start in range(len(data) - min_length + 1):
            first_doc_ids.setdefault(data[start : start + min_length], doc_id)
    for doc_id, data in encoded:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1 if doc_id is not None else 0):
            if first_doc_ids[data[start : start + min_length]] < doc_id:
                removal_mask[start : start + min_length] = b"\1" * min_length
        retained_bytes = bytes(
            byte
            for byte, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        )
        results.append(
            (
                doc_id,
                len(data),
                sum(removal_mask),
                [run.span() for run in re.finditer(b"\1+", removal_mask)],
                retained_bytes,
            )
        )
    return results


def find_contaminating_items(text, items, threshold, ngram_size=5):
    def tokenize(text):
        return re.findall(r"[^\W_]+", (text or "").lower())

    def compute_overlap(item_tokens):
        n = min(ngram_size, len(item_tokens))
        item_ngrams = set(ngrams(item_tokens, n))
        return Fraction(len(get_doc_ngrams(n) & item_ngrams), len(item_ngrams))

    get_doc_ngrams = cache(lambda n: set(ngrams(tokenize(text), n)))
    overlaps = (
        (item_id, compute_overlap(tokenize(item)))
        for item_id, item in items
        if tokenize(item)
    )
    return sorted(
        {
            (item_id, float(overlap))
            for item_id, overlap in overlaps
            if overlap >= Fraction(str(threshold))
        }
    )


def cross_entropies(texts, is_target, order, prior_weight):
    """Return each text's leave-one-out cross-entropy under the target and background n-gram models."""
    padding = [None] * max(order - 1, 1)
    sequences = [
        words + padding if (words := split_words(text, fold=True)) else []
        for text in texts
    ]

    def extract_ngrams(tokens):
        windows = ngrams(padding + tokens, len(padding) + 1)
        return [
            window[len(window) - n :] for window in windows for n in range(order + 1)
        ]

    counts_per_doc = [Counter(extract_ngrams(tokens)) for tokens in sequences]
    target_counts = sum(
        (
            counts
            for counts, in_target in zip(counts_per_doc, is_target, strict=True)
            if in_target
        ),
        Counter(),
    )
    background_counts = sum(counts_per_doc, Counter())
    vocab_size = sum(len(ngram) == 1 for ngram in background_counts)

    def compute_mean_loss(tokens, counts, held_out_counts):
        scale = target_counts[()] / max(counts[()], 1)
        losses = []
        for window in ngrams(padding + tokens, len(padding) + 1)[
            : len(tokens) - len(padding) + 1
        ]:
            probability = 1 / vocab_size
            for n in range(1, order + 1):
                ngram_count, context_count = (
                    scale * (counts[ngram] - held_out_counts[ngram])
                    for ngram in (window[-n:], window[-n:-1])
                )
                weight = vocab_size if n == 1 else prior_weight
                probability = (ngram_count + weight * probability) / (
                    context_count + weight
                )
            losses.append(-math.log2(probability))
        return sum(losses) / len(losses) if tokens else None

    return [
        (
            compute_mean_loss(
                tokens, target_counts, counts if in_target else Counter()
            ),
            compute_mean_loss(tokens, background_counts, counts),
        )
        for tokens, counts, in_target in zip(
            sequences, counts_per_doc, is_target, strict=True
        )
    ]
