"""Plain Python reference implementations of the corpus operators, written for clarity rather than speed."""

import hashlib
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping
from itertools import combinations

WORD = r"[^\x20\x09-\x0D]+"


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def lowercase_words(text: str, pattern: str = WORD) -> list[str]:
    return re.findall(pattern, text.encode().lower().decode())


def ngrams(words: list[str], size: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


def text_statistics(text: str) -> tuple[int, ...]:
    words = re.findall(WORD, text)
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    counts = Counter(ngrams(words, 3))
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams(words, 3))
        if counts[ngram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def shingles(text: str, size: int) -> set[tuple[str, ...]]:
    words = lowercase_words(text)
    return set(ngrams(words, min(size, len(words)))) if words else set()


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def near_duplicates(
    texts: Mapping[int, str], shingle_size: int
) -> dict[int, tuple[int, int, bool]]:
    shingle_sets = {
        doc_id: shingles(text, shingle_size) for doc_id, text in texts.items()
    }

    def is_near_duplicate(left: set, right: set) -> bool:
        passes_length_filter = left and 100 * min(len(left), len(right)) >= 80 * max(
            len(left), len(right)
        )
        return passes_length_filter and 100 * (overlap := len(left & right)) >= 80 * (
            len(left) + len(right) - overlap
        )

    roots = find_connected_components(
        shingle_sets,
        [
            pair
            for pair in combinations(shingle_sets, 2)
            if is_near_duplicate(*map(shingle_sets.get, pair))
        ],
    )
    return {
        doc_id: (len(shingle_sets[doc_id]), root, root == doc_id)
        for doc_id, root in roots.items()
    }


def contamination(
    texts: Mapping[int, str], items: Iterable[tuple], ngram_size: int = 10
) -> dict[int, tuple]:
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    items_by_ngram = defaultdict(set)
    for item_id, text in items:
        if words := lowercase_words(text or "", pattern):
            for ngram in ngrams(words, min(ngram_size, len(words))):
                items_by_ngram[ngram].add("" if item_id is None else str(item_id))
    result = {}
    lengths = set(map(len, items_by_ngram))
    for doc_id, text in texts.items():
        words = lowercase_words(text, pattern)
        hits = [
            (start, ngram)
            for n in lengths
            for start, ngram in enumerate(ngrams(words, n))
            if ngram in items_by_ngram
        ]
        positions = {
            start + offset for start, ngram in hits for offset in range(len(ngram))
        }
        result[doc_id] = (
            len(words),
            sorted(positions),
            sorted({item for _, ngram in hits for item in items_by_ngram[ngram]}),
        )
    return result


def unigram_scores(
    training_texts: Iterable[str], texts: Mapping[int, str]
) -> dict[int, tuple[int, int, float]]:
    counts = Counter(
        token for text in training_texts for token in [*lowercase_words(text), None]
    )
    smoothed_total = counts.total() + len(counts) + 1
    scores = {}
    for doc_id, text in texts.items():
        frequencies = [counts[token] for token in [*lowercase_words(text), None]]
        scores[doc_id] = (
            len(frequencies),
            sum(map(bool, frequencies)),
            sum(math.log10((count + 1) / smoothed_total) for count in frequencies),
        )
    return scores


def repeated_substrings(
    texts: Mapping[int, str], threshold: int
) -> dict[int, tuple[list, bytes, str]]:
    """Return each document's removed spans, remaining bytes, and remaining text without partial UTF-8 characters."""
    seen_windows, result = set(), {}
    for doc_id in sorted(texts):
        data = texts[doc_id].encode()
        windows, removal_mask = [
            data[start : start + threshold]
            for start in range(len(data) - threshold + 1)
        ], bytearray(len(data))
        for start, window in enumerate(windows):
            if window in seen_windows:
                removal_mask[start : start + threshold] = b"\1" * threshold
        seen_windows.update(windows)
        kept_chunks = [
            data[slice(*run.span())] for run in re.finditer(b"\0+", removal_mask)
        ]
        spans = [run.span() for run in re.finditer(b"\1+", removal_mask)]
        result[doc_id] = (
            spans,
            b"".join(kept_chunks),
            "".join(chunk.decode(errors="ignore") for chunk in kept_chunks),
        )
    return result
