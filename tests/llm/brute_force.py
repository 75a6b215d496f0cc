"""Brute-force reference implementations of the corpus operators."""

import re
from collections import defaultdict
from collections.abc import Sequence

import xxhash

Rows = Sequence[tuple[int | None, str | None]]


def _ascii_lower(text: str) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text)


def deduplicate_lines(
    rows: Rows, min_chars: int = 40, min_documents: int = 5
) -> list[list[str]]:
    def normalize(line: str) -> str:
        return _ascii_lower(line.strip(" \t\n\r\x0b\x0c"))

    rows = [
        (float("-inf") if i is None else i, (text or "").split("\n"))
        for i, text in rows
    ]
    doc_ids_by_line = defaultdict(list)
    for doc_id, lines in rows:
        for line_key in {
            normalize(line) for line in lines if len(normalize(line)) >= min_chars
        }:
            doc_ids_by_line[line_key].append(doc_id)
    max_doc_id_by_line = {
        line_key: max(ids)
        for line_key, ids in doc_ids_by_line.items()
        if len(ids) >= min_documents
    }
    return [
        [line for line in lines if max_doc_id_by_line.get(normalize(line), i) == i]
        for i, lines in rows
    ]


def simhash(text: str | None) -> int:
    words = re.findall("[^\x20\x09-\x0d]+", _ascii_lower(text or ""))
    starts = range(max(1, len(words) - 2)) if words else ()
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[start : start + 3]).encode(), 42)
        for start in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def cluster_by_hamming_distance(
    fingerprints: Sequence[int], max_distance: int
) -> dict[int, frozenset[int]]:
    clusters: list[frozenset[int]] = []
    for value in set(fingerprints):
        matching_clusters = [
            c
            for c in clusters
            if any(
                ((value ^ member) % 2**64).bit_count() <= max_distance for member in c
            )
        ]
        clusters = [c for c in clusters if c not in matching_clusters] + [
            frozenset({value}).union(*matching_clusters)
        ]
    return {value: members for members in clusters for value in members}


def compute_component_ids(texts: dict[int, str]) -> dict[int, int]:
    fingerprints = {doc_id: simhash(text) for doc_id, text in texts.items()}
    clusters = cluster_by_hamming_distance(list(fingerprints.values()), 2)
    return {
        i: min(j for j in fingerprints if fingerprints[j] in clusters[fingerprints[i]])
        for i in fingerprints
    }


def leaks(docs: Rows, items: Rows, threshold: float = 0.8) -> list[dict]:
    def extract_shingles(text: str | None) -> set[str]:
        words = re.findall(r"\w+", (text or "").lower())
        return {
            " ".join(words[start : start + 5])
            for start in range(max(1, len(words) - 4))
        } - {""}

    benchmark_shingles = [
        (item_id, extract_shingles(text)) for item_id, text in set(items)
    ]
    return [
        {
            "doc_id": doc_id,
            "item_id": item_id,
            "shared_shingles": len(item_shingles & doc_shingles),
            "item_shingles": len(item_shingles),
            "containment": len(item_shingles & doc_shingles) / len(item_shingles),
        }
        for doc_id, doc_shingles in (
            (doc_id, extract_shingles(text)) for doc_id, text in docs
        )
        for item_id, item_shingles in benchmark_shingles
        if item_shingles
        and len(item_shingles & doc_shingles) / len(item_shingles) >= threshold
    ]


def remove_duplicate_substrings(
    rows: Rows, width: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Return the removed spans and remaining bytes for each row."""
    encoded = [(i, (text or "").encode()) for i, text in rows]
    min_doc_id_by_window = {}
    results = []
    for doc_id, text in sorted(row for row in encoded if row[0] is not None):
        for start in range(len(text) - width + 1):
            min_doc_id_by_window.setdefault(text[start : start + width], doc_id)
    for doc_id, text in encoded:
        mask = bytearray(b"-" * len(text))
        for start in range(len(text) - width + 1) if doc_id is not None else ():
            if min_doc_id_by_window[text[start : start + width]] < doc_id:
                mask[start : start + width] = b"x" * width
        remaining_bytes = bytes(
            byte for byte, flag in zip(text, mask) if flag == ord("-")
        )
        results.append(
            ([match.span() for match in re.finditer(b"x+", mask)], remaining_bytes)
        )
    return results
