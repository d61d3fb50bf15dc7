"""Synthetic text generators and pure-Python reference implementations of the operators."""

import random
import re
from collections.abc import Hashable, Iterable, Mapping, Sequence

import xxhash

DOCS_SCHEMA = "doc_id bigint, text string"


def words(count: int, seed: int, vocabulary: int = 10_000) -> list[str]:
    """Generate random words. With a large vocabulary, long sequences do not repeat."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def generate_overlapping_sequences(
    count: int, seed: int, vocabulary: int, longest: int
) -> dict[int, list[str]]:
    """Generate sequences from random words, runs, cycles and slices of earlier sequences, keyed by shuffled IDs."""
    rng = random.Random(seed)
    sequences: list[list[str]] = [[]]
    for _ in range(count):
        sequence: list[str] = []
        for _ in range(rng.randrange(1, 5)):
            size = rng.randrange(1, longest)
            source = rng.choice(sequences)
            new_words = words(size, rng.getrandbits(32), vocabulary)
            start = rng.randrange(len(source) + 1)
            cycle = (new_words[:3] * size)[:size]
            run = new_words[:1] * size
            sequence += rng.choice(
                [
                    new_words,
                    new_words,
                    source[start : start + size],
                    source[:size],
                    cycle,
                    run,
                ]
            )
        sequences.append(sequence)
    return dict(zip(rng.sample(range(-count, count), len(sequences)), sequences))


def find_duplicate_positions(
    sequences: Mapping[int, Sequence[Hashable]], width: int
) -> dict[int, set[int]]:
    """Return each sequence's positions covered by an n-gram of size `width` that has an earlier occurrence."""
    seen, duplicate_positions = set(), {}
    for sequence_id, sequence in sorted(sequences.items()):
        duplicate_positions[sequence_id] = set()
        for start in range(len(sequence) - width + 1):
            ngram = tuple(sequence[start : start + width])
            if ngram in seen:
                duplicate_positions[sequence_id].update(range(start, start + width))
            seen.add(ngram)
    return duplicate_positions


def find_duplicate_line_positions(
    documents: Mapping[int, Sequence[str]], min_lines: int, min_words: int
) -> dict[int, set[int]]:
    """Return each document's line positions in previously seen blocks of at least `min_lines` or `min_words`."""
    seen = set()
    duplicate_positions = find_duplicate_positions(documents, min_lines)
    for doc_id, lines in sorted(documents.items()):
        for width in range(1, min_lines):
            for start in range(len(lines) - width + 1):
                block = tuple(lines[start : start + width])
                if block in seen and len(" ".join(block).encode().split()) >= min_words:
                    duplicate_positions[doc_id].update(range(start, start + width))
                seen.add(block)
    return duplicate_positions


def places(spans: Iterable) -> set[int]:
    """Return all positions covered by the given spans."""
    return {position for span in spans for position in range(span.start, span.end)}


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node ID in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(members) for node, members in components.items()}


def signed(bits: int) -> int:
    """Reinterpret an unsigned 64-bit integer as signed."""
    return bits - (bits >> 63 << 64)


def plain_simhash(text: str | None) -> int:
    """Compute the reference SimHash fingerprint of three-word shingles, one bit at a time."""
    tokens = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [tokens[start : start + 3] for start in range(max(len(tokens) - 2, 1))]
        if tokens
        else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return signed(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(hash_value >> bit & 1 for hash_value in hashes) > len(hashes)
        )
    )
