"""Small synthetic corpora and reference implementations for the tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

# Edge cases for splitting, normalization and encoding.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "x",
    "  two  spaces , and\ttabs\n\n ends ",
    "It's what we'll do... isn't it?! 3.14, e.g.",
    "no     break　  wide \n\nline\u0085  next\x1c  unit",
    "Ünïcödé é ́ İstanbul ΣΊΣΥΦΟΣ. ﬁne ① 日本語。 🫠 café à  côté",
    "a <|endoftext|> b<|startoftext|>c <s> </s> <unk> ▁mark ▁▁ \x00 nul",
    "z" * 5000,
]


def generate_words(seed: int, num_words: int) -> list[str]:
    """Generate a deterministic sequence of random words that differs for each seed."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghé", k=rng.randint(2, 19)))
        for _ in range(num_words)
    ]


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame of document IDs and texts, coalesced to three partitions."""
    return spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(3)


def label_connected_components(
    nodes: Iterable[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its component by propagating labels until convergence."""
    labels = {node: node for node in nodes}
    while mismatched_edges := [
        (src, dst) for src, dst in edges if labels[src] != labels[dst]
    ]:
        for src, dst in mismatched_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels


def shingles(text: str | None) -> set[tuple]:
    """Return the distinct five-word shingles of a text, lowercasing ASCII letters only."""
    words = [word.encode().lower() for word in split_words(text)]
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_duplicate_clusters(rows: list[tuple]) -> list[tuple]:
    """Cluster near-duplicate (doc_id, text) rows using all-pairs Jaccard similarity."""
    shingle_sets = {doc_id: shingles(text) for doc_id, text in rows}
    pairs = combinations(shingle_sets.items(), 2)
    edges = [
        (i, j)
        for (i, a), (j, b) in pairs
        if not a.isdisjoint(b) and 100 * len(a & b) >= 75 * len(a | b)
    ]
    labels = label_connected_components(shingle_sets, edges)
    return [
        (doc_id, len(shingle_sets[doc_id]), labels[doc_id], labels[doc_id] == doc_id)
        for doc_id, _ in rows
    ]


def reference_token_ids(path: str, texts: list[str | None]) -> list[list[int]]:
    """Encode each full text with the tokenizers library and return its token IDs."""
    encodings = Tokenizer.from_file(path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]
