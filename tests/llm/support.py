"""Small test corpora and reference implementations of the operators. All texts here are synthetic."""

import random
import re
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import xxhash

from scorebook.llm.tables import SCHEMAS


def table(spark, name, rows):
    """Build a corpus DataFrame, padding omitted trailing columns with nulls."""
    num_columns = len(SCHEMAS[name].split(", "))
    return spark.createDataFrame(
        [(*row, *[None] * (num_columns - len(row))) for row in rows], SCHEMAS[name]
    ).coalesce(3)


def with_clashing_columns(df, *names):
    """Add columns whose names collide with those an operator uses."""
    return df.selectExpr("*", *(f"'clash' AS `{name}`" for name in names))


def read_sample_rows(sample_dir, name):
    return pq.read_table(f"{sample_dir}/{name}.parquet").to_pylist()


def tokenize_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(seed, num_words, vocab_size=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def reference_connected_components(ids, adjacency):
    """Map each id to the smallest id in its connected component, given an adjacency matrix."""
    labels = np.array(ids)
    while not np.array_equal(
        labels,
        next_labels := np.minimum(
            labels, np.where(adjacency, labels, labels.max()).min(axis=1)
        ),
    ):
        labels = next_labels
    return dict(zip(ids, labels.tolist()))


def reference_simhash(text, shingle_words=4):
    words = tokenize_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    starts = range(max(len(words) - shingle_words, 0) + 1) if words else []
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(" ".join(words[start : start + shingle_words]), 42)
            for start in starts
        ],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def reference_deduplicate_spans(rows, window_size=50):
    """Yield the words of each (id, text) row after removing n-grams that also occur in a row with a smaller id."""
    min_doc_id = defaultdict(lambda: float("inf"))
    tokenized_docs = [(doc_id, tokenize_words(text)) for doc_id, text in rows]

    def extract_ngrams(doc_id, words):
        starts = range(len(words) - window_size + 1) if doc_id is not None else []
        return [(start, tuple(words[start : start + window_size])) for start in starts]

    for doc_id, words in tokenized_docs:
        for _, ngram in extract_ngrams(doc_id, words):
            min_doc_id[ngram] = min(min_doc_id[ngram], doc_id)
    for doc_id, words in tokenized_docs:
        starts = [
            start
            for start, ngram in extract_ngrams(doc_id, words)
            if min_doc_id[ngram] < doc_id
        ]
        duplicate_positions = {
            position
            for start in starts
            for position in range(start, start + window_size)
        }
        yield [
            word
            for position, word in enumerate(words)
            if position not in duplicate_positions
        ]
