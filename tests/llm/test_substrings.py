import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scorebook.llm.substrings import (
    _build_window_leaves,
    remove_repeated_spans,
    find_repeated_spans,
)
from scorebook.llm.suffix_tree import AnchorSelector, find_repeat_extents
from scorebook.llm.words import Words
from tests.llm.support import (
    reference_deduplicate_spans,
    random_text,
    table,
    with_clashing_columns,
    tokenize_words,
)
from tests.support import collect_sorted_rows


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(["a", "a a a", "b", "a b", "é"]), max_size=25),
        min_size=1,
    ),
    st.integers(1, 14),
)
def test_sparse_suffix_tree_finds_all_repeated_windows(word_lists, window):
    texts = [" ".join(words) for words in word_lists]
    selector = AnchorSelector(window)
    words = Words.of(pa.array(texts))
    anchors = selector.anchors(words)
    offsets = words.first[anchors.text] + anchors.position
    excerpts = Words.of(
        pa.array(
            words.phrases(offsets - anchors.before, offsets + anchors.after),
            pa.binary(),
        )
    )
    keep_mask = np.ones(words.first[-1], bool)
    for offset, left, right in zip(
        offsets, *find_repeat_extents(excerpts, anchors.before, anchors.text, selector)
    ):
        keep_mask[offset - left : offset + right] = False
    actual = [
        np.array(tokenize_words(text))[text_mask].tolist()
        for text, text_mask in zip(texts, np.split(keep_mask, words.first[1:-1]))
    ]
    assert actual == list(reference_deduplicate_spans(list(enumerate(texts)), window))


@pytest.mark.parametrize("subtree_leaves", [2048, 6])
def test_span_removal_matches_reference_for_shared_passages_duplicates_and_edge_cases(
    spark, subtree_leaves
):
    rng = random.Random(0)
    passage = random_text("passage", 140).split()
    long_text = random_text("long", 60_000)
    rows = [
        (-5, long_text),
        (500, long_text[5000:200_000]),
        (501, "la " * 300),
        (502, "la\t" * 49),
        (503, "x " + "la\n" * 50),
    ]
    for doc_id in range(80):
        start = rng.randrange(90)
        excerpt = rng.choice([" ", "\n", " \t"]).join(
            passage[start : start + rng.choice([49, 50, 51, 140])]
        )
        rows.append(
            (
                doc_id,
                f"{random_text(doc_id, rng.randrange(70))} {excerpt} {random_text(doc_id + 0.5, rng.randrange(70))}",
            )
        )
    rows += [(100 + n, random_text("copy", 120)) for n in range(40)]
    rows += [
        (200, None),
        (201, ""),
        (202, random_text("twice", 60) + " " + random_text("twice", 60)),
        (203, random_text("copy", 120).upper()),
    ]
    rows += [
        (300, random_text("own", 60)),
        (300, random_text("own", 60)),
        (300, random_text("copy", 70)),
        (None, random_text("copy", 120)),
    ]
    docs_df = spark.createDataFrame(
        [(*row, n) for n, row in enumerate(rows)],
        "doc_id bigint, text string, cuts int",
    )
    docs_df = with_clashing_columns(docs_df, "n_removed", "text_hash", "document")
    actual = (
        remove_repeated_spans(docs_df, subtree_leaves=subtree_leaves)
        .orderBy("cuts")
        .collect()
    )
    assert [tokenize_words(row.text) for row in actual] == list(
        reference_deduplicate_spans(rows)
    )
    for row, (_, text) in zip(actual, rows):
        assert (row.n_removed, row.document) == (
            len(tokenize_words(text)) - len(tokenize_words(row.text)),
            "clash",
        )
        assert row.n_removed or row.text == text


def test_spans_are_maximal_and_remaining_whitespace_is_preserved(spark):
    docs_df = table(
        spark,
        "documents",
        [(1, "a b c d"), (2, "x y z"), (3, " p\n\na b c d x y z  q\tr b c d\n")],
    )
    assert collect_sorted_rows(
        find_repeated_spans(docs_df, window=3), "doc_id", "start", "end"
    ) == [(3, 1, 8), (3, 10, 13)]
    assert (
        remove_repeated_spans(docs_df, window=3).filter("doc_id = 3").first().text
        == " p\n\nq\tr"
    )


def test_hot_window_is_emitted_once_per_task():
    words = Words.of(pa.array(["a b " * 100] * 2))
    anchors = {
        "doc_id": [1, 2],
        "text_hash": [0, 0],
        "origin": [0, 200],
        "position": [0, 0],
        "before": [0, 0],
    }
    leaves = _build_window_leaves(
        words, pa.record_batch({**anchors, "after": [200, 200]}), 50, 8, {}
    ).to_pylist()
    actual = sorted(
        (leaf["doc_id"], leaf["start"], leaf["end"], leaf["digest"] is None)
        for leaf in leaves
    )
    assert actual == [(1, 0, 200, False), (1, 1, 199, False), (2, 0, 200, True)]
