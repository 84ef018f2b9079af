import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from scorebook.llm.arrays import slice_by_size
from scorebook.llm.words import Words, normalise_whitespace, word_count
from tests.llm.support import table, tokenize_words

TEXTS = st.lists(
    st.none() | st.text(" \t\n\r\x0b\x0c\x00\x1f\x85\xa0aé😀", max_size=12), max_size=6
)


@settings(deadline=None)
@given(TEXTS)
def test_splits_words_on_ascii_whitespace_only(texts):
    words = Words.of(pa.array(["skipped", *texts], pa.string())[1:])
    assert words.counts.tolist() == [len(tokenize_words(text)) for text in texts]
    joined = [
        phrase.decode() for phrase in words.phrases(words.first[:-1], words.first[1:])
    ]
    assert joined == [" ".join(tokenize_words(text)) for text in texts]


def test_spark_expressions_match_reference_tokenizer(spark):
    texts = [
        None,
        "",
        " \t ",
        "a",
        " a\x0bb \n c\x0c",
        "a\xa0b\x85c \x00",
        "a  b\nc\r\nd",
    ]
    docs_df = table(spark, "documents", enumerate(texts)).orderBy("doc_id")
    actual = docs_df.select(word_count("text"), normalise_whitespace("text")).collect()
    assert actual == [
        (len(tokenize_words(text)), " ".join(tokenize_words(text))) for text in texts
    ]


def test_slice_by_size_puts_oversized_item_in_separate_slice():
    assert list(slice_by_size(np.array([2, 2, 9, 1, 3, 1]), 4)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
        slice(5, 6),
    ]
