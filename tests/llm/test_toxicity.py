"""The insults in these tests are synthetic test data."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from scorebook.llm.queries import toxicity_scores
from scorebook.llm.subwords import SubwordClassifier, SubwordSettings
from scorebook.llm.toxicity import (
    drop_toxic,
    load_model,
    save_model,
    toxicity_score,
    train_toxicity_model,
)
from tests.llm.support import (
    random_text,
    read_sample_rows,
    table,
    with_clashing_columns,
)

INSULTS = ("blockhead", "nincompoop", "scoundrel")
TEXTS = [
    random_text(n, 20)
    + (f" {INSULTS[n % 3]} " if n % 4 == 0 else " ")
    + random_text(-n - 1000, 20)
    for n in range(240)
]
LABELS = [int(n % 4 == 0) for n in range(240)]


@pytest.fixture(scope="module")
def model():
    return SubwordClassifier.fit(pa.array(TEXTS), np.array(LABELS))


def test_held_out_predictions_meet_per_class_recall_thresholds(spark, sample_dir):
    scores = {row.doc_id: row for row in toxicity_scores(spark, sample_dir).collect()}
    assert len(scores) == len(read_sample_rows(sample_dir, "documents"))
    for row in scores.values():
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
    held_out = [
        label
        for label in read_sample_rows(sample_dir, "labels")
        if scores[label["doc_id"]].held_out
    ]
    for toxic, min_recall in ((0, 0.97), (1, 0.75)):
        is_correct = [
            scores[label["doc_id"]].predicted == toxic
            for label in held_out
            if label["toxic"] == toxic
        ]
        assert np.mean(is_correct) >= min_recall


def test_subword_ngrams_generalise_to_unseen_misspellings(model):
    words = ["blockheads", "NINCOMPOOOP!", "skoundrel", "lighthouse"]
    scores = model.probabilities(
        pa.array(
            [
                f"{random_text(7000, 15)} {word} {random_text(7001, 15)}"
                for word in words
            ]
        )
    )
    assert (scores >= 0.5).tolist() == [True, True, True, False]


def test_score_uses_full_text_and_is_independent_of_batch(model):
    texts = [
        None,
        "",
        " \n",
        random_text(1, 200_000) + " blockhead" * 10_000,
        random_text(1, 200_000),
        TEXTS[0],
    ]
    batch_scores = model.probabilities(pa.array(texts, pa.string()))
    assert batch_scores.tolist() == [
        model.probabilities(pa.array([text], pa.string()))[0] for text in texts
    ]
    assert (batch_scores >= 0.5).tolist() == [False, False, False, True, False, True]


def test_training_is_bounded_and_unaffected_by_dirty_rows_and_partitioning(spark):
    docs = list(enumerate(TEXTS))
    labels = [(n, 1, toxic) for n, toxic in enumerate(LABELS)]
    dirty_docs_df = table(
        spark,
        "documents",
        [*docs, *docs[:9], (None, "blockhead"), (900, None), (901, "unlabelled")],
    )
    dirty_labels_df = table(
        spark,
        "labels",
        [*labels, *labels[:9], (None, 1, 0), (900, 1, 1), (901, 1, None), (902, 1, 1)],
    )
    clean_model = train_toxicity_model(
        table(spark, "documents", docs), table(spark, "labels", labels), 30
    )
    dirty_model = train_toxicity_model(
        with_clashing_columns(dirty_docs_df, "toxic", "digest").repartition(5),
        dirty_labels_df,
        30,
    )
    assert np.array_equal(clean_model.embeddings, dirty_model.embeddings)
    assert ((clean_model.probabilities(pa.array(TEXTS)) >= 0.5) == LABELS).all()


def test_untrained_model_drops_no_documents(spark):
    docs_df = table(spark, "documents", [(1, "blockhead"), (2, None)])
    untrained = train_toxicity_model(docs_df, table(spark, "labels", []))
    assert drop_toxic(docs_df, untrained).count() == 2
    assert drop_toxic(docs_df.limit(0), untrained).count() == 0


def test_training_on_blank_texts_of_both_classes_yields_neutral_probability():
    blank_model = SubwordClassifier.fit(pa.array(["", " "]), np.array([0, 1]))
    assert blank_model.probabilities(pa.array(["anything"])).tolist() == [0.5]


def test_filtering_preserves_columns_and_handles_invalid_utf8(spark, model):
    docs_df = with_clashing_columns(
        table(spark, "documents", [(0, TEXTS[0]), (1, TEXTS[1]), (1, TEXTS[1])]),
        "score",
    )
    assert [
        (row.doc_id, row.score) for row in drop_toxic(docs_df, model).collect()
    ] == [(1, "clash")] * 2
    # The text is deliberately invalid UTF-8.
    assert (
        spark.sql("SELECT string(X'61FF62') AS text")
        .select(toxicity_score("text", model))
        .first()[0]
        < 0.5
    )


@pytest.mark.parametrize("examples", [0, 40])
def test_model_save_and_load_preserves_scores(spark, tmp_path, examples):
    settings = SubwordSettings(gram_lengths=(2, 4), hash_bits=12, dimensions=3)
    trained = SubwordClassifier.fit(
        pa.array(TEXTS)[:examples], np.array(LABELS)[:examples], settings
    )
    save_model(spark, trained, str(tmp_path / "model"))
    loaded = load_model(spark, str(tmp_path / "model"))
    assert loaded.settings == settings
    assert np.array_equal(
        loaded.probabilities(pa.array(TEXTS)), trained.probabilities(pa.array(TEXTS))
    )
