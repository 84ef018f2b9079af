"""Score documents for toxicity with a subword classifier trained on labelled examples."""

import json
from dataclasses import asdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.llm.partitioning import bounded_sample
from scorebook.llm.subwords import SubwordClassifier, SubwordSettings
from scorebook.storage import materialize

THRESHOLD = 0.5

_MODEL_SCHEMA = "settings string, subwords array<bigint>, embeddings array<double>, weights array<double>, bias array<double>"


def is_held_out(doc_id: Column, num_folds: int = 5) -> Column:
    """Return whether a document is in the held-out evaluation fold, or null for a null id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % num_folds == 0


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    examples_per_class: int = 4000,
    bytes_per_class: int = 16 << 20,
    settings: SubwordSettings = SubwordSettings(),
) -> SubwordClassifier:
    """Train a classifier to predict ``labels.toxic`` from ``docs.text`` alone, joining on ``doc_id``.

    Training uses a deterministic sample of full texts, limited per class to ``examples_per_class``
    distinct texts and ``bytes_per_class`` bytes. Duplicate texts count once and are toxic if any copy is.
    Labels other than 0 and 1, null ids and null texts are ignored.
    """
    doc_labels = (
        labels.filter(F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
    )
    texts = docs.filter("text IS NOT NULL").select(
        "doc_id", F.xxhash64("text").alias("digest"), "text"
    )
    labelled = texts.select(
        "doc_id", "digest", F.octet_length("text").alias("size")
    ).join(doc_labels, "doc_id")
    deduplicated = labelled.groupBy("digest").agg(
        *(F.max(name).alias(name) for name in ("doc_id", "size", "toxic"))
    )
    with materialize(deduplicated) as candidates:
        class_samples = []
        for label, count in candidates.groupBy("toxic").count().collect():
            sampled = bounded_sample(
                candidates.filter(F.col("toxic") == label),
                "digest",
                examples_per_class,
                count,
            )
            class_samples.append(
                _take_within_byte_budget(sampled.toArrow(), bytes_per_class)
            )
    if not class_samples:
        return SubwordClassifier.fit(
            pa.array([], pa.string()), np.empty(0, int), settings
        )
    sample_keys = F.broadcast(
        docs.sparkSession.createDataFrame(pa.concat_tables(class_samples))
    )
    examples = texts.join(sample_keys, ["doc_id", "digest"]).withColumn(
        "text", F.make_valid_utf8("text")
    )
    sample = (
        examples.select("digest", "toxic", "text")
        .distinct()
        .toArrow()
        .sort_by("digest")
    )
    return SubwordClassifier.fit(
        sample["text"].combine_chunks(), sample["toxic"].to_numpy(), settings
    )


def save_model(spark: SparkSession, model: SubwordClassifier, model_dir: str) -> None:
    """Save a model as a single Parquet row in a new directory, so it can be reused to score other corpora."""
    arrays = (model.subwords, model.embeddings, model.weights, model.bias)
    row = (
        json.dumps(asdict(model.settings)),
        *(values.ravel().tolist() for values in arrays),
    )
    spark.createDataFrame([row], _MODEL_SCHEMA).coalesce(1).write.parquet(model_dir)


def load_model(spark: SparkSession, model_dir: str) -> SubwordClassifier:
    """Load a model written by :func:`save_model`. Its scores are identical to the original model's."""
    row = spark.read.schema(_MODEL_SCHEMA).parquet(model_dir).first()
    raw_settings = json.loads(row.settings)
    settings = SubwordSettings(
        **raw_settings | {"gram_lengths": tuple(raw_settings["gram_lengths"])}
    )
    embeddings = np.reshape(row.embeddings, (-1, settings.dimensions))
    weights = np.reshape(row.weights, (-1, 2))
    return SubwordClassifier(
        settings,
        np.array(row.subwords, np.int64),
        embeddings,
        weights,
        np.array(row.bias),
    )


def toxicity_score(text: Column | str, model: SubwordClassifier) -> Column:
    """Return the probability that a full text is toxic. Null and empty texts are scored as texts with no words."""

    @F.arrow_udf("double")
    def probability(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(texts))

    return probability(F.make_valid_utf8(text))


def drop_toxic(
    docs: DataFrame, model: SubwordClassifier, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows whose ``text`` scores below ``threshold``. Preserves all columns and requires no shuffle."""
    return docs.filter(toxicity_score("text", model) < threshold)


def _take_within_byte_budget(sample: pa.Table, byte_budget: int) -> pa.Table:
    """Greedily select examples in order, skipping any that exceed the remaining ``byte_budget``."""
    mask = []
    for size in sample["size"].to_pylist():
        mask.append(size <= byte_budget)
        byte_budget -= size * mask[-1]
    return sample.filter(pa.array(mask, pa.bool_()))
