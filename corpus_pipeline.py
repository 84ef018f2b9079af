"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the directory of corpus
tables. All but the last return the columns of ``documents`` and drop any others. See each stage's
operator for how it handles nulls, duplicate rows and empty tables.
"""

import argparse
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.llm import recipe
from scorebook.llm.mixing import mix_sources
from scorebook.llm.simhash import drop_near_duplicates
from scorebook.llm.substrings import remove_repeated_spans
from scorebook.llm.tables import read_corpus_table
from scorebook.llm.toxicity import drop_toxic
from scorebook.storage import (
    list_names,
    qualify_path,
    create_scratch_folder,
    scratch_scope,
    get_size_bytes,
    write_marker,
)

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the model classifies as toxic."""
    return drop_toxic(
        docs.select(*DOCUMENT_COLUMNS),
        recipe.train_corpus_toxicity_model(spark, sf_dir),
    )


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the first document in each cluster."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove spans seen in earlier documents, recompute ``n_chars``, and drop documents emptied as a result."""
    deduped_df = remove_repeated_spans(docs.select(*DOCUMENT_COLUMNS)).filter(
        "n_removed = 0 OR text != ''"
    )
    n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return deduped_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target domain, language and source weights, with one row each time a document is sampled."""
    return mix_sources(
        docs.select(*DOCUMENT_COLUMNS), recipe.build_training_mixture()
    ).select(*DOCUMENT_COLUMNS)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack similar documents into sequences and return each sequence's chunks with their token IDs."""
    return recipe.pack_corpus(docs)


STAGES = [
    ("toxicity", toxicity),
    ("simhash_near_dedup", simhash_near_dedup),
    ("substring_dedup", substring_dedup),
    ("mixing", mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet and reading it back for the next stage.

    With ``output_dir``, results are persisted there and a later run resumes from the first incomplete stage.
    Resuming raises ``ValueError`` if an input table's path or size has changed. Without ``output_dir``,
    results are kept until the application ends.
    """
    base_dir = output_dir or create_scratch_folder(spark)
    docs = read_corpus_table(spark, sf_dir, "documents")
    resuming = bool(output_dir) and _claim_output_dir(spark, base_dir, sf_dir)
    for stage_number, (name, stage) in enumerate(STAGES, 1):
        stage_dir = f"{base_dir}/{stage_number}-{name}"
        last_attempt = _latest_attempt(spark, stage_dir)
        resuming = resuming and "_SUCCESS" in list_names(
            spark, f"{stage_dir}/attempt-{last_attempt}"
        )
        path = f"{stage_dir}/attempt-{last_attempt if resuming else last_attempt + 1}"
        if not resuming:
            with scratch_scope(spark):
                stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def _claim_output_dir(spark: SparkSession, output_dir: str, sf_dir: str) -> bool:
    """Write or validate the output directory's input fingerprint, and return whether it already existed."""
    table_paths = [
        qualify_path(spark, f"{sf_dir}/{name}.parquet")
        for name in ("documents", "labels")
    ]
    input_signature = " ".join(
        f"{path} {get_size_bytes(spark, path)}" for path in table_paths
    )
    digest = hashlib.sha256(input_signature.encode()).hexdigest()
    existing_digests = list_names(spark, f"{output_dir}/_input")
    if not existing_digests:
        write_marker(spark, f"{output_dir}/_input/{digest}")
    elif existing_digests != [digest]:
        raise ValueError(
            f"{output_dir} holds the stages of other input tables; choose a new output folder"
        )
    return bool(existing_digests)


def _latest_attempt(spark: SparkSession, stage_dir: str) -> int:
    suffixes = (name.removeprefix("attempt-") for name in list_names(spark, stage_dir))
    return max((int(suffix) for suffix in suffixes if suffix.isdecimal()), default=0)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="the folder with the tables documents and labels"
    )
    parser.add_argument(
        "output_dir", help="where each stage's result is kept; name it again to resume"
    )
    options = parser.parse_args()
    run(
        SparkSession.builder.appName("corpus pipeline").getOrCreate(),
        options.data_dir,
        options.output_dir,
    )
