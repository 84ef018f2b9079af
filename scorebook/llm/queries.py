"""Queries that run each corpus operator on its full input table with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.llm import recipe
from scorebook.llm.chat import render_speaker_perspectives
from scorebook.llm.embedding_dedup import group_similar_embeddings
from scorebook.llm.mixing import estimate_token_count, mix_sources
from scorebook.llm.search import top_inner_products
from scorebook.llm.simhash import group_by_simhash
from scorebook.llm.substrings import remove_repeated_spans
from scorebook.llm.tables import read_corpus_table
from scorebook.llm.toxicity import THRESHOLD, is_held_out, toxicity_score
from scorebook.llm.urls import RULE_SCHEMA, filter_urls
from scorebook.llm.warc import (
    PAGE_ID_FIELD,
    build_page_records,
    read_chunks,
    resolve_records,
    warc_field,
    write_archives,
)
from scorebook.llm.words import normalise_whitespace
from scorebook.storage import create_scratch_folder, scratch_scope, scratch_table


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and flag those held out from training."""
    score = toxicity_score("text", recipe.train_corpus_toxicity_model(spark, data_dir))
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = docs.select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per sampled document and epoch in the training mixture."""
    domain = recipe.lookup_domain(F.col("source")).alias("domain")
    n_tokens = estimate_token_count().alias("n_tokens")
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", domain, "lang", "source", n_tokens
    )
    return mix_sources(
        scratch_table(docs), recipe.build_training_mixture(), F.col("n_tokens")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five inner-product matches for every 50th embedding, with components quantised in steps of 1/256."""

    def quantise(component):
        return F.when(
            F.abs(component) < float("inf"), F.floor(256 * component.cast("double"))
        )

    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", F.transform("embedding", quantise).alias("embedding")
    )
    return top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings with cosine similarity of at least 0.95 and flag the one to keep in each group."""
    return group_similar_embeddings(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.95
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that appear in an earlier document, and hash each document's remaining text."""
    cleaned = remove_repeated_spans(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    retained_text = F.col("kept")
    n_retained = (
        F.octet_length(retained_text)
        - F.octet_length(F.replace(retained_text, F.lit(" ")))
        + (retained_text != "").cast("int")
    )
    n_words = (n_retained + F.col("n_removed")).alias("n_words")
    digest = F.sha2(retained_text, 256).alias("kept_sha256")
    return cleaned.withColumn("kept", normalise_whitespace("text")).select(
        "doc_id", n_words, "n_removed", digest
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write pages to WARC files with deduplicated payloads, then read them back and return the record metadata.

    If ``output_dir`` is not set, the files go to a scratch directory that lasts until the application ends.
    """
    archive_dir = output_dir or create_scratch_folder(spark)
    with scratch_scope(spark):
        write_archives(
            *build_page_records(read_corpus_table(spark, data_dir, "pages")),
            archive_dir
        )
    return resolve_records(read_chunks(spark, archive_dir, keep_data=False)).select(
        warc_field(PAGE_ID_FIELD).cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        warc_field(PAGE_ID_FIELD, "original_fields").cast("long").alias("refers_to"),
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every conversation from each speaker's perspective, with the loss mask spans as JSON."""
    perspectives = render_speaker_perspectives(
        read_corpus_table(spark, data_dir, "conversations")
    )
    loss_chars = F.aggregate(
        "loss_mask",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span.end - span.start,
    )
    return perspectives.withColumns(
        {"loss_chars": loss_chars, "loss_mask": F.to_json("loss_mask")}
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return the position of each piece."""
    return recipe.pack_corpus(read_corpus_table(spark, data_dir, "documents")).drop(
        "token_ids"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page based on its URL and its alias URLs."""
    rules = spark.createDataFrame(recipe.URL_RULES, RULE_SCHEMA)
    return filter_urls(read_corpus_table(spark, data_dir, "pages"), rules)


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose SimHash fingerprints differ in at most four bits."""
    groups = group_by_simhash(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )
