"""Production settings shared by the corpus jobs and the corpus pipeline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.llm.mixing import MixtureLevel, Mixture
from scorebook.llm.packing import pack_documents
from scorebook.llm.subwords import SubwordClassifier
from scorebook.llm.tables import read_corpus_table
from scorebook.llm.tokens import resolve_tokenizer_path
from scorebook.llm.toxicity import is_held_out, train_toxicity_model

TOKENIZER = "word_bpe_49k.json"
END_ID = 1
SEQUENCE_TOKENS = 2048

# URL filter rules as (action, host, path).
URL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]

# Documents have a source but no domain, so the domain comes from this mapping. Unlisted sources default to "web".
DOMAIN_SOURCES = {
    "reference": ("src1", "src2", "src3", "src4"),
    "news": ("src5", "src6", "src7", "src8", "src9"),
}
DOMAIN_WEIGHTS = {"web": 0.5, "news": 0.25, "reference": 0.25}
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.17, "fr": 0.17, "es": 0.16}
OTHER_LANGUAGE_WEIGHT = 0.02


def lookup_domain(source: Column) -> Column:
    """Map a source to its domain, defaulting to ``web``."""
    return F.coalesce(
        *(
            F.when(source.isin(*sources), domain)
            for domain, sources in DOMAIN_SOURCES.items()
        ),
        F.lit("web")
    )


def build_training_mixture() -> Mixture:
    """Build a mixture with the corpus's token count, weighted by domain, language, then equally by source, for up to four epochs."""
    domain_level = MixtureLevel(lookup_domain(F.col("source")), DOMAIN_WEIGHTS)
    return Mixture(
        [
            domain_level,
            MixtureLevel("lang", LANGUAGE_WEIGHTS, OTHER_LANGUAGE_WEIGHT),
            MixtureLevel("source"),
        ],
        max_epochs=4,
    )


def train_corpus_toxicity_model(
    spark: SparkSession, data_dir: str
) -> SubwordClassifier:
    """Train the toxicity model on the corpus's labelled documents, excluding the held-out fold."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(
        ~is_held_out(F.col("doc_id"))
    )
    return train_toxicity_model(read_corpus_table(spark, data_dir, "documents"), labels)


def pack_corpus(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents with the production tokenizer and add an ``ids_crc32`` checksum of each piece's token ids."""
    pieces = pack_documents(
        docs, resolve_tokenizer_path(TOKENIZER, tokenizer_dir), END_ID, SEQUENCE_TOKENS
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "copy",
        "curve_key",
        "token_ids",
    )
