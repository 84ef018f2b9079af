"""Identify topics in scorers' comments by clustering bag-of-words vectors."""

from pyspark.ml.feature import HashingTF, Normalizer, StopWordsRemover
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorebook.models.clustering import fit_k_means
from scorebook.plans.tables import comments
from scorebook.storage import checkpoint, scratch_scope, scratch_table

# Feature hashing bounds the model size without truncating the vocabulary.
HASHED_DIMENSIONS = 1 << 14

WORDS_PER_LABEL = 5


def comment_topics(log: DataFrame, num_topics: int = 5) -> DataFrame:
    """Label every comment with a ``topic``, numbered by descending size, and that topic's top words.

    Each comment's distinct words form a vector, L2-normalised so that long and short comments have
    equal weight. IDs, numbers and English stop words are excluded. Comments with no remaining words
    form an extra topic, numbered last, with empty ``topic_words``.
    """
    stop_words = F.split(
        F.lit(" ".join(StopWordsRemover.loadDefaultStopWords("english"))), " "
    )
    words = F.array_except(
        F.regexp_extract_all(F.lower("comment"), F.lit(r"(?U)\b\p{L}{2,}+\b"), 0),
        stop_words,
    )
    has_words = F.size("words") > 0
    with scratch_scope(log.sparkSession) as persist_result:
        tokenised = scratch_table(comments(log).withColumn("words", words))
        hashed = HashingTF(
            numFeatures=HASHED_DIMENSIONS, inputCol="words", outputCol="counts"
        ).transform(tokenised)
        features_df = Normalizer(inputCol="counts", outputCol="features").transform(
            hashed
        )
        model = fit_k_means(
            checkpoint(features_df.filter(has_words).select("features")), num_topics
        )
        clustered = (
            features_df.withColumn("cluster", F.lit(0))
            if model is None
            else model.transform(features_df)
        )
        assignments = persist_result(
            clustered.select(
                *tokenised.columns,
                F.when(has_words, F.col("cluster")).otherwise(-1).alias("cluster")
            )
        )

    sizes = dict(assignments.groupBy("cluster").count().collect())
    labels = _top_words_by_cluster(assignments)
    sorted_clusters = sorted(
        sizes, key=lambda cluster: (cluster < 0, -sizes[cluster], labels.get(cluster))
    )
    topic = (
        F.array_position(F.lit(sorted_clusters).cast("array<int>"), F.col("cluster"))
        - 1
    ).cast("int")
    topic_words = F.get(
        F.lit([labels.get(cluster, "") for cluster in sorted_clusters]).cast(
            "array<string>"
        ),
        topic,
    )
    return assignments.select(
        "record_id",
        "game_id",
        "comment",
        topic.alias("topic"),
        topic_words.alias("topic_words"),
    )


def _top_words_by_cluster(assignments: DataFrame) -> dict[int, str]:
    """Return each cluster's top words, weighted with the same L2 normalisation used for clustering."""
    occurrences = assignments.select(
        "cluster",
        F.explode("words").alias("word"),
        F.pow(F.size("words"), -0.5).alias("weight"),
    )
    weights = occurrences.groupBy("cluster", "word").agg(
        F.round(F.sum("weight"), 6).alias("weight")
    )
    rank = F.row_number().over(
        Window.partitionBy("cluster").orderBy(F.desc("weight"), "word")
    )
    top_words = (
        weights.withColumn("rank", rank)
        .filter(F.col("rank") <= WORDS_PER_LABEL)
        .groupBy("cluster")
    )
    return dict(
        top_words.agg(
            F.expr("array_join(sort_array(collect_list(struct(rank, word))).word, ' ')")
        ).collect()
    )
