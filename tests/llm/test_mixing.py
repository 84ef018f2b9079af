from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from scorebook.llm.mixing import (
    MixtureLevel,
    Mixture,
    compute_leaf_budgets,
    mix_sources,
)
from scorebook.llm.queries import source_mixture
from tests.llm.support import table, with_clashing_columns
from tests.support import executed_plan

SIZED_DOCS_SCHEMA = (
    "doc_id bigint, domain string, lang string, source string, size bigint"
)


def collect_budgets(spark, available_tokens, mixture):
    docs = spark.createDataFrame(
        [
            (n, *path.split("/"), size)
            for n, (path, size) in enumerate(available_tokens.items())
        ],
        SIZED_DOCS_SCHEMA,
    )
    return {
        "/".join(row.path): row.budget
        for row in compute_leaf_budgets(docs, mixture, F.col("size")).collect()
    }


def test_redistributes_shortfall_to_siblings_before_ancestors(spark):
    levels = [
        MixtureLevel("domain", {"a": 1, "b": 1}),
        MixtureLevel("lang", {"b/en": 3}),
        MixtureLevel("source", {"banned": 0}),
    ]
    available_tokens = {
        "a/en/x": 50,
        "a/en/y": 900,
        "a/de/x": 900,
        "b/en/x": 30,
        "b/en/banned": 900,
        "b/de/x": 60,
        "b/fr/x": 10,
    }
    # Branch b can fill only 200 of its 500-token budget, so a gets 800. Within a/en, y covers all of x's shortfall.
    expected = {
        "a/en/x": 100,
        "a/en/y": 300,
        "a/de/x": 400,
        "b/en/x": 60,
        "b/en/banned": 0,
        "b/de/x": 120,
        "b/fr/x": 20,
    }
    assert (
        collect_budgets(
            spark, available_tokens, Mixture(levels, total_tokens=1000, max_epochs=2)
        )
        == expected
    )


def test_budgets_are_integers_and_path_weight_overrides_name_weight(spark):
    levels = [MixtureLevel("domain"), MixtureLevel("lang", {"en": 2, "b/en": 0.5})]
    available_tokens = {"a/en/x": 99, "a/de/x": 99, "b/en/x": 99, "b/de/x": 99}
    assert collect_budgets(
        spark, available_tokens, Mixture(levels, total_tokens=21)
    ) == {"a/en": 7, "a/de": 4, "b/en": 3, "b/de": 7}


def test_each_leaf_fills_its_budget_in_seeded_epoch_order(spark):
    rows = [
        (n, "d", "en", "hot" if n % 3 else (None, "small")[n % 2], 1 + n % 17)
        for n in range(1500)
    ]
    docs = spark.createDataFrame(rows, SIZED_DOCS_SCHEMA)
    mixture = Mixture(
        [MixtureLevel("source", {"small": 2})], total_tokens=12_000, seed=7
    )
    candidates = docs.select(
        "*", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(3))).alias("epoch")
    )
    candidates = candidates.orderBy(
        "epoch", F.xxhash64(F.lit(7).cast("long"), "epoch", "doc_id")
    )
    remaining_budget = {"hot": 3000, None: 3000, "small": 6000}
    expected = []
    for row in candidates.collect():
        if remaining_budget[row.source] > 0:
            remaining_budget[row.source] -= row.size
            expected.append((row.doc_id, row.epoch))
    mixed = mix_sources(docs.repartition(5), mixture, F.col("size"))
    assert sorted(map(tuple, mixed.select("doc_id", "epoch").collect())) == sorted(
        expected
    )


def test_mixes_edge_case_rows_and_preserves_columns(spark):
    rows = [(1, None), (1, None), (None, ""), (2, "a b " * 50_000, "en", "s")]
    docs = with_clashing_columns(
        table(spark, "documents", rows), "path", "tokens", "document", "epoch", "a.b"
    )
    mixed = mix_sources(
        docs, Mixture([MixtureLevel("lang")], corpus_share=9, max_epochs=2)
    )
    assert mixed.columns == docs.columns
    row_counts = Counter((row.doc_id, row.epoch, row.path) for row in mixed.collect())
    assert row_counts == {
        (doc_id, epoch, "clash"): 1 + (doc_id == 1)
        for doc_id in (1, 2, None)
        for epoch in (0, 1)
    }
    assert mix_sources(docs.limit(0), Mixture([MixtureLevel("lang")])).count() == 0


def test_production_mixture_matches_weights_without_python_udfs(spark, sample_dir):
    mixed = source_mixture(spark, sample_dir)
    tokens_by_domain = defaultdict(int)
    for row in mixed.collect():
        tokens_by_domain[row.domain] += row.n_tokens
    shares = {
        domain: count / sum(tokens_by_domain.values())
        for domain, count in tokens_by_domain.items()
    }
    assert shares == pytest.approx(
        {"web": 0.5, "news": 0.25, "reference": 0.25}, abs=0.03
    )
    assert not any(
        keyword in executed_plan(mixed) for keyword in ("Python", "Arrow", "Pandas")
    )


def test_rejects_negative_weight():
    with pytest.raises(ValueError):
        MixtureLevel("lang", {"en": -1})
