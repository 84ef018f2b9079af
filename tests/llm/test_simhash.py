import numpy as np
import pytest

from scorebook.llm.partitioning import SpanningForest
from scorebook.llm.queries import simhash_duplicates
from scorebook.llm.simhash import (
    drop_near_duplicates,
    compute_fingerprints,
    find_hamming_edges,
)
from scorebook.llm.vantage import ShardTree, build_tree_metrics
from tests.llm.support import (
    reference_simhash,
    random_text,
    read_sample_rows,
    reference_connected_components,
    table,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows


def test_sample_matches_all_pairs_reference(spark, sample_dir):
    docs = read_sample_rows(sample_dir, "documents")
    ids = [doc["doc_id"] for doc in docs]
    fingerprints = np.array([reference_simhash(doc["text"]) for doc in docs], np.uint64)
    groups = reference_connected_components(
        ids, np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 4
    )
    expected = sorted(
        (doc_id, f"{value:016x}", groups[doc_id])
        for doc_id, value in zip(ids, fingerprints)
    )
    assert collect_sorted_rows(simhash_duplicates(spark, sample_dir)) == expected


def test_fingerprints_match_reference_for_edge_case_texts(spark):
    texts = [
        None,
        "",
        " \n",
        "One",
        "a b\tc",
        "A  B C D",
        "a b c d e",
        "É é\xa0x y z w",
        "no " * 9,
        random_text(1, 300_000),
    ]
    actual = collect_sorted_rows(
        compute_fingerprints(table(spark, "documents", enumerate(texts)))
    )
    assert [value % 2**64 for _, value in actual] == [
        reference_simhash(text) for text in texts
    ]


@pytest.mark.parametrize(("max_distance", "trees"), [(4, 3), (4, 1), (7, 3), (0, 3)])
def test_small_shards_and_blocks_preserve_connected_components(
    spark, max_distance, trees
):
    rng = np.random.default_rng(max_distance)

    def flip_random_bits(values, num_bits):
        masks = [
            sum(1 << int(bit) for bit in rng.choice(64, num_bits, replace=False))
            for _ in values
        ]
        return values ^ np.array(masks, np.uint64)

    base = rng.integers(0, 2**64, 900, np.uint64)
    dense_cluster = flip_random_bits(np.repeat(base[:1], 900), 4)
    fingerprints = np.unique(
        np.concatenate(
            [
                base,
                flip_random_bits(base, max_distance),
                flip_random_bits(base[:300], max_distance + 1),
                dense_cluster,
            ]
        )
    )
    distinct_df = spark.createDataFrame(
        [(value,) for value in fingerprints.view(np.int64).tolist()],
        "fingerprint bigint",
    )
    edges = find_hamming_edges(
        distinct_df, max_distance, trees, shard_rows=400, block_rows=500
    ).toArrow()
    forest = SpanningForest(len(fingerprints))
    forest.link(
        *(
            np.searchsorted(fingerprints, column.to_numpy().view(np.uint64))
            for column in edges.columns
        )
    )
    expected = reference_connected_components(
        range(len(fingerprints)),
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance,
    )
    assert forest.roots.tolist() == list(expected.values())


def test_routing_assigns_one_primary_shard_with_low_replication():
    points = np.random.default_rng(0).integers(0, 2**64, 8192, np.uint64)
    tree = ShardTree.fit(points, build_tree_metrics(4, 3)[0], 32)
    routed, shards, is_primary = map(np.concatenate, zip(*tree.route(points)))
    assert sorted(routed[is_primary]) == sorted(points)
    assert len(routed) / len(points) < len(set(shards)) / 25


def test_keeps_one_document_per_duplicate_group(spark):
    text = random_text(1, 2000)
    rows = [
        (5, text),
        (3, text + " more"),
        (3, text + " more"),
        (9, text.upper()),
        (4, random_text(2, 50)),
    ]
    docs_df = with_clashing_columns(
        table(spark, "documents", [*rows, (7, None), (8, ""), (None, "x")]),
        "fingerprint",
        "kept",
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "kept") == [
        (None, "clash"),
        (3, "clash"),
        (4, "clash"),
        (7, "clash"),
    ]


def test_shared_doc_id_keeps_unique_text_and_drops_duplicate_of_earlier_document(spark):
    duplicate_text = random_text(1, 200)
    first_unique = random_text(2, 200)
    second_unique = random_text(3, 200)
    duplicate_first = [
        (2, duplicate_text, "de"),
        (2, first_unique, "fr"),
        (2, first_unique, "en"),
    ]
    duplicate_last = [
        (3, second_unique, "en"),
        (3, second_unique, "fr"),
        (3, duplicate_text, "de"),
    ]
    rows = [
        (1, duplicate_text, "en"),
        *duplicate_first,
        *duplicate_last,
        (4, duplicate_text),
        (4, duplicate_text),
        (5, None),
        (5, None),
    ]
    actual = collect_sorted_rows(
        drop_near_duplicates(table(spark, "documents", rows)), "doc_id", "text", "lang"
    )
    assert actual == [
        (1, duplicate_text, "en"),
        (2, first_unique, "en"),
        (3, second_unique, "en"),
        (5, None, None),
    ]
