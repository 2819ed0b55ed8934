import itertools
import random

import numpy as np
import pytest

from millwright.llm.components import connected_components
from millwright.llm.group_links import build_group_edges
from millwright.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from millwright.llm.set_sketch import estimate_pairwise_jaccard, sketch_sets
from millwright.llm.workspace import workspace
from tests.comparing import as_tuples, assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
)


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def find_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force(rows, width):
    shingle_sets = [(doc_id, shingles(text, width)) for doc_id, text in rows]
    edges = [
        (left_id, right_id)
        for (left_id, left_set), (right_id, right_set) in itertools.combinations(
            shingle_sets, 2
        )
        if None not in (left_id, right_id)
        and left_set
        and 100 * len(left_set & right_set) >= 80 * len(left_set | right_set)
    ]
    component_ids = find_components([doc_id for doc_id, _ in rows], edges)
    return [
        (
            doc_id,
            len(shingle_set),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id, shingle_set in shingle_sets
    ]


def corpus():
    base_text = generate_text(0, 150)
    numbered_words = [f"w{i}" for i in range(300)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "two WORDS",
        *[generate_text(seed, 80) for seed in range(1, 20)],
    ]
    texts += [replace_random_words(base_text, seed, seed % 13) for seed in range(120)]
    texts += [
        " ".join(numbered_words[start : start + 100]) for start in range(0, 200, 8)
    ]
    texts += [
        "a b c d e f",
        "a b c d e",
        "p q r s t",
        "p q r s",
        generate_text(99, 40_000),
        replace_random_words(generate_text(99, 40_000), 1, 500),
    ]
    random.Random(0).shuffle(texts)
    return [
        *enumerate(texts, -5),
        (None, base_text),
        (7, "a second text of one id"),
        (900, "A second text of one id"),
    ]


def test_near_duplicates_match_brute_force(spark):
    assert_same_rows(
        find_near_duplicates(documents(spark, corpus())), brute_force(corpus(), 5)
    )


def test_near_duplicates_match_brute_force_when_groups_are_split_into_blocks(
    spark_at_scale,
):
    result_df = find_near_duplicates(
        documents(spark_at_scale, corpus()),
        SimilarityConfig(shingle_words=2, block_rows=16),
    )
    assert_same_rows(result_df, brute_force(corpus(), 2))


def test_keeps_one_document_per_group_and_preserves_columns(spark):
    text = generate_text(1, 200)
    docs_df = documents(
        spark,
        [
            (3, text),
            (3, text),
            (4, replace_random_words(text, 1, 1)),
            (5, None),
            (6, None),
            (None, text),
        ],
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(
        deduped_df.select("doc_id", "row"),
        [(3, "row"), (5, "row"), (6, "row"), (None, "row")],
    )


def test_connected_components_of_path_and_star_graphs_across_partitions(spark_at_scale):
    spark = spark_at_scale.newSession()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    path = random.Random(0).sample(range(500), 500)
    edges = [*itertools.pairwise(path), *[(5000, leaf) for leaf in range(1000, 1500)]]
    edges_df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], "node long, parent long"
    )
    with workspace(spark) as ws:
        assert dict(as_tuples(connected_components(ws, edges_df))) == find_components(
            itertools.chain(*edges), edges
        )


def test_large_group_is_connected_with_bounded_tiles_and_few_edges(spark):
    def build_match_all_comparator(payloads):
        def build_adjacency_matrix(start, end):
            assert end - start < 200
            return np.ones((end - start, end - start), bool)

        return build_adjacency_matrix

    members_df = spark.range(3000).selectExpr(
        "0L AS group", "id AS node", "'' AS payload"
    )
    with workspace(spark) as ws:
        edges = as_tuples(
            build_group_edges(
                ws, members_df, build_match_all_comparator, block_rows=100
            )
        )
    assert len(edges) < 4000
    assert set(find_components(range(3000), edges).values()) == {0}


def test_sketches_merge_and_estimate_similarity():
    elements = np.random.default_rng(0).integers(0, 2**64, 3000, dtype=np.uint64)
    sets = [elements[:2000], elements[500:], elements, elements[:1], elements[:0]]
    sizes = np.array([len(subset) for subset in sets])
    sketches = sketch_sets(
        np.concatenate(sets), np.repeat(np.arange(5), sizes), 5, 2048
    )
    assert np.array_equal(np.maximum(sketches[0], sketches[1]), sketches[2])
    assert sketches[3].all() and not sketches[4].any()
    assert estimate_pairwise_jaccard(sketches[:4], sizes[:4])[0] == pytest.approx(
        [1, 1 / 2, 2 / 3, 0], abs=0.04
    )
