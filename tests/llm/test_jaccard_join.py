from __future__ import annotations

import random
import re

import pytest

from tests.llm.support import (
    run_corpus_sql,
    documents,
    generate_text,
    reference_components,
    table,
    with_conflicting_columns,
    words,
)
from tests.support import LARGE_SCALE_CONF, assert_same_rows, configured
from touchline.llm import jaccard_join, queries, queries_sql, shingles
from touchline.llm.components import connected_components
from touchline.llm.jaccard_join import drop_near_duplicates, jaccard_clusters
from touchline.llm.links import compare_in_tiles
from touchline.settings import TASK_ROWS


def brute_force_clusters(
    texts: dict[int, str | None], length: int = 5, percent: int = 80
) -> list[tuple[int, int, int, int]]:
    shingle_sets = {}
    for doc_id, text in texts.items():
        tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        shingle_sets[doc_id] = {
            tuple(tokens[i : i + length])
            for i in range(max(len(tokens) - length + 1, bool(tokens)))
        }
    neighbours = {
        a: [
            b
            for b, set_b in shingle_sets.items()
            if a != b
            and set_a
            and 100 * len(set_a & set_b) >= percent * len(set_a | set_b)
        ]
        for a, set_a in shingle_sets.items()
    }
    component_ids = reference_components(neighbours)
    return sorted(
        (
            doc_id,
            len(shingle_sets[doc_id]),
            component_ids[doc_id],
            len(neighbours[doc_id]),
        )
        for doc_id in texts
    )


def generate_mutated_texts(count: int, length: int, seed: int) -> list[str]:
    """Generate texts that each replace one word of a recent text, covering a wide range of Jaccard distances."""
    rng = random.Random(seed)
    texts = [words(length, seed)]
    for replacement in words(count - 1, seed + 1000):
        mutated = list(rng.choice(texts[-3:]))
        mutated[rng.randrange(length)] = replacement
        texts.append(mutated)
    return [" ".join(text) for text in texts]


def test_jaccard_join_matches_reference_sql(spark, medium_dir):
    assert_same_rows(
        queries.jaccard_join(spark, medium_dir),
        run_corpus_sql(queries_sql.JACCARD_CLUSTERS, medium_dir),
    )


def test_finds_all_links_with_multilevel_regions_small_blocks_and_frequent_shingles(
    spark, monkeypatch
):
    footer = generate_text(12, 99)
    texts = [
        *generate_mutated_texts(260, 70, 1),
        *generate_mutated_texts(40, 40, 2),
        *(generate_text(30, seed) for seed in range(100, 120)),
    ]
    texts = [f"{text} {footer}" for text in texts + texts[:1] * 150]
    random.Random(0).shuffle(texts)
    split_calls = []
    original_split = jaccard_join._divided
    monkeypatch.setattr(
        jaccard_join,
        "_divided",
        lambda *args: split_calls.append(1) or original_split(*args),
    )
    small_block_conf = {
        jaccard_join.BLOCK_DOCUMENTS.key: "40",
        shingles.BUCKET_BYTES.key: "4000",
    }
    with configured(spark, LARGE_SCALE_CONF | small_block_conf):
        clusters_df = jaccard_clusters(
            documents(spark, enumerate(texts)).repartition(3), pivots=5, leaf_size=30
        )
    assert sorted(clusters_df.collect()) == brute_force_clusters(dict(enumerate(texts)))
    assert len(split_calls) > 1


def test_large_near_duplicate_group_is_linked_without_pairwise_comparison(
    spark, monkeypatch
):
    def fail_if_called(*_, **__):
        raise AssertionError("a tile was compared")

    monkeypatch.setattr(jaccard_join, "_linked", fail_if_called)
    docs_df = spark.range(20_000).selectExpr(
        "id AS doc_id", f"concat('{generate_text(40, 0)} ', id div 2) AS text"
    )
    assert jaccard_clusters(docs_df).groupBy(
        "component_id", "n_links"
    ).count().collect() == [(0, 19_999, 20_000)]


def test_revision_chain_join_is_exact_and_scales_linearly(spark, monkeypatch):
    def spy_compare_in_tiles(members_df, compare):
        block_counts.append(members_df.selectExpr("sum(blocks)").first()[0])
        return compare_in_tiles(members_df, compare)

    source_words, block_counts = words(3100, 4), []
    monkeypatch.setattr(jaccard_join, "compare_in_tiles", spy_compare_in_tiles)
    for num_revisions, conf in ((500, LARGE_SCALE_CONF), (1000, {})):
        texts = [
            " ".join(source_words[3 * revision :][:60])
            for revision in range(num_revisions)
        ]
        texts += [*texts[:50:7], *(f"{texts[400]} {word}" for word in words(40, 5))]
        random.Random(0).shuffle(texts)
        with configured(spark, conf | {jaccard_join.BLOCK_DOCUMENTS.key: "16"}):
            clusters_df = jaccard_clusters(documents(spark, enumerate(texts)), pivots=2)
        assert sorted(clusters_df.collect()) == brute_force_clusters(
            dict(enumerate(texts))
        )
    assert block_counts[1] < 2.2 * block_counts[0]


def test_custom_shingle_length_and_threshold(spark):
    texts = dict(enumerate(generate_mutated_texts(150, 12, 3)))
    clusters_df = jaccard_clusters(
        documents(spark, texts.items()), shingle_words=2, percent=55
    )
    assert sorted(clusters_df.collect()) == brute_force_clusters(texts, 2, 55)


def test_edge_case_rows(spark):
    nine_words = words(9, 1)
    long_doc_words = words(150_000, 2)
    texts = {
        -5: None,
        1: "",
        2: " \t\r\n",
        3: "",
        4: "Two words",
        5: "two\x0bWORDS ",
        6: "two words more",
        7: "É",
        8: "é",
        9: "two words",
        10: " ".join(nine_words),
        11: " ".join(nine_words[:8]),
        12: " ".join(nine_words[:7]),
        13: " ".join(long_doc_words),
        2**62: " ".join(long_doc_words[20_000:]),
        15: "la " * 40,
        16: "la " * 5,
        17: "la " * 4,
    }
    docs_df = with_conflicting_columns(
        documents(
            spark, [*texts.items(), (4, "Two words"), (6, None), (None, "two words")]
        ),
        "n_links",
    )
    actual = sorted(jaccard_clusters(docs_df).collect())
    assert actual == brute_force_clusters(texts)
    assert {
        row.doc_id: row.component_id for row in actual if row.doc_id != row.component_id
    } == {
        5: 4,
        11: 10,
        16: 15,
        2**62: 13,
    }
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row.doc_id or 0 for row in deduplicated_df.collect()) == sorted(
        {0, *texts} - {5, 11, 16, 2**62}
    )


def test_empty_input_and_invalid_threshold(spark):
    assert jaccard_clusters(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="percent"):
        jaccard_clusters(documents(spark, []), percent=0)


def test_connected_components_of_path_and_star_graphs(spark):
    chain = random.Random(0).sample(range(1000, 1300), 300)
    edges = [*zip(chain, chain[1:]), *((500, leaf) for leaf in range(7, 200)), (3, 3)]
    with configured(spark, {TASK_ROWS.key: "20"}):
        component_ids = dict(
            connected_components(table(spark, edges, "a long, b long")).collect()
        )
    assert component_ids == dict.fromkeys(chain, 1000) | dict.fromkeys(
        [500, *range(7, 200)], 7
    ) | {3: 3}
