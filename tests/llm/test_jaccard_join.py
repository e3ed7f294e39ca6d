from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import pytest

from tendermart.llm import jaccard_join, queries, statements
from tendermart.llm.jaccard_join import JaccardJoin, drop_near_duplicates
from tests.llm.samples import run_duckdb_query, table, collect_row_counts


def shingles(text: str | None, size: int = 5) -> frozenset:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(words) - size + 1, bool(words)))
    return frozenset(tuple(words[i : i + size]) for i in starts)


def brute_force_links(shingle_sets: dict, threshold_pct: int) -> dict:
    pairs = (
        (a, b, shingle_sets[a] & shingle_sets[b], shingle_sets[a] | shingle_sets[b])
        for a, b in combinations(sorted(shingle_sets), 2)
    )
    return {
        (a, b): len(i) / len(u)
        for a, b, i, u in pairs
        if i and 100 * len(i) >= threshold_pct * len(u)
    }


def brute_force_components(
    rows: list, shingle_size: int = 5, threshold_pct: int = 80
) -> Counter:
    shingle_sets = {doc_id: shingles(text, shingle_size) for doc_id, text in rows}
    components = {doc_id: {doc_id} for doc_id in shingle_sets}
    for a, b in brute_force_links(shingle_sets, threshold_pct):
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return Counter(
        (doc_id, len(shingle_sets[doc_id]), min(components[doc_id]))
        for doc_id, _ in rows
    )


def generate_near_duplicates(seed: int, num_docs: int, vocab_size: int) -> list:
    """Generate texts by slightly editing earlier ones, so many pairs lie near the threshold."""
    rng = random.Random(seed)
    texts = [
        [rng.randrange(vocab_size) for _ in range(length)]
        for length in (3, 8, 20, 60, 150)
    ]
    while len(texts) < num_docs:
        words = list(rng.choice(texts))
        for _ in range(rng.randint(0, 2)):
            position = rng.randint(0, len(words))
            words[position : position + rng.randint(0, 2)] = rng.choices(
                range(vocab_size), k=rng.randint(0, 2)
            )
        texts.append(words)
    rng.shuffle(texts)
    return [
        (i, " ".join(f"w{word}" for word in words)) for i, words in enumerate(texts)
    ]


def make_numbered_words(start: int, stop: int) -> str:
    return " ".join(f"w{i}" for i in range(start, stop))


@pytest.mark.parametrize(
    ("size", "percent", "vocabulary"), [(5, 80, 1_000), (1, 65, 60)]
)
def test_links_and_components_match_brute_force(
    spark, monkeypatch, size, percent, vocabulary
):
    monkeypatch.setattr(jaccard_join, "_POSTINGS_PER_LANE", 10)
    monkeypatch.setattr(jaccard_join, "_SHINGLES_PER_BUCKET", 1_000)
    rows = generate_near_duplicates(size, 300, vocabulary)
    join = JaccardJoin(table(spark, rows), threshold=percent / 100, shingle_words=size)
    assert collect_row_counts(join.components()) == brute_force_components(
        rows, size, percent
    )

    min_id_by_shingles = {
        shingles(text, size): doc_id for doc_id, text in reversed(rows)
    }
    expected = brute_force_links(
        {doc_id: shingle_set for shingle_set, doc_id in min_id_by_shingles.items()},
        percent,
    )
    assert collect_row_counts(join.links()) == Counter(
        (*pair, jaccard) for pair, jaccard in expected.items()
    )
    class_ids = {
        row.doc_id: row.class_id
        for row in join.members().filter("n_shingles > 0").collect()
    }
    assert class_ids == {
        doc_id: min_id_by_shingles[shingles(text, size)]
        for doc_id, text in rows
        if text
    }


def test_handles_edge_cases_and_threshold_boundary(spark, no_broadcast):
    rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, " \t\r\n"),
        (5, "Two  words"),
        (6, "two\nWORDS"),
        (6, "two\nWORDS"),
        (7, "words two"),
        (8, "É a"),
        (9, "é a"),
        (10, "no break"),
        (11, "no break"),
        (12, make_numbered_words(0, 8)),
        (13, make_numbered_words(0, 9)),
        (14, make_numbered_words(100, 183)),
        (15, make_numbered_words(100, 204)),
        (16, make_numbered_words(1_000, 61_000)),
        (17, make_numbered_words(7_000, 67_000)),
        (18, "same " * 1_000_000),
    ]
    actual = collect_row_counts(JaccardJoin(table(spark, rows)).components())
    assert actual == brute_force_components(rows)
    assert {(13, 5, 12), (15, 100, 15), (17, 59_996, 16), (2, 0, 2)} <= set(actual)


def test_links_large_near_duplicate_cluster_without_all_pairs_comparison(
    spark, monkeypatch
):
    words = make_numbered_words(0, 120).split()
    rows = [
        (i, " ".join([*words[: i % 120], f"x{i}", *words[i % 120 + 1 :]]))
        for i in range(1_500)
    ]
    candidate_counts = []
    original_verified = JaccardJoin._verified

    def verified_spy(join, candidates_df):
        candidate_counts.append(candidates_df.count())
        return original_verified(join, candidates_df)

    monkeypatch.setattr(JaccardJoin, "_verified", verified_spy)
    components_df = JaccardJoin(table(spark, rows)).components()
    assert {row.component_id for row in components_df.collect()} == {0}
    assert sum(candidate_counts) < 3 * len(rows)


def test_deduplication_keeps_one_document_per_component_and_preserves_columns(spark):
    text = make_numbered_words(0, 50)
    rows = [
        (3, text),
        (3, text),
        (4, text + " more"),
        (None, text),
        (5, None),
        (6, None),
        (7, "own"),
    ]
    docs_df = table(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [3, 5, 6, 7]


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_duckdb_query(
        statements.NEAR_DUPLICATE_COMPONENTS_SQL, sample_dir, "documents"
    )
    assert (
        collect_row_counts(queries.near_duplicate_components(spark, sample_dir))
        == expected
    )
