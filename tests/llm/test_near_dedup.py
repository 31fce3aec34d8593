import random
import re
from itertools import combinations

import numpy as np
import pytest

from millrace.llm import near_dedup, queries
from millrace.llm.minhash import HASH_TYPE, SimilarityConfig
from millrace.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from millrace.llm.schema import DOCUMENTS
from tests.build import collect_sorted_rows
from tests.llm.corpus import documents, generate_text, words


def shingles(text: str | None) -> set[tuple]:
    tokens = re.findall(
        "[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    return (
        {tuple(tokens[n : n + 5]) for n in range(max(len(tokens) - 4, 1))}
        if tokens
        else set()
    )


def brute_force_near_dedup(rows: list[tuple]) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text) for doc_id, text in rows}
    components = {doc_id: {doc_id} for doc_id in shingle_sets}
    for left_id, right_id in combinations(shingle_sets, 2):
        overlap = len(shingle_sets[left_id] & shingle_sets[right_id])
        if overlap and 100 * overlap >= 75 * len(
            shingle_sets[left_id] | shingle_sets[right_id]
        ):
            merged = components[left_id] | components[right_id]
            components.update(dict.fromkeys(merged, merged))
    return sorted(
        (n, len(shingle_sets[n]), min(components[n]), n == min(components[n]))
        for n in shingle_sets
    )


def generate_text_variants(
    rng: random.Random, n_variants: int, max_edits: int
) -> list[str]:
    """Generate variants of one text with similarities above and below the threshold."""
    base_words, variants = words(rng, 120), []
    for _ in range(n_variants):
        variant = list(base_words)
        for position in rng.sample(range(120), rng.randint(1, max_edits)):
            variant[position] = generate_text(rng, 1)
        variants.append(" ".join(variant))
    return variants


@pytest.mark.parametrize("block_shingles", [2_000, 200_000])
def test_clusters_chains_and_edge_cases_match_brute_force(spark, block_shingles):
    rng = random.Random(block_shingles)
    chain_words = words(rng, 600)
    boundary_words = words(rng, 105)
    long_text = generate_text(rng, 30_000)
    texts = [
        *generate_text_variants(rng, 150, 6),
        *generate_text_variants(rng, 40, 12),
        *generate_text_variants(rng, 6, 4),
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 500, 12)]
    texts += [" ".join(boundary_words[:n]) for n in (104, 79, 60)]
    texts += [
        None,
        "",
        " \n",
        "Two words",
        "two\tWORDS",
        "É",
        "é",
        long_text,
        long_text + " end",
    ]
    texts += [
        "a a a a a a a",
        "a a a a a",
        "a a a a",
        *["one text copied many times over"] * 90,
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts, start=-20))
    result_df = find_near_duplicates(
        documents(spark, rows), block_shingles=block_shingles
    )
    assert collect_sorted_rows(result_df) == brute_force_near_dedup(rows)


def test_texts_sharing_only_a_passage_are_pruned_from_skewed_buckets(
    spark, monkeypatch
):
    rng = random.Random(4)
    tile_inputs = []
    original_tiles = near_dedup._tiles
    passage = generate_text(rng, 60)
    texts = [f"{passage} {generate_text(rng, n)}" for n in [*[30] * 400, *range(5, 20)]]
    rows = list(enumerate([*texts, texts[0] + " again"]))
    monkeypatch.setattr(near_dedup, "CROWDED_BLOCKS", 4)
    monkeypatch.setattr(
        near_dedup,
        "_tiles",
        lambda *args: tile_inputs.append(args[0]) or original_tiles(*args),
    )
    assert collect_sorted_rows(
        find_near_duplicates(documents(spark, rows), block_shingles=500)
    ) == brute_force_near_dedup(rows)
    assert tile_inputs[-1].filter("node < 400").count() < 400


def test_query_matches_brute_force(spark, data_dir):
    rows = collect_sorted_rows(DOCUMENTS.read(spark, data_dir), "doc_id", "text")
    assert collect_sorted_rows(
        queries.near_dedup(spark, data_dir)
    ) == brute_force_near_dedup(rows)


def test_handles_null_and_duplicate_ids(spark):
    text_a, text_b = (generate_text(random.Random(seed), 50) for seed in range(2))
    rows = [
        (1, text_a),
        (2, text_a + " x"),
        (2, text_a + " x"),
        (2, text_b),
        (3, text_b + " x"),
        (None, text_a),
    ]
    result_df = find_near_duplicates(documents(spark, rows))
    expected = [(None, None, True), (1, 1, True), *[(2, 1, False)] * 3, (3, 1, False)]
    assert collect_sorted_rows(result_df, "doc_id", "component_id", "kept") == expected


def test_keeps_one_copy_of_duplicate_rows(spark):
    text_a, text_b = (generate_text(random.Random(seed), 50) for seed in range(2))
    rows = [
        (1, text_a),
        (1, text_a),
        (1, text_b),
        (2, text_a + " x"),
        (3, None),
        (3, None),
        (None, "x"),
    ]
    corpus_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(corpus_df)
    assert deduplicated_df.columns == corpus_df.columns
    expected = [(None, "x"), *sorted([(1, text_a), (1, text_b)]), (3, None)]
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == expected


def test_empty_input_preserves_columns(spark):
    deduplicated_df = drop_near_duplicates(documents(spark, []))
    assert (
        deduplicated_df.isEmpty()
        and deduplicated_df.columns == documents(spark, []).columns
    )


def test_sequential_test_keeps_pairs_at_threshold_and_prunes_dissimilar_pairs():
    config = SimilarityConfig()
    rng = random.Random(3)
    match_rates = []
    for _ in range(300):
        tokens = words(rng, 104)
        sketches = [config.sketch(" ".join(tokens[:n]).encode()) for n in (104, 79, 44)]
        signatures = np.array(
            [np.frombuffer(sketch[2], HASH_TYPE) for sketch in sketches]
        )
        assert config.survivors(signatures, 0, np.array([1, 2]), band=0).tolist() == [1]
        assert not len(config.survivors(signatures, 0, np.array([1]), config.bands))
        match_rates.append(np.mean(signatures[0] == signatures[1]))
    # The posterior assumes independent hashes, each matching with probability equal to the Jaccard similarity.
    assert np.mean(match_rates) == pytest.approx(0.75, abs=0.005)
    assert np.std(match_rates) == pytest.approx((0.75 * 0.25 / 240) ** 0.5, rel=0.15)


def test_minimum_match_count_agrees_with_posterior():
    min_matches = SimilarityConfig(miss_probability=1e-3).least_matches(40)
    grid = np.linspace(0, 1, 100_001)

    def compute_posterior(matches: int) -> float:
        density = grid**matches * (1 - grid) ** (40 - matches)
        return density[grid >= 0.75].sum() / density.sum()

    assert compute_posterior(min_matches - 1) < 1e-3 <= compute_posterior(min_matches)


def test_lower_threshold_uses_fewer_hashes_per_band():
    assert SimilarityConfig.of_at_least(75) == SimilarityConfig()
    assert [
        SimilarityConfig.of_at_least(percent).band_hashes for percent in (50, 90)
    ] == [2, 8]
