"""Compare operators with brute-force results on skewed data where one key has a third of the rows."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from millrace.operators import groups, matching, ranking
from millrace.operators.components import connected_components
from millrace.operators.joins import salted_join
from millrace.operators.totals import RunningTotals
from millrace.plans.lineage import IterationCheckpointer
from millrace.plans.small import create_local_dataframe
from millrace.sources import files
from tests.build import at, get_parquet_mtimes, collect_sorted_rows


@pytest.fixture(scope="module")
def skewed() -> list[tuple]:
    rng = random.Random(1)
    keys = (
        ["hot"] * 300 + [None] * 60 + ["warm"] * 80 + [f"k{n % 90}" for n in range(460)]
    )
    return [(key, row_id, rng.randrange(40)) for row_id, key in enumerate(keys)]


def group_by_key(rows: list[tuple]) -> dict:
    grouped = defaultdict(list)
    for key, *values in rows:
        grouped[key].append(tuple(values))
    return grouped


@pytest.mark.parametrize("max_heavy", [1, 10])
def test_group_aggregates_are_exact_regardless_of_skew(
    spark, skewed, monkeypatch, max_heavy
):
    monkeypatch.setattr(groups, "MAX_HEAVY_GROUPS", max_heavy)
    df = create_local_dataframe(spark, skewed, "key string, no int, value int")
    aggregates = {"least": (F.min, "no"), "total": (F.sum, "value")}
    result_df = groups.with_group_aggregates(
        df, ["key"], "no", aggregates, heavy_rows=50
    )
    rows_by_key = group_by_key(skewed)
    assert collect_sorted_rows(result_df, "no", "least", "total") == [
        (row_id, rows_by_key[key][0][0], sum(value for _, value in rows_by_key[key]))
        for key, row_id, _ in skewed
    ]


def test_hot_key_is_distributed_across_partitions(spark, skewed, uncoalesced):
    df = create_local_dataframe(spark, skewed, "key string, no int, value int")
    result_df = groups.with_group_aggregates(
        df, ["key"], "no", {"n": (F.count, "no")}, heavy_rows=100
    )
    assignments = result_df.select(
        "key", "n", F.spark_partition_id().alias("task")
    ).collect()
    assert len({row.task for row in assignments if row.key == "hot"}) == 8


def test_row_index_is_contiguous_across_range_partitions(spark, skewed, uncoalesced):
    df = create_local_dataframe(spark, skewed, "key string, no int, value int")
    result_df = ranking.with_row_index(df, ["key"], [F.desc("value"), "no"], "place")
    expected = {
        row_id: index
        for group_rows in group_by_key(skewed).values()
        for index, (row_id, _) in enumerate(
            sorted(group_rows, key=lambda row: (-row[1], row[0]))
        )
    }
    assert dict(collect_sorted_rows(result_df, "no", "place")) == expected


@pytest.mark.parametrize("fraction", [0.0, 0.5, 0.95, 1.0])
def test_exact_quantiles(spark, skewed, uncoalesced, fraction):
    df = create_local_dataframe(spark, skewed, "key string, no int, value int")
    counts_df = df.groupBy("key", "value").count()
    cumulative_df = ranking.with_running_total(
        counts_df, ["key"], ["value"], F.col("count")
    )
    result_df = cumulative_df.groupBy("key").agg(
        ranking.exact_quantile("value", "count", fraction)
    )
    expected = {
        k: np.quantile([v for _, v in rows], fraction)
        for k, rows in group_by_key(skewed).items()
    }
    assert dict(collect_sorted_rows(result_df)) == pytest.approx(expected)


@pytest.mark.parametrize("n", [2, 5, 50])
def test_latest_expands_lookback_until_enough_rows_are_found(spark, n):
    times = [at(hours=-(3**i)) for i in range(10)]
    df = create_local_dataframe(spark, [*enumerate(times)] * 3, "no int, at timestamp")
    result_df = ranking.latest(
        df, "at", n, lambda recent_df: recent_df.filter("no != 1").distinct(), ["no"]
    )
    expected_ids = [i for i in range(10) if i != 1][:n]
    assert collect_sorted_rows(result_df, "rank", "no") == list(
        enumerate(expected_ids, start=1)
    )


@pytest.mark.parametrize("seed", [0, 1])
def test_connected_components_on_chain_star_and_random_graphs(spark, uncoalesced, seed):
    rng = random.Random(seed)
    chain = list(range(300))
    if seed:
        rng.shuffle(chain)
    edges = [*zip(chain, chain[1:]), *((700, n) for n in range(400, 800)), (900, 900)]
    edges += [
        (rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(250)
    ]
    roots = {node: node for edge in edges for node in edge}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    result_df = connected_components(
        create_local_dataframe(spark, edges * 2, "a int, b int")
    )
    assert collect_sorted_rows(result_df) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


def test_checkpoint_is_deleted_only_after_next_is_written(spark):
    checkpointer = IterationCheckpointer(spark)
    first_df = checkpointer.advance(spark.range(3))
    first_files = first_df.inputFiles()
    with pytest.raises(Exception, match="step failed"):
        checkpointer.advance(first_df.filter(F.raise_error("step failed").isNull()))
    second_df = checkpointer.advance(first_df.selectExpr("id + 1 AS id"))
    assert collect_sorted_rows(second_df) == [(1,), (2,), (3,)]
    assert first_files and not any(files.exists(spark, path) for path in first_files)


def test_running_totals_are_idempotent_and_rewrite_only_on_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("millrace.operators.totals.LOADS_PER_FOLD", 3)
    totals = RunningTotals(
        str(tmp_path), {"key": "string"}, {"n": "bigint"}, {"top": "int"}
    )
    batches = {"may": [("a", 1, 5), ("b", 2, 1)], "june": [("a", 10, 3)], "july": []}
    batches["august"] = [("c", 1, 1)]

    def add_batches(*names: str) -> dict:
        for name in names:
            totals.add(
                name,
                create_local_dataframe(
                    spark, batches[name], "key string, n bigint, top int"
                ),
            )
        return get_parquet_mtimes(tmp_path)

    assert add_batches("june").items() < add_batches("may", "june", "july").items()
    add_batches("august", "may")
    expected = [("a", 11, 5), ("b", 2, 1), ("c", 1, 1)]
    assert collect_sorted_rows(totals.read(spark)) == collect_sorted_rows(
        totals.table.read(spark), "key", "n", "top"
    )
    assert collect_sorted_rows(totals.read(spark)) == expected


def test_salted_join_matches_plain_join_and_distributes_hot_key(spark, uncoalesced):
    df = spark.range(3000).selectExpr(
        "id", "IF(id % 3 = 0, 7, nullif(id % 50, 1)) AS key"
    )
    lookup_df = (
        spark.range(80).selectExpr("id % 40 AS key", "id AS value").hint("merge")
    )
    for how in ("inner", "left"):
        joined_df = salted_join(df, lookup_df, "key", "id", how, rows_per_salt=100)
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(
            df.join(lookup_df, "key", how)
        )
    assignments = collect_sorted_rows(joined_df.select("key", F.spark_partition_id()))
    assert len({partition_id for key, partition_id in assignments if key == 7}) > 3


@pytest.mark.parametrize("most_blocks, most_others", [(2**20, 0.01), (80, 0.35)])
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch, most_blocks, most_others
):
    monkeypatch.setattr(matching, "MAX_FILTER_BLOCKS", most_blocks)
    df = spark.range(210_000).selectExpr("id", "nullif(id, 0) AS key")
    keys_df = df.filter("id < 10000")
    filtered_df = matching.bloom_filter_by_keys(df, keys_df, ["key"], 10_000)
    assert filtered_df.filter("id < 10000").count() == 10_000
    assert 0 < filtered_df.filter("id >= 10000").count() < most_others * 200_000
    for n_keys in (10_000, matching.MAX_BROADCAST_KEYS + 1, 10**12):
        assert matching.filter_by_keys(df, keys_df, ["key"], n_keys).count() == 10_000
