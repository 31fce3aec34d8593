from millrace.llm import joins
from millrace.llm.sampling import bounded_sample
from millrace.llm.tasks import map_groups
from tests.build import collect_sorted_rows
from tests.llm.corpus import documents


def test_excludes_rejected_ids_with_and_without_broadcast(spark, monkeypatch):
    corpus_df = documents(spark, [(1, "a"), (2, "b"), (2, "c"), (None, "d")])
    for limit in (0, 10):
        monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", limit)
        filtered_df = joins.exclude_documents(
            corpus_df, corpus_df.filter("text IN ('b', 'd')")
        )
        assert filtered_df.columns == corpus_df.columns and collect_sorted_rows(
            filtered_df, "text"
        ) == [("a",)]


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    samples = [
        collect_sorted_rows(bounded_sample(spark.range(0, 5000, 1, n), "id", 100))
        for n in (1, 7)
    ]
    assert samples[0] == samples[1] and len(samples[0]) == 100
    assert bounded_sample(spark.range(50), "id", 100).count() == 50


def test_map_groups_handles_groups_spanning_arrow_batches(spark):
    def summarize_group(rows):
        ids = [row_id for (row_id,) in rows]
        yield len(ids), ids == sorted(ids)

    input_df = spark.range(30_000).selectExpr("id", "nullif(id % 2, 0) AS key")
    result_df = map_groups(
        input_df, ["key"], ["id"], summarize_group, "n int, in_order boolean"
    )
    assert collect_sorted_rows(result_df) == [(None, 15_000, True), (1, 15_000, True)]
