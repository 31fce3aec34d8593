import corpus_pipeline
from millrace.llm import queries
from millrace.llm.schema import BENCHMARK, DOCUMENTS, LABELS
from millrace.plans.lineage import materialize
from tests.build import collect_sorted_rows, write_dataset
from tests.llm.test_near_dedup import brute_force_near_dedup
from tests.llm.test_token_output import compute_expected_audit


def ids(df) -> set[int]:
    return {doc_id for (doc_id,) in collect_sorted_rows(df, "doc_id")}


def test_each_stage_processes_previous_stage_output(spark, data_dir):
    outputs = [DOCUMENTS.read(spark, data_dir)]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(materialize(stage(spark, outputs[-1], data_dir)))
    raw_df, non_toxic_df, deduplicated_df, decontaminated_df, mixed_df, audit_df = (
        outputs
    )
    assert all(output.dtypes == raw_df.dtypes for output in outputs[:-1])
    assert (
        ids(raw_df)
        > ids(non_toxic_df)
        > ids(deduplicated_df)
        > ids(decontaminated_df)
        > ids(mixed_df)
    )

    assert ids(non_toxic_df) == ids(
        queries.toxicity_scores(spark, data_dir).filter("predicted = 0")
    )
    assert ids(deduplicated_df) == {
        row[2]
        for row in brute_force_near_dedup(
            collect_sorted_rows(non_toxic_df, "doc_id", "text")
        )
    }
    contaminated_ids = ids(
        queries.decontamination(spark, data_dir).filter("contaminated")
    )
    assert ids(decontaminated_df) == ids(deduplicated_df) - contaminated_ids
    assert mixed_df.count() > len(ids(mixed_df))
    assert collect_sorted_rows(audit_df) == compute_expected_audit(
        collect_sorted_rows(mixed_df, "doc_id", "text")
    )


def test_edge_case_rows_are_tokenized_with_empty_labels_and_benchmark(spark, tmp_path):
    rows = [
        {"doc_id": 1},
        {"doc_id": 2, "text": "two words"},
        {"doc_id": 3, "text": "Two words"},
    ]
    for dataset, dataset_rows in ((DOCUMENTS, rows), (LABELS, []), (BENCHMARK, [])):
        write_dataset(tmp_path, dataset, dataset_rows)
    audit_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "tokens"))
    assert collect_sorted_rows(audit_df) == compute_expected_audit(
        [(1, None), (2, "two words")]
    )
    assert list((tmp_path / "tokens").glob("*.arrow"))
