"""End-to-end CLI tests that chain commands as an operator would run them."""

import csv
import shlex

import pytest

from millrace import cli
from millrace.fraud import sql as fraud_sql
from millrace.fraud.features import FeatureArtifacts
from millrace.fraud.model import FraudModel
from millrace.plans.small import create_local_dataframe
from millrace.reviews import sql as reviews_sql
from millrace.reviews.schema import ASPECTS
from tests.build import collect_sorted_rows
from tests.compare import assert_has_sql_rows, run_sql
from tests.test_traffic import ROAD_IMAGE


@pytest.fixture
def run(spark, small_data_dir, tmp_path):
    """Return a CLI runner that expands @ to the data directory and ~ to a temporary directory."""

    def run_command(command: str) -> None:
        cli.main(
            shlex.split(
                command.replace("@", small_data_dir).replace("~", str(tmp_path))
            )
        )

    return run_command


@pytest.fixture
def result(spark, run, tmp_path):
    """Return a function that runs a CLI command and reads its Parquet output."""

    def run_and_read_output(command: str):
        output_dir = tmp_path / f"output-{len(list(tmp_path.iterdir()))}"
        run(f"{command} --output {output_dir}")
        return spark.read.parquet(str(output_dir))

    return run_and_read_output


def test_every_command_and_report_supports_help(capsys):
    for area in cli.AREAS:
        subcommands = [[name] for name in cli.get_commands(area, "commands")] + [
            ["report"],
            [],
        ]
        for subcommand in subcommands:
            with pytest.raises(SystemExit, match="0"):
                cli.main([area, *subcommand, "--help"])
    assert "--per-second" in capsys.readouterr().out


def test_streaming_scores_match_backfill_for_published_exports(
    spark, run, result, database, small_data_dir, tmp_path
):
    exports_arg = "--exports @/fraud_transactions.parquet"
    scoring_args = "--model @/fraud_model.parquet --rules @/fraud_rules.parquet"
    run(f"fraud publish {exports_arg} --topic ~/topic")
    run(f"fraud score --topic ~/topic --store ~/store {scoring_args}")
    run("fraud repair-mirror --store ~/store --mirror ~/mirror --since 2020-01-01")
    run(f"fraud backfill {exports_arg} --history ~/history {scoring_args}")
    history_df = spark.read.parquet(str(tmp_path / "history"))
    mirror_df = spark.read.parquet(str(tmp_path / "mirror" / "predictions"))
    assert_has_sql_rows(history_df, small_data_dir, fraud_sql.HISTORY_PREDICTIONS)
    prediction_cols = "fraud_score", "violated_rules"
    assert collect_sorted_rows(mirror_df, *prediction_cols) == collect_sorted_rows(
        history_df, *prediction_cols
    )
    for panel, sql in (
        ("histogram", fraud_sql.SCORE_HISTOGRAM),
        ("rules", fraud_sql.TOP_RULES),
    ):
        panel_df = result(f"fraud show --store ~/store --panel {panel}")
        assert_has_sql_rows(panel_df, small_data_dir, sql)
    assert result("fraud show --store ~/store --panel transactions").count() == 30
    assert result("fraud show --store ~/store --panel alerts").count() == 10
    assert result("fraud audit --store ~/store").isEmpty()
    run("fraud export --store ~/store --tables predictions rules_log")
    exported_df = database.query(spark, "SELECT * FROM fraud_predictions")
    assert collect_sorted_rows(exported_df, *prediction_cols) == collect_sorted_rows(
        history_df, *prediction_cols
    )
    run("fraud reset --store ~/store")
    assert result("fraud show --store ~/store --panel kpis").first().n_transactions == 0


def test_fraud_store_maintenance_commands(spark, run, result, database, small_data_dir):
    topic_arg = "--topic @/fraud_messages.parquet"
    rules_arg = "--rules @/fraud_rules.parquet"
    validation_df = result(f"fraud check-rules {topic_arg} {rules_arg}")
    assert_has_sql_rows(validation_df, small_data_dir, fraud_sql.RULE_VALIDATION)
    model_arg = "--model @/fraud_model.parquet"
    run(
        f"fraud score {topic_arg} {rules_arg} {model_arg} --store ~/store --sink database"
    )
    rules_log_df = database.query(spark, "SELECT * FROM fraud_rules_log")
    assert_has_sql_rows(rules_log_df, small_data_dir, fraud_sql.RULES_LOG)
    run("fraud compact --store ~/store")
    run("fraud export-alerts --store ~/store")
    alerts_df = database.query(spark, "SELECT * FROM case_alerts")
    assert_has_sql_rows(alerts_df, small_data_dir, fraud_sql.ALERTS)
    transaction_df = result(
        f"fraud look-up --store ~/store --transaction-id '{alerts_df.first()[0]}'"
    )
    assert set(collect_sorted_rows(transaction_df, "risk_level")) == {("HIGH",)}
    purged_df = result("fraud purge --store ~/store --before 2100-01-01").filter(
        "n_after = 0"
    )
    assert collect_sorted_rows(purged_df, "table_name") == [
        ("predictions",),
        ("raw",),
        ("rules_log",),
    ]


def test_show_commands_return_streaming_results(run, result, small_data_dir):
    run("fraud drop-resends --topic @/fraud_messages.parquet --folder ~/events")
    events_df = result("fraud show-live --folder ~/events --job drop-resends")
    assert_has_sql_rows(events_df, small_data_dir, fraud_sql.DEDUPLICATED_EVENTS)
    run(
        "reviews trend --topic @/review_messages.parquet --folder ~/trend --progress ~/progress"
    )
    batches_df = result(
        "monitoring batches --recorded ~/progress --checkpoint ~/trend/checkpoint"
    )
    assert collect_sorted_rows(batches_df, "batch_id", "backlog_rows", "committed") == [
        (0, 0, True)
    ]
    trend_df = result("reviews show-trend --folder ~/trend")
    assert_has_sql_rows(trend_df, small_data_dir, reviews_sql.MINUTE_TREND)


def test_refit_uses_saved_category_codes_and_scaler(spark, run, tmp_path):
    exports_arg = "--exports @/fraud_transactions.parquet"
    run(f"fraud fit-features {exports_arg} --folder ~/fitted")
    run(
        f"fraud refit {exports_arg} --model @/fraud_model.parquet --features ~/fitted --new-model ~/m"
    )
    artifacts = FeatureArtifacts(str(tmp_path / "fitted"))
    features = {f.name: f for f in FraudModel.load(spark, str(tmp_path / "m")).features}
    for row in artifacts.codes(spark).collect():
        assert features[row.feature].categories[row.code] == row.category
    for row in artifacts.scaler(spark).collect():
        assert features[row.feature].center == row.center
        assert features[row.feature].spread == row.spread


def test_publish_fails_without_creating_topic_when_input_is_missing(run, tmp_path):
    with pytest.raises(FileNotFoundError):
        run("fraud publish --exports ~/absent --topic ~/topic")
    assert not (tmp_path / "topic").exists()


def test_reviews_pipeline_retrains_promotes_scores_and_exports(
    spark, run, result, database, tmp_path
):
    with open(tmp_path / "labels.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows(
            [("Review", "Price"), *[("giá rẻ", 1), ("giá đắt", -1)] * 10]
        )
    assert (
        result("reviews retrain --labelled ~/labels.csv --models ~/models")
        .first()
        .promoted
    )
    assert not result("reviews promote --models ~/models").first().promoted
    assert result("reviews list-models --models ~/models").first().is_active
    run("reviews publish --reviews ~/labels.csv --topic ~/topic")
    run("reviews judge --topic ~/topic --folder ~/job --models ~/models")
    totals = collect_sorted_rows(
        result("reviews show --folder ~/job --panel totals"), "sentiment", "n_results"
    )
    assert totals == [
        ("negative", 10),
        ("neutral", 20 * (len(ASPECTS) - 1)),
        ("positive", 10),
    ]
    run("reviews export --folder ~/job")
    assert database.query(spark, "SELECT * FROM review_results").count() == 20 * len(
        ASPECTS
    )


def test_traffic_pipeline_from_feed_to_dashboard(spark, run, result, tmp_path):
    schema = "camera_id string, timestamp double, video_name string, frame_id int, image binary"
    create_local_dataframe(
        spark, [("CAM", 1.0, "v", 0, ROAD_IMAGE)], schema
    ).write.parquet(str(tmp_path / "feed"))
    run("traffic publish --feeds ~/feed ~/feed ~/absent --topic ~/topic")
    run("traffic count --topic ~/topic --folder ~/job --classes bus")
    kpis = result("traffic show --folder ~/job --panel kpis").first()
    assert (kpis.n_frames, kpis.total_vehicles) == (2, 4)
    assert (
        result("monitoring checkpoints --folders ~/job/checkpoint")
        .first()
        .last_committed
        == 0
    )
    assert (
        result("monitoring audit-topics --topics ~/topic")
        .filter("n_lost > 0")
        .isEmpty()
    )


def test_traffic_pipeline_from_image_files_to_trend_and_database(
    spark, run, result, database, tmp_path
):
    video_dir = tmp_path / "CAM_7" / "morning"
    video_dir.mkdir(parents=True)
    for name in ("frame-1.pgm", "frame-12.pgm", "notes.txt"):
        (video_dir / name).write_bytes(ROAD_IMAGE)
    run(
        "traffic publish --feeds ~/CAM_7 --kind pictures --topic ~/topic --per-second 100"
    )
    run("traffic count --topic ~/topic --folder ~/job --progress ~/progress")
    batches_df = result(
        "monitoring batches --recorded ~/progress --checkpoint ~/job/checkpoint"
    )
    assert collect_sorted_rows(batches_df, "batch_id", "n_rows", "committed") == [
        (0, 2, True)
    ]
    run("traffic export --folder ~/job")
    exported_df = database.query(spark, "SELECT * FROM vehicle_counts")
    frames = collect_sorted_rows(
        exported_df, "camera_id", "video_name", "frame_id", "image_ok"
    )
    assert frames == [("CAM_7", "morning", 1, True), ("CAM_7", "morning", 12, True)]
    run("traffic trend --topic ~/topic --folder ~/trend")
    assert collect_sorted_rows(
        result("traffic show-trend --folder ~/trend").groupBy().sum("n_frames")
    ) == [(2,)]


def test_monitoring_and_gateway_commands(spark, run, result, small_data_dir, tmp_path):
    run("monitoring evaluate --samples @/metric_samples.parquet --history ~/history")
    assert spark.read.parquet(str(tmp_path / "history")).count() > 0
    run(
        "monitoring ship-logs --lines @/container_logs.parquet --folder ~/logs --pattern .*"
    )
    retention_df = result(
        "monitoring expire-logs --folder ~/logs --now 2030-01-01T00:00"
    )
    n_lines = run_sql(
        small_data_dir, "SELECT DISTINCT line_id FROM container_logs"
    ).num_rows
    assert collect_sorted_rows(retention_df.groupBy().sum("n_deleted", "n_kept")) == [
        (n_lines, 0)
    ]
    run("gateway load --records @/sms_messages.parquet --archive ~/archive")
    last_month_df = result("gateway last-months --archive ~/archive --months 1")
    assert last_month_df.select("yyyymm").distinct().count() == 1
    assert result("gateway report stage-funnel --data-dir @").count() > 0
