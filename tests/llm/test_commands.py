import pytest

from millrace import cli
from tests.compare import run_sql


def test_every_command_supports_help(capsys):
    for name in cli.get_commands("llm", "commands"):
        with pytest.raises(SystemExit, match="0"):
            cli.main([name, "--help"], cli.build_area_parser("llm"))
    assert "--max-epochs" in capsys.readouterr().out


@pytest.mark.parametrize(
    "line, expected",
    [
        (
            "drop-copies --documents @/documents.parquet",
            "SELECT DISTINCT text FROM documents",
        ),
        (
            "format-chats --messages @/conversations.parquet",
            "SELECT DISTINCT conv_id FROM conversations",
        ),
    ],
)
def test_command_writes_expected_row_count(
    spark, small_data_dir, tmp_path, line, expected
):
    output = str(tmp_path / "output")
    cli.main(
        [*line.replace("@", small_data_dir).split(), "--output", output],
        cli.build_area_parser("llm"),
    )
    assert (
        spark.read.parquet(output).count() == run_sql(small_data_dir, expected).num_rows
    )
