"""Tests for chat formatting. All conversations in this file are synthetic."""

import hashlib
import random

import pytest

from millrace.llm.chat import audit_conversations, format_conversations, format_log
from millrace.llm.chat_template import ChatTemplate
from millrace.plans.small import create_local_dataframe
from tests.build import collect_sorted_rows
from tests.llm.corpus import uses_python_udf, with_clashing_columns

TEXT_FRAGMENTS = ["<s>", "</s>", "<|says|>", "[INST]", "[/INST]", "<", "[", "\\", "/s>"]
TEXT_FRAGMENTS += ["\n", "😀", "\ufeff"]


def make_message_tree_df(spark, rows):
    id_columns = "conv_id long, message_id long, parent_id long"
    schema = f"{id_columns}, role string, text string, score double"
    return with_clashing_columns(create_local_dataframe(spark, rows, schema))


def log(spark, rows):
    schema = "conv_id long, turn long, role string, text string"
    return with_clashing_columns(create_local_dataframe(spark, rows, schema))


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("small_tree", [10, 1000])
def test_top_branches_of_random_trees_match_brute_force(spark, monkeypatch, small_tree):
    monkeypatch.setattr("millrace.llm.chat.SMALL_TREE", small_tree)
    rng, rows, expected = random.Random(9), [], []
    for conv_id in range(12):
        parents = [None, *(rng.randint(max(n - 4, 0), n) for n in range(5 * conv_id))]
        scores, paths = [rng.randint(0, 5) for _ in parents], []
        for n, parent in enumerate(parents):
            rows.append((conv_id, n, parent, "user", f"m{n}", float(scores[n])))
            paths.append([n] if parent is None else [*paths[parent], n])
        leaf_paths = [path for path in paths if path[-1] not in parents]
        leaf_paths.sort(
            key=lambda p: (-sum(scores[n] for n in p) / len(p), -len(p), p[-1])
        )
        for branch, path in enumerate(leaf_paths[:3], start=1):
            expected.append(
                (conv_id, branch, "".join(f"<s>user<|says|>m{n}</s>" for n in path))
            )
    result_df = format_conversations(make_message_tree_df(spark, rows), branches=3)
    assert collect_sorted_rows(result_df, "conv_id", "branch", "formatted") == expected
    assert not uses_python_udf(result_df)


def test_deep_tree_does_not_materialize_all_paths(spark):
    # Materializing every root-to-leaf path would take 200 million steps.
    depth, best_reply = 20_000, 15_000
    rows = [(1, n, n - 1 if n else None, "user", "on", 1.0) for n in range(depth)]
    rows += [
        (1, depth + n, n, "assistant", f"r{n}", 2.0 * (n == best_reply))
        for n in range(depth)
    ]
    expected = (
        "<s>user<|says|>on</s>" * (best_reply + 1)
        + f"<s>assistant<|says|>r{best_reply}</s>"
    )
    (actual,) = format_conversations(make_message_tree_df(spark, rows)).collect()
    assert (actual.formatted, actual.score) == (
        expected,
        pytest.approx(1 + 1 / (best_reply + 2)),
    )


@pytest.mark.parametrize("branches", [1, 5])
def test_handles_nulls_duplicates_orphans_and_cycles(spark, branches):
    rows = [
        (None, 1, None, None, None, float("nan")),
        (1, 2, 99, "assistant", "orphan", None),
        (1, 2, 99, "assistant", "orphan", None),
        (1, None, 2, "user", "no id", 1.0),
        *(
            (2, n, parent, "user", "cycle", 9.0)
            for n, parent in [(1, 2), (2, 1), (3, 2), (5, 5)]
        ),
        (2, 4, None, "user", "root", 0.0),
    ]
    result_df = format_conversations(
        make_message_tree_df(spark, rows), branches=branches
    )
    assert collect_sorted_rows(result_df, "conv_id", "formatted", "loss_spans") == [
        (None, "<s><|says|></s>", []),
        (1, "<s>assistant<|says|>orphan</s>", [{"start": 20, "end": 26}]),
        (2, "<s>user<|says|>root</s>", []),
    ]


def test_injected_special_tokens_and_loss_masks_round_trip(spark):
    rng = random.Random(10)
    roles = ["user", "assistant", "assistant", "</s>"]
    turns = {
        n: [
            (rng.choice(roles), "".join(rng.choices(TEXT_FRAGMENTS, k=k % 9)))
            for k in range(n)
        ]
        for n in range(1, 30)
    }
    turns[30] = [
        ("assistant", "<" + "\\" * 300_000 + "s>"),
        ("assistant", "é" * 300_000),
    ]
    rows = [
        (n, 10 * position, *turn)
        for n in turns
        for position, turn in enumerate(turns[n])
    ]
    formatted_df = format_log(log(spark, rows))
    for conv_id, text in collect_sorted_rows(formatted_df, "conv_id", "formatted"):
        assert text.count("<s>") == text.count("</s>") == len(turns[conv_id])
        assert "[INST]" not in text
    for row in audit_conversations(formatted_df).collect():
        conv_turns = turns[row.conv_id]
        loss_text = "".join(text for role, text in conv_turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in conv_turns)
        assert row[1:5] == (
            len(conv_turns),
            digest(transcript),
            len(loss_text),
            digest(loss_text),
        )


def test_format_log_keeps_tied_duplicate_and_unnumbered_turns(spark):
    rows = [
        (1, None, "a", "last"),
        (1, 0, "b", None),
        (1, 0, "a", "x"),
        (1, 0, "a", "x"),
    ]
    expected = "<s>a<|says|>x</s>" * 2 + "<s>b<|says|></s><s>a<|says|>last</s>"
    assert collect_sorted_rows(format_log(log(spark, rows)), "formatted") == [
        (expected,)
    ]


def test_empty_input_returns_empty_result(spark):
    assert audit_conversations(format_log(log(spark, []))).isEmpty()


@pytest.mark.parametrize("closing", ["<<end>>", "<s>end", "#", "\\end"])
def test_rejects_template_that_cannot_be_escaped(closing):
    with pytest.raises(ValueError):
        ChatTemplate(closing=closing)
