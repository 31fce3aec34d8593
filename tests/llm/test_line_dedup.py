import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.llm import queries
from millrace.llm.line_dedup import remove_repeated_lines
from millrace.llm.patience import find_common_blocks, patience_diff
from millrace.llm.schema import DOCUMENTS
from tests.build import collect_sorted_rows
from tests.llm.corpus import documents, generate_text

LINES = st.lists(st.sampled_from("abcdefgh"), max_size=20)


def brute_force_line_dedup(rows: list[tuple]) -> list[tuple]:
    """Remove blocks of lines totaling at least 20 characters that appear in an earlier document.

    A single non-blank line of any length also counts as a block if at least five documents have it.
    """
    doc_freq = Counter(
        x for _, text in rows for x in set(map(str.strip, text.split("\n"))) if x
    )
    seen, deduplicated = set(), []
    for doc_id, text in sorted(rows):
        lines = text.split("\n")
        stripped = tuple(line.strip() for line in lines)
        spans = [
            (a, b) for b in range(len(lines) + 1) for a in range(max(b - 20, 0), b)
        ]
        blocks = [(a, b) for a, b in spans if sum(map(len, stripped[a:b])) >= 20]
        blocks += [(n, n + 1) for n, line in enumerate(stripped) if doc_freq[line] >= 5]
        to_drop = {n for a, b in blocks if stripped[a:b] in seen for n in range(a, b)}
        deduplicated.append(
            (doc_id, "\n".join(x for n, x in enumerate(lines) if n not in to_drop))
        )
        seen.update(stripped[a:b] for a, b in blocks)
    return deduplicated


@settings(deadline=None, database=None)
@given(LINES, LINES)
def test_alignment_pairs_equal_lines_in_order(earlier, later):
    pairs = sorted(patience_diff(earlier, later).items())
    assert all(later[j] == earlier[i] for j, i in pairs)
    assert all(i < next_i for (_, i), (_, next_i) in zip(pairs, pairs[1:]))
    blocks = list(find_common_blocks(earlier, later))
    assert all("".join(later[a:b]) in "".join(earlier) for a, b in blocks)
    covered = {n for a, b in blocks for n in range(a, b)}
    assert covered == {n for n, line in enumerate(later) if line in earlier}


def test_unique_lines_anchor_the_alignment():
    assert patience_diff("x{a}{b}y", "z{b}w") == {1: 4, 2: 5, 3: 6}


@pytest.mark.parametrize(
    "rare_count, page_lines", [(1, 128), (4, 128), (1000, 128), (1000, 3)]
)
def test_rare_and_frequent_blocks_match_brute_force(spark, rare_count, page_lines):
    rng = random.Random(8)
    pool = [
        [generate_text(rng, rng.randint(1, 5)) for _ in range(4)] for _ in range(50)
    ]
    rows = [(n, "\n".join(pool[0])) for n in range(100, 140)]
    for doc_id in range(60):
        blocks = [block[rng.randint(0, 2) :] for block in rng.choices(pool, k=5)]
        rows.append((doc_id, "\n".join(line for block in blocks for line in block)))
    result_df = remove_repeated_lines(
        documents(spark, rows), 20, rare_count, page_lines
    )
    assert collect_sorted_rows(result_df, "doc_id", "text") == brute_force_line_dedup(
        rows
    )


@pytest.mark.parametrize("long_id", [-1, 10**6])
def test_handles_long_document_overlapping_many_short_documents(spark, long_id):
    # Aligning whole documents would process the long document 30,000 times.
    lines = [f"line {n} of a long list" for n in range(30_000)]
    rows = [*enumerate(lines), (long_id, "\n".join(lines))]
    result_df = remove_repeated_lines(documents(spark, rows))
    non_empty_rows = collect_sorted_rows(
        result_df.filter("text != ''"), "doc_id", "text"
    )
    assert non_empty_rows == (rows[-1:] if long_id < 0 else rows[:-1])


def test_removes_block_of_short_lines_across_page_boundary(spark):
    block = list("abcdefghijklmnopqrst")
    unique_lines = [
        [f"{doc_id}: own line number {n}" for n in range(127 - doc_id)]
        for doc_id in range(3)
    ]
    rows = [
        (doc_id, "\n".join(lines + block)) for doc_id, lines in enumerate(unique_lines)
    ]
    actual = collect_sorted_rows(
        remove_repeated_lines(documents(spark, rows)), "doc_id", "text"
    )
    assert actual == [
        rows[0],
        (1, "\n".join(unique_lines[1])),
        (2, "\n".join(unique_lines[2])),
    ]


@pytest.mark.parametrize("rare_count", [1, 1000])
def test_removes_short_line_at_document_frequency_threshold(spark, rare_count):
    rows = [
        (n, f"top {n}\nRead more\nmiddle {n}\n Read more\nend {n}") for n in range(5)
    ]
    # Repeats within a text or under the same doc_id do not increase document frequency.
    infrequent_rows = [(n, f"Yes\nonly in {n}\nYes") for n in (5, 5, 6, 7, 8)]
    result_df = remove_repeated_lines(
        documents(spark, rows + infrequent_rows), rare_count=rare_count
    )
    deduplicated = [(n, f"top {n}\nmiddle {n}\nend {n}") for n in range(1, 5)]
    assert collect_sorted_rows(result_df, "doc_id", "text") == [
        rows[0],
        *deduplicated,
        *infrequent_rows,
    ]


@pytest.mark.parametrize("rare_count", [1, 1000])
def test_removes_block_whose_lines_first_occur_separately(spark, rare_count):
    earlier, later, expected = (
        "\n".join(10 * x for x in text) for text in ("AXBYAB", "PABQ", "PQ")
    )
    corpus_df = documents(spark, [(1, earlier), (2, later)])
    result_df = remove_repeated_lines(corpus_df, rare_count=rare_count)
    assert collect_sorted_rows(result_df, "doc_id", "text") == [
        (1, earlier),
        (2, expected),
    ]


def test_handles_edge_case_rows(spark):
    line = "a line that is long enough"
    many_lines = [f"line {n} of a long list" for n in range(30_000)]
    rows = [
        (None, line),
        (1, f"{line}\nok\n{line}"),
        (1, f"{line}\nok\n{line}"),
        (2, f"\nfirst\n\n  {line}\r\n\nmid\n\nok\n"),
        (3, None),
        (4, " \n"),
        (5, "\n".join(many_lines)),
        (6, "\n".join(reversed(many_lines))),
        (6, f"other\n{line}"),
    ]
    assert collect_sorted_rows(remove_repeated_lines(documents(spark, rows))) == [
        (None, 1, 0, 0, line),
        *[(1, 3, 0, 0, rows[1][1])] * 2,
        (2, 4, 1, len(line) + 5, "\nfirst\n\nmid\n\nok\n"),
        (3, 0, 0, 0, None),
        (4, 0, 0, 0, " \n"),
        (5, 30_000, 0, 0, rows[6][1]),
        (6, 2, 1, len(line) + 1, "other"),
        (6, 30_000, 30_000, len(rows[6][1]), ""),
    ]


def test_empty_input_returns_empty_result(spark):
    assert remove_repeated_lines(documents(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, data_dir):
    rows = collect_sorted_rows(DOCUMENTS.read(spark, data_dir), "doc_id", "text")
    assert collect_sorted_rows(
        queries.line_dedup(spark, data_dir), "doc_id", "text"
    ) == brute_force_line_dedup(rows)
