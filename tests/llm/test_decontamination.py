import random

from millrace.llm import decontamination, queries
from millrace.llm.decontamination import (
    detect_contamination,
    decontaminate,
    find_leaked_items,
)
from millrace.operators import matching
from millrace.plans.small import create_local_dataframe
from tests.build import collect_sorted_rows
from tests.compare import run_sql
from tests.llm.corpus import (
    documents,
    generate_text,
    uses_python_udf,
    with_clashing_columns,
)

# These questions are synthetic test data.
QUESTION_TEMPLATE = "{0} walks {4} {5} to meet {1} and then {2} carries the {6} boxes that {3} packed in {7} hours."
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Ann", "Ben", "Ann", "Ben", 3, "miles", 12, 2
)
PASSAGE = generate_text(random.Random(0), 60)
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (1, ORIGINAL_QUESTION),
    (2, PASSAGE),
    (9, PASSAGE),
    (3, "why is the große sky blue?"),
    (4, "Yes indeed"),
    (5, "Continue 1 2 4 8 16 32 64 128 256 512 1024 2048 4096 8192"),
    (6, None),
    (7, "?!"),
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return with_clashing_columns(
        create_local_dataframe(spark, items, "item_id bigint, text string")
    )


def pad_with_random_text(text: str, n_words: int = 40) -> str:
    rng = random.Random(text)
    return f"{generate_text(rng, n_words)}.\n{text} {generate_text(rng, 30)}"


# Each case pairs a text with its expected (item_id, reparameterised), or None if uncontaminated.
CASES = [
    (pad_with_random_text(ORIGINAL_QUESTION, 100_000), (1, False)),
    (pad_with_random_text(ORIGINAL_QUESTION.upper().replace(" ", "!! ")), (1, False)),
    (pad_with_random_text(ORIGINAL_QUESTION.title()), (1, False)),
    (
        pad_with_random_text(
            QUESTION_TEMPLATE.format(
                "Omar", "Zoë", "Omar", "Zoë", 7.5, "km", "1,200", 9
            )
        ),
        (1, True),
    ),
    (
        pad_with_random_text(
            QUESTION_TEMPLATE.format("Omar", "Zoë", "Zoë", "Omar", 7, "km", 7, 7)
        ),
        None,
    ),
    (pad_with_random_text(" ".join(PASSAGE.split()[20:33])), (2, False)),
    (pad_with_random_text(" ".join(PASSAGE.split()[20:32])), None),
    (pad_with_random_text("WHY IS THE GROSSE SKY BLUE"), (3, False)),
    (pad_with_random_text("Yes indeed"), None),
    ("yes, indeed!", (4, False)),
    (pad_with_random_text(BENCHMARK_ITEMS[6][1]), (5, False)),
    ("Totals " + " ".join(map(str, range(500))), None),
    ("?!", None),
    ("", None),
    (None, None),
]


def test_distinguishes_copied_and_reparameterised_questions_from_clean_text(
    spark, monkeypatch
):
    corpus_df = documents(spark, enumerate(text for text, _ in CASES))
    for limit in (0, matching.MAX_BROADCAST_KEYS):
        monkeypatch.setattr(matching, "MAX_BROADCAST_KEYS", limit)
        result_df = detect_contamination(corpus_df, benchmark(spark))
        actual = sorted(result_df.collect())
        matches = [
            (r.item_id, r.reparameterised) if r.contaminated else None for r in actual
        ]
        assert matches == [expected for _, expected in CASES]
    assert (actual[0].n_items, actual[0].coverage, actual[5].n_items) == (1, 1.0, 2)
    assert not uses_python_udf(result_df)


def test_detects_reparameterised_questions_with_mostly_placeholders(spark):
    # These questions are synthetic. Every n-gram of the second one is mostly placeholders.
    format_walk = (
        "{} walks {} km, {} walks {} km and {} walks {} km. How far in total?".format
    )
    format_legs = "Tom {} km, Ann {} km plus Ben {} km, Eve {} km".format
    items = [
        (1, format_walk("Tom", 3, "Ann", 5, "Ben", 7)),
        (2, format_legs(1, 2, 3, 4)),
    ]
    variant = format_walk("Tom", 4, "Ann", 6, "Ben", 9)
    no_match = (None, 0.0, False)
    cases = [
        (variant, (1, 1.0, True)),
        (
            pad_with_random_text(format_walk("Omar", 4, "Zoë", 6, "Eve", 9)),
            (1, 1.0, True),
        ),
        (pad_with_random_text(format_legs(5, 6, 7, 8)), (2, 1.0, True)),
        (pad_with_random_text(format_walk("Omar", 4, "Omar", 4, "Omar", 4)), no_match),
        (
            pad_with_random_text(
                variant.replace(" and ", " and rests. It is 2 km and ")
            ),
            no_match,
        ),
        (
            pad_with_random_text(format_legs(5, 6, 7, 8).replace("plus", "minus")),
            no_match,
        ),
    ]
    corpus_df = documents(spark, enumerate(text for text, _ in cases))
    result_df = detect_contamination(corpus_df, benchmark(spark, items))
    expected = [(n, *expected_match) for n, (_, expected_match) in enumerate(cases)]
    assert (
        collect_sorted_rows(
            result_df, "doc_id", "item_id", "coverage", "reparameterised"
        )
        == expected
    )
    assert collect_sorted_rows(
        decontaminate(corpus_df, benchmark(spark, items)), "doc_id"
    ) == [(3,), (4,), (5,)]


def test_drops_all_rows_with_contaminated_doc_id(spark):
    corpus_df = documents(
        spark, [(1, PASSAGE), (1, "x"), (None, PASSAGE), (2, "x"), (2, "x")]
    )
    clean_df = decontaminate(corpus_df, benchmark(spark))
    assert clean_df.columns == corpus_df.columns and collect_sorted_rows(
        clean_df, "doc_id"
    ) == [(2,), (2,)]


def test_partial_matches_are_not_combined_across_rows_with_same_id(spark):
    excerpts = [" ".join(PASSAGE.split()[start : start + 10]) for start in (0, 30)]
    rows = [(1, excerpts[0]), (1, " ".join(["x"] * 30) + " " + excerpts[1])]
    assert (
        collect_sorted_rows(
            detect_contamination(documents(spark, rows), benchmark(spark)), "n_items"
        )
        == [(0,)] * 2
    )


def test_shared_passage_is_aligned_once_per_item(spark, monkeypatch):
    rng = random.Random(1)
    alignments = []
    original_align = decontamination._alignments
    items = [(n, f"{PASSAGE} q {generate_text(rng, 20)}") for n in range(50)]
    rows = [
        (n, f"{generate_text(rng, n)} x {PASSAGE} y {generate_text(rng, 9)}")
        for n in range(300)
    ]
    monkeypatch.setattr(
        decontamination,
        "_alignments",
        lambda *args: alignments.append(original_align(*args)) or alignments[-1],
    )
    result_df = detect_contamination(documents(spark, rows), benchmark(spark, items))
    assert collect_sorted_rows(result_df, "n_items", "item_id") == [(50, 0)] * 300
    assert alignments[0].filter("form = 0").count() == len(items)


def test_counts_distinct_documents_per_leaked_item(spark):
    corpus_df = documents(
        spark, [*enumerate(text for text, _ in CASES), (1, CASES[1][0])]
    )
    result_df = find_leaked_items(corpus_df, benchmark(spark))
    assert collect_sorted_rows(
        result_df, "item_id", "n_documents", "n_reparameterised", "first_doc_id"
    ) == [
        (1, 4, 1, 0),
        (2, 1, 0, 5),
        (3, 1, 0, 7),
        (4, 1, 0, 9),
        (5, 1, 0, 10),
        (9, 1, 0, 5),
    ]


def test_handles_empty_inputs(spark):
    assert detect_contamination(documents(spark, []), benchmark(spark)).isEmpty()
    result_df = detect_contamination(
        documents(spark, [(1, PASSAGE)]), benchmark(spark, [])
    )
    assert collect_sorted_rows(result_df) == [(1, False, 0, None, 0.0, False)]


def test_query_flags_exactly_the_documents_containing_benchmark_items(spark, data_dir):
    reference_sql = r"""
        WITH texts AS MATERIALIZED (
            SELECT doc_id, regexp_replace(lower(text), '\PL+', ' ', 'g') AS whole FROM documents
        ), items AS MATERIALIZED (
            SELECT trim(regexp_replace(lower(text), '\PL+', ' ', 'g')) AS part FROM benchmark
        )
        SELECT DISTINCT doc_id FROM texts JOIN items ON contains(whole, part)"""
    expected = sorted(
        (doc_id,) for doc_id in run_sql(data_dir, reference_sql)["doc_id"].to_pylist()
    )
    contaminated_df = queries.decontamination(spark, data_dir).filter("contaminated")
    assert collect_sorted_rows(contaminated_df, "doc_id") == expected != []
