import random

import pytest

from millrace.llm import queries
from millrace.llm.language import identify_languages
from millrace.llm.language_model import fit_language_model
from millrace.plans.small import create_local_dataframe
from tests.build import collect_sorted_rows
from tests.llm.corpus import with_clashing_columns

# All vocabularies, pages and URLs in this file are synthetic.
VOCABULARY = {
    "de": "der und nicht schön über ich auch".split(),
    "en": "the and with which would thing".split(),
    "fr": "les été pour où avec être".split(),
}


def generate_language_text(language: str, n_words: int = 40) -> str:
    return " ".join(random.Random(n_words).choices(VOCABULARY[language], k=n_words))


def make_labelled_df(spark, rows):
    return create_local_dataframe(
        spark, rows, "doc_id bigint, lang string, text string"
    )


def pages(spark, rows):
    return with_clashing_columns(
        create_local_dataframe(spark, rows, "page_id long, url string, html string")
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, lang, generate_language_text(lang, 50 + n))
        for n, lang in enumerate([*VOCABULARY] * 9)
    ]
    return fit_language_model(
        make_labelled_df(spark, [*rows, (None, "de", None), (98, None, "x")]), 25
    )


def test_falls_back_to_strongest_available_signal(spark, model):
    crawl = [("https://www.shop.example/a", generate_language_text("de"))] * 40
    crawl += [("http://fr.shop.example:80/", generate_language_text("fr"))] * 20
    crawl += [
        ("https://other.example/", f"<html lang=en>{generate_language_text('en')}")
    ] * 150
    hidden_html = f"<script>{generate_language_text('en', 500)}</script><!-- {generate_language_text('de', 500)} -->"
    cases = [
        (
            "https://other.example/",
            f'<html lang="en"><p>{generate_language_text("fr", 100_000)}',
            "fr",
        ),
        (
            "https://other.example/",
            f"{hidden_html}<p>&eacute;t&eacute; o&ugrave; &ecirc;tre",
            "fr",
        ),
        (None, "<HTML class=a LANG='fr-CA'><p>12345", "fr"),
        (None, '<meta http-equiv="Content-Language" content="de">', "de"),
        ("https://user@FR.shop.example./b", "<p>12345", "fr"),
        ("https://new.shop.example/", None, "de"),
        ("https://unseen.example/", "", "en"),
        ("unseen.example.at/index", "<html lang=xx>", "de"),
        ("", "<script " * 20_000, "und"),
        (None, None, "und"),
    ]
    rows = [(None, *page) for page in crawl] + [
        (n, *case[:2]) for n, case in enumerate(cases)
    ]
    predictions = collect_sorted_rows(
        identify_languages(pages(spark, rows), model), "page_id", "lang", "probability"
    )
    assert len(predictions) == len(rows) and all(
        0 <= row[2] <= 1 for row in predictions
    )
    assert [lang for _, lang, _ in predictions[len(crawl) :]] == [
        case[2] for case in cases
    ]


def test_scores_text_after_custom_elements_and_unclosed_boilerplate_tags(spark, model):
    body = generate_language_text("fr")
    menu = generate_language_text("en", 500)
    bodies = [
        f"<nav-bar>the</nav-bar>{body}",
        f"<style-box>{body}</style-box>",
        f"<nav class=top>{body}",
        f"<FOOTER>{body}",
        f"<nav>{body}<nav>{menu}</nav>",
        f"<nav>{menu}<nav>{menu}</nav>{menu}</NAV >{body}",
        f"<footer>{'<a>the</a> ' * 50_000}</footer>{body}",
        "<nav>" * 50_000 + body,
        f"{body}<script>{menu}",
    ]
    rows = [(n, None, f"<title>nicht</title>{page}") for n, page in enumerate(bodies)]
    result_df = identify_languages(pages(spark, rows), model)
    assert collect_sorted_rows(result_df, "page_id", "text_lang") == [
        (n, "fr") for n in range(len(rows))
    ]


def test_posterior_equals_smoothed_prior_for_empty_page(spark, model):
    rows = [
        (n, "http://a.site.example", generate_language_text("fr", 200))
        for n in range(7)
    ]
    result_df = identify_languages(
        pages(spark, [*rows, (9, "http://b.site.example", "")]), model
    )
    expected = {"de": 0.1, "en": 0.1, "fr": 0.8}
    for _ in ("suffix", "domain"):
        expected = {
            lang: (7 * (lang == "fr") + 10 * p) / 17 for lang, p in expected.items()
        }
    probability = pytest.approx(expected["fr"])
    assert collect_sorted_rows(
        result_df.filter("page_id = 9"), "lang", "probability"
    ) == [("fr", probability)]


def test_handles_empty_inputs(spark, model):
    assert identify_languages(pages(spark, []), model).isEmpty()
    untrained_model = fit_language_model(make_labelled_df(spark, []))
    result_df = identify_languages(
        pages(spark, [(1, "http://a.example", "the")]), untrained_model
    )
    assert collect_sorted_rows(result_df, "lang", "probability") == [("und", 0.0)]


def test_text_and_combined_predictions_match_declared_language_on_unseen_pages(
    spark, data_dir
):
    predictions = queries.page_languages(spark, data_dir).collect()
    n_text_correct = sum(row.text_lang == row.declared_lang for row in predictions)
    assert (
        sum(row.lang == row.declared_lang for row in predictions)
        >= n_text_correct
        >= 0.95 * len(predictions)
    )
