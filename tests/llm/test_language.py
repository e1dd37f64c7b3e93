"""Tests for language identification from page text, markup and URL. All pages and hosts are synthetic."""

import pytest

from farehouse.llm.language import UNDETERMINED, fit_text_model, identify_languages
from farehouse.session import create_local_df
from tests.llm.samples import with_conflicting_columns

TEXTS = {
    "de": "der schnelle braune fuchs springt über den faulen hund und läuft durch den wald nach hause ",
    "en": "the quick brown fox jumps over the lazy dog and runs through the forest to its home ",
    "fr": "le renard brun rapide saute par dessus le chien paresseux et court à travers la forêt ",
}


def make_labelled_df(spark, rows):
    return create_local_df(spark, rows, "lang string, text string")


@pytest.fixture(scope="module")
def model(spark):
    rows = [(lang, text * 50) for lang, text in TEXTS.items()]
    rows += [(None, "x y z"), ("en", None), ("EN", ""), ("", "abc")]
    return fit_text_model(make_labelled_df(spark, rows))


def identify(spark, model, rows):
    pages_df = with_conflicting_columns(
        create_local_df(spark, rows, "page_id string, url string, html string"),
        "lang",
        "host",
        "votes",
    )
    return identify_languages(pages_df, model).collect()


def test_falls_back_to_weaker_signals_when_stronger_ones_are_missing(spark, model):
    crawl = [("crawl", f"https://site{i}.example.com/", TEXTS["en"]) for i in range(60)]
    crawl += [
        ("crawl", "https://www.journal.test/", f"<html lang='fr'>{TEXTS['fr']}")
    ] * 30
    crawl += [("crawl", "https://de.journal.test/", TEXTS["de"])] * 15
    cases = {
        "text": (
            "https://www.journal.test/",
            f"<html lang=en><script>{TEXTS['fr'] * 9}</script>{TEXTS['de']}",
            "de",
        ),
        "markup": (
            "https://other.invalid/",
            '<HTML class="x" xml:lang="FR-ca"></html>',
            "fr",
        ),
        "meta": (None, '<meta content="fr" http-equiv="Content-Language">', "fr"),
        "host": ("HTTP://me@DE.journal.test.:80/a", None, "de"),
        "domain": ("new.journal.test/page", "", "fr"),
        "suffix": (
            "https://unseen-example.de/",
            "<html lang=xx><!-- the quick brown fox",
            "de",
        ),
        "nothing": (None, None, "en"),
        "long": (
            "no url",
            "<b>" * 200_000
            + "<script" * 5
            + "></script>"
            + TEXTS["fr"].replace("e", "&#101;"),
            "fr",
        ),
    }
    rows = identify(
        spark,
        model,
        crawl
        + [(name, url, html) for name, (url, html, _) in cases.items()]
        + [(None,) * 3],
    )
    rows_by_id = {row.page_id: row for row in rows}
    assert len(rows) == len(crawl) + len(cases) + 1
    assert {name: rows_by_id[name].lang for name in cases} == {
        name: case[2] for name, case in cases.items()
    }
    assert rows_by_id["text"][3:] == ("de", "en", "www.journal.test", "fr")
    assert rows_by_id["nothing"].confidence == pytest.approx(61 / 110, abs=1e-3)
    domain_prior = (1 + 5 * 17 / 110) / (31 + 5)
    assert rows_by_id["host"].confidence == pytest.approx(
        (15 + 5 * domain_prior) / (15 + 5), abs=1e-3
    )


def test_handles_ties_empty_input_and_empty_training_set(spark, model):
    assert identify(spark, model, [("tie", None, None)])[0][1:3] == (
        "de",
        pytest.approx(1 / 3),
    )
    assert identify(spark, model, []) == []
    assert (
        identify(
            spark,
            fit_text_model(make_labelled_df(spark, [])),
            [("a", "x.de", "some text")],
        )[0].lang
        == UNDETERMINED
    )
