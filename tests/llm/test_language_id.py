from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tendermart.llm import queries, web_pages
from tendermart.llm.language_id import (
    identify_document_languages,
    identify_page_languages,
    filter_by_language,
)
from tendermart.llm.language_model import train_language_model
from tests.llm.samples import SYLLABLES, generate_text, table

PAGES_SCHEMA = "page_id long, url string, html string"
DOCUMENTS_SCHEMA = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(11)
    rows = [
        (1, generate_text(rng, 3_000, language), language) for language in SYLLABLES
    ]
    rows += [(None, None, "en"), (2, "unlabelled", None)]
    return train_language_model(
        table(spark, rows, "doc_id long, text string, lang string")
    )


def page(text: str, declared_lang: str | None = None) -> str:
    return (
        f"<html{f' lang={declared_lang}' if declared_lang else ''}><p>{text}</p></html>"
    )


def test_parses_html_and_urls(spark):
    cases = [
        (
            "HTTPS://me@Shop.Example.co.uk:80/a.de",
            "<HTML xml:lang = 'DE-at'>a<script>'</p>b'</script>",
        ),
        (
            "example.fr/x",
            "<meta content='fr_FR' property='og:locale'><p lang=en>a<!-- b --> <br>",
        ),
        (
            "http://10.0.0.1/",
            "<html data-lang=en>a<nav>b</nav><style>" + "<style>" * 100_000,
        ),
    ]
    pages_df = table(spark, cases, "url string, html string").withColumn(
        "host", web_pages.extract_host("url")
    )
    parsed_rows = pages_df.select(
        web_pages.extract_domain(F.col("host")),
        web_pages.extract_tld(F.col("host")),
        web_pages.declared_language(F.col("html")),
        F.trim(web_pages.extract_main_text(F.col("html"))),
    ).collect()
    assert [row[1:] for row in parsed_rows] == [
        ("uk", "de", "a"),
        ("fr", "fr", "a"),
        (None, None, "a"),
    ]
    assert [row[0] for row in parsed_rows[:2]] == ["example.co.uk", "example.fr"]


def test_stripping_markup_preserves_page_text(spark, model):
    text = generate_text(random.Random(14), 60, "de")
    numeric_entities = "".join(f"&#{ord(char)};" for char in text)
    named_entities = text.replace("ü", "&uuml;").replace("ä", "&auml;")
    bodies = [
        text,
        numeric_entities,
        named_entities,
        f"<nav-bar></nav-bar>{text}",
        f"<svg><style/></svg>{text}",
        f"<footer class=a>{text}",
        f"<NAV>the menu</NAV >{text}<nav>" + "<nav>" * 100_000,
        f"1 < 2 {text} 3 > 2",
        f"<script src='a'/>{text}<scripture>",
    ]
    pages_df = table(
        spark, [(1, None, page(body, "en")) for body in bodies], PAGES_SCHEMA
    )
    actual = (
        identify_page_languages(pages_df, model).select("language", "n_words").collect()
    )
    assert actual == [("de", 60)] * len(bodies)
    assert (
        web_pages.decode_entities(pa.array([f"&#{'9' * 5_000};", None])).null_count == 1
    )


def test_posteriors_match_reference_implementation(spark, model):
    rng = random.Random(15)
    hosts = ["a.site.de", "b.site.de", "other.de", "site.com", "x.site.fr", None]
    rows = [
        (rng.choice(hosts), rng.choice(["en", "de", "xx", None]), text)
        for text in (
            generate_text(rng, rng.randrange(3), rng.choice([*SYLLABLES]))
            for _ in range(80)
        )
    ]
    evidence = model.evidence(pa.array([text for *_, text in rows])).to_pylist()
    likelihoods = np.array([record["likelihoods"] for record in evidence])
    soft_counts = likelihoods * np.array(
        [[record["n_words"] > 0] for record in evidence]
    )

    def normalize(weights: np.ndarray) -> np.ndarray:
        return weights / weights.sum()

    def compute_posterior(page_id: int) -> np.ndarray:
        def compute_prior(key_fn, parent_prior: np.ndarray) -> np.ndarray:
            group_key = key_fn(*rows[page_id])
            peer_ids = [
                i
                for i, row in enumerate(rows)
                if i != page_id and group_key and key_fn(*row) == group_key
            ]
            return normalize(soft_counts[peer_ids].sum(axis=0) + 5 * parent_prior)

        def make_host_suffix_key(num_labels: int):
            return lambda host, *_: host and host.split(".")[-num_labels:]

        host, declared_lang, _ = rows[page_id]
        languages = np.array(model.languages)
        corpus_prior = compute_prior(
            lambda *_: True, normalize(np.ones(len(languages)))
        )
        declared_prior = normalize(
            corpus_prior * np.where(languages == declared_lang, 50, 1)
        )
        host_prior = normalize(
            corpus_prior * np.where(languages == (host or "").split(".")[-1], 20, 1)
        )
        for num_labels in (1, 2, 3):
            host_prior = compute_prior(make_host_suffix_key(num_labels), host_prior)
        return normalize(
            likelihoods[page_id]
            * compute_prior(lambda *row: row[1], declared_prior)
            / corpus_prior
            * host_prior
        )

    pages = [
        (page_id, host, page(text, declared_lang))
        for page_id, (host, declared_lang, text) in enumerate(rows)
    ]
    for row in identify_page_languages(
        table(spark, pages, PAGES_SCHEMA), model
    ).collect():
        expected = compute_posterior(row.page_id)
        assert row.confidence == pytest.approx(expected.max(), rel=1e-6)
        assert row.language == model.languages[expected.argmax()]


def test_ties_resolve_to_first_language_and_empty_input_returns_no_rows(spark, model):
    (prediction,) = identify_page_languages(
        table(spark, [(1, None, None)], PAGES_SCHEMA), model
    ).collect()
    assert (prediction.language, prediction.confidence) == ("de", 0.25)
    assert identify_page_languages(table(spark, [], PAGES_SCHEMA), model).isEmpty()


def test_training_enforces_max_languages(spark):
    docs_df = spark.range(300).selectExpr(
        "id AS doc_id", "'a b' AS text", "string(id) AS lang"
    )
    assert len(train_language_model(docs_df, max_languages=300).languages) == 301
    with pytest.raises(ValueError, match="max_languages"):
        train_language_model(docs_df, max_languages=299)


def test_falls_back_to_weaker_signals_when_stronger_ones_are_missing(spark, model):
    rng = random.Random(12)
    background_rows = [
        (100, f"http://{host}/", page(generate_text(rng, 30, language), declared_lang))
        for host, language, declared_lang, num_pages in [
            ("a.site.com", "de", None, 60),
            ("b.site.com", "fr", None, 20),
            ("c.com", "en", "en", 150),
        ]
        for _ in range(num_pages)
    ]
    cases = {
        ("http://a.site.com/", page(generate_text(rng, 40, "fr"), "en")): "fr",
        ("http://a.site.com/", page(generate_text(rng, 200_000, "en"))): "en",
        ("http://new.org/", page("123", "de")): "de",
        ("http://new.fr/", page("")): "fr",
        ("http://b.site.com/", None): "fr",
        ("http://new.site.com/", ""): "de",
        (None, None): "en",
        ("http://c.com/", page("совсем другой язык " * 9)): "und",
    }
    rows = [(i, *case) for i, case in enumerate(cases)]
    predictions = (
        identify_page_languages(
            table(spark, rows + background_rows, PAGES_SCHEMA), model
        )
        .orderBy("page_id")
        .collect()
    )
    assert len(predictions) == len(rows + background_rows) and all(
        0 < row.confidence <= 1 for row in predictions
    )
    assert [row.language for row in predictions[: len(cases)]] == list(cases.values())


def test_filter_classifies_each_row_by_its_own_text(spark, model, no_broadcast):
    rng = random.Random(13)
    valid_rows = [
        (1, generate_text(rng, 20), "s"),
        (None, generate_text(rng, 20, "de"), None),
    ]
    invalid_rows = [
        (1, "123 !!!", "s"),
        (None, None, None),
        (2, "", "s"),
        (3, "другой язык " * 9, "s"),
        (4, generate_text(rng, 20, "fr"), "s"),
    ]
    docs_df = table(
        spark, [*valid_rows, valid_rows[0], *invalid_rows], DOCUMENTS_SCHEMA
    )
    filtered_df = filter_by_language(docs_df, model, languages=("en", "de"))
    assert filtered_df.columns == docs_df.columns
    assert sorted((row[:3] for row in filtered_df.collect()), key=str) == [
        valid_rows[0],
        *valid_rows,
    ]


def test_filter_corrects_wrong_and_missing_labels(spark, model):
    german_text = generate_text(random.Random(16), 20, "de")
    rows = [(1, german_text, None, label) for label in ("de", "fr", "fr", None)] + [
        (2, "", None, None)
    ]
    docs_df = table(spark, rows, f"{DOCUMENTS_SCHEMA}, lang string")
    filtered_df = filter_by_language(docs_df, model, language_column="lang")
    assert filtered_df.columns == docs_df.columns
    assert filtered_df.select("doc_id", "lang").collect() == [(1, "de")] * 4


def test_accuracy_on_held_out_documents(spark, large_dir):
    docs_df = queries.read_table(spark, large_dir, "documents")
    predictions_df = identify_document_languages(
        docs_df, train_language_model(docs_df.filter("doc_id % 2 = 0"))
    )
    holdout_df = predictions_df.join(docs_df.filter("doc_id % 2 = 1"), "doc_id")
    assert holdout_df.selectExpr("avg(int(language = lang))").first()[0] > 0.99


def test_query_text_language_matches_declared_language(spark, sample_dir):
    rows = queries.page_languages(spark, sample_dir).collect()
    assert len(rows) == queries.read_table(spark, sample_dir, "pages").count()
    assert sum(row.text_language == row.declared_language for row in rows) > 0.97 * len(
        rows
    )
