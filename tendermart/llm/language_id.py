"""Bayesian language identification that combines text likelihoods with source metadata.

    P(language | all) ~ P(text | language) * P(declaration | language) * P(language | host)

Only the first factor comes from a trained model. The others are estimated from the input rows:
each text's normalized likelihoods act as a soft vote, and votes are summed by declared language,
top-level domain (TLD), domain and host. Priors are smoothed hierarchically: host towards domain,
domain towards TLD, and TLD towards the corpus. Priors exclude the row's own vote (leave-one-out) to
avoid counting its text twice. Declarations that often contradict the texts are therefore
down-weighted automatically.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendermart.llm import web_pages
from tendermart.llm.language_model import UNDETERMINED, LanguageModel
from tendermart.llm.tasks import Workspace, make_text_udf
from tendermart.operators.joins import lookup_join
from tendermart.operators.sizes import repartition_small_input

# Country-code TLDs that have a dominant language, keyed by that language.
_COUNTRY_SUFFIXES = {
    "de": "at de",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe",
    "fr": "fr",
    "it": "it",
    "ja": "jp",
    "ko": "kr",
    "nl": "nl",
    "pl": "pl",
    "pt": "br pt",
    "ru": "ru",
    "sv": "se",
    "tr": "tr",
    "uk": "ua",
    "uz": "uz",
    "zh": "cn tw",
}
_PRIOR_LEVELS = ("declared", "suffix", "domain", "host")


@dataclass(frozen=True)
class PriorConfig:
    """Hyperparameters for the language priors.

    ``strength`` is the weight of a parent prior, as a pseudo-count of texts. ``declared_odds`` and
    ``country_odds`` multiply the initial odds of the declared language and of a country-code TLD's
    dominant language, respectively.
    """

    strength: float = 5.0
    declared_odds: float = 50.0
    country_odds: float = 20.0


def _normalize_weights(weights: Column) -> Column:
    """Scale weights to sum to 1, wrapping them in an array so they are evaluated only once."""

    def normalize(values: Column) -> Column:
        return F.transform(
            values, lambda weight: weight / F.aggregate(values, F.lit(0.0), _add)
        )

    return F.transform(F.array(weights), normalize)[0]


def _add(a: Column, b: Column) -> Column:
    return a + b


def _multiply_elementwise(weights: Column | str, factors: Column | str) -> Column:
    return F.zip_with(weights, factors, lambda a, b: a * b)


def _sum_votes(column: str, model: LanguageModel) -> Column:
    return F.array(
        *(F.zeroifnull(F.sum(F.col(column)[i])) for i in range(len(model.languages)))
    )


def _aggregate_site_votes(sites: DataFrame, model: LanguageModel) -> DataFrame:
    """Return the vote totals at every prior level for each (host, declared language) pair."""
    sites = sites.withColumns(
        {
            "declared": F.col("site.declared"),
            "suffix": web_pages.extract_tld(F.col("site.host")),
            "domain": web_pages.extract_domain(F.col("site.host")),
            "host": F.col("site.host"),
        }
    )
    keys = [
        F.struct(F.lit(level).alias("level"), F.col(level).alias("name"))
        for level in _PRIOR_LEVELS
    ]
    site_levels = sites.select("site", "votes", F.explode(F.array(*keys)).alias("key"))
    site_levels = site_levels.filter("key.name IS NOT NULL")
    totals = site_levels.groupBy("key").agg(_sum_votes("votes", model).alias("votes"))
    site_totals = lookup_join(
        site_levels.drop("votes"),
        totals,
        "key",
        spread_by="site",
        sized_like=site_levels,
    )
    votes_by_level = F.map_from_entries(F.collect_list(F.struct("key.level", "votes")))
    return site_totals.groupBy("site").agg(votes_by_level.alias("votes"))


def _with_posterior(
    df: DataFrame, corpus_votes: list[float], model: LanguageModel, beliefs: PriorConfig
) -> DataFrame:
    def smooth_prior(votes: Column, parent_prior: Column) -> Column:
        other_votes = F.zip_with(
            F.coalesce(votes, "vote"), "vote", lambda total, own: F.abs(total - own)
        )
        return _normalize_weights(
            F.zip_with(other_votes, parent_prior, lambda n, p: n + beliefs.strength * p)
        )

    def boost_prior(conditions: list[Column], odds: float) -> Column:
        factors = F.array(
            *(F.when(condition, odds).otherwise(1.0) for condition in conditions)
        )
        return _normalize_weights(_multiply_elementwise("corpus", factors))

    languages, votes = model.languages, F.col("votes")
    matches_declared = [F.col("site.declared") == language for language in languages]
    matches_tld = [
        F.col("suffix").isin(_COUNTRY_SUFFIXES.get(language, "").split())
        for language in languages
    ]
    column_exprs = {
        "suffix": web_pages.extract_tld(F.col("site.host")),
        "corpus": smooth_prior(
            F.lit(corpus_votes), F.lit([1 / len(languages)] * len(languages))
        ),
        "if_declared": smooth_prior(
            votes["declared"], boost_prior(matches_declared, beliefs.declared_odds)
        ),
        "in_suffix": smooth_prior(
            votes["suffix"], boost_prior(matches_tld, beliefs.country_odds)
        ),
        "in_domain": smooth_prior(votes["domain"], F.col("in_suffix")),
        "in_host": smooth_prior(votes["host"], F.col("in_domain")),
        "declaration": F.zip_with("if_declared", "corpus", lambda a, b: a / b),
        "posterior": _normalize_weights(
            _multiply_elementwise(
                _multiply_elementwise("likelihoods", "declaration"), "in_host"
            )
        ),
    }
    for name, expr in column_exprs.items():
        df = df.withColumn(name, expr)
    return df


def _identify_languages(
    features: DataFrame,
    model: LanguageModel,
    beliefs: PriorConfig,
    decode: Callable[[pa.Array], pa.Array] = lambda texts: texts,
) -> DataFrame:
    """Map ``id``, ``text``, ``host`` and ``declared`` to the ``identify_page_languages`` output."""
    workspace = Workspace(features.sparkSession)
    score_udf = make_text_udf(
        lambda texts: model.evidence(decode(texts)),
        "n_words long, likelihoods array<double>",
    )
    site = F.struct("host", "declared").alias("site")
    scored = workspace.stage(
        features.select("id", site, score_udf("text").alias("of_text"))
    )
    scored = scored.select("id", "site", "of_text.*")
    has_words = (F.col("n_words") > 0).cast("double")
    scored = scored.withColumn(
        "vote", F.transform("likelihoods", lambda likelihood: likelihood * has_words)
    )
    sites = workspace.stage(
        scored.groupBy("site").agg(_sum_votes("vote", model).alias("votes"))
    )
    corpus_votes = sites.agg(_sum_votes("votes", model)).first()[0]
    with_votes = lookup_join(
        scored,
        workspace.stage(_aggregate_site_votes(sites, model)),
        "site",
        spread_by="id",
    )

    def get_top_language(scores_column: str) -> Column:
        top_index = F.array_position(scores_column, F.array_max(scores_column)).cast(
            "int"
        )
        return F.element_at(F.lit(list(model.languages)), top_index)

    text_language = F.when(
        F.col("n_words") > 0, get_top_language("likelihoods")
    ).otherwise(UNDETERMINED)
    predictions = _with_posterior(with_votes, corpus_votes, model, beliefs).select(
        "id",
        get_top_language("posterior").alias("language"),
        F.array_max("posterior").alias("confidence"),
        "n_words",
        text_language.alias("text_language"),
        F.col("site.declared").alias("declared_language"),
        get_top_language("in_host").alias("host_language"),
    )
    # Stage the result so a caller's filter isn't pushed down through every projection,
    # which would duplicate their expressions and inflate the query plan.
    predictions = Workspace(features.sparkSession).stage(predictions)
    workspace.discard()
    return predictions


def identify_page_languages(
    pages: DataFrame,
    model: LanguageModel,
    *,
    beliefs: PriorConfig = PriorConfig(),
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Return each page's id, predicted ``language``, ``confidence`` and per-signal predictions.

    ``text_language`` is predicted from all ``n_words`` words of the main text,
    ``declared_language`` comes from the markup, and ``host_language`` is the most likely language
    under the host's prior. A text that fits no trained language is ``und``. Null or missing signals
    are skipped, so a page without words is classified by its markup and URL alone. Ties go to the
    language that sorts first. There is one output row per input row, including duplicates, so empty
    input produces an empty result. Other columns are ignored.
    """
    pages = pages.select(pages[id_column], pages[url_column], pages[html_column])
    features = repartition_small_input(pages.toDF("id", "url", "html"), "id").select(
        "id",
        web_pages.extract_main_text(F.col("html")).alias("text"),
        web_pages.extract_host(F.col("url")).alias("host"),
        web_pages.declared_language(F.col("html")).alias("declared"),
    )
    predictions = _identify_languages(
        features, model, beliefs, web_pages.decode_entities
    )
    return predictions.withColumnRenamed("id", id_column)


def identify_document_languages(
    docs: DataFrame,
    model: LanguageModel,
    *,
    beliefs: PriorConfig = PriorConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Identify the language of each plain-text document.

    Works like ``identify_page_languages``, with the source as the host and no declared language.
    """
    docs = docs.select(docs[id_column], docs[text_column], F.lower(docs[source_column]))
    texts = repartition_small_input(docs.toDF("id", "text", "host"), "id")
    features = texts.withColumn("declared", F.lit(None).cast("string"))
    return _identify_languages(features, model, beliefs).withColumnRenamed(
        "id", id_column
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    *,
    languages: tuple[str, ...] | None = None,
    min_confidence: float = 0.5,
    beliefs: PriorConfig = PriorConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    language_column: str | None = None,
) -> DataFrame:
    """Keep rows identified as one of ``languages`` with at least ``min_confidence``.

    ``languages`` defaults to all trained languages. If ``language_column`` is given, it is
    overwritten with the predicted language; other columns are unchanged. Null texts and texts
    without words are dropped. Each row is classified on its own full text, even if ids are null or
    duplicated. Only predictions that reject or relabel a row are joined back to the documents.
    """
    text = docs[text_column]
    source = docs[source_column]
    original_label = (docs[language_column] if language_column else F.lit("")).alias(
        "stated"
    )
    join_key = F.struct(
        docs[id_column].alias("id"),
        F.xxhash64(text, source).alias("content"),
        original_label,
    )
    keyed_docs = docs.select(join_key, text, source, F.struct("*")).toDF(
        "key", "text", "source", "doc"
    )
    predictions = identify_document_languages(
        keyed_docs, model, beliefs=beliefs, id_column="key"
    )
    is_target_language = F.col("language").isin(
        *(model.languages[:-1] if languages is None else languages)
    )
    is_accepted = (
        is_target_language
        & (F.col("confidence") >= min_confidence)
        & (F.col("n_words") > 0)
    )
    label = F.col("language" if language_column else "key.stated")
    changes = Workspace(docs.sparkSession).stage(
        predictions.filter(~is_accepted | ~label.eqNullSafe(F.col("key.stated")))
        .groupBy("key")
        .agg(F.min(label).alias("label"), F.bool_and(~is_accepted).alias("rejected"))
    )
    joined_docs = lookup_join(
        keyed_docs.select("key", "doc"), changes, "key", spread_by="doc"
    )
    if language_column:
        corrected_doc = F.col("doc").withField(
            language_column, F.coalesce("label", "key.stated")
        )
        joined_docs = joined_docs.withColumn("doc", corrected_doc)
    return joined_docs.filter("rejected IS NOT TRUE").select("doc.*")
