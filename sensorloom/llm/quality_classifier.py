"""A document quality classifier that combines text scores with host and path priors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    regexp_extract,
    try_parse_url,
    when,
)

from sensorloom.functions.columns import quoted_col, alias_columns
from sensorloom.llm.shrinkage import estimate_prior_strength, posterior_mean_rate
from sensorloom.llm.text import extract_host
from sensorloom.llm.text_models import fit_flag_model, fit_quality_model, score_texts
from sensorloom.sources.scratch import spool

_SITE_LEVELS = ("host", "path")
_EVIDENCE_COLUMNS = ("text_probability", "host_prior", "path_prior")
_MIN_RATE = 1e-6


def classify_quality(
    documents: DataFrame,
    labels: DataFrame,
    host_column: str = "source",
    path_column: str = "lang",
    max_training_rows: int = 20_000,
    flag_label: str | None = None,
) -> DataFrame:
    """Estimate the probability that each document is high quality, using hierarchical empirical Bayes.

    The text score is a logistic regression on text statistics, on the naive Bayes weights of hashed
    words, word bigrams and character n-grams, and on corpus frequencies. It is trained on a
    hash-based sample of at most `max_training_rows` of `labels` (`doc_id`, `quality` 0 or 1).

    Scores are aggregated by host, and by path within each host. Host rates are shrunk toward the
    corpus rate and path rates toward their host's, each with a fitted prior strength. The path rate
    then serves as the document's prior. The document's own score is left out of that rate to avoid
    double counting.

    `host_column` and `path_column` may name the same URL column, in which case the path is the first
    directory. Returns one row per input row: `doc_id`, `host`, `path`, `text_probability`,
    `host_prior`, `path_prior`, `quality_probability` and `kept` (probability >= 0.5).

    Well-formed text can still have unwanted content. `flag_label` names an additional column of
    `labels`, such as `toxic`, that is 1 for such texts. Its model is trained with the same sample
    limit and uses site priors in the same way. This adds `flag_probability` and `flagged`
    (probability > 0.5) without affecting `kept`. Each language needs a few dozen positive examples.

    A text that is null or has no words gets probabilities of 0; long texts are not truncated. A null
    host or path falls back to the parent level's rate. Duplicate rows are counted separately, and a
    null `doc_id` is scored but never used for training. Null labels are skipped; unless both classes
    are present, the text contributes no evidence. Other columns are ignored regardless of name.
    Empty input gives empty output.
    """
    models = {
        "quality": fit_quality_model(
            documents, _select_valid_labels(labels, "quality"), max_training_rows
        )
    }
    if flag_label:
        models["flag"] = fit_flag_model(
            documents, _select_valid_labels(labels, flag_label), max_training_rows
        )
    site_columns = {
        "host": extract_host(col(host_column)),
        "path": _first_path_segment(col(path_column)),
    }
    scored = spool(
        score_texts(
            documents.select("doc_id", *alias_columns(site_columns), "text"), models
        )
    )

    prediction_columns = [
        "quality_probability",
        (col("quality_probability") >= 0.5).alias("kept"),
    ]
    if flag_label:
        scored = spool(
            _with_posterior(scored, "flag", models["flag"].unseen).drop(
                *_EVIDENCE_COLUMNS
            )
        )
        prediction_columns += [
            "flag_probability",
            (col("flag_probability") > 0.5).alias("flagged"),
        ]
    classified = _with_posterior(scored, "quality", models["quality"].unseen)
    return classified.select(
        "doc_id", *_SITE_LEVELS, *_EVIDENCE_COLUMNS, *prediction_columns
    )


def with_site_priors(scored: DataFrame) -> DataFrame:
    """Add `host_prior` and `path_prior` to a DataFrame with `host`, `path` and `text_probability`.

    Each prior is the site's leave-one-out mean `text_probability`, shrunk toward the parent level.
    """
    score = col("text_probability")
    score_sum = col("good")
    n_documents = col("seen")
    global_rate = lit(scored.agg(avg(score)).first()[0] or 0.0)
    result = scored
    row_prior = global_rate
    parent_rates = None
    for depth, level in enumerate(_SITE_LEVELS, start=1):
        keys = list(_SITE_LEVELS[:depth])
        sites = scored.dropna(subset=keys).groupBy(keys)
        sites = spool(sites.agg(F.sum(score).alias("good"), count("*").alias("seen")))
        with_parent_rate = (
            sites.join(parent_rates, keys[:-1])
            if parent_rates
            else sites.withColumn("rate", global_rate)
        )
        strength = estimate_prior_strength(
            with_parent_rate, score_sum, n_documents, col("rate")
        )
        rate = posterior_mean_rate(score_sum, n_documents, col("rate"), strength)
        parent_rates = with_parent_rate.select(*keys, rate.alias("rate"))

        leave_one_out = coalesce(
            posterior_mean_rate(
                score_sum - score, n_documents - 1, row_prior, strength
            ),
            row_prior,
        )
        row_prior = col(f"{level}_prior")
        result = result.join(sites, keys, "left").select(
            *result.columns, leave_one_out.alias(f"{level}_prior")
        )
    return result


def _with_posterior(
    df: DataFrame, model_name: str, baseline_log_odds: float
) -> DataFrame:
    """Add a model's text probability, the site priors derived from it, and the posterior probability."""
    log_odds = col(model_name)
    with_priors = with_site_priors(
        df.withColumn("text_probability", _probability(log_odds))
    )
    prior = least(greatest("path_prior", lit(_MIN_RATE)), lit(1 - _MIN_RATE))
    return with_priors.withColumn(
        f"{model_name}_probability",
        _probability(log_odds - baseline_log_odds + log(prior / (1 - prior))),
    )


def _first_path_segment(url: Column) -> Column:
    is_url = try_parse_url(url, lit("HOST")).isNotNull()
    segment = regexp_extract(try_parse_url(url, lit("PATH")), "^/([^/]*)/", 1)
    return when(is_url, segment).otherwise(url)


def _select_valid_labels(labels: DataFrame, label_column: str) -> DataFrame:
    """Return distinct (`doc_id`, `label`) pairs where `doc_id` is not null and `label_column` is 0 or 1."""
    pairs = labels.select(
        "doc_id", quoted_col(label_column).cast("double").alias("label")
    )
    return pairs.filter(col("doc_id").isNotNull() & col("label").isin(0, 1)).distinct()


def _probability(log_odds: Column) -> Column:
    return coalesce(1 / (1 + exp(-log_odds)), lit(0.0))
