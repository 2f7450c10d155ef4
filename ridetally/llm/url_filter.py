"""URL filtering with explicit allow/block rules and a classifier fallback."""

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    get,
    greatest,
    lit,
    lower,
    regexp_extract,
    split,
    struct,
    transform,
    translate,
    when,
)

from ridetally.llm.columns import let

ALLOW, BLOCK = "allow", "block"
NGRAM_SIZES = (3, 4, 5)
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_GRAMS = "_llm_grams"
_FEATURES = "_llm_features"
_ODDS = "_llm_odds"


def fit_url_model(
    labelled: DataFrame, n_features: int = 1 << 16, reg_param: float = 0.002
) -> PipelineModel | None:
    """Fit a logistic regression that predicts `blocked` from hashed character n-grams of `url`.

    Rows with a null in either column are dropped. Returns None if no rows remain.
    """
    training = labelled.select(
        "url", col("blocked").cast("double").alias("label")
    ).dropna()
    if training.isEmpty():
        return None
    hashing = HashingTF(
        inputCol=_GRAMS, outputCol=_FEATURES, numFeatures=n_features, binary=True
    )
    regression = LogisticRegression(
        featuresCol=_FEATURES,
        probabilityCol=_ODDS,
        rawPredictionCol="",
        predictionCol="",
        regParam=reg_param,
        standardization=False,
        maxIter=40,
    )
    return Pipeline(stages=[hashing, regression]).fit(
        _with_ngrams(with_host_and_path(training))
    )


def filter_urls(
    pages: DataFrame,
    rules: Mapping[str, str],
    model: PipelineModel | None,
    threshold: float = 0.5,
) -> DataFrame:
    """Classify each row's `url` as allowed or blocked, without a shuffle.

    `rules` maps a host and path prefix, such as `example.net/en/`, to `allow` or `block`. A rule
    matches its host and all subdomains. The longest matching rule takes precedence, with ties
    going to the longer host. Unmatched URLs are blocked if their predicted probability exceeds
    `threshold`, or allowed with probability 0 if there is no model. A null URL, or one without
    `://`, has an empty host and path and is also allowed with probability 0. Duplicate rows get
    the same verdict.

    Adds `host`, `path`, `rule`, `block_probability` and `verdict`, replacing any existing columns
    with those names. Long URLs are not truncated, and empty input returns an empty DataFrame.
    """
    if invalid_verdicts := set(rules.values()) - {ALLOW, BLOCK}:
        raise ValueError(f"a rule must allow or block, not {sorted(invalid_verdicts)}")
    scored = with_host_and_path(pages)
    probability = lit(0.0)
    if model:
        scored = model.transform(_with_ngrams(scored.drop(_FEATURES, _ODDS)))
        is_blank = concat("host", "path") == ""
        probability = when(is_blank, 0.0).otherwise(vector_to_array(col(_ODDS))[1])
    best_match = get(F.filter(_sort_rules_by_precedence(rules), _matches_rule), 0)
    predicted = when(col("block_probability") > threshold, BLOCK).otherwise(ALLOW)
    return (
        scored.withColumn("block_probability", probability)
        .withColumns(
            {
                "rule": best_match.rule,
                "verdict": coalesce(best_match.verdict, predicted),
            }
        )
        .drop(_GRAMS, _FEATURES, _ODDS)
    )


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Add `host` (ASCII-lowercased) and `path`, parsed from `url` after the first `://`."""
    url = coalesce("url", lit(""))
    host, path = (
        regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    lowercase_host = translate(host, ascii_uppercase, ascii_lowercase)
    return pages.withColumns({"host": lowercase_host, "path": path})


def _sort_rules_by_precedence(rules: Mapping[str, str]) -> Column:
    parsed = [(rule, verdict, *rule.partition("/")) for rule, verdict in rules.items()]
    parsed.sort(key=lambda parts: (len(parts[0]), len(parts[2])), reverse=True)
    entries = (
        struct(*map(lit, (rule, verdict, host.lower(), slash + path)))
        for rule, verdict, host, slash, path in parsed
    )
    fields = "rule: string, verdict: string, host: string, path: string"
    return array(*entries).cast(f"array<struct<{fields}>>")


def _matches_rule(rule: Column) -> Column:
    host_matches = concat(lit("."), "host").endswith(concat(lit("."), rule.host))
    return host_matches & col("path").startswith(rule.path)


def _with_ngrams(urls: DataFrame) -> DataFrame:
    return urls.withColumn(_GRAMS, concat(_hash_ngrams("host"), _hash_ngrams("path")))


def _hash_ngrams(col_name: str) -> Column:
    """Hash a column's character n-grams after normalizing separators to `.` and digits to `0`."""

    def hash_ngrams_of_size(chars: Column, size: int) -> Column:
        def hash_ngram(_: Column, start: Column) -> Column:
            return F.hash(lit(col_name), *(get(chars, start + i) for i in range(size)))

        return F.slice(
            transform(chars, hash_ngram), 1, greatest(F.size(chars) - size + 1, lit(0))
        )

    normalized = translate(lower(col_name), "123456789-_/", "000000000...")
    chars = split(concat(lit("."), normalized, lit(".")), "")
    return let(
        chars,
        lambda arr: concat(*(hash_ngrams_of_size(arr, size) for size in NGRAM_SIZES)),
    )
