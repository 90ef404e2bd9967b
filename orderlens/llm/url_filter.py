"""URL filtering: allow or block pages by rule, falling back to a model when no rule matches.

The model is a Spark ML gradient-boosted tree classifier trained on lexical features. Feature
extraction and inference run in the JVM, and classifying a table requires no shuffle.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.columns import build_struct
from orderlens.llm.documents import lower_ascii, unique_column_name
from orderlens.workspace import materialize, scratch_scope

ALLOW, BLOCK = "allow", "block"
MAX_TRAINING_URLS = 100_000

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Minimum share of labelled URLs an affix needs to get its own block rate. This caps the
# cardinality at 1,000 per affix type.
_MIN_AFFIX_SHARE = 0.001
# Pseudo-count that smooths each affix's block rate towards the overall rate.
_PRIOR_URLS = 10


@dataclass(frozen=True)
class UrlModel:
    """Overall and per-affix block rates, plus the GBT model if there was enough data to fit one."""

    block_rate: float
    affix_rates: Mapping[str, float]
    trees: GBTClassificationModel | None = None


def match_rules(pages_df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the matching ``rule`` and its ``verdict``.

    ``rules`` maps a host and path prefix, such as ``example.org/es/``, to ``allow`` or ``block``.
    A rule matches its host and all subdomains. The longest rule takes precedence, with ties going
    to ``block``. If no rule matches, ``rule`` and ``verdict`` are null. A URL that is null or has
    no ``://`` gets an empty host and path. Hosts are ASCII case-insensitive; paths are
    case-sensitive.
    """
    if not set(rules.values()) <= {ALLOW, BLOCK}:
        raise ValueError(f"A rule must {ALLOW} or {BLOCK}")

    def matches(rule: str) -> Column:
        host, slash, path = rule.partition("/")
        in_domain = F.concat(F.lit("."), "host").endswith(
            lower_ascii(F.lit(f".{host}"))
        )
        return in_domain & F.col("path").startswith(slash + path)

    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule), rules[rule] != BLOCK, rule)
    )
    best_match = F.coalesce(
        *[
            F.when(matches(r), build_struct(rule=F.lit(r), verdict=F.lit(rules[r])))
            for r in sorted_rules
        ],
        F.lit(None).cast("struct<rule: string, verdict: string>"),
    )
    parsed_df = pages_df.withColumns({"host": _host(), "path": _path()})
    return parsed_df.withColumns(
        {"rule": best_match["rule"], "verdict": best_match["verdict"]}
    )


def train_url_model(
    labelled_df: DataFrame,
    max_urls: int = MAX_TRAINING_URLS,
    trees: int = 12,
    max_depth: int = 4,
) -> UrlModel:
    """Train a model on rows with a ``url`` and a ``verdict``, ignoring null verdicts.

    Affix block rates are computed over all labelled rows. The trees are fitted on a hash-based
    sample of at most ``max_urls`` distinct rows. With only one class, the model always predicts
    that class; with no labelled rows, it allows everything.
    """
    label = (F.col("verdict") == BLOCK).cast("double").alias("label")
    examples_df = labelled_df.select("url", label).filter(F.isnotnull("label"))
    num_examples, block_rate = examples_df.agg(F.count("*"), F.avg("label")).first()
    if block_rate in (None, 0, 1):
        return UrlModel(block_rate or 0.0, {})

    smoothed_rate = (F.sum("label") + _PRIOR_URLS * block_rate) / (
        F.count("*") + _PRIOR_URLS
    )
    affix_rates_df = (
        examples_df.select(F.explode(F.array(*_affixes())).alias("affix"), "label")
        .groupBy("affix")
        .agg(smoothed_rate.alias("rate"), F.count("*").alias("urls"))
        .filter(F.col("urls") >= _MIN_AFFIX_SHARE * num_examples)
    )
    model = UrlModel(
        block_rate, {row.affix: row.rate for row in affix_rates_df.collect()}
    )

    hash_bucket = F.pmod(F.xxhash64("url"), F.lit(num_examples))
    sample_df = examples_df.filter(hash_bucket < 2 * max_urls).distinct()
    sample_df = sample_df.orderBy(hash_bucket, "url", "label").limit(max_urls)
    with scratch_scope(labelled_df.sparkSession):
        train_df = materialize(
            sample_df.select(_features(model).alias("features"), "label")
        )
        if train_df.isEmpty():
            return model
        gbt = GBTClassifier(maxIter=trees, maxDepth=max_depth, stepSize=0.3, seed=42)
        return replace(model, trees=gbt.fit(train_df))


def score_urls(pages_df: DataFrame, model: UrlModel) -> DataFrame:
    """Add ``block_score``, the predicted block probability. A null ``url`` is scored as empty."""
    if model.trees is None:
        return pages_df.withColumn("block_score", F.lit(model.block_rate))
    features_col = unique_column_name(pages_df, "features")
    prob_col = unique_column_name(pages_df, "chances")
    gbt_model = (
        model.trees.copy().setFeaturesCol(features_col).setProbabilityCol(prob_col)
    )
    gbt_model = gbt_model.setRawPredictionCol("").setPredictionCol("")
    scored_df = gbt_model.transform(pages_df.withColumn(features_col, _features(model)))
    return scored_df.withColumn("block_score", vector_to_array(prob_col)[1]).drop(
        features_col, prob_col
    )


def classify_urls(
    pages_df: DataFrame,
    rules: Mapping[str, str],
    model: UrlModel,
    threshold: float = 0.5,
) -> DataFrame:
    """Apply ``match_rules`` and ``score_urls``; block unmatched URLs scoring above ``threshold``.

    The verdict depends only on the full ``url``, so duplicate rows get the same verdict. Null or
    empty URLs fall back to the model, and empty input returns an empty result. Existing columns
    are preserved unless their names collide with one of the five added columns.
    """
    predicted_verdict = F.when(F.col("block_score") > threshold, BLOCK).otherwise(ALLOW)
    scored_df = score_urls(match_rules(pages_df, rules), model)
    return scored_df.withColumn("verdict", F.coalesce("verdict", predicted_verdict))


def _url() -> Column:
    return F.coalesce("url", F.lit(""))


def _host() -> Column:
    return lower_ascii(F.regexp_extract(_url(), _URL_PARTS_PATTERN, 1))


def _path() -> Column:
    return F.regexp_extract(_url(), _URL_PARTS_PATTERN, 2)


def _affixes() -> list[Column]:
    """Return the TLD, domain, file extension and first folder, each prefixed with its type."""
    affixes = {
        "top-level domain": F.substring_index(_host(), ".", -1),
        "domain": F.substring_index(_host(), ".", -2),
        "extension": F.regexp_extract(_path(), r"\.(\w{1,8})\z", 1),
        "folder": F.regexp_extract(_path(), r"\A/([^/]*)/", 1),
    }
    return [
        F.concat(F.lit(f"{affix_type} "), affix)
        for affix_type, affix in affixes.items()
    ]


def _features(model: UrlModel) -> Column:
    url = _url()
    host = _host()
    path = _path()
    query = F.regexp_extract(_url(), _URL_PARTS_PATTERN, 3)
    url_length = F.greatest(F.length(url), F.lit(1))
    affix_rates = F.map_from_arrays(
        F.lit(list(model.affix_rates)).cast("array<string>"),
        F.lit(list(model.affix_rates.values())).cast("array<double>"),
    )
    features = [
        *[F.length(part) for part in (url, host, path, query)],
        _count_matches(path, "/"),
        _count_matches(host, r"\."),
        _count_matches(host, "-"),
        _count_matches(url, "[0-9]") / url_length,
        _count_matches(host, "[0-9]") / F.greatest(F.length(host), F.lit(1)),
        _entropy(url),
        _count_matches(query, "[^&]+"),
        F.length(F.substring_index(host, ".", -1)),
        *[
            F.coalesce(affix_rates[affix], F.lit(model.block_rate))
            for affix in _affixes()
        ],
    ]
    return array_to_vector(F.array(*[feature.cast("double") for feature in features]))


def _count_matches(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern))


def _entropy(text: Column) -> Column:
    """Compute Shannon entropy in bits per character in one pass over the sorted characters."""

    def n_log_n(count: Column) -> Column:
        return count * F.log2(F.greatest(count, F.lit(1)))

    def accumulate(acc: Column, char: Column) -> Column:
        run_length = F.when(char == acc["last"], acc["run"] + 1).otherwise(1)
        n_log_n_sum = acc["weights"] + n_log_n(run_length) - n_log_n(run_length - 1)
        return build_struct(last=char, run=run_length, weights=n_log_n_sum)

    initial = build_struct(last=F.lit(""), run=F.lit(0), weights=F.lit(0.0))
    n_log_n_sum = F.aggregate(F.sort_array(F.split(text, "")), initial, accumulate)[
        "weights"
    ]
    return (n_log_n(F.length(text)) - n_log_n_sum) / F.greatest(
        F.length(text), F.lit(1)
    )
