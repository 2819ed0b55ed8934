"""URL filtering: allow and block rules first, then gradient-boosted trees on lexical features."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    arrays_overlap,
    avg,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    get,
    greatest,
    length,
    lit,
    log2,
    lower,
    regexp_count,
    regexp_extract,
    replace,
    split,
    substring_index,
    when,
    xxhash64,
    zeroifnull,
)

from millwright.llm.columns import ascii_lower, constant, coalesce_to_empty
from millwright.sources.scratch import briefly_staged, stage

# Hostname terms that usually indicate gambling, adult, pharmacy, advertising or spam sites.
ABUSE_TERMS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "warez",
    "xxx",
)
TRAINING_ROWS = 50_000
TRAINING_ROWS_PER_TASK = 10_000
# Pseudo-count used to smooth each suffix's block rate toward the overall rate.
SUFFIX_PRIOR_ROWS = 20
SUFFIXES = ("host_suffix", "file_suffix")


@dataclass(frozen=True)
class UrlModel:
    """A GBT model and its suffix statistics. `trees` is None unless the training data contains both classes."""

    block_rate: float
    suffix_statistics: tuple[DataFrame, ...] = ()
    trees: GBTClassificationModel | None = None

    def score(self, urls: DataFrame) -> DataFrame:
        """Add `score`, the probability that a URL should be blocked, to rows with `url`, `host` and `path`."""
        if self.trees is None:
            return urls.withColumn("score", lit(self.block_rate))
        scored = self.trees.transform(
            _with_features(urls, self.suffix_statistics, self.block_rate)
        )
        return scored.select(
            *urls.columns, vector_to_array("probability")[1].alias("score")
        )


def classify_urls(
    pages: DataFrame, rules: Mapping[str, str], model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Classify each page's `url`, returning `page_id`, `host`, `path`, the matched `rule`, `verdict` and `score`.

    `rules` maps a host and path prefix, such as "example.org/es/", to "allow" or "block"; any other value
    raises `ValueError`. A rule matches its host and all subdomains, ignoring the case of the host. A rule
    without "/" matches every path. The longest matching rule takes precedence, with ties broken by the
    longer host. If no rule matches, the URL is blocked when its model score exceeds `threshold`.

    A null URL, or one without "://", has an empty host and path and falls back to the model. URLs are
    never truncated. Each input row produces one output row regardless of its id, and empty input returns
    an empty result. Other columns are ignored.
    """
    if invalid_verdicts := set(rules.values()) - {"allow", "block"}:
        raise ValueError(f"a rule must allow or block, not {sorted(invalid_verdicts)}")
    scored = model.score(_with_url_parts(pages.select("page_id", "url"))).withColumn(
        "deciding", _best_matching_rule(rules)
    )
    verdict = coalesce(
        "deciding.verdict", when(col("score") > threshold, "block").otherwise("allow")
    )
    return scored.select(
        "page_id", "host", "path", "deciding.rule", verdict.alias("verdict"), "score"
    )


def label_by_terms(pages: DataFrame, terms: Sequence[str] = ABUSE_TERMS) -> DataFrame:
    """Weakly label an unreviewed crawl, returning `url` and `blocked` (whether any host token is in `terms`)."""
    tokens = split("host", "[^a-z0-9]+")
    return _with_url_parts(pages.select("url")).select(
        "url", arrays_overlap(tokens, lit(list(terms))).alias("blocked")
    )


def train_url_model(
    labeled_urls: DataFrame,
    max_rows: int = TRAINING_ROWS,
    n_trees: int = 12,
    depth: int = 4,
) -> UrlModel:
    """Train on up to `max_rows` distinct (`url`, `blocked`) rows, sampled by smallest URL hash.

    Rows with a null in either column are ignored.
    """
    examples = (
        labeled_urls.select("url", col("blocked").cast("double").alias("label"))
        .dropna()
        .distinct()
    )
    sample = _with_url_parts(
        examples.orderBy(xxhash64("url"), "url", "label").limit(max_rows)
    )
    with briefly_staged(sample, count("*"), avg("label")) as (
        sample,
        n_rows,
        block_rate,
    ):
        if block_rate in (None, 0, 1):
            return UrlModel(block_rate or 0.0)
        rate = (F.sum("label") + SUFFIX_PRIOR_ROWS * block_rate) / (
            count("*") + SUFFIX_PRIOR_ROWS
        )
        statistics = tuple(
            stage(
                sample.groupBy(name).agg(
                    rate.alias(f"{name}_rate"),
                    (count("*") / n_rows).alias(f"{name}_share"),
                )
            )
            for name in SUFFIXES
        )
        train_df = _with_features(sample, statistics, block_rate).repartition(
            n_rows // TRAINING_ROWS_PER_TASK + 1
        )
        classifier = GBTClassifier(
            maxIter=n_trees, maxDepth=depth, stepSize=0.3, seed=0, checkpointInterval=-1
        )
        return UrlModel(block_rate, statistics, classifier.fit(train_df))


def _best_matching_rule(rules: Mapping[str, str]) -> Column:
    """Return the `rule` and `verdict` that best match `host` and `path`.

    The rules are embedded as a single literal to keep the query plan flat.
    """
    entries = []
    for name, verdict in rules.items():
        host, slash, path = name.partition("/")
        suffix = f".{host}".encode().lower().decode()
        entries.append(
            {"rule": name, "verdict": verdict, "suffix": suffix, "prefix": slash + path}
        )
    entries.sort(
        key=lambda entry: (-len(entry["rule"]), -len(entry["suffix"]), entry["rule"])
    )
    rule_array = constant(
        entries,
        "array<struct<rule:string, verdict:string, suffix:string, prefix:string>>",
    )
    host, path = concat(lit("."), "host"), col("path")
    return get(
        F.filter(
            rule_array,
            lambda entry: host.endswith(entry["suffix"])
            & path.startswith(entry["prefix"]),
        ),
        0,
    )


def _with_url_parts(urls: DataFrame) -> DataFrame:
    url = coalesce_to_empty("url")
    host, path = (
        regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    return urls.withColumns(
        {"url": url, "host": ascii_lower(host), "path": path}
    ).withColumns(
        {
            "host_suffix": substring_index("host", ".", -1),
            "file_suffix": lower(regexp_extract("path", r"\.(\w{1,8})\z", 1)),
        }
    )


def _with_features(
    urls: DataFrame, suffix_statistics: Sequence[DataFrame], block_rate: float
) -> DataFrame:
    def count_matches(text: Column | str, pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    query = regexp_extract("url", r"\A[^?#]*\?([^#]*)", 1)
    path_depth = count_matches("path", "/[^/]")
    n_parameters = count_matches(query, "[^&;]+")
    features = [
        path_depth,
        count_matches("host", r"\."),
        count_matches("host", "-"),
        n_parameters,
        length(query),
    ]
    for part in ("url", "host", "path"):
        digit_ratio = count_matches(part, "[0-9]") / greatest(length(part), lit(1))
        features += [length(part), digit_ratio, _entropy(col(part))]
    for name, statistics in zip(SUFFIXES, suffix_statistics):
        # Safe to broadcast: one row per suffix in the training sample, so at most `max_rows`.
        urls = urls.join(broadcast(statistics), name, "left")
        features += [
            length(name),
            coalesce(f"{name}_rate", lit(block_rate)),
            zeroifnull(f"{name}_share"),
        ]
    return urls.withColumn(
        "features", array_to_vector(array(*features).cast("array<double>"))
    )


def _entropy(text: Column) -> Column:
    """Compute the character-level Shannon entropy in bits."""

    def add_entropy_term(acc: Column, character: Column) -> Column:
        probability = 1 - length(replace(text, character)) / length(text)
        return acc - probability * log2(probability)

    return aggregate(
        array_remove(array_distinct(split(text, "")), ""), lit(0.0), add_entropy_term
    )
