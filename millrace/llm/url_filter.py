"""Filter URLs using site rules and association rules mined from labelled URLs.

Spark's FP-growth finds sets of URL tokens associated with a verdict. The classifier consists of the
rules that meet the support and confidence thresholds and aren't made redundant by a simpler rule
(Liu, Hsu and Ma, 1998). Each rule's rarest token is its join key, so a URL is compared only with
rules it could match. No Python code runs on executors.
"""

import string
from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.operators.skew import lookup_join
from millrace.scratch import materialize, measured
from millrace.sizing import broadcast_if_small, get_shuffle_partitions

ALLOW, BLOCK = "allow", "block"

# Keywords that gambling, pornography, pharmacy spam and piracy sites use to describe themselves.
BLOCKED_WORDS = (
    *("bets", "betting", "casino", "jackpot", "poker"),
    *("adult", "escorts", "porn", "xxx"),
    *("cialis", "pills", "viagra"),
    *("keygen", "warez"),
)

_DESCRIPTIVE_TAG_PATTERN = (
    r"(?i)<(?:title|h1|footer)\b[^<>]*+>((?:[^<]++|<(?!/?(?:title|h1|footer)\b))*+)"
)
_URL = r"://([^/?#]*)([^?#]*)([^#]*)"
_VERDICT_ITEM = "verdict:"


class SiteRule(NamedTuple):
    """A verdict for a host and all its subdomains, on paths that start with ``path``."""

    host: str
    path: str
    verdict: str


def with_site_rule(pages: DataFrame, rules: Sequence[SiteRule]) -> DataFrame:
    """Add each ``url``'s ``host`` and ``path``, the longest matching ``rule`` and its ``verdict``.

    The host follows the first ``://``, with A-Z lowercased. Host and path are empty if the URL is
    null or has no ``://``. Rule and verdict are null if no rule matches; ties in length go to the
    first rule listed. Existing columns with these four names are overwritten.
    """
    host, path = F.col("host"), F.col("path")
    matches = [
        F.when(
            F.concat(F.lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            F.lit([rule.host + rule.path, rule.verdict]),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    longest_match = F.coalesce(*matches, F.lit(None).cast("array<string>"))
    normalized_host = F.translate(
        _url_part(1), string.ascii_uppercase, string.ascii_lowercase
    )
    parsed_pages = pages.withColumns({"host": normalized_host, "path": _url_part(2)})
    return parsed_pages.withColumns(
        {"rule": longest_match[0], "verdict": longest_match[1]}
    )


def content_verdict(blocked_words: Sequence[str] = BLOCKED_WORDS) -> Column:
    """Label a fetched page from its ``html``, independently of its URL.

    A page is blocked if its title, main headings or footer contain a blocked word. Pages without
    ``html`` get a null label. Some label noise is acceptable because only high-confidence rules
    are kept.
    """
    tag_html = F.array_join(
        F.regexp_extract_all("html", F.lit(_DESCRIPTIVE_TAG_PATTERN), 1), " "
    )
    visible_text = F.lower(F.regexp_replace(tag_html, "<[^<>]*+>", " "))
    words = F.regexp_extract_all(visible_text, F.lit(r"\p{L}+"), 0)
    is_blocked = F.arrays_overlap(words, F.lit(list(blocked_words)))
    return F.when(F.col("html") != "", F.when(is_blocked, BLOCK).otherwise(ALLOW))


def url_tokens() -> Column:
    """Return the distinct words in the ``url``'s host, path and query, prefixed by component."""

    def tokenize_part(prefix: str, group_index: int) -> Column:
        words = F.regexp_extract_all(
            F.lower(_url_part(group_index)), F.lit(r"\p{L}+"), 0
        )
        return F.transform(words, lambda word: F.concat(F.lit(f"{prefix}:"), word))

    tokens = F.concat(
        tokenize_part("host", 1), tokenize_part("path", 2), tokenize_part("query", 3)
    )
    return F.sort_array(F.array_distinct(tokens))


def mine_rules(
    labelled: DataFrame,
    min_support: float = 0.01,
    min_confidence: float = 0.95,
    min_urls: int = 5,
    tokens_per_url: int = 10,
) -> DataFrame:
    """Mine association rules from all rows of ``labelled (url, verdict)`` with a non-null verdict.

    A rule assigns its ``verdict`` to URLs that contain all of its ``tokens``. Its ``support``, the
    number of rows it holds for, must reach both ``min_urls`` and the fraction ``min_support`` of
    all labelled rows. Its confidence must reach ``min_confidence``. ``key`` is its rarest token.

    FP-growth enumerates every subset of a frequent URL's tokens, so it receives only each URL's
    ``tokens_per_url`` most predictive tokens. Itemsets in longer URLs are extended one token at a
    time. This limit only affects how the work is split: the rules are the same for any value, and
    support is counted over all tokens.
    """
    examples = labelled.filter(F.isnotnull("verdict")).select(
        url_tokens().alias("has"), "verdict"
    )
    examples = materialize(
        examples.groupBy("has", "verdict").agg(F.count("*").alias("urls"))
    )
    total = examples.agg(F.sum("urls")).first()[0] or 1
    min_count = max(min_urls, min_support * total)
    frequent_tokens = measured(_frequent_tokens(examples, min_count))
    ranked = materialize(_rank_tokens(examples, frequent_tokens))
    baskets = materialize(_build_baskets(ranked, tokens_per_url))
    model = FPGrowth(
        itemsCol="items", minSupport=min(1.0, (min_count - 0.5) / total)
    ).fit(baskets)
    long_url_itemsets = _mine_long_url_itemsets(ranked, tokens_per_url, min_count)
    itemsets = reduce(
        DataFrame.union, long_url_itemsets, model.freqItemsets.select("items")
    )
    candidates = measured(_key_by_rarest_token(itemsets, frequent_tokens))

    support = F.sum(F.when(F.col("label") == F.col("verdict"), F.col("urls")))
    rules = measured(
        _join_matching_rules(examples.withColumnRenamed("verdict", "label"), candidates)
        .groupBy("key", "tokens", "verdict")
        .agg(support.alias("support"), (support / F.sum("urls")).alias("confidence"))
        .filter(
            (F.col("support") >= min_count) & (F.col("confidence") >= min_confidence)
        )
    )
    return measured(_drop_redundant_rules(rules))


def with_mined_verdict(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add or overwrite ``mined_rule`` and ``mined_verdict`` using each ``url``'s best rule.

    Rules are ranked by highest confidence, highest support, fewest tokens and then sort order. URLs
    that match no rule, including null URLs, get the ``default`` verdict. Each input row produces
    one output row, including duplicates. Long URLs are matched on all their tokens, and each
    distinct token set is matched only once. Empty input returns an empty DataFrame.
    """
    rank = F.struct(
        -F.col("confidence"), -F.col("support"), F.size("tokens"), "tokens", "verdict"
    )
    best_rules = measured(
        _join_matching_rules(pages.select(url_tokens().alias("has")).distinct(), rules)
        .groupBy("has")
        .agg(F.min(rank).alias("best"))
    )
    tokenized_pages = pages.select(
        F.struct("*").alias("row"), url_tokens().alias("has")
    )
    new_cols = {
        "mined_rule": F.array_join("best.tokens", " "),
        "mined_verdict": F.coalesce("best.verdict", F.lit(default)),
    }
    page_cols = {
        name: F.col("row")[name]
        for name in pages.columns
        if name.lower() not in new_cols
    }
    return lookup_join(tokenized_pages, best_rules, ["has"], "left").select(
        *(value.alias(name) for name, value in (page_cols | new_cols).items())
    )


def _url_part(group_index: int) -> Column:
    return F.regexp_extract(F.coalesce("url", F.lit("")), _URL, group_index)


def _frequent_tokens(examples: DataFrame, min_count: float) -> DataFrame:
    """Return tokens that meet minimum support, with ``frequency`` and top verdict ``share``."""
    return (
        examples.select(F.explode("has").alias("token"), "verdict", "urls")
        .groupBy("token", "verdict")
        .agg(F.sum("urls").alias("urls"))
        .groupBy("token")
        .agg(F.max("urls").alias("most"), F.sum("urls").alias("frequency"))
        .filter(F.col("most") >= min_count)
        .select(
            "token", "frequency", (F.col("most") / F.col("frequency")).alias("share")
        )
    )


def _rank_tokens(examples: DataFrame, frequent_tokens: DataFrame) -> DataFrame:
    """Collect each example's frequent tokens into ``telling``, most predictive first."""
    sorted_tokens = F.sort_array(
        F.collect_list(F.struct("share", "frequency", "token")), asc=False
    )
    return (
        examples.select(F.xxhash64("has").alias("example"), "verdict", "urls", "has")
        .withColumn("token", F.explode("has"))
        .join(broadcast_if_small(frequent_tokens), "token")
        .groupBy("example", "verdict", "urls")
        .agg(sorted_tokens.alias("telling"))
    )


def _items(tokens: Column) -> Column:
    return F.array_append(tokens, F.concat(F.lit(_VERDICT_ITEM), "verdict")).alias(
        "items"
    )


def _build_baskets(ranked: DataFrame, max_tokens: int) -> DataFrame:
    """Build one basket of ``items`` per labelled URL from its top-ranked tokens and its verdict."""
    # FP-growth doesn't support weights, so baskets are repeated. Chunking the repeats spreads a
    # frequent basket across tasks to avoid skew.
    chunk_size = 10_000
    repeats = F.array_repeat(
        F.lit(0), F.least(F.lit(chunk_size), F.expr("urls - done")).cast("int")
    )
    return (
        ranked.select(_items(F.slice("telling.token", 1, max_tokens)), "urls")
        .withColumn(
            "done",
            F.explode(F.sequence(F.lit(0), F.col("urls") - 1, F.lit(chunk_size))),
        )
        .repartition(get_shuffle_partitions(ranked.sparkSession), "items", "done")
        .select("items", F.explode(repeats))
        .select("items")
    )


def _mine_long_url_itemsets(
    ranked: DataFrame, max_tokens: int, min_count: float
) -> Iterator[DataFrame]:
    """Yield the frequent itemsets of URLs that exceed ``max_tokens``, in order of itemset size.

    Each itemset is extended from its rarest token until more tokens could only produce redundant
    rules: either all matching URLs share a verdict, or the last token excluded none of them.
    """
    is_long = F.size("telling") > max_tokens
    if ranked.filter(is_long).isEmpty():
        return
    rarest_first = F.sort_array(
        F.transform("telling", lambda token: token.dropFields("share"))
    )
    prefixes = ranked.select(
        "verdict",
        "urls",
        is_long.alias("is_long"),
        F.array().cast("array<string>").alias("tokens"),
        rarest_first["token"].alias("rest"),
        F.lit(None).cast("long").alias("urls_before"),
    )
    extension_cols = {
        "tokens": F.array_append("tokens", F.col("token")),
        "rest": F.slice("rest", F.col("at") + 2, F.size("rest")),
    }
    agg_exprs = F.sum("urls").alias("urls"), F.bool_or("is_long").alias("is_long")
    supported = F.collect_list(
        F.when(F.col("urls") >= min_count, F.col("verdict"))
    ).alias("supported")
    while True:
        extended = prefixes.select("*", F.posexplode("rest").alias("at", "token"))
        extended = extended.withColumns(extension_cols).drop("at", "token")
        counts = materialize(
            extended.groupBy("tokens", "urls_before", "verdict")
            .agg(*agg_exprs)
            .groupBy("tokens", "urls_before")
            .agg(supported, F.count("*").alias("verdicts"), *agg_exprs)
            .filter(F.col("is_long") & (F.size("supported") > 0))
            .filter(~F.col("urls").eqNullSafe(F.col("urls_before")))
        )
        yield counts.withColumn("verdict", F.explode("supported")).select(
            _items(F.col("tokens"))
        )
        ambiguous = counts.filter("verdicts > 1").select(
            "tokens", F.col("urls").alias("urls_before")
        )
        if ambiguous.isEmpty():
            return
        prefixes = materialize(
            lookup_join(extended.drop("urls_before"), ambiguous, ["tokens"])
        )


def _key_by_rarest_token(itemsets: DataFrame, frequent_tokens: DataFrame) -> DataFrame:
    """Convert itemsets with one verdict to candidate rules: ``tokens``, ``verdict`` and ``key``."""
    verdicts = F.filter("items", lambda item: item.startswith(_VERDICT_ITEM))
    return (
        itemsets.filter(F.size(verdicts) == 1)
        .select(
            F.sort_array(F.array_except("items", verdicts)).alias("tokens"),
            F.substr(verdicts[0], F.lit(len(_VERDICT_ITEM) + 1)).alias("verdict"),
        )
        .withColumn("token", F.explode("tokens"))
        .join(broadcast_if_small(frequent_tokens), "token")
        .groupBy("tokens", "verdict")
        .agg(F.min_by("token", F.struct("frequency", "token")).alias("key"))
    )


def _join_matching_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join rows to rules on ``key``, keeping matches where ``tokens`` is a subset of ``has``."""
    candidates = df.withColumn("key", F.explode("has")).join(
        broadcast_if_small(rules), "key"
    )
    return candidates.filter(F.size(F.array_except("tokens", "has")) == 0)


def _drop_redundant_rules(rules: DataFrame) -> DataFrame:
    """Drop a rule if a more general one has the same verdict and at least the same confidence."""
    supersets = rules.select("tokens", F.struct("verdict", "confidence")).toDF(
        "has", "own"
    )
    redundant = _join_matching_rules(supersets, rules).filter(
        (F.size("tokens") < F.size("has"))
        & (F.col("verdict") == F.col("own.verdict"))
        & (F.col("confidence") >= F.col("own.confidence"))
    )
    redundant_keys = redundant.select(F.col("has").alias("tokens"), "verdict")
    return rules.join(redundant_keys, ["tokens", "verdict"], "left_anti")
