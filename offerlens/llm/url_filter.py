"""Allow or block pages by their address: rules by host and path first, boosted trees for the rest.

The trees see only the address: its length, depth, digits, entropy, parameters, and
how the addresses under the same domain suffix look. Addresses that a rule decides are the
labelled examples; at most ``SAMPLE`` of them, by a hash of the address, train the trees.

A null address, or one without ``://``, has an empty host and path and fits no rule.
Without examples of both kinds, all addresses that no rule decides are allowed.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.session import stored

#: (host, start of the path, verdict); a rule holds for all subdomains, and the longest that fits wins.
RULES = (
    ("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"), ("com", "/de/", "block"),
)
SAMPLE = 20_000
TREES, DEPTH = 10, 3
FEATURES = ("url_length", "host_length", "depth", "digit_share", "entropy", "parameters", "hyphens", "suffix_pages", "suffix_depth", "suffix_digits")
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def with_parts(pages: DataFrame) -> DataFrame:
    """``host`` and ``path`` of each ``url``."""
    url = F.coalesce("url", F.lit(""))
    return pages.withColumns({
        "host": F.translate(F.regexp_extract(url, "(?s)^.*?://([^/?#]*)", 1), CAPITALS, CAPITALS.lower()),
        "path": F.regexp_extract(url, "(?s)^.*?://[^/?#]*([^?#]*)", 1),
    })


def ruled(rules: tuple = RULES) -> tuple[Column, Column]:
    """The rule that decides a page (by ``host`` and ``path``) and its verdict; null where none fits."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for host, start, says in sorted(rules, key=lambda x: len(x[0] + x[1])):
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(start)
        rule, verdict = F.when(fits, host + start).otherwise(rule), F.when(fits, says).otherwise(verdict)
    return rule, verdict


def with_features(pages: DataFrame) -> DataFrame:
    """Numbers that describe each address, and the means over all addresses with the same domain suffix."""
    url = F.coalesce("url", F.lit(""))
    length = F.greatest(F.length(url), F.lit(1))
    count = lambda x, pattern: F.regexp_count(x, F.lit(pattern)).cast("double")
    letters = F.array_distinct(F.split(url, ""))
    share = lambda c: (F.length(url) - F.length(F.replace(url, c, F.lit("")))) / length
    bits = F.aggregate(
        F.filter(letters, lambda c: c != ""), F.lit(0.0), lambda total, c: total - share(c) * F.log2(share(c))
    )
    own = pages.withColumns({
        "url_length": F.length(url).cast("double"), "host_length": F.length("host").cast("double"),
        "depth": count(F.col("path"), "/[^/]"), "digit_share": count(url, "[0-9]") / length, "entropy": bits,
        "parameters": count(url, "[?&][^=&#]+="), "hyphens": count(F.col("host"), "-"),
        "suffix": F.substring_index("host", ".", -2),
    })
    suffixes = own.groupBy("suffix").agg(
        F.log1p(F.count("*")).alias("suffix_pages"), F.avg("depth").alias("suffix_depth"), F.avg("digit_share").alias("suffix_digits")
    )
    return own.join(stored(suffixes, "suffixes"), "suffix")


def url_verdicts(pages: DataFrame, rules: tuple = RULES) -> DataFrame:
    """For each row of ``pages`` (page_id, url): host, path, the deciding rule, the verdict, and the trees' score."""
    rule, verdict = ruled(rules)
    parts = with_parts(pages.select("page_id", "url")).withColumns({"rule": rule, "by_rule": verdict})
    known = with_features(parts)
    examples = (
        known.where("by_rule is not null").orderBy(F.xxhash64("url", "page_id")).limit(SAMPLE)
        .select((F.col("by_rule") == "block").cast("double").alias("label"), *FEATURES)
    )
    examples = stored(examples, "labelled-addresses")
    columns = ("page_id", "host", "path", "rule")
    if examples.select("label").distinct().count() < 2:
        return parts.select(*columns, F.coalesce("by_rule", F.lit("allow")).alias("verdict"), F.lit(0.0).alias("block_score"))
    joined = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=3).fit(joined.transform(examples))
    score = F.get(vector_to_array("probability"), F.lit(1))
    return trees.transform(joined.transform(known)).select(
        *columns, F.coalesce("by_rule", F.when(score >= 0.5, "block").otherwise("allow")).alias("verdict"), score.alias("block_score")
    )
