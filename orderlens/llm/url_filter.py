"""Judging page addresses: rules first, boosted trees on lexical features for the rest.

Addresses that a rule decides are the labelled examples.  Gradient-boosted trees learn from
them how blocked and allowed addresses look (length, depth, share of digits, entropy,
parameters and how often a host's ending was blocked) and judge the addresses that no rule
fits.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.sources.sinks import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
FEATURES = ["n_chars", "depth", "path_chars", "host_parts", "host_hyphens", "digit_share", "entropy", "n_parameters", "suffix_blocked"]

# Most distinct labelled addresses the trees are trained on, chosen by hash over the whole table.
TRAINING_ROWS = 20_000
TREES = 12


@dataclass(frozen=True)
class Rule:
    """Block or allow a host, with its subdomains, below a path."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


STANDARD_RULES = [
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
]


def with_address(pages: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` (lower-cased) and ``path``; both are empty without a scheme."""
    source = F.col(url)
    rest = F.when(F.contains(source, F.lit("://")), F.substring(source, F.locate("://", source) + 3, F.length(source))).otherwise(F.lit(""))
    return (
        pages.withColumn("_rest", F.coalesce(rest, F.lit("")))
        .withColumn("host", F.translate(F.regexp_extract("_rest", r"^([^/?#]*+)", 1), UPPER, LOWER))
        .withColumn("path", F.regexp_extract("_rest", r"^[^/?#]*+([^?#]*+)", 1))
        .drop("_rest")
    )


def matching_rule(rules: list[Rule]) -> Column:
    """The longest rule that fits, as ``struct<name, verdict>``, or null."""
    decision = F.lit(None).cast("struct<name:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.name), r.name)):
        fits = ((F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)) & F.col("path").startswith(rule.path)
        decision = F.when(fits, F.struct(F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict"))).otherwise(decision)
    return decision


def entropy(text: Column) -> Column:
    """Shannon entropy of the characters, in bits; 0 for an empty text."""
    total = F.length(text)
    share = lambda c: (total - F.length(F.replace(text, c, F.lit("")))) / total
    return F.aggregate(
        F.array_distinct(F.filter(F.split(text, ""), lambda c: c != "")),
        F.lit(0.0),
        lambda bits, c: bits - share(c) * F.log2(share(c)),
    )


def with_features(pages: DataFrame, url: str = "url") -> DataFrame:
    """Add the lexical features of an address with ``host`` and ``path``; null counts as empty."""
    source = F.coalesce(F.col(url), F.lit(""))
    count = lambda text, pattern: F.regexp_count(text, F.lit(pattern)).cast("double")
    return pages.withColumns(
        {
            "n_chars": F.length(source).cast("double"),
            "depth": count(F.col("path"), "/[^/]"),
            "path_chars": F.length("path").cast("double"),
            "host_parts": count(F.col("host"), r"[^.]++"),
            "host_hyphens": count(F.col("host"), "-"),
            "digit_share": count(source, "[0-9]") / F.greatest(F.length(source), F.lit(1)),
            "entropy": entropy(source),
            "n_parameters": count(source, r"[?&][^&#=]++="),
            "suffix": F.substring_index("host", ".", -1),
        }
    )


def training_rows(labelled: DataFrame, url: str = "url") -> DataFrame:
    """The labelled addresses to learn from; copies of an address count once."""
    return labelled.distinct().orderBy(F.xxhash64(url, F.lit(1)), url).limit(TRAINING_ROWS)


def suffix_counts(labelled: DataFrame) -> DataFrame:
    """``n_blocked`` and ``n_labelled`` of every host ending, over all labelled addresses."""
    suffix = F.substring_index("host", ".", -1).alias("suffix")
    return labelled.groupBy(suffix).agg(F.sum("blocked").alias("n_blocked"), F.count(F.lit(1)).alias("n_labelled"))


def judge_urls(spark: SparkSession, pages: DataFrame, rules: list[Rule], url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (null if none fits) and ``verdict``.

    Every row is kept, whatever its address.  When the rules label no address, or all of
    them alike, there is nothing to learn from: the rest is allowed, or judged like the
    labelled ones.
    """
    ruled = with_address(pages, url).withColumn("_rule", matching_rule(rules))
    labelled = ruled.filter("_rule IS NOT NULL").select(
        url, "host", "path", (F.col("_rule.verdict") == "block").cast("double").alias("blocked")
    )
    counted = materialize(spark, suffix_counts(labelled), "suffix_counts")
    base = counted.agg((F.sum("n_blocked") / F.sum("n_labelled")).alias("share")).first()["share"]
    named = ruled.withColumn("rule", F.col("_rule.name"))
    if base is None or base in (0.0, 1.0):
        return named.withColumn("verdict", F.coalesce("_rule.verdict", F.lit("block" if base else "allow"))).drop("_rule")

    sample = materialize(spark, training_rows(labelled, url).coalesce(1), "labelled_urls")
    suffixes = counted.select("suffix", ((F.col("n_blocked") + base) / (F.col("n_labelled") + 1)).alias("suffix_blocked"))

    def featured(rows: DataFrame) -> DataFrame:
        joined = with_features(rows, url).join(suffixes, "suffix", "left").fillna(base, ["suffix_blocked"])
        return VectorAssembler(inputCols=FEATURES, outputCol="_features").transform(joined)

    trees = GBTClassifier(featuresCol="_features", labelCol="blocked", maxIter=TREES, maxDepth=4, seed=1, checkpointInterval=-1)
    model = trees.fit(featured(sample).select("_features", "blocked"))
    model.setPredictionCol("").setRawPredictionCol("").setProbabilityCol("_probability")
    judged = model.transform(featured(named))
    learned = F.when(vector_to_array("_probability")[1] > 0.5, "block").otherwise("allow")
    return judged.withColumn("verdict", F.coalesce("_rule.verdict", learned)).drop("_rule", "_features", "_probability", "suffix", *FEATURES)
