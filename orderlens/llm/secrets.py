"""Credentials in texts, judged by how many owners and repositories hold them.

Patterns find candidate secrets.  Their hashes are counted over the whole corpus: a value
that appears with many owners, or in many repositories of a few, is an example copied from
the same manual; one that a single owner holds and that looks random is probably live.  Values that match a
known pattern are always reported; provider-shaped keys, private-key blocks and long random
strings are reported only when they are live-looking by that count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.spans import count_kind, find_spans, no_spans, outside, spans_text
from orderlens.sources.sinks import materialize

KINDS = ["assign", "access", "hex"]

ASSIGN_KEY = r"""(?i:password|passwd|secret|token|api_?key)["']?+ *+[:=] *+["']?+"""
ASSIGN = ASSIGN_KEY + r"[A-Za-z0-9+/_.=-]++"
ACCESS = r"AKIA[A-Z0-9]++"
HEX = r"(?<![0-9a-f])[0-9a-f]{24,}+"
PROVIDER_KEY = (
    r"(?<![A-Za-z0-9_-])(?:gh[pousr]_[A-Za-z0-9]{20,}+|xox[abprs]-[A-Za-z0-9-]{10,}+|sk_live_[A-Za-z0-9]{16,}+"
    r"|eyJ[A-Za-z0-9_-]++\.[A-Za-z0-9_-]++\.[A-Za-z0-9_-]++)"
)
PRIVATE_KEY = r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]++-----END [A-Z ]*PRIVATE KEY-----"
RANDOM = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{32,}+"

# A value held by more owners than this is a copied example.
MOST_OWNERS = 2
# So is one in more repositories than this, whoever owns them.
MOST_REPOSITORIES = 9
LEAST_DISTINCT_CHARS = 8
PLACEHOLDER = r"(?i)example|sample|changeme|placeholder|your|dummy|xxxx|1234567"


def _mixed(value: Column) -> Column:
    return value.rlike("[0-9]") & value.rlike("[a-z]") & value.rlike("[A-Z]")


def with_candidates(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``sure`` (values that match a known pattern) and ``loose`` (other candidates)."""
    source = F.col(text)
    return (
        docs.withColumn("_assign", find_spans(source, ASSIGN, "assign", 0))
        .withColumn("_access", find_spans(source, ACCESS, "access", 1, F.contains(source, F.lit("AKIA"))))
        .withColumn("_hex", find_spans(source, HEX, "hex", 2))
        .withColumn("_provider", find_spans(source, PROVIDER_KEY, "provider", 3))
        .withColumn("_private", find_spans(source, PRIVATE_KEY, "private", 4, F.contains(source, F.lit("PRIVATE KEY"))))
        .withColumn("_random", find_spans(source, RANDOM, "random", 5))
        .withColumn(
            "sure",
            F.array_sort(
                F.concat(
                    F.filter("_assign", lambda s: F.length(secret_value(s)) >= 6),
                    F.filter("_access", lambda s: F.length(s["value"]) >= 20),
                    F.col("_hex"),
                )
            ),
        )
        .withColumn("_known", F.concat("_provider", "_private"))
        .withColumn(
            "loose",
            outside(F.concat(F.col("_known"), outside(F.filter("_random", lambda s: _mixed(s["value"])), F.col("_known"))), F.col("sure")),
        )
        .drop("_assign", "_access", "_hex", "_provider", "_private", "_random", "_known")
    )


def secret_value(span: Column) -> Column:
    """The secret itself, without the name it is assigned to."""
    return F.when(span["kind"] == "assign", F.regexp_replace(span["value"], "^" + ASSIGN_KEY, "")).otherwise(span["value"])


def ownership(candidates: DataFrame) -> DataFrame:
    """Distinct repositories and owners per secret hash.

    Repeated sightings are merged before the shuffle and again per owner, so a secret that
    a third of all documents carry never gathers in one task.
    """
    return (
        candidates.select("secret", "owner", "repository")
        .distinct()
        .groupBy("secret", "owner")
        .agg(F.count(F.lit(1)).alias("repositories"))
        .groupBy("secret")
        .agg(F.count(F.lit(1)).alias("owners"), F.sum("repositories").alias("repositories"))
    )


def find_secrets(spark: SparkSession, docs: DataFrame, owner: str, repository: str, text: str = "text") -> DataFrame:
    """Every row of ``docs`` without its text, plus ``sure`` and ``spans`` (arrays of spans)
    and ``n_live``, the number of live-looking secrets.

    ``owner`` and ``repository`` name the columns that tell who holds a document; a null is
    an owner of its own.  Null and empty texts have no secrets.  Rows that are repeated stay
    repeated and count as one sighting.
    """
    found = materialize(
        spark,
        with_candidates(docs.withColumns({"_owner": F.col(owner), "_repository": F.col(repository)}), text)
        .drop(text)
        .withColumn("_row", F.monotonically_increasing_id()),
        "secret_candidates",
    )
    candidates = found.select(
        "_row",
        F.col("_owner").alias("owner"),
        F.col("_repository").alias("repository"),
        F.explode(F.concat("sure", "loose")).alias("span"),
    ).withColumn("secret", F.sha2(secret_value(F.col("span")), 256))
    value = secret_value(F.col("span"))
    live = (
        (F.col("owners") <= MOST_OWNERS)
        & (F.col("repositories") <= MOST_REPOSITORIES)
        & (F.size(F.array_distinct(F.split(value, ""))) >= LEAST_DISTINCT_CHARS)
        & ~value.rlike(PLACEHOLDER)
    )
    judged = (
        candidates.join(ownership(candidates), "secret")
        .groupBy("_row")
        .agg(
            F.collect_list(F.when(live & (F.col("span.rank") >= len(KINDS)), F.col("span"))).alias("added"),
            F.count_if(live).alias("n_live"),
        )
    )
    return (
        found.join(judged, "_row", "left")
        .withColumn("spans", F.array_sort(F.concat("sure", F.coalesce("added", no_spans()))))
        .withColumn("n_live", F.coalesce("n_live", F.lit(0)))
        .drop("_row", "_owner", "_repository", "loose", "added")
    )


def secret_report(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Per document: counts of pattern matches by kind, their digest, all reported spans as
    text and the number of live-looking secrets.  A document's source is its owner, and each
    document is a repository of its own."""
    found = find_secrets(spark, docs.select("doc_id", "source", "text"), "source", "doc_id")
    return found.select(
        "doc_id",
        *[count_kind(F.col("sure"), kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(spans_text(F.col("sure")), 256).alias("base_sha256"),
        spans_text(F.col("spans")).alias("spans"),
        "n_live",
    )
