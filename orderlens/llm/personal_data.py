"""Personal data in texts, by weak supervision.

Strict patterns find the sure cases: emails, IPv4 addresses, payment cards with a valid
check digit and international phone numbers.  Looser patterns propose further candidates:
emails spelled with "(at)", card-shaped numbers whose check digit fails (mistyped or
masked cards) and phone numbers without a country code.  Five labelers vote on every
candidate: whether its strict form holds, a gazetteer of known endings and prefixes,
whether its length is the usual one of its kind, and cue words shortly before it that
speak for or against it.  Expectation-maximisation over the counted vote patterns of the
whole corpus estimates how reliable each labeler is; a logistic classifier trained on the
resulting probabilities then decides on the loose candidates.  Sure spans always stay.

All work on rows is column expressions.  Only the counted vote patterns reach the driver;
their number is fixed by the labelers (at most 4 kinds x 2^5 votes), whatever the corpus.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.spans import bound, count_kind, find_spans, in_blocks, no_spans, outside, spans_text

KINDS = ["email", "ip", "card", "phone"]

# A run of local-part characters starts a match at its first character or where the
# previous match ended; starting nowhere else keeps long runs without "@" linear.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
SPELLED_EMAIL = (
    r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+ ?(?:\(at\)|\[at\]) ?"
    r"[A-Za-z0-9-]{1,63}+(?: ?(?:\(dot\)|\[dot\]|\.) ?[A-Za-z0-9-]{1,63}+){1,8}+"
)
LOCAL_PHONE = r"(?<![0-9+.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9-])"

OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
VALID_IP = rf"^{OCTET}(?:\.{OCTET}){{3}}$"

# Common top-level domains; card numbers start with an industry digit, which is never 0;
# area codes start at 2.
KNOWN_EMAIL = r"(?i)\b(?:com|org|net|edu|gov|io|de|fr|es|uk|eu|info)$"
KNOWN_CARD = r"^[1-9]"
KNOWN_PHONE = r"^\(?[2-9]"

# Words that announce personal data, and words that announce other numbers.
CUES = r"(?i)\b(?:e-?mail|mail|contact|card|visa|mastercard|credit|phone|tel|mobile|call|fax|reach)\b"
COUNTER_CUES = r"(?i)\b(?:isbn|issn|doi|order|invoice|serial|version|tracking|sku|ticket)\b"
CONTEXT_CHARS = 40

LABELERS = ["form", "known", "usual", "cue", "counter"]


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid Luhn check digit."""
    places = F.transform(F.split(F.reverse(digits), ""), lambda d: d.cast("int"))
    parts = F.transform(places, lambda d, i: F.when(i % 2 == 0, d).otherwise(d * 2 % 10 + (d >= 5).cast("int")))
    return F.aggregate(parts, F.lit(0), lambda total, d: total + d) % 10 == 0


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _n_digits(span: Column) -> Column:
    return F.length(_digits(span["value"]))


def _sure_card(span: Column) -> Column:
    return _n_digits(span).between(14, 19) & passes_luhn(_digits(span["value"]))


def with_candidates(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``sure`` and ``loose``: the spans that stay, and those the classifier decides on."""
    source = F.col(text)
    found = (
        docs.withColumn("_emails", find_spans(source, EMAIL, "email", 0, F.contains(source, F.lit("@"))))
        .withColumn("_ips", find_spans(source, IP, "ip", 1))
        .withColumn("_numbers", find_spans(source, CARD, "card", 2))
        .withColumn("_phones", find_spans(source, PHONE, "phone", 3, F.contains(source, F.lit("+"))))
        .withColumn(
            "_spelled",
            find_spans(source, SPELLED_EMAIL, "email", 0, F.contains(source, F.lit("at)")) | F.contains(source, F.lit("at]"))),
        )
        .withColumn("_local", F.when(F.size("_numbers") > 0, find_spans(source, LOCAL_PHONE, "phone", 3)).otherwise(no_spans()))
    )
    return (
        found.withColumn(
            "sure",
            F.array_sort(
                F.concat(
                    F.col("_emails"),
                    F.filter("_ips", lambda s: s["value"].rlike(VALID_IP)),
                    F.filter("_numbers", _sure_card),
                    F.filter("_phones", lambda s: _n_digits(s).between(10, 15)),
                )
            ),
        )
        .withColumn(
            "loose",
            outside(
                F.concat(
                    F.col("_spelled"),
                    F.filter("_numbers", lambda s: _n_digits(s).between(13, 19) & ~_sure_card(s)),
                    outside(F.col("_local"), F.filter("_numbers", lambda s: _n_digits(s) > 10)),
                ),
                F.col("sure"),
            ),
        )
        .drop("_emails", "_ips", "_numbers", "_phones", "_spelled", "_local")
    )


def votes(text: Column, span: Column, sure: bool) -> Column:
    """The labelers' votes on a span: 1 for, -1 against, 0 abstained."""
    before = F.substring(text, F.greatest(span["start"] - CONTEXT_CHARS, F.lit(0)) + 1, F.least(span["start"], F.lit(CONTEXT_CHARS)))
    known = (
        F.when(span["kind"] == "email", span["value"].rlike(KNOWN_EMAIL))
        .when(span["kind"] == "card", span["value"].rlike(KNOWN_CARD))
        .when(span["kind"] == "phone", span["value"].rlike(KNOWN_PHONE) | span["value"].startswith("+"))
        .otherwise(True)
    )
    usual = (
        F.when(span["kind"] == "card", _n_digits(span).isin(15, 16))
        .when(span["kind"] == "phone", _n_digits(span).between(10, 12))
        .otherwise(True)
    )
    return F.struct(
        span["kind"].alias("kind"),
        F.lit(int(sure)).alias("form"),
        known.cast("int").alias("known"),
        F.when(usual, 1).otherwise(-1).alias("usual"),
        before.rlike(CUES).cast("int").alias("cue"),
        (-before.rlike(COUNTER_CUES).cast("int")).alias("counter"),
    )


def _sigmoid(x: float) -> float:
    return 1 / (1 + math.exp(-max(-30.0, min(30.0, x))))


def label_reliabilities(cells: list[tuple[tuple[int, ...], int]], rounds: int = 50) -> list[float]:
    """Probability of each vote pattern being personal data, by expectation-maximisation.

    ``cells`` holds (votes, count).  A tenth of the corpus' weight stays with the starting
    belief that labelers are better than chance, which also keeps the classes from
    swapping when votes are few or all alike.
    """
    start = [_sigmoid(1.5 * sum(pattern)) for pattern, _ in cells]
    belief = start
    for _ in range(rounds):
        held = [[0.9 * b + 0.1 * s, 0.9 * (1 - b) + 0.1 * (1 - s)] for b, s in zip(belief, start)]
        size = [sum(h[z] * n for h, (_, n) in zip(held, cells)) for z in (0, 1)]
        given = [
            [
                {
                    v: (1 + sum(h[z] * n for h, (p, n) in zip(held, cells) if p[k] == v)) / (3 + size[z])
                    for v in (-1, 0, 1)
                }
                for k in range(len(LABELERS))
            ]
            for z in (0, 1)
        ]
        odds = [
            math.log((1 + size[0]) / (1 + size[1])) + sum(math.log(given[0][k][v] / given[1][k][v]) for k, v in enumerate(p))
            for p, _ in cells
        ]
        belief = [_sigmoid(x) for x in odds]
    return belief


def train_classifier(cells: list[tuple[tuple[int, ...], int]], belief: list[float], steps: int = 400) -> list[float]:
    """Logistic weights (the constant first, then one per labeler) fitted to the beliefs."""
    total = sum(n for _, n in cells) or 1
    weights = [0.0] * (1 + len(LABELERS))
    for _ in range(steps):
        slope = [0.02 * w for w in weights]
        for (pattern, n), b in zip(cells, belief):
            x = (1, *pattern)
            error = (_sigmoid(sum(w * v for w, v in zip(weights, x))) - b) * n / total
            slope = [s + error * v for s, v in zip(slope, x)]
        weights = [w - s for w, s in zip(weights, slope)]
    return weights


def fit(docs: DataFrame, text: str = "text") -> list[float]:
    """Learn the span classifier from the votes on all candidates of the corpus."""
    voted = with_candidates(docs.select(text), text).select(
        F.explode(
            F.concat(
                F.transform("sure", lambda s: votes(F.col(text), s, True)),
                F.transform("loose", lambda s: votes(F.col(text), s, False)),
            )
        ).alias("v")
    )
    counted = voted.groupBy("v.kind", *[f"v.{name}" for name in LABELERS]).count().collect()
    cells = sorted((tuple(row[name] for name in LABELERS), row["count"]) for row in counted)
    return train_classifier(cells, label_reliabilities(cells))


def with_personal_data(docs: DataFrame, weights: list[float], text: str = "text") -> DataFrame:
    """Add ``sure`` (strict spans) and ``spans`` (strict and accepted loose spans, in order).

    Null and empty texts have no spans; every input row gives one output row.
    """

    def accepted(span: Column) -> Column:
        vote = votes(F.col(text), span, False)
        score = F.lit(weights[0])
        for weight, name in zip(weights[1:], LABELERS):
            score = score + F.lit(weight) * vote[name]
        return score > 0

    return (
        with_candidates(docs, text)
        .withColumn("spans", F.array_sort(F.concat(F.col("sure"), F.filter("loose", accepted))))
        .drop("loose")
    )


def span_report(docs: DataFrame, weights: list[float]) -> DataFrame:
    """Per document: counts of the sure spans by kind, their digest, and all spans as text."""
    return with_personal_data(docs.select("doc_id", "text"), weights).select(
        "doc_id",
        *[count_kind(F.col("sure"), kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(spans_text(F.col("sure")), 256).alias("base_sha256"),
        spans_text(F.col("spans")).alias("spans"),
    )


def redact(docs: DataFrame, weights: list[float], text: str = "text") -> DataFrame:
    """Replace every span by its kind in angle brackets, such as ``<email>``.

    Overlapping spans are covered by the first of them.  Texts without spans, null ones
    included, stay as they are.
    """
    marked, source = with_personal_data(docs, weights, text), F.col(text)

    def end(spans: Column, start: Column) -> Column:
        return F.greatest(start, F.array_max(F.transform(spans, lambda s: s["end"])))

    def masked(spans: Column, start: Column) -> Column:
        """The text from ``start`` to the end of ``spans``, in parts."""

        def parts(passage: Column) -> Column:
            return F.aggregate(
                spans,
                F.struct(start.alias("at"), F.array().cast("array<string>").alias("parts")),
                lambda state, s: F.struct(
                    F.greatest(state["at"], s["end"]).alias("at"),
                    F.when(
                        s["start"] >= state["at"],
                        F.concat(
                            state["parts"],
                            F.array(F.substring(passage, state["at"] - start + 1, s["start"] - state["at"]), F.concat(F.lit("<"), s["kind"], F.lit(">"))),
                        ),
                    )
                    .otherwise(state["parts"])
                    .alias("parts"),
                ),
                lambda state: state["parts"],
            )

        return bound(F.substring(source, start + 1, end(spans, start) - start), parts)

    rest = F.substring(source, end(F.col("spans"), F.lit(0)) + 1, F.length(source))
    kept = F.concat(F.array_join(in_blocks(F.col("spans"), end, masked), ""), rest)
    return marked.withColumn(text, F.when(F.size("spans") > 0, kept).otherwise(source)).drop("sure", "spans")
