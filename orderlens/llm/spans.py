"""Regex matches with their places, as column expressions.

A span is ``struct<start, rank, end, kind, value>`` with code-point offsets, end
exclusive; ``rank`` is the place of its kind in the caller's list, so sorting an array of
spans orders them by start and then by kind.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches that are located one after another; blocks of them are then put together.  Adding
# to an array copies it, so one long array would take time in the square of its size.
BLOCK = 64

SPAN = "struct<start:int,rank:int,end:int,kind:string,value:string>"
NO_SPANS = f"array<{SPAN}>"


def no_spans() -> Column:
    return F.array().cast(NO_SPANS)


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def in_blocks(items: Column, end: Callable[[Column, Column], Column], found: Callable[[Column, Column], Column]) -> Column:
    """What is ``found(block, at)`` in all blocks of an array, where ``at`` is the place the block
    starts from: 0 for the first one, and ``end(block, at)`` of the one before it for others."""

    def whole(items: Column) -> Column:
        def block(number: Column) -> Column:
            return F.slice(items, number * BLOCK + 1, F.lit(BLOCK))

        numbers = F.sequence(F.lit(0), F.floor((F.size(items) - 1) / BLOCK).cast("int"))
        places = F.aggregate(
            numbers, F.array(F.lit(0)), lambda places, number: F.concat(places, F.array(end(block(number), F.element_at(places, -1)).cast("int")))
        )
        return bound(places, lambda places: F.flatten(F.transform(numbers, lambda number: found(block(number), F.get(places, number)))))

    return bound(items, whole)


def find_spans(text: Column, pattern: str, kind: str, rank: int, hint: Column | None = None) -> Column:
    """All leftmost non-overlapping matches of ``pattern`` in ``text``.

    Splitting at the pattern gives the text between the matches, so each match starts
    where the lengths of everything before it end.  ``hint`` is a cheap test that is
    true for every text with a match; other texts are not searched.  Null text has no spans.
    """
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)

    def end(block: Column, start: Column) -> Column:
        return F.aggregate(block, start, lambda at, hit: (at + F.length(hit["gap"]) + F.length(hit["value"])).cast("int"))

    def walked(block: Column, start: Column) -> Column:
        return F.aggregate(
            block,
            F.struct(start.alias("at"), no_spans().alias("found")),
            lambda state, hit: F.struct(
                (state["at"] + F.length(hit["gap"]) + F.length(hit["value"])).cast("int").alias("at"),
                F.concat(
                    state["found"],
                    F.array(
                        F.struct(
                            (state["at"] + F.length(hit["gap"])).cast("int").alias("start"),
                            F.lit(rank).alias("rank"),
                            (state["at"] + F.length(hit["gap"]) + F.length(hit["value"])).cast("int").alias("end"),
                            F.lit(kind).alias("kind"),
                            hit["value"].alias("value"),
                        )
                    ),
                ).cast(NO_SPANS).alias("found"),
            ),
            lambda state: state["found"],
        )

    def located(hits: Column) -> Column:
        matches = F.arrays_zip(hits.alias("value"), F.slice(gaps, 1, F.size(hits)).alias("gap"))
        return F.when(F.size(hits) > 0, in_blocks(matches, end, walked)).otherwise(no_spans())

    found = bound(hits, located)
    searched = text.isNotNull() if hint is None else text.isNotNull() & hint
    return F.when(searched, found).otherwise(no_spans())


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def outside(spans: Column, others: Column) -> Column:
    """The spans that share no character with any of ``others``."""
    return F.filter(
        spans, lambda s: ~F.exists(others, lambda o: (s["start"] < o["end"]) & (o["start"] < s["end"]))
    )
