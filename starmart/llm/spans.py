"""Spans of pattern matches in texts, with DataFrame functions only.

A span is a struct of kind, start, end and value; positions count characters
from 0, the end is exclusive.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_FOUND = "struct<at: int, spans: array<struct<start: int, end: int, value: string>>>"


def matches(text: Column, pattern: str | Column, possible: Column | None = None) -> Column:
    """All matches of a pattern, leftmost first and without overlap: start, end, value.

    The texts between matches, in turn with the matches, give the positions.
    Patterns should use possessive groups, which match texts of any length.
    ``possible`` is a cheap condition without which nothing can match.
    """
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    pairs = F.arrays_zip(
        F.split(text, pattern, F.lit(-1)).alias("gap"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("value"),
    )

    def add(found: Column, pair: Column) -> Column:
        start = found["at"] + F.char_length(pair["gap"])
        end = start + F.char_length(pair["value"])
        span = F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value"))
        grown = F.struct(end.alias("at"), F.array_append(found["spans"], span).alias("spans"))
        return F.when(pair["value"].isNull(), found).otherwise(grown.cast(_FOUND))

    none = F.struct(F.lit(0), F.array()).cast(_FOUND)
    found = F.regexp_like(text, pattern)
    return F.when(
        found if possible is None else possible & found, F.aggregate(pairs, none, add, lambda found: found["spans"])
    ).otherwise(none["spans"])


def of_kind(kind: str, spans: Column, accept: Callable[[Column], Column] | None = None) -> Column:
    """The spans whose value is accepted, with their kind."""
    if accept is not None:
        spans = F.filter(spans, lambda span: accept(span["value"]))
    return F.transform(
        spans, lambda span: F.struct(F.lit(kind).alias("kind"), span["start"], span["end"], span["value"])
    )


def in_order(spans: Column, kinds: Sequence[str]) -> Column:
    """Spans by start, then by the place of their kind in ``kinds``."""
    places = F.array(*map(F.lit, kinds))
    keyed = F.transform(
        spans,
        lambda span: F.struct(
            span["start"], F.array_position(places, span["kind"]).alias("place"), span.alias("span")
        ),
    )
    return F.transform(F.sort_array(keyed), lambda key: key["span"])


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )


def count_of(kind: str, spans: Column) -> Column:
    return F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long")


def replaced(text: Column, spans: Column, label: Callable[[Column], Column]) -> Column:
    """``text`` with a label in place of each span; ``spans`` are in order and may overlap."""
    kind = "struct<at: int, text: string>"

    def add(done: Column, span: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        fresh = F.concat(done["text"], gap, label(span))
        return F.struct(
            F.greatest(done["at"], span["end"]).alias("at"),
            F.when(span["start"] >= done["at"], fresh).otherwise(done["text"]).alias("text"),
        ).cast(kind)

    return F.when(F.size(spans) == 0, text).otherwise(
        F.aggregate(
            spans, F.struct(F.lit(0), F.lit("")).cast(kind), add,
            lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.char_length(text))),
        )
    )


def text_key(text_column: str) -> Column:
    """128-bit key of a text, null counting as empty."""
    return F.unhex(F.md5(F.coalesce(F.col(text_column), F.lit(""))))
