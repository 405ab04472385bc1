"""Where patterns match in a text, and the text with those places replaced, in built-in functions.

A span is a struct of ``kind``, ``start``, ``end`` and ``replacement``. Places count code points
from 0, and the end is exclusive. No step rereads the text once per match.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    decode,
    element_at,
    encode,
    get,
    greatest,
    length,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from loadloom.llm.arrays import let, running_totals

SPANS_TYPE = "array<struct<kind: string, start: int, end: int, replacement: string>>"
_WIDE_CHARSET, _WIDE_BYTES = "UTF-32", 4
_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


@dataclass(frozen=True)
class SpanRule:
    """A kind of finding: the leftmost, non-overlapping matches that pass ``accept``.

    ``pattern`` is a Java regular expression that cannot match the empty text.
    """

    kind: str
    pattern: str
    accept: Callable[[Column], Column] | None = None

    def spans(self, text: Column) -> Column:
        """The spans of this kind in ``text``, each to be replaced by the kind in brackets."""
        found = find_matches(text, self.pattern)
        if self.accept:
            found = F.filter(found, lambda match: self.accept(match["value"]))
        kind = lit(self.kind)
        label = lit(f"[{self.kind}]")
        return transform(
            found, lambda match: span(kind, match["start"], match["end"], label)
        )


def span(kind: Column, start: Column, end: Column, replacement: Column) -> Column:
    """One span."""
    fields = {"kind": kind, "start": start, "end": end, "replacement": replacement}
    return struct(*(value.alias(name) for name, value in fields.items()))


def empty_spans() -> Column:
    """The empty list of spans."""
    return array().cast(SPANS_TYPE)


def find_matches(text: Column, pattern: str) -> Column:
    """All matches as structs of ``value``, ``start`` and ``end``."""

    def placed(value: Column, end: Column) -> Column:
        start = end - length(value)
        return struct(value.alias("value"), start.alias("start"), end.alias("end"))

    def located(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        steps = zip_with(gaps, values, lambda gap, value: length(gap) + length(value))
        matches = zip_with(values, running_totals(steps), placed)
        return when(size(values) > 0, matches).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), located)


def encode_fixed_width(text: Column) -> Column:
    """A text in the form that ``piece`` takes, in which any place is reached in one step."""
    return encode(text, _WIDE_CHARSET)


def slice_fixed_width(wide: Column, start: Column, end: Column) -> Column:
    """The text between two places, as far as they lie inside it."""
    start = greatest(start, lit(0))
    cut = substring(wide, start * _WIDE_BYTES + 1, (end - start) * _WIDE_BYTES)
    # The decoder swallows one leading mark, which must not be one that belongs to the text.
    return decode(concat(lit(_BYTE_ORDER_MARK), cut), _WIDE_CHARSET)


def sort_spans(spans: Column, order: Callable[[Column], Sequence[Column]]) -> Column:
    """The spans sorted by the values that ``order`` gives for each."""
    keyed = transform(spans, lambda one: struct(*order(one), one.alias("span")))
    return sort_array(keyed)["span"]


def sort_spans_by_position(spans: Column) -> Column:
    """The spans by start, the longer one first."""
    return sort_spans(spans, lambda one: [one["start"], -one["end"]])


def replace_spans(text: Column, spans: Column) -> Column:
    """The text with each span, given in text order, replaced. Null stays null.

    A span that lies wholly inside earlier ones adds nothing, and no covered character is left.
    """

    def rewritten(wide: Column, reach: Column) -> Column:
        def up_to_end(one: Column, index: Column) -> Column:
            done = coalesce(get(reach, index - 1), lit(0))
            kept = slice_fixed_width(wide, done, greatest(done, one["start"]))
            return when(one["end"] > done, concat(kept, one["replacement"]))

        rest = slice_fixed_width(wide, element_at(reach, -1), length(text))
        return concat(array_join(transform(spans, up_to_end), ""), rest)

    reach = running_totals(spans["end"], greatest)
    changed = let(
        encode_fixed_width(text),
        lambda wide: let(reach, lambda ends: rewritten(wide, ends)),
    )
    return when(size(spans) > 0, changed).otherwise(text)
