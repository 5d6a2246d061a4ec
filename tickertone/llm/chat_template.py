"""Lossless serialisation of chat turns as delimited plain text."""

import re
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    instr,
    lit,
    regexp_replace,
    split,
    struct,
    substr,
    substring,
    transform,
    url_decode,
    url_encode,
)


@dataclass(frozen=True)
class ChatTemplate:
    """Serialises a turn as ``opening``, the role, a newline, the text, ``closing`` and another newline.

    A marker inside the text is escaped by inserting a backslash after its first character; an already escaped marker
    gets one more backslash. Escaped text therefore never contains a marker, even for a tokenizer that treats markers
    as special tokens. Everything else, including other backslashes, is left unchanged.
    """

    opening: str = "### "
    closing: str = "</turn>"

    def __post_init__(self) -> None:
        markers = (self.opening, self.closing)
        if any(len(marker) < 2 or set(marker) & set("\\\n") for marker in markers):
            raise ValueError(
                "A marker has at least two characters, and no backslash or line feed."
            )
        overlaps = (
            b.startswith(a[offset:])
            for a, b in product(markers, repeat=2)
            for offset in range(1, len(a))
        )
        if (
            any(overlaps)
            or self.opening in self.closing
            or self.closing in self.opening
        ):
            raise ValueError(
                "The markers must not be able to overlap, with themselves or with each other."
            )

    def escape(self, text: Column) -> Column:
        return regexp_replace(text, self._at_markers(r"{first}(?=\\*{rest})"), r"$0\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(
            text,
            r"\\(?:{})".format(self._at_markers(r"(?<={first}\\)(?=\\*{rest})")),
            "",
        )

    def head(self, role: Column) -> Column:
        """Build the header before a turn's escaped text. The role is URL-encoded, as it may contain e.g. a newline."""
        return concat(lit(self.opening), self.escape(url_encode(role)), lit("\n"))

    @property
    def tail(self) -> str:
        return f"{self.closing}\n"

    def read_turns(self, formatted: Column) -> Column:
        """Parse formatted text back into the original ``role`` and ``text`` of each turn."""

        def parse_turn(turn: Column) -> Column:
            line_end = instr(turn, "\n")
            role_start = len(self.opening) + 1
            role = substring(turn, role_start, line_end - role_start)
            text = substr(turn, line_end + 1)
            return struct(
                url_decode(self.unescape(role)).alias("role"),
                self.unescape(text).alias("text"),
            )

        return transform(
            array_remove(split(formatted, re.escape(self.tail)), ""), parse_turn
        )

    def read_spans(self, formatted: Column, spans: Column) -> Column:
        """Extract the unescaped text of each span, given as the character offsets of a turn's text."""

        def extract_span(span: Column) -> Column:
            return self.unescape(
                substring(formatted, span["start"] + 1, span["end"] - span["start"])
            )

        return transform(spans, extract_span)

    def _at_markers(self, pattern: str) -> str:
        markers = (self.opening, self.closing)
        return "|".join(
            pattern.format(first=re.escape(marker[0]), rest=re.escape(marker[1:]))
            for marker in markers
        )
