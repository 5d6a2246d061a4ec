"""Forum text cleaning for the tone model, and tokenization for keyword search."""

import re
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    call_function,
    coalesce,
    expr,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    split,
)

# English function words. Contractions are listed as the tokens left after splitting on the apostrophe.
ENGLISH_STOP_WORDS = tuple("""
    a about above after again against ain all am an and any are aren as at be because been before being below between
    both but by can couldn d did didn do does doesn doing don down during each few for from further had hadn has hasn
    have haven having he her here hers herself him himself his how i if in into is isn it its itself just ll m ma me
    mightn more most mustn my myself needn no nor not now o of off on once only or other our ours ourselves out over
    own re s same shan she should shouldn so some such t than that the their theirs them themselves then there these
    they this those through to too under until up ve very was wasn we were weren what when where which while who whom
    why will with won wouldn y you your yours yourself yourselves
    """.split())

# Contractions without an apostrophe, which are split into two tokens after the third letter.
FUSED_WORDS = ("cannot", "gimme", "gonna", "gotta", "lemme", "wanna")

# Both patterns start with a one-character lookahead, which rejects most positions at half the cost of the alternation.
_URL_PATTERN = r"(?U)(?=[hw])(?:http|www)\S+"
_FUSED_START_PATTERN = f"(?=[{''.join(word[0] for word in FUSED_WORDS)}])(?=(?:{'|'.join(FUSED_WORDS)})(?![a-z0-9]))"
_TOKEN_PATTERN = f"{_FUSED_START_PATTERN}...|[a-z0-9]+"


def lower_text(text: Column) -> Column:
    """Lowercase text using Unicode rules, treating null as an empty string."""
    return lower(coalesce(text, lit("")))


def strip_links(text: Column) -> Column:
    """Remove URLs: everything from ``http`` or ``www``, even mid-word, up to the next Unicode whitespace."""
    return regexp_replace(text, _URL_PATTERN, "")


def strip_symbols(text: Column) -> Column:
    """Replace every character other than ASCII letters, digits and whitespace with a space."""
    return regexp_replace(text, r"(?U)[^A-Za-z0-9\s]", " ")


def tokenize(lowercase_text: Column) -> Column:
    """Extract ``[a-z0-9]+`` tokens, splitting ``FUSED_WORDS``. Symbols act as delimiters and need no stripping."""
    return regexp_extract_all(lowercase_text, lit(_TOKEN_PATTERN), 0)


def remove_stop_words(
    tokens: Column, stop_words: Collection[str] = ENGLISH_STOP_WORDS
) -> Column:
    """Remove stop words from the output of :func:`tokenize`, preserving token order and duplicates."""
    # Only valid tokens are included, so no escaping is needed. Passing the list as SQL takes a single JVM call.
    in_list_sql = ", ".join(
        f"'{word}'" for word in sorted(stop_words) if re.fullmatch("[a-z0-9]+", word)
    )
    return (
        call_function("filter", tokens, expr(f"token -> token NOT IN ({in_list_sql})"))
        if in_list_sql
        else tokens
    )


def clean_tokens(
    text: Column, stop_words: Collection[str] = ENGLISH_STOP_WORDS
) -> Column:
    """Return lowercase tokens with URLs, symbols and stop words removed. The result is never null."""
    return remove_stop_words(tokenize(strip_links(lower_text(text))), stop_words)


def clean_text(
    text: Column, stop_words: Collection[str] = ENGLISH_STOP_WORDS
) -> Column:
    """Join the output of :func:`clean_tokens` with single spaces."""
    return array_join(clean_tokens(text, stop_words), " ")


def split_cleaned(cleaned: Column) -> Column:
    """Split the output of :func:`clean_text` back into tokens."""
    return array_remove(split(cleaned, " "), "")


def is_blank(text: Column) -> Column:
    """Return whether the text is null, empty or whitespace only."""
    return text.isNull() | ~text.rlike(r"(?U)\S")


def extract_search_words(text: Column) -> Column:
    """Extract ASCII alphanumeric tokens from raw text, including from URLs, preserving case."""
    return regexp_extract_all(text, lit("[A-Za-z0-9]+"), 0)
