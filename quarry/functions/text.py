"""Tokenising and text-cleaning Column expressions (all JVM-side)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Letters of any script; Java regex classes, so they run inside codegen.
LETTER_RUN = r"\p{L}+"
LETTER_APOSTROPHE_RUN = r"[\p{L}']+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(text) -> Column:
    """Trim white space (including tabs, line breaks, no-break space) at both ends."""
    return F.regexp_replace(_col(text), r"^[\s\u00a0]+|[\s\u00a0]+$", "")


def space_tokens(text) -> Column:
    """Split on the single space U+0020 and drop empty pieces.

    Tabs, line breaks, case and punctuation stay inside the tokens.
    """
    return F.filter(F.split(_col(text), " ", -1), lambda t: t != F.lit(""))


def hashtags(text) -> Column:
    """Space tokens that start with '#', kept whole ('#Tag,' stays as is)."""
    return F.filter(space_tokens(text), lambda t: t.startswith("#"))


def letter_tokens(text, pattern: str = LETTER_RUN) -> Column:
    """Maximal runs of Unicode letters, lowercased, in order."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(pattern), 0)


def letters_only(text, fill: str = "") -> Column:
    """Replace every character outside ASCII letters by ``fill``, lowercase."""
    return F.lower(F.regexp_replace(_col(text), "[^a-zA-Z]", fill))


def initial_bucket(name) -> Column:
    """Position of the first letter of a letters-only name, a = 1 .. z = 26."""
    cleaned = letters_only(name)
    return F.when(F.length(cleaned) > 0, F.ascii(cleaned) - F.lit(96)).cast("int")


def contains_any(token, topics: list[str]) -> Column:
    """The topics that occur in ``token`` as case-sensitive substrings."""
    return F.filter(F.array(*[F.lit(t) for t in topics]), lambda topic: F.instr(_col(token), topic) > 0)


def format_ranking(rank, text, template: str = "%2d: %s") -> Column:
    """One numbered line per ranked row (``template`` gets rank and text)."""
    return F.format_string(template, _col(rank), _col(text))


def join_ranked(rank, line, sep: str = "\n") -> Column:
    """Aggregate: the lines of a group joined in rank order into one message."""
    pairs = F.array_sort(F.collect_list(F.struct(_col(rank).alias("r"), _col(line).alias("l"))))
    return F.array_join(F.transform(pairs, lambda s: s["l"]), sep)


def lower_words(text, run: str = LETTER_RUN) -> Column:
    """Maximal runs of letters, each lowercased after it is cut: a lowercase form can hold a mark that is no letter."""
    return F.transform(F.regexp_extract_all(F.col(text) if isinstance(text, str) else text, F.lit(run), 0), F.lower)
