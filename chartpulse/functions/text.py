"""Post-text cleaning as native column expressions.

The cleaner runs seven steps in a fixed order; the order matters because
step 6 turns ``_`` and ``-`` into spaces before step 7 removes hashtags.
Every step is a JVM-side ``regexp_replace`` / ``btrim`` so cleaning stays
inside whole-stage code generation and works unchanged on a stream.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The cleaning patterns, in the order they are applied (Java regex syntax).
# (?U) makes \s and \S follow Unicode white space, so a no-break space ends
# a link; (?s) lets the wildcard after "bit" match any one character.
URL_PATTERN = r"(?U)http\S+"
SHORT_LINK_PATTERN = r"(?Us)bit.ly/\S+"
LINK_MARKER_CHARS = "[link]"
RETWEET_PATTERN = r"(?U)RT\s@[A-Za-z][A-Za-z0-9_-]+"
MENTION_PATTERN = r"@[A-Za-z][A-Za-z0-9_-]+"
# ASCII punctuation except '#' and backslash, plus the bullet and 'â'.
# No (?U) here: it would widen \p{Punct} beyond ASCII.
PUNCTUATION_PATTERN = r"[[\p{Punct}•â]&&[^#\\]]+"
HASHTAG_PATTERN = r"#[A-Za-z][A-Za-z0-9_-]+"
DIGITS_PATTERN = r"[0-9]+"


def strip_urls(text: Column) -> Column:
    """Delete ``http`` links, then ``bit.ly`` short links."""
    return F.regexp_replace(F.regexp_replace(text, URL_PATTERN, ""), SHORT_LINK_PATTERN, "")


def trim_link_marker(text: Column, literal: bool = False) -> Column:
    """Strip the characters ``[ l i n k ]`` from both ends (not the word), so
    "love this pink" becomes "ove this p".  With ``literal`` only whole
    ``[link]`` markers are removed, wherever they are."""
    if literal:
        return F.regexp_replace(text, r"\[link\]", "")
    return F.btrim(text, F.lit(LINK_MARKER_CHARS))


def strip_retweets(text: Column) -> Column:
    return F.regexp_replace(text, RETWEET_PATTERN, "")


def strip_mentions(text: Column) -> Column:
    return F.regexp_replace(text, MENTION_PATTERN, "")


def strip_punctuation(text: Column) -> Column:
    """Replace each run of punctuation with one space."""
    return F.regexp_replace(text, PUNCTUATION_PATTERN, " ")


def strip_digits(text: Column) -> Column:
    return F.regexp_replace(text, DIGITS_PATTERN, "")


def strip_hashtags(text: Column) -> Column:
    return F.regexp_replace(text, HASHTAG_PATTERN, "")


def clean_text(text: Column, remove_digits: bool = False, literal_link_marker: bool = False) -> Column:
    """The full cleaner: links, link marker, retweets, mentions,
    punctuation, (optionally digits,) hashtags.  Null stays null; case,
    emoji and repeated spaces are kept.  ``literal_link_marker`` removes only
    whole ``[link]`` markers instead of trimming those characters."""
    out = strip_urls(text)
    out = trim_link_marker(out, literal_link_marker)
    out = strip_retweets(out)
    out = strip_mentions(out)
    out = strip_punctuation(out)
    if remove_digits:
        out = strip_digits(out)
    return strip_hashtags(out)


def clean_posts(df, text_col: str = "tweet", out_col: str = "processed_text"):
    """Add the cleaned text of ``text_col`` as ``out_col``."""
    return df.withColumn(out_col, clean_text(F.col(text_col)))


def whitespace_tokens(text: Column) -> Column:
    """Split on runs of Unicode white space, dropping empty pieces."""
    return F.filter(F.split(text, r"(?U)\s+"), lambda t: t != F.lit(""))
