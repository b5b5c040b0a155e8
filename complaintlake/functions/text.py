"""String expressions: Unicode-aware strip, title case and word tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() sees it: Unicode White_Space plus the
# ASCII information separators 0x1C-0x1F.
_SPACE_CLASS = r"[\s\x{1c}-\x{1f}]"
_STRIP_PATTERN = rf"(?U)^{_SPACE_CLASS}+|{_SPACE_CLASS}+$"

# A word token: a maximal run of Unicode letters, digits and underscore.
WORD_PATTERN = r"[\p{L}\p{N}_]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(col: Column | str) -> Column:
    """Remove leading and trailing white space, including tabs and Unicode spaces."""
    return F.regexp_replace(_col(col), F.lit(_STRIP_PATTERN), F.lit(""))


def title_case(col: Column | str) -> Column:
    """Upper-case a letter that starts the text or follows a non-letter; lower-case other letters.

    The text is split after every non-letter, so each piece starts where a
    new word starts; the first character of a piece is upper-cased and the rest
    lower-cased.  Null stays null.
    """
    pieces = F.split(_col(col), r"(?<=\P{L})", -1)
    cased = F.transform(
        pieces,
        lambda p: F.concat(F.upper(p.substr(F.lit(1), F.lit(1))), F.lower(p.substr(F.lit(2), F.length(p)))),
    )
    return F.when(_col(col).isNull(), F.lit(None).cast("string")).otherwise(F.array_join(cased, ""))


def word_tokens(col: Column | str, min_length: int = 1) -> Column:
    """Lower-cased word tokens of a text; an empty array for null text.

    With ``min_length`` above 1 shorter tokens are dropped after splitting, so a
    token is always a whole maximal run.
    """
    text = F.coalesce(F.lower(_col(col)), F.lit(""))
    tokens = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    if min_length > 1:
        tokens = F.filter(tokens, lambda t: F.length(t) >= min_length)
    return tokens
