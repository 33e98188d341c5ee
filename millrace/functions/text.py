"""String expressions with the splitting and trimming rules the log formats use."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that separate words in free text: space, tab, newline, carriage
# return and form feed (vertical tab and Unicode spaces do not split).
WORD_SEPARATORS = "[ \\t\\n\\r\\f]+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Every character up to U+0020: the control characters and the space.
CONTROL_AND_SPACE = "".join(chr(i) for i in range(0x21))


def rtrim_spaces(c) -> Column:
    """Remove trailing space characters (U+0020 only)."""
    return F.rtrim(_col(c))


def trim_control(c) -> Column:
    """Trim every character up to U+0020 (controls and space) at both ends."""
    return F.trim(_col(c), F.lit(CONTROL_AND_SPACE))


def split_dropping_trailing(c, sep_regex: str, trailing_regex: str | None = None) -> Column:
    """Split on a separator, dropping trailing empty pieces.

    ``trailing_regex`` matches a run of separators at the end of the text
    (defaults to ``(?:sep)+$``); those are removed before splitting so that
    ``a,b,,`` gives two pieces, not four.
    """
    trailing = trailing_regex or f"(?:{sep_regex})+$"
    return F.split(F.regexp_replace(_col(c), trailing, ""), sep_regex)


def with_once(df, name: str, expr: Column):
    """Add column ``name`` computed exactly once per row.

    Filters on a derived column are pushed below the projection that defines
    it, with the expression copied into the filter, so an expensive value
    (a split of a long line, a set of regex matches) would be computed
    again for every reference.  Producing it through a one-element
    ``explode`` makes it a generated column that later filters read instead.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))


def after_first(c, ch: str = "=") -> Column:
    """Text after the first ``ch``, or the whole text when it has none."""
    c = _col(c)
    return F.substr(c, F.instr(c, ch) + F.lit(1))


def is_integer_text(c) -> Column:
    """True when the text is an optionally signed run of ASCII digits."""
    return _col(c).rlike("^[+-]?[0-9]+$")


def to_int(c) -> Column:
    """Integer value of integer text, null for anything else or on overflow."""
    c = _col(c)
    return F.when(is_integer_text(c), c.try_cast("int"))


def to_long(c, signed: str = "[+-]?") -> Column:
    """64-bit value of integer text (``signed`` is the allowed sign prefix)."""
    c = _col(c)
    return F.when(c.rlike(f"^{signed}[0-9]+$"), c.try_cast("bigint"))


def referrer_domain(c) -> Column:
    """Domain of a referrer text.

    Under 8 characters the text is kept whole.  Otherwise every double quote,
    ``http://`` and ``https://`` is removed and the text is cut before its
    first ``/`` unless that slash is the first character.  Ports and case
    are kept; nothing is decoded.  Null stays null.
    """
    c = _col(c)
    stripped = F.replace(F.replace(F.replace(c, F.lit('"'), F.lit("")),
                                   F.lit("http://"), F.lit("")),
                         F.lit("https://"), F.lit(""))
    slash = F.instr(stripped, "/")
    cut = F.when(slash > 1, F.substr(stripped, F.lit(1), slash - F.lit(1))).otherwise(stripped)
    return F.when(F.char_length(c) < 8, c).otherwise(cut)


def words(c) -> Column:
    """Array of non-empty words of a text (see ``WORD_SEPARATORS``)."""
    return F.filter(F.split(_col(c), WORD_SEPARATORS), lambda w: w != F.lit(""))
