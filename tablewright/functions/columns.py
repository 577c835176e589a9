"""Scalar column rules.

Each function returns a Spark Column, so the work stays inside whole-stage
code generation; nothing here runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed decimal integer, digits only (\z: nothing may follow,
# not even a line end).
SIGNED_INT = r"^[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_trailing_cr(c: Column | str) -> Column:
    """Remove one trailing carriage return, as left by CRLF line ends."""
    return F.regexp_replace(_col(c), "\r\\z", "")


def int_text_is_valid(c: Column | str, null_tokens: tuple[str, ...] = ("NA",)) -> Column:
    """True when text parses under :func:`parse_int32` (NULL, blank and tokens included)."""
    t = F.trim(_col(c))
    return (t.isNull() | (t == "") | t.isin(*null_tokens)
            | (t.rlike(SIGNED_INT) & F.regexp_replace(t, r"^\+", "").try_cast("int").isNotNull()))


def parse_int32(c: Column | str, null_tokens: tuple[str, ...] = ("NA",)) -> Column:
    """Strict 32-bit integer parsing of text.

    Spaces around the value are trimmed.  NULL, empty text and the null
    tokens (``NA`` by default) give NULL; an optionally signed decimal
    integer within 32 bits gives its value.  Anything else also gives NULL;
    use :func:`int_text_is_valid` to tell a bad value from a missing one.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(SIGNED_INT), F.regexp_replace(t, r"^\+", "").try_cast("int"))


def text_to_int(c: Column | str) -> Column:
    """Integer text back to INT (the inverse of :func:`int_to_text`)."""
    return parse_int32(c, ())


def int_to_text(c: Column | str) -> Column:
    """Decimal text of an integer: minus sign for negatives, no padding."""
    return _col(c).cast("string")


def delay_slot(c: Column | str, width: int = 10) -> Column:
    """Band of a delay: floor(|delay| / width) as INT, with NULL giving 0.

    The value is widened to BIGINT before ``abs`` so the smallest INT does
    not overflow: -2147483648 gives 214748364.
    """
    wide = F.coalesce(_col(c).cast("bigint"), F.lit(0).cast("bigint"))
    return F.floor(F.abs(wide) / F.lit(width)).cast("int")


def char_pad(c: Column | str, width: int) -> Column:
    """Right-pad text with spaces to ``width`` characters, as a CHAR(width) column does.

    Trailing spaces already present count toward the width; trailing spaces
    beyond it are dropped, as CHAR columns do.  A value whose text without
    trailing spaces is longer than ``width`` fails the job instead of being
    cut.
    """
    v = _col(c)
    return (F.when(F.char_length(F.rtrim(v)) > width,
                   F.raise_error(F.concat(F.lit(f"value longer than CHAR({width}): "), v)))
            .otherwise(F.rpad(v, width, " ")))


def hashtags_joined(entities: Column | str, sep: str = ",") -> Column:
    """Texts of a message's hashtags joined with ``sep`` in list order.

    An empty list, a NULL list and NULL entities all give ``''``.  A NULL
    hashtag text is skipped by the join.
    """
    tags = _col(entities).getField("hashtags")
    return F.coalesce(F.array_join(F.transform(tags, lambda e: e.getField("text")), sep), F.lit(""))
