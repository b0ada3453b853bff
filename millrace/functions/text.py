"""Text expressions with the Unicode semantics of Python's ``str`` methods.

Spark's ``trim`` removes only the space character, so stripping uses regular
expressions over the Unicode white-space class instead.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() and str.split() see it (Unicode White_Space plus
# the ASCII separators 0x1C-0x1F that Python also treats as white space).
_WS = r"[\s\p{Z}\x{1C}-\x{1F}\x{85}]"
_STRIP_RE = rf"(?U)^{_WS}+|{_WS}+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (Python ``str.strip()``)."""
    return F.regexp_replace(_col(c), _STRIP_RE, "")


def strip_chars(c: Column | str, chars: str) -> Column:
    """Remove every leading and trailing character found in ``chars`` (``str.strip(chars)``)."""
    klass = "[" + "".join(re.escape(ch) for ch in chars) + "]"
    return F.regexp_replace(_col(c), f"^{klass}+|{klass}+$", "")


def split_words(c: Column | str) -> Column:
    """Split on runs of white space, ignoring leading and trailing white space.

    Mirrors Python ``str.split()``: an empty or blank string gives an empty array.
    Splitting first and dropping the empty edge pieces avoids a second regular-expression
    pass over long texts.
    """
    return F.filter(F.split(_col(c), f"(?U){_WS}+"), lambda w: w != F.lit(""))


def is_digits(c: Column | str) -> Column:
    """True when the string is non-empty and made only of Unicode decimal digits."""
    return _col(c).rlike(r"^\p{Nd}+$")


def is_letters(c: Column | str) -> Column:
    """True when the string is non-empty and made only of Unicode letters."""
    return _col(c).rlike(r"^\p{L}+$")


def affix(c: Column | str, side: str, n: int) -> Column:
    """The first (``side='prefix'``) or last (``'suffix'``) ``n`` characters.

    A shorter string is returned whole.
    """
    if side == "prefix":
        return F.left(_col(c), F.lit(n))
    if side == "suffix":
        return F.right(_col(c), F.lit(n))
    raise ValueError(f"side must be 'prefix' or 'suffix', not {side!r}")
