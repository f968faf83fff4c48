"""Text expressions.

All are built-in Spark expressions, so they run inside whole-stage code
generation with no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_name(first: ColumnOrName, last: ColumnOrName, sep: str = " ") -> Column:
    """``first + sep + last`` where a NULL part counts as empty text.

    ``('Bo', NULL)`` gives ``'Bo '``: the separator is always kept. Plain
    ``concat`` would give NULL and ``concat_ws(sep, ...)`` would drop the
    separator, so the separator is passed as a value of its own.
    """
    return F.concat_ws("", _col(first), F.lit(sep), _col(last))


def email_domain(email: ColumnOrName) -> Column:
    """Text after the first '@' up to the next '@' or the end.

    ``'a@b.example'`` gives ``'b.example'``, ``'a@b@c'`` gives ``'b'``, no '@'
    gives ``''`` and NULL stays NULL.
    """
    return F.split_part(_col(email), F.lit("@"), F.lit(2))


# Unicode white space: the characters Java's \s misses are listed explicitly
# (no-break spaces, the Unicode space separators, line and paragraph separators).
_WHITE_SPACE = r"[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def strip_white(c: ColumnOrName) -> Column:
    """Remove white space (Unicode white space included) at both ends."""
    return F.regexp_replace(_col(c), f"^{_WHITE_SPACE}+|{_WHITE_SPACE}+$", "")


def last_domain(email: ColumnOrName) -> Column:
    """Text after the last '@', trimmed of white space and lower-cased.

    NULL when the email is NULL or has no '@'.
    """
    e = _col(email)
    return F.when(F.instr(e, "@") > 0, F.lower(strip_white(F.substring_index(e, "@", -1))))


def is_simple_email(email: ColumnOrName) -> Column:
    """True for ``local@domain``: one '@', text on both sides, a '.' after the '@',
    and no white space anywhere. NULL for a NULL email."""
    e = _col(email)
    return (
        (F.size(F.split(e, "@", -1)) == 2)
        & ~e.rlike(_WHITE_SPACE)
        & e.rlike(r"^[^@]+@[^@]*\.[^@]*$")
        & ~e.endswith("@")
    )


def title_key(title: ColumnOrName) -> Column:
    """Title with white space trimmed at both ends, lower-cased."""
    return F.lower(strip_white(title))


def text_form(c: ColumnOrName, dtype: T.DataType) -> Column:
    """How a value prints in a sheet cell: text as is, numbers in plain digits,
    decimals with their declared places. NULL stays NULL."""
    col = _col(c)
    if isinstance(dtype, T.StringType):
        return col
    if isinstance(dtype, (T.ArrayType, T.MapType, T.StructType)):
        return F.to_json(col)
    return col.cast("string")
