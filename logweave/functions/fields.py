"""Splitting delimited lines into positional fields.

Lines carry no quoting or escaping: a separator character always separates.
Trailing empty fields are kept, and an absent position reads as NULL, so a
short line fails every test on that position instead of raising.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that are special in a Java regular expression.  A single
# separator character is escaped with one backslash so that the JVM keeps
# its non-regex fast path for one-character splits.
_REGEX_SPECIALS = set(".$|()[]{}^?*+\\")


def separator_pattern(sep: str) -> str:
    """Regex pattern that matches the literal separator ``sep``."""
    if not sep:
        raise ValueError("separator must not be empty")
    if len(sep) == 1:
        return "\\" + sep if sep in _REGEX_SPECIALS else sep
    return "\\Q" + sep.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def split_line(line: Column | str, sep: str = ",") -> Column:
    """Array of fields of ``line``, keeping trailing empty fields."""
    col = F.col(line) if isinstance(line, str) else line
    return F.split(col, separator_pattern(sep), -1)


def with_fields(df, line: str, sep: str, keep: list[str] | tuple[str, ...] = (), name: str = "f"):
    """``keep`` columns plus ``name``, the split ``line``, computed once per row.

    Filters written on a projected column are pushed below the projection
    by substituting its expression, so a plain ``select(split(...))``
    followed by several field tests splits every line once per test.  The
    array is therefore produced by a one-element ``explode``: predicates
    and projections on it stay above the generator and read the array
    that was built once.
    """
    return df.select(*keep, F.explode(F.array(split_line(line, sep))).alias(name))


def field(parts: Column | str, index: int) -> Column:
    """0-based field of a split line; NULL when the line is too short."""
    col = F.col(parts) if isinstance(parts, str) else parts
    return F.get(col, index)


def width(parts: Column | str) -> Column:
    """Number of fields of a split line."""
    col = F.col(parts) if isinstance(parts, str) else parts
    return F.size(col)


def project_fields(df, parts: str, names: dict[str, int], keep: list[str] | None = None):
    """Select named positions of the array column ``parts``.

    ``names`` maps an output name to a 0-based position; a position may
    appear under several names.  Columns in ``keep`` are carried along.
    """
    cols = [F.col(c) for c in (keep or [])]
    cols += [field(parts, i).alias(name) for name, i in names.items()]
    return df.select(*cols)


def require_width(df, parts: str, n: int):
    """Keep rows whose split line has at least ``n`` fields."""
    return df.where(width(parts) >= n)


def drop_empty(df, cols: list[str]):
    """Drop rows where any listed field is empty or NULL."""
    cond = None
    for c in cols:
        term = F.col(c) != F.lit("")
        cond = term if cond is None else cond & term
    return df if cond is None else df.where(cond)


def join_fields(cols: list[Column | str], sep: str = ",", null_text: str | None = None,
                leading_sep: bool = False) -> Column:
    """Join values into one unquoted line.

    ``concat_ws`` alone skips NULLs and shifts later columns; each value is
    therefore replaced by ``null_text`` (or the empty string) when NULL.
    """
    filler = "" if null_text is None else null_text
    vals = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(filler))
            for c in cols]
    line = F.concat_ws(sep, *vals)
    return F.concat(F.lit(sep), line) if leading_sep else line
