"""String expressions: words, URL pieces, search keywords, key=value pairs."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def java_literal(text: str) -> str:
    """Java regex matching ``text`` literally."""
    return re.sub(r"([\\.\[\]{}()<>*+\-=!?^$|&/])", r"\\\1", text)


def words(value: Column) -> Column:
    """Words of a text value split on the single character ' '.

    Trailing spaces are removed first and values that are then empty give no
    words, so leading or doubled spaces yield the empty word while trailing
    ones do not.  No case folding or normalization; tabs and other white
    space stay inside words.
    """
    trimmed = F.rtrim(value)
    return F.when(trimmed != "", F.split(trimmed, " ", -1))


def collapse_tabs(value: Column) -> Column:
    """Replace every maximal run of tab characters with one space."""
    return F.regexp_replace(value, "\t+", " ")


def keyword_after(url: Column, param: str = "wd=", allow_last: bool = False) -> Column:
    """Search keyword: the text after the first ``param`` up to the next '&'.

    With ``allow_last`` the keyword may also run to the end of the URL;
    otherwise a keyword with no '&' after it gives NULL.  Empty keywords give
    NULL.  The leftmost match of the pattern always starts at the first
    ``param``: when no '&' follows it, none follows a later one either.
    """
    tail = "([^&]*)" if allow_last else "([^&]*)&"
    kw = F.regexp_extract(url, java_literal(param) + tail, 1)
    return F.when(url.contains(param) & (kw != ""), kw)


def decode_form(text: Column) -> Column:
    """Decode URL form text ('+' is a space, %XX are UTF-8 bytes).

    NULL when a percent sequence is malformed or the bytes are not valid
    UTF-8 (the JVM decoder substitutes U+FFFD for those; one that the text itself holds is kept).
    """
    decoded = F.try_url_decode(text)
    written = F.regexp_count(text, F.lit("�|(?i:%EF%BF%BD)"))
    return F.when(F.regexp_count(decoded, F.lit("�")) <= written, decoded)


def url_host(url: Column) -> Column:
    """Host of an absolute URL: between the first '://' and the next '/', '?',
    '#' or ':'.

    NULL when the URL has no '://' or the host is empty.
    """
    host = F.regexp_extract(url, r"://([^/?#:]*)", 1)
    return F.when(host != "", host)


def bare_host(url: Column) -> Column:
    """Text before the first '/' of a scheme-less URL (NULL without '/')."""
    return F.when(url.contains("/"), F.substring_index(url, "/", 1))


def drop_middle_token(text: Column) -> Column:
    """``date (n) time`` to ``date time``: first and third space-separated tokens."""
    parts = F.split(text, " ", -1)
    return F.concat_ws(" ", F.get(parts, 0), F.get(parts, 2))


def last_value(line: Column, key: str) -> Column:
    """Value of the last ``key=value,`` occurrence in a line.

    The value is the text between ``key=`` and the next ','; an occurrence
    with no ',' after it does not count.  NULL when the key never counts.
    """
    last = "(?s)^.*" + java_literal(key) + "=([^,]*),"
    return F.when(line.rlike(last), F.regexp_extract(line, last, 1))


def contains_any(col: Column, texts: list[str]) -> Column:
    """True when ``col`` contains at least one of the literal ``texts``."""
    cond = F.lit(False)
    for t in texts:
        cond = cond | col.contains(t)
    return cond


def first_label(col: Column, pairs: list[tuple[str, str]]) -> Column:
    """Label of the first literal (in list order) contained in ``col``, else NULL."""
    expr = None
    for text, label in pairs:
        expr = F.when(col.contains(text), F.lit(label)) if expr is None else \
            expr.when(col.contains(text), F.lit(label))
    return expr if expr is not None else F.lit(None).cast("string")


def is_noise_url(url: Column) -> Column:
    """URLs a site-visit feed drops: empty, assets (.js/.css, hence also
    .jsp/.json), all digits, starting with '/', or without any '/'."""
    return ((url == "") | url.contains(".js") | url.contains(".css")
            | url.rlike(r"^[0-9]+\z") | url.startswith("/") | ~url.contains("/"))


def ends_with_any(col: Column, suffixes: list[str]) -> Column:
    """True when ``col`` ends with one of ``suffixes`` (plain text, case-sensitive)."""
    cond = F.lit(False)
    for s in suffixes:
        cond = cond | col.endswith(s)
    return cond


def to_document(cols: list[str]) -> Column:
    """One JSON object per row with the given columns as keys (NULLs omitted)."""
    return F.to_json(F.struct(*[F.col(c) for c in cols]))
