"""JSON job rules turned into Spark column expressions.

Two rule dialects exist:

* export rules, a list of one-position objects ``{position: {test: value}}``
  whose tests are ANDed into one filter (``001`` regex found anywhere,
  ``002`` contains, ``003`` does not contain);
* tag rules, a list of entries ``{position: {"001": regex, "002": literal,
  "tags": "a,b"}}``; each entry fires on its own and adds its tags.

Rules are trusted input: a regex runs on every row, and a badly
backtracking pattern slows the whole job.
"""

from __future__ import annotations

import base64
import json
from dataclasses import dataclass, field as dc_field

from pyspark.sql import Column
from pyspark.sql import functions as F

from logweave.functions.fields import field

REGEX = "001"
CONTAINS = "002"
NOT_CONTAINS = "003"


@dataclass(frozen=True)
class ExportTest:
    position: int
    test: str
    value: str


@dataclass(frozen=True)
class TagRule:
    position: int
    regex: str = ""
    literal: str = ""
    tags: tuple[str, ...] = dc_field(default_factory=tuple)


def parse_export_rules(rules) -> list[ExportTest]:
    """Validate export rules (JSON text or parsed list) into tests.

    An object naming more than one position is rejected.  Tests with an
    empty value or an unknown code are dropped: they pass every row.
    """
    if isinstance(rules, (str, bytes)):
        rules = json.loads(rules)
    tests: list[ExportTest] = []
    for obj in rules or []:
        if not isinstance(obj, dict) or len(obj) != 1:
            raise ValueError(f"an export rule names exactly one position: {obj!r}")
        (pos, spec), = obj.items()
        if not isinstance(spec, dict):
            raise ValueError(f"export rule for position {pos} must be an object")
        for code, value in spec.items():
            if code in (REGEX, CONTAINS, NOT_CONTAINS) and value != "":
                tests.append(ExportTest(int(pos), code, str(value)))
    return tests


def export_filter(parts: Column | str, rules) -> Column:
    """One predicate over a split line: every export test must hold.

    A position beyond the end of the line reads NULL and fails every test,
    not-contains included.
    """
    cond = F.lit(True)
    for t in parse_export_rules(rules):
        v = field(parts, t.position)
        if t.test == REGEX:
            term = v.rlike(t.value)
        elif t.test == CONTAINS:
            term = v.contains(t.value)
        else:
            term = v.isNotNull() & ~v.contains(t.value)
        cond = cond & F.coalesce(term, F.lit(False))
    return cond


def parse_tag_rules(rules) -> list[TagRule]:
    """Validate tag rules into :class:`TagRule` entries.

    Accepts JSON text, ``{"condition": [...]}`` or the bare list.  An entry
    without tags is rejected; an entry with neither a regex nor a literal is
    kept but never fires; ``003`` keys are ignored.
    """
    if isinstance(rules, (str, bytes)):
        rules = json.loads(rules)
    if isinstance(rules, dict):
        rules = rules.get("condition", [])
    out: list[TagRule] = []
    for obj in rules or []:
        if not isinstance(obj, dict):
            raise ValueError(f"a tag rule entry must be an object: {obj!r}")
        for pos, spec in obj.items():
            tags = str(spec.get("tags", "") or "")
            if tags == "":
                raise ValueError(f"tag rule for position {pos} has no tags")
            out.append(TagRule(int(pos), str(spec.get(REGEX, "") or ""),
                               str(spec.get(CONTAINS, "") or ""), tuple(tags.split(","))))
    return out


def decode_base64_rules(text: str):
    """Rules passed as base64-encoded JSON, as job arguments carry them."""
    return json.loads(base64.b64decode(text).decode("utf-8"))


def tag_array(parts: Column | str, rules) -> Column:
    """Distinct, sorted tags of all firing entries (an empty array if none)."""
    pieces = []
    for r in parse_tag_rules(rules):
        if not r.regex and not r.literal:
            continue
        v = field(parts, r.position)
        cond = F.lit(True)
        if r.regex:
            cond = cond & v.rlike(r.regex)
        if r.literal:
            cond = cond & v.contains(r.literal)
        tags = F.array(*[F.lit(t) for t in r.tags])
        pieces.append(F.when(F.coalesce(cond, F.lit(False)), tags)
                      .otherwise(F.array().cast("array<string>")))
    if not pieces:
        return F.array().cast("array<string>")
    return F.array_sort(F.array_distinct(F.flatten(F.array(*pieces))))


DEFAULT_TAG_RULES = [
    {"59": {"001": "news", "tags": "reader,daily"}},
    {"59": {"002": "/cart", "tags": "shopper"}},
]

DEFAULT_EXPORT_RULES = [
    {"27": {"001": "\\.example\\.com$"}},
    {"59": {"002": "/en/", "003": "ref="}},
]
DEFAULT_EXPORT_FIELDS = ["17", "27", "59"]
