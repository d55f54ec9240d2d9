"""A small HTML reader: the page's block elements as a compact tree, and its text blocks in order."""

from __future__ import annotations

import html
import re

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea|noscript|template|svg|iframe|object)\b[^>]*+>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>"""
    r"|</?[a-z!?][^>]*+>", re.I | re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

DEEPEST = 250  # elements nested deeper than this become neighbours

BLOCKS = frozenset("""address article aside blockquote body button caption center dd details dialog dir div dl dt
fieldset figcaption figure footer form frameset h1 h2 h3 h4 h5 h6 head header hgroup html legend li main menu nav ol
optgroup option p pre section select summary table tbody td tfoot th thead tr ul""".split())
# What an opening tag ends, up to the nearest element that may hold it.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
        "tbody": ({"thead", "tbody"}, {"table"}), "option": ({"option"}, {"select"})}

PROSE = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd blockquote figcaption caption td th pre".split())
NOISE_TAGS = frozenset("nav footer aside form menu button select dialog head fieldset".split())
NOISE_NAMES = frozenset("""ad ads advert adverts advertisement advertising banner promo promotion sponsor sponsored nav
navbar navigation menu footer sidebar aside cookie cookies consent gdpr notice notification alert popup modal overlay
comment comments reply replies respond disqus share sharing social related recommended breadcrumb breadcrumbs widget
subscribe newsletter signup login search toolbar pagination pager copyright complementary contentinfo dialog""".split())
HEADS = frozenset("header masthead topbar".split())
ARTICLE_NAMES = frozenset("article content entry post story title".split())


def names_of(attributes: str) -> list[str]:
    """The words of class, id and role in lower case, without digits."""
    if "=" not in attributes:
        return []
    found = " ".join("".join(m) for m in NAMES.findall(attributes)).lower()
    return re.sub(r"\d+", "", found).split()


def is_noise(names: list[str], words: frozenset[str] = NOISE_NAMES) -> bool:
    """Whether a name begins or ends with one of ``words``, such as ``comment-list`` or ``top_banner``.

    The head of an article, such as ``entry-header``, is no page header.
    """
    for name in names:
        parts = [p for p in re.split(r"[-_]+", name) if p]
        if words is HEADS and not ARTICLE_NAMES.isdisjoint(parts):
            continue
        if parts and parts[0] not in ("no", "has", "with") and (parts[0] in words or parts[-1] in words):
            return True
    return False


def read_page(page: str) -> tuple[tuple[tuple[str, int], ...], list[tuple[int, str]]]:
    """The tree as ``(label, parent)`` in page order and the blocks as ``(node, text)``.

    Equal neighbours under one parent, such as paragraphs or list items, are one
    node.  Inline elements belong to the block around them; only one with a name of
    ``NOISE_NAMES`` outside of running text is a block of its own.  Missing end tags are
    supplied, references decoded and white space in a block becomes one space.
    """
    nodes: list[tuple[str, int]] = [("", -1)]
    last: list[int] = [-1]  # the last child of each node
    stack: list[tuple[str, int]] = [("", 0)]
    blocks: list[tuple[int, str]] = []
    text: list[str] = []

    def flush() -> None:
        if text:
            joined = "".join(text)
            words = (html.unescape(joined) if "&" in joined else joined).split()
            if words:
                blocks.append((stack[-1][1], " ".join(words)))
            text.clear()

    def push(tag: str, label: str) -> None:
        parent = stack[min(len(stack), DEEPEST) - 1][1]
        before = last[parent]
        if before < 0 or nodes[before][0] != label:
            nodes.append((label, parent))
            last.append(-1)
            before = last[parent] = len(nodes) - 1
        stack.append((tag, before))

    # Behind the last ">" no tag can end; its signs are text, and looking for their ends would take long.
    end = page.rfind(">") + 1
    page = page[:end] + re.sub(r"<(?!!--)", "&lt;", page[end:])
    at = 0
    for m in TOKEN.finditer(page):
        if m.start() > at:
            text.append(page[at:m.start()])
        at = m.end()
        tag = m[3]
        if tag is None:
            continue
        tag = tag.lower()
        block = tag in BLOCKS
        if m[2]:
            if any(t == tag for t, _ in reversed(stack)):
                flush()
                while stack.pop()[0] != tag:
                    pass
            continue
        if block:
            flush()
            if stack[-1][0] == "p":
                stack.pop()
            if tag in ENDS:
                ended, holders = ENDS[tag]
                for i in range(len(stack) - 1, 0, -1):
                    if stack[i][0] in holders:
                        break
                    if stack[i][0] in ended:
                        del stack[i:]
                        break
            push(tag, " ".join([tag, *names_of(m[4])]))
        elif tag in ("br", "hr"):
            text.append(" ")
            if tag == "hr":
                flush()
        elif (m[4] and stack[-1][0] not in PROSE and not "".join(text).strip()
              and is_noise(names := names_of(m[4])) and not m[4].endswith("/")):
            flush()
            push(tag, " ".join([tag, *names]))
    if at < len(page):
        text.append(page[at:])
    flush()
    return tuple(nodes), blocks
