"""Split web pages into text blocks, each with the path of tags above it."""

from __future__ import annotations

import html
import re
from collections import Counter
from typing import NamedTuple

# Tags inside running text; every other tag begins a new block.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements whose content is never text of the page.  Without their end tag they take the rest of it, as in browsers.
_HIDDEN = "title|script|style|noscript|template|textarea|iframe"
# Elements that are hidden too, but only if they end.
_CLOSED = {tag: re.compile(rf"</{tag}\s*>", re.I) for tag in ("select", "object")}
PATH_ENDS = 12  # tags at either end of a path; a deeper one leaves out those between
# Tags of the page that end a drawing left open; inside a foreignObject they belong to the drawing.
_ENDS_SVG = ("article|aside|blockquote|body|br|center|div|dl|footer|form|h[1-6]|header|hr|img|li|main|nav|ol|p|pre|section|span|"
             "table|t[dr]|ul")
# Tags that end by themselves when another of the same kind, or any block after a paragraph, begins.
SELF_ENDING = frozenset("p li dt dd tr td th option".split())
_MARKUP = re.compile(
    rf"""<!--.*?(?:-->|\Z)|<(?P<hidden>{_HIDDEN})(?=[\s/>])[^>]*+>.*?(?:</(?P=hidden)\s*>|\Z)
    |<(?P<svg>svg)(?=[\s/>])[^>]*+>(?:(?<=/>)|(?:[^<]++|<foreignObject\b.*?(?:</foreignObject\s*>|(?=</svg\s*>)|\Z)
        |<(?!/svg\s*>|/?(?:{_ENDS_SVG})[\s/>]))*+(?:</svg\s*>)?)
    |<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>
    |</?[a-zA-Z!?][^>]*+(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)""", re.S | re.I | re.X)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Block(NamedTuple):
    """``path`` holds tags and the words of their class, id and role, from the outermost tag on; very deep ones are cut short."""

    path: str
    text: str
    linked: int  # characters inside links


def _step(tag: str, attributes: str) -> str:
    names = " ".join("".join(found) for found in _NAMES.findall(attributes)) if "=" in attributes else ""
    return " ".join([tag, *(f".{word.lower()}" for word in _WORDS.findall(names))])


def _path(steps: list[str]) -> str:
    return " ".join(steps if len(steps) <= 2 * PATH_ENDS else steps[:PATH_ENDS] + steps[-PATH_ENDS:])


def blocks(page: str) -> list[Block]:
    """The blocks of a page in order: character references decoded, white space as single spaces, none empty.

    Takes time in proportion to the page, also if its tags never end.
    """
    found: list[Block] = []
    names: list[str] = []  # open tags, and for each its step of the path
    steps: list[str] = []
    is_open: Counter[str] = Counter()
    parts: list[str] = []
    at = linked = links = hidden_until = 0
    unended: set[str] = set()

    def end_block() -> None:
        nonlocal linked
        text = "".join(parts)
        text = " ".join((html.unescape(text) if "&" in text else text).split())
        if text:
            found.append(Block(_path(steps), text, linked))
        parts.clear()
        linked = 0

    def close() -> None:
        is_open[names.pop()] -= 1
        steps.pop()

    for markup in _MARKUP.finditer(page):
        if markup.start() < hidden_until:
            continue
        if markup.start() > at:
            parts.append(page[at:markup.start()])
            linked += (markup.start() - at) * (links > 0)
        at = markup.end()
        tag = (markup["tag"] or "").lower()
        if not tag:
            if markup["hidden"] or markup["svg"]:
                end_block()
            continue
        if tag in INLINE:
            if tag == "a":
                links = 0 if markup["end"] else 1
            elif tag == "br":
                parts.append(" ")
            continue
        end_block()
        links = 0
        if markup["end"]:
            if is_open[tag]:
                while names[-1] != tag:
                    close()
                close()
            continue
        if tag in _CLOSED and tag not in unended:
            if end := _CLOSED[tag].search(page, at):
                at = hidden_until = end.end()
                continue
            unended.add(tag)
        if names and (names[-1] == "p" or names[-1] == tag and tag in SELF_ENDING):
            close()
        # A head may lack its end tag; as all text in it is hidden by itself, nothing needs to know where it ends.
        if tag != "head" and tag not in VOID and not markup["attributes"].endswith("/"):
            names.append(tag)
            steps.append(_step(tag, markup["attributes"]))
            is_open[tag] += 1
    parts.append(page[at:])
    end_block()
    return found
