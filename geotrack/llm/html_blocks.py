"""Cut a web page into leaf blocks: runs of text that no block element divides."""

from __future__ import annotations

import re
from html import unescape
from collections import Counter
from typing import NamedTuple

# A quote opens a value only after an equals sign; elsewhere it is an ordinary character.
_ATTRIBUTES = r"""(?:[^<>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s<>"'][^\s<>]*+)?+)*+"""
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<[!?][^>]*+(?:>|\Z)"
    rf"|<(script|style|title|textarea)\b{_ATTRIBUTES}>.*?(?:</\1\b[^>]*+(?:>|\Z)|\Z)"
    rf"|<(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>", re.S | re.I)
_NAMED = re.compile(r"""\b(class|id|role|data-main)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_WORD = re.compile(r"[a-z]+")

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_BREAKS = frozenset(
    "address article aside blockquote body caption dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol optgroup option p pre search section summary "
    "table tbody td tfoot th thead tr ul".split())
_HIDDEN = frozenset("audio button canvas datalist head iframe noscript object select svg template video".split())
# An element on the left ends an open one on the right, unless one of _SCOPE lies between.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
         "option": {"option"}, "body": {"head"}}
_SCOPE = frozenset("ul ol dl table".split())


class Block(NamedTuple):
    text: str
    tags: frozenset[str]     # ancestor elements
    names: frozenset[str]    # words in their classes, ids and roles
    linked: float            # share of the characters inside links
    main: bool | None        # the nearest data-main mark of a labelled page


class _Element(NamedTuple):
    tag: str
    tags: frozenset[str]
    names: frozenset[str]
    main: bool | None


def leaf_blocks(html: str) -> list[Block]:
    """The blocks in page order, white space made single, references decoded.

    Comments, scripts, styles, titles and form controls hold no text. Elements
    that were never closed end with their parent or where HTML ends them.
    """
    top = _Element("", frozenset(), frozenset(), None)
    stack, out, parts, linked, at = [top], [], [], 0, 0
    opened: Counter[str] = Counter()  # open elements of each tag, so that unmatched end tags need no search

    def flush() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            own = stack[-1]
            out.append(Block(text, own.tags, own.names, min(linked / len(text), 1.0), own.main))
        parts.clear()
        linked = 0

    def close(depth: int) -> None:
        opened.subtract(e.tag for e in stack[depth:])
        del stack[depth:]

    def add(raw: str) -> None:
        nonlocal linked
        if raw and not stack[-1].tags & _HIDDEN:
            text = unescape(raw)
            parts.append(text)
            if "a" in stack[-1].tags:
                linked += len(text.strip())

    for token in _TOKEN.finditer(html):
        add(html[at:token.start()])
        at = token.end()
        tag = token[3]
        if tag is None:
            continue
        tag = tag.lower()
        if tag in _BREAKS:
            flush()
        elif tag == "br":
            parts.append(" ")
        if token[2]:
            for depth in range(len(stack) - 1, 0, -1) if opened[tag] else ():
                if stack[depth].tag == tag:
                    close(depth)
                    break
            continue
        if tag in _VOID or token[4].endswith("/") and tag not in _BREAKS:
            continue
        if tag in _BREAKS and "p" in stack[-1].tags:  # a paragraph holds no other block
            close(next(i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == "p"))
        ends = _ENDS.get(tag, ())
        if any(opened[end] for end in ends):
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag in ends:
                    close(depth)
                    break
                if stack[depth].tag in _SCOPE:
                    break
        above = stack[-1]
        names, main = above.names, above.main
        if token[4]:
            for name, value in _NAMED.findall(token[4]):
                value = value.strip("\"'").lower()
                if name.lower() == "data-main":
                    main = value == "1"
                else:
                    names = names | frozenset(_WORD.findall(value))
        stack.append(_Element(tag, above.tags | {tag}, names, main))
        opened[tag] += 1
    add(html[at:])
    flush()
    return out
