"""Reading HTML in one forward pass, whatever is missing or left open in it."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^"'>]++|"[^"]*+"|'[^']*+')*+)>""")
_NO_TEXT = re.compile(r"<(?:!--|[!?]|/?[a-zA-Z]|/)")
_ATTRIBUTE = re.compile(r"""([^\s=/"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
#: Elements whose content is text up to their end tag, whatever it looks like.
RAW_TEXT = set("script style title textarea iframe noembed noframes xmp".split())


def tokens(page: str) -> Iterator[tuple[str, str, str]]:
    """The page's parts in order: ``("text", decoded text, "")``, ``("start", tag, attributes)``
    and ``("end", tag, "")``, tags in lower case, and ``("raw", source, "")`` for what ``RAW_TEXT``
    elements hold.

    Comments and declarations are left out.  A comment, a raw element or a tag
    that never ends takes the rest of the page with it, as in a browser.
    """
    at, end = 0, len(page)
    while at < end:
        found = _NO_TEXT.search(page, at)
        start = found.start() if found else end
        if start > at:
            yield "text", unescape(page[at:start]), ""
        if not found:
            return
        if found.group() == "<!--":
            close = page.find("-->", start + 2)
            at = close + 3 if close >= 0 else end
            continue
        tag = _TAG.match(page, start)
        if tag is None:  # a declaration, or a tag with an open quote
            close = page.find(">", start)
            if close < 0:
                return
            tag = _TAG.match(re.sub("[\"']", " ", page[start:close + 1]))
            at = close + 1
        else:
            at = tag.end()
        if tag is None:
            continue
        name = tag.group(2).lower()
        if tag.group(1):
            yield "end", name, ""
            continue
        yield "start", name, tag.group(3)
        if name in RAW_TEXT:
            close = re.compile(f"</{name}(?=[\\s/>])", re.IGNORECASE).search(page, at)
            stop = close.start() if close else end
            yield "raw", page[at:stop], ""
            at = stop


def attributes(text: str) -> dict[str, str]:
    """The attributes of a start tag by lower-case name; of repeated ones, the first counts."""
    given: dict[str, str] = {}
    for name, *values in _ATTRIBUTE.findall(text):
        given.setdefault(name.lower(), unescape("".join(values)))
    return given
