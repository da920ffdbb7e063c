"""A lenient HTML tree builder that infers omitted tags.

The element categories and the rules for implied tags follow the WHATWG HTML standard.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape as _unescape


def tags(names: str) -> frozenset[str]:
    """Parse whitespace-separated tag names into a set."""
    return frozenset(names.split())


# A single tag name or a group of tag names.
TagKind = str | frozenset[str]

HEADING_TAGS = tags("h1 h2 h3 h4 h5 h6")
CELL_TAGS = tags("td th")
ROW_GROUP_TAGS = tags("thead tbody tfoot")
BLOCK_TAGS = HEADING_TAGS | tags(
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "header hgroup hr legend li listing main menu nav ol p pre search section summary table ul xmp"
)
_INLINE_TAGS = tags(
    "a b big code em font i label nobr s small span strike strong sub sup tt u"
)
_VOID_TAGS = tags(
    "area base br col embed frame hr img input link meta param source track wbr"
)
_RAW_TEXT_TAGS = tags(
    "iframe noembed noframes noscript script style textarea title xmp"
)
_SKIP_LEADING_NEWLINE_TAGS = tags("listing pre textarea")
_FOREIGN_TAGS = tags("svg math")
_TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | tags("tr caption colgroup")
_TABLE_SCOPE = tags("table template")
_SCOPE = _TABLE_SCOPE | CELL_TAGS | tags("caption object marquee")
_LIST_SCOPE = _SCOPE | tags("ul ol menu dl")
_PARAGRAPH_END_RULE = ("p", _SCOPE | tags("button"))

# Maps each start tag to pairs of (open elements it implicitly closes, scope that bounds the search for them).
_IMPLIED_END_TAGS = {
    **{tag: [_PARAGRAPH_END_RULE] for tag in BLOCK_TAGS},
    **{
        tag: [_PARAGRAPH_END_RULE, (HEADING_TAGS, BLOCK_TAGS | _SCOPE)]
        for tag in HEADING_TAGS
    },
    **{
        tag: [(tags("dd dt"), _LIST_SCOPE), _PARAGRAPH_END_RULE] for tag in ("dd", "dt")
    },
    **{tag: [(_TABLE_PART_TAGS, _TABLE_SCOPE)] for tag in _TABLE_PART_TAGS},
    **{
        tag: [(_TABLE_PART_TAGS - ROW_GROUP_TAGS - {"tr"}, _TABLE_SCOPE)]
        for tag in CELL_TAGS
    },
    "tr": [(_TABLE_PART_TAGS - ROW_GROUP_TAGS, _TABLE_SCOPE)],
    "li": [("li", _LIST_SCOPE), _PARAGRAPH_END_RULE],
    "a": [("a", BLOCK_TAGS | _SCOPE)],
    "option": [("option", "select")],
    "optgroup": [(tags("option optgroup"), "select")],
    **{tag: [(tags("rp rt"), "ruby")] for tag in ("rp", "rt")},
}
_TAG_GROUPS = {BLOCK_TAGS, ROW_GROUP_TAGS, _FOREIGN_TAGS, _SCOPE}
_TAG_GROUPS |= {
    kind
    for rules in _IMPLIED_END_TAGS.values()
    for rule in rules
    for kind in rule
    if not isinstance(kind, str)
}
# Maps each grouped tag to its kinds: the tag itself and every group that contains it.
_KINDS_BY_TAG = {
    tag: (tag, *(group for group in _TAG_GROUPS if tag in group))
    for tag in frozenset().union(*_TAG_GROUPS)
}

# Matches a tag, comment or declaration. End of input also terminates each, so unclosed markup is never rescanned.
_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+(?:>|\Z))",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_LONG_NUMERIC_CHARREF = re.compile(r"&#(?=[0-9]{9})0*+([0-9]{0,8})[0-9]*+")


def unescape(text: str) -> str:
    """Decode character references, first truncating long numeric ones that could exceed the ``int`` digit limit."""
    return _unescape(_LONG_NUMERIC_CHARREF.sub(r"&#0\1", text)) if "&" in text else text


def _parse_attributes(raw_attrs: str) -> dict[str, str]:
    matches = reversed(_ATTRIBUTE.findall(raw_attrs)) if raw_attrs else ()
    return {name.lower(): "".join(value) for name, *value in matches}


class Element:
    """A tree node whose children are elements and text. A new element is appended to its parent's children."""

    __slots__ = ("tag", "attributes", "children")

    def __init__(
        self, tag: str, attributes: dict[str, str], parent: Element | None = None
    ) -> None:
        self.tag, self.attributes = tag, attributes
        self.children: list[Element | str] = []
        if parent:
            parent.children.append(self)


class Page:
    """A parsed page, with its ``html`` and ``body`` elements and its style sheets as (media, CSS text) pairs."""

    def __init__(self, html: str) -> None:
        root_attrs: dict[str, dict[str, str]] = {"html": {}, "body": {}}
        self.html = Element("html", root_attrs["html"])
        self.body = Element("body", root_attrs["body"], self.html)
        self.style_sheets: list[tuple[str, str]] = []
        self._open = [self.body]
        # Stack depths of the open elements by kind, so lookups need not scan the stack on deeply nested pages.
        self._depths: defaultdict[TagKind, list[int]] = defaultdict(list)
        # Inline elements whose end tag appeared inside a nested block. Closing is deferred until that block closes.
        self._ended: set[Element] = set()
        html = (
            html.removeprefix("\N{BYTE ORDER MARK}")
            .replace("\r\n", "\n")
            .replace("\r", "\n")
            .replace("\0", "")
        )
        position = 0
        while markup := _MARKUP.search(html, position):
            self._add_text(unescape(html[position : markup.start()]))
            is_end_tag = markup[1]
            tag = (markup[2] or "").lower()
            position = markup.end()
            # Head content is invisible wherever it appears, so the head needs no node.
            if tag in ("", "head"):
                continue
            if tag in root_attrs:
                root_attrs[tag].update(_parse_attributes(markup[3]))
            elif is_end_tag:
                self._end(tag)
            else:
                self._start(tag, markup[3])
                if tag in _RAW_TEXT_TAGS and self._open[-1].tag == tag:
                    position = self._read_raw_text(tag, html, position)
        self._add_text(unescape(html[position:]))

    def _add_text(self, text: str) -> None:
        parent = self._open[-1]
        if not parent.children and parent.tag in _SKIP_LEADING_NEWLINE_TAGS:
            text = text.removeprefix("\n")
        if text:
            parent.children.append(text)

    def _read_raw_text(self, tag: str, html: str, start: int) -> int:
        end_tag = _RAW_TEXT_END[tag].search(html, start)
        end = end_tag.start() if end_tag else len(html)
        self._add_text(
            unescape(html[start:end]) if tag == "textarea" else html[start:end]
        )
        if tag == "style" and not self._innermost("template"):
            self.style_sheets.append(
                (self._open[-1].attributes.get("media", ""), html[start:end])
            )
        return end

    def _start(self, tag: str, raw_attrs: str = "") -> None:
        if tag in _TABLE_PART_TAGS and not self._innermost("table"):
            return
        for kind_to_close, scope in _IMPLIED_END_TAGS.get(tag, ()):
            while self._close(kind_to_close, scope):
                pass
        if tag in CELL_TAGS and not self._depth_of("tr", _TABLE_SCOPE):
            self._start("tr")
        elif tag == "tr" and not self._depth_of(ROW_GROUP_TAGS, _TABLE_SCOPE):
            self._start("tbody")
        element = Element(tag, _parse_attributes(raw_attrs), self._open[-1])
        is_self_closing = raw_attrs.endswith("/") and (
            tag in _FOREIGN_TAGS or self._innermost(_FOREIGN_TAGS)
        )
        if tag not in _VOID_TAGS and not is_self_closing:
            for kind in _KINDS_BY_TAG.get(tag, (tag,)):
                self._depths[kind].append(len(self._open))
            self._open.append(element)

    def _end(self, tag: str) -> None:
        depth = self._depth_of(tag, _SCOPE) if tag in _INLINE_TAGS else 0
        if 0 < depth < self._innermost(BLOCK_TAGS):
            self._ended.add(self._open[self._depths[tag].pop()])
            return
        scope = (
            _TABLE_SCOPE
            if tag == "table" or tag in _TABLE_PART_TAGS
            else _LIST_SCOPE if tag == "li" else _SCOPE
        )
        if not self._close(
            HEADING_TAGS if tag in HEADING_TAGS else tag, scope
        ) and tag in ("p", "br"):
            Element(tag, {}, self._open[-1])

    def _close(self, kind: TagKind, scope: TagKind) -> bool:
        depth = self._depth_of(kind, scope)
        while depth and (len(self._open) > depth or self._open[-1] in self._ended):
            closed = self._open.pop()
            for closed_kind in (
                ()
                if closed in self._ended
                else _KINDS_BY_TAG.get(closed.tag, (closed.tag,))
            ):
                self._depths[closed_kind].pop()
        return depth > 0

    def _depth_of(self, kind: TagKind, scope: TagKind) -> int:
        """Return the depth of the innermost open element of ``kind`` within ``scope``, or zero if there is none."""
        depth = self._innermost(kind)
        return depth if depth and depth >= self._innermost(scope) else 0

    def _innermost(self, kind: TagKind) -> int:
        depths = self._depths.get(kind)
        return depths[-1] if depths else 0
