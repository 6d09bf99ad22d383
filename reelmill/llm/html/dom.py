"""Parse HTML into a flat list of block elements and text nodes in document order."""

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html import unescape

# Semantic tags, keyed by the flag they set on a node.
TAG_FLAGS = {
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "paragraph": "p",
    "list": "ul ol dl li dt dd",
    "table": "table tbody thead tr td th",
    "quote": "blockquote pre figure figcaption",
    "article": "article",
    "main": "main",
    "page": "html body",
    "header": "header",
    "footer": "footer address",
    "menu": "nav menu",
    "sidebar": "aside",
    "notice": "dialog",
    "form": "form fieldset button select option label",
}
# Keywords in class, id and role attributes, keyed by the flag they set on a node.
KEYWORD_FLAGS = {
    "content": "content article post entry story main text body prose",
    "header": "header masthead head logo brand top topbar",
    "footer": "footer foot copyright legal bottom colophon contentinfo",
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs pagination pager links",
    "sidebar": "sidebar side aside widget related popular recommended rail complementary",
    "notice": "cookie cookies consent notice alert modal popup gdpr paywall disclaimer",
    "advert": "ad ads advert adverts advertisement sponsor sponsored promo banner",
    "form": "form search login newsletter subscribe signup",
    "comments": "comment comments reply replies discussion responses respond",
    "extras": "share sharing social tags byline meta",
}
FLAG_BITS = {
    name: 1 << bit
    for bit, name in enumerate({**TAG_FLAGS, **KEYWORD_FLAGS, "hidden": "", "text": ""})
}

_FLAG_BY_TAG = {
    tag: FLAG_BITS[name] for name, tags in TAG_FLAGS.items() for tag in tags.split()
}
_FLAG_BY_KEYWORD = {
    word: FLAG_BITS[name]
    for name, words in KEYWORD_FLAGS.items()
    for word in words.split()
}
_BLOCK_TAGS = {
    *_FLAG_BY_TAG,
    *"div section center details summary hgroup caption tfoot legend".split(),
}
_BREAK_TAGS = {"br", "hr"}
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "option": ("option",),
}

# Every alternative can match to the end of the input, so malformed markup is never rescanned.
_MARKUP = re.compile(
    r"""<(?:
        (script|style|title|textarea|noscript|template|svg|iframe)(?=[\s/>])
            (?:[^<>]*/>|.*?(?:</\1\s*>|\Z))
      | (/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
      | !--.*?(?:-->|\Z)
      | [!?/][^>]*(?:>|\Z)
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_SEMANTIC_ATTRIBUTE = re.compile(
    r"""\s(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_ATTRIBUTE_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN = re.compile(r"\shidden(?![\w-])|display\s*:\s*none", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


@dataclass(slots=True)
class Node:
    """A block element or text node. Its subtree spans from its own index to ``end`` (exclusive)."""

    parent: int
    depth: int
    marks: int
    marks_above: int
    marks_below: int = 0
    end: int = 0
    text: str = ""
    link_chars: int = 0
    inline_tags: int = 0


@lru_cache(2**12)
def _parse_attribute_flags(attributes: str) -> int:
    words = _ATTRIBUTE_WORD.findall(" ".join(_SEMANTIC_ATTRIBUTE.findall(attributes)))
    flags = {_FLAG_BY_KEYWORD.get(word.lower(), 0) for word in words}
    return sum(flags) | (FLAG_BITS["hidden"] if _HIDDEN.search(attributes) else 0)


class _DomBuilder:
    """Parser state: the node list, the stack of open elements and the current text buffer."""

    def __init__(self):
        self.nodes = [Node(0, 0, FLAG_BITS["page"], 0)]
        self.path = [("", 0)]
        self.open_tags = Counter()
        self.pieces: list[str] = []
        self.link_chars = self.inline_tags = 0

    def _add(self, flags: int) -> Node:
        parent_idx = self.path[-1][1]
        parent = self.nodes[parent_idx]
        parent.marks_below |= flags
        self.nodes.append(
            Node(parent_idx, len(self.path), flags, parent.marks_above | parent.marks)
        )
        return self.nodes[-1]

    def end_text(self) -> None:
        if self.pieces and (text := " ".join("".join(self.pieces).split())):
            node = self._add(FLAG_BITS["text"])
            node.text, node.end = text, len(self.nodes)
            node.link_chars, node.inline_tags = (
                min(self.link_chars, len(text)),
                self.inline_tags,
            )
        self.pieces.clear()
        self.link_chars = self.inline_tags = 0

    def open(self, tag: str, attributes: str) -> None:
        while self.path[-1][0] in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
            self.close_last()
        self._add(_FLAG_BY_TAG.get(tag, 0) | _parse_attribute_flags(attributes))
        self.path.append((tag, len(self.nodes) - 1))
        self.open_tags[tag] += 1

    def close_last(self) -> str:
        tag, node_idx = self.path.pop()
        self.open_tags[tag] -= 1
        node = self.nodes[node_idx]
        node.end = len(self.nodes)
        self.nodes[node.parent].marks_below |= node.marks_below
        return tag


def parse(html: str) -> list[Node]:
    """Parse any string as HTML and return its nodes; node 0 is the document root.

    Scripts, styles and comments are skipped. Inline elements are merged into the surrounding text,
    a line break ends a text node, and unmatched or missing end tags are tolerated.
    """
    builder, in_link = _DomBuilder(), False
    parts = _MARKUP.split(html) + [None] * _MARKUP.groups
    for text, _, is_end_tag, tag, attributes in zip(
        *[iter(parts)] * (_MARKUP.groups + 1)
    ):
        if text:
            decoded = (
                unescape(_OVERLONG_REFERENCE.sub("&#0;", text)) if "&" in text else text
            )
            builder.pieces.append(decoded)
            builder.link_chars += in_link * len(decoded)
        if not tag:
            continue
        tag = tag.lower()
        if tag in _BREAK_TAGS:
            builder.end_text()
        elif tag not in _BLOCK_TAGS:
            builder.inline_tags += not is_end_tag
            in_link = not is_end_tag if tag == "a" else in_link
        elif is_end_tag:
            builder.end_text()
            while builder.open_tags[tag] and builder.close_last() != tag:
                pass
        else:
            builder.end_text()
            builder.open(tag, attributes)
    builder.end_text()
    while builder.path:
        builder.close_last()
    return builder.nodes
