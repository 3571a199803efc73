"""Parse possibly malformed HTML into a tree of layout elements with text blocks as leaves."""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

TEXT_TAG = "#text"
# Elements nested deeper than this are flattened into their nearest ancestor node.
MAX_DEPTH = 60

# Elements whose content is not rendered as page text.
_INVISIBLE_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg template "
    "textarea title video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Text flow elements. Without a class or id, they only delimit text blocks and do not create nodes.
FLOW_TAGS = frozenset(
    "address blockquote caption dd dt figcaption h2 h3 h4 h5 h6 legend li p pre summary".split()
)
_LAYOUT_TAGS = frozenset(
    "article aside center details dialog div dl fieldset figure footer form h1 header hgroup main menu nav ol "
    "search section table tbody td tfoot th thead tr ul".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
_IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags and class, id or role keywords that indicate boilerplate rather than article content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav search".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsense advert advertisement advertising adverts alert alertdialog banner breadcrumb breadcrumbs "
    "comment commentlist comments complementary consent contentinfo cookie cookies copyright dialog discussion "
    "disqus footer gdpr login masthead menu menubar modal nav navbar navigation newsletter notice pager pagination "
    "popup promo related replies reply respond share sharing sidebar signup social sponsor sponsored subscribe "
    "toolbar widget".split()
)
_ARTICLE_WORDS = frozenset("article content entry post story".split())
# Classes with these prefixes describe the page or the article's topic, not the element itself.
_MODIFIER_CLASS = re.compile("(?:category|has|no|tag|topic|with|without)[-_]")
_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Node(NamedTuple):
    """An element with its children, or a text block. Nodes are numbered in document order."""

    number: int
    tag: str
    name: str  # first class, falling back to the id, with digits removed
    marked: bool  # whether the markup identifies this node as boilerplate
    children: list
    text: str = ""
    link_chars: int = 0


def parse_page(html: str) -> Node:
    """Parse a page into a tree, decoding character references and collapsing whitespace within each block."""
    parser = _TreeBuilder()
    parser.feed(html.removeprefix("\N{BYTE ORDER MARK}"))
    parser.close()
    return parser.root


class _OpenElement(NamedTuple):
    tag: str
    node: Node  # node that receives this element's content
    depth: int
    unseen: bool


class _TreeBuilder(HTMLParser):
    """Parser that merges inline elements into their block and keeps only block and hidden elements on its stack."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Node(0, "body", "", False, [])
        self._open = [_OpenElement("", self.root, 0, False)]
        self._open_tags: Counter[str] = Counter()
        self._nodes = 0
        self._texts: list[str] = []
        self._in_link = False
        self._link_chars = 0

    def updatepos(self, i: int, j: int) -> int:
        """Skip line number tracking, which is unused."""
        return j

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Treat `<![...` as a comment, as browsers do. The base class raises on unknown marked sections."""
        return self.parse_bogus_comment(i)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            if tag in ("br", "hr") and not self._open[-1].unseen:
                self._end_block()
            return
        attributes = {name: value or "" for name, value in attrs}
        is_block = tag in FLOW_TAGS or tag in _LAYOUT_TAGS
        if is_block:
            while self._open[-1].tag == "p" or self._open[
                -1
            ].tag in _IMPLICITLY_CLOSED_TAGS.get(tag, ()):
                self._close_last()
        parent = self._open[-1]
        if parent.unseen or tag in _INVISIBLE_TAGS or _is_hidden(attributes):
            self._push(_OpenElement(tag, parent.node, parent.depth, True))
        elif is_block:
            self._end_block()
            self._push(self._block_element(tag, attributes, parent))
        elif tag == "a":
            self._in_link = "href" in attributes

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        if tag in _HEADING_TAGS and self._open[-1].tag in _HEADING_TAGS:
            self._close_last()
        elif self._open_tags[tag]:
            while self._close_last() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._texts.append(data)
            self._link_chars += len(data.strip()) if self._in_link else 0

    def close(self) -> None:
        """Finish parsing, discarding any truncated trailing tag or comment so it is not emitted as text."""
        if re.match("<[a-zA-Z!/?]", self.rawdata):
            self.rawdata = ""
        super().close()
        self._end_block()

    def _block_element(
        self, tag: str, attributes: dict[str, str], parent: _OpenElement
    ) -> _OpenElement:
        names = (
            " ".join(attributes.get(key, "") for key in ("class", "id", "role")).split()
            if attributes
            else []
        )
        non_modifier_names = " ".join(
            name for name in names if not _MODIFIER_CLASS.match(name)
        )
        is_boilerplate = self._is_marked(
            tag, set(map(str.lower, _WORD.findall(non_modifier_names)))
        )
        if parent.depth >= MAX_DEPTH + is_boilerplate or tag in FLOW_TAGS and not names:
            return _OpenElement(tag, parent.node, parent.depth, False)
        name = re.sub("[0-9]+", "", names[0]) if names else ""
        return _OpenElement(
            tag, self._add(tag, name, is_boilerplate), parent.depth + 1, False
        )

    def _is_marked(self, tag: str, words: set[str]) -> bool:
        """Check whether the tag or keywords indicate boilerplate. Site headers count; article headers do not."""
        in_article = (
            self._open_tags["article"]
            or self._open_tags["main"]
            or words & _ARTICLE_WORDS
            or tag in _HEADING_TAGS
        )
        is_site_header = "header" in {tag, *words} and not in_article
        return (
            is_site_header
            or tag in _BOILERPLATE_TAGS
            or bool(words & _BOILERPLATE_WORDS)
        )

    def _add(
        self,
        tag: str,
        name: str,
        is_boilerplate: bool,
        text: str = "",
        link_chars: int = 0,
    ) -> Node:
        self._nodes += 1
        node = Node(self._nodes, tag, name, is_boilerplate, [], text, link_chars)
        self._open[-1].node.children.append(node)
        return node

    def _push(self, element: _OpenElement) -> None:
        self._open.append(element)
        self._open_tags[element.tag] += 1

    def _close_last(self) -> str:
        if not self._open[-1].unseen:
            self._end_block()
        tag = self._open.pop().tag
        self._open_tags[tag] -= 1
        return tag

    def _end_block(self) -> None:
        if self._texts and (text := " ".join("".join(self._texts).split())):
            self._add(TEXT_TAG, "", False, text, min(self._link_chars, len(text)))
        self._texts, self._link_chars = [], 0


def _is_hidden(attributes: dict[str, str]) -> bool:
    return (
        "hidden" in attributes
        or "style" in attributes
        and bool(_HIDDEN_STYLE.search(attributes["style"]))
    )
