"""Parse HTML into leaf text blocks, each annotated with context from its ancestor elements."""

import re
from collections import Counter
from html.parser import HTMLParser
from itertools import count
from typing import NamedTuple

# HTML element categories.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark nobr q rp rt ruby s"
    " samp small span strike strong sub sup time tt u var wbr".split()
)
HIDDEN_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title"
    " video".split()
)
CONTAINER_TAGS = frozenset(
    "article aside blockquote div dl figure footer form header main nav ol section table ul".split()
)
# Elements with optional end tags: a start tag implicitly closes an open element of the same group.
SIBLING_TAG_GROUPS = {
    "li": "li",
    "dt": "dd",
    "dd": "dd",
    "td": "td",
    "th": "td",
    "tr": "tr",
}

# Tags and class/id/role keywords that identify main content and boilerplate.
CONTENT_TAGS = frozenset({"article", "main"})
CONTENT_KEYWORDS = frozenset(
    "article articlebody content entry main post story".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies copyright disclaimer foot footer header"
    " masthead menu modal nav navbar navigation newsletter notice pagination popup promo related"
    " replies reply share side sidebar signup social sponsor sponsored subscribe toolbar topbar"
    " widget".split()
)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_STATE_CLASS = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")
_OVERLONG_CHAR_REF = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class ElementContext(NamedTuple):
    """An element's DOM context. ``content`` is 2 inside an article and 1 in other content markup.

    The nearest block element and its parent are identified by their tags and sequential IDs.
    ``furniture`` is the ID of the nearest boilerplate element, or 0 if there is none.
    """

    tag: str = ""
    block_tag: str = "body"
    parent_tag: str = "html"
    block: int = 0
    parent: int = 0
    ancestors: frozenset[str] = frozenset()
    content: int = 0
    furniture: int = 0
    hidden: bool = False
    in_link: bool = False


class TextBlock(NamedTuple):
    """Text between block boundaries, with whitespace collapsed and character references decoded."""

    text: str
    link_share: float
    context: ElementContext


def leaf_blocks(html: str) -> list[TextBlock]:
    """Return visible blocks in document order, tolerating unclosed elements and unmatched end tags.

    As in a browser, an unterminated tag or comment consumes the rest of the page.
    """
    parser = _BlockParser()
    # HTMLParser raises on unknown marked sections and overlong numeric character references.
    sanitized = _OVERLONG_CHAR_REF.sub(
        r"&#\1", html.replace("<![", "<! ").replace("<!-->", "")
    )
    # Flush with a trailing newline, because close() takes quadratic time after an unterminated tag.
    parser.feed(sanitized.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}") + "\n")
    parser.end_block()
    return _unmark_page_wrapper(parser.blocks)


def _unmark_page_wrapper(blocks: list[TextBlock]) -> list[TextBlock]:
    """Clear the boilerplate marker from an element that is actually a page wrapper.

    A wrapper contains an article with an ``h1`` and most of the text, e.g. a form spanning the body
    or a layout named after its sidebar. This only applies if no article lies outside boilerplate.
    """
    article_contexts = [block.context for block in blocks if block.context.content == 2]
    if not all(context.furniture for context in article_contexts):
        return blocks
    text_lengths = Counter()
    for text, link_density, context in blocks:
        text_lengths[context.furniture] += len(text) * (1 - link_density)
    ids_with_headline = {
        context.furniture for context in article_contexts if context.block_tag == "h1"
    }
    half_length = text_lengths.total() / 2
    wrapper_ids = {
        element_id
        for element_id in ids_with_headline
        if text_lengths[element_id] > half_length
    }
    return [
        (
            block._replace(context=block.context._replace(furniture=0))
            if block.context.furniture in wrapper_ids
            else block
        )
        for block in blocks
    ]


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[TextBlock] = []
        self._open = [ElementContext()]
        self._open_counts = Counter()
        self._serials = count(1)
        self._pieces: list[str] = []
        self._linked = 0
        self._longest = 0
        self._context = ElementContext()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self._pieces.append(" ")
        elif self._is_boundary(tag):
            self.end_block()
        if tag not in INLINE_TAGS and tag not in HIDDEN_TAGS:
            current_tag = self._open[-1].block_tag
            if current_tag == "p" or SIBLING_TAG_GROUPS.get(
                current_tag, ""
            ) == SIBLING_TAG_GROUPS.get(tag):
                self.handle_endtag(current_tag)
        if tag not in VOID_TAGS:
            self._open.append(
                _build_child_context(
                    self._open[-1], tag, dict(attrs), next(self._serials)
                )
            )
            self._open_counts[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._is_boundary(tag):
            self.end_block()
        while self._open_counts[tag]:
            closed_tag = self._open.pop().tag
            self._open_counts[closed_tag] -= 1
            if closed_tag == tag:
                break

    def handle_data(self, data: str) -> None:
        context = self._open[-1]
        if context.hidden:
            return
        self._pieces.append(data)
        length = len(data.strip())
        self._linked += length * context.in_link
        if length > self._longest:
            self._longest, self._context = length, context

    def end_block(self) -> None:
        """Flush the current block, using the context of its longest text fragment."""
        if self._longest:
            text = " ".join("".join(self._pieces).split())
            self.blocks.append(
                TextBlock(text, min(1.0, self._linked / len(text)), self._context)
            )
        self._pieces, self._linked, self._longest = [], 0, 0

    def _is_boundary(self, tag: str) -> bool:
        return (
            tag not in INLINE_TAGS
            and tag not in HIDDEN_TAGS
            and not self._open[-1].hidden
        )


def _build_child_context(
    parent: ElementContext, tag: str, attributes: dict[str, str | None], element_id: int
) -> ElementContext:
    hidden = parent.hidden or tag in HIDDEN_TAGS
    keywords = set()
    if attributes and tag not in ("html", "body"):
        style = attributes.get("style") or ""
        hidden = hidden or "hidden" in attributes or bool(_HIDDEN_STYLE.search(style))
        attribute_text = " ".join(
            attributes.get(name) or "" for name in ("class", "id", "role")
        )
        keywords = {
            word.lower() for word in _WORD.findall(_STATE_CLASS.sub("", attribute_text))
        }
    boilerplate_markers = keywords & BOILERPLATE_KEYWORDS | ({tag} & BOILERPLATE_TAGS)
    # Unlike the page header, an article header contains the headline and is not boilerplate.
    if parent.content == 2 or keywords & CONTENT_KEYWORDS - {"main"}:
        boilerplate_markers.discard("header")
    # Any ancestor of <main> is a page wrapper, regardless of its tag or attributes.
    boilerplate_id = (
        0 if tag == "main" else element_id if boilerplate_markers else parent.furniture
    )
    state = boilerplate_id, hidden, parent.in_link or tag == "a"
    if tag in INLINE_TAGS or tag in HIDDEN_TAGS:
        return ElementContext(tag, *parent[1 : -len(state)], *state)
    content_level = (
        2
        if tag == "article"
        else int(tag in CONTENT_TAGS or bool(keywords & CONTENT_KEYWORDS))
    )
    ancestors = parent.ancestors | {tag} if tag in CONTAINER_TAGS else parent.ancestors
    block_fields = (
        tag,
        parent.block_tag,
        element_id,
        parent.block,
        ancestors,
        max(content_level, parent.content),
    )
    return ElementContext(tag, *block_fields, *state)
