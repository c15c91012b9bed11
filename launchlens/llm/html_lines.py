"""Parse HTML into lines of text, one per block, and classify each line from its markup. Tolerates malformed HTML."""

import html
import re
import zlib
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

# Line roles, from least to most likely to be article content. FURNITURE means boilerplate.
FURNITURE, LINKS, TEXT, HEADING, HEADLINE = range(5)

# HTML tags grouped by how text extraction treats them.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = set(
    "p pre blockquote ul ol li dl dt dd figure figcaption table thead tbody tfoot tr".split()
)
PROSE_TAGS |= HEADING_TAGS
BOILERPLATE_TAGS = set("nav menu header footer aside form dialog".split())
BLOCK_TAGS = PROSE_TAGS | BOILERPLATE_TAGS
BLOCK_TAGS |= set(
    "body main article section div center address details summary fieldset hgroup caption td th".split()
)
SKIPPED_TAGS = set(
    "noscript template svg canvas iframe object audio video button select".split()
)
# Inline elements whose class, id or ARIA attributes can mark them as boilerplate.
LABELLED_TAGS = {"a", "span", "ins", "small"}
# Open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
IMPLIED_END_TAGS["tr"] = {"tr", "td", "th"}
# Tokens in a class, id or ARIA role that indicate boilerplate.
BOILERPLATE_NAMES = set(
    """nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar topbar header masthead footer
    contentinfo copyright sidebar aside complementary widget related recommended tags share sharing social
    notice alert cookie cookies consent disclaimer popup modal dialog ad ads advert adverts advertisement banner
    promo sponsor sponsored newsletter subscribe signup login search comment comments reply replies""".split()
)
ARTICLE_NAMES = {"article", "entry", "post", "story", "content", "main"}
# Matches a heading that starts the comments section.
COMMENTS_HEADING = re.compile(
    r"(?i)(\d+ |reader |leave an? )?(comments?|repl(y|ies))( \(\d+\))?:?|\d+ responses?"
)
# A line is classified as LINKS if its fraction of link text exceeds this threshold.
LINK_DENSITY_THRESHOLD = 0.7

_ATTRIBUTES = r"""(?:[^>=]++|=\s*"[^"]*"|=\s*'[^']*'|=)*+"""
_MARKUP = re.compile(
    rf"<(?:(script|style|title|textarea)(?=[\s/>]){_ATTRIBUTES}>(.*?)(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*)({_ATTRIBUTES})>?|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z][a-z0-9]*|[A-Z0-9]+[a-z0-9]*")
# Secondary classes may describe the surrounding layout or the topic, as in "post has-sidebar tag-social-media".
_DESCRIPTIVE_CLASS = re.compile(r"\s(?:has|with|without|no|tag|category)-\S*")
# Python rejects integer strings with thousands of digits. Eight digits already exceed the Unicode range.
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Line(NamedTuple):
    """A text line. ``container`` groups lines by element or matching siblings. ``in_article`` reflects markup only."""

    text: str
    role: int
    container: int
    in_article: bool


@dataclass(eq=False, slots=True)
class _Block:
    tag: str
    parent: "_Block | None"
    names: tuple[str, ...] = ()
    place: int = 0
    children: int = 0
    # Aggregated over the block and its descendants.
    chars: int = 0
    holds_headline: bool = False
    holds_main: bool = False
    # Inherited from ancestor blocks.
    furniture: bool = False
    in_main: bool = False
    in_story: bool = False
    article: "_Block | None" = None
    container: int = 0


class _OpenElement(NamedTuple):
    tag: str
    block: _Block
    linked: bool
    unread: bool


def _decode_entities(source: str) -> str:
    return (
        html.unescape(_LONG_REFERENCE.sub(r"&#\1", source)) if "&" in source else source
    )


def _is_block(tag: str) -> bool:
    """Return whether the tag is block-level or a custom element with a boilerplate name, such as "cookie-banner"."""
    return tag in BLOCK_TAGS or (
        "-" in tag and not BOILERPLATE_NAMES.isdisjoint(tag.split("-"))
    )


def _parse_names_and_hidden(source: str) -> tuple[tuple[str, ...], bool]:
    """Return the tokens in an element's class, id, role and single-word aria-label, and whether it is hidden."""
    if not source:
        return (), False
    attributes = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(source)
    }
    classes, html_id, role, label = (
        attributes.get(name, "").strip()
        for name in ("class", "id", "role", "aria-label")
    )
    names = " ".join(
        [
            _DESCRIPTIVE_CLASS.sub("", classes),
            html_id,
            role,
            label if label.isalpha() else "",
        ]
    )
    hidden = "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style", ""))
    )
    return tuple(map(str.lower, _NAME_PART.findall(names))), hidden


class _PageParser:
    """Parses a page into ``title``, ``blocks`` and ``texts``, a list of (text, block, is_link_dense) tuples."""

    def __init__(self, source: str):
        self.title = ""
        self.blocks = [_Block("", None)]
        self.texts = []
        self._open = [_OpenElement("", self.blocks[0], False, False)]
        self._open_tags = Counter()
        self._parts, self._linked_chars = [], 0
        position = 0
        for match in _MARKUP.finditer(source):
            self._add_text(source[position : match.start()])
            position = match.end()
            raw_tag, raw_text, closing_slash, tag, attributes = match.groups()
            if closing_slash:
                self._end_tag(tag.lower())
            elif tag:
                self._start_tag(tag.lower(), attributes)
            elif raw_tag and raw_tag.lower() == "title":
                self.title = self.title or " ".join(_decode_entities(raw_text).split())
        self._add_text(source[position:])
        self._end_line()

    def _add_text(self, source: str) -> None:
        if source and not self._open[-1].unread:
            self._parts.append(_decode_entities(source))
            if self._open[-1].linked:
                self._linked_chars += len(self._parts[-1].strip())

    def _end_line(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                self.texts.append(
                    (
                        text,
                        self._open[-1].block,
                        self._linked_chars > LINK_DENSITY_THRESHOLD * len(text),
                    )
                )
            self._parts, self._linked_chars = [], 0

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag in VOID_TAGS or (
            (tag in SKIPPED_TAGS or "-" in tag) and attributes.endswith("/")
        ):
            if tag in ("br", "hr"):
                self._end_line()
            return
        # Ignore attributes on <body>, since its classes describe the whole page.
        names, hidden = _parse_names_and_hidden("" if tag == "body" else attributes)
        if _is_block(tag):
            self._end_line()
            names += () if tag in BLOCK_TAGS else tuple(tag.split("-"))
            while (
                parent := self._open[-1].block
            ).tag == "p" or parent.tag in IMPLIED_END_TAGS.get(tag, ()):
                self._end_tag(parent.tag)
            block = _Block(
                tag,
                parent,
                names,
                len(self.blocks),
                holds_headline=tag == "h1",
                holds_main=tag == "main",
            )
            parent.children += 1
            self.blocks.append(block)
        else:
            block = self._open[-1].block
            # Inside <pre>, a class such as "comment" is syntax highlighting rather than boilerplate.
            excluded = (
                tag in LABELLED_TAGS
                and not BOILERPLATE_NAMES.isdisjoint(names)
                and not self._open_tags["pre"]
            )
            hidden = hidden or tag in SKIPPED_TAGS or excluded
        parent_element = self._open[-1]
        in_link = parent_element.linked or (tag == "a" and "href" in attributes.lower())
        self._open.append(
            _OpenElement(tag, block, in_link, parent_element.unread or hidden)
        )
        self._open_tags[tag] += 1

    def _end_tag(self, tag: str) -> None:
        if ends_block := _is_block(tag):
            self._end_line()
        target_depth = self._open_tags[tag] - 1
        # An inline end tag can't close elements outside its enclosing block.
        while self._open_tags[tag] > max(target_depth, 0) and (
            ends_block or not _is_block(self._open[-1].tag)
        ):
            self._open_tags[self._open.pop().tag] -= 1


def _is_boilerplate(block: _Block, root: _Block) -> bool:
    if block.tag in HEADING_TAGS:
        return False
    # Keep main content wrappers, which often have a misleading name like "with-sidebar" or are a page-wide <form>.
    if block.holds_main or (
        block.holds_headline and 4 * block.chars > root.chars and block.tag != "header"
    ):
        return False
    if block.tag == "article" and block.parent.article:
        return True
    markers = BOILERPLATE_NAMES.intersection(block.names) | (
        BOILERPLATE_TAGS & {block.tag}
    )
    return bool(markers - {"header"} if block.in_story else markers)


def _container_id(block: _Block) -> int:
    """Return the block's container id. Paragraphs inherit their parent's id, and siblings with equal names share one."""
    if block.tag in PROSE_TAGS or not (block.names or block.children):
        return block.parent.container
    key = block.names if block.names or block.tag == "section" else block.place
    return zlib.crc32(f"{block.tag} {key}".encode(), block.parent.container)


def _find_title_heading(
    texts: Iterable[tuple[str, _Block, bool]], title: str
) -> tuple[str, _Block] | None:
    """Return the longest heading that appears in the page title and covers at least a third of it."""
    headings = ((text, block) for text, block, _ in texts if block.tag in HEADING_TAGS)
    candidates = [
        (text, block)
        for text, block in headings
        if 3 * len(text) >= len(title) and text in title
    ]
    return max(candidates, key=lambda heading: len(heading[0]), default=None)


def _annotate_blocks(page: _PageParser) -> None:
    root, *blocks = page.blocks
    if not any(block.holds_headline for block in blocks) and (
        heading := _find_title_heading(page.texts, page.title)
    ):
        heading[1].holds_headline = True
    for text, block, is_link_dense in page.texts:
        block.chars += 0 if is_link_dense else len(text)
    for block in reversed(blocks):
        block.parent.chars += block.chars
        block.parent.holds_headline |= block.holds_headline
        block.parent.holds_main |= block.holds_main
    for block in blocks:
        block.in_story = block.parent.in_story or not ARTICLE_NAMES.isdisjoint(
            [block.tag, *block.names]
        )
        block.furniture = block.parent.furniture or _is_boilerplate(block, root)
        block.in_main = block.parent.in_main or block.tag == "main"
        block.article = block.parent.article or (
            block if block.tag == "article" else None
        )
        block.container = _container_id(block)


def _find_main_article(page: _PageParser) -> _Block | None:
    """Return the page's main ``article`` element, ignoring teasers for other pages."""
    lengths = Counter()
    for text, block, is_link_dense in page.texts:
        if not (block.furniture or is_link_dense):
            lengths[block.article] += len(text)
    candidates = [
        node
        for node in lengths
        if node and (node.holds_headline or 3 * lengths[node] > lengths.total())
    ]
    return max(
        candidates,
        key=lambda article: (article.holds_headline, lengths[article]),
        default=None,
    )


def _find_headlines(page: _PageParser) -> set[str]:
    """Return the heading that matches the page title, falling back to all ``h1`` headings. Ignores boilerplate."""
    content = [
        (text, block, is_link_dense)
        for text, block, is_link_dense in page.texts
        if not block.furniture
    ]
    heading = _find_title_heading(content, page.title)
    return (
        {heading[0]}
        if heading
        else {text for text, block, _ in content if block.tag == "h1"}
    )


def parse_page(source: str) -> tuple[str, list[Line]]:
    """Return a page's title and visible lines, with character references decoded and whitespace collapsed."""
    page = _PageParser(source)
    _annotate_blocks(page)
    article = _find_main_article(page)
    headlines = _find_headlines(page)
    has_main = any(block.in_main for _, block, _ in page.texts)
    containers = {}
    lines = []
    past_headline = False
    in_comments = False
    for text, block, is_link_dense in page.texts:
        in_article = article is not None and block.article is article
        is_heading = block.tag in HEADING_TAGS
        is_boilerplate = block.furniture or (
            has_main and not (block.in_main or in_article)
        )
        in_comments |= (
            past_headline
            and is_heading
            and not is_boilerplate
            and bool(COMMENTS_HEADING.fullmatch(text))
        )
        if is_boilerplate or in_comments:
            role = FURNITURE
        elif is_heading and text in headlines:
            role, past_headline = HEADLINE, True
        else:
            role = LINKS if is_link_dense else HEADING if is_heading else TEXT
        lines.append(
            Line(
                text,
                role,
                containers.setdefault(block.container, len(containers)),
                in_article,
            )
        )
    return page.title, lines
