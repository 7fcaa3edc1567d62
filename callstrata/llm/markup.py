"""A lenient HTML parser that extracts text blocks and hashed element subtrees in a single linear pass."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from typing import NamedTuple

import xxhash

# Element categories from the HTML standard: inline elements, void elements, and raw text elements, whose content
# is neither parsed as markup nor rendered as page text.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big button circle cite code data del dfn em font g i img input ins kbd label mark nobr "
    "optgroup option path picture q rect rp rt ruby s samp select small source span strike strong sub sup svg time tt "
    "u use var wbr".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
# Elements that make up body text.
PROSE_TAGS = frozenset(
    "blockquote dd dt h1 h2 h3 h4 h5 h6 li p pre td th thead tr".split()
)
# Maps a start tag to the open elements it implicitly closes, where end tags are optional.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "body": ("head",),
}

# Boilerplate indicators: tag names, ARIA roles, and keywords in a class or id.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select svg template".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer "
    "header masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies share "
    "sidebar social sponsor sponsored subscribe widget".split()
)
# Common classes and ids for the article container on pages without an article element.
ARTICLE_NAMES = frozenset(
    "article article-body article-content entry-content post-body post-content story".split()
)
# Outside a marked article, a block with more than this fraction of its text in links is treated as navigation.
MAX_LINK_DENSITY = 0.7

_TOKEN = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?"""  # a tag and its attributes
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))"  # a comment
    r"|<[!?/][^>]*+>?",  # a declaration, processing instruction or malformed end tag
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_MARKING_ATTRIBUTE = re.compile(
    r"\b(?:class|hidden|id|itemprop|role|style)\b", re.IGNORECASE
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_DESCRIBES_CONTENT = re.compile(r"(?<!\S)(?:has|no|with|tag|category)[-_]\S*")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#0*(\d{1,8})\d*")


class Subtree(NamedTuple):
    """A block element: the hash of its tags and text, its range of block indices, and whether it is prose."""

    digest: int
    blocks: range
    is_prose: bool


@dataclass
class Outline:
    """A page's text ``blocks`` in document order, its ``subtrees``, and the block indices in each category."""

    blocks: list[str] = field(default_factory=list)
    subtrees: list[Subtree] = field(default_factory=list)
    article: set[int] = field(default_factory=set)
    main: set[int] = field(default_factory=set)
    links: set[int] = field(default_factory=set)
    furniture: list[range] = field(default_factory=list)

    def content(self) -> list[int]:
        """Return non-boilerplate block indices from the article or main region, falling back to the whole page."""
        for blocks in (
            self.article & self.main,
            self.main,
            self.article,
            set(range(len(self.blocks))),
        ):
            if content_blocks := blocks.difference(
                self.links - self.article, *self.furniture
            ):
                return sorted(content_blocks)
        return []


@dataclass(slots=True)
class _Element:
    tag: str
    part: str | None
    first_block: int
    first_text: int
    digests: list[bytes] = field(default_factory=list)
    holds_main: bool = False
    holds_article: bool = False


def read_outline(page: str) -> Outline:
    """Parse a page into an outline. Accepts any text: missing end tags are inferred and unmatched ones ignored."""
    parser, pos = _OutlineParser(), 0
    while token := _TOKEN.search(page, pos):
        parser.add_text(page[pos : token.start()])
        pos, (closing, tag, attributes) = token.end(), token.groups("")
        tag = tag.lower()
        if closing:
            parser.close(tag)
        elif tag in RAW_TEXT_TAGS and not attributes.endswith("/"):
            end_tag = re.compile(rf"</{tag}(?![^\s/>])[^>]*>?", re.IGNORECASE).search(
                page, pos
            )
            pos = end_tag.end() if end_tag else len(page)
        elif tag:
            parser.open(tag, attributes)
    parser.add_text(page[pos:])
    parser.close("")
    return parser.outline


def _classify_tag(tag: str, attributes: str, in_content: bool) -> str | None:
    """Classify a start tag as ``furniture`` (boilerplate), ``main``, ``article`` or ``None``.

    A header inside an article or main region does not count as boilerplate.
    """
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    role = values.get("role", "").lower()
    names = _DESCRIBES_CONTENT.sub(
        "", f"{values.get('class', '')} {values.get('id', '')}"
    )
    markers = BOILERPLATE_WORDS.intersection(
        map(str.lower, _NAME_WORD.findall(names))
    ) | (BOILERPLATE_TAGS & {tag})
    is_hidden = "hidden" in values or _HIDING_STYLE.search(values.get("style", ""))
    if tag == "main" or role == "main":
        return "main"
    if tag not in ("html", "body") and (
        is_hidden or role in BOILERPLATE_ROLES or markers - {"header" * in_content}
    ):
        return "furniture"
    is_named_article = values.get(
        "itemprop"
    ) == "articleBody" or not ARTICLE_NAMES.isdisjoint(names.split())
    return "article" if tag == "article" or is_named_article else None


class _OutlineParser:
    """Builds an outline, tracking the stack of open elements and buffering text for the current block."""

    def __init__(self):
        self.outline = Outline()
        self._stack = [_Element("", None, 0, 0)]
        self._open_tags = Counter([""])
        self._open_parts = Counter()
        self._text: list[str] = []
        self._in_link, self._link_length = False, 0

    def add_text(self, text: str) -> None:
        if text:
            self._text.append(
                html.unescape(_OVERLONG_REFERENCE.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            self._link_length += self._in_link and len(" ".join(self._text[-1].split()))

    def open(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self._text.append(" ")
            return
        self._in_link, region = (
            self._in_link or (tag == "a" and "href" in attributes.lower()),
            None,
        )
        if (
            tag in BOILERPLATE_TAGS
            or tag in ("main", "article")
            or _MARKING_ATTRIBUTE.search(attributes)
        ):
            region = _classify_tag(
                tag,
                attributes,
                self._open_parts["article"] + self._open_parts["main"] > 0,
            )
        if tag not in INLINE_TAGS:
            self.close("p")
            while self._stack[-1].tag in IMPLIED_END_TAGS.get(tag, ()):
                self._close_innermost()
            self._end_block()
        # Track an inline element only if it marks a region or is nested in a tracked element with the same tag.
        should_track = region or tag not in INLINE_TAGS or self._open_tags[tag]
        if (
            should_track
            and tag not in VOID_TAGS
            and not (tag == "svg" and attributes.endswith("/"))
        ):
            self._stack.append(
                _Element(tag, region, len(self.outline.blocks), len(self._text))
            )
            self._open_tags[tag] += 1
            self._open_parts[region] += 1

    def close(self, tag: str) -> None:
        # An unclosed link ends with its enclosing element.
        self._in_link &= tag != "a" and not self._open_tags[tag]
        if depth := self._open_tags[tag]:
            while self._open_tags[tag] == depth:
                self._close_innermost()

    def _end_block(self) -> None:
        if self._text and (block := " ".join("".join(self._text).split())):
            for region in ("article", "main"):
                if self._open_parts[region]:
                    getattr(self.outline, region).add(len(self.outline.blocks))
            if self._link_length > MAX_LINK_DENSITY * len(block):
                self.outline.links.add(len(self.outline.blocks))
            self.outline.blocks.append(block)
            self._stack[-1].digests.append(xxhash.xxh3_64_digest(block))
        self._text.clear()
        self._link_length = 0

    def _close_innermost(self) -> None:
        element, outline = self._stack[-1], self.outline
        spans_blocks = element.first_block < len(outline.blocks)
        if (
            element.tag not in INLINE_TAGS
            or element.part in ("article", "main")
            or spans_blocks
        ):
            self._end_block()
        elif element.part == "furniture":
            del self._text[element.first_text :]
        self._stack.pop()
        self._open_tags[element.tag] -= 1
        self._open_parts[element.part] -= 1
        if element.digests and self._stack:
            digest = xxhash.xxh3_64_digest(
                b"".join([*element.digests, element.tag.encode()])
            )
            parent = self._stack[-1]
            blocks = range(element.first_block, len(outline.blocks))
            outline.subtrees.append(
                Subtree(
                    int.from_bytes(digest, signed=True),
                    blocks,
                    element.tag in PROSE_TAGS,
                )
            )
            # Any element containing the main region, or a form containing the article, is a wrapper, not boilerplate.
            is_wrapper = element.holds_main or (
                element.tag == "form" and element.holds_article
            )
            if element.part == "furniture" and not is_wrapper:
                while outline.furniture and outline.furniture[-1].start in blocks:
                    outline.furniture.pop()
                outline.furniture.append(blocks)
            parent.digests.append(digest)
            parent.holds_main |= element.holds_main or element.part == "main"
            parent.holds_article |= element.holds_article or element.part == "article"
