"""Parse HTML pages into leaf text blocks and extract a feature vector for each block."""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wiretally.llm.ragged import from_binary, hash_spans

# Tags that delimit a block. Tags in the same entry share one bit in the tag-path vector.
_BLOCK_TAGS = (
    "article",
    "main",
    "nav menu",
    "aside dialog",
    "header",
    "footer address",
    "form fieldset legend",
    "h1",
    "h2 h3 h4 h5 h6",
    "p",
    "blockquote pre",
    "ul ol dl",
    "li dt dd",
    "table thead tbody tfoot tr",
    "td th caption",
    "figure figcaption",
    "div section center details summary hgroup hr",
)
_TAG_BITS = {tag: 1 << i for i, tags in enumerate(_BLOCK_TAGS) for tag in tags.split()}
# Two extra bits flag content and boilerplate hints in an element's class, id or role.
CALLED_CONTENT, CALLED_BOILERPLATE = (1 << len(_BLOCK_TAGS) + i for i in range(2))
_PATH_BITS = len(_BLOCK_TAGS) + 2
CONTENT_NAMES = frozenset("article body content entry main post story text".split())
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies copyright dialog disqus foot footer gdpr legal login masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo recommended related replies reply respond search share "
    "sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
# Names containing these words describe layout state (e.g. "has-sidebar"), so they are not used as hints.
_STATE_WORDS = frozenset("category has layout no tag with without".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
_NAME_WORDS = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

_WORD_BITS = 5
_N_NUMERIC_FEATURES = 10
N_FEATURES = 3 * _PATH_BITS + _N_NUMERIC_FEATURES + (1 << _WORD_BITS)


def tag_bits(tags: str) -> int:
    """Return the `Element.path` bitmask for the space-separated `tags`."""
    return sum({_TAG_BITS[tag] for tag in tags.split()})


class Element:
    """A block element. `path` combines its bits with its ancestors', and `size` is the length of its text."""

    __slots__ = ("bits", "depth", "parent", "path", "size", "tag")

    def __init__(self, tag: str, bits: int, parent: "Element | None"):
        self.tag, self.bits, self.parent, self.size = tag, bits, parent or self, 0
        self.path, self.depth = (
            (bits | parent.path, parent.depth + 1) if parent else (bits, 0)
        )


class Block(NamedTuple):
    """Text between two block boundaries.

    `shared_depth` is the depth of the lowest common ancestor of this block and the previous one.
    """

    text: str
    element: Element
    linked: int
    shared_depth: int


def _attribute_hint_bits(attributes: dict[str, str | None]) -> int:
    bits = 0
    for name in " ".join(
        attributes.get(key) or "" for key in ("class", "id", "role", "itemprop")
    ).split():
        words = {word.lower() for word in _NAME_WORDS.findall(name)}
        if words.isdisjoint(_STATE_WORDS):
            if words & BOILERPLATE_NAMES:
                return CALLED_BOILERPLATE
            bits |= (
                _TAG_BITS["header"]
                if "header" in words
                else CALLED_CONTENT * bool(words & CONTENT_NAMES)
            )
    return bits


class _BlockParser(HTMLParser):
    """HTML parser that tracks open block elements and tolerates missing or unmatched end tags."""

    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self._element = Element("", 0, None)
        self._open = Counter()
        self._pieces: list[str] = []
        self._linked = self._shared_depth = 0
        self._in_link = self._after_break = False
        self._unseen: list[str] = []

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self._unseen:
            if tag == self._unseen[0] or tag in _TAG_BITS and tag not in _VOID_TAGS:
                self._unseen.append(tag)
            return
        attributes = dict(attrs)
        is_hidden = (
            "hidden" in attributes
            or "style" in attributes
            and _HIDDEN_STYLE.search(attributes["style"] or "")
        )
        if (
            tag in _INVISIBLE_TAGS
            or is_hidden
            and tag not in _VOID_TAGS
            and tag not in ("html", "body")
        ):
            self._unseen.append(tag)
        elif tag in _TAG_BITS:
            self._end_block()
            while (
                self._element.tag == "p"
                or self._element.tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self._leave()
            if tag not in _VOID_TAGS:
                self._element = Element(
                    tag,
                    _TAG_BITS[tag] | (_attribute_hint_bits(attributes) if attrs else 0),
                    self._element,
                )
                self._open[tag] += 1
        elif tag == "br":
            # A single <br> is whitespace; two in a row are a paragraph break.
            if self._after_break:
                self._end_block()
            self._pieces.append(" ")
            self._after_break = True
        elif tag == "a":
            self._in_link = "href" in attributes

    def handle_endtag(self, tag: str) -> None:
        if self._unseen:
            if tag in self._unseen[-8:]:
                while self._unseen.pop() != tag:
                    pass
                return
            if not self._open[tag] and tag != self._unseen[0]:
                return
            self._unseen.clear()
        if tag == "a":
            self._in_link = False
        elif self._open[tag]:
            self._end_block()
            while self._leave() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._unseen:
            self._pieces.append(data)
            self._linked += len(data) * self._in_link
            self._after_break &= data.isspace()

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Parse `<![...]>` as a comment, as browsers do. The base method raises on most such sections."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_block()
        while self._element.depth:
            self._leave()

    def _leave(self) -> str:
        closed, self._element = self._element, self._element.parent
        self._element.size += closed.size
        self._open[closed.tag] -= 1
        self._shared_depth = min(self._shared_depth, self._element.depth)
        return closed.tag

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            self.blocks.append(
                Block(text, self._element, self._linked, self._shared_depth)
            )
            self._element.size += len(text)
            self._shared_depth = self._element.depth
        self._pieces, self._linked, self._after_break = [], 0, False


def extract_leaf_blocks(html: str) -> list[Block]:
    """Return a page's visible blocks in document order, with HTML entities decoded and whitespace collapsed."""
    parser = _BlockParser()
    parser.feed(html.removeprefix("\ufeff"))
    parser.close()
    return parser.blocks


def _structural_features(page: list[Block]) -> list[tuple]:
    total_chars = sum(len(block.text) for block in page)
    next_depths = [block.shared_depth for block in page[1:]] + [0]
    return [
        (
            element.bits,
            element.parent.bits,
            element.path,
            len(text),
            element.depth - shared_depth,
            element.depth - next_depth,
            element.depth,
            min(1, link_chars / len(text)),
            text[-1] in ".!?。",
            "©" in text,
            len(text) / total_chars,
            element.parent.size / total_chars,
            element.parent.parent.size / total_chars,
        )
        for (text, element, link_chars, shared_depth), next_depth in zip(
            page, next_depths
        )
    ]


def _hashed_word_features(texts: list[str]) -> np.ndarray:
    utf8 = from_binary(pc.ascii_lower(pa.array(texts, pa.large_string())))
    starts, ends = utf8.runs(utf8.values != ord(" "))
    buckets = (
        hash_spans(utf8.values, starts, ends) >> np.uint64(64 - _WORD_BITS)
    ).astype(np.int64)
    counts = np.bincount(
        utf8.row_at(starts) << _WORD_BITS | buckets, minlength=len(texts) << _WORD_BITS
    )
    counts = counts.reshape(len(texts), 1 << _WORD_BITS)
    return counts / (counts.sum(axis=1, keepdims=True) + 4)


def vectorize_blocks(pages: list[list[Block]]) -> np.ndarray:
    """Return one row per block: tag flags (own, parent and ancestors), numeric features and hashed word features."""
    structure = np.array(
        [row for page in pages for row in _structural_features(page)], np.float64
    ).reshape(-1, 3 + _N_NUMERIC_FEATURES)
    paths, counts, ratios = np.split(structure, [3, 7], axis=1)
    tags = (
        paths.astype(np.int32)[:, :, None] >> np.arange(_PATH_BITS, dtype=np.int32) & 1
    ).reshape(-1, 3 * _PATH_BITS)
    word_features = _hashed_word_features(
        [block.text for page in pages for block in page]
    )
    return np.hstack(
        [tags, np.log1p(counts) / 2, ratios, word_features], dtype=np.float32
    )
