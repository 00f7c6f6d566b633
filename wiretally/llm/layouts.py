"""Generate synthetic training pages for the block classifier from corpus words and random layouts.

Crawled pages are unlabelled, and training on those with clean semantic markup only reproduces that
markup. In synthetic pages the main content is known by construction. Each region is marked with a
semantic tag, a class name or neither, so the classifier must also learn from structure and position.
"""

import html
import random

from wiretally.llm.html_blocks import (
    BOILERPLATE_NAMES,
    CONTENT_NAMES,
    Block,
    extract_leaf_blocks,
)

# Private-use character that marks main content until the page has been parsed into blocks.
_MAIN_TEXT_MARKER = "\ue000"


class _PageGenerator:
    def __init__(self, words: list[str], rng: random.Random):
        self._words, self._random = words, rng
        self._marking = rng.choice(
            [(8, 2, 0), (1, 1, 0), (0, 1, 0), (2, 2, 1), (0, 0, 1)]
        )

    def render(self) -> str:
        if self._odds(0.05):
            return (
                self._some(0.4, self._header)
                + self._links()
                + self._some(0.4, self._form, self._footer)
            )
        title = self._leaf("h1", self._phrase(1, 12), main=True) * self._odds(0.9)
        title_outside = self._odds(0.15)
        body = self._region(
            "article", CONTENT_NAMES, self._article("" if title_outside else title)
        )
        column = (
            self._some(0.3, self._advert, self._links) + title * title_outside + body
        )
        column += self._some(
            0.35, self._links, self._advert, self._comments, self._form
        )
        if self._odds(0.5):
            column = self._region("main", CONTENT_NAMES, column)
        middle = (
            self._some(0.2, self._sidebar) + column + self._some(0.4, self._sidebar)
        )
        top = self._some(0.25, self._notice) + self._some(
            0.6, self._header, self._links
        )
        page = (
            top
            + self._wrapped(middle)
            + self._some(0.85, self._footer)
            + self._some(0.15, self._notice)
        )
        return f"<form>{page}</form>" if self._odds(0.03) else self._wrapped(page)

    def _odds(self, probability: float) -> bool:
        return self._random.random() < probability

    def _some(self, probability: float, *builders) -> str:
        return "".join(build() for build in builders if self._odds(probability))

    def _several(self, min_count: int, max_count: int, build) -> str:
        return "".join(build() for _ in range(self._count(min_count, max_count)))

    def _count(self, min_count: int, max_count: int) -> int:
        return int(min_count * ((max_count + 1) / min_count) ** self._random.random())

    def _phrase(self, min_words: int, max_words: int) -> str:
        words = self._random.choices(self._words, k=self._count(min_words, max_words))
        return html.escape(" ".join(words)) + "." * self._odds(
            0.85 if max_words > 20 else 0.15
        )

    def _leaf(self, tag: str, text: str, main: bool = False) -> str:
        return f"<{tag}>{_MAIN_TEXT_MARKER * main}{text}</{tag}>"

    def _link(self, max_words: int = 5) -> str:
        return f'<a href="/">{self._phrase(1, max_words)}</a>'

    def _wrapped(self, inner_html: str) -> str:
        start_tag = self._random.choice(
            ["<div>", "<div>", '<div class="content">' if self._marking[1] else "<div>"]
        )
        return f"{start_tag}{inner_html}</div>" if self._odds(0.3) else inner_html

    def _region(
        self, tag: str, class_names, inner_html: str, force_markup: bool = False
    ) -> str:
        (markup_style,) = self._random.choices(
            ("tag", "name", "none"), (1, 1, 0) if force_markup else self._marking
        )
        if markup_style == "tag" and tag != "div":
            return f"<{tag}>{inner_html}</{tag}>"
        if markup_style == "none":
            return f"<div>{inner_html}</div>"
        tag = tag if self._marking[0] and self._odds(0.3) else "div"
        return f'<{tag} class="{self._random.choice(sorted(class_names))}">{inner_html}</{tag}>'

    def _boilerplate(
        self, tag: str, inner_html: str, force_markup: bool = False
    ) -> str:
        return self._region(
            tag, BOILERPLATE_NAMES, self._wrapped(inner_html), force_markup
        )

    def _filler(self, max_words: int = 60) -> str:
        return self._leaf(
            self._random.choice(["p", "p", "div"]), self._phrase(4, max_words)
        )

    def _links(self, force_markup: bool = False) -> str:
        if self._odds(0.35):
            return self._boilerplate(
                "nav", self._several(2, 8, lambda: self._link() + " | "), force_markup
            )
        items = self._several(2, 9, lambda: self._leaf("li", self._link(9)))
        return self._boilerplate(
            "nav", self._some(0.2, self._heading) + f"<ul>{items}</ul>", force_markup
        )

    def _heading(self) -> str:
        return self._leaf("h3", self._phrase(1, 4))

    def _header(self) -> str:
        tag = self._random.choice(["h1", "div", "p"])
        site_name = self._leaf(
            tag, self._random.choice([self._link(), self._phrase(1, 9)])
        )
        return self._region(
            "header",
            ["header", "masthead"],
            site_name + self._some(0.4, self._filler, self._links),
        )

    def _footer(self, force_markup: bool = False) -> str:
        line = "© " * self._odds(0.5) + self._phrase(2, 50)
        inner_html = self._some(0.3, self._links, self._filler) + (
            self._leaf("p", line) if self._odds(0.6) else line
        )
        return self._boilerplate("footer", inner_html, force_markup)

    def _advert(self, force_markup: bool = False) -> str:
        inner_html = self._random.choice(
            [self._phrase(2, 40), self._link(15), self._filler()]
        )
        return self._boilerplate(
            self._random.choice(["div", "aside"]), inner_html, force_markup
        )

    def _notice(self) -> str:
        return self._boilerplate(
            "div",
            self._leaf("p", f"{self._phrase(6, 50)} {self._some(0.6, self._link)}"),
        )

    def _form(self, force_markup: bool = False) -> str:
        return f"<form>{self._some(0.4, self._heading, self._filler)}<label>{self._phrase(1, 9)}</label></form>"

    def _sidebar(self, force_markup: bool = False) -> str:
        def build_teaser() -> str:
            return self._region(
                "article",
                CONTENT_NAMES,
                self._leaf("h3", self._link(9)) + self._filler(),
            )

        return self._boilerplate(
            "aside",
            self._some(0.6, self._heading, self._filler, self._links, build_teaser),
            force_markup,
        )

    def _comments(self, force_markup: bool = False) -> str:
        tag = self._random.choice(["div", "div", "article", "li"])
        has_author = self._odds(0.8)
        has_reply_link = self._odds(0.4)

        def build_comment() -> str:
            author = (
                self._leaf(
                    "div", self._random.choice([self._link(2), self._phrase(1, 5)])
                )
                * has_author
            )
            return self._leaf(
                tag,
                author
                + self._wrapped(self._filler(150))
                + self._link(1) * has_reply_link,
            )

        return self._boilerplate(
            "div",
            self._some(0.7, self._heading) + self._several(1, 9, build_comment),
            force_markup,
        )

    def _article(self, title: str) -> str:
        tag = "div" if self._odds(0.15) else "p"
        max_paragraph_words = self._random.choice([30, 100, 250])

        def build_paragraph() -> str:
            link = f" {self._link()} {self._phrase(1, 30)}" * self._odds(0.2)
            return self._leaf(
                tag,
                self._phrase(1 if self._odds(0.3) else 12, max_paragraph_words) + link,
                main=True,
            )

        def build_items(item_tag: str, max_words: int) -> str:
            return self._several(
                2,
                5,
                lambda: self._leaf(item_tag, self._phrase(1, max_words), main=True),
            )

        def build_inline_boilerplate() -> str:
            return self._random.choice(
                [self._advert, self._advert, self._links, self._sidebar, self._form]
            )(True)

        builder_weights = {
            build_paragraph: 30,
            build_inline_boilerplate: 2 * bool(self._marking[1]),
            lambda: self._leaf("h2", self._phrase(1, 9), main=True): 3,
            lambda: self._leaf("ul", build_items("li", 25)): 2,
            lambda: self._leaf("blockquote", build_paragraph()): 1,
            lambda: self._leaf("pre", self._phrase(3, 60), main=True): 1,
            lambda: self._leaf(
                "figure", self._leaf("figcaption", self._phrase(2, 25), main=True)
            ): 0.5,
            lambda: self._leaf(
                "table",
                self._several(1, 3, lambda: self._leaf("tr", build_items("td", 9))),
            ): 0.7,
        }
        builders = self._random.choices(
            list(builder_weights),
            list(builder_weights.values()),
            k=self._count(1, 30) - 1,
        )
        body = self._wrapped(build_paragraph() + "".join(build() for build in builders))
        if not self._marking[1]:
            return title + body
        tail = "".join(
            build(True)
            for build in (self._links, self._footer, self._comments)
            if self._odds(0.15)
        )
        return (
            (self._region("header", ["header"], title) if self._odds(0.2) else title)
            + body
            + tail
        )


def generate_synthetic_page(
    words: list[str], seed: int
) -> tuple[list[Block], list[bool]]:
    """Generate a random page from `words` and return its blocks and their labels (True for main content)."""
    blocks = extract_leaf_blocks(_PageGenerator(words, random.Random(seed)).render())
    clean_blocks = [
        block._replace(
            text=block.text.removeprefix(_MAIN_TEXT_MARKER) or _MAIN_TEXT_MARKER
        )
        for block in blocks
    ]
    return clean_blocks, [block.text.startswith(_MAIN_TEXT_MARKER) for block in blocks]
