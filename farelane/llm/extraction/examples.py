"""Synthetic training data for the default decision tree: pages in common layouts, labelled with their main text.

The tree only uses counts and markup, so the words are numbered placeholders. A page identifies its components with
HTML5 elements, with explicit or ambiguous class names, or not at all, and its article may also carry boilerplate
keywords. This forces the tree to rely on word counts and link densities wherever the markup is ambiguous.
"""

import itertools
import random
from collections.abc import Callable, Sequence

LAYOUTS = ("stacked", "columns", "table", "magazine", "flat")

# Maps each page component to its HTML5 element, explicit class names and ambiguous class names.
_BOILERPLATE_MARKUP = {
    "menu": ("nav", ["menu", "navbar", "breadcrumbs"], ["nav-primary", "menu-main"]),
    "header": ("header", ["header", "site-header", "masthead"], ["header-logo"]),
    "sidebar": ("aside", ["sidebar", "widget"], ["related-posts", "sidebar-first"]),
    "footer": ("footer", ["footer", "copyright"], ["footer-legal"]),
    "form": ("form", ["newsletter", "signup"], ["signup-prompt"]),
    "advert": (
        None,
        ["ad", "promo", "cookie-notice"],
        ["ad-leaderboard", "cookie-law"],
    ),
    "comments": (None, ["comments", "replies"], ["comment-thread"]),
    "article": ("article", ["post", "content", "story-body"], ["post", "entry-text"]),
}
# Classes and ids that contain boilerplate keywords but belong to articles or their sections.
_MISLEADING_CLASSES = [
    "category-social",
    "comments-open",
    "tag-cookies",
    "has-sidebar",
    "no-ads",
]
_MISLEADING_IDS = ["related-work", "social-impact", "share-price", "menu-planning"]


def generate_example_pages(
    count: int = 2500, seed: int = 0, layouts: Sequence[str] = LAYOUTS
) -> list[tuple[str, str]]:
    """Generate ``(html, main_text)`` pairs in the given layouts. The output is deterministic for a given seed."""
    rng = random.Random(seed)
    return [_PageGenerator(rng, rng.choice(layouts)).page() for _ in range(count)]


class _PageGenerator:
    def __init__(self, chance: random.Random, layout: str) -> None:
        self._chance, self._layout = chance, layout
        self._style = chance.choice(
            [
                "elements",
                "elements",
                "classes",
                "mixed",
                "mixed",
                "unmarked",
                "unmarked",
            ]
        )
        self._paragraph_form = chance.choice(
            ["<p>{}</p>"] * 6 + ["<div>{}</div>", "<div><p>{}</p></div>"]
        )
        self._numbers = itertools.count()
        self._main: list[str] = []
        self._in_article = False

    def page(self) -> tuple[str, str]:
        renderers = [
            self._paragraph,
            self._article,
            self._flat if self._layout == "flat" else self._nested,
        ]
        (render,) = self._chance.choices([*renderers, self._furniture], [4, 26, 66, 4])
        return f"<html><body>{render()}</body></html>", "\n".join(self._main)

    def _furniture(self) -> str:
        """Generate a boilerplate-only page with no article."""
        tags = self._chance.sample(
            ["nav", "aside", "form", "footer"], self._chance.randint(1, 2)
        )
        return "".join(f"<{tag}>{self._remark(1, 20)}</{tag}>" for tag in tags)

    def _flat(self) -> str:
        """Generate a page with no nesting, where only word counts and link density delimit the main text."""

        def render_lines(*renderers: Callable[[], str]) -> str:
            return "".join(template.format(render()) for render in renderers)

        def render_boilerplate() -> str:
            return self._repeated(
                0,
                2,
                lambda: render_lines(
                    self._chance.choice([self._link_line, self._label])
                ),
            )

        template = self._chance.choice(["<p>{}</p>", "<div>{}</div>", "{}<br>"])
        header = render_boilerplate() + render_lines(self._link_line)
        text = self._some(0.5, lambda: self._kept("h1", 2, 12)) + render_lines(
            lambda: self._prose(25, 120)
        )
        max_words = self._chance.choice([4, 40])
        text += self._repeated(
            0,
            3,
            lambda: render_lines(
                lambda: self._prose(1, max_words), lambda: self._prose(25, 120)
            ),
        )
        return header + text + render_lines(self._link_line) + render_boilerplate()

    def _nested(self) -> str:
        header = self._some(0.6, self._advert, self._header, self._menu, self._advert)
        body = self._article() + self._some(self._layout == "magazine", self._teasers)
        body += self._some(0.4, self._comments)
        if self._style != "unmarked":
            header = self._some(0.15, self._long_notice) + header
            body = body + self._some(0.15, self._long_thread)
        if self._style == "elements" and self._chance.random() < 0.4:
            body = f"<main>{body}</main>"
        left = self._some(0.2, self._sidebar, self._menu)
        footer = self._some(0.8, self._footer)
        right = self._some(0.4, self._sidebar, self._advert, self._form)
        if self._layout == "columns":
            return f"<div>{header}</div><div><div>{left}</div><div>{body}</div><div>{right}</div></div>{footer}"
        if self._layout == "table":
            return f"<table><tr><td>{header}<tr><td>{left}<td>{body}<td>{right}<tr><td>{footer}</table>"
        return header + left + body + right + footer

    def _article(self) -> str:
        self._in_article = True
        title = self._some(0.8, self._title)
        parts = ["" if title else self._some(0.5, lambda: self._kept("h2", 1, 12))]
        num_paragraphs = self._chance.choice([1, 1, 2, 2, 3, 5, 12])
        # An untitled article needs at least one long paragraph to be recognisable as an article.
        long_paragraph_index = None if title else self._chance.randrange(num_paragraphs)
        for index in range(num_paragraphs):
            parts.append(
                self._paragraph((35, 120))
                if index == long_paragraph_index
                else self._paragraph()
            )
            parts.append(
                self._some(
                    0.07,
                    self._subheading,
                    self._list,
                    self._table,
                    self._quote,
                    self._pointer,
                )
            )
            parts.append(
                self._some(0.1, self._section, self._links)
                + self._some(0.05, self._list)
            )
            if self._style != "unmarked":
                parts.append(
                    self._some(0.08, self._advert, self._sidebar)
                    + self._some(0.03, self._form, self._footer)
                )
        body = "".join(parts)
        layout_draw = self._chance.random()
        self._in_article = False
        if layout_draw > 0.85:
            return title + body
        extra_class = self._some(0.3, lambda: self._chance.choice(_MISLEADING_CLASSES))
        if layout_draw < 0.2:
            return self._chance.choice(["<div>{}</div>", "{}"]).format(
                title + self._part("article", body, extra_class)
            )
        return self._part(
            "article",
            f"{title}<div>{body}</div>" if layout_draw < 0.4 else title + body,
            extra_class,
        )

    def _title(self) -> str:
        title = self._kept("h1", 1, 20)
        if self._style == "elements" and self._chance.random() < 0.3:
            return f"<header>{title}{self._some(0.6, lambda: self._remark(2, 10))}</header>"
        return (
            f"<div>{title}{self._kept('h2', 3, 15)}</div>"
            if self._chance.random() < 0.1
            else title
        )

    def _paragraph(self, word_range: tuple[int, int] | None = None) -> str:
        word_range = word_range or self._chance.choice(
            [(1, 4), (5, 20), (20, 60), (20, 60), (60, 250)]
        )
        return self._paragraph_form.format(self._prose(*word_range))

    def _prose(self, min_words: int, max_words: int) -> str:
        words = self._words(min_words, max_words).split()
        self._main.append(" ".join(words))
        if len(words) > 2 and self._chance.random() < 0.3:
            num_link_words = self._chance.randint(1, min(6, len(words) // 2))
            words[:num_link_words] = [
                f"<a href=/>{' '.join(words[:num_link_words])}</a>"
            ]
        return " ".join(words)

    def _subheading(self) -> str:
        return self._chance.choice(["<section>{}</section>", "{}"]).format(
            self._kept("h2", 1, 8) + self._paragraph()
        )

    def _section(self) -> str:
        tag = self._chance.choice(["section", "div"])
        heading_tag = self._chance.choice(["h2"] * 5 + ["h3"])
        text = self._kept(heading_tag, 1, 8) + self._repeated(
            1, 3, lambda: f"<p>{self._prose(15, 120)}</p>"
        )
        return f"<{tag} id={self._chance.choice(_MISLEADING_IDS)}>{text}</{tag}>"

    def _list(self) -> str:
        return f"<ul>{self._repeated(2, 5, lambda: self._kept('li', 1, 15))}</ul>"

    def _table(self) -> str:
        return f"<table><tr>{self._repeated(2, 4, lambda: self._kept('td', 1, 6))}</tr></table>"

    def _quote(self) -> str:
        return self._kept("blockquote", 3, 40)

    def _pointer(self) -> str:
        return f"<p>{self._words(1, 2)} <a href=/>{self._words(7, 14)}</a></p>"

    def _header(self) -> str:
        tag = self._chance.choice(["h1", "div", "p"])
        return self._part(
            "header", f"<{tag}>{self._label()}</{tag}>{self._some(0.7, self._menu)}"
        )

    def _menu(self) -> str:
        return self._part("menu", self._links())

    def _links(self) -> str:
        if self._chance.random() < 0.5:
            return f"<div>{self._link_line()}</div>"
        max_words = self._chance.choice([2, 8])
        return f"<ul>{self._repeated(3, 9, lambda: f'<li><a href=/>{self._words(1, max_words)}</a></li>')}</ul>"

    def _link_line(self) -> str:
        links = [
            f"<a href=/>{self._words(1, 4)}</a>"
            for _ in range(self._chance.randint(2, 7))
        ]
        return self._chance.choice([" ", " ", " | "]).join(links)

    def _teasers(self) -> str:
        def render_teaser() -> str:
            return f"<div><h3><a href=/>{self._words(3, 10)}</a></h3><p>{self._words(8, 25)}</p></div>"

        return self._part("sidebar", self._repeated(2, 4, render_teaser))

    def _advert(self) -> str:
        return self._part("advert", self._remark(1, 35))

    def _sidebar(self) -> str:
        if self._chance.random() < 0.4:
            return self._part("sidebar", f"<h2>{self._words(1, 4)}</h2>{self._links()}")
        content = self._some(0.7, self._links, lambda: self._remark(8, 40))
        return self._part("sidebar", f"<h3>{self._words(1, 4)}</h3>{content}")

    def _form(self) -> str:
        return self._part(
            "form", f"{self._remark(3, 20)}<input><button>{self._words(1, 2)}</button>"
        )

    def _comments(self) -> str:
        def render_comment() -> str:
            author = self._chance.choice(
                ["<a href=/>{}</a> w", "<a href=/>{}</a>", "{}"]
            ).format(self._words(1, 3))
            return f"<div>{author}<p>{self._words(2, 70)}</p></div>"

        return self._part(
            "comments",
            f"<h3>{self._words(1, 3)}</h3>{self._repeated(1, 4, render_comment)}",
        )

    def _long_thread(self) -> str:
        """Generate a comment thread that can be longer than the article and is distinguishable only by its id."""
        template = self._chance.choice(
            [
                "<p>{}</p>",
                "<div><p>{}</p></div>",
                "<article><p>{}</p></article>",
                "<li>{}</li>",
            ]
        )
        heading = self._chance.choice(["", "<h2>{}</h2>", "<h3>{}</h3>"]).format(
            self._words(1, 3)
        )
        comments = self._repeated(2, 12, lambda: template.format(self._words(20, 250)))
        return f"<div id={self._chance.choice(_BOILERPLATE_MARKUP['comments'][1])}>{heading}{comments}</div>"

    def _long_notice(self) -> str:
        text = self._repeated(1, 3, lambda: f"<p>{self._words(30, 150)}</p>")
        return f"<div id={self._chance.choice(_BOILERPLATE_MARKUP['advert'][1])}>{text}</div>"

    def _footer(self) -> str:
        return self._part("footer", self._some(0.5, self._links) + self._remark(2, 40))

    def _label(self) -> str:
        return self._words(1, 8)

    def _remark(self, min_words: int, max_words: int) -> str:
        text = self._words(min_words, max_words) + self._some(
            0.4, lambda: f" <a href=/>{self._words(1, 3)}</a>"
        )
        return self._chance.choice([text, f"<p>{text}</p>"])

    def _part(self, component: str, content: str, extra_class: str = "") -> str:
        semantic_tag, explicit_classes, ambiguous_classes = _BOILERPLATE_MARKUP[
            component
        ]
        if (
            self._style == "unmarked"
            or not self._in_article
            and self._chance.random() < 0.15
        ):
            return f"<div class='{extra_class}'>{content}</div>"
        if semantic_tag and (
            self._style == "elements"
            or self._style == "mixed"
            and self._chance.random() < 0.4
        ):
            return f"<{semantic_tag} class='{extra_class}'>{content}</{semantic_tag}>"
        tag = (
            "p"
            if "<p" not in content
            and component == "advert"
            and self._chance.random() < 0.5
            else "div"
        )
        classes = f"{self._chance.choice(ambiguous_classes if self._style == 'mixed' else explicit_classes)} {extra_class}"
        return f"<{tag} class='{classes}'>{content}</{tag}>"

    def _kept(self, tag: str, min_words: int, max_words: int) -> str:
        self._main.append(self._words(min_words, max_words))
        return f"<{tag}>{self._main[-1]}</{tag}>"

    def _words(self, min_words: int, max_words: int) -> str:
        return f"w{next(self._numbers)}" + " w" * (
            self._chance.randint(min_words, max_words) - 1
        )

    def _some(self, probability: float, *renderers: Callable[[], str]) -> str:
        return "".join(
            render() for render in renderers if self._chance.random() < probability
        )

    def _repeated(
        self, min_count: int, max_count: int, render: Callable[[], str]
    ) -> str:
        return "".join(
            render() for _ in range(self._chance.randint(min_count, max_count))
        )
