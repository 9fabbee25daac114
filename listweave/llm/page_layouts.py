"""Synthetic training pages with known main content, built from corpus words in random layouts.

A layout marks its sections with semantic tags, class names, both or neither. A classifier trained
on these pages must therefore learn the order and structure of sections as well as their markup.
"""

import random
from collections.abc import Callable, Sequence
from html import escape

from listweave.llm.html_blocks import ROLES

# Common boilerplate phrases by section role.
_BOILERPLATE_TEXT = {
    "notice": (
        "We use cookies to improve your experience. By continuing you accept our cookie policy.",
        "This site uses cookies.",
        "Please enable JavaScript to use this site.",
    ),
    "advert": ("Advertisement", "Sponsored", "Buy now and save on your first order!"),
    "form": (
        "Subscribe to our newsletter",
        "Sign in",
        "Search",
        "Leave a reply",
        "Your email",
    ),
    "footer": (
        "© All rights reserved.",
        "Copyright",
        "Privacy policy | Terms of use | Contact",
    ),
    "sidebar": (
        "Related articles",
        "Most read",
        "Recent posts",
        "You may also like",
        "About us",
    ),
    "comments": ("Comments", "Reader comments", "Discussion", "Replies"),
    "share": ("Share this", "Follow us"),
}
_NEUTRAL_TAGS = ("div", "div", "div", "section")
_TITLE_TAGS = ("h1",) * 7 + ("h2", "h2", "div")
_WRAPPER_TEMPLATES = (
    "<div>{}</div>",
    "<section>{}</section>",
    "<div><div>{}</div></div>",
)


class _SyntheticPageBuilder:
    """Builds one HTML page and records the text of its main-content blocks in ``main``."""

    def __init__(self, words: Sequence[str], rng: random.Random) -> None:
        self._words, self._chance = words, rng
        self._tagged, self._named = rng.choice(
            [(1, 1), (1, 1), (1, 0.3), (0.5, 0.7), (0, 1), (0, 0.6), (0, 0), (0, 0)]
        )
        self._paragraph_tag = "div" if rng.random() < 0.2 else "p"
        self._minified = rng.random() < 0.6
        self.main: set[str] = set()

    def _maybe(self, probability: float, render: Callable[[], str]) -> str:
        return render() if self._chance.random() < probability else ""

    def _some(self, min_count: int, max_count: int, render: Callable[[], str]) -> str:
        return "".join(
            render() for _ in range(self._chance.randint(min_count, max_count))
        )

    def _any_of(self, probability: float, *renderers: Callable[[], str]) -> str:
        shuffled = self._chance.sample(renderers, len(renderers))
        return "".join(self._maybe(probability, render) for render in shuffled)

    def _text(self, min_words: int, max_words: int, period_prob: float = 0.0) -> str:
        start = self._chance.randrange(len(self._words))
        text = " ".join(
            self._words[start : start + self._chance.randint(min_words, max_words)]
        )
        return text.rstrip(".,") + "." if self._chance.random() < period_prob else text

    def _line(
        self, role: str, tags: Sequence[str], max_words: int, period_prob: float = 0.0
    ) -> str:
        use_boilerplate = self._chance.random() < 0.5
        text = (
            self._chance.choice(_BOILERPLATE_TEXT[role])
            if use_boilerplate
            else self._text(1, max_words, period_prob)
        )
        tag = self._chance.choice(tags)
        return f"<{tag}>{escape(text)}</{tag}>"

    def _link(self, max_words: int = 3) -> str:
        return f' <a href="/">{escape(self._text(1, max_words))}</a> '

    def _links(self, max_words: int) -> str:
        item_tag = self._chance.choice(["li", "li", "li", "span", "span", "div", "p"])
        items = self._some(
            2, 6, lambda: f"<{item_tag}>{self._link(max_words)}</{item_tag}>"
        )
        return f"<ul>{items}</ul>" if item_tag == "li" else items

    def _meaningless_class(self) -> str:
        return f' class="c{self._chance.randrange(1000)}"' if self._minified else ""

    def _box(self, role: str, inner_html: str, force_role_markup: bool = False) -> str:
        """Wrap a section; set ``force_role_markup`` if it would otherwise look like article text."""
        tag, class_names = ROLES[role]
        use_semantic_tag = tag is not None and self._chance.random() < self._tagged
        if not use_semantic_tag or (role == "notice" and not force_role_markup):
            tag = self._chance.choice(_NEUTRAL_TAGS)
        elif role == "content" and self._chance.random() < 0.25:
            tag = "main"
        if self._chance.random() < self._named or (
            force_role_markup and not use_semantic_tag
        ):
            if inner_html.startswith("<span>") and self._chance.random() < 0.2:
                tag = "p"
            return f'<{tag} class="{self._chance.choice(class_names.split())}">{inner_html}</{tag}>'
        return f"<{tag}{self._meaningless_class()}>{inner_html}</{tag}>"

    def _menu(self) -> str:
        return self._box("menu", self._links(2))

    def _header(self) -> str:
        tag = self._chance.choice(["div", "h1", "h2", "p", "span"])
        site_name = self._maybe(0.5, self._link) or escape(self._text(1, 4))
        tagline = self._maybe(0.3, lambda: f"<p>{escape(self._text(3, 12, 0.5))}</p>")
        return self._box(
            "header",
            f"<{tag}>{site_name}</{tag}>{tagline}{self._maybe(0.5, self._menu)}",
        )

    def _notice(self, force_role_markup: bool = False) -> str:
        inner_html = self._line("notice", ["p", "span"], 35, 0.9) + self._maybe(
            0.4, self._link
        )
        return self._box("notice", inner_html, force_role_markup)

    def _advert(self, force_role_markup: bool = False) -> str:
        if self._chance.random() < 0.3:
            return self._box("advert", self._link(10))
        return self._box(
            "advert",
            self._line("advert", ["p", "span", "span"], 25, 0.8),
            force_role_markup,
        )

    def _form(self) -> str:
        fields = self._some(
            1, 3, lambda: self._line("form", ["label", "p", "h3", "div"], 14, 0.4)
        )
        form = f"<form>{fields}</form>"
        return self._maybe(0.4, lambda: self._box("form", form)) or form

    def _share(self) -> str:
        title = self._maybe(0.3, lambda: self._line("share", ["span", "h4"], 2))
        return self._box("share", title + self._links(1))

    def _sidebar(self, force_role_markup: bool = False) -> str:
        def render_teaser() -> str:
            title = self._maybe(0.5, lambda: f"<h4>{self._link(8)}</h4>")
            return f"{title}<p>{escape(self._text(6, 45, 0.9))}</p>"

        def render_widget() -> str:
            title = self._maybe(
                0.7, lambda: self._line("sidebar", ["h2", "h3", "h4", "div"], 3)
            )
            body = self._maybe(0.6, lambda: self._links(9)) or self._some(
                1, 3, render_teaser
            )
            return self._chance.choice(["{}", "{}", "<div>{}</div>"]).format(
                title + body
            )

        return self._box("sidebar", self._some(1, 2, render_widget), force_role_markup)

    def _small_print(self) -> str:
        lines = self._some(
            1, 2, lambda: self._line("footer", ["p", "span", "div"], 30, 0.7)
        )
        return self._maybe(0.4, lambda: self._links(3)) + lines

    def _footer(self, force_role_markup: bool = False) -> str:
        return self._box("footer", self._small_print(), force_role_markup)

    def _comments(self, force_role_markup: bool = False) -> str:
        tag = self._chance.choice(
            ["div", "div", "li", "article" if self._tagged else "div"]
        )
        byline_tag = self._chance.choice(["", "div", "p", "h4", "b", "b"])
        use_semantic_class = self._chance.random() < 0.8 * self._named
        class_attr = (
            ' class="comment"' if use_semantic_class else self._meaningless_class()
        )
        body_template = self._chance.choice(
            ["<p>{}</p>"] * 3 + ["{}", '<div class="text"><p>{}</p></div>']
        )

        def render_comment() -> str:
            author = (
                f"<{byline_tag}>{escape(self._text(1, 4))}</{byline_tag}> "
                if byline_tag
                else ""
            )
            body = self._some(
                1, 2, lambda: body_template.format(escape(self._text(3, 70, 0.8)))
            )
            return f"<{tag}{class_attr}>{author}{body}</{tag}>"

        title = self._maybe(0.7, lambda: self._line("comments", ["h2", "h3", "h4"], 2))
        thread = ("<ol>{}</ol>" if tag == "li" else "{}").format(
            self._some(1, 6, render_comment)
        )
        return self._box(
            "comments", title + thread + self._maybe(0.2, self._form), force_role_markup
        )

    def _kept(
        self, tag: str, min_words: int, max_words: int, period_prob: float = 0.0
    ) -> str:
        text = self._text(min_words, max_words, period_prob)
        self.main.add(text)
        words = escape(text).split(" ")
        if len(words) > 4 and self._chance.random() < 0.2:
            link_end = self._chance.randint(1, min(len(words) // 2, 8))
            words[:link_end] = [f'<a href="/">{" ".join(words[:link_end])}</a>']
        return f"<{tag}>{' '.join(words)}</{tag}>"

    def _paragraph(self) -> str:
        min_words, max_words = self._chance.choice(
            [(1, 6), (5, 30), (15, 70), (15, 70), (40, 300)]
        )
        return self._kept(self._paragraph_tag, min_words, max_words, 0.85)

    def _insert(self) -> str:
        """Render a non-paragraph article element, such as a heading, list, quote or table."""

        def render_row() -> str:
            cell_tag = self._chance.choice(["td", "td", "th"])
            return f"<tr>{self._some(2, 3, lambda: self._kept(cell_tag, 1, 4))}</tr>"

        wrapper, render = self._chance.choice(
            [
                *[
                    (
                        "{}",
                        lambda: self._kept(
                            f"h{self._chance.choice('222334')}", 1, 8, 0.1
                        ),
                    )
                ]
                * 4,
                (
                    "<ul>{}</ul>",
                    lambda: self._some(2, 5, lambda: self._kept("li", 1, 20, 0.4)),
                ),
                (
                    "<ol>{}</ol>",
                    lambda: self._some(2, 5, lambda: self._kept("li", 1, 20, 0.4)),
                ),
                (
                    "<dl>{}</dl>",
                    lambda: self._kept("dt", 1, 3) + self._kept("dd", 3, 25, 0.7),
                ),
                ("<blockquote>{}</blockquote>", lambda: self._kept("p", 5, 50, 0.8)),
                (
                    "{}",
                    lambda: self._kept(
                        self._chance.choice(["pre", "blockquote"]), 4, 40, 0.5
                    ),
                ),
                ("<figure>{}</figure>", lambda: self._kept("figcaption", 3, 15, 0.5)),
                ("<table>{}</table>", lambda: self._some(1, 3, render_row)),
                (
                    "<table><tbody>{}</tbody></table>",
                    lambda: self._some(1, 3, render_row),
                ),
            ]
        )
        return wrapper.format(render())

    def _intruder(self) -> str:
        renderers = [
            self._advert,
            self._advert,
            self._advert,
            self._sidebar,
            self._notice,
        ]
        return self._maybe(0.15, self._form) or self._chance.choice(renderers)(True)

    def _article(self) -> str:
        insert_prob = self._chance.choice([0, 0.2, 0.5])
        boilerplate_prob = self._chance.choice([0, 0, 0.2])
        wrapper = (
            self._maybe(0.2, lambda: self._chance.choice(_WRAPPER_TEMPLATES)) or "{}"
        )

        def render_passage() -> str:
            prefix = self._maybe(insert_prob, self._insert) + self._maybe(
                boilerplate_prob, self._intruder
            )
            return wrapper.format(
                prefix + self._paragraph() + self._maybe(insert_prob / 3, self._insert)
            )

        body = self._some(1, self._chance.choice([2, 6, 6, 14]), render_passage)
        if self._chance.random() < 0.15:
            tag = self._chance.choice(["section", "div"])
            body += self._some(
                1,
                3,
                lambda: f"<{tag}>{self._kept('h2', 1, 8)}{render_passage()}</{tag}>",
            )
        if self._chance.random() < 0.3:
            body = f'<div class="{"content" if self._named else ""}">{body}</div>'
        title = self._maybe(
            0.93, lambda: self._kept(self._chance.choice(_TITLE_TAGS), 1, 12, 0.2)
        )
        if title and self._chance.random() < 0.2:
            title = self._box("header", title)
        elif self._chance.random() < (0.1 if wrapper == "{}" else 0.5):
            title = self._chance.choice(_WRAPPER_TEMPLATES).format(title)
        suffix_renderers = (
            self._share,
            lambda: self._footer(True),
            lambda: self._comments(True),
        )
        suffix = self._any_of(0.1, *suffix_renderers)
        if self._chance.random() < 0.08:
            return f"<div>{title}{self._box('content', body + suffix)}</div>"
        return self._box(
            "content", title + self._maybe(0.08, self._share) + body + suffix
        )

    def page(self) -> str:
        """Render the full page as HTML."""
        boilerplate_prob = self._chance.choice(
            [0.0, 0.25, 0.25, 0.5, 0.5, 0.5, 0.8, 0.8]
        )
        main_column = (
            self._any_of(boilerplate_prob / 3, self._menu, self._advert)
            + self._maybe(0.96 if self._named == 1 else 1, self._article)
            + self._any_of(
                boilerplate_prob / 2,
                self._share,
                self._sidebar,
                self._advert,
                self._form,
            )
            + self._maybe(boilerplate_prob, self._comments)
        )
        wrappers = ["{}", "{}", "<div>{}</div>"]
        wrappers += ["<main>{}</main>"] * (self._tagged > 0)
        wrappers += ['<div id="content">{}</div>'] * (self._named > 0)
        columns = [
            self._maybe(boilerplate_prob / 2, self._sidebar),
            self._chance.choice(wrappers).format(main_column),
            self._maybe(boilerplate_prob, self._sidebar),
        ]
        if not self._tagged and self._chance.random() < 0.2:
            middle = f"<table><tr><td>{'</td><td>'.join(columns)}</td></tr></table>"
        else:
            misleading_wrappers = [
                '<div class="has-sidebar">{}</div>',
                "<form>{}</form>",
            ]
            middle = self._chance.choice(wrappers * 5 + misleading_wrappers).format(
                "".join(columns)
            )
        top = self._any_of(min(boilerplate_prob * 1.4, 1), self._header, self._menu)
        top += self._any_of(boilerplate_prob * 0.8, self._notice, self._advert)
        bottom = self._maybe(boilerplate_prob * 2, self._footer)
        bottom += self._any_of(boilerplate_prob / 4, self._notice, self._form)
        if middle.startswith("<table>") and self._chance.random() < 0.6:
            rows = middle.removeprefix("<table>").removesuffix("</table>")
            return f"<body><table><tr><td>{top}</tr>{rows}<tr><td>{self._small_print()}</table>"
        page_template = self._chance.choice(
            ["<body>{}</body>"] * 3 + ["<body><div>{}</div></body>", "{}"]
        )
        return page_template.format(top + middle + bottom)


def generate_synthetic_page(
    words: Sequence[str], rng: random.Random
) -> tuple[str, set[str]]:
    """Return a page's HTML and main-content blocks, using boilerplate text if ``words`` is empty."""
    builder = _SyntheticPageBuilder(
        words or " ".join(map(" ".join, _BOILERPLATE_TEXT.values())).split(), rng
    )
    return builder.page(), builder.main
