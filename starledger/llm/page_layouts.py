"""Seeded generator of synthetic labelled pages in common web layouts.

The pages give the extractor training examples that a corpus's own labelled pages may lack, especially pages
with no semantic markup. They use placeholder text because no feature depends on the words themselves.
"""

from random import Random

from starledger.llm.dom import LABEL_ATTRIBUTE

# How a page identifies its parts: semantic tags, descriptive classes, opaque classes or not at all.
NAMING_SCHEMES = ("tags", "classes", "codes", "none")
# Maps each page part to its semantic tag and descriptive class names.
_PAGE_PARTS = {
    "header": ("header", "site-header masthead header"),
    "menu": ("nav", "menu navbar breadcrumbs"),
    "notice": ("", "cookie-notice consent alert"),
    "advert": ("", "ad promo sponsored-content"),
    "sidebar": ("aside", "sidebar related-posts widget"),
    "share": ("", "share-bar tags"),
    "form": ("form", "newsletter search"),
    "comments": ("", "comments discussion post-comments"),
    "entry": ("", "comment card item"),
    "byline": ("", "byline post-meta author"),
    "footer": ("footer", "footer site-footer legal"),
    "article": ("article", "post story entry-content"),
    "main": ("main", "main content"),
    "section": ("section", "section article-body text"),
    "wrapper": ("", "container row page content-sidebar-wrap"),
}
_OTHER_PARAGRAPHS = (
    "<div>{}</div>",
    '<div class="c1">{}</div>',
    '<p class="c1">{}</p>',
)
_OTHER_PARAGRAPHS += (
    '<div class="c1"><p>{}</p></div>',
    '<div class="c1"><div><p>{}</p></div></div>',
)


def compose_page(seed: int, naming: str | None = None) -> str:
    """Generate an HTML page using one of the ``NAMING_SCHEMES``. By default the seed picks one or mixes them."""
    return _PageGenerator(seed, naming).page()


class _PageGenerator:
    def __init__(self, seed: int, naming: str | None):
        self.random = Random(seed)
        # Oversample pages without semantic markup, since they are the hard cases.
        naming = naming or self.random.choice(
            [*NAMING_SCHEMES, "codes", "none", None, None]
        )
        self.openings = {
            part: self._opening(part, naming or self.random.choice(NAMING_SCHEMES))
            for part in _PAGE_PARTS
        }

    def page(self) -> str:
        headline = "head " * self._count(1, 14)
        site = "site " * self._count(1, 3)
        title = self._one(headline, headline, headline, f"{headline}- {site}", site, "")
        body = (
            self._article(headline, "")
            if self._chance(0.06)
            else self._layout(headline, site)
        )
        return f'<title>{title}</title><body {LABEL_ATTRIBUTE}="no">{body}</body>'

    def _layout(self, headline: str, site: str) -> str:
        logo = self._one("<h1>{}</h1>", '<a href="/">{}</a>', "<div>{}</div>").format(
            site
        )
        header = self._part(
            "header",
            logo
            + self._some(0.3, self._paragraph(3, 15))
            + self._some(0.5, self._menu()),
        )
        top = self._some(0.7, header, self._menu()) + self._some(
            0.3, self._notice(), self._advert(), self._form()
        )
        footer = self._one(
            self._text(3, 40),
            self._paragraph(3, 50),
            self._paragraph(3, 50) + self._links(),
        )
        bottom = self._some(0.15, self._form(), self._notice()) + self._some(
            0.85, self._part("footer", footer)
        )

        comments = self._some(0.55, self._comments())
        nested_comments = self._some(0.15, comments)
        column = self._some(
            0.95, self._article(headline, nested_comments)
        ) + self._some(0.2, self._advert(), self._sidebar())
        columns = [
            self._maybe("main", 0.5, column + ("" if nested_comments else comments)),
            self._some(0.6, self._sidebar()),
        ]
        self.random.shuffle(columns)
        if self._chance(0.1):
            cells = "<td>".join([*columns, self._some(0.4, self._text(3, 30))])
            return f"<table><tr><td>{self._one(top, site)}<tr><td>{cells}<tr><td>{self._one(bottom, footer)}</table>"
        return self._maybe(
            "wrapper", 0.4, top + self._maybe("wrapper", 0.5, "".join(columns)) + bottom
        )

    def _article(self, headline: str, comments: str) -> str:
        tag = self._one(*["h1"] * 6, "h2", "h2", "div", "b")
        heading = self._some(
            0.9, f'<{tag} {LABEL_ATTRIBUTE}="yes">{headline}</{tag}><br>'
        )
        template = (
            "<p>{}</p>"
            if self._chance(0.6)
            else self._one(*_OTHER_PARAGRAPHS, "{}<br>", "{}<br><br>")
        )
        max_words = self._count(12, 300)
        has_insets = self._chance(0.6)

        def make_texts() -> list[str]:
            return [
                self._text(self._one(1, max_words // 12), max_words)
                for _ in range(self._count(1, 9))
            ]

        def make_passage() -> str:
            return "".join(
                template.format(text) + self._some(0.3 * has_insets, self._inset())
                for text in make_texts()
            )

        sections = (
            self._part("section", self._heading() + make_passage())
            for _ in range(self._count(1, 4))
        )
        footer_parts = self._part("share", self._links(), "no"), self._part(
            "footer", self._text(3, 20), "no"
        )
        body = self._maybe(
            "section", 0.3, make_passage() + self._some(0.2, "".join(sections))
        )
        body += self._some(0.15, *footer_parts) + comments
        match self.random.choices(
            ["whole", "headed outside", "interrupted", "loose"], [15, 2, 1, 2]
        )[0]:
            case "headed outside":
                return heading + self._part("article", body, "yes")
            case "interrupted":
                halves = (
                    self._part("section", half, "yes")
                    for half in (heading + make_passage(), body)
                )
                return self._some(0.8, self._advert()).join(halves)
            case "loose":
                return (
                    heading
                    + "".join(
                        f'<p {LABEL_ATTRIBUTE}="yes">{text}</p>'
                        for text in make_texts()
                    )
                    + comments
                )
        byline = self._some(0.25, self._part("byline", self._text(2, 7), "no"))
        return self._part(
            "article", self._maybe("header", 0.2, heading + byline) + body, "yes"
        )

    def _inset(self) -> str:
        if self._chance(0.25):
            return self._one(
                self._advert(), self._advert(), self._sidebar(), self._form()
            )
        items = "".join(
            f"<li>{self._text(1, 60)}</li>" for _ in range(self._count(1, 5))
        )
        cells = "".join(
            f"<tr><td>{self._text(1, 4)}<td>{self._text(1, 8)}"
            for _ in range(self._count(1, 3))
        )
        return self._one(
            *(
                self._heading(),
                self._heading(),
                f"<ul>{items}</ul>",
                f"<table>{cells}</table>",
            ),
            *(
                f"<pre>{self._text(2, 40)}</pre>",
                f"<blockquote>{self._paragraph(5, 60)}</blockquote>",
            ),
            *(
                f"<div>{self._text(5, 150)}</div>",
                f"<section>{self._paragraph(5, 150)}</section>",
            ),
            f"<figure><figcaption>{self._text(3, 20)}</figcaption></figure>",
            f"<p>{self._some(0.7, self._text(1, 9))}{self._link()}</p>",
        )

    def _comments(self) -> str:
        author_templates = (
            "<b>{}</b>",
            "<p>{}</p>",
            "<h4>{}</h4>",
            '<a href="/">{}</a>',
            self._part("byline", "{}"),
            "",
        )
        author_template = self._one(*author_templates)
        reply_link = self._some(0.3, self._link())
        authors = [
            author_template.format(self._text(1, 5)) for _ in range(self._count(1, 9))
        ]
        posts = self._series(
            [author + self._paragraph(5, 120) + reply_link for author in authors]
        )
        if self._chance(0.15):
            posts = "".join(self._paragraph(5, 80) for _ in authors)
        return self._part(
            "comments",
            self._some(0.6, self._heading()) + posts + self._some(0.3, self._form()),
            "no",
        )

    def _sidebar(self) -> str:
        lead_in = self._one("", self._link(), f"<h3>{self._link()}</h3>")
        teasers = self._series(
            [lead_in + self._paragraph(8, 70) for _ in range(self._count(1, 3))]
        )
        content = self._one(self._links(), teasers, teasers + self._links())
        return self._part("sidebar", self._some(0.6, self._heading()) + content, "no")

    def _series(self, entries: list[str]) -> str:
        template = self._one(
            *[self._part("entry", "{}")] * 3,
            "<article>{}</article>",
            "<li>{}</li>",
            "{}",
        )
        markup = "".join(map(template.format, entries))
        return f"<ol>{markup}</ol>" if template.startswith("<li>") else markup

    def _notice(self) -> str:
        consent = self._some(0.4, "<button>text</button>", self._link())
        return self._part(
            "notice", self._one(self._text, self._paragraph)(8, 60) + consent, "no"
        )

    def _advert(self) -> str:
        ad_text = self._one(self._text, self._text, self._paragraph)(2, 35)
        return self._part(
            "advert", self._one(ad_text, ad_text + self._link(), self._link()), "no"
        )

    def _form(self) -> str:
        return self._part(
            "form", f"{self._paragraph(1, 25)}<input><button>text</button>", "no"
        )

    def _menu(self) -> str:
        return self._part("menu", self._links())

    def _links(self) -> str:
        links = [self._link() for _ in range(self._count(2, 6))]
        return (
            " | ".join(links)
            if self._chance(0.4)
            else f"<ul><li>{'<li>'.join(links)}</ul>"
        )

    def _link(self) -> str:
        return f'<a href="/">{"text " * self._count(1, 7)}</a>'

    def _heading(self) -> str:
        return "<h{0}>{1}</h{0}>".format(
            self.random.choice("223"), "text " * self._count(1, 8)
        )

    def _paragraph(self, min_words: int, max_words: int) -> str:
        return f"<p>{self._text(min_words, max_words)}</p>"

    def _text(self, min_words: int, max_words: int) -> str:
        n_words = self._count(min_words, max_words)
        return "text " * n_words + self._some(0.2 * (n_words > 8), self._link())

    def _part(self, part: str, content: str, label: str = "") -> str:
        start_tag = self.openings[part] + (
            f' {LABEL_ATTRIBUTE}="{label}"' if label else ""
        )
        return f"<{start_tag}>{content}</{start_tag.split()[0]}>"

    def _maybe(self, part: str, probability: float, content: str) -> str:
        return self._part(part, content) if self._chance(probability) else content

    def _some(self, probability: float, *fragments: str) -> str:
        return "".join(fragment for fragment in fragments if self._chance(probability))

    def _chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def _one(self, *options):
        return self.random.choice(options)

    def _count(self, low: int, high: int) -> int:
        return round(low * (high / low) ** self.random.random())

    def _opening(self, part: str, naming: str) -> str:
        tag, class_names = _PAGE_PARTS[part]
        if naming in ("codes", "none"):
            return (
                f'div class="c{self.random.randrange(1000)}"'
                if naming == "codes"
                else "div"
            )
        return (
            tag
            if naming == "tags" and tag
            else f'div class="{self.random.choice(class_names.split())}"'
        )
