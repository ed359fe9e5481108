"""Synthetic annotated pages for training the extractor when no real annotations are available.

Pages combine placeholder text with common layouts. Sections are marked by semantic elements, by class names or not
at all, so the model must learn from text density and position as well as from names.
"""

from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import udf

from chatsieve.llm.dom import ATTRIBUTE_WORDS

_KEEP = ' data-extract="keep"'
_DROP = ' data-extract="drop"'


class _PageGenerator(Random):
    def __init__(self, seed: int):
        super().__init__(seed)
        self.semantic, self.named = self.choice(
            [(1, 0), (1, 1), (0.9, 0.7), (0.5, 0.9), (0, 1), (0, 0.8), (0, 0)]
        )
        self.always_marked = 1 in (self.semantic, self.named)
        self.flat = self.always_marked and self.random() < 0.15
        self.paragraph_tag = self.choice(["p"] * 6 + ["div", ""])
        self.wordiness = self.choice([8, 25, 60, 120])

    def maybe(self, probability: float, html: str) -> str:
        return html if self.random() < probability else ""

    def several(self, min_count: int, max_count: int, generate) -> str:
        return "".join(generate() for _ in range(self.randint(min_count, max_count)))

    def words(self, min_words: int, max_words: int) -> str:
        return "lorem " * self.randint(
            min_words - 1, max_words - 1
        ) + "m" * self.randint(2, 9)

    def part(
        self, tag: str, role: str, inner_html: str, annotation: str = _DROP
    ) -> str:
        """Render one section using this page's markup style."""
        tag = tag if self.random() < self.semantic else "div"
        is_named = self.random() < (
            max(self.named, self.semantic) if tag in ("div", "section") else self.named
        )
        class_name = (
            self.choice(ATTRIBUTE_WORDS[f"says_{role}"].split()) if is_named else "x1"
        )
        inner_html = f"<div>{inner_html}</div>" if self.random() < 0.2 else inner_html
        return f'<{tag} class="{class_name}"{annotation}>{inner_html}</{tag}>'

    def links(self, max_words: int) -> str:
        prefix, item, suffix = self.choice(
            [("<ul>", "<li>{}</li>", "</ul>"), ("", "{} | ", ""), ("", "<p>{}</p>", "")]
        )
        return (
            prefix
            + self.several(
                1, 8, lambda: item.format(f"<a>{self.words(1, max_words)}</a>")
            )
            + suffix
        )

    def blurb(self, max_words: int) -> str:
        return self.choice(["{}", "<p>{}</p>"]).format(
            self.words(2, max_words) + self.maybe(0.4, " <a>more</a>")
        )

    def form(self) -> str:
        fields = f"<label>{self.words(1, 3)}</label><input><button>{self.words(1, 2)}</button>"
        return f"<form{_DROP}>{self.maybe(0.5, self.blurb(25))}{self.maybe(0.8, fields)}</form>"

    def notice(self) -> str:
        return self.part(
            "div",
            "furniture",
            self.blurb(self.choice([12, 60])) + self.maybe(0.2, "<button>ok</button>"),
        )

    def sidebar(self) -> str:
        def render_widget() -> str:
            return self.maybe(0.6, f"<h3>{self.words(1, 3)}</h3>") + self.choice(
                [self.links(9), self.blurb(70)]
            )

        return self.part("aside", "furniture", self.several(1, 3, render_widget))

    def comments(self) -> str:
        tag = self.choice(["div", "div", "li", "article"])
        max_words = self.choice([15, 60, 150])
        byline = self.choice(["", "<b>name</b>", "<div><a>name</a> date</div>"])
        comments_html = self.several(
            1, 7, lambda: f"<{tag}>{byline}<p>{self.words(2, max_words)}</p></{tag}>"
        )
        thread = (
            self.maybe(0.6, "<h3>lorem</h3>")
            + comments_html
            + self.maybe(0.3, self.form())
        )
        return self.part("section", "comment", thread)

    def paragraph(self) -> str:
        text = self.words(1, self.wordiness) + self.maybe(
            0.2, f" <a>{self.words(1, 6)}</a> {self.words(1, 9)}"
        )
        text += self.maybe(
            0.02,
            f'<span class="{self.choice(["ad", "share"])}"{_DROP}>{self.words(1, 5)}</span>',
        )
        text = self.choice(
            ["{}", "{}", "{}", "<b>{}</b><br>", "<em>lorem</em> {}"]
        ).format(text)
        return (
            f"<{self.paragraph_tag}>{text}</{self.paragraph_tag}>"
            if self.paragraph_tag
            else f"{text}<br><br>"
        )

    def insert(self) -> str:
        """Render a non-paragraph block inside the article, either content or boilerplate."""
        row = self.several(2, 4, lambda: f"<td>{self.words(1, 5)}</td>")
        content = [
            f"<h2>{self.words(1, 8)}</h2>",
            f"<ul>{self.several(2, 5, lambda: f'<li>{self.words(1, 20)}</li>')}</ul>",
            f"<blockquote>{self.blurb(40)}</blockquote>",
            f"<table>{f'<tr>{row}</tr>' * self.randint(1, 3)}</table>",
            f"<figure><img><figcaption>{self.words(2, 15)}</figcaption></figure>",
            f"<section>{self.maybe(0.5, '<h2>lorem</h2>')}{self.several(1, 5, self.paragraph)}</section>",
        ]
        hidden = (
            f"<div hidden{_DROP}>{self.blurb(40)}</div>",
            f"<noscript{_DROP}>{self.blurb(15)}</noscript>",
        )
        boilerplate = [
            self.part("nav", "furniture", self.links(8)),
            self.form(),
            self.choice(hidden),
        ]
        if self.always_marked:
            boilerplate += [
                self.notice(),
                self.sidebar(),
                f'<p class="ad"{_DROP}>{self.words(2, 30)}</p>',
            ]
        return self.choice(content + boilerplate)

    def article(self) -> str:
        tag = self.choice(["h1"] * 8 + ["h2"])
        headline = f"<{tag}>{self.choice(['{}'] * 9 + ['<a>{}</a>']).format(self.words(1, 12))}</{tag}>"
        headline = (
            self.part("header", "header", headline, "")
            if self.random() < 0.2
            else headline
        )
        max_blocks = self.choice([0, 3, 8, 8, 25])
        insert_rate = self.choice([0, 0.2, 0.4])
        body = self.paragraph()
        body += self.several(
            0,
            max_blocks,
            lambda: self.insert() if self.random() < insert_rate else self.paragraph(),
        )
        body = self.part("div", "content", body, "") if self.random() < 0.3 else body
        if self.always_marked:
            body += self.maybe(0.2, self.part("footer", "furniture", self.blurb(20)))
            body += self.maybe(0.15, self.comments())
            headline = (
                self.maybe(0.08, self.part("header", "header", self.blurb(12)))
                + headline
            )
        tag = self.choice(["article", "article", "article", "main"])
        article_html = self.maybe(0.9, headline) + self.maybe(0.98, body)
        return (
            article_html if self.flat else self.part(tag, "content", article_html, "")
        )

    def page(self) -> str:
        menu = self.part("nav", "furniture", self.links(2))
        logo = self.choice(
            ["<h1><a>{}</a></h1>", "<h1>{}</h1>", "<a>{}</a>", "<div>{}</div>"]
        ).format(self.words(1, 2))
        header = self.part(
            "header",
            "header",
            logo + self.maybe(0.4, self.blurb(20)) + self.maybe(0.6, menu),
        )
        main_html = (
            self.article()
            + self.maybe(0.2, self.sidebar())
            + self.maybe(0.4, self.comments())
        )
        columns = [
            (
                self.part("main", "content", main_html, "")
                if self.random() < 0.4
                else main_html
            )
        ]
        columns.insert(self.randint(0, 1), self.maybe(0.5, self.sidebar()))
        layout = self.choice(
            ["{}{}"] * 4
            + ["<div>{}{}</div>", "<table><tr><td>{}</td><td>{}</td></tr></table>"]
        )
        footer = self.part(
            "footer",
            "furniture",
            self.maybe(0.4, self.links(3)) + self.blurb(self.choice([15, 50])),
        )
        body = self.maybe(0.3, self.notice()) + self.maybe(
            0.9, self.choice([menu, header, header + menu])
        )
        body += self.maybe(0.4, self.notice()) + self.maybe(
            0.97, layout.format(*columns)
        )
        body += self.maybe(0.3, self.choice([self.notice(), self.form()])) + self.maybe(
            0.9, footer
        )
        wrapper = self.choice(
            ["{}"] * 8
            + ["<div>{}</div>", '<div class="has-sidebar">{}</div>', "<form>{}</form>"]
        )
        return f"<body{_KEEP}>{self.article() if self.random() < 0.06 else wrapper.format(body)}"


def practice_page(seed: int) -> str:
    return _PageGenerator(seed).page()


def generate_synthetic_pages(spark: SparkSession, n_pages: int = 2000) -> DataFrame:
    """Generate a deterministic set of annotated pages in an `html` column."""
    return spark.range(n_pages).select(
        udf(practice_page, useArrow=True)("id").alias("html")
    )
