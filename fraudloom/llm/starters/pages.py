"""Synthetic web pages in common markup styles, labelled with their main text.

Each page uses semantic tags, descriptive class names or random class names. Its article may be a single line, missing,
or shorter than the comments below it. Some layout class names and heading and section ids are deliberately misleading.
"""

from collections.abc import Callable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fraudloom.llm.dom import BOILERPLATE_WORDS, HINT_WORDS
from fraudloom.llm.starters.prose import generate_word, generate_sentences, words

_SEMANTIC, _NAMED, _ANONYMOUS = range(3)


def generate_labelled_pages(
    spark: SparkSession, count: int = 1200, seed: int = 0
) -> DataFrame:
    """Generate a DataFrame of synthetic pages with ``html`` and ``main_text`` columns."""
    generators = [_PageGenerator(Random(f"{seed} {index}")) for index in range(count)]
    pages = [gen.page() for gen in generators]
    return spark.createDataFrame(
        pa.table(
            {"html": pages, "main_text": ["\n".join(gen.lines) for gen in generators]}
        )
    )


class _PageGenerator:
    """Generates one page and records its main-text blocks in ``lines``."""

    def __init__(self, random: Random) -> None:
        self.lines: list[str] = []
        self._random = random
        self._style = random.choice((_SEMANTIC, _NAMED, _ANONYMOUS))

    def page(self) -> str:
        if self._chance(0.15):
            fragment = self._random.choice((self._prose, self._paragraph, self._body))()
            for tag in ("div", "section", "article", "main", "body", "html"):
                fragment = (
                    f"<{tag}>{fragment}</{tag}>" if self._chance(0.3) else fragment
                )
            return fragment
        header = self._some(self._masthead, self._menu, self._notice, self._advert)
        content = self._article() if self._chance(0.94) else ""
        content = self._wrapped(content + self._some(self._comments, self._links))
        content = (
            self._some(self._sidebar) + content
            if self._chance(0.3)
            else content + self._some(self._sidebar)
        )
        body = self._wrapped(
            header
            + self._wrapped(content)
            + self._some(self._form, self._advert, self._footer)
        )
        if "<article" in content and self._chance(0.2):
            body = f"<p>{generate_sentences(self._random, 1, 1)}</p>{body}<p>{generate_sentences(self._random, 1, 1)}</p>"
        if self._chance(0.1):
            return body
        return f"<html><head><title>{self._label()}</title></head><body>{body}</body></html>"

    def _article(self) -> str:
        headline = (
            f"<h1>{self._kept(self._announcement(0.05) + self._label(9))}</h1>"
            if self._chance(0.8)
            else ""
        )
        if headline and self._chance(0.25):
            byline = f'<p class="byline">{self._label()}</p>' * self._chance(0.5)
            header = self._region("header", "header", headline + byline)
            return self._region("article", "article", header + self._body())
        if self._style != _ANONYMOUS and self._chance(0.1):
            return headline + self._body()
        body = (
            self._region("div", "article", self._body())
            if self._chance(0.3)
            else self._body()
        )
        extras = (
            self._some(self._footer, self._comments)
            if self._style != _ANONYMOUS and self._chance(0.4)
            else ""
        )
        return self._region(
            self._random.choice(("article", "article", "main")),
            "article",
            headline + body + extras,
        )

    def _body(self) -> str:
        count = self._random.choice((1, 2, 3, 5, 8, 12) * 3 + (40,)) + 2 * (
            self._style == _ANONYMOUS
        )
        if self._chance(0.25):
            wrapper = self._random.choice(
                ("<div>{}</div>", '<div class="part"><p>{}</p></div>')
            )
            return "".join(wrapper.format(self._prose()) for _ in range(count))
        if self._chance(0.05):
            return self._kept(generate_sentences(self._random, 4, 12))
        builders = self._paragraph, self._structure, self._interruption, self._chapter
        sampled_builders = self._random.choices(builders, (7, 2, 1.5, 0.7), k=count - 1)
        return self._paragraph() + "".join(builder() for builder in sampled_builders)

    def _paragraph(self) -> str:
        return f"<p>{self._prose()}</p>"

    def _chapter(self) -> str:
        """Generate a heading or section whose title-derived id may look like boilerplate, as in "Related work"."""
        if self._chance(0.5):
            tag = self._random.choice(("h2", "h3", "h4"))
            word = self._random.choice(BOILERPLATE_WORDS)
            return f'<{tag} id="{word}">{self._kept(f"{word.capitalize()} {self._label()}")}</{tag}>'
        tag = self._random.choice(("section", "section", "div"))
        word = self._random.choice(HINT_WORDS["topic"])
        heading = (
            f"<h2>{self._kept(f'{word.capitalize()} {self._label()}')}</h2>"
            if self._chance(0.7)
            else ""
        )
        paragraphs = "".join(
            self._paragraph() for _ in range(self._random.randint(1, 3))
        )
        return f'<{tag} id="{word}">{heading}{paragraphs}</{tag}>'

    def _prose(self) -> str:
        text = (
            self._label()
            if self._chance(0.2)
            else generate_sentences(self._random, 1, 6)
        )
        text = self._kept(self._announcement(0.03) + text)
        link_start = self._random.choice((0, len(text) // 2, len(text) * 9 // 10))
        return (
            f'{text[:link_start]}<a href="#">{text[link_start:]}</a>'
            if self._chance(0.15)
            else text
        )

    def _structure(self) -> str:
        def render_tags(tag: str, count: int = 1) -> str:
            return "".join(
                f"<{tag}>{self._kept(self._label(6))}</{tag}>" for _ in range(count)
            )

        tag = self._random.choice(
            "h2 h3 h4 pre ul ol dl table figure blockquote section div".split()
        )
        match tag:
            case "ul" | "ol":
                inner = render_tags("li", 3)
            case "dl":
                inner = render_tags("dt") + render_tags("dd")
            case "table":
                inner = f"<thead><tr>{render_tags('th', 2)}</tr></thead><tbody><tr>{render_tags('td', 2)}</tr></tbody>"
                inner += (
                    f"<tr>{render_tags('td', 2)}</tr><tr>{render_tags('td', 2)}</tr>"
                    if self._chance(0.5)
                    else ""
                )
            case "figure":
                inner = f'<img src="x.png">{render_tags("figcaption")}'
            case "blockquote" | "section" | "div":
                inner = (
                    self._prose()
                    if self._chance(0.3)
                    else render_tags("h2", self._chance(0.5)) + self._paragraph()
                )
            case _:
                return render_tags(tag)
        return f"<{tag}>{inner}</{tag}>"

    def _interruption(self) -> str:
        """Generate in-article boilerplate that is identifiable from its markup."""
        text = generate_sentences(self._random, 1, 3)
        tag = self._random.choice(("div", "div", "p", "section", "figure"))
        attribute = self._random.choice(
            ("hidden", *[f'class="{self._random.choice(BOILERPLATE_WORDS)}"'] * 3)
        )
        match self._random.randrange(6):
            case 0:
                return self._random.choice((self._links, self._form))()
            case 1:
                return f"<aside><p>{text}</p></aside>"
            case 2:
                control = self._random.choice(
                    (
                        "button",
                        "label",
                        "select",
                        "svg",
                        "video",
                        "template",
                        "span hidden",
                    )
                )
                return f"<p>{self._prose()}<{control}>{self._label()}</{control.split()[0]}></p>"
            case 3 if self._chance(0.5):
                tag = self._random.choice(("a", "span"))
                return f"<{tag} {attribute}>{self._label()}</{tag}>"
        return f"<{tag} {attribute}>{text if tag == 'p' or self._chance(0.5) else f'<p>{text}</p>'}</{tag}>"

    def _masthead(self) -> str:
        template = self._random.choice(
            (
                "<h1><a>{}</a></h1>",
                "<div>{}</div>",
                "<a>{}</a>",
                "<h2>{}</h2>",
                "<h1>{}</h1>",
            )
        )
        slogan = f"<p>{self._label(8)}</p>" * self._chance(0.4)
        return self._region(
            "header",
            "header",
            template.format(self._label()) + slogan + self._some(self._menu),
        )

    def _menu(self) -> str:
        return self._region("nav", "aside", self._link_list(2))

    def _links(self) -> str:
        heading = f"<h3>{self._announcement()}{self._label()}</h3>" * self._chance(0.5)
        return self._region("div", "aside", heading + self._link_list(9))

    def _link_list(self, max_words: int) -> str:
        links = [
            f'<a href="#">{self._label(max_words)}</a>'
            for _ in range(self._random.randint(3, 6))
        ]
        return (
            " | ".join(links)
            if self._chance(0.4)
            else f"<ul>{''.join(f'<li>{link}</li>' for link in links)}</ul>"
        )

    def _notice(self) -> str:
        button = f"<button>{self._label(2)}</button>" * self._chance(0.5)
        return self._region(
            "div",
            "aside",
            f"<p>{self._announcement()}{generate_sentences(self._random, 1, 3)}</p>{button}",
        )

    def _advert(self) -> str:
        text = self._announcement() + generate_sentences(self._random, 1, 2)
        return self._region("div", "aside", text + "<a>more</a>" * self._chance(0.4))

    def _sidebar(self) -> str:
        blurb = f"<h3>{self._announcement()}{self._label()}</h3><p>{generate_sentences(self._random, 1, 4)}</p>"
        return self._region(
            "aside", "aside", blurb + self._some(self._links, self._advert)
        )

    def _form(self) -> str:
        intro = f"<p>{generate_sentences(self._random, 1, 2)}</p>" * self._chance(0.5)
        return f"<form>{intro}<label>{self._label()}</label><input><button>{self._label(2)}</button></form>"

    def _comments(self) -> str:
        tag = self._random.choice(("div", "div", "li", "article", "article"))
        class_name = generate_word(self._random)
        tag = "div" if self._style == _ANONYMOUS else tag
        has_author = self._chance(0.7)
        comments = f"<h3>{self._announcement()}{self._label()}</h3>" * self._chance(0.7)
        for _ in range(30 if self._chance(0.05) else self._random.randint(1, 5)):
            author = self._random.choice(
                ("<div><a>{}</a></div>", "<b>{}</b>", "<div>{}</div>")
            ).format(self._label(2))
            text = f"<p>{generate_sentences(self._random, 1, 6)}</p>"
            comments += (
                f'<{tag} class="{class_name}">{author * has_author}{text}</{tag}>'
                if has_author or tag == "article"
                else text
            )
        return self._region("section", "aside", comments)

    def _footer(self) -> str:
        text = f"&copy; {generate_sentences(self._random, 1, 2)}"
        text = text if self._chance(0.5) else f"<p>{text}</p>"
        return self._region("footer", "aside", text + self._some(self._menu))

    def _region(self, tag: str, hint: str, inner: str) -> str:
        if self._style == _SEMANTIC and tag not in ("div", "section"):
            return f"<{tag}>{inner}</{tag}>"
        if self._style == _ANONYMOUS:
            return f'<div class="{generate_word(self._random)}">{inner}</div>'
        name = self._random.choice(
            BOILERPLATE_WORDS if hint == "aside" else HINT_WORDS[hint]
        )
        attribute = (
            "id"
            if self._chance(0.15 if name in HINT_WORDS["topic"] else 0.3)
            else "class"
        )
        if (
            (hint, attribute) == ("article", "class")
            and "<h1>" in inner
            and self._chance(0.2)
        ):
            name += f" {self._random.choice(BOILERPLATE_WORDS)}-enabled"
        tag = tag if self._chance(0.3) else "div"
        return f'<{tag} {attribute}="{name}">{inner}</{tag}>'

    def _wrapped(self, inner: str) -> str:
        """Randomly wrap the HTML in a layout container.

        The container may have a misleading name, or be a form, since some frameworks wrap the whole page in one.
        """
        grid = f"<table><tr><td>{self._link_list(2)}</td><td>{{}}</td></tr><tr><td>{self._label(8)}</td></tr></table>"
        wrappers = ["<div>{}</div>", "<div>{}</div>", "<section>{}</section>", grid]
        if self._style != _ANONYMOUS:
            wrappers += ["<main>{}</main>", '<div id="content">{}</div>']
        if "<h1>" in inner and self._chance(0.3):
            wrappers += ['<div class="sidebar-right">{}</div>', "<form>{}</form>"]
        return (
            self._random.choice(wrappers).format(inner) if self._chance(0.35) else inner
        )

    def _some(self, *builders: Callable[[], str]) -> str:
        return "".join(builder() for builder in builders if self._chance(0.55))

    def _label(self, max_words: int = 3) -> str:
        return f"{generate_word(self._random).capitalize()} {words(self._random, 0, max_words - 1)}".strip()

    def _announcement(self, probability: float = 0.5) -> str:
        return (
            f"{self._random.choice(BOILERPLATE_WORDS).capitalize()}: "
            * self._chance(probability)
        )

    def _kept(self, text: str) -> str:
        self.lines.append(text)
        return text

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
