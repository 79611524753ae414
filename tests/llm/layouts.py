"""Synthetic HTML pages in varied layouts, each paired with its expected article text blocks."""

from __future__ import annotations

import random

from tests.llm.conftest import prose

# How the markup identifies page sections: semantic tags, descriptive classes, opaque classes, or plain divs.
NAMING_STYLES = ("semantic", "named", "opaque", "bare")


class SiteGenerator(random.Random):
    def __init__(self, seed: int, naming: str):
        super().__init__(seed)
        self.naming = naming

    def text(self, min_words: int, max_words: int) -> str:
        return prose(self.getrandbits(32), self.randint(min_words, max_words))

    def box(self, tag: str, class_names: str, inner_html: str) -> str:
        if self.naming == "semantic" and tag:
            return f"<{tag}>{inner_html}</{tag}>"
        class_name = (
            f"c{self.randrange(999)}"
            if self.naming == "opaque"
            else self.choice(class_names.split())
        )
        return (
            f"<div>{inner_html}</div>"
            if self.naming == "bare"
            else f'<div class="{class_name}">{inner_html}</div>'
        )

    def links(self, count: int) -> str:
        return (
            "<ul>"
            + "".join(
                f'<li><a href="/x">{self.text(1, 5)}</a></li>' for _ in range(count)
            )
            + "</ul>"
        )

    def comments(self) -> str:
        items = [
            f"<div><b>{self.text(1, 2)}</b><p>{self.text(5, 45)}</p></div>"
            for _ in range(self.choice([0, 2, 8]))
        ]
        return (
            self.box(
                "",
                "comments discussion responses",
                f"<h3>Comments</h3>{''.join(items)}",
            )
            if items
            else ""
        )

    def page(self, num_paragraphs: int) -> tuple[str, list[str]]:
        headline = [
            (tag, self.text(3, 9)) for tag in self.choice([["h1"], ["h1"], ["h2"], []])
        ]
        blocks = headline + [("p", self.text(8, 90)) for _ in range(num_paragraphs)]
        article = self.box(
            "article",
            "post content story",
            "".join(f"<{tag}>{text}</{tag}>" for tag, text in blocks),
        )
        sections = [
            self.box(
                "header",
                "header masthead",
                self.text(2, 4) + self.box("nav", "menu", self.links(5)),
            ),
            self.box(
                "",
                "cookie notice message",
                f"<p>{self.text(15, 30)}</p><button>OK</button>",
            ),
            self.box("main", "page wrap", article + self.comments()),
            self.box(
                "aside",
                "sidebar rail",
                f"<h3>{self.text(1, 3)}</h3><p>{self.text(10, 35)}</p>{self.links(4)}",
            ),
            self.box("footer", "footer bottom legal", f"<p>{self.text(8, 25)}</p>"),
        ]
        return "".join(sections), [text for _, text in blocks]
