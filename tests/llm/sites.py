"""Synthetic test pages, randomly assembled from common website components."""

import random

from tests.llm.corpus import generate_text

TRAIT_OPTIONS = {
    "naming": ("tags", "classes", "opaque", "none"),
    "title": ("h1", "h1 above the body", "h2"),
    "paragraphs": ("p", "p in sections", "div", "breaks"),
    "comments": (
        "none",
        "beside the article",
        "inside the article",
        "after the columns",
    ),
    "advert": ("beside the article", "inside the article"),
    "site name": ("link", "h1"),
    "length": (2, 5, 12),
}

_TAGS = {
    "menu": "nav",
    "sidebar": "aside",
    "advert": "aside",
    "post": "article",
    "comment": "article",
}
_TAGS |= {
    "header": "header",
    "footer": "footer",
    "comments": "section",
    "content": "main",
}


class SyntheticPage:
    """A generated page with its `html`, expected `article` text blocks, and `traits` sampled from `TRAIT_OPTIONS`."""

    def __init__(self, seed: int):
        self.seed, self.draw = seed, random.Random(seed)
        self.traits = {
            trait: self.draw.choice(values) for trait, values in TRAIT_OPTIONS.items()
        }
        self.article = [self.words(3, 10)]
        site_name = (
            self.link()
            if self.traits["site name"] == "link"
            else f"<h1>{self.link()}</h1>"
        )
        top_sections = [
            self.box("header", f"{site_name}<p>{self.words(3, 9)}</p>"),
            self.box("menu", self.links()),
            self.box("notice", f"<p>{self.words(15, 45)} {self.link()}</p>"),
        ]
        self.draw.shuffle(top_sections)
        content = (
            self.advert("beside the article")
            + self.post()
            + self.comments("beside the article")
        )
        about_html = f"<h3>{self.words(1, 3)}</h3><p>{self.words(15, 70)}</p>"
        columns = [
            self.box("content", content),
            self.box("sidebar", about_html + self.links()),
        ]
        self.draw.shuffle(columns)
        footer = self.box("footer", f"<p>&copy; {self.words(5, 35)}</p>{self.links()}")
        main_section = self.box("columns", "".join(columns)) + self.comments(
            "after the columns"
        )
        self.html = (
            f"<html><body>{''.join(top_sections)}{main_section}{footer}</body></html>"
        )

    def post(self) -> str:
        parts = [self.paragraph(index) for index in range(self.traits["length"])]
        if self.traits["paragraphs"] == "p in sections":
            parts = [
                self.box("part", "".join(parts[start : start + 2]))
                for start in range(0, len(parts), 2)
            ]
        parts.insert(
            self.draw.randint(1, len(parts)), self.advert("inside the article")
        )
        tag = self.traits["title"][:2]
        body = "".join(parts)
        body = self.box("text", body) if "above" in self.traits["title"] else body
        return self.box(
            "post",
            f"<{tag}>{self.article[0]}</{tag}>{body}{self.comments('inside the article')}",
        )

    def paragraph(self, index: int) -> str:
        headings = (
            [self.words(2, 6)]
            if index and index % 2 == 0 and self.draw.random() < 0.5
            else []
        )
        lead_text = self.words(3, 8) if index % 4 == 3 else self.words(20, 90)
        link_text = self.words(1, 3)
        items = (
            [self.words(2, 12) for _ in range(3)] if self.draw.random() < 0.15 else []
        )
        self.article += [*headings, f"{lead_text} {link_text}", *items]
        text = (
            f'{lead_text} <a href="/x">{link_text}</a>'
            if self.draw.random() < 0.3
            else f"{lead_text} {link_text}"
        )
        template = {"div": "<div>{}</div>", "breaks": "{}<br><br>"}.get(
            self.traits["paragraphs"], "<p>{}</p>"
        )
        list_html = f"<ul><li>{'<li>'.join(items)}</ul>" if items else ""
        return (
            "".join(f"<h3>{heading}</h3>" for heading in headings)
            + template.format(text)
            + list_html
        )

    def comments(self, placement: str) -> str:
        if self.traits["comments"] != placement:
            return ""
        byline = self.draw.choice(
            ['<div><a href="/u">{}</a> 3 May</div>', "<b>{}</b>", "<p>{} wrote:</p>"]
        )
        reply_link = self.draw.choice(["", '<a href="#r">Reply</a>'])
        bodies = (
            f"{byline.format(self.words(1, 2))}<p>{self.words(5, 80)}</p>{reply_link}"
            for _ in range(9)
        )
        elements = [self.box("comment", body) for body in bodies][
            : self.draw.randint(2, 9)
        ]
        return self.box("comments", f"<h3>{self.words(1, 3)}</h3>{''.join(elements)}")

    def advert(self, placement: str) -> str:
        return (
            self.box("advert", f"{self.words(6, 20)} {self.link()}")
            if self.traits["advert"] == placement
            else ""
        )

    def box(self, role: str, inner_html: str) -> str:
        naming = self.traits["naming"]
        tag = _TAGS.get(role, "div") if naming == "tags" else "div"
        css_class = {
            "classes": role,
            "opaque": f"x{random.Random(f'{self.seed}{role}').randrange(9999)}",
        }.get(naming)
        return (
            f'<{tag} class="{css_class}">{inner_html}</{tag}>'
            if css_class
            else f"<{tag}>{inner_html}</{tag}>"
        )

    def links(self) -> str:
        return f"<ul>{''.join(f'<li>{self.link()}' for _ in range(self.draw.randint(3, 8)))}</ul>"

    def link(self) -> str:
        return f'<a href="/x">{self.words(1, 4)}</a>'

    def words(self, min_words: int, max_words: int) -> str:
        return generate_text(
            self.draw.getrandbits(32), self.draw.randint(min_words, max_words)
        )
