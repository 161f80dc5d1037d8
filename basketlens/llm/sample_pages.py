"""Made-up web pages with known main text, on which the extraction model is trained.

Each page draws its layout, tags, class names and text lengths at random, so
that the model has to weigh its features instead of learning one site. Many
pages have names without a meaning, as those of another language or of a
style generator have none for the model.
"""

from __future__ import annotations

import random

MARK = "\x01"  # stands at the start of every block that belongs to the main text

# Share of pages whose names say nothing.
UNFAMILIAR = 0.4

MAIN = ("content", "article-body", "post", "entry-content", "story", "main-text", "page-content", "text")
ASIDES = {
    "nav": ("nav", "navbar", "menu", "main-menu", "breadcrumb", "site-nav"),
    "header": ("header", "site-header", "masthead", "top-bar", "branding"),
    "footer": ("footer", "site-footer", "copyright", "bottom"),
    "aside": ("sidebar", "widget", "side-column", "related-posts", "popular"),
    "div": ("ad", "advert", "banner-ad", "sponsored", "cookie-notice", "consent", "popup", "newsletter", "share-buttons", "promo"),
    "section": ("comments", "comment-list", "responses", "reader-comments", "discussion"),
    "form": ("search-form", "login", "subscribe", "contact-form"),
}


class PageMaker:
    def __init__(self, seed: int):
        self.rng = random.Random(seed)
        self.unfamiliar = False

    def words(self, low: int, high: int, stops: bool = True) -> str:
        rng = self.rng
        out = ["".join(rng.choice("aeiounrstldmk") for _ in range(rng.randint(1, 11))) for _ in range(rng.randint(low, high))]
        if stops:
            out = [w + rng.choice(",.") if rng.random() < 0.15 else w for w in out] + ["."]
        return " ".join(out)

    def named(self, tag: str, names: tuple[str, ...], inner: str, bare: float = 0.2) -> str:
        rng = self.rng
        if rng.random() < bare:
            return f"<{tag}>{inner}</{tag}>"
        name = self.words(1, 1, False) if self.unfamiliar else rng.choice(names)
        return f'<{tag} {rng.choice(("class", "class", "id"))}="{name}">{inner}</{tag}>'

    def links(self, low: int, high: int) -> str:
        items = [f'<a href="#">{self.words(1, 3, False)}</a>' for _ in range(self.rng.randint(low, high))]
        return "<ul>" + "".join(f"<li>{i}</li>" for i in items) + "</ul>" if self.rng.random() < 0.7 else " | ".join(items)

    def aside(self, tag: str) -> str:
        rng = self.rng
        if tag == "nav":
            inner = self.links(2, 9)
        elif tag == "section":
            author = (lambda: f"<b>{self.words(1, 2, False)}</b> ") if rng.random() < 0.5 else str
            inner = "".join(f"<div>{author()}<p>{self.words(2, 60)}</p></div>" for _ in range(rng.randint(1, 6)))
            if rng.random() < 0.5:
                inner = f"<h3>{self.words(1, 3, False)}</h3>{inner}"
        elif tag == "form":
            inner = f"<label>{self.words(1, 3, False)}</label><input><p>{self.words(1, 8)}</p>"
        elif tag == "aside":
            inner = f"<h3>{self.words(1, 4, False)}</h3>" + rng.choice((self.links(2, 6), f"<p>{self.words(4, 40)}</p>"))
        else:
            inner = rng.choice((self.words(2, 25), f"<p>{self.words(2, 30)}</p>", self.links(1, 4) + self.words(1, 10)))
        plain_tag = rng.random() < 0.5
        return self.named("div" if plain_tag else tag, ASIDES[tag], inner, 0.0 if plain_tag or tag in ("div", "section") else 0.5)

    def main(self) -> str:
        rng = self.rng
        title = rng.choice(("h1", "h1", "h1", "h2"))
        blocks = [f"<{title}>{MARK}{self.words(2, 12, False)}</{title}>"] if rng.random() < 0.85 else []
        for _ in range(rng.choice((1, 2, 3, 5, 8, 14, 25))):
            kind = rng.random()
            if kind < 0.78:
                text = self.words(*rng.choice(((1, 6), (8, 40), (20, 120), (60, 250))))
                if rng.random() < 0.2:
                    text = f'<b>{text}</b> <a href="#">{self.words(1, 4, False)}</a> {self.words(3, 20)}'
                blocks.append(f"<p>{MARK}{text}</p>")
            elif kind < 0.86:
                blocks.append(f"<h2>{MARK}{self.words(1, 8, False)}</h2>")
            elif kind < 0.92:
                blocks.append("<ul>" + "".join(f"<li>{MARK}{self.words(2, 20)}</li>" for _ in range(rng.randint(2, 6))) + "</ul>")
            elif kind < 0.95:
                blocks.append(f"<blockquote><p>{MARK}{self.words(5, 40)}</p></blockquote>")
            else:
                blocks.append(self.aside(rng.choice(("div", "aside", "form"))))
        if rng.random() < 0.2:
            blocks.append(self.aside("section"))
        tag = rng.choice(("article", "article", "main", "div", "div", "section"))
        return self.named(tag, MAIN, "".join(blocks), 0.7 if tag in ("article", "main") else 0.25)

    def page(self) -> str:
        rng = self.rng
        self.unfamiliar = rng.random() < UNFAMILIAR
        before = [self.aside(t) for t in ("header", "nav", "div", "form", "aside") if rng.random() < 0.5]
        after = [self.aside(t) for t in ("section", "aside", "div", "form", "footer", "footer") if rng.random() < 0.45]
        rng.shuffle(before)
        body = "".join([*before, self.main(), *after])
        for _ in range(rng.choice((0, 0, 1, 2))):
            body = self.named("div", ("page", "wrapper", "container", "site"), body, 0.3)
        return f"<html><head><title>{self.words(2, 6, False)}</title></head><body>{body}</body></html>"
