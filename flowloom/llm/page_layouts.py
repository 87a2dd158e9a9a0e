"""Generate labelled training pages for the extractor: synthetic articles surrounded by random, typical boilerplate.

Crawled pages are unlabelled, and training on those with article markup does not generalise to those without it.
Layouts come in three styles: semantic elements, ``div`` elements with descriptive class names, and opaque names.
"""

from random import Random

# Maps each page part to its semantic element and commonly used CSS class names.
_PAGE_PARTS = {
    "wrapper": ("div", "page wrapper container row layout site inner col grid content"),
    "main": ("main", "main content primary main-content page-body"),
    "article": ("article", "article post entry story blog-post"),
    "body": (
        "section",
        "article-body entry-content post-text story-body text prose section",
    ),
    "header": ("header", "header masthead site-header topbar branding logo"),
    "menu": (
        "nav",
        "nav navbar navigation main-menu breadcrumb breadcrumbs crumbs pagination pager toc",
    ),
    "footer": (
        "footer",
        "footer site-footer foot bottom copyright legal colophon contentinfo",
    ),
    "sidebar": (
        "aside",
        "sidebar side widget rail related-posts recommended trending popular more complementary",
    ),
    "notice": (
        "dialog",
        "cookie cookies cookie-notice consent gdpr alert popup modal overlay paywall disclaimer",
    ),
    "advert": (
        "aside",
        "ad ads advert advertisement ad-slot banner promo promotion sponsor sponsored",
    ),
    "sharing": ("aside", "share sharing social share-tools tags toolbar"),
    "form": ("form", "newsletter subscribe signup login search contact-form"),
    "comments": (
        "section",
        "comments comment-list discussion responses replies thread reader-feedback",
    ),
    "comment": ("article", "comment comment-body reply response user-comment"),
}


class _LayoutGenerator:
    def __init__(self, seed: int) -> None:
        self.random = Random(seed)
        self.style = self.random.choice(
            ["semantic", "semantic", "named", "named", "anonymous"]
        )
        self.main_blocks: list[str] = []

    def page(self) -> str:
        top = self.some(self.header, self.menu, self.notice, self.advert)
        main_column = self.article() + self.some(
            self.comments, self.form, self.sidebar, self.advert, chance=0.4
        )
        if self.random.random() < 0.6:
            main_column = self.part(
                "main", self.some(self.menu, self.advert, chance=0.2) + main_column
            )
        columns = [main_column, self.some(self.sidebar)]
        self.random.shuffle(columns)
        bottom = self.some(self.footer, chance=0.9) + self.some(self.notice, chance=0.3)
        return self.wrapped(top + self.wrapped("".join(columns)) + bottom)

    def article(self) -> str:
        title = self.content("h1", 12) if self.random.random() < 0.9 else ""
        if title and self.random.random() < 0.15:
            title = f"<header>{title}</header>"
        blocks = [self.content("p", 120)] + [
            self.article_block() for _ in range(int(1.4 ** self.count(10)) - 1)
        ]
        body = (
            self.part("body", "".join(blocks))
            if self.random.random() < 0.35
            else "".join(blocks)
        )
        return self.part(
            "article",
            title
            + body
            + self.some(self.sharing, self.comments, self.sidebar, chance=0.15),
        )

    def article_block(self) -> str:
        draw = self.random.random()
        if draw < 0.08 and self.style != "anonymous":
            return self.random.choice(
                [
                    self.advert,
                    self.advert,
                    self.form,
                    self.sidebar,
                    self.notice,
                    self.hidden,
                ]
            )()
        if draw < 0.12:
            return self.block(
                ["ul", "ol"], self.repeated(lambda: self.content("li", 20))
            )
        if draw < 0.13:
            cell_tag = self.random.choice(["td", "td", "th"])
            return f"<table>{self.repeated(lambda: '<tr>' + self.content(cell_tag, 4) + self.content('td', 9))}</table>"
        if draw < 0.15:
            return f"<blockquote>{self.content('p', 50)}</blockquote>"
        if draw < 0.27:
            return self.content(
                self.random.choice(["h2", "h2", "h3", "h4", "pre", "blockquote"]), 12
            )
        return self.content(
            self.random.choice(["p"] * 15 + ["div"]),
            self.random.choice([4, 30, 120, 120, 300]),
        )

    def content(self, tag: str, max_words: int) -> str:
        words = f"{self.words(max_words)}{len(self.main_blocks)}".split()
        self.main_blocks.append(" ".join(words))
        if len(words) > 3 and self.random.random() < 0.25:
            words[1:3] = ['<a href="#">', *words[1:3], "</a>"]
        return f"<{tag}>{' '.join(words)}</{tag}>"

    def header(self) -> str:
        site_name = self.block(
            ["h1", "div", "div", "p"], self.random.choice([self.link, self.words])(4)
        )
        return self.part(
            "header",
            site_name
            + self.some(self.menu, self.form, lambda: self.filler(12), chance=0.4),
        )

    def menu(self) -> str:
        return self.part("menu", self.links(2))

    def footer(self) -> str:
        return self.part(
            "footer",
            self.filler(40) + self.some(lambda: self.links(3), lambda: self.filler(30)),
        )

    def sidebar(self) -> str:
        def build_teaser() -> str:
            return self.block(
                ["div", "article"],
                self.block(["h3", "h4"], self.link(9)) + self.filler(40),
            )

        build_listing = self.random.choice(
            [
                lambda: self.links(9),
                lambda: self.repeated(build_teaser),
                lambda: self.filler(70),
            ]
        )
        return self.part("sidebar", self.some(self.caption) + build_listing())

    def notice(self) -> str:
        return self.part("notice", self.filler(50) + self.some(lambda: self.link(3)))

    def advert(self) -> str:
        return self.part(
            "advert", self.filler(30) + self.some(lambda: self.link(5), chance=0.3)
        )

    def hidden(self) -> str:
        return "<div {}>{}</div>".format(
            self.random.choice(["hidden", 'style="display:none"']), self.filler(40)
        )

    def sharing(self) -> str:
        return self.part("sharing", self.links(2))

    def form(self) -> str:
        fields = self.some(self.caption) + self.filler(25)
        return (
            self.part("form", fields)
            if self.style == "named"
            else f"<form>{fields}</form>"
        )

    def comments(self) -> str:
        def build_comment() -> str:
            author = self.some(
                lambda: self.block(["div", "p", "h4"], self.words(4)), chance=0.8
            )
            return self.part(
                "comment", author + self.filler(120) + self.some(lambda: self.link(1))
            )

        return self.part(
            "comments", self.some(self.caption) + self.repeated(build_comment)
        )

    def part(self, role: str, inner_html: str) -> str:
        tag, class_names = _PAGE_PARTS[role]
        class_name = self.random.choice(class_names.split())
        if self.style == "anonymous":
            tag = "div"
            class_name = self.random.choice(["", f"x{self.count(999)}"])
        elif self.style == "named" or (
            role in ("notice", "advert", "comment") and self.random.random() < 0.7
        ):
            tag = "div"
        elif role != "comments" and self.random.random() < 0.6:
            class_name = ""
        return f'<{tag} class="{class_name}">{inner_html}</{tag}>'

    def wrapped(self, inner_html: str) -> str:
        return (
            self.wrapped(self.part("wrapper", inner_html))
            if self.random.random() < 0.4
            else inner_html
        )

    def links(self, max_words: int) -> str:
        if self.random.random() < 0.3:
            return self.repeated(lambda: self.link(max_words) + " | ")
        return f"<ul>{self.repeated(lambda: '<li>' + self.link(max_words))}</ul>"

    def caption(self) -> str:
        return self.block(["h2", "h3", "h4"], self.words(4))

    def filler(self, max_words: int) -> str:
        return self.random.choice(["{} ", "<p>{}</p>", "<p>{}</p>"]).format(
            self.words(max_words)
        )

    def link(self, max_words: int) -> str:
        return f'<a href="#">{self.words(max_words)}</a>'

    def block(self, tags: list[str], inner_html: str) -> str:
        return "<{0}>{1}</{0}>".format(self.random.choice(tags), inner_html)

    def words(self, max_words: int) -> str:
        return " ".join(
            self.random.choices(
                ["a", "of", "the", "word", "filler", "paragraph"],
                k=self.count(max_words),
            )
        )

    def some(self, *builders, chance: float = 0.6) -> str:
        return "".join(
            builder() for builder in builders if self.random.random() < chance
        )

    def repeated(self, builder) -> str:
        return "".join(builder() for _ in range(self.count(6)))

    def count(self, max_count: int) -> int:
        return self.random.randint(1, max_count)


def labelled_page(seed: int) -> tuple[str, str]:
    """Generate a random page and return its HTML and main text."""
    generator = _LayoutGenerator(seed)
    return generator.page(), "\n".join(generator.main_blocks)
