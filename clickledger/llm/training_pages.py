"""Labelled pages for the main-text model: invented layouts in which every main-text block is marked.

The words are random, so that a model learns from structure and shape, not from topics.
"""

from __future__ import annotations

import random

MARK = ""  # a private-use character that starts every block of main text

# Class names that sites use for each part of a page.
_CLASSES = {
    "menu": "nav menu navbar navigation topbar breadcrumb tabs site-nav main-menu",
    "header": "header masthead site-header banner top branding logo",
    "ad": "ad ads advert advertisement sponsor sponsored promo banner-ad adbox",
    "side": "sidebar side aside widget related recommended trending popular right-column more-links",
    "notice": "cookie consent notice alert gdpr popup modal banner-notice disclaimer",
    "form": "newsletter subscribe signup search login form",
    "comment": "comments comment discussion replies respond comment-list disqus reader-comments",
    "footer": "footer copyright legal site-footer bottom colophon",
    "share": "share social follow buttons meta byline tags tools",
    "main": "content article post entry story body text post-content article-body entry-content main-text page-content",
}
_TAGS = {"menu": ["nav", "div", "ul"], "header": ["header", "div"], "ad": ["div", "aside", "section"], "side": ["aside", "div", "section"],
         "notice": ["div", "section"], "form": ["form"], "comment": ["section", "div"], "footer": ["footer", "div"], "share": ["div", "ul"]}


def labelled_page(rng: random.Random) -> str:
    """One page; blocks of main text start with ``MARK``."""
    def phrase(low: int, high: int) -> str:
        return " ".join("".join(rng.choice(["ta", "re", "on", "mi", "el", "su", "or", "an", "que", "st"]) for _ in range(rng.randint(1, 4)))
                        for _ in range(rng.randint(low, high)))

    def sentences(n: int) -> str:
        return " ".join(phrase(2, 18).capitalize() + rng.choice(["."] * 6 + ["?", "!", ""]) for _ in range(n))

    def link(text: str) -> str:
        return f'<a href="/x">{text}</a>'

    def part(kind: str) -> str:
        tag = rng.choice(_TAGS[kind])
        named = rng.random() < 0.85 or tag in ("div", "section", "ul")
        name = f' {rng.choice(["class", "class", "id"])}="{rng.choice(_CLASSES[kind].split())}"' if named else ""
        if kind in ("menu", "share"):
            inner = "".join(f"<li>{link(phrase(1, 3))}</li>" for _ in range(rng.randint(2, 8)))
            inner = inner if tag == "ul" else f"<ul>{inner}</ul>"
        elif kind == "header":
            inner = rng.choice([f"<h1>{phrase(1, 4)}</h1>", f"<div>{link(phrase(1, 3))}</div>"]) + rng.choice(["", f"<p>{phrase(2, 8)}</p>"])
        elif kind == "footer":
            inner = rng.choice(["&copy; ", "Copyright ", "&copy; 2020 ", ""]) + phrase(1, 4) + rng.choice([" &middot; ", " | ", " "]) + sentences(rng.randint(1, 3))
        elif kind == "form":
            inner = f"<label>{phrase(1, 6)}</label><input name='q'><button>{phrase(1, 2)}</button>" + rng.choice(["", f"<p>{sentences(1)}</p>"])
        elif kind == "side":
            inner = f"<h3>{phrase(1, 3)}</h3>" + "".join(rng.choice([f"<p>{sentences(2)}</p>", f"<li>{link(phrase(2, 9))}</li>"]) for _ in range(rng.randint(1, 6)))
        elif kind == "comment":
            inner = rng.choice(["", f"<h3>{phrase(1, 3)}</h3>"]) + "".join(
                rng.choice([f"<div class='comment'><b>{phrase(1, 2)}</b><p>{sentences(rng.randint(1, 5))}</p></div>", f"<p>{sentences(rng.randint(1, 6))}</p>"])
                for _ in range(rng.randint(1, 6)))
        else:
            inner = rng.choice([sentences(rng.randint(1, 3)), f"<p>{sentences(rng.randint(1, 3))}</p>"])
        return f"<{tag}{name}>{inner}</{tag}>"

    def body() -> str:
        blocks = [f"<h1>{MARK}{phrase(2, 12)}</h1>"] if rng.random() < 0.85 else []
        for _ in range(rng.choice([1, 2, 3, 5, 8, 13, 20])):
            kind = rng.random()
            text = MARK + sentences(rng.choice([1, 1, 2, 4, 8]))
            if kind < 0.72:
                blocks.append(f"<p>{text}</p>" if rng.random() < 0.9 else f"<p><b>{text}<br>")
            elif kind < 0.80:
                blocks.append("<ul>" + "".join(f"<li>{MARK}{phrase(2, 14)}</li>" for _ in range(rng.randint(2, 5))) + "</ul>")
            elif kind < 0.88:
                blocks.append(f"<h2>{MARK}{phrase(1, 7)}</h2>")
            elif kind < 0.93:
                blocks.append(f"<blockquote>{text}</blockquote>")
            elif kind < 0.96:
                blocks.append(f"<p>{MARK}{phrase(3, 9)} {link(phrase(1, 5))} {sentences(1)}</p>")
            else:
                blocks.append(part(rng.choice(["ad", "share", "side", "form"])))
        if rng.random() < 0.15:
            blocks.append(part("comment"))
        return "".join(blocks)

    tag, name = rng.choice([("article", ""), ("main", ""), ("article", "main"), ("div", "main"), ("div", "main"), ("section", "main")])
    name = f' {rng.choice(["class", "id"])}="{rng.choice(_CLASSES["main"].split())}"' if name else ""
    before = [part(k) for k in ("notice", "header", "menu", "ad", "side") if rng.random() < 0.6]
    after = [part(k) for k in ("share", "comment", "side", "ad", "form", "notice", "footer") if rng.random() < 0.5]
    rng.shuffle(before)
    return f"<html><head><title>{phrase(2, 6)}</title></head><body>{''.join(before)}<{tag}{name}>{body()}</{tag}>{''.join(after)}</body></html>"
