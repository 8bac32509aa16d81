"""Made-up pages whose main text is known, to learn from.

Each page has a main text of random words and, around it, random parts such as menus, notices, adverts
and reader comments, in the markup that sites commonly use for them. The attribute `data-main` marks the
elements of the main text; no feature reads it.
"""

from __future__ import annotations

import random

_LETTERS = "etaoinshrdlu"


def _words(draw: random.Random, low: int, high: int) -> str:
    count = draw.randint(low, high)
    words = ["".join(draw.choices(_LETTERS, k=draw.randint(2, 9))) for _ in range(count)]
    text = " ".join(w + draw.choice(",.") if draw.random() < 0.12 else w for w in words)
    return text.capitalize() + "."


def _links(draw: random.Random) -> str:
    items = [f'<li><a href="#">{_words(draw, 1, 3)}</a></li>' for _ in range(draw.randint(2, 9))]
    return f"<ul>{''.join(items)}</ul>"


def _named(draw: random.Random, tag: str | None, names: str, inner: str, always: bool = False) -> str:
    """The part in its own element, or in a plain one with a telling name."""
    name = draw.choice(names.split())
    if tag and draw.random() < 0.5:
        return f'<{tag} class="{name}">{inner}</{tag}>' if always or draw.random() < 0.4 else f"<{tag}>{inner}</{tag}>"
    return f'<div {draw.choice(["class", "id"])}="{name}">{inner}</div>'


def _around(draw: random.Random, kind: str) -> str:
    paragraphs = lambda low, high: "".join(f"<p>{_words(draw, 4, 60)}</p>" for _ in range(draw.randint(low, high)))
    if kind == "menu":
        return _named(draw, "nav", "nav menu navbar main-menu breadcrumbs", _links(draw))
    if kind == "header":
        return _named(draw, "header", "header site-header masthead top-banner", _words(draw, 1, 8) + _links(draw))
    if kind == "footer":
        return _named(draw, "footer", "footer site-footer page-footer copyright", "&copy; " + _words(draw, 3, 30))
    if kind == "sidebar":
        return _named(draw, "aside", "sidebar widget related recommended", paragraphs(0, 3) + _links(draw))
    if kind == "advert":
        inner = _words(draw, 3, 60)
        return _named(draw, None, "ad ads advert sponsored promo banner-ad", inner if draw.random() < 0.6 else f"<p>{inner}</p>")
    if kind == "notice":
        return _named(draw, "dialog", "cookie cookie-notice consent newsletter gdpr-banner", paragraphs(1, 2) + "<button>Ok</button>")
    if kind == "form":
        return f'<form><label>{_words(draw, 1, 4)}</label><input name="q"><button>{_words(draw, 1, 2)}</button></form>'
    comments = "".join(f'<div class="comment">{paragraphs(1, 2)}</div>' for _ in range(draw.randint(1, 8)))
    return _named(draw, None, "comments comment-list replies", f"<h3>{_words(draw, 1, 3)}</h3>{comments}")


def example_page(seed: int) -> str:
    draw = random.Random(seed)
    blocks = [f"<h1 data-main>{_words(draw, 2, 12)}</h1>"] if draw.random() < 0.8 else []
    for _ in range(draw.choice([1, 1, 2, 3, 5, 8, 14])):
        tag = draw.choices(["p", "h2", "blockquote", "ul", "div"], [12, 1, 1, 1, 1])[0]
        inner = _words(draw, 1, draw.choice([6, 40, 200]))
        if draw.random() < 0.2:
            inner = f'<a href="#">{_words(draw, 1, 4)}</a> {inner}'
        blocks.append(f"<{tag} data-main>{f'<li data-main>{inner}</li>' if tag == 'ul' else inner}</{tag}>")
    inside = [_around(draw, draw.choice(["advert", "form", "comments", "sidebar"])) for _ in range(draw.choice([0, 0, 0, 1, 2]))]
    for part in inside:
        blocks.insert(draw.randint(len(blocks) // 2, len(blocks)), part)
    opening = draw.choice([
        "article data-main", "article data-main", "main data-main", 'div data-main class="content"',
        'div data-main class="post-body"', 'div data-main id="main"', "div data-main", "section data-main",
    ])
    main = f"<{opening}>{''.join(blocks)}</{opening.split()[0]}>"
    if draw.random() < 0.3:
        main = f"<div data-main>{main}</div>"
    before = [_around(draw, k) for k in ("header", "menu", "notice", "advert") if draw.random() < 0.5]
    after = [_around(draw, k) for k in ("sidebar", "comments", "form", "advert", "notice", "footer") if draw.random() < 0.45]
    draw.shuffle(before)
    return f"<html><head><title>{_words(draw, 2, 6)}</title></head><body>{''.join(before)}{main}{''.join(after)}</body></html>"
