"""Labelled pages in common layouts, from which the default content model is learned.

The pages are composed by a fixed random seed: main content in one of several usual wrappings,
surrounded by menus, notices, adverts, comments and the like. The attribute ``LABEL`` says
which elements are main content. Their words are random letters, so nothing is learned from them.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

LABEL = "data-main"

# Wrappings of the main content, from the outside in.
CONTENT = """
article | main article | div.content | div#content article | main | main div.post | div.post-content | div.entry-content
div.article-body | section.article | div#main div.story-body | div#main-content | div.page-content article.post
article div.body | div.text | div.container main | div.wrapper div.article | section.content div.entry | div#article
""".replace("\n", "|")
# Surroundings, by how their text is made up.
LINKED = """
nav | header nav | div.menu | ul.nav | div#navigation | div.navbar | nav.breadcrumb | div.breadcrumbs | div.sidebar | aside.sidebar
div.related | aside.related-posts | section.recommended | div.tags | div.share | ul.social | div.social-share | div.pagination
nav.pager | div#sidebar | footer ul | footer nav | div.footer-links | div.widget | aside div.widget | div.toc | div.links
""".replace("\n", "|")
SENTENCES = """
div.ad | div.ads | div.advert | div.advertisement | div#banner | div.banner | aside.promo | div.promotion | div.sponsored | section.sponsor
aside | aside.sidebar | div.sidebar | header | div#header | div.site-header | div.masthead | footer | div#footer | div.site-footer | div.footer
div.copyright | div.notice | div.cookie-notice | div#cookie-banner | div.cookie-consent | div.gdpr | div.privacy | div.alert | div.popup | div.modal
div.overlay | form | form.search | form.newsletter | div.newsletter | div.subscribe | div.signup | form.login | form.contact | div.disclaimer
dialog | div.author-bio | div.paywall
""".replace("\n", "|")
COMMENTS = """
div.comments | section#comments | div#comments div.comment | ol.comment-list | section.comments article.comment | div.comment
div#disqus | section.responses | div.replies div.reply | div.discussion | ul.comments | section.reader-comments | div.user-comments
""".replace("\n", "|")


def _choices(text: str) -> list[str]:
    return [x.strip() for x in text.split("|") if x.strip()]


def _wrapped(path: str, inside: str, label: str) -> str:
    for i, step in enumerate(reversed(path.split())):
        tag, mark, name = step.partition("." if "." in step else "#")
        attribute = f' {"class" if mark == "." else "id"}="{name}"' if mark else ""
        inside = f'<{tag}{attribute} {LABEL}="{label if i == 0 or label == "no" else "yes"}">{inside}</{tag}>'
    return inside


def labelled_pages(n: int = 1500, seed: int = 1) -> Iterator[str]:
    rng = random.Random(seed)
    content, linked, sentences, comments = map(_choices, (CONTENT, LINKED, SENTENCES, COMMENTS))

    def words(low: int, high: int) -> str:
        return " ".join("".join(rng.choices("aeinorst", k=rng.randint(2, 9))) for _ in range(rng.randint(low, high)))

    def body() -> str:
        out = [f"<h1>{words(1, 12)}</h1>"] if rng.random() < 0.8 else []
        for _ in range(rng.randint(1, 9)):
            kind = rng.random()
            if kind < 0.7:
                link = f' <a href="/">{words(1, 4)}</a> ' if rng.random() < 0.2 else " "
                out.append(f"<p>{words(1, 90)}{link}{words(1, 30)}.</p>")
            elif kind < 0.78:
                out.append(f"<h{rng.randint(2, 4)}>{words(1, 8)}</h2>")
            elif kind < 0.84:
                out.append("<ul>" + "".join(f"<li>{words(1, 20)}</li>" for _ in range(rng.randint(1, 6))) + "</ul>")
            elif kind < 0.88:
                out.append(f"<blockquote><p>{words(4, 40)}</p></blockquote>")
            elif kind < 0.92:
                out.append(f"<table><tr><th>{words(1, 2)}</th><td>{words(1, 3)}</td></tr></table>")
            elif kind < 0.95:
                out.append(f"<pre>{words(3, 30)}</pre>")
            elif kind < 0.97:
                out.append(f"<figure><figcaption>{words(3, 15)}</figcaption></figure>")
            else:
                out.append(f"<div>{words(2, 60)}</div>")
        return "".join(out)

    def around() -> str:
        kind = rng.random()
        if kind < 0.45:
            items = [f'<a href="/">{words(1, 4)}</a>' for _ in range(rng.randint(1, 8))]
            listed = "<ul>" + "".join(f"<li>{x}</li>" for x in items) + "</ul>" if rng.random() < 0.6 else " ".join(items)
            return _wrapped(rng.choice(linked), listed, "no")
        if kind < 0.85:
            text = words(1, 30)
            return _wrapped(rng.choice(sentences), f"<p>{text}</p>" if rng.random() < 0.4 else text, "no")
        return _wrapped(rng.choice(comments), "".join(f"<p>{words(1, 60)}</p>" for _ in range(rng.randint(1, 4))), "no")

    for _ in range(n):
        main = body()
        if rng.random() < 0.35:  # something foreign inside the content
            main += around()
        bare = rng.random() < 0.1  # content without any wrapping
        middle = "".join(f'<p {LABEL}="yes">{words(3, 90)}.</p>' for _ in range(rng.randint(1, 8))) if bare else _wrapped(rng.choice(content), main, "yes")
        parts = [around() for _ in range(rng.randint(0, 4))] + [middle]
        parts += [around() for _ in range(rng.randint(0, 4))]
        inside = "".join(parts)
        yield f'<body {LABEL}="no">{_wrapped("div", inside, "no") if rng.random() < 0.3 else inside}</body>'
