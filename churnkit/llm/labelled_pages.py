"""Labelled web pages from which main text extraction learns.

The pages are made up.  Each combines a layout with parts that are content or
not, as common publishing systems mark them up; ``data-content`` holds the
label of an element and all inside it.
"""

from __future__ import annotations

import random
import re

_CONTENT = [
    "<h1>Title of the story</h1>", "<h2>A heading</h2>", "<h3>Part two</h3>", "<p>Short.</p>", "<p>One more sentence of the story, with <a href='/x'>a link</a> in it.</p>",
    "<p><b>Bold start</b> and then the rest of a long paragraph that goes on.</p>", "<p><em>Note</em> and <strong>more</strong> <span>words</span> <i>here</i>.</p>",
    "<ul><li>First point</li><li>Second <a href='/y'>point</a></li></ul>", "<ol><li>Step one</li><li>Step two</li></ol>", "<blockquote><p>Quoted words.</p></blockquote>",
    "<pre><code>x = 1</code></pre>", "<table><thead><tr><th>Year</th></tr></thead><tbody><tr><td>1999</td></tr></tbody></table>",
    "<figure><img src='a.png'><figcaption>What the picture shows</figcaption></figure>", "<div><p>Text in a plain box.</p></div>", "<section><h2>Section</h2><p>Its text.</p></section>",
    "<dl><dt>Term</dt><dd>Meaning</dd></dl>", "<div>Text that stands in a box itself.</div>", "<header><h1>Title in a heading box</h1></header>", "<p>Code <code>f(x)</code> and <sub>low</sub> text.</p>",
]
_BODIES = [
    "article", "main", "article class='post'", "div class='content'", "div id='content'", "div class='entry-content'", "div class='article-body'", "div class='post-content'",
    "div id='main' role='main'", "section class='story'", "div class='text'", "main id='main-content'", "article class='hentry'", "div class='post'",
]
_OTHER = [
    "<nav><ul><li><a href='/a'>Home</a></li><li><a href='/b'>News</a></li></ul></nav>", "<div class='menu'><a href='/a'>Start</a> <a href='/b'>More</a></div>",
    "<ul class='nav navbar menu'><li><a href='/a'>One</a></li></ul>", "<header><a href='/'>Site</a><p>A daily paper</p></header>", "<div id='header' class='site-header'><h1>Site name</h1></div>",
    "<footer><p>All rights reserved</p><a href='/imprint'>Imprint</a></footer>", "<div class='footer site-footer'><p>Contact</p></div>", "<div id='footer'>Made with care</div>",
    "<aside><h2>Popular</h2><ul><li><a href='/p'>Story</a></li></ul></aside>", "<div class='sidebar'><h3>Recent</h3><p>Some text.</p></div>", "<div id='sidebar' class='widget'><p>About us</p></div>",
    "<div class='ad'>Buy this now.</div>", "<div class='ads advert advertisement'><p>Great offer</p></div>", "<div class='sponsored promo banner'><a href='/s'>Offer</a></div>", "<ins class='adsbygoogle'>Offer</ins>", "<span class='ad'>Offer</span>",
    "<div class='cookie-notice'><p>We use cookies.</p><button>Fine</button></div>", "<div class='notice'>Please note our terms.</div>", "<div class='cookies consent gdpr'><p>Your privacy</p></div>", "<div class='alert message warning'>Out of date browser</div>", "<p class='notice'>Terms have changed.</p>", "<div role='alert'>We changed our rules</div>",
    "<form><label>Name</label><input name='n'><button>Send</button></form>", "<form class='search'><label>Search</label></form>", "<div class='newsletter subscribe signup'><p>Get our letter</p><form><label>Mail</label></form></div>",
    "<section class='comments'><h2>Comments</h2><article class='comment'><p>I think so too.</p></article></section>", "<div id='comments'><div class='comment'><p>Nice text!</p></div></div>",
    "<ol class='comment-list'><li class='comment'><p>No, it is not.</p></li></ol>", "<div class='comment reply'><blockquote>He said</blockquote><p>Right.</p></div>", "<section id='comments'><h3>Readers</h3><p>Well said</p></section>", "<ul class='comments'><li>First!</li></ul>", "<div class='discussion responses'><p>Thanks</p></div>",
    "<div class='related'><h3>Read on</h3><a href='/r'>Other story</a></div>", "<div class='share social'><a href='/t'>Share</a></div>", "<div class='breadcrumb breadcrumbs'><a href='/'>Home</a></div>", "<div class='pagination pager'><a href='/2'>Next</a></div>",
    "<div role='navigation'><a href='/'>Top</a></div>", "<div role='complementary'><p>See also</p></div>", "<div role='banner'>Site</div>", "<div role='contentinfo'>Imprint</div>", "<button>Press</button>", "<div class='popup modal overlay'><p>Stay with us</p></div>",
]

#: Boxes whose names say nothing about what is in them.
_BOXES = ["div", "div class='{}'", "div id='{}'", "div class='row {}'", "div class='container'", "section class='{}'", "center"]
_SENTENCES = [
    "It rained all day in the north, and the river rose by a metre.", "People moved their cars to higher ground.", "Nobody had expected so many guests!", "What happens next is not yet clear.",
    "The council will decide on the plan in spring, after two more hearings.", "She had worked there for eleven years when the mill closed.", "Prices fell again.", "The old bridge stays open, he said.",
]

_ITEM = re.compile("<li.*?</li>")
_TEXT = re.compile("((?:<p|<div|<span|<footer)(?: [^>]*)?>)[^<]+<")


def _marked(html: str, label: int, times: int) -> str:
    """The part with its label; its list items stand ``times`` times."""
    html = _ITEM.sub(lambda m: m[0] * times, html)
    name, rest = html[1:].split(">", 1)
    return f"<{name} data-content='{label}'>{rest}"


def labelled_pages(n: int = 240) -> list[str]:
    """``n`` pages, the same in every run."""
    draw = random.Random(7)
    pages = []
    for i in range(n):
        inside = [_marked(p, 1, draw.randint(1, 4)) for p in draw.choices(_CONTENT, k=draw.randint(1, 9))]
        for extra in draw.sample(_OTHER, draw.choice([0, 0, 1, 2])):
            inside.insert(draw.randint(0, len(inside)), _marked(extra, 0, draw.randint(1, 8)))
        start = _BODIES[i % len(_BODIES)]
        body = f"<{start} data-content='1'>{''.join(inside)}</{start.split()[0]}>"
        around = [_marked(p, 0, draw.randint(1, 8)) for p in draw.sample(_OTHER, draw.randint(1, 6))]
        cut = draw.randint(0, len(around))
        box = draw.choice(["{}", "<div>{}</div>", "<div class='wrapper container'>{}</div>", "<div id='page'><div class='row'>{}</div></div>"])
        pages.append(f"<html><body data-content='0'>{box.format(''.join([*around[:cut], body, *around[cut:]]))}</body></html>")
    return pages


def unnamed_pages(n: int = 500) -> list[str]:
    """``n`` pages on which no tag or name, only the text itself, tells where the article is."""
    draw = random.Random(8)

    def box(html: str, label: str = "") -> str:
        start = draw.choice(_BOXES).format("".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=6)))
        return f"<{start}{label}>{html}</{start.split()[0]}>"

    pages = []
    for _ in range(n):
        story = [draw.choice(["<h1>Rain again</h1>", "<h2>A quiet year</h2>"])]
        story += [f"<p>{' '.join(draw.choices(_SENTENCES, k=draw.choice([1, 1, 2, 3, 6])))}</p>" for _ in range(draw.randint(1, 6))]
        html = "".join(_marked(p, 1, 1) for p in [*story, *draw.choices(_CONTENT, k=draw.randint(0, 2))])
        for _ in range(draw.choice([0, 0, 1, 2, 3])):
            html = box(html)
        # Half of what surrounds it has as much to say as the article.
        around = [_TEXT.sub(lambda m: f"{m[1]}{' '.join(draw.choices(_SENTENCES, k=draw.randint(1, 4)))}<", p) if draw.random() < 0.5 else p
                  for p in draw.sample(_OTHER, draw.randint(0, 4))]
        around = [_marked(p, 0, draw.randint(1, 8)) for p in around]
        links = "".join(f"<li><a href='/{k}'>{draw.choice(['Story', 'More news', 'Sport and games', 'The week'])}</a></li>" for k in range(draw.randint(2, 9)))
        around += [box(f"<ul>{links}</ul>", " data-content='0'")] * draw.randint(0, 1)
        cut = draw.randint(0, len(around))
        pages.append(f"<html><body data-content='0'>{''.join([*around[:cut], html, *around[cut:]])}</body></html>")
    return pages
