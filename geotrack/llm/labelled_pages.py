"""Labelled web pages to train the main-text model on.

The pages are made up: common page layouts filled with random words. An element
marked data-main="1" belongs to the main text, one marked data-main="0" does not.
"""

from __future__ import annotations

import random

_ARTICLE = ['<article data-main="1">{}</article>', '<main data-main="1">{}</main>', '<main><article data-main="1">{}</article></main>',
            '<div class="content" data-main="1">{}</div>', '<div id="main-content" data-main="1">{}</div>',
            '<div class="post"><div class="entry-content" data-main="1">{}</div></div>', '<section class="story body" data-main="1">{}</section>',
            '<div data-main="1">{}</div>', '<table><tr><td data-main="1">{}</td></tr></table>', '<div class="article-text" data-main="1">{}</div>']
_BEFORE = ['<nav><ul>{links}</ul></nav>', '<header><h1>{short}</h1><p>{short}</p></header>', '<div class="menu"><ul>{links}</ul></div>',
           '<div id="header"><a href="/">{short}</a><p>{line}</p></div>', '<div class="breadcrumbs">{inline}</div>',
           '<div class="cookie-notice"><p>{text}</p></div>', '<div class="ad">{text}</div>', '<div class="banner advert"><p>{text}</p></div>',
           '<form action="/search"><label>{short}</label><input name="q"></form>', '<div role="navigation">{inline}</div>',
           '<div class="notice">{text}</div>', '<div role="banner"><h2>{short}</h2></div>']
_AFTER = ['<footer>&copy; {short} &middot; {line}</footer>', '<div id="footer"><p>{line}</p></div>', '<aside><h3>{short}</h3><p>{text}</p></aside>',
          '<div class="sidebar"><h2>{short}</h2><ul>{links}</ul><p>{text}</p></div>',
          '<section id="comments"><h3>{short}</h3><p>{text}</p><p>{text}</p></section>',
          '<div class="comments"><div class="comment"><p>{text}</p></div><div class="comment"><p>{line}</p></div></div>',
          '<div class="related"><h4>{short}</h4><ul>{links}</ul></div>', '<form><p>{line}</p><label>{short}</label></form>',
          '<div class="newsletter subscribe"><p>{text}</p></div>', '<div class="ad">{text}</div>', '<footer><p>{text}</p><ul>{links}</ul></footer>',
          '<ol class="commentlist"><li><p>{text}</p></li><li><p>{text}</p></li></ol>', '<div class="share social">{inline}</div>']
_INSIDE = ['<div class="ad" data-main="0">{text}</div>', '<div class="share" data-main="0">{inline}</div>', '<aside data-main="0"><p>{text}</p></aside>',
           '<div class="advertisement" data-main="0"><p>{line}</p></div>', '<form data-main="0"><p>{line}</p></form>', '<nav data-main="0">{inline}</nav>',
           '<div class="comments" data-main="0"><p>{text}</p></div>', '<footer data-main="0">{line}</footer>',
           '<section class="comments" data-main="0"><p>{text}</p></section>', '<div class="notice" data-main="0">{text}</div>']
_MAIN = ['<p>{text}</p>'] * 8 + ['<p>{line}</p>', '<p>{short}</p>', '<p>{short}.</p>', '<h2>{short}</h2>', '<h3>{line}</h3>', '<p><b>{text}<br>',
                                 '<blockquote><p>{text}</p></blockquote>', '<ul><li>{line}</li><li>{text}</li></ul>', '<pre>{text}</pre>',
                                 '<div>{text}</div>', '<p>{text} <a href="/x">{short}</a> {line}</p>', '<table><tr><td>{short}</td><td>{line}</td></tr></table>',
                                 '<figure><figcaption>{line}</figcaption></figure>', '<p>{marked}</p>']


def labelled_pages(count: int = 400, seed: int = 1) -> list[str]:
    """``count`` pages; the same seed gives the same pages."""
    rng = random.Random(seed)

    def words(low: int, high: int, mark: str = "") -> str:
        made = ["".join(rng.choices("aeinorstlduhcm", k=rng.randint(2, 10))) + mark for _ in range(rng.randint(low, high))]
        return " ".join(made).capitalize()

    def fill(part: str) -> str:
        sentences = " ".join(words(2, 18) + "." for _ in range(rng.randint(1, 7)))
        return part.format(
            short=words(1, 4), line=words(4, 14) + rng.choice([".", "", "!"]), text=sentences, marked=words(5, 60, rng.choice(["!!", "***", " |"])),
            links="".join(f'<li><a href="/{i}">{words(1, 3)}</a></li>' for i in range(rng.randint(2, 8))),
            inline=" ".join(f'<a href="/{i}">{words(1, 2)}</a>' for i in range(rng.randint(2, 6))))

    pages = []
    for _ in range(count):
        body = [fill(rng.choice(['<h1>{short}</h1>', '<h1>{line}</h1>', '<header><h1>{line}</h1></header>', '']))]
        body += [fill(rng.choice(_MAIN)) for _ in range(rng.choice([1, 1, 2, 4, 8, 16]))]
        for _ in range(rng.choice([0, 0, 1, 2])):
            body.insert(rng.randint(1, len(body)), fill(rng.choice(_INSIDE)))
        parts = [fill(p) for p in rng.sample(_BEFORE, rng.randint(0, 4))] + [rng.choice(_ARTICLE).format("".join(body))]
        parts += [fill(p) for p in rng.sample(_AFTER, rng.randint(0, 4))]
        pages.append(f'<html><head><title>{words(2, 6)}</title></head><body data-main="0">{"".join(parts)}</body></html>')
    return pages
