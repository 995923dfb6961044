"""Labelled web pages from which the article extractor learns.

The pages are made up by a rule: common layouts of articles, with the parts that
surround them, filled with random words. ``data-main="1"`` marks an element of
the article and ``data-main="0"`` one that isn't; children inherit the mark.
"""

from __future__ import annotations

from random import Random

#: %s stands for a few words, %p for a paragraph and %l for a list of links.
AROUND = [
    '<header><a href="/">%s</a></header>', '<header class="site-header"><h1>%s</h1><p>%s</p></header>', '<div id="header"><h2>%s</h2></div>', '<div class="masthead top-bar">%s</div>',
    "<nav>%l</nav>", '<nav class="main-nav" role="navigation">%l</nav>', '<div class="menu">%l</div>', '<ul class="navbar menu">%l</ul>', '<div class="breadcrumb">%l</div>', '<div id="nav">%l</div>',
    "<footer>%s</footer>", "<footer><p>%s</p>%l</footer>", '<div id="footer"><p>%s</p></div>', '<div class="copyright">%s</div>', '<footer class="site-footer" role="contentinfo">%p</footer>',
    "<aside><h3>%s</h3>%l</aside>", "<aside>%p</aside>", '<div class="sidebar"><h3>%s</h3><p>%p</p></div>', '<div id="sidebar" role="complementary">%l<p>%s</p></div>', '<div class="widget">%s</div>',
    '<div class="related-posts"><h4>%s</h4>%l</div>', '<section class="recommended"><h3>%s</h3>%l</section>', '<div class="tags">%l</div>',
    '<div class="ad">%s</div>', '<div class="ads banner">%s</div>', '<div class="advert advertisement"><p>%p</p></div>', '<section class="sponsored promo"><p>%s</p></section>', '<div id="ad-top">%p</div>',
    '<div class="cookie-notice"><p>%s</p></div>', '<div class="notice alert">%s</div>', '<div id="cookie-banner" role="alert">%p</div>', '<div class="consent popup modal"><p>%p</p></div>', '<section class="notice"><p>%s</p></section>', '<div class="message warning">%s</div>',
    '<form action="/search"><label>%s</label><input type="text"></form>', '<form class="newsletter subscribe"><p>%s</p><button>%s</button></form>', '<div class="login signup"><form><p>%s</p></form></div>',
    '<section id="comments"><h3>%s</h3><article class="comment"><p>%p</p></article><article class="comment"><p>%s</p></article></section>',
    '<div class="comments"><div class="comment-body"><p>%p</p></div><div class="comment-content"><p>%p</p></div></div>', '<ol class="comment-list"><li class="comment"><p>%p</p></li><li class="comment reply"><div>%s</div></li></ol>',
    '<section class="comments"><h2>%s</h2><p>%p</p><p>%p</p></section>', '<div class="user-comments responses"><blockquote>%p</blockquote><p>%s</p></div>', '<div id="disqus-thread" class="discussion"><p>%p</p></div>',
    '<div class="share social">%l</div>', '<div class="pagination">%l</div>', '<div class="toolbar">%s</div>',
]
INSIDE = ["<p>%p</p>"] * 8 + [
    "<p>%p<br>%p</p>", "<h2>%s</h2><p>%p</p>", "<h3>%s</h3><p>%p</p>", "<ul><li>%s</li><li>%p</li></ul>", "<ol><li>%p</li><li>%s</li></ol>", "<blockquote><p>%p</p></blockquote>", "<blockquote>%p</blockquote>",
    "<table><tr><th>%s</th><td>%s</td></tr></table>", "<pre>%p</pre>", "<div>%p</div>", "<div><p>%s</p></div>", "<section><h2>%s</h2><p>%p</p></section>", "<figure><figcaption>%s</figcaption></figure>", "<p>%s</p>", "<dl><dt>%s</dt><dd>%p</dd></dl>",
    '<p>%s <a href="/x">%s</a> %p</p>',
]
ARTICLES = [
    '<article data-main="1">%t%b</article>', '<article data-main="1"><header><h1>%s</h1></header>%b</article>', '<main data-main="1">%t%b</main>', '<main><article data-main="1">%t%b</article>%a</main>',
    '<main role="main"><div class="content" data-main="1">%t%b</div></main>', '<div id="content" data-main="1">%t%b</div>', '<div class="post"><div class="post-content" data-main="1">%t%b</div></div>', '<div class="entry-content" data-main="1">%t%b</div>',
    '<article class="post"><div class="article-body" data-main="1">%t%b</div>%a</article>', '<div class="story article" data-main="1">%t%b</div>', '<article class="article" data-main="1">%t%b%a%b</article>', '<div data-main="1">%t%b%b</div>', '<section class="content text" data-main="1">%t%b</section>',
    '<div id="main" class="main-content" data-main="1">%t%b</div>',
]
WORDS = "time year people way day thing world life hand part child eye woman place work week case point company number group problem fact water town river light month paper story field winter market garden letter".split()


def example_pages(count: int = 600, seed: int = 2) -> list[str]:
    """Labelled pages, always the same ones."""
    random = Random(seed)

    def words(least: int, most: int) -> str:
        return " ".join(random.choices(WORDS, k=random.randint(least, most))).capitalize() + random.choice(["", ".", "."])

    def fill(layout: str) -> str:
        out = []
        for i, piece in enumerate(layout.split("%")):
            made = {
                "s": lambda: words(1, 9), "p": lambda: words(10, 90), "l": lambda: "<ul>" + "".join(f'<li><a href="/{k}">{words(1, 4)}</a></li>' for k in range(random.randint(2, 7))) + "</ul>",
                "t": lambda: f"<h1>{words(3, 9)}</h1>", "b": lambda: "".join(fill(random.choice(INSIDE)) for _ in range(random.randint(1, 8))), "a": around,
            }
            out.append(made[piece[0]]() + piece[1:] if i else piece)
        return "".join(out)

    def around() -> str:
        return fill(random.choice(AROUND)).replace(">", ' data-main="0">', 1)

    pages = []
    for _ in range(count):
        before, after = ("".join(around() for _ in range(random.randint(1, 5))) for _ in range(2))
        body = before + fill(random.choice(ARTICLES)) + after
        pages.append(f"<html><body>{f'<div class="wrapper">{body}</div>' if random.random() < 0.4 else body}</body></html>")
    return pages
