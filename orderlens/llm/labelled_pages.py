"""Pages on which every element is labelled, for training the main-text extractor.

The pages and their texts are made up.  ``keep`` marks an element whose text, with that of
everything inside, belongs to the article; ``drop`` marks a part inside that does not.
Unmarked elements outside of ``keep`` do not belong.  S, M and L stand for a short, a
medium and a long run of prose, and T for words without sentences.
"""

SHORT = "So it was."
MEDIUM = "The mill stood by the river, and few people passed it in winter."
LONG = (
    "When the harvest was in, the miller opened the upper floor to visitors, who came from both valleys, "
    "and he told them how his father had moved the wheel. Nobody wrote it down at first. Later, a teacher "
    "from the village asked for the old accounts, compared them with the letters, and published a short book."
)
TABLE = "oats | 12 | barley | 7 | rye | 31 | wheat | 4 | flax"
LINKS = "".join(f'<li><a href="/{word}">{word}</a></li>' for word in ("home", "news", "sport", "contact"))

_TEMPLATES = [
    "<body><nav><ul>LINKS</ul></nav><div class='ad'>M</div><article keep><h1>M</h1><p>L</p><p>S</p><p>M</p></article><footer>M</footer></body>",
    "<body><nav><ul>LINKS</ul></nav><div class='ad'>S</div><article keep><h1>S</h1><p>S</p></article><footer>S</footer></body>",
    "<body><header class='site-header'><div class='logo'>S</div><ul class='menu'>LINKS</ul></header><main><article keep><header><h1>M</h1></header>"
    "<p>L</p><h2>S</h2><p>L</p><ul><li>M</li><li>M</li></ul></article><aside class='sidebar'><h3>S</h3><ul>LINKS</ul></aside></main>"
    "<section id='comments'><h3>S</h3><div class='comment'><p>M</p></div><div class='comment'><p>L</p></div></section><footer><p>M</p></footer></body>",
    "<body><div id='header'><h1>S</h1></div><div id='nav'>LINKS</div><div id='content' keep><h2>M</h2><p>L</p><p>L</p><blockquote><p>M</p></blockquote><p>S</p></div>"
    "<div id='sidebar'><p>M</p><ul>LINKS</ul></div><div id='footer'><p>M</p></div></body>",
    "<body><div class='cookie-notice'><p>M</p><button>S</button></div><div class='wrapper'><div class='post' keep><h1>M</h1><div class='post-body'><p>M</p><p>L</p>"
    "<div class='share-buttons' drop>LINKS</div><p>L</p></div></div><div class='related'><h3>S</h3><ul>LINKS</ul></div></div></body>",
    "<body><main keep><h1>S</h1><p>M</p><p>M</p><table><tr><th>S</th><td>S</td></tr><tr><td>M</td><td>S</td></tr></table><p>L</p></main>"
    "<form class='newsletter'><label>M</label><input><button>S</button></form><div class='copyright'>M</div></body>",
    "<body><div class='banner'><p>M</p></div><div class='entry-content' keep><p>L</p><div class='advert' drop><p>M</p></div><p>L</p><pre>M</pre><p>S</p></div>"
    "<div class='comments-area'><ol><li><p>L</p></li><li><p>M</p></li></ol><form><p>M</p><textarea></textarea></form></div></body>",
    "<body><div><div><p keep>L</p><p keep>L</p><p keep>M</p></div></div><div><ul>LINKS</ul></div></body>",
    "<body><header><nav>LINKS</nav></header><section class='article-body' keep><h1>M</h1><p>L</p><figure><figcaption>M</figcaption></figure><p>M</p></section>"
    "<aside><p>M</p><p>L</p></aside><div role='alert' class='notice'><p>M</p></div><footer><ul>LINKS</ul><p>M</p></footer></body>",
    "<body><div class='popup modal'><p>M</p><form><p>M</p></form></div><article keep><p>L</p><aside class='promo' drop><p>M</p></aside><p>S</p><ol><li>S</li><li>M</li></ol></article>"
    "<div class='comments'><article class='comment'><p>L</p></article><article class='comment'><p>M</p></article></div></body>",
    "<body><div class='breadcrumbs'>LINKS</div><div class='story' keep><h1>S</h1><div><div><p>L</p></div><div><p>M</p></div></div></div><div class='widget'><p>L</p></div>"
    "<div class='sponsored'><p>L</p></div><div class='subscribe'><p>M</p></div></body>",
    "<body><nav><ul>LINKS</ul></nav><div class='ad'>M</div><article keep><h1>T</h1><p>T</p></article><footer>M</footer></body>",
    "<body><nav><ul>LINKS</ul></nav><article keep><h1>M</h1><p>M</p></article><footer>M</footer></body>",
    "<body><nav><ul>LINKS</ul></nav><div class='ads'>T</div><article keep><h1>S</h1><p>T</p><p>S</p><p>T</p></article><footer>T</footer></body>",
    "<body><header><h1>S</h1></header><main keep><h1>S</h1><p>S</p><p>M</p></main><aside><p>M</p></aside><footer>S</footer></body>",
    "<body><header><h1>M</h1><p>M</p></header><div class='text' keep><h1>S</h1><p>T</p><div>M</div></div><aside><h2>S</h2><p>L</p></aside><div class='comments'><p>M</p></div></body>",
    "<body><div class='menu'>LINKS</div><div class='main'><div class='text' keep>L</div></div><div class='user-comments'><p>M</p><p>S</p></div></body>",
    "<body keep>M</body>",
    "<body keep>L</body>",
    "<body><p keep>M</p></body>",
    "<body><h1 keep>S</h1><p keep>M</p><p keep>L</p></body>",
    "<body><article keep><h1>M</h1><section><h2>S</h2><p>S</p><p>M</p></section><section><h2>S</h2><p>L</p></section><footer drop><p>M</p></footer></article>"
    "<div class='responses'><div class='reply'><p>M</p></div></div><div class='legal'><p>L</p></div></body>",
    "<body><nav><ul>LINKS</ul></nav><article keep><h1>S</h1><p>L</p><section class='comments' drop><h3>S</h3><div class='comment'><p>M</p></div></section></article></body>",
    "<body><article keep><h1>M</h1><p>L</p><p>M</p><div id='comments' drop><h2>T</h2><div class='reply'><p>L</p></div></div></article><footer>S</footer></body>",
    "<body><article keep><h1>S</h1><nav drop>T</nav><p>L</p><div class='ad' drop>M</div><p>S</p></article><footer>M</footer></body>",
    "<body><main keep><nav drop><ul>LINKS</ul></nav><h1>M</h1><p>M</p><div class='ads' drop>S</div><p>L</p><aside class='related' drop><p>M</p></aside></main></body>",
    "<body><article keep><h1>S</h1><div class='banner' drop><p>S</p></div><p>M</p><form drop><p>M</p></form><p>L</p><div class='newsletter' drop>M</div></article></body>",
    "<body><nav>LINKS</nav><article keep><h1>S</h1><p>L</p><p><a href='/x'>M</a></p><p><a href='/y'>S</a></p><p>M</p></article><footer><a href='/z'>S</a></footer></body>",
    "<body><main keep><h1><a href='/x'>M</a></h1><p><a href='/y'>T</a></p><p>L</p><ul><li><a href='/z'>M</a></li><li>M</li></ul></main><div class='menu'>LINKS</div></body>",
    "<body><div keep>M</div><div keep>M</div></body>",
    "<body><div keep><p>M</p></div><div keep><p>M</p></div></body>",
    "<body><div keep><p>M</p><p>L</p></div><div keep><p>L</p></div><div>LINKS</div></body>",
]


def labelled_pages() -> list[str]:
    """The training pages as HTML."""
    pages = []
    for page in _TEMPLATES:
        for mark, text in ((">LINKS<", f">{LINKS}<"), (">T<", f">{TABLE}<"), (">L<", f">{LONG}<"), (">M<", f">{MEDIUM}<"), (">S<", f">{SHORT}<")):
            page = page.replace(mark, text)
        pages.append(page)
    return pages
