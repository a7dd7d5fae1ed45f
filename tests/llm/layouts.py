"""Hand-written HTML layout templates, separate from the starter pages. All text is synthetic.

Placeholders: H is the headline, S an article paragraph, C a reader comment or other boilerplate, and M a menu. Any
other article text is enclosed in « and », with ¶ marking the end of a text block.
"""

import re

TEMPLATE_FRAGMENTS = {
    "H": "Flood closes the lower town",
    "S": "The river rose overnight, and by morning the lower town was cut off from the road to the coast and the city.",
    "C": "I have lived here for forty years and never seen anything like it, not even once. It was quite a sight.",
    "M": '<ul><li><a href="/">Home</a><li><a href="/news">News</a><li><a href="/about">About us</a></ul>',
}

# Layouts where a class or id suggests boilerplate even though the element is part of the article.
MISLEADING_LAYOUTS = [
    "<article><h1>{H}</h1><p>{S}</p><section id=discussion><h2>«Discussion¶»</h2><p>{S}</p></section></article>",
    "<nav>{M}</nav><article><h1>{H}</h1><p>{S}</p><h2 id=related-work>«Related work¶»</h2><p>{S}</p></article>",
    "<article><h1>{H}</h1><p>{S}</p><p>«See »<a class=related-link>«the full report»</a>« for more.¶»</p></article>",
    "<nav>{M}</nav><div class='content with-sidebar'><p>{S}</p><p>{S}</p><p>{S}</p></div><footer>© us</footer>",
    "<nav>{M}</nav><div class='content with-sidebar'><h1>{H}</h1><p>{S}</p><p>{S}</p></div><aside>{C}</aside>",
]

LAYOUTS = [
    "<header>{M}</header><main><h1>{H}</h1><p>{S}<p>{S}</main><footer><p>{C}</footer>",
    "<div id=header>{M}</div><div id=content><h1>{H}</h1><p>{S}<p>{S}</div><div id=sidebar><p>{C}</div>",
    "<div id=menu>{M}</div><div id=main><h2>{H}</h2><p>{S}<p>{S}</div><div id=footer>{C}</div>",
    "<article class='post tag-social category-search'><h1>{H}</h1><div class=entry-content><p>{S}<p>{S}</div>"
    "</article>",
    "<body class='single has-sidebar'><div class=site-nav>{M}</div><article><h1>{H}</h1><p>{S}</article>",
    "<article><h1>{H}</h1><p>{S}</p><div class=ad-slot>{C}</div><p>{S}</p><div class=share>{M}</div></article>",
    "<article><h1>{H}</h1><p>{S}</p><section id=comments><h2>Comments</h2><p>{C}<p>{C}</section></article>",
    "<article><h1>{H}</h1><p>{S}</article><ol class=commentlist><li><b>Kim</b><p>{C}<li><b>Lee</b><p>{C}</ol>",
    "<article><h1>{H}</h1><p>{S}</article><div id=discussion><div><b>Kim</b><p>{C}</div>"
    "<div><b>Lee</b><p>{C}</div></div>",
    "<article><h1>{H}</h1><p>{S}</p><div class=related><h3>Read next</h3>{M}</div></article>",
    "<div role=banner>{M}</div><div role=main><h1>{H}</h1><p>{S}<p>{S}</div><div role=contentinfo>{C}</div>",
    "<table><tr><td>{M}<td><h1>{H}</h1><p>{S}<p>{S}<p>{S}<tr><td>© 1999 us</table>",
    "<form id=page><div>{M}</div><div><h1>{H}</h1><p>{S}<p>{S}<p>{S}</div></form>",
    "<article><h1>{H}</h1><p>{S}</p><figure><img><figcaption>«The bridge¶»</figcaption></figure><p>{S}</article>",
    "<article><h1>{H}</h1><p>{S}</p><table><tr><th>«Day¶»<th>«Level¶»<tr><td>«Monday¶»<td>«4 m¶»</table></article>",
    "<article><h1>{H}</h1><blockquote><p>{S}</blockquote><pre>«level = 4¶»</pre><p>{S}</article><nav>{M}</nav>",
    "<main><h1>{H}</h1><p>{S}</p><h2 id=cookies>«Cookies¶»</h2><p>{S}</p><h2 id=search>«Search¶»</h2><p>{S}</main>",
    "<main><h1>{H}</h1><section id=methods><p>{S}</section><section id=social-effects><p>{S}</section></main>",
    "<div class=cookie-notice><p>{C}</p><button>OK</button></div><div class=story><h1>{H}</h1><p>{S}<p>{S}</div>",
    "<dialog><p>{C}</dialog><article><h1>{H}</h1><p>{S}</article><div class=newsletter><p>{C}</p><input></div>",
    "<div class=x1><div class=x2>{M}</div><div class=x3><h1>{H}</h1><p>{S}<p>{S}<p>{S}</div>"
    "<div class=x4>{M}</div></div>",
    "<div class=row><div class=col-8><h1>{H}</h1><p>{S}<p>{S}<p>{S}</div>"
    "<div class=col-4><h3>About</h3><p>{C}</div></div>",
    "<nav class=breadcrumb>{M}</nav><article><header><h1>{H}</h1></header><p>{S}</p><footer>{M}</footer></article>",
    "<article><h1>{H}</h1><p>«Open the »<span class=menu-item>«File»</span>« list.¶»</p><p>{S}</article>",
    "<article><h1>{H}</h1><p>{S}</p><pre>«x = 1 »<span class=comment>«# metres¶»</span></pre></article>",
    "<article><h1>{H}</h1><p>{S}</p><a class=share-button>Share this</a><p>{S}</article>",
    "<div class='page no-ads'><div class=topbar>{M}</div><div class=article-body><p>{S}<p>{S}</div></div>",
    "<aside>{M}<p>{C}</aside><section><h1>{H}</h1><p>{S}</p><ol><li>«Leave early¶»<li>«Take water¶»</ol></section>",
    "<article><h1>{H}</h1><p>{S}</p><p style='display:none'>{C}</p><dl><dt>«Crest¶»<dd>«The peak¶»</dl></article>",
    "<header><h1><a>The Daily</a></h1>{M}</header><div itemprop=articleBody><h2>{H}</h2><p>{S}<p>{S}</div>",
    "<div class='layout sidebar-left'><div class=sidebar>{M}</div><div class=main><h1>{H}</h1><p>{S}<p>{S}</div></div>",
    "<div class=sponsored><h2>Offer</h2><p>{C}<p>{C}</div><article><h1>{H}</h1><p>{S}</article>",
]


def page_and_text(layout: str) -> tuple[str, str]:
    article_parts = (
        TEMPLATE_FRAGMENTS[key] + "¶" if key else text
        for key, text in re.findall(r"\{([HS])\}|«(.*?)»", layout)
    )
    return (
        re.sub("[«»¶]", "", layout).format(**TEMPLATE_FRAGMENTS),
        "".join(article_parts).replace("¶", "\n").strip(),
    )
