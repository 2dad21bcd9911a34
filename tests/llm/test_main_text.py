"""Main text of made-up pages."""

from __future__ import annotations

import random

import numpy as np

from gamelake.llm.main_text import decode, extract_main_text
from gamelake.llm.dom import Page

WORDS = "harbour boat sails evening wind quiet water morning stone bridge river light".split()


def made_up_page(draw):
    said = lambda n: " ".join(draw.choices(WORDS, k=n))
    blocks = [said(5), *(said(draw.randint(8, 60)) for _ in range(draw.randint(1, 6)))]
    article = f"<h1>{blocks[0]}</h1>" + "".join(f"<p>{b.replace(' ', ' &#32;<b>', 1)}</b><br>" for b in blocks[1:])
    html = (
        f"<html><head><title>{said(4)}</title><script>var a='<p>';</script></head><body><nav><ul><li><a href='/'>{said(1)}</a>"
        f"<li><a href='/'>{said(1)}</a></ul></nav><div class=ad>{said(9)}</div><article>{article}</article>"
        f"<footer>&copy; {said(6)}</footer></body></html>"
    )
    return html, "\n\n".join(blocks)


def test_articles_come_out_whole(spark):
    draw = random.Random(9)
    pages = [made_up_page(draw) for _ in range(60)]
    noisy = pages[0][0].replace("</article>", "<section id='comments'><p>I say so too</p></section></article>")
    rows = [(i, h, "kept", "old") for i, (h, _) in enumerate([*pages, (noisy, ""), (None, ""), ("", ""), ("<", ""), ("<nav>a</nav>", "")])]
    docs = spark.createDataFrame(rows, "page_id long, html string, features string, text string")
    found = extract_main_text(docs).orderBy("page_id").collect()
    assert [r.text for r in found[:60]] == [text for _, text in pages]
    assert found[60].text == pages[0][1]
    assert [found[61].text, found[62].text, found[64].text] == ["", "", ""]
    assert found[0].features == "kept"
    assert extract_main_text(docs.limit(0)).collect() == []


def test_articles_without_marks_come_out(spark):
    draw = random.Random(4)
    pages = [made_up_page(draw) for _ in range(130)]
    bare = [("<div><div>", "</div></div>"), ("", ""), ("<div class='c7'>", "</div>")]
    held_out = [h.replace("<article>", bare[i % 3][0]).replace("</article>", bare[i % 3][1]) for i, (h, _) in enumerate(pages[100:])]
    docs = spark.createDataFrame(list(enumerate([*(h for h, _ in pages[:100]), *held_out])), "page_id long, html string")
    found = extract_main_text(docs).filter("page_id >= 100").orderBy("page_id").collect()
    assert sum(r.text == text for r, (_, text) in zip(found, pages[100:])) >= 27


def test_a_head_may_lack_its_end_tag():
    texts = lambda html: ["".join(n.text) for n in Page(html).nodes if n.text]
    assert texts("<head><meta charset='utf-8'><title>t</title><body><p>a</p>") == ["a"]
    assert texts("<head><title>t</title><style>p{}</style>\n<p>a<p>b") == ["a", "b"]
    assert texts("<head><title>t</title><noscript><img src='x'>n</noscript></head>a") == ["a"]
    assert texts("<head><title>t</title>a<p>b") == ["a", "b"]


def test_no_node_is_chosen_without_its_parent():
    page = Page("<div><p>a</p><p>b</p></div><div><p>c</p></div>")
    odds = {"#page": 0, "div": -1, "p": -1}
    chosen = decode(page, np.array([odds.get(n.tag, {"a": 5, "b": 1, "c": 2}.get("".join(n.text))) for n in page.nodes], float))
    assert ["".join(n.text) for n, yes in zip(page.nodes, chosen) if yes and n.text] == ["a"]


def test_pages_keep_their_text_if_none_marks_its_article(spark):
    draw = random.Random(7)
    pages = [made_up_page(draw) for _ in range(60)]
    bare = [(i, h.replace("<article>", "<div>").replace("</article>", "</div>")) for i, (h, _) in enumerate(pages)]
    found = extract_main_text(spark.createDataFrame(bare, "page_id long, html string")).orderBy("page_id").collect()
    paragraphs = [p for r, (_, text) in zip(found, pages, strict=True) for p in [b in r.text for b in text.split("\n\n")[1:]]]
    assert sum(paragraphs) >= 0.9 * len(paragraphs)
