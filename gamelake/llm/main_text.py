"""Main text of web pages by gradient-boosted trees over the nodes of the page.

The trees say how likely each node holds main text. Since a node can only do so
if the one around it does, the answers are decoded for the whole tree at once:
of all choices without such contradictions the likeliest one is taken.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamelake.llm.dom import FEATURES, Page
from gamelake.llm.texts import map_pieces
from gamelake.sources.tables import shared_dir

#: Pages, picked by a hash, whose nodes train the trees.
TRAINING_PAGES = 200

#: What pages have besides their article. Training pages get some of these, at
#: places inside and outside of it, and their own words as text.
EXTRAS = (
    '<aside class="sidebar"><h3>{0}</h3><p>{1}</p></aside>',
    '<div class="cookie-notice"><p>{1}</p></div>',
    '<div class="advert">{1}</div>',
    '<section id="comments"><h2>{0}</h2><div class="comment"><p>{1}</p></div><div class="comment"><p>{1}</p></div></section>',
    '<form action="/"><p>{0}</p><input name="q"></form>',
    '<header><div>{0}</div><p>{1}</p></header>',
    '<div class="related"><ul><li><a href="/">{0}</a></li><li><a href="/">{1}</a></li></ul></div>',
    '<ul class="menu"><li><a href="/">{0}</a></li><li><a href="/">{0}</a></li></ul>',
    '<div class="newsletter"><p>{1}</p></div>',
)
#: What may stand around an article instead, with a mark and without, or nothing at all.
WRAPPERS = ('<article class="post">', "<main>", '<div class="content">', '<div id="main">', "<div>", '<div class="column">', "")


def training_page(html: str, draw: random.Random) -> str:
    """The page with extras."""
    words = html.split()
    said = lambda n: " ".join(w for w in draw.choices(words, k=n) if "<" not in w and ">" not in w)
    ends = ["</nav>", "</h1>", "</p>", "</footer>"]
    for _ in range(draw.randint(0, 4)):
        end = draw.choice(ends)
        extra = draw.choice(EXTRAS).format(said(draw.randint(1, 6)), said(draw.randint(5, 120)))
        html = html.replace(end, end + extra, 1)
    return html


def made_page(html: str) -> str:
    """A page with a marked article, put together from the words of another."""
    draw = random.Random(len(html))
    words = [w for w in html.split() if not set(w) & set("<>=&")] or ["text"]
    said = lambda n: " ".join(draw.choices(words, k=n))
    links = "".join(f'<li><a href="/{i}">{said(draw.randint(1, 3))}</a></li>' for i in range(draw.randint(3, 8)))
    article = "".join(f"<p>{said(draw.randint(8, 90))}</p>" for _ in range(draw.randint(2, 9)))
    return (
        f"<html><head><title>{said(4)}</title></head><body><header>{said(3)}</header><nav><ul>{links}</ul></nav>"
        f"<article><h1>{said(5)}</h1>{article}</article><footer><p>{said(8)}</p></footer></body></html>"
    )


def rewrapped(html: str, wrapper: str) -> str:
    """The page with another element, or none, around its article."""
    end = f"</{wrapper[1:].split()[0].strip('>')}>" if wrapper else ""
    return html.replace("<article>", wrapper).replace("</article>", end)


def answers(marked: Page, page: Page) -> np.ndarray:
    """Whether each node of `page` holds main text. `marked` is the same page
    with its article marked: main text is below such a mark and below nothing
    that marks an extra. Whatever is around such text holds it too."""
    features = marked.features()
    main = (features[:, FEATURES.index("under_main")] > 0) & (features[:, FEATURES.index("under_side")] == 0)
    found = np.zeros(len(page.nodes), dtype=bool)
    found[[n.tag == "#text" for n in page.nodes]] = main[[n.tag == "#text" for n in marked.nodes]]
    for i in range(len(page.nodes) - 1, 0, -1):
        found[page.nodes[i].parent] |= found[i]
    return found


def training_nodes(html: str) -> tuple[np.ndarray, np.ndarray]:
    """Features and answers of a training page's nodes. More than half of the
    pages get another wrapper, so that marks alone don't tell main text."""
    draw = random.Random(len(html))
    html = training_page(html, draw)
    marked = page = Page(html)
    if draw.random() < 0.7:
        page = Page(rewrapped(html, draw.choice(WRAPPERS)))
    texts = lambda p: ["".join(n.text) for n in p.nodes if n.tag == "#text"]
    if texts(page) != texts(marked):  # text beside the article ran into it
        page = marked
    return page.features(), answers(marked, page)


def train(pages: DataFrame, html_col: str = "html") -> GBTClassificationModel | None:
    """Trees trained on TRAINING_PAGES of the pages; None without any page. If
    none of these marks its article, they train on pages made up of their words."""
    shared_dir(pages.sparkSession)
    picked = pages.select(F.col(html_col).alias("html")).filter("html like '%<%'")
    picked = picked.orderBy(F.xxhash64("html"), "html").limit(TRAINING_PAGES)
    for page_of in (str, made_page):
        nodes = labelled_nodes(picked, page_of).checkpoint()
        if nodes.select("label").distinct().count() == 2:
            return GBTClassifier(maxIter=8, maxDepth=4, stepSize=0.4, seed=1).fit(nodes)
    return None


def labelled_nodes(pages: DataFrame, page_of: Callable[[str], str]) -> DataFrame:
    """features and label of all nodes of the training pages made from `pages`
    (html), once `page_of` has changed these."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for html in batch.column("html").to_pylist():
                features, found = training_nodes(page_of(html))
                if found.any():  # where the main text of other pages is isn't known
                    columns = [pa.array(features.tolist()), pa.array(found.astype(float))]
                    yield pa.RecordBatch.from_arrays(columns, ["features", "label"])

    nodes = pages.mapInArrow(run, "features array<double>, label double")
    return nodes.select(array_to_vector("features").alias("features"), "label")


def plain_trees(model: GBTClassificationModel) -> list[tuple[float, tuple]]:
    """Weight and root of each tree: a leaf is (value,), any other node is
    (feature, threshold, left, right)."""

    def plain(node) -> tuple:
        if node.subtreeDepth() == 0:
            return (node.prediction(),)
        split = node.split()
        return (split.featureIndex(), split.threshold(), plain(node.leftChild()), plain(node.rightChild()))

    return [(w, plain(t._call_java("rootNode"))) for w, t in zip(model.treeWeights, model.trees)]


def log_odds(trees: list[tuple[float, tuple]], features: np.ndarray) -> np.ndarray:
    """Log-odds that each row of features holds main text."""
    out = np.zeros(len(features))

    def walk(node: tuple, rows: np.ndarray, weight: float) -> None:
        if len(node) == 1:
            out[rows] += 2 * weight * node[0]
        elif len(rows):
            left = features[rows, node[0]] <= node[1]
            walk(node[2], rows[left], weight)
            walk(node[3], rows[~left], weight)

    for weight, root in trees:
        walk(root, np.arange(len(features)), weight)
    return out


def decode(page: Page, odds: np.ndarray) -> list[bool]:
    """The likeliest choice of nodes in which each has its parent chosen too."""
    best = odds.tolist()
    for i in range(len(best) - 1, 0, -1):
        if best[i] > 0:
            best[page.nodes[i].parent] += best[i]
    chosen = [True] * len(best)  # the page itself
    for i in range(1, len(best)):
        chosen[i] = best[i] > 0 and chosen[page.nodes[i].parent]
    return chosen


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """`pages` with the column text, the main text of each, in place of its html.

    Character references are decoded, white space within a block becomes one
    space, and blocks are parted by an empty line. The text is empty if a page
    is null, empty or without main text. A column text in `pages` is replaced.
    """
    model = train(pages, html_col)
    trees = plain_trees(model) if model else []

    def start():
        def call(htmls: list[str | None]) -> dict[str, list]:
            found = [Page(h or "") for h in htmls]
            features = [p.features() for p in found]
            stops = np.cumsum([len(f) for f in features])[:-1]
            odds = np.split(log_odds(trees, np.concatenate(features)), stops)
            texts = []
            for page, own in zip(found, odds):
                chosen = decode(page, own)
                blocks = (" ".join("".join(n.text).split()) for n, yes in zip(page.nodes, chosen) if yes and n.text)
                texts.append("\n\n".join(b for b in blocks if b))
            return {"text": texts}

        return call

    kept = pages.drop("text") if html_col != "text" else pages
    return map_pieces(kept.withColumnRenamed(html_col, "_html"), "_html", start, "text string")
