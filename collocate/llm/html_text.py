"""Extract the main text of web pages with minimum cuts.

A page is cut into text blocks.  A classifier says how much each block looks like
content or like boilerplate; those costs are the capacities of its edges to the
two terminals of a graph.  Edges between neighbouring blocks, and between blocks
that follow each other inside the same element, cost something to separate.  The
cheapest cut labels all blocks at once, so that a doubtful block goes with its
surroundings.
"""

from __future__ import annotations

import re
from collections import defaultdict, deque
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from collocate.llm.text import read_table, record_batch, slices

#: Elements whose content is never text.  Annotations repeat a formula in another notation.
HIDDEN = frozenset("script style noscript template svg annotation-xml annotation iframe object canvas textarea "
                   "select title".split())
#: Those that a slash at the end of the start tag closes; in others it means nothing.
CLOSED_BY_SLASH = frozenset("svg annotation-xml annotation".split())
#: Elements that begin and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p "
    "pre section summary table tbody td tfoot th thead tr ul".split())
#: Elements that have no end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: A start tag of the first kind ends an open element of the second.
CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
          "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Elements, and words in class, id or role, that mark what surrounds an article.
OUTSIDE = frozenset("nav footer aside menu button dialog".split())
OUTSIDE_WORD = re.compile(
    r"ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|"
    r"cookies?|disqus|footer|legal|login|menu|modal|nav\w*|newsletter|notices?|pagination|popup|"
    r"promo\w*|recommend\w*|related|repl(?:y|ies)|search|share|sharing|sidebar|signup|social|"
    r"sponsor\w*|subscribe|toolbar|widget", re.I)
#: Those of them whose elements hold articles of their own, such as comments.
OTHER_ARTICLES = re.compile(r"comments?|disqus|recommend\w*|related|repl(?:y|ies)", re.I)
#: Words that such names are combined with.  Others can turn the meaning round, as in
#: no-sidebar or comments-open.
COMPANIONS = frozenset(
    "area article articles bar block body box button buttons entry form icons item items links list "
    "page post posts section site stories story text title".split())
#: Their names describe the whole page.
PAGE = frozenset(["html", "body"])
#: A form around one of these is the frame of a page and not a form to fill in.
FRAMED = frozenset("article main h1".split())
HEADINGS = frozenset("h1 h2 h3".split())
INSIDE_WORDS = re.compile(
    r"(?:^|[\s_-])(?:article|body|content|entry|main|post|story|text)(?=$|[\s_-])", re.I)

#: What follows a tag's name.  A quote opens a value only after an equals sign, and a tag
#: that does not end takes the rest of the page, so no part of a page is read twice.
REST = r"(?:[^>=]|=\s*(?:\"[^\"]*(?:\"|\Z)|'[^']*(?:'|\Z))?)*+"
TOKENS = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<name>[a-z][^\s/>]*)(?P<rest>" + REST + r")(?:>|\Z)"
    r"|</(?P<end>[a-z][^\s/>]*)[^>]*(?:>|\Z)|<[!?/][^>]*(?:>|\Z)", re.I | re.S)
HIDDEN_END = {name: re.compile(rf"</{name}(?=[\s/>])[^>]*(?:>|\Z)", re.I) for name in HIDDEN}
ATTRIBUTES = re.compile(r"([^\s=/\"'>]+)(?:\s*=\s*(?:\"([^\"]*)\"?|'([^']*)'?|([^\s>]*)))?")
NOT_SHOWN = re.compile(r"display\s*:\s*none", re.I)

#: The place of what no article inside can change.
NEVER = -2

#: Pages that the classifier learns from, and the cost of separating two blocks.
TRAINING_PAGES = 2_000
ADJACENT, SAME_ELEMENT = 0.5, 0.5
#: No block is more certain than this, in log-odds.
SUREST = 6.0
#: Log-odds of the features before anything is learnt: where a block stands, its length
#: and links.
PRIOR = np.array([0.5, 4.0, -6.0, 0.3, -2.0, 0.3, 0.5])


@lru_cache(maxsize=10_000)
def named_place(labels: str) -> int:
    """The place that names give if one of them, taken as a whole, stands for what
    surrounds an article; otherwise 0."""
    place = 0
    for name in labels.split():
        words = [w for w in re.split("[-_]+", name) if w and not w.isdigit()]
        known = [w for w in words if OUTSIDE_WORD.fullmatch(w)]
        if known and all(w in known or w.lower() in COMPANIONS for w in words):
            place = min(place, NEVER if any(map(OTHER_ARTICLES.fullmatch, known)) else -1)
    return place


def named_attributes(rest: str) -> tuple[str, bool]:
    """The class, id and role of a tag, and whether it is not shown."""
    labels, hidden = [], False
    for name, *values in ATTRIBUTES.findall(rest):
        name = name.lower()
        if name in ("class", "id", "role"):
            labels.append("".join(values))
        elif name == "hidden" or name == "style" and NOT_SHOWN.search("".join(values)):
            hidden = True
    return " ".join(labels), hidden


@dataclass
class Block:
    text: str
    place: int           # 1 inside an article, -1 outside, 0 unknown
    parent: int          # the number of the element that holds it
    linked: float        # the share of its letters in links
    heading: bool
    features: np.ndarray = field(init=False)

    def __post_init__(self):
        words = len(self.text.split())
        self.features = np.array([
            1.0, self.place > 0, self.place < 0, min(np.log1p(words), 5.0) - 2.0, self.linked,
            self.text[-1:] in ".!?:;…”\"", self.heading])


@dataclass(slots=True)
class Element:
    """An open element, with what it takes over from those around it."""

    name: str = ""
    number: int = 0
    place: int = 0
    around: int = 0      # misleading names around an article
    forms: tuple = ()    # the form that it is in, and the same of that form
    linked: bool = False
    silent: bool = False  # a button, or not shown
    block: int = 0       # where the nearest block stands among the open elements
    above: int = 0       # the number of the element that holds that block
    heading: bool = False


def page_blocks(html: str) -> list[Block]:
    """The non-empty blocks of text of a page in its order.

    Character references are decoded and white space becomes single spaces.
    Unclosed and wrongly nested elements are closed where their parents end.  The
    time needed grows with the length of the page, however broken it is.

    An article inside elements whose names say otherwise is an article still, but only
    those with the fewest such elements around them: the others are teasers.
    """
    found: list[tuple] = []
    elements, where = [Element()], defaultdict(list)  # where those of a name stand
    frames: set[int] = set()  # forms around the page
    fewest, pieces = None, []
    linked = number = at = 0

    def close() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(pieces)).split())
        if text:
            last = elements[-1]
            found.append((text, (last.place, last.around, last.forms), last.above, min(1.0, linked / len(text)),
                          last.heading))
        pieces.clear()
        linked = 0

    def take(text: str) -> None:
        nonlocal linked
        if text and not elements[-1].silent:
            pieces.append(text)
            linked += len(text) if elements[-1].linked else 0

    def end_from(place: int) -> None:
        while len(elements) > place:
            where[elements.pop().name].pop()

    while token := TOKENS.search(html, at):
        take(html[at:token.start()])
        at = token.end()
        if token["end"]:
            name = token["end"].lower()
            if name in BLOCKS:
                close()
            # An inline end tag closes nothing outside its block.
            if where[name] and (name in BLOCKS or where[name][-1] > elements[-1].block):
                end_from(where[name][-1])
            continue
        if not token["name"]:
            continue
        name, rest, last = token["name"].lower(), token["rest"], elements[-1]
        closed = rest.endswith("/")
        if name in HIDDEN:
            if not (closed and name in CLOSED_BY_SLASH):
                end = HIDDEN_END[name].search(html, at)
                at = end.end() if end else len(html)
            continue
        if name == "br":
            take(" ")
            continue
        if name in BLOCKS:
            close()
        if name in VOID:
            continue
        if name in CLOSES and last.name in CLOSES[name]:
            end_from(len(elements) - 1)
            last = elements[-1]
        number += 1
        labels, hidden = named_attributes(rest) if rest else ("", False)
        place, around, forms = last.place, last.around, last.forms
        if name in FRAMED:
            form = forms
            while form and form[0] not in frames:
                frames.add(form[0])
                form = form[1]
        hidden = hidden and name not in PAGE
        if name in OUTSIDE or name == "header" and place <= 0 or hidden:
            place = NEVER
        elif place == NEVER or name in PAGE:
            pass
        elif labels and (named := named_place(labels)):
            place, around = named, around + 1
        elif name == "main":
            place, around = 1, 0
        elif name == "article":
            place, fewest = 1, around if fewest is None else min(fewest, around)
        elif place == 0 and labels and INSIDE_WORDS.search(labels):
            place = 1
        if not closed:
            is_block = name in BLOCKS
            where[name].append(len(elements))
            elements.append(Element(
                name, number, place, around, (number, forms) if name == "form" else forms,
                last.linked or name == "a", last.silent or hidden or name == "button",
                len(elements) if is_block else last.block, last.number if is_block else last.above,
                name in HEADINGS if is_block else last.heading))
    take(html[at:])
    close()

    def final(place: int, around: int, forms: tuple) -> int:
        filled_in = forms and forms[0] not in frames
        return -1 if place < 0 or filled_in or around > (fewest or 0) else place

    return [Block(text, final(*around), *others) for text, around, *others in found]


def cheapest_cut(costs: np.ndarray, edges: list[tuple[int, int, float]]) -> np.ndarray:
    """Label nodes so that wrong signs of ``costs`` and separated edges cost least.

    A positive cost is what it takes to label the node False, a negative one to
    label it True.  A node that outweighs all its edges keeps its own label;
    among the others, flow is sent along shortest paths until none is left.
    """
    n = len(costs)
    weight = np.zeros(n)
    for a, b, w in edges:
        weight[a] += w
        weight[b] += w
    fixed = np.abs(costs) > weight
    label = costs > 0
    if fixed.all():
        return label
    costs = costs.astype(float).copy()
    source, sink = n, n + 1
    room: dict[int, dict[int, float]] = {i: {} for i in [*np.flatnonzero(~fixed).tolist(), source, sink]}
    for a, b, w in edges:
        if fixed[a] and fixed[b]:
            continue
        if fixed[a] or fixed[b]:
            free, settled = (b, a) if fixed[a] else (a, b)
            costs[free] += w if label[settled] else -w
        else:
            room[a][b] = room[a].get(b, 0.0) + w
            room[b][a] = room[b].get(a, 0.0) + w
    for i in np.flatnonzero(~fixed).tolist():
        room[source][i], room[i][source] = max(costs[i], 0.0), 0.0
        room[i][sink], room[sink][i] = max(-costs[i], 0.0), 0.0
    while True:
        came, queue = {source: source}, deque([source])
        while queue and sink not in came:
            a = queue.popleft()
            for b, left in room[a].items():
                if left > 1e-9 and b not in came:
                    came[b] = a
                    queue.append(b)
        if sink not in came:
            break
        path, b = [], sink
        while b != source:
            path.append((came[b], b))
            b = came[b]
        flow = min(room[a][b] for a, b in path)
        for a, b in path:
            room[a][b] -= flow
            room[b][a] += flow
    label[~fixed] = [i in came for i in np.flatnonzero(~fixed).tolist()]
    return label


def main_text(html: str, weights: np.ndarray = PRIOR) -> str:
    """The content blocks of a page, joined by line feeds."""
    blocks = page_blocks(html)
    if not blocks:
        return ""
    costs = np.clip(np.stack([b.features for b in blocks]) @ weights, -SUREST, SUREST)
    edges, last = [], {}
    for i, block in enumerate(blocks):
        if i:
            edges.append((i - 1, i, ADJACENT))
        if block.parent in last:
            edges.append((last[block.parent], i, SAME_ELEMENT))
        last[block.parent] = i
    return "\n".join([b.text for b, keep in zip(blocks, cheapest_cut(costs, edges)) if keep])


def learn_weights(pages: DataFrame, rows: int = TRAINING_PAGES) -> np.ndarray:
    """Fit the classifier on blocks whose place in the page tells what they are.

    At most ``rows`` pages, chosen by a hash of page_id, are used.  The weights
    are drawn towards PRIOR, which also holds where no page marks its article.
    """
    chosen = (pages.select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(rows))
    size = len(PRIOR)

    def sums(batches):
        for batch in batches:
            blocks = [b for html in batch["html"].to_pylist() for b in page_blocks(html or "")
                      if b.place]
            rows = [[int(b.place > 0), *b.features.tolist()] for b in blocks]
            yield record_batch({"row": rows}, {"row": pa.list_(pa.float64())})

    sample = (pages.select("page_id", "html").join(F.broadcast(chosen), "page_id", "left_semi")
              .mapInArrow(sums, "row array<double>")
              .groupBy("row").count().toArrow())  # blocks of the sample with equal features are one row
    if not len(sample):
        return PRIOR
    rows = np.array(sample["row"].to_pylist()).reshape(-1, size + 1)
    label, x, n = rows[:, 0], rows[:, 1:], sample["count"].to_numpy()
    weights, pull = PRIOR.copy(), 0.05 * n.sum()
    for _ in range(20):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (n * (p - label)) + pull * (weights - PRIOR)
        weights -= np.linalg.solve((x.T * (n * p * (1 - p))) @ x + pull * np.eye(size), slope)
    return weights


def extract_text(pages: DataFrame, weights: np.ndarray = PRIOR) -> DataFrame:
    """page_id, url, text and n_chars (its code points) of every row.

    A page that is NULL, empty or without content gives the empty text.
    """
    def run(batches):
        for part in slices(batches):
            texts = [main_text(html or "", weights) for html in part["html"].to_pylist()]
            yield record_batch({"page_id": part["page_id"], "url": part["url"], "text": texts,
                                "n_chars": list(map(len, texts))},
                               {"page_id": pa.int64(), "url": pa.string(), "text": pa.string(),
                                "n_chars": pa.int64()})

    return pages.select("page_id", "url", "html").mapInArrow(
        run, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, base, "pages")
    return extract_text(pages, learn_weights(pages))
