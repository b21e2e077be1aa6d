"""Tokens, token files, benchmark matches, languages, toxicity, pages and vector search."""

import random
import time

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from collocate.llm import bpe, language, toxicity
from collocate.llm.bpe import VOCABULARY, PieceTable, WordEncoder, bpe_round_trip
from collocate.llm.decontaminate import contamination, drop_contaminated
from collocate.llm.html_text import cheapest_cut, extract_text, main_text
from collocate.llm.text import kept, read_table, slices, tokenizer_json
from collocate.llm.token_file import Codes, library_words, pack, read_token_file, write_token_file
from collocate.llm.vector_search import exact_top_k

ODD_TEXTS = ["", " ", "aaaa aaaaaaaa", "Don't <|endoftext|> stop!!", "İstanbul ΑΣ é ﬁ ½",
             "a\xa0b　c \x1c!", "日本語 🙂🙂", "</w> \x00 x"]


@pytest.fixture(scope="module")
def spec():
    return tokenizer_json(VOCABULARY)


def test_bpe_equals_the_library(spark, spec):
    rnd = random.Random(1)
    texts = ODD_TEXTS + ["".join(rnd.choice("abcdeinorst'.,!  é") for _ in range(200)) for _ in range(200)]
    library = Tokenizer.from_str(spec)
    rows = [(i, t, 0) for i, t in enumerate(texts)] + [(-1, None, 0)]
    for row in bpe_round_trip(spark.createDataFrame(rows, "doc_id long, text string, ids int"), spec).collect():
        want = library.encode(texts[row.doc_id] if row.doc_id >= 0 else "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == want
        assert row.decoded == library.decode(want, skip_special_tokens=False)


def test_words_split_as_in_the_library(spec, monkeypatch):
    """Random characters of all kinds, with tables that are full again and again."""
    monkeypatch.setattr(bpe, "CACHE_ENTRIES", 3000)
    rnd = random.Random(3)
    special = ["<|endoftext|>", "<|ENDOFTEXT|>", "'s", "'LL", "\u0301", "\xa0", "\u3000", "\x1c", "\x85", "\u200b", "İ", "Σ"]

    def letter():
        kind = rnd.random()
        if kind < 0.3:
            return rnd.choice([*"abcdHIJ'.,;:!?()- \n\t<|>", *special])
        code = rnd.randrange(0x3000 if kind < 0.8 else 0x110000)
        return "x" if 0xD800 <= code < 0xE000 else chr(code)

    texts = ["".join(letter() for _ in range(rnd.randint(0, 60))) for _ in range(4000)]
    library = Tokenizer.from_str(spec)
    expected = [found.ids for found in library.encode_batch(texts, add_special_tokens=False)]
    encoder = WordEncoder(spec)
    for encode_words in (encoder.encode_words, library_words(spec, encoder)):
        table = PieceTable(encoder, encode_words)
        found = [ids.tolist() for i in range(0, len(texts), 370) for ids in table.encode(pa.array(texts[i:i + 370]))]
        assert found == expected


def test_codes_give_every_token():
    ids = np.random.default_rng(0).choice([0, 255, 256, 65_535, 65_536, 2**32 - 1], 3000).astype("<u4")
    codes = Codes(pack(ids))
    assert codes.all().tolist() == ids.tolist() == [codes[i] for i in range(len(codes))]
    assert len(Codes(pack(ids[:0]))) == 0


def test_token_file_round_trip(spark, spec, work_dir):
    docs = spark.createDataFrame([(3, "c c"), (1, None), (2, "b"), (2, "b")], "doc_id long, text string")
    write_token_file(docs, spec, f"{work_dir}/ids")
    rows = sorted(read_token_file(spark, f"{work_dir}/ids").collect(), key=lambda r: r.start)
    encode = WordEncoder(spec).encode
    assert [(r.doc_id, r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in rows] == [
        (1, 0, [2]), (2, 1, [*encode("b"), 2]), (2, 3, [*encode("b"), 2]), (3, 5, [*encode("c c"), 2])]


@pytest.mark.parametrize("block_bytes", [1, 1 << 20])
def test_benchmark_matches(spark, block_bytes):
    item = "w0 w1 w2 w3 w4 w5 w6 w7 w8 w9 w10 w11"
    items = spark.createDataFrame([(1, item), (2, "tiny item"), (3, None), (4, " !")], "item_id long, text string")
    docs = spark.createDataFrame(
        [(1, f"x, {item.upper()} y", "k"), (2, "w0 w1 w2 w3 w4 w5 w6 w7 w8 z w9", "k"),
         (3, "a Tiny-Item, tiny", "k"), (4, None, None)], "doc_id long, text string, matches string")
    found = {r.doc_id: (r.n_words, r.n_hit, r.item_ids)
             for r in contamination(docs, items, block_bytes=block_bytes).collect()}
    assert found == {1: (14, 12, ["1"]), 2: (11, 0, []), 3: (4, 2, ["2"]), 4: (0, 0, [])}
    kept = drop_contaminated(docs, items, block_bytes=block_bytes)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [2, 4]


def test_languages_of_unseen_documents(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    filters = language.learn_filters(docs.where("doc_id % 3 > 0"))
    found = language.identify_languages(docs.where("doc_id % 3 = 0"), filters).join(docs, "doc_id")
    assert found.where("lang_pred = lang").count() >= 0.97 * found.count()
    odd = spark.createDataFrame([(1, None), (2, "12 !"), (3, "日")], "doc_id long, text string")
    assert [r.lang_pred == "und" for r in language.identify_languages(odd, filters).orderBy("doc_id").collect()] == [
        True, True, False]


def test_toxicity_of_unseen_documents(spark, sf001):
    docs, labels = read_table(spark, sf001, "documents"), read_table(spark, sf001, "labels")
    chain = toxicity.learn_toxicity(docs, labels.where("doc_id % 4 > 0"))
    found = (toxicity.score_toxicity(docs, chain).withColumnRenamed("toxic", "found")
             .join(labels.where("doc_id % 4 = 0"), "doc_id"))
    assert found.where("found and toxic = 0").count() == 0
    assert found.where("found and toxic = 1").count() >= 0.6 * found.where("toxic = 1").count()
    nothing = toxicity.learn_toxicity(docs, labels.limit(0))
    assert toxicity.drop_toxic(docs, nothing).count() == docs.count()


# An invented page with everything that does not belong to an article.
PAGE = """<html><head><title>T</title></head><body><header><h1>Site</h1></header>
<div class="cookie-notice">We use cookies.</div><div id="content"><h2>Real  title</h2>
<p>First &amp; more&nbsp;<b>bold</b>.<p>Second.<ul><li>one<li>two</ul><div class=share>Share</div></div>
<aside><p>Related stories that are long enough to look like text.</p></aside>
<section id="comments"><p>Great post, I love it so much.</p></section><footer>(c)</footer>"""


def test_main_text(spark):
    assert main_text(PAGE) == "Real title\nFirst & more bold.\nSecond.\none\ntwo"
    pages = spark.createDataFrame([(1, "u", None), (2, None, "<p>Only text here.")],
                                  "page_id long, url string, html string")
    assert sorted(map(tuple, extract_text(pages).collect())) == [(1, "u", "", 0), (2, None, "Only text here.", 15)]


@pytest.mark.parametrize("before, after", [
    ('<body class="single has-sidebar"><article>', "</article>"),
    ('<body class="sidebar"><article>', "</article>"),
    ('<div class="no-sidebar"><article class="post comments-open">', "</article></div>"),
    ('<div class="widget"><article>', "</article></div>"),
    ('<div id="search"><main>', "</main></div>"),
    ('<main><div class="widget"><article>', "</article></div></main>"),
    ('<form action="/"><div class="menu">Home</div><article>', "</article></form>"),
])
def test_articles_in_misleading_elements(before, after):
    text = "The story begins here and goes on for a while."
    comments = '<div class="comments"><article>I liked this one a lot, thank you.</article></div>'
    search = "<form><p>Type the words that you are looking for.</p></form>"
    assert main_text(f"{before}<p>{text}</p>{comments}{after}{search}") == text


@pytest.mark.parametrize("inside, text", [
    ('<svg/>', ""), ('<svg class="icon" viewBox="0 > 1" />', ""), ("<math/>", ""),
    ("<svg><title>Icon</title><text>drawn</text></svg>", ""), ("<svg-icon></svg-icon>", ""),
    ("<math><semantics><mrow><mi>a</mi><mo>=</mo><mn>2</mn></mrow>"
     '<annotation encoding="application/x-tex">a = 2</annotation></semantics></math>', "a=2"),
])
def test_formulas_and_empty_pictures(inside, text):
    page = f"<article><p>We know that {inside} holds in this case.</p><p>The story goes on.</p></article>"
    assert main_text(page) == " ".join(f"We know that {text} holds in this case.".split()) + "\nThe story goes on."


STORY = "The story begins here and goes on for a while."


@pytest.mark.parametrize("page", [
    f'<article data-title="The hidden gems of Rome"><p>{STORY}</p></article>',
    f'<div class="prose hidden lg:block"><article><p>{STORY}</p></article></div>',
    f"<main><p>{STORY}<button>Save</button></p><button>Print</button><p hidden>Not shown.</p></main>",
    f"<main><p>{STORY}</p><p style='color: red; display: none'>Not shown at all.</p></main>",
    f'<main><p title="it"s">{STORY}</p></main><a href="unfinished',
])
def test_hidden_parts_and_buttons(page):
    assert main_text(page) == STORY


@pytest.mark.parametrize("piece", ["<a ", "<div>", "<b>", "<div></section>", "<i><div><b></i>", "<a b=\"'", "<!", "<svg ",
                                   "<form><h1>", "<!-", "<"])
def test_broken_pages_take_linear_time(piece):
    start = time.process_time()
    main_text(piece * (1_000_000 // len(piece)))
    assert time.process_time() - start < 30


def test_cut_is_the_cheapest():
    rnd = random.Random(2)
    for _ in range(60):
        n = rnd.randint(1, 8)
        costs = np.array([rnd.uniform(-2, 2) for _ in range(n)])
        edges = [(i, j, rnd.uniform(0, 1)) for i in range(n) for j in range(i) if rnd.random() < 0.5]

        def price(label):
            return (sum(abs(c) for c, keep in zip(costs, label) if (c > 0) != keep)
                    + sum(w for a, b, w in edges if label[a] != label[b]))
        best = min(price([bool(m >> i & 1) for i in range(n)]) for m in range(1 << n))
        assert price(cheapest_cut(costs, edges).tolist()) == pytest.approx(best)


def test_top_k_with_ties_and_unusable_vectors(spark):
    rnd = random.Random(4)
    rows = [(i, [rnd.uniform(-1, 1) for _ in range(8)]) for i in range(300)]
    rows += [(i, [0.5] * 8) for i in range(300, 340)] + [(400, None), (401, [None] * 8), (402, [float("nan")] * 8)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3)
    found = {}
    for r in exact_top_k(vectors, vectors.where("vec_id % 20 = 0")).orderBy("rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    whole = {i: [int(np.floor(256 * x)) for x in v] for i, v in rows[:340]}
    for q in range(0, 340, 20):
        scores = [(-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q]
        assert found[q] == [(i, -s) for s, i in sorted(scores)[:5]]
    assert 400 not in found


def test_arrow_slices_keep_their_offset():
    from collocate.llm.arrays import text_bytes
    data, texts = text_bytes(pa.array(["ab", "", "cde", "f"])[1:3])
    assert data.tobytes() == b"cde" and texts.tolist() == [0, 0, 3]


def test_kept_tables_are_freed_by_other_work():
    batch = pa.RecordBatch.from_pydict({"text": ["a", "b"]})
    first = kept(("table", 1), list)
    assert sum(part.num_rows for part in slices([batch], keep=True)) == 2
    assert kept(("table", 1), list) is first
    assert sum(part.num_rows for part in slices([batch], 1)) == 2
    assert kept(("table", 1), list) is not first
