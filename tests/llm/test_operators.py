"""The training-data operators against brute-force versions, exact round trips and held-out rows.
All texts, pages, URLs and vectors here are made up for the tests."""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pollengrid.llm import jobs, language_model, line_dedup
from pollengrid.llm.context_tree import DEPTH, ByteModel, context_tables, grams_of, weigh_level
from pollengrid.llm.decontaminate import find_leaks
from pollengrid.llm.html_text import extract_pages, main_text
from pollengrid.llm.language_model import score_texts
from pollengrid.llm.line_dedup import _with_match, dedup_lines
from pollengrid.llm.ngram_join import similar_documents
from pollengrid.llm.quality import ByteNetwork, score_quality, train_quality
from pollengrid.llm.sentencepiece_codec import Vocabulary, decode_documents, encode_documents
from pollengrid.llm.storage import WorkTables
from pollengrid.llm.toxicity import Lexicon, score_toxicity, train_toxicity
from pollengrid.llm.url_filter import filter_urls
from pollengrid.llm.vector_dedup import _recall, similar_vectors

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
ODD_TEXTS = [None, "", "  \n ", "one", "Ünï cödé ▁ 日本語 😀", "same words here again", "same words here again", "x" * 70_000]


def sentence(rng, n):
    return " ".join(rng.choice("ab cd efg hi jkl mno pq rst uvw xyz lorem ipsum dolor sit amet".split()) + str(rng.randint(0, 40)) for _ in range(n))


def rows_of(spark, texts, extra=False):
    """A documents table; `extra` adds columns with names that operators use themselves."""
    data = [(k, t, k) for k, t in enumerate(texts)]
    return spark.createDataFrame(data, "doc_id long, text string, " + ("row long" if extra else "n_chars long"))


def components(n, links):
    parent = list(range(n))

    def top(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = top(a), top(b)
        parent[max(a, b)] = min(a, b)
    return [top(x) for x in range(n)]


def edited(rng, text, times):
    words = text.split()
    for _ in range(times):
        words[rng.randrange(len(words))] = "edit" + str(rng.randint(0, 10**6))
    return " ".join(words)


@pytest.fixture(scope="module")
def copies():
    rng = random.Random(5)
    texts = list(ODD_TEXTS)
    for size in (8, 30, 60, 200):
        original = sentence(rng, size)
        texts += [original, original, *(edited(rng, original, rng.randint(0, 3)) for _ in range(14))]
    return texts + [sentence(rng, 50) for _ in range(30)]


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (5, 80)])
def test_ngram_join_finds_every_link(spark, copies, size, percent):
    sets = []
    for text in copies:
        words = WORDS.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
        sets.append({tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    links = [(a, b) for a in range(len(sets)) for b in range(a) if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    got = {r["doc_id"]: r for r in similar_documents(rows_of(spark, copies, extra=True), size, percent).collect()}
    assert [got[k]["n_shingles"] for k in range(len(sets))] == [len(s) for s in sets]
    assert [got[k]["component_id"] for k in range(len(sets))] == components(len(sets), links)


def test_line_dedup_keeps_first_of_similar_lines(spark):
    rng = random.Random(3)
    base = [sentence(rng, 20) for _ in range(6)]
    texts = [None, "", "short\nshort", "\n".join(base[:3]), "\n".join([base[0], "an own line that is long enough"]), edited(rng, base[1], 1) + "\n" + base[4], base[5], base[5] + "\n" + base[5]]
    got = {r["doc_id"]: r for r in dedup_lines(rows_of(spark, texts, extra=True)).collect()}
    assert [got[k]["text"] for k in range(len(texts))] == [None, "", "short\nshort", "\n".join(base[:3]), "an own line that is long enough", base[4], base[5], ""]
    assert [got[k]["n_removed"] for k in range(len(texts))] == [0, 0, 0, 0, 1, 1, 0, 2]


@pytest.mark.parametrize("pairs_a_turn", [50_000, 60])  # the second compares the pairs of lines in several turns
def test_line_dedup_equals_comparing_all_lines(spark, monkeypatch, pairs_a_turn):
    monkeypatch.setattr(line_dedup, "_PAIRS_A_TURN", pairs_a_turn)
    rng = random.Random(8)
    lines = []
    for size in [5, 6, 8, 9, 10, 12, 15, 20, 20, 30, 45, 80] * 4:
        original = sentence(rng, size)
        lines += [original, *(edited(rng, original, rng.randint(0, size // 7 + 1)) for _ in range(4)), " ".join(rng.sample(original.split(), size - size // 8))]
    lines += ["Tab\tand  BLANKS in one line", "tab AND blanks in one LINE ", "word " * 9, "Word " * 7, " " * 40, " " * 40]
    rng.shuffle(lines)
    sets = [set(WORDS.findall(line.lower())) if len(line) >= 25 else set() for line in lines]
    repeats = [any(s and 100 * len(s & t) >= 80 * len(s | t) for t in sets[:k]) for k, s in enumerate(sets)]
    texts = ["\n".join(lines[k : k + 7]) for k in range(0, len(lines), 7)]
    expected = ["\n".join(line for line, gone in zip(lines[k : k + 7], repeats[k : k + 7]) if not gone) for k in range(0, len(lines), 7)]
    assert 60 < sum(repeats) < len(lines) - 60
    assert [r["text"] for r in dedup_lines(rows_of(spark, texts)).orderBy("doc_id").collect()] == expected


def test_line_dedup_keeps_only_word_pairs_of_lines_that_may_match(spark):
    # Made-up lines of ten words: all share the word pairs 7 and 8, but the sketch of line 3 differs from the others in 20 words.
    lines = [(1, 10, 0b1111, [7, 8]), (2, 10, 0b0111, [7, 8]), (3, 10, ((1 << 20) - 1) << 8, [7, 8]), (4, 10, 0, [9])]
    prefixes = spark.createDataFrame(lines, "line_key long, n int, sketch long, pairs array<long>")
    tables = WorkTables()
    kept = [tuple(r) for part in range(2) for r in _with_match(prefixes, part, 2, 80, tables).select("pair", "line_key", "at").collect()]
    tables.drop_all()
    assert sorted(kept) == [(7, 1, 0), (7, 2, 0), (8, 1, 1), (8, 2, 1)]


def test_line_dedup_keeps_different_lines_whose_short_hashes_agree(spark):
    # Made-up lines: the lowest 28 bits of their 32-bit hashes are equal.
    lines = "JFPJPA GPJQPI MTJKBE HTQLKQ\nMAEOKL JIQFLQ LCMKJP GTCIQQ"
    assert [(r["text"], r["n_removed"]) for r in dedup_lines(rows_of(spark, [lines])).collect()] == [(lines, 0)]


def test_leaks_are_found_exact_and_edited(spark):
    rng = random.Random(9)
    items = [sentence(rng, 40), sentence(rng, 25), None, "too short"]
    filler = lambda: " ".join(f"{sentence(rng, 1)}z{rng.randint(0, 10**6)}" for _ in range(80))
    texts = [*ODD_TEXTS, f"{filler()} {items[0]} {filler()}", f"{filler()} {edited(rng, items[0], 6)}", items[1].upper().lower(), filler()]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]): r for r in find_leaks(rows_of(spark, texts), bench).collect()}
    start = len(ODD_TEXTS)
    assert set(got) == {(start, 0), (start + 1, 0), (start + 2, 1)}
    assert got[start, 0]["similarity"] == 1.0 and (got[start, 0]["start_word"], got[start, 0]["end_word"]) == (80, 120)


def test_leaks_of_frequent_words_are_found(spark):
    rng = random.Random(2)
    plain = lambda n: " ".join(rng.choice("the a of to in it is on at we he she was for and with you they not but".split()) for _ in range(n))
    item = plain(14)
    texts = [f"{plain(30)} {item} {plain(30)}", *(plain(60) for _ in range(80))]
    found = find_leaks(rows_of(spark, texts), spark.createDataFrame([(7, item)], "item_id long, text string"))
    assert [(r["similarity"], r["start_word"], r["end_word"]) for r in found.where("doc_id = 0").collect()] == [(1.0, 30, 44)]


def test_encoding_round_trips_and_is_optimal(spark):
    vocabulary = Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = [*ODD_TEXTS, " two  blanks ", "tab\tand\r\nline", "the quick brown fox"]
    encoded = encode_documents(rows_of(spark, texts, extra=True))
    got = {r["doc_id"]: r for r in decode_documents(encoded).collect()}
    assert [got[k]["decoded"] for k in range(len(texts))] == texts
    by_piece = {p: vocabulary.scores[i] for i, p in vocabulary.pieces.items()}
    chunk, best = "▁unbelievably", [0.0]
    for end in range(1, len(chunk) + 1):
        best.append(max(best[start] + by_piece[chunk[start:end]] for start in range(end) if chunk[start:end] in by_piece))
    assert sum(vocabulary.scores[i] for i in vocabulary.encode(chunk)) == pytest.approx(best[-1])


def test_vectors_match_brute_force(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 16))
    vectors = np.concatenate([c + rng.normal(scale=0.1, size=(40, 16)) for c in centres] + [rng.normal(size=(300, 16))])
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [1.0] * 15 + [None], [2.0, 1.0]]
    rows = [(k, v) for k, v in enumerate([*vectors.tolist(), *odd])]
    got = {r["vec_id"]: r for r in similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    n = np.array([got[k]["n_links"] for k in range(len(vectors))])
    assert (n <= near.sum(1)).all() and n.sum() >= 0.95 * near.sum()
    assert all(got[len(vectors) + k]["n_links"] == 0 and got[len(vectors) + k]["kept"] for k in range(len(odd)))


def test_vector_audit_sees_missed_pairs_beside_a_large_group(spark):
    axes = np.eye(41)
    rows = [(k, 41, axes[0 if k < 60 else (k - 60) // 2 + 1].tolist()) for k in range(140)]
    units = spark.createDataFrame(rows, "vec_id long, size int, unit array<double>")
    links = lambda pairs: spark.createDataFrame([(k, 59 if k < 60 else pairs) for k in range(140)], "vec_id long, n_links long")
    assert _recall(units, links(1), 0.95) == 1.0
    assert _recall(units, links(0), 0.95) == 0.0


def test_language_model_counts_words_and_is_a_distribution(spark):
    rng = random.Random(1)
    texts = [*ODD_TEXTS[:-1], *(sentence(rng, 30) for _ in range(60))]
    held_out = F.col("doc_id") % 5 == 0
    got = {r["doc_id"]: r for r in score_texts(rows_of(spark, texts, extra=True), held_out).collect()}
    tokens = [[*WORDS.findall((t or "").translate({c: c + 32 for c in range(65, 91)})), "\n"] for t in texts]
    counts = Counter(w for k, own in enumerate(tokens) if k % 5 for w in own)
    total = math.log10(counts.total() + len(counts) + 1)
    for k, own in enumerate(tokens):
        assert got[k]["base_score"] == pytest.approx(sum(math.log10(counts[w] + 1) - total for w in own))
        assert (got[k]["n_tokens"], got[k]["n_known"], got[k]["train_tokens"]) == (len(own), sum(counts[w] > 0 for w in own), counts.total())
    tables = [(np.array([97, 98]), np.array([3, 1])), (np.array([97 << 8 | 98]), np.array([2]))]
    model = ByteModel([weigh_level(tables, level) for level in range(8)], tables[-1][0])
    for before in (97, 98, 0):
        assert (10 ** model.score(before << 8 | np.arange(256))).sum() == pytest.approx(1)


@pytest.mark.parametrize("shared", [1 << 21, 40, 0])
def test_every_context_counts_however_rare(spark, monkeypatch, shared):
    monkeypatch.setattr(language_model, "SHARED_GRAMS", shared)
    rng = random.Random(2)
    texts = [sentence(rng, 20).lower() for _ in range(30)] + ["", "zebra quick"]
    grams = [grams_of(np.frombuffer(b"\n" * DEPTH + t.encode() + b"\n", np.uint8)) for t in texts]
    learned = np.concatenate([g for k, g in enumerate(grams) if k % 5])
    tables = context_tables(learned, np.ones(len(learned)), range(DEPTH + 1))
    whole = ByteModel([weigh_level(tables, level) for level in range(8)], tables[-1][0])
    got = {r["doc_id"]: r["score"] for r in score_texts(rows_of(spark, texts), F.col("doc_id") % 5 == 0).collect()}
    assert got == pytest.approx({k: whole.score(g).sum() for k, g in enumerate(grams)})


def test_page_text_is_the_article(spark):
    page = """<html><head><title>T</title></head><body><header><p>Site</p></header><nav><a href=1>Menu</a></nav><div class="sidebar">Side</div>
    <article><h1>Head &amp; line</h1><p>First <b>bo</b>ld para<p>Second &lt;x&gt;<br>line<script>no("</p>")</script><div class="ad">Buy</div></article>
    <section id="comments"><p>A comment that goes on and on for longer than the article does</p></section><footer>Foot</footer></body></html>"""
    expected = "Head & line First bold para Second <x> line"
    assert main_text(page) == expected
    rows = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "<p>a<p>b")], "page_id long, url string, html string")
    assert [(r["text"], r["n_chars"]) for r in extract_pages(rows).orderBy("page_id").collect()] == [(expected, len(expected)), ("", 0), ("", 0), ("a b", 3)]


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("<div><p>First part</p><ul><li class=share>Share</ul><p>and what follows</p></div>", "First part and what follows"),
        ("<div><p class=notice>Note<p>The text itself</div>", "The text itself"),
        ("<div><div class=ad><p>Buy<span>now</div><p>The text itself</div>", "The text itself"),
    ],
)
def test_left_out_parts_end_without_their_end_tag(page, expected):
    assert main_text(page) == expected


def test_density_chooses_the_text_whatever_its_element():
    part = lambda k: f"<h2>Part {k}</h2>" + f"<p>Paragraph {k} of the story tells a fair amount about its subject and goes on.</p>" * (k + 1)
    plain = lambda k: " ".join(re.sub("<[^>]*>", " ", part(k)).split())
    several = "".join(f"<article>{part(k)}</article>" for k in range(3))
    assert main_text(f"<body><div>{several}</div></body>") == " ".join(plain(k) for k in range(3))
    assert main_text(f"<body><article><a href=x>Teaser</a> <p>Read this</p></article><div>{part(5)}</div></body>") == plain(5)
    assert main_text(f"<body><div><a href=1>One</a><a href=2>Two</a></div><div>{part(3)}</div></body>") == plain(3)


def test_url_rules_and_model(spark):
    labelled = [(f"http://{a}{b}.test/x", int(bad)) for bad, hosts in ((True, ["casino", "pills"]), (False, ["library", "garden", "museum"])) for a in hosts for b in ("", "-one", "-two")]
    pages = ["http://A.Shop.test/en/1", "http://shop.test/de/", "http://xshop.test/de/", "http://casino-three.test", "no scheme", None]
    got = filter_urls(
        spark.createDataFrame(list(enumerate(pages)), "page_id long, url string"), [("block", "test/en/"), ("allow", "shop.test/en/"), ("block", "shop.test/")], spark.createDataFrame(labelled, "url string, blocked int")
    ).orderBy("page_id").collect()
    assert [(r["host"], r["path"], r["rule"], r["verdict"]) for r in got] == [
        ("a.shop.test", "/en/1", "shop.test/en/", "allow"), ("shop.test", "/de/", "shop.test/", "block"), ("xshop.test", "/de/", None, "allow"), ("casino-three.test", "", None, "block"), ("", "", None, "allow"), ("", "", None, "allow"),
    ]


def test_lexicon_finds_one_edit():
    lexicon = Lexicon({"rotten": 3.0, "vile": 2.0})
    assert lexicon.match("rotten") == (3.0, False)
    assert all(lexicon.match(w) == (3.0, True) for w in ("rottn", "rotteen", "motten", "rottex"))
    assert all(lexicon.match(w) is None for w in ("rttn", "vila", "cotton", ""))


@pytest.mark.parametrize(("score", "label", "least"), [(jobs.quality_scores, "quality", 0.9), (jobs.toxicity_scores, "toxic", 0.9)])
def test_classifiers_on_held_out_rows(spark, data_dir, score, label, least):
    folder = f"{data_dir}/sf0.01"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = score(spark, folder).join(labels, "doc_id").where("held_out").select("predicted", label).collect()
    assert sum(a == b for a, b in rows) >= least * len(rows)


def test_empty_tables(spark):
    none = rows_of(spark, []).select("doc_id", "text")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    bench = spark.createDataFrame([], "item_id long, text string")
    never = F.lit(False)
    results = [
        similar_documents(none), dedup_lines(none), find_leaks(none, bench), encode_documents(none), score_texts(none, never), score_quality(none, train_quality(none, labels, never)),
        score_toxicity(none, train_toxicity(none, labels, never)), similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")), extract_pages(spark.createDataFrame([], "page_id long, url string, html string")),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_odd_texts_get_scores(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    documents = rows_of(spark, ODD_TEXTS, extra=True)
    for scored in (score_quality(documents, ByteNetwork()), score_toxicity(documents, train_toxicity(documents, labels, F.lit(False)))):
        assert all(0 <= r["score"] <= 1 for r in scored.collect())
