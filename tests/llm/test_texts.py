"""Near duplicates, benchmark passages, page texts, models and tokens on small made-up texts."""

import hashlib
import os
import random
import tempfile

import numpy as np
import pytest

import corpus_pipeline
from starmart.llm import (
    byte_bpe, decontamination, main_text, near_duplicates, quality_model, token_files, toxicity,
)

SCHEMA = "doc_id long, text string, ids string, score string"


def _rows(spark, texts, ids=None):
    return spark.createDataFrame(
        [(i, t, "x", "y") for i, t in zip(ids or range(len(texts)), texts)], SCHEMA)


def _ngrams(text):
    words = decontamination.words_of(text)
    return {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()


def test_links_match_brute_force(spark):
    rng = random.Random(4)
    texts = []
    for _ in range(12):
        base = [f"w{rng.randrange(3000)}" for _ in range(120)]
        for _ in range(9):
            copy = list(base)
            for _ in range(rng.randrange(6)):
                copy[rng.randrange(120)] = f"n{rng.randrange(3000)}"
            texts.append(" ".join(copy))
    texts += [texts[0], texts[0].upper() + "!", None, None, "", "...", "one two", "One, two", "one"]
    sets = [_ngrams(t) for t in texts]
    distinct = {t: s for t, s in zip(texts, sets) if s}
    links = {t: sum(len(s & o) >= 0.8 * len(s | o) for u, o in distinct.items() if u != t)
             for t, s in distinct.items()}
    got = near_duplicates.near_duplicates(_rows(spark, texts)).orderBy("doc_id").collect()
    assert [r.n_links for r in got] == [links.get(t, 0) for t in texts]
    assert got[0].n_copies == got[108].n_copies == 2 and got[109].class_id == got[0].class_id
    assert [r.class_id for r in got[110:]] == [110, 111, 112, 113, 114, 114, 116]
    kept = near_duplicates.one_of_each(_rows(spark, texts)).collect()
    assert sorted(r.doc_id for r in kept) == sorted({r.class_id for r in got})


def test_near_duplicates_of_odd_rows(spark):
    rows = _rows(spark, ["a b c d e f"] * 4 + [None], [None, 7, 7, 9, None])
    assert {r.class_id for r in near_duplicates.near_duplicates(rows).collect()} == {7, None}
    assert [r.doc_id for r in near_duplicates.one_of_each(rows).orderBy("text").collect()] == [None, 7]
    assert near_duplicates.near_duplicates(rows.limit(0)).count() == 0
    rows = _rows(spark, ["a b", "a b", None, None, "", "-", "é", "😀", "é"], [None, 3, 3, 3, 3, 4, None, 5, None])
    kept = near_duplicates.one_of_each(rows).collect()
    assert {(r.doc_id, r.text) for r in kept} == {
        (3, "a b"), (3, None), (3, ""), (4, "-"), (None, "é"), (5, "😀")} and len(kept) == 6


def test_large_bucket_is_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 7)
    base = [f"w{k}" for k in range(100)]
    texts = [" ".join([*base[:50], f"x{k}", *base[51:]]) for k in range(40)]
    got = near_duplicates.near_duplicates(_rows(spark, texts)).collect()
    assert {(r.class_id, r.n_links) for r in got} == {(0, 39)}


def _plain_hits(words, items, window):
    hit, keys = set(), set()
    for key, item in items:
        size = min(window, len(item))
        for a in range(len(item) - size + 1 if item else 0):
            for b in range(len(words) - size + 1):
                if words[b : b + size] == item[a : a + size]:
                    hit |= set(range(b, b + size))
                    keys.add(key)
    return hit, keys


def test_passages_match_brute_force():
    rng = random.Random(5)
    for _ in range(150):
        draw = lambda n: [rng.choice([b"a", b"b", b"c"]) for _ in range(rng.randrange(n))]
        items = [(k, draw(9)) for k in range(4)]
        words = draw(30)
        runs, keys = decontamination.PassageAutomaton(items, 4).hits(words)
        assert ({k for a, b in runs for k in range(a, b)}, keys) == _plain_hits(words, items, 4)


def test_passages_are_cut(spark):
    passage = " ".join(f"q{k}" for k in range(20))
    prose = " ".join(f"p{k}" for k in range(100))
    items = spark.createDataFrame([(1, passage), (2, None), (None, "")], "item_id long, text string")
    texts = [prose + " " + passage.upper() + "! end", passage, prose, None, "", prose * 9 + " " + passage]
    out = decontamination.remove_passages(_rows(spark, texts), items).orderBy("doc_id").collect()
    assert [(r.doc_id, r.text) for r in out] == [
        (0, prose + " ! end"), (2, prose), (3, None), (4, ""), (5, prose * 9 + " ")]
    found = decontamination.find_passages(_rows(spark, texts), items).orderBy("doc_id").collect()
    assert [(r.n_hit, r.item_ids) for r in found[:4]] == [(20, ["1"]), (20, ["1"]), (0, []), (0, [])]


def test_passages_are_cut_from_texts_of_any_length(spark):
    passage = " ".join(f"q{k}" for k in range(40))
    prose = " ".join(f"p{k}" for k in range(100_000))
    items = spark.createDataFrame([(1, passage), (2, "p5 p6 p7")], "item_id long, text string")
    texts = [f"{prose} {passage} {prose}", "p4 p5 p6 p7 " + "p9 " * 12]
    out = decontamination.remove_passages(_rows(spark, texts), items).orderBy("doc_id").collect()
    # A short item is cut only where it covers much of a text.
    assert [r.text for r in out] == [f"{prose}  {prose}", "p4  " + "p9 " * 12]


def test_main_text_of_a_page():
    page = """<html><head><title>T</title><script>var a="</p>,,,,";</script></head><body>
    <header>Site name</header><div class="cookie-notice"><p>We, use, cookies, all, day.</p></div>
    <div id="menu"><a href=/>Home</a></div><div class=content><h1>Head</h1><p>First &amp; long,
    with&nbsp;commas, <b>bold</b>, and more text so that it counts.<p>Second, which is never closed
    <ul><li>One<li>Two</ul></div><form><input><p>Mail, please</p></form>
    <section id="comments"><p>Nice, very nice, really, I mean it, truly, a lot.</p></section>
    <footer>&copy; 2020</footer></body>"""
    assert main_text.main_text(page).split("\n") == [
        "Head", "First & long, with commas, bold, and more text so that it counts.",
        "Second, which is never closed", "One", "Two"]
    assert [main_text.main_text(x) for x in (None, "", "<p>", "plain", "</p><td>x")] == ["", "", "", "plain", "x"]


def test_wrappers_named_for_their_surroundings_stay():
    prose = "".join(f"<p>Part {k}, with commas, and more words so that it counts.</p>" for k in range(3))
    around = '<div class="sidebar"><p>Read, more, here.</p></div>'
    replies = f'<div id="comments"><ol><li><article class="comment">{"<p>Nice, very nice.</p>" * 40}</article></ol></div>'
    want = [f"Part {k}, with commas, and more words so that it counts." for k in range(3)]
    for wrapper in ('class="content has-sidebar"', 'id="page" class="no-comments"'):
        for tag in ("article", "main", "div"):
            page = f"<body><div {wrapper}><{tag}>{prose}</{tag}>{around}{replies}</div></body>"
            assert main_text.main_text(page).split("\n") == want


def test_article_spread_over_containers_is_whole():
    long = "A long part, with commas, and clauses, and more, so that it wins by far. " * 5
    links = "<a href=/1>Home</a> | <a href=/2>Products</a>"
    page = f"""<body>{links}<div><ul><li><a href=/3>News</a><li><a href=/4>Shop</a></ul>
    <div><p>{long}</p><p>{long}</p></div>bare <b>text</b> of it<div><h3>Next</h3><p>Short.</p></div>
    <h3>List</h3><ul><li>One<li>Two</ul><table><tr><td>3</table><blockquote>Quoted</blockquote></div>
    <section><div><p>The end.</p></div></section></body>"""
    assert main_text.main_text(page).split("\n") == [
        long.strip(), long.strip(), "bare text of it", "Next", "Short.", "List", "One", "Two", "3", "Quoted",
        "The end."]


def test_page_columns_stay(spark):
    pages = spark.createDataFrame([(1, None, "old"), (2, "<p>a  b</p>", None)], "page_id int, html string, text string")
    assert [tuple(r) for r in main_text.extract_main_text(pages).collect()] == [(1, ""), (2, "a b")]


def test_lexicon_finds_disguised_terms(spark):
    rng = random.Random(6)  # the rude word is made up
    words = [f"word{a}{b}" for a in "abcdefgh" for b in "abcdefgh"]
    draw = lambda: [rng.choice(words) for _ in range(30)]
    rows = [(" ".join([*draw(), "grobnik" * (k % 2)]), k % 2) for k in range(400)]
    terms = toxicity.learn_lexicon(spark.createDataFrame(rows, "text string, label int"))
    assert [t.text for t in terms] == [toxicity.fold_text("grobnik")]
    texts = ["you GR0BN1K", "you grоbnik", "grobnikly", "a fine grobnik stew", "", None]
    lexicon = toxicity.Lexicon(terms, ["grobnik stew"])
    assert [lexicon.score(t) > 0.7 for t in texts] == [True, True, False, False, False, False]
    scored = toxicity.score_toxicity(_rows(spark, texts), terms)
    assert scored.count() == 6 and scored.columns == ["doc_id", "text", "ids", "score"]
    assert toxicity.learn_lexicon(spark.createDataFrame([], "text string, label int")) == []


def test_score_follows_density_and_leaves_numbers_alone():
    lexicon = toxicity.Lexicon([toxicity.Term(toxicity.fold_text("ass"), False, 3.0)])  # a made-up lexicon
    assert lexicon.score("our flight 455 leaves at noon") == 0 < lexicon.score("4ss") == lexicon.score("a55")
    for text in ("ass " + "word " * 300, "ass " + "word " * 30):
        assert lexicon.score(text * 50) == pytest.approx(lexicon.score(text))


def test_harmless_phrases_are_learned(spark):
    rng = random.Random(9)  # the rude word is made up
    draw = lambda: " ".join(f"w{rng.randrange(10**6)}" for _ in range(9))
    rows = [(f"{draw()} you grobnik {draw()}", 1) for _ in range(60)]
    rows += [(f"{draw()} {'fine Grobnik stew' if k < 5 else ''} {draw()}", 0) for k in range(3000)]
    lexicon = toxicity.Lexicon(toxicity.learn_lexicon(spark.createDataFrame(rows, "text string, label int")))
    assert [lexicon.score(t) > 0.7 for t in ("you grobnik", "grobnik stew", "a grobnik")] == [True, False, True]


def test_lexicon_keeps_forms_and_rare_terms(spark):
    rng = random.Random(8)  # the rude words are made up
    draw = lambda: " ".join(f"{rng.randrange(10**9)}" for _ in range(6))
    rude = ["grobnik"] * 420 + ["grobniks"] * 90 + ["grobnikish"] * 86 + ["fub"] * 4
    rows = [(f"{draw()} {word}", 1) for word in rude]
    rows += [(f"{draw()} {'grobnitz' if k % 12 == 0 else ''}", 0) for k in range(15000)]
    lexicon = toxicity.Lexicon(toxicity.learn_lexicon(spark.createDataFrame(rows, "text string, label int")))
    assert all(lexicon.score(t) > 0.5 for t in ("grobnik", "you grobniks", "grobnikish", "a fub"))
    both = toxicity.Lexicon([toxicity.Term("grob", True, 2.0), toxicity.Term("grob", False, 3.0)])
    assert [both.weight(t) for t in ("grob", "grobs", "grob grobs")] == [3, 2, 5]


def test_quality_model_without_negatives(spark):
    rng = random.Random(7)
    good = lambda: " ".join(f"w{rng.randrange(900)}" for _ in range(80))
    bad = lambda: " ".join(f"W{rng.randrange(900)}!!" for _ in range(80))
    rows = [(k, bad() if k % 4 == 0 else good(), 1 if k % 4 and k < 150 else None) for k in range(600)]
    scored = quality_model.score_quality(
        spark.createDataFrame([*rows, (-1, None, None)], "doc_id long, text string, label int")
        .selectExpr("*", "'a' AS cell", "'b' AS every", "'c' AS score"))
    assert scored.columns == ["doc_id", "cell", "every", "score"]
    scored = scored.collect()
    assert {r.cell for r in scored} == {"a"} and all((r.score >= 0.7) == (r.doc_id % 4 != 0) for r in scored if r.doc_id >= 0)
    assert len(scored) == 601


TEXTS = ["Hello, world!  it's\n\n fine ", None, "", "don'tll '", "é\xa0😀 １２ x", "a" * 3000, "<|endoftext|>", "Hi"]


def test_ids_match_the_library_and_decode(spark):
    tiktoken = pytest.importorskip("tiktoken")
    lines = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE))
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    library = tiktoken.Encoding("x", pat_str=pattern, mergeable_ranks=byte_bpe._ranks(lines), special_tokens={})
    encoded = byte_bpe.encode_texts(_rows(spark, TEXTS), lines)
    rows = byte_bpe.decode_ids(encoded, lines).orderBy("doc_id").collect()
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in rows] == [library.encode_ordinary(t or "") for t in TEXTS]
    assert [bytes(r.decoded).decode() for r in rows] == [t or "" for t in TEXTS]


def test_corpus_ids_decode_to_the_texts(spark):
    rows = corpus_pipeline.encode(spark, _rows(spark, TEXTS).drop("ids"), "").orderBy("doc_id").collect()
    assert [r.decoded_sha256 for r in rows] == [hashlib.sha256((t or "").encode()).hexdigest() for t in TEXTS]


def test_token_files_round_trip(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    library = Tokenizer.from_str(definition)
    library.encode_special_tokens = True
    ids = [5, 3, None, 9, 1, 3, 12, 0]
    for rows in (list(zip(ids, TEXTS)), []):
        folder = tempfile.mkdtemp() + "/tokens"
        documents = _rows(spark, [t for _, t in rows], [i for i, _ in rows]).repartition(3)
        token_files.write_token_files(documents, definition, folder)
        got = token_files.read_token_files(spark, folder).orderBy("start").collect()
        want = sorted((-1 if i is None else i, [*library.encode(t or "", add_special_tokens=False).ids, 0])
                      for i, t in rows)
        assert sorted((-1 if r.doc_id is None else r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in got) == want
        assert [r.start for r in got] == [sum(len(r.ids) // 4 for r in got[:k]) for k in range(len(got))]
        assert [r.doc_id for r in got] == sorted((r.doc_id for r in got), key=lambda i: -1 if i is None else i)
