"""Operators on single texts against plain Python, on small rows that include odd ones."""


import random
import re
from html import unescape
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from cosmoseg.llm import contamination, html, huffman, language_model, quality, tokens, toxicity, urls
from cosmoseg.llm.sorted_table import Table, table_of
from cosmoseg.session import checkpoint_dir

# Texts made up for the tests: null, empty, blank, repeated, very long and mixed ones.
LONG = " ".join(f"w{k}" for k in range(30_000))
REPEATED = "one two three four five six seven eight " * 3
TEXTS = [None, "", " \n\t", "A b", REPEATED, LONG, "Ärger <b> *** x\nx\nx\n", "Σας ＡＢ é\x00\x1c q"]


def frame(spark, texts, **extra):
    """Documents with the given texts, a repeated row and columns named like results."""
    rows = [(k, t, "en", None, 0, 0) for k, t in enumerate(texts)]
    return spark.createDataFrame(
        [*rows, rows[-1]] if rows else [],
        "doc_id long, text string, lang string, source string, n_words int, found int")


@pytest.mark.parametrize("url, host, path, rule, verdict", [
    ("http://a.example.net/en/1?x", "a.example.net", "/en/1", "example.net/en/", "allow"),
    ("http://A.NET/b#c", "a.net", "/b", "net/", "block"),
    ("http://example.com/de", "example.com", "/de", None, "allow"),
    ("http://x.example.com/de/", "x.example.com", "/de/", "example.com/de/", "block"),
    ("http://planet", "planet", "", None, "allow"),
    ("no address", "", "", None, "allow"),
    (None, "", "", None, "allow"),
])
def test_url_rules(spark, url, host, path, rule, verdict):
    pages = spark.createDataFrame([(1, url, "own")], "page_id long, url string, host string")
    assert tuple(urls.judge_urls(pages).head()) == (1, host, path, rule, verdict)


def test_trie_finds_the_longest_rule():
    trie = urls.RuleTrie([urls.Rule("allow", "b.c", "/en"), urls.Rule("block", "c", "/english/"),
                          urls.Rule("allow", "c"), urls.Rule("block", "c")])
    assert trie.match("a.b.c", "/english/x").name == "c/english/"
    assert trie.match("a.b.c", "/ens").name == "b.c/en"
    assert trie.match("c", "/").verdict == "block"


def quality_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    seen, repeated = {}, set()
    for k in range(len(words) - 7):
        seen.setdefault(tuple(words[k:k + 8]), []).append(k)
    for places in seen.values():
        if len(places) > 1:
            repeated |= {p + k for p in places for k in range(8)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(repeated))


def test_quality_counts_and_limits(spark):
    got = {r.doc_id: r for r in quality.judge_quality(frame(spark, TEXTS)).collect()}
    for k, text in enumerate(TEXTS):
        r = got[k]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words
                ) == quality_counts(text)
    assert not got[4].kept and got[5].kept
    assert quality.judge_quality(frame(spark, [])).count() == 0


def test_limits_follow_the_group(spark):
    plain, marked = "word " * 3 + "a b c d e f g h i j k l m n o p q r s t u v w {0}", "#a " * 30
    docs = [(k, plain.format(k), "en", "x") for k in range(300)] + [(300, marked + "b", "en", "x")]
    docs += [(400 + k, f"#{k} " + " ".join(f"#v{k + j}" for j in range(30)), "en", "tags")
             for k in range(300)]
    judged = quality.judge_quality(spark.createDataFrame(
        docs, "doc_id long, text string, lang string, source string"))
    assert [r.doc_id for r in judged.filter("not kept").collect()] == [300]


def test_limits_equal_quantiles_and_repeat(spark):
    rng = np.random.default_rng(6)
    rows = [("en" if k % 3 else None, f"s{k % 2}", float(x), float(x) / 9, float(x) * 3)
            for k, x in enumerate(rng.gamma(2, 0.3, 3000))]
    columns = ["lang", "source", *quality.MEASURES]
    measured = spark.createDataFrame(rows, "lang string, source string, " + ", ".join(
        f"{m} double" for m in quality.MEASURES))
    got = sorted(map(str, quality.limits(measured).collect()))
    assert got == sorted(map(str, quality.limits(measured.repartition(9)).collect())) and len(got) == 4

    def fence(keep, m):
        low, high = np.quantile([r[columns.index(m)] for r in rows if keep(r)], [0.25, 0.75])
        return high + quality.FENCE * max(high - low, quality.MEASURES[m])

    for r in quality.limits(measured).collect():
        for m in quality.MEASURES:
            own = fence(lambda x: x[:2] == (r.limit_lang, r.limit_source), m)
            assert r.limits[f"max_{m}"] == pytest.approx(own, rel=0.12)


def test_contamination(spark):
    passage = " ".join(f"word{k}" for k in range(20))
    items = spark.createDataFrame([(7, passage), (10, "short Item"), (11, None), (None, passage)],
                                  "item_id long, text string")
    docs = [passage.upper() + " and more", "x " * 300 + passage, "a short item here", None, "--", ""]
    got = {r.doc_id: r for r in contamination.contamination(frame(spark, docs), items).collect()}
    assert [(got[k].n_words, got[k].n_hit, got[k].items, got[k].contaminated)
            for k in range(len(docs))] == [
        (22, 20, ["7"], True), (320, 20, ["7"], True), (4, 2, ["10"], True),
        (0, 0, [], False), (0, 0, [], False), (0, 0, [], False)]
    left = contamination.remove_contaminated(frame(spark, docs), items)
    assert sorted(r.doc_id for r in left.collect()) == [3, 4, 5, 5]
    assert left.columns == frame(spark, docs).columns
    assert contamination.remove_contaminated(frame(spark, docs), items.limit(0)).count() == 7


@pytest.mark.parametrize("in_scan, in_broadcast", [(1000, 0), (0, 1000), (0, 0)])
def test_contamination_equals_brute_force(spark, monkeypatch, in_scan, in_broadcast):
    monkeypatch.setattr(contamination, "IN_SCAN", in_scan)
    monkeypatch.setattr(contamination, "IN_BROADCAST", in_broadcast)
    draw, window = random.Random(3), 4

    def made_up(longest):
        return " ".join(draw.choice("abcdefgh") for _ in range(draw.randint(0, longest)))

    items = {f"i{k}": made_up(9) for k in range(12)}
    docs = [made_up(60) for _ in range(80)] + ["", None, "a b c d " * 500]

    def expected(text):
        words, hit, holders = (text or "").split(), set(), set()
        for item, passage in items.items():
            of = passage.split()
            size = min(window, len(of))
            grams = {tuple(of[i:i + size]) for i in range(len(of) - size + 1)} if of else set()
            for i in range(len(words) - size + 1):
                if tuple(words[i:i + size]) in grams:
                    hit.update(range(i, i + size))
                    holders.add(item)
        return len(words), len(hit), sorted(holders), bool(hit) and 20 * len(hit) >= len(words)

    rows = spark.createDataFrame([(k, text) for k, text in enumerate(docs)], "doc_id long, text string")
    benchmark = spark.createDataFrame(list(items.items()), "item_id string, text string")
    got = {r.doc_id: tuple(r)[1:] for r in
           contamination.contamination(rows, benchmark, window).collect()}
    assert got == {k: expected(text) for k, text in enumerate(docs)}
    left = contamination.remove_contaminated(rows.union(rows), benchmark, window)
    assert left.columns == rows.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(
        2 * [k for k, text in enumerate(docs) if not expected(text)[3]])


def test_main_text(spark):
    page = """<body><nav>Menu</nav><div class="cookie-notice">Accept</div><article><h1>T&eacute;st</h1>
      <p>One <b>two</b><br>three<p>Four &amp; more<ul><li>a<li>b</ul><div id="comments"><p>Me too</div>
      <script>var a = "</p>";</script></article><footer>(c)</footer>"""
    rows = [(1, "http://a/1", page), (2, None, None), (3, "x", "<p>plain"), (3, "x", "<p>plain")]
    got = html.main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert sorted((r.page_id, r.text) for r in got.collect()) == [
        (1, unescape("T&eacute;st\nOne two three\nFour & more\na\nb")), (2, ""), (3, "plain"), (3, "plain")]


def test_runs_that_most_pages_of_a_host_hold_are_removed(spark):
    common = "please tell your friends about this fine site today"
    rows = [(k, "http://h/" + str(k), f"<p>own text {k}<p>{common}<p>{k} end") for k in range(30)]
    rows += [(100 + k, "http://other/", f"<p>{common}") for k in range(3)]
    got = {r.page_id: r.text for r in html.main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[4] == "own text 4\n4 end"
    assert got[101] == common


def test_copies_of_a_page_count_once_on_its_host(spark):
    article = "one article that was fetched again and again from its host"
    rows = [(k, f"http://h/{k}", f"<p>{article}") for k in range(40)]
    rows += [(100 + k, f"http://h/{k}", f"<p>text {k} of its own") for k in range(25)]
    got = {r.page_id: r.text for r in html.main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[7] == article and got[103] == "text 3 of its own"


def test_articles_are_never_left_out_for_names_around_them():
    page = """<div class="{}">Menu<{} class="{}"><p>The article <span class="ad">Buy</span>goes
      on <script>x</script>here</article></div><div class="comments"><article>Me too</article></div>"""
    for names in [("content has-sidebar", "article", "post"), ("x", "article", "post social-policy"),
                  ("site-header", "article", "a"), ("sidebar", "article id=x", "b")]:
        assert html.text_blocks(page.format(*names))[0] == "The article goes on here", names
    assert html.text_blocks("<p>Body text<div class=comments><article>Me too</article></div>") == ["Body text"]
    assert html.text_blocks("<aside><article>Other</article></aside><p>x") == ["x"]


def test_versions_of_an_article_stay_whole(spark):
    article = " ".join(f"word{k}" for k in range(200))
    rows = [(k, f"http://h/{k}", f"<article><p>{article}<p>version {k}</article>") for k in range(3)]
    got = html.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted((r.page_id, r.text) for r in got) == [(k, f"{article}\nversion {k}") for k in range(3)]
    assert html.main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_shared_runs_equal_a_count_of_all_runs():
    rng = np.random.default_rng(8)
    for size in (3, 5, 12):
        pages = [" ".join(rng.choice(list("ab"), rng.integers(0, 60))) for _ in range(size)]
        held = [{tuple(w[k:k + 8]) for k in range(len(w) - 7)} for w in map(str.split, pages)]
        want = {r for r in set().union(*held) if sum(r in h for h in held) >= max(3, 0.6 * size)}
        codes = {int(html.run_codes(html.word_codes(" ".join(r)))[0]) for r in want}
        found = html.shared_runs(pages).tolist()
        assert set(found) == codes and len(found) == len(codes)


@pytest.mark.parametrize("pages, part", [(4, html.PART), (30, 200)])
def test_repeated_runs_of_small_hosts_and_of_hosts_in_parts(spark, monkeypatch, pages, part):
    monkeypatch.setattr(html, "PART", part)
    monkeypatch.setattr(html, "PART_PAGES", 10)
    notice = "we are closed on the first monday of every month"
    rows = [(k, f"http://h/{k}", f"<p>this is page {k}<p>{notice}") for k in range(pages)]
    rows += [(100 + k, f"http://two/{k}", f"<p>this is page {k}<p>{notice}") for k in range(2)]
    got = {r.page_id: r.text for r in html.main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [got[k] for k in range(pages)] == [f"this is page {k}" for k in range(pages)]
    assert got[101] == f"this is page 1\n{notice}"


@pytest.mark.parametrize("n, kinds", [(0, 3), (1, 1), (64, 1), (65, 2), (5000, 400), (60_000, 40_000)])
def test_huffman_round_trip(n, kinds):
    ids = np.minimum(np.random.default_rng(1).zipf(1.3, n), kinds) - 1
    lengths = huffman.code_lengths(np.bincount(ids, minlength=kinds))
    assert lengths.max(initial=0) <= huffman.LONGEST
    code = huffman.Code.of(lengths)
    if n:
        assert (code.decode(*code.encode(ids), n) == ids).all()


@pytest.mark.parametrize("name, spaces", [("word_bpe_49k.json", False), ("byte_bpe_50k.json", True)])
def test_word_encoder_equals_the_tokenizer(name, spaces):
    path = tokens.tokenizer_path(name)
    whole = Tokenizer.from_file(path)
    letters, random = list(" \n\t\x1c　'sS!.,<|>ab1é́Σ日"), np.random.default_rng(2)
    letters += ["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"]
    texts = TEXTS + ["see <|endoftext|> here", "<|endoftext|>"] + ["".join(random.choice(letters, k % 25)) for k in range(3000)]
    with open(path, "rb") as file:
        got = tokens.WordEncoder(file.read(), spaces).encode(texts, 7)
    for text, ids in zip(texts, got):
        want = whole.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == [*want, 7], repr(text)


@pytest.mark.parametrize("name, spaces", [("word_bpe_49k.json", False), ("byte_bpe_50k.json", True)])
def test_word_encoder_takes_every_latin_letter(name, spaces):
    path = tokens.tokenizer_path(name)
    whole = Tokenizer.from_file(path)
    texts = ["İstanbul", *(f"in {chr(c)}st{chr(c)}n." for c in range(0x250) if chr(c).isalpha())]
    with open(path, "rb") as file:
        got = tokens.WordEncoder(file.read(), spaces).encode(texts, 7)
    for text, ids in zip(texts, got):
        want = whole.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == [*want, 7], repr(text)


def test_language_model_is_a_distribution(spark, tmp_path):
    docs = frame(spark, ["a b a c", "a b d", "b a b", None, "d d d a b"])
    model = language_model.train(docs, str(tmp_path / "model"))
    words = np.concatenate([language_model.tokens(["a b c d"])[0], [np.uint64(99)]])
    for before in (*words, language_model.START):
        logs, n = language_model.log_probabilities(model, np.full(len(words), before), words)
        assert (10 ** logs).sum() == pytest.approx(1)
    assert n.tolist() == [6, 6, 1, 7, 6, 0]
    got = {r.doc_id: r for r in language_model.score(docs, model).collect()}
    assert got[3].n_tokens == 1 and got[0].score > got[4].score * 5


def test_language_model_of_no_documents(spark, tmp_path):
    docs = frame(spark, ["a b", None])
    model = language_model.train(docs.limit(0), str(tmp_path / "model"))
    got = language_model.score(docs, model).select("n_tokens", "n_known", "base_score", "score").collect()
    assert {tuple(r) for r in got} == {(3, 0, 0.0, 0.0), (1, 0, 0.0, 0.0)}
    assert language_model.score(docs.limit(0), model).count() == 0


def test_language_model_looks_at_more_than_one_word_before(spark, tmp_path):
    docs = frame(spark, ["a x b", "c x d"] * 20)
    model = language_model.train(docs, str(tmp_path / "model"))
    a, x, b, c, d, end = language_model.tokens(["a x b c d"])[0]
    words = np.array([a, x, b, c, d, end, 99], np.uint64)
    for before in ([x, a], [x, c], [b, x], [a, language_model.START], [language_model.START] * 2, [a, b]):
        logs = language_model.log_probabilities(model, np.repeat([before], len(words), axis=0).T, words)[0]
        assert (10 ** logs).sum() == pytest.approx(1)
    near = np.array([[x, x], [a, c]], np.uint64)
    after_a, after_c = language_model.log_probabilities(model, near, np.array([b, b]))[0]
    assert after_a > after_c + 1


def test_language_model_takes_little_room(spark, tmp_path):
    rng = np.random.default_rng(5)
    texts = [" ".join(f"w{x}" for x in rng.integers(0, 2000, 99)) for _ in range(400)]  # made up
    scratch = Path(checkpoint_dir(spark).removeprefix("file:"))
    before = set(scratch.iterdir()) if scratch.exists() else set()
    model = language_model.train(frame(spark, texts), str(tmp_path / "model"))
    assert model.total == 100 * 401 and model.distinct == 2001
    # nearly all of the trigrams and the pairs before them are distinct
    assert sum(x.stat().st_size for x in tmp_path.rglob("*") if x.is_file()) < 20 * model.total
    assert (set(scratch.iterdir()) if scratch.exists() else set()) == before


def test_sorted_table_finds_every_record():
    rng = np.random.default_rng(2)
    keys = np.unique(rng.integers(0, 1 << 64, 5000, np.uint64))
    records = np.zeros(len(keys), [("n", "<u4"), ("m", "<u8")])
    records["n"], records["m"] = rng.integers(0, 40, (2, len(keys)))  # more kinds than COMMON
    table = Table(table_of(keys, records), records.dtype)
    order = rng.permutation(len(keys))
    assert (table.find(keys[order]) == records[order]).all()
    assert not table.find(keys + np.uint64(1 << 30))["m"].any()
    for few in (0, 1):
        table = Table(table_of(keys[:few], records[:few]), records.dtype)
        assert (table.find(keys[:few]) == records[:few]).all() and not table.find(keys[1:])["n"].any()


def test_toxicity_on_held_out_texts(spark):
    # Invented sentences; the insults mark the toxic ones.
    rng = np.random.default_rng(3)
    rows = []
    for k in range(600):
        words = [f"w{x}" for x in rng.integers(0, 300, 40)]
        toxic = k % 4 == 0
        if toxic:
            words[int(rng.integers(0, 40))] = ["idiot", "moron"][k // 4 % 2]
        rows.append((k, " ".join(words), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(docs, docs.filter("doc_id < 400").select("doc_id", "toxic"))
    apart = toxicity.score(docs.filter("doc_id >= 400"), model).collect()
    right = sum((r.toxicity >= toxicity.THRESHOLD) == r.toxic for r in apart)
    assert right >= 0.95 * len(apart)
    none = toxicity.train(docs, docs.limit(0).select("doc_id", "toxic"))
    assert toxicity.score(frame(spark, TEXTS), none).filter("toxicity < 0.3").count() == len(TEXTS) + 1


