"""Each operator on small made-up rows, against plain Python, round trips or known answers."""

import hashlib
import os
import random

import numpy as np
import pytest

from sentvault.llm import (
    dialogue_views,
    exact_copies,
    host_trust,
    mixing,
    page_language,
    personal_data,
    piece_sampling,
    quality_rules,
    similarity_join,
    web_text,
)

DOCS = "doc_id long, text string"


def _words(seed, n):
    rng = random.Random(seed)
    return [f"w{rng.randrange(5000)}" for _ in range(n)]


def test_exact_copies_keep_the_largest_id(spark):
    rows = [(1, "Ab É"), (2, "aB É"), (3, "ab é"), (4, None), (5, ""), (5, ""), (None, "x")]
    got = exact_copies.copy_groups(spark.createDataFrame(rows, DOCS)).collect()
    by_id = {r.doc_id: r for r in got}
    assert len(got) == 7 and by_id[1].keep_id == 2 and by_id[3].keep_id == 3 and by_id[4].keep_id == 5
    assert sum(r.kept for r in got) == 4 and by_id[4].group_size == 3
    assert by_id[1].text_sha256 == hashlib.sha256("ab É".encode()).hexdigest()
    extra = spark.createDataFrame([(1, "A", "x"), (2, "a", "y")], "doc_id long, text string, digest string")
    assert [tuple(r) for r in exact_copies.drop_exact_copies(extra).collect()] == [(2, "a", "y")]


def test_similarity_join_equals_brute_force(spark):
    rows = []
    for g in range(12):
        base = _words(g, 120)
        rows.append((len(rows), " ".join(base)))
        for k in range(6):
            words = list(base)
            for at in random.Random(100 * g + k).sample(range(120), k):
                words[at] = "changed"
            rows.append((len(rows), "  ".join(words)))
    rows += [(900, None), (901, ""), (902, "one two"), (903, "ONE\ttwo"), (None, "one two")]

    def grams(text):
        w = (text or "").lower().split()
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets = {i: grams(t) for i, t in rows if i is not None}
    root = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = {i: new if r == old else r for i, r in root.items()}
    docs = spark.createDataFrame(rows, DOCS)
    for small in (2000, 3):  # nodes above the limit are split
        got = {r.doc_id: r.class_id for r in similarity_join.similarity_groups(docs, small=small).collect()}
        assert got == root


def test_pairs_just_similar_enough_are_found(spark):
    rows = []
    for g in range(400):
        base = _words(g, 224)  # 220 shingles
        # Cutting c words at the end leaves 220 - c of 220 shingles.
        rows += [(2 * g, " ".join(base)), (2 * g + 1, " ".join(base[: 224 - 33 - g % 11]))]
    got = similarity_join.similarity_groups(spark.createDataFrame(rows, DOCS)).filter("n_links = 1").count()
    assert got >= 0.99 * len(rows)


def test_all_links_of_a_large_group_count(spark, monkeypatch):
    base = _words(1, 100)
    docs = spark.createDataFrame([(i, " ".join([*base, f"end{i}"])) for i in range(150)] + [(150, " ".join([*base, "end0"]))], DOCS)
    for block in (similarity_join.BLOCK, 4000):  # the group fits one block, or takes several
        monkeypatch.setattr(similarity_join, "BLOCK", block)
        got = similarity_join.similarity_groups(docs).collect()
        assert len(got) == 151 and {(r.class_id, r.n_links) for r in got} == {(0, 149)}


def test_links_beside_the_most_copied_texts_are_found(spark):
    base, tail = _words(2, 404), _words(3, 8)
    # Twelve variants with two copies each; one longer text; one that is similar to the longer text alone.
    rows = [(i, " ".join([*base, f"end{i % 12}"])) for i in range(24)]
    rows += [(50, " ".join(base + tail)), (51, " ".join(base[81:] + tail))]
    got = {r.doc_id: (r.class_id, r.n_links) for r in similarity_join.similarity_groups(spark.createDataFrame(rows, DOCS), small=3).collect()}
    assert got == {i: (0, 12) for i in range(24)} | {50: (0, 13), 51: (0, 1)}


def test_components_of_a_chain(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 102), (101, 102)], "a long, b long")
    got = {r.id: r.root for r in similarity_join.components(chain).collect()}
    assert got == {i: 0 for i in range(41)} | {100: 100, 101: 100, 102: 100}


def test_quality_statistics_and_rules(spark):
    text = "a b c d e f\na b c d e f\n \n# x|y é"
    row = quality_rules.with_statistics(spark.createDataFrame([(1, text)], DOCS)).first()[quality_rules.STATS]
    assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (15, 17, 2, 1, 12)
    docs = [(i, " ".join(_words(i, 40)) if i % 4 else " ".join(w + "#$%" for w in _words(i, 40))) for i in range(400)] + [(400, None)]
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(400)] + [(None, 1), (5, None)], "doc_id long, quality int")
    frame = spark.createDataFrame(docs, DOCS)
    rules = quality_rules.fit_quality_rules(frame, labels)
    kept = {r.doc_id for r in quality_rules.judged(frame, rules).filter("kept").collect()}
    assert kept == {i for i in range(400) if i % 4}
    assert not quality_rules.fit_quality_rules(frame, labels.filter("quality = 1")).rules


def test_mix_flattens_sources_without_losing_documents(spark):
    rows = [(i, "a b c d", "big" if i < 6000 else "small" if i < 6600 else None) for i in range(6700)]
    got = mixing.mixed(spark.createDataFrame(rows, DOCS + ", source string"), max_repeats=2.0).groupBy("source").count().collect()
    n = {r["source"]: r["count"] for r in got}
    assert n["big"] == 6000 and 1.9 * 100 <= n[None] <= 200 and 600 < n["small"] < 1200
    assert mixing.mixed(spark.createDataFrame([], DOCS + ", source string")).count() == 0


def test_mix_keeps_columns_named_like_its_own(spark):
    frame = spark.createDataFrame([(i, "a b", "s", f"w{i}", i) for i in range(50)], DOCS + ", source string, weight string, epoch int")
    again = mixing.mixed(mixing.mixed(frame))
    assert again.columns == [*frame.columns, "mix_source", "mix_block", "mix_weight", "mix_epoch", "mix_position"]
    assert {(r.doc_id, r.weight, r.epoch) for r in again.collect()} == {(i, f"w{i}", i) for i in range(50)}


def test_pieces_restore_every_text_and_repeat_by_key():
    sampler = piece_sampling.load_sampler(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = ["Hello  world,\n\n a▁b \U0001f600", "", " ", "x" * 5000, "tail \n", "...,!? a.b"]
    keys = np.arange(len(texts), dtype=np.uint64)
    ids, begins = sampler.encode(texts, keys)
    for i, text in enumerate(texts):
        own = ids[begins[i] : begins[i + 1]]
        assert sampler.decode(own) == text
        assert (sampler.encode([text], keys[i : i + 1])[0] == own).all()


def test_long_texts_are_segmented_in_runs_with_the_same_result(spark, monkeypatch):
    sampler = piece_sampling.load_sampler(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    text = "Some words, (and marks)  with\n\nspaces; é " * 300 + "x" * 700
    key = np.array([7], np.uint64)
    whole = sampler.encode([text], key)[0]
    monkeypatch.setattr(piece_sampling, "PIECE", 500)
    ids, right = sampler.encode_long(text, key[0])
    assert right and (ids == whole).all()


def test_each_pass_over_a_document_draws_anew(spark):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rows = spark.createDataFrame([(1, "some ordinary words to segment " * 5, e) for e in (1, 1, 2)], DOCS + ", epoch int")
    got = piece_sampling.encode_documents(rows, model, sharpness=0.3, epoch="epoch", kept=("epoch",)).collect()
    first, again, second = (r.pieces for r in sorted(got, key=lambda r: r.epoch))
    assert first == again != second and all(r.lossless for r in got)


def test_pieces_are_drawn_from_the_lattice_of_the_whole_text():
    sampler = piece_sampling.load_sampler(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    text = ' a@www.example.com, (word) "x" 1.5,2'
    ids = {p.decode(): i for i, p in enumerate(sampler.spelled) if sampler.log_p[i] > -np.inf}
    arcs = [(a, b, np.exp(sampler.log_p[ids[text[a:b]]])) for a in range(len(text)) for b in range(a + 1, len(text) + 1) if text[a:b] in ids]
    before, after = np.eye(1, len(text) + 1)[0], np.eye(1, len(text) + 1, len(text))[0]
    for a, b, p in arcs:
        before[b] += before[a] * p
    for a, b, p in reversed(arcs):
        after[a] += p * after[b]
    n, drawn = 4000, {}
    pieces, begins = sampler.encode([text[1:]] * n, piece_sampling.mixed(np.arange(n, dtype=np.uint64)))
    for i, j in zip(begins, begins[1:]):
        at = 0
        for piece in pieces[i:j]:
            end = at + len(sampler.spelled[piece].decode())
            drawn[at, end] = drawn.get((at, end), 0) + 1
            at = end
    for a, b, p in arcs:
        share = before[a] * p * after[b] / after[0]
        assert abs(drawn.get((a, b), 0) - n * share) <= 5 * np.sqrt(n * share * (1 - min(share, 1))) + 3, text[a:b]


def test_main_text_without_furniture():
    page = """<html><head><title>T</title></head><body><nav><a href=/a>Menu</a></nav><div class="cookie notice">We use
      it for the site and you</div><article><h1>Head &amp; tail</h1><p>It was <b>one</b> of   the days that we had to go
      to the sea with all of them, and it was good.<p>Short</article><div id=comments>He said it was not for me</div>
      <footer>&copy; me</footer><script>var a = "<p>no</p>"</script>"""
    want = "Head & tail It was one of the days that we had to go to the sea with all of them, and it was good. Short"
    assert web_text.main_text(page) == want
    assert web_text.main_text(None) == web_text.main_text("<p") == ""


def test_drawings_are_left_out_and_formulas_read():
    page = "<article><p>Before <svg class='i'/> it <svg width=2><text>drawn</text></svg> is <math/><math><mi>x</mi></math> after</article>"
    assert web_text.main_text(page) == "Before it is x after"


def test_main_text_in_containers_whose_attributes_only_resemble_furniture():
    text = "It was one of the days that we had to go to the sea with all of them, and it was good for us."
    for kept in ('style="overflow:hidden"', 'class="overflow-hidden"', 'class="has-sidebar"', 'class="content no-sidebar"', 'aria-hidden="false"'):
        assert web_text.main_text(f"<div {kept}><p>{text}</div>") == text
    assert web_text.main_text(f'<div class="sidebar"><div class="post"><p>{text}</div><div>Short</div></div>') == text
    for gone in ("hidden", 'style="display: none"', 'class="box ad"', 'id="cookie-banner"', "class=comments2"):
        assert web_text.main_text(f"<div {gone}><p>{text}</div>") == ""


def test_host_rules_and_spread_of_distrust(spark):
    link = '<a href="https://bad.net/x">'
    rows = [(1, "http://WWW.a.com/en/1?q", None), (2, "https://bad.net/es/", ""), (3, "http://friend.org", link), (4, "x", None), (5, None, None)]
    rules = [host_trust.Rule("com", "/", True), host_trust.Rule("net", "/es/", False), host_trust.Rule("a.com", "/en/", False)]
    got = {r.page_id: tuple(r)[1:] for r in host_trust.judged_pages(spark.createDataFrame(rows, "page_id long, url string, html string"), rules, 0.1).collect()}
    assert got[1] == ("www.a.com", "/en/1", "a.com/en/", "block") and got[2][3] == "block"
    assert got[3] == ("friend.org", "", None, "block") and got[4] == got[5] == ("", "", None, "allow")


def test_distrust_blocks_by_default_and_ignores_unrelated_links(spark):
    rules = [host_trust.Rule("bad.net", "/x", False), host_trust.Rule("alone.net", "/x", False), host_trust.Rule("good.org", "/", True)]
    pages = [(1, "http://alone.net/x", None), (2, "http://alone.net/x", None), (3, "http://alone.net/x", None), (4, "http://alone.net/y", None)]
    link = lambda *hosts: "".join(f'<a href="http://{h}/x">' for h in hosts)
    linked = [(10, "http://bad.net/x", ""), (11, "http://one.org/", link("bad.net")), (12, "http://two.org/", link("bad.net"))]
    linked += [(13, "http://good.org/", ""), (14, "http://both.org/", link("bad.net", "good.org"))]
    for rows in (pages, pages + linked):
        got = {r.page_id: r.verdict for r in host_trust.judged_pages(spark.createDataFrame(rows, "page_id long, url string, html string"), rules).collect()}
        assert got[4] == "block"
    assert got[11] == got[12] == "block" and got[13] == got[14] == "allow"


def test_language_from_text_and_markup(spark):
    english, german = "the house and the sea with all of them ", "das haus und die see mit allen von ihnen "
    docs = [(i, (english if i % 2 else german) * 3, "en" if i % 2 else "de") for i in range(40)]
    page = lambda lang, text: f"<html lang={lang}><article><p>{text * 3}</article>"
    pages = [(i, f"http://h{i % 3}.org/", page("en", english) if i % 2 else page("de", german)) for i in range(40)]
    pages += [(50, None, None), (51, "http://h1.org/", "<html lang='de'>"), (52, None, f"<!--{' ' * 30_000}--><html lang='de'>")]
    got = page_language.page_languages(
        spark.createDataFrame(pages, "page_id long, url string, html string"), spark.createDataFrame(docs, DOCS + ", lang string")
    ).collect()
    lang = {r.page_id: r.lang for r in got}
    assert len(got) == 43 and all(lang[i] == ("en" if i % 2 else "de") for i in range(40)) and lang[51] == "de"
    assert {r.page_id: r.declared_lang for r in got}[52] == "de"


def test_pages_without_text_do_not_vote_and_empty_tables_have_results(spark):
    english, german = "the house and the sea with all of them ", "das haus und die see mit allen von ihnen "
    docs = spark.createDataFrame([(i, (english if i % 2 else german) * 3, "en" if i % 2 else "de") for i in range(40)], DOCS + ", lang string")
    pages = [(i, f"http://h{i % 3}.org/", f"<html lang=en><article><p>{english * 3}</article>") for i in range(40)]
    pages += [(100 + i, "http://silent.org/", "<html lang=en><nav>Menu</nav>") for i in range(60)] + [(200, "http://silent.org/", None)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = page_language.page_languages(frame, docs).collect()
    assert {r.lang for r in got} == {"en"} and all((r.text_lang is None) == (r.page_id >= 100) for r in got)
    assert page_language.page_languages(frame.limit(0), docs).count() == 0
    nothing = page_language.page_languages(frame, docs.limit(0)).collect()
    assert len(nothing) == 101 and {(r.lang, r.probability) for r in nothing} == {(None, None)} and nothing[0].declared_lang == "en"


def test_rare_languages_stay_candidates(spark):
    docs = spark.range(20_000).selectExpr("id as doc_id", "'the house and the sea' as text", "if(id % 2000 = 0, 'de', 'en') as lang")
    langs, _ = page_language.fit_language_model(docs)
    assert langs == ["de", "en"]


def test_personal_data(spark):
    # The addresses, numbers and the token are made up for this test.
    text = "mail a.b@x.example.com or +1 (434) 555-2368 é 10.0.0.256 10.0.0.25 card 4111 1111 1111 1111"
    spans = personal_data.strict_spans(text)
    assert [text[a:b] for _, a, b in spans] == ["a.b@x.example.com", "10.0.0.25", "4111 1111 1111 1111", "+1 (434) 555-2368"]
    rows = [(i, f'{text} token = "f33e61083db5dbdf4bd2369d2f80176e57f7fda{i % 10}"') for i in range(30)] + [(99, None)]
    got = {r.doc_id: r.spans for r in personal_data.personal_spans(spark.createDataFrame(rows, DOCS)).collect()}
    assert [s.kind for s in got[3]] == ["email", "ip", "card", "phone", "secret"] and got[99] == []


def test_long_credentials_are_found():
    signature = "aB3dE6gH9k" * 34 + "x1"  # made up for this test
    spans = personal_data.labelled_spans(f"token = {signature}.")
    assert [(s["kind"], s["start"], s["end"]) for s in spans] == [(personal_data.KINDS.index("secret"), 8, 350)]


def test_dialogues_without_system_turn_have_views(spark):
    # Invented exchanges; every third has a system turn.
    rows = [(i, t, who, f"line {i}") for i in range(30) for t, who in enumerate(("ann", "bob"), 1)] + [(i, 0, "system", f"Rule {i}") for i in range(0, 30, 3)]
    views = dialogue_views.dialogue_views(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert len(views) == 60 and all(r.text.startswith(f"<|system|>\nRule {r.conv_id}\n") == (r.conv_id % 3 == 0) for r in views)


def test_long_dialogues_keep_their_system_turn(spark):
    # An invented exchange.
    n = 2 * dialogue_views.TURNS + 3
    rows = [(1, 0, "system", "Be kind")] + [(1, i, "ann" if i % 2 else "bob", f"line {i}") for i in range(1, n)]
    views = dialogue_views.dialogue_views(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    for speaker, other in (("ann", "bob"), ("bob", "ann")):
        parts = sorted((r for r in views if r.speaker == speaker), key=lambda r: r.part)
        assert len(parts) == 3 and all(r.text.startswith("<|system|>\nBe kind\n") for r in parts)
        want = "".join(f"<|assistant|>\n{t}\n" if who == speaker else f"<|user name={other}|>\n{t}\n" for _, _, who, t in rows[1:])
        assert "".join(r.text.removeprefix("<|system|>\nBe kind\n") for r in parts) == want
        assert [r.text[s.start : s.end] for r in parts for s in r.learn] == [t for _, _, who, t in rows if who == speaker]


def test_every_speaker_gets_a_view(spark):
    # An invented exchange.
    rows = [(1, 0, "system", "Be kind"), (1, 1, "ann", "Hi"), (1, 1, "ann", "Hi"), (1, 2, "bob", None), (1, None, None, "late")]
    views = dialogue_views.dialogue_views(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    main = {r.speaker: r for r in views if r.part == 0}
    assert set(main) == {"ann", "bob", "unknown"} and len(views) == 6
    assert main["ann"].text == "<|system|>\nBe kind\n<|assistant|>\nHi\n<|user name=bob|>\n\n"
    assert [main["ann"].text[s.start : s.end] for s in main["ann"].learn] == ["Hi"] and main["unknown"].learn == []
