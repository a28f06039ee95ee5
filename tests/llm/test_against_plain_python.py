"""Operators on random made-up rows against short plain versions of what they compute."""

import hashlib
import random
import re

from sentvault.llm import exact_copies, personal_data, quality_rules

DOCS = "doc_id long, text string, digest string, row string, spans string"


def _frame(spark, texts):
    return spark.createDataFrame([(i, t, "a", "b", None) for i, t in enumerate(texts)], DOCS)


def _random_texts(n, parts, longest, seed):
    rng = random.Random(seed)
    return ["".join(rng.choice(parts) for _ in range(rng.randrange(longest))) for _ in range(n)] + ["", None]


def test_quality_statistics(spark):
    texts = _random_texts(400, ["a ", "b ", "c\t", "\n", "a b c a b\n", "x#|y ", "é! ", "\x0b"], 60, 1)
    got = quality_rules.with_statistics(_frame(spark, texts)).collect()
    for row in got:
        text = row.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        s = row[quality_rules.STATS]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert (s.n_words, s.word_chars, s.n_symbols, s.n_dup_lines, s.n_repeat_words) == want, text


def test_exact_copies(spark):
    texts = _random_texts(500, ["a", "A", "É", "é", " "], 5, 2)
    low = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault(low(t), []).append(i)
    got = {r.doc_id: tuple(r)[1:5] for r in exact_copies.copy_groups(_frame(spark, texts)).collect()}
    assert got == {
        i: (max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for i in ids
    }
    kept = exact_copies.drop_exact_copies(_frame(spark, texts))
    assert {r.doc_id for r in kept.collect()} == {max(ids) for ids in groups.values()}


def _plain_spans(text):
    """The four strict patterns as written, without any shortcut."""
    digits = lambda t: re.sub("[^0-9]", "", t)
    luhn = lambda d: sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(d))) % 10 == 0
    patterns = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(p) <= 255 for p in t.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda t: 13 <= len(digits(t)) <= 19 and luhn(digits(t))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: 9 <= len(digits(t)) <= 15),
    }
    return [(kind, *m.span()) for kind, (p, good) in patterns.items() for m in re.finditer(p, text) if good(m[0])]


def test_strict_personal_data():
    # Random strings of characters that the patterns are made of.
    parts = ["a", ".", "@", "-", "1", "255", "0", "+4", "(", ") ", "4111", "1111", " ", "x@y.z", "é", "_"]
    for text in _random_texts(20_000, parts, 25, 3)[:-1]:
        assert personal_data.strict_spans(text) == _plain_spans(text), text


def test_odd_tables(spark):
    nothing = _frame(spark, []).filter("false")
    assert personal_data.personal_spans(nothing).count() == 0 and exact_copies.copy_groups(nothing).count() == 0
    long = "mail me@x.example.com now " * 40_000  # made up for this test
    assert [len(r.spans) for r in personal_data.personal_spans(_frame(spark, [long])).collect()] == [40_000]
