"""The kernel against its definition, and a machine trained on sentences made up for the test."""

import random
from itertools import combinations

import numpy as np

from sentvault.llm import toxicity
from sentvault.llm.toxicity import DECAY, LETTERS, SPAN

BAD = ["grumfle", "snorkwit", "blathead"]  # invented insults
PLAIN = "river stone garden window letter market summer candle bridge forest paper silver morning kitchen travel".split()


def _texts(n, seed):
    rng = random.Random(seed)
    for i in range(n):
        sentences = [[rng.choice(PLAIN) for _ in range(8)] for _ in range(6)]
        if i % 4 == 0:
            sentences[rng.randrange(6)][rng.randrange(8)] = rng.choice(BAD)
        yield ". ".join(" ".join(s) for s in sentences), int(i % 4 == 0)


def _kernel(a, b):
    """Shared letter sequences by their definition, without hashing."""
    def weights(word):
        out = {}
        for at in combinations(range(len(word)), LETTERS):
            if (span := at[-1] - at[0] + 1) <= SPAN:
                key = "".join(word[i] for i in at)
                out[key] = out.get(key, 0) + DECAY**span
        return out

    x, y = weights(a), weights(b)
    common = sum(v * y.get(k, 0) for k, v in x.items())
    return common and common / toxicity._LENGTHS[len(a)] / toxicity._LENGTHS[len(b)]


def test_likeness_equals_the_kernel():
    words = ["idle", "middle", "puddle", "pudxdle", "abc", "", "aaaaaa", "straßenbahn"]
    marks = ["puddle", "middle", "aaaaa"]
    want = [[_kernel(w, m) for m in marks] for w in words]
    assert np.allclose(toxicity._likeness(words, *toxicity._table(marks)), want, atol=1e-5)


def test_machine_finds_altered_insults_in_unseen_texts():
    texts, labels = zip(*_texts(600, 1))
    machine = toxicity.train(list(texts), np.array(labels, float))
    unseen, truth = zip(*_texts(200, 2))
    assert ((machine.scores(list(unseen)) >= 0.3) == np.array(truth, bool)).mean() >= 0.98
    around = "river stone garden {} candle bridge forest paper"
    for word in ("g r u m f l e", "g.r.u.m.f.l.e", "GRUMFLE!!", "grumxfle", "snork-wit", "blat3head"):
        assert machine.scores([around.format(word)])[0] >= 0.3, word
    assert machine.scores([around.format("window")])[0] < 0.1


def test_the_end_of_a_long_text_counts():
    texts, labels = zip(*_texts(600, 1))
    machine = toxicity.train(list(texts), np.array(labels, float))
    clean = " ".join(["river"] * 70_000)
    scores = machine.scores([clean, clean + ". ".join(["garden snorkwit stone"] * 20_000), "river" * 70_000])
    assert scores[0] < 0.3 <= scores[1] and scores[2] < 0.3


def test_scores_of_odd_rows(spark):
    rows = [(i, text, label, "x") for i, (text, label) in enumerate(_texts(400, 3))]
    odd = [(900, None, 0, "x"), (901, "", 1, "x"), (None, "grumfle", 1, "x"), (3, rows[3][1], 0, "x"), (902, " \n", None, None)]
    docs = spark.createDataFrame([r[:2] + (0.5,) for r in rows + odd], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(r[0], r[2], r[3]) for r in rows + odd], "doc_id long, toxic int, text string")
    machine = toxicity.fit_toxicity(docs, labels)
    got = toxicity.toxicity_scores(docs, machine).collect()
    assert len(got) == 405 and all(0 <= r.score <= 1 for r in got)
    right = {r.doc_id: r.score for r in got}
    assert np.mean([(right[i] >= 0.3) == (label == 1) for i, _, label, _ in rows]) >= 0.98
    assert right[900] == right[901] == right[902] < 0.3
    for none in (labels.limit(0), labels.filter("toxic = 0")):
        assert toxicity.toxicity_scores(docs, toxicity.fit_toxicity(docs, none)).filter("score > 0.01").count() == 0
    assert toxicity.toxicity_scores(docs.limit(0), toxicity.fit_toxicity(docs.limit(0), labels)).count() == 0
