"""Personal data in texts, found by weak labelers whose reliability is estimated.

Four kinds have strict patterns, which always count: e-mail and IP addresses,
payment cards and phone numbers.  Looser patterns propose further spans, such as
numbers written another way and credentials.  Labelers vote on each proposal or
abstain: its shape, its checks, a gazetteer of issuers, calling codes and domain
suffixes, the words before it, and its edges.  Nobody says which votes are right;
expectation-maximisation finds how reliable each labeler is and how likely each
pattern of votes means personal data.  A logistic classifier learns from that and
decides over the proposals' votes and form together.

The labelers run once over the text.  What they leave is narrow, and what is
estimated sees only counts of distinct vote patterns, a few thousand at most.

Null and empty texts have no spans.  Positions count code points, end exclusive.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentvault.llm.common import stored

KINDS = ["email", "ip", "card", "phone", "secret"]
LABELERS = ["shape", "check", "gazetteer", "context", "edges"]

_DIGIT = re.compile("[0-9]")
_LOCAL_END = re.compile(r"[A-Za-z0-9._%+-]+\Z")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# The first digits can only be followed by a point where they end, so a match never begins inside them.
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NUMBER = re.compile(r"(?<![0-9])\(?[0-9](?:[\x20().-]{0,2}[0-9]){7,18}(?![0-9])")
_SECRET = re.compile(r"(?<![A-Za-z0-9_/+-])[A-Za-z0-9_/+-]{20,}+")

#: Leading digits of payment card issuers: Visa, Mastercard, American Express, Diners Club, Discover, JCB, UnionPay, Maestro, Mir.
ISSUERS = re.compile(
    "4|5[1-5]|222[1-9]|22[3-9]|2[3-6]|27[01]|2720|3[47]|30[0-5]|309|36|3[89]|6011|64[4-9]|65|352[89]|35[3-8]|62|81|5018|5020|5038|589[03]|6304|67|220[0-4]"
)
#: Country calling codes.
CALLING_CODES = re.compile(
    "1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|21[1-368]|2[234][0-9]|25[0-8]|26[0-9]|29[01789]|35[0-9]|37[0-8]|38[0-35-79]|42[013]"
    "|50[0-9]|59[0-9]|67[02-9]|68[0-35-9]|69[0-2]|800|808|85[02356]|87[0-9]|88[0-36]|96[0-8]|97[0-79]|99[2-68]"
)
#: Top-level domains: the sponsored and the most used generic ones; any two letters are a country's.
SUFFIXES = frozenset(
    """
    aero app arpa asia art bank bid biz blog cat cloud club codes com company coop design dev digital edu email events
    expert finance fun global gov group guru help host info ink int jobs law life link live ltd media mil mobi museum name
    net network news ngo one ong online org page photos post press pro pub rocks school services shop site social software
    solutions space store studio support systems team tech tel today tools top travel video vip website wiki work works
    world xyz zone
    """.split()
)
#: Words that announce each kind.
CONTEXT = {
    "email": re.compile(r"mail|contact|write|correo|kontakt", re.I),
    "ip": re.compile(r"\bip\b|address|host|server|client|login", re.I),
    "card": re.compile(r"card|visa|master|credit|debit|account|karte|carte|tarjeta", re.I),
    "phone": re.compile(r"phone|\btel|call|fax|mobile|contact|telefon|tél", re.I),
    "secret": re.compile(r"token|key|secret|passw|credential|auth", re.I),
}


def _luhn(digits: str) -> bool:
    twice = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(twice)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(_DIGIT.findall(text))


def strict_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of the four strict patterns, leftmost and without overlaps within a kind."""
    out, end, at = [], 0, text.find("@")
    while at >= 0:
        low = at
        while low > end:  # the characters before the sign, read in steps so that long texts are not copied
            step = max(end, low - 64)
            m = _LOCAL_END.search(text[step:low])
            if not m:
                break
            low = step + m.start()
            if m.start():
                break
        m = _DOMAIN.match(text, at + 1) if low < at else None
        if m:
            end = m.end()
            out.append(("email", low, end))
        at = text.find("@", max(end, at + 1))
    if not _DIGIT.search(text):
        return out
    out += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
    out += [("card", *m.span()) for m in _CARD.finditer(text) if 13 <= len(d := _digits(m[0])) <= 19 and _luhn(d)]
    out += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return out


def _votes(text: str, kind: str, start: int, end: int, strict: bool) -> list[int]:
    """One vote per labeler: 1 for, 2 against, 0 abstains."""
    span, digits = text[start:end], _digits(text[start:end])
    say = lambda yes, no: 1 if yes else 2 if no else 0
    if kind == "secret":
        letters, spread = len(set(span.lower())), len(digits) / len(span)
        shape, check, known = say(0.15 <= spread <= 0.8, not digits), say(letters >= 12, letters < 8), 0
    elif kind == "card":
        shape, check = say(strict or len(digits) == 16, len(digits) < 13), say(_luhn(digits), True)
        known = say(ISSUERS.match(digits), True)
    elif kind == "phone":
        shape = say(strict or len(re.findall("[0-9]+", span)) >= 3, digits == span)
        check, known = say(9 <= len(digits) <= 11, len(digits) > 13), say(strict and CALLING_CODES.match(digits), strict)
    else:
        shape, check = say(strict, True), say(strict, True)
        suffix = span.rpartition(".")[2].lower()
        known = say(suffix in SUFFIXES or len(suffix) == 2 and suffix.isalpha(), False) if kind == "email" else 0
    context = say(CONTEXT[kind].search(text, max(0, start - 40), start), False)
    alone = (not start or not text[start - 1].isalnum()) and (end == len(text) or not text[end].isalnum())
    return [shape, check, known, context, say(alone, True)]


def _code(kind: str, votes: list[int], strict: bool, length: int) -> int:
    """Kind, votes and form of a span as one number."""
    code = KINDS.index(kind)
    for v in votes:
        code = 3 * code + v
    return 8 * code + 4 * strict + min(3, length // 12)


def labelled_spans(text: str) -> list[dict]:
    """All proposals of one text: kind, start, end, strict and the code of their votes."""
    strict = strict_spans(text)
    spans = [(k, a, b, True) for k, a, b in strict]
    if _DIGIT.search(text):
        taken = sorted((a, b) for _, a, b in strict)
        loose = [("card" if len(_digits(m[0])) >= 13 else "phone", *m.span()) for m in _NUMBER.finditer(text)]
        loose += [("secret", *m.span()) for m in _SECRET.finditer(text) if _DIGIT.search(m[0]) and not m[0].isdigit()]
        place = 0
        for kind, a, b in sorted(loose, key=lambda x: x[1:]):
            while place < len(taken) and taken[place][1] <= a:
                place += 1
            if place == len(taken) or taken[place][0] >= b:
                spans.append((kind, a, b, False))
    return [
        {"kind": KINDS.index(k), "start": a, "end": b, "strict": s, "code": _code(k, _votes(text, k, a, b, s), s, b - a)} for k, a, b, s in spans
    ]


_SPANS = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("strict", pa.bool_()), ("code", pa.int32())]))


def _label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans = [labelled_spans(t.as_py() or "") for t in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, _SPANS)], names=["doc_id", "spans"])


def estimate(counts: dict[int, int], rounds: int = 50) -> tuple[dict[int, float], np.ndarray]:
    """(chance that each code's spans are personal data, chance that each labeler's vote is for a true and a false span).

    ``counts`` has the number of spans of each code.  Labelers are taken as
    independent given the truth; abstaining says nothing.
    """
    codes = np.array(sorted(counts), np.int64)
    n = np.array([counts[c] for c in codes], float)
    votes = np.stack([codes // 8 // 3 ** (len(LABELERS) - 1 - i) % 3 for i in range(len(LABELERS))], 1)
    yes, no = votes == 1, votes == 2
    truth = np.clip((yes.sum(1) + 0.5) / (yes.sum(1) + no.sum(1) + 1), 0.05, 0.95)
    for _ in range(rounds):
        rates = []
        for weight in (n * truth, n * (1 - truth)):
            rates.append((weight @ yes + 1) / (weight @ (yes | no) + 2))
        prior = np.log(((n @ truth) + 1) / ((n @ (1 - truth)) + 1))
        odds = prior + yes @ np.log(rates[0] / rates[1]) + no @ np.log((1 - rates[0]) / (1 - rates[1]))
        truth = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return dict(zip(codes.tolist(), truth.tolist())), np.array(rates)


def _features(codes: np.ndarray) -> np.ndarray:
    """Votes, kind and form of each code as numbers for the classifier."""
    votes = np.stack([codes // 8 // 3 ** (len(LABELERS) - 1 - i) % 3 for i in range(len(LABELERS))], 1)
    kinds = (codes // 8 // 3 ** len(LABELERS))[:, None] == np.arange(len(KINDS))
    sizes = (codes % 4)[:, None] == np.arange(4)
    return np.concatenate([votes == 1, votes == 2, kinds, sizes, np.ones((len(codes), 1))], 1).astype(float)


def train_classifier(counts: dict[int, int], truth: dict[int, float], steps: int = 400) -> dict[int, float]:
    """Chance by a logistic classifier, fitted to the estimated truth, for each code."""
    codes = np.array(sorted(counts), np.int64)
    x, y = _features(codes), np.array([truth[c] for c in codes])
    weight = np.array([math.log1p(counts[c]) for c in codes])
    weight /= weight.sum()
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-x @ w))
        w += 4.0 * (x.T @ (weight * (y - p)) - 1e-4 * w)
    return dict(zip(codes.tolist(), (1 / (1 + np.exp(-x @ w))).tolist()))


def personal_spans(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """doc_id and spans of every row: an array of kind, start, end and strict, ordered by kind and start."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    kind = "doc_id long, spans array<struct<kind:int,start:int,end:int,strict:boolean,code:int>>"
    found = stored(rows.mapInArrow(_label, kind), "personal-data-votes")
    counts = {r["code"]: r["count"] for r in found.select(F.explode("spans.code").alias("code")).groupBy("code").count().collect()}
    accepted = []
    if counts:
        chance = train_classifier(counts, estimate(counts)[0])
        accepted = [c for c, p in chance.items() if p >= threshold]
    good = F.array(*[F.lit(c) for c in accepted]).cast("array<int>")
    kept = F.filter("spans", lambda s: s["strict"] | F.array_contains(good, s["code"]))
    names = F.array(*[F.lit(k) for k in KINDS])
    return found.select(
        "doc_id",
        F.transform(
            F.sort_array(kept), lambda s: F.struct(F.get(names, s["kind"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["strict"].alias("strict"))
        ).alias("spans"),
    )


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of all spans, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
