"""Finding e-mail and IP addresses, card and phone numbers in texts, by pattern and by shape.

Patterns find what is written as usual. A conditional random field over token shapes, trained on a
small labelled table, adds what they miss: numbers that run into each other, local phone numbers and
addresses with their signs spelled out.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squall.llm.common import slices
from squall.llm.shape_crf import Tagger, spans_of, tokens, trained

KINDS = ("email", "ip", "card", "phone")
#: Labelled texts that the tagger is fitted on at most, chosen by a hash.
MOST_LABELLED = 5_000
#: Characters around a digit or at sign that are tagged with it.
REACH = 80

Span = tuple[int, int, int]  #: start, kind, end

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match begins where a run of digits does, so long runs are read once.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_CUE = re.compile(r"[0-9]+|@|[(\[{] ?at ?[)\]}]", re.IGNORECASE)


def _digits(text: str) -> str:
    return "".join(c for c in text if c in "0123456789")


def is_ip(text: str) -> bool:
    return all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in text.split("."))


def is_card(text: str) -> bool:
    """Whether a text has 14 to 19 digits whose Luhn sum ends in 0."""
    digits = _digits(text)
    if not 14 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def is_phone(text: str) -> bool:
    return 10 <= len(_digits(text)) <= 15


def by_pattern(text: str) -> list[Span]:
    """The spans that are written as usual: of each kind leftmost matches that don't overlap, less those that fail its check."""
    found: list[Span] = []
    at, end = text.find("@"), 0
    while at >= 0:
        start = at
        while start > end and _LOCAL.match(text, start - 1):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            found.append((start, 0, end))
        at = text.find("@", max(at + 1, end))
    for kind, pattern, check in ((1, _IP, is_ip), (2, _CARD, is_card), (3, _PHONE, is_phone)):
        found += [(m.start(), kind, m.end()) for m in pattern.finditer(text) if check(m[0])]
    return sorted(found)


#: What a span that the tagger adds must look like, besides passing its kind's check.
_ADDED = (
    (re.compile(r"[\w.%+-]+ ?[(\[{]? ?(?:@|at) ?[)\]}]? ?[\w-]+(?: ?[(\[{]? ?(?:\.|dot) ?[)\]}]? ?[\w-]+)+", re.IGNORECASE), lambda text: True),
    (re.compile(r"[0-9]+(?: ?\. ?[0-9]+){3}"), lambda text: is_ip(text.replace(" ", ""))),
    (re.compile(r"[0-9](?:[ .-]?[0-9])+"), is_card),
    (re.compile(r"\+?[ ().0-9/-]*[0-9]"), is_phone),
)


def _windows(text: str) -> list[tuple[int, int]]:
    """The stretches of a text around digits and at signs; nothing else can be part of a span."""
    found: list[tuple[int, int]] = []
    for m in _CUE.finditer(text):
        start, end = max(0, m.start() - REACH), min(len(text), m.end() + REACH)
        if found and start <= found[-1][1]:
            found[-1] = (found[-1][0], end)
        else:
            found.append((start, end))
    return found


def by_shape(texts: list[str], tagger: Tagger) -> list[list[Span]]:
    """The spans that the tagger finds in each text and that pass their kind's check."""
    places = [(i, start, end) for i, text in enumerate(texts) for start, end in _windows(text)]
    read = [tokens(texts[i][start:end]) for i, start, end in places]
    found: list[list[Span]] = [[] for _ in texts]
    for (i, shift, _), (where, _), labels in zip(places, read, tagger.label([shapes for _, shapes in read])):
        for kind, first, last in spans_of(labels.tolist()):
            start, end = shift + where[first][0], shift + where[last - 1][1]
            pattern, check = _ADDED[kind]
            whole = not (texts[i][start - 1 : start].isalnum() and start) and not texts[i][end : end + 1].isalnum()
            if whole and pattern.fullmatch(texts[i], start, end) and check(texts[i][start:end]):
                found[i].append((start, kind, end))
    return found


def train(labelled: DataFrame) -> Tagger | None:
    """Fits the tagger to ``labelled``: ``text`` and ``spans``, a list of kind, start and end.

    At most ``MOST_LABELLED`` rows are used, chosen by a hash. A null text, or null spans, teach
    nothing; without any row there is no tagger, and patterns alone decide.
    """
    rows = labelled.where("text != '' AND spans IS NOT NULL").select("text", "spans").orderBy(F.xxhash64("text"), "text").limit(MOST_LABELLED).collect()
    sequences, labels = [], []
    for text, spans in rows:
        places, shapes = tokens(text)
        own = [0] * len(places)
        for kind, start, end in spans:
            inside = [i for i, (a, b) in enumerate(places) if a >= start and b <= end]
            for i in inside:
                own[i] = 2 * KINDS.index(kind) + 1 + (i != inside[0])
        if shapes:
            sequences.append(shapes)
            labels.append(own)
    return trained(sequences, labels, 1 + 2 * len(KINDS)) if sequences else None


#: Ways to write each kind, and numbers that are none of them; 9 stands for any digit and w for a word.
FORMS = {
    "email": ("w.w@w.w", "w99@w9.w.w", "w_w@w-w.w", "w (at) w (dot) w", "w.w [at] w.w", "w99 [at] w [dot] w.w", "w(at)w.w", "w {at} w {dot} w"),
    "ip": ("99.999.99.9", "999.99.9.999", "9.9.99.99", "199.199.199.199", "99 . 99 . 9 . 99"),
    "card": ("9999999999999999", "9999999999999999", "9999 9999 9999 9999", "9999-9999-9999-9999", "9999.9999.9999.9999", "9999 999999 99999", "999999999999999"),
    "phone": ("+9 (999) 999-9999", "+9 (999) 999-9999", "(999) 999-9999", "999-999-9999", "999.999.9999", "+99 999 9999999", "0999/9999999", "+999999999999"),
    "": ("9999", "99", "9.9", "9,999.99", "9999-99-99", "99/99/9999", "99:99", "#99999", "9.9.9", "99%", "999999999999999999999999", '"99w9w999w9w9"', "w9", "9999999", "(9999)", "99-99", "@w", "w @ 99"),
}


def made_up_examples(n: int = 400, seed: int = 1) -> list[tuple[str, list[tuple[str, int, int]]]]:
    """A small labelled table: made-up words with one to three values among them, often side by side."""
    pick = random.Random(seed)
    word = lambda: "".join(pick.choices("abdeinorstu", k=pick.randint(1, 9)))
    case = lambda w: pick.choice((w, w, w, w.capitalize()))
    rows = []
    for _ in range(n):
        text, spans = "", []
        for _ in range(pick.randint(1, 3)):
            text += "".join(case(word()) + pick.choice((" ", " ", " ", ", ", ". ", ".\n", ": ")) for _ in range(pick.choice((0, 0, 2, 4))))
            kind = pick.choice(list(FORMS))
            value = re.sub("[9w]", lambda m: pick.choice("0123456789") if m[0] == "9" else word(), pick.choice(FORMS[kind]))
            if kind:
                spans.append((kind, len(text), len(text) + len(value)))
            text += value + pick.choice((" ", " ", " ", ", ", ". ", "!! "))
        rows.append((text + " ".join(word() for _ in range(pick.randint(0, 4))), spans))
    return rows


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find(docs: DataFrame, tagger: Tagger | None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_email``, ``n_ip``, ``n_card``, ``n_phone``, ``base`` and ``spans`` of every row.

    ``base`` lists what patterns find and the numbers count it; ``spans`` lists that and what the
    tagger adds beside it, never across it. Lists read ``kind:start:end`` in code points, end
    exclusive, by start, then kind, joined by commas. A null or empty text has no spans. Rows are
    judged one by one, so null and repeated keys and repeated rows do no harm.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tagger)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            base = [by_pattern(t) for t in texts]
            spans = base
            if shared.value is not None:
                free = lambda own, x: all(x[2] <= start or end <= x[0] for start, _, end in own)
                spans = [sorted(own + [x for x in more if free(own, x)]) for own, more in zip(base, by_shape(texts, shared.value))]
            counts = [pa.array([sum(x[1] == kind for x in own) for own in base], pa.int64()) for kind in range(len(KINDS))]
            lists = [pa.array([_joined(own) for own in found], pa.string()) for found in (base, spans)]
            yield pa.record_batch([batch.column("key"), *counts, *lists], names)

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    names = ["key", *(f"n_{kind}" for kind in KINDS), "base", "spans"]
    counts = ", ".join(f"n_{kind} long" for kind in KINDS)
    found = rows.mapInArrow(run, f"key {rows.schema['key'].dataType.simpleString()}, {counts}, base string, spans string")
    return found.withColumnRenamed("key", key)
