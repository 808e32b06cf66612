"""Resampling, the filter audit and personal data against plain versions, on small made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from itertools import permutations
from math import floor, log
from zlib import crc32

import pytest

from squall.llm import filter_audit, personal_data, resampling

DOC = "doc_id long, text string, lang string, key string, cell int, rank int, digest string, n int"


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents with repeated rows and texts, nulls, a very long text and columns that operators name too."""
    pick = random.Random(5)
    words = ["Alpha", "beta", "GAMMA", "délta", "x1", "e-f", "#tag", "a|b", *(f"w{i}" for i in range(120))]
    texts = [" ".join(pick.choices(words, k=pick.choice((5, 30, 110, 150)))) for _ in range(150)]
    texts += [None, "", " \t\n", "٣ ½", texts[0], texts[0], " ".join(words) * 3000]
    rows = [(i, t, pick.choice(("aa", "bb", None)), "k", 1, 2, "d", 3) for i, t in enumerate(texts)]
    rows += [rows[0], rows[7], (None, texts[3], "aa", "k", 1, 2, "d", 3)]
    return spark.createDataFrame(rows, DOC).repartition(5)


def plain_draw(rows, target):
    find = lambda t: [crc32(w.encode()) % 10000 for w in re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))]
    own = [find(r["text"]) for r in rows]
    seen, wanted = Counter(b for x in own for b in x), Counter(b for t in target for b in find(t))
    all_seen, all_wanted = sum(seen.values()) + 10000, sum(wanted.values()) + 10000
    scored = []
    for r, x in zip(rows, own):
        h = int(hashlib.sha256(f"2024:{'' if r['doc_id'] is None else r['doc_id']}".encode()).hexdigest()[:8], 16)
        weight = sum(floor(1000 * log((wanted[b] + 1) * all_seen / ((seen[b] + 1) * all_wanted))) for b in x)
        scored.append((r["doc_id"], len(x), weight, weight + floor(-1000 * log(-log((h + 0.5) / 2**32)))))
    order = sorted((s for s in scored if s[1] >= 20), key=lambda s: (-s[3], s[0] is None, s[0]))
    drawn = order[: len(order) // 10]
    return Counter([(*s, i) for i, s in enumerate(drawn, 1)] + [(*s, None) for s in (Counter(scored) - Counter(drawn)).elements()])


@pytest.mark.parametrize("sampled", [10_000, 24])
def test_the_draw_equals_a_plain_sort(spark, docs, monkeypatch, sampled):
    monkeypatch.setattr(resampling, "SAMPLED_KEYS", sampled)
    monkeypatch.setattr(resampling, "MARGIN", min(resampling.MARGIN, sampled // 6))
    target = ["alpha beta délta", None, "w1 w2 w3 w4"]
    found = resampling.resample(docs, spark.createDataFrame([(t,) for t in target], "text string")).collect()
    assert Counter(map(tuple, found)) == plain_draw(docs.collect(), target)


def test_nothing_is_drawn_from_nothing(spark, docs):
    target = docs.select("text").limit(0)
    assert resampling.resample(docs.limit(0), target).count() == 0
    assert resampling.resample(docs.limit(9), target).where("rank IS NOT NULL").count() == 0


def test_the_filter_audit_equals_filtering_in_every_order(spark, docs):
    # Made-up labels, one of them twice.
    labels = [(i, i % 3 == 0, i % 7 == 0) for i in range(0, 160, 2)] + [(1, 0, 0), (1, 1, 1), (None, 1, 1)]
    good, toxic = ({i for i, *l in labels if i is not None and l[n]} for n in (0, 1))
    least: dict[str, int] = {}
    rows = [(r["doc_id"], r["lang"] or "", r["text"] or "") for r in docs.collect()]
    for i, _, t in rows:
        if i is not None:
            least[t] = min(i, least.get(t, i))
    failed = []
    for i, lang, t in rows:
        w = re.findall(r"[^ \t-\r]+", t)
        fails = (len(w) < 100, 100 * len(set(w)) < 80 * len(w), 100 * len(re.findall("[A-Z]", t)) > 10 * len(t), bool(re.search(r"[#$%&*|]", t)), i is not None and i > least[t])
        failed.append((lang, dict(zip("ABCDE", fails)), i in good, i in toxic))
    expected = {}
    for lang in ("aa", "bb", ""):
        own, total = [f for f in failed if f[0] == lang], Counter()
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                gone = [f for f in left if f[1][name]]
                left = [f for f in left if not f[1][name]]
                total[name] += len(gone)
                expected[lang, "".join(order), step] = [
                    len(left), len(gone), sum(f[1][name] for f in own) - len(gone), sum(f[1][name] and sum(f[1].values()) == 1 for f in own),
                    sum(f[2] for f in gone), sum(f[3] for f in gone), name,
                ]
        for key, values in expected.items():
            if key[0] == lang:
                values[-1] = total[values[-1]]
    table = spark.createDataFrame([(i, int(q), int(t)) for i, q, t in labels], "doc_id long, quality int, toxic int")
    found = filter_audit.interactions(filter_audit.failures(docs), table).collect()
    assert {tuple(r)[:3]: list(r)[3:] for r in found} == expected and len(found) == len(expected)
    assert filter_audit.interactions(filter_audit.failures(docs.limit(0)), table).count() == 0


@pytest.fixture(scope="module")
def tagger(spark):
    labelled = spark.createDataFrame(personal_data.made_up_examples(), "text string, spans array<struct<kind:string,start:int,stop:int>>")
    return personal_data.train(labelled)


def test_patterns_equal_plain_regular_expressions():
    pick = random.Random(3)
    patterns = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]")
    checks = (lambda t: True, personal_data.is_ip, personal_data.is_card, personal_data.is_phone)
    made_up = ["0810992847249404", "1.2.3.4", "300.1.1.1", "+1 (171) 555-2028", "a@b.c", "@", ".", ",", "7", "4532015112830366"]
    texts = ["".join(pick.choices("a.@+1- ()9é", k=40)) for _ in range(5000)] + [" ".join(pick.choices(made_up, k=8)) for _ in range(2000)]
    for text in texts:
        expected = [(m.start(), k, m.end()) for k, p in enumerate(patterns) for m in re.finditer(p, text) if checks[k](m[0])]
        assert personal_data.by_pattern(text) == sorted(expected)


def test_long_runs_take_linear_time():
    for text in ("9" * 300_000, "a" * 300_000, "1." * 150_000, "+1" + " " * 300_000, "a@" * 100_000):
        personal_data.by_pattern(text)


def test_the_tagger_reads_held_out_examples(tagger):
    found = expected = both = 0
    rows = personal_data.made_up_examples(300, seed=99)
    # Random digits make cards that fail their check sum and addresses with parts over 255; these don't count.
    check = {"card": personal_data.is_card, "ip": lambda t: personal_data.is_ip(t.replace(" ", ""))}
    usable = lambda text, kind, start, end: kind not in check or check[kind](text[start:end])
    for (text, spans), own in zip(rows, personal_data.by_shape([t for t, _ in rows], tagger)):
        right = {(s, personal_data.KINDS.index(k), e) for k, s, e in spans if usable(text, k, s, e)}
        found, expected, both = found + len(own), expected + len(right), both + len(right & set(own))
    assert both > 0.95 * found and both > 0.95 * expected


def test_spans_are_added_beside_those_of_patterns(spark, tagger):
    # Made up: numbers that run into each other, a spelled-out address, and nothing personal.
    rows = [
        (1, "Éa +1 (826) 555-4081 190.137.223.204 du", "x"), (2, "write to ann.b (at) example (dot) org now", "x"), (2, "mail a@b.cd", "x"),
        (None, None, None), (4, "", "x"), (5, 'In 2024 token = "04dbebab91ab85687d33eeaaf9ac699e1188f962" was 12,300.50', "x"), (6, "mail a@b.cd " * 20_000, "x"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    found = [tuple(r) for r in personal_data.find(docs, tagger).where("doc_id != 6 OR doc_id IS NULL").collect()]
    assert sorted(found, key=str) == sorted([
        (1, 0, 1, 0, 0, "ip:21:36", "phone:3:20,ip:21:36"), (2, 0, 0, 0, 0, "", "email:9:37"), (2, 1, 0, 0, 0, "email:5:11", "email:5:11"),
        (None, 0, 0, 0, 0, "", ""), (4, 0, 0, 0, 0, "", ""), (5, 0, 0, 0, 0, "", ""),
    ], key=str)
    assert personal_data.find(docs, tagger).where("doc_id = 6").first()["n_email"] == 20_000
    assert personal_data.find(docs.limit(0), personal_data.train(docs.selectExpr("text", "array(named_struct('k', 'ip', 's', 0, 'e', 1)) AS spans").limit(0))).count() == 0
