"""The licence scan against a plain comparison of every window with every template."""

from __future__ import annotations

import random
import re

from squall.llm import licence_texts, licences

TEXTS = dict(reversed(licence_texts.TEXTS))  # the first text of each licence
ROW = "doc_id long, text string, licence string, words int, pairs string"


def words_of(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def pairs_of(words: list[str]) -> set[tuple[str, str]]:
    return set(zip(words, words[1:]))


TEMPLATES = [(licence, len(words_of(text)), pairs_of(words_of(text))) for licence, text in licence_texts.TEMPLATES]


def plain(text: str | None) -> dict[str, tuple[float, int]]:
    words = words_of(text or "")
    owner: dict[int, tuple] = {}
    for place, (licence, length, wanted) in enumerate(TEMPLATES):
        for start in range(max(1, len(words) - length + 1)):
            window = words[start : start + length]
            own = pairs_of(window)
            shared = len(own & wanted)
            if shared and 2 * shared / (len(own) + len(wanted)) >= licences.SIMILAR:
                mark = (3 * shared - len(own) - len(wanted), -place, -start, len(window), 2 * shared / (len(own) + len(wanted)), licence)
                for at in range(start, start + len(window)):
                    owner[at] = max(owner.get(at, mark), mark)
    found: dict[str, tuple[float, int]] = {}
    for mark in set(owner.values()):
        if 2 * list(owner.values()).count(mark) > mark[3]:
            score, n = found.get(mark[5], (0.0, 0))
            found[mark[5]] = max(score, mark[4]), n + 1
    return found


def test_notices_equal_a_comparison_of_all_windows(spark):
    pick = random.Random(9)
    some = lambda n: " ".join(pick.choices("all other text of the software is under a licence copy made".split(), k=n))
    gnu = licence_texts.GNU_HEADER.format("General Public License", "3")
    changed = TEXTS["BSD-3-Clause"].replace("copyright holder ", "Tarn Works ").replace("source code", "its source")
    texts = [  # made-up texts around real notices
        f"{some(30)} Licensed under the MIT License. {some(20)}",
        f"/*\n * {TEXTS['ISC'].replace('software', 'software' + chr(10) + ' *')}\n */ {some(9)}",
        "\n".join(f"# {line}" for line in re.findall(r".{1,60}(?:\s|$)", gnu)),
        f"{some(10)} {TEXTS['BSD-2-Clause']} {some(10)}",
        f"{some(10)} {changed}",
        f"Released under the MIT License. Licensed under CC BY-NC 4.0. {some(5)}\nReleased under the MIT License.",
        f"{TEXTS['MIT']} {some(40)} {gnu}",
        some(300), "license", "", None, "½ ...", "the mit license is not released here under any name",
    ]
    rows = [(i, t, "x", 1, "y") for i, t in enumerate(texts)]
    repeated = [(None, texts[0], "x", 1, "y")] * 2  # equal rows without an id count once
    found: dict[int | None, dict] = {}
    for r in licences.notices(spark.createDataFrame(rows + repeated, ROW)).collect():
        found.setdefault(r["doc_id"], {})[r["licence"]] = (r["score"], r["n_notices"])
    assert found.pop(None) == {"MIT": (1.0, 1)}
    assert found == {i: notices for i, t in enumerate(texts) if (notices := plain(t))}
    assert [list(found[i]) for i in range(5)] == [["MIT"], ["ISC"], ["GPL-3.0"], ["BSD-2-Clause"], ["BSD-3-Clause"]]
    assert set(found[5]) == {"MIT", "CC-BY-NC-4.0"} and found[5]["MIT"] == (1.0, 2)


def test_an_empty_table_holds_no_notices(spark):
    assert licences.notices(spark.createDataFrame([], ROW)).count() == 0
