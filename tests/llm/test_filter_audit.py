"""The filter audit against filters applied one after the other in plain Python."""

from __future__ import annotations

import random
import re
from itertools import permutations

from tests.llm.documents import SCHEMA
from tidymart.llm.filter_audit import audit_filters


def brute_force(rows, labels):
    smallest: dict[str, int] = {}
    for i, text, _ in rows:
        if i is not None:
            smallest[text or ""] = min(i, smallest.get(text or "", i))

    def fails(name, row):
        i, text, _ = row
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        return {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
                "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
                "D": bool(re.search("[#$%&*|]", text)),
                "E": i is not None and smallest[text] < i}[name]

    table = {}
    for part in {lang or "" for *_, lang in rows}:
        own = [r for r in rows if (r[2] or "") == part]
        failed = [{c for c in "ABCDE" if fails(c, r)} for r in own]
        for order in permutations("ABCDE"):
            left = list(range(len(own)))
            for step, name in enumerate(order):
                out = [i for i in left if name in failed[i]]
                redundant = sum(name in f for f in failed) - len(out)
                left = [i for i in left if name not in failed[i]]
                table[part, "".join(order), step + 1] = [
                    len(left), len(out), redundant, sum(f == {name} for f in failed),
                    sum(labels.get(own[i][0], (0, 0))[0] == 1 for i in out),
                    sum(labels.get(own[i][0], (0, 0))[1] == 1 for i in out)]
        for name in "ABCDE":
            places = [(part, "".join(o), o.index(name) + 1) for o in permutations("ABCDE")]
            total = sum(table[p][1] for p in places)
            for p in places:
                table[p].append(total)
    return table


def made_up_documents():
    rng = random.Random(5)
    rows = []
    for i in range(120):
        words = [rng.choice((f"w{rng.randrange(400)}", "é" * 3, "THE")) for _ in range(rng.choice((3, 99, 100, 180)))]
        rows.append((i, " ".join(words) + rng.choice(("", " 5%", " x\n")), rng.choice(("en", "de", None, ""))))
    texts = [r[1] for r in rows[:12]]
    rows += [(200 + i, rng.choice(texts), rng.choice(("en", "de"))) for i in range(60)]
    return rows + [(300, None, "en"), (301, "", "en"), (None, texts[0], "en"), (None, "own", "fr"),
                   (0, "another text", "en"), rows[3], rows[3], (5, rows[5][1], "fr")]


def table(spark, rows):
    return spark.createDataFrame([(i, t, lang, "src1", 0) for i, t, lang in rows], SCHEMA).repartition(4) \
        .selectExpr("*", "1 AS failed", "'x' AS part", "2 AS hash")


def test_matches_filters_in_every_order(spark):
    rows = made_up_documents()
    labels = {i: (i % 2, int(i % 5 == 0)) for i in range(0, 260, 3)}
    marks = spark.createDataFrame([(i, *v) for i, v in labels.items()] + [(9, None, None)], "doc_id long, quality int, toxic int")
    found = audit_filters(table(spark, rows), marks.union(marks.limit(5))).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
    got = {tuple(r[:3]): list(r[3:]) for r in found.collect()}
    expected = brute_force(rows, labels)
    assert len(got) == 600 * 4 and got == expected


def test_many_copies_and_empty_table(spark, monkeypatch):
    monkeypatch.setattr("tidymart.llm.filter_audit.COPIES_TOGETHER", 10)
    rows = [(i, "same text", "en") for i in range(100)] + [(200, "other", "en")]
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    first = audit_filters(table(spark, rows), labels).filter("filter_order = 'EABCD' AND step = 1").first()
    assert (first["kept"], first["removed"]) == (2, 99)
    assert audit_filters(table(spark, rows).limit(0), labels).count() == 0
