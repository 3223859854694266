import re
from collections import Counter
from itertools import permutations

import pytest

from ragline.llm.filter_audit import audit_filters, document_failures


def failed(text, first):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {
        "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text)), "E": not first,
    }


def test_every_order_equals_its_simulation(spark):
    # Made-up documents: short, repetitive, shouting, with signs, copied, repeated, and without an id or a text.
    many = " ".join(f"word{i}" for i in range(60))
    texts = [None, "", "a b", many, many + " $", many.upper(), "x y " * 40, "X | " * 60, many + "\x1c\x85\u2003z", "é" * 99, many, many, None, "\t\r\n\x0b\x0c" * 9]
    rows = [(i, t, s) for s in ("a", "b", None, "") for i, t in enumerate(texts, {"a": 0, "b": 20, None: 40, "": 60}[s])]
    rows += [(3, many, "a"), (3, many, "b"), (None, many, "a"), (None, None, "c")]
    marks = [(i, i % 3 % 2, i % 2) for i in range(0, 80, 2)] + [(5, 1, None), (5, None, 1), (None, 1, 1), (999, 1, 1)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, source string, n int").repartition(4)
    labels = spark.createDataFrame(marks, "doc_id long, quality int, toxic int")
    good, toxic = ({i for i, *m in marks if i is not None and m[k] == 1} for k in (0, 1))
    lowest = {}
    for i, text, _ in rows:
        if i is not None:
            lowest[text or ""] = min(i, lowest.get(text or "", i))
    judged = [(s or "", i, failed(t or "", i is None or lowest[t or ""] == i)) for i, t, s in rows]

    expected, shapley = {}, Counter()
    for part in {p for p, _, _ in judged}:
        for order in map("".join, permutations("ABCDE")):
            left = [(i, f) for p, i, f in judged if p == part]
            everything = left
            for step, name in enumerate(order, 1):
                out = [(i, f) for i, f in left if f[name]]
                left = [(i, f) for i, f in left if not f[name]]
                failing = [f for _, f in everything if f[name]]
                shapley[part, name] += len(out)
                expected[part, order, step] = (
                    len(left), len(out), len(failing) - len(out), sum(sum(f.values()) == 1 for f in failing),
                    sum(i in good for i, _ in out), sum(i in toxic for i, _ in out),
                )
    found = audit_filters(document_failures(docs, labels), "ABCDE").collect()
    assert len(found) == len(expected) == 4 * 600
    for r in found:
        assert tuple(r[3:]) == (*expected[r.part, r.filter_order, r.step], shapley[r.part, r.filter_order[r.step - 1]])


def test_filters_of_any_kind_can_be_audited(spark):
    masks = spark.createDataFrame([("p", 0b01, 3, 1, 0), ("p", 0b11, 2, 0, 0), ("p", 0b11, 2, 0, 1)], "part string, fails int, n int, good int, toxic int")
    rows = {(r.filter_order, r.step): (r.kept, r.removed, r.redundant, r.unique_fails, r.shapley) for r in audit_filters(masks, "xy").collect()}
    assert rows == {("xy", 1): (0, 7, 0, 3, 10), ("xy", 2): (0, 0, 4, 0, 4), ("yx", 1): (3, 4, 0, 0, 4), ("yx", 2): (0, 3, 4, 3, 10)}
    assert audit_filters(masks.limit(0), "xy").count() == 0
    with pytest.raises(ValueError):
        audit_filters(masks, "xx")
