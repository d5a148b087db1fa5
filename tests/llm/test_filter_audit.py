"""The filter audit against a plain application of every order, on small made-up texts."""

import re
from itertools import permutations

from pointgrid.llm import filter_audit

LONG = " ".join(f"word{i}" for i in range(60))
# Made-up rows: id, text, source. Ids and texts repeat, and some are null.
ROWS = [
    (1, LONG, "a"), (2, LONG, "a"), (3, LONG, "b"), (3, LONG, "b"), (4, LONG + " $", "a"), (5, None, "a"), (6, "", None), (7, "", ""),
    (8, "same " * 70, "a"), (9, "same " * 70, "a"), (10, LONG.upper(), "b"), (11, "SHORT & LOUD", "b"), (12, " \n\t", "b"), (13, "Ä" * 40, "a"),
    (None, LONG, "a"), (None, "x", "b"), (14, "one two " * 40000, "b"),
]
LABELS = [(1, 1, 0), (2, 1, None), (4, 0, 1), (8, 1, 0), (8, 1, 1), (11, None, 1), (99, 1, 1)]


def failed(i, text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    earlier = i is not None and any(j is not None and j < i and (t or "") == text for j, t, _ in ROWS)
    checks = (len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), re.search(r"[#$%&*|]", text), earlier)
    return {name for name, fails in zip("ABCDE", checks) if fails}


def by_hand():
    good, toxic = {i for i, q, _ in LABELS if q == 1}, {i for i, _, t in LABELS if t == 1}
    out = {}
    for order in map("".join, permutations("ABCDE")):
        for part in {s or "" for _, _, s in ROWS}:
            left = [(i, failed(i, t)) for i, t, s in ROWS if (s or "") == part]
            gone = []
            for step, name in enumerate(order, 1):
                now = [(i, f) for i, f in left if name in f]
                again = sum(name in f for _, f in gone)
                left = [(i, f) for i, f in left if name not in f]
                only = sum(f == {name} for _, f in now)
                out[part, order, step] = [len(left), len(now), again, only, sum(i in good for i, _ in now), sum(i in toxic for i, _ in now)]
                gone += now
    shares = {}
    for (part, order, step), row in out.items():
        shares[part, order[step - 1]] = shares.get((part, order[step - 1]), 0) + row[1]
    return {at: [*row, shares[at[0], at[1][at[2] - 1]]] for at, row in out.items()}


def test_every_order_equals_its_plain_application(spark):
    documents = spark.createDataFrame([(*row, "clash", 5) for row in ROWS], "doc_id long, text string, source string, hash string, n int")
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    rows = filter_audit.audit_filters(documents, labels).collect()
    counts = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
    assert {(r.part, r.filter_order, r.step): [r[c] for c in counts] for r in rows} == by_hand()
    assert len(rows) == 3 * 120 * 5


def test_an_empty_table_has_no_parts(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, source string")
    assert filter_audit.audit_filters(empty, spark.createDataFrame([], "doc_id long, quality int, toxic int")).isEmpty()
