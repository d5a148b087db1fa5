"""Fingerprints against exact similarities, on small made-up texts."""

import hashlib
import random
import re
from collections import Counter

import pyarrow as pa

from pointgrid.llm import fingerprints

SCHEMA = "doc_id long, text string, ahead string, range string"


def exact(a, b):
    bags = [Counter(re.findall(r"(?:[0-9A-Za-z]|[^\x00-\x7F])+", t)) for t in (a, b)]
    return sum((bags[0] & bags[1]).values()) / max(1, sum((bags[0] | bags[1]).values()))


def test_edits_and_estimates_equal_plain_python(spark):
    rng = random.Random(4)
    invented = [" ".join(rng.choice(["the", "the", "é", f"w{rng.randrange(90)}"]) for _ in range(rng.randrange(1, 200))) for _ in range(80)]
    texts = [None, "", " \n", "!", "\U0001F600 ä", "x", *invented, invented[0], invented[0], "long text " * 50_000]
    keys = rng.sample(range(-500, 10**12, 10**9), len(texts))
    frame = spark.createDataFrame([(k, t, "clash", "clash") for k, t in zip(keys, texts)], SCHEMA).repartition(6)
    found = {r.doc_id: r for r in fingerprints.edit_response(frame).collect()}
    rows = [(k, t or "") for k, t in sorted(zip(keys, texts))]
    assert sorted(found) == [k for k, _ in rows]
    errors = []
    for (k, a), (_, b) in zip(rows, rows[1:] + rows[:1]):
        edited = a[: len(a) - len(a) // 2] + b[: len(a) // 2]
        assert (found[k].n_chars, found[k].edited_sha256) == (len(a), hashlib.sha256(edited.encode()).hexdigest())
        if re.search(r"\w", a):
            errors += [found[k].near_edited - exact(a, edited), found[k].near_next - exact(a, b)]
    assert max(map(abs, errors)) < 0.2
    equal = {found[k].fingerprint for k, t in rows if t == invented[0]}
    assert len(equal) == 1


def test_estimates_are_right_on_average():
    """Made-up pairs with words of their own: texts that share words also share the luck of the draw."""
    rng, left, right = random.Random(1), [], []
    for pair in range(1500):
        words = [f"v{pair}x{k}" for k in range(12)]
        text = rng.choices(words, [2**-k for k in range(12)], k=40)
        left.append(" ".join(text))
        right.append(" ".join(text[:20] + rng.choices(words, [2**-k for k in range(12)], k=20)))
    samples = [fingerprints.fingerprint_samples(pa.array(texts)) for texts in (left, right)]
    errors = (samples[0] == samples[1]).mean(axis=1) - [exact(a, b) for a, b in zip(left, right)]
    assert abs(errors.mean()) < 0.005 and errors.std() < 0.045


def test_a_column_of_fingerprints_and_their_likeness(spark):
    frame = spark.createDataFrame([("a b c d", "a b c d"), ("a b c d", "e f g h"), (None, ""), ("x", None)], "l string, r string")
    pairs = frame.select(fingerprints.fingerprint("l").alias("l"), fingerprints.fingerprint("r").alias("r"))
    assert [r[0] for r in pairs.select(fingerprints.likeness("l", "r")).collect()] == [1, 0, 1, 0]


def test_one_row_follows_itself_and_repeated_rows_stay(spark):
    one = fingerprints.edit_response(spark.createDataFrame([(5, "abcd ef", "", "")], SCHEMA)).collect()
    assert len(one) == 1 and one[0].edited_sha256 == hashlib.sha256(b"abcdabc").hexdigest()
    rows = [(1, "a b", "", "")] * 30 + [(None, "c", "", ""), (2, "d", "", "")]
    assert fingerprints.edit_response(spark.createDataFrame(rows, SCHEMA).repartition(4)).count() == 32
    assert fingerprints.edit_response(spark.createDataFrame([], SCHEMA)).isEmpty()
