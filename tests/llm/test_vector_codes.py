"""Vector codes against a search of every codebook entry, on small made-up vectors."""

import math

import numpy as np
import pytest

from pointgrid.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def brute_force(rows):
    """Codes, errors and final entries by measuring every distance."""
    rows = sorted(rows)
    numbers = np.array([[math.floor(256 * x) for x in v] for _, v in rows])
    parts = np.split(numbers, vector_codes.PARTS, axis=1)
    books = [p[: vector_codes.ENTRIES].copy() for p in parts]
    near = lambda p, b: ((p[:, None] - b[None]) ** 2).sum(axis=2)
    for _ in range(vector_codes.ROUNDS):
        for part, book in zip(parts, books):
            chosen = near(part, book).argmin(axis=1)
            for entry in set(chosen.tolist()):
                own = part[chosen == entry]
                book[entry] = [int(s) // len(own) for s in own.sum(axis=0)]
    found = [near(p, b) for p, b in zip(parts, books)]
    return {
        key: ("".join(f"{int(d[i].argmin()):02x}" for d in found), int(sum(d[i].min() for d in found))) for i, (key, _) in enumerate(rows)
    }, books


@pytest.mark.parametrize("count, spread", [(400, 0.3), (400, 0.004), (9, 1.0)])
def test_codes_equal_a_search_of_all_entries(spark, count, spread):
    rng = np.random.default_rng(count)
    vectors = [(int(i), [float(x) for x in np.float32(rng.normal(0, spread, 32))]) for i in rng.permutation(count)]
    vectors += [(count + i, vectors[0][1]) for i in range(50)]
    odd = [(-1, None), (-2, []), (-3, [None] * 32), (-4, [float("nan")] * 32), (-5, [math.inf] + [0.0] * 31)]
    frame = spark.createDataFrame([(i, v, i % 3 or None, "clash") for i, v in [*vectors, *odd]], SCHEMA).repartition(5)
    usable = vector_codes.usable_vectors(frame)
    books = vector_codes.fit_codebooks(usable)
    rows = vector_codes.with_label_errors(vector_codes.encode_vectors(usable, books)).collect()
    codes, entries = brute_force(vectors)
    assert {r.vec_id: (r.code, r.error) for r in rows} == codes
    assert all((book.entries == own).all() for book, own in zip(books, entries))
    labelled = {}
    for r in rows:
        labelled[r.label] = labelled.get(r.label, 0) + r.error
    assert all(r.label_error == labelled[r.label] for r in rows)


def test_no_vectors_no_codes(spark):
    empty = spark.createDataFrame([(1, None, 2, "x")], SCHEMA)
    usable = vector_codes.usable_vectors(empty)
    assert vector_codes.encode_vectors(usable, vector_codes.fit_codebooks(usable)).isEmpty()


def test_very_large_components_are_cut_off(spark):
    frame = spark.createDataFrame([(i, [1e30 * (-1) ** i] + [0.0] * 15, None, None) for i in range(3)], SCHEMA)
    rows = vector_codes.encode_vectors(frame, vector_codes.fit_codebooks(frame)).collect()
    assert {r.code[:2] for r in rows} == {"00", "01"} and all(r.error == 0 for r in rows)
