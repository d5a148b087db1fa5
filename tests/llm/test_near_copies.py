import random
import re
import tracemalloc

import pyarrow as pa

from pointgrid.llm import near_copies, texts

SCHEMA = "doc_id long, text string, root string"


def groups_by_force(texts: dict[int, str | None]) -> dict[int, int]:
    """Least id of each document's group: links between all pairs of at least 0.8 plain similarity of five-word shingles."""
    bags, parent = {}, {i: i for i in texts}

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, text in texts.items():
        words = re.findall(r"\w+", (text or "").lower())
        bags[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    ids = sorted(texts)
    for n, i in enumerate(ids):
        for j in ids[:n]:
            a, b = bags[i], bags[j]
            equal = texts[i] is not None and texts[i] == texts[j]
            if equal or (a and b and len(a & b) >= 0.8 * len(a | b)):
                first, second = sorted((top(i), top(j)))
                parent[second] = first
    return {i: top(i) for i in texts}


def invented_texts() -> dict[int, str | None]:
    """Made-up texts: originals, copies with one to three words changed, a shared passage, and odd rows."""
    rng = random.Random(5)
    words = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    passage = words(60)
    texts: dict[int, str | None] = {}
    for original in range(12):
        base = words(150)
        for _ in range(original + 1):
            copy = list(base)
            for _ in range(rng.randrange(3)):
                copy[rng.randrange(150)] = "changed"
            texts[len(texts)] = " ".join(copy)
    for _ in range(30):
        texts[len(texts)] = " ".join(passage + words(60))
    for odd in (None, None, "", "", "...", "one two", "One  two!", "word " * 30000):
        texts[len(texts)] = odd
    return texts


def test_groups_equal_all_pairs(spark):
    texts = invented_texts()
    frame = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], SCHEMA)
    rows = near_copies.near_copy_groups(frame).collect()
    assert {r.doc_id: r.group_id for r in rows} == groups_by_force(texts)
    assert sum(r.kept for r in rows) == len(set(groups_by_force(texts).values()))


def test_one_document_of_each_group_stays(spark):
    texts = invented_texts()
    groups = groups_by_force(texts)
    rows = [(i, t, "x") for i, t in texts.items()] + [(0, texts[0], "x"), (None, texts[0], "x"), (None, "a text of its own", None)]
    kept = near_copies.drop_near_copies(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["doc_id", "text", "root"]
    found = sorted((r.doc_id is None, r.doc_id or 0) for r in kept.collect())
    # A null id sorts first, so it stands for the group of text 0.
    assert found == sorted([(False, i) for i in set(groups.values()) if i != groups[0]] + [(True, 0), (True, 0)])


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert near_copies.near_copy_groups(empty).count() == 0
    assert near_copies.drop_near_copies(empty).count() == 0


def test_sketches_keep_near_copies_and_spare_others(spark):
    """Made-up pairs: one word changed in 60 (similarity 0.84), and ten words spread over 60 (under 0.2)."""
    rng, rows = random.Random(8), []
    for i in range(200):
        base = [f"w{rng.randrange(5000)}" for _ in range(60)]
        one, ten = list(base), list(base)
        one[30] = "changed"
        ten[::6] = ["changed"] * 10
        rows.append((i, " ".join(base), " ".join(one), " ".join(ten)))
    frame = spark.createDataFrame(rows, "id long, base string, one string, ten string")
    weights = near_copies.shingle_weights(frame, "base")
    count = 470
    drawn = near_copies.band_hashes(weights, 47, 10)
    frame = frame.select(*[drawn(c)["sketch"].alias(c) for c in ("base", "one", "ten")])
    assert frame.where(near_copies.alike("base", "one", count)).count() == 200
    assert frame.where(near_copies.alike("base", "ten", count)).count() == 0


def test_near_copies_in_a_family_that_shares_a_passage(spark):
    """Made-up pairs of similarity 0.80 to 0.85 among 1200 texts with the same passage, all nearly as similar as the pairs."""
    rng = random.Random(11)
    words = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    passage, rows = words(200), []
    for i in range(600):
        shared = words(3)
        rows += [(2 * i + k, " ".join(passage + shared + words(17 - i % 4 // 3)), "x") for k in (0, 1)]
    frame = spark.createDataFrame(rows, SCHEMA)
    same = near_copies.similarity(near_copies.shingle_weights(frame))
    left, right = (frame.where(f"doc_id % 2 = {k}").selectExpr("doc_id div 2 AS pair", f"text AS text_{k}") for k in (0, 1))
    scores = [r[0] for r in left.join(right, "pair").select(same("text_0", "text_1")).collect()]
    assert 0.8 <= min(scores) and max(scores) <= 0.85
    groups = {r.doc_id: (r.group_id, r.group_size) for r in near_copies.near_copy_groups(frame).collect()}
    assert all(size <= 2 for _, size in groups.values())
    assert sum(groups[2 * i] == groups[2 * i + 1] for i in range(600)) >= 0.99 * 600


def test_connected_groups_beyond_one_block(spark):
    """A chain, a ring, a star and random links come out alike whether a task holds all links or a few at a time."""
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(40)] + [(100 + i, 100 + (i + 1) % 9) for i in range(9)] + [(200, 201 + i) for i in range(20)]
    links += [(300 + rng.randrange(60), 300 + rng.randrange(60)) for _ in range(30)]
    frame = spark.createDataFrame([(b"%03d" % a, b"%03d" % b) for a, b in links], "a binary, b binary").repartition(4)
    top = {n: n for link in links for n in link}
    for _ in top:
        for a, b in links:
            top[a] = top[b] = min(top[a], top[b])
    for block in (1000, 7):
        found = {int(r.key): int(r.root) for r in near_copies.components(frame, block).collect()}
        looped = {a for a in top if all(a in link and link[0] == link[1] for link in links if a in link)}
        assert {k: v for k, v in found.items() if k not in looped} == {k: v for k, v in top.items() if k not in looped}


def test_texts_that_only_share_a_passage_never_meet(spark):
    """Made-up texts of 200 shared and 26 own words: similarity 0.79 each; one of them gets a copy with one word changed."""
    rng = random.Random(12)
    words = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    passage = words(200)
    rows = [(str(i).encode(), " ".join(passage + words(26))) for i in range(300)]
    rows.append((b"copy", rows[0][1].replace(passage[90], "changed")))
    frame = spark.createDataFrame(rows, "key binary, text string")
    seekers, targets = near_copies.rare_buckets(frame, near_copies.shingle_weights(frame))
    met = seekers.join(targets.withColumnRenamed("key", "other"), "bucket").where("key != other").select("key", "other").distinct().collect()
    assert {frozenset((bytes(r.key), bytes(r.other))) for r in met} == {frozenset((b"0", b"copy"))}


def test_frequencies_are_exact_however_rows_are_dealt(spark):
    rng = random.Random(13)
    lines = [" ".join(f"line{i}word{k}" for k in range(5)) for i in range(200)]
    texts = [" . ".join(lines[int(200 * rng.random() ** 3)] for _ in range(6)) for _ in range(3000)]
    shares = [sum(line in text for text in texts) / len(texts) for line in lines]
    frame = spark.createDataFrame([(t,) for t in texts], "text string")
    tables = []
    for parts, batch in ((1, 10000), (40, 7), (700, 10000)):
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
        weights = near_copies.shingle_weights(frame.repartition(parts))
        tables.append((weights.common.tolist(), weights.factors.tolist()))
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert tables[0] == tables[1] == tables[2]
    expected = near_copies.ShingleWeights._factor(near_copies.np.array([s for s in shares if s >= near_copies.COMMON_SHARE]))
    assert set(expected.round(9)) <= set(near_copies.np.round(tables[0][1], 9))


def test_shingles_of_many_texts_take_little_memory_at_once():
    column = pa.array([" ".join(f"w{i * j % 9973}" for j in range(400)) for i in range(1, 2000)])
    tracemalloc.start()
    for chunk in texts.chunks(column):
        near_copies.shingles(chunk)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 16 << 20
