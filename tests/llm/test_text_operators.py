"""Operators on small made-up tables with odd rows, against plain Python."""

import gzip
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pointgrid.llm import contamination, fixity, mixing, quality, rules, sharding, tokens, toxicity, urls

SCHEMA = "doc_id long, text string, source string, shard string, n_words string"
ODD = [None, "", " ", "\n\n", "a", "Ä ö  ü\t\n", "one two three " * 9000, "one two three", "one two three"]


def documents(spark, texts):
    """The texts with ids and columns whose names clash with the operators' own."""
    rows = [(i if i != 3 else None, t, "hot" if i % 3 else None, "clash", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def invented(count, seed=1):
    rng = random.Random(seed)
    return [" ".join(f"w{rng.randrange(300)}" for _ in range(rng.randrange(1, 80))) for _ in range(count)]


def test_statistics_equal_plain_counts(spark):
    def by_hand(text):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = Counter(zip(words, words[1:], words[2:]))
        hit = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(hit)

    rng = random.Random(2)
    texts = ODD + ["x\ny\nx\n \n \nx", "# * <b>"] + [" ".join(rng.choice("abcde") for _ in range(n)) for n in range(120)]
    rows = rules.text_statistics(documents(spark, texts).withColumn("n", F.monotonically_increasing_id())).orderBy("n").collect()
    assert [(r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows] == [by_hand(t) for t in texts]


def test_rules_find_the_threshold():
    import numpy as np

    rng = np.random.default_rng(3)
    values = {m: rng.random(2000) for m in rules.MEASURES}
    bad = (values["symbol_share"] >= 0.8) | ((values["word_length"] <= 0.2) & (values["capital_share"] >= 0.5))
    learned = rules.learn_rules(values, bad)
    found = np.any([rules._covered(rule, values, 2000) for rule in learned], axis=0)
    assert (found == bad).mean() > 0.97
    assert rules.learn_rules(values, np.zeros(2000, bool)) == []


def test_contamination_marks_benchmark_passages(spark):
    passage = " ".join(f"b{i}" for i in range(20))
    texts = [*ODD, "start " + passage.upper() + " end", " ".join(passage.split()[:13]), " ".join(passage.split()[:12]), "x short item y"]
    items = spark.createDataFrame([(1, passage), (2, "short, item"), (3, None), (4, "..."), (10, passage)], "item_id long, text string")
    found = {r.doc_id: r for r in contamination.find_contamination(documents(spark, texts), items).where("doc_id is not null").collect()}
    first = len(ODD)
    assert (found[first].n_words, found[first].n_hit, found[first].matched_items, found[first].matches) == (22, 20, ["1", "10"], [(1, 21, "1", 0)])
    assert [found[first + k].n_hit for k in (1, 2, 3)] == [13, 0, 2]
    assert {i for i, r in found.items() if r.contaminated} == {first, first + 1, first + 3}
    kept = contamination.drop_contaminated(documents(spark, texts), items)
    assert kept.count() == len(texts) - 3 and kept.columns == documents(spark, texts).columns


def test_longest_matches_equal_a_plain_search(spark, monkeypatch):
    rng = random.Random(8)
    items = [[f"w{rng.randrange(40)}" for _ in range(60)] for _ in range(6)] + [["a"] * 15, ["b", "c"], ["a"], []]
    items += [items[0][5:50], items[1]]

    def invented_text():
        words = []
        for _ in range(rng.randrange(6)):
            item = rng.choice(items)
            start = rng.randrange(len(item) + 1)
            words += item[start : start + rng.randrange(50)] + [f"w{rng.randrange(40)}" for _ in range(rng.randrange(3))]
        return words

    def by_hand(words):
        found = []
        for start in range(len(words)):
            for name, item in enumerate(items):
                for at in range(len(item)):
                    size = 0
                    while start + size < len(words) and at + size < len(item) and words[start + size] == item[at + size]:
                        size += 1
                    if size and size >= min(13, len(item)):
                        found.append((start, start + size, str(name), at))
        longest, reached = [], 0
        for match in sorted(found, key=lambda m: (m[0], -m[1], *m[2:])):
            if match[1] > reached:
                longest.append(match)
                reached = match[1]
        return longest, len({w for a, b, *_ in found for w in range(a, b)}), sorted({m[2] for m in found})

    texts = [invented_text() for _ in range(150)] + [["a"] * 200, ["b", "c"] * 20]
    table = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id long, text string")
    frame = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(texts)], "doc_id long, text string").coalesce(2)
    expected = [by_hand(x) for x in texts]
    assert sum(len(m) for m, _, _ in expected) > 200
    for block_bytes in (contamination.BLOCK_BYTES, 700):
        monkeypatch.setattr(contamination, "BLOCK_BYTES", block_bytes)
        rows = contamination.find_contamination(frame, table).orderBy("doc_id").collect()
        assert [([tuple(m) for m in r.matches], r.n_hit, r.matched_items) for r in rows] == expected
    assert contamination.find_contamination(frame.limit(0), table).count() == 0
    assert contamination.find_contamination(frame, table.limit(0)).where("n_hit > 0 or contaminated").count() == 0


def test_matches_found_in_parts_equal_those_found_at_once(monkeypatch):
    rng = random.Random(9)
    block = contamination.needles([("x", " ".join(rng.choice("ab") for _ in range(300))), ("y", "a " * 40)])
    text = "a " * 60 + " ".join(rng.choice("ab") for _ in range(3000)) + " " + block.names[0]
    chunk, words, hashes = next(contamination._words(pa.array([text, "b " + text], pa.large_string())))
    found = contamination.find(chunk, words, hashes, block)
    whole = contamination.longest_matches(*found, words.rows, block)
    monkeypatch.setattr(contamination, "PAIRS_AT_ONCE", 50)
    parts = contamination.longest_matches(*found, words.rows, block)
    assert len(whole[0]) and all((a == b).all() for a, b in zip(whole, parts))


def test_contamination_in_blocks_equals_one_block(spark, monkeypatch):
    texts = invented(60)
    items = spark.createDataFrame([(i, " ".join(t.split()[:20])) for i, t in enumerate(texts[::7])], "item_id long, text string")
    whole = contamination.find_contamination(documents(spark, texts), items).collect()
    monkeypatch.setattr(contamination, "BLOCK_BYTES", 300)
    assert contamination.find_contamination(documents(spark, texts), items).collect() == whole


def test_shards_hold_every_row_once(spark, monkeypatch):
    monkeypatch.setattr(sharding, "BUCKET_BYTES", 20_000)
    texts = ODD + invented(300)
    frame = documents(spark, texts)
    rows = sharding.shuffle_into_shards(frame, 7).collect()
    sizes = Counter(r.shard for r in rows)
    assert max(sizes.values()) - min(sizes.values()) <= 1 and len(sizes) == 7
    assert all(sorted(r.slot for r in rows if r.shard == s) == list(range(n)) for s, n in sizes.items())
    assert Counter(r.text for r in rows) == Counter(texts)
    assert sharding.shuffle_into_shards(frame.limit(0)).count() == 0


def test_copies_of_a_row_spread_over_the_shards(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(sharding, "BUCKET_BYTES", 5_000)
    copies = spark.range(0, 2000, 1, 3).select(F.lit(1).alias("doc_id"), F.lit("the same text").alias("text"))
    others = spark.range(2000).select(F.col("id").alias("doc_id"), F.lit("another text").alias("text"))
    others.union(copies).write.parquet(f"{tmp_path}/both")
    repeated = copies.limit(1).withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(2000)))).drop("n").union(others)
    for frame in (spark.read.parquet(f"{tmp_path}/both"), repeated):
        rows = sharding.shuffle_into_shards(frame, 8).collect()
        assert sorted((r.shard, r.slot) for r in rows) == [(s, n) for s in range(8) for n in range(500)]
        found = Counter(r.shard for r in rows if r.text == "the same text")
        assert len(found) == 8 and min(found.values()) > 180 and max(found.values()) < 320


def test_mixture_reaches_target_shares(spark):
    frame = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("same size").alias("text"), F.when(F.col("id") % 10 > 0, "a").alias("source"))
    mixed = mixing.mix_sources(frame, weights={"a": 1.0, "": 3.0}).groupBy("source").count().collect()
    counts = {r["source"]: r["count"] for r in mixed}
    assert counts["a"] == pytest.approx(5000, rel=0.06) and counts[None] == pytest.approx(15000, rel=0.06)
    assert mixing.mix_sources(documents(spark, ODD)).columns == documents(spark, ODD).columns
    assert mixing.mix_sources(frame.limit(0)).count() == 0


def test_equal_rows_are_drawn_one_by_one(spark):
    """Made-up table in which one row is repeated 20,000 times, and half as many rows of another source."""
    frame = spark.range(30000).selectExpr("1L AS doc_id", "'same text' AS text", "if(id < 20000, 'a', 'b') AS source")
    counts = {s: [] for s in "ab"}
    # Else Spark joins partitions as small as these.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    for seed in range(3):
        mixed = mixing.mix_sources(frame, weights={"a": 1.0, "b": 1.0}, seed=seed)
        for row in mixed.groupBy("source").count().collect():
            counts[row["source"]].append(row["count"])
        assert mixed.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] < 5000
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert all(len(n) == 3 and all(abs(x - 15000) < 600 for x in n) for n in counts.values())


def test_token_counts_equal_the_library_around_its_space_character(spark):
    import os

    import sentencepiece

    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    rng = random.Random(9)
    texts = ["▁", "▁ ", " ▁", "a▁b", "a▁ b"] + ["".join(rng.choice("▁▁  ab.é\n") for _ in range(rng.randrange(12))) for _ in range(4000)]
    frame = spark.createDataFrame(list(enumerate(texts)), "n int, text string")
    rows = tokens.count_tokens(frame, model).orderBy("n").collect()
    assert [r.n_tokens for r in rows] == [len(library.encode(t)) for t in texts]


def test_token_counts_equal_the_library(spark):
    import os

    import sentencepiece

    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    texts = ODD[:5] + ["  two  spaces ", " a", "a ", "tab\t x\n y", "<s> </s> <unk>", "naïve 東京 🙂 x", "long" * 5000] + invented(40)
    rows = tokens.count_tokens(documents(spark, texts).withColumn("n", F.monotonically_increasing_id()), model).orderBy("n").collect()
    assert [r.n_tokens for r in rows] == [len(library.encode(t or "")) for t in texts]


def test_url_rules_and_model(spark):
    addresses = ["http://A.example.com/en/x?q", "https://www.example.com/en/", "http://x.net/fr/1", "http://casino-bets.example.org/play", "http://gardens.example.org/roses", None, "no scheme", "http://b.com"]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(addresses)], "page_id long, url string")
    rows = urls.judge_urls(pages, urls.fit_urls()).orderBy("page_id").collect()
    assert [r.rule for r in rows] == ["example.com/en/", "www.example.com/en/", "net/fr/", None, None, None, None, None]
    assert [r.verdict for r in rows[:5]] == ["block", "allow", "block", "block", "allow"]
    assert (rows[0].host, rows[0].path, rows[5].host, rows[6].path) == ("a.example.com", "/en/x", "", "")


def test_graded_models_on_held_out_texts(spark):
    """Made-up insult 'zapword' marks toxic texts, and percent signs mark bad ones."""
    texts = invented(600, 7)
    toxic = [i % 4 == 0 for i in range(600)]
    bad = [i % 5 == 0 for i in range(600)]
    texts = [t + (" zapword you" if x else "") for t, x in zip(texts, toxic)]
    texts = [t.replace(" ", "%%% ") + "%%%" if b else t for t, b in zip(texts, bad)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(not bad[i]), int(toxic[i])) for i in range(300)] + [(None, 1, 1), (5, None, 1)], "doc_id long, quality int, toxic int")
    rows = toxicity.score_toxicity(frame, toxicity.fit_toxicity(frame, labels)).where("doc_id >= 300").collect()
    assert sum(r.toxic == toxic[r.doc_id] for r in rows) >= 297
    rows = quality.score_quality(frame, quality.fit_quality(frame, labels)).where("doc_id >= 300").collect()
    assert sum(r.kept != bad[r.doc_id] for r in rows) >= 297
    model = toxicity.fit_toxicity(frame, labels.limit(0))
    assert toxicity.drop_toxic(documents(spark, ODD), model).count() == len(ODD)


def test_audit_finds_altered_records(spark, tmp_path):
    pages = spark.range(0, 400, 1, 3).select(F.col("id").alias("page_id"), F.lit("http://x.example/").alias("url"), F.repeat(F.lit("é<p>"), 300).alias("html"))
    records = fixity.warc_records(pages)
    # One stored record is corrupted on purpose.
    hurt = records.withColumn("packed", F.when(F.col("key") == 77, F.overlay("packed", F.lit(b"made up"), F.lit(60))).otherwise(F.col("packed")))
    fixity.write_records(records, f"{tmp_path}/a")
    fixity.write_records(hurt, f"{tmp_path}/b")
    first, second = (fixity.read_warc(spark, f"{tmp_path}/{x}") for x in "ab")
    assert first.count() == 400
    found = fixity.audit(first, second).collect()
    assert [r.status for r in found] == ["altered"]
    others = first.exceptAll(second).collect()
    assert [(r.archive, r.offset, r.sha256) for r in others] == [(found[0].archive, found[0].offset, found[0].primary_sha256)]
    assert fixity.audit(first, first).count() == 0


def test_audit_locates_damage_in_stored_files(spark, tmp_path):
    pages = spark.range(0, 400, 1, 2).select(F.col("id").alias("page_id"), F.lit("http://x.example/").alias("url"), F.repeat(F.lit("é<p>"), 300).alias("html"))
    for replica in "ab":
        fixity.write_warc(pages, f"{tmp_path}/{replica}")
    records = fixity.read_warc(spark, f"{tmp_path}/a").orderBy("archive", "offset").collect()
    # Two bytes are flipped in the first stored file, and one is lost from the second; all on purpose.
    places = {a: [r.offset for r in records if r.archive == a] for a in (0, 1)}
    files = [next((tmp_path / "b" / f"archive={a}").glob("part-*")) for a in (0, 1)]
    first, second = (bytearray(f.read_bytes()) for f in files)
    for record in (20, 150):
        first[places[0][record] + 60] ^= 0xFF
    del second[places[1][190] + 60]
    for file, data in zip(files, (first, second)):
        file.write_bytes(data)
    found = fixity.audit(*(fixity.read_warc(spark, f"{tmp_path}/{x}") for x in "ab")).collect()
    altered = {(0, places[0][20]), (0, places[0][150]), (1, places[1][190])}
    assert {(r.archive, r.offset) for r in found if r.status == "altered"} == altered
    assert {(r.archive, r.offset) for r in found if r.status == "moved"} == {(1, x) for x in places[1][191:]}
    assert len(found) == 3 + 9


def test_records_of_a_file_that_many_tasks_read(spark, tmp_path):
    pages = spark.range(0, 300, 1, 1).select(F.col("id").alias("page_id"), F.lit("http://x.example/").alias("url"), F.repeat(F.lit("<p>"), F.col("id").cast("int")).alias("html"))
    fixity.write_warc(pages, f"{tmp_path}/a")
    whole = fixity.read_warc(spark, f"{tmp_path}/a").orderBy("offset").collect()
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1777")
    try:
        assert fixity.read_warc(spark, f"{tmp_path}/a").orderBy("offset").collect() == whole
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_archives_are_plain_gzip_files_of_all_pages(spark, tmp_path, monkeypatch):
    # A page that holds the start of a record, odd pages, and one that needs several gzip members.
    bodies = ["WARC/1.0\r\nWARC-Type: resource", None, "", "same", "same", "".join(random.Random(4).choices("abcdefgh", k=9 << 20))]
    rows = [(i if i != 3 else None, None if i == 1 else "http://x.example/", b, "clash") for i, b in enumerate(bodies)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, archive string").coalesce(1)
    fixity.write_warc(pages, f"{tmp_path}/a")
    stored = next((tmp_path / "a" / "archive=0").glob("part-*")).read_bytes()
    unpacked, found = gzip.decompress(stored), []
    while unpacked:
        head, unpacked = unpacked.split(b"\r\n\r\n", 1)
        size = int(re.search(rb"Content-Length: (\d+)", head)[1])
        found.append(unpacked[:size].decode())
        assert unpacked[size : size + 4] == b"\r\n\r\n"
        unpacked = unpacked[size + 4 :]
    assert sorted(found) == sorted(b or "" for b in bodies)
    records = fixity.read_warc(spark, f"{tmp_path}/a").orderBy("offset").collect()
    assert len(records) == len(bodies)
    assert [r.offset + r.size for r in records] == [r.offset for r in records[1:]] + [len(stored)]


def test_audit_of_lost_last_records_and_empty_archives(spark, tmp_path):
    pages = spark.range(0, 50, 1, 1).select(F.col("id").alias("page_id"), F.lit(None).cast("string").alias("url"), F.col("id").cast("string").alias("html"))
    fixity.write_warc(pages, f"{tmp_path}/a")
    fixity.write_warc(pages.where("page_id < 48"), f"{tmp_path}/b")
    fixity.write_warc(pages.limit(0), f"{tmp_path}/empty")
    whole, cut, empty = (fixity.read_warc(spark, f"{tmp_path}/{x}") for x in ("a", "b", "empty"))
    assert [r.status for r in fixity.audit(whole, cut).collect()] == ["missing"] * 2
    assert fixity.audit(whole, empty).where("status = 'missing'").count() == 50
    assert fixity.audit(empty, empty).count() == 0
