from pyspark.sql import functions as F

from planutil import plan_text
from pointgrid import jobs
from pointgrid.boxes import LARGE_BOX
from pointgrid.operators.limits import number_rows, rank_within_groups
from pointgrid.sql import functions


def _groups(spark):
    rows = [(g, i % 7) for g in range(5) for i in range(g * 300)]
    df = spark.createDataFrame(rows, "g int, v int").repartition(6)
    caps = spark.createDataFrame([(0, 5), (1, 10), (2, 1000), (3, 1), (4, 600)], "g int, cap int")
    return df.join(caps, "g")


def test_rank_within_groups_keeps_exact_counts(spark):
    ranked = rank_within_groups(_groups(spark), ["g"], "cap", ["v"])
    got = {r["g"]: r["count"] for r in ranked.groupBy("g").count().collect()}
    assert got == {1: 10, 2: 600, 3: 1, 4: 600}
    ranks = ranked.where(F.col("g") == 4).select("rank").collect()
    assert sorted(r[0] for r in ranks) == list(range(600))


def test_a_literal_cap_bound_keeps_the_same_counts_and_ranks(spark):
    bounded = rank_within_groups(_groups(spark), ["g"], "cap", ["v"], max_cap=1000)
    got = {r["g"]: r["count"] for r in bounded.groupBy("g").count().collect()}
    assert got == {1: 10, 2: 600, 3: 1, 4: 600}
    for g in (1, 2, 4):
        ranks = sorted(r[0] for r in bounded.where(F.col("g") == g).select("rank").collect())
        assert ranks == list(range(got[g]))


def test_number_rows_equals_a_sort_of_all_rows(spark):
    # Unique keys with gaps, a null key and a spread over many input partitions.
    keys = [k * 3 + 1 for k in range(2000)] + [None]
    df = spark.createDataFrame([(k, f"z{k}") for k in keys], "k int, name string").repartition(7)
    got = {r["k"]: r["row_no"] for r in number_rows(df, ["k"]).collect()}
    want = {k: i + 1 for i, k in enumerate([None] + sorted(k for k in keys if k is not None))}
    assert got == want


def test_number_rows_of_an_empty_frame_is_empty(spark):
    df = spark.createDataFrame([], "k int")
    assert number_rows(df, ["k"]).count() == 0


def test_a_large_sql_row_limit_is_exact_without_one_task_for_all_rows(spark, sf01, monkeypatch):
    full = jobs.filter_trips_sql(spark, sf01, LARGE_BOX).count()
    monkeypatch.setattr(functions, "MAX_PAGE_ROWS", 100)
    for limit in (101, full - 1, full, full + 1):
        found = jobs.filter_trips_sql(spark, sf01, LARGE_BOX, limit)
        assert found.count() == min(limit, full) and "Limit" not in plan_text(found)
