from planutil import plan_text
from pointgrid import jobs


def test_cover_reads_coordinates_once(spark, sf01):
    assert plan_text(jobs.cover_cells(spark, sf01)).count("regexp_extract_all") <= 2
