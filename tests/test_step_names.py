"""Step names of titles that hold a line feed."""

from __future__ import annotations

from pyspark.sql import functions as F

from clickmart.functions.text import funnel_step_name


def test_a_name_over_several_lines_is_no_step_where_one_line_is_asked(spark):
    titles = {"h > p > a >1.1 name ": ("name", "name"), "h > p > a >1.1 two\nlines": ("two\nlines", None), "h > p > a >1.1": ("", ""), "h > p > a >x\n": (None, None)}
    rows = spark.createDataFrame([(t,) for t in titles], "title string")
    found = rows.select("title", funnel_step_name(F.col("title")), funnel_step_name(F.col("title"), one_line=True)).collect()
    assert {r[0]: (r[1], r[2]) for r in found} == titles
