"""Property tests of the distributed operators against single-machine brute force."""

import numpy as np
import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ordersight.operators.dedup import keep_first
from ordersight.operators.running import running_sums

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(st.tuples(st.integers(-50, 50), st.integers(0, 5)), min_size=1, max_size=60),
       st.integers(1, 8))
def test_running_sums_match_cumsum(spark, rows, width):
    data = [(i, k, v) for i, (k, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "id int, k int, v int")
    # ranges must be monotone in the order: order by (k, id), range = floor(k / width)
    out = running_sums(df, F.floor(F.col("k") / width), [F.col("k"), F.col("id")], ["v"])
    got = {r.id: r.v_cum for r in out.collect()}
    pdf = pd.DataFrame(data, columns=["id", "k", "v"]).sort_values(["k", "id"])
    pdf["cum"] = pdf.v.cumsum()
    assert got == dict(zip(pdf.id, pdf.cum))


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["x", "y", "z"]), st.integers(0, 3)), min_size=1, max_size=40))
def test_keep_first_takes_the_earliest(spark, rows):
    data = [(k, v, f"f{i // 7}", i % 7) for i, (k, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "k string, v int, file string, row long").repartition(5)
    got = {r.k: r.v for r in keep_first(df, ["k"], ["file", "row"]).collect()}
    want = {}
    for k, v, _, _ in data:
        want.setdefault(k, v)
    assert got == want
