"""The distributed running total equals a brute-force cumulative sum on random inputs."""

from __future__ import annotations

import numpy as np
import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shopframe.functions.ranking import running_totals


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.integers(min_value=-3, max_value=3), min_size=1, max_size=300),
       buckets=st.integers(min_value=2, max_value=9))
def test_running_totals_match_cumsum(spark, values, buckets):
    # Few distinct values, so most rows tie on the value and only the key orders them.
    rows = [(i, v, (i * 7919) % 13) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "k long, v long, w long")
    got = running_totals(df, ["v", "k"], {"n": None, "s": "w"}, buckets=buckets).toPandas()
    want = pd.DataFrame(rows, columns=["k", "v", "w"]).sort_values(["v", "k"])
    want["n"] = np.arange(1, len(want) + 1)
    want["s"] = want["w"].cumsum()
    merged = want.merge(got, on=["k", "v", "w"], suffixes=("", "_got"))
    assert len(merged) == len(rows)
    assert (merged["n"] == merged["n_got"]).all() and (merged["s"] == merged["s_got"]).all()
