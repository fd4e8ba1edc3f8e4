from __future__ import annotations

import numpy as np

from orderflow.llm.repeats import repeat_filter
from orderflow.llm.words import mixed


def test_the_filter_grows_with_the_repeated_keys(spark):
    others = mixed(np.arange(10**6, 2 * 10**6, dtype=np.uint64))
    sizes = []
    for n in (10_000, 400_000):
        keys = mixed(np.arange(n, dtype=np.uint64))
        rows = spark.createDataFrame([(n,), (n,)], "n long")  # both rows hold the same keys
        found = repeat_filter(rows, lambda n: mixed(np.arange(n, dtype=np.uint64))).value
        assert found(keys).all() and found(others).mean() < 0.002
        sizes.append(len(found.bitmap))
    assert 30 < sizes[1] / sizes[0] < 50
