"""Pick the most frequent keys of a count table without sorting it in one place."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moistura.session import reliable_checkpoint


def most_frequent(counts: DataFrame, limit: int) -> np.ndarray:
    """At most ``limit`` rows (key, n) of ``counts`` with the highest n, as an array from high to low.

    Keys that tie at the limit are all left out, so the result is the same on
    every run. Only these rows and the number of keys per count reach the driver.
    """
    counts = reliable_checkpoint(counts)
    taken, least = 0, None
    for n, keys in counts.groupBy("n").count().orderBy(F.desc("n")).limit(limit).collect():
        taken += keys
        if taken > limit:
            break
        least = n
    rows = [] if least is None else counts.where(F.col("n") >= least).collect()
    return np.array(sorted(rows, key=lambda r: (-r[1], r[0])), dtype=np.int64).reshape(-1, 2)
