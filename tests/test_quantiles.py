import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, floor, when

from ridetally.operators.quantiles import describe
from ridetally.operators.ranking import with_running_total
from tests.support import values


def test_describe_matches_pandas_across_distributions(spark):
    rng = np.random.default_rng(1)
    samples = {
        "interpolated": [1, 2, 3, 10],
        "single": [5],
        "nothing": [None, None],
        "constant": [0.1] * 7,
        "one band": 1000 + rng.random(500) / 1000,
        "many magnitudes": rng.normal(size=2000) * 10.0 ** rng.integers(-12, 12, 2000),
        "mostly ties": [None, -0.0, *rng.integers(-1, 2, 3000)],
    }
    rows = [
        (name, x if x is None else float(x)) for name in samples for x in samples[name]
    ]

    stats_df = describe(
        spark.createDataFrame(rows, "sample string, x double"), ["sample"], ["x"]
    )

    stats_by_sample = {name: stats for name, _, *stats in values(stats_df)}
    for name, sample in samples.items():
        expected = pd.Series(sample, dtype=float).describe().to_numpy()
        stats = np.array(stats_by_sample[name], dtype=float)
        assert stats == pytest.approx(expected, 1e-9, nan_ok=True), name


def test_running_totals_continue_across_blocks_and_keep_null_groups(spark):
    df = spark.range(100).withColumn("group", when(col("id") % 3 > 0, 1))
    id_col = col("id")
    block_col = floor(col("id") / 7)

    totals_df = with_running_total(
        df, ["group"], block_col, ["id"], id_col, {"all": id_col}
    )

    def get_ids_in_group(n: int) -> list[int]:
        return [m for m in range(100) if (m % 3 > 0) == (n % 3 > 0)]

    assert values(totals_df, "id", "preceding", "all") == [
        (n, sum(m for m in get_ids_in_group(n) if m < n), sum(get_ids_in_group(n)))
        for n in range(100)
    ]
