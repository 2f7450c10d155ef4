import pytest

from ridetally.llm.bloom import FILTER_WORDS, bloom_prefilter
from tests.support import values


@pytest.mark.parametrize("words, most", [(FILTER_WORDS, 510), (64, 1000), (1, 10_000)])
def test_no_false_negatives_or_duplicates_at_any_filter_saturation(spark, words, most):
    df = spark.range(10_000).selectExpr("id", "string(id % 5000) AS key")
    filtered_df = bloom_prefilter(df, df.filter("id % 20 = 0"), "key", words)
    ids = [row_id for (row_id,) in values(filtered_df, "id")]
    assert filtered_df.columns == df.columns
    assert sorted(row_id for row_id in ids if row_id % 20 == 0) == [
        *range(0, 10_000, 20)
    ]
    assert len(ids) <= most
