"""Test that filtering by ID returns the same rows regardless of the broadcast threshold."""

import pytest
from pyspark.sql.functions import col, create_map, lit

from hushmark.operators.frames import create_small_df
from hushmark.operators.id_filters import _split_by_bloom_filter, filter_by_ids
from hushmark.runtime import BROADCAST_SETTING, create_isolated_session
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    ("budget", "uses_bitmaps"), [(2**20, False), (2**14, True), (0, False)]
)
@pytest.mark.parametrize("keep", [True, False])
def test_filter_by_ids_handles_nulls_duplicates_and_narrower_id_type(
    spark, budget, uses_bitmaps, keep
):
    session = create_isolated_session(spark, {BROADCAST_SETTING: str(budget)})
    rows = [
        (doc_id, str(doc_id))
        for doc_id in (*range(-5000, 15_000), None, None, 2**40, *[7] * 10_000, 8, 8)
    ]
    ids = [*range(-7000, 21_000, 7), 7, 7, None]
    passthrough_columns = {
        "id": lit("mine"),
        "odd.name": lit("mine"),
        "settings": create_map(lit(1), lit(2)),
    }
    docs_df = create_small_df(session, rows, "doc_id BIGINT, text STRING").withColumns(
        passthrough_columns
    )
    ids_df = create_small_df(session, zip(ids), "id INT")
    filtered_df = filter_by_ids(docs_df, "doc_id", ids_df, keep)
    assert (
        "bitmap_construct_agg"
        in filtered_df._jdf.queryExecution().executedPlan().toString()
    ) == uses_bitmaps
    assert filtered_df.dtypes == docs_df.dtypes
    id_set = set(ids)
    assert_same_rows(
        filtered_df.select("doc_id", "text"),
        [row for row in rows if (row[0] in id_set) == keep],
    )


def test_bloom_filter_prunes_most_unmatched_rows_before_shuffle(spark):
    df = spark.range(100_000)
    candidates_df, unmatched_df = _split_by_bloom_filter(
        df, "id", df.filter(col("id") % 25 == 0), n_bitmaps=4
    )
    assert candidates_df.filter("id % 25 = 0").count() == 4000
    assert unmatched_df.count() > 0.96 * 96_000
