"""Test that operators return the same rows when broadcast joins cannot be used."""

from hushmark.llm.simhash import drop_near_duplicates
from hushmark.runtime import BROADCAST_SETTING, create_isolated_session
from tests.llm.support import generate_prose, make_documents_df
from tests.support import assert_same_rows


def test_deduplication_keeps_one_document_per_group_with_bloom_filter_joins(spark):
    session = create_isolated_session(spark, {BROADCAST_SETTING: str(2**13)})
    originals = [(doc_id, generate_prose(60, doc_id, 4)) for doc_id in range(300)]
    duplicates = [
        *originals[:120],
        *((1000 + doc_id, text) for doc_id, text in originals[100:220]),
        (None, originals[299][1]),
    ]
    assert_same_rows(
        drop_near_duplicates(make_documents_df(session, originals + duplicates)),
        originals,
    )
