import pytest

from signalmill.llm.corpus import (
    ID_BITMAP_BITS,
    join_by_id,
    deduplicate_by_doc_id,
    get_document_texts,
)
from signalmill.operators.joins import Lookup
from tests.comparing import assert_rows
from tests.llm.corpora import documents


def test_deduplicates_by_doc_id_keeping_max_text(spark):
    docs = documents(
        spark,
        [(1, "a"), (1, "b"), (1, None), (2, None), (2, None), (3, "c"), (None, "d")],
    )
    assert_rows(get_document_texts(docs), [(1, "b"), (2, ""), (3, "c")])
    assert_rows(
        deduplicate_by_doc_id(docs), documents(spark, [(1, "b"), (2, None), (3, "c")])
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_bitmap_filtered_join_matches_plain_join_despite_collisions(spark, how):
    ids = [
        *range(-20, 20),
        *range(32_760, 32_775),
        ID_BITMAP_BITS,
        ID_BITMAP_BITS + 3,
        2**63 - 1,
        -(2**63),
    ]
    docs = documents(spark, [(doc_id, str(doc_id)) for doc_id in ids])
    lookup_df = docs.filter("doc_id % 3 = 0").selectExpr(
        "doc_id", "length(text) AS figure"
    )
    assert_rows(
        join_by_id(docs, Lookup(lookup_df, broadcast_bytes=0), how),
        docs.join(lookup_df, "doc_id", how),
    )
