import numpy as np
import pytest

from reelmood.llm.blocks import rewrite_in_blocks
from tests.compare import sort_rows
from tests.llm.made_up import make_docs_df, generate_text


@pytest.mark.parametrize(
    "repeated", [(None, generate_text(0, 20)), (7, generate_text(0, 20)), (None, None)]
)
def test_duplicate_rows_do_not_skew_block_sizes(spark, repeated):
    def count_rows(doc_ids, texts):
        yield {"text": texts, "block_rows": np.full(len(texts), len(texts))}

    docs = [(doc_id, generate_text(doc_id, 20)) for doc_id in range(100)] + [
        repeated
    ] * 200
    docs = [(*doc, f"source {i}") for i, doc in enumerate(docs)]
    rows = rewrite_in_blocks(
        make_docs_df(spark, docs), count_rows, [], "block_rows long", 5000
    ).collect()
    assert sort_rows(row[:3] for row in rows) == sort_rows(docs)
    assert max(row.block_rows for row in rows) < 40
