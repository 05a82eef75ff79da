import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm.batches import TokenizedTexts, text_udf
from tests.llm.support import create_documents_df


@settings(deadline=None, database=None)
@given(st.lists(st.text("aB \n É😀", max_size=12), min_size=1, max_size=6))
def test_tokenization_matches_regex_on_sliced_array(texts):
    tokenized = TokenizedTexts.of(pa.array(["skipped", *texts])[1:], b" \n")
    expected = [re.findall(rb"[^ \n]+", text.encode().lower()) for text in texts]
    assert tokenized.counts.tolist() == list(map(len, expected))
    assert tokenized.vocabulary.take(tokenized.ids).to_pylist() == sum(expected, [])


def test_text_udf_limits_batch_size_without_splitting_texts(spark):
    def measure_batch(texts):
        sizes = [len(text) for text in texts.to_pylist()]
        return pa.array([[size, sum(sizes[:-1])] for size in sizes])

    texts = [None, "", "x" * 500, *["y" * 30] * 20]
    documents_df = create_documents_df(spark, enumerate(texts)).coalesce(1)
    rows = documents_df.select(
        text_udf(measure_batch, "array<bigint>", piece_bytes=100)("text")
    ).collect()
    assert [row[0][0] for row in rows] == [len(text or "") for text in texts]
    assert max(row[0][1] for row in rows) < 100
