from collections import Counter

import pytest

import corpus_pipeline
from forecourt.llm.queries import NUM_SHARDS, table
from forecourt.sources.scratch import written
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    with_clashing_columns,
)
from tests.support.rows import create_df, values


def test_each_stage_removes_only_expected_documents(spark, medium_export):
    source_df = table(spark, medium_export, "documents")
    high_quality_df = source_df.join(
        table(spark, medium_export, "labels").filter("quality = 1"), "doc_id"
    )
    words = " ".join(
        row.text for row in high_quality_df.orderBy("doc_id").limit(30).collect()
    ).split()
    benchmark_text = (
        table(spark, medium_export, "benchmark").orderBy("item_id").first().text
    )
    # Synthetic data: reordered high-quality text, plus duplicates, benchmark contamination and spam.
    first, second, third, fourth = (" ".join(words[start::7]) for start in range(4))
    texts = [(1, first), (2, second), (2, second), (3, first), (4, f"{first} more")]
    texts += [
        (5, f"{third} {benchmark_text}"),
        (6, third.replace(" ", "### ")),
        (None, fourth),
    ]
    texts += [(7, None), (8, ""), (9, " ".join(words[::-1] * 10))]
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in texts]
    docs_df = with_clashing_columns(create_df(spark, source_df.schema, rows))
    columns, ids_by_stage = docs_df.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = written(stage(spark, docs_df, medium_export))
        ids_by_stage[name] = values(docs_df, "doc_id")

    assert ids_by_stage["quality"] == [None, 1, 2, 2, 3, 4, 5, 7, 8, 9]
    assert ids_by_stage["near_duplicates"] == [None, 1, 2, 5, 7, 8, 9]
    assert ids_by_stage["decontamination"] == [None, 1, 2, 7, 8, 9]
    assert sorted(Counter(ids_by_stage["mixing"]).values()) == [1, 1, 1, 2, 2, 2]
    assert ids_by_stage["sharding"] == ids_by_stage["mixing"]
    assert set(values(docs_df, "shard")) <= set(range(NUM_SHARDS))
    assert_conflicting_columns_preserved(docs_df.collect())


def test_empty_inputs_return_empty_corpus(spark, sample_export, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        table(spark, sample_export, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.columns == [
        *table(spark, sample_export, "documents").columns,
        "shard",
    ]
    assert result_df.count() == 0


def test_cli_writes_shards_and_rejects_existing_output(spark, sample_export, tmp_path):
    output_dir = str(tmp_path / "shards")
    corpus_pipeline.main([sample_export, output_dir])
    with pytest.raises(SystemExit):
        corpus_pipeline.main([sample_export, output_dir])

    shards_df = spark.read.parquet(output_dir)
    source_df = table(spark, sample_export, "documents")
    assert shards_df.columns == [*source_df.columns, "shard"]
    assert len(set(values(shards_df, "shard"))) > NUM_SHARDS / 2
    assert shards_df.drop("shard").subtract(source_df).isEmpty()
