import hashlib
from collections import Counter

import corpus_pipeline
from shardtide.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    mutate_words,
    create_documents_df,
    generate_text,
)


def test_each_stage_transforms_previous_stage_output(spark):
    clean_rows = [(n, generate_text(n, 200), f"source{n % 3}") for n in range(20)]
    dirty_rows = [
        (30, " | ".join(generate_text(30, 100).split())),
        (31, generate_text(1, 200).replace(" ", "\t")),
        (32, mutate_words(generate_text(2, 200), 50)),
    ]
    docs_df = create_documents_df(spark, [*clean_rows, *dirty_rows, *EDGE_CASE_ROWS])
    input_dtypes = docs_df.dtypes
    snapshots = [collect_multiset(docs_df, "doc_id", "text")]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, "unused"))
        assert docs_df.dtypes == input_dtypes
        snapshots.append(collect_multiset(docs_df, "doc_id", "text"))

    dropped_ids = [
        {doc_id for doc_id, _ in before - after}
        for before, after in zip(snapshots, snapshots[1:])
    ]
    assert dropped_ids == [{30, 901, 902, 903, -906, 908}, {31, 904, None}, {32}, set()]
    assert max(snapshots[-1].values()) == 2
    encoded_df = corpus_pipeline.byte_bpe(spark, docs_df, "unused")
    assert collect_multiset(encoded_df, "doc_id", "decoded_sha256") == Counter(
        (doc_id, hashlib.sha256(text.encode()).hexdigest())
        for doc_id, text in snapshots[-1].elements()
    )


def test_pipeline_handles_empty_corpus(spark, folder):
    create_documents_df(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).isEmpty()
