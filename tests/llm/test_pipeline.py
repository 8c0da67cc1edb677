"""Test that each pipeline stage handles its target documents and leaves the others unchanged."""

from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from rimecast.llm.frames import stage_to_parquet
from tests.llm.corpora import collect_sorted, sort_rows, random_text, make_dataframe
from tests.llm.test_pieces import bpe_model

SCHEMA = "doc_id bigint, text string, lang string, n_chars bigint"
# Two synthetic languages.
CLEAN_DOCUMENTS = [
    (i, random_text(i, 90, "abcde" if i % 2 else "vwxyz"), "aa" if i % 2 else "zz")
    for i in range(40)
]
ITEM = random_text(100, 14, "abcde")
OWN_LINE = random_text(101, 30, "abcde")
DIRTY_DOCUMENTS = [
    (50, None, "aa"),
    (51, "12 34", None),
    (52, CLEAN_DOCUMENTS[1][1], "aa"),
    (53, f"{CLEAN_DOCUMENTS[3][1]}\n{OWN_LINE}", "aa"),
    (54, CLEAN_DOCUMENTS[5][1].upper().replace(" ", "  "), "aa"),
    (55, f"{random_text(102, 50, 'abcde')} {ITEM}", "aa"),
    *[(None, random_text(103, 50, "vwxyz"), None)] * 2,
]


def write_corpus(spark, data_dir, rows):
    rows_with_length = [(*row, None if row[1] is None else len(row[1])) for row in rows]
    make_dataframe(spark, rows_with_length, SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    make_dataframe(spark, [(1, ITEM)], "item_id bigint, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def test_each_stage_removes_expected_documents(spark, tmp_path):
    docs = original = write_corpus(spark, tmp_path, CLEAN_DOCUMENTS + DIRTY_DOCUMENTS)
    remaining_ids = [doc_id for doc_id, *_ in CLEAN_DOCUMENTS + DIRTY_DOCUMENTS]
    for (name, stage), removed_ids in zip(
        corpus_pipeline.STAGES, ([50, 51], [52], [54, None], [55])
    ):
        docs = stage_to_parquet(stage(spark, docs, str(tmp_path)))
        for doc_id in removed_ids:
            remaining_ids.remove(doc_id)
        assert docs.dtypes == original.dtypes, name
        assert collect_sorted(docs, "doc_id") == sort_rows(zip(remaining_ids)), name

    texts = [
        *(row[:2] for row in CLEAN_DOCUMENTS),
        (53, OWN_LINE),
        DIRTY_DOCUMENTS[-1][:2],
    ]
    assert collect_sorted(docs, "doc_id", "text", "n_chars") == sort_rows(
        (*row, len(row[1])) for row in texts
    )
    reference = SentencePieceProcessor(model_proto=bpe_model())
    encode = corpus_pipeline.STAGES[-1][1]
    expected = [(doc_id, reference.encode(text), True) for doc_id, text in texts]
    assert collect_sorted(encode(spark, docs, str(tmp_path))) == sort_rows(expected)


def test_empty_corpus_passes_through_all_stages(spark, tmp_path):
    write_corpus(spark, tmp_path, [])
    assert (
        collect_sorted(corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "token_ids")
        == []
    )
