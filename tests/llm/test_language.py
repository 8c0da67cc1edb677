import numpy as np
import pytest

from rimecast.llm import language
from tests.llm.corpora import collect_sorted, random_text, make_dataframe

SCHEMA = "doc_id bigint, text string, lang string"
# Alphabets for three synthetic languages. The first two share most of their letters.
LETTERS = {"aa": "abcdefg", "bb": "cdefghi", "cc": "éöxyz"}


def make_documents(doc_ids, n_words):
    return [
        (doc_id, random_text(doc_id, n_words, alphabet), lang)
        for doc_id in doc_ids
        for lang, alphabet in LETTERS.items()
    ]


LABELLED = [
    *make_documents(range(80), 100),
    (1, None, "aa"),
    (2, "abc", None),
    (None, "123", "dd"),
]


@pytest.fixture(scope="module")
def model(spark):
    return language.train_language_model(make_dataframe(spark, LABELLED, SCHEMA))


def test_identifies_and_retains_unseen_documents(spark, model):
    unseen_docs = make_dataframe(spark, make_documents(range(100, 150), 40), SCHEMA)
    rows = collect_sorted(
        language.identify_languages(unseen_docs, model),
        "lang",
        "lang_pred",
        "score",
        "rejected",
    )
    assert model.languages == tuple(LETTERS)
    assert all(
        lang == predicted and 0.9 < score <= 1 and not rejected
        for lang, predicted, score, rejected in rows
    )
    assert collect_sorted(
        language.drop_unidentified(unseen_docs, model)
    ) == collect_sorted(unseen_docs)


def test_scores_are_calibrated_on_single_words(spark, model):
    predictions = language.identify_languages(
        make_dataframe(spark, make_documents(range(1000, 1500), 1), SCHEMA), model
    ).toPandas()
    is_correct = predictions.lang == predictions.lang_pred
    assert abs(predictions.score.mean() - is_correct.mean()) < 0.12
    assert (
        is_correct[~predictions.rejected].mean()
        > 0.9
        > 0.75
        > is_correct[predictions.rejected].mean()
    )


def test_handles_edge_case_texts(spark, model):
    long_text = f"{random_text(1, 2000, LETTERS['aa'])} {random_text(2, 200_000, LETTERS['cc'])}"
    texts = [
        None,
        "",
        "12 + 3 …",
        "это совсем другой язык",
        long_text,
        random_text(3, 9, LETTERS["cc"]).upper(),
    ]
    docs = make_dataframe(
        spark, [*enumerate(texts), (None, texts[-1]), (None, texts[-1])]
    )
    predictions = language.identify_languages(docs, model)
    rows = (
        predictions.orderBy("doc_id").select("lang_pred", "score", "rejected").collect()
    )
    assert rows[2:5] == [("und", 0.0, True)] * 3
    assert rows[5].rejected and rows[5].lang_pred in LETTERS
    assert rows[6].lang_pred == rows[7].lang_pred == "cc"
    assert rows[0] == rows[1] == rows[7]


def test_training_is_independent_of_row_order(spark, model):
    retrained_model = language.train_language_model(
        make_dataframe(spark, LABELLED[::-1], SCHEMA).repartition(5)
    )
    assert np.array_equal(retrained_model.embeddings, model.embeddings)


def test_model_trained_without_labels_rejects_all_documents(spark, model):
    empty_model = language.train_language_model(make_dataframe(spark, [], SCHEMA))
    predictions = language.identify_languages(
        make_dataframe(spark, [(1, "abc")]), empty_model
    )
    assert collect_sorted(predictions, "lang_pred", "score", "rejected") == [
        ("und", 0.0, True)
    ]
    assert (
        collect_sorted(language.identify_languages(make_dataframe(spark, []), model))
        == []
    )
