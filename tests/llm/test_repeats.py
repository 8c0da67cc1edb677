import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rimecast.llm.arrays import lengths_to_offsets
from rimecast.llm.phrases import Parser
from rimecast.llm.repeats import remove_repeats
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    collect_sorted,
    sort_rows,
    random_text,
    make_dataframe,
)


def reference_remove_repeats(rows, length=200):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        hash(text[i : i + length])
        for text in texts
        for i in range(len(text) - length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        repeat_mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if counts[hash(text[i : i + length])] > 1:
                repeat_mask[i : i + length] = b"x" * length
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"x+", repeat_mask)
        ]
        yield doc_id, len(text), spans, bytes(
            byte for byte, is_repeated in zip(text, repeat_mask) if not is_repeated
        )


def make_repetitive_rows():
    passage = random_text(1, 200, "abcdefg")
    rows = [
        (doc_id, f"{random_text(doc_id, doc_id)}<{passage[doc_id : 180 + 2 * doc_id]}>")
        for doc_id in range(2, 60)
    ]
    for size in (199, 200, 201):
        rows += [
            (size, f"{delimiter}{random_text(size, 99, 'hijk')[:size]}{delimiter}")
            for delimiter in "()"
        ]
    return [
        *rows,
        (300, "z" * 200),
        (301, "y" * 201),
        (302, "ab" * 400 + "é"),
        (303, "ba" * 100),
        *EDGE_CASE_DOCUMENTS,
    ]


@pytest.mark.parametrize("length, max_bucket", [(200, 2000), (200, 3), (12, 5)])
def test_remove_repeats_matches_reference(spark, length, max_bucket):
    rows = make_repetitive_rows()
    assert collect_sorted(
        remove_repeats(make_dataframe(spark, rows), length, max_bucket)
    ) == sort_rows(reference_remove_repeats(rows, length))


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(st.text("ab", max_size=90).map(str.encode), max_size=5), st.integers(1, 30)
)
def test_contexts_cover_each_substring_once_and_corpus_order_is_lexicographic(
    texts, length
):
    parser, texts = Parser(length), [*texts, b"abba" * 8]
    data = b"".join(texts)
    _, _, starts, ends = parser.contexts(
        data, lengths_to_offsets([len(text) for text in texts])
    )
    contexts = [data[start:end] for start, end in zip(starts, ends)]
    order = parser.corpus_order(contexts)
    substrings = [
        contexts[context][offset : offset + length]
        for context, offset in zip(order.context, order.offset)
    ]
    assert substrings == sorted(
        text[i : i + length] for text in texts for i in range(len(text) - length + 1)
    )
    assert order.repeats_previous.tolist() == [
        a == b for a, b in zip([None, *substrings], substrings)
    ]


def test_detects_repeat_at_end_of_long_document(spark):
    text = random_text(7, 450_000, "abcdefghij")
    actual = remove_repeats(make_dataframe(spark, [(1, text), (2, f"#{text[-300:]}")]))
    expected_spans = [
        (1, [{"start": len(text) - 300, "end": len(text)}]),
        (2, [{"start": 1, "end": 301}]),
    ]
    assert collect_sorted(actual, "doc_id", "spans") == expected_spans


def test_empty_input(spark):
    assert collect_sorted(remove_repeats(make_dataframe(spark, []))) == []
