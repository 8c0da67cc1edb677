from collections import defaultdict
from os.path import commonprefix

import pytest

from rimecast.llm import decontamination
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    ascii_words,
    collect_sorted,
    sort_rows,
    random_text,
    make_dataframe,
)

ITEM = random_text(1, 30).split()
BENCHMARK = [
    (2, " ".join(ITEM)),
    (2, " ".join(ITEM)),
    (10, " ".join(ITEM[5:17])),
    (3, "Short, ITEM!"),
    (4, "la " * 25),
    (None, random_text(2, 12)),
    (5, None),
    (6, " ... "),
]
DOCUMENTS = [
    (1, f"{random_text(3, 20)} {' -- '.join(ITEM).replace('a', 'A')}."),
    (2, " ".join(ITEM[:9])),
    (3, " ".join(ITEM[9:19])),
    (4, "short item and another short\nitem, but no shorter item"),
    (5, "la " * 3000),
    (6, random_text(2, 12)),
    (None, " ".join(ITEM[3:18])),
    (7, "short item"),
    (7, "short item"),
    (7, "item short"),
    *EDGE_CASE_DOCUMENTS,
]


def tokenize(text):
    return ascii_words(text, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def reference_contamination(docs, benchmark):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark:
        words = tokenize(text)
        for start in range(max(len(words) - 9, bool(words))):
            item_ids_by_ngram[tuple(words[start : start + 10])].add(item_id)
    for doc_id, text in docs:
        words = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for size in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - size + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + size])
                ):
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        yield doc_id, len(words), len(matched_positions), sorted(
            map(str, matched_ids - {None})
        )


def make_benchmark_df(spark, items=BENCHMARK):
    return make_dataframe(spark, items, "item_id bigint, text string")


def test_split_benchmark_respects_size_limit(spark):
    items = [
        (item_id, random_text(item_id, 1 + item_id % 17)) for item_id in range(100)
    ] + [(100, random_text(100, 2000))]
    chunks = [
        collect_sorted(chunk)
        for chunk in decontamination.split_benchmark(
            make_benchmark_df(spark, items), 1000
        )
    ]
    sizes_by_chunk = [
        sorted(len((item_id + text).encode()) for item_id, text in chunk)
        for chunk in chunks
    ]
    assert all(sum(item_sizes[:-1]) <= 1000 for item_sizes in sizes_by_chunk)
    assert (
        sorted((int(item_id), text) for chunk in chunks for item_id, text in chunk)
        == items
    )
    assert len(decontamination.split_benchmark(make_benchmark_df(spark), 150)) > 1


@pytest.mark.parametrize("bytes_per_pass", [10**6, 150])
def test_contamination_matches_reference_for_single_and_multiple_passes(
    spark, bytes_per_pass
):
    docs = make_dataframe(spark, DOCUMENTS)
    actual = decontamination.find_contamination(
        docs, make_benchmark_df(spark), bytes_per_pass=bytes_per_pass
    ).cache()
    expected = sort_rows(reference_contamination(DOCUMENTS, BENCHMARK))
    assert collect_sorted(actual, "doc_id", "n_words", "n_hit", "item_ids") == expected
    first_doc = actual.where("doc_id = 1").first()
    assert (first_doc.longest_match, first_doc.spans) == (
        30,
        [(20, 50, "2"), (25, 37, "10")],
    )


def test_drops_only_contaminated_rows_including_match_at_end_of_long_text(spark):
    rows = [*DOCUMENTS, (8, "filler " * 500_000 + "short item")]
    docs = make_dataframe(spark, rows)
    actual = decontamination.drop_contaminated(docs, make_benchmark_df(spark))
    expected = [
        row
        for row, (_, _, n_hit, _) in zip(
            DOCUMENTS, reference_contamination(DOCUMENTS, BENCHMARK)
        )
        if not n_hit
    ]
    assert actual.columns == docs.columns
    assert collect_sorted(actual, "doc_id", "text") == sort_rows(expected)


def test_finds_longest_match_and_position_for_each_suffix(spark):
    docs = [(doc_id, random_text(doc_id, 40, "a")) for doc_id in range(8)]
    item_words = (
        tokenize(random_text(3, 12, "a"))
        + ["unseen"]
        + tokenize(random_text(99, 12, "a"))
    )
    doc_suffixes = [
        (doc_id, doc_pos, tokenize(text)[doc_pos:])
        for doc_id, text in docs
        for doc_pos in range(40)
    ]
    item_suffixes = [item_words[item_pos:] for item_pos in range(len(item_words))]
    best_matches = [
        min(
            (-len(commonprefix([suffix, doc_suffix])), doc_id, doc_pos)
            for doc_id, doc_pos, doc_suffix in doc_suffixes
        )
        for suffix in item_suffixes
    ]
    expected = [
        ("1", item_pos, -neg_length, doc_id, doc_pos)
        for item_pos, (neg_length, doc_id, doc_pos) in enumerate(best_matches)
        if neg_length
    ]
    actual = decontamination.find_longest_matches(
        make_dataframe(spark, docs),
        make_benchmark_df(spark, [(1, " ".join(item_words))]),
    )
    assert collect_sorted(actual) == sort_rows(expected)


def test_empty_tables(spark):
    assert (
        collect_sorted(
            decontamination.find_contamination(
                make_dataframe(spark, []), make_benchmark_df(spark)
            )
        )
        == []
    )
    actual = decontamination.drop_contaminated(
        make_dataframe(spark, DOCUMENTS), make_benchmark_df(spark, [])
    )
    assert actual.count() == len(DOCUMENTS)
