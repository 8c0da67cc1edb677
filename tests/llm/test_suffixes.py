import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from rimecast.llm.arrays import lengths_to_offsets
from rimecast.llm.suffixes import SuffixArray

SEQUENCES = st.lists(st.lists(st.sampled_from([0, 1, 70_000]), max_size=30), max_size=6)


def flatten_with_offsets(sequences):
    return np.array(sum(sequences, []), np.int64), lengths_to_offsets(
        [len(sequence) for sequence in sequences]
    )


@settings(deadline=None, database=None)
@given(SEQUENCES, SEQUENCES)
def test_suffix_order_and_search_match_brute_force(sequences, patterns):
    suffixes = [sequence[i:] for sequence in sequences for i in range(len(sequence))]
    index = SuffixArray(*flatten_with_offsets(sequences))
    assert [suffixes[position] for position in index.order] == sorted(suffixes)
    assert len(set(index.ranks)) == len(set(map(tuple, suffixes)))

    symbols, offsets = flatten_with_offsets(patterns)
    matches = {
        (pattern_id, step.length, position)
        for step in index.search(symbols, offsets[:-1], np.diff(offsets))
        for pattern_id, low, high in zip(step.patterns, step.low, step.high)
        for position in index.order[low:high]
    }
    assert matches == {
        (pattern_id, length, position)
        for pattern_id, pattern in enumerate(patterns)
        for length in range(1, len(pattern) + 1)
        for position, suffix in enumerate(suffixes)
        if suffix[:length] == pattern[:length]
    }
