"""Suffix arrays and common prefixes against sorting the suffixes themselves."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from ratewise.llm.suffix_sort import common_prefixes, suffix_array

texts = st.one_of(
    st.text(alphabet="ab", max_size=200),
    st.text(alphabet="abcdefg\x00\xff", max_size=200),
    st.lists(st.sampled_from(["abab", "b", "aaaa", "cab"]), max_size=60).map("".join),
)


@settings(max_examples=400, deadline=None)
@given(texts)
def test_full_order_and_prefixes(text):
    data = text.encode("latin-1")
    order = suffix_array(np.frombuffer(data, np.uint8), len(data) + 1)
    expected = sorted(range(len(data)), key=lambda i: data[i:])
    assert order.tolist() == expected
    shared = common_prefixes(np.frombuffer(data, np.uint8), order, 1000)
    for before, at in zip(expected, expected[1:]):
        a, b = data[before:], data[at:]
        assert shared[at] == next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
