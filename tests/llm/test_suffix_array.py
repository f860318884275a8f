"""Suffix arrays equal plainly sorted suffixes."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from vinyard.llm.suffix_array import suffix_array


@settings(max_examples=600, deadline=None)
@given(st.one_of(st.lists(st.integers(0, 1), max_size=60), st.lists(st.integers(0, 5), max_size=40), st.lists(st.integers(), max_size=20)))
def test_equals_sorted_suffixes(symbols):
    found = suffix_array(np.array(symbols))
    assert found.tolist() == sorted(range(len(symbols)), key=lambda i: symbols[i:])


def test_repeated_text():
    text = np.frombuffer(b"the cat and " * 40, dtype=np.uint8)
    assert suffix_array(text).tolist() == sorted(range(len(text)), key=lambda i: text[i:].tobytes())
