"""Compare a single task's factorization with a brute-force search of the reference text."""

from os.path import commonprefix

import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st

from buyerscope.llm.factoring import factor_excerpts


def reference_factors(texts, width):
    for doc_id, text in enumerate(texts):
        start = 0
        while start < len(text):
            matches = [
                (len(commonprefix([text[start:], source[offset:]])), source_id, offset)
                for source_id, source in enumerate(texts[:doc_id])
                for offset in range(len(source))
            ]
            length, *source = max(matches, key=lambda match: match[0], default=(0,))
            if length >= width:
                yield doc_id, start, length, *source
            start += max(length - width + 1, 1)


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.text("ab", min_size=4, max_size=40), min_size=1, max_size=6),
    st.integers(1, 4),
)
@example(["abcd", "abcdefgh", "xabcdefghy"], 3)
@example(["aaaa", "aaaaaaaa", "aaaaaaaaaaaa"], 2)
def test_each_factor_is_longest_match_in_earlier_documents(texts, width):
    """Each character in the generated texts represents one word."""
    excerpts = [
        {
            "doc_id": doc_id,
            "text_hash": 0,
            "first": 0,
            "text": " ".join(text),
            "is_reference": is_reference,
        }
        for doc_id, text in enumerate(texts)
        for is_reference in (True, False)
    ]
    factors = factor_excerpts(pa.Table.from_pylist(excerpts[::-1]), width).drop_columns(
        "text_hash"
    )
    assert [tuple(row.values()) for row in factors.to_pylist()] == list(
        reference_factors(texts, width)
    )
