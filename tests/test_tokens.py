"""The word tokeniser agrees with Python's own white-space split and punctuation strip."""

import string

from hypothesis import given, settings
from hypothesis import strategies as st

from grist.operators import text

# White space as Python sees it, plus ordinary letters, ASCII punctuation and a few
# non-ASCII letters and quotes.
ALPHABET = (
    " \t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x85\xa0        　"
    "​᠎" + "abcXYZé“”’-" + string.punctuation
)


def python_words(line):
    return [t.strip(string.punctuation).lower() for t in line.split()]


@settings(max_examples=3, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=40), min_size=200, max_size=200))
def test_tokens_match_python_split(spark, lines):
    df = spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "id int, value string")
    got = {}
    for r in text.word_count(df).collect():
        got[r["word"]] = r["n"]
    expected = {}
    for line in lines:
        for w in python_words(line):
            expected[w] = expected.get(w, 0) + 1
    assert got == expected
