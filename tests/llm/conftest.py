import pytest


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents made up for the tests: nulls, blanks, repeats, and columns that jobs also use."""
    rows = [(1, "a b  c", "s1", "x"), (2, "a b c", "s1", "y"), (3, "a\tb\nc", None, "x"), (4, None, "s2", None),
            (5, "", "s2", "x"), (5, "", "s2", "x"), (6, " \n ", None, "x"), (7, "Ünïcode 字 text", "s3", "x"),
            (8, "w " * 6000, "s3", "x"), (9, "a b c ", "s1", "z"), (10, "one two three four five six", "S", "x"),
            (10, "one two three four five six", "S", "x"), (11, "unique words only here", "S", "k")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, kept string")
