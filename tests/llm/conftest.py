import os

import pytest


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


# Texts made up for the tests: empty, missing, repeated, very long and in several scripts.
ODD_TEXTS = [None, "", " \n\t", "one", "the cat sat on the mat " * 3000, "a\n\n  b  c\t d", "don't 'tis it's",
             "m²5 ²³ ½", "éé́ ́a", "İstanbul ǅ ŉ ﬁn", "<|endoftext|> a<|endoftext|>b", "日本語 テスト",
             "\x1c\x1d a\x85b", "ÀÉ Ünder_score-5.25", "\U0001f600\U0001f600 x", "same text twice here", "same text twice here"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents with odd texts, a null id, a repeated row and columns whose names operators use themselves."""
    rows = [(i, t, None if i % 5 == 0 else f"s{i % 3}", "en" if i % 2 else None, i, "mine") for i, t in enumerate(ODD_TEXTS)]
    rows += [rows[5], (None, "a text without an id", "s1", "en", 1, "mine")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_words long, size string")
