import os

import pytest


@pytest.fixture(scope="session")
def vocabularies():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_texts():
    """Texts made up for the tests: empty, odd white space, letters of many kinds, control strings."""
    return [
        None, "", " ", "a", "  two  spaces ", "Tabs\tand\nlines \n\n here\r\n", "it's we'll O'Neil's", "x" * 3000,
        "Straße ÉCOLE école naïve ΣΊΣΥΦΟΣ İstanbul", "日本語 テキスト 한국어", "a\xa0b c\x1cd\x85e",
        "<|endoftext|> <|startoftext|>", "1234 12.5, end. ... ,,", "🙂🙃 ok", "word, word. word, " * 200,
    ]
