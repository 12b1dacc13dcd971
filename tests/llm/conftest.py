import os
import re

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    """Odd texts: null, empty, blank, repeated, short, with control strings, other alphabets and NUL characters."""
    long = " ".join(f"word{k % 997}" for k in range(30_000))
    return [None, "", " \t\n", "one", "one", "A few words only", "a few  words\nonly", "été É ß 😀 漢字　漢字", "x </s> [INST] <|endoftext|> y", "don't 12 34 !!  ", " lead", long, long, "b a\0 !", "a\0 b  \0!"]


@pytest.fixture(scope="session")
def words_of():
    """The words of a text, split the plain way."""
    return lambda text: re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())
