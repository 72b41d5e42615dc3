"""Small tables with odd rows for the text operators."""

from __future__ import annotations

import os
import random

import pytest

# Invented for the tests: white space of all kinds, rare letters, markup and a special token's name.
PARTS = ["the", " the", "and ", "Ing", "er", "  ", "\n", "\t", "a", "b", "'re", "1", "é", "é", "Ω", "中文", "😀", "\xa0",
         "　", "\x1c", "\x85", "▁", "<s>", "<|endoftext|>", "!?", "ß", "​"]


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    draw = random.Random(4)
    made = ["".join(draw.choices(PARTS, k=draw.randint(1, 50))) for _ in range(300)]
    return [None, "", " ", "\n\n", "a", "a" * 3000, "ab" * 2000, " " * 500, made[0], made[0], *made]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """The texts as documents, beside columns whose names the operators use inside."""
    rows = [(i, text, "x", i, None) for i, text in enumerate(odd_texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, start int, ids string").repartition(3)


@pytest.fixture(scope="session")
def tokenizers_dir() -> str:
    return os.environ["TOKENIZER_DIR"]
