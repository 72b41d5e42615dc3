"""Token counts of texts without their token ids.

A byte-level BPE tokenizer splits a text into pre-tokens before it merges
anything, so the pieces of a pre-token depend on nothing around it. Each
distinct pre-token is therefore encoded once, joined to the pre-token
frequencies of each text, and the products are summed. The join is local to a
task: it keeps the counts of the pre-tokens it has met, so no text, pre-token
or vocabulary is shuffled, and the table stays bounded.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indicata.session import ship_python_code

# White space with the run of other characters behind it. Every split pattern
# of this tokenizer family cuts between such runs; rarer kinds of white space,
# on which libraries differ, stay inside a run and are left to the tokenizer.
PRE_TOKEN = r"\s*\S+(?:[^\S\t-\r ]\s*\S*)*|\s+"
KEPT_PRE_TOKENS = 300_000


def token_count(text: Column | str, tokenizer_file: str) -> Column:
    """Number of tokens the tokenizer gives for a text, without added special tokens.

    ``tokenizer_file`` is a byte-level BPE definition for the ``tokenizers``
    library, readable on every executor. Special tokens that stand in a text
    count as the library counts them. Null and empty texts have 0 tokens.
    """
    ship_python_code()

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        # Tasks fill the cores already; the library's own threads would only compete with them.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(tokenizer_file)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        split, pieces = re.compile(PRE_TOKEN).findall, {}

        def total(text: str | None) -> int:
            frequencies = Counter(split(text or ""))
            new = [token for token in frequencies if token not in pieces]
            if new:
                pieces.update(zip(new, map(len, tokenizer.encode_batch_fast(new, add_special_tokens=False))))
            n = sum(times * pieces[token] for token, times in frequencies.items())
            if len(pieces) > KEPT_PRE_TOKENS:
                pieces.clear()
            return n

        for texts in batches:
            yield pd.Series([total(text) for text in texts], dtype="int64")

    return count(text)


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 1024,
                 key: str = "doc_id", text: str = "text") -> DataFrame:
    """Size of each document: key, n_bytes (UTF-8), n_tokens, over_limit (n_tokens > limit)."""
    return (docs.select(F.col(key), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
                        token_count(text, tokenizer_file).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))
