"""From raw documents to training sequences, in four stages.

Each stage gets what the one before it kept. All but the last return the
columns of ``documents``. Results between stages are written as Parquet under
the folder in ``spark.checkpoint.dir``, so a stage that fails is all that has to
run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indicata.llm import jobs, language_id, near_duplicates, packing, repeated_passages
from indicata.llm.row_keys import ROW, numbered
from indicata.session import scratch_path
from indicata.sources.tables import read_table

LEAST_LANGUAGE_SCORE = 0.1


def identify_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents without a letter and those that resemble no language of the corpus.

    Where no document names its language, there is none to resemble.
    """
    model = language_id.train(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = docs.withColumn("_language", language_id.predict("text", model))
    return found.where((F.col("_language.lang") != language_id.UNDETERMINED)
                       & (F.col("_language.score") >= LEAST_LANGUAGE_SCORE)).drop("_language")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its five-word shingles."""
    rows, _ = numbered(docs, "doc_id")
    kept = near_duplicates.near_duplicates(rows, words=5, percent=80, key=ROW).where("kept").select(ROW)
    return rows.join(kept, ROW, "left_semi").select(*docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cut passages of 100 bytes or more that stood earlier; every document stays."""
    rows, _ = numbered(docs, "doc_id")
    others = F.struct(F.col("text").isNull().alias("missing"), F.struct(*[c for c in docs.columns if c != "text"]).alias("row"))
    cut = repeated_passages.remove_repeats(rows, key=ROW, carry=others).withColumn(
        "text", F.when(~F.col("carried.missing"), repeated_passages.as_text("kept")))
    new = {"text": F.col("text"), "n_chars": F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("carried.row.n_chars"))
           .cast(docs.schema["n_chars"].dataType).alias("n_chars")}
    return cut.select(*[new[name] if name in new else F.col("carried.row").getField(name).alias(name) for name in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cut the documents into training sequences of up to 4096 tokens, with their ids."""
    return packing.pack(docs, jobs.tokenizer_file("word_bpe_49k.json", None), 2)


STAGES = [
    ("language identification", identify_language),
    ("near-duplicate removal", drop_near_duplicates),
    ("repeated-passage removal", remove_repeated_passages),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Run all stages over the documents table and return the packed sequences."""
    docs = read_table(spark, tables, "documents")
    for _, stage in STAGES:
        path = scratch_path(spark, "corpus")
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
