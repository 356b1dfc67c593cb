"""From raw documents to encoded training text, in stages that each start from what the one before wrote.

Every stage takes ``(spark, docs, tables_dir)``. All but the last return the
columns of ``documents`` for the rows they keep.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventflow.llm import decontamination, documents, piece_encoding, repeated_text, shingle_join, toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that score as toxic."""
    return toxicity.without_toxic(docs, documents.read(spark, tables_dir, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-equal ones."""
    return shingle_join.one_of_each_group(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages out of texts that stand in earlier documents too."""
    return repeated_text.without_repeats(docs)


def drop_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that hold passages of the benchmark."""
    return decontamination.clean_documents(docs, documents.read(spark, tables_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode the remaining texts as piece ids."""
    table = piece_encoding.PieceTable.from_file(piece_encoding.model_path())
    return piece_encoding.encode_texts(docs, table).select("doc_id", "pieces")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("repeated_passages", cut_repeats),
    ("benchmark", drop_benchmark),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each result is written to the shared folder and read again."""
    docs = documents.read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = documents.stored(stage(spark, docs, tables_dir), f"corpus-{name}")
    return docs
