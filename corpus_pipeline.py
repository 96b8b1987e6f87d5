"""Prepare a corpus for training: filter by quality, de-duplicate lines and documents, decontaminate, tokenise.

Each stage takes the documents that the one before it kept, decides over all of them, and returns them with the same
columns; the last one adds token ids.  Between stages the documents are written as Parquet to the shared work folder,
so a lost executor costs at most the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallo.llm.byte_bpe import encode
from tallo.llm.decontaminate import remove_leaks
from tallo.llm.jaccard_join import drop_near_duplicates
from tallo.llm.jobs import RANKS_FILE, tokenizer_file
from tallo.llm.line_dedup import remove_repeated_lines
from tallo.llm.quality_model import keep_good_documents
from tallo.session import new_work_dir
from tallo.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the learned quality score does not reject."""
    return keep_good_documents(docs, read_table(spark, data_dir, "labels"))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines that occur earlier in the corpus; those with nothing else in them go."""
    cleaned = remove_repeated_lines(docs).where("lines_removed = 0 or trim(text) <> ''")
    return cleaned.withColumn("n_chars", F.when(F.col("lines_removed") > 0, F.length("text")).otherwise(
        F.col("n_chars")).cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def deduplicate_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return remove_leaks(docs, read_table(spark, data_dir, "benchmark"))


def tokenise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with their token ids."""
    return encode(docs, tokenizer_file(RANKS_FILE))


STAGES = [
    ("quality classifier", filter_quality),
    ("line dedup", deduplicate_lines),
    ("n-gram Jaccard join", deduplicate_documents),
    ("benchmark decontamination", decontaminate),
    ("byte-level BPE encoding", tokenise),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder and return the tokenised corpus."""
    docs, folder = read_table(spark, data_dir, "documents"), new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
