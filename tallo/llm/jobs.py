"""Jobs that need more than one module of this package or a vocabulary file."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .byte_bpe import decoded, encode
from .fertility_rules import judge_fertility

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
PIECES_FILE = "piece_bpe_32k.model"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A file in the folder of public tokenizers, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def token_ids_job(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Encode and decode every document; ids and bytes are returned as counts and SHA-256 digests."""
    ranks = tokenizer_file(RANKS_FILE, folder)
    tokens = encode(read_table(spark, data_dir, "documents").select("doc_id", "text"), ranks)
    return tokens.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                         F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                         F.sha2(decoded("ids", ranks), 256).alias("decoded_sha256"))


def fertility_job(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Judge every document by plain counts and by how a public tokeniser splits it."""
    return judge_fertility(read_table(spark, data_dir, "documents"), tokenizer_file(PIECES_FILE, folder))
