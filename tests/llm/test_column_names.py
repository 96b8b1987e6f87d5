"""Tables whose own columns have the names that the operators use."""

from __future__ import annotations

import os

import pytest

from tallo.llm.byte_bpe import encode
from tallo.llm.jobs import RANKS_FILE, tokenizer_file


@pytest.fixture
def docs(spark):
    text = " ".join(f"word{i}" for i in range(30))
    return spark.createDataFrame([(1, text, "a", 1, "b", "c"), (2, text, "a", 2, "b", "c")],
                                 "doc_id long, text string, _id string, ids int, _key string, _parts string")


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the vocabulary files")
def test_token_ids_replace_a_column_of_that_name(docs):
    first = encode(docs, tokenizer_file(RANKS_FILE)).first()
    assert len(first.ids) > 30 and first._id == "a"
