"""Every operator on a table without rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tillflow.llm.bpe import encode_documents
from tillflow.llm.chat import format_conversations, read_conversations
from tillflow.llm.languages import fit_languages, identified
from tillflow.llm.mixture import mix_sources, source_tree
from tillflow.llm.phrases import fingerprinted
from tillflow.llm.private_data import find_private_data
from tillflow.llm.quality import judge_documents
from tillflow.llm.repeats import remove_repeats
from tillflow.llm.token_counts import count_tokens

OPERATORS = {
    "languages": lambda docs: docs.select(identified(F.col("text"), fit_languages(docs.select("lang", "text")))),
    "token counts": count_tokens,
    "fingerprints": lambda docs: docs.select(fingerprinted(F.col("text"))),
    "repeats": remove_repeats,
    "mixture": lambda docs: mix_sources(docs, source_tree(), share=0.5),
    "token ids": encode_documents,
    "quality": judge_documents,
    "private data": find_private_data,
}


@pytest.mark.parametrize("operator", OPERATORS)
def test_no_rows_give_no_rows(documents, operator):
    assert OPERATORS[operator](documents({})).collect() == []


def test_no_turns_give_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    assert read_conversations(format_conversations(turns)).collect() == []
