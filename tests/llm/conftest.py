"""Helpers for the corpus operators' tests; all texts here are made up."""

from __future__ import annotations

import os

import pytest

from ledgerloom.llm.scratch import Scratch


@pytest.fixture()
def scratch(spark) -> Scratch:
    return Scratch(spark)


@pytest.fixture(scope="session")
def tokenizers() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def prose(spark, sf001) -> list[str]:
    return [r["text"] for r in spark.read.parquet(f"{sf001}/documents.parquet").orderBy("doc_id").select("text").collect()]
