import os
from pathlib import Path

import pytest
from pyspark.sql import types as T

DOCUMENT_COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def tokenizers_dir() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture
def make_docs(spark):
    """Documents from texts, ids counting from 0, dealt over a few partitions."""

    def make(texts, first_id=0):
        rows = [(first_id + i, t, "en", f"s{i % 3}", None if t is None else len(t)) for i, t in enumerate(texts)]
        frame = spark.createDataFrame(rows, T._parse_datatype_string(DOCUMENT_COLUMNS))
        return frame.repartition(3) if rows else frame

    return make
