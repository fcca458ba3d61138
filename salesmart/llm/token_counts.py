"""Token counts of texts, by batches of about equal size in bytes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.columns import add_columns
from salesmart.llm.text import slices
from salesmart.llm.vocabulary import Vocabulary, encoder


def count_tokens(documents: DataFrame, vocabulary: Vocabulary, limit: int = 4096) -> DataFrame:
    """``documents`` with n_bytes (UTF-8), n_tokens and over_limit (more than ``limit`` tokens).

    Only the counts leave the workers. No special tokens are added; a null text counts as empty.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def compute(text):
        encode = encoder(shared.value)
        sizes, counts = [], []
        for part in slices(text):
            ids = encode.encode(text[part.lo : part.hi].fill_null("").to_pylist())
            sizes.append(np.diff(part.offsets))
            counts.append(np.array([len(x) for x in ids], np.int64) // encode.dtype.itemsize)
        n = np.concatenate([*counts, np.zeros(0, np.int64)])
        return [pa.array(np.concatenate([*sizes, np.zeros(0, np.int64)])), pa.array(n), pa.array(n > limit)]

    return add_columns(documents, [F.col("text")], "n_bytes long, n_tokens long, over_limit boolean", compute)
