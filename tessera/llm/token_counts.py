"""Token counts of whole documents, without building their ids.

Null and empty texts have no tokens.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tessera.llm.storage import DOCUMENTS, table
from tessera.llm.tokens import encoder, read_model, token_counts

TOKENIZER = "byte_bpe_50k.json"
LIMIT = 512


def count_tokens(documents: DataFrame, model: bytes, text: str = "text"):
    """A column with the number of tokens of each text."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(LongType())
    def tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = encoder(shared.value)
        for texts in batches:
            yield pa.array(token_counts(own, texts), type=pa.int64())

    return tokens(documents[text])


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``LIMIT`` tokens."""
    documents = table(spark, folder, DOCUMENTS)
    counted = documents.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), count_tokens(documents, read_model(TOKENIZER)).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > LIMIT)
