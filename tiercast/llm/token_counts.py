"""Token counting that avoids transferring token ids from the Python workers to the JVM."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tiercast.llm.encoders import ENCODING_BATCH_BYTES, load_encoder
from tiercast.llm.frames import WorkerBroadcast, with_text_metrics


def with_token_counts(
    docs: DataFrame, tokenizer_path: str, limit: int = 512, text_col: str = "text"
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens). Requires no shuffle.

    Batches are sized by bytes rather than rows. With a byte-level tokenizer, texts are split at boundaries that no
    token crosses, so very long texts are encoded in bounded chunks and still counted exactly. Other tokenizers receive
    the full text. Null and empty texts have a count of 0. Duplicate rows are preserved, and existing columns with
    these names are overwritten.
    """
    encoder = WorkerBroadcast(docs.sparkSession, load_encoder(tokenizer_path))

    def compute_metrics(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        n_tokens = encoder.value.count(texts)
        return pc.binary_length(texts).cast(pa.int64()), n_tokens, n_tokens > limit

    schema = "n_bytes long, n_tokens long, over_limit boolean"
    return with_text_metrics(
        docs, text_col, compute_metrics, schema, ENCODING_BATCH_BYTES
    )
