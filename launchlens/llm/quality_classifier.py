"""Score document quality with a byte-level convolutional network, which is tokenizer-free and language-agnostic."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchlens.llm.batches import slice_by_bytes, to_utf8_bytes
from launchlens.llm.byte_network import (
    CHUNK_BYTES,
    ByteNetwork,
    chunk_texts,
    train_network,
)
from launchlens.llm.corpus import labelled_sample, sanitized_text

# Cap the number of labelled documents and of chunks per document, which limits the training set to 32 MiB.
MAX_EXAMPLES, MAX_CHUNKS_PER_EXAMPLE = 8192, 16
TRAINING_STEPS = 800


def fit_quality_network(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_chunks: int = MAX_CHUNKS_PER_EXAMPLE,
    steps: int = TRAINING_STEPS,
    seed: int = 0,
) -> ByteNetwork:
    """Train on a sample of ``labels`` (``doc_id`` and a 0/1 ``label``), using evenly spaced chunks of each text.

    Null labels and labels with no matching document are dropped. Unless both classes are present, the model predicts
    the smoothed positive rate for every text, which is 0.5 when there are no labels.
    """

    def sample_chunks(texts: pa.Array) -> pa.Array:
        chunks_per_text = (
            chunk_texts([text])[0]
            for batch in slice_by_bytes(texts)
            for text in to_utf8_bytes(batch)
        )
        return pa.array(
            [
                chunks[:: -(-len(chunks) // max_chunks)].tobytes()
                for chunks in chunks_per_text
            ],
            pa.binary(),
        )

    sample_df = labelled_sample(docs, labels, max_examples).select(
        F.arrow_udf(sample_chunks, "binary")("text"), "label"
    )
    rows = sorted(sample_df.collect())
    examples = [
        np.frombuffer(chunks, np.uint8).reshape(-1, CHUNK_BYTES) for chunks, _ in rows
    ]
    return train_network(examples, np.array([label for _, label in rows]), steps, seed)


def score_quality(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """Add a ``score`` column with the probability of label 1, replacing any existing column of that name.

    Texts are never truncated. A null text is scored as an empty string, i.e. a single chunk of padding. The score
    depends only on the text, so duplicate rows get equal scores and ids may be null. Empty input gives empty output.
    """

    def predict_proba(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                p
                for batch in slice_by_bytes(texts)
                for p in network.probabilities(to_utf8_bytes(batch))
            ],
            pa.float64(),
        )

    return docs.withColumn(
        "score", F.arrow_udf(predict_proba, "double")(sanitized_text())
    )
