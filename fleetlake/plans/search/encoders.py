"""Text encoders for generating embeddings."""

import pkgutil
from typing import Protocol

from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.columns import fill_null
from fleetlake.functions.text import terms
from fleetlake.functions.vectors import DIMENSIONS, resize_vector, l2_normalize

DEFAULT_ENCODER = f"{__name__}:HashedTerms"


class Encoder(Protocol):
    """Encodes text as vectors of any dimension, e.g. with a pandas UDF that loads a model once per executor."""

    name: str

    def encode(self, df: DataFrame) -> DataFrame:
        """Add a numeric array column `embedding`, computed only from `input_text`."""


class HashedTerms:
    """Offline encoder that applies feature hashing to distinct terms, so texts sharing terms get similar vectors."""

    name = "hashed-terms"

    def encode(self, df: DataFrame) -> DataFrame:
        tokenized = df.withColumn("words", terms("input_text"))
        tokenized = tokenized.withColumn(
            "words", F.expr("if(size(words) = 0, array(input_text), words)")
        )
        hashed = HashingTF(
            numFeatures=DIMENSIONS, inputCol="words", outputCol="counts"
        ).transform(tokenized)
        return hashed.select(
            *df.columns, vector_to_array(F.col("counts")).alias("embedding")
        )


def load_encoder(class_path: str) -> Encoder:
    """Instantiate an encoder from its 'module:Class' path."""
    return pkgutil.resolve_name(class_path)()


def document_text() -> Column:
    """Concatenate a document's title and body into the encoder input."""
    return F.concat("title", F.lit(". "), fill_null("body", ""))


def embed(df: DataFrame, encoder: Encoder) -> DataFrame:
    """Add `model_name` and the `embedding` of `input_text`, resized to the store's dimension and L2-normalized."""
    return (
        encoder.encode(df)
        .withColumn(
            "embedding", resize_vector(F.col("embedding").cast("array<double>"))
        )
        .withColumn("embedding", l2_normalize("embedding").cast("array<float>"))
        .withColumn("model_name", F.lit(encoder.name))
    )
