"""Models and defaults shared by the corpus jobs and pipeline stages."""

import os
from pathlib import Path

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from crashsift.errors import InputError
from crashsift.llm.piece_lattice import PieceModel
from crashsift.llm.text_classifier import TextClassifier, fit_classifier
from crashsift.sources.tables import read_table

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 1


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return a tokenizer's path in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise InputError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return Path(tokenizer_dir, name)


def load_piece_model(tokenizer_dir: str | None = None) -> PieceModel:
    """Load the SentencePiece model used for the corpus."""
    return PieceModel(get_tokenizer_path(PIECE_MODEL, tokenizer_dir))


def train_quality_classifier(spark: SparkSession, data_dir: str) -> TextClassifier:
    """Train a classifier for junk and toxic text on the labelled documents in ``data_dir``."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    label_conditions = {"junk": F.col("quality") == 0, "toxic": F.col("toxic") == 1}
    return fit_classifier(docs, labels, label_conditions)


def origin() -> tuple[Column, Column]:
    """Return ``source`` and ``lang`` as the host and path for documents without a URL."""
    return F.col("source"), F.col("lang")
