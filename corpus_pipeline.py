"""Five-stage pipeline that converts raw documents into token IDs for training.

Each stage takes a Spark session, the previous stage's output and the data directory. All but the
last return `DOCUMENT_COLUMNS` and ignore other columns. See each stage's operator for how it
handles null, empty and duplicate rows and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashsift.llm import presets
from crashsift.llm.boilerplate import remove_boilerplate
from crashsift.llm.decontamination import drop_contaminated
from crashsift.llm.near_duplicates import drop_near_duplicates
from crashsift.llm.pieces import encode_pieces
from crashsift.llm.quality import drop_low_quality
from crashsift.sources.outputs import OutputFolder
from crashsift.sources.tables import read_table

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality and toxic documents using a classifier trained on labels in ``sf_dir``."""
    classifier = presets.train_quality_classifier(spark, sf_dir)
    return drop_low_quality(
        docs.select(*DOCUMENT_COLUMNS), classifier, *presets.origin()
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines repeated across many sources and recompute ``n_chars`` for changed documents.

    Fully mirrored pages are left unchanged so that the next stage keeps one copy.
    """
    cleaned = remove_boilerplate(
        docs.select(*DOCUMENT_COLUMNS), "source", spare_mirrors=True
    )
    n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return cleaned.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate group (five-word shingle similarity >= 0.8)."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram, or an entire shorter item, from the benchmark."""
    return drop_contaminated(
        docs.select(*DOCUMENT_COLUMNS), read_table(spark, sf_dir, "benchmark")
    )


def segment(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document into its n-best SentencePiece segmentations, verified by decoding."""
    return encode_pieces(docs, presets.load_piece_model())


STAGES = [
    ("quality", filter_by_quality),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("sentencepiece", segment),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing a table after each stage."""
    output = OutputFolder(spark, output_dir, "corpus_pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = output.write(name, stage(spark, docs, sf_dir))
    return docs
