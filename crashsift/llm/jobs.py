"""Jobs that apply the corpus operators to the tables in a data directory.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality, toxic), ``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding).
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashsift.llm import presets
from crashsift.llm.boilerplate import MIN_SITES, remove_boilerplate
from crashsift.llm.decontamination import find_contamination
from crashsift.llm.language import identify_languages, fit_language_profiles
from crashsift.llm.licenses import scan_licenses
from crashsift.llm.minhash import MinHashConfig
from crashsift.llm.near_duplicates import group_near_duplicates
from crashsift.llm.neighbours import find_nearest_neighbours
from crashsift.llm.pieces import N_BEST, encode_pieces
from crashsift.llm.pseudonyms import pseudonymize
from crashsift.llm.quality import THRESHOLD, score_quality
from crashsift.llm.token_files import read_token_files, write_token_files
from crashsift.llm.tokenizing import tokenize
from crashsift.sources.outputs import OutputFolder
from crashsift.sources.tables import read_table

log = logging.getLogger(__name__)

# Spark redacts settings with "secret" in their name from its logs.
KEY_SETTING = "spark.crashsift.pseudonym.secret"
_TRIAL_KEY = "a public key for trying things out"
# Score for a document that mentions a licence without matching any template.
_MENTION_SCORE = 0.5


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace personal numbers, dates and e-mail addresses in each document with pseudonyms.

    The key is read from ``spark.crashsift.pseudonym.secret``. If it is unset, a publicly known
    fallback key is used, so anyone can reverse the pseudonyms.
    """
    key = spark.conf.get(KEY_SETTING, None)
    if not key:
        log.warning("%s is not set, so these pseudonyms protect nothing", KEY_SETTING)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pseudonymize(docs, key or _TRIAL_KEY)


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences each document mentions (base labels) or quotes, with their positions.

    ``score`` is the highest template coverage of any passage, 0.5 for a mention alone and 0 if
    nothing is found.
    """

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    mention_labels = F.col("mentions.label")
    mention_starts = F.col("mentions.first_word")
    min_score = F.when(F.size(mention_labels) > 0, _MENTION_SCORE).otherwise(0.0)
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(mention_labels).cast("long").alias("n_base"),
        F.array_min(mention_starts).alias("first_word"),
        F.array_max(mention_starts).alias("last_word"),
        format_labels(mention_labels).alias("base_labels"),
        format_labels(F.concat(mention_labels, F.col("spans.label"))).alias("labels"),
        F.greatest(F.array_max("spans.coverage"), min_score).alias("score"),
        "spans",
    )


def document_quality(
    spark: SparkSession, data_dir: str, *, threshold: float = THRESHOLD
) -> DataFrame:
    """Predict each document's probability of being neither junk nor toxic from text and origin."""
    docs = read_table(spark, data_dir, "documents")
    classifier = presets.train_quality_classifier(spark, data_dir)
    return score_quality(docs, classifier, *presets.origin(), threshold)


def documents_without_boilerplate(
    spark: SparkSession, data_dir: str, *, min_sites: int = MIN_SITES
) -> DataFrame:
    """Remove lines that appear in ``min_sites`` or more sources from each document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return remove_boilerplate(docs, "source", min_sites=min_sites).drop("source")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language; a third, chosen by id hash, is held out from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(
        1
    )
    predictions = identify_languages(
        docs, fit_language_profiles(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "margin"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words in each document covered by a 10-gram shared with a benchmark item."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "spans",
    )


def piece_segmentations(
    spark: SparkSession,
    data_dir: str,
    *,
    n_best: int = N_BEST,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Return ``n_best`` SentencePiece segmentations per document, verified by decoding the best."""
    docs = read_table(spark, data_dir, "documents")
    return encode_pieces(docs, presets.load_piece_model(tokenizer_dir), n_best)


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as binary token files, then read them back and summarize each document.

    The files are written to ``token_files`` in the output folder; that path must not already exist.
    """
    token_dir = (
        f"{OutputFolder(spark, output_dir, 'stored_token_ids').path}/token_files"
    )
    tokenizer_path = presets.get_tokenizer_path(presets.WORD_TOKENIZER, tokenizer_dir)
    docs = read_table(spark, data_dir, "documents")
    write_token_files(
        *tokenize(docs, tokenizer_path, presets.END_ID, by_word=True), token_dir
    )
    stored_tokens = read_token_files(spark, token_dir)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def embedding_neighbours(
    spark: SparkSession, data_dir: str, *, k: int = 20, query_step: int = 20
) -> DataFrame:
    """Find ``k`` nearest neighbours for each embedding whose id is a multiple of ``query_step``."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % query_step == 0), k
    )


def near_duplicate_groups(
    spark: SparkSession,
    data_dir: str,
    *,
    similarity: MinHashConfig = MinHashConfig(shingle_words=3, threshold=0.85),
) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the copy to keep."""
    return group_near_duplicates(read_table(spark, data_dir, "documents"), similarity)
