"""Tests for the five pipeline stages on a synthetic corpus with known defects."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from crashsift.llm import presets
from crashsift.llm.pieces import decode_pieces
from crashsift.session import create_small_dataframe
from crashsift.sources.tables import read_table
from tests.llm.corpora import EDGE_CASE_TEXTS, corpus, generate_words

FOOTER = "\nAll rights reserved by nobody."
LABEL_SCHEMA = "doc_id long, quality int, toxic int"


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory) -> tuple[str, dict[int, str]]:
    """Write the input tables and return their directory and the expected output texts by ID."""
    rng = random.Random(0)
    data_dir = tmp_path_factory.mktemp("corpus")
    clean_texts = {
        n: " ".join(generate_words(rng, rng.randrange(80, 200))) for n in range(100)
    }
    question = " ".join(generate_words(rng, 15))
    texts = {n: text + FOOTER * (n % 2) for n, text in clean_texts.items()}
    texts |= {n: " ### ".join(generate_words(rng, 100)) for n in range(100, 130)}
    texts |= {
        n: " ".join([*generate_words(rng, rng.randrange(80, 200)), "nitwit"])
        for n in range(130, 160)
    }
    texts |= {n: clean_texts[0] for n in range(200, 210)}
    texts |= {
        210: f"{clean_texts[2]} more",
        211: " ".join([*generate_words(rng, 100), question]),
    }
    labels = [(n, int(not 100 <= n < 130), int(n >= 130)) for n in range(160) if n % 3]
    tables = {
        "documents": corpus(
            spark, [(n, text, "en", f"s{n % 7}") for n, text in texts.items()]
        ),
        "labels": create_small_dataframe(spark, labels, LABEL_SCHEMA),
        "benchmark": create_small_dataframe(
            spark, [(1, question)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir), clean_texts


def test_each_stage_removes_its_defect_and_preserves_clean_documents(
    spark, planted, tmp_path
):
    data_dir, clean_texts = planted
    encoded_df = corpus_pipeline.run_pipeline(spark, data_dir, tmp_path)
    decoded_df = encoded_df.select(
        "doc_id", decode_pieces(F.col("ids"), presets.load_piece_model())
    )
    assert dict(decoded_df.collect()) == clean_texts
    *filtered_dfs, _ = (
        read_table(spark, tmp_path, name) for name, _ in corpus_pipeline.STAGES
    )
    assert [df.count() for df in filtered_dfs] == [112, 112, 101, 100]
    for df in filtered_dfs:
        assert df.dtypes == corpus(spark, []).dtypes[:5]
        assert df.filter("n_chars <> length(text)").isEmpty()


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, planted, name, stage):
    data_dir, clean_texts = planted
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, clean_texts[1]),
        (50, clean_texts[2]),
        (50, clean_texts[2]),
    ]
    ids = [row.doc_id for row in stage(spark, corpus(spark, rows), data_dir).collect()]
    assert (ids.count(None), ids.count(50)) == (1, 1 if name == "near_dedup" else 2)
    assert name == "quality" or set(ids) == {doc_id for doc_id, _ in rows}
    assert stage(spark, corpus(spark, []), data_dir).collect() == []
