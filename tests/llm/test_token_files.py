"""Round-trip tests for variable-byte encoding and token files."""

import json
import random
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from crashsift.llm import jobs, presets, token_files, tokenizing, varbyte
from crashsift.llm.token_files import decode_file, read_token_files, write_token_files
from crashsift.llm.tokenizing import CachedWordEncoder, tokenize
from crashsift.sources.tables import read_table
from tests.llm.corpora import EDGE_CASE_TEXTS, corpus, sort_rows, generate_words

VALUES = st.integers(0, 4).flatmap(lambda num_bytes: st.integers(0, 256**num_bytes - 1))


def encode_with_reference_tokenizer(
    texts, name: str = presets.WORD_TOKENIZER, eos_id: int = 1
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(str(presets.get_tokenizer_path(name)))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [eos_id]
        for text in texts
    ]


def write(spark, rows, output_dir, **options) -> None:
    tokenizer_path = presets.get_tokenizer_path(presets.WORD_TOKENIZER)
    write_token_files(
        *tokenize(corpus(spark, rows), tokenizer_path, 1, by_word=True),
        output_dir,
        **options,
    )


def test_varbyte_encodes_known_group_and_rejects_truncated_data():
    control, data = varbyte.encode(np.array([255, 256, 2**24, 2**16]))
    assert control.tolist() == [0b10_11_01_00]
    assert data.tolist() == [255, 0, 1, 0, 0, 0, 1, 0, 0, 1]
    with pytest.raises(ValueError, match="control bytes"):
        varbyte.decode(control, data[1:])


@settings(deadline=None, database=None)
@given(st.lists(st.lists(VALUES, max_size=9), max_size=5))
def test_varbyte_rows_round_trip_in_batch_and_individually(rows):
    values = np.array(sum(rows, []), np.uint32)
    lengths = np.array(list(map(len, rows)), int)
    (control, control_offsets), (data, data_offsets) = varbyte.encode_rows(
        values, lengths
    )
    assert varbyte.decode_rows(control, data, lengths).tolist() == values.tolist()
    for i, row in enumerate(rows):
        row_control = np.split(control, control_offsets)[i + 1]
        row_data = np.split(data, data_offsets)[i + 1]
        decoded = varbyte.decode(row_control, row_data)
        assert decoded[: len(row)].tolist() == row


@pytest.mark.parametrize(
    ("name", "by_word", "end_id"),
    [(presets.WORD_TOKENIZER, True, 1), ("byte_bpe_50k.json", False, 70_000)],
)
def test_token_ids_match_reference_tokenizer(spark, name, by_word, end_id):
    rng = random.Random(0)
    parts = [*"aJZ1 \t\n\x0b\x1c\x85\xa0.,;:!?'<|", "'s", "'RE", "̌", "̸", ";"]
    parts += ["ΟΔΟΣ", "İ", "the", "<|endoftext|>", "<|startoftext|>", "🚗", "ᄀ", "ᅡ"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(2_000)),
    ]
    docs_df = corpus(spark, enumerate(texts))
    tokens_df, id_dtype = tokenize(
        docs_df, presets.get_tokenizer_path(name), end_id, by_word=by_word
    )
    actual = [
        np.frombuffer(row.ids, id_dtype).tolist() for row in sorted(tokens_df.collect())
    ]
    assert actual == encode_with_reference_tokenizer(texts, name, end_id)


@pytest.mark.parametrize("most_bytes", [0, 300, 10**6])
def test_token_ids_are_independent_of_word_cache_size(most_bytes, monkeypatch):
    original_encode_each = tokenizing._encode_each
    encode_counts = Counter()

    def spy_encode_each(tokenizer, words, is_final):
        encode_counts.update(words.to_pylist())
        return original_encode_each(tokenizer, words, is_final)

    monkeypatch.setattr(tokenizing, "_encode_each", spy_encode_each)
    rng = random.Random(0)
    batches = [
        [" ".join(generate_words(rng, 50, vocabulary=400)) for _ in range(5)]
        for _ in range(4)
    ]
    tokenizer = Tokenizer.from_file(
        str(presets.get_tokenizer_path(presets.WORD_TOKENIZER))
    )
    encoder = CachedWordEncoder(tokenizer, most_bytes)
    for texts in ([None], *batches, EDGE_CASE_TEXTS, [""], batches[0]):
        ((_, ids, offsets),) = encoder.encode(
            pa.record_batch({"text": pa.array(texts, "binary")})
        )
        actual = [[*row.tolist(), 1] for row in np.split(ids, offsets[1:-1])]
        assert actual == encode_with_reference_tokenizer(texts)
        assert sum(map(len, encoder.words.to_pylist())) <= most_bytes
    assert (max(encode_counts.values()) == 1) == (most_bytes == 10**6)


def test_token_files_contain_all_rows_sorted_by_doc_id(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCKS_PER_FILE", 1)
    rng = random.Random(0)
    output_dir = tmp_path / "tokens"
    rows = [
        (rng.randrange(-(2**63), 2**63), f"text {n} " * rng.randrange(9))
        for n in range(300)
    ]
    rows += [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (1, "again"),
        (1, "again"),
        (2, "7" * 900_000),
    ]
    write(spark, rows, str(output_dir), ids_per_shard=200_000)
    stored_rows = (
        read_token_files(spark, str(output_dir)).orderBy("start").toArrow().to_pylist()
    )
    expected = encode_with_reference_tokenizer(text for _, text in rows)
    actual = [
        (row["doc_id"], np.frombuffer(row["ids"], "<u4").tolist())
        for row in stored_rows
    ]
    assert sort_rows(actual) == sort_rows(
        (doc_id, ids) for (doc_id, _), ids in zip(rows, expected)
    )
    assert [doc_id for doc_id, _ in actual] == [
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert [row["start"] for row in stored_rows] == [
        0,
        *accumulate(len(ids) for _, ids in actual),
    ][:-1]

    token_counts = Counter(sum(expected, []))
    ranked_ids = json.loads((output_dir / "_ranks.json").read_text())
    assert ranked_ids == sorted(
        token_counts, key=lambda token: (-token_counts[token], token)
    )
    files = [file.read_bytes() for file in sorted(output_dir.glob("part-*"))]
    blocks = [
        block
        for file in files
        for block in decode_file(file, np.array(ranked_ids, "<u4"))
    ]
    assert [row for block in blocks for row in block.to_pylist()] == stored_rows
    assert len(files) > 5
    assert sum(map(len, files)) < 1.3 * token_counts.total()


def test_writes_empty_corpus_and_rejects_existing_output_dir(spark, tmp_path):
    output_dir = str(tmp_path / "tokens")
    write(spark, [], output_dir)
    assert read_token_files(spark, output_dir).collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        write(spark, [(1, "text")], output_dir)


def test_job_returns_offset_length_and_checksum_per_document(spark, sample_data):
    docs = sorted(read_table(spark, sample_data / "sf0.01", "documents").collect())
    encoded_docs = encode_with_reference_tokenizer(doc.text for doc in docs)
    offsets = [0, *accumulate(map(len, encoded_docs))]
    assert sorted(jobs.stored_token_ids(spark, sample_data / "sf0.01").collect()) == [
        (doc.doc_id, offset, len(token_ids), zlib.crc32(np.array(token_ids, "<u4")))
        for doc, offset, token_ids in zip(docs, offsets, encoded_docs)
    ]
