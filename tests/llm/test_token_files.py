import os
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, rows
from tillhouse.llm import queries, tokenizing
from tillhouse.llm.token_files import read_token_files, write_token_files
from tillhouse.llm.tokenizing import Encoder, read_tokenizer_definition


def reference_encoder(definition):
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_all(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@pytest.fixture(scope="module")
def encode():
    return reference_encoder(read_tokenizer_definition())


@pytest.fixture(scope="module")
def encoder():
    return Encoder(read_tokenizer_definition())


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.none() | st.text("  \n\n\t\r'sldtA1.-_é\x1c\x85\xa0  　漢😀") | st.text(),
        max_size=8,
    )
)
def test_chunked_encoding_matches_full_text_encoding(encode, encoder, texts):
    assert encode_all(encoder, texts) == list(map(encode, texts))


def test_encoding_is_correct_after_cache_eviction(encode, encoder, monkeypatch):
    monkeypatch.setattr(tokenizing, "MEMORY_BYTES", 50)
    for text in [generate_text(1, 100), generate_text(1, 150)]:
        assert encode_all(encoder, [text]) == [encode(text)]


def test_other_tokenizers_fall_back_to_full_text_encoding():
    definition = read_tokenizer_definition(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    assert encode_all(Encoder(definition), EDGE_CASE_TEXTS) == list(
        map(reference_encoder(definition), EDGE_CASE_TEXTS)
    )


def test_token_files_round_trip_all_documents_in_order(spark, corpus_dir, encode):
    docs = [
        (i, [*encode(text), 0])
        for i, text in sorted(
            read_table_rows(corpus_dir, "documents", "doc_id", "text")
        )
    ]
    offsets = accumulate((len(ids) for _, ids in docs), initial=0)
    expected = [
        (i, offset, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for (i, ids), offset in zip(docs, offsets)
    ]
    assert_same_rows(rows(queries.token_files(spark, corpus_dir)), expected)


def test_reads_shards_as_one_corpus_and_ignores_orphan_files(
    spark, frame, encode, tmp_path
):
    docs = [
        (None, "no id", None),
        *[(i, generate_text(i, i), "a") for i in range(40)],
        (40, "twice", "a"),
        (40, "twice", "a"),
    ]
    path = tmp_path / "token files"
    coalesce_conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce_conf_key, "false")
    try:
        corpus = write_token_files(
            with_conflicting_columns(frame(docs[::-1]), "ids", "text_hash"),
            str(path),
            end_id=70_000,
        )
    finally:
        spark.conf.unset(coalesce_conf_key)
    expected = [[*encode(text), 70_000] for _, text, _ in docs]
    flat_ids = sum(expected, [])
    assert len(corpus.shards) > 1
    assert (
        b"".join(file.read_bytes() for file in sorted(path.glob("*.tokens")))
        == np.array(flat_ids, "<u4").tobytes()
    )
    (path / "shard-00000000-lost.tokens").write_bytes(b"left by a lost task")
    actual = rows(read_token_files(spark, str(path)).orderBy("start"), "doc_id", "ids")
    assert actual == [(row[0], ids) for row, ids in zip(docs, expected)]
    assert [
        corpus.document(doc_index).tolist() for doc_index in range(corpus.n_documents)
    ] == expected
    assert corpus.window(3, len(flat_ids) - 5).tolist() == flat_ids[3:-2]
    with pytest.raises(IndexError):
        corpus.window(3, len(flat_ids))
    with pytest.raises(FileExistsError):
        write_token_files(frame(docs), str(path))
