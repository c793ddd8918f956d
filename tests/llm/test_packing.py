import os
import zlib

import pytest

from lakelayers.llm import packing

TEXTS = [
    "The quick brown fox, it's 12 years old.\nNew line\n\n\n  two   three    spaces \t tab ",
    "",
    None,
    "é ñandú 漢字 🙂 nbsp em \x1c\x1d sep.\x1c!",
    "a <|endoftext|> b",
    "<|endoftext|><|endoftext|>  \n<|endoftext|",
    " lead",
    "trail  ",
    "word " * 3000,
    "x" * 5000,
    "same",
    "same",
]


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path())


def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_sequences_hold_every_token_once(spark, tokenizer):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "id long, text string, length string")
    rows = packing.pack(docs, "id", "text", path()).collect()
    assert len({r.sequence_id for r in rows}) == len(rows)
    for i, text in enumerate(TEXTS):
        own = sorted((r for r in rows if r.id == i), key=lambda r: r.start)
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert b"".join(r.ids for r in own) == b"".join(x.to_bytes(4, "little") for x in ids)
        assert [r.start for r in own] == [sum(r.length for r in own[:k]) for k in range(len(own))]
        assert all(r.length == len(r.ids) / 4 <= 1024 and r.length & (r.length - 1) == 0 for r in own)
        assert {r.doc_tokens for r in own} == {len(ids)} and {r.offset for r in own} == {0}


def test_given_documents_agree_with_the_tokenizer(spark, tokenizer, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    found = {(r.doc_id, r.start): zlib.crc32(r.ids) for r in packing.pack(docs, "doc_id", "text", path()).collect()}
    for row in docs.collect():
        ids = [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 0]
        for start, size in packing.pieces_of(len(ids), 1024):
            piece = b"".join(x.to_bytes(4, "little") for x in ids[start : start + size])
            assert found.pop((row.doc_id, start)) == zlib.crc32(piece)
    assert not found


def test_pieces_are_powers_of_two_that_fall():
    assert packing.pieces_of(2500, 1024) == [(0, 1024), (1024, 1024), (2048, 256), (2304, 128), (2432, 64), (2496, 4)]
    assert packing.pieces_of(1, 1024) == [(0, 1)]


def test_empty_table_and_odd_length(spark):
    none = spark.createDataFrame([], "id long, text string")
    assert packing.pack(none, "id", "text", path()).count() == 0
    with pytest.raises(ValueError):
        packing.pack(none, "id", "text", path(), longest=1000)


def test_buckets_hold_one_length_each(spark, tmp):
    docs = spark.createDataFrame([(1, "a b c d e f g"), (2, "h i j")], "id long, text string")
    packing.write_buckets(packing.pack(docs, "id", "text", path()), f"{tmp}/buckets")
    assert sorted(r.length for r in spark.read.parquet(f"{tmp}/buckets").collect()) == [4, 8]
