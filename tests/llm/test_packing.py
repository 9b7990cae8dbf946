"""Packed documents: a round trip through the sequences, and as few of them as possible."""

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import packing
from strata.llm.length_patterns import pack_lengths
from strata.llm.token_ids import Encoder


@pytest.fixture(scope="module")
def folder():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def texts(prose):
    odd = "It's 12 o'clock,\tNAÏVE é Straße \n\n 東京 <|endoftext|> a<|startoftext|>b \x00  x\xa0y 👍🏽 ΟΔΟΣ ΟΔΟΣ."
    return {i: prose(1 + i * 7 % 400, i) for i in range(200)} | {500: None, 501: "", 502: " \n", 503: odd, 504: prose(9000, 1) + odd, 505: odd, 506: "́ x"}


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_equal_whole_texts(folder, texts, name):
    import pyarrow as pa
    from tokenizers import Tokenizer

    path = os.path.join(folder, name)
    plain, own = Tokenizer.from_file(path), Encoder(open(path, encoding="utf-8").read())
    assert own.by_word == name.startswith("word")
    for part in (list(texts.values())[:150], list(texts.values())):
        ids, bounds = own.encode(pa.array(part, pa.string()))
        assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [plain.encode(t or "", add_special_tokens=False).ids for t in part]


def test_round_trip_and_places(spark, make_documents, folder, texts):
    from tokenizers import Tokenizer

    path = os.path.join(folder, "word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    want = {i: [*plain.encode(t or "", add_special_tokens=False).ids, 0] for i, t in texts.items()}
    documents = make_documents(texts, extra=True).repartition(5)
    packed = packing.pack_pieces(packing.token_pieces(documents, path)).withColumn("extra", F.lit(1)).checkpoint()
    rows = packed.collect()
    whole = {r["sequence_id"]: np.frombuffer(r["ids"], "<u4") for r in packing.sequences(packed).collect()}
    assert sum(map(len, whole.values())) == sum(map(len, want.values())) and max(map(len, whole.values())) <= 2048
    got = {}
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["piece"])):
        assert r["start"] == len(got.setdefault(r["doc_id"], [])) == 2048 * r["piece"]
        got[r["doc_id"]] += whole[r["sequence_id"]][r["offset"] : r["offset"] + r["length"]].tolist()
    assert got == want
    assert len(whole) <= -(-sum(map(len, want.values())) // 2048) + 1


def test_query(spark, make_documents, folder, texts, tmp_path):
    docs = make_documents({1: texts[7], None: "a"})
    docs.union(docs).write.parquet(f"{tmp_path}/documents.parquet")
    rows = packing.run_pack_documents(spark, str(tmp_path)).collect()
    ids = Encoder(open(os.path.join(folder, "word_bpe_49k.json"), encoding="utf-8").read())._ids([texts[7], "a"])
    sums = [zlib.crc32(np.array([*x, 0], "<u4").tobytes()) for x in ids]
    assert sorted(r["ids_crc32"] for r in rows) == sorted(sums * 2)
    assert len({r["sequence_id"] for r in rows}) == 1
    assert packing.pack_pieces(packing.token_pieces(docs.limit(0), os.path.join(folder, "word_bpe_49k.json"))).collect() == []


def test_lengths_out_of_range_are_refused(spark):
    with pytest.raises(ValueError):
        packing.pack_pieces(spark.createDataFrame([(9,)], "length int"), size=8)


@pytest.mark.parametrize("size,mean,n", [(2048, 6.4, 30000), (2048, 7.2, 5000), (2048, 3, 9000), (64, 3, 3000), (7, 1, 1000), (1, 0, 10), (2, 0, 10), (2048, 6, 0)])
def test_every_piece_is_placed_once(size, mean, n):
    lengths = np.minimum(np.exp(np.random.default_rng(n).normal(mean, 1, n)).astype(int) + 1, size)
    histogram = np.bincount(lengths, minlength=size + 1)
    runs = pack_lengths(histogram)
    order = np.argsort(np.repeat(runs["length"], runs["count"]), kind="stable")
    assert (np.bincount(runs["length"], runs["count"], size + 1) == histogram).all()
    ranks = np.concatenate([np.arange(r["rank"], r["rank"] + r["count"]) for r in runs] or [[]])[order]
    assert (ranks == np.concatenate([np.arange(k) for k in histogram])).all()
    sequence = np.concatenate([np.arange(r["sequence"], r["sequence"] + r["count"]) for r in runs] or [np.zeros(0, int)])
    offset, length = np.repeat(runs["offset"], runs["count"]), np.repeat(runs["length"], runs["count"])
    order = np.lexsort((offset, sequence))
    first = np.diff(sequence[order], prepend=-1) > 0
    assert (offset[order] == np.where(first, 0, np.roll((offset + length)[order], 1))).all() and ((offset + length) <= size).all()
    # The plain bound on sequences: that of the tokens, and that of pieces longer than half a sequence.
    least = max(-(-lengths.sum() // size), (2 * lengths > size).sum())
    assert first.sum() <= least * 1.02 + 1
