from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from pricegrid.llm import pieces

ODD = [None, "", " ", "  a", "a" * 500, " " * 77 + "x", "▁▁a ▁", "a\x00\nb\t\r\n", "日本語 🎉🏽 é", "<s> <unk> <0x41>", "  the  " * 9, "ab" * 3000]


@pytest.fixture(scope="module")
def both():
    return pieces._codec(open(pieces.default_model(), "rb").read()), SentencePieceProcessor(model_file=pieces.default_model())


def check(both, text):
    own, library = both
    ids = library.encode(text, add_bos=True, add_eos=True)
    packed = own.encode(text)
    assert np.frombuffer(packed, "<u4").tolist() == ids
    assert own.decode(packed) == library.decode(ids)


@settings(max_examples=500, deadline=None)
@given(st.one_of(st.text(max_size=60), st.text("aehinorst .,\n▁é", max_size=80)))
def test_equals_the_library(both, text):
    check(both, text)


def test_equals_the_library_on_whole_documents(both, data_root, spark):
    for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("text").collect():
        check(both, r.text)


def test_rows(spark, tmp_path, both):
    rows = [(i, t, "x") for i, t in enumerate(ODD)] + [(1, "twice", "x")]
    spark.createDataFrame(rows, "doc_id long, text string, ids string").write.parquet(f"{tmp_path}/documents.parquet")
    want = []
    for i, t, _ in rows:
        ids = both[1].encode(t or "", add_bos=True, add_eos=True)
        want.append((i, len(ids), sha256(np.array(ids, "<u4").tobytes()).hexdigest(), sha256(both[1].decode(ids).encode()).hexdigest()))
    assert sorted(map(tuple, pieces.token_report(spark, str(tmp_path)).collect())) == sorted(want)
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert pieces.encode_texts(empty, pieces.default_model()).count() == 0
