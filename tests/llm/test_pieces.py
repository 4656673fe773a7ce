from __future__ import annotations

import os

import sentencepiece

from keelson.llm.pieces import Codec, encode_documents, read_model, round_trip_digests
from tests_data import documents


def test_ids_equal_the_library(spark, sf001, odd_docs):
    plain = sentencepiece.SentencePieceProcessor(model_proto=read_model())
    codec = Codec(read_model())
    odd = ["", " ", "  a  b ", "▁x ▁", "a▁b", "\n\n x\ty", "\U0001f600\u0000z", "<s> </s> <unk>", "　wide", "x" * 5000, " ▁ ▁"]
    for text in odd + documents(sf001) + [r.text for r in odd_docs.collect() if r.text and len(r.text) < 10_000]:
        ids = plain.encode(text, add_bos=True, add_eos=True)
        packed = codec.encode(text)
        assert [int.from_bytes(packed[i : i + 4], "little") for i in range(0, len(packed), 4)] == ids, repr(text[:50])
        assert codec.decode(packed) == plain.decode(ids)


def test_odd_rows(odd_docs, no_docs):
    found = {r.doc_id: r.ids for r in encode_documents(odd_docs, read_model()).collect()}
    assert found[2] == found[3] == [1, 2] and len(found[5]) > 30_000
    assert round_trip_digests(odd_docs, read_model(os.environ["TOKENIZER_DIR"])).count() == odd_docs.count()
    assert encode_documents(no_docs, read_model()).count() == 0
