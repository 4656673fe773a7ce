from __future__ import annotations

import hashlib
import random

import numpy as np
from tokenizers import Tokenizer

from keelson.llm.chunked_bpe import Codec, cuts, encode_documents, read_tokenizer, round_trip_digests
from tests_data import documents

ODD = [
    "", " ", "   ", "a", "\n\n x\ty  ", "we'll they're 'lll ''s", "\U0001f600\u0000z" * 40, "<|endoftext|> a<|endoftext|>",
    "<|endoftext", "x" * 5000, " " * 5000, "ab " * 3000, "　wide　 spaces   x y", "漢字仮名" * 400, "été ' 'll" * 90, "1 22 333-4,5 " * 99,
]


def test_ids_equal_the_library(sf001, odd_docs):
    plain, codec = Tokenizer.from_str(read_tokenizer()), Codec(read_tokenizer())
    for text in ODD + documents(sf001) + [r.text for r in odd_docs.collect() if r.text and len(r.text) < 10_000]:
        ids = plain.encode(text, add_special_tokens=False).ids
        packed = codec.encode(text)
        assert np.frombuffer(packed, "<u4").tolist() == ids, repr(text[:50])
        assert codec.decode(packed) == plain.decode(ids, skip_special_tokens=False)


def test_any_mix_of_characters():
    plain, codec = Tokenizer.from_str(read_tokenizer()), Codec(read_tokenizer())
    draw = random.Random(3)
    for _ in range(300):
        text = "".join(draw.choices(["a", "l", "'", " ", "  ", "\n", "é", "1", "-", "'ll", " the", " ", "字", "�"], k=700))
        assert np.frombuffer(codec.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids
    ids = draw.choices(range(50257), k=2000)
    assert codec.decode(np.array(ids, "<u4").tobytes()) == plain.decode(ids, skip_special_tokens=False)


def test_both_encoders_class_characters_alike():
    plain, codec = Tokenizer.from_str(read_tokenizer()), Codec(read_tokenizer())
    assert codec.quick
    for code in range(0x370):
        for text in (f"a{chr(code)}b", f"1{chr(code)}2 {chr(code)}{chr(code)}c", f" {chr(code)} .{chr(code)}."):
            assert codec.quick.encode_ordinary(text) == plain.encode(text, add_special_tokens=False).ids, code


def test_shared_passages_are_encoded_once():
    draw = random.Random(4)
    word = lambda: "".join(draw.choices("abcdefghij", k=6))
    passage = " ".join(word() for _ in range(2000))
    assert all(b - a >= 32 for a, b in zip(cuts(passage), cuts(passage)[1:-1]))
    codec = Codec(read_tokenizer())
    codec.encode(passage)
    known = set(codec.chunks)
    codec.encode(f"{word()} {word()} {passage} {word()}")
    assert len(known) > 20 and len(set(codec.chunks) - known) <= 4


def test_odd_rows(odd_docs, no_docs):
    spec = read_tokenizer()
    found = {r.doc_id: r.ids for r in encode_documents(odd_docs, spec).collect()}
    assert found[2] == found[3] == [] and len(found[5]) > 30_000
    rows = round_trip_digests(odd_docs, spec).collect()
    empty = hashlib.sha256(b"").hexdigest()
    assert len(rows) == odd_docs.count() and [r[1:] for r in rows if r.doc_id == 3] == [(0, empty, empty)]
    for row, text in zip(rows, [r.text for r in odd_docs.collect()]):
        assert row.decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    assert encode_documents(no_docs, spec).count() == 0
