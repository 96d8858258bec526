"""Piece-wise BPE against the sentencepiece library."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
import sentencepiece

from cinecat.llm import piece_bpe

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
random.seed(5)
# Made-up texts that mix scripts, marks, the space sign of the model and names of its special pieces.
ODD = ["".join(random.choice("aSd'sé Σİ́\x1c\x85 　\n\t1.ж中😀 ▁<0x>aaeetthh") for _ in range(60)) for _ in range(500)]
TEXTS = [*ODD, "", None, " ", " " * 100, "\0", "<s> </s> <unk> <0x0A>", "a" * 20_000, "中文字符" * 2_000, "word " * 30_000, "same", "same"]


@pytest.fixture(scope="module")
def model():
    with open(MODEL, "rb") as file:
        return file.read()


def test_ids_and_decoded_text_equal_the_library_s(spark, model):
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    docs = spark.createDataFrame([(i // 2 if i > 3 else None, t, "clash") for i, t in enumerate(TEXTS)], "doc_id long, text string, tokens string")
    got = piece_bpe.round_trip(docs.repartition(3), piece_bpe.read_model(spark, MODEL)).collect()
    wanted = []
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        wanted.append((str(i // 2 if i > 3 else None), len(ids), np.array(ids, "<u4").tobytes(), hashlib.sha256(library.decode(ids).encode()).hexdigest()))
    assert sorted((str(r.doc_id), r.n_tokens, bytes(r.tokens), r.decoded_sha256) for r in got) == sorted(wanted)
    assert all(r.ids_sha256 == hashlib.sha256(r.tokens).hexdigest() for r in got)
    assert piece_bpe.round_trip(docs.limit(0), model).count() == 0


def test_compatible_pairs_are_those_the_library_keeps_apart(model):
    encoder = piece_bpe.PieceEncoder(model)
    ids = [i for i in encoder.encoded if i < encoder.library.vocab_size() and piece_bpe.SPACE not in encoder.pieces[i]]
    pairs = [(random.choice(ids[:300]), random.choice(ids[:300])) for _ in range(5_000)]
    for left, right in pairs:
        # An unknown first character keeps the library's own leading space away from the pair.
        text = "⃫" + encoder.pieces[left] + encoder.pieces[right]
        assert encoder._compatible(left, right) == (encoder.library.encode(text)[-2:] == [left, right])


def test_words_are_forgotten_without_changing_ids(model, monkeypatch):
    monkeypatch.setattr(piece_bpe, "REMEMBERED_WORDS", 3)
    monkeypatch.setattr(piece_bpe, "REMEMBERED_PAIRS", 3)
    encoder = piece_bpe.PieceEncoder(model)
    for text in ODD[:50]:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == encoder.library.encode(text)
