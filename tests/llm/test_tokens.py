"""Token-id files and byte-level BPE against the tokenizer libraries, and exact round trips."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from cinecat.llm import byte_bpe, token_files

TOKENIZERS = os.environ["TOKENIZER_DIR"]
random.seed(4)
# Made-up texts that mix scripts, marks, separators and odd white space.
ODD = ["".join(random.choice("aSd'sé Σİ\u0301\u20eb\x1c\x85\u00a0\u3000\n\t1.ж中😀 ") for _ in range(50)) for _ in range(300)]
TEXTS = [*ODD, "", None, "<|endoftext|>", "\0", "a \0 b", "word " * 30_000, "x" * 5_000, "same", "same"]


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    rows = [(i // 2 if i > 3 else None, t, "clash") for i, t in enumerate(TEXTS)]
    path = str(tmp_path_factory.mktemp("texts") / "t")
    spark.createDataFrame(rows, "doc_id long, text string, tokens string").repartition(5).write.parquet(path)
    return spark.read.parquet(path)


@pytest.mark.parametrize("ids", [
    [], [0], [2**32 - 1] * 7, range(70_000), [0] * 500, [1, 2**31, 5] * 9_000,
    np.random.default_rng(0).integers(0, 2**32, 40_000), np.random.default_rng(1).geometric(0.001, 40_000)])
def test_packed_ids_come_back(ids):
    ids = np.array(ids, np.uint32)
    words, escapes, word_offsets, escape_offsets = token_files.pack(ids)
    assert (token_files.unpack(len(ids), words, escapes, word_offsets) == ids).all()
    # A block can be decoded without the others.
    if len(ids) > 2 * token_files.BLOCK:
        block = slice(word_offsets[1], word_offsets[2] if len(word_offsets) > 2 else None)
        alone = token_files.unpack(token_files.BLOCK, words[block], escapes[escape_offsets[1]:][:np.sum(
            escape_offsets[2] - escape_offsets[1]) if len(escape_offsets) > 2 else None], np.zeros(1, np.int64))
        assert (alone == ids[token_files.BLOCK:2 * token_files.BLOCK]).all()


def test_files_hold_the_library_s_ids_in_order(spark, docs):
    vocabulary = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(vocabulary)
    tokenizer.encode_special_tokens = True
    got = token_files.read_token_files(spark, token_files.write_token_files(docs, vocabulary)).orderBy("start").collect()
    wanted = sorted((r.doc_id is not None, r.doc_id or 0, np.array(
        [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1], "<u4").tobytes()) for r in docs.collect())
    assert sorted((r.doc_id is not None, r.doc_id or 0, bytes(r.tokens)) for r in got) == wanted
    assert [r.doc_id or -1 for r in got] == sorted(r.doc_id or -1 for r in got)
    assert [r.start for r in got] == [0, *np.cumsum([r.n_tokens for r in got])[:-1].tolist()]


def test_empty_table_makes_empty_files(spark, docs):
    path = token_files.write_token_files(docs.limit(0), os.path.join(TOKENIZERS, "word_bpe_49k.json"))
    assert token_files.read_token_files(spark, path).count() == 0


def test_byte_tokens_equal_the_library_s_and_decode(spark, docs):
    ranks = byte_bpe.read_ranks(spark, os.path.join(TOKENIZERS, "byte_bpe_multi_50k.tiktoken"))
    encoding = tiktoken.Encoding("test", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = sorted((str(r.doc_id), bytes(r.tokens), r.decoded_sha256) for r in byte_bpe.round_trip(docs, ranks).collect())
    assert got == sorted((str(r.doc_id), np.array(encoding.encode_ordinary(r.text or ""), "<u4").tobytes(), hashlib.sha256(
        (r.text or "").encode()).hexdigest()) for r in docs.collect())
    assert byte_bpe.round_trip(docs.limit(0), ranks).count() == 0
