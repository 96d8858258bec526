"""Piece-wise BPE (SentencePiece models) by a table of each prefix's last token.

BPE merges the best-scored pair again and again. Its result has two useful properties:

- every prefix of a text has exactly one last token, and what stands before that token is
  the encoding of the shorter prefix;
- a row of tokens is the encoding of its text exactly if every two neighbours are the
  encoding of theirs.

So one walk over a text fills the table: an automaton names all pieces that end at a
position, and the one that is compatible with the last token of the prefix before it is this
prefix's last token. The ids are then read off backwards. The walk takes time linear in the
text, whatever the order of the merges, so a text of any length without a space is no worse
than prose. No piece reaches over the start of a word, so words are walked one by one and the
frequent ones are remembered.

Texts never leave the task that reads them, so encoding needs no shuffle.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from cinecat.llm.common import python_stages, schema_with, text_batches

SPACE = "▁"
#: A worker forgets its remembered words once it holds so many; longer words aren't remembered.
REMEMBERED_WORDS, REMEMBERED_LENGTH = 400_000, 40
REMEMBERED_PAIRS = 2_000_000


def read_model(spark, path: str) -> bytes:
    """A model file's bytes, wherever Spark can read it."""
    return bytes(spark.read.format("binaryFile").load(path).select("content").head()[0])


class PieceEncoder(dict):
    """Maps words of normalized text to their ids, as little-endian 32-bit integers."""

    def __init__(self, model: bytes):
        super().__init__()
        self.library = library = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(library.vocab_size())
        self.byte_ids = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if not all(map(library.is_byte, self.byte_ids)):
            raise ValueError("the model needs a piece for every byte")
        if any(map(library.is_unused, ids)):
            raise ValueError("models with unused pieces are not supported")
        self.pieces = [library.id_to_piece(i) for i in ids]
        plain = [i for i in ids if not (library.is_byte(i) or library.is_control(i) or library.is_unknown(i))]
        self.scores = {self.pieces[i]: library.get_score(i) for i in plain}
        self.encoded = {i: np.array([i], "<u4").tobytes() for i in plain}
        # Characters that only occur inside longer pieces: tokens of their own until they merge.
        for char in sorted({c for p in self.scores for c in p} - set(self.scores)):
            self.encoded[len(self.pieces)] = self._as_bytes(char)
            self.pieces.append(char)
        self.automaton = ahocorasick.Automaton()
        for i in self.encoded:
            self.automaton.add_word(self.pieces[i], (i, len(self.pieces[i])))
        self.automaton.make_automaton()
        spans_words = any(re.search(f"[^{SPACE}]{SPACE}", p) for p in self.scores)
        self.words = re.compile("(?s:.+)" if spans_words else f"{SPACE}*[^{SPACE}]+|{SPACE}+").findall
        self.merges: dict[int, tuple | None] = {}
        self.pairs: dict[tuple[int, int], bool] = {}

    def encode(self, text: str) -> bytes:
        """The ids of a text, without begin and end ids."""
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        if len(self.pairs) > REMEMBERED_PAIRS:
            self.pairs.clear()
        return b"".join(map(self.__getitem__, self.words(self.library.normalize(text))))

    def __missing__(self, word: str) -> bytes:
        ids = self._walk(word)
        if len(word) <= REMEMBERED_LENGTH:
            self[word] = ids
        return ids

    def _as_bytes(self, char: str) -> bytes:
        return np.array([self.byte_ids[b] for b in char.encode()], "<u4").tobytes()

    def _walk(self, word: str) -> bytes:
        """Fill the table of last tokens, then read the ids backwards.

        A prefix without a last token ends in a character that no piece holds. -1 stands for
        it, and for the start of the word.
        """
        last, pairs = [-1] * (len(word) + 1), self.pairs
        for end, (token, length) in self.automaton.iter(word):
            end += 1
            if last[end] < 0:
                pair = last[end - length], token
                fits = pairs.get(pair)
                if fits is None:
                    fits = pairs[pair] = self._compatible(*pair)
                if fits:
                    last[end] = token
        out, end = [], len(word)
        while end:
            token = last[end]
            if token < 0:
                end -= 1
                out.append(self._as_bytes(word[end]))
            else:
                end -= len(self.pieces[token])
                out.append(self.encoded[token])
        return b"".join(reversed(out))

    def _merged(self, token: int) -> tuple | None:
        """How a token comes about: each merge's score, and the first and last part after it.

        None if merging its characters ends in other tokens.
        """
        if token not in self.merges:
            parts, steps = list(self.pieces[token]), []
            first, final = [parts[0]], [parts[-1]]
            while len(parts) > 1:
                score, at = max((self.scores.get(a + b, -np.inf), -i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
                if score == -np.inf:
                    break
                parts[-at:2 - at] = ["".join(parts[-at:2 - at])]
                steps.append(score)
                first.append(parts[0])
                final.append(parts[-1])
            self.merges[token] = (([*steps, -np.inf], first, final) if len(parts) == 1 else None)
        return self.merges[token]

    def _compatible(self, left: int, right: int) -> bool:
        """Whether two tokens stay apart when their joint text is encoded.

        Both come about merge by merge, the better score first. They stay apart if at no
        time the two parts that touch would merge before that.
        """
        after = self._merged(right)
        if left < 0 or after is None:
            return after is not None
        before = self._merged(left)
        if before is None:
            return False
        (scores, _, ends), (other_scores, starts, _) = before, after
        i = j = 0
        while True:
            score, other = scores[i], other_scores[j]
            across = self.scores.get(ends[i] + starts[j])
            if across is not None and across > score and across >= other:
                return False
            if score == other == -np.inf:
                return True
            if score >= other:
                i += 1
            else:
                j += 1


def round_trip(docs: DataFrame, model: bytes) -> DataFrame:
    """Encode every whole text with begin and end ids, and decode the ids again.

    Returns doc_id, n_tokens, tokens (little-endian 32-bit integers), ids_sha256 and
    decoded_sha256, the digests of the ids and of the decoded text. Ids and text equal those
    of the sentencepiece library. NULL and empty texts have the begin and end ids only;
    repeated rows each get a row; other columns are ignored; an empty table gives no rows.
    Long texts take time in proportion to their length.
    """
    python_stages(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(shared.value)
        begin, end = (np.array([i], "<u4").tobytes() for i in (encoder.library.bos_id(), encoder.library.eos_id()))
        for batch, texts in text_batches(batches):
            tokens = [begin + encoder.encode(text) + end for text in texts]
            decoded = (encoder.library.decode(np.frombuffer(t, "<u4").tolist()) for t in tokens)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(t) // 4 for t in tokens], pa.int64()), pa.array(tokens, pa.binary()),
                 pa.array([hashlib.sha256(t).hexdigest() for t in tokens]),
                 pa.array([hashlib.sha256(t.encode()).hexdigest() for t in decoded], pa.string())],
                ["doc_id", "n_tokens", "tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(encoded, schema_with(
        docs.select("doc_id"), n_tokens="long", tokens="binary", ids_sha256="string", decoded_sha256="string"))
