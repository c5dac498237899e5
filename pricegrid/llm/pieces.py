"""SentencePiece encoding of whole texts in linear time, and decoding.

A merge-type (BPE) tokenizer joins the best-scored neighbours again and again.  The result has a
useful property: the encoding of a text is valid exactly if every two neighbouring tokens are what
merging gives for just the two of them.  So each prefix of a text has one possible last token.
An Aho-Corasick automaton lists the vocabulary pieces that end at a position; the one compatible with
the last token of the prefix before it is stored, and the token ids are read off from the end.

Pieces never continue over a space or line end, so texts are encoded word by word and frequent words are
remembered.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from pricegrid.llm.words import map_rows
from pricegrid.sources.tables import read_table

SPACE = "▁"
MODEL = "piece_bpe_32k.model"
# Remembered words and token pairs in each Python worker; words longer than WORD_CHARS are not kept.
WORDS, PAIRS, WORD_CHARS = 1 << 20, 1 << 19, 40


class PieceCodec:
    """Encoder and decoder for a SentencePiece model of type BPE with byte fallback.

    The model must normalise nothing, put a space before the text, and give runs of spaces one score
    below all others, so that they merge last and from the left.
    """

    def __init__(self, model: bytes):
        library = SentencePieceProcessor(model_proto=model)
        size = library.get_piece_size()
        pieces = [library.id_to_piece(i) for i in range(size)]
        plain = [i for i in range(size) if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i))]
        self.ids = {pieces[i]: i for i in plain}
        self.scores = {pieces[i]: library.get_score(i) for i in plain}
        runs = [p for p in self.scores if len(p) > 1 and not p.strip(SPACE)]
        self.longest_run = max(map(len, runs), default=1)
        self.bytes = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.begin, self.end = library.bos_id(), library.eos_id()
        self.surface = [b""] * size
        for i in plain:
            self.surface[i] = pieces[i].replace(SPACE, " ").encode()
        for b, i in enumerate(self.bytes):
            self.surface[i] = bytes([b])
        self.opens = {i for i in plain if pieces[i].startswith(SPACE)}
        # No piece continues over a space, nor over a line end unless the vocabulary has one.
        line_end = "\n" * all("\n" not in p for p in pieces)
        self.words = re.compile(f"{SPACE}*[^{SPACE}{line_end}]+|{SPACE}+" + f"|{line_end}" * len(line_end))
        self.automaton = ahocorasick.Automaton()
        for piece in self.scores.keys() - set(runs):
            if len(piece) > 1:
                self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        self.halves = lru_cache(None)(lambda piece: self._merge(piece, 2))
        self.follows = lru_cache(PAIRS)(self._follows)
        self._known = lru_cache(WORDS)(self._encode_word)
        samples = [" " * n + "a  b\n" for n in range(3 * self.longest_run)]
        if any(SPACE in p.strip(SPACE) for p in pieces) or any(
            np.frombuffer(self.encode(s), "<u4").tolist() != library.encode(s, add_bos=True, add_eos=True) for s in samples
        ):
            raise ValueError("not a model of the kind that this codec reads")

    def _merge(self, text: str, least: int = 1) -> list[str]:
        """Join the best-scored neighbours, the leftmost first, until none can be joined or ``least`` are left."""
        parts = list(text)
        while len(parts) > least:
            joined = [(self.scores.get(a + b, -np.inf), -i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False))]
            best, at = max(joined)
            if best == -np.inf:
                break
            parts[-at : 2 - at] = [parts[-at] + parts[1 - at]]
        return parts

    def _follows(self, left: str, right: str) -> bool:
        """Whether merging the two pieces' text gives just these pieces.

        Their merges are undone from the last on.  The border between them holds if no merge across it
        would have come before the one undone.
        """
        if len(self.halves(right)) > 2:
            return False  # merging never gives this piece
        scores, undone, tie = self.scores, -np.inf, False
        while left:
            across = scores.get(left + right, -np.inf)
            if across > undone or (tie and across == undone):
                return False
            # Of equal pieces the left one was merged first.
            tie = len(right) > 1 and (len(left) == 1 or scores[right] <= scores[left])
            if tie:
                undone, right = scores[right], self.halves(right)[0]
            elif len(left) > 1:
                undone, left = scores[left], self.halves(left)[1]
            else:
                break
        return True

    def _tokens(self, word: str) -> list[str]:
        last: list[str | None] = [None] * (len(word) + 1)
        follows = self.follows
        for end, piece in self.automaton.iter(word):
            if last[end + 1] is None:
                start = end + 1 - len(piece)
                if follows(last[start] or word[start - 1 : start], piece):
                    last[end + 1] = piece
        tokens, at = [], len(word)
        while at:
            tokens.append(last[at] or word[at - 1])  # where no longer piece fits, the character itself
            at -= len(tokens[-1])
        return tokens[::-1]

    def _encode_word(self, word: str) -> bytes:
        """Packed ids of a word with the spaces before it."""
        spaces = len(word) - len(word.lstrip(SPACE))
        tokens = self._tokens(word[max(0, spaces - 1) :])
        if spaces > 1:
            spaces -= tokens[0] != SPACE
            tokens = tokens[tokens[0] == SPACE :]
            full, rest = divmod(spaces, self.longest_run)
            tokens = [SPACE * self.longest_run] * full + self._merge(SPACE * rest) + tokens
        ids = [i for t in tokens for i in ([self.ids[t]] if t in self.ids else [self.bytes[b] for b in t.encode()])]
        return np.array(ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of the text with begin and end ids, packed as little-endian unsigned 32-bit integers."""
        words = self.words.findall((SPACE + text).replace(" ", SPACE)) if text else []
        body = [self._known(w) if len(w) <= WORD_CHARS else self._encode_word(w) for w in words]
        return b"".join([self.begin.to_bytes(4, "little"), *body, self.end.to_bytes(4, "little")])

    def decode(self, ids: bytes) -> str:
        """The text of packed ids, without the space put before it."""
        numbers = np.frombuffer(ids, "<u4").tolist()
        text = b"".join(map(self.surface.__getitem__, numbers)).decode(errors="replace")
        first = next((i for i in numbers if self.surface[i]), None)
        return text[first in self.opens :]


@lru_cache(2)
def _codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def encode_texts(docs: DataFrame, model_file: str) -> DataFrame:
    """Encode and decode every row's whole text: ``doc_id``, ``ids`` (packed, see ``encode``), ``decoded``.

    A null text counts as empty.  The model file is read here and sent to the tasks.
    """
    with open(model_file, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def row(doc_id, text):
        codec = _codec(model.value)
        ids = codec.encode(text or "")
        return doc_id, ids, codec.decode(ids)

    return map_rows(docs.select("doc_id", "text"), row, "doc_id long, ids binary, decoded string")


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL)


def token_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: number of ids, and digests of the ids and of the decoded text."""
    encoded = encode_texts(read_table(spark, data_dir, "documents"), default_model())
    return encoded.select(
        "doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
