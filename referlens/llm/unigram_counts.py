"""Counting the tokens a unigram tokenizer makes of a text, without making them.

An Aho-Corasick automaton lists every vocabulary piece that ends at a place;
dynamic programming keeps, for each place, only the best score and how many
tokens lead to it. Ties go as in the tokenizer: the piece that starts first
wins. Characters that are no piece cost ten less than the worst piece and
become one token per UTF-8 byte, or one per run where the vocabulary has no
byte pieces.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from hashlib import sha256

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = "\u2581"
UNKNOWN_PENALTY = 10.0
#: Counts of distinct words that a worker remembers.
REMEMBERED_WORDS = 1_000_000
REMEMBERED_LENGTH = 64


@dataclass(frozen=True)
class Vocabulary:
    """Pieces with their scores; ``byte_pieces`` tells whether unknown characters fall back to bytes."""

    pieces: tuple[tuple[str, float], ...]
    byte_pieces: bool

    @classmethod
    def from_file(cls, path: str) -> Vocabulary:
        """Reads the ordinary pieces of a sentencepiece model file."""
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        special = [model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i) for i in ids]
        return cls(tuple((model.id_to_piece(i), model.get_score(i)) for i in ids if not special[i]),
                   any(model.is_byte(i) for i in ids))

    def digest(self) -> str:
        return sha256(repr((self.pieces, self.byte_pieces)).encode()).hexdigest()


class TokenCounter:
    def __init__(self, vocabulary: Vocabulary):
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary.pieces:
            self.automaton.add_word(piece, (len(piece), score))
        if vocabulary.pieces:
            self.automaton.make_automaton()
        self.single = {p for p, _ in vocabulary.pieces if len(p) == 1}
        self.unknown = min((s for _, s in vocabulary.pieces), default=0.0) - UNKNOWN_PENALTY
        self.byte_pieces = vocabulary.byte_pieces
        # Where no piece holds a space after something else, the best path has
        # a boundary before every space, and words can be counted one by one.
        self.by_word = SPACE in self.single and not any(re.search(f"[^{SPACE}]{SPACE}", p) for p, _ in vocabulary.pieces)
        self.known: dict[str, int] = {}

    def best_path(self, text: str) -> int:
        """Number of tokens on the best path through ``text``."""
        ending: list[list[tuple[int, float]]] = [[] for _ in range(len(text) + 1)]
        if len(self.automaton):
            for end, match in self.automaton.iter(text):
                ending[end + 1].append(match)
        score, tokens, unknown = [0.0], [0], [False]
        for end in range(1, len(text) + 1):
            best, count, fallback = None, 0, False
            for length, own in sorted(ending[end], reverse=True):
                total = score[end - length] + own
                if best is None or total > best:
                    best, count = total, tokens[end - length] + 1
            if text[end - 1] not in self.single:
                total = score[end - 1] + self.unknown
                if best is None or total > best:
                    best, fallback = total, True
                    more = len(text[end - 1].encode()) if self.byte_pieces else int(not unknown[end - 1])
                    count = tokens[end - 1] + more
            score.append(best)
            tokens.append(count)
            unknown.append(fallback)
        return tokens[-1]

    def count(self, text: str | None) -> int:
        """Tokens of a text; a space is put in front, and an empty or null text has none."""
        if not text:
            return 0
        marked = SPACE + text.replace(" ", SPACE)
        if not self.by_word:
            return self.best_path(marked)
        total, known = 0, self.known
        for word in re.findall(f"{SPACE}*[^{SPACE}]+|{SPACE}+", marked):
            count = known.get(word)
            if count is None:
                count = self.best_path(word)
                if len(word) <= REMEMBERED_LENGTH:
                    if len(known) >= REMEMBERED_WORDS:
                        known.clear()
                    known[word] = count
            total += count
        return total


_counters: dict[str, TokenCounter] = {}


def token_count(text: str | Column, vocabulary: Vocabulary) -> Column:
    """Token count of a text column. Workers build the automaton once and keep it."""
    digest = vocabulary.digest()

    def count(texts: pa.Array) -> pa.Array:
        if digest not in _counters:
            _counters[digest] = TokenCounter(vocabulary)
        return pa.array([_counters[digest].count(t) for t in texts.to_pylist()], pa.int64())

    return F.arrow_udf(count, "bigint")(text)


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every document, repeated rows included; other columns are ignored."""
    return docs.select("doc_id", token_count("text", vocabulary).alias("n_tokens"))
