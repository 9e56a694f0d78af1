"""SentencePiece encoding and decoding with a given vocabulary.

An Aho-Corasick automaton over the pieces reads a text once.  At each position its output links
name every piece that ends there.  In a vocabulary learnt by merging pairs (BPE) the scores are merge
ranks, and the piece kept is the one that merging by rank leaves beside the piece before it: exactly one
does, and neighbours that stay apart alone also stay apart in the whole text.  In other vocabularies each
piece relaxes the best score of the position from the one where it starts.  Walking back from the end
gives the pieces.  Characters that are no piece by themselves are written as byte pieces, so decoding
gives back the very bytes.

A text is read in parts that no piece can straddle, words and runs of signs as a rule, and each worker
keeps the pieces of many parts it has met, from one task to the next.  NULL and empty texts have no pieces.
Repeated rows are encoded alike, and an empty table gives an empty one.
"""

from __future__ import annotations

import hashlib
import re
from array import array
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property
from heapq import merge
from itertools import pairwise
from math import inf
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.llm.common import Remembered

BLANK = "▁"  # how pieces write a space
REAL_BLANK = "\ud800"  # stands for that character where a text itself has it
PAIRS = 1_000_000  # neighbours of which a worker knows whether they merge
FALLBACK_COST = 10.0

_KNOWN: dict[str, Remembered] = {}


@dataclass
class Vocabulary:
    """``scored``: (piece, id, score); ``byte_ids``: the ids of the 256 byte pieces; ``merges``: scores are merge ranks."""

    scored: list[tuple[str, int, float]]
    byte_ids: list[int]
    name: str = ""
    merges: bool = False

    @classmethod
    def load(cls, model_file: str) -> Vocabulary:
        """The vocabulary of a SentencePiece model that has byte pieces."""
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2 as layout

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        bytes_ = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        scored = [(model.id_to_piece(i), i, model.get_score(i)) for i in plain]
        spec = layout.ModelProto.FromString(model.serialized_model_proto()).trainer_spec
        merges = spec.model_type == layout.TrainerSpec.BPE
        return cls(scored, bytes_, hashlib.sha256(repr((scored, bytes_, merges)).encode()).hexdigest(), merges)

    def __getstate__(self):
        return {"scored": self.scored, "byte_ids": self.byte_ids, "name": self.name, "merges": self.merges}

    @cached_property
    def known(self) -> Remembered:
        """The pieces of parts met before, shared by all copies of a named vocabulary in one process."""
        return _KNOWN.setdefault(self.name, Remembered()) if self.name else Remembered()

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for piece, i, score in self.scored:
            found.add_word(piece, (len(piece), i, score))
        found.make_automaton()
        return found

    @cached_property
    def parts(self) -> re.Pattern:
        """Splits before each run of blanks, and between letters (or digits) and signs, where no piece has both.

        A word then is one part, whatever signs stand around it, so it is met again more often.
        """
        bare = [piece.lstrip(BLANK) for piece, _, _ in self.scored]
        if any(BLANK in piece for piece in bare):
            return re.compile(".+", re.S)
        beside = {a if a.isalnum() else b for piece in bare for a, b in pairwise(piece) if a.isalnum() != b.isalnum()}
        joint = re.escape("".join(sorted(beside)))  # letters that some piece has beside a sign: no split around them
        apart = f"(?![{joint}])" if joint else ""
        return re.compile(f"{BLANK}*(?:[^\\W_{joint}]++{apart}|(?:[^\\w{BLANK}]|_)++{apart}|[^{BLANK}]+)|{BLANK}+")

    @cached_property
    def single(self) -> frozenset[str]:
        """The characters that are pieces by themselves."""
        return frozenset(piece for piece, _, _ in self.scored if len(piece) == 1)

    @cached_property
    def worst(self) -> float:
        return min((score for _, _, score in self.scored), default=0.0) - FALLBACK_COST

    @cached_property
    def written(self) -> dict[int, bytes]:
        """The bytes that each id stands for."""
        plain = {i: piece.replace(BLANK, " ").encode() for piece, i, _ in self.scored}
        return plain | {i: bytes([b]) for b, i in enumerate(self.byte_ids)}

    @cached_property
    def ranks(self) -> dict[str, float]:
        return {piece: score for piece, _, score in self.scored}

    @cached_property
    def apart(self) -> dict[tuple[int, int], bool]:
        """Whether merging leaves two neighbours, given by their ids, as they are, for those met before."""
        return {}

    def stay_apart(self, left: str, right: str) -> bool:
        """True if merging the characters of both by rank, the leftmost of equals first, ends in these two."""
        symbols, rank, edge = [*left, *right], self.ranks.get, len(left)
        ranks = [rank(a + b, -inf) for a, b in pairwise(symbols)]
        while ranks and (first := max(ranks)) > -inf:
            i = ranks.index(first)
            start = sum(map(len, symbols[:i]))
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
            if start < edge < start + len(symbols[i]):
                return False
            del ranks[i]
            if i:
                ranks[i - 1] = rank(symbols[i - 1] + symbols[i], -inf)
            if i < len(ranks):
                ranks[i] = rank(symbols[i] + symbols[i + 1], -inf)
        return len(symbols) == 1 + bool(left)

    def left_by_merging(self, part: str, found: Iterable[tuple[int, tuple]]) -> list[tuple | None]:
        """For each position the piece before it once the text up to there is merged."""
        none = (0, None, 0.0)
        back: list[tuple | None] = [none] + [None] * len(part)
        apart = self.apart
        for end, piece in found:
            end += 1
            if back[end]:
                continue
            start = end - piece[0]
            before = back[start]
            pair = before[1], piece[1]
            stays = apart.get(pair)
            if stays is None:
                stays = self.stay_apart(part[start - before[0] : start], part[start:end])
                if len(apart) < PAIRS:
                    apart[pair] = stays
            if stays:
                back[end] = piece
        return back

    def best_scored(self, part: str, found: Iterable[tuple[int, tuple]]) -> list[tuple | None]:
        """For each position the last of the best-scoring pieces up to there."""
        score, back = [0.0] + [-inf] * len(part), [None] * (len(part) + 1)
        for end, piece in found:  # by their ends, so the score of a piece's start is final
            length, _, worth = piece
            end += 1
            worth += score[end - length]
            if worth > score[end]:
                score[end], back[end] = worth, piece
        return back

    def best(self, part: str) -> list[int]:
        """The ids of one part, by a single pass of the automaton."""
        found = self.automaton.iter(part)
        if not self.single.issuperset(part):
            spelled = ((i, (1, ~ord(char), self.worst)) for i, char in enumerate(part) if char not in self.single)
            found = merge(found, spelled, key=itemgetter(0))
        back = self.left_by_merging(part, found) if self.merges else self.best_scored(part, found)
        ids, at = [], len(part)
        while at:
            length, piece, _ = back[at]
            at -= length
            if piece < 0:  # a character that is no piece
                char = {REAL_BLANK: BLANK, BLANK: " "}.get(part[at], part[at])
                ids += [self.byte_ids[b] for b in reversed(char.encode("utf-8", "surrogateescape"))]
            else:
                ids.append(piece)
        return ids[::-1]

    def encode(self, text: bytes) -> np.ndarray:
        """The ids of a text; a blank is put before it, as the pieces of first words expect."""
        if not text:
            return np.zeros(0, np.int32)
        chars = text.decode("utf-8", "surrogateescape").replace(BLANK, REAL_BLANK).replace(" ", BLANK)
        parts, known = self.parts.findall(BLANK + chars), self.known
        new = known.lacking(parts)
        for part in new:
            known[part] = array("i", self.best(part)).tobytes()
        ids = np.frombuffer(b"".join(map(known.__getitem__, parts)), np.int32)
        known.settle(new, sum(len(known[part]) for part in new))
        return ids

    def decode(self, ids) -> bytes:
        """The text of a sequence of ids."""
        return b"".join(map(self.written.__getitem__, ids))[1:]


def encoded(text: Column, vocabulary: Vocabulary) -> Column:
    """For each text, given as bytes: ``pieces`` (ids) and ``round_trips`` (decoding them gives the text back)."""

    @F.arrow_udf("struct<pieces:array<int>,round_trips:boolean>")
    def pieces(texts: pa.Array) -> pa.Array:
        ids, same = [], []
        for text in texts:
            text = text.as_py() or b""
            ids.append(vocabulary.encode(text))
            same.append(vocabulary.decode(ids[-1].tolist()) == text)
        offsets = np.concatenate([[0], np.cumsum([len(i) for i in ids])]).astype(np.int32)
        flat = np.concatenate(ids) if ids else np.zeros(0, np.int32)
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(offsets, flat), pa.array(same, pa.bool_())], ["pieces", "round_trips"])

    return pieces.asNondeterministic()(text)


def decoded(pieces: Column, vocabulary: Vocabulary) -> Column:
    """The texts that arrays of ids stand for; NULL gives NULL."""

    @F.arrow_udf("binary")
    def texts(arrays: pa.Array) -> pa.Array:
        return pa.array([None if ids is None else vocabulary.decode(ids) for ids in arrays.to_pylist()], pa.binary())

    return texts.asNondeterministic()(pieces).cast("string")
