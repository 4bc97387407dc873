"""SentencePiece encoding as the shortest path through a weighted transducer, and decoding.

The transducer is the composition of three: a normaliser, which writes blanks
as ``▁``; the pieces, a trie whose arcs read characters and write piece ids,
with arcs that spell out in bytes what no piece holds; and a model of which
piece may follow which.  Composed with a text it gives a lattice over the
positions of the text, and the encoding is its least-cost path, costs being
added along a path and the smallest taken (the tropical semiring).

In a unigram model the cost of a piece is its negative log probability and any
piece may follow.  A byte-pair model merges pairs by rank, which no sum of
piece costs can state; but its encoding is the one path on which every two
neighbours are left apart when the pair is encoded alone.  So its pieces cost
nothing, and a pair that would merge otherwise has infinite cost.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import UnitMemo, share_package, text_udf

BLANK = "▁"
START = -1
NEVER = float("inf")
#: Cost of spelling a character in bytes, above that of the rarest piece, in unigram models.
BYTES_PENALTY = 10.0
#: Distinct units whose ids a worker remembers; more make it faster and larger.
UNITS = 1_000_000


class PieceTransducer:
    """Encoder and decoder compiled from the bytes of a SentencePiece model with byte pieces."""

    def __init__(self, model: bytes, units: int = UNITS):
        from sentencepiece import sentencepiece_model_pb2 as schema

        proto = schema.ModelProto.FromString(model)
        spec, trainer = proto.normalizer_spec, proto.trainer_spec
        if spec.precompiled_charsmap or trainer.treat_whitespace_as_suffix or trainer.model_type not in (1, 2):
            raise ValueError("only unigram and BPE models without a character map and with leading blanks are supported")
        kinds = schema.ModelProto.SentencePiece
        self.prefix, self.collapse = spec.add_dummy_prefix, spec.remove_extra_whitespaces
        self.by_rank = trainer.model_type == 2
        self.scores = [p.score for p in proto.pieces]
        self.pieces = [p.piece for p in proto.pieces]
        self.byte_ids = [i for i, p in enumerate(proto.pieces) if p.type == kinds.BYTE]
        if len(self.byte_ids) != 256:
            raise ValueError("the model has no byte pieces")
        #: The trie: every prefix of a piece, with the piece's id or None.
        self.trie: dict[str, int | None] = {}
        for i, p in enumerate(proto.pieces):
            if p.type in (kinds.NORMAL, kinds.USER_DEFINED):
                for end in range(1, len(p.piece)):
                    self.trie.setdefault(p.piece[:end], None)
                self.trie[p.piece] = i
        known = [i for i in self.trie.values() if i is not None]
        self.spelling_cost = BYTES_PENALTY - min(self.scores[i] for i in known)
        #: Units can be encoded one by one unless some piece reaches from one into the next.
        self.crossing = any(BLANK in self.pieces[i].lstrip(BLANK) for i in known)
        self.apart: dict[tuple[int, int], bool] = {}
        self.history: dict[int, list[tuple[float, str, str]]] = {}
        self.memo = UnitMemo(lambda units: map(self._codes, units), blanks=" ", limit=units)
        self.units = units
        self.output = [p.replace(BLANK, " ").encode() for p in self.pieces]
        for i, p in enumerate(proto.pieces):
            if p.type == kinds.CONTROL:
                self.output[i] = b""
        for byte, i in enumerate(self.byte_ids):
            self.output[i] = bytes([byte])

    def normalise(self, text: str) -> str:
        """The text as the model reads it, with spaces still in place of ``▁``, which means the same."""
        text = text.replace(BLANK, " ")
        if self.collapse:
            text = re.sub(" +", " ", text.strip(" "))
        return " " + text if self.prefix and text else text

    def _merges(self, piece: int) -> list[tuple[float, str, str]]:
        """How byte-pair merging builds a piece from its characters: best score first, leftmost among equals.

        Each step has its rank (lower merges first) and the first and last
        part after it, starting with the single characters.  A piece that
        merging never builds ends in a step of rank infinity.
        """
        steps = self.history.get(piece)
        if steps is None:
            parts = list(self.pieces[piece])
            steps = self.history[piece] = [(0.0, parts[0], parts[-1])]
            while len(parts) > 1:
                rank, k = min((self.rank(parts[k] + parts[k + 1]), k) for k in range(len(parts) - 1))
                if rank < NEVER:
                    parts[k:k + 2] = [parts[k] + parts[k + 1]]
                steps.append((rank, parts[0], parts[-1]))
                if rank == NEVER:
                    break
        return steps

    def rank(self, text: str) -> float:
        """When two parts merge that make up ``text``."""
        piece = self.trie.get(text)
        return NEVER if piece is None else -self.scores[piece]

    def _stay_apart(self, before: int, piece: int) -> bool:
        """Replays how both pieces are built, to see whether a merge across their border would come first."""
        left, right = self._merges(before), self._merges(piece)
        if left[-1][0] == NEVER or right[-1][0] == NEVER:
            return False
        i = j = 0
        while True:
            across = self.rank(left[i][2] + right[j][1])
            next_left = left[i + 1][0] if i + 1 < len(left) else NEVER
            next_right = right[j + 1][0] if j + 1 < len(right) else NEVER
            if across < next_left and across <= next_right:
                return False
            if next_left == next_right == NEVER:
                return True
            if next_left <= next_right:
                i += 1
            else:
                j += 1

    def follows(self, before: int, piece: int) -> bool:
        """Whether the pair has finite cost in a byte-pair model."""
        if len(self.apart) > 2 * self.units:
            self.apart.clear()
        found = self.apart[before, piece] = self._stay_apart(before, piece)
        return found

    def _arcs(self, text: str, at: int) -> list[tuple[int, int]]:
        """End and piece of every arc that starts at a position, shortest first; ``START`` spells a character in bytes."""
        trie, found = self.trie, []
        for end in range(at + 1, len(text) + 1):
            piece = trie.get(text[at:end], START)
            if piece == START:
                break
            if piece is not None:
                found.append((end, piece))
        if not found or found[0][0] > at + 1:
            found.insert(0, (at + 1, START))
        return found

    def _least_cost_path(self, text: str) -> list[tuple[int, int]]:
        """Ends and pieces along the path with the smallest sum of costs."""
        best: list[tuple[float, int, int] | None] = [(0.0, START, 0)] + [None] * len(text)
        for at in range(len(text)):
            cost = best[at][0]
            for end, piece in self._arcs(text, at):
                total = cost + (self.spelling_cost if piece == START else -self.scores[piece])
                if best[end] is None or total < best[end][0]:
                    best[end] = (total, piece, at)
        path, at = [], len(text)
        while at:
            _, piece, start = best[at]
            path.append((at, piece))
            at = start
        return path[::-1]

    def _finite_path(self, text: str) -> list[tuple[int, int]]:
        """The one path of finite cost through a lattice whose pairs cost nothing or infinity.

        Longer pieces are tried first.  Whatever path of finite cost leads to a
        position is the encoding of the text up to there, so no position is
        reached twice and the search takes linear time.
        """
        apart, size = self.apart, len(text)
        path, choices, before = [], [self._arcs(text, 0)], START
        while not path or path[-1][0] < size:
            while choices[-1]:
                end, piece = choices[-1].pop()
                if before != START and piece != START:
                    known = apart.get((before, piece))
                    if not (self.follows(before, piece) if known is None else known):
                        continue
                path.append((end, piece))
                choices.append(self._arcs(text, end) if end < size else [])
                break
            else:
                choices.pop()
                path.pop()
            before = path[-1][1] if path else START
        return path

    def shortest_path(self, text: str) -> list[int]:
        """The ids along the shortest path of a normalised text that is not empty."""
        ids, at = [], 0
        for end, piece in self._finite_path(text) if self.by_rank else self._least_cost_path(text):
            ids += [piece] if piece != START else [self.byte_ids[b] for b in text[at:end].encode()]
            at = end
        return ids

    def _codes(self, text: str) -> bytes:
        return array("i", self.shortest_path(text.replace(" ", BLANK))).tobytes()

    def encode(self, text: str) -> np.ndarray:
        """The piece ids of a text; none for an empty text."""
        text = self.normalise(text)
        if not text:
            return np.zeros(0, np.int32)
        return np.frombuffer(self._codes(text) if self.crossing else b"".join(self.memo.values(text)), np.int32)

    def decode(self, ids) -> str:
        """The text of piece ids: pieces and bytes joined, without the blank put in front."""
        text = b"".join(map(self.output.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if self.prefix and text.startswith(" ") else text


@lru_cache(maxsize=2)
def transducer(model: bytes, units: int = UNITS) -> PieceTransducer:
    """The compiled transducer, kept by each Python worker."""
    return PieceTransducer(model, units)


def with_pieces(docs: DataFrame, model: bytes, text: str = "text", into: str = "pieces",
                units: int = UNITS) -> DataFrame:
    """Add ``into``: ``ids``, the piece ids of each text, and ``restored``, whether they decode to it.

    Null and empty texts have an empty array.  Only texts that hold ``▁``, or
    blanks that the model collapses, are not restored.  A column already named
    ``into`` is replaced.  A worker remembers the ids of up to ``units`` words.
    """
    def make():
        fst = transducer(model, units)

        def one(body: bytes) -> tuple[np.ndarray, bool]:
            source = body.decode("utf-8", "replace")
            ids = fst.encode(source)
            return ids, fst.decode(ids.tolist()) == source

        return one

    return docs.withColumn(into, text_udf("ids array<int>, restored boolean", make)(F.col(text)))


def with_decoded(docs: DataFrame, model: bytes, ids: str = "pieces.ids", into: str = "decoded") -> DataFrame:
    """Add ``into``, the text that piece ids stand for; null where they are null.

    Decoding gives back the encoded text, except that ``▁`` comes back as a
    blank and blanks a model collapses stay collapsed.
    """
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decode = transducer(model).decode
        for batch in batches:
            yield pa.array([decode(row.values.to_pylist()) if row.is_valid else None for row in batch], pa.string())

    share_package()
    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return docs.withColumn(into, F.arrow_udf(run, "string").asNondeterministic()(F.col(ids)))
