"""Greedy longest-match token counts from an automaton that never builds the tokens.

The vocabulary is a trie over bytes.  When the next byte leaves the trie, a
failure link leads to the node from which matching goes on, and the number of
tokens settled by that move was computed beforehand.  Each byte is read once,
so a text takes linear time whatever the vocabulary.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import UnitMemo, text_udf

ROOT = 0


class LongestMatchCounter:
    """Counts the pieces of a text when the longest piece is taken at each position, from left to right.

    Every single byte counts as a piece, so any text can be matched.
    """

    def __init__(self, pieces: Iterable[bytes]):
        self.children: list[dict[int, int]] = [{}]
        ends = set()
        for piece in (*(bytes([b]) for b in range(256)), *pieces):
            node = ROOT
            for byte in piece:
                if byte not in self.children[node]:
                    self.children[node][byte] = len(self.children)
                    self.children.append({})
                node = self.children[node][byte]
            ends.add(node)
        ends.discard(ROOT)
        self.fail = [ROOT] * len(self.children)
        self.settled = [0] * len(self.children)
        queue = deque([ROOT])
        while queue:
            parent = queue.popleft()
            for byte, node in self.children[parent].items():
                queue.append(node)
                if node in ends:
                    self.settled[node] = 1
                    continue
                settled, back = self.settled[parent], self.fail[parent]
                while byte not in self.children[back]:
                    settled, back = settled + self.settled[back], self.fail[back]
                self.fail[node], self.settled[node] = self.children[back][byte], settled

    def count(self, text: bytes) -> int:
        """The number of pieces of ``text``."""
        children, fail, settled = self.children, self.fail, self.settled
        node = total = 0
        for byte in text:
            while (found := children[node].get(byte)) is None:
                total += settled[node]
                node = fail[node]
            node = found
        while node != ROOT:
            total += settled[node]
            node = fail[node]
        return total


def byte_level_pieces(tokenizer_json: str) -> list[bytes]:
    """The vocabulary of a byte-level BPE tokenizer as bytes, special tokens left out."""
    from tokenizers import Tokenizer, pre_tokenizers

    tokenizer = Tokenizer.from_str(tokenizer_json)
    # Printable bytes stand for themselves, the others for the code points from 256 on, in order.
    symbols = sorted(pre_tokenizers.ByteLevel.alphabet())
    own = [s for s in symbols if ord(s) < 256]
    others = iter(sorted(set(range(256)) - {ord(s) for s in own}))
    byte_of = {s: ord(s) for s in own} | {s: next(others) for s in symbols if ord(s) >= 256}
    return [bytes(byte_of[c] for c in piece) for piece in tokenizer.get_vocab(with_added_tokens=False)]


@lru_cache(maxsize=2)
def _counts(tokenizer_json: str) -> UnitMemo:
    counter = LongestMatchCounter(byte_level_pieces(tokenizer_json))
    return UnitMemo(lambda units: (counter.count(unit.encode()) for unit in units))


def with_token_counts(docs: DataFrame, tokenizer_json: str, text: str = "text", into: str = "counted") -> DataFrame:
    """Add ``into``: ``n_bytes`` and ``n_tokens`` of each text; both are 0 for null and empty texts.

    No piece of a byte-level vocabulary has a blank after another character,
    so matches never cross from one blank-led unit into the next, and the
    count of a unit is worked out once per worker.  A column already named
    ``into`` is replaced.
    """
    def make():
        counts = _counts(tokenizer_json)
        return lambda body: (len(body), sum(counts.values(body.decode("utf-8", "replace"))))

    return docs.withColumn(into, text_udf("n_bytes long, n_tokens long", make)(F.col(text)))
