"""Byte-level BPE encoding and decoding.

A text is cut into pieces by the vocabulary's split pattern, and each piece is
merged on its own. A segment tree over the byte positions of a piece stores
the smallest rank of any live neighbouring pair, so the next merge, the
leftmost pair of minimum rank, is found by descending from the root; a merge
changes the pairs of three positions, which are updated along their paths to
the root. A piece of n bytes therefore takes O(n log n) steps however long it
is. Pieces of similar length are merged side by side as the rows of one array.

Texts repeat most of their pieces, so the ids of pieces seen lately are kept in
each worker, up to a fixed number. When there are too many, those not used since
the last time are dropped, so that rare pieces don't push out common ones.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import ship_package
from quarry.sources.tables import read_table

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"

# Unicode white space, spelled out because libraries differ on the separators U+001C to U+001F.
SPACE = r"\t-\r \x85\xa0  -     　"

# The split pattern that belongs to the rank files.
SPLIT = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)

KEPT_PIECES = 250_000
BLOCK_CHARS = 1_000_000
CELLS = 1 << 18
NO_PAIR = np.int32(np.iinfo(np.int32).max)


class Codec:
    """Encoder and decoder of one rank file, given as its bytes."""

    def __init__(self, rank_file: bytes):
        self.ranks = {base64.b64decode(t): int(r) for t, r in (line.split() for line in rank_file.splitlines() if line)}
        pieces = dict(zip(self.ranks.values(), self.ranks))
        self.bytes_ids = np.array([self.ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        self.base = max(pieces) + 1
        tokens = [pieces.get(i, b"") for i in range(self.base)]
        self.piece_bytes = np.frombuffer(b"".join(tokens), dtype=np.uint8)
        self.piece_sizes = np.fromiter(map(len, tokens), np.int64, self.base)
        self.piece_starts = np.cumsum(self.piece_sizes) - self.piece_sizes
        get = self.ranks.get
        pairs = {}
        for token, rank in self.ranks.items():
            for cut in range(1, len(token)):
                a, b = get(token[:cut]), get(token[cut:])
                if a is not None and b is not None:
                    pairs[a * self.base + b] = rank
        keys = np.array(sorted(pairs), dtype=np.int64)
        self.pair_keys = np.append(keys, np.iinfo(np.int64).max)
        self.pair_ranks = np.array([pairs[k] for k in keys.tolist()] + [NO_PAIR], dtype=np.int32)
        self.packed = [np.int32(i).tobytes() for i in range(self.base)]
        self.known: dict[str, bytes] = {}
        self.older_known: dict[str, bytes] = {}

    def _pair_rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each neighbouring pair; ``NO_PAIR`` where it doesn't merge or ``right`` is -1."""
        key = left.astype(np.int64) * self.base + right
        at = np.searchsorted(self.pair_keys, key)
        return np.where((self.pair_keys[at] == key) & (right >= 0), self.pair_ranks[at], NO_PAIR)

    def _merge_block(self, pieces: Sequence[bytes], width: int) -> list[bytes]:
        """Packed 32-bit ids of pieces of at most ``width`` bytes, a power of two."""
        n = len(pieces)
        rows = np.arange(n)
        sizes = np.fromiter(map(len, pieces), np.int64, n)
        filled = np.arange(width) < sizes[:, None]
        ids = np.full((n, width + 1), -1, dtype=np.int32)
        ids[:, :width][filled] = self.bytes_ids[np.frombuffer(b"".join(pieces), dtype=np.uint8)]
        after = np.tile(np.arange(1, width + 2), (n, 1))
        after[:, width] = width
        before = np.tile(np.arange(-1, width), (n, 1))
        tree = np.full((n, 2 * width), NO_PAIR, dtype=np.int32)
        tree[:, width:] = self._pair_rank(ids[:, :-1], ids[:, 1:])
        level = width
        while level > 1:
            half = level // 2
            tree[:, half:level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
            level = half

        def update(row: np.ndarray, position: np.ndarray, rank: np.ndarray) -> None:
            node = position + width
            tree[row, node] = rank
            while width > 1 and node[0] > 1:
                node = node >> 1
                tree[row, node] = np.minimum(tree[row, 2 * node], tree[row, 2 * node + 1])

        live = rows[tree[:, 1] < NO_PAIR]
        while len(live):
            best = tree[live, 1]
            node = np.ones(len(live), dtype=np.int64)
            while node[0] < width:
                node = 2 * node
                node += tree[live, node] != best
            at = node - width
            gone = after[live, at]
            follow = after[live, gone]
            ids[live, at] = best
            ids[live, gone] = -1
            after[live, at] = follow
            before[live, np.minimum(follow, width)] = at
            update(live, gone, np.full(len(live), NO_PAIR))
            update(live, at, self._pair_rank(best, ids[live, follow]))
            back = before[live, at]
            has = back >= 0
            if has.any():
                row, left = live[has], back[has]
                update(row, left, self._pair_rank(ids[row, left], best[has]))
            live = live[tree[live, 1] < NO_PAIR]
        kept = ids[:, :width] >= 0
        flat, ends = ids[:, :width][kept].tobytes(), np.cumsum(4 * kept.sum(axis=1)).tolist()
        return [flat[i:j] for i, j in zip([0, *ends], ends)]

    def merge(self, pieces: Sequence[bytes]) -> list[bytes]:
        """Packed 32-bit ids of each nonempty piece."""
        found = [b""] * len(pieces)
        by_width: dict[int, list[int]] = {}
        for i, piece in enumerate(pieces):
            whole = self.ranks.get(piece)
            if whole is not None:
                found[i] = self.packed[whole]
            else:
                by_width.setdefault(1 << (len(piece) - 1).bit_length(), []).append(i)
        for width, members in by_width.items():
            step = max(1, CELLS // width)
            for start in range(0, len(members), step):
                block = members[start : start + step]
                for i, ids in zip(block, self._merge_block([pieces[i] for i in block], width)):
                    found[i] = ids
        return found

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Token ids of whole texts."""
        return [np.frombuffer(packed, dtype=np.int32) for packed in self._encode_block(texts)]

    def _encode_block(self, texts: Sequence[str]) -> list[bytes]:
        cut = list(map(SPLIT.findall, texts))
        self._learn(set(chain.from_iterable(cut)))
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in cut]

    def _learn(self, needed: set[str]) -> None:
        """Remember the ids of the pieces ``needed``."""
        if len(self.known) > KEPT_PIECES:
            self.known, self.older_known = {}, self.known
        missing = needed.difference(self.known)
        again = missing.intersection(self.older_known)
        self.known.update(zip(again, map(self.older_known.__getitem__, again)))
        new = list(missing.difference(again))
        self.known.update(zip(new, self.merge([p.encode() for p in new])))

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that ``ids`` stand for, joined in order."""
        sizes = self.piece_sizes[ids]
        ends = np.cumsum(sizes)
        shift = self.piece_starts[ids] - (ends - sizes)
        return self.piece_bytes[np.arange(sizes.sum()) + np.repeat(shift, sizes)].tobytes()


def blocks(texts: Iterable[str | None], chars: int = BLOCK_CHARS) -> Iterator[list[str]]:
    """``texts`` in order, as lists of about ``chars`` characters of whole texts; null counts as empty."""
    block, size = [], 0
    for text in texts:
        block.append(text or "")
        size += len(block[-1])
        if size >= chars:
            yield block
            block, size = [], 0
    if block:
        yield block


@lru_cache(maxsize=2)
def _codec(rank_file: bytes) -> Codec:
    return Codec(rank_file)


def read_ranks(spark: SparkSession, folder: str | None = None, name: str = VOCABULARY_FILE):
    """Broadcast handle of a rank file (under 1 MB) from ``folder``, by default that of TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return spark.sparkContext.broadcast(f.read())


def encode(docs: DataFrame, ranks, text: str = "text", tokens: str = "tokens", decoded: str = "decoded") -> DataFrame:
    """``docs`` with ``tokens``, the ids of each whole text, and ``decoded``, the bytes that those ids stand for.

    A null text counts as empty and has no ids. Columns of these names are replaced.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf("tokens array<int>, decoded binary")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = _codec(ranks.value)
        for block in chain.from_iterable(map(blocks, batches)):
            ids = codec.encode(block)
            yield pd.DataFrame({"tokens": pd.Series(ids, dtype=object), "decoded": pd.Series(map(codec.decode, ids), dtype=object)})

    coded = docs.withColumn("_coded", run(F.col(text)))
    return coded.withColumns({tokens: F.col("_coded.tokens"), decoded: F.col("_coded.decoded")}).drop("_coded")


def decode(docs: DataFrame, ranks, tokens: str = "tokens", decoded: str = "decoded") -> DataFrame:
    """``docs`` with ``decoded``, the bytes that the ids in ``tokens`` stand for; null where they are null."""
    ship_package(docs.sparkSession)

    @F.pandas_udf("binary")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = _codec(ranks.value)
        for ids in batches:
            yield pd.Series([None if x is None else codec.decode(x) for x in ids], dtype=object)

    return docs.withColumn(decoded, run(F.col(tokens)))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the bytes they decode to."""
    ranks = read_ranks(spark)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode(docs, ranks).select(
        "doc_id",
        F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
