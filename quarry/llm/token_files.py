"""Binary files of token ids in document order, in compressed and checksummed blocks.

A file is a row of blocks, each followed by one line feed. A block holds whole
documents, about a million ids, and can be read without any other. It begins
with these little-endian fields, followed by the documents' identifiers
(64 bits each), a byte per document that is 1 where the identifier is null, the
numbers of their ids (64 bits each) and the coded ids:

    4 bytes  ``QTOK``
    32 bits  CRC-32 of all later bytes of the block
    32 bits  size of the vocabulary
    32 bits  part: files are written in parts, which follow one another in this order
    64 bits  ids of the part before this block
    64 bits  documents, then ids, then bytes of the coded ids

Documents are range-partitioned and sorted by identifier, so the parts in order
hold them all in order. Spark's own file writer stores the blocks, so lost or
repeated tasks leave no partial or double files.
"""

from __future__ import annotations

import os
import struct
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.byte_bpe import blocks
from quarry.llm.range_coder import compress, expand
from quarry.llm.storage import stored
from quarry.session import new_run_dir, ship_package
from quarry.sources.tables import read_table

VOCABULARY_FILE = "word_bpe_49k.json"
END_ID = 1
BLOCK_IDS = 1 << 20
BLOCKS_PER_FILE = 16
KEPT_IDS = 3_000_000
TEXT_CHARS = 4_000_000  # encoded at once, so that more of the words are repeats
MAGIC = b"QTOK"
HEAD = struct.Struct("<4sIIIQQQQ")

# The kind of each UTF-8 byte of a word: 1 in common Latin letters, 2 in ASCII punctuation but the apostrophe, which may
# belong to a word, 0 in anything else. Of the first bytes of longer characters only 0xC3 isn't 0, so all others are noticed.
KINDS = np.zeros(256, np.uint8)
KINDS[[b for b in range(0x21, 0x7F) if not chr(b).isalnum() and chr(b) != "'"]] = 2
KINDS[[*range(0x41, 0x5B), *range(0x61, 0x7B), 0xC3, *range(0x80, 0xC0)]] = 1
KINDS[[0x97, 0xB7]] = 0  # the signs for times and divided by
LATIN_BYTES = np.flatnonzero(KINDS).astype(np.uint8).tobytes()
LOWER = np.arange(256, dtype=np.uint8)
LOWER[[*range(0x41, 0x5B), *range(0x80, 0x9F)]] += 0x20
LATIN_SAMPLES = ["Straße", "ÉLÈVE.", "(word)", "#*a--", "naïve,\"", "...", "þÿ&", "e.g.,x", "@À_Þ"]
# Byte-level vocabularies write a byte that isn't a visible Latin-1 character as one from U+0100 on, in order.
VISIBLE = np.arange(256, dtype="<u2")
HIDDEN = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
VISIBLE[HIDDEN] = range(0x100, 0x100 + len(HIDDEN))
VISIBLE[ord("\n")] = ord("\n")  # stands between pieces


class Block(NamedTuple):
    """One block without its coded ids, which are ``coded`` in the file's bytes."""

    vocabulary: int
    part: int
    first: int
    doc_ids: list[int | None]
    sizes: np.ndarray
    coded: memoryview


def pack_block(doc_ids: list[int | None], documents: list[bytes], vocabulary: int, part: int, first: int) -> bytes:
    """A block of ``documents``, each given as packed 32-bit ids."""
    ids = np.frombuffer(b"".join(documents), np.int32)
    coded = compress(ids, vocabulary)
    missing = np.array([d is None for d in doc_ids], np.uint8)
    known = np.array([d or 0 for d in doc_ids], "<i8")
    sizes = np.array([len(d) // 4 for d in documents], "<i8")
    body = known.tobytes() + missing.tobytes() + sizes.tobytes() + coded
    head = HEAD.pack(MAGIC, 0, vocabulary, part, first, len(doc_ids), len(ids), len(coded))[8:]
    return MAGIC + struct.pack("<I", zlib.crc32(body, zlib.crc32(head))) + head + body


def unpack_blocks(content: bytes) -> Iterator[Block]:
    """The blocks of one file's bytes; raises ValueError at one that is damaged or cut off."""
    view, at = memoryview(content), 0
    while at < len(view):
        if len(view) - at < HEAD.size or view[at : at + 4] != MAGIC:
            raise ValueError(f"no block of token ids at byte {at}")
        _, checksum, vocabulary, part, first, documents, ids, coded = HEAD.unpack_from(view, at)
        start = at + HEAD.size
        end = start + 17 * documents + coded
        if end > len(view) or zlib.crc32(view[at + 8 : end]) != checksum:
            raise ValueError(f"damaged block of token ids at byte {at}")
        known = np.frombuffer(view, "<i8", documents, start).tolist()
        missing = np.frombuffer(view, np.uint8, documents, start + 8 * documents).tolist()
        sizes = np.frombuffer(view, "<i8", documents, start + 9 * documents)
        yield Block(vocabulary, part, first, [None if m else k for k, m in zip(known, missing)], sizes,
                    view[start + 17 * documents : end])
        at = end + 1


def gather(ids: np.ndarray, sizes: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of the entries ``at``, one after another, and where each begins and the last one ends.

    ``ids`` holds those of all entries in order, ``sizes`` how many each has.
    """
    counts = sizes[at]
    stops = np.append(0, np.cumsum(counts))
    places = np.repeat((np.cumsum(sizes) - sizes)[at] - stops[:-1], counts)
    places += np.arange(stops[-1])
    return ids[places], stops


class WordEncoder:
    """Token ids by a tokenizer that never joins ids across white space.

    The distinct words of many texts are encoded once, and the texts then put
    together from their ids. Words of common Latin letters and punctuation skip
    the slow general preparation, if the tokenizer is found to lower-case and
    cut them: they are put together from their runs of letters or punctuation.
    The ids of runs and of all other words are kept for later texts, up to a
    fixed number per worker.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.model = self.tokenizer.model
        self.vocabulary = self.tokenizer.get_vocab_size()
        self.latin = True
        self._forget()
        whole = [array("i", e.ids).tobytes() for e in self._whole(LATIN_SAMPLES)]
        self.latin = self.encode(LATIN_SAMPLES) == whole
        self._forget()

    def _forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.ids, self.sizes = np.zeros(0, np.int32), np.zeros(0, np.int64)

    def _whole(self, words: list[str]) -> list:
        return self.tokenizer.encode_batch_fast(words, add_special_tokens=False)

    def _pieces(self, words: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Runs of Latin words in lower case and all other words whole, in order, and the number of each word's first piece.

        The last number is that of all pieces.
        """
        _, edges, content = words.buffers()
        edges = np.frombuffer(edges, np.int64, len(words) + 1)
        content = np.frombuffer(content or b"", np.uint8, edges[-1])
        kinds = KINDS[content] if self.latin else np.zeros(len(content), np.uint8)
        others = np.append(0, np.cumsum(kinds == 0))[edges]
        kinds[np.repeat(np.diff(others) > 0, np.diff(edges))] = 0
        content = np.where(kinds == 0, content, LOWER[content])
        cut = np.zeros(len(content) + 1, bool)
        cut[1:-1] = kinds[1:] != kinds[:-1]
        cut[edges] = True
        cuts = np.flatnonzero(cut)
        pieces = pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(content)])
        return pieces, np.searchsorted(cuts, edges)

    def _learn(self, pieces: list[bytes]) -> None:
        """Keep the ids of distinct new ``pieces``."""
        others = [p for p in pieces if not self.latin or p.translate(None, LATIN_BYTES)]
        runs = [p for p in pieces if not p.translate(None, LATIN_BYTES)] if self.latin else []
        visible = VISIBLE[np.frombuffer(b"\n".join(runs), np.uint8)].tobytes().decode("utf-16-le")
        tokens = list(map(self.model.tokenize, visible.split("\n"))) if runs else []
        words = [e.ids for e in self._whole([p.decode() for p in others])]
        ids = [*map(attrgetter("id"), chain.from_iterable(tokens)), *chain.from_iterable(words)]
        self.known.update(zip(runs + others, range(len(self.known), len(self.known) + len(pieces))))
        self.ids = np.append(self.ids, np.array(ids, np.int32))
        self.sizes = np.append(self.sizes, np.array([*map(len, tokens), *map(len, words)], np.int64))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed 32-bit ids of whole texts."""
        cut = pc.ascii_split_whitespace(pa.array(texts, pa.large_string()))
        words = cut.flatten().dictionary_encode()
        pieces, edges = self._pieces(words.dictionary)
        pieces = pieces.dictionary_encode()
        distinct = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.ids) + len(self.sizes) > KEPT_IDS:
            self._forget()
        self._learn([p for p in distinct if p not in self.known])
        numbers = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))
        ids, stops = gather(self.ids, self.sizes, numbers[pieces.indices.to_numpy()])
        ids, stops = gather(ids, np.diff(stops[edges]), words.indices.to_numpy())
        packed, ends = ids.tobytes(), (4 * stops[cut.offsets.to_numpy()]).tolist()
        return [packed[i:j] for i, j in zip(ends, ends[1:])]


@lru_cache(maxsize=2)
def _encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


def read_tokenizer(spark: SparkSession, folder: str | None = None, name: str = VOCABULARY_FILE):
    """Broadcast handle of a tokenizer file (a few MB) from ``folder``, by default that of TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def write_token_files(docs: DataFrame, tokenizer, path: str, end_id: int = END_ID) -> None:
    """Write the ids of every whole text, each followed by ``end_id``, as token files in the new folder ``path``.

    ``docs`` has a whole-number ``doc_id`` and a ``text``; other columns are
    ignored. Documents follow one another by ``doc_id``, null first, and
    repeated ids by a hash of their text. A null text counts as empty. No
    documents give files without blocks.
    """
    ship_package(docs.sparkSession)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, part, first = _encoder(tokenizer.value), TaskContext.get().partitionId(), 0
        end = np.int32(end_id).tobytes()
        doc_ids, documents, size = [], [], 0
        for batch in batches:
            names = (None if d is None else int(d) for d in batch["doc_id"])
            for texts in blocks(batch["text"], TEXT_CHARS):
                for ids in encoder.encode(texts):
                    doc_ids.append(next(names))
                    documents.append(ids + end)
                    size += len(ids) // 4 + 1
                    if size >= BLOCK_IDS:
                        yield pd.DataFrame({"block": [pack_block(doc_ids, documents, encoder.vocabulary, part, first)]})
                        first += size
                        doc_ids, documents, size = [], [], 0
        if doc_ids:
            yield pd.DataFrame({"block": [pack_block(doc_ids, documents, encoder.vocabulary, part, first)]})

    order = [F.col("doc_id"), F.xxhash64("text")]
    # Identifiers travel as text, because pandas turns a column of whole numbers with nulls into floats.
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(*order).sortWithinPartitions(*order)
    packed = ordered.select(F.col("doc_id").cast("string"), "text").mapInPandas(write, "block binary")
    packed.select(F.col("block").cast("string")).write.option("maxRecordsPerFile", BLOCKS_PER_FILE).text(path, lineSep="\n")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document in the token files of ``path``.

    Returns ``doc_id``, ``start`` (ids of all documents before it) and ``ids``,
    its ids with the end id as little-endian 32-bit integers.
    """
    ship_package(spark)
    files = spark.read.format("binaryFile").load(path).select("content")

    def ends(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(b.part, b.first + int(b.sizes.sum())) for content in batch["content"] for b in unpack_blocks(content)]
            yield pd.DataFrame(found, columns=["part", "end"])

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                for b in unpack_blocks(content):
                    stops = np.cumsum(b.sizes)
                    ids = expand(b.coded, int(stops[-1]), b.vocabulary).astype("<i4").tobytes()
                    starts = stops - b.sizes
                    yield pd.DataFrame({
                        "part": b.part, "doc_id": pd.array(b.doc_ids, "Int64"), "start": b.first + starts,
                        "ids": [ids[4 * i : 4 * j] for i, j in zip(starts.tolist(), stops.tolist())],
                    })

    parts = files.mapInPandas(ends, "part long, end long").groupBy("part").agg(F.max("end").alias("size"))
    # One row for each written part, so a single task adds them up and all tasks can hold the result.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = stored(parts.select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before")), "token_parts")
    documents = files.mapInPandas(read, "part long, doc_id long, start long, ids binary")
    return documents.join(F.broadcast(parts), "part").select("doc_id", (F.col("start") + F.col("before")).alias("start"), "ids")


def document_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ids of all documents to token files and list every document as the files hold it."""
    path = new_run_dir(spark, "llm/token_files")
    write_token_files(read_table(spark, data_dir, "documents"), read_tokenizer(spark), path)
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
