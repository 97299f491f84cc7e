"""Range coder round trips and token files against the tokenizer itself."""

from __future__ import annotations

import os
import tempfile
import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quarry.llm import token_files as files
from quarry.llm.range_coder import compress, expand


@settings(max_examples=40, deadline=None)
@given(st.integers(1, 60_000), st.integers(0, 3_000), st.integers(0, 10**6))
def test_coded_ids_expand_to_the_same_ids(vocabulary, n, seed):
    made = np.random.default_rng(seed)
    ids = np.minimum(made.zipf(1.3, n) - 1, vocabulary - 1) if seed % 2 else made.integers(0, vocabulary, n)
    assert expand(compress(ids, vocabulary), n, vocabulary).tolist() == ids.tolist()


def test_repeated_ids_take_little_room():
    ids = np.tile(np.random.default_rng(3).integers(0, 40_000, 5_000), 40)
    assert len(compress(ids, 49_408)) < len(ids) // 2


def test_many_rows_side_by_side():
    ids = np.random.default_rng(5).integers(0, 300, 1_200_000)
    assert (expand(compress(ids, 300), len(ids), 300) == ids).all()


def test_damage_is_noticed():
    packed = files.pack_block([5, None], [np.arange(9, dtype=np.int32).tobytes(), b""], 50, 3, 100) + b"\n"
    (block,) = files.unpack_blocks(packed)
    assert (block.part, block.first, block.doc_ids, block.sizes.tolist()) == (3, 100, [5, None], [9, 0])
    for place in (0, 9, 40, len(packed) - 2):
        broken = bytearray(packed)
        broken[place] ^= 1
        with pytest.raises(ValueError):
            list(files.unpack_blocks(bytes(broken)))
    with pytest.raises(ValueError):
        list(files.unpack_blocks(packed[:-9]))


def ids_by_tokenizer(rows):
    """Expected ``(doc_id, start, ids)`` in file order, each text encoded whole."""
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], files.VOCABULARY_FILE))
    whole.encode_special_tokens = True
    start, found = 0, []
    for doc_id, text in rows:
        ids = whole.encode(text or "", add_special_tokens=False).ids + [files.END_ID]
        found.append((doc_id, start, ids))
        start += len(ids)
    return found


def read_back(spark, docs):
    path = os.path.join(tempfile.mkdtemp(prefix="quarry-tokens-"), "files")
    files.write_token_files(docs, files.read_tokenizer(spark), path)
    rows = files.read_token_files(spark, path).orderBy("start").collect()
    return [(r.doc_id, r.start, np.frombuffer(r.ids, "<i4").tolist()) for r in rows]


def test_files_hold_all_documents_in_order(spark, monkeypatch):
    texts = [
        None, "", " ", "One two  three\nfour", "ΑΣ ΟΔΟΣ x y", "é ́a\x1cb\x85c", "<|endoftext|> is a word here", '"quoted"',
        "a" * 30_000, "long text " * 40_000, "tab\tand\r\nreturn", "it's 12345 o'clock",
    ]
    rows = [(7 * i - 3 if i != 4 else 2**60 + 1, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(d, t, "x", 1) for d, t in rows], "doc_id long, text string, part string, block int").repartition(5)
    assert read_back(spark, docs) == ids_by_tokenizer(sorted(rows))


def test_blocks_within_a_part_follow_one_another(spark):
    rows = [(i, f"word{i % 7} and " * 90_000) for i in range(9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    assert read_back(spark, docs) == ids_by_tokenizer(rows)


def test_null_and_repeated_ids_keep_their_rows(spark):
    docs = spark.createDataFrame([(None, "a"), (1, "b c"), (1, "b c"), (None, None), (0, "d")], "doc_id long, text string")
    found = read_back(spark, docs)
    assert [d for d, _, _ in found] == [None, None, 0, 1, 1]
    assert [s for _, s, _ in found] == [0, *np.cumsum([len(ids) for _, _, ids in found])[:-1]]


def test_no_documents_give_no_rows(spark):
    assert read_back(spark, spark.createDataFrame([], "doc_id long, text string")) == []


def test_long_runs_of_punctuation_take_time_in_proportion():
    """Made-up words: a run of marks that ends in a digit fits no word of letters, wherever it is cut."""
    encoder = files.WordEncoder(open(os.path.join(os.environ["TOKENIZER_DIR"], files.VOCABULARY_FILE), encoding="utf-8").read())
    words = ["-" * 60_000 + "5", "(word),", "ÉLÈVE!", "don't", "x2", "..."]
    began = time.process_time()
    found = encoder.encode([" ".join(words), "", "\n(WORD),"])
    assert time.process_time() - began < 5
    whole = [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in (" ".join(words), "", "(word),")]
    assert [np.frombuffer(ids, np.int32).tolist() for ids in found] == whole


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], files.VOCABULARY_FILE), encoding="utf-8") as f:
        return f.read()


def assert_encoded_as_whole_texts(encoder, texts):
    whole = [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert [np.frombuffer(ids, np.int32).tolist() for ids in encoder.encode(texts)] == whole


def test_latin_words_skip_the_general_preparation(definition, monkeypatch):
    encoder = files.WordEncoder(definition)
    general, prepare = [], encoder._whole
    monkeypatch.setattr(encoder, "_whole", lambda words: general.extend(words) or prepare(words))
    assert_encoded_as_whole_texts(encoder, ["e.g.,this and/or THAT", "(Élan)--vital Don't", "and/or 3×4 a÷b"])
    assert sorted(general) == ["3×4", "Don't", "a÷b"]


def test_words_of_any_characters_match_whole_texts(definition, monkeypatch):
    """Made-up texts of characters that are prepared in different ways, with little room for known words."""
    monkeypatch.setattr(files, "KEPT_IDS", 50)
    encoder = files.WordEncoder(definition)
    made = np.random.default_rng(11)
    signs = list("aBzÀÞßÿ×÷'.,-_~!s3²µªİKſΣςж中😀\u0301\u00a0\u0085\x1c\x00\x7f \n\t")
    for _ in range(60):
        assert_encoded_as_whole_texts(encoder, ["".join(made.choice(signs, n)) for n in made.integers(0, 40, 20)])
