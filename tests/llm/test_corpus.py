"""Corpus operators against brute force, exact round trips and held-out labels.

All texts, pages and ids in this file are made up for the tests.
"""

import itertools
import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quarry.llm import (
    byte_bpe,
    components,
    decontaminate,
    licences,
    line_dedup,
    main_text,
    quality_rules,
    resharding,
    simhash,
    toxicity,
    url_rules,
)

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "river stone cloud amber field harbour lantern meadow orchard pebble quarry ridge summit timber valley window".split()


def prose(seed, n=120):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(WORDS) for _ in range(n))


def documents(spark, texts):
    """Rows with an extra column that shares a name used inside the operators."""
    rows = [(i, t, "en", f"site{i % 12}", None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).withColumn("word", F.lit("extra"))


ODD = [None, "", "   \n ", "one", "a  b\n\n c ", "x" * 3000, "trailing \t\x1c tab\u3000wide", "it's 12.5% ½ é 漢字 😀", "a  b\n\n c "]


@pytest.fixture(scope="module")
def ranks(spark):
    return byte_bpe.read_ranks(spark)


def test_byte_bpe_merges_common_pieces_once(ranks, monkeypatch):
    """Common pieces stay known while rare ones come and go; all ids are those of a new codec."""
    monkeypatch.setattr(byte_bpe, "KEPT_PIECES", 5)
    codec, merged = byte_bpe.Codec(ranks.value), []
    merge = codec.merge
    monkeypatch.setattr(codec, "merge", lambda pieces: merged.extend(pieces) or merge(pieces))
    for i in range(30):
        text = f"qzxqueonen, qzxqueonen.\n rare{i} x{i}y{i}z"
        fresh = byte_bpe.Codec(ranks.value) if i % 10 == 0 else codec
        assert codec.encode([text])[0].tolist() == fresh.encode([text])[0].tolist()
        assert codec.decode(codec.encode([text])[0]).decode() == text
    assert merged.count(b"qzxqueonen") == merged.count(b" qzxqueonen") == 1


def test_byte_bpe_equals_the_public_encoder_and_round_trips(spark, ranks):
    import tiktoken

    codec = byte_bpe.Codec(ranks.value)
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    public = tiktoken.Encoding("public", pat_str=pattern, mergeable_ranks=codec.ranks, special_tokens={})
    texts = [*ODD, prose(1), "ab" * 700 + "!" * 90]
    rows = byte_bpe.encode(documents(spark, texts), ranks).orderBy("doc_id").collect()
    for row, text in zip(rows, texts):
        assert row["tokens"] == public.encode_ordinary(text or "")
        assert bytes(row["decoded"]) == (text or "").encode()
    again = byte_bpe.decode(byte_bpe.encode(documents(spark, texts), ranks).drop("decoded"), ranks)
    assert [bytes(r["decoded"]) for r in again.orderBy("doc_id").collect()] == [(t or "").encode() for t in texts]


def test_covering_masks_meet_every_pair_within_two_bits():
    masks = simhash.covering_masks()
    for i, j in itertools.product(range(64), repeat=2):
        assert any(not m >> i & 1 and not m >> j & 1 for m in masks)


def test_near_links_connect_exactly_the_pairs_within_two_bits(spark):
    rng = random.Random(3)
    values = {rng.getrandbits(63) for _ in range(40)}
    for v in list(values)[:15]:
        values |= {v ^ 1 << rng.randrange(63) ^ 1 << rng.randrange(63) for _ in range(6)}
    values = sorted(values)
    roots = {r["node"]: r["root"] for r in components.components(
        simhash.near_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"))).collect()}
    expected = {v: v for v in values}
    for _ in values:
        for a, b in itertools.combinations(values, 2):
            if (a ^ b).bit_count() <= 2:
                expected[a] = expected[b] = min(expected[a], expected[b])
    assert {v: roots.get(v, v) for v in values} == expected


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (101, 100), (5, 5)], "a long, b long")
    roots = dict(components.components(links).collect())
    assert roots == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}


def test_one_document_of_each_near_duplicate_class_stays(spark):
    docs = documents(spark, [*ODD, prose(1), prose(1), prose(2)])
    kept = simhash.keep_first_of_class(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 3, 4, 5, 6, 7, 9, 11]
    assert simhash.keep_first_of_class(docs.limit(0)).count() == 0


def test_spread_lines_stay_where_they_occur_first(spark):
    common = "Subscribe to our letter"
    texts = [f"own line {i}\n{common}\nend {i}" for i in range(24)] + [None, "", common]
    docs = documents(spark, texts)
    rows = {r["doc_id"]: r for r in line_dedup.without_spread_lines(docs).collect()}
    assert rows[0]["text"] == texts[0] and rows[24]["text"] is None and rows[25]["text"] == "" and rows[26]["text"] == ""
    assert all(rows[i]["text"] == f"own line {i}\nend {i}" and rows[i]["n_chars"] == len(rows[i]["text"]) for i in range(1, 24))
    few = docs.where("doc_id < 9")
    assert {r["text"] for r in line_dedup.without_spread_lines(few).collect()} == set(texts[:9])
    assert line_dedup.without_spread_lines(docs.limit(0)).count() == 0


def test_long_passages_on_few_sites_stay_once(spark):
    passages = {k: prose(k, 51) for k in range(2, 10)}
    texts = [f"start {k} {i}\n{passage}\nend {i}" for k, passage in passages.items() for i in range(k)]
    short, copy = prose(10, 50), f"title\n{prose(11, 60)}"
    docs = documents(spark, [*texts, f"a\n{short}", f"b\n{short}", copy, copy])
    found = [r["text"] for r in line_dedup.without_spread_lines(docs).orderBy("doc_id").collect()]
    assert found[:len(texts)] == [t if t.split("\n")[0].endswith(" 0") else "\n".join(t.split("\n")[::2]) for t in texts]
    assert found[len(texts):] == [f"a\n{short}", f"b\n{short}", copy, copy]


def test_overlaps_equal_a_window_search(spark):
    item = prose(7, 25)
    inner = " ".join(item.split()[5:17])
    texts = [*ODD, prose(1), f"{prose(2)} {inner.upper()} {prose(3)}", "only two", " ".join(item.split()[:9])]
    items = spark.createDataFrame([(1, item), (2, "Only, two"), (3, None), (4, ""), (5, item)], "item_id long, text string")
    rows = {r["doc_id"]: r for r in decontaminate.overlaps(documents(spark, texts), items).collect()}
    assert {i: (r["n_hit"], sorted(r["item_ids"])) for i, r in rows.items() if r["n_hit"]} == {10: (12, [1, 5]), 11: (2, [2])}
    assert sorted(r["doc_id"] for r in decontaminate.without_passages(documents(spark, texts), items).collect()) == [
        *range(10), 12]
    assert decontaminate.without_passages(documents(spark, texts), items.limit(0)).count() == len(texts)


def test_quality_counts_and_proven_cutoffs(spark):
    junk = " ".join(w + "%%%" for w in prose(5).split())
    texts = [*ODD, *[prose(i) for i in range(1000)], *[junk] * 3, "same words here " * 40]
    docs = documents(spark, texts)
    labels = docs.select("doc_id", F.when(F.col("text").contains("%%%"), 0).otherwise(1).alias("quality"))
    rows = quality_rules.judge(docs, labels).orderBy("doc_id").collect()
    assert all(r["kept"] for r in rows[len(ODD):len(ODD) + 1000])
    assert not any(r["kept"] for r in rows[-4:]) and [r["base_failed"] for r in rows[-4:]] == [False] * 3 + [True]
    assert rows[-1]["n_repeat_words"] == rows[-1]["n_words"] == 120
    unlabelled = quality_rules.judge(docs, labels.limit(0)).where("kept").count()
    assert unlabelled == 1003


def test_curated_prefixes_win_over_mined_rules(spark):
    urls = [None, "no scheme", "http://NET", "http://a.net/x", "http://b.example.net/en/1?q", "http://example.com/de/",
            "http://notexample.com/de/", "x://org/fr/#t"] + [f"http://h{i}.example.net/de/{i}" for i in range(30)] + ["http://example.org/de/3"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = url_rules.judge(pages).orderBy("page_id").collect()
    assert [r["rule"] for r in rows[:8]] == [None, None, None, "net/", "example.net/en/", "example.com/de/", None, "org/fr/"]
    assert (rows[2]["host"], rows[2]["path"]) == ("net", "") and rows[0]["host"] == rows[1]["path"] == ""
    assert rows[-1]["rule"] is None and rows[-1]["verdict"] == "block"
    assert url_rules.judge(pages.limit(0)).count() == 0


def test_transfers_move_the_fewest_bytes():
    sizes, room = [10, 7, 0, 3], [5, 5, 5, 5]
    flow = resharding.transfers(sizes, room)
    assert [sum(f for i, _, f in flow if i == k) for k in range(4)] == sizes
    assert all(sum(f for _, j, f in flow if j == k) <= room[k] for k in range(4))
    assert sum(f for i, j, f in flow if i != j) == 7
    with pytest.raises(ValueError):
        resharding.transfers([5], [4])


def test_shards_are_even_and_gapless_and_only_changed_ones_are_written(spark):
    docs = documents(spark, [*ODD, *[prose(i % 40, 20 + i % 9) for i in range(400)]])
    rows = docs.select("doc_id", resharding.stored_size(F.col("text")).alias("size"),
                       resharding.old_shard_of(F.col("text"), 3).alias("old_shard"), F.xxhash64("text").alias("kin"))
    placed = resharding.plan_moves(rows, 3, 4)
    found = placed.collect()
    assert sorted(r["doc_id"] for r in found) == list(range(409))
    for shard in range(4):
        assert sorted(r["slot"] for r in found if r["shard"] == shard) == list(range(sum(r["shard"] == shard for r in found)))
    totals = [sum(r["size"] for r in found if r["shard"] == s) for s in range(4)]
    assert max(totals) - min(totals) <= max(r["size"] for r in found)
    laid = resharding.laid_out(docs, F.col("doc_id"), 3)
    written = resharding.rewrite_shards(laid, resharding.plan_moves(laid.drop("doc"), 3, 4))
    changed = {s for r in found if r["old_shard"] != r["shard"] for s in (r["old_shard"], r["shard"])}
    assert written.count() == sum(r["shard"] in changed for r in found)
    assert resharding.plan_moves(rows.limit(0), 3, 4).count() == 0


def test_rewritten_shards_hold_every_row_once(spark):
    texts = [*ODD, *[prose(i % 7, 30) for i in range(90)]]
    docs = documents(spark, texts).withColumn("doc_id", F.expr("CASE WHEN doc_id % 5 > 0 THEN doc_id % 4 END"))
    laid = resharding.laid_out(docs.withColumn("at", F.monotonically_increasing_id()), F.col("at"), 3)
    places = resharding.plan_moves(laid.select("doc.at", "size", "old_shard", "kin", "row"), 3, 4)
    written = resharding.rewrite_shards(laid, places)
    changed = {s for r in places.where("old_shard != shard").collect() for s in (r["old_shard"], r["shard"])}
    assert changed == {0, 1, 2, 3} and written.drop("at", "shard", "slot").exceptAll(docs).isEmpty() and written.count() == len(texts)
    assert {(r["at"], r["shard"], r["slot"]) for r in written.collect()} == {(r["at"], r["shard"], r["slot"]) for r in places.collect()}


def test_document_shards_are_read_from_the_written_files(spark, tmp_path):
    docs = documents(spark, [*ODD, *[prose(i, 30) for i in range(200)]]).withColumn("doc_id", F.expr("nullif(doc_id % 50, 0)"))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    shards = resharding.document_shards(spark, str(tmp_path))
    assert any("/llm/shards/" in f for f in shards.inputFiles())
    expected = docs.selectExpr("doc_id", "crc32(CAST(coalesce(text, '') AS BINARY)) AS text_crc32")
    assert shards.count() == docs.count() and shards.select("doc_id", "text_crc32").exceptAll(expected).isEmpty()


def test_article_text_of_pages(spark):
    def page(i):
        return (f"<html><head><title>T</title><script>var a='</p>'</script></head><body><nav><a href=/>Home</a></nav>"
                f"<div class='cookie-notice'>We use cookies</div><article><h1>Title {i}</h1><p><b>First &amp; {i}<br>part"
                f"<p>Second   {i}</p><p>Read more here</article><div id=comments><p>Nice {i}</div><footer>(c) {i}</footer>")

    rows = [(i, "http://a.example/x", page(i)) for i in range(8)] + [(8, None, None), (9, "http://b.example/", "plain <i>text</i>"),
                                                                     (10, "http://b.example/", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("text", F.lit("old"))
    texts = [r["text"] for r in main_text.extract(pages).orderBy("page_id").collect()]
    assert texts[:8] == [f"Title {i}\nFirst & {i} part\nSecond {i}\nRead more here" for i in range(8)]
    assert texts[8:] == ["", "plain text", ""]
    assert main_text.extract(pages.limit(0)).count() == 0


def test_constant_nodes_outside_the_article_are_template(spark):
    rows = [(i, "http://a.example/", f"<div class=top>Our site</div><div class=body>Story {i}</div>") for i in range(6)]
    texts = main_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert sorted(r["text"] for r in texts.collect()) == [f"Story {i}" for i in range(6)]


def articles(spark, bodies):
    """Main texts of pages of one host with the given article contents."""
    rows = [(i, "http://a.example/", f"<body><article>{body}</article></body>") for i, body in enumerate(bodies)]
    texts = main_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string"))
    return [r["text"] for r in texts.orderBy("page_id").collect()]


def test_copies_and_inline_elements_are_no_template(spark):
    copied = ["<p>Copied story</p><table><tr><td>Unique figures</td></tr></table>"] * 5
    cited = [f"<p>Story {i} by Stone <i>et al.</i> goes on</p><div>Read our guide</div>" for i in range(6)]
    assert articles(spark, copied + cited) == ["Copied story\nUnique figures"] * 5 + [f"Story {i} by Stone et al. goes on" for i in range(6)]


def test_drawings_and_controls_cut_nothing_around_them(spark):
    bodies = [
        "<p>One <svg width='1'/> two</p><p>three</p>", "<p>One <svg><g><text>drawn</text></g></svg> two</p><p>three</p>",
        "<p>One <button>Share</p><p>two</p><p>three</p>", "<div><select><option>a<option>b</div><p>three</p><select></select>",
        "<p>One</p><svg><path d='M0'><p>two</p>", "<p>One <button><b>Share</b></button> two</p>",
    ]
    assert articles(spark, bodies) == ["One two\nthree", "One two\nthree", "One Share\ntwo\nthree", "a\nb\nthree", "One\ntwo", "One two"]


def test_captions_belong_to_the_article(spark):
    assert articles(spark, ["<p>One</p><figure><img src=a.png><figcaption>A river</figcaption></figure><p>two</p>"]) == ["One\nA river\ntwo"]


def test_licence_texts_match_in_any_spelling(spark):
    mit = licences.TEXTS["MIT"][0].upper().replace(", ", " ,\n")
    docs = documents(spark, [None, "", f"Copyright (c) 2020 A. Body\n{mit}", "intro\nReleased under the mit licence\nend", "MIT-like"])
    found = {(r["doc_id"], r["line"], r["licence"]) for r in licences.licence_matches(docs).collect()}
    assert {(2, None, "MIT"), (3, 1, "MIT")} <= found and not any(r[0] in (0, 1, 4) for r in found)


def test_whole_licences_match_however_their_lines_break(spark):
    bsd = {name: licences.TEXTS[name][-1] for name in ("BSD-2-Clause", "BSD-3-Clause")}
    texts = [text.replace(" copyright ", "\ncopyright ") for text in bsd.values()]
    names, folder = list(bsd), "/usr/share/common-licenses"
    for name, file in {"Apache-2.0": "Apache-2.0", "GPL-3.0-only": "GPL-3", "MPL-2.0": "MPL-2.0"}.items():
        if os.path.exists(f"{folder}/{file}"):
            names.append(name)
            with open(f"{folder}/{file}", encoding="utf-8") as text:
                texts.append(text.read())
    found = licences.licence_matches(documents(spark, texts)).where("line IS NULL").collect()
    assert {r["doc_id"]: r["licence"] for r in found} == dict(enumerate(names))


def test_clause_grammar_paths():
    grammar = toxicity.Grammar(frozenset({"fool", "oaf$"}))
    assert grammar.paths("You are a foolish man. Not an oaf! They said: hello") == ["insult+target", "insult+negated"]
    assert grammar.paths("They will kill you; kill the lights") == ["threat+target"]
    assert grammar.paths("") == [] and grammar.paths("oafs pass by") == []


def test_toxicity_on_held_out_documents(spark):
    rng = random.Random(11)

    def text(i):
        words = prose(i, 40).split()
        if i % 4 == 0:
            for _ in range(3):
                words.insert(rng.randrange(len(words)), "grobnik" + rng.choice(["", "a", "ov", "ski", "im"]))
        return " ".join(words)

    docs = documents(spark, [text(i) for i in range(600)] + [None, ""])
    labels = docs.where("doc_id < 600").select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    grammar = toxicity.fit(docs, labels)
    scored = toxicity.score(docs, grammar).join(labels, "doc_id", "left").where(toxicity.held_out(F.col("doc_id"))).collect()
    assert scored and all((r["score"] >= 0.5) == (r["toxic"] == 1) for r in scored)
    assert toxicity.without_toxic(docs, labels).count() == 452
    assert toxicity.without_toxic(docs, labels.limit(0)).count() == 602


def test_pipeline_on_tables_with_odd_rows(spark, test_data_root):
    result = corpus_pipeline.run(spark, os.path.join(test_data_root, "odd"))
    assert 0 < result.count() < 1000 and result.where("NOT exact").count() == 0
