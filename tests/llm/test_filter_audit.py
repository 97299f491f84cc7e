"""The filter audit against a plain walk through every order."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

from hypothesis import given, settings
from hypothesis import strategies as st

from quarry.llm.filter_audit import FILTERS, failed_filters, filter_interactions, measure


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.one_of(st.sampled_from(" \t\n\x0b\x1c\x85\xa0aAbBZz#*|é漢😀"), st.characters(exclude_categories=["Cs"])), max_size=60))
def test_one_pass_counts_what_patterns_count(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    capitals, symbols = re.findall("[A-Z]", text), re.findall(r"[#$%&*|]", text)
    assert measure(text.encode()) == (len(words), len(set(words)), len(capitals), len(text), len(symbols))


def walked(docs, labels):
    """Every row of the audit, by applying all filters in each order to each document."""
    first, marks = {}, {}
    for doc_id, text, _ in docs:
        if doc_id is not None:
            first[text or ""] = min(first.get(text or "", doc_id), doc_id)
    for doc_id, quality, toxic in labels:
        good, bad = marks.get(doc_id, (False, False))
        marks[doc_id] = (good or quality == 1, bad or toxic == 1)
    found, totals = {}, Counter()
    for doc_id, text, lang in docs:
        text, part = text or "", lang or ""
        n_words, n_distinct, n_capitals, n_points, n_symbols = measure(text.encode())
        fails = {
            "A": n_words < 100, "B": 100 * n_distinct < 80 * n_words, "C": 100 * n_capitals > 10 * n_points,
            "D": n_symbols > 0, "E": doc_id is not None and first[text] < doc_id,
        }
        good, toxic = marks.get(doc_id, (False, False)) if doc_id is not None else (False, False)
        for order in permutations(FILTERS):
            gone = False
            for step, letter in enumerate(order, 1):
                row = found.setdefault((part, "".join(order), step), [0] * 6)
                removed = fails[letter] and not gone
                row[2] += fails[letter] and gone
                gone = gone or removed
                row[0] += not gone
                row[1] += removed
                row[3] += fails[letter] and sum(fails.values()) == 1
                row[4] += removed and good
                row[5] += removed and toxic
                totals[part, letter] += removed
    return {k: (*row, totals[k[0], k[1][k[2] - 1]]) for k, row in found.items()}


def audited(spark, docs, labels):
    frame = spark.createDataFrame([(*d, 0, "x") for d in docs], "doc_id long, text string, lang string, n int, failed string")
    marks = spark.createDataFrame([(*m, 1) for m in labels], "doc_id long, quality int, toxic int, part int")
    rows = filter_interactions(failed_filters(frame, marks)).collect()
    return {tuple(r)[:3]: tuple(r)[3:] for r in rows}


def test_audit_equals_a_walk_through_every_order(spark):
    plain = " ".join(f"word{i}" for i in range(120))
    texts = [plain, plain + " #", "Up " * 150, "UP UP # short", None, "", "few words", plain.upper(), "x" * 200_000]
    docs = [(i, texts[i % len(texts)], ["en", "de", None, ""][i % 4]) for i in range(40)]
    docs += [(None, plain, "en"), (None, plain, "en"), (3, texts[3], "de"), (0, plain, "en"), (0, plain, "de")]
    labels = [(i, i % 2, int(i % 3 == 0)) for i in range(0, 40, 2)] + [(4, None, 1), (None, 1, 1), (6, 1, None)]
    assert audited(spark, docs, labels) == walked(docs, labels)


def test_no_documents_give_no_rows(spark):
    assert audited(spark, [], [(1, 1, 1)]) == {}
