"""Toxicity of whole texts by a weighted finite-state grammar over clauses.

Small transducers rewrite the words of a clause as symbols: insult, threat,
target, negation and reported speech. Their composition reads the symbols from
left to right and accepts a clause that holds an insult, or a threat with a
target; its path says whether the clause is aimed at someone, negated or only
reported. Each accepting path has a weight, the logarithm of how much likelier
it is in toxic texts, and a text's score comes from its best-weighted clauses,
not from single words.

Insults are learned as word stems, so inflected forms match. A stem is kept if
its words occur, in many different contexts, in toxic texts only; copies of one
text count once that way.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.storage import stored
from quarry.session import ship_package
from quarry.sources.tables import read_table

# Labelled documents that the grammar is fitted on, at most; those with the smallest id hashes.
TRAINING_DOCS = 20_000
HOLD_OUT = 5

STEM_CHARS = 12
STEM_PURITY = 0.98
STEM_ERROR = 0.01

THREATS = frozenset(
    "kill murder hurt destroy beat stab shoot punch töten umbringen schlagen tuer frapper détruire matar golpear destruir".split()
)
TARGETS = frozenset(
    "you your yours yourself he she him her they them their du dich dir dein deine euch ihr sie tu toi te ton ta vous votre"
    " il elle ils elles tú ti tus usted ustedes él ella ellos ellas".split()
)
NEGATIONS = frozenset("not no never isn't aren't nicht kein keine nie pas jamais aucun nunca jamás ningún".split())
REPORTS = frozenset(
    "said says say wrote writes called quoted claimed sagte sagt schrieb nannte dit disait écrit appelé dijo dice escribió llamó".split()
)

CLAUSE_END = re.compile(r"[.!?;:\n]+")
WORD = re.compile(r"[^\W_]+(?:'[^\W_]+)?")
SCOPE_WORDS = 4


@dataclass
class Grammar:
    """Stems of insults and the weight of each accepting path; ``prior`` is the weight of a text without any."""

    stems: frozenset[str] = frozenset()
    weights: dict[str, float] = field(default_factory=dict)
    prior: float = -3.0
    known: dict[str, str] = field(default_factory=dict, repr=False, compare=False)

    def symbol(self, word: str) -> str:
        """The word transducers: one symbol per word, empty for a word that none of them reads."""
        ended = word + "$"
        if any(ended[:n] in self.stems for n in range(2, min(len(ended), STEM_CHARS + 1) + 1)):
            return "I"
        for symbol, words in (("H", THREATS), ("T", TARGETS), ("N", NEGATIONS), ("R", REPORTS)):
            if word in words:
                return symbol
        return ""

    def paths(self, text: str) -> list[str]:
        """The accepting path of every matched clause, such as ``insult+target``."""
        found = []
        for clause in CLAUSE_END.split(text.lower()):
            words = WORD.findall(clause)
            symbols = []
            for word in words:
                symbol = self.known.get(word)
                if symbol is None:
                    if len(self.known) > 150_000:
                        self.known.clear()
                    symbol = self.known[word] = self.symbol(word)
                symbols.append(symbol)
            if "I" in symbols or "H" in symbols:
                path = accept(symbols)
                if path:
                    found.append(path)
        return found

    def score(self, text: str) -> float:
        """Probability that ``text`` is toxic: the prior and the weight of each distinct path in it."""
        total = self.prior + sum(self.weights.get(p, self.weights.get(p.split("+")[0], 0.0)) for p in set(self.paths(text)))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, total))))


def accept(symbols: list[str]) -> str | None:
    """Run the composed transducer over a clause's symbols; None if it doesn't end in an accepting state.

    Negation and reported speech reach over the next few words only.
    """
    act, target, negated, reported = None, False, False, False
    negation = report = -SCOPE_WORDS - 1
    for at, symbol in enumerate(symbols):
        if symbol == "T":
            target = True
        elif symbol == "N":
            negation = at
        elif symbol == "R":
            report = at
        elif symbol in ("I", "H"):
            if act != "insult":
                act = "insult" if symbol == "I" else "threat"
                negated, reported = at - negation <= SCOPE_WORDS, at - report <= SCOPE_WORDS
    if act is None or act == "threat" and not target:
        return None
    return "+".join([act, *(["target"] * target), *(["negated"] * negated), *(["reported"] * reported)])


def training_rows(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(text, toxic)`` of at most ``TRAINING_DOCS`` labelled documents, none of them held out."""
    picked = (
        labels.where(~held_out(F.col("doc_id"))).where("toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCS)
    )
    picked = stored(picked, "training_ids")
    return docs.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(picked), "doc_id").select("text", "toxic")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for measuring the grammar: one in five, by the checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % HOLD_OUT == 0, F.lit(False))


def learn_stems(rows: DataFrame) -> frozenset[str]:
    """Word stems that mark toxic texts.

    A word's support is the number of distinct words that precede it, per
    label. A stem must be pure, and its support so large that chance would not
    give one such stem among all. Of nested stems the one where the words
    branch is kept; ``$`` ends a stem that is a whole word.
    """
    words = F.expr(r"filter(split(lower(text), '[^\\p{L}\\p{N}\']+'), x -> x != '')")
    pairs = rows.select("toxic", words.alias("words")).where("size(words) > 0").select(
        "toxic", F.inline(F.expr("transform(words, (x, i) -> struct(x AS word, xxhash64(get(words, i - 1)) AS previous))")))
    support = (
        pairs.distinct().groupBy("word")
        .agg(F.count_if(F.col("toxic") == 1).alias("toxic"), F.count_if(F.col("toxic") != 1).alias("clean"))
    )
    support = stored(support, "word_support")
    sums = support.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"), F.count(F.lit(1)).alias("words")).first()
    if not sums["toxic"] or not sums["clean"]:
        return frozenset()
    share = sums["toxic"] / (sums["toxic"] + sums["clean"])
    least = math.ceil(math.log(STEM_ERROR / (STEM_CHARS * sums["words"])) / math.log(share))
    heads = F.expr(f"transform(sequence(2, least(length(word) + 1, {STEM_CHARS})), n -> left(word || '$', n))")
    stems = (
        support.select(F.explode(heads).alias("stem"), "toxic", "clean")
        .groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where((F.col("toxic") >= least) & (F.col("toxic") >= STEM_PURITY * (F.col("toxic") + F.col("clean"))))
    )
    # The training sample bounds the number of stems.
    pure = {r["stem"]: r["toxic"] for r in stems.collect()}
    longest = {}
    for stem, n in pure.items():
        longest[stem[:-1]] = max(longest.get(stem[:-1], 0), n)
    branching = {s for s, n in pure.items() if longest.get(s, 0) < 0.9 * n}
    return frozenset(s for s in branching if not any(s[:n] in branching for n in range(2, len(s))))


def fit(docs: DataFrame, labels: DataFrame) -> Grammar:
    """Grammar fitted on the labelled documents that are not held out; without both labels it scores all texts alike."""
    ship_package(docs.sparkSession)
    rows = stored(training_rows(docs, labels), "training_texts")
    grammar = Grammar(learn_stems(rows))

    @F.pandas_udf("array<string>")
    def paths_of(texts: pd.Series) -> pd.Series:
        return pd.Series([sorted(set(grammar.paths(t))) for t in texts], dtype=object)

    paths = stored(rows.select("toxic", paths_of("text").alias("paths")), "training_paths")
    total = {bool(r["toxic"]): r["count"] for r in paths.groupBy("toxic").count().collect()}
    toxic, clean = total.get(True, 0) + 1, total.get(False, 0) + 1
    silent = {bool(r["toxic"]): r["count"] for r in paths.where("size(paths) = 0").groupBy("toxic").count().collect()}
    grammar.prior = min(-0.1, math.log((silent.get(True, 0) + 0.5) / (silent.get(False, 0) + 1)))
    counts = paths.select("toxic", F.explode("paths").alias("path")).groupBy("path").agg(
        F.count_if(F.col("toxic") == 1).alias("toxic"), F.count_if(F.col("toxic") != 1).alias("clean"))
    for r in counts.collect():
        # Within texts of this path, how likely is toxic; the prior is taken out so that one clause can decide.
        grammar.weights[r["path"]] = math.log((r["toxic"] + 0.5) / (r["clean"] + 0.5)) - grammar.prior
    return grammar


def score(docs: DataFrame, grammar: Grammar) -> DataFrame:
    """``docs`` with ``score``, from 0 to 1, over the whole text; null and empty texts have the prior's score."""
    ship_package(docs.sparkSession)

    @F.pandas_udf("double")
    def run(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(np.fromiter((grammar.score(t or "") for t in batch), float, len(batch)))

    return docs.withColumn("score", run("text"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, with the documents held out from fitting marked."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score(docs, fit(docs, read_table(spark, data_dir, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents that score 0.5 or more. Columns are unchanged."""
    scored = score(docs.select(F.struct("*").alias("_row"), F.col("text")), fit(docs, labels))
    return scored.where("score < 0.5").select("_row.*")
