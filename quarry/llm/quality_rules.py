"""Quality cutoffs with a guaranteed limit on the false rejection of good documents.

Each rule rejects documents in which a measured share exceeds a cutoff. The
cutoff is chosen per language from labelled documents: the strictest one whose
false rejection among good documents is below the limit with the stated
confidence. The test is the exact binomial one, and the error allowed to it is
divided by the number of tests (rules x cutoffs x languages), so all choices
hold together. A rule is off in a language whose labels cannot prove any cutoff.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.evaluation import with_columns_once
from quarry.llm.storage import stored
from quarry.sources.tables import read_table

WHITE_SPACE = r"[\x20\x09-\x0D]+"

# The share each rule measures, and the cutoffs it may use.
RULES = {
    "symbols": "n_symbols / n_words",
    "marks": "n_marks / n_words",
    "capitals": "n_capitals / word_chars",
    "repetition": "n_repeat_words / n_words",
    "lines": "n_dup_lines / n_lines",
}
CUTOFFS = (0.05, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.7)

# At most this share of good documents may be rejected, over all rules together, with this confidence.
FALSE_REJECTION = 0.05
CONFIDENCE = 0.95

# Places of three-word windows, sorted by content, that have a twin beside them.
_TWINS = """
transform(filter(windows, (x, i) -> coalesce(get(windows, i - 1).h = x.h, false)
                                 OR coalesce(get(windows, i + 1).h = x.h, false)), x -> x.i)
"""
_COVERED = """
aggregate(sort_array(twins), struct(0 AS reached, 0L AS n),
          (a, i) -> struct(i + 3 AS reached, a.n + i + 3 - greatest(a.reached, i) AS n)).n
"""

# P(X <= k) for X binomial over n trials of probability p, summed from the logarithms of its terms.
_TAIL = """
exp(aggregate(sequence(0, k), struct(CAST(NULL AS DOUBLE) AS term, CAST(NULL AS DOUBLE) AS total),
    (a, j) -> named_struct(
        'term', IF(j = 0, n * ln(1 - p), a.term + ln((n - j + 1) / j) + ln(p / (1 - p))),
        'total', IF(j = 0, n * ln(1 - p),
                    greatest(a.total, a.term + ln((n - j + 1) / j) + ln(p / (1 - p)))
                    + ln(1 + exp(-abs(a.total - a.term - ln((n - j + 1) / j) - ln(p / (1 - p)))))))).total)
"""


def _count_of(text: Column, pattern: str) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))


def text_measures(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``lang`` with the counts that the rules use, over whole texts.

    Words are runs without ASCII white space. ``n_repeat_words`` counts the
    words inside three-word windows that occur twice or more in the text,
    compared by 64-bit hashes. Null and empty texts have only zeros.
    """
    text = F.coalesce("text", F.lit(""))
    chars = with_columns_once(docs.select("doc_id", "lang", text.alias("text")), {
        "words": F.array_remove(F.split("text", WHITE_SPACE), ""),
        "lines": F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")),
        "word_chars": F.length("text") - _count_of(F.col("text"), WHITE_SPACE),
        "n_symbols": _count_of(F.col("text"), "[#*$%&|<>]+"),
        "n_marks": _count_of(F.col("text"), "[!?]+"),
        "n_capitals": _count_of(F.col("text"), r"\p{Lu}+"),
    })
    counted = chars.select(
        "doc_id", "lang", "words", "word_chars", "n_symbols", "n_marks", "n_capitals",
        F.size("words").alias("n_words"), F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
    )
    windows = F.expr("IF(n_words < 3, array(), sort_array(transform(sequence(0, n_words - 3),"
                     " i -> struct(xxhash64(words[i], words[i + 1], words[i + 2]) AS h, i AS i))))")
    windowed = with_columns_once(counted, {"windows": windows}).drop("words")
    twins = with_columns_once(windowed, {"twins": F.expr(_TWINS)}).drop("windows")
    numbers = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_marks", "n_capitals", "n_lines"]
    return twins.select("doc_id", "lang", *[F.col(c).cast("long") for c in numbers],
                        F.expr(_COVERED).cast("long").alias("n_repeat_words"))


def proven_cutoffs(measures: DataFrame, labels: DataFrame) -> DataFrame:
    """``(lang, rule, cutoff)``: the strictest cutoff of each rule and language that the good labels prove."""
    good = measures.join(labels.where("quality = 1").select("doc_id").distinct(), "doc_id").where("n_words > 0")
    shares = F.inline(F.array(*[F.struct(F.lit(r).alias("rule"), F.expr(e).alias("share")) for r, e in RULES.items()]))
    cutoffs = F.explode(F.array(*map(F.lit, CUTOFFS))).alias("cutoff")
    counts = (
        good.select("lang", shares).select("*", cutoffs)
        .groupBy("lang", "rule", "cutoff")
        .agg(F.count(F.lit(1)).cast("int").alias("n"), F.count_if(F.col("share") > F.col("cutoff")).cast("int").alias("k"))
    )
    counts = stored(counts, "cutoff_counts")
    limit = FALSE_REJECTION / len(RULES)
    tests = max(1, counts.count())
    return (
        counts.where(F.col("k") < F.col("n") * limit)
        .withColumn("p", F.lit(limit))
        .where(F.expr(_TAIL) <= (1 - CONFIDENCE) / tests)
        .groupBy("lang", "rule").agg(F.min("cutoff").alias("cutoff"))
    )


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts and verdict of every row of ``docs``.

    ``base_failed`` marks texts of fewer than 50 words or with over half of
    their words in repeated windows. ``kept`` is false for those and for texts
    beyond a proven cutoff of their language. A null language is a stratum of
    its own; without labels only the base rules reject.
    """
    measures = stored(text_measures(docs), "measures")
    limits = proven_cutoffs(measures, labels).groupBy("lang").agg(
        F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs")
    ).withColumnRenamed("lang", "_lang")
    beyond = [F.coalesce(F.expr(e) > F.col("cutoffs")[r], F.lit(False)) for r, e in RULES.items()]
    rejected = beyond[0]
    for rule in beyond[1:]:
        rejected = rejected | rule
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (
        measures.join(F.broadcast(limits), F.col("lang").eqNullSafe(F.col("_lang")), "left")
        .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                failed.alias("base_failed"), F.when(failed, False).otherwise(~rejected).alias("kept"))
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and quality verdict of every document."""
    return judge(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
