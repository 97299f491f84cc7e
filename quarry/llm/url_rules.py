"""URL verdicts from curated prefixes and from association rules mined over them.

URLs that a curated prefix covers are labelled by it. FP-growth mines, from all
labelled URLs, which combinations of URL tokens go with a block or an allow;
rules of low support or confidence are pruned. URLs outside the curated
prefixes are judged by the most confident rule whose tokens they all have,
found through an index from each rule's rarest token.

Every URL has one token for each of six places, and further ones for its deeper
folders, the keys of its query and the rest of its host. A rule combines places
freely but has at most one further token, so a URL takes part in at most 64
combinations for each of its tokens, however long or often repeated it is.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.storage import stored
from quarry.sources.tables import read_table

# Curated prefixes: verdict, host, path. A prefix covers its host and all subdomains; the longest wins.
CURATED = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)

MIN_SUPPORT = 0.001
MIN_CONFIDENCE = 0.8

TOKENS = """
filter(array(
    'tld ' || element_at(labels, -1),
    'domain ' || get(labels, size(labels) - 2),
    'name ' || get(labels, size(labels) - 3),
    'subdomain ' || get(labels, size(labels) - 4),
    'folder ' || nullif(get(split(path, '/'), 1), ''),
    'file ' || nullif(regexp_extract(path, '[.]([A-Za-z0-9]+)$', 1), '')), x -> x IS NOT NULL)
"""

FURTHER_TOKENS = """
array_distinct(concat(
    transform(slice(labels, 1, greatest(size(labels) - 4, 0)), x -> 'host ' || x),
    transform(filter(slice(split(path, '/'), 3, greatest(size(split(path, '/')) - 3, 0)), x -> x != ''), x -> 'deeper ' || x),
    transform(filter(split(query, '&'), x -> x != ''), x -> 'key ' || substring_index(x, '=', 1))))
"""


def host_of(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    """The part after the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def query_of(url: Column) -> Column:
    """The part after the first ``?`` up to ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^[^?#]*[?]([^#]*)", 1), F.lit(""))


def curated_rule(host: Column, path: Column, rules=CURATED) -> Column:
    """The longest curated prefix that covers a URL, as ``(verdict, rule)``; else null."""
    found = F.lit(None)
    for verdict, rule_host, rule_path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        covers = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        value = F.struct(F.lit(verdict).alias("verdict"), F.lit(rule_host + rule_path).alias("rule"))
        found = F.when(covers, value).otherwise(found)
    return found


def frequent_rules(items: DataFrame, min_support: float) -> DataFrame:
    """``(tokens, verdict, confidence, support)`` of the rules that FP-growth finds from tokens to verdicts."""
    mined = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=MIN_CONFIDENCE).fit(items)
    to_verdict = mined.associationRules.where("consequent[0] LIKE 'verdict %'")
    return to_verdict.where("NOT exists(antecedent, x -> x LIKE 'verdict %')").select(
        F.array_sort("antecedent").alias("tokens"), F.substring_index(F.col("consequent")[0], " ", -1).alias("verdict"),
        "confidence", "support",
    )


def mined_rules(labelled: DataFrame) -> DataFrame:
    """Association rules from token combinations to verdicts, over ``(tokens, further, verdict)``.

    A URL is one transaction of its places and, for each further token, another
    one with that token. Rules with a further token come from the latter alone,
    where each URL with that token counts once, so all shares are exact.

    Returns ``(rule_id, tokens, verdict, confidence, support)``; no labelled
    rows give no rules.
    """
    labelled = labelled.withColumn("items", F.array_append("tokens", F.concat(F.lit("verdict "), "verdict")))
    rules = frequent_rules(labelled.select("items"), MIN_SUPPORT)
    urls, further = labelled.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.size("further")), F.lit(0))).first()
    if further:
        share = urls / further
        longer = labelled.select(F.explode("further").alias("one"), "items").select(F.array_append("items", F.col("one")).alias("items"))
        found = frequent_rules(longer, min(MIN_SUPPORT * share, 1.0)).withColumn("support", F.col("support") / share)
        rules = rules.unionByName(found.where("exists(tokens, x -> x RLIKE '^(host|deeper|key) ')"))
    return rules.withColumn("rule_id", F.xxhash64("tokens", "verdict"))


def best_verdicts(kinds: DataFrame, rules: DataFrame) -> DataFrame:
    """``(tokens, mined)`` of the distinct ``kinds`` of URLs that a rule fits: the verdict of the most confident one.

    A rule is looked up by the one of its tokens that the fewest rules have, and
    then compared as a whole. Rules are numbered from the best on; their number
    is bounded by the least support, so one task can sort them.
    """
    best_first = Window.orderBy(*[F.desc(c) for c in ("confidence", "support", "needed", "verdict")])
    ranked = stored(rules.withColumn("needed", F.size("tokens")).select(
        F.row_number().over(best_first).alias("rank"), F.col("tokens").alias("wanted"), "verdict"), "url_rules")
    by_token = ranked.select("rank", "wanted", F.explode("wanted").alias("token"))
    shared = by_token.groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    rarest = by_token.join(shared, "token").groupBy("rank").agg(F.min(F.struct("n", "token")).getField("token").alias("token"))
    index = ranked.join(rarest, "rank").select("rank", "wanted", "token")
    # A fixed number of shares, as Spark would put these short rows into one task, and the rules that fit them are many.
    shares = int(kinds.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fitting = (
        kinds.repartition(shares, "tokens").select("tokens", F.explode("tokens").alias("token"))
        .join(F.broadcast(index), "token").where(F.size(F.array_except("wanted", "tokens")) == 0)
    )
    best = fitting.groupBy("tokens").agg(F.min("rank").alias("rank"))
    return best.join(F.broadcast(ranked.select("rank", F.col("verdict").alias("mined"))), "rank").select("tokens", "mined")


def judge(pages: DataFrame) -> DataFrame:
    """Host, path, curated prefix and verdict of every row of ``pages``.

    URLs that are null, or have no ``://``, have an empty host and path. Where
    neither a prefix nor a mined rule fits, the verdict is allow.
    """
    split = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"),
                         query_of(F.col("url")).alias("query"))
    split = split.withColumn("labels", F.split("host", r"\.")).withColumn("tokens", F.expr(TOKENS))
    split = split.withColumn("further", F.expr(FURTHER_TOKENS)).drop("labels", "query")
    split = split.withColumn("curated", curated_rule(F.col("host"), F.col("path")))
    rules = mined_rules(split.where("curated IS NOT NULL").select("tokens", "further", "curated.verdict"))
    split = split.withColumn("tokens", F.concat("tokens", "further")).drop("further")

    kinds = split.where("curated IS NULL").select("tokens").distinct()
    best = best_verdicts(kinds, rules)
    return split.join(stored(best, "url_kinds"), "tokens", "left").select(
        "page_id", "host", "path", F.col("curated.rule").alias("rule"),
        F.coalesce("curated.verdict", "mined", F.lit("allow")).alias("verdict"),
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the URL of every page."""
    return judge(read_table(spark, data_dir, "pages"))
