"""Allow or block web addresses: by host and path rules, else by gradient-boosted trees.

The trees see how an address is written (length, depth, digits, entropy, parameters) and how
often labelled addresses under the same host suffix were to be blocked.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Labelled addresses that the trees are fitted on at most, drawn evenly from all of them.
MAX_TRAINING = 50_000
FOLDS = 5
FEATURES = ("length", "host_length", "host_labels", "hyphens", "depth", "digit_ratio", "entropy", "parameters", "suffix_share", "suffix_count")


def host_of(url: Column) -> Column:
    """What stands between the first :// and the next /, ? or #, with A-Z in lower case; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host, up to ? or #; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def rule_for(host: Column, path: Column, rules: list[str]) -> Column:
    """The longest rule, like ``example.net/en/``, whose host is this one or above it and whose path begins this one."""
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        name, at, rest = rule.partition("/")
        fits.append(F.when(((host == name) | host.endswith(f".{name}")) & path.startswith(at + rest), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def with_features(urls: DataFrame) -> DataFrame:
    """``urls`` (url, host, path) with their lexical features and host suffix."""
    url = F.coalesce("url", F.lit(""))
    letters = F.split(url, "")
    share = lambda c: F.size(F.filter(letters, lambda x: x == c)) / F.length(url)
    entropy = F.aggregate(F.array_distinct(letters), F.lit(0.0), lambda total, c: total - share(c) * F.log2(share(c)))
    # The registered name and the label below it, without www and the like.
    suffix = F.regexp_extract("host", r"([^.]+\.)?[^.]+\.[^.]+$", 0)
    return urls.select(
        "*",
        suffix.alias("suffix"),
        F.length(url).cast("double").alias("length"),
        F.length("host").cast("double").alias("host_length"),
        F.size(F.split("host", r"\.")).cast("double").alias("host_labels"),
        F.regexp_count("host", F.lit("-")).cast("double").alias("hyphens"),
        F.regexp_count("path", F.lit("/[^/]")).cast("double").alias("depth"),
        F.when(F.length(url) > 0, F.regexp_count(url, F.lit("[0-9]")) / F.length(url)).otherwise(0.0).alias("digit_ratio"),
        F.when(F.length(url) > 0, entropy).otherwise(0.0).alias("entropy"),
        F.regexp_count(url, F.lit(r"[?&][^=&#]+=")).cast("double").alias("parameters"),
    )


def suffix_statistics(labelled: DataFrame, *apart: str) -> DataFrame:
    """(suffix, suffix_share, suffix_count): share to be blocked of the labelled addresses under a suffix, drawn towards one half.

    With a column named in ``apart``, one row for each of its values, which leaves out the addresses that have it.
    """
    counts = labelled.groupBy("suffix", *apart).agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("blocked"))
    if apart:
        whole = Window.partitionBy("suffix")
        counts = counts.select("suffix", *apart, *((F.sum(c).over(whole) - F.col(c)).alias(c) for c in ("n", "blocked")))
    return counts.select("suffix", *apart, ((F.col("blocked") + 1) / (F.col("n") + 2)).alias("suffix_share"), F.log1p("n").alias("suffix_count"))


def judge_urls(pages: DataFrame, labelled: DataFrame, rules: dict[str, str], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """(id, host, path, rule, verdict, method_block): a verdict, allow or block, for every address.

    ``rules`` maps rules to verdicts; ``labelled`` (url, label) has 1 for addresses to block.
    Without labels of both kinds the trees can't be fitted, and addresses without a rule are
    allowed. A null address, or one without ://, has an empty host and path.
    """
    from pyspark.ml.classification import GBTClassifier
    from pyspark.ml.feature import VectorAssembler

    parts = lambda df, *more: df.select(*more, "url").withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    known = parts(labelled.where("label is not null"), F.col("label").cast("double").alias("label"))
    n, blocked = known.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    found = parts(pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url")), "id")
    block = F.lit(0.0)
    if 0 < blocked < n:
        drawn = F.pmod(F.xxhash64("url"), F.lit(1_000_000)) < int(min(1.0, MAX_TRAINING / n) * 1_000_000)
        # Equal addresses are in one fold; what a training row sees of its suffix comes from the other folds.
        folded = with_features(known).withColumn("fold", F.pmod(F.xxhash64("url", F.lit("fold")), F.lit(FOLDS)))
        statistics = suffix_statistics(folded)
        unseen = {"suffix_share": 0.5, "suffix_count": 0.0}
        vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
        training = vectors.transform(folded.where(drawn).join(suffix_statistics(folded, "fold"), ["suffix", "fold"], "left").fillna(unseen))
        trees = GBTClassifier(maxIter=10, maxDepth=3, seed=1).fit(training.select("features", "label"))
        found = trees.transform(vectors.transform(with_features(found).join(statistics, "suffix", "left").fillna(unseen)))
        block = F.col("prediction")
    rule = rule_for(F.col("host"), F.col("path"), list(rules))
    by_rule = reduce(lambda out, r: out.when(F.col("rule") == r, rules[r]), rules, F.when(F.lit(False), ""))
    return found.select(F.col("id").alias(id_col), "host", "path", rule.alias("rule"), (block > 0.5).alias("method_block")).select(
        id_col, "host", "path", "rule", F.coalesce(by_rule, F.when(F.col("method_block"), "block").otherwise("allow")).alias("verdict"), "method_block"
    )
