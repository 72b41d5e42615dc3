"""URL filtering by rules and, where no rule fits, by gradient-boosted trees.

The trees see lexical features of the address only: lengths, depth, digit
ratio, entropy, parameter counts and how often addresses under the same suffix
are blocked. They learn from the addresses that the rules decide. Everything is
built from Spark's own functions and its JVM-side learner.
"""

from __future__ import annotations

from pyspark.ml import Model
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
FEATURES = ["url_length", "host_length", "path_length", "host_labels", "depth", "digit_ratio", "entropy",
            "parameters", "has_fragment", "hyphens", "suffix_blocked"]
BROADCAST_SUFFIXES = 100_000


def url_host(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (``host/path``) that fits the host or a parent of it and starts the path, or null."""
    fits = []
    for rule in sorted(rules, key=lambda rule: (-len(rule), rule)):
        name, slash, start = rule.partition("/")
        fits.append(F.when(((host == name) | host.endswith("." + name)) & path.startswith(slash + start), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def host_suffix() -> Column:
    return F.substring_index("host", ".", -1)


def lexical_features(pages: DataFrame, url: str) -> DataFrame:
    """Add the features that need the address alone, and its host's last label as ``suffix``."""
    text = F.coalesce(F.col(url), F.lit(""))
    size = F.greatest(F.length(text), F.lit(1))
    times = F.transform(F.array_distinct(F.split(text, "")),
                        lambda c: F.length(text) - F.length(F.replace(text, c, F.lit(""))))
    query = F.regexp_extract(text, r"\?([^#]*)", 1)
    return pages.withColumns({
        "url_length": F.length(text), "host_length": F.length("host"), "path_length": F.length("path"),
        "host_labels": F.size(F.split("host", r"\.")), "depth": F.regexp_count("path", F.lit("/[^/]")),
        "digit_ratio": F.regexp_count(text, F.lit("[0-9]")) / size,
        "entropy": F.log2(size) - F.aggregate(times, F.lit(0.0), lambda total, n: total + F.when(n > 0, n * F.log2(n)).otherwise(0.0)) / size,
        "parameters": F.when(query == "", 0).otherwise(F.size(F.split(query, "&"))),
        "has_fragment": text.contains("#").cast("int"), "hyphens": F.regexp_count("host", F.lit("-")),
        "suffix": host_suffix()})


def train(labelled: DataFrame, trees: int = 8, depth: int = 4) -> Model | None:
    """Fit the trees on rows with the features and ``blocked`` (0 or 1); none if only one class occurs."""
    if labelled.agg(F.count_distinct("blocked")).first()[0] < 2:
        return None
    learner = GBTClassifier(featuresCol="features", labelCol="blocked", maxIter=trees, maxDepth=depth, maxBins=32,
                            seed=1, checkpointInterval=-1)
    return learner.fit(assemble(labelled).select("features", F.col("blocked").cast("double")))


def assemble(pages: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(pages)


def suffix_shares(decided: DataFrame) -> DataFrame:
    """How often the addresses under each suffix are blocked, over all of them."""
    shares = decided.groupBy(host_suffix().alias("suffix")).agg(((F.sum("blocked") + 1) / (F.count("*") + 2)).alias("suffix_blocked")).cache()
    return F.broadcast(shares) if shares.count() <= BROADCAST_SUFFIXES else shares


def judge(pages: DataFrame, rules: dict[str, str], sample: int = 20_000, key: str = "page_id", url: str = "url") -> DataFrame:
    """Verdict for every page: key, host, path, rule (or null) and verdict (allow or block).

    A fitting rule decides; the trees decide the rest. They are fitted on
    about ``sample`` random pages that rules decide, with suffix statistics of
    all such pages. If those are all of one kind, the rest gets that verdict,
    and ``allow`` if there are none. A null address, or one without ``://``,
    has an empty host and path.
    """
    address = pages.select(F.col(key), F.col(url).alias("url"))
    address = address.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    ruled = address.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    blocking = [rule for rule, verdict in rules.items() if verdict == BLOCK]
    by_rule = F.when(F.col("rule").isin(blocking), BLOCK).when(F.col("rule").isNotNull(), ALLOW)
    decided = ruled.where(F.col("rule").isNotNull()).withColumn("blocked", (by_rule == BLOCK).cast("int"))
    share = min(1.0, sample / max(decided.count(), 1))
    drawn = F.pmod(F.xxhash64(F.col(key).cast("string"), F.lit("sample")), F.lit(1_000_000)) < int(share * 1_000_000)
    labelled = lexical_features(decided.where(drawn), "url").coalesce(8).cache()
    suffixes = suffix_shares(decided)

    def with_suffix(rows: DataFrame) -> DataFrame:
        return rows.join(suffixes, "suffix", "left").fillna({"suffix_blocked": 0.5})

    model = train(with_suffix(labelled))
    if model is None:
        kind = labelled.agg(F.max("blocked")).first()[0]
        learned = ruled.withColumn("prediction", F.lit(float(kind or 0)))
    else:
        learned = model.transform(assemble(with_suffix(lexical_features(ruled, "url"))))
    verdict = F.coalesce(by_rule, F.when(F.col("prediction") == 1, BLOCK).otherwise(ALLOW))
    return learned.select(key, "host", "path", "rule", verdict.alias("verdict"))
