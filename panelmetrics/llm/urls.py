"""Judge URLs by host rules, and by boosted trees where no rule fits."""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelmetrics.llm.common import checkpoint, sample_rows

#: (rule, verdict): a rule is a host and the start of a path.
RULES = [
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
]
#: Labelled URLs, about, that the trees are fitted on.
FIT_ROWS = 20_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
FEATURES = ["length", "host_length", "depth", "labels", "digits", "marks", "entropy", "parameters", "suffix_length", "suffix_share", "suffix_blocked"]


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest rule that fits: its host or a subdomain of it, and a path
    that starts with the rule's path; else null."""
    fits = []
    for rule, _ in sorted(rules, key=lambda r: (-len(r[0]), r[0])):
        domain, slash, start = rule.partition("/")
        inside = (host == domain) | host.endswith(f".{domain}")
        fits.append(F.when(inside & path.startswith(slash + start), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def lexical_features(pages: DataFrame) -> DataFrame:
    """Adds what the trees look at, but for the suffix's counts."""
    url = F.coalesce("url", F.lit(""))
    length = F.length(url)

    def share(letter: Column) -> Column:
        return (length - F.length(F.replace(url, letter, F.lit("")))) / length

    letters = F.filter(F.array_distinct(F.split(url, "")), lambda c: c != "")
    return pages.withColumns({
        "length": length,
        "host_length": F.length("host"),
        "depth": F.size(F.filter(F.split("path", "/"), lambda part: part != "")),
        "labels": F.size(F.split("host", r"\.")),
        "digits": F.regexp_count(url, F.lit("[0-9]")) / F.greatest(length, F.lit(1)),
        "marks": F.regexp_count("host", F.lit("[-_0-9]")),
        "entropy": F.aggregate(letters, F.lit(0.0), lambda sum_, c: sum_ - share(c) * F.log2(share(c))),
        "parameters": F.regexp_count(F.regexp_extract(url, r"(?s)\?([^#]*)", 1), F.lit("[^&]+")),
        "suffix": F.element_at(F.split("host", r"\."), -1),
    }).withColumn("suffix_length", F.length("suffix"))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]] | None = None, fit_rows: int = FIT_ROWS) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``score`` (the
    trees' probability of "block") for each row of ``pages``.

    URLs that a rule decides are the labelled ones: gradient-boosted trees
    learn from about ``fit_rows`` of them and decide the others.  When all of
    them have one label, that label holds for the others; when there are none,
    the others are allowed; ``score`` is then null.  A null URL, or one
    without ``://``, has an empty host and path, and no rule fits it.
    """
    rules = RULES if rules is None else rules
    text = F.coalesce("url", F.lit(""))
    parted = pages.select(
        "page_id", "url",
        F.translate(F.regexp_extract(text, PARTS, 1), UPPER, LOWER).alias("host"),
        F.regexp_extract(text, PARTS, 2).alias("path"),
    )
    ruled = parted.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    label = F.coalesce(*(F.when(F.col("rule") == rule, F.lit(verdict)) for rule, verdict in rules), F.lit(None).cast("string"))
    described = checkpoint(lexical_features(ruled.withColumn("label", label)).drop("url"))

    blocked = (F.col("label") == "block").cast("int")
    suffixes = described.groupBy("suffix").agg(
        F.count("*").alias("pages"), ((F.sum(F.coalesce(blocked, F.lit(0))) + 1) / (F.count("label") + 2)).alias("suffix_blocked")
    )
    total = described.count()
    known = described.join(suffixes, "suffix").withColumn("suffix_share", F.col("pages") / F.lit(max(total, 1)))
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(known)

    labelled = rows.filter("label is not null").select("page_id", "features", blocked.cast("double").alias("blocked"))
    kinds = [r[0] for r in labelled.groupBy("blocked").count().collect()]
    result = ["page_id", "host", "path", "rule"]
    if len(kinds) < 2:
        other = "block" if kinds == [1.0] else "allow"
        return rows.select(*result, F.coalesce("label", F.lit(other)).alias("verdict"), F.lit(None).cast("double").alias("score"))
    trees = GBTClassifier(labelCol="blocked", maxIter=10, maxDepth=4, seed=7).fit(sample_rows(labelled, "page_id", fit_rows))
    judged = trees.transform(rows).withColumn("score", vector_to_array("probability")[1])
    guess = F.when(F.col("score") > 0.5, "block").otherwise("allow")
    return judged.select(*result, F.coalesce("label", guess).alias("verdict"), "score")
