"""Filtering URLs by two character models.

URLs that a rule allows or blocks train one variable-order Markov model each:
the chance of a character after the three before it, smoothed by the chances
after shorter contexts.  Other URLs are judged by the difference of the two log
likelihoods per character.  The threshold comes from URLs with a known verdict
that were left out of the models, so it allows for a bias of either model.

All counts and scores are DataFrame aggregates over the distinct URLs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.sinks import materialize

ORDER = 4
START, END = "\x02", "\x03"
#: Weight of the shorter context, in characters seen.
SMOOTHING = 2.0
#: One URL in this many is left out of the models to set the threshold.
CALIBRATION_SHARE = 5
STEPS_PER_UNIT = 50

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def url_host(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; empty without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _UPPER.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """The part after the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, as a struct ``rule, verdict``; null if none does.

    A rule is a host with a path, such as ``example.org/es/``.  It fits that
    host and its subdomains when the path starts with the rule's path.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=len):
        rule_host, slash, rest = rule.partition("/")
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(rules[rule]).alias("verdict"))).otherwise(found)
    return found


def _grams(urls: DataFrame) -> DataFrame:
    """Every character of a URL, and one end mark, with the three characters before it."""
    text = F.concat(F.lit(START * (ORDER - 1)), "host", "path", F.lit(END))
    return (
        urls.withColumn("chars", F.split(text, ""))
        .withColumn("gram", F.explode(F.transform(F.sequence(F.lit(1), F.size("chars") - ORDER + 1), lambda at: F.concat_ws("", F.slice("chars", at, ORDER)))))
        .drop("chars")
    )


def gram_ratios(urls: DataFrame) -> DataFrame:
    """``gram, ratio``: the log-likelihood difference of each gram's last character.

    ``urls`` has ``host, path, known`` (allow, block or null) and ``fitted``.
    """
    seen = {name: F.count(F.when(F.col("fitted") & (F.col("known") == name), 1)).alias(name) for name in ("allow", "block")}
    grams = materialize(_grams(urls).groupBy("gram").agg(*seen.values()), "url_grams")
    alphabet = grams.select(F.substring("gram", ORDER, 1)).distinct().count() + 1
    chances = grams.select("gram", *[F.lit(1.0 / alphabet).alias(f"p_{name}") for name in seen])
    for length in range(1, ORDER + 1):
        suffix, context = F.substring("gram", ORDER - length + 1, length), F.substring("gram", ORDER - length + 1, length - 1)
        ends = grams.groupBy(suffix.alias("suffix")).agg(*[F.sum(name).alias(f"n_{name}") for name in seen])
        contexts = grams.groupBy(context.alias("context")).agg(*[F.sum(name).alias(f"c_{name}") for name in seen])
        chances = (
            chances.withColumn("suffix", suffix)
            .withColumn("context", context)
            .join(ends, "suffix")
            .join(contexts, "context")
            .select(
                "gram",
                *[((F.col(f"n_{n}") + SMOOTHING * F.col(f"p_{n}")) / (F.col(f"c_{n}") + SMOOTHING)).alias(f"p_{n}") for n in seen],
            )
        )
    return materialize(chances.select("gram", (F.ln("p_allow") - F.ln("p_block")).alias("ratio")), "url_gram_ratios")


def _threshold(scored: DataFrame) -> float:
    """The score that best splits the left-out URLs, each verdict weighing the same; 0 without both verdicts."""
    step = F.round(F.col("score") * STEPS_PER_UNIT).cast("long")
    steps = (
        scored.where("known is not null and not fitted")
        .groupBy(step.alias("step"))
        .agg(F.count(F.when(F.col("known") == "allow", 1)).alias("allow"), F.count(F.when(F.col("known") == "block", 1)).alias("block"))
        .orderBy("step")
        .collect()
    )
    allow, block = sum(row.allow for row in steps), sum(row.block for row in steps)
    if not allow or not block:
        return 0.0
    best, threshold, below = -1.0, 0.0, [0, 0]
    for before, row in zip([None, *steps], steps):
        right = (allow - below[0]) / allow + below[1] / block
        if right > best:
            best, threshold = right, (row.step if before is None else (before.step + row.step) / 2) / STEPS_PER_UNIT
        below = [below[0] + row.allow, below[1] + row.block]
    return threshold


def judged_urls(pages: DataFrame, rules: dict[str, str], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per input row: ``id_col, host, path, rule, verdict, score``.

    The verdict is the longest fitting rule's, else the models'.  ``score`` is
    the log-likelihood difference per character, and is null where a rule
    decides.  A null or malformed URL has an empty host and path and is judged
    as such.  Equal URLs are scored once.
    """
    split = pages.select(F.col(id_col).alias("id"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    distinct = split.select("host", "path").distinct().withColumn("known", matching_rule(F.col("host"), F.col("path"), rules)["verdict"])
    distinct = materialize(distinct.withColumn("fitted", F.pmod(F.xxhash64("host", "path"), F.lit(CALIBRATION_SHARE)) != 0), "urls")
    scored = _grams(distinct).join(gram_ratios(distinct), "gram").groupBy("host", "path").agg(F.avg("ratio").alias("score"), F.max("known").alias("known"), F.max("fitted").alias("fitted"))
    scored = materialize(scored, "url_scores")
    by_model = F.when(F.col("score") >= _threshold(scored), "allow").otherwise("block")
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    return (
        split.join(scored.where("known is null").select("host", "path", "score"), ["host", "path"], "left")
        .withColumn("found", rule)
        .select(F.col("id").alias(id_col), "host", "path", F.col("found.rule").alias("rule"), F.coalesce(F.col("found.verdict"), by_model).alias("verdict"), "score")
    )
