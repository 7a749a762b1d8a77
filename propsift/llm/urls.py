"""Judge URLs by block and allow rules and by path templates learned from them.

Each host's paths form a tree of templates.  A path segment stays literal when
it is common at its place on the host; ids and rare segments become ``*``.
Templates that differ in their first literal only and have a like share of bad
labels count as one branch.  A template is rejected when the share of bad among
its labelled URLs, smoothed towards one half, is high.  URLs that a rule decides
are the labelled ones; a template without any keeps one half and is allowed.

All steps are DataFrame expressions over narrow rows; counts are aggregated
before they move, so a host with a third of all URLs is no burden.  Defined
results for odd rows: a null URL, or one without ``://``, has an empty host and
path and is allowed; repeated URLs count as often as they occur; other columns
do not matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from propsift.llm.tables import read_table

#: (verdict, host and path) of the standing rules.
RULES = [
    ("block", "net/"),
    ("allow", "example.net/en/"),
    ("block", "example.com/de/"),
    ("allow", "org/fr/"),
]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (ASCII lower case) and path of a URL; both empty without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(host, upper, lower), path


def ruled(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest fitting rule as (rule, verdict), or null."""
    longest_first = sorted(rules, key=lambda r: (-len(r[1]), r[1]))
    picked = []
    for verdict, rule in longest_first:
        name, _, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + rest)
        picked.append(F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*picked)


def path_templates(urls: DataFrame, least_share: float) -> DataFrame:
    """Rows (host, path) of ``urls`` with their ``template``."""
    parts = F.filter(F.split("path", "/"), lambda s: s != "")
    places = urls.groupBy("host", "path").count().withColumn("parts", parts)
    spots = (
        places.select("host", "count", F.posexplode("parts").alias("place", "part"))
        .groupBy("host", "place", "part").agg(F.sum("count").alias("n"))
    )
    totals = spots.groupBy("host", "place").agg(F.sum("n").alias("place_n"))
    fixed = (
        spots.join(totals, ["host", "place"])
        .where((F.col("n") >= least_share * F.col("place_n")) & ~F.col("part").rlike(r"\d"))
        .groupBy("host").agg(F.collect_set(F.concat_ws("/", "place", "part")).alias("fixed"))
    )
    known = F.coalesce("fixed", F.array().cast("array<string>"))
    general = F.transform(
        "parts", lambda s, i: F.when(F.array_contains(known, F.concat_ws("/", i.cast("string"), s)), s).otherwise(F.lit("*"))
    )
    return places.join(fixed, "host", "left").select("host", "path", F.concat(F.lit("/"), F.array_join(general, "/")).alias("template"))


def parent_shares(leaves: DataFrame) -> DataFrame:
    """(host, template) without labels: ``near_n`` and ``near_bad`` labels of the parent that judges it.

    A parent judges when it has two or more labelled branches.  The counts stay
    null where these differ by more than two standard errors.
    """
    parts = F.split(F.substring("template", 2, 1 << 30), "/")
    depths = F.sequence(F.lit(0), F.size(parts) - 1)
    above = leaves.select("host", "template", "n", "bad", parts.alias("parts"), F.explode(depths).alias("depth")).withColumn(
        "parent", F.slice("parts", 1, F.col("depth"))
    )
    branches = above.where("n > 0").groupBy("host", "parent", F.get("parts", F.col("depth")).alias("part")).agg(
        F.sum("n").alias("n"), F.sum("bad").alias("bad")
    )
    parents = branches.groupBy("host", "parent").agg(
        F.count("*").alias("branches"), F.sum("n").alias("all_n"), F.sum("bad").alias("all_bad"),
        F.sum(F.col("bad") * F.col("bad") / F.col("n")).alias("squares"),
    ).where("branches > 1")
    common = (F.col("all_bad") + 1) / (F.col("all_n") + 2)
    # Mean square, in standard errors, of the branches' distance from their common share.
    apart = (F.col("squares") - F.col("all_bad") * F.col("all_bad") / F.col("all_n")) / (common * (1 - common) * F.col("branches"))
    counts = F.when(apart <= 4, F.struct(F.col("all_n").alias("n"), F.col("all_bad").alias("bad")))
    nearest = above.where("n = 0").join(parents.select("host", "parent", counts.alias("counts")), ["host", "parent"])
    near = nearest.groupBy("host", "template").agg(F.max(F.struct("depth", "counts"))["counts"].alias("near"))
    return near.select("host", "template", F.col("near.n").alias("near_n"), F.col("near.bad").alias("near_bad"))


def judge_urls(
    urls: DataFrame, labelled: DataFrame, least_share: float = 0.02, strength: float = 4.0, reject_from: float = 0.8
) -> DataFrame:
    """Template, smoothed share of bad labels and verdict per (host, path).

    ``urls`` has host and path; ``labelled`` has host, path and bad (0 or 1),
    one row per labelled URL.  ``strength`` is how many made-up labels, half of
    them bad, every branch starts with.
    """
    templates = path_templates(urls.select("host", "path"), least_share)
    counts = labelled.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("bad").alias("bad"))
    counted = templates.join(counts, ["host", "path"], "left")
    leaves = counted.groupBy("host", "template").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad")
    )
    leaves = leaves.withColumn("branch", F.regexp_replace("template", r"^((?:/\*)*)/[^/*]+", "$1/*"))
    trunk = leaves.groupBy("host", "branch").agg(F.sum("n").alias("all_n"), F.sum("bad").alias("all_bad"))
    # Alike: the shares differ by less than two standard errors of the branch's common share.
    common = (F.col("all_bad") + 1) / (F.col("all_n") + 2)
    alike = (F.col("n") > 0) & (
        F.abs(F.col("bad") / F.col("n") - F.col("all_bad") / F.col("all_n")) <= 2 * F.sqrt(common * (1 - common) / F.col("n"))
    )
    leaves = leaves.join(trunk, ["host", "branch"]).withColumn("merged", F.coalesce(alike, F.lit(False)))
    merged = leaves.where("merged").groupBy("host", "branch").agg(F.sum("n").alias("like_n"), F.sum("bad").alias("like_bad"))
    judged = leaves.join(merged, ["host", "branch"], "left").join(parent_shares(leaves), ["host", "template"], "left")
    n = F.when(F.col("merged"), F.col("like_n")).otherwise(F.coalesce("near_n", "n"))
    bad = F.when(F.col("merged"), F.col("like_bad")).otherwise(F.coalesce("near_bad", "bad"))
    judged = judged.withColumn("bad_share", (bad + strength / 2) / (n + strength)).select("host", "template", "bad_share")
    verdict = F.when(F.col("bad_share") >= reject_from, "block").otherwise("allow")
    return templates.join(judged, ["host", "template"]).withColumn("learned", verdict)


def url_filter_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on the URL of every page, by rule or else by its path template."""
    host, path = host_and_path(F.col("url"))
    pages = read_table(spark, tables_dir, "pages", "page_id", "url").select("page_id", host.alias("host"), path.alias("path"))
    pages = pages.withColumn("by_rule", ruled(F.col("host"), F.col("path"), RULES))
    labelled = pages.where("by_rule is not null").select("host", "path", (F.col("by_rule.verdict") == "block").cast("int").alias("bad"))
    learned = judge_urls(pages, labelled)
    return pages.join(learned, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("by_rule.rule").alias("rule"),
        F.coalesce("by_rule.verdict", "learned", F.lit("allow")).alias("verdict"), "template", "bad_share",
    )
