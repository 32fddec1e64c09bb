"""URL filter that learns templates of paths for every host and rejects those that mostly lead to bad pages.

The paths of a host form a tree of segments. Numbers become a placeholder, and where a node has many values of
which each is rare, these become one wildcard. Templates that differ in their last fixed segment alone and
whose shares of good pages don't differ by more than chance are merged. A template is then judged by the share
of good pages among its labelled ones, smoothed towards the share of all pages, so that few pages decide little.
Fixed rules for hosts and paths go first.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.session import written

#: Values that a node must have, and the share of its pages that a value must stay below, to become a wildcard.
MANY_VALUES = 8
RARE = 0.1
#: Standard errors by which a branch may differ from its siblings and still be merged with them.
SIMILAR = 2.0
#: Pages that the prior counts as, and the share of good pages below which a template is rejected.
PRIOR_PAGES = 5.0
LEAST_PURITY = 0.5

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """The host in lower case; empty without a scheme."""
    return F.coalesce(F.translate(F.regexp_extract(url, PARTS, 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """The path without query and fragment; empty without a scheme."""
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def ruled(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest rule (such as ``example.org/en/``) that fits a host or a parent domain and the path's start, and its verdict."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for text in sorted(rules, key=lambda r: (len(r), r)):
        domain, slash, start = text.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, rules[text]).otherwise(verdict)
    return rule, verdict


def path_templates(paths: DataFrame) -> DataFrame:
    """``paths`` (``host``, ``path``, ``n``, ``labelled``, ``good``; a row for each path) with the column ``template``.

    The tree is generalised from the root down, so that the values below a wildcard are counted for all its branches together.
    A node with fewer paths than a wildcard needs values can hold none further down either. Its paths keep their other
    segments and are done, so only crowded parts of the tree are followed to the end, however deep they are.
    """
    plain = F.regexp_replace(F.regexp_replace("path", "^/", ""), "[0-9]+", "#")
    node, done, depth = ["host", "template"], [], 0
    going = written(paths.select("*", F.split(plain, "/").alias("segments"), F.lit("").alias("template")), "url-segments")
    while not going.isEmpty():
        stepped = going.withColumn("segment", F.get("segments", F.lit(depth)))
        values = stepped.groupBy(*node, "segment").agg(F.sum("n").alias("pages"), F.count("*").alias("n_paths"))
        nodes = values.groupBy(*node).agg(F.count("*").alias("n_values"), F.sum("pages").alias("all_pages"), F.sum("n_paths").alias("all_paths"))
        rare = (F.col("n_values") >= MANY_VALUES) & (F.col("pages") < RARE * F.col("all_pages"))
        steps = (values.join(nodes.where(F.col("all_paths") >= MANY_VALUES), node)
                 .select(*node, "segment", F.when(rare, "*").otherwise(F.col("segment")).alias("step")))
        rest = F.array_join(F.slice("segments", F.lit(depth + 1), F.size("segments")), "/")
        ends = F.col("step").isNull() | (F.size("segments") == depth + 1)
        level = written(stepped.join(steps, [*node, "segment"], "left").select(
            *paths.columns, "segments", F.concat("template", F.lit("/"), F.coalesce("step", rest)).alias("template"), ends.alias("ends")), "url-levels")
        done.append(level.where("ends").select(*paths.columns, "template"))
        going, depth = level.where("not ends").drop("ends"), depth + 1
    return reduce(DataFrame.unionByName, done) if done else going.drop("segments")


def merged_templates(paths: DataFrame, prior: float) -> DataFrame:
    """``host``, ``template``, the ``merged`` template it belongs to and that one's smoothed ``purity``."""
    one = paths.groupBy("host", "template").agg(F.sum("labelled").alias("labelled"), F.sum("good").alias("good"))
    # The last segment without a placeholder is what siblings differ in.
    one = one.withColumn("siblings", F.regexp_replace("template", r"/[^/*#]+((?:/[^/]*[*#][^/]*|/)*)$", "/~$1"))
    pooled = one.groupBy("host", "siblings").agg(F.sum("labelled").alias("all_labelled"), F.sum("good").alias("all_good"))
    smooth = lambda good, n: (F.col(good) + PRIOR_PAGES * prior) / (F.col(n) + PRIOR_PAGES)
    # The shares are compared without the prior. One good and one bad page more on each side keep the error of few pages above 0.
    share = lambda good, n: (F.col(good) + 1) / (F.col(n) + 2)
    spread = lambda good, n: share(good, n) * (1 - share(good, n)) / (F.col(n) + 2)
    error = F.sqrt(spread("good", "labelled") + spread("all_good", "all_labelled"))
    apart = F.abs(share("good", "labelled") - share("all_good", "all_labelled"))
    alike = (F.col("labelled") <= 1) | (apart <= SIMILAR * error)  # a single page can't tell
    joined = one.join(pooled, ["host", "siblings"]).withColumn("merged", F.when(alike, F.col("siblings")).otherwise(F.col("template")))
    purity = joined.groupBy("host", "merged").agg(F.sum("labelled").alias("sum_labelled"), F.sum("good").alias("sum_good"))
    return (joined.select("host", "template", "merged").join(purity, ["host", "merged"])
            .select("host", "template", "merged", smooth("sum_good", "sum_labelled").alias("purity")))


def url_templates(pages: DataFrame, rules: dict[str, str], good: Column | None = None) -> DataFrame:
    """A verdict on every page's URL.

    ``rules`` maps rules to ``allow`` or ``block``. ``good`` tells whether a page is a good one; where it is null, or not
    given, the page has no label. Returns ``page_id``, ``host``, ``path``, ``rule`` (null if none fits), ``verdict`` (the rule's,
    else by the template), ``template`` and ``purity``. A null URL and one without a scheme have an empty host and path and
    share a template. Repeated rows each count and each give a row; no other column is read.
    """
    label = good.cast("int") if good is not None else F.lit(None).cast("int")
    urls = written(pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), label.alias("good")), "urls")
    prior = urls.agg(F.avg("good")).first()[0]
    paths = urls.groupBy("host", "path").agg(F.count("*").alias("n"), F.count("good").alias("labelled"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"))
    known = written(path_templates(paths), "url-paths")
    judged = known.select("host", "path", "template").join(merged_templates(known, 1.0 if prior is None else prior), ["host", "template"])
    rule, verdict = ruled(F.col("host"), F.col("path"), rules)
    own = F.when(F.col("purity") < LEAST_PURITY, "block").otherwise("allow")
    return (urls.select("page_id", "host", "path").join(judged, ["host", "path"])
            .select("page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, own).alias("verdict"),
                    F.col("merged").alias("template"), "purity"))
