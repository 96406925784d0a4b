"""URL filtering by a curated list, extended by association rules that Spark's FP-growth mines.

The list decides the addresses it covers. Those addresses are also the labelled examples: FP-growth
finds combinations of URL tokens (parts of the host, folders, query keys) that go with one verdict,
and rules of enough support and confidence judge the addresses that the list doesn't cover. Rules are matched by an
inverted index: each is filed under its rarest token and compared only with addresses that
have it. Only DataFrame functions and Spark's own mining are used.
"""

from __future__ import annotations

import string

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.texts import stored

ALLOW, BLOCK = "allow", "block"
VERDICT = "verdict="


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host (A-Z in lower case) and the path of a URL; both empty for null or without "://"."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def listed_rule(host: Column, path: Column, rules: dict[tuple[str, str], str]) -> tuple[Column, Column]:
    """The longest rule (host and path start) that fits, as text, and its verdict; null if none does.

    A rule fits its host and all subdomains of it, for paths that begin with the rule's.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for (rule_host, rule_path), decision in sorted(rules.items(), key=lambda r: len(r[0][0] + r[0][1])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        rule = F.when(fits, rule_host + rule_path).otherwise(rule)
        verdict = F.when(fits, decision).otherwise(verdict)
    return rule, verdict


def url_tokens(url: Column, host: Column, path: Column) -> Column:
    """The distinct tokens of a URL: its host's labels, the names of its folders and its query's keys.
    Numbers are left out."""
    def marked(mark: str, parts: Column) -> Column:
        named = F.filter(parts, lambda p: (p != "") & ~p.rlike(r"^[0-9]+(\.[a-z]+)?$"))
        return F.transform(named, lambda p: F.concat(F.lit(mark), p))

    query = F.regexp_extract(F.coalesce(url, F.lit("")), r"\?([^#]*)", 1)
    keys = F.transform(F.split(query, "&"), lambda p: F.substring_index(p, "=", 1))
    return F.array_sort(F.array_distinct(F.concat(
        marked("host:", F.split(host, r"\.")), marked("path:", F.split(path, "/")), marked("key:", keys))))


def token_classes(labelled: DataFrame, min_support: float) -> DataFrame:
    """Tokens that ``min_support`` of all rows have at least, each with its class: token, class.

    Tokens that occur in exactly the same rows are one class, named after the first of them. Mining classes instead
    of tokens gives the same rules, but not once for every subset of, say, a shop's 20 query keys.
    ``labelled`` has id and tokens.
    """
    row = F.xxhash64("id")
    seen = labelled.select("id", F.explode("tokens").alias("token")).groupBy("token").agg(
        F.count("*").alias("rows"), F.sum(row.cast("decimal(20,0)")).alias("sum"), F.bit_xor(row).alias("xor"))
    frequent = seen.where(F.col("rows") >= min_support * labelled.count())
    return (frequent.groupBy("rows", "sum", "xor").agg(F.array_sort(F.collect_list("token")).alias("tokens"))
            .select(F.explode("tokens").alias("token"), F.col("tokens")[0].alias("class")))


def mine_rules(labelled: DataFrame, *, min_support: float = 0.002, min_confidence: float = 0.8) -> DataFrame:
    """Association rules from tokens to a verdict: tokens, verdict, confidence, support and key, the rarest token.

    ``labelled`` has the columns tokens and verdict. Support is a rule's share of all rows.
    """
    items = F.concat("tokens", F.array(F.concat(F.lit(VERDICT), "verdict")))
    baskets = stored(labelled.select(items.alias("items")), "labelled-addresses")
    if baskets.isEmpty():
        return baskets.select(F.col("items").alias("tokens"), F.lit("").alias("verdict"),
                              F.lit(0.0).alias("confidence"),
                              F.lit(0.0).alias("support"), F.lit("").alias("key"))
    mined = FPGrowth(itemsCol="items", minSupport=min_support,
                     minConfidence=min_confidence).fit(baskets).associationRules
    found = mined.where(F.col("consequent")[0].startswith(VERDICT)).select(
        F.monotonically_increasing_id().alias("rule"), F.col("antecedent").alias("tokens"),
        F.substring_index(F.col("consequent")[0], "=", -1).alias("verdict"), "confidence", "support")
    found = stored(found, "mined-rules")
    counts = baskets.select(F.explode("items").alias("token")).groupBy("token").count()
    rarest = (found.select("rule", F.explode("tokens").alias("token")).join(counts, "token")
              .groupBy("rule").agg(F.min(F.struct("count", "token")).alias("least")))
    return stored(found.join(rarest, "rule").select("tokens", "verdict", "confidence", "support",
                                                    F.col("least.token").alias("key")), "url-rules")


def judge_urls(pages: DataFrame, rules: dict[tuple[str, str], str], *, url_col: str = "url",
               min_support: float = 0.002, min_confidence: float = 0.8) -> DataFrame:
    """Add host, path, rule (from the list, or null), verdict, and learned: the tokens that decided without the list.

    Of several learned rules that match, the surest decides, then the one with more tokens,
    then the one with more support; on a tie it is to allow. An address that no rule covers is
    allowed, as are null and malformed ones. Columns with one of the added names are replaced.
    """
    host, path = host_and_path(pages[url_col])
    added = ["host", "path", "rule", "verdict", "learned"]
    kept = [pages[c] for c in pages.columns if c.lower() not in added]
    split = pages.select(*kept, host.alias("host"), path.alias("path"),
                         url_tokens(pages[url_col], host, path).alias("_tokens"))
    rule, verdict = listed_rule(F.col("host"), F.col("path"), rules)
    listed = split.withColumns({"rule": rule, "_listed": verdict})
    examples = listed.where(F.col("_listed").isNotNull())
    labelled = stored(examples.select(F.monotonically_increasing_id().alias("id"), F.col("_tokens").alias("tokens"),
                                      F.col("_listed").alias("verdict")), "labelled-addresses")
    classes = stored(token_classes(labelled, min_support), "url-token-classes")
    merged = (labelled.select("id", "verdict", F.explode_outer("tokens").alias("token")).join(classes, "token", "left")
              .groupBy("id", "verdict").agg(F.collect_set("class").alias("tokens")))
    learned = mine_rules(merged, min_support=min_support, min_confidence=min_confidence)

    # Addresses that differ only in numbers have the same tokens and are matched once.
    kinds = listed.where(F.col("_listed").isNull()).select(F.col("_tokens").alias("have")).distinct()
    named = (kinds.select("have", F.explode("have").alias("token")).join(classes, "token").groupBy("have")
             .agg(F.collect_set("class").alias("classes"), F.collect_set(F.struct("token", "class")).alias("named")))
    matches = (named.withColumn("key", F.explode("classes")).join(learned, "key")
               .where(F.size(F.array_except("tokens", "classes")) == 0))
    order = F.struct("confidence", F.size("tokens"), "support", F.col("verdict") == ALLOW, "tokens")
    deciding = F.array_sort(F.transform(F.filter("named", lambda n: F.array_contains("tokens", n["class"])),
                                        lambda n: n["token"]))
    best = matches.groupBy("have").agg(F.max_by(F.struct("verdict", deciding.alias("tokens")), order).alias("_best"))
    judged = listed.join(best, listed["_tokens"] == best["have"], "left")
    by_rule = F.when(F.col("_listed").isNull(), F.col("_best.tokens"))
    return judged.withColumns({"verdict": F.coalesce("_listed", "_best.verdict", F.lit(ALLOW)),
                               "learned": by_rule}).drop(
        "_tokens", "_listed", "_best", "have")
