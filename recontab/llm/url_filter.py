"""Allow and block rules for URLs.

A rule names a host and the start of a path.  It fits the host with all its
subdomains.  Each URL has a few keys that a rule could have: every suffix of its
host with every start of its path that is as long as some rule's path.  A
blocked Bloom filter of the listed rules drops nearly all of these keys; a join
on the exact keys removes what the filter let through by chance.
"""
from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
BITS_PER_KEY = 6  # in one 64-bit block
MAX_BLOCKS = 1 << 17  # 1 MB: the filter is sent to every task


def rules_table(spark: SparkSession, rules: list[tuple[str, str]]) -> DataFrame:
    """Rules from pairs such as ``("block", "example.com/de/")``: ``rule, verdict``."""
    return spark.createDataFrame([(rule, verdict) for verdict, rule in rules], "rule string, verdict string")


def _lower_ascii(c: Column) -> Column:
    return F.translate(c, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_of(url: Column) -> Column:
    """From behind the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    return _lower_ascii(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    """From behind the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")


def _mask(key: Column) -> Column:
    """The bits of a key within its block."""
    bits = F.xxhash64(key, F.lit("bits"))
    one = F.lit(1).cast("bigint")
    mask = F.lit(0).cast("bigint")
    for k in range(BITS_PER_KEY):
        at = F.shiftrightunsigned(bits, 6 * k).bitwiseAND(F.lit(63)).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", one, at))
    return mask


def bloom_filter(keys: DataFrame, key_col: str, blocks: int) -> list[int]:
    """The 64-bit blocks of a filter of all keys; ``blocks`` bounds its size."""
    found = (keys.groupBy(_block(F.col(key_col), blocks).alias("block"))
             .agg(F.bit_or(_mask(F.col(key_col))).alias("bits")).collect())
    bits = dict(found)
    return [bits.get(k, 0) for k in range(blocks)]


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = ALLOW, id_col: str = "page_id",
               url_col: str = "url") -> DataFrame:
    """Judge every URL by the longest rule that fits it.

    Returns id, ``host``, ``path``, ``rule`` and ``verdict``.  A rule fits if the
    URL's path starts with the rule's, which begins with its slash; a URL without
    a path therefore fits none.  URLs that no rule fits get ``otherwise``.  Null
    URLs and URLs without ``://`` have an empty host and path.  Repeated rows are
    judged each; other columns are ignored.  Rules are taken with A-Z of the host
    in lower case; of equal rules with different verdicts, ``block`` wins.
    """
    slash = F.instr("rule", "/")
    listed = (rules.where(F.col("rule").contains("/"))
              .select("rule", "verdict", F.concat(_lower_ascii(F.expr("left(rule, instr(rule, '/') - 1)")),
                                                  F.expr("substr(rule, instr(rule, '/'))")).alias("key"),
                      (F.length("rule") - slash + 1).alias("path_length"))
              .groupBy("key").agg(F.max(F.struct("verdict", "rule")).alias("best"),
                                  F.max("path_length").alias("path_length")))
    stats = listed.agg(F.count("*"), F.collect_set("path_length")).first()
    blocks = min(MAX_BLOCKS, 1 << max(4, (stats[0] // 4).bit_length()))
    filter_blocks = F.array(*[F.lit(b).cast("bigint") for b in bloom_filter(listed, "key", blocks)]) \
        if blocks <= 1024 else F.from_json(F.lit(str(bloom_filter(listed, "key", blocks))), "array<bigint>")
    lengths = F.array(*[F.lit(n) for n in sorted(stats[1])]) if stats[1] else F.array().cast("array<int>")

    urls = pages.select(F.col(id_col).alias("page"), F.col(url_col).alias("address"))
    parts = urls.select("page", host_of(F.col("address")).alias("host"), path_of(F.col("address")).alias("path"))
    distinct = parts.select("host", "path").distinct()
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    starts = F.transform(F.filter(lengths, lambda n: n <= F.length("path")),
                         lambda n: F.substring(F.col("path"), F.lit(1), n))
    keys = distinct.select("host", "path", F.explode(F.flatten(F.transform(
        suffixes, lambda s: F.transform(starts, lambda p: F.concat(s, p))))).alias("key"))
    mask = _mask(F.col("key"))
    possible = keys.where(F.element_at(filter_blocks, _block(F.col("key"), blocks) + 1).bitwiseAND(mask) == mask)
    fitting = (possible.join(listed, "key").groupBy("host", "path")
               .agg(F.max_by("best", F.struct(F.length("key"), F.col("key"))).alias("best")))
    return (parts.join(fitting, ["host", "path"], "left")
            .select(F.col("page").alias(id_col), "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict")))
