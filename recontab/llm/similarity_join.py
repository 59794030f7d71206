"""Joining documents whose sets of word shingles have a Jaccard similarity of at least 0.8.

Documents with equal sets are one node.  Nodes are partitioned into groups of
similar ones by a MinHash value.  A token-group matrix holds which groups have a
shingle: a node and a group can only match if they share one of the few shingles
in the node's prefix, and each group's union of shingles, kept as a bitmap, bounds
how many the two share.  A group is opened, with its members' texts, only for the
nodes that pass this bound; there, bitmaps and then exact sets decide.

Order matters for prefixes only: shingles that many documents have come last, so
that common passages bring nothing together.
"""
from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import broadcast_if_small, materialize
from .batches import map_columns
from .components import connected_components
from .shingles import WordHasher, mix

NUMERATOR, DENOMINATOR = 8, 10  # similarity that links two documents
COMMON = 24  # documents that have a shingle in their prefix from which it counts as common
MAX_COMMON = 1 << 18  # common shingles that are told apart: 2 MB for each task
TILE_SHINGLES = 2_000_000  # shingles of a group that one task opens at a time
MAX_SENT_IDS = 4_000_000  # ids sent to all executors, so that the texts stay where they are
_U = np.uint64


def _prefix(tokens: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first shingles in order: two sets that are similar enough share one of theirs.

    Also the shingles that tell a set's group: the common ones where they are most
    of it, so that the copies of one text meet whatever was changed in each.
    """
    size = len(tokens) - -(-NUMERATOR * len(tokens) // DENOMINATOR) + 1
    if len(common) and len(tokens):
        late = common[np.minimum(np.searchsorted(common, tokens), len(common) - 1)] == tokens
        if late[:size].any():
            most = 2 * np.count_nonzero(late) >= len(tokens)
            return np.concatenate([tokens[~late], tokens[late]])[:size], tokens[late] if most else tokens
    return tokens[:size], tokens


def _node(tokens: np.ndarray) -> int:
    """A hash of the whole set."""
    return int(mix(mix(tokens).sum(keepdims=True) + _U(len(tokens))).view("i8")[0])


def _bits(n: int) -> int:
    return min(1 << 15, max(256, 1 << (2 * n).bit_length()))


def _bitmap(tokens: np.ndarray, bits: int) -> np.ndarray:
    """A set hashed to so many bits, as 64-bit words."""
    flags = np.zeros(bits, bool)
    flags[(tokens >> _U(20)).astype("i8") & (bits - 1)] = True
    return np.packbits(flags).view("u8")


def _common(docs: DataFrame, text_col: str, rounds: int = 2) -> np.ndarray:
    """Shingles that stand in the prefixes of many documents, over all documents.

    A batch tells of those that two of its documents share.  Putting them last
    changes the prefixes, so the search is repeated.
    """
    known = np.zeros(0, "u8")
    for _ in range(rounds):
        sent = docs.sparkSession.sparkContext.broadcast(known)

        def start(sent=sent):
            hasher = WordHasher()

            def step(texts):
                heads = [_prefix(s, sent.value)[0] for s in hasher.sets(texts)]
                tokens, n = np.unique(np.concatenate(heads), return_counts=True)
                keep = (n > 1) & ~np.isin(tokens, sent.value)
                return {"token": tokens[keep].view("i8"), "n": n[keep]}
            return step

        counts = map_columns(docs.select(text_col), "token bigint, n bigint", start).groupBy("token").agg(F.sum("n").alias("n"))
        found = (counts.where(F.col("n") >= COMMON).orderBy(F.desc("n"), "token")
                 .limit(MAX_COMMON - len(known)).toArrow()["token"].to_numpy())
        if not len(found):
            break
        known = np.union1d(known, found.view("u8"))
    return known


def _profiles(docs: DataFrame, common: np.ndarray, id_col: str, text_col: str) -> DataFrame:
    """For each document: its node, size, group, bitmap and prefix."""
    sent = docs.sparkSession.sparkContext.broadcast(common)

    def start():
        hasher = WordHasher()

        def step(keys, texts):
            sets = hasher.sets(texts)
            out = {"doc": keys, "n": [len(s) for s in sets], "node": [], "grp": [], "bitmap": [], "prefix": []}
            for s in sets:
                head, telling = _prefix(s, sent.value)
                out["node"].append(_node(s))
                out["grp"].append(int(mix(telling ^ _U(0xA5A5A5A5)).min(initial=_U(2**64 - 1)).view("i8")))
                out["bitmap"].append(_bitmap(s, _bits(len(s))).view("i8"))
                out["prefix"].append(head.view("i8"))
            return out
        return step

    return map_columns(docs.select(id_col, text_col),
                       "doc bigint, n bigint, node bigint, grp bigint, bitmap array<bigint>, prefix array<bigint>", start)


def _missing(query: np.ndarray, group: np.ndarray) -> int:
    """At least so many of the query's shingles are not in the group.

    Bitmaps of different widths are compared at the narrower one.
    """
    words = min(len(query), len(group))
    query, group = (np.bitwise_or.reduce(x.reshape(-1, words), axis=0) for x in (query, group))
    return int(np.bitwise_count(query & ~group).sum())


def _unions(maps: DataFrame) -> DataFrame:
    """The union of the bitmaps of each group, as wide as its narrowest one: ``other, tokens``."""
    groups = maps.groupBy("grp").agg(F.count("*").alias("members"), F.min(F.size("bitmap")).alias("words"))
    marked = maps.select("grp", "bitmap").join(groups, "grp")
    single = marked.where("members = 1").select(F.col("grp").alias("other"), F.col("bitmap").alias("tokens"))
    words = (marked.where("members > 1").select("grp", "words", F.posexplode("bitmap").alias("pos", "word"))
             .groupBy("grp", (F.col("pos") % F.col("words")).alias("pos")).agg(F.bit_or("word").alias("word")))
    union = words.groupBy(F.col("grp").alias("other")).agg(  # 512 words at most
        F.transform(F.array_sort(F.collect_list(F.struct("pos", "word"))), lambda x: x["word"]).alias("tokens"))
    return single.unionAll(union)


def _qualifying(pairs: DataFrame) -> DataFrame:
    """Keep the pairs of a node and a group whose bitmaps allow a link."""
    def start():
        def step(nodes, groups, sizes, maps, unions):
            keep = [k for k, n in enumerate(sizes) if DENOMINATOR * (
                n - _missing(np.array(maps[k]).view("u8"), np.array(unions[k]).view("u8"))) >= NUMERATOR * n]
            return {"node": [nodes[k] for k in keep], "grp": [groups[k] for k in keep]}
        return step

    return map_columns(pairs.select("node", "other", "n", "bitmap", "tokens"), "node bigint, grp bigint", start)


def _open(tile: pa.Table) -> pa.Table:
    """Links between the two parts of a group that a tile holds (or within its one part)."""
    low, high = tile["low"][0].as_py(), tile["high"][0].as_py()
    hashed = WordHasher().sets(tile["text"].to_pylist())
    found = {n: (s, part) for n, s, part in zip(tile["node"].to_pylist(), hashed, tile["part"].to_pylist())
             if _node(s) == n}  # a repeated id may bring other texts
    nodes = sorted(found, key=lambda n: len(found[n][0]))
    sets, part = [found[n][0] for n in nodes], np.array([found[n][1] for n in nodes])
    sizes = np.array([len(s) for s in sets])
    links, root = [], np.arange(len(nodes))
    maps = np.stack([_bitmap(s, _bits(int(np.median(sizes)))) for s in sets]) if nodes else None
    for k in range(1, len(nodes)):
        others = np.arange(np.searchsorted(sizes[:k], -(-NUMERATOR * sizes[k] // DENOMINATOR)), k)
        others = others[(root[others] != root[k]) & (part[others] == (high if part[k] == low else low))]
        if not len(others):
            continue
        mine_only = np.bitwise_count(maps[k] & ~maps[others]).sum(axis=1, dtype="i8")
        others_only = np.bitwise_count(~maps[k] & maps[others]).sum(axis=1, dtype="i8")
        most = np.minimum(sizes[k] - mine_only, sizes[others] - others_only)
        for o in others[DENOMINATOR * most >= NUMERATOR * (sizes[k] + sizes[others] - most)][::-1]:
            if root[o] == root[k]:
                continue
            shared = len(np.intersect1d(sets[k], sets[o], assume_unique=True))
            if DENOMINATOR * shared >= NUMERATOR * (sizes[k] + sizes[o] - shared):
                links.append((nodes[k], nodes[o]))
                root[root == root[k]] = root[o]
    return pa.table({"a": pa.array([x[0] for x in links], pa.int64()), "b": pa.array([x[1] for x in links], pa.int64())})


def _tiles(nodes: DataFrame, guests: DataFrame) -> DataFrame:
    """Who meets whom in which task: ``node, doc, grp, part, low, high``.

    Members of a group fall into parts 0, 1 and so on, guests into parts -1, -2
    and so on; each part holds about ``TILE_SHINGLES``.  A tile compares two parts
    of members, one with itself, or one with a part of guests.
    """
    visits = guests.join(nodes.select("node", "doc", "n"), "node")
    def parts(total: str):
        return F.ceil(F.col(total) / TILE_SHINGLES).cast("int")
    groups = (nodes.groupBy("grp").agg(F.count("*").alias("members"), F.sum("n").alias("total"))
              .join(visits.groupBy("grp").agg(F.sum("n").alias("visiting")), "grp", "left")
              .where("members > 1 or visiting > 0")
              .select("grp", "members", parts("total").alias("own"), F.coalesce(parts("visiting"), F.lit(0)).alias("foreign")))
    meets = F.expr("explode(filter(sequence(-foreign, own - 1), k -> k < 0 or members > 1))")
    members = (nodes.join(groups, "grp")
               .select("node", "doc", "grp", F.expr("pmod(hash(node), own)").alias("part"), meets.alias("k"))
               .select("node", "doc", "grp", "part", F.least("part", "k").alias("low"), F.greatest("part", "k").alias("high")))
    visitors = (visits.join(groups, "grp")
                .select("node", "doc", "grp", F.expr("-1 - pmod(hash(node), foreign)").alias("part"),
                        F.expr("explode(sequence(0, own - 1))").alias("high"))
                .select("node", "doc", "grp", "part", F.col("part").alias("low"), "high"))
    return members.unionByName(visitors)


def _near(least: str, most: str, other_least: str, other_most: str) -> Column:
    """Whether sets of sizes in the two ranges can be similar enough."""
    return ((DENOMINATOR * F.col(other_most) >= NUMERATOR * F.col(least))
            & (DENOMINATOR * F.col(most) >= NUMERATOR * F.col(other_least)))


def _visits(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """The nodes and the other groups that share a shingle: ``node, other``.

    Of two groups, the members of the one with fewer visit the other, so that a
    group of many copies receives its neighbours and sends nobody out.
    """
    members = nodes.groupBy("grp").agg(F.count("*").alias("members"))
    matrix = materialize(rows.groupBy("token", "grp").agg(F.min("n").alias("least"), F.max("n").alias("most"))
                         .join(members, "grp"), "token-groups")
    hosts = matrix.select("token", *(F.col(c).alias(f"other_{c}") for c in ("grp", "least", "most", "members")))
    meetings = (matrix.join(hosts, "token")
                .where("members < other_members or members = other_members and grp < other_grp")
                .where(_near("least", "most", "other_least", "other_most"))
                .select("token", "grp", "other_grp", "other_least", "other_most"))
    return (rows.join(meetings, ["token", "grp"]).where(_near("n", "n", "other_least", "other_most"))
            .select("node", F.col("other_grp").alias("other")).distinct())


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The component of every document under links of similarity 0.8 or more.

    Returns id, ``n_shingles`` (distinct five-word shingles; the whole text if it has
    fewer words) and ``component_id``, the smallest id that links reach from the
    document.  Null texts and texts without words have no shingles and link with
    nothing.  Ids are integers; repeated rows are all returned, and rows of one id
    with different texts link only if their texts do.  A row without an id links
    with equal texts only.  Other columns are ignored.
    """
    docs = docs.select(F.col(id_col).cast("bigint").alias("doc"), F.col(text_col).alias("text"))
    profiles = materialize(_profiles(docs, _common(docs, "text"), "doc", "text"), "shingle-profiles")
    nodes = materialize(profiles.where("n > 0").groupBy("node").agg(
        F.min("doc").alias("doc"), F.max("n").alias("n"), F.max("grp").alias("grp")), "shingle-nodes")

    listed = profiles.where("n > 0").select("node", "grp", "n", F.explode("prefix").alias("token"))
    of_token = Window.partitionBy("token")
    rows = materialize(listed.repartition("token").distinct()
                       .withColumns({"x": F.min("grp").over(of_token), "y": F.max("grp").over(of_token)})
                       .where("x < y").drop("x", "y"), "shared-shingles")
    met = _visits(rows, nodes)
    maps = profiles.join(nodes.select("node", "doc"), ["node", "doc"]).select("node", "grp", "n", "bitmap")
    guests = materialize(_qualifying(
        met.join(maps.select("node", "n", "bitmap"), "node").join(_unions(maps), "other")).distinct(), "guests")

    tiles = materialize(_tiles(nodes, guests), "tiles")
    opened = docs.join(broadcast_if_small(tiles.select("doc").distinct(), MAX_SENT_IDS), "doc", "left_semi")
    links = tiles.join(opened, "doc").groupBy("grp", "low", "high").applyInArrow(_open, "a bigint, b bigint")
    reached = connected_components(links)
    whole = nodes.join(reached, "node", "left").withColumn("component", F.coalesce("component", "node"))
    first = whole.groupBy("component").agg(F.min("doc").alias("first"))
    of_node = whole.join(first, "component").select("node", "first")
    return (profiles.select("doc", "n", "node").join(of_node, "node", "left")
            .select(F.col("doc").alias(id_col), F.col("n").alias("n_shingles"),
                    F.coalesce("first", "doc").alias("component_id")))


def one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Of each component of similar documents, the one with the smallest id.

    All columns stay as they are.  Documents without words and rows without an id
    stay; of rows that repeat both id and text, one stays.
    """
    found = materialize(similar_documents(docs, id_col, text_col), "components")
    later = found.where(F.col(id_col) != F.col("component_id")).select(id_col).distinct()
    again = found.where("n_shingles > 0").groupBy(id_col).count().where("count > 1").select(id_col)
    kept = docs.join(broadcast_if_small(later, MAX_SENT_IDS), id_col, "left_anti").select(docs.columns)
    again = materialize(again.where(F.col(id_col).isNotNull()), "repeated-ids")
    if again.isEmpty():
        return kept
    again = broadcast_if_small(again, MAX_SENT_IDS)
    repeated = kept.join(again, id_col, "left_semi").select(docs.columns).dropDuplicates([id_col, text_col])
    return kept.join(again, id_col, "left_anti").select(docs.columns).unionByName(repeated)
