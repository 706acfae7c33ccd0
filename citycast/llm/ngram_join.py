"""Texts that share most of their word n-grams, joined by Jaccard similarity.

Hashing a text's n-grams into groups and counting each group gives a point. The
overlap of two texts is at most the sum of the smaller coordinates of their
points, and the overlap with anything inside a box of points is bounded by the
box's upper corner. An R-tree over the points so finds the texts that may be
similar; the pairs that remain are verified on their full n-gram sets.

One tree over a whole corpus would compare every text with all others of its
length. The corpus is therefore divided first, without losing a pair: similar
texts share an n-gram among the rarest fifth of theirs, so texts meet only
around such n-grams, and each meeting group has its own tree. How rare an n-gram
is comes from a table of counts of fixed size over the whole corpus.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citycast.llm.components import connected_components
from citycast.llm.filters import may_hold, merged, merged_filters, sliced, slices
from citycast.llm.store import stored

WORDS = 5
PERCENT = 80
COUNT_CELLS = 1 << 20
#: Bits of the filter that picks the texts whose n-gram sets are compared.
WANTED_BITS = 1 << 24
#: The filter of n-grams around which texts meet has a bit for each value of an n-gram's highest bits. Its
#: lowest ones say how rare it is, so rare n-grams are alike in them.
MEETING_BITS = 25
#: Coordinates of a point. Unrelated texts are told apart while their groups hold a few n-grams each.
GROUPS = 256
FANOUT = 16
#: Most texts compared in one task's group; larger groups are divided.
GROUP_TEXTS = 2000
_MIX = np.uint64(0x9E3779B97F4A7C15)


def ngram_set(text: str | None, words: int = WORDS) -> np.ndarray:
    """Sorted hashes of a text's distinct word n-grams.

    A-Z are lower-cased and words are runs without ASCII white space. A text
    with fewer words is one n-gram of all of them; without words it has none.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    size = min(words, len(found))
    out = np.full(len(found) - size + 1, size, np.uint64)
    for k in range(size):
        out = (out ^ (out >> np.uint64(29))) * _MIX + hashes[k:len(found) - size + 1 + k]
    return np.unique((out ^ (out >> np.uint64(32))) * _MIX)


def least_overlap(sizes, percent: int):
    """Fewest common n-grams of sets whose sizes add up to ``sizes``, for ``percent`` similarity."""
    return -(-percent * sizes // (100 + percent))


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets reach the similarity exactly."""
    small, large = (a, b) if len(a) < len(b) else (b, a)
    at = np.minimum(np.searchsorted(large, small), len(large) - 1)
    common = int((large[at] == small).sum())
    return 100 * common >= percent * (len(a) + len(b) - common)


def group_counts(grams: np.ndarray) -> np.ndarray:
    """The point of a set: how many of its n-grams hash into each group."""
    return np.bincount((grams % np.uint64(GROUPS)).astype(np.int64), minlength=GROUPS)


def pack_point(counts: np.ndarray) -> bytes:
    """A point as 32-bit counts, bytes of equal weight together, as the high ones are nearly always zero."""
    return counts.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def unpack_points(packed: list[bytes]) -> np.ndarray:
    """One row per packed point."""
    planes = np.frombuffer(b"".join(packed), np.uint8).reshape(-1, 4, GROUPS)
    return np.ascontiguousarray(planes.transpose(0, 2, 1)).view("<u4")[:, :, 0]


class CountTree:
    """R-tree over the group counts of n-gram sets.

    Points are packed by size and then by coordinates, ``FANOUT`` to a box. A
    box keeps its upper corner and the smallest and largest set size in it.
    """

    def __init__(self, points: np.ndarray, percent: int):
        sizes = points.sum(1, dtype=np.int64)
        self.percent, self.points = percent, points.astype(np.min_scalar_type(points.max()))
        self.sizes = sizes
        self.order = np.lexsort((self.points[:, 1], self.points[:, 0], sizes))
        upper, least, most = self.points[self.order], sizes[self.order], sizes[self.order]
        self.levels = [(upper, least, most)]
        while len(upper) > FANOUT:
            starts = np.arange(0, len(upper), FANOUT)
            upper = np.maximum.reduceat(upper, starts)
            least, most = np.minimum.reduceat(least, starts), np.maximum.reduceat(most, starts)
            self.levels.append((upper, least, most))

    def search(self, i: int) -> np.ndarray:
        """Numbers of the sets that may be similar to set ``i``."""
        point, size = self.points[i], self.sizes[i]
        at = np.arange(len(self.levels[-1][0]))
        for level in range(len(self.levels) - 1, -1, -1):
            upper, least, most = self.levels[level]
            fits = (self.percent * least[at] <= 100 * size) & (100 * most[at] >= self.percent * size)
            at = at[fits]
            bound = np.minimum(upper[at], point).sum(1, dtype=np.int64)
            at = at[bound >= least_overlap(size + least[at], self.percent)]
            if level:
                at = (at[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                at = at[at < len(self.levels[level - 1][0])]
        return self.order[at]


def join_group(sets: list[np.ndarray], asks: np.ndarray, percent: int) -> np.ndarray:
    """For each set, the first set that it is linked to, directly or over others.

    Only the sets marked in ``asks`` search the tree. Sets already linked are
    not compared again, so a large group of near copies takes few comparisons.
    """
    tree, root = CountTree(np.stack([group_counts(s) for s in sets]), percent), np.arange(len(sets))
    for i in np.flatnonzero(asks):
        near = tree.search(i)
        while len(near := near[root[near] != root[i]]):
            j, near = near[0], near[1:]
            if similar(sets[i], sets[j], percent):
                a, b = sorted((root[i], root[j]))
                root[root == b] = a
    return root


def _add_counts(a: bytes | None, b: bytes | None) -> bytes | None:
    """Sum of two count tables of 32-bit cells; full cells stay full."""
    if a is None or b is None:
        return a or b
    total = np.frombuffer(a, np.uint32).astype(np.uint64) + np.frombuffer(b, np.uint32)
    return np.minimum(total, 0xFFFFFFFF).astype(np.uint32).tobytes()


def _portions(texts: pa.Array, words: int, most: int = 1_000_000):
    """The texts' n-gram sets in lists of about ``most`` n-grams."""
    some, size = [], 0
    for t in texts:
        some.append(ngram_set(t.as_py(), words))
        size += len(some[-1])
        if size >= most:
            yield some
            some, size = [], 0
    if some:
        yield some


def ngram_counts(texts: DataFrame, words: int = WORDS) -> bytes:
    """How many rows' n-grams fall into each of ``COUNT_CELLS`` cells, over all of ``texts(text)``."""
    def count(batches):
        total = np.zeros(COUNT_CELLS, np.uint32)
        for batch in batches:
            for some in _portions(batch.column(0), words):
                cells = (np.concatenate(some) % np.uint64(COUNT_CELLS)).astype(np.int64)
                total += np.bincount(cells, minlength=COUNT_CELLS).astype(np.uint32)
        yield sliced(total.tobytes())

    return b"".join(merged(texts.mapInArrow(count, "slice long, part binary"), _add_counts)) or bytes(4 * COUNT_CELLS)


def rarest(grams: np.ndarray, counts: np.ndarray, percent: int) -> np.ndarray:
    """The rarest n-grams of a set, enough that two similar sets have one of them in common."""
    order = np.lexsort((grams, counts[grams % np.uint64(len(counts))]))
    return grams[order[:len(grams) - -(-percent * len(grams) // 100) + 1]]


def _digest(grams: np.ndarray) -> bytes | None:
    return xxhash.xxh3_128_digest(grams.tobytes()) if len(grams) else None


def _text_prints(texts: DataFrame, counts: bytes, percent: int, words: int) -> DataFrame:
    """Each row's id, number of n-grams, digest of its set, its point, and its rarest n-grams."""
    shared = texts.sparkSession.sparkContext.broadcast(counts)

    def run(batches):
        table = np.frombuffer(shared.value, np.uint32)
        for batch in slices(batches):
            sets = [ngram_set(t.as_py(), words) for t in batch.column(1)]
            rare = [rarest(s, table, percent).view(np.int64) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(map(_digest, sets), pa.binary()),
                 pa.array([pack_point(group_counts(s)) for s in sets], pa.binary()),
                 pa.array(rare, pa.list_(pa.int64()))], ["id", "n", "digest", "point", "rare"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(run, f"id {kind}, n long, digest binary, point binary, rare array<long>")


def _shared_only(prints: DataFrame, centers: DataFrame) -> DataFrame:
    """``row`` and ``gram`` of the rarest n-grams that ``centers(gram)`` may hold.

    Most n-grams are in one text only; the filter keeps them out of the shuffle
    that follows. It lets a few others through, which the join then drops.
    """
    place = lambda grams: grams.view(np.uint64) >> np.uint64(64 - MEETING_BITS)

    def mark(batches):
        flags = np.zeros(1 << MEETING_BITS, bool)
        for batch in batches:
            flags[place(batch.column(0).to_numpy())] = True
        yield sliced(np.packbits(flags).tobytes())

    either = lambda a, b: (np.frombuffer(a, np.uint8) | np.frombuffer(b, np.uint8)).tobytes()
    marks = centers.select("gram").mapInArrow(mark, "slice long, part binary")
    bits = b"".join(merged(marks, either)) or bytes((1 << MEETING_BITS) // 8)
    shared = prints.sparkSession.sparkContext.broadcast(bits)

    def keep(batches):
        flags = np.unpackbits(np.frombuffer(shared.value, np.uint8)).view(bool)
        for batch in batches:
            rare = batch.column(1)
            grams = rare.flatten().to_numpy()
            rows = np.repeat(batch.column(0).to_numpy(), rare.value_lengths().to_numpy())
            hit = flags[place(grams)]
            yield pa.RecordBatch.from_arrays([pa.array(rows[hit]), pa.array(grams[hit])], ["row", "gram"])

    return prints.select("row", "rare").mapInArrow(keep, "row long, gram long")


def _sets_of(texts: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """``node`` and its n-grams for every row of ``wanted(digest, node)``, read from the texts once more."""
    once, _ = merged_filters(wanted.select("digest"), lambda batch: ({d} for d in batch.column(0).to_pylist()),
                             WANTED_BITS)
    shared = texts.sparkSession.sparkContext.broadcast(once)

    def run(batches):
        for batch in slices(batches):
            sets = [s for t in batch.column(0) if len(s := ngram_set(t.as_py(), words))]
            digests = [_digest(s) for s in sets]
            hit = np.flatnonzero(may_hold(shared.value, digests))
            yield pa.RecordBatch.from_arrays([pa.array([digests[i] for i in hit], pa.binary()),
                                              pa.array([sets[i].tobytes() for i in hit], pa.binary())], ["digest", "grams"])

    found = texts.select("text").mapInArrow(run, "digest binary, grams binary").dropDuplicates(["digest"])
    return found.join(wanted, "digest").select("node", "grams")


def _with_neighbours(groups: DataFrame, percent: int) -> DataFrame:
    """``center`` and ``node`` of ``(center, node, point)`` where the group's tree finds another text in reach."""
    def run(table: pa.Table) -> pa.Table:
        tree = CountTree(unpack_points(table["point"].to_pylist()), percent)
        near = pa.array([len(tree.search(i)) > 1 for i in range(table.num_rows)])
        return table.select(["center", "node"]).filter(near)

    return groups.groupBy("center").applyInArrow(run, "center long, node long")


def _compare(groups: DataFrame, percent: int) -> DataFrame:
    """Run :func:`join_group` on each group of ``(center, part, node, asks, grams)``.

    Returns ``center``, ``node`` and ``root``, the node that it is linked to. A
    group's centre comes first, so what is linked to it has it as root.
    """
    def run(table: pa.Table) -> pa.Table:
        center, nodes = table["center"][0].as_py(), table["node"].to_numpy()
        asks, grams = table["asks"].to_numpy(), table["grams"]
        order = np.lexsort((~asks, nodes, nodes != center))
        order = order[np.r_[True, np.diff(nodes[order]) != 0]]
        sets = [np.frombuffer(grams[int(i)].as_buffer(), np.uint64) for i in order]
        nodes = nodes[order]
        return pa.table({"center": pa.array(np.full(len(nodes), center)), "node": pa.array(nodes),
                         "root": pa.array(nodes[join_group(sets, asks[order], percent)])})

    return groups.groupBy("center", "part").applyInArrow(run, "center long, node long, root long")


def _join_groups(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all similar texts within each group of ``members(center, node)``.

    Groups of over ``GROUP_TEXTS`` texts are divided into parts that all hold
    the centre. Texts that no part links to the centre then meet every part.
    """
    members = stored(members, "ngram_groups")
    sizes = (members.groupBy("center").agg(F.count(F.lit(1)).alias("texts")).filter("texts > 1")
             .select("center", F.ceil(F.col("texts") / GROUP_TEXTS).alias("parts")))
    members = members.join(sizes, "center")
    part = F.pmod(F.xxhash64("node"), F.col("parts"))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    spread = members.filter("node <> center").withColumn("part", part).unionByName(
        members.filter("node = center").withColumn("part", every("parts")))
    first = stored(_compare(spread.withColumn("asks", F.lit(True)).join(sets, "node"), percent), "ngram_links")

    links = lambda found: stored(found.filter("node <> root").select(
        F.col("node").alias("a"), F.col("root").alias("b")), "ngram_links")
    loose = stored(first.filter("root <> center").join(sizes.filter("parts > 1"), "center")
                   .select("center", "node", "parts").distinct(), "ngram_loose")
    if loose.isEmpty():
        return links(first)
    blocks = loose.groupBy("center").agg(F.ceil(F.count(F.lit(1)) / GROUP_TEXTS).alias("blocks"))
    loose = loose.join(blocks, "center").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
    asking = loose.withColumn("own", every("parts")).withColumn("asks", F.lit(True))
    asked = (members.join(blocks, "center").withColumn("own", part).withColumn("block", every("blocks"))
             .withColumn("asks", F.lit(False)))
    again = asking.unionByName(asked, allowMissingColumns=True).select(
        "center", F.struct("own", "block").alias("part"), "node", "asks")
    second = _compare(again.join(sets, "node"), percent)
    return links(first.unionByName(second))


def similar_texts(docs: DataFrame, percent: int = PERCENT, words: int = WORDS, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """One row per row of ``docs`` with the group of similar texts that it belongs to.

    Two texts are linked when their sets of word n-grams have at least
    ``percent`` of their union in common; a group is all that links reach. Texts
    without words are linked with nothing. Only the two named columns are read.

    Returns ``id_col``, ``n_ngrams`` and ``group_id``, the smallest id of the group.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    counts = ngram_counts(texts.select("text"), words)
    prints = stored(_text_prints(texts, counts, percent, words).withColumn("row", F.monotonically_increasing_id()),
                    "ngram_prints")
    # Equal sets are one node, named by its first row.
    nodes = stored(prints.filter("n > 0").groupBy("digest").agg(F.min("row").alias("node")), "ngram_nodes")
    rows = stored(prints.select("row", "id", "n", "digest").join(nodes, "digest", "left"), "ngram_rows")

    around = prints.select("row", F.explode("rare").alias("gram"))
    centers = stored(around.groupBy("gram").agg(F.min("row").alias("first"), F.max("row").alias("last"))
                     .filter("first < last").select("gram", "first"), "ngram_centers")
    node_of = rows.select("row", "node")
    met = (_shared_only(prints, centers).join(centers, "gram").select("row", "first").distinct()
           .join(node_of, "row").select("node", "first")
           .join(node_of.select(F.col("row").alias("first"), F.col("node").alias("center")), "first")
           .select("center", "node").distinct())
    met = stored(met, "ngram_meetings")
    sizes = (met.groupBy("center").agg(F.count(F.lit(1)).alias("texts")).filter("texts > 1")
             .select("center", F.ceil(F.col("texts") / GROUP_TEXTS).alias("parts")))
    met = met.join(sizes, "center")
    points = prints.select(F.col("row").alias("node"), "point")
    near = _with_neighbours(met.filter("parts = 1").join(points, "node").select("center", "node", "point"), percent)
    members = stored(met.filter("parts > 1").unionByName(near.withColumn("parts", F.lit(1).cast("long"))), "ngram_members")
    wanted = members.select("node").distinct().join(nodes, "node").select("digest", "node")
    sets = stored(_sets_of(texts, stored(wanted, "ngram_wanted"), words), "ngram_sets")

    # Most groups repeat what one group per text already finds, so each text first joins its smallest centre only.
    own = members.groupBy("node").agg(F.min("center").alias("own"))
    members = stored(members.join(own, "node").select("center", "node", "own"), "ngram_members")
    first = _join_groups(members.filter("own = center").select("center", "node"), sets, percent)
    reached = F.coalesce("component", "node")
    open_groups = (members.join(connected_components(first), "node", "left").groupBy("center")
                   .agg(F.min(reached).alias("a"), F.max(reached).alias("b"), F.max(F.col("own") != F.col("center")).alias("new"))
                   .filter("new and a <> b").select("center"))
    second = _join_groups(members.join(open_groups, "center").select("center", "node"), sets, percent)
    edges = first.unionByName(second)
    linked = connected_components(edges)
    whole = stored(rows.join(linked, "node", "left").withColumn("component", F.coalesce("component", "node")), "ngram_groups")
    smallest = whole.filter("component is not null").groupBy("component").agg(F.min("id").alias("least"))
    return (whole.join(stored(smallest, "ngram_least"), "component", "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_ngrams"),
                    F.when(F.col("component").isNull(), F.col("id")).otherwise(F.col("least")).alias("group_id")))


def drop_similar_texts(docs: DataFrame, percent: int = PERCENT, words: int = WORDS, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """``docs`` with one text of each group of similar texts, the one with the smallest id.

    Rows are told apart by id and text, so an id that repeats with another text
    loses only what is similar; of repeated rows with both equal one stays. Rows
    with a null id or without words stay. All columns are returned as they came.
    """
    # Null ids sort last, so that they are never the smallest of a group with others.
    key = F.struct(F.when(F.col(id_col).isNull(), 1).alias("last"), F.col(id_col).alias("id"),
                   F.unhex(F.md5(F.col(text_col))).alias("digest"))
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), key.alias("key"),
                        F.col(text_col).alias("text"))
    groups = similar_texts(whole.select("key", "text"), percent, words, "key", "text")
    marks = stored(groups.filter("n_ngrams > 0 and key.id is not null")
                   .groupBy("key").agg(F.count(F.lit(1)).alias("rows"), F.any_value("group_id").alias("first"))
                   .select("key", "rows", (F.col("first") == F.col("key")).alias("stays"))
                   .filter("rows > 1 or not stays"), "ngram_dropped")
    marked = whole.select("doc", "key").join(marks, "key", "left")
    one_each = marked.filter("stays").groupBy("key").agg(F.any_value("doc").alias("doc"))
    return marked.filter("stays is null").select("doc.*").unionByName(one_each.select("doc.*"))
