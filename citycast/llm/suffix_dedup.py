"""Passages that repeat between documents, found by sorting suffixes.

A passage repeats when one of its ``SPAN``-byte strings also starts in a
document with a smaller id. Sorting suffixes brings equal strings together. Two
suffixes are compared by their longest common extension, which a binary search
over prefix polynomial hashes finds in a few steps; the sort is a mergesort over
many small groups at once, and equal strings are checked byte by byte.

Strings that can be equal are first brought together without sorting: of the
short grams inside a string, the one with the smallest hash is its anchor, and
equal strings have equal anchors. Neighbouring strings mostly share an anchor and
travel as one stretch of text. Stretches whose anchor no other document has are
never sent anywhere; the others go in compressed blocks. Of the strings that meet, only
those whose hash occurs twice are sorted.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citycast.llm.filters import slices
from citycast.llm.store import stored

SPAN = 50
GRAM = 16
#: Windows in one stretch at most.
LONGEST = 4096
CHUNK = 1 << 20
#: Most bits of the filter of repeated anchors that is sent to every task.
FILTER_BITS = 1 << 30
#: Stretches that one task compares for one anchor at most; equal ones of larger groups are merged first.
CROWDED = 100_000
GROUP_BYTES = 1 << 20
#: Bytes of stretches that a task gathers before it sends them in blocks.
BLOCK_BYTES = 32 << 20
_LAST = (1 << 63) - 1
_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)


def anchors(data: np.ndarray) -> np.ndarray:
    """For each ``SPAN``-byte string of ``data``, the smallest hash of a ``GRAM``-byte gram in it."""
    v = data.astype(np.uint64)
    for step in (1, 2, 4):
        v = v[:-step] | (v[step:] << np.uint64(8 * step))
    h = v[:len(v) - GRAM + 8]
    for step in range(8, GRAM, 8):
        h = (h ^ (h >> np.uint64(31))) * np.uint64(_BASES[0]) + v[step:len(v) - GRAM + 8 + step]
    h = (h ^ (h >> np.uint64(31))) * np.uint64(_BASES[2])
    h ^= h >> np.uint64(32)
    width = 1
    while 2 * width <= SPAN - GRAM + 1:
        h = np.minimum(h[:-width], h[width:])
        width *= 2
    rest = SPAN - GRAM + 1 - width
    return np.minimum(h[:len(h) - rest], h[rest:]) if rest else h


def stretches(data: bytes):
    """Arrays of (anchor, first string, number of strings) for runs of strings with one anchor, a chunk at a time."""
    raw = np.frombuffer(data, np.uint8)
    for at in range(0, max(0, len(raw) - SPAN + 1), CHUNK):
        keys = anchors(raw[at:at + CHUNK + SPAN - 1])
        new = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        counts = np.diff(np.r_[new, len(keys)])
        parts = -(-counts // LONGEST)
        if parts.max() > 1:
            inner = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
            new, counts = np.repeat(new, parts) + inner * LONGEST, np.repeat(counts, parts)
            counts = np.minimum(LONGEST, counts - inner * LONGEST)
        yield keys[new], new + at, counts


def _raw(text) -> bytes:
    return text.as_buffer().to_pybytes() if text.is_valid else b""


def repeated_anchors(texts: DataFrame, filter_bits: int) -> tuple[bytes, int, int, np.ndarray, int]:
    """Which anchors at least two rows of ``texts(text)`` have, and which are crowded.

    Returns a filter of the repeated ones by leading bits, its bits as a power, the bytes of
    text, and the leading bits of anchors with over ``CROWDED`` stretches, with their number.
    Tasks send sorted anchors by range, four bytes each with a count; every range makes its
    own part of the filter. The number of ranges grows with the text.
    """
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    power = min(filter_bits, max(1 << 20, total)).bit_length() - 1
    ranges = min(power - 3, max(6, (total >> 24).bit_length()))
    crowded = CROWDED

    def send(batches):
        for batch in slices(batches, 2000):
            every = [np.concatenate(k) for t in batch.column(0) if (k := [s[0] for s in stretches(_raw(t))])]
            if not every:
                continue
            keys, seen = np.unique(np.concatenate([np.unique(k) for k in every]), return_counts=True)
            _, times = np.unique(np.concatenate(every), return_counts=True)
            counts = (np.minimum(times, (1 << 31) - 1) | ((seen > 1).astype(np.int64) << 31)).astype(np.uint32)
            number = (keys >> np.uint64(64 - ranges)).astype(np.int64)
            starts = np.flatnonzero(np.r_[True, number[1:] != number[:-1]])
            short = (keys >> np.uint64(32 - ranges)).astype(np.uint32)
            yield pa.RecordBatch.from_pydict({
                "range": number[starts], "keys": [x.tobytes() for x in np.split(short, starts[1:])],
                "counts": [x.tobytes() for x in np.split(counts, starts[1:])]})

    def gather(table: pa.Table) -> pa.Table:
        keys, counts = (np.frombuffer(b"".join(table[c].to_pylist()), np.uint32) for c in ("keys", "counts"))
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order].astype(np.int64)
        first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        texts = np.add.reduceat(1 + (counts >> 31), first)
        times = np.add.reduceat(counts & ((1 << 31) - 1), first)
        part = np.zeros(1 << (power - ranges), bool)
        part[keys[first][texts > 1] >> np.uint32(32 - power + ranges)] = True
        return pa.table({"range": table["range"][:1], "part": [np.packbits(part, bitorder="little").tobytes()],
                         "crowded": [keys[first][times > crowded].tobytes()]})

    parts = (texts.mapInArrow(send, "range long, keys binary, counts binary").groupBy("range")
             .applyInArrow(gather, "range long, part binary, crowded binary").toArrow())
    size = 1 << (power - ranges - 3)
    out, full = bytearray(1 << (power - 3)), [np.zeros(0, np.uint64)]
    for number, part, many in zip(parts["range"].to_pylist(), parts["part"], parts["crowded"]):
        out[number * size:(number + 1) * size] = part.as_py()
        full.append(np.uint64(number << 32) + np.frombuffer(many.as_py(), np.uint32).astype(np.uint64))
    return bytes(out), power, total, np.concatenate(full), ranges + 32


class Suffixes:
    """Compares the ``SPAN``-byte strings of ``data`` by prefix hashes."""

    def __init__(self, data: np.ndarray, base: int):
        self.data = data
        inverse = np.full(len(data) + 1, pow(base, -1, 1 << 64), np.uint64)
        powers = np.full(len(data) + 1, base, np.uint64)
        inverse[0] = powers[0] = 1
        self.inverse = np.cumprod(inverse, dtype=np.uint64)
        self.sums = np.r_[np.uint64(0), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * np.cumprod(powers)[:-1], dtype=np.uint64)]

    def copies(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the strings at ``at`` share their hash with another one, copies together, and where copies begin."""
        found = (self.sums[at + SPAN] - self.sums[at]) * self.inverse[at]
        order = np.argsort(found)
        same = np.r_[False, found[order[1:]] == found[order[:-1]]]
        shared = same | np.r_[same[1:], False]
        return order[shared], np.flatnonzero(~same[shared])

    def equal(self, a: np.ndarray, b: np.ndarray) -> bool:
        """Whether the strings at ``a`` are those at ``b``, byte by byte."""
        windows = np.lib.stride_tricks.sliding_window_view(self.data, SPAN)
        parts = len(a) // 100_000 + 1
        return all((windows[x] == windows[y]).all() for x, y in zip(np.array_split(a, parts), np.array_split(b, parts)))

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common extension at positions ``a`` and ``b``, up to ``SPAN``."""
        low, high = np.zeros(len(a), np.int64), np.full(len(a), SPAN)
        while (low < high).any():
            mid = (low + high + 1) // 2
            same = ((self.sums[a + mid] - self.sums[a]) * self.inverse[a]
                    == (self.sums[b + mid] - self.sums[b]) * self.inverse[b])
            low, high = np.where(same, mid, low), np.where(same, high, mid - 1)
        return low

    def before(self, a: np.ndarray, b: np.ndarray, or_equal: np.ndarray) -> np.ndarray:
        """Whether the string at ``a`` sorts before that at ``b``."""
        n = self.common(a, b)
        last = np.minimum(n, SPAN - 1)
        return np.where(n == SPAN, or_equal, self.data[a + last] < self.data[b + last])


def sort_groups(places: np.ndarray, starts: np.ndarray, sizes: np.ndarray, text: Suffixes) -> np.ndarray:
    """Mergesort of ``places`` within each group; all groups merge their runs in step."""
    first, size = np.repeat(starts, sizes), np.repeat(sizes, sizes)
    order, width = places.copy(), 1
    while width < (sizes.max() if len(sizes) else 0):
        slot = np.flatnonzero(size > width)
        gs, at = first[slot], slot - first[slot]
        run = at // width
        end = gs + size[slot]
        begin = np.minimum(gs + (run ^ 1) * width, end)
        low, high, right = begin.copy(), np.minimum(begin + width, end), (run & 1).astype(bool)
        open_ = np.flatnonzero(low < high)
        while len(open_):
            mid = (low[open_] + high[open_]) // 2
            less = text.before(order[mid], order[slot[open_]], right[open_])
            low[open_] = np.where(less, mid + 1, low[open_])
            high[open_] = np.where(less, high[open_], mid)
            open_ = open_[low[open_] < high[open_]]
        merged = order.copy()
        merged[gs + (run & ~1) * width + at % width + low - begin] = order[slot]
        order, width = merged, 2 * width
    return order


def earliest(pieces: list[bytes], keys: np.ndarray, firsts: np.ndarray) -> list[np.ndarray]:
    """For each string of each stretch, the smallest of ``firsts`` over all stretches that hold it."""
    found, counts = earliest_in_a_row(pieces, keys, firsts)
    return np.split(found, np.cumsum(counts)[:-1])


def earliest_in_a_row(pieces: list[bytes], keys: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """:func:`earliest` for the strings of all stretches in one array, and their number in each stretch.

    Only stretches with equal ``keys`` are compared with each other, and of their strings
    only those whose hash another one shares. These are dealt by their first eight bytes
    and then sorted.
    """
    data = np.frombuffer(b"".join(pieces), np.uint8)
    lengths = np.array([len(p) for p in pieces])
    begins, counts = np.cumsum(lengths) - lengths, lengths - SPAN + 1
    _, group, members = np.unique(keys, return_inverse=True, return_counts=True)
    flat = np.repeat(firsts, counts)
    shared = np.flatnonzero(members[group] > 1)
    if not len(shared):
        return flat, counts
    shared = shared[np.argsort(group[shared], kind="stable")]
    n = counts[shared]
    inner = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    every, holders = np.repeat(begins[shared], n) + inner, np.repeat(shared, n)
    for base in _BASES:
        text = Suffixes(data, base)
        members, heads = text.copies(every)
        if not len(members):
            return flat, counts
        places, sizes = every[members], np.diff(np.r_[heads, len(members)])
        first = np.repeat(places[heads], sizes)
        if not text.equal(places, first):
            continue
        # Two copies of a string are sorted, and the others follow them.
        two = np.r_[heads, heads + 1]
        of, at = group[holders[members[two]]], places[two]
        lead = sum(data[at + i].astype(np.uint64) << np.uint64(56 - 8 * i) for i in range(8))
        dealt = np.lexsort((lead, of))
        at, of, lead = at[dealt], of[dealt], lead[dealt]
        starts = np.flatnonzero(np.r_[True, (of[1:] != of[:-1]) | (lead[1:] != lead[:-1])])
        order = sort_groups(at, starts, np.diff(np.r_[starts, len(at)]), text)
        same = text.common(order[:-1], order[1:]) == SPAN
        same[starts[1:] - 1] = False
        if text.equal(order[:-1][same], order[1:][same]):
            break
    else:
        raise RuntimeError("hash collisions under every base")
    least = np.minimum.reduceat(firsts[holders[members]], heads)
    by_place = np.argsort(places[two])
    string = (by_place[np.searchsorted(places[two], order, sorter=by_place)]) % len(heads)
    classes = np.flatnonzero(np.r_[True, ~same])
    least[string] = np.repeat(np.minimum.reduceat(least[string], classes), np.diff(np.r_[classes, len(order)]))
    flat[(np.cumsum(counts) - counts)[holders[members]] + places - begins[holders[members]]] = np.repeat(least, sizes)
    return flat, counts


def _occurrences(shared):
    """Function of rows that finds their stretches with a repeated anchor, a batch at a time.

    ``shared`` holds the filter of repeated anchors, its power, the crowded anchors and the
    number of their bits. Yields the batch's rows, places, anchors, texts, and which anchors are crowded.
    """
    def find(batches):
        packed, power, crowded, bits = shared.value
        seen = np.frombuffer(packed, np.uint8)
        for batch in slices(batches):
            took, places, keys, texts = [], [], [np.zeros(0, np.uint64)], []
            for i, t in enumerate(batch.column(2)):
                raw = _raw(t)
                for key, start, n in stretches(raw):
                    bit = key >> np.uint64(64 - power)
                    hit = np.flatnonzero((seen[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1)
                    took += [i] * len(hit)
                    places += start[hit].tolist()
                    keys.append(key[hit])
                    texts += [raw[a:a + m + SPAN - 1] for a, m in zip(start[hit].tolist(), n[hit].tolist())]
            keys = np.concatenate(keys)
            full = np.isin(keys >> np.uint64(64 - bits), crowded) if len(crowded) else np.zeros(len(keys), bool)
            yield batch, np.array(took, np.int64), np.array(places, np.int64), keys, texts, full
    return find


def _crowded_places(rows: DataFrame, shared) -> DataFrame:
    """Stretches with a crowded anchor, one row each."""
    find = _occurrences(shared)

    def run(batches):
        for batch, took, places, _, texts, full in find(batches):
            some = np.flatnonzero(full)
            at = pa.array(took[some])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(at), batch.column(1).take(at), pa.array(places[some]),
                 pa.array([texts[i] for i in some], pa.binary())], ["who", "version", "at", "piece"])

    return rows.select("who", "version", "text").mapInArrow(run, "who long, version long, at long, piece binary")


def _blocks(rows: DataFrame, shared, parts: int) -> DataFrame:
    """All other stretches in compressed blocks: columns of row, version, place and length, then the texts."""
    find = _occurrences(shared)

    def blocks(held):
        columns = [np.concatenate(c) for c in list(zip(*held))[:4]]
        texts = [t for h in held for t in h[4]]
        part = ((columns[3] * np.uint64(_BASES[1])) >> np.uint64(20)) % np.uint64(parts)
        columns[3] = np.array([len(t) for t in texts], np.int64)
        order = np.argsort(part, kind="stable")
        groups = np.split(order, np.flatnonzero(np.diff(part[order])) + 1)
        pack = zstandard.ZstdCompressor(3).compress
        yield pa.RecordBatch.from_pydict({
            "part": part[[g[0] for g in groups]].astype(np.int64), "rows": [len(g) for g in groups],
            "block": [pack(b"".join([*(c[g].tobytes() for c in columns), *(texts[i] for i in g)])) for g in groups]})

    def run(batches):
        held, size = [], 0
        for batch, took, places, keys, texts, full in find(batches):
            some = np.flatnonzero(~full)
            if len(some):
                who, version = (batch.column(c).to_numpy()[took[some]] for c in (0, 1))
                held.append((who, version, places[some], keys[some], [texts[i] for i in some]))
                size += sum(map(len, held[-1][4]))
            if size > BLOCK_BYTES:
                yield from blocks(held)
                held, size = [], 0
        if held:
            yield from blocks(held)

    return rows.select("who", "version", "text").mapInArrow(run, "part long, rows long, block binary")


def _unpacked(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Row, version, place and text of every stretch in some blocks."""
    columns, texts = [], []
    unpack = zstandard.ZstdDecompressor().decompress
    for n, block in zip(table["rows"].to_pylist(), table["block"]):
        raw = unpack(block.as_py())
        columns.append(np.frombuffer(raw, np.int64, 4 * n).reshape(4, n))
        texts.append(raw[32 * n:])
    who, version, at, length = np.concatenate(columns, axis=1)
    ends = pa.py_buffer(np.r_[0, np.cumsum(length)])
    return who, version, at, pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(who), [None, ends, pa.py_buffer(b"".join(texts))])


def _runs(found: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of equal values in arrays of ``counts`` values that follow each other: array number, start, length and value."""
    begins = np.cumsum(counts) - counts
    new = np.r_[True, found[1:] != found[:-1]]
    new[begins] = True
    heads = np.flatnonzero(new)
    owner = np.searchsorted(begins, heads, "right") - 1
    return owner, heads - begins[owner], np.diff(np.r_[heads, len(found)]), found[heads]


def repeated_places(table: pa.Table) -> pa.Table:
    """``who``, ``version``, ``start``, ``stop`` of what an earlier row holds, from all blocks of one part."""
    who, version, places, texts = _unpacked(table)
    pieces = texts.dictionary_encode()
    of, distinct = pieces.indices.to_numpy(), pieces.dictionary.to_pylist()
    firsts = np.full(len(distinct), _LAST)
    np.minimum.at(firsts, of, who)
    begins = np.cumsum([0, *map(len, distinct[:-1])])
    keys = anchors(np.frombuffer(b"".join(distinct), np.uint8))[begins]
    piece, skip, n, first = _runs(*earliest_in_a_row(distinct, keys, firsts))
    begin = np.searchsorted(piece, np.arange(len(firsts) + 1))
    times = np.diff(begin)[of]
    row = np.repeat(np.arange(len(of)), times)
    at = np.arange(len(row)) - np.repeat(np.cumsum(times) - times, times) + begin[of][row]
    later = first[at] < who[row]
    row, at = row[later], at[later]
    start = places[row] + skip[at]
    return pa.table({"who": who[row], "version": version[row], "start": start, "stop": start + n[at] + SPAN - 1})


def _repeats(blocks: DataFrame) -> DataFrame:
    """Repeated places of all anchors with few stretches."""
    return blocks.groupBy("part").applyInArrow(repeated_places, "who long, version long, start long, stop long")


def _crowded_repeats(places: DataFrame) -> DataFrame:
    """The same for anchors with any number of stretches.

    Equal stretches are merged before they are shuffled, and each string of
    those that remain stands on its own. Suffix sorts of one batch at a time
    leave few copies of even the most frequent string, so the sorts that then
    bring all equal strings together stay small. The result is joined back.
    """
    named = places.withColumn("of", F.unhex(F.md5("piece")))
    alone = (named.groupBy("of").agg(F.min("who").alias("who"), F.any_value("piece").alias("piece"))
             .withColumn("skip", F.explode(F.expr(f"sequence(0L, length(piece) - {SPAN}L)")))
             .select("of", "who", "skip", F.expr(f"substring(piece, int(skip) + 1, {SPAN})").alias("piece")))
    alone = stored(alone, "passage_strings")

    def first_holders(strings: pa.Table) -> pa.Table:
        """One row for each string, the one with the smallest ``who``."""
        strings = strings.take(np.argsort(strings["who"].to_numpy(), kind="stable"))
        rank = np.arange(len(strings))
        first = earliest(strings["piece"].to_pylist(), np.zeros(len(rank), np.int64), rank)
        return strings.filter(pa.array(np.concatenate(first) == rank))

    def thin(batches):
        for batch in batches:
            if batch.num_rows:
                yield from first_holders(pa.Table.from_batches([batch])).to_batches()

    def run(table: pa.Table) -> pa.Table:
        return first_holders(table.select(["piece", "who"])).rename_columns(["piece", "first"])

    part = F.pmod(F.xxhash64("piece"), F.lit(alone.count() * SPAN // GROUP_BYTES + 1))
    firsts = (alone.select("piece", "who").mapInArrow(thin, "piece binary, who long")
              .withColumn("part", part).groupBy("part").applyInArrow(run, "piece binary, first long"))
    holders = stored(alone.join(stored(firsts, "passage_firsts"), "piece").select("of", "skip", "first"), "passage_holders")
    return (named.select("who", "version", "at", "of").join(holders, "of").filter("first < who")
            .select("who", "version", (F.col("at") + F.col("skip")).alias("start"),
                    (F.col("at") + F.col("skip") + SPAN).alias("stop")))


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           filter_bits: int = FILTER_BITS) -> DataFrame:
    """Each row's text, as UTF-8 bytes, without what a row with a smaller id already says.

    Every byte goes that a ``SPAN``-byte string covers which also starts in a
    row with a smaller id, judged on the texts as they came. Ids are whole
    numbers; a null id counts as larger than all. Rows with equal ids take
    nothing from each other. Null and empty texts stay empty.

    Returns ``id_col``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (binary).
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).select(
        "id", F.coalesce("id", F.lit(_LAST)).alias("who"), "text")
    repeated_ids = not rows.groupBy("who").count().filter("count > 1").isEmpty()
    # Texts tell rows with equal ids apart.
    rows = rows.withColumn("version", F.xxhash64("text") if repeated_ids else F.lit(0).cast("long"))
    found, power, size, crowded, bits = repeated_anchors(rows.select("text"), filter_bits)
    shared = docs.sparkSession.sparkContext.broadcast((found, power, crowded, bits))
    repeats = _repeats(_blocks(rows, shared, max(1, size // GROUP_BYTES)))
    if len(crowded):
        repeats = repeats.unionByName(_crowded_repeats(_crowded_places(rows, shared)))
    gone = repeats.groupBy("who", "version").agg(F.collect_set(F.struct("start", "stop")).alias("gone"))

    def cut(batches):
        for batch in slices(batches):
            out = {"id": batch.column(0), "n_bytes": [], "n_removed": [], "n_spans": [], "kept": []}
            for t, spans in zip(batch.column(1), batch.column(2).to_pylist()):
                raw = np.frombuffer(_raw(t), np.uint8)
                edge = np.zeros(len(raw) + 1, np.int64)
                for s in spans or ():
                    edge[s["start"]] += 1
                    edge[s["stop"]] -= 1
                removed = np.cumsum(edge)[:-1] > 0
                out["n_bytes"].append(len(raw))
                out["n_removed"].append(int(removed.sum()))
                out["n_spans"].append(int((removed & ~np.r_[False, removed[:-1]]).sum()) if len(raw) else 0)
                out["kept"].append(raw[~removed].tobytes())
            yield pa.RecordBatch.from_pydict(out, pa.schema([
                ("id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]))

    return (rows.join(gone, ["who", "version"], "left").select("id", "text", "gone")
            .mapInArrow(cut, "id long, n_bytes long, n_removed long, n_spans long, kept binary").withColumnRenamed("id", id_col))
