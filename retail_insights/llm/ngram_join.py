"""Find all texts whose sets of word n-grams have a Jaccard similarity of at least ``threshold``.

The join is exact and works on globally ordered sets, rarest n-gram first:

1. Every text becomes a set of n-gram hashes. Hashes are dealt by value and counted; only those that
   another text shares return to their text. A text whose own n-grams exceed what the threshold
   allows to differ has no partner and leaves here, usually nearly all of them.
2. Texts with equal sets are joined once, through the smallest id.
3. Two similar texts share an n-gram among their first few. Groups by such an n-gram propose the
   smallest text as partner of the others, which connects large families of copies with one link
   per text.
4. In groups that still hold several families, a prefix tree of the first n-grams finds the other
   candidates: branches share the overlap counted so far and are cut off once the remaining length
   cannot reach the overlap needed. Sets of up to ``WHOLE_SETS`` n-grams are in the tree as a whole,
   so their overlap is exact there; of the other pairs, those that pass are compared in full.

No step lists all pairs of a group. The number of buckets follows the length of all texts, so what one
task holds at a time stays the same as the table grows. N-grams that are very common in a small sample of texts skip
the counting in step 1 and come last in the order, which changes the work but not the result.

Odd rows: texts without words, null texts and rows without an id have an empty set and no links.
Rows that share an id count as one text with the n-grams of all.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_insights.llm.components import connected_components
from retail_insights.llm.tables import documents, ensure_checkpoint_dir, slices

SAMPLE_TEXTS = 2000
COMMON_SHARE = 0.02
GROUP_ROWS = 2000
WHOLE_SETS = 200
ITEM_BITS = 40
COMMON = 65_535
BUCKET_BYTES = 8 << 20  # text whose n-grams one bucket takes
MOST_BUCKETS = 1 << 23  # as many as fit beside ITEM_BITS
MOST_TASKS = 10_000


def ngram_hashes(text: str | None, words_per_gram: int = 5) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct word n-grams; a shorter text is one n-gram."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(words_per_gram, len(words))
    count = len(words) - width + 1
    odd = np.uint64(0x9E3779B97F4A7C15)
    grams = np.full(count, width, np.uint64)
    for k in range(width):
        grams = (grams ^ hashes[k : k + count]) * odd
        grams ^= grams >> np.uint64(29)
    return np.unique(grams)


def _items(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket number and hash remainder in one integer."""
    return ((hashes % np.uint64(buckets)) << np.uint64(ITEM_BITS) | hashes >> np.uint64(64 - ITEM_BITS)).astype(np.int64)


def _short(items: np.ndarray) -> bytes:
    """The low five bytes of each item."""
    return np.ascontiguousarray(items.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :5]).tobytes()


def _long(packed: bytes) -> np.ndarray:
    full = np.zeros((len(packed) // 5, 8), np.uint8)
    full[:, :5] = np.frombuffer(packed, np.uint8).reshape(-1, 5)
    return full.reshape(-1).view("<i8")


def _home(ids: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket in which a document is put together."""
    mixed = ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return ((mixed >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)


PARTS = "bucket int, kind int, ids binary, counts binary, items binary, seen binary"


def _part(bucket: int, kind: int, ids=b"", counts=b"", items=b"", seen=b"") -> tuple:
    return (bucket, kind, *(x if isinstance(x, bytes) else x.tobytes() for x in (ids, counts, items, seen)))


def _parts_table(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 6
    kinds = (pa.int32(), pa.int32(), *[pa.binary()] * 4)
    names = ["bucket", "kind", "ids", "counts", "items", "seen"]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def _deal_out(buckets: int, words_per_gram: int, common: np.ndarray):
    """Texts to packed n-grams by bucket (kind 0), and sizes with common n-grams by document (kind 1)."""

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 2000):
            ids = batch.column(0).to_numpy()
            sets = [_items(ngram_hashes(t, words_per_gram), buckets) for t in batch.column(1).to_pylist()]
            sizes = np.array([len(s) for s in sets], np.int64)
            items, owner = np.concatenate(sets), np.repeat(np.arange(len(ids)), sizes)
            is_common = np.isin(items, common)
            rows = []
            home = _home(ids, buckets)
            by_home = np.argsort(home, kind="stable")
            held = np.bincount(owner[is_common], minlength=len(ids))[by_home]
            chosen = items[is_common][np.argsort(np.argsort(by_home)[owner[is_common]], kind="stable")]
            ends = np.append(0, held.cumsum())
            cuts = np.flatnonzero(np.diff(home[by_home], prepend=-1)).tolist() + [len(ids)]
            for a, b in zip(cuts, cuts[1:]):
                mine = by_home[a:b]
                rows.append(_part(int(home[mine[0]]), 1, ids[mine], np.stack([sizes[mine], held[a:b]]), chosen[ends[a] : ends[b]]))
            items, owner = items[~is_common], owner[~is_common]
            bucket = items >> ITEM_BITS
            order = np.argsort(bucket, kind="stable")
            items, owner, bucket = items[order], owner[order], bucket[order]
            cuts = np.flatnonzero(np.diff(bucket, prepend=-1)).tolist() + [len(items)]
            for a, b in zip(cuts, cuts[1:]):
                docs, counts = np.unique(owner[a:b], return_counts=True)
                rows.append(_part(int(bucket[a]), 0, ids[docs], counts.astype("<i4"), _short(items[a:b])))
            yield _parts_table(rows)

    return deal


def _joined(column: pa.ChunkedArray, kind: str = "<i8") -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _count_shared(buckets: int):
    """Send each n-gram that two texts hold back to its texts, with the number that hold it."""

    def count(key: tuple, parts: pa.Table) -> pa.Table:
        bucket = key[0].as_py()
        kinds = parts["kind"].to_numpy()
        own, rows = parts.filter(pa.array(kinds == 1)), []
        for ids, counts, items in zip(*(own[c].to_pylist() for c in ("ids", "counts", "items"))):
            rows.append(_part(bucket, 1, ids, counts, items))
        dealt = parts.filter(pa.array(kinds == 0))
        if dealt.num_rows:
            ids = np.repeat(_joined(dealt["ids"]), _joined(dealt["counts"], "<i4"))
            items = _long(b"".join(dealt["items"].to_pylist()))
            _, place, seen = np.unique(items, return_inverse=True, return_counts=True)
            seen = seen[place]
            shared = seen > 1
            ids, items, seen = ids[shared], items[shared] | bucket << ITEM_BITS, seen[shared]
            home = _home(ids, buckets)
            order = np.lexsort((ids, home))
            ids, items, home = ids[order], items[order], home[order]
            seen = np.minimum(seen[order], COMMON - 1).astype("<u2")
            cuts = np.flatnonzero(np.diff(home, prepend=-1)).tolist() + [len(ids)]
            rows += [_part(int(home[a]), 0, ids[a:b], b"", items[a:b], seen[a:b]) for a, b in zip(cuts, cuts[1:]) if b > a]
        return pa.Table.from_batches([_parts_table(rows)])

    return count


def _put_together(threshold: Fraction):
    """Per document: its size and, if it can have a partner, its shared n-grams in global order."""

    def build(key: tuple, parts: pa.Table) -> pa.Table:
        kinds = parts["kind"].to_numpy()
        own, shared = parts.filter(pa.array(kinds == 1)), parts.filter(pa.array(kinds == 0))
        ids = _joined(own["ids"])
        counts = [np.frombuffer(c, "<i8").reshape(2, -1) for c in own["counts"].to_pylist()]
        sizes, held = np.concatenate(counts, axis=1) if counts else np.empty((2, 0), np.int64)
        items = np.concatenate([_joined(own["items"]), _joined(shared["items"])])
        docs = np.concatenate([np.repeat(ids, held), _joined(shared["ids"])])
        seen = np.concatenate([np.full(held.sum(), COMMON, "<u2"), _joined(shared["seen"], "<u2")])
        order = np.lexsort((items, seen, docs))
        items, docs = items[order], docs[order]
        again = np.zeros(len(items), bool)  # of rows that share an id
        again[1:] = (items[1:] == items[:-1]) & (docs[1:] == docs[:-1])
        names, place = np.unique(ids, return_inverse=True)
        total = np.bincount(place, sizes, len(names)).astype(np.int64)
        total -= np.bincount(np.searchsorted(names, docs[again]), minlength=len(names))
        items, docs = items[~again], docs[~again]
        starts, ends = np.searchsorted(docs, names, "left"), np.searchsorted(docs, names, "right")
        fits = (total > 0) & ((ends - starts) * threshold.denominator >= total * threshold.numerator)
        lists = [items[a:b] if ok else None for a, b, ok in zip(starts, ends, fits)]
        columns = [pa.array(names, pa.int64()), pa.array(total, pa.int64()), pa.array(lists, pa.list_(pa.int64()))]
        return pa.table(columns, ["doc", "n", "items"])

    return build


def common_items(texts: DataFrame, total: int, buckets: int, words_per_gram: int) -> np.ndarray:
    """N-grams in many texts of a small sample, at most ``1 / COMMON_SHARE`` times a text's length."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = [_items(ngram_hashes(t, words_per_gram), buckets) for t in batch.column("text").to_pylist()]
            items, n = np.unique(np.concatenate(sets), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(items), pa.array(n)], ["item", "n"])

    share = min(1.0, SAMPLE_TEXTS / max(1, total))
    sample = texts.where(F.pmod(F.xxhash64("doc"), F.lit(1_000_000)) < int(1_000_000 * share) + 1)
    counts = sample.mapInArrow(count, "item long, n long").groupBy("item").agg(F.sum("n").alias("n"))
    least = max(10, int(COMMON_SHARE * min(total, SAMPLE_TEXTS)))
    return np.sort(counts.where(F.col("n") >= least).select("item").toArrow()["item"].to_numpy())


def prefix_tree_pairs(
    groups: np.ndarray, lists: list[np.ndarray], sizes: np.ndarray, families: np.ndarray, threshold: float
) -> list[tuple[int, int, bool]]:
    """Pairs of rows of one group, but of different families, that can reach the threshold.

    The third entry tells pairs that are known to reach it.

    ``lists`` holds the first n-grams of each set in global order, from the one that its group shares;
    ``sizes`` counts whole sets. The lists of all groups form one tree, in which a node is a range of
    sorted rows. Many sets walk it at once, level by level, each with the overlap counted so far, and
    leave a branch when its size, its families or its remaining length rule out a pair.
    """
    rows = [np.concatenate([[g], row]) for g, row in zip(groups, lists)]
    keys = [row.astype(">i8").tobytes() for row in rows]
    order = np.array(sorted(range(len(keys)), key=keys.__getitem__))
    rows = [rows[i] for i in order]
    length = np.array([len(r) for r in rows])
    offset = np.concatenate([[0], length.cumsum()])
    shared = np.zeros(len(rows), int)  # leading entries in common with the row before
    for i in range(1, len(rows)):
        n = min(length[i - 1], length[i])
        same = rows[i - 1][:n] == rows[i][:n]
        shared[i] = n if same.all() else same.argmin()
    vocabulary, flat = np.unique(np.concatenate([r[1:] for r in rows]), return_inverse=True)
    owner = np.repeat(np.arange(len(rows)), length - 1)
    held = np.sort(owner * len(vocabulary) + flat)
    item_at = np.full(len(owner) + len(rows), -1)
    item_at[np.arange(len(owner)) + owner + 1] = flat
    size, family = sizes[order], families[order]
    # N-grams after the listed ones
    rest = np.where(size <= WHOLE_SETS, 0, size - np.floor(size * (1 - threshold) + 1e-9).astype(int) - 1)
    share = threshold / (1 + threshold)
    heads = np.flatnonzero(shared == 0)
    ends = np.append(heads, len(rows))
    group = np.searchsorted(heads, np.arange(len(rows)), "right") - 1
    pairs: list[tuple[int, int, bool]] = []
    load = np.cumsum(ends[group + 1] - ends[group]) // 500_000
    for chunk in range(int(load[-1]) + 1):
        probe = np.flatnonzero(load == chunk)
        head, below = ends[group[probe]], ends[group[probe] + 1]
        overlap, level = np.zeros(len(probe), int), 0
        while len(probe):
            nodes = np.flatnonzero(shared <= level)
            at = np.searchsorted(nodes, head)
            if level:
                code = probe * len(vocabulary) + item_at[offset[head] + level]
                overlap = overlap + (held[np.minimum(np.searchsorted(held, code), len(held) - 1)] == code)
            longest, most, after = (np.maximum.reduceat(x, nodes)[at] for x in (length, size, rest))
            least = np.minimum.reduceat(size, nodes)[at]
            own = size[probe]
            one_family = (np.minimum.reduceat(family, nodes)[at] == family[probe]) & (np.maximum.reduceat(family, nodes)[at] == family[probe])
            least, most = np.maximum(least, own * threshold - 1e-9), np.minimum(most, own / threshold + 1e-9)
            needed = share * (own + least) - np.maximum(rest[probe], after)
            alive = (below > probe + 1) & ~one_family & (least <= most) & (overlap + longest - level - 1 >= needed - 1e-6)
            probe, head, below, overlap = probe[alive], head[alive], below[alive], overlap[alive]
            # Rows that end at this node come first in its range
            whole = np.flatnonzero(length == level + 1)
            stop = head + np.searchsorted(whole, below) - np.searchsorted(whole, head)
            first = np.maximum(head, probe + 1)
            ending = np.flatnonzero(stop > first)
            count = (stop - first)[ending]
            one, common = np.repeat(probe[ending], count), np.repeat(overlap[ending], count)
            two = np.repeat(first[ending] - (count.cumsum() - count), count) + np.arange(count.sum())
            enough = common + np.maximum(rest[one], rest[two]) >= share * (size[one] + size[two]) - 1e-6
            near = enough & (family[one] != family[two])
            one, two = one[near], two[near]
            pairs += zip(order[one].tolist(), order[two].tolist(), ((rest[one] == 0) & (rest[two] == 0)).tolist())
            level += 1
            nodes = np.flatnonzero(shared <= level)
            a, b = np.searchsorted(nodes, stop), np.searchsorted(nodes, below)
            fan = np.maximum(b - a, 0)
            probe, overlap, last = np.repeat(probe, fan), np.repeat(overlap, fan), np.repeat(below, fan)
            place = np.repeat(a - (fan.cumsum() - fan), fan) + np.arange(fan.sum())
            head = nodes[place]
            below = np.minimum(np.append(nodes, len(rows))[place + 1], last)
    return pairs


def _group_pairs(threshold: float):
    def find(key: tuple, rows: pa.Table) -> pa.Table:
        docs, blocks, i, j = (rows[c].to_numpy() for c in ("doc", "block", "i", "j"))
        _, groups = np.unique(np.stack([rows["item"].to_numpy(), i, j]), axis=1, return_inverse=True)
        lists = [np.asarray(v.values) for v in rows["listed"]]
        found = prefix_tree_pairs(groups, lists, rows["n"].to_numpy(), rows["family"].to_numpy(), threshold)
        families, joined, kept = rows["family"].to_numpy(), {}, set()

        def top(family: int) -> int:
            while (above := joined.get(family, family)) != family:
                family = above
            return family

        for a, b, certain in found:
            if i[a] != j[a] and blocks[a] == blocks[b]:
                continue
            # One link is enough to join two families
            if (one := top(int(families[a]))) != (two := top(int(families[b]))):
                kept.add(tuple(sorted((int(docs[a]), int(docs[b])))))
                if certain:
                    joined[max(one, two)] = min(one, two)
        columns = list(zip(*sorted(kept))) or [(), ()]
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["a", "b"])

    return find


def similar_sets(sets: DataFrame, threshold: Fraction, parts: int) -> DataFrame:
    """Edges ``a, b`` that connect exactly the sets of ``doc, n, items`` that links connect.

    Groups are searched in ``parts`` lots.
    """
    share = float(threshold)
    allowed = F.floor(F.col("n") * (threshold.denominator - threshold.numerator) / threshold.denominator).cast("int")
    # Unshared n-grams are the rarest, so they take the first places
    taken = F.greatest(allowed + 1 - (F.col("n") - F.size("items")).cast("int"), F.lit(0))
    listed = F.when(F.col("n") <= WHOLE_SETS, F.col("items")).otherwise(F.slice("items", 1, taken))
    placed = sets.select("doc", "n", F.slice("items", 1, taken).alias("firsts"), listed.alias("listed"))
    firsts = placed.where(F.size("firsts") > 0)
    rows = firsts.select("doc", F.explode("firsts").alias("item"))

    def verified(pairs: DataFrame) -> DataFrame:
        sides = [sets.select(F.col("doc").alias(s), F.col("n").alias(f"n_{s}"), F.col("items").alias(f"items_{s}")) for s in "ab"]
        common = F.size(F.array_intersect("items_a", "items_b")).cast("long")
        union = F.col("n_a") + F.col("n_b") - common
        joined = pairs.join(sides[0], "a").join(sides[1], "b")
        return joined.where(common * threshold.denominator >= union * threshold.numerator).select("a", "b")

    groups = rows.groupBy("item").agg(F.min("doc").alias("low"), F.count("*").alias("members")).where("members > 1")
    partners = rows.join(groups, "item").where("doc <> low").groupBy("doc").agg(F.mode("low", True).alias("low"))
    links = verified(partners.select(F.col("low").alias("a"), F.col("doc").alias("b"))).checkpoint()
    families = connected_components(links).withColumnsRenamed({"node": "doc", "component": "family"})
    placed = firsts.join(families, "doc", "left").withColumn("family", F.coalesce("family", "doc")).checkpoint()
    rows = placed.select("doc", "family", F.posexplode("firsts").alias("at", "item"), "firsts").withColumn(
        "before", F.when(F.col("at") > 0, F.get("firsts", F.col("at") - 1)).otherwise(-F.col("doc") - 1)
    )
    # Where all members share the n-gram before as well, its group holds the same pairs
    open_groups = (
        rows.groupBy("item")
        .agg(F.count("*").alias("members"), *[f("family").alias(f"f{i}") for i, f in enumerate((F.min, F.max))], *[f("before").alias(f"b{i}") for i, f in enumerate((F.min, F.max))])
        .where("f0 <> f1 AND b0 <> b1")
        .select("item", F.ceil(F.col("members") / GROUP_ROWS).cast("int").alias("blocks"))
    )
    members = rows.select("doc", "item", "at").join(open_groups, "item").join(placed, "doc")
    members = members.withColumn("block", F.pmod(F.xxhash64("doc"), F.col("blocks")).cast("int"))
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    members = members.select(
        "item",
        F.least("block", "other").alias("i"),
        F.greatest("block", "other").alias("j"),
        *("doc", "n", "family", "block"),
        F.slice("listed", F.col("at") + 1, F.size("listed")).alias("listed"),
    )
    members = members.withColumn("part", F.pmod(F.xxhash64("item", "i", "j"), F.lit(parts)))
    candidates = members.groupBy("part").applyInArrow(_group_pairs(share), "a long, b long").distinct()
    return links.union(verified(candidates))


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words_per_gram: int = 5, threshold: Fraction = Fraction(3, 4)
) -> DataFrame:
    """``doc``, ``n_shingles`` and ``component_id``, the smallest id reachable by links, per document id."""
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    total, length = texts.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    buckets = min(MOST_BUCKETS, max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-length // BUCKET_BYTES)))
    tasks = min(buckets, MOST_TASKS)
    common = common_items(texts, total, buckets, words_per_gram)
    dealt = texts.mapInArrow(_deal_out(buckets, words_per_gram, common), PARTS)
    counted = dealt.repartition(tasks, "bucket").groupBy("bucket").applyInArrow(_count_shared(buckets), PARTS)
    sized = counted.repartition(tasks, "bucket").groupBy("bucket").applyInArrow(_put_together(threshold), "doc long, n long, items array<bigint>").checkpoint()
    # Sets are equal if nothing in them is unshared and the shared n-grams are the same
    listed = F.md5(F.array_join(F.col("items").cast("array<string>"), ",").cast("binary"))
    whole = F.size("items") == F.col("n")
    able = sized.where(F.col("items").isNotNull()).withColumn("digest", F.when(whole, listed).otherwise(F.col("doc").cast("string")))
    same = able.groupBy("digest", "n").agg(F.min("doc").alias("low"))
    copies = able.select("doc", "digest", "n").join(same, ["digest", "n"]).where("doc <> low")
    sets = able.join(same.select(F.col("low").alias("doc")), "doc", "left_semi").select("doc", "n", "items").checkpoint()
    links = similar_sets(sets, threshold, 4 * buckets).union(copies.select(F.col("low").alias("a"), F.col("doc").alias("b")))
    groups = connected_components(links).withColumnRenamed("node", "doc")
    return sized.select("doc", F.col("n").alias("n_shingles")).join(groups, "doc", "left").select(
        "doc", "n_shingles", F.coalesce("component", "doc").alias("component_id")
    )


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near copies among all documents."""
    return near_duplicate_groups(documents(spark, data_dir)).withColumnRenamed("doc", "doc_id")
