"""Groups of near-copies by an exact similarity join on word n-grams.

Two texts are linked if the overlap of their shingle sets is at least 3/4 of the union. Such sets
must share one of their rarest shingles, so only a prefix of each set is compared: its shingles are
put in order from rare to frequent, and the first quarter is looked up among those of all others.
Size, place of the first common shingle and parity sketches rule out most pairs that meet; the others
are verified on their texts.

Only groups are wanted, not all links, and in a group of near-copies every pair meets. So each text
is first verified against a few partners. What these links connect needs no further comparison; all
pairs that still meet across different groups are then verified, whatever their number.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.columns import small_batches, stored
from tessera.llm.components import connected_components
from tessera.llm.textarrays import LOWER, flat, mix, prefix_hashes, run_hashes, slices, span_hashes, words
from tessera.sources.tables import read_table

SHINGLE = 5
NOT_SPACE = ~np.isin(np.arange(256), [32, *range(9, 14)])
#: Frequent shingles whose counts order the sets; all others count as equally rare.
FREQUENT = 1 << 17
#: Sets that share one shingle and are compared in one task; more are dealt to several tasks.
TOGETHER = 200_000
#: Partners that a set is verified against before all pairs that this leaves open are.
PARTNERS = 2
#: 64-bit words of the parity sketches that two sets are compared by.
SKETCH = 8
#: Bits of the longer sketches, for each shingle of a set, that decide whether texts are fetched.
FINE = 4
#: Prefix entries that a task gathers before it passes them on.
GATHERED = 1 << 18
#: Ids of texts to verify that are sent to every task, at most; for more, texts and ids are shuffled.
BROADCAST_IDS = 1 << 20
#: Text bytes whose shingle sets are held at a time where sets are put in order or compared.
COMPARED_BYTES = 1 << 18
ENTRY = np.dtype([("gram", "u8"), ("key", "u8"), ("size", "u4"), ("pos", "u4")])


def shingle_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of every text, in order of text and hash, and the number of their text."""
    data, offsets = flat(column)
    data = LOWER[data]
    starts, ends, owners = words(data, offsets, NOT_SPACE)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    grams, at = run_hashes(span_hashes(prefix_hashes(data), starts, ends), owners, SHINGLE)
    owners = owners[at]
    order = np.lexsort((grams, owners))
    grams, owners = grams[order], owners[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (owners[1:] != owners[:-1])
    return grams[new], owners[new]


def set_keys(grams: np.ndarray, owners: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Size and key of each of n sets; equal sets have equal keys, and the empty one has 0."""
    sizes, sums = np.bincount(owners, minlength=n), np.zeros(n, np.uint64)
    filled = np.flatnonzero(sizes)
    if len(filled):
        begins = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        sums[filled] = mix(np.add.reduceat(mix(grams), begins[filled])) | np.uint64(1)
    return sizes, sums


def parity_sketches(grams: np.ndarray, owners: np.ndarray, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each set so many bits, of which every shingle has flipped one: all bytes, and where each set's begin.

    Shingles that two sets share flip the same bits, so their sketches differ in no more bits than
    there are shingles that only one of the sets has.
    """
    first = np.concatenate([[0], np.cumsum(bits)])
    places = first[owners] + (grams % bits[owners].astype(np.uint64)).astype(np.int64)
    return np.packbits((np.bincount(places, minlength=first[-1]) & 1).astype(np.uint8)), first // 8


def _alike(batches):
    """Pairs whose long sketches do not rule out a link; the longer one is folded to the other's length."""
    for batch in batches:
        kept = []
        for size_a, size_b, fine_a, fine_b in zip(*(batch.column(x).to_pylist() for x in ("size_a", "size_b", "fine_a", "fine_b"))):
            one, other = sorted((np.frombuffer(fine_a, np.uint64), np.frombuffer(fine_b, np.uint64)), key=len)
            other = np.bitwise_xor.reduce(other.reshape(-1, len(one)))
            kept.append(7 * int(np.bitwise_count(one ^ other).sum()) <= size_a + size_b)
        yield batch.select(["a", "b", "id_a", "id_b"]).filter(pa.array(kept, pa.bool_()))


def _profiles(batches):
    for part in slices(batches):
        n = part.num_rows
        grams, owners = shingle_sets(part.column("text"))
        sizes, keys = set_keys(grams, owners, n)
        mixed = mix(grams)
        sketches, _ = parity_sketches(mixed, owners, np.full(n, 64 * SKETCH))
        bits = np.maximum(64 * SKETCH, 1 << np.ceil(np.log2(np.maximum(FINE * sizes, 1))).astype(np.int64))
        fine, places = parity_sketches(mixed, owners, bits)
        fine = pa.Array.from_buffers(pa.large_binary(), n, [None, pa.py_buffer(places), pa.py_buffer(fine)]).cast(pa.binary())
        distinct = np.zeros(n, bool)
        distinct[np.unique(keys, return_index=True)[1]] = True
        common, times = np.unique(grams[distinct[owners]], return_counts=True)
        common, times = common[times > 1], times[times > 1]
        yield pa.RecordBatch.from_arrays([
            *(pa.concat_arrays([part.column(x), pa.nulls(len(common), pa.int64())]) for x in ("doc_id", "at")),
            pa.array(np.concatenate([keys.view(np.int64), common.view(np.int64)])),
            pa.array(np.concatenate([sizes, times])),
            pa.concat_arrays([pa.array(sketches.view(np.int64).reshape(n, SKETCH).tolist(), pa.list_(pa.int64())),
                              pa.nulls(len(common), pa.list_(pa.int64()))]),
            pa.concat_arrays([fine, pa.nulls(len(common), pa.binary())])],
            names=["doc_id", "at", "key", "size", "sketch", "fine"])


def _prefixes(frequent: np.ndarray, counts: np.ndarray, buckets: int):
    """Deals the prefixes of all sets to buckets, by shingle."""
    def deal(entries: list[np.ndarray]):
        table = np.concatenate(entries)
        at = np.minimum(np.searchsorted(frequent, table["gram"]), len(frequent) - 1)
        shares = np.where(frequent[at] == table["gram"], counts[at] // TOGETHER + 1, 1).astype(np.uint64)
        bucket = (mix(table["gram"] + mix(table["key"]) % shares) % np.uint64(buckets)).astype(np.int32)
        order = np.argsort(bucket, kind="stable")
        table, bucket = table[order], bucket[order]
        cuts = np.flatnonzero(np.diff(bucket)) + 1
        firsts = bucket[np.concatenate([[0], cuts])]
        return pa.RecordBatch.from_arrays([pa.array(firsts), pa.array([x.tobytes() for x in np.split(table, cuts)],
                                                                     pa.binary())], names=["bucket", "entries"])

    def run(batches):
        entries, n = [], 0
        for part in slices(batches, size=COMPARED_BYTES):
            grams, owners = shingle_sets(part.column("text"))
            sizes, keys = set_keys(grams, owners, part.num_rows)
            new = np.zeros(part.num_rows, bool)
            new[np.unique(keys, return_index=True)[1]] = True
            grams, owners = grams[new[owners]], owners[new[owners]]
            if not len(grams):
                continue
            at = np.minimum(np.searchsorted(frequent, grams), len(frequent) - 1)
            order = np.lexsort((grams, np.where(frequent[at] == grams, counts[at], 0), owners))
            grams = grams[order]
            begins = np.searchsorted(owners, owners, side="left")
            pos, size = np.arange(len(grams)) - begins, sizes[owners]
            kept = pos < size - -(-3 * size // 4) + 1
            table = np.empty(int(kept.sum()), ENTRY)
            for name, x in (("gram", grams), ("key", keys[owners]), ("size", size), ("pos", pos)):
                table[name] = x[kept]
            entries.append(table)
            n += len(table)
            if n >= GATHERED:
                yield deal(entries)
                entries, n = [], 0
        if entries:
            yield deal(entries)

    return run


def _meetings(frequent: np.ndarray, counts: np.ndarray):
    """Entries of shingles that several sets of similar size have, each with a partner for its set.

    All sets that share a shingle are offered the same partner: the one with the fewest shingles rarer
    than it. Of many copies of one text that is mostly the one with the fewest changes. Shingles
    that are dealt to several tasks are marked `split` and pass in any case.
    """
    dealt = frequent[counts >= TOGETHER]

    def run(batches):
        entries = [np.frombuffer(x.as_py(), ENTRY) for batch in batches for x in batch.column("entries")]
        if not entries:
            return
        table = np.concatenate(entries)
        del entries
        table = table[np.lexsort((table["key"], table["size"], table["gram"]))]
        same = table["gram"][1:] == table["gram"][:-1]
        table = table[np.concatenate([[True], ~same | (table["key"][1:] != table["key"][:-1])])]
        size = table["size"].astype(np.int64)
        alike = (table["gram"][1:] == table["gram"][:-1]) & (3 * size[1:] <= 4 * size[:-1])
        split = np.isin(table["gram"], dealt)
        met = np.concatenate([alike, [False]]) | np.concatenate([[False], alike]) | split
        table, split = table[met], split[met]
        if not len(table):
            return
        begins = np.flatnonzero(np.concatenate([[True], table["gram"][1:] != table["gram"][:-1]]))
        first = np.minimum.reduceat(table["pos"].astype(np.int64) << 32 | np.arange(len(table)), begins) & 0xFFFFFFFF
        partner = table["key"][np.repeat(first, np.diff(np.append(begins, len(table))))].astype(np.int64)
        for k in range(0, len(table), GATHERED):
            part = slice(k, k + GATHERED)
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(table[x][part].astype(np.int64)) for x in ENTRY.names), pa.array(partner[part]),
                 pa.array(split[part])], names=[*ENTRY.names, "partner", "split"])

    return run


def _verified(batches):
    """The pairs whose texts are near-copies. A text must have the key it was looked up by."""
    for part in slices(batches, "text_a", COMPARED_BYTES):
        n = part.num_rows
        sets = [shingle_sets(part.column(x)) for x in ("text_a", "text_b")]
        (size_a, key_a), (size_b, key_b) = (set_keys(*x, n) for x in sets)
        grams, owners = (np.concatenate(x) for x in zip(*sets))
        order = np.lexsort((grams, owners))
        grams, owners = grams[order], owners[order]
        both = np.bincount(owners[1:][(grams[1:] == grams[:-1]) & (owners[1:] == owners[:-1])], minlength=n)
        right = [np.asarray(part.column(x)).view(np.uint64) == key for x, key in (("a", key_a), ("b", key_b))]
        near = (100 * both >= 75 * (size_a + size_b - both)) & right[0] & right[1]
        yield part.select(["a", "b"]).filter(pa.array(near))


def _verify(pairs: DataFrame, docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Links a, b among pairs of keys; `ids` names one text for each key."""
    one, other = (ids.select(F.col("key").alias(x), F.col("at").alias(f"id_{x}"), F.col("size").alias(f"size_{x}"),
                             F.col("fine").alias(f"fine_{x}")) for x in "ab")
    texts = docs.where("doc_id is not null").select("at", "text").union(
        docs.where("doc_id is null").select("at", "text").dropDuplicates(["at"]))
    rows = stored(pairs.join(one, "a").join(other, "b").mapInArrow(_alike, "a long, b long, id_a long, id_b long"))
    needed = stored(rows.select(F.col("id_a").alias("at")).union(rows.select("id_b")).distinct())
    if needed.count() <= BROADCAST_IDS:  # few enough: the other texts need not be shuffled
        needed = F.broadcast(needed)
    texts = texts.join(needed, "at", "left_semi")
    rows = rows.join(texts.withColumnsRenamed({"at": "id_a", "text": "text_a"}), "id_a")
    rows = rows.join(texts.withColumnsRenamed({"at": "id_b", "text": "text_b"}), "id_b")
    return stored(rows.select("a", "b", "text_a", "text_b").mapInArrow(_verified, "a long, b long"))


def group_near_copies(docs: DataFrame) -> DataFrame:
    """Per document doc_id, n_shingles and component_id, the smallest doc_id of its group.

    Shingles are SHINGLE words in a row, or all words of a shorter text; ASCII letters count as lower
    case. Texts without words, and null ones, have no shingles and are alone. Documents are known by
    doc_id: rows that repeat one get the same group if their texts are near-copies. Rows without one
    are grouped with the others, and known by a hash of their text.
    """
    with small_batches(docs.sparkSession):
        return _group(docs.select(F.col("doc_id").cast("long"), "text"))


def _group(docs: DataFrame) -> DataFrame:
    docs = docs.withColumn("at", F.coalesce("doc_id", F.xxhash64("text")))
    rows = stored(docs.mapInArrow(_profiles, "doc_id long, at long, key long, size long, sketch array<long>, fine binary"))
    profiles = rows.where("sketch is not null")
    common = (rows.where("sketch is null").groupBy("key").agg(F.sum("size").alias("n"))
              .orderBy(F.desc("n"), "key").limit(FREQUENT).toArrow())
    frequent = np.asarray(common.column("key")).astype(np.int64).view(np.uint64)
    order = np.argsort(frequent)
    frequent = np.append(frequent[order], np.uint64(2**64 - 1))
    counts = np.append(np.asarray(common.column("n"))[order], 0).astype(np.int64)

    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    entries = docs.select("text").mapInArrow(_prefixes(frequent, counts, buckets), "bucket int, entries binary")
    met = stored(entries.repartitionById(buckets, F.col("bucket")).mapInArrow(
        _meetings(frequent, counts), "gram long, key long, size long, pos long, partner long, split boolean"))

    ids = profiles.where("size > 0").groupBy("key").agg(
        F.min("at").alias("at"), F.first("size").alias("size"), F.first("sketch").alias("sketch"), F.first("fine").alias("fine"))
    links = _verify(_partners(met), docs, ids)
    links = links.union(_verify(_open_pairs(_open(met, links), ids), docs, ids))

    groups = connected_components(links).withColumnsRenamed({"node": "key"})
    found = profiles.select("doc_id", "size", "key").join(groups, "key", "left")
    found = found.withColumn("component", F.when(F.col("size") > 0, F.coalesce("component", "key")))
    lowest = found.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return found.join(lowest, "component", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def _partners(met: DataFrame) -> DataFrame:
    """For every set the few partners, as pairs a and b, that most of its prefix shingles offer it.

    The partners that the tasks of a split shingle offer are paired with one of them.
    """
    offers = met.where("key <> partner").groupBy("key", "partner").agg(F.count("*").alias("n")).groupBy("key").agg(
        F.slice(F.sort_array(F.collect_list(F.struct("n", "partner")), False), 1, PARTNERS).alias("best"))
    pairs = offers.select("key", F.explode("best.partner").alias("partner"))
    several = met.where("split").select("gram", "partner").distinct()
    lowest = several.groupBy("gram").agg(F.min("partner").alias("key"))
    pairs = pairs.union(several.join(lowest, "gram").select("key", "partner")).where("key <> partner")
    return pairs.select(F.least("key", "partner").alias("a"), F.greatest("key", "partner").alias("b")).distinct()


def _open(met: DataFrame, links: DataFrame) -> DataFrame:
    """Entries of the shingles whose sets are not all in one group, with `largest` of their groups."""
    groups = connected_components(links).withColumnsRenamed({"node": "key"})
    met = met.drop("partner", "split").join(groups, "key", "left").withColumn("component", F.coalesce("component", "key"))
    sizes = met.groupBy("gram", "component").agg(F.count("*").alias("n"))
    largest = sizes.groupBy("gram").agg(
        F.max_by("component", F.struct("n", "component")).alias("largest"), F.count("*").alias("groups"))
    return stored(met.join(largest.where("groups > 1").drop("groups"), "gram"))


def _open_pairs(met: DataFrame, ids: DataFrame) -> DataFrame:
    """All pairs of keys in different groups that share a prefix shingle and pass the filters.

    Linked sets differ in a seventh of their sizes together at most, and so do their sketches.
    """
    met = met.join(ids.select("key", "sketch"), "key")
    columns = ("key", "size", "pos", "component", "sketch")
    x = met.where("component <> largest").select("gram", *(F.col(c).alias(f"{c}_a") for c in columns))
    y = met.select("gram", "largest", *(F.col(c).alias(f"{c}_b") for c in columns))
    small, large = F.least("size_a", "size_b"), F.greatest("size_a", "size_b")
    rest = F.least(F.col("size_a") - F.col("pos_a"), F.col("size_b") - F.col("pos_b"))
    total = F.col("size_a") + F.col("size_b")
    differ = sum(F.bit_count(F.col("sketch_a")[k].bitwiseXOR(F.col("sketch_b")[k])) for k in range(SKETCH))
    pairs = x.join(y, "gram").where(
        (F.col("component_a") != F.col("component_b")) & (4 * small >= 3 * large) & (7 * rest >= 3 * total)
        & ((F.col("component_b") == F.col("largest")) | (F.col("key_a") < F.col("key_b"))) & (7 * differ <= total))
    return pairs.select(F.least("key_a", "key_b").alias("a"), F.greatest("key_a", "key_b").alias("b")).distinct()


def find_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-copies of every document."""
    return group_near_copies(read_table(spark, folder, "documents"))
