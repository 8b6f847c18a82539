"""Removing repeated passages with a suffix array that is built block by block.

Every stretch of LENGTH bytes is the beginning of a suffix. Suffixes are dealt to buckets by content:
the KEY bytes with the smallest hash in the stretch name its bucket, so equal stretches always
meet. Neighbouring stretches mostly share these bytes and travel as one run, of which at first only
a hash does. Runs that are equal as a whole are decided by it.

What is left are runs that share their key but differ, at the edges of repeated passages. Their
bytes are sent to the buckets, and the suffixes of one bucket at a time are put in alphabetical order,
block by block. Long ties are resolved by a difference cover: ranks are computed for three in seven
positions only, and for any two suffixes there is a distance, up to seven, at which both have a rank.
Buckets follow the size of the corpus, so that memory is bound by one bucket and one block.

A key that very many different runs share would make one bucket too large. Its stretches are dealt
singly, by their own hash.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.columns import append, stored
from tessera.llm.textarrays import flat, mix, prefix_hashes, slices, span_hashes
from tessera.sources.tables import read_table

LENGTH, KEY = 100, 32
REACH = LENGTH - KEY + 1
#: Positions modulo PERIOD that have ranks; every difference modulo PERIOD occurs among them.
PERIOD, COVER = 7, np.array([1, 2, 4])
#: Bytes that a rank covers; with up to PERIOD bytes before and eight behind it makes up a stretch.
RANKED = 13 * PERIOD
#: Suffixes that are sorted at a time, unless more have their first eight bytes in common.
BLOCK = 1 << 17
#: Bytes of text for each bucket.
BUCKET_BYTES = 16 << 20
#: Different runs of one key that are sorted together; beyond that, their stretches are dealt singly.
TOGETHER = 20_000
#: Bytes that a task gathers before it passes them on.
GATHERED = 8 << 20
PLACE = [("doc", "i8"), ("crc", "u4"), ("start", "u4")]
RUN = np.dtype([("key", "u4"), ("hash", "u8"), *PLACE, ("count", "u1")])
SPAN = np.dtype([*PLACE, ("end", "u4")])
PIECE = np.dtype([*PLACE, ("size", "u4")])
FOUND = "doc_id long, crc long, start long, end long, key long, alike long"


def runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Key, hash, begin and number of stretches of each run of stretches that share their key."""
    n = len(data) - LENGTH + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 4
    sums = prefix_hashes(data)
    at = np.arange(len(data) - KEY + 1)
    keys = span_hashes(sums, at, at + KEY)
    least = (keys & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)  # of equal hashes the leftmost
    size = 1
    while 2 * size <= REACH:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    least = np.minimum(least[:n], least[REACH - size : REACH - size + n]) & np.uint64(0xFFFFFFFF)
    ends = np.repeat(offsets[1:], np.diff(offsets))
    starts = np.flatnonzero(at[:n] + LENGTH <= ends[:n])
    if not len(starts):
        return (np.zeros(0, np.int64),) * 4
    least = least[starts]
    new = np.flatnonzero(np.concatenate([[True], (least[1:] != least[:-1]) | (np.diff(starts) > 1)]))
    begins, counts = starts[new], np.diff(np.append(new, len(starts)))
    return keys[least[new].astype(np.int64)], span_hashes(sums, begins, begins + counts + LENGTH - 1), begins, counts


def _places(part: pa.RecordBatch, offsets: np.ndarray, begins: np.ndarray, kind: np.dtype) -> np.ndarray:
    """A table of `kind` with the document and the place in it of each of the begins."""
    table = np.empty(len(begins), kind)
    of = np.searchsorted(offsets, begins, side="right") - 1
    table["doc"] = np.asarray(part.column("doc_id").fill_null(2**63 - 1))[of]
    table["crc"] = np.asarray(part.column("crc"))[of]
    table["start"] = begins - offsets[of]
    return table


def _first(table: np.ndarray, *keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each row is the first occurrence of its keys, and whether it repeats one elsewhere.

    The first has the smallest doc_id, then the earliest start. Rows at the very place of the first
    come from a copy of the same row of the table, and are neither.
    """
    order = np.lexsort((table["start"], table["crc"], table["doc"], *keys))
    new = np.ones(len(order), bool)
    if len(order):
        new[1:] = np.logical_or.reduce([x[order][1:] != x[order][:-1] for x in keys])
    first, repeated = np.empty(len(order), bool), np.zeros(len(order), bool)
    first[order] = new
    later, heads = order[~new], order[new][np.cumsum(new)[~new] - 1]
    repeated[later] = np.logical_or.reduce([table[x][later] != table[x][heads] for x, _ in PLACE])
    return first, repeated


def _spans(table: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Spans of bytes, those that touch or overlap joined."""
    out = np.empty(len(table), SPAN)
    for name, _ in PLACE:
        out[name] = table[name]
    out["end"] = table["start"] + sizes
    out = out[np.lexsort((out["end"], out["start"], out["crc"], out["doc"]))]
    if not len(out):
        return out
    same = (out["doc"][1:] == out["doc"][:-1]) & (out["crc"][1:] == out["crc"][:-1])
    group = np.concatenate([[0], np.cumsum(~same)]).astype(np.int64)
    reach = np.maximum.accumulate(group << 33 | out["end"].astype(np.int64)) & 0xFFFFFFFF
    new = np.flatnonzero(np.concatenate([[True], ~same | (out["start"][1:] > reach[:-1])]))
    joined = out[new]
    joined["end"] = reach[np.append(new[1:], len(out)) - 1]
    return joined


def _deal(table: np.ndarray, bucket: np.ndarray, buckets: int) -> list[tuple[int, np.ndarray]]:
    """The positions of the rows that go to each bucket."""
    bucket = (mix(bucket.astype(np.uint64)) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    cuts = np.flatnonzero(np.diff(bucket[order])) + 1
    return [(int(bucket[x[0]]), x) for x in np.split(order, cuts) if len(x)]


def _send(rows: list[tuple]) -> pa.RecordBatch:
    kinds = pa.int32(), pa.binary(), pa.binary(), pa.binary()
    return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds)],
                                      names=["bucket", "items", "data", "done"])


def _hash_runs(buckets: int):
    """Sends the runs of all texts to buckets. Repetitions that a task sees itself are decided."""
    def run(batches):
        gathered, size, turn = [], 0, 0

        def send():
            table, done = (np.concatenate(x) for x in zip(*gathered))
            rows = [(b, table[x].tobytes(), b"", b"") for b, x in _deal(table, table["key"], buckets)]
            return _send([*rows, (turn % buckets, b"", b"", done.tobytes())])

        for part in slices(batches):
            data, offsets = flat(part.column("text"))
            keys, hashes, begins, counts = runs(data, offsets)
            if not len(begins):
                continue
            table = _places(part, offsets, begins, RUN)
            table["key"], table["hash"], table["count"] = keys >> np.uint64(16) & np.uint64(0xFFFFFFFF), hashes, counts
            first, again = _first(table, table["hash"], table["key"])
            gathered.append((table[first], _spans(table[again], counts[again] + LENGTH - 1)))
            size += gathered[-1][0].nbytes
            turn += int(offsets[-1])
            if size > GATHERED:
                yield send()
                gathered, size = [], 0
        if gathered:
            yield send()

    return run


def _rows(spans: np.ndarray, keys: np.ndarray | None = None, alike: np.ndarray | None = None) -> pa.RecordBatch:
    nothing = pa.nulls(len(spans), pa.int64())
    columns = [pa.array(spans[x].astype(np.int64)) for x in ("doc", "crc", "start", "end")]
    columns += [nothing if x is None else pa.array(x.astype(np.int64)) for x in (keys, alike)]
    return pa.RecordBatch.from_arrays(columns, names=[x.split()[0] for x in FOUND.split(", ")])


def _buckets(batches, kind: np.dtype):
    """Items, data and decided spans of one bucket after the other; rows come in order of bucket."""
    def joined():
        items, data, done = (b"".join(x) for x in zip(*rows))
        return np.frombuffer(items, kind), data, np.frombuffer(done, SPAN)

    rows, current = [], None
    for batch in batches:
        for bucket, *row in zip(*(x.to_pylist() for x in batch.columns)):
            if rows and bucket != current:
                yield joined()
                rows = []
            current = bucket
            rows.append(row)
    if rows:
        yield joined()


def _match_runs(batches):
    """Spans of runs that occur before, and runs whose key others share, with the number of these."""
    for table, _, done in _buckets(batches, RUN):
        first, again = _first(table, table["hash"], table["key"])
        yield _rows(_spans(np.concatenate([table[again][[x for x, _ in PLACE]], done[[x for x, _ in PLACE]]]),
                           np.concatenate([table[again]["count"].astype(np.int64) + LENGTH - 1,
                                           (done["end"] - done["start"]).astype(np.int64)])))
        table = table[first]
        _, of, alike = np.unique(table["key"], return_inverse=True, return_counts=True)
        mixed = alike[of] > 1
        table, alike = table[mixed], alike[of][mixed]
        spans = np.empty(len(table), SPAN)
        for name, _ in PLACE:
            spans[name] = table[name]
        spans["end"] = table["start"] + table["count"] + LENGTH - 1
        yield _rows(spans, table["key"], alike)


def _send_pieces(buckets: int, together: int):
    """Sends the bytes of the runs that are still open to their buckets."""
    def run(batches):
        turn = 0
        for part in slices(batches):
            data, offsets = flat(part.column("text"))
            lists = part.column("open")
            items, of = lists.flatten(), np.repeat(np.arange(part.num_rows), np.asarray(lists.value_lengths().fill_null(0)))
            start, end, key, alike = (np.asarray(items.field(x)) for x in range(4))
            begins, sizes = offsets[of] + start, end - start
            wide = alike > together
            single = np.concatenate([np.arange(b, b + s - LENGTH + 1) for b, s in zip(begins[wide], sizes[wide])]
                                    or [np.zeros(0, np.int64)]).astype(np.int64)
            hashes = span_hashes(prefix_hashes(data), single, single + LENGTH)
            first, again = _first(_places(part, offsets, single, PIECE), hashes)
            done = _spans(_places(part, offsets, single[again], PIECE), LENGTH)
            begins = np.concatenate([begins[~wide], single[first]])
            sizes = np.concatenate([sizes[~wide], np.full(int(first.sum()), LENGTH)])
            table = _places(part, offsets, begins, PIECE)
            table["size"] = sizes
            rows = []
            for b, x in _deal(table, np.concatenate([key[~wide].astype(np.uint64), hashes[first]]), buckets):
                rows.append((b, table[x].tobytes(), b"".join([data[begins[i] : begins[i] + sizes[i]].tobytes() for i in x]), b""))
            turn += len(data)
            yield _send([*rows, (turn % buckets, b"", b"", done.tobytes())])

    return run


def leading(data: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """The `size` bytes from each place on, eight at most, as numbers that sort as the bytes do."""
    out = np.zeros(len(at), np.uint64)
    for k in range(size):
        out = out << np.uint64(8) | data[at + k]
    return out


def cover_ranks(data: np.ndarray) -> np.ndarray:
    """The alphabetical rank of the RANKED bytes from each position of the cover sample on.

    Ranks of PERIOD bytes come first; two of them give the rank of twice as many. A position that
    lies a multiple of PERIOD behind one of the sample is in the sample as well.
    """
    ranks = np.zeros(len(data) + 1, np.int64)
    sample = np.arange(max(0, len(data) - PERIOD + 1))
    sample = sample[np.isin(sample % PERIOD, COVER)]
    ranks[sample] = np.unique(leading(data, sample, PERIOD), return_inverse=True)[1]
    reach = PERIOD
    while reach < RANKED:
        step = min(reach, RANKED - reach)
        sample = sample[sample + step + reach <= len(data)]
        ranks[sample] = np.unique(ranks[sample] << 32 | ranks[sample + step], return_inverse=True)[1]
        reach += step
    return ranks


def earliest(data: np.ndarray, ranks: np.ndarray, starts: np.ndarray, order: np.ndarray) -> np.ndarray:
    """The smallest `order` among the suffixes that share their first LENGTH bytes with each.

    At every distance, the suffixes that have a rank there are sorted by the bytes before it, the rank
    and the bytes behind what it covers. Any two suffixes meet at one distance at least.
    """
    best = order.copy()
    for distance in range(1, PERIOD + 1):
        some = np.flatnonzero(np.isin((starts + distance) % PERIOD, COVER))
        if not len(some):
            continue
        at = starts[some]
        keys = (leading(data, at + distance + RANKED, LENGTH - RANKED - distance), ranks[at + distance],
                leading(data, at, distance))
        sort = np.lexsort((order[some], *keys))
        new = np.ones(len(sort), bool)
        new[1:] = np.logical_or.reduce([x[sort][1:] != x[sort][:-1] for x in keys])
        first = order[some][sort][new]
        best[some[sort]] = np.minimum(best[some[sort]], first[np.cumsum(new) - 1])
    return best


def blocks(first: np.ndarray, size: int):
    """Suffixes in alphabetical blocks of about `size`; equal first bytes stay in one block."""
    sort = np.argsort(first, kind="stable")
    ends = np.append(np.flatnonzero(np.diff(first[sort])) + 1, len(sort))
    begin = 0
    while begin < len(sort):
        end = int(ends[min(np.searchsorted(ends, begin + size), len(ends) - 1)])
        yield sort[begin:end]
        begin = end


def repeats(table: np.ndarray, data: np.ndarray, size: int = BLOCK) -> np.ndarray:
    """Spans of the stretches of some pieces of text that occur before in one of them."""
    sizes = table["size"].astype(np.int64)
    begins, counts = np.cumsum(sizes) - sizes, sizes - LENGTH + 1
    shift = begins - (np.cumsum(counts) - counts)  # from the number of a suffix to its place in data
    starts = np.arange(int(counts.sum())) + np.repeat(shift, counts)
    ranks, repeated = cover_ranks(data), []

    def places(at: np.ndarray) -> np.ndarray:
        of = np.searchsorted(begins, at, side="right") - 1
        out = table[of]
        out["start"] += (at - begins[of]).astype(np.uint32)
        return out

    for block in blocks(leading(data, starts, 8), size):
        if len(block) == 1:
            continue
        at = starts[block]
        place = places(at)
        order, sort = np.zeros(len(at), np.int64), np.lexsort((place["start"], place["crc"], place["doc"]))
        other = np.logical_or.reduce([place[x][sort][1:] != place[x][sort][:-1] for x, _ in PLACE])
        order[sort[1:]] = np.cumsum(other)  # copies of a row share their places
        repeated.append(at[earliest(data, ranks, at, order) < order])
    repeated = places(np.concatenate([*repeated, np.zeros(0, np.int64)]))
    return _spans(repeated, np.full(len(repeated), LENGTH))


def _sort_pieces(batches):
    """Spans of the stretches that occur before, one bucket of suffixes at a time."""
    for table, data, done in _buckets(batches, PIECE):
        if len(table):
            yield _rows(repeats(table, np.frombuffer(data, np.uint8)))
        yield _rows(done)


def remove_repeats(docs: DataFrame, whole_characters: bool = False, together: int = TOGETHER) -> DataFrame:
    """`docs` with columns spans, what repeats an earlier passage, and kept, the bytes left over.

    A byte goes if it lies in LENGTH equal bytes that also start earlier: in a row with a smaller
    doc_id, or before in the same text. Texts count as given, null ones as empty, and matches never
    cross texts. Rows without doc_id come last; rows alike in doc_id and text count as one, and get
    the same result. spans has start and end, in bytes, of the longest removed runs. With
    `whole_characters`, characters that are removed in part stay.
    """
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(tasks, size // BUCKET_BYTES)
    texts = docs.withColumns({
        "text": F.coalesce("text", F.lit("")), "crc": F.crc32(F.coalesce("text", F.lit("")).cast("binary"))})
    place = F.coalesce("doc_id", F.lit(2**63 - 1)).alias("doc_id")
    sent = "bucket int, items binary, data binary, done binary"
    slim = texts.select(place, "crc", "text")

    def dealt(rows: DataFrame) -> DataFrame:
        return rows.repartitionById(tasks, F.col("bucket")).sortWithinPartitions("bucket")

    found = stored(dealt(slim.mapInArrow(_hash_runs(buckets), sent)).mapInArrow(_match_runs, FOUND))
    still = found.where("key is not null").groupBy("doc_id", "crc").agg(
        F.collect_list(F.struct("start", "end", "key", "alike")).alias("open"))
    more = stored(dealt(slim.join(still, ["doc_id", "crc"]).select("doc_id", "crc", "text", "open")
                        .mapInArrow(_send_pieces(buckets, together), sent)).mapInArrow(_sort_pieces, FOUND))
    spans = found.where("key is null").union(more).groupBy(F.col("doc_id").alias("at"), F.col("crc").alias("sum")).agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("removed"))
    joined = texts.join(spans, (place == F.col("at")) & (F.col("crc") == F.col("sum")), "left").drop("at", "sum", "crc")

    def cut(part: pa.RecordBatch) -> list:
        kept, lists = [], []
        for text, removed in zip(part.column("text"), part.column("removed").to_pylist()):
            data, at, pieces, spans = text.as_buffer().to_pybytes(), 0, [], []
            for x in removed or ():
                if spans and x["start"] <= spans[-1][1]:
                    spans[-1][1] = max(spans[-1][1], x["end"])
                else:
                    spans.append([x["start"], x["end"]])
            if whole_characters:
                for x in spans:
                    while x[0] < x[1] and data[x[0]] & 0xC0 == 0x80:
                        x[0] += 1
                    while x[0] < x[1] < len(data) and data[x[1]] & 0xC0 == 0x80:
                        x[1] -= 1
            for start, end in spans:
                pieces.append(data[at:start])
                at = end
            kept.append(b"".join([*pieces, data[at:]]))
            lists.append([{"start": a, "end": b} for a, b in spans if a < b])
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return [pa.array(lists, kind), pa.array(kept, pa.binary())]

    return append(joined, "spans array<struct<start:long,end:long>>, kept binary", cut).drop("removed")


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages that stand in earlier ones."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    left = remove_repeats(docs).withColumn("n_bytes", F.octet_length("text").cast("long"))
    return left.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                       F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
