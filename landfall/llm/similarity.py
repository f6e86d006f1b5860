"""Exact Jaccard join of texts as sets of word n-grams, by size-aware signatures.

Two sets that link differ in few elements, at most as many as their sizes allow.
Small sets enumerate their subsets of a fixed size, the set without one element:
linked sets share one. Large sets would have too many subsets. They are split into
more parts than elements may differ, so linked sets agree on a whole part, and
inverted lists of these parts are scanned. Unrelated sets agree on empty parts, so a set
lists those only if it fills no more parts than elements may differ. For each class of sizes the way that
makes fewer entries, counting what it takes to check a candidate, is taken.

Equal texts are one set. Lists aren't expanded into pairs: members first meet the leader of
their list, and only members that this leaves in different groups meet each other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.ngrams import SHARD_BYTES
from landfall.llm.words import find_words, forget_kept, mix, shingles, slices
from landfall.operators.components import connected_components
from landfall.operators.sparse import split_by_keys
from landfall.session import new_work_dir

#: Column that tells stored rows apart, also equal ones.
STORED_ROW = "_stored_row"
#: Sets that meet one leader in one task.
MEETING_SETS = 500
#: Words of 64 bits in a set's sketch. Its bits tell which of so many parts hold an odd number of elements, so two
#: sketches never differ in more bits than their sets in elements.
SKETCH = [f"sketch_{i}" for i in range(8)]


class SizeClasses:
    """Classes of set sizes, such that linked sets lie in one class or two neighbouring ones."""

    def __init__(self, percent: int, largest: int):
        self.first = [1]
        while self.first[-1] <= largest:
            self.first.append(self.first[-1] * 100 // percent + 1)
        self.first = np.array([*self.first, self.first[-1] * 100 // percent + 1])
        #: Elements that linked sets may differ in.
        self.most = 2 * (self.first[1:] - 1) * (100 - percent) // (100 + percent)
        self.parts = self.most + 1
        # A subset is shared by linked sets alone; a shared part costs another look at both sets.
        self.subsets = (self.most == 1) & (self.first[1:] <= 2 * self.parts + 2 * self.first[:-1])
        # Spare parts for those that chance leaves empty, so that nearly every set fills more than may differ.
        smallest = self.first[:-1] * percent / 100
        self.parts += np.where(self.most > 0, np.ceil(2 * self.parts * np.exp(-smallest / self.parts)), 0).astype(np.int64)

    def of(self, sizes: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.first, sizes, "right") - 1


def _sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text, by row and hash, and the size of each set."""
    row, hashes = shingles(find_words(texts), width)
    order = np.lexsort((hashes, row))
    row, hashes = row[order], hashes[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (hashes[1:] != hashes[:-1])
    return row[new], hashes[new], np.bincount(row[new], minlength=len(texts))


def _signatures(row: np.ndarray, hashes: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and signature: of each set in its own size class and in the next."""
    classes = SizeClasses(percent, int(sizes.max(initial=1)))
    rows, found = [], []
    spread = mix(hashes + np.uint64(7))
    for ahead in (0, 1):
        own = classes.of(np.maximum(sizes, 1)) + ahead
        parts = np.where(sizes > 0, classes.parts[own], 0)
        small = classes.subsets[own] & (parts > 0)
        slots = np.where(small, 1, parts)  # a small set is first summed up as a whole
        base = np.cumsum(slots) - slots
        used = slots[row] > 0
        slot = base[row[used]] + (hashes[used] >> np.uint64(20)).astype(np.int64) % slots[row[used]]
        low, high = (np.bincount(slot, x.astype(float), minlength=slots.sum()).astype(np.uint64) for x in (
            spread[used] & np.uint64(0xFFFFFFFF), spread[used] >> np.uint64(32)))
        sums = low + (high << np.uint64(32))
        owner = np.repeat(np.arange(len(sizes)), slots)
        filled = np.bincount(slot, minlength=slots.sum()) > 0
        # Sets that link agree on a part that both fill if either fills more parts than may differ.
        listed = filled | (np.bincount(owner, filled, minlength=len(sizes)) <= classes.most[own])[owner]
        salt = (own[owner] * 1_000_003 + np.where(small[owner], 0, np.arange(len(owner)) - base[owner])).astype(np.uint64)
        rows.append(owner[listed])
        found.append(mix(sums + mix(salt))[listed])
        less = used & small[row]
        rows.append(row[less])
        found.append(mix(sums[base[row[less]]] - spread[less] + mix(own[row[less]].astype(np.uint64) * np.uint64(1_000_003))))
    return np.concatenate(rows), np.concatenate(found)


def link_similar(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Group texts whose sets of ``width``-word shingles have a Jaccard similarity of ``percent`` or more.

    docs: doc_id, text and any other columns. Words are runs without ASCII white
    space, A-Z in lower case; a text of fewer words is one shingle; a text without words links
    with nothing. Returns a struct ``row`` of all columns, n_shingles, component_id, the
    smallest doc_id that links lead to, and group, a number for each set of linked texts. Rows that repeat a doc_id are texts of their own;
    an empty table gives no rows.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "similarity")
    text = F.coalesce(docs["text"].cast("string"), F.lit(""))
    keyed = docs.select(F.xxhash64(text).alias("key"), text.alias("text"))
    shards = max(1, -(-(docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // SHARD_BYTES))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_kept()
        for batch in slices(batches, "text", 8 << 20):
            found = []
            for part in slices(iter([batch]), "text"):
                rows, signatures = _signatures(*_sets(part.column("text"), width), percent)
                found.append((signatures, part.column("key").to_numpy()[rows]))
            signatures, keys = (np.concatenate(x) for x in zip(*found, strict=True))
            order = np.argsort(signatures)
            signatures, keys = signatures[order], keys[order]
            shard = ((signatures >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)
            edges = np.searchsorted(shard, np.arange(shards + 1))
            own = np.flatnonzero(np.diff(edges))
            yield pa.RecordBatch.from_arrays(
                [pa.array(own), *(pa.array([x[edges[s]:edges[s + 1]].tobytes() for s in own], pa.binary())
                                  for x in (signatures, keys))], ["shard", "signatures", "keys"])

    def shared(asked: pa.Table) -> pa.Table:
        signatures, keys = (np.frombuffer(b"".join(asked.column(c).to_pylist()), np.int64) for c in ("signatures", "keys"))
        order = np.lexsort((keys, signatures))
        signatures, keys = signatures[order], keys[order]
        same = signatures[1:] == signatures[:-1]
        new = np.concatenate([[True], ~same | (keys[1:] != keys[:-1])])
        signatures, keys = signatures[new], keys[new]
        _, place, lengths = np.unique(signatures, return_inverse=True, return_counts=True)
        lengths = lengths[place]
        several = lengths > 1
        return pa.table([signatures[several], keys[several], lengths[several]], ["list", "key", "length"])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_kept()
        for batch in slices(batches, "text"):
            row, hashes, sizes = _sets(batch.column("text"), width)
            bits = 64 * len(SKETCH)
            odd = np.bincount(row * bits + (hashes >> np.uint64(40)).astype(np.int64) % bits,
                              minlength=len(sizes) * bits).astype(np.uint8) & 1
            sketch = np.packbits(odd).view(np.int64).reshape(len(sizes), -1)
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(sizes), *map(pa.array, sketch.T)],
                                             ["key", "n_shingles", *SKETCH])

    keyed.mapInArrow(measure, f"key long, n_shingles long, {', '.join(f'{c} long' for c in SKETCH)}").dropDuplicates(
        ["key"]).write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")
    keyed.mapInArrow(sign, "shard long, signatures binary, keys binary").groupBy("shard").applyInArrow(
        shared, "list long, key long, length long").write.parquet(f"{folder}/lists")
    lists = spark.read.parquet(f"{folder}/lists")

    # The fewer words a copy has of its own, the more lists it shares, so the set that meets most others leads its lists.
    lists.groupBy("key").agg(F.sum("length").alias("met")).write.parquet(f"{folder}/met")
    met = spark.read.parquet(f"{folder}/met")
    leaders = lists.join(met, "key").groupBy("list").agg(F.max(F.struct("met", "key")).alias("first")).select(
        "list", F.col("first.key").alias("leader"), F.col("first.met").alias("leader_met"))
    pairs = lists.join(leaders, "list").where("key != leader").select("leader", "key", "leader_met").distinct()
    # Linked sets differ in few elements, and sketches and sizes never differ in more than the sets do.
    differing = " + ".join(f"bit_count({c} ^ other_{c})" for c in SKETCH)
    close = F.expr(f"{100 + percent} * greatest({differing}, abs(n_shingles - other_n_shingles)) <= "
                   f"{100 - percent} * (n_shingles + other_n_shingles)")
    of_leaders = sets.select(F.col("key").alias("leader"), *(F.col(c).alias(f"other_{c}") for c in sets.columns if c != "key"))
    pairs = pairs.join(sets, "key").join(of_leaders, "leader").where(close).select("leader", "key", "leader_met")
    pairs.write.parquet(f"{folder}/candidates")
    pairs = spark.read.parquet(f"{folder}/candidates")
    # Each set is sent once, to the leader that meets most sets, and again only to leaders that this leaves in other groups.
    nearest = _meet(keyed, pairs.groupBy("key").agg(F.max(F.struct("leader_met", "leader")).alias("first")).select(
        "first.leader", "key"), width, percent, f"{folder}/nearest")
    groups = connected_components(nearest)
    for end in ("leader", "key"):
        pairs = pairs.join(groups.select(F.col("vertex").alias(end), F.col("label").alias(f"{end}_group")), end, "left")
    pairs = pairs.where(F.coalesce("leader_group", "leader") != F.coalesce("key_group", "key")).select("leader", "key").join(
        spark.read.parquet(f"{folder}/nearest/pairs"), ["leader", "key"], "left_anti")
    links = _meet(keyed, pairs, width, percent, f"{folder}/first")
    groups = connected_components(links.unionByName(nearest))
    # In a list of two, the only pair has met.
    placed = lists.where("length > 2").join(groups.withColumnsRenamed({"vertex": "key", "label": "group"}), "key", "left").select(
        "list", "key", F.coalesce("group", "key").alias("group"))
    split = placed.groupBy("list").agg(F.min("group").alias("a"), F.max("group").alias("b")).where("a != b").select("list")
    placed.join(split, "list").join(sets, "key").write.parquet(f"{folder}/split")
    left = spark.read.parquet(f"{folder}/split")
    right = left.select("list", *(F.col(c).alias(f"other_{c}") for c in left.columns if c != "list"))
    near = F.expr("other_key < key AND other_group != group") & close
    pairs = left.join(right, (left["list"] == right["list"]) & near).select(
        F.col("other_key").alias("leader"), "key").distinct()
    pairs = pairs.join(spark.read.parquet(f"{folder}/candidates"), ["leader", "key"], "left_anti")
    # What the second meeting finds joins whole groups, so many links between the same two count once.
    grouped = sets.select("key", "n_shingles").join(groups.withColumnRenamed("vertex", "key"), "key", "left").select(
        "key", "n_shingles", F.coalesce("label", "key").alias("group"))
    bridges = _meet(keyed, pairs, width, percent, f"{folder}/second")
    for end in ("src", "dst"):
        own = grouped.select(F.col("key").alias(end), F.col("group").alias(f"{end}_group"))
        bridges = bridges.join(own, end)
    merged = connected_components(bridges.select(
        F.col("src_group").alias("src"), F.col("dst_group").alias("dst")).distinct()).select(
        F.col("vertex").alias("group"), F.col("label").alias("merged"))
    grouped = grouped.join(merged, "group", "left").select("key", "n_shingles", F.coalesce("merged", "group").alias("group"))

    key = F.xxhash64(text).alias("key")
    names = docs.select("doc_id", key).groupBy("key").agg(F.min("doc_id").alias("first")).join(grouped, "key").groupBy(
        "group").agg(F.min("first").alias("name"))
    grouped.join(names, "group").select("key", "n_shingles", "name", "group").write.parquet(f"{folder}/groups")
    name = F.when(F.col("n_shingles") > 0, F.col("name"))
    return docs.select(F.struct("*").alias("row"), key).join(spark.read.parquet(f"{folder}/groups"), "key").select(
        "row", "n_shingles", F.coalesce(name, "row.doc_id").alias("component_id"), "group")


def _outline(hashes: np.ndarray) -> bytes:
    """Size of a set, and about four bits an element that tell which parts hold an odd number of elements."""
    bits = max(64, 1 << (4 * len(hashes)).bit_length())
    odd = np.bincount((hashes >> np.uint64(20)).astype(np.int64) & (bits - 1), minlength=bits).astype(np.uint8) & 1
    return len(hashes).to_bytes(8, "little") + np.packbits(odd).tobytes()


def _may_link(one: bytes, other: bytes, percent: int) -> bool:
    """Whether outlines allow a link: they never differ in more bits than their sets in elements."""
    sizes = [int.from_bytes(x[:8], "little") for x in (one, other)]
    bits = [np.frombuffer(x, np.uint8, offset=8) for x in (one, other)]
    least = min(map(len, bits))
    # Half as many parts are pairs of parts.
    one, other = (np.bitwise_xor.reduce(x.reshape(-1, least), 0) for x in bits)
    differing = max(int(np.bitwise_count(one ^ other).sum()), abs(sizes[0] - sizes[1]))
    return (100 + percent) * differing <= (100 - percent) * sum(sizes)


def _do_link(one: bytes, other: bytes, percent: int) -> bool:
    """Whether two sets of sorted hashes are similar enough."""
    one, other = np.frombuffer(one, np.uint64), np.frombuffer(other, np.uint64)
    at = np.searchsorted(one, other)
    common = np.count_nonzero(one[np.minimum(at, len(one) - 1)] == other)
    return 100 * common >= percent * (len(one) + len(other) - common)


def _meet(keyed: DataFrame, pairs: DataFrame, width: int, percent: int, folder: str) -> DataFrame:
    """The pairs of leader and key whose sets are similar enough, as src and dst.

    Outlines meet first, as they are far smaller than the sets and rule out most pairs.
    """
    pairs.write.parquet(f"{folder}/pairs")
    pairs = keyed.sparkSession.read.parquet(f"{folder}/pairs")
    likely = _compare(keyed, pairs, width, _outline, lambda one, other: _may_link(one, other, percent), f"{folder}/likely")
    return _compare(keyed, likely.select(F.col("src").alias("leader"), F.col("dst").alias("key")), width, np.ndarray.tobytes,
                    lambda one, other: _do_link(one, other, percent), f"{folder}/links")


def _compare(keyed: DataFrame, pairs: DataFrame, width: int, pack: Callable[[np.ndarray], bytes],
             linked: Callable[[bytes, bytes], bool], folder: str) -> DataFrame:
    """The pairs of leader and key whose packed sets pass ``linked``, as src and dst."""
    tables = pairs.groupBy("leader").agg(F.ceil(F.count("*") / MEETING_SETS).alias("tables"))
    seated = pairs.join(tables, "leader").select("key", "leader", F.pmod(F.xxhash64("key"), "tables").alias("table"))
    seated = seated.unionByName(tables.select(F.col("leader").alias("key"), "leader",
                                              F.explode(F.sequence(F.lit(0).cast("long"), F.col("tables") - 1)).alias("table")))
    seats = seated.groupBy("key").agg(F.collect_list("leader").alias("leaders"), F.collect_list("table").alias("tables"))

    def bring(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            _, hashes, sizes = _sets(batch.column("text"), width)
            ends = np.cumsum(sizes)
            for i, key in enumerate(batch.column("key").to_pylist()):
                leaders, packed = batch.column("leaders")[i].values, pack(hashes[ends[i] - sizes[i]:ends[i]])
                for first in range(0, len(leaders), 64):
                    some = leaders.slice(first, 64)
                    yield pa.RecordBatch.from_arrays(
                        [some, batch.column("tables")[i].values.slice(first, 64), pa.array([key] * len(some), pa.int64()),
                         pa.array([packed] * len(some), pa.binary())], ["leader", "table", "key", "packed"])

    def compare(table: pa.Table) -> pa.Table:
        leader = table.column("leader")[0].as_py()
        sets = dict(zip(table.column("key").to_pylist(), table.column("packed").to_pylist(), strict=True))
        own = sets.pop(leader)
        found = [key for key, other in sets.items() if linked(own, other)]
        return pa.table([pa.array([leader] * len(found), pa.int64()), pa.array(found, pa.int64())], ["src", "dst"])

    seen = split_by_keys(keyed, seated, "key")[0].groupBy("key").agg(F.first("text").alias("text"))
    seen.join(seats, "key").mapInArrow(bring, "leader long, table long, key long, packed binary").groupBy(
        "leader", "table").applyInArrow(compare, "src long, dst long").write.parquet(folder)
    return keyed.sparkSession.read.parquet(folder)


def keep_one_of_each_group(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near copies: of each group one row with the smallest doc_id stays.

    Repeated rows and rows without a doc_id are copies like any other. Texts without
    words are in no group, so all of them stay.
    """
    path = f"{new_work_dir(docs.sparkSession, 'copies')}/rows"
    docs.withColumn(STORED_ROW, F.monotonically_increasing_id()).write.parquet(path)
    rows = docs.sparkSession.read.parquet(path)
    link_similar(rows.select("doc_id", "text", STORED_ROW), width, percent).select(
        F.col("row.doc_id").alias("doc_id"), F.col(f"row.{STORED_ROW}").alias(STORED_ROW), "group",
        F.when(F.col("n_shingles") == 0, F.col(f"row.{STORED_ROW}")).alias("alone")).write.parquet(f"{path}-linked")
    linked = docs.sparkSession.read.parquet(f"{path}-linked")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", STORED_ROW))
    kept = linked.groupBy("group", "alone").agg(first.alias("first")).select(f"first.{STORED_ROW}")
    linked.select(STORED_ROW).join(kept, STORED_ROW, "left_anti").write.parquet(f"{path}-copies")
    copies = docs.sparkSession.read.parquet(f"{path}-copies")
    perhaps, others = split_by_keys(rows, copies, STORED_ROW)
    return perhaps.join(copies, STORED_ROW, "left_anti").unionByName(others).drop(STORED_ROW)


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles overlap by 90 percent or more."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return link_similar(docs, 3, 90).select("row.doc_id", "n_shingles", "component_id")
