"""Near-duplicate texts: an exact Jaccard self-join on word shingles.

Two documents link when their sets of word shingles have a Jaccard
similarity of at least the threshold. Candidates come from a partition of
the shingle universe:

* Sets are put in size bands. Each band hashes all shingles into a fixed
  number of segments, so that a set falls into one small subset per segment.
* Linked sets differ in at most ``H`` shingles (the pigeonhole bound for
  their sizes), hence in at most ``H`` segments. If both sides index ``H + 1``
  subsets, picked by one common order, they must share one of them.
* The order is the cost of a subset: how often its shingles occur in the
  corpus, by a counting sketch of fixed size. Subsets made of passages that
  many documents share come last and are seldom indexed at all.
* Very small sets can crowd into fewer than ``H + 1`` segments. Their band
  indexes all subsets and, where a subset has two or more shingles, its
  one-deletion neighbourhood, which tolerates one difference per segment.

Documents that share an indexed subset form families around the subset's
smallest member. Most small families only share a passage; a bound on the
overlap of their sets, from two bytes per shingle, rules those out before
whole sets are sent anywhere. Within the others all sets are compared exactly, in blocks of
bounded size, and only a spanning forest of the links leaves a block, so a
group of n near copies costs about n rows. Equal sets are one vertex from
the start. Components come from the alternating star rewrites.

Shingles and whole sets are identified by 64-bit hashes. A set misses the
guarantee only if its shingles fall into few segments by chance (below
1e-8 for the smallest sets of a band, far less for others).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seismolake.llm.tables import stored
from seismolake.llm.tokens import mix, shingle_sets, slices
from seismolake.operators.history import connected_components

SKETCH_BITS = 20
SMALLEST_BAND = 16
BAND_GROWTH = 4
#: Families of up to so many sets are first compared by the fingerprints of their shingles.
SMALL_FAMILY = 32
WANTED_BITS = 21
BLOCK_SETS = 256
BLOCK_SHINGLES = 1_000_000
#: Text that is cut into sets in one go, which bounds a task's memory.
TEXT_BYTES = 2 << 20

PROFILE = "doc_id long, n_shingles long, set_key long, bucket int, uses long"


def _set_keys(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One hash per set, 0 for an empty one."""
    sums = np.zeros(len(shingles) + 1, np.uint64)
    np.cumsum(mix(shingles), out=sums[1:])
    sizes = np.diff(offsets).astype(np.uint64)
    return np.where(sizes > 0, mix(sums[offsets[1:]] - sums[offsets[:-1]] + sizes), np.uint64(0))


def _bucket(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)


def _profile(width: int) -> Callable:
    """Per document its set's size and key; per task the sketch's counts, as rows of their own."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << SKETCH_BITS, np.int64)
        names = ["doc_id", "n_shingles", "set_key", "bucket", "uses"]
        for batch in slices(batches, "text", TEXT_BYTES):
            shingles, offsets = shingle_sets(batch.column("text"), width)
            counts += np.bincount(_bucket(shingles), minlength=len(counts))
            n = batch.num_rows
            keys = _set_keys(shingles, offsets).view(np.int64)
            columns = [batch.column("doc_id"), pa.array(np.diff(offsets)), pa.array(keys), pa.nulls(n, pa.int32()), pa.nulls(n, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=names)
        used = np.flatnonzero(counts)
        empty = pa.nulls(len(used), pa.int64())
        yield pa.RecordBatch.from_arrays([empty, empty, empty, pa.array(used.astype(np.int32)), pa.array(counts[used])], names=names)

    return run


def difference_bound(size: np.ndarray, partner: np.ndarray, percent: int) -> np.ndarray:
    """How many shingles two sets of these sizes may differ in and still link."""
    return (100 - percent) * (size + partner) // (100 + percent)


def band_signatures(
    shingles: np.ndarray, owner: np.ndarray, sizes: np.ndarray, cost: np.ndarray, band: int, percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of the sets that take part in one size band, and the set each belongs to.

    owner: the set of each shingle, ascending; sizes: of all sets; cost: of each sketch bucket.
    """
    top = SMALLEST_BAND * BAND_GROWTH**band
    segment = mix(shingles ^ np.uint64(0x5851F42D4C957F2D)) % np.uint64(max(top, 64))
    order = np.lexsort((segment, owner))
    shingles, owner, segment = shingles[order], owner[order], segment[order]
    first = np.flatnonzero(np.r_[True, (owner[1:] != owner[:-1]) | (segment[1:] != segment[:-1])])
    term = mix(shingles + segment)
    total = np.add.reduceat(term, first)
    salt = mix(np.uint64([band + 1]))
    subset, holder = mix(total + salt), owner[first]
    if band == 0:
        count = np.diff(np.r_[first, len(shingles)])
        deletions = np.repeat(count, count) > 1
        without = mix(np.repeat(total, count) - term + salt)
        return np.r_[subset, without[deletions]], np.r_[holder, owner[deletions]]
    price = np.minimum.reduceat(cost[_bucket(shingles)], first)
    order = np.lexsort((subset, price, holder))
    subset, holder = subset[order], holder[order]
    rank = np.arange(len(holder)) - np.searchsorted(holder, holder)
    size = sizes[holder]
    keep = rank <= difference_bound(size, np.minimum(100 * size // percent, top - 1), percent)
    return subset[keep], holder[keep]


def signatures(shingles: np.ndarray, offsets: np.ndarray, cost: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of all sets over all bands: each set joins its own band and, if it can link upwards, the next."""
    sizes = np.diff(offsets)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    tops = [SMALLEST_BAND]
    while len(sizes) and tops[-1] <= sizes.max():
        tops.append(tops[-1] * BAND_GROWTH)
    band = np.searchsorted(tops, sizes, "right")
    out, holders = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for b in range(len(tops) + 1):
        below = (band == b - 1) & (100 * sizes // percent >= tops[b - 1]) if b else np.zeros(len(sizes), bool)
        inside = ((band == b) | below)[owner]
        if inside.any():
            s, h = band_signatures(shingles[inside], owner[inside], sizes, cost, b, percent)
            out.append(s)
            holders.append(h)
    return np.concatenate(out), np.concatenate(holders)


def _signature_rows(width: int, percent: int, cost) -> Callable:
    """(signature, set) rows; a set met again in the same task is skipped."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in slices(batches, "text", TEXT_BYTES):
            shingles, offsets = shingle_sets(batch.column("text"), width)
            keys = _set_keys(shingles, offsets)
            fresh = np.zeros(len(keys), bool)
            for i, key in enumerate(keys.tolist()):
                if key and key not in seen:
                    seen.add(key)
                    fresh[i] = True
            sizes = np.diff(offsets)
            shingles = shingles[np.repeat(fresh, sizes)]
            offsets = np.r_[0, np.cumsum(sizes[fresh])]
            found, holder = signatures(shingles, offsets, cost.value, percent)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.view(np.int64)), pa.array(keys[fresh][holder].view(np.int64))], names=["signature", "set_key"]
            )

    return run


def _set_rows(width: int, wanted, brief: bool) -> Callable:
    """(set_id, shingles) of the documents whose bucket is wanted; ``brief``: the upper two bytes of each hash only."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", TEXT_BYTES):
            batch = batch.filter(pa.array(wanted.value[batch.column("bucket").to_numpy()]))
            if not batch.num_rows:
                continue
            shingles, offsets = shingle_sets(batch.column("text"), width)
            if brief:
                shingles = (shingles >> np.uint64(48)).astype(np.uint16)
            raw = [shingles[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(raw, pa.binary())], names=["set_id", "shingles"])

    return run


def sets_of(docs: DataFrame, members: DataFrame, width: int, brief: bool = False) -> DataFrame:
    """The members with their shingles. A bitmap of fixed size tells tasks which documents are needed."""
    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(1 << WANTED_BITS)).cast("int").alias("bucket")
    marks = members.select(F.col("set_id").alias("doc_id")).select(bucket).distinct().toArrow().column("bucket").to_numpy()
    bitmap = np.zeros(1 << WANTED_BITS, bool)
    bitmap[marks] = True
    wanted = docs.sparkSession.sparkContext.broadcast(bitmap)
    sets = docs.select("doc_id", bucket, "text").mapInArrow(_set_rows(width, wanted, brief), "set_id long, shingles binary")
    return members.join(sets, "set_id")


def numbered_fingerprints(shingles: np.ndarray) -> np.ndarray:
    """Ascending fingerprints, equal ones told apart by a number, so that sets of them intersect like bags."""
    repeat = np.arange(len(shingles)) - np.searchsorted(shingles, shingles)
    return shingles.astype(np.int64) << 32 | repeat


def may_link(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sets can link. Different shingles may share a fingerprint, which only adds to the overlap found."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def _possible_members(percent: int) -> Callable:
    """Of a small family, the members that may link with another one."""

    def run(table: pa.Table) -> pa.Table:
        ids, first = np.unique(table.column("set_id").to_numpy(), return_index=True)
        table = table.take(first)
        sets = [numbered_fingerprints(np.frombuffer(x.as_py(), np.uint16)) for x in table.column("shingles")]
        keep = np.zeros(len(ids), bool)
        for i in range(len(ids)):
            for j in range(i):
                if not (keep[i] and keep[j]) and may_link(sets[i], sets[j], percent):
                    keep[i] = keep[j] = True
        return table.select(["leader", "set_id", "n_shingles"]).filter(pa.array(keep))

    return run


def link_matrix(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which of the sets link, from the sizes of all their intersections."""
    sizes = np.array([len(s) for s in sets])
    if len(sets) == 2:
        shared = np.array([[0, 1], [1, 0]]) * len(np.intersect1d(*sets, assume_unique=True))
    else:
        owner = np.repeat(np.arange(len(sets)), sizes)
        _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        common = count > 1
        number = np.cumsum(common) - 1
        inside = common[column]
        owner, column = owner[inside], number[column[inside]]
        order = np.argsort(column, kind="stable")
        owner, column = owner[order], column[order]
        shared = np.zeros((len(sets), len(sets)), np.float32)
        for at in range(0, int(common.sum()), 4096):
            a, b = np.searchsorted(column, [at, at + 4096])
            part = np.zeros((len(sets), 4096), np.float32)
            part[owner[a:b], column[a:b] - at] = 1
            shared += part @ part.T
        shared = shared.astype(np.int64)
    links = 100 * shared >= percent * (sizes[:, None] + sizes[None, :] - shared)
    np.fill_diagonal(links, False)
    return links


def spanning_links(links: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect all that the matrix connects, one fewer than members per component."""
    free, out = np.ones(len(links), bool), []
    for root in range(len(links)):
        stack = [root] if free[root] else []
        free[root] = False
        while stack:
            at = stack.pop()
            found = np.flatnonzero(links[at] & free)
            free[found] = False
            stack += found.tolist()
            out += [(at, x) for x in found.tolist()]
    return out


def _block_links(percent: int) -> Callable:
    def run(table: pa.Table) -> pa.Table:
        ids, first = np.unique(table.column("set_id").to_numpy(), return_index=True)
        raw = table.column("shingles")
        sets = [np.frombuffer(raw[int(i)].as_py(), np.uint64) for i in first]
        pairs = spanning_links(link_matrix(sets, percent)) if len(sets) > 1 else []
        a, b = (np.array([p[k] for p in pairs], np.int64) for k in (0, 1))
        return pa.table({"a": ids[a], "b": ids[b]})

    return run


def set_links(docs: DataFrame, classes: DataFrame, cost, width: int, percent: int) -> DataFrame:
    """Links (a, b) that connect all linked classes of equal sets; a class is named by its smallest doc_id."""
    rows = docs.mapInArrow(_signature_rows(width, percent, cost), "signature long, set_key long")
    group = Window.partitionBy("signature")
    shared = rows.select("set_key", F.min("set_key").over(group).alias("leader"), F.max("set_key").over(group).alias("last"))
    shared = shared.where("leader != last").select("leader", "set_key").distinct()
    families = stored(shared.join(classes, "set_key").select("leader", "set_id", "n_shingles"), "shingle-families")
    crowded = families.groupBy("leader").count().where(F.col("count") > SMALL_FAMILY)
    small = sets_of(docs, families.join(crowded, "leader", "left_anti"), width, brief=True)
    small = small.groupBy("leader").applyInArrow(_possible_members(percent), "leader long, set_id long, n_shingles long")
    families = stored(small.union(families.join(crowded, "leader", "left_semi").select(small.columns)), "near-families")

    size = families.groupBy("leader").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_SETS, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks")
    )
    block = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    members = families.join(size, "leader").withColumn("block", block)
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    members = members.select("leader", F.least("block", "other").alias("lo"), F.greatest("block", "other").alias("hi"), "set_id")

    return sets_of(docs, members, width).groupBy("leader", "lo", "hi").applyInArrow(_block_links(percent), "a long, b long")


def near_duplicates(documents: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """Every document with its shingle count and the component of near-duplicates it belongs to.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest
    doc_id reachable over links, the document's own included. Two documents
    link when 100 times their common shingles is at least ``percent`` times
    all their shingles. A text with fewer words than ``width`` has its whole
    word sequence as one shingle. An empty or null text has no shingle and
    links with nothing. A row without doc_id is not compared and gets a null
    component. Repeated rows each come back, with equal results; rows that
    share a doc_id should share their text. Columns other than doc_id and
    text are ignored.
    """
    spark = documents.sparkSession
    docs = documents.select(F.col("doc_id").cast("long"), "text")
    profile = stored(docs.mapInArrow(_profile(width), PROFILE), "shingle-profile")
    members = profile.where("bucket is null").select("doc_id", "n_shingles", "set_key")

    uses = profile.where("bucket is not null").groupBy("bucket").agg(F.sum("uses").alias("uses")).toArrow()
    cost = np.zeros(1 << SKETCH_BITS, np.uint8)  # eight steps per doubling; the sketch has a fixed size
    cost[uses.column("bucket").to_numpy()] = np.minimum(8 * np.log2(uses.column("uses").to_numpy() + 1.0), 255)
    cost = spark.sparkContext.broadcast(cost)

    named = members.where("doc_id is not null and n_shingles > 0")
    classes = named.groupBy("set_key").agg(
        F.min("doc_id").alias("set_id"), F.max("n_shingles").alias("n_shingles"), F.count("*").alias("copies")
    )
    classes = stored(classes, "shingle-classes")
    links = set_links(docs.where("doc_id is not null"), classes, cost, width, percent)
    links = stored(links.distinct(), "shingle-links")
    ends = links.select(F.col("a").alias("id")).union(links.select(F.col("b").alias("id"))).distinct()
    labels = connected_components(ends, links).select(F.col("id").alias("set_id"), "label")

    grouped = classes.join(labels, "set_id", "left").where("copies > 1 or label is not null")
    grouped = grouped.select("set_key", F.coalesce("label", "set_id").alias("component_id"))
    return members.join(grouped, "set_key", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")
    )


def keep_one_of_each(documents: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """The documents without near-duplicates: of each component the one with the smallest doc_id stays.

    Texts without words stay, and so do rows without doc_id, which are not
    compared. Of rows with the same doc_id (or none) and the same text one
    stays. All columns are kept.
    """
    found = near_duplicates(documents, width, percent)
    dropped = found.where("component_id != doc_id").select(F.col("doc_id").alias("dropped")).distinct()
    repeated = documents.groupBy(F.col("doc_id").alias("repeated")).agg(F.count("*").alias("rows")).where("rows > 1")
    same = documents["doc_id"].eqNullSafe(repeated["repeated"])
    once = documents.join(repeated, same, "left_anti")
    again = documents.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"])
    kept = once.unionByName(again)
    return kept.join(dropped, kept["doc_id"] == dropped["dropped"], "left_anti")
