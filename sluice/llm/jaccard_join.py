"""Join documents whose sets of word 5-grams are similar, exactly, and group what is linked.

Jaccard distance is a metric. A pair within the distance shares a known number of its
lowest shingles (fingerprints in one global order), and every shared shingle has a pivot:
the first document that holds it. A document belongs to the region of the pivot that
most of its low shingles name, and by the triangle inequality also to all regions a
partner within the distance could name instead; documents that could have no partner
belong to none. Regions are then joined one by one: distances to a pivot link most of its
documents at once, and only those left outside are pivots in turn. A region too large for
one task is cut into parts that all hold the pivot. If that leaves documents outside, the
region is split into smaller ones, as before but with its common shingles last in the order,
so a passage that many documents share no longer holds them together. The smaller document of
a pair then looks at fewer shingles, as all its partners are at least as large. This repeats
until regions fit. Of one that does not shrink, the documents that may still have links visit
all parts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.arrays import bucket_bits
from sluice.llm.components import components
from sluice.llm.repeated_keys import NOWHERE, repeated_keys
from sluice.llm.rows import shared_tool
from sluice.llm.words import Block, blocks, mix, sequence_hashes
from sluice.session import fresh_dir

SHINGLE = 5
PERCENT = 80
PART_SHINGLES = 250_000
BROADCAST_REGIONS = 200_000  # large ones, at under 100 bytes each


def shingle_sets(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of every text, ascending within it, and where each text's begin.

    A text of one to four words has its whole sequence as its only shingle.
    """
    n_words = np.diff(block.bounds)
    owner = np.repeat(np.arange(len(block)), n_words)
    hashes = sequence_hashes(block.hashes, SHINGLE)
    whole = owner[: len(hashes)] == owner[SHINGLE - 1 :] if len(hashes) else np.zeros(0, bool)
    parts, owners = [hashes[whole]], [owner[: len(hashes)][whole]]
    for size in range(1, SHINGLE):
        short = np.flatnonzero(n_words == size)
        if len(short):
            parts.append(mix(sequence_hashes(block.hashes, size)[block.bounds[short]] + np.uint64(size)))
            owners.append(short)
    shingles, owner = np.concatenate(parts), np.concatenate(owners)
    order = np.lexsort((shingles, owner))
    shingles, owner = shingles[order], owner[order]
    new = np.ones(len(shingles), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])
    return shingles[new], np.searchsorted(owner[new], np.arange(len(block) + 1))


def surplus(sizes: np.ndarray) -> np.ndarray:
    """Low shingles looked at beyond those that a partner may lack."""
    return sizes // 10 + 1


def prefix_sizes(sizes: np.ndarray, percent: int, smaller: bool = False) -> np.ndarray:
    """How many low shingles to look at.

    Of ``n`` shingles a partner lacks at most ``n - ceil(percent * n / 100)``, and fewer if it is
    no ``smaller`` one. Looking at ``k`` more on both sides, two partners have at least ``k`` of
    those looked at in common.
    """
    common = -(-2 * percent * sizes // (100 + percent)) if smaller else -(-percent * sizes // 100)
    return np.minimum(sizes, sizes - common + surplus(sizes))


def _segments(sizes: np.ndarray) -> np.ndarray:
    """Positions 0, 1, ... within consecutive segments of these sizes."""
    return np.arange(int(sizes.sum())) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def low_shingles(shingles: np.ndarray, starts: np.ndarray, percent: int, smaller: bool = False) -> tuple[np.ndarray, np.ndarray]:
    taken = prefix_sizes(np.diff(starts), percent, smaller)
    return shingles[np.repeat(starts[:-1], taken) + _segments(taken)], np.repeat(np.arange(len(taken)), taken)


def regions(owner: np.ndarray, pivot: np.ndarray, partners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(text, pivot)`` for every region a text must enter, given the pivots its low shingles name.

    The smallest of its ``partners`` still shares ``need`` of them. With fewer there is none. If
    both partners leave out regions that fewer than half of ``need`` name in all, at
    least one region remains that both enter.
    """
    need = surplus(partners)
    order = np.lexsort((pivot, owner))
    owner, pivot = owner[order], pivot[order]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (pivot[1:] != pivot[:-1])
    first = np.flatnonzero(new)
    votes = np.diff(np.concatenate([first, [len(owner)]]))
    owner, pivot = owner[first], pivot[first]
    order = np.lexsort((votes, owner))
    owner, pivot, votes = owner[order], pivot[order], votes[order]
    total = np.bincount(owner, votes, minlength=len(partners))
    upto = np.cumsum(votes) - (np.cumsum(total) - total)[owner]
    entered = (total >= need)[owner] & (upto > ((need - 1) // 2)[owner])
    return owner[entered], pivot[entered]


def join_region(ids: np.ndarray, shingles: np.ndarray, starts: np.ndarray, guests: np.ndarray, percent: int) -> np.ndarray:
    """For each document the smallest id it is linked to within this part of a region.

    Every document outside the largest component takes its turn as pivot, so each pair
    is either compared, already connected, or known to have no link. With guests, only pairs
    that include one are compared.
    """
    n = len(ids)
    sizes = np.diff(starts)
    _, codes = np.unique(shingles, return_inverse=True)
    holder = np.repeat(np.arange(n), sizes)[np.argsort(codes, kind="stable")]
    cuts = np.concatenate([[0], np.cumsum(np.bincount(codes))])
    label = np.arange(n)
    turn = np.flatnonzero(guests) if guests.any() else np.argsort(ids, kind="stable")
    waiting = np.ones(n, bool)
    for i in turn:
        if not guests.any():
            if np.bincount(label, minlength=n)[label[i]] * 2 > n and not waiting.all():
                continue  # in the largest component: all others take their turn instead
            waiting[i] = False
        own = codes[starts[i] : starts[i + 1]]
        lengths = cuts[own + 1] - cuts[own]
        common = np.bincount(holder[np.repeat(cuts[own], lengths) + _segments(lengths)], minlength=n)
        linked = 100 * common >= percent * (sizes + sizes[i] - common)
        joined = np.unique(label[linked])
        if len(joined) > 1:
            label[np.isin(label, joined)] = joined[0]
    least = np.full(n, NOWHERE)
    np.minimum.at(least, label, ids)
    return least[label]


def common_shingles(part: pa.Table) -> pa.Table:
    """Shingles that several documents of a part hold, with the number of those documents."""
    shingles = np.frombuffer(b"".join(part.column("shingles").to_pylist()), np.uint64)
    common, counts = np.unique(shingles, return_counts=True)
    kept = counts > 2
    table = np.concatenate([common[kept], counts[kept].astype(np.uint64)])
    return pa.table({"region": part.column("region")[:1], "common": pa.array([table.tobytes()], pa.binary())})


def split_regions(large: DataFrame, percent: int) -> DataFrame:
    """New regions for the documents of large ones: ``(region, id, within, smaller)``, ``within`` being the new region.

    ``large`` has ``region``, ``parts``, ``id`` and ``shingles``. One part of a region tells which
    shingles are common. Any order of shingles gives right regions; this one gives small ones.
    A document enters as the ``smaller`` of a pair, as the larger, or as both.
    """
    own_part = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    dealt = large.select("region", "parts", own_part.alias("part"), "id", "shingles")
    common = dealt.filter("part = 0").groupBy("region", "parts").applyInArrow(
        lambda part: common_shingles(part).append_column("parts", part.column("parts")[:1]), "region long, common binary, parts int"
    )
    everywhere = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    tables = common.select("region", "parts", everywhere.alias("part"), F.lit(None).cast("long").alias("id"), F.col("common").alias("shingles"))

    def low(part: pa.Table) -> pa.Table:
        own = part.filter(part.column("id").is_valid())
        tables = part.filter(part.column("id").is_null()).column("shingles").to_pylist()
        common, counts = np.frombuffer(tables[0] if tables else b"", np.uint64).reshape(2, -1)
        ids, sets = own.column("id").to_numpy(), own.column("shingles").to_pylist()
        sizes = np.array([len(s) // 8 for s in sets], np.int64)
        shingles, owner = np.frombuffer(b"".join(sets), np.uint64), np.repeat(np.arange(len(sets)), sizes)
        rank = np.zeros(len(shingles), np.uint64)
        if len(common):
            at = np.minimum(np.searchsorted(common, shingles), len(common) - 1)
            rank = np.where(common[at] == shingles, counts[at], np.uint64(0))
        starts = np.concatenate([[0], np.cumsum(sizes)])
        ordered = shingles[np.lexsort((shingles, rank, owner))]
        roles = []
        for smaller, partners in ((True, sizes), (False, -(-percent * sizes // 100))):
            keys, owner = low_shingles(ordered, starts, percent, smaller)
            region = np.full(len(keys), part.column("region")[0].as_py(), np.int64)
            roles.append(pa.table({
                "region": region, "id": ids[owner], "smaller": pa.array([smaller] * len(keys), pa.bool_()),
                "partners": partners[owner], "key": keys.view(np.int64),
            }))
        return pa.concat_tables(roles)

    keys = dealt.unionByName(tables).repartition("region", "part").groupBy("region", "part").applyInArrow(
        low, "region long, id long, smaller boolean, partners long, key long")
    pivots = keys.groupBy("region", "key").agg(F.min("id").alias("pivot"), F.max("id").alias("last"), F.max("smaller").alias("any"))
    pivots = pivots.filter("any and last > pivot").drop("last", "any")
    named = keys.join(pivots, ["region", "key"]).groupBy("region", "id", "smaller", "partners").agg(F.collect_list("pivot").alias("pivots"))

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("pivots")
            owner = np.repeat(np.arange(len(batch)), lists.value_lengths().to_numpy())
            text, pivot = regions(owner, lists.flatten().to_numpy(), batch.column("partners").to_numpy())
            kept = [batch.column(name).take(pa.array(text)) for name in ("region", "id", "smaller")]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(pivot)], ["region", "id", "smaller", "pivot"])

    entered = named.mapInArrow(enter, "region long, id long, smaller boolean, pivot long")
    return entered.groupBy("region", "id", F.xxhash64("region", "pivot").alias("within")).agg(F.max("smaller").alias("smaller"))


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = PERCENT) -> DataFrame:
    """One row per input row: id, ``n_shingles`` and ``component_id``, the smallest id reachable by links.

    Two documents are linked when their common shingles are at least ``percent`` of
    their union. Texts without words (null, empty, blank) are linked with nothing, as
    are rows without an id, whose component is null. Rows that repeat an id count as
    one node. Other columns are not read.
    """
    spark = docs.sparkSession
    folder = fresh_dir(spark, "similar-documents")
    bits = bucket_bits(int(spark.conf.get("spark.sql.shuffle.partitions", "200")))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))

    def low(block: Block, ids: np.ndarray) -> tuple[np.ndarray, ...]:
        keys, owner = low_shingles(*shingle_sets(block), percent)
        return keys, ids[owner], np.zeros(len(keys), np.int64)

    pivots = shared_tool(spark, repeated_keys(rows.filter("id is not null"), folder, "pivots", bits, True, low))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row with each document's size and a first link to an equal set, and one per region."""
        equal: dict[bytes, int] = {}
        for batch in batches:
            all_ids = batch.column(0).fill_null(NOWHERE).to_numpy()
            for row, block in blocks(batch.column(1), fold_case=True):
                ids = all_ids[row : row + len(block)]
                shingles, starts = shingle_sets(block)
                sizes = np.diff(starts)
                keys, owner = low_shingles(shingles, starts, percent)
                hit, pivot, _ = pivots().find(keys)
                text, region = regions(owner[hit], pivot[hit], -(-percent * sizes // 100))
                copies: dict[int, int] = {}
                if len(equal) > 200_000:
                    equal.clear()
                for i in np.unique(text).tolist():
                    if ids[i] != NOWHERE:
                        content = shingles[starts[i] : starts[i + 1]]
                        name = np.array([len(content), *(np.bitwise_xor.reduce(mix(content + np.uint64(k))) for k in (1, 2))], np.uint64)
                        first = equal.setdefault(name.tobytes(), int(ids[i]))
                        if first != ids[i]:
                            copies[i] = first
                # An equal set met earlier in this task stands for its copies in all regions.
                entered = [(i, r) for i, r in zip(text.tolist(), region.tolist(), strict=True) if i not in copies and ids[i] != NOWHERE]
                n = len(block)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.concatenate([ids, ids[[i for i, _ in entered]]]) if entered else ids),
                    pa.array(np.concatenate([sizes, sizes[[i for i, _ in entered]]]) if entered else sizes),
                    pa.array([copies.get(i) for i in range(n)] + [None] * len(entered), pa.int64()),
                    pa.array([None] * n + [r for _, r in entered], pa.int64()),
                    pa.array([None] * n + [shingles[starts[i] : starts[i + 1]].tobytes() for i, _ in entered], pa.binary()),
                ], ["id", "n_shingles", "copy_of", "region", "shingles"])

    rows.mapInArrow(assign, "id long, n_shingles long, copy_of long, region long, shingles binary").write.parquet(f"{folder}/regions")
    assigned = spark.read.parquet(f"{folder}/regions")

    def join(part: pa.Table) -> pa.Table:
        ids = part.column("id").to_numpy()
        sets = part.column("shingles").to_pylist()
        starts = np.concatenate([[0], np.cumsum([len(s) // 8 for s in sets])])
        guests = part.column("guest").to_numpy().astype(bool)
        if part.column("other")[0].as_py() >= 0 and not guests.any():
            return part.slice(0, 0).select(["region", "id"]).append_column("least", pa.array([], pa.int64())).append_column("outside", pa.array([], pa.bool_()))
        least = join_region(ids, np.frombuffer(b"".join(sets), np.uint64), starts, guests, percent)
        pivot = part.column("pivot")[0].as_py()
        outside = np.zeros(len(ids), bool) if pivot is None else least != least[np.flatnonzero(ids == pivot)[0]]
        return pa.table({"region": part.column("region"), "id": ids, "least": least, "outside": outside})

    def one_of(parts: str) -> Column:
        return F.pmod(F.xxhash64("id"), F.col(parts)).cast("int")

    def each_of(parts: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(parts) - 1))

    def tasks(rows: DataFrame, part: Column, other: Column = F.lit(-1), guest: bool = False) -> DataFrame:
        return rows.withColumn("part", part).withColumn("other", other).withColumn("guest", F.lit(guest)).select(
            "region", "part", "other", "pivot", "id", "shingles", "guest")

    schema = "region long, id long, least long, outside boolean"
    # ``open``: may have links that are not known yet. ``before``: documents of the region this one was split from.
    members = assigned.filter("region is not null").select(
        "region", "id", "n_shingles", "shingles", F.lit(True).alias("open"), F.lit(True).alias("smaller"), F.lit(None).cast("long").alias("before")
    )
    found = []
    while True:
        step = len(found)
        members.groupBy("region").agg(
            F.count("*").alias("n"), F.min("id").alias("pivot"), F.ceil(F.sum("n_shingles") / PART_SHINGLES).cast("int").alias("parts"),
            F.ceil(F.sum(F.when(F.col("open"), F.col("n_shingles"))) / PART_SHINGLES).cast("int").alias("open_parts"),
            F.max("smaller").alias("any_smaller"), F.max("before").alias("was"),
        ).filter("parts > 1").withColumn("stuck", F.expr("coalesce(2 * n > was, false)")).drop("was").write.parquet(f"{folder}/large-{step}")
        large = spark.read.parquet(f"{folder}/large-{step}")
        held = F.broadcast if large.count() <= BROADCAST_REGIONS else (lambda regions: regions)
        small = members.join(held(large), "region", "left_anti").withColumn("pivot", F.lit(None).cast("long"))
        sized = members.join(held(large.filter("any_smaller and open_parts > 0")), "region")
        fresh, stuck = sized.filter("not stuck"), sized.filter("stuck").withColumn("pivot", F.lit(None).cast("long"))
        dealt = [
            tasks(small, F.lit(0)),
            tasks(fresh.filter("id <> pivot"), one_of("parts")), tasks(fresh.filter("id = pivot"), each_of("parts")),
            # Where splitting does not help, the open documents visit every part, as many at a time as fit one task.
            tasks(stuck, one_of("parts"), each_of("open_parts")), tasks(stuck.filter("open"), each_of("parts"), one_of("open_parts"), guest=True),
        ]
        dealt = reduce(DataFrame.unionByName, dealt).repartition("region", "part", "other")
        dealt.groupBy("region", "part", "other").applyInArrow(join, schema).write.parquet(f"{folder}/links-{step}")
        found.append(spark.read.parquet(f"{folder}/links-{step}"))

        outside = found[-1].filter("outside").select("region", "id").distinct()
        if outside.isEmpty():
            break
        # The few regions are looked up first: joined to the documents, they would have all of those shuffled.
        split = members.join(held(large.join(outside.select("region").distinct(), "region", "left_semi")), "region")
        flagged = split.drop("open", "smaller", "before").join(outside.withColumn("open", F.lit(True)), ["region", "id"], "left")
        split_regions(split, percent).join(flagged, ["region", "id"]).select(
            F.col("within").alias("region"), "id", "n_shingles", "shingles", F.coalesce("open", F.lit(False)).alias("open"), "smaller", F.col("n").alias("before")
        ).write.parquet(f"{folder}/regions-{step}")
        members = spark.read.parquet(f"{folder}/regions-{step}")

    links = reduce(DataFrame.unionByName, found).filter("id <> least").select(F.col("id").alias("a"), F.col("least").alias("b"))
    copies = assigned.filter("copy_of is not null").select(F.col("id").alias("a"), F.col("copy_of").alias("b"))
    labels = components(links.unionByName(copies))
    sizes = assigned.filter("region is null").select("id", "n_shingles")
    known = F.when(F.col("id") != NOWHERE, F.col("id"))
    return sizes.join(labels, sizes["id"] == labels["node"], "left").select(
        known.alias(id_col), "n_shingles", F.coalesce("component", known).alias("component_id")
    )
