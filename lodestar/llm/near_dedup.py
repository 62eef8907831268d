"""Near-duplicate documents by b-bit MinHash, confirmed on the full shingle sets.

A document's set holds its distinct five-word shingles (A-Z lower-cased); a shorter text is
one shingle, and a text without words has an empty set that is linked with nothing.
128 minima per set are cut into 32 bands of four.  Sets that share a band are candidates; a
pair at the threshold of 0.75 shares none with a probability of about five in a million.
Only the low four bits of each minimum are kept, packed as bit planes, so the similarity of
a pair is estimated by counting equal groups of bits, corrected for chance agreement, and
only pairs with a fair estimate have their full sets compared.

Equal sets are merged first.  Within a band's bucket the members are compared with its most
central one, its leader, rather than with each other.  In buckets that still hold several components,
members outside the largest are compared across components.  Bits for the shingles that each shares
with the leader bound what two members can have in common, so only pairs within reach of the threshold
leave the bucket.  So no link is lost, and no bucket emits all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.components import connected_components
from lodestar.llm.textblocks import blocks, mix, window_hashes, word_hashes
from lodestar.session import checkpoint_root
from lodestar.sources.tables import read_table

SHINGLE_WORDS = 5
THRESHOLD_PERCENT = 75
MINIMA, ROWS, BITS = 128, 4, 4
#: Estimated similarity from which full sets are compared: six standard errors below the threshold.
CANDIDATE_ESTIMATE = 0.5
#: Documents that one task hands on from a checkpoint, so that few texts are not shuffled in many tiny files.
TASK_DOCUMENTS = 10_000

_random = np.random.default_rng(11)
_FACTORS = _random.integers(0, 2 ** 31, MINIMA, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_OFFSETS = _random.integers(0, 2 ** 32, MINIMA, dtype=np.uint32)

SKETCH_SCHEMA = "doc_id long, n_shingles long, set_high long, set_low long, planes array<long>, bands array<long>"


def _shingles(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per block: distinct shingle hashes of each row in ascending order, and the row offsets."""
    for block in blocks(batch["text"]):
        hashes, rows = word_hashes(block, lower=True)
        windows = window_hashes(hashes, SHINGLE_WORDS)
        parts = []
        for start, end in zip(rows[:-1].tolist(), rows[1:].tolist()):
            if end - start >= SHINGLE_WORDS:
                own = np.sort(windows[start:end - SHINGLE_WORDS + 1])
                parts.append(own[np.concatenate([[True], own[1:] != own[:-1]])])
            elif end > start:
                parts.append(window_hashes(hashes[start:end], end - start))
            else:
                parts.append(windows[:0])
        yield np.concatenate(parts), np.cumsum([0, *map(len, parts)])


def _list_array(values: np.ndarray) -> pa.Array:
    flat = pa.array(np.ascontiguousarray(values).reshape(-1).view(np.int64))
    return pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1], flat)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        done = 0
        for hashes, rows in _shingles(batch):
            sizes = np.diff(rows)
            full = np.flatnonzero(sizes)
            minima = np.zeros((len(sizes), MINIMA), np.uint32)
            if len(full):
                short = (hashes >> np.uint64(32)).astype(np.uint32)
                for i in range(MINIMA):
                    minima[full, i] = np.minimum.reduceat(short * _FACTORS[i] + _OFFSETS[i], rows[full])
            sums = np.concatenate([[0], np.cumsum(hashes, dtype=np.uint64)])
            mixed = np.concatenate([[0], np.cumsum(mix(hashes), dtype=np.uint64)])
            planes = np.concatenate([np.packbits((minima >> np.uint32(bit)) & np.uint32(1), axis=1)
                                     for bit in range(BITS)], axis=1).view(np.uint64)
            keys = minima.astype(np.uint64).reshape(len(sizes), MINIMA // ROWS, ROWS)
            bands = np.zeros(keys.shape[:2], np.uint64) + np.arange(MINIMA // ROWS, dtype=np.uint64)
            for i in range(ROWS):
                bands = mix(bands + keys[:, :, i])
            ids = batch["doc_id"].slice(done, len(sizes))
            done += len(sizes)
            yield pa.record_batch({
                "doc_id": ids, "n_shingles": pa.array(sizes.astype(np.int64)),
                "set_high": pa.array((sums[rows[1:]] - sums[rows[:-1]]).view(np.int64)),
                "set_low": pa.array((mixed[rows[1:]] - mixed[rows[:-1]]).view(np.int64)),
                "planes": _list_array(planes), "bands": _list_array(bands)})


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        done = 0
        for hashes, rows in _shingles(batch):
            ids = batch["doc_id"].slice(done, len(rows) - 1)
            done += len(rows) - 1
            yield pa.record_batch({"doc_id": ids, "shingles": pa.ListArray.from_arrays(
                rows.astype(np.int32), pa.array(hashes.view(np.int64)))})


def sketches(docs: DataFrame) -> DataFrame:
    """Set size, set identity, b-bit planes and band keys of every document."""
    return docs.select("doc_id", "text").mapInArrow(_sketch, SKETCH_SCHEMA)


def estimated_similarity(left: Column, right: Column) -> Column:
    """Share of equal b-bit minima, corrected for groups that agree by chance."""
    words = MINIMA // 64
    differing = F.lit(0)
    for word in range(words):
        unequal = left[word].bitwiseXOR(right[word])
        for bit in range(1, BITS):
            unequal = unequal.bitwiseOR(left[bit * words + word].bitwiseXOR(right[bit * words + word]))
        differing = differing + F.bit_count(unequal)
    chance = 1 / 2 ** BITS
    return (1 - differing / MINIMA - chance) / (1 - chance)


def shingle_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Full shingle sets of the documents whose doc_id is among ``wanted``."""
    return (docs.select("doc_id", "text").join(wanted.select("doc_id").distinct(), "doc_id", "left_semi")
            .mapInArrow(_sets, "doc_id long, shingles array<long>"))


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full sets reach the threshold."""
    one = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("left"))
    two = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("right"))
    shared = F.size(F.array_intersect("left", "right"))
    union = F.size("left") + F.size("right") - shared
    return pairs.join(one, "a").join(two, "b").where(100 * shared >= THRESHOLD_PERCENT * union).select("a", "b")


def _lone_shingles(members: DataFrame, sets: DataFrame) -> DataFrame:
    """doc_id and ``lone``, how many of its shingles no other member has; members without any are left out."""
    shingles = sets.join(members.select("doc_id").distinct(), "doc_id", "left_semi").select(
        "doc_id", F.explode("shingles").alias("shingle"))
    return (shingles.groupBy("shingle").agg(F.count(F.lit(1)).alias("holders"), F.min("doc_id").alias("doc_id"))
            .where("holders = 1").groupBy("doc_id").agg(F.count(F.lit(1)).alias("lone")))


def _held_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        own, leading = batch["shingles"], batch["leading"]
        own_values, own_rows = own.values.to_numpy(), own.offsets.to_numpy()
        values, rows = leading.values.to_numpy(), leading.offsets.to_numpy()
        words = np.cumsum([0, *-(-np.diff(rows) // 64)])
        bits, counts = np.zeros(words[-1] * 8, np.uint8), np.zeros(len(batch), np.int64)
        for i in range(len(batch)):
            found = np.isin(values[rows[i]:rows[i + 1]], own_values[own_rows[i]:own_rows[i + 1]], assume_unique=True)
            packed = np.packbits(found)
            bits[words[i] * 8:words[i] * 8 + len(packed)] = packed
            counts[i] = found.sum()
        yield pa.record_batch({
            "doc_id": batch["doc_id"], "leader": batch["leader"], "n_held": pa.array(counts),
            "held": pa.ListArray.from_arrays(words.astype(np.int32), pa.array(bits.view(np.int64)))})


def _held_of_leader(members: DataFrame, sets: DataFrame) -> DataFrame:
    """For each (doc_id, leader): which of the leader's shingles the document has, as bits, and how many."""
    return (members.select("doc_id", "leader").distinct().join(sets, "doc_id")
            .join(sets.select(F.col("doc_id").alias("leader"), F.col("shingles").alias("leading")), "leader")
            .select("doc_id", "leader", "shingles", "leading")
            .mapInArrow(_held_bits, "doc_id long, leader long, n_held long, held array<long>"))


def _may_be_linked() -> Column:
    """Whether members x and y of a bucket can reach the threshold, by the most shingles they can share.

    What they share of their leader's shingles is counted exactly; of the others, at most all that
    the poorer one has in common with anybody.
    """
    of_leader = F.aggregate(F.zip_with("x_held", "y_held", lambda x, y: F.bit_count(x.bitwiseAND(y))), F.lit(0),
                            lambda total, n: total + n)
    shared = of_leader + F.least("x_others", "y_others")
    return (100 + THRESHOLD_PERCENT) * shared >= THRESHOLD_PERCENT * (F.col("x_size") + F.col("y_size"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (its smallest linked doc_id), kept."""
    checkpoint_root(docs.sparkSession)
    sketched = sketches(docs).checkpoint()
    tasks = max(docs.sparkSession.sparkContext.defaultParallelism, sketched.count() // TASK_DOCUMENTS)
    sketched = sketched.coalesce(tasks)
    same = ["set_high", "set_low", "n_shingles"]
    classes = (sketched.where("n_shingles > 0").groupBy(*same)
               .agg(F.min(F.struct("doc_id", "planes", "bands")).alias("first"))
               .select(*same, "first.*").checkpoint().coalesce(tasks))
    planes = classes.select("doc_id", "planes")
    banded = classes.select("doc_id", F.explode("bands").alias("band"))
    buckets = banded.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = banded.join(buckets, "band").checkpoint().coalesce(tasks)
    # The leader of a bucket is its most central member: the one with the most company in all its bands.
    company = shared.groupBy("doc_id").agg(F.sum("n").alias("company"))
    leaders = shared.join(company, "doc_id").groupBy("band").agg(
        F.max_by("doc_id", F.struct("company", -F.col("doc_id"))).alias("leader"), F.max("company").alias("company"))
    leaders = leaders.checkpoint().coalesce(tasks)
    sets = shingle_sets(docs, shared).checkpoint().coalesce(tasks)
    near = F.col("estimate") >= CANDIDATE_ESTIMATE

    def estimated(pairs: DataFrame) -> DataFrame:
        return (pairs.join(planes.select(F.col("doc_id").alias("a"), F.col("planes").alias("left")), "a")
                .join(planes.select(F.col("doc_id").alias("b"), F.col("planes").alias("right")), "b")
                .withColumn("estimate", estimated_similarity(F.col("left"), F.col("right")))
                .where(near).select("a", "b"))

    stars = (shared.join(leaders, "band").where("doc_id <> leader")
             .select(F.least("doc_id", "leader").alias("a"), F.greatest("doc_id", "leader").alias("b")).distinct().checkpoint().coalesce(tasks))
    links = _confirmed(estimated(stars).checkpoint().coalesce(tasks), sets)
    found = connected_components(links)

    members = (shared.select("band", "doc_id").join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
               .withColumn("component", F.coalesce("component", "doc_id")))
    sizes = members.groupBy("band", "component").agg(F.count(F.lit(1)).alias("n"))
    main = (sizes.groupBy("band").agg(F.max_by("component", F.struct("n", "component")).alias("main"),
                                      F.count(F.lit(1)).alias("parts")).where("parts > 1").drop("parts"))
    # Buckets with the same main component share its most central leader, so a member has few to compare with.
    hubs = main.join(leaders, "band").groupBy("main").agg(
        F.max_by("leader", F.struct("company", -F.col("leader"))).alias("leader"))
    open_members = (members.join(main.join(hubs, "main"), "band")
                    .join(classes.select("doc_id", "n_shingles", "planes"), "doc_id").checkpoint().coalesce(tasks))
    common = F.col("n_shingles") - F.coalesce("lone", F.lit(0))
    able = (open_members.join(_lone_shingles(open_members, sets), "doc_id", "left").withColumn("common", common)
            .where(100 * F.col("common") >= THRESHOLD_PERCENT * F.col("n_shingles")).drop("lone"))
    able = able.join(able.where("component <> main").select("band").distinct(), "band", "left_semi")
    able = able.checkpoint().coalesce(tasks)
    able = able.join(_held_of_leader(able, sets), ["doc_id", "leader"]).withColumn(
        "others", F.greatest(F.col("common") - F.col("n_held"), F.lit(0))).checkpoint().coalesce(tasks)

    def side(name: str) -> DataFrame:
        return able.select("band", "main", *(F.col(column).alias(f"{name}_{label}") for column, label in {
            "doc_id": "id", "component": "part", "n_shingles": "size", "planes": "planes", "held": "held",
            "others": "others"}.items()))

    across = side("x").where("x_part <> main").join(side("y").drop("main"), "band").where(
        (F.col("x_part") != F.col("y_part")) & ((F.col("y_part") == F.col("main")) | (F.col("x_id") < F.col("y_id")))
        & (estimated_similarity(F.col("x_planes"), F.col("y_planes")) >= CANDIDATE_ESTIMATE) & _may_be_linked())
    rest = (across.select(F.least("x_id", "y_id").alias("a"), F.greatest("x_id", "y_id").alias("b")).distinct()
            .join(stars, ["a", "b"], "left_anti"))
    more = _confirmed(rest.checkpoint().coalesce(tasks), sets)
    # Members hang on their component already, so only the new links are left to follow.
    found = connected_components(found.toDF("a", "b").union(more))

    labelled = (classes.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
                .select(*same, F.coalesce("component", "doc_id").alias("component_id")))
    component = F.coalesce("component_id", "doc_id")
    return sketched.select("doc_id", *same).join(labelled, same, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))


def near_duplicates_job(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of near-duplicate documents, and the one document of each group that stays."""
    return near_duplicates(read_table(spark, tables, "documents"))
