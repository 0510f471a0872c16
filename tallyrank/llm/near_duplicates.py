"""Near-duplicate documents by sketched word shingles.

Documents whose shingle sets have a Jaccard similarity of at least 0.75 are
linked; a group is what links connect.

1. Every text becomes its set of shingles, a 128-bit fingerprint of the set, a
   similarity sketch and the hashes of the sketch's bands (``shingles``).
   Texts with equal sets are folded into the one with the smallest id.
2. Each band bucket compares its members with its smallest one.  A large group
   of near copies thereby costs a few comparisons for each member.
3. Where a bucket's members are still in different groups, each one outside the
   largest of these is compared with the most similar of that group's spokesmen,
   a random member from each bucket.
4. Buckets that are still split then compare the members outside the largest
   group with all members of other groups.  A bitmap of each set bounds what two
   sets can share, which rules out nearly all such pairs without their texts.

A pair of similarity 0.75 shares no band with a probability of about 1e-6.
Before a comparison, set sizes and the sketches' low bits rule out hopeless
pairs (a true link is lost with a probability below 1e-10); every link is
confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.graph import component_leaders
from ..operators.joins import join_per_key, keep_ids
from ..sources.staging import small_batches, stage_table
from ..sources.tables import ensure_checkpoint_dir, new_location
from . import shingles
from .textbytes import StretchHasher, byte_view, chunks

PERCENT = 75
#: Bytes of texts that are cut into shingles at once; hashing them takes about sixty times as much memory.
HASHED_BYTES = 1 << 18
#: Bytes of texts whose sets a task compares at once; their shingles take ten times as much memory.
COMPARED_BYTES = 1 << 20
#: Bits in which sketches of linked sets differ: 32 expected at 0.75, deviation 5.3.
MAX_BITS_APART = 68
_WORDS = [f"bits{i}" for i in range(shingles.BINS // 64)]
#: Bits of the map that marks which shingles a set holds; it rules out most for sets far smaller than this.
MAP_BITS = 4096
_MAP = [f"map{i}" for i in range(MAP_BITS // 64)]
_PROFILE = "id long, n_shingles long, set1 long, set2 long, " + ", ".join(f"{w} long" for w in _WORDS) + ", bands array<long>"


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = StretchHasher(fold=True)
    for batch in batches:
        for first, end, data, offsets in chunks(batch.column(1), HASHED_BYTES):
            rows = end - first
            row, value = shingles.shingle_sets(data, offsets, hasher)
            n = np.bincount(row, minlength=rows)
            cut = np.r_[0, np.cumsum(value)], np.r_[0, np.cumsum(value * (value >> np.uint64(7) | np.uint64(1)))]
            stop = np.cumsum(n)
            sums = [(c[stop] - c[stop - n]).astype(np.uint64).view(np.int64) for c in cut]
            lines = shingles.sketch(row, value, rows)
            hashes = shingles.bands(lines).view(np.int64)
            bits = shingles.low_bits(lines)
            yield pa.record_batch(
                [batch.column(0).slice(first, rows), pa.array(n), *map(pa.array, sums), *(pa.array(b) for b in bits.T),
                 pa.ListArray.from_arrays(np.arange(rows + 1, dtype=np.int32) * shingles.BANDS, hashes.ravel())],
                names=["id", "n_shingles", "set1", "set2", *_WORDS, "bands"],
            )


def _maps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``id``, the bitmap of each text's shingles, and how many shingles found their bit taken."""
    hasher = StretchHasher(fold=True)
    for batch in batches:
        for first, end, data, offsets in chunks(batch.column(1), HASHED_BYTES):
            row, value = shingles.shingle_sets(data, offsets, hasher)
            marks = np.zeros((end - first, MAP_BITS), bool)
            marks[row, (value % np.uint64(MAP_BITS)).astype(np.int64)] = True
            taken = np.bincount(row, minlength=end - first) - marks.sum(axis=1)
            words = np.packbits(marks, axis=1).view(np.int64)
            yield pa.record_batch([batch.column(0).slice(first, end - first), pa.array(taken), *map(pa.array, words.T.copy())], names=["id", "taken", *_MAP])


def _similar(pairs: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Whether the sets of two texts are similar enough; pairs are taken a few megabytes at a time."""
    hasher = StretchHasher(fold=True)
    for sides in pairs:
        reach = sum(offsets[1:] - offsets[0] for _, offsets in map(byte_view, sides))
        found, first = [np.zeros(0, bool)], 0
        while first < len(reach):
            end = max(first + 1, int(np.searchsorted(reach, (reach[first - 1] if first else 0) + COMPARED_BYTES, "right")))
            found.append(_similar_rows([side.slice(first, end - first) for side in sides], hasher))
            first = end
        yield pa.array(np.concatenate(found))


def _similar_rows(sides: list[pa.Array], hasher: StretchHasher) -> np.ndarray:
    parts, sizes = [], []
    for texts in sides:
        own = [(first, *shingles.shingle_sets(data, offsets, hasher)) for first, _, data, offsets in chunks(texts, HASHED_BYTES)]
        parts += [(row + first, value) for first, row, value in own]
        sizes.append(sum(np.bincount(row + first, minlength=len(texts)) for first, row, _ in own))
    row, value = (np.concatenate(p) for p in zip(*parts))
    order = np.lexsort((value, row))
    row, value = row[order], value[order]
    shared = row[1:][(row[1:] == row[:-1]) & (value[1:] == value[:-1])]  # a set holds a shingle once
    both = np.bincount(shared, minlength=len(sides[0]))
    return 100 * both >= PERCENT * (sizes[0] + sizes[1] - both)


def _bits_apart(a: str, b: str):
    return sum((F.bit_count(F.col(f"{a}.{w}").bitwiseXOR(F.col(f"{b}.{w}"))) for w in _WORDS), F.lit(0))


def _plausible(a: str, b: str):
    sizes = 100 * F.least(f"{a}.n_shingles", f"{b}.n_shingles") >= PERCENT * F.greatest(f"{a}.n_shingles", f"{b}.n_shingles")
    return sizes & (_bits_apart(a, b) <= MAX_BITS_APART)


def _can_share_enough(a: str, b: str):
    """False only if the sets have too little in common: shared shingles share a bit, or found it taken."""
    bits = sum((F.bit_count(F.col(f"{a}.{w}").bitwiseAND(F.col(f"{b}.{w}"))) for w in _MAP), F.lit(0))
    shared = bits + F.least(f"{a}.taken", f"{b}.taken")
    return (100 + PERCENT) * shared >= PERCENT * (F.col(f"{a}.n_shingles") + F.col(f"{b}.n_shingles"))


def _confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``a, b`` whose full shingle sets are similar enough."""
    wanted = keep_ids(texts, pairs.select(F.explode(F.array("a", "b")).alias("id")))
    similar = F.arrow_udf(_similar, "boolean")
    found = (
        pairs.join(wanted.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
        .join(wanted.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
        .filter(similar("text_a", "text_b"))
        .select("a", "b")
    )
    with small_batches(texts.sparkSession):
        return found.checkpoint(eager=True)


def _split_buckets(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Members of buckets with several groups: ``band, id, component``, the largest group and its spokesman."""
    placed = members.join(groups.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    random = F.min(F.struct(F.xxhash64("band", "id"), "id"))["id"]
    sizes = placed.groupBy("band", "component").agg(F.count(F.lit(1)).alias("n"), random.alias("spokesman"))
    largest = F.max(F.struct("n", "component", "spokesman"))
    split = sizes.groupBy("band").agg(largest.alias("largest"), F.count(F.lit(1)).alias("groups")).filter("groups > 1")
    return join_per_key(placed, split.select("band", F.col("largest.component").alias("main"), "largest.spokesman"), ["band"])


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, n_shingles, component_id, kept`` for every row of ``docs``.

    ``component_id`` is the smallest id among the documents that links reach,
    and ``kept`` marks that document.  A null text counts as empty; texts
    without words are linked with nothing.  Ids are whole numbers and unique;
    other columns are ignored.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    with small_batches(spark):
        profiles = stage_table(texts.mapInArrow(_profiles, _PROFILE), new_location(spark, "shingle-profiles"))
    same_set = ["n_shingles", "set1", "set2"]
    classes = profiles.filter("n_shingles > 0").groupBy(*same_set).agg(F.min("id").alias("first_id"))
    firsts = profiles.join(classes.select(F.col("first_id").alias("id")), "id", "left_semi")
    sketches = firsts.select("id", "n_shingles", *_WORDS).checkpoint(eager=True)

    entries = firsts.select("id", F.explode("bands").alias("band"))
    buckets = entries.groupBy("band").agg(F.min("id").alias("leader"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    members = join_per_key(entries, buckets.drop("n"), ["band"]).checkpoint(eager=True)

    def with_sketches(pairs: DataFrame) -> DataFrame:
        a, b = (sketches.select(F.col("id").alias(x), F.struct("n_shingles", *_WORDS).alias(f"s{x}")) for x in "ab")
        return pairs.join(a, "a").join(b, "b")

    led = members.filter("id != leader").select(F.col("leader").alias("a"), F.col("id").alias("b")).distinct()
    links = _confirmed(with_sketches(led).filter(_plausible("sa", "sb")).select("a", "b").checkpoint(eager=True), texts)
    groups = component_leaders(links)

    outside = _split_buckets(members, groups).filter("component != main").select(F.col("spokesman").alias("a"), F.col("id").alias("b"), "main").distinct()
    closest = with_sketches(outside).filter(_plausible("sa", "sb")).groupBy("b", "main").agg(F.min(F.struct(_bits_apart("sa", "sb"), "a"))["a"].alias("a"))
    links = links.unionByName(_confirmed(closest.select("a", "b").checkpoint(eager=True), texts))
    groups = component_leaders(links)

    split = _split_buckets(members, groups).drop("spokesman").checkpoint(eager=True)
    maps = keep_ids(texts, split.select("id")).mapInArrow(_maps, "id long, taken long, " + ", ".join(f"{w} long" for w in _MAP))
    with small_batches(spark):
        rest = split.join(sketches, "id").join(maps, "id").checkpoint(eager=True)
    # Members of a bucket's largest group need no comparison with each other.
    x, y = rest.filter("component != main").alias("x"), rest.alias("y")
    more = (
        x.join(y, (F.col("x.band") == F.col("y.band")) & (F.col("x.component") != F.col("y.component")) & _plausible("x", "y") & _can_share_enough("x", "y"))
        .select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b"))
        .distinct()
        .checkpoint(eager=True)
    )
    if not more.isEmpty():
        groups = component_leaders(links.unionByName(_confirmed(more, texts)))

    folded = join_per_key(profiles.select("id", *same_set), classes, same_set, "left")
    out = join_per_key(folded.withColumn("node", F.coalesce("first_id", "id")), groups, ["node"], "left")
    component = F.coalesce("component", "node")
    return out.select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), (F.col("id") == component).alias("kept")
    )
