"""Passages that earlier documents hold already, removed byte by byte.

A byte is removed if a string of ``SPAN`` bytes that covers it also stands in a
document with a smaller id.

1. Every run of ``SPAN`` bytes has an anchor, its run of ``GRAM`` bytes with the
   smallest hash, so equal strings have equal anchors.  All strings around one
   anchor lie in its context, up to ``SPAN - GRAM`` bytes on either side.
2. Anchors are dealt out by their hash, each with a hash of its context and its
   place, but without text.  A context that an earlier document holds as well is
   removed whole.
3. Where documents have different contexts around one anchor (at the edges of
   copied passages), the bytes of these contexts are fetched, and suffix arrays
   bring equal strings together (``suffix_groups``).  Anchors with more than
   ``LARGE`` such contexts would fill a task; Spark groups their strings by hash
   instead.

Contexts are compared by 64-bit hashes among those with the same anchor, strings
by their bytes or 128-bit hashes.

Several texts may share an id.  Their ``version``, a hash of the text, then tells
them apart, as places found in one mean nothing in another.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.joins import join_per_key
from ..sources.staging import stage_and_free
from ..sources.tables import new_location
from .suffix_groups import suffix_array
from .textbytes import StretchHasher, byte_view, chunks, mix

SPAN = 50
GRAM = 16
_SIDE = SPAN - GRAM
HALF = _SIDE // 2
LARGE = 5000
#: Anchors that a task packs, or sorts out, together.
PACKED = 1 << 20
SORTED = 1 << 18
#: Bytes of contexts in one suffix array.
BLOCK_BYTES = 1 << 19
#: An anchor dealt out: ``at`` is its place in the document, ``tail`` the bytes from there to its context's end.
ANCHOR = np.dtype([("gram", "<u8"), ("context", "<u8"), ("id", "<i8"), ("at", "<i4"), ("tail", "u1"), ("version", "<i8")])
#: The bits kept of an anchor's hash.  The highest 12 deal it out.
GRAM_BITS = 0xFFF00000FFFFFFFF
_U = np.uint64


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    size = 1
    while 2 * size <= width:
        values = pick(values[:-size], values[size:])
        size *= 2
    return pick(values[: values.size - width + size], values[width - size :]) if size < width else values


def _anchors(data: np.ndarray, offsets: np.ndarray, ids: np.ndarray, versions: np.ndarray, hasher: StretchHasher) -> np.ndarray:
    """The anchors (``ANCHOR``) of rows that start at ``offsets`` in ``data``."""
    if data.size < SPAN:
        return np.zeros(0, ANCHOR)
    prefix = hasher.prefix(data)
    grams = mix((prefix[GRAM:] - prefix[:-GRAM]) * hasher.down[: data.size - GRAM + 1])
    lowest = _sliding(grams, _SIDE + 1, np.minimum)
    crossing = np.zeros(data.size + 1, np.int32)  # strings that reach into the next row
    np.add.at(crossing, np.maximum(offsets[1:-1] - SPAN + 1, 0), 1)
    np.add.at(crossing, offsets[1:-1], -1)
    lowest[np.cumsum(crossing)[: lowest.size] > 0] = 0
    edge = np.zeros(_SIDE, _U)
    at = np.flatnonzero((_sliding(np.r_[edge, lowest, edge], _SIDE + 1, np.maximum) == grams) & (grams > 0))
    row = np.searchsorted(offsets, at, "right") - 1
    start, stop = np.maximum(at - _SIDE, offsets[row]), np.minimum(at + SPAN, offsets[row + 1])
    found = np.empty(at.size, ANCHOR)
    found["gram"] = grams[at] & _U(GRAM_BITS)
    found["context"] = hasher.stretches(prefix, start, stop) + mix((at - start).astype(_U) + _U(7))
    found["id"], found["at"], found["tail"] = ids[row], at - offsets[row], stop - at
    found["version"] = versions[row]
    return found


def _packed(anchors: np.ndarray) -> pa.RecordBatch:
    """``part, anchors`` by the highest bits of the hashes.

    All first bytes stand together, then all second bytes and so on, as most of
    them hardly vary and compress well.
    """
    part = (anchors["gram"] >> _U(52)).astype(np.uint16)
    order = np.argsort(part, kind="stable")
    anchors, part = anchors[order], part[order]
    first = np.flatnonzero(np.r_[True, part[1:] != part[:-1]][: part.size])
    raw = anchors.view(np.uint8).reshape(-1, ANCHOR.itemsize)
    packed = [raw[a:b].T.tobytes() for a, b in zip(first, np.r_[first[1:], part.size])]
    return pa.record_batch([pa.array(part[first].astype(np.int32)), pa.array(packed, pa.binary())], names=["part", "anchors"])


def _unpacked(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, np.uint8).reshape(ANCHOR.itemsize, -1).T.copy(order="C").view(ANCHOR).ravel()


def _packed_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher, waiting, n = StretchHasher(), [], 0
    for batch in batches:
        ids = batch.column(0).to_numpy()
        versions = batch.column(2).to_numpy() if batch.num_columns > 2 else np.zeros(ids.size, np.int64)
        for first, end, data, offsets in chunks(batch.column(1)):
            waiting.append(_anchors(data, offsets, ids[first:end], versions[first:end], hasher))
            n += waiting[-1].size
            if n >= PACKED:
                yield _packed(np.concatenate(waiting))
                waiting, n = [], 0
    if n:
        yield _packed(np.concatenate(waiting))


def _places(anchors: np.ndarray, edge: bool, large: np.ndarray | None = None) -> pa.RecordBatch:
    at = anchors["at"]
    start = np.maximum(at - _SIDE, 0)
    columns = {"id": anchors["id"], "start": start, "stop": at + anchors["tail"], "anchor": at - start, "gram": anchors["gram"].view(np.int64)}
    columns |= {"edge": np.full(at.size, edge), "large": np.zeros(at.size, bool) if large is None else large, "version": anchors["version"]}
    return pa.record_batch([pa.array(np.ascontiguousarray(c)) for c in columns.values()], names=list(columns))


def _split_copies(anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Anchors of each context's first document, by context, and those of later ones."""
    anchors = anchors[np.argsort(anchors["context"])]
    context, ids = anchors["context"], anchors["id"]
    new = np.r_[True, context[1:] != context[:-1]]
    later = ids > np.minimum.reduceat(ids, np.flatnonzero(new))[np.cumsum(new) - 1]
    return anchors[~later], anchors[later]


def _edges(firsts: np.ndarray, most: int) -> pa.RecordBatch:
    """Contexts whose anchor has other contexts too, in other documents; ``firsts`` are by context."""
    context = firsts["context"]
    new = np.r_[True, context[1:] != context[:-1]]
    order = np.argsort(firsts["gram"])
    gram, ids = firsts["gram"][order], firsts["id"][order]
    begin = np.r_[True, gram[1:] != gram[:-1]]
    group, begin = np.cumsum(begin) - 1, np.flatnonzero(begin)
    contexts = np.add.reduceat(new[order].astype(np.int64), begin)
    wanted = (contexts > 1) & (np.minimum.reduceat(ids, begin) < np.maximum.reduceat(ids, begin))
    chosen = wanted[group]
    # A document may hold a context many times, so places are counted, not contexts.
    return _places(firsts[order[chosen]], True, (np.bincount(group) > most)[group[chosen]])


def _sorted_out(most: int):
    """Places of copied contexts, and of those at edges; an anchor with more than ``most`` of these is large."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, n, limit, last = [], 0, PACKED, None
        for batch in batches:
            for part, packed in zip(batch.column(0).to_pylist(), batch.column(1)):
                if part != last and n >= SORTED or n >= limit:
                    firsts, copies = _split_copies(np.concatenate(waiting))
                    yield _places(copies, False)
                    waiting, n = [firsts], firsts.size
                    limit = 2 * n + PACKED
                    if part != last:
                        yield _edges(firsts, most)
                        waiting, n, limit = [], 0, PACKED
                waiting.append(_unpacked(packed.as_buffer()))
                n += waiting[-1].size
                last = part
        if n:
            firsts, copies = _split_copies(np.concatenate(waiting))
            yield _places(copies, False)
            yield _edges(firsts, most)
    return run


def _with_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``id, version, gram, start, anchor, large, bytes`` of the places asked for in each text."""
    for batch in batches:
        data, offsets = byte_view(batch.column(1))
        asked = batch.column(2)
        start, stop, anchor, gram, large = asked.flatten().flatten()
        row = np.repeat(np.arange(len(asked)), pc.list_value_length(asked).to_numpy())
        for a in range(0, row.size, SORTED):
            cut = slice(a, a + SORTED)
            begin = offsets[row[cut]]
            own = [data[i:j].tobytes() for i, j in zip(begin + start[cut].to_numpy(), begin + stop[cut].to_numpy())]
            owner = [batch.column(c).take(pa.array(row[cut])) for c in (0, 3)]
            columns = [*owner, gram[cut], start[cut], anchor[cut], large[cut], pa.array(own, pa.binary())]
            yield pa.record_batch(columns, names=["id", "version", "gram", "start", "anchor", "large", "bytes"])


def _spans(contexts: pa.Table, row: np.ndarray, start: np.ndarray, stop: np.ndarray) -> pa.RecordBatch:
    """``start, stop`` after the id, and the version if there is one, of the contexts in ``row``."""
    owner = {c: contexts[c].to_numpy()[row] for c in ("id", "version") if c in contexts.column_names}
    columns = owner | {"start": start.astype(np.int32), "stop": stop.astype(np.int32)}
    return pa.record_batch([pa.array(c) for c in columns.values()], names=list(columns))


def _held_earlier(contexts: pa.Table) -> pa.RecordBatch:
    """The runs of strings that a smaller id holds as well, as ``_spans``."""
    ids, starts = contexts["id"].to_numpy(), contexts["start"].to_numpy()
    data, offsets = byte_view(contexts["bytes"].combine_chunks())
    sizes = np.diff(offsets)
    row = np.repeat(np.arange(sizes.size), sizes + 1)  # a 0 ends each context
    begin = offsets[:-1] - offsets[0] + np.arange(sizes.size)
    place = np.arange(row.size) - begin[row]
    inside = place < sizes[row]
    text = np.zeros(row.size, np.uint8)
    text[inside] = data[offsets[0] : offsets[-1]]
    order = suffix_array(np.where(inside, text.astype(np.int64) + 1, 0), SPAN)
    order = order[sizes[row[order]] - place[order] >= SPAN]
    if not order.size:
        return _spans(contexts, order, order, order)
    strings = np.lib.stride_tricks.sliding_window_view(text, SPAN)[order]
    new = np.r_[True, (strings[1:] != strings[:-1]).any(axis=1)]
    owner = ids[row[order]]
    first = np.minimum.reduceat(owner, np.flatnonzero(new))[np.cumsum(new) - 1]
    found = np.sort(order[owner > first])
    gap = found[1:] != found[:-1] + 1  # contexts lie further apart
    first, last = found[np.r_[True, gap][: found.size]], found[np.r_[gap, True][: found.size]]
    start, stop = (starts[row[x]] + place[x] for x in (first, last))
    return _spans(contexts, row[first], start, stop + SPAN)


def _with_partner(part: pa.Table) -> pa.Table:
    """The contexts that share their anchor and ``HALF`` bytes on a side with another one."""
    data, offsets = byte_view(part["bytes"].combine_chunks())
    hasher = StretchHasher()
    start, stop = offsets[:-1] - offsets[0], offsets[1:] - offsets[0]
    at = start + part["anchor"].to_numpy()
    prefix = hasher.prefix(data[offsets[0] : offsets[-1]])
    keep = np.zeros(at.size, bool)
    for a, b in ((at - HALF, at + GRAM), (at, at + GRAM + HALF)):
        whole = np.flatnonzero((a >= start) & (b <= stop))
        _, group, n = np.unique(hasher.stretches(prefix, a[whole], b[whole]), return_inverse=True, return_counts=True)
        keep[whole[n[group] > 1]] = True
    return part.filter(pa.array(keep)).combine_chunks()


def _group_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``_held_earlier`` for runs of whole anchors, which arrive in order."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch] if rest is None else [rest, batch]).combine_chunks()
        gram = table["gram"].to_numpy()
        ends = np.flatnonzero(gram[1:] != gram[:-1]) + 1
        volume = np.cumsum(pc.binary_length(table["bytes"]).to_numpy())
        first = 0
        while ends.size and first < ends[-1]:
            reach = np.searchsorted(volume, (volume[first - 1] if first else 0) + BLOCK_BYTES)
            end = int(ends[max(np.searchsorted(ends, reach, "right") - 1, np.searchsorted(ends, first, "right"))])
            yield _held_earlier(_with_partner(table.slice(first, end - first)))
            first = end
        left = table.slice(first).combine_chunks().to_batches()
        rest = left[0] if left else None
    if rest is not None:
        yield _held_earlier(_with_partner(pa.Table.from_batches([rest])))


def _group_strings(contexts: DataFrame) -> DataFrame:
    """As ``_group_suffixes``, for anchors with any number of contexts."""
    offset = F.explode(F.sequence(F.lit(0), F.octet_length("bytes") - SPAN))
    strings = contexts.select("id", "version", "start", "bytes", offset.alias("at"))
    strings = strings.select("id", "version", (F.col("start") + F.col("at")).alias("start"), F.substring("bytes", F.col("at") + 1, F.lit(SPAN)).alias("string"))
    strings = strings.select("id", "version", "start", F.xxhash64("string").alias("key1"), F.xxhash64(F.lit(1), "string").alias("key2"))
    firsts = strings.groupBy("key1", "key2").agg(F.min("id").alias("first_id"))
    return join_per_key(strings, firsts, ["key1", "key2"]).filter("id > first_id").select("id", "version", "start", (F.col("start") + SPAN).alias("stop"))


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = byte_view(batch.column(1))
        rows = []
        for i, spans in enumerate(batch.column(2)):
            text = data[offsets[i] : offsets[i + 1]]
            edges = np.zeros(text.size + 2, np.int32)
            if spans.is_valid:
                start, stop = (x.to_numpy() for x in spans.values.flatten())
                np.add.at(edges, start + 1, 1)
                np.add.at(edges, stop + 1, -1)
            cut = np.cumsum(edges)[:-1] > 0  # starts with a place before the text
            kept = text[~cut[1:]].tobytes()
            rows.append((text.size, int(cut.sum()), int((cut[1:] & ~cut[:-1]).sum()), kept, hashlib.sha256(kept).hexdigest()))
        columns = list(zip(*rows)) or [()] * 5
        types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.string()]
        names = ["id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"]
        yield pa.record_batch([batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types))], names=names)


def repeated_spans(texts: DataFrame, key: list[str]) -> DataFrame:
    """``id, version, start, stop``: byte ranges that smaller ids hold; they may overlap and repeat.

    ``texts`` has ``id, text, version``, without null ids; no two rows are equal in ``key``.
    """
    spark = texts.sparkSession
    dealt = texts.mapInArrow(_packed_anchors, "part int, anchors binary").repartition("part").sortWithinPartitions("part")
    places = dealt.mapInArrow(_sorted_out(LARGE), "id long, start int, stop int, anchor int, gram long, edge boolean, large boolean, version long")
    places = stage_and_free(places, new_location(spark, "passage-places"))

    asked = places.filter("edge").groupBy(key).agg(F.collect_list(F.struct("start", "stop", "anchor", "gram", "large")).alias("asked"))
    edges = texts.join(asked, key).select("id", "text", "asked", "version")
    edges = edges.mapInArrow(_with_bytes, "id long, version long, gram long, start int, anchor int, large boolean, bytes binary")
    edges = stage_and_free(edges, new_location(spark, "passage-edges"))
    few = edges.filter("NOT large").drop("large").repartition("gram").sortWithinPartitions("gram")
    grouped = few.mapInArrow(_group_suffixes, "id long, version long, start int, stop int").unionByName(_group_strings(edges.filter("large")))
    grouped = stage_and_free(grouped, new_location(spark, "passage-spans"))
    return places.filter("NOT edge").select("id", "version", "start", "stop").unionByName(grouped)


def remove_repeated(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, n_bytes, n_removed, n_spans, kept, kept_sha256`` of every document.

    ``kept`` holds the UTF-8 bytes that stay, which may cut a character, and
    ``n_spans`` counts the runs removed.  A null text counts as empty; texts
    under ``SPAN`` bytes stay whole; an empty table gives an empty result.  Ids
    are whole numbers.  Documents with the same id take nothing from each other;
    one without an id stays whole and takes nothing from others.  Other columns
    are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    known = texts.filter("id IS NOT NULL")
    if known.groupBy("id").count().filter("count > 1").isEmpty():
        key, version = ["id"], F.lit(0).cast("long")
    else:
        key, version = ["id", "version"], F.xxhash64("text")
    texts, known = texts.withColumn("version", version), known.withColumn("version", version)
    spans = repeated_spans(known if key == ["id"] else known.dropDuplicates(key), key)
    spans = spans.groupBy(key).agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    schema = "id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string"
    return texts.join(spans, key, "left").select("id", "text", "spans").mapInArrow(_without, schema).withColumnRenamed("id", id_col)
