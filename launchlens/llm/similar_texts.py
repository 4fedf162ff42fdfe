"""Groups of texts whose sets of word shingles are similar, by partition signatures.

Sets are similar from a Jaccard similarity of 3/4 on.  Their sizes then differ by a third
at most, so sets are compared within bands of size: a set signs in its own band and, if a
partner may lie there, in the next one.  In a band the domain of shingles is dealt into n
parts by hash.  Similar sets of which one has m shingles differ in m/3 shingles at most
and so in m/3 parts; a set that fills more parts than that has whole parts in common with
each partner.  The signature is the content of a part.  A set that fills too few parts
signs again under other partitions until it fills enough, and so does each partner that is
in the same position; nothing is lost by chance.

How many parts two similar sets must share at least is known too, which drops almost all
other pairs before any sets are compared.  Remaining pairs are compared shingle by shingle.
Equal sets are one class from the start.  Signatures shared by more than ``MOST_PAIRED``
classes (many versions of one text) link each class to a common one and to its neighbour
instead of forming all pairs.  That joins nearly all that belongs together; two classes still
apart can only be similar if each has enough common signatures, and ``missing_links`` compares
those classes exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from launchlens.llm import tokens
from launchlens.llm.components import components
from launchlens.llm.tables import counted, written

MOST_PAIRED = 10
SHINGLES_PER_BLOCK = 500_000
ELEMENTS_PER_PART = 2.2
_MEMBER = np.dtype([("key", "<i8"), ("size", "<i4"), ("need", "<i4"), ("band", "<i4")])
_ENTRY = np.dtype([("step", "<u8"), ("local", "<u4")])
_LOCAL_BITS = np.uint64(20)
_PAIRS = "a long, b long, band int, shared long, need_a int, need_b int"


def shingle_sets(column: pa.Array, n: int = 5) -> Iterator[tuple[int, np.ndarray, int]]:
    """Row, sorted distinct shingle hashes and a key of the whole set, for each text with words."""
    for first, _, _, found in tokens.text_words(column, tokens.NON_SPACE):
        grams = tokens.gram_hashes(found.hashes, n)
        for k, (a, b) in enumerate(zip(found.offsets[:-1].tolist(), found.offsets[1:].tolist())):
            if a < b:
                own = np.unique(grams[a:b - n + 1]) if b - a >= n else tokens.gram_hashes(found.hashes[a:b], b - a)
                key = tokens.mix(tokens.mix(own).sum(keepdims=True) + np.uint64(len(own)))
                yield first + k, own, int(key.view(np.int64)[0])


def _bands(size: int) -> list[int]:
    """Size bands (powers of two) in which a set of this size may meet a partner of its size or more."""
    own = size.bit_length() - 1
    return [own, own + 1] if 4 * size // 3 >= 2 << own else [own]


def part_signatures(shingles: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
    """Per band and partition: its number, how many parts any partner shares, and the filled parts' signatures."""
    size = len(shingles)
    for band in _bands(size):
        parts = int(np.ceil((2 << band) / ELEMENTS_PER_PART))
        for again in range(64):
            number = band * 64 + again
            spread = tokens.mix(shingles + np.uint64(number + 1))
            content = np.zeros(parts, np.uint64)
            np.add.at(content, ((spread >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64), spread)
            filled = np.flatnonzero(content)
            need = len(filled) - size // 3
            yield number, need, tokens.mix(content[filled] + (filled + (number << 32)).astype(np.uint64))
            if need > 0:
                break


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        size, keys = np.zeros(batch.num_rows, np.int64), [None] * batch.num_rows
        for row, own, key in shingle_sets(batch.column(0)):
            size[row], keys[row] = len(own), key
        yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(size), pa.array(keys, pa.int64())],
                                         names=["doc_id", "n_shingles", "set_key"])


def _packed(records: np.ndarray) -> bytes:
    """Records in compressed form, all first bytes before all second ones, as bytes of one place are alike."""
    places = np.ascontiguousarray(records.view(np.uint8).reshape(len(records), -1).T)
    return np.int64(places.nbytes).tobytes() + pa.compress(places, codec="zstd", asbytes=True)


def _unpacked(data: bytes, kind: np.dtype) -> np.ndarray:
    places = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec="zstd")
    return np.ascontiguousarray(np.frombuffer(places, np.uint8).reshape(kind.itemsize, -1).T).view(kind).ravel()


def _signed(buckets: int):
    """Signatures of a batch of texts, packed per bucket with the classes that they belong to."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members, signed, seen = [], [], set()
            for _, own, key in shingle_sets(batch.column(0)):
                if key in seen:
                    continue
                seen.add(key)
                for band, need, signatures in part_signatures(own):
                    signed.append((signatures >> _LOCAL_BITS << _LOCAL_BITS) | np.uint64(len(members)))
                    members.append((key, len(own), need, band))
            if not members:
                continue
            members, signed = np.array(members, _MEMBER), np.sort(np.concatenate(signed))
            bounds = [k * 2 ** 64 // buckets >> 20 << 20 for k in range(1, buckets)]
            edges = np.searchsorted(signed, np.array(bounds, np.uint64))
            rows = []
            for bucket, own in enumerate(np.split(signed, edges)):
                local = (own & ((np.uint64(1) << _LOCAL_BITS) - np.uint64(1))).astype(np.int64)
                used, local = np.unique(local, return_inverse=True)
                if len(own):
                    entries = np.empty(len(own), _ENTRY)
                    entries["step"], entries["local"] = np.diff(own >> _LOCAL_BITS, prepend=np.uint64(0)), local
                    rows.append((bucket, _packed(entries), _packed(members[used])))
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int32()),
                                              pa.array([r[1] for r in rows], pa.binary()),
                                              pa.array([r[2] for r in rows], pa.binary())],
                                             names=["bucket", "packed", "members"])
    return sign


def _candidates(table: pa.Table, most_paired: int) -> pa.Table:
    """Pairs of classes that share signatures of one bucket, with how many.

    A row with ``a = b`` counts the signatures of a class that more than ``most_paired`` classes share.
    Each of those signatures has a row of its own, as ``a`` without ``b``.
    """
    members, entries, at = [], [], 0
    for packed, own in zip(table.column("packed").to_pylist(), table.column("members").to_pylist()):
        own, packed = _unpacked(own, _MEMBER), _unpacked(packed, _ENTRY)
        entries.append((np.cumsum(packed["step"]), packed["local"].astype(np.int64) + at))
        members.append(own)
        at += len(own)
    members = np.concatenate(members)
    signature, member = (np.concatenate(x) for x in zip(*entries))
    order = np.lexsort((members["key"][member], members["size"][member], signature))
    signature, member = signature[order], member[order]
    key = members["key"][member]
    new = np.append(True, (signature[1:] != signature[:-1]) | (key[1:] != key[:-1]))  # one entry per class
    signature, member = signature[new], member[new]
    starts = np.flatnonzero(np.append(True, signature[1:] != signature[:-1]))
    size = np.diff(np.append(starts, len(signature)))
    place = np.arange(len(signature)) - np.repeat(starts, size)
    crowd = np.repeat(size, size)
    left, right = [], []
    for step in range(1, most_paired):
        later = np.flatnonzero((place >= step) & (crowd <= most_paired))
        left.append(member[later - step])
        right.append(member[later])
    crowded = np.flatnonzero(crowd > most_paired)
    inner = crowded[place[crowded] > 0]
    left += [member[crowded], member[inner - place[inner]], member[inner - 1]]
    right += [member[crowded], member[inner], member[inner]]
    direct = np.repeat([1, 1, 0], [sum(map(len, left[:-3])), len(crowded), 2 * len(inner)])
    left, right = members[np.concatenate(left)], members[np.concatenate(right)]
    fits = 4 * np.minimum(left["size"], right["size"]) >= 3 * np.maximum(left["size"], right["size"])
    left, right, direct = left[fits], right[fits], direct[fits]
    swap = left["key"] > right["key"]
    left, right = np.where(swap, right, left), np.where(swap, left, right)
    order = np.lexsort((left["band"], right["key"], left["key"]))
    left, right, direct = left[order], right[order], direct[order]
    first = np.flatnonzero(np.append(True, (left[1:] != left[:-1]) | (right[1:] != right[:-1]))[:len(left)])
    shared = np.add.reduceat(direct, first) if len(first) else direct
    left, right = left[first], right[first]
    columns = [left["key"], right["key"], left["band"], shared, left["need"], right["need"]]
    names = [c.split()[0] for c in _PAIRS.split(", ")]
    pairs = pa.table([pa.array(np.ascontiguousarray(c)) for c in columns], names=names)
    common = pa.array((signature[starts[size > most_paired]] << _LOCAL_BITS).view(np.int64))
    common = pa.table([common, *(pa.nulls(len(common), t) for t in pairs.schema.types[1:])], names=names)
    return pa.concat_tables([pairs, common])


def _shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, batch.num_rows, 1000):
            found = list(shingle_sets(batch.column(0).slice(first, 1000)))
            yield pa.RecordBatch.from_arrays([pa.array([k for _, _, k in found], pa.int64()),
                                              pa.array([s.tobytes() for _, s, _ in found], pa.binary())],
                                             names=["set_key", "shingles"])


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for one, other in zip(batch.column(2), batch.column(3)):
            one, other = (np.frombuffer(x.as_buffer(), np.uint64) for x in (one, other))
            both = len(np.intersect1d(one, other, assume_unique=True))
            keep.append(4 * both >= 3 * (len(one) + len(other) - both))
        yield pa.RecordBatch.from_arrays(batch.columns[:2], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _contents(texts: DataFrame, sets: DataFrame, keys: DataFrame, label: str) -> DataFrame:
    """``set_key`` and sorted ``shingles`` of the classes in ``keys``, each read from one of its texts."""
    ids = written(sets.join(keys, "set_key").groupBy("set_key").agg(F.min("doc_id").alias("doc_id")), "classes")
    return written(texts.join(counted(ids.select("doc_id").distinct()), "doc_id").select("text")
                   .mapInArrow(_shingles, "set_key long, shingles binary").dropDuplicates(["set_key"]), label)


def similar_pairs(texts: DataFrame, sets: DataFrame, most_paired: int = MOST_PAIRED) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Pairs ``a``, ``b`` of classes of equal sets whose Jaccard similarity is 3/4 or more.

    The second table holds each ``set_key`` with so many common signatures that a partner may be
    missing, the third those signatures.
    """
    total = sets.agg(F.sum("n_shingles")).first()[0] or 0
    buckets = int(total * 6 // (8 << 20)) + 1
    found = written(texts.select("text").mapInArrow(_signed(buckets), "bucket int, packed binary, members binary")
                    .groupBy("bucket").applyInArrow(lambda table: _candidates(table, most_paired), _PAIRS), "shared-parts")
    shared = found.where("a <> b").groupBy("a", "b", "band").agg(
        F.sum("shared").alias("shared"), F.first("need_a").alias("need_a"), F.first("need_b").alias("need_b"))
    crowded = written(found.where("a = b").groupBy("a", "band").agg(
        F.sum("shared").alias("crowded"), F.first("need_a").alias("need")), "crowded")
    of = lambda side: counted(crowded).select(F.col("a").alias(side), "band", F.col("crowded").alias(f"crowded_{side}"))
    enough = lambda side: F.col("shared") + F.coalesce(f"crowded_{side}", F.lit(0)) >= F.col(f"need_{side}")
    pairs = written(shared.join(of("a"), ["a", "band"], "left").join(of("b"), ["b", "band"], "left")
                    .where(enough("a") & enough("b")).select("a", "b").distinct(), "similar-candidates")
    keys = pairs.select(F.explode(F.array("a", "b")).alias("set_key")).distinct()
    contents = _contents(texts, sets, keys, "shingles")
    side = lambda name: contents.select(F.col("set_key").alias(name), F.col("shingles").alias(f"shingles_{name}"))
    links = (pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "shingles_a", "shingles_b")
             .mapInArrow(_linked, "a long, b long"))
    return (links, crowded.where("crowded >= need").select(F.col("a").alias("set_key")).distinct(),
            found.where("b IS NULL").select(F.col("a").alias("signature")))


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each signature of a class."""
    for batch in batches:
        for first in range(0, batch.num_rows, 1000):
            own = batch.slice(first, 1000)
            found = [(key, number, need, len(shingles) // 8, signatures)
                     for key, shingles in zip(own.column(0).to_pylist(), own.column(1).to_pylist())
                     for number, need, signatures in part_signatures(np.frombuffer(shingles, np.uint64))]
            repeats = [len(signatures) for *_, signatures in found]
            columns = [pa.array(np.repeat(np.array(c, np.int64), repeats)) for c in list(zip(*found))[:4]]
            signatures = np.concatenate([signatures for *_, signatures in found]) >> _LOCAL_BITS << _LOCAL_BITS
            signatures = pa.array(signatures.view(np.int64))
            yield pa.RecordBatch.from_arrays([*columns, signatures], names=["set_key", "number", "need", "size", "signature"])


def _links_between(table: pa.Table) -> pa.Table:
    """Links that join different groups among some classes; one is enough for two groups."""
    keys, sets = table.column("set_key").to_numpy(), [np.frombuffer(s, np.uint64) for s in table.column("shingles").to_pylist()]
    _, group = np.unique(table.column("group").to_numpy(), return_inverse=True)
    size = np.array([len(s) for s in sets])
    starts = np.cumsum(size) - size
    distinct, element = np.unique(np.concatenate(sets), return_inverse=True)
    links = []
    for k in np.flatnonzero(group != np.bincount(group).argmax()).tolist():
        own = np.zeros(len(distinct), np.int64)
        own[element[starts[k]:starts[k] + size[k]]] = 1
        both = np.add.reduceat(own[element], starts)
        for other in np.flatnonzero((4 * both >= 3 * (size + size[k] - both)) & (group != group[k])).tolist():
            if group[other] != group[k]:
                links.append((keys[k], keys[other]))
                group[group == group[other]] = group[k]
    a, b = np.array(links, np.int64).reshape(-1, 2).T
    return pa.table({"a": np.ascontiguousarray(a), "b": np.ascontiguousarray(b)})


def missing_links(texts: DataFrame, sets: DataFrame, labels: DataFrame, keys: DataFrame,
                  common: DataFrame) -> DataFrame:
    """Links between groups in ``labels`` among the classes in ``keys``, all of whose shared signatures are ``common``.

    Only common signatures that occur in several groups count.  A class needs a known number of them in
    common with a partner, so of each class all but that many less one, the rarest first, lead to
    every partner.  Classes meet under the smallest class that has the signature, which is mostly
    the same for many signatures, and are compared there in blocks of bounded size.
    """
    contents = _contents(texts, sets, keys, "unsure-shingles")
    parts = contents.mapInArrow(_parts, "set_key long, number long, need long, size long, signature long")
    parts = parts.join(counted(common), "signature")
    parts = written(parts.join(counted(labels), parts["set_key"] == labels["node"], "left").select(
        "set_key", "number", "need", "size", "signature", F.coalesce("component", "set_key").alias("group")), "unsure-parts")
    mixed = parts.groupBy("signature").agg(F.min("group").alias("low"), F.max("group").alias("high"),
                                           F.count("*").alias("n"), F.min("set_key").alias("place"))
    mixed = counted(written(mixed.where("low < high").select("signature", "n", "place"), "mixed-parts"))
    own = Window.partitionBy("set_key", "number")
    met = (parts.join(mixed, "signature").withColumn("found", F.count("*").over(own))
           .withColumn("rank", F.row_number().over(own.orderBy("n", "signature")))
           .where(F.col("rank") <= F.col("found") - F.greatest("need", F.lit(1)) + 1))
    met = written(met.select("place", "set_key", "group", "size").distinct(), "meetings")
    places = met.groupBy("place").agg(F.ceil(F.sum("size") / SHINGLES_PER_BLOCK).cast("int").alias("blocks"),
                                      F.min("group").alias("low"), F.max("group").alias("high"))
    places = counted(written(places.where("low < high").select("place", "blocks"), "places"))
    met = met.join(places, "place").select(
        "place", "set_key", "group", F.pmod(F.xxhash64("set_key"), "blocks").cast("int").alias("block"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    return (met.join(contents, "set_key")
            .select("place", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"),
                    "set_key", "group", "shingles")
            .groupBy("place", "one", "two").applyInArrow(_links_between, "a long, b long"))


def similar_groups(documents: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
                   most_paired: int = MOST_PAIRED) -> DataFrame:
    """Group documents that similar five-word shingle sets link, directly or through others.

    A-Z is lower-cased and words are cut at white space; a text of fewer than five words is one
    shingle.  Returns ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in the
    group) for each document row.  Null texts and texts without words have no shingles and are
    linked with nothing.  Documents need ids of their own; rows that repeat one are each returned.
    ``most_paired`` changes only how links are found, not which.
    """
    texts = documents.select(documents[text].alias("text"), documents[doc_id].alias("doc_id"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    sets = written(texts.mapInArrow(_sets, f"doc_id {id_type}, n_shingles long, set_key long"), "shingle-sets")
    links, unsure, common = similar_pairs(texts, sets, most_paired)
    links, unsure, common = written(links, "similar-pairs"), written(unsure, "unsure"), written(common, "common-parts")
    labels = written(components(links), "labels")
    missing = written(missing_links(texts, sets, labels, unsure, common), "missing-links")
    if not missing.isEmpty():
        labels = written(components(links.unionByName(missing)), "labels")
    rows = sets.join(counted(labels), sets["set_key"] == labels["node"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "set_key").alias("group"))
    least = rows.where("group IS NOT NULL").groupBy("group").agg(F.min("doc_id").alias("least"), F.count("*").alias("n"))
    least = counted(written(least.where("n > 1").drop("n"), "groups"))
    return rows.join(least, "group", "left").select("doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"))
