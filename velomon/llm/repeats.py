"""Removal of byte strings that repeat across documents, by sorting covered suffixes.

Every byte position starts a suffix, and two documents share a string of ``length`` bytes where
suffixes agree that far. Sorting all suffixes of a corpus needs many times its size, so a
difference cover picks which are compared first: sampled positions such that any two equal
strings of ``length`` bytes have a sampled position at the same offset. The sample is the place of the
smallest hash among the short strings inside each long one, so it depends on content alone and
takes one position in ten rather than two in three.

1. The sampled suffixes' first bytes (``SEED`` for the usual length) are named by hash and sorted; most occur in one
   document only, and no repeated string goes through them.
2. Around each sampled suffix that recurs, the remaining suffixes that it covers are merged in:
   the names of their first ``length`` bytes are sorted in ranges, and neighbours with equal names
   are compared to find the smallest document.
3. Each document drops the bytes of its suffixes that a smaller document has.

A text that equals an earlier one whole is a copy: it goes by its digest and takes no part.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from velomon.llm.hashing import expand, mix, rolling_hashes, sliding_min, slices, small_batches, text_bytes
from velomon.llm.keymatch import COMMON, _runs, matching_keys, text_size
from velomon.session import run_dir
from velomon.sources.tables import read_table

LENGTH, SEED = 50, 32
#: Text bytes for each sampled position.
BYTES_PER_SAMPLE = 10
#: Bytes of covered text that a task gathers before it packs them.
PACK_BYTES = 6_000_000
#: Covered suffixes that a group sorts at once.
GROUP_SUFFIXES = 1_000_000

_PACKED = "range int, salt int, owners binary, digests binary, places binary, counts binary, data binary"
_FOUND = "owner long, digest long, place int, mask int"


def _seed_size(length: int) -> int:
    """Bytes that name a sampled suffix: it covers 32 suffixes at most, one for each bit of a mask."""
    return max(min(SEED, length), length - 31)


def _samples(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Sampled positions of each text: row, key, and the first and number of suffixes covered.

    A suffix is covered by the smallest seed within its first ``length`` bytes, the first of equals.
    Keys are hashed again, since smallest values would crowd the first key ranges.
    """
    size = _seed_size(length)
    seeds = rolling_hashes(data, size)
    n = len(data) - length + 1
    if n <= 0:
        none = np.zeros(0, np.int64)
        return none, np.zeros(0, np.uint64), none, none
    low = np.uint64(0xFFFFFFFF)
    cover = (sliding_min((seeds & ~low) | np.arange(len(seeds), dtype=np.uint64), length - size + 1) & low).astype(np.int64)
    whole = np.zeros(n + 1, np.int32)
    sizes = np.diff(bounds)
    fits = sizes >= length
    np.add.at(whole, bounds[:-1][fits], 1)
    np.add.at(whole, bounds[1:][fits] - length + 1, -1)
    start = np.flatnonzero(np.cumsum(whole[:-1]))
    cover = cover[start]
    row = np.searchsorted(bounds, start, "right") - 1
    first = _runs(cover)
    return row[first], mix(seeds[cover[first]] + np.uint64(1)), start[first], np.diff(np.append(first, len(cover)))


def _pack(owner, digest, place, count, key, texts, length: int, ranges: int) -> Iterator[pa.RecordBatch]:
    """One row per key range with its stretches of text; copies known to be later travel apart."""
    size = count + length - 1
    begin = np.cumsum(size) - size
    hashes = rolling_hashes(texts, length)
    name = mix(hashes[begin] + np.uint64(3) * hashes[begin + count - 1] + count.astype(np.uint64))
    order = np.lexsort((owner, name))
    starts = _runs(name[order])
    sizes = np.diff(np.append(starts, len(order)))
    spare = np.zeros(len(order), bool)
    least = np.repeat(owner[order][starts], sizes)
    spare[order] = (np.arange(len(order)) - np.repeat(starts, sizes) >= 2) & np.repeat(sizes >= COMMON, sizes) & (owner[order] > least)
    at = ((key >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)
    for salt, chosen in ((0, np.flatnonzero(~spare)), (1 + int(key[0] % np.uint64(1 << 20)), np.flatnonzero(spare))):
        if salt:
            at = np.zeros(len(owner), np.int64)
        chosen = chosen[np.argsort(at[chosen], kind="stable")]
        cuts = np.append(_runs(at[chosen]), len(chosen))
        for a, b in zip(cuts, cuts[1:]):
            own = chosen[a:b]
            data = b"" if salt else texts[expand(begin[own], size[own])].tobytes()
            yield pa.RecordBatch.from_arrays(
                [pa.array([int(at[own[0]])], pa.int32()), pa.array([salt], pa.int32()),
                 *(pa.array([x], pa.binary()) for x in (owner[own].tobytes(), digest[own].tobytes(), place[own].astype(np.int32).tobytes(), count[own].astype(np.int8).tobytes(), data))],
                ["range", "salt", "owners", "digests", "places", "counts", "data"])


def _found(owner, digest, place, mask) -> pa.Table:
    return pa.table([pa.array(owner), pa.array(digest), pa.array(place), pa.array(mask.astype(np.uint32).view(np.int32))], ["owner", "digest", "place", "mask"])


def _tell_apart(name: np.ndarray, place: np.ndarray, data: np.ndarray, length: int) -> np.ndarray:
    """Sorted hashes of strings, changed where different strings have the same one; ``place`` says where each begins."""
    starts = _runs(name)
    first = np.repeat(starts, np.diff(np.append(starts, len(name))))
    again = np.flatnonzero(first != np.arange(len(name)))
    views = np.lib.stride_tricks.sliding_window_view(data, length) if len(data) >= length else data[:0, None]
    for part in np.array_split(again, len(again) * length // PACK_BYTES + 1):
        if (views[place[part]] != views[place[first[part]]]).any():
            return np.unique([views[k].tobytes() for k in place], return_inverse=True)[1]
    return name


def _repeated_suffixes(held: DataFrame, n_suffixes: float, length: int) -> DataFrame:
    """Per document and text, stretches of suffixes and bit masks of those that a smaller document has.

    ``held`` has ``doc_id, digest, text, keys``: the sampled keys that other documents have as well.
    """
    ranges = int(n_suffixes // GROUP_SUFFIXES) + 1

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, n = [], 0
        for batch in slices(batches):
            data, bounds = text_bytes(batch.column("text"))
            row, key, start, count = _samples(data, bounds, length)
            keys = batch.column("keys")
            known = np.sort(keys.flatten().to_numpy().view(np.uint64))
            if not len(known):
                continue
            hit = known[np.minimum(np.searchsorted(known, key), len(known) - 1)] == key
            hit &= keys.is_valid().to_numpy(zero_copy_only=False)[row]
            row, key, start, count = (x[hit] for x in (row, key, start, count))
            kept.append((batch.column("doc_id").fill_null(0).to_numpy()[row], batch.column("digest").to_numpy()[row], start - bounds[row], count, key, data[expand(start, count + length - 1)]))
            n += len(kept[-1][-1])
            if n >= PACK_BYTES:
                yield from _pack(*map(np.concatenate, zip(*kept)), length, ranges)
                kept, n = [], 0
        if n:
            yield from _pack(*map(np.concatenate, zip(*kept)), length, ranges)

    def compare(packed: pa.Table) -> pa.Table:
        owner, digest, place, count, data = (
            np.frombuffer(b"".join(packed.column(name).to_pylist()), kind)
            for name, kind in (("owners", np.int64), ("digests", np.int64), ("places", np.int32), ("counts", np.int8), ("data", np.uint8)))
        count = count.astype(np.int64)
        if packed.column("salt")[0].as_py():
            return _found(owner, digest, place, (1 << count) - 1)
        size = count + length - 1
        start = expand(np.cumsum(size) - size, count)
        name = rolling_hashes(data, length)[start]
        stretch = np.repeat(np.arange(len(count)), count)
        order = np.argsort(name)
        name = _tell_apart(name[order], start[order], data, length)
        if (name[1:] < name[:-1]).any():
            again = np.argsort(name, kind="stable")
            name, order = name[again], order[again]
        who = owner[stretch[order]]
        starts = _runs(name)
        least = np.repeat(np.minimum.reduceat(who, starts), np.diff(np.append(starts, len(name))))
        later = np.zeros(len(name), np.int64)
        later[order] = who > least
        bit = np.arange(len(later)) - np.repeat(np.cumsum(count) - count, count)
        mask = np.add.reduceat(later << bit, np.cumsum(count) - count)
        some = mask > 0
        return _found(owner[some], digest[some], place[some], mask[some])

    return held.mapInArrow(pack, _PACKED).groupBy("range", "salt").applyInArrow(compare, _FOUND)


def _removed_spans(size: int, places: np.ndarray, masks: np.ndarray, length: int) -> np.ndarray:
    """Starts and ends of the bytes that flagged suffixes cover."""
    bits = (masks.astype(np.int64)[:, None] >> np.arange(32)) & 1
    at, bit = np.nonzero(bits)
    edges = np.zeros(size + 1, np.int32)
    start = places[at].astype(np.int64) + bit
    np.add.at(edges, start, 1)
    np.add.at(edges, start + length, -1)
    covered = np.concatenate(([False], np.cumsum(edges[:-1]) > 0, [False]))
    return np.flatnonzero(covered[1:] != covered[:-1]).reshape(-1, 2)


def remove_repeats(docs: DataFrame, length: int = LENGTH, carry: tuple[str, ...] = ()) -> DataFrame:
    """Drop each byte that lies in a string of ``length`` bytes which a smaller ``doc_id`` has too.

    ``docs`` has ``doc_id long, text string``; other columns are ignored. Returns ``doc_id``,
    ``n_bytes``, ``spans`` (start and end of each removed run, in bytes), ``text`` (what remains; of a
    character that a cut divides, the rest goes too), ``kept_sha256`` of the remaining bytes, and
    the struct ``row`` of the columns in ``carry``. Strings are judged on the input and never cross
    documents. Null and empty texts have no bytes. Rows without an id
    keep their text and lend nothing; rows that repeat an id don't count against one another, and
    each loses only what its own text repeats.
    """
    if length < 1:
        raise ValueError("length must be at least 1")
    small_batches(docs)
    spark = docs.sparkSession
    columns = F.struct(*(F.col(f"`{c}`") for c in carry)) if carry else F.struct(F.lit(0).alias("none"))
    whole = docs.select("doc_id", F.xxhash64("text").alias("digest"), "text", columns.alias("row"))
    size = text_size(docs)
    named = whole.where("doc_id is not null and text is not null").select("doc_id", "text", "digest")

    def keys(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        row, key, _, _ = _samples(*text_bytes(batch.column("text")), length)
        return batch.column("digest").to_numpy()[row], key

    folder = run_dir(spark, "repeats")
    matching_keys(named, keys, size / BYTES_PER_SAMPLE, part_bits=None).write.parquet(f"{folder}/samples")
    shared = spark.read.parquet(f"{folder}/samples")
    n_shared = shared.count()
    same = named.select("doc_id", "digest", F.md5("text").alias("check"))
    firsts = same.groupBy("digest", "check").agg(F.min("doc_id").alias("first_id"))
    copies = same.join(firsts, ["digest", "check"]).where("doc_id > first_id").select("doc_id", "digest").distinct()
    per_doc = (shared.groupBy(F.col("owner").alias("digest")).agg(F.collect_list("key").alias("keys"))
               .join(firsts, "digest").select(F.col("first_id").alias("doc_id"), "digest", "keys"))
    found = _repeated_suffixes(whole.join(per_doc, ["doc_id", "digest"], "left"), n_shared * BYTES_PER_SAMPLE, length)
    both = F.collect_list(F.struct("place", "mask"))
    found = found.groupBy(F.col("owner").alias("doc_id"), "digest").agg(both["place"].alias("places"), both["mask"].alias("masks")).withColumn("copy", F.lit(False))
    found = found.unionByName(copies.withColumn("copy", F.lit(True)), allowMissingColumns=True)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, bounds = text_bytes(batch.column("text"))
            spans, kept = [], []
            for k, places in enumerate(batch.column("places")):
                text = data[bounds[k]:bounds[k + 1]]
                if places.is_valid or batch.column("copy")[k].as_py() and len(text) >= length:
                    gone = np.array([[0, len(text)]]) if not places.is_valid else _removed_spans(len(text), places.values.to_numpy(), batch.column("masks")[k].values.to_numpy().view(np.uint32), length)
                    stay = np.concatenate(([0], gone.reshape(-1), [len(text)])).reshape(-1, 2)
                    text = np.concatenate([text[a:b] for a, b in stay])
                    spans.append([{"start": a, "end": b} for a, b in gone.tolist()])
                else:
                    spans.append([])
                kept.append(text.tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(bounds)), pa.array(spans, pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))),
                 pa.array([x.decode("utf-8", "ignore") for x in kept], pa.string()), pa.array([hashlib.sha256(x).hexdigest() for x in kept], pa.string()), batch.column("row")],
                ["doc_id", "n_bytes", "spans", "text", "kept_sha256", "row"])

    schema = (StructType.fromDDL("doc_id long, n_bytes long, spans array<struct<start:long,end:long>>, text string, kept_sha256 string")
              .add(whole.schema["row"]))
    return whole.join(found, ["doc_id", "digest"], "left").mapInArrow(cut, schema)


def document_repeats(spark: SparkSession, table_dir: str) -> DataFrame:
    """What each document loses to strings of 50 bytes that an earlier document has."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s.end - s.start)
    return (remove_repeats(read_table(spark, table_dir, "documents"))
            .select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), "kept_sha256"))
