"""Finding which 64-bit keys occur under more than one owner, over a whole corpus.

A corpus has a key for every few bytes of text, too many for a row each. Tasks pack their keys
into one row per key range instead; the rows of a range meet in one group, which sorts its keys
and returns those that match, by owner. The number of ranges follows the number of keys, so a
group has the same size on any corpus. A key that many owners of one task share is known to
match at once: only its two smallest owners go to the range, the others travel in rows of their
own, so that a key held by a third of all documents doesn't fill a group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velomon.llm.hashing import slices

#: Keys that a group sorts at once, and keys that a task gathers before it packs them.
GROUP_KEYS, PACK_KEYS = 2_000_000, 1_000_000
#: From so many owners in one task on, a key's other owners bypass the group.
COMMON = 8

_PACKED = "range int, salt int, owners binary, counts binary, keys binary"
_MATCHED = "owner long, part int, keys array<long>"
_EACH = "owner long, key long"

#: Gives owners and their keys for a slice of the documents.
KeyMaker = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]


def range_count(n_keys: float) -> int:
    return int(n_keys // GROUP_KEYS) + 1


def _runs(values: np.ndarray) -> np.ndarray:
    """Where runs of equal values start."""
    return np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1]))) if len(values) else np.zeros(0, np.int64)


def _pack(owner: np.ndarray, key: np.ndarray, ranges: int) -> Iterator[pa.RecordBatch]:
    order = np.lexsort((owner, key))
    owner, key = owner[order], key[order]
    fresh = np.concatenate(([True], (key[1:] != key[:-1]) | (owner[1:] != owner[:-1])))
    owner, key = owner[fresh], key[fresh]
    starts = _runs(key)
    sizes = np.diff(np.append(starts, len(key)))
    place = np.arange(len(key)) - np.repeat(starts, sizes)
    spare = (place >= 2) & np.repeat(sizes >= COMMON, sizes)
    at = ((key >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)
    rows = []
    for salt, chosen in ((0, ~spare), (1 + int(key[0] % np.uint64(1 << 20)), spare)):
        o, k, r = owner[chosen], key[chosen], at[chosen] if not salt else np.zeros(int(chosen.sum()), np.int64)
        order = np.lexsort((o, r))
        o, k, r = o[order], k[order], r[order]
        cuts = np.append(_runs(r), len(r))
        for begin, end in zip(cuts, cuts[1:]):
            heads = _runs(o[begin:end])
            rows.append((int(r[begin]), salt, o[begin:end][heads].astype(np.int64).tobytes(),
                         np.diff(np.append(heads, end - begin)).astype(np.int32).tobytes(),
                         k[begin:end].tobytes()))
    for row in rows:
        yield pa.RecordBatch.from_arrays(
            [pa.array([row[0]], pa.int32()), pa.array([row[1]], pa.int32()), *(pa.array([x], pa.binary()) for x in row[2:])],
            ["range", "salt", "owners", "counts", "keys"])


def part_of(key: np.ndarray, bits: int) -> np.ndarray:
    return (key >> np.uint64(32) >> np.uint64(32 - bits)).astype(np.int32)


def by_owner(owner: np.ndarray, key: np.ndarray, part_bits: int) -> pa.Table:
    """One row per owner and part with its keys, each once and sorted; a key's top bits name its part."""
    order = np.lexsort((key, owner))
    owner, key = owner[order], key[order]
    if len(key):
        fresh = np.concatenate(([True], (key[1:] != key[:-1]) | (owner[1:] != owner[:-1])))
        owner, key = owner[fresh], key[fresh]
    part = part_of(key, part_bits)
    starts = np.union1d(_runs(owner), _runs(part))
    offsets = pa.array(np.append(starts, len(key)).astype(np.int32))
    return pa.table({"owner": pa.array(owner[starts].astype(np.int64)), "part": pa.array(part[starts]),
                     "keys": pa.ListArray.from_arrays(offsets, pa.array(key.view(np.int64)))})


def one_by_one(owner: np.ndarray, key: np.ndarray) -> pa.Table:
    """One row per owner and key."""
    order = np.lexsort((key, owner))
    owner, key = owner[order], key[order]
    if len(key):
        fresh = np.concatenate(([True], (key[1:] != key[:-1]) | (owner[1:] != owner[:-1])))
        owner, key = owner[fresh], key[fresh]
    return pa.table({"owner": pa.array(owner.astype(np.int64)), "key": pa.array(key.view(np.int64))})


def matching_keys(df: DataFrame, make_keys: KeyMaker, n_keys: float, later_only: bool = False,
                  part_bits: int | None = 0) -> DataFrame:
    """Per owner, the keys that another owner has as well (several rows per owner).

    ``n_keys`` is about how many keys there are. With ``later_only``, an owner gets only the
    keys that also occur under a smaller owner. With ``part_bits``, a row's keys share that many
    top bits, which are its ``part``. Without any (None), each match is a row ``owner, key``: their number
    follows the matches alone, while rows of many keys multiply with the ranges that an owner's keys lie in.
    """
    ranges = range_count(n_keys)
    rows = one_by_one if part_bits is None else lambda owner, key: by_owner(owner, key, part_bits)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in slices(batches):
            held.append(make_keys(batch))
            n += len(held[-1][0])
            if n >= PACK_KEYS:
                yield from _pack(*map(np.concatenate, zip(*held)), ranges)
                held, n = [], 0
        if n:
            yield from _pack(*map(np.concatenate, zip(*held)), ranges)

    def match(packed: pa.Table) -> pa.Table:
        read = lambda name, kind: np.frombuffer(b"".join(packed.column(name).to_pylist()), kind)
        key = read("keys", np.uint64)
        owner = np.repeat(read("owners", np.int64), read("counts", np.int32))
        if packed.column("salt")[0].as_py():
            return rows(owner, key)
        order = np.argsort(key)
        key, owner = key[order], owner[order]
        starts = _runs(key)
        sizes = np.diff(np.append(starts, len(key)))
        least = np.repeat(np.minimum.reduceat(owner, starts), sizes)
        keep = owner > least if later_only else least != np.repeat(np.maximum.reduceat(owner, starts), sizes)
        return rows(owner[keep], key[keep])

    return df.mapInArrow(pack, _PACKED).groupBy("range", "salt").applyInArrow(match, _EACH if part_bits is None else _MATCHED)


def text_size(df: DataFrame, text: str = "text") -> int:
    """Bytes of all texts."""
    return df.agg(F.sum(F.octet_length(text).cast("long"))).first()[0] or 0
