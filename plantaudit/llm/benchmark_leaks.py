"""Find benchmark items, also slightly edited ones, inside documents by shared character q-grams."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantaudit.llm.words import mix, text_slices

_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32
_PLAIN[[i for i in range(128) if not chr(i).isalnum()]] = 32
FOUND = "array<struct<item_id:bigint,edits:int,at:bigint>>"


def plain(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts in lower case (ASCII and Latin-1 letters) with one space for each run of other ASCII characters."""
    b = _PLAIN[data]
    b[1:][(data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] < 0x9F)] += 32
    keep = np.ones(len(b), dtype=bool)
    keep[1:] = (b[1:] != 32) | (b[:-1] != 32)
    place = np.zeros(len(b) + 1, dtype=np.int64)
    np.cumsum(keep, out=place[1:])
    return b[keep], place[offsets]


def grams(data: np.ndarray, q: int) -> np.ndarray:
    """A 64-bit hash of the q bytes at each place."""
    n = len(data) - q + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.zeros(n, dtype=np.uint64)
    for i in range(q):
        total *= np.uint64(0x100000001B3)
        total += data[i:i + n]
    return mix(total)


@dataclass
class Index:
    """Benchmark items with the edits each may have, and where each q-gram stands in them."""

    ids: list
    items: list[bytes]
    edits: np.ndarray
    q: int
    keys: np.ndarray
    first: np.ndarray  # of each key's places
    item: np.ndarray
    place: np.ndarray
    maybe: np.ndarray


def build_index(ids: list, texts: list[str | None], budget: float, q: int) -> Index:
    kept, items = [], []
    for id_, text in zip(ids, texts, strict=True):
        raw = np.frombuffer((text or "").encode(), dtype=np.uint8)
        item = plain(raw, np.array([0, len(raw)]))[0].tobytes().strip()
        if len(item) >= q:
            kept.append(id_)
            items.append(item)
    size = np.array([len(x) for x in items], dtype=np.int64)
    edits = np.minimum((size * budget).astype(np.int64), (size - q) // q)
    found = [grams(np.frombuffer(x, dtype=np.uint8), q) for x in items]
    every = np.concatenate(found) if found else np.zeros(0, dtype=np.uint64)
    item = np.repeat(np.arange(len(items)), [len(x) for x in found])
    place = np.concatenate([np.arange(len(x)) for x in found]) if found else item
    order = np.argsort(every, kind="stable")
    keys, first = np.unique(every[order], return_index=True)
    maybe = np.zeros(1 << 22, dtype=bool)
    maybe[keys >> np.uint64(42)] = True
    return Index(kept, items, edits, q, keys, np.append(first, len(every)), item[order], place[order], maybe)


def fewest_edits(item: np.ndarray, region: np.ndarray, edits: int) -> tuple[int, int]:
    """Least edit distance of ``item`` to any part of ``region``, and where that part ends.

    The region is little wider than the item, so the whole table is a band around its diagonals;
    it is filled a row at a time, and given up when a row exceeds ``edits``.
    """
    step = np.arange(len(region) + 1)
    row = np.zeros(len(region) + 1, dtype=np.int64)
    for i, letter in enumerate(item, 1):
        new = np.empty_like(row)
        new[0] = i
        new[1:] = np.minimum(row[:-1] + (region != letter), row[1:] + 1)
        row = np.minimum.accumulate(new - step) + step
        if row.min() > edits:
            break
    return int(row.min()), int(row.argmin())


def search(index: Index, column: pa.Array) -> list[list[dict]]:
    """For each text, the items it holds within their edit budgets: item_id, edits, at (see ``leaks``)."""
    out: list[list[dict]] = []
    size = np.array([len(x) for x in index.items], dtype=np.int64)
    need = size - index.q + 1 - index.edits * index.q
    for at, to, data, offsets in text_slices(column):
        found: list[dict] = [{} for _ in range(to - at)]
        data, offsets = plain(data, offsets)
        hashes = grams(data, index.q)
        hit = np.flatnonzero(index.maybe[hashes >> np.uint64(42)])
        key = np.minimum(np.searchsorted(index.keys, hashes[hit]), len(index.keys) - 1)
        right = index.keys[key] == hashes[hit]
        hit, key = hit[right], key[right]
        row = np.searchsorted(offsets, hit, side="right") - 1
        inside = hit + index.q <= offsets[row + 1]
        hit, key, row = hit[inside], key[inside], row[inside]
        # Every place of each shared q-gram lies on a diagonal; a band is twice the edits wide, and
        # bands overlap by half, so the diagonals of one occurrence are together in at least one.
        times = index.first[key + 1] - index.first[key]
        spot = np.repeat(index.first[key] - (np.cumsum(times) - times), times) + np.arange(times.sum())
        item = index.item[spot]
        diagonal = np.repeat(hit, times) - index.place[spot] + size[item]
        width = index.edits[item] + 1
        band = diagonal // width
        place = np.repeat(row, times) * len(size) + item
        code = np.concatenate([place, place]) << 32 | np.concatenate([band, band + 1])
        code, shared = np.unique(code, return_counts=True)
        own = (code >> 32) % max(len(size), 1)
        for c, i in zip(code[shared >= need[own]], own[shared >= need[own]], strict=True):
            r, k = int((c >> 32) // len(size)), int(index.edits[i])
            start = ((int(c) & 0xFFFFFFFF) - 1) * (k + 1) - int(size[i])
            low = max(int(offsets[r]), start - k)
            high = min(int(offsets[r + 1]), start + 2 * (k + 1) + int(size[i]) + k)
            region = data[low:high]
            exact = region.tobytes().find(index.items[i])
            edits, end = (0, exact + int(size[i])) if exact >= 0 else fewest_edits(
                np.frombuffer(index.items[i], dtype=np.uint8), region, k)
            if edits <= k and edits < found[r].get(i, (k + 1,))[0]:
                found[r][i] = edits, max(0, low + end - int(size[i]) - int(offsets[r]))
        out += [[{"item_id": index.ids[i], "edits": e, "at": a} for i, (e, a) in sorted(x.items())] for x in found]
    return out


def leaks(text: Column, benchmark: DataFrame, budget: float = 0.05, q: int = 12, index_chars: int = 20_000_000) -> Column:
    """The benchmark items in each whole text: an array of structs item_id, edits, at.

    ``benchmark`` has item_id and text. Case, punctuation and white space don't count. An item is found
    where a part of the text equals it but for edits of up to ``budget`` of its length (in bytes of UTF-8);
    ``at`` is about where that part starts in the text so reduced. A text with n letters and k edits still
    shares n - q + 1 - kq of its q-grams, which rules out nearly all places before any alignment. Items
    under ``q`` letters are too short to tell and are never found; the edits of other short items are
    fewer, so that a q-gram is left. Null and empty texts hold nothing.

    The items are sent to every task, ``index_chars`` characters at a time: a larger benchmark is
    split by a hash of its texts, and each part is searched for in turn.
    """
    benchmark = benchmark.select(F.col("item_id").cast("bigint").alias("item_id"), "text")
    chars = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = -(-chars // index_chars)
    found = [F.array().cast(FOUND)]
    for part in range(parts):
        items = benchmark.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).toArrow()
        index = build_index(items["item_id"].to_pylist(), items["text"].to_pylist(), budget, q)
        if index.items:
            found.append(_finder(index)(text))
    return F.concat(*found)


def _finder(index: Index):
    def find(texts: pa.Array) -> pa.Array:
        return pa.array(search(index, texts), pa.list_(pa.struct(
            [("item_id", pa.int64()), ("edits", pa.int32()), ("at", pa.int64())])))

    return F.arrow_udf(find, FOUND)
