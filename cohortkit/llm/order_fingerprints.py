"""Fingerprints of texts by order MinHash, whose likeness follows the edit distance.

Each run of ``SIZE`` characters is numbered by its occurrence in the text, so
repeats count.  The hash range is cut into slots; each keeps its few least
runs, puts them back into text order and hashes that tuple.  Texts agree in a
slot if they share those runs in the same order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, DoubleType, StructField, StructType

from cohortkit.llm.common import mix64
from cohortkit.llm.shingles import BASE, powers

SIZE = 8
SLOTS = 64
TUPLE = 2
EMPTY = 0


def fingerprint(text: str) -> np.ndarray:
    """``SLOTS`` hashes of 32 bits; slots without any run are EMPTY.  Empty texts have no others."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    out = np.zeros(SLOTS, np.uint32)
    if not len(points):
        return out
    size = min(SIZE, len(points))
    n = len(points) - size + 1
    runs = np.zeros(n, np.uint64)
    spread = mix64(points + np.uint64(1))
    for k in range(size):
        runs += spread[k:k + n] * powers(BASE, SIZE + 1)[k + 1]
    # Sorting hash and place together numbers equal runs in text order.
    bits = np.uint64(max(n, 2).bit_length())
    ranked = np.sort(mix64(runs) >> bits << bits | np.arange(n, dtype=np.uint64))
    kind, place = ranked >> bits, ranked & ((np.uint64(1) << bits) - np.uint64(1))
    fresh = np.flatnonzero(np.append(True, kind[1:] != kind[:-1]))
    number = np.arange(n) - np.repeat(fresh, np.diff(np.append(fresh, n)))
    # A kind is told by its upper 40 bits, whatever the text's length.
    value = mix64((ranked >> np.uint64(24)) * np.uint64(BASE) + number.astype(np.uint64))
    order = np.argsort(value)
    value, place = value[order], place[order]
    slot = (value >> np.uint64(58)).astype(np.int64)
    first = np.searchsorted(slot, np.arange(SLOTS))
    count = np.minimum(np.diff(np.append(first, n)), TUPLE)
    lead = np.minimum(first, n - 1)
    follow = np.minimum(first + 1, n - 1)
    turned = (count == 2) & (place[follow] < place[lead])
    a, b = np.where(turned, value[follow], value[lead]), np.where(turned, value[lead], value[follow])
    joined = mix64(a * np.uint64(3) + np.where(count == 2, mix64(b), np.uint64(0)))
    return np.where(count > 0, (joined >> np.uint64(32)).astype(np.uint32) | np.uint32(1), out)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of equal slots among those that either text fills; two empty texts are equal."""
    used = (a != EMPTY) | (b != EMPTY)
    return float(((a == b) & used).sum() / used.sum()) if used.any() else 1.0


def _new_columns(rows: Sequence[str], names: Sequence[str]) -> None:
    taken = {c.lower() for c in rows} & {c.lower() for c in names}
    if taken:
        raise ValueError(f"columns are there already: {sorted(taken)}")


def add_fingerprints(texts: DataFrame, column: str = "text", name: str = "fingerprint") -> DataFrame:
    """All rows of ``texts`` in their order, with the fingerprint of ``column`` as the bytes of its hashes; nulls count as empty."""
    _new_columns(texts.columns, [name])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = pa.array([fingerprint(x.as_py() or "").tobytes() for x in batch[column]], pa.binary())
            yield pa.record_batch([*batch.columns, prints], names=[*batch.schema.names, name])

    return texts.mapInArrow(sign, StructType([*texts.schema.fields]).add(name, BinaryType()))


def compare_texts(rows: DataFrame, column: str, others: Sequence[str], keep: StructType,
                  prepare: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]] | None = None) -> DataFrame:
    """The ``keep`` columns of all rows, ``<column>_print`` of each text column, and ``<other>_likeness`` to ``column``.

    ``prepare`` may turn the batches of ``rows`` into those that hold the text
    columns, within the same pass.  Nulls count as empty.  A text that also
    stood in the row before is not read again.
    """
    prints = [f"{c}_print" for c in (column, *others)]
    alike = [f"{c}_likeness" for c in others]
    _new_columns(keep.names, [*prints, *alike])
    schema = StructType([*keep.fields, *[StructField(c, BinaryType()) for c in prints], *[StructField(c, DoubleType()) for c in alike]])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, np.ndarray] = {}
        for batch in prepare(batches) if prepare else batches:
            signed = []
            for texts in zip(*(batch[c] for c in (column, *others))):
                now = {}
                for text in (x.as_py() or "" for x in texts):
                    now[text] = seen[text] if text in seen else now[text] if text in now else fingerprint(text)
                    signed.append(now[text])
                seen = now
            width = len(prints)
            columns = [signed[k::width] for k in range(width)]
            yield pa.record_batch([*[batch[c] for c in keep.names], *[pa.array([x.tobytes() for x in c], pa.binary()) for c in columns],
                                   *[pa.array([likeness(a, b) for a, b in zip(columns[0], c)], pa.float64()) for c in columns[1:]]],
                                  names=schema.names)

    return rows.mapInArrow(compare, schema)
