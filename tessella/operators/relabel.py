"""Random relabelling: many deals of two labels over the same rows, for permutation tests.

Every deal is a random order of all row numbers, and the first of them get the
label. A row's place in that order is computed from its number alone, so no
deal is ever sorted or held anywhere as a whole, and each has the exact number of labels.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Rounds of swaps that make an order random.
ROUNDS = 48


def _coin(numbers: np.ndarray, key: int) -> np.ndarray:
    n = (numbers.astype(np.uint64) + np.uint64(key)) * np.uint64(0x9E3779B97F4A7C15)
    n = (n ^ (n >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (n ^ (n >> np.uint64(32))) & np.uint64(1) == 1


def dealt_places(positions: np.ndarray, total: int, keys: np.ndarray) -> np.ndarray:
    """Where each row number from 0 to ``total`` - 1 goes in one random order: rounds of swaps of pairs with equal sum, each by a coin."""
    at = positions
    for key in keys.tolist():
        other = (key % total - at) % total
        at = np.where(_coin(np.maximum(at, other), key), other, at)
    return at


def dealt_labels(rows: DataFrame, total: int, labelled: int, deals: int, seed: int) -> DataFrame:
    """Replace ``own`` by ``labels``: one bit for the row's own label, then one for each deal.

    Rows are numbered in ``_pos`` from 0 to ``total`` - 1; each deal labels ``labelled`` of them.
    """
    keys = np.random.RandomState(seed).randint(0, 2**62, (deals, ROUNDS), dtype=np.int64)
    shared = rows.sparkSession.sparkContext.broadcast(keys)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch["_pos"].to_numpy()
            bits = [batch["own"].to_numpy(zero_copy_only=False), *(dealt_places(at, total, k) < labelled for k in shared.value)]
            packed = np.packbits(np.stack(bits, axis=1), axis=1)
            yield pa.RecordBatch.from_arrays([batch["_pos"], batch["x"], batch["y"], pa.array([p.tobytes() for p in packed], pa.binary())], ["_pos", "x", "y", "labels"])

    return rows.select("_pos", "x", "y", "own").mapInArrow(deal, "_pos long, x double, y double, labels binary")


def labels_differ(a: pa.Array, b: pa.Array, deals: int) -> np.ndarray:
    """Pairs by deals: whether the two rows got different labels."""
    one, other = (np.frombuffer(b"".join(c.to_pylist()), np.uint8).reshape(len(c), -1) for c in (a, b))
    return np.unpackbits(one ^ other, axis=1)[:, :deals]
