"""Approximate nearest neighbours with one navigable small-world graph for each shard.

Vectors are dealt into shards of bounded size.  A shard's graph has several
levels, each holding a random part of the one below; all are flat arrays of
neighbour places.  Queries walk from the top level down, many at a time, and
the shards' results are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.llm.common import materialise

SHARD_ROWS = 8192
QUERY_ROWS = 512
# Links of a vector on each level, and the length of a search's list of best finds.
LINKS = 24
BEAM = 96
LEVEL_SHARE = 16


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(1)[:, None] - 2 * (a @ b.T) + (b * b).sum(1), 0)


def _level(vectors: np.ndarray, members: np.ndarray, links: int) -> np.ndarray:
    """Neighbour places (one row for each member, -1 where none) of one level.

    Half of the links go to the nearest members and half to others that are
    nearer to the member than to its links so far, which keeps far regions in
    reach; links also run back.
    """
    n = len(members)
    own = vectors[members]
    out = np.full((n, 2 * links), -1, np.int32)
    back: list[list[int]] = [[] for _ in range(n)]
    for a in range(0, n, 256):
        gap = _distances(own[a:a + 256], own)
        gap[np.arange(len(gap)), np.arange(a, a + len(gap))] = np.inf
        near = np.argpartition(gap, min(4 * links, n - 1) - 1, 1)[:, :min(4 * links, n - 1)] if n > 1 else np.zeros((1, 0), int)
        near = np.take_along_axis(near, np.argsort(np.take_along_axis(gap, near, 1), 1), 1)
        for i, found in enumerate(near):
            between = _distances(own[found], own[found])
            kept = list(range(min(links // 2, len(found))))
            for k in range(len(kept), len(found)):
                if len(kept) == links:
                    break
                if gap[i, found[k]] < between[k, kept].min():
                    kept.append(k)
            out[a + i, :len(kept)] = members[found[kept]]
            for x in found[kept].tolist():
                back[x].append(a + i)
    for i, more in enumerate(back):
        have = int((out[i] >= 0).sum())
        new = np.setdiff1d(members[more], out[i])[:2 * links - have] if more else []
        out[i, have:have + len(new)] = new
    return out


def build_graph(vectors: np.ndarray, links: int = LINKS) -> list[tuple[np.ndarray, np.ndarray]]:
    """(members, neighbours) of each level, the topmost first."""
    rank = np.random.default_rng(0).permutation(len(vectors))
    levels, size = [], len(vectors)
    while True:
        members = np.sort(rank[:size])
        levels.append((members.astype(np.int32), _level(vectors, members, links)))
        if size <= LEVEL_SHARE:
            return levels[::-1]
        size //= LEVEL_SHARE


def search(vectors: np.ndarray, levels: list[tuple[np.ndarray, np.ndarray]], queries: np.ndarray, beam: int = BEAM) -> np.ndarray:
    """Places of the best finds of each query, ``beam`` at most, -1 where there are fewer."""
    rows = np.arange(len(queries))[:, None]
    top = levels[0][0][:beam]
    found = np.broadcast_to(top, (len(queries), len(top)))
    for members, neighbours in levels:
        row_of = np.full(len(vectors) + 1, -1)
        row_of[members] = np.arange(len(members))
        seen = np.zeros((len(queries), len(vectors) + 1), bool)
        seen[:, -1] = True
        seen[rows, found] = True
        gap = np.where(found >= 0, ((vectors[found] - queries[:, None]) ** 2).sum(2), np.inf)
        done = found < 0
        while True:
            open_gap = np.where(done, np.inf, gap)
            step = np.argsort(open_gap, 1)[:, :4]
            active = np.isfinite(np.take_along_axis(open_gap, step, 1))
            if not active.any():
                break
            np.put_along_axis(done, step, True, 1)
            new = np.where(active[:, :, None], neighbours[row_of[np.take_along_axis(found, step, 1)]], -1).reshape(len(queries), -1)
            new = np.sort(new, 1)
            new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
            new[seen[rows, new]] = -1
            seen[rows, new] = True
            reach = np.where(new >= 0, ((vectors[new] - queries[:, None]) ** 2).sum(2), np.inf)
            gap, found, done = np.hstack([gap, reach]), np.hstack([found, new]), np.hstack([done, new < 0])
            best = np.argsort(gap, 1, kind="stable")[:, :beam]
            gap, found, done = (np.take_along_axis(x, best, 1) for x in (gap, found, done))
    return found


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` found for each row of ``queries``, by Euclidean distance.

    Returns query_id, rank, vec_id and score, the distance in double precision.
    A query's own row (same id) is no find; ties go to the smaller id.  Equal
    vectors are one place of a graph, so any number of copies neither hides
    other vectors nor slows a search.  Vectors that are null, empty, all zero
    or hold null or non-finite values take no part, nor do pairs of unequal
    length.  Every vector is indexed, and every query visits all shards.
    """
    spark = vectors.sparkSession

    def sound(df: DataFrame) -> DataFrame:
        x = F.col("vector")
        return (df.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
                .filter("id is not null").filter(F.exists(x, lambda v: v != 0))
                .filter(~F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))))

    def read(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return np.diff(column.offsets.to_numpy()), column.flatten().to_numpy(zero_copy_only=False)

    def index(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, column = table["id"].to_numpy(), table["vector"].combine_chunks()
        sizes, flat = read(column)
        ends, out = np.cumsum(sizes), []
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            data = flat[(ends[rows] - size)[:, None] + np.arange(size)] + 0.0
            own, place = np.unique(data, axis=0, return_inverse=True)
            place = place.reshape(-1)
            order = np.lexsort((ids[rows], place))
            levels = build_graph(own.astype(np.float32))
            out.append({"size": int(size), "vectors": own.tobytes(), "ids": ids[rows][order].tobytes(),
                        "starts": np.searchsorted(place[order], np.arange(len(own) + 1)).astype(np.int64).tobytes(),
                        "members": [m.tobytes() for m, _ in levels], "neighbours": [x.tobytes() for _, x in levels]})
        return pa.Table.from_pylist(out, schema=pa.schema([
            ("size", pa.int32()), ("vectors", pa.binary()), ("ids", pa.binary()), ("starts", pa.binary()),
            ("members", pa.list_(pa.binary())), ("neighbours", pa.list_(pa.binary()))]))

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                shard = {c: batch[c][row] for c in batch.schema.names}
                size = shard["size"].as_py()
                own = np.frombuffer(shard["vectors"].as_py(), np.float64).reshape(-1, size)
                ids, starts = (np.frombuffer(shard[c].as_py(), np.int64) for c in ("ids", "starts"))
                levels = [(np.frombuffer(m, np.int32), np.frombuffer(x, np.int32).reshape(-1, 2 * LINKS))
                          for m, x in zip(shard["members"].as_py(), shard["neighbours"].as_py())]
                asked = [(q["id"], q["vector"]) for q in shard["block"].as_py() if len(q["vector"]) == size]
                if not asked:
                    continue
                wanted = np.array([v for _, v in asked])
                found = search(own.astype(np.float32), levels, wanted.astype(np.float32))
                out = []
                for (query, _), target, places in zip(asked, wanted, found):
                    places = places[places >= 0]
                    gap = np.sqrt(((own[places] - target) ** 2).sum(1))
                    near = [(g, x) for g, p in zip(gap.tolist(), places.tolist())
                            for x in ids[starts[p]:min(starts[p + 1], starts[p] + k + 1)].tolist() if x != query]
                    out += [(query, x, g) for g, x in sorted(near)[:k]]
                yield pa.record_batch({"query_id": pa.array([x[0] for x in out], pa.int64()), "vec_id": pa.array([x[1] for x in out], pa.int64()),
                                       "score": pa.array([x[2] for x in out], pa.float64())})

    rows = sound(vectors)
    shards = rows.count() // SHARD_ROWS + 1
    schema = "size int, vectors binary, ids binary, starts binary, members array<binary>, neighbours array<binary>"
    graphs = materialise(rows.withColumn("shard", F.pmod(F.xxhash64("id", F.lit(7)), F.lit(shards))).groupBy("shard").applyInArrow(index, schema), "graphs")
    asked = sound(queries)
    blocks = asked.count() // QUERY_ROWS + 1
    block = asked.groupBy(F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("b")).agg(F.collect_list(F.struct("id", "vector")).alias("block")).drop("b")
    # Each block of queries meets each shard: the stated queries against all rows.
    pairs = graphs.repartition(min(shards, 10_000)).crossJoin(materialise(block, "queries"))
    found = pairs.mapInArrow(look, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.dropDuplicates(["query_id", "vec_id", "score"]).withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
