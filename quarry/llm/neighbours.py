"""Nearest neighbours by inner product through balanced posting lists.

A bounded sample is halved again and again, each time across its longest gap and
with equally many vectors on either side, until every part is a list with a
centre.  Every vector joins the list of its nearest centre; one near a boundary also joins
further lists, unless their centres lie behind one that it has joined.  Centres
are found by walking a graph that links each to its neighbours, which fits in
memory whatever the number of vectors (Chen and others, "SPANN: highly-efficient
billion-scale approximate nearest neighbor search", 2021).

A query reads all lists whose centres are at most ``reach`` times as far as the
nearest one.  So a query in a dense group reads few lists and one in the open
many.  ``reach`` is measured: for a bounded number of queries the true
neighbours are searched among all vectors, and it is set so that the share ``recall`` of
them is found.  Lists lie in blocks of bounded size, long ones in several, and
each block is searched by bounded parts of its queries with one matrix product.

Vectors of any length are placed on a sphere by one more dimension, so that the
nearest point has the largest inner product (Bachrach and others, "Speeding up
the Xbox recommender system", 2014).  Scores are computed from the original
vectors in double precision; ties go to the smaller id.  Rows that repeat an id
are queries and candidates of their own.  Null and zero vectors, those with null or
non-finite entries, and those of another length than most take no part.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from quarry.llm.scratch import stored
from quarry.llm.vectors import matrix, usable_vectors

LIST_SIZE, MOST_LISTS = 256, 8192
#: Sampled vectors for each list, and entries of the sample in all.
SAMPLED, SAMPLE_ENTRIES = 32, 1 << 24
LINKS, ENTRIES = 12, 16
#: A vector joins up to ``COPIES`` lists whose centres are at most ``BOUNDARY`` times as far as the nearest.
COPIES, BOUNDARY = 3, 1.1
#: Entries of the vectors in a block, queries that meet it in one task, and how many of them at a time.
BLOCK_ENTRIES, BLOCK_QUERIES, QUERIES_AT_ONCE = 1 << 21, 1024, 128
MEASURED_QUERIES = 256


class Lists(NamedTuple):
    centres: np.ndarray
    links: np.ndarray  # for each centre those it is linked to
    largest: float  # the largest length of a vector


def _on_sphere(rows: np.ndarray, largest: float) -> np.ndarray:
    scaled = rows / largest
    return np.column_stack([scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(1), 0))])


def _direction(rows: np.ndarray) -> np.ndarray:
    """Queries on the same sphere; only their direction matters."""
    return np.column_stack([rows / np.linalg.norm(rows, axis=1, keepdims=True), np.zeros(len(rows))])


def balanced_centres(points: np.ndarray, number: int, seed: int = 0) -> np.ndarray:
    """Centres of ``number`` parts of the points with equally many in each, neighbours next to each other."""
    draw, parts, centres = np.random.default_rng(seed), [(points, number)], []
    while parts:
        own, number = parts.pop()
        if number == 1:
            centre = own.mean(0)
            centres.append(centre / max(np.linalg.norm(centre), 1e-12))
            continue
        ends = own[draw.choice(len(own), 2, replace=False)]
        for _ in range(5):
            nearer = own @ (ends[0] - ends[1]) > (ends[0] @ ends[0] - ends[1] @ ends[1]) / 2
            if nearer.all() or not nearer.any():
                break
            ends = np.array([own[nearer].mean(0), own[~nearer].mean(0)])
        first = number // 2
        order = np.argsort(own @ (ends[1] - ends[0]), kind="stable")
        cut = len(own) * first // number
        parts += [(own[order[cut:]], number - first), (own[order[:cut]], first)]
    centres = np.array(centres)
    return centres[np.sort(np.unique(centres, axis=0, return_index=True)[1])]


def _linked(centres: np.ndarray) -> np.ndarray:
    n = len(centres)
    near = [np.argsort(-(centres[i : i + 512] @ centres.T), axis=1)[:, : LINKS + 1] for i in range(0, n, 512)]
    at = np.arange(n)[:, None]
    return np.column_stack([np.vstack(near), (at + 1) % n, (at - 1) % n])  # the ring keeps the graph in one piece


def walk(lists: Lists, points: np.ndarray, reach: float) -> np.ndarray:
    """Distances from each point to the centres seen on the way to all within ``reach`` times the nearest; others are infinite."""
    distance = np.full((len(points), len(lists.centres)), np.inf)
    waiting = np.zeros(distance.shape, dtype=bool)

    def see(row: np.ndarray, centre: np.ndarray) -> None:
        cosine = np.einsum("ij,ij->i", points[row], lists.centres[centre])
        distance[row, centre] = np.sqrt(np.maximum(2 - 2 * cosine, 1e-12))
        waiting[row, centre] = True

    entries = np.unique(np.linspace(0, len(lists.centres) - 1, ENTRIES).astype(int))
    see(np.repeat(np.arange(len(points)), len(entries)), np.tile(entries, len(points)))
    while True:
        row, centre = np.nonzero(waiting & (distance <= distance.min(1, keepdims=True) * reach))
        if not len(row):
            return distance
        waiting[row, centre] = False
        ahead = np.zeros(distance.shape, dtype=bool)
        ahead[row[:, None], lists.links[centre]] = True
        row, centre = np.nonzero(ahead & np.isinf(distance))
        for i in range(0, len(row), 1 << 15):
            see(row[i : i + (1 << 15)], centre[i : i + (1 << 15)])


def _joined(lists: Lists, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(point, list)`` for every list that a point joins."""
    distance = walk(lists, points, BOUNDARY)
    order = np.argsort(distance, axis=1)[:, : 2 * COPIES]
    near = np.take_along_axis(distance, order, 1)
    taken = np.zeros(order.shape, dtype=bool)
    taken[:, 0] = True
    for k in range(1, order.shape[1]):
        free = (near[:, k] <= near[:, 0] * BOUNDARY) & (taken.sum(1) < COPIES)
        for j in range(k):
            apart = 2 - 2 * np.einsum("ij,ij->i", lists.centres[order[:, j]], lists.centres[order[:, k]])
            free &= ~taken[:, j] | (apart > near[:, k] ** 2)
        taken[:, k] = free
    point, k = np.nonzero(taken)
    return point, order[point, k]


def _pieces(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for begin in range(0, batch.num_rows, rows):
            yield batch.slice(begin, rows)


def fit_lists(rows: DataFrame, number: int) -> Lists:
    """Centres and their graph, from a bounded sample of ``rows (row, id, vector)``."""
    longest = rows.agg(F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)), F.max(F.size("vector")))
    square, size = longest.first()
    wanted = max(1, min(number // LIST_SIZE, MOST_LISTS, SAMPLE_ENTRIES // size // 8))
    sampled = min(wanted * SAMPLED, SAMPLE_ENTRIES // size)
    share = F.pmod(F.xxhash64("row"), F.lit(1 << 40)) < int((1 << 40) * min(1.0, 1.2 * sampled / number))
    sample = matrix(rows.where(share).select("vector").limit(sampled).toArrow()["vector"].combine_chunks())
    largest = float(np.sqrt(square))
    if not len(sample):
        return Lists(np.eye(1, size + 1), np.zeros((1, 1), dtype=int), largest)
    centres = balanced_centres(_on_sphere(sample, largest), min(wanted, len(sample)))
    return Lists(centres, _linked(centres), largest)


def _best(postings: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """The ``k`` best candidates of each query among the vectors of its lists in one block."""
    names = ["query", "query_id", "row", "id", "score"]
    out = [pa.table({n: pa.array([], pa.float64() if n == "score" else pa.int64()) for n in names})]
    if not postings.num_rows:
        return out[0]
    row, first, column = np.unique(postings["row"].to_numpy(), return_index=True, return_inverse=True)
    vectors, ids = matrix(postings["vector"].combine_chunks())[first], postings["id"].to_numpy()[first]
    longest = np.linalg.norm(vectors, axis=1).max()
    order = np.argsort(postings["list"].to_numpy(), kind="stable")
    held, begin = np.unique(postings["list"].to_numpy()[order], return_index=True)
    members = dict(zip(held.tolist(), np.split(column[order], begin[1:]), strict=True))
    for at in range(0, queries.num_rows, QUERIES_AT_ONCE):
        some = queries.slice(at, QUERIES_AT_ONCE)
        own, own_ids, asked = some["row"].to_numpy(), some["id"].to_numpy(), matrix(some["vector"].combine_chunks())
        read = some["lists"].combine_chunks()
        reader, wanted = np.repeat(np.arange(len(own)), read.value_lengths().to_numpy()), read.flatten().to_numpy()
        scores = np.full((len(own), len(row)), -np.inf)
        for one in np.unique(wanted):
            if one in members:
                who, what = reader[wanted == one], members[one]
                scores[np.ix_(who, what)] = asked[who] @ vectors[what].T
        scores[own[:, None] == row] = -np.inf
        # Products of equal vectors may differ in their last digits here, so all that come close are computed once more.
        least = np.partition(scores, -k, axis=1)[:, -k] if len(row) > k else np.full(len(own), -np.inf)
        slack = 1e-12 * np.linalg.norm(asked, axis=1) * longest
        query, found = np.nonzero((scores >= (least - slack)[:, None]) & (scores > -np.inf))
        parts = [slice(i, i + (1 << 15)) for i in range(0, len(query), 1 << 15)]
        exact = np.concatenate([np.zeros(0), *[(asked[query[p]] * vectors[found[p]]).sum(1) for p in parts]])
        order = np.lexsort((row[found], ids[found], -exact, query))
        query, found, exact = query[order], found[order], exact[order]
        kept = np.arange(len(query)) - np.searchsorted(query, query) < k
        query, found = query[kept], found[kept]
        out.append(pa.table([own[query], own_ids[query], row[found], ids[found], exact[kept]], names=names))
    return pa.concat_tables(out)


def _search(postings: DataFrame, queries: DataFrame, blocks: DataFrame, k: int) -> DataFrame:
    """``(query, query_id, row, id, score)``: the ``k`` best of each query in the lists it reads.

    ``queries`` has a row for each block that a query reads.  A block's queries are dealt to
    parts too; each part of the vectors meets each part of the queries.
    """
    asked = queries.groupBy("block").agg(F.ceil(F.count(F.lit(1)) / BLOCK_QUERIES).cast("int").alias("query_parts"))
    plan = F.broadcast(stored(blocks.join(asked, "block")))  # one small row for each block
    held = postings.join(plan, "block").withColumn("part", F.pmod(F.xxhash64("row"), F.col("parts")).cast("int"))
    held = held.withColumn("query_part", F.explode(F.sequence(F.lit(0), F.col("query_parts") - 1)))
    asking = queries.join(plan, "block").withColumn("query_part", F.pmod(F.xxhash64("row"), F.col("query_parts")).cast("int"))
    asking = asking.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    place = ["block", "part", "query_part"]
    found = (
        held.select(*place, "list", "row", "id", "vector").groupBy(*place)
        .cogroup(asking.select(*place, "row", "id", "vector", "lists").groupBy(*place))
        .applyInArrow(lambda a, b: _best(a, b, k), "query long, query_id long, row long, id long, score double")
    )
    best = W.partitionBy("query").orderBy(F.desc("score"), "id", "row")
    single = found.repartition("query").dropDuplicates(["query", "row"])
    return single.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    k: int = 20,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    recall: float = 0.96,
) -> DataFrame:
    """``(query_id, rank, id, score)``: for each row where ``is_query`` holds the ``k`` nearest other rows, all if there are fewer."""
    usable = usable_vectors(vectors, vector_column).where(F.exists(vector_column, lambda x: x != 0))
    rows = stored(
        usable.select(
            F.monotonically_increasing_id().alias("row"), F.col(id_column).cast("long").alias("id"),
            F.col(vector_column).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("is_query"),
        )
    )
    number = rows.count()
    output = ["query_id", "rank", F.col("id").alias(id_column), "score"]
    if not number:
        return rows.select(F.col("id").alias("query_id"), F.lit(1).alias("rank"), "id", F.lit(0.0).alias("score")).select(*output)
    context, vector_type = rows.sparkSession.sparkContext, rows.schema["vector"].dataType.simpleString()
    lists = fit_lists(rows, number)
    shared = context.broadcast(tuple(lists))  # at most MOST_LISTS centres

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = Lists(*shared.value)
        for batch in _pieces(batches):
            point, which = _joined(fitted, _on_sphere(matrix(batch.column("vector")), fitted.largest))
            at = pa.array(point)
            columns = [batch.column(name).take(at) for name in ("row", "id", "vector")]
            yield pa.RecordBatch.from_arrays([pa.array(which.astype(np.int32)), *columns], ["list", "row", "id", "vector"])

    in_lists = stored(
        rows.select("row", "id", "vector").mapInArrow(joined, f"list int, row long, id long, vector {vector_type}")
    )
    sizes = np.zeros(len(lists.centres), dtype=np.int64)
    for r in in_lists.groupBy("list").count().collect():  # one row for each list
        sizes[r["list"]] = r["count"]
    # Neighbouring lists share a block until it is full.
    most = max(LIST_SIZE, BLOCK_ENTRIES // (lists.centres.shape[1] - 1))
    block_of, filled, block = np.zeros(len(sizes), dtype=np.int32), 0, 0
    for i, size in enumerate(sizes):
        if filled and filled + size > most:
            block, filled = block + 1, 0
        block_of[i], filled = block, filled + size
    parts = np.maximum(np.ceil(np.bincount(block_of, sizes) / most), 1).astype(int).tolist()
    blocks = stored(rows.sparkSession.createDataFrame(list(enumerate(parts)), "block int, parts int"))
    postings = in_lists.withColumn("block", F.get(F.lit(block_of.tolist()), F.col("list")))

    def dealt(batches: Iterator[pa.RecordBatch], reach: float | None) -> Iterator[pa.RecordBatch]:
        """A row for each query and block that it reads, with the lists; all of them if ``reach`` is None."""
        fitted = Lists(*shared.value)
        for batch in _pieces(batches):
            points = _direction(matrix(batch.column("vector")))
            if reach is None:
                read = np.ones((len(points), len(sizes)), dtype=bool)
            else:
                distance = walk(fitted, points, reach)
                read = distance <= distance.min(1, keepdims=True) * reach
                # Lists so short that fewer than k others might be found: go on to the next nearest, by all centres.
                for i in np.flatnonzero(read @ sizes < COPIES * (k + 1)):
                    order = np.argsort(-(fitted.centres @ points[i]), kind="stable")
                    read[i, order[: np.searchsorted(np.cumsum(sizes[order]), COPIES * (k + 1)) + 1]] = True
            query, which = np.nonzero(read & (sizes > 0))
            begin = np.flatnonzero(np.append(True, (np.diff(query) != 0) | (np.diff(block_of[which]) != 0)))[: len(query)]
            at = pa.array(query[begin])
            columns = [batch.column(name).take(at) for name in ("row", "id", "vector")]
            ends = pa.array(np.append(begin, len(query)).astype(np.int32))
            held = pa.ListArray.from_arrays(ends, pa.array(which.astype(np.int32)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(block_of[which[begin]]), *columns, held], ["block", "row", "id", "vector", "lists"]
            )

    def read_by(queries: DataFrame, reach: float | None) -> DataFrame:
        schema = f"block int, row long, id long, vector {vector_type}, lists array<int>"
        return stored(queries.select("row", "id", "vector").mapInArrow(lambda batches: dealt(batches, reach), schema))

    queries = rows.where("is_query")
    measured = stored(queries.orderBy(F.xxhash64("row")).limit(MEASURED_QUERIES))
    truth = stored(_search(postings, read_by(measured, None), blocks, k))
    places = in_lists.select("row", "list").join(F.broadcast(truth.select("query", "row")), "row").toPandas()
    reach = 1.0
    if len(places):
        asked = measured.toArrow()
        points = _direction(matrix(asked["vector"].combine_chunks()))
        at = {row: i for i, row in enumerate(asked["row"].to_pylist())}
        distance = np.sqrt(np.maximum(2 - 2 * points @ lists.centres.T, 1e-12))
        ratio = (distance / distance.min(1, keepdims=True))[places["query"].map(at), places["list"]]
        reach = float(places.assign(ratio=ratio).groupby(["query", "row"])["ratio"].min().quantile(recall, "higher")) * (1 + 1e-9)
    return _search(postings, read_by(queries, reach), blocks, k).select(*output)
