"""Exact top-k search by integer inner product, using dual cover trees.

Spark runs the top levels of the traversal, and a task runs the rest for each block pair (tile):

1. Sort queries and data together by direction and split them into blocks of similar vectors.
2. Search each query's own block to get its `floor`, a lower bound on its k-th best score.
3. Cover each block with a few bounding balls. Keep a block pair only if, for some pair of balls,
   the score upper bound reaches the lowest `floor` in the query ball.
4. Search the remaining pairs with `cover_tree`, which discards scores below a query's `floor`.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    forall,
    greatest,
    lit,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
    zip_with,
)

from barhouse.llm.cover_tree import (
    NO_SCORE,
    ROUNDING_TOLERANCE,
    DualTreeSearch,
    build_greedy_net,
)
from barhouse.llm.tables import stage_table
from barhouse.operators.ranks import with_ranks

# Below this squared norm, the inner product of any two vectors fits in a long.
MAX_SQUARED_LENGTH = 9e18
# Tuning parameters that affect performance only, never results.
DIRECTION_BITS, BALLS_PER_BLOCK = 48, 32

_BALL_SCHEMA = "block long, ball long, centre array<double>, norm double, radius double, floor long"


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component `x` to `floor(scale * x)`.

    Returns null if any component is null, non-finite or too large.
    """
    scaled = transform(vector, lambda x: x.cast("double") * scale)
    is_valid = forall(scaled, lambda x: coalesce(F.abs(x) < 2.0**62, lit(False)))
    return when(is_valid, transform(scaled, lambda x: floor(x)))


def top_inner_products(
    queries: DataFrame, data: DataFrame, k: int, block_rows: int = 8192
) -> DataFrame:
    """Return the top `k` rows of `data` for each query. Both inputs need `vec_id` and `vector`.

    The result has `query_id`, a 1-based `rank`, `vec_id` and `score`. Queries never match their own
    id, ties go to the smaller id, and a query with fewer than `k` candidates returns all of them.
    A task holds at most `block_rows` rows from each side, even if many vectors are identical.

    Shorter vectors are zero-padded. Rows are dropped if their id, vector or any component is null,
    or if their scores could overflow. Rows are deduplicated by id, keeping the greatest vector.
    Other columns are ignored, and the result is empty if either input is empty.
    """
    if min(k, block_rows) < 1:
        raise ValueError("k and the block size must be positive")
    matches = _search_tiles(
        build_candidate_tiles(queries, data, k, block_rows), ["query_block", "block"], k
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked = matches.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.where(col("rank") <= k)


def build_candidate_tiles(
    queries: DataFrame, data: DataFrame, k: int, block_rows: int
) -> DataFrame:
    """Replicate query and data rows for each candidate (`query_block`, `block`) pair."""
    query_df = _deduplicate_valid_vectors(queries).withColumn("is_query", lit(True))
    combined = query_df.union(
        _deduplicate_valid_vectors(data).withColumn("is_query", lit(False))
    )
    direction = arrow_udf(_hash_directions, "long")("vector")
    combined = combined.withColumns(
        {"direction": direction, "draw": xxhash64("vec_id")}
    )
    combined = _assign_blocks(stage_table(combined, "vectors"), block_rows).withColumn(
        "floor", lit(NO_SCORE)
    )

    lower_bound = when(count("*") == k, F.min("score")).alias("floor")
    lower_bounds = (
        _search_tiles(combined, ["block"], k)
        .groupBy(col("query_id").alias("vec_id"))
        .agg(lower_bound)
    )
    query_df = (
        combined.where("is_query")
        .drop("floor", "block")
        .join(lower_bounds, "vec_id", "left")
    )
    query_df = query_df.withColumn("floor", coalesce("floor", lit(NO_SCORE)))
    query_df = _assign_blocks(stage_table(query_df, "floors"), block_rows)
    data_df = combined.where("not is_query")

    pairs = stage_table(
        _live_pairs(_build_bounding_balls(query_df), _build_bounding_balls(data_df), k),
        "block-pairs",
    )
    query_df = query_df.withColumnRenamed("block", "query_block").join(
        pairs, "query_block"
    )
    return query_df.unionByName(data_df.join(pairs, "block"))


def _hash_directions(vectors: pa.Array) -> pa.Array:
    """Compute a locality-sensitive hash of each vector, one bit per fixed random hyperplane."""
    points = _to_padded_matrix(vectors)
    planes = np.random.default_rng(0).standard_normal((points.shape[1], DIRECTION_BITS))
    return pa.array((points @ planes > 0) @ (1 << np.arange(DIRECTION_BITS)))


def _assign_blocks(df: DataFrame, block_rows: int) -> DataFrame:
    """Assign each row a `block`. Rows with the same direction hash can span multiple blocks."""
    ranked = with_ranks(
        df.withColumn("whole", lit(0)), ["whole"], ["direction", "draw"]
    )
    block = expr(f"(rank - 1) div {block_rows}").alias("block")
    return stage_table(ranked.select(*df.columns, block), "vector-blocks")


def _build_bounding_balls(df: DataFrame) -> DataFrame:
    """Build the bounding balls of each block, with the minimum `floor` of the rows in each ball."""

    def cover_block(block: pa.Table) -> pa.Table:
        points = _to_padded_matrix(block["vector"]).astype(np.float64)
        lower_bounds = block["floor"].to_numpy()
        centre_indices, nearest = build_greedy_net(
            points - points[0], 0, BALLS_PER_BLOCK - 1
        )
        centres = points[[0, *centre_indices]]
        distances = np.linalg.norm(points - centres[nearest], axis=1)
        balls = [
            {
                "block": block["block"][0].as_py(),
                "ball": ball,
                "centre": centres[ball],
                "norm": np.linalg.norm(centres[ball]),
                "radius": distances[nearest == ball].max(),
                "floor": lower_bounds[nearest == ball].min(),
            }
            for ball in np.unique(nearest)
        ]
        return pa.Table.from_pylist(balls)

    return stage_table(
        df.groupBy("block").applyInArrow(cover_block, _BALL_SCHEMA), "balls"
    )


def _live_pairs(query_balls: DataFrame, data_balls: DataFrame, k: int) -> DataFrame:
    """Return the (`query_block`, `block`) pairs that could contain a top-k match.

    Data ball centres are data rows, so the top `k + 1` (one may be the query itself) tighten the
    lower bound for queries with no good matches in their own block.
    """
    bounds = _compute_score_bounds(query_balls, data_balls)
    ball_keys = ["query_block", "query_ball"]
    rank = row_number().over(Window.partitionBy(*ball_keys).orderBy(desc("least")))
    lower_bounds = bounds.select(
        *ball_keys, col("least").alias("assured"), rank.alias("place")
    )
    bounds = bounds.join(lower_bounds.where(col("place") == k + 1), ball_keys, "left")
    candidates = bounds.where(col("most") >= greatest("query_floor", "assured"))
    return candidates.select("query_block", "block").distinct()


def _compute_score_bounds(query_balls: DataFrame, data_balls: DataFrame) -> DataFrame:
    """Compute score bounds for each pair of a query ball and a data ball.

    `most` is an upper bound over the whole data ball; `least` is a lower bound for its centre.
    """
    last_block = data_balls.agg(F.max("block")).first()[0] or 0
    query_df = query_balls.toDF(*(f"query_{name}" for name in query_balls.columns))
    block_ids = explode(sequence(lit(0).cast("long"), lit(last_block)))
    terms = zip_with("query_centre", "centre", lambda x, y: coalesce(x * y, lit(0.0)))
    max_product = (col("query_norm") + col("query_radius")) * (
        col("norm") + col("radius")
    )
    bounds = {
        "most": col("product")
        + (1 + ROUNDING_TOLERANCE) * max_product
        - col("query_norm") * col("norm"),
        "least": col("product")
        - ROUNDING_TOLERANCE * max_product
        - col("query_radius") * col("norm"),
    }
    return (
        _spread(query_df, ["query_block", "query_ball"])
        .withColumn("block", block_ids)
        .join(data_balls, "block")
        .withColumn("product", aggregate(terms, lit(0.0), lambda acc, x: acc + x))
        .withColumns(bounds)
    )


def _spread(df: DataFrame, keys: list[str]) -> DataFrame:
    """Repartition with a fixed count so AQE does not coalesce small but compute-heavy blocks."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def _search_tiles(tiles: DataFrame, keys: list[str], k: int) -> DataFrame:
    """Return each query's top `k` matches per tile, excluding scores below its `floor`."""

    def search_tile(tile: pa.Table) -> pa.Table:
        ids = tile["vec_id"].to_numpy()
        is_query = tile["is_query"].to_numpy()
        matches = [ids[:0]] * 3
        if is_query.any() and not is_query.all():
            vectors = _to_padded_matrix(tile["vector"])
            lower_bounds = tile["floor"].to_numpy()[is_query]
            inputs = (
                ids[is_query],
                vectors[is_query],
                ids[~is_query],
                vectors[~is_query],
            )
            matches = DualTreeSearch(*inputs, k, lower_bounds).run()
        return pa.table(list(matches), ["query_id", "vec_id", "score"])

    by_tile = _spread(tiles.drop("direction", "draw"), keys).groupBy(*keys)
    return by_tile.applyInArrow(search_tile, "query_id long, vec_id long, score long")


def _deduplicate_valid_vectors(df: DataFrame) -> DataFrame:
    df = df.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    valid_df = df.where(col("vec_id").isNotNull() & (squared_norm < MAX_SQUARED_LENGTH))
    return valid_df.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def _to_padded_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()), np.int64)
    matrix[np.arange(lengths.max()) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix
