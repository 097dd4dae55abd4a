"""Exact top-N search for each user's unseen titles under a factor model, without a full user-title cross join.

1. Broadcast a fixed-size shortlist of the titles with the highest ``potential`` (bias plus half the squared factor
   norm). Scoring it gives each user a provisional list, whose last entry is the cutoff any other title must beat.
2. Bin the remaining titles into grid cells by bias and factor norm, and score each user only against the cells whose
   upper bound reaches the cutoff. These are the few sparse outlying cells, so the dense centre is mostly pruned.
   Small cells are bin-packed into groups (the ``shelf`` column), so a user is shuffled once for the whole group.
   Groups with many titles or many requests are split by salting.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.operators.factors.in_task import (
    REQUEST_COLUMNS,
    PICKS_FIELD,
    SCORED_SCHEMA,
    ScoringConfig,
    select_top_titles,
    select_top_titles_in_cells,
)
from tastemill.operators.lists import ListRequests
from tastemill.operators.skew import explode_salts, assign_salt, lookup
from tastemill.runtime import materialize, get_parallelism, small_frame, store

SHORTLIST_SIZE_BY_POTENTIAL = 3072
# Ties go to the lower id, so including the lowest ids finalizes the lists of users with many titles at the top rating.
SHORTLIST_SIZE_BY_ID = 1024

# Biases and norms are each binned into this many bands around their mean, half a standard deviation wide.
N_BANDS = 16
TITLES_PER_CHUNK = 32_768
REQUESTS_PER_SALT = 50_000


def recommend_top_unseen(
    requests: ListRequests, titles: DataFrame, seen: DataFrame, scoring: ScoringConfig
) -> DataFrame:
    """Return ``(list_id, user_id, place, anime_id, score)``, ranked by descending score, then id.

    Both ``requests`` and ``titles`` must have ``bias`` and ``factors``. A request's threshold applies before rounding.
    """
    spark = titles.sparkSession
    seen = seen.select("user_id", "anime_id")
    # For any user u, bias + u . factors is at most the title's potential plus half of u . u.
    squared_norm = " + ".join(
        f"factors[{i}] * factors[{i}]" for i in range(scoring.n_factors)
    )
    with_bounds = titles.selectExpr(
        "anime_id",
        "bias",
        "factors",
        f"sqrt({squared_norm}) AS norm",
        f"bias + ({squared_norm}) / 2 AS potential",
    )
    titles, metrics = store(
        with_bounds,
        **{
            axis: F.expr(f"array(avg({axis}), stddev_pop({axis}))")
            for axis in ("bias", "norm")
        },
    )

    all_shortlisted = (
        metrics["n_rows"] <= SHORTLIST_SIZE_BY_POTENTIAL + SHORTLIST_SIZE_BY_ID
    )
    shortlist = (
        (titles if all_shortlisted else _build_shortlist(titles))
        .toArrow()
        .sort_by("anime_id")
    )
    shortlist_ids = F.broadcast(spark.createDataFrame(shortlist.select(["anime_id"])))
    if all_shortlisted:
        return _explode_ranked_picks(
            _score_shortlist(
                requests, shortlist, None, seen.join(shortlist_ids, "anime_id"), scoring
            )
        )

    cell = F.expr(
        f"int({_band_sql('bias', *metrics['bias'])} * {N_BANDS} + {_band_sql('norm', *metrics['norm'])})"
    )
    remaining_titles = titles.join(shortlist_ids, "anime_id", "left_anti").withColumn(
        "cell", cell
    )
    cells = _compute_cell_bounds(remaining_titles).toArrow()
    provisional, metrics = store(
        _score_shortlist(
            requests, shortlist, cells, seen.join(shortlist_ids, "anime_id"), scoring
        ),
        n_visitors=F.expr("count_if(size(cells) > 0)"),
    )
    completed = _explode_ranked_picks(provisional.filter("size(cells) = 0"))
    if not metrics["n_visitors"]:
        return completed
    pending = provisional.filter("size(cells) > 0")
    sizes = dict(zip(cells["cell"].to_pylist(), cells["size"].to_pylist(), strict=True))
    matches = _search_cells(
        pending, metrics["n_visitors"], remaining_titles, sizes, seen, scoring
    )
    candidates = matches.union(pending.select(*matches.columns)).selectExpr(
        "list_id", "user_id", "n", "inline(picks)"
    )
    return completed.union(
        requests.cut(candidates, [F.desc("score"), "anime_id"]).select(
            *completed.columns
        )
    )


def _build_shortlist(titles: DataFrame) -> DataFrame:
    top_by_potential = titles.orderBy(F.desc("potential"), "anime_id").limit(
        SHORTLIST_SIZE_BY_POTENTIAL
    )
    return top_by_potential.union(
        titles.orderBy("anime_id").limit(SHORTLIST_SIZE_BY_ID)
    ).distinct()


def _score_shortlist(
    requests: ListRequests,
    shortlist: pa.Table,
    cells: pa.Table | None,
    seen_in_shortlist: DataFrame,
    scoring: ScoringConfig,
) -> DataFrame:
    """Score every request against the broadcast shortlist (step 1).

    A user's seen titles are bounded by the shortlist size here, so they can safely be collected into one row.
    """
    spark = requests.rows.sparkSession
    broadcast_tables = spark.sparkContext.broadcast((shortlist, cells))

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from select_top_titles(
                pa.table(batch), *broadcast_tables.value, scoring
            ).to_batches()

    seen = seen_in_shortlist.groupBy("user_id").agg(
        F.expr("collect_set(anime_id) AS seen")
    )
    users = lookup(requests.rows.select(*REQUEST_COLUMNS), seen, "user_id", "left")
    # Scoring costs far more than the row size suggests, so fix the partition count to stop AQE coalescing by size.
    n_tasks = max(
        get_parallelism(spark), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return users.repartition(n_tasks, "list_id").mapInArrow(
        score_batches, SCORED_SCHEMA
    )


def _explode_ranked_picks(scored: DataFrame) -> DataFrame:
    picks = scored.selectExpr("list_id", "user_id", "posexplode(picks) AS (at, pick)")
    return picks.selectExpr("list_id", "user_id", "at + 1 AS place", "pick.*")


def _band_sql(column: str, mean: float, stddev: float) -> str:
    half_deviations = f"floor(2 * ({column} - {mean!r}D) / {stddev or 1.0!r}D)"
    return f"greatest(0, least({N_BANDS - 1}, {half_deviations} + {N_BANDS // 2}))"


def _compute_cell_bounds(titles: DataFrame) -> DataFrame:
    """Return each cell's ``size``, minimum id, and maximum bias, norm and potential."""
    max_exprs = (f"max({name}) AS {name}" for name in ("bias", "norm", "potential"))
    return titles.groupBy("cell").agg(
        *map(F.expr, ("count(*) AS size", "min(anime_id) AS anime_id", *max_exprs))
    )


def _bin_pack_cells(
    request_counts: Mapping[int, int], sizes: Mapping[int, int]
) -> list[list[int]]:
    """Pack the cells, most requested first, into groups that fit in one chunk. An oversized cell gets its own group."""
    groups, remaining_capacity = [], 0
    for cell in sorted(request_counts, key=lambda cell: (-request_counts[cell], cell)):
        if sizes[cell] > remaining_capacity:
            groups.append([])
            remaining_capacity = TITLES_PER_CHUNK
        groups[-1].append(cell)
        remaining_capacity -= sizes[cell]
    return groups


def _search_cells(
    requests: DataFrame,
    n_requests: int,
    titles: DataFrame,
    sizes: Mapping[int, int],
    seen: DataFrame,
    scoring: ScoringConfig,
) -> DataFrame:
    """Score each request against the titles in its candidate cells (step 2).

    Each cogroup pairs one chunk (``piece``) of a cell group's titles with one salt (``lane``) of its requests, so both
    sides are bounded in size.
    """
    # Safe to collect: one row per cell, and there are at most N_BANDS squared cells.
    counts = dict(
        requests.select(F.explode("cells").alias("cell"))
        .groupBy("cell")
        .count()
        .collect()
    )
    group_by_cell, splits = [-1] * N_BANDS**2, []
    for group, cells in enumerate(_bin_pack_cells(counts, sizes)):
        for cell in cells:
            group_by_cell[cell] = group
        n_titles = sum(map(sizes.get, cells))
        n_group_requests = min(n_requests, sum(map(counts.get, cells)))
        splits.append(
            (
                group,
                -(-n_titles // TITLES_PER_CHUNK),
                -(-n_group_requests // REQUESTS_PER_SALT),
            )
        )
    salt_counts = F.broadcast(
        small_frame(titles.sparkSession, splits, "shelf int, pieces int, lanes int")
    )
    group_sql = f"array({', '.join(map(str, group_by_cell))})[cell]"

    join_keys = ["user_id", "shelf", "piece"]
    cogroup_keys = ["shelf", "piece", "lane"]
    grouped_titles = titles.withColumn("shelf", F.expr(group_sql)).join(
        salt_counts, "shelf"
    )
    chunks = materialize(
        grouped_titles.withColumn("piece", assign_salt(F.col("pieces"), "anime_id"))
    )
    seen_by_chunk = (
        lookup(seen, chunks, "anime_id")
        .groupBy(*join_keys)
        .agg(F.expr("collect_set(anime_id) AS seen"))
    )
    routed = requests.withColumn(
        "shelf",
        F.expr(f"explode(array_distinct(transform(cells, cell -> {group_sql})))"),
    )
    routed = routed.join(salt_counts, "shelf").select(
        *REQUEST_COLUMNS,
        "shelf",
        F.expr(f"filter(cells, cell -> {group_sql} = shelf) AS cells"),
        explode_salts(F.col("pieces")).alias("piece"),
        assign_salt(F.col("lanes"), "list_id").alias("lane"),
    )
    request_salts = explode_salts(F.col("lanes")).alias("lane")
    replicated = chunks.select(
        "anime_id", "bias", "factors", "cell", "shelf", "piece", request_salts
    )
    routed = lookup(routed, seen_by_chunk, join_keys, "left")
    cogrouped = routed.groupBy(*cogroup_keys).cogroup(
        replicated.toDF(*replicated.columns).groupBy(*cogroup_keys)
    )
    schema = f"list_id bigint, user_id bigint, n int, {PICKS_FIELD}"
    return materialize(
        cogrouped.applyInArrow(
            lambda batch, chunk: select_top_titles_in_cells(batch, chunk, scoring),
            schema,
        )
    )
