"""Scouting lists: replacements for each club's star, the best buys, and groups of players who play alike."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoutlake.functions.money import parse_money
from scoutlake.operators.frontier import frontier
from scoutlake.operators.grouping import top_per_group, with_position
from scoutlake.plans.ingest import Lake
from scoutlake.plans.scoring import kept_players
from scoutlake.schema import RATINGS, SCORED_RATINGS
from scoutlake.sources.tables import job_dir, materialize, read_input

# Replacements for stars ----------------------------------------------------------------

#: Stars that are compared with a block of entries at once.
STARS = 1024


def priced_entries(raw: DataFrame, ratings: Sequence[str] = SCORED_RATINGS) -> DataFrame:
    """Distinct (player, country, club, value, ratings) of rows with a clean name, a value and all ratings."""
    rows = kept_players(raw).select("player", "country", "club", parse_money(F.col("value")).alias("value"), *ratings)
    return rows.where(" AND ".join(f"{c} IS NOT NULL" for c in ("value", *ratings))).distinct()


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each batch of entries as one row of packed numbers."""
    for batch in batches:
        if batch.num_rows:
            row, own, value = (batch.column(c).to_numpy() for c in ("row", "own", "value"))
            skills = batch.column("skills").flatten().to_numpy().astype(float)
            yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in (row, own, value, skills)], names=["row", "own", "value", "skills"])


def nearest_cheaper(stars: np.ndarray, prices: np.ndarray, skills: np.ndarray, values: np.ndarray, own: np.ndarray,
                    best: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs (star, entry) with their squared distance: for each star the nearest cheaper entries of other clubs.

    Entries come in order of value; of equally near ones the first count. ``own`` is each entry's star, if that is
    among ``stars``, else -1. ``best`` holds the smallest distances found for each star so far, in order, and is
    brought up to date; entries farther away than all of these are left out.
    """
    count, n = best.shape[1], len(skills)
    widest = max(np.abs(stars).max(), np.abs(skills).max())
    kind = np.float32 if 4 * stars.shape[1] * widest ** 2 < 2 ** 24 else np.float64  # whole numbers stay exact
    square = lambda x: (x ** 2).sum(axis=1, keepdims=True)
    left = np.hstack((-2 * stars, square(stars), np.ones((len(stars), 1)))).astype(kind)
    right = np.hstack((skills, np.ones((n, 1)), square(skills))).astype(kind)
    apart = left @ right.T
    cheaper = np.searchsorted(values, prices)
    for i in np.flatnonzero(cheaper < n):
        apart[i, cheaper[i]:] = np.inf
    apart[own[own >= 0], np.flatnonzero(own >= 0)] = np.inf
    reach = best[:, -1]
    if n > count and np.isinf(reach).any():
        reach = np.minimum(reach, np.partition(apart, count - 1, axis=1)[:, count - 1])
    star, entry = np.nonzero(apart <= np.minimum(reach, np.finfo(kind).max).astype(kind)[:, None])
    far = apart[star, entry].astype(float)
    order = np.lexsort((entry, far, star))
    star, entry, far = star[order], entry[order], far[order]
    place = np.arange(len(star)) - np.searchsorted(star, star)
    star, entry, far, place = (x[place < count] for x in (star, entry, far, place))
    found = np.full(best.shape, np.inf)
    found[star, place] = far
    best[:] = np.sort(np.hstack((best, found)), axis=1)[:, :count]
    return star, entry, far


def club_star_replacements(raw: DataFrame, count: int = 5, ratings: Sequence[str] = SCORED_RATINGS) -> DataFrame:
    """For each club's most valuable entry, the ``count`` most similar cheaper entries of other clubs.

    Similar means a small Euclidean distance over the raw ``ratings``. The search is exact: blocks of stars meet
    blocks of entries, and one matrix product gives all distances between two blocks. Each task remembers how near
    the nearest entries of a star are so far, so few pairs leave it. Only these are joined with the entries' texts.
    """
    entries = priced_entries(raw, ratings).withColumn("row", F.monotonically_increasing_id())
    entries = materialize(entries, "priced-entries")  # row numbers are made once
    best = [F.desc("value"), *[F.desc(c) for c in ratings], "player", F.asc_nulls_last("country")]
    star = top_per_group(entries.where("club IS NOT NULL"), ["club"], best, 1).select(F.struct("*").alias("star"), F.col("club").alias("home"))
    star = materialize(with_position(star, [F.col("home")], "number"), "stars")
    block, place = F.floor(F.col("number") / STARS).alias("block"), (F.col("number") % STARS).alias("place")
    packed = star.select(block, F.struct(place, "star.value", F.array(*[f"star.{c}" for c in ratings]).alias("skills")).alias("one"))
    packed = materialize(packed.groupBy("block").agg(F.array_sort(F.collect_list("one")).alias("stars")), "star-blocks")

    ties = [F.col("value"), F.col("player"), F.asc_nulls_last("country"), F.asc_nulls_last("club"), *map(F.col, ratings)]
    numbered = entries.join(star.select(F.col("home").alias("club"), "number"), "club", "left").sortWithinPartitions(*ties)
    numbered = numbered.select("row", F.coalesce("number", F.lit(-1)).cast("long").alias("own"), "value", F.array(*ratings).alias("skills"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = {}
        for batch in batches:
            for i, number in enumerate(batch.column("block").to_pylist()):
                if number not in known:
                    stars = batch.column("stars")[i].as_py()
                    known[number] = (np.array([s["place"] for s in stars]) + number * STARS, np.array([s["skills"] for s in stars], float),
                                     np.array([s["value"] for s in stars], float), np.full((len(stars), count), np.inf))
                numbers, skills, prices, nearest = known[number]
                row, own, value, all_skills = (np.frombuffer(batch.column(c)[i].as_py(), kind) for c, kind in (
                    ("row", np.int64), ("own", np.int64), ("value", float), ("skills", float)))
                own = np.where((own >= numbers[0]) & (own <= numbers[-1]), own - numbers[0], -1)
                s, e, far = nearest_cheaper(skills, prices, all_skills.reshape(len(row), -1), value, own, nearest)
                yield pa.RecordBatch.from_arrays([pa.array(numbers[s]), pa.array(row[e]), pa.array(far)], names=["number", "row", "apart"])

    blocks = numbered.mapInArrow(_blocks, "row binary, own binary, value binary, skills binary")
    found = blocks.crossJoin(packed).mapInArrow(search, "number long, row long, apart double")
    near = F.rank().over(Window.partitionBy("number").orderBy("apart"))
    found = materialize(found.withColumn("near", near).where(F.col("near") <= count).drop("near"), "near-entries")
    pairs = entries.join(found, "row").join(star, "number")
    return top_per_group(pairs, ["home"], [F.col("apart"), *ties], count).select(
        F.col("home").alias("club"), F.col("star.player").alias("star"), F.col("star.country").alias("star_country"),
        F.col("star.value").alias("star_value"), "rank", "player", "country", F.col("club").alias("from_club"), "value",
        F.sqrt("apart").alias("distance"))


def bargain_frontier(raw: DataFrame, ratings: Sequence[str] = SCORED_RATINGS) -> DataFrame:
    """The entries that no other one matches on price and all ``ratings``: the best buys, however skills are weighted.

    An entry is left out if another costs no more, is at least as high in every rating, and is cheaper or higher somewhere.
    """
    return frontier(priced_entries(raw, ratings).where("value > 0"), high=ratings, low=["value"])


# Playing styles ------------------------------------------------------------------------

#: Rows that the first centres are chosen from, at most, and how often that is tried.
SAMPLE, STARTS = 20_000, 10
#: Centres are final once none moves by more than this in any rating.
STILL = 0.05


def _nearest(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest centre of each point, and the squared distance to it."""
    apart = (points ** 2).sum(axis=1)[:, None] - 2 * points @ centres.T + (centres ** 2).sum(axis=1)
    nearest = apart.argmin(axis=1)
    return nearest, np.maximum(apart[np.arange(len(points)), nearest], 0)


def first_centres(points: np.ndarray, count: int, starts: int = STARTS, seed: int = 0) -> np.ndarray:
    """Centres that fit ``points`` best among several starts, each refined on these points alone."""
    best = None
    for start in range(starts):
        rng = np.random.default_rng([seed, start])
        centres = points[rng.integers(len(points), size=1)]
        while len(centres) < count:
            apart = ((points[:, None, :] - centres[None, -1:]) ** 2).sum(axis=2)[:, 0]
            least = apart if len(centres) == 1 else np.minimum(least, apart)
            if not least.any():
                break
            centres = np.concatenate((centres, points[rng.choice(len(points), size=1, p=least / least.sum())]))
        for _ in range(50):
            own, _ = _nearest(points, centres)
            moved = np.array([points[own == k].mean(axis=0) if np.any(own == k) else centres[k] for k in range(len(centres))])
            still = np.abs(moved - centres).max() <= STILL
            centres = moved
            if still:
                break
        cost = _nearest(points, centres)[1].sum()
        if best is None or cost < best[0]:
            best = cost, centres
    return best[1]


def _fit(rows: DataFrame, columns: Sequence[str], centres: np.ndarray) -> list:
    """For each centre with rows: how many are nearest to it, their mean, and the row farthest from it."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(centres.shape), np.zeros(len(centres), np.int64)
        far, farthest = np.full(len(centres), -1.0), np.zeros(centres.shape)
        for batch in batches:
            points = np.stack([c.to_numpy().astype(float) for c in batch.columns], axis=1)
            own, apart = _nearest(points, centres)
            counts += np.bincount(own, minlength=len(centres))
            for k in np.unique(own):
                on = np.flatnonzero(own == k)
                sums[k] += points[on].sum(axis=0)
                last = on[apart[on].argmax()]
                if apart[last] > far[k]:
                    far[k], farthest[k] = apart[last], points[last]
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used]), pa.array(far[used]), pa.array(list(farthest[used]), pa.list_(pa.float64())),
                                          *[pa.array(column[used]) for column in sums.T]], names=["style", "entries", "far", "farthest", *columns])

    kinds = ", ".join(f"{c} double" for c in columns)
    parts = rows.select(*columns).mapInArrow(add_up, f"style long, entries long, far double, farthest array<double>, {kinds}")
    return parts.groupBy("style").agg(F.sum("entries").alias("entries"), F.max(F.struct("far", "farthest")).alias("edge"),
                                      F.array(*[F.sum(c) / F.sum("entries") for c in columns]).alias("mean")).collect()


def playing_styles(raw: DataFrame, lake: Lake, count: int = 8, ratings: Sequence[str] = RATINGS, table: str = "report.player_styles") -> DataFrame:
    """One row per playing style: its number of entries and its mean ratings, most entries first.

    Entries without any missing rating are divided by k-means. The first centres come from a sample of at most
    ``SAMPLE`` rows; they are then moved on all rows until they stand still. Each pass returns one row for each
    centre and task. A style that runs empty restarts at the entry that fits worst. Every used row is
    written to ``table`` with its style.
    """
    used = materialize(raw.where(" AND ".join(f"{c} IS NOT NULL" for c in ratings)), "rated-entries")
    sample = used.select(*ratings).orderBy(F.rand(7)).limit(SAMPLE).toArrow()
    if not sample.num_rows:
        centres, order = np.zeros((1, len(ratings))), [0]
    else:
        centres = first_centres(np.stack([c.to_numpy().astype(float) for c in sample.columns], axis=1), count)
        for _ in range(200):
            fitted = _fit(used, ratings, centres)
            moved = np.array([r["mean"] for r in sorted(fitted, key=lambda r: r["style"])])
            if len(moved) < count and (edge := max(r["edge"] for r in fitted))["far"] > 1e-6:
                centres = np.concatenate((moved, [edge["farthest"]]))
                continue
            still = len(moved) == len(centres) and np.abs(moved - centres).max() <= STILL
            centres = moved
            if still:
                break
        order = np.argsort([-r["entries"] for r in sorted(_fit(used, ratings, centres), key=lambda r: r["style"])], kind="stable")
    centres = centres[order]
    names = [*used.columns, "style"]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, _ = _nearest(np.stack([batch.column(c).to_numpy().astype(float) for c in ratings], axis=1), centres)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array((own + 1).astype(np.int32))], names=names)

    kinds = ", ".join(f"`{name}` {kind}" for name, kind in [*used.dtypes, ("style", "int")])
    written = lake.publish(used.mapInArrow(assign, kinds), table)
    return written.groupBy("style").agg(F.count("*").alias("entries"), *[F.avg(c).alias(f"mean_{c}") for c in ratings]).orderBy("style")


# Jobs over an input folder ---------------------------------------------------------------

def club_star_replacements_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cheaper players who resemble each club's star."""
    return club_star_replacements(read_input(spark, tables_dir, "player_stats"))


def playing_styles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight playing styles over all player entries."""
    return playing_styles(read_input(spark, tables_dir, "player_stats"), Lake(job_dir(spark, "playing_styles")))


def bargain_frontier_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The attackers whom no one beats on price and all scored ratings at once."""
    return bargain_frontier(read_input(spark, tables_dir, "player_stats"))
