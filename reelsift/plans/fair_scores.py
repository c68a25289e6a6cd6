"""Film scores that allow for harsh and generous raters and trust few ratings little.

Every rating is taken as the overall mean plus its user's leaning plus its film's quality, and
leanings and qualities are pulled towards 0.  For given qualities the best leanings follow at
once, which leaves one linear system over the films.  Conjugate gradients solve it.

Users are dealt to groups of some million ratings, which are packed once.  In a round, each
group gets a number for every film that its users rated and returns one, so what travels
follows the films of the groups, not the ratings; only single numbers come back to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsift.session import written

#: How strongly leanings and qualities are pulled towards 0, as a number of ratings.
PULL = 5.0
#: Largest error of any quality, as a share of the ratings' standard deviation.
TOLERANCE = 1e-9
#: About how many ratings the users of a group have together.
GROUP_RATINGS = 1 << 21


def _packed(mean: float, pull: float) -> Callable:
    def pack(ratings: pa.Table) -> pa.Table:
        """A group's films, its users' numbers of ratings and the place of each rating's film among the films.

        ``explained`` is what the leanings explain of each film's ratings if no film differs in
        quality, and ``slack`` what the pull takes from them.
        """
        order = np.argsort(ratings.column("userId").to_numpy(), kind="stable")
        user = ratings.column("userId").to_numpy()[order]
        films, film = np.unique(ratings.column("movieId").to_numpy()[order], return_inverse=True)
        starts = np.flatnonzero(np.concatenate([[True], user[1:] != user[:-1]]))
        counts = np.diff(np.append(starts, len(user)))
        leanings = np.add.reduceat(ratings.column("rating").to_numpy()[order] - mean, starts) / (counts + pull)
        explained, slack = (np.bincount(film, np.repeat(x, counts)) for x in (leanings, pull / (counts + pull)))
        film = film.astype(np.min_scalar_type(len(films)))
        return pa.table({"group": ratings.column("group")[:1], **{
            name: pa.array([x.tobytes()], pa.binary()) for name, x in (
                ("films", films), ("counts", counts.astype(np.int32)), ("film", film), ("explained", explained), ("slack", slack))}})
    return pack


def _film_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each film of each group."""
    for batch in batches:
        for row in batch.to_pylist():
            films = np.frombuffer(row["films"], np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(films), row["group"])), pa.array(films),
                 *[pa.array(np.frombuffer(row[c], np.float64)) for c in ("explained", "slack")]],
                ["group", "movieId", "explained", "slack"])


def _explained(pull: float) -> Callable:
    def explain(groups: pa.Table, steps: pa.Table) -> pa.Table:
        """What the users' leanings explain of each film if every rating of a film is its ``step``."""
        packed = groups.select(["films", "counts", "film"]).to_pylist()[0]
        films, counts = np.frombuffer(packed["films"], np.int64), np.frombuffer(packed["counts"], np.int32)
        film = np.frombuffer(packed["film"], np.min_scalar_type(len(films)))
        step = steps.column("step").to_numpy()[np.argsort(steps.column("movieId").to_numpy())]
        leanings = np.add.reduceat(step[film], np.cumsum(counts) - counts) / (counts + pull)
        return pa.table({"movieId": films, "explained": np.bincount(film, np.repeat(leanings, counts))})
    return explain


def fair_film_scores(ratings: DataFrame, pull: float = PULL) -> DataFrame:
    """``(movieId, ratings, mean_rating, score)`` per film; the score is the overall mean plus the film's quality.

    ``ratings`` has one row per ``userId`` and ``movieId``; those without either and those that are
    no finite number count nowhere.  Leanings and qualities minimise the squared errors of all ratings plus ``pull``
    times their own squares.
    """
    usable = written(ratings.where(F.abs("rating") < float("inf")).dropna(subset=["userId", "movieId"]).select(
        F.col("userId").cast("long"), F.col("movieId").cast("long"), F.col("rating").cast("double")), "usable-ratings")
    count, mean, deviation = usable.agg(
        F.count("*"), F.coalesce(F.avg("rating"), F.lit(0.0)), F.coalesce(F.stddev_pop("rating"), F.lit(0.0))).first()
    groups = written(
        usable.withColumn("group", F.pmod(F.xxhash64("userId"), F.lit(-(-count // GROUP_RATINGS) or 1))).groupBy("group").applyInArrow(
            _packed(mean, pull), "group long, films binary, counts binary, film binary, explained binary, slack binary"), "rater-groups")
    rated = written(groups.select("group", "films", "explained", "slack").mapInArrow(
        _film_rows, "group long, movieId long, explained double, slack double"), "films-of-groups")

    films = usable.groupBy("movieId").agg(
        F.count("*").alias("ratings"), F.avg("rating").alias("mean_rating"), F.sum(F.col("rating") - mean).alias("above"))
    first = rated.groupBy("movieId").agg(F.sum("explained").alias("explained"), (F.sum("slack") + pull).alias("slack"))
    weight = F.col("ratings") + pull
    state = written(films.join(first, "movieId").select(
        "movieId", "ratings", "mean_rating", "slack", F.lit(0.0).alias("quality"), (F.col("above") - F.col("explained")).alias("rest"))
        .withColumn("step", F.col("rest") / weight), "film-scores")
    # In each row of the system the diagonal exceeds the other entries' sum by the slack, which bounds every film's error.
    error = F.max(F.abs("rest") / F.col("slack"))
    left, most = state.agg(F.sum(F.col("rest") * F.col("step")), error).first()
    # Ratings that are all equal leave nothing but rounding, a tiny share of their mean.
    while (most or 0.0) > TOLERANCE * deviation + 1e-12 * abs(mean):
        steps = rated.select("group", "movieId").join(state.select("movieId", "step"), "movieId")
        change = (groups.select("group", "films", "counts", "film").groupBy("group").cogroup(steps.groupBy("group"))
                  .applyInArrow(_explained(pull), "movieId long, explained double").groupBy("movieId").agg(F.sum("explained").alias("explained")))
        state = written(state.join(change, "movieId").withColumn("change", weight * F.col("step") - F.col("explained")).drop("explained"), "film-scores")
        length = left / state.agg(F.sum(F.col("step") * F.col("change"))).first()[0]
        rest = F.col("rest") - length * F.col("change")
        before = left
        left, most = state.agg(F.sum(rest ** 2 / weight), F.max(F.abs(rest) / F.col("slack"))).first()
        state = state.select("movieId", "ratings", "mean_rating", "slack", (F.col("quality") + length * F.col("step")).alias("quality"),
                             rest.alias("rest"), (rest / weight + left / before * F.col("step")).alias("step"))
    return state.select("movieId", "ratings", "mean_rating", (F.col("quality") + mean).alias("score"))
