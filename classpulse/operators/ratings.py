"""Students' skill and prompts' difficulty, rated together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classpulse.session import stored


def _fit(cells: DataFrame, key: str, other: str, known: DataFrame | None, penalty: float) -> DataFrame:
    """The best mean and effects of ``key`` while the effects of ``other`` stay as ``known``: ``key, attempts, mean, effect``."""
    rest = F.col("total") if known is None else F.col("total") - F.col("n") * F.col("effect")
    rows = cells if known is None else cells.join(known.select(other, "effect"), other)
    sums = stored(rows.groupBy(key).agg(F.sum("n").alias("attempts"), F.sum(rest).alias("rest")), "rating_sums")
    weight = F.lit(1.0) / (F.col("attempts") + penalty)
    mean = sums.agg(F.sum(F.col("rest") * weight) / F.sum(F.col("attempts") * weight)).first()[0]
    return sums.select(key, "attempts", F.lit(mean).cast("double").alias("mean"), ((F.col("rest") - F.col("attempts") * F.lit(mean)) * weight).alias("effect"))


def skill_ratings(scores: DataFrame, penalty: float = 5.0, tolerance: float = 1e-3) -> DataFrame:
    """Ratings on one scale, higher is easier or better: ``kind`` (``student`` or ``prompt``), ``id, attempts, rating``.

    ``scores`` has ``userid, text, pronunciation``. A score is taken as a mean
    plus an effect of the student and one of the prompt; they minimise the
    squared errors plus ``penalty`` times the squared effects, which draws those
    with few attempts to the mean. A rating is the mean plus the effect. No
    scores give no ratings.

    Attempts are summed by student and prompt once. Then both sides are fitted
    in turn, each exactly for the other, until the steps still to come, judged
    by how fast they shrink, add up to less than ``tolerance``.
    """
    cells = stored(scores.groupBy("userid", "text").agg(F.count(F.lit(1)).alias("n"), F.sum("pronunciation").alias("total")), "rating_cells")
    students = _fit(cells, "userid", "text", None, penalty)
    prompts, last = None, None
    while True:
        before, prompts = prompts, _fit(cells, "text", "userid", students, penalty)
        students = _fit(cells, "userid", "text", prompts, penalty)
        if before is None:
            continue
        step = prompts.join(before.select("text", F.col("effect").alias("old")), "text").agg(F.max(F.abs(F.col("effect") - F.col("old")))).first()[0] or 0.0
        if step == 0 or (last is not None and step < last and step * step / (last - step) < tolerance):
            break
        last = step
    rating = (F.col("mean") + F.col("effect")).alias("rating")
    return students.select(F.lit("student").alias("kind"), F.col("userid").cast("string").alias("id"), "attempts", rating).unionByName(
        prompts.select(F.lit("prompt").alias("kind"), F.col("text").alias("id"), "attempts", rating)
    )
