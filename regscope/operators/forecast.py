"""How likely each author is to release anything in the coming year."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

YEAR = 365  # days


def _history(days: DataFrame, cutoff: dt.date) -> DataFrame:
    """Per owner, what their releases up to ``cutoff`` say, and whether one followed within a year."""
    after = F.datediff("day", F.lit(cutoff))
    past = after <= 0
    known = days.groupBy("owner").agg(
        F.sum(F.when(past, F.col("n"))).alias("releases"),
        (-F.max(F.when(past, after))).cast("bigint").alias("idle_days"),
        F.coalesce(F.sum(F.when(after.between(1 - YEAR, 0), F.col("n"))), F.lit(0)).alias("recent"),
        F.max(after.between(1, YEAR)).alias("released"),
    )
    logs = {f"log_{c}": F.log1p(F.col(c).cast("double")) for c in ("releases", "idle_days", "recent")}
    return known.where("releases IS NOT NULL").withColumns(logs)


def release_forecast(releases: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Per owner with a release up to ``as_of``, the chance of another within a year.

    ``as_of`` is a year before the newest release unless given. The chance is
    learned from the year before ``as_of``: what authors looked like at its start
    and whether they released in it. Without such history it is one half.
    ``released`` tells what happened, where the data reach far enough.
    """
    days = releases.where("created_at IS NOT NULL").groupBy("owner", F.to_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n")
    )
    latest = days.agg(F.max("day").alias("day")).first()["day"]
    if latest is None:
        latest = dt.date(1970, 1, 1)
    known_until = latest - dt.timedelta(days=YEAR)
    as_of = as_of or known_until
    vectors = VectorAssembler(inputCols=["log_releases", "log_idle_days", "log_recent"], outputCol="features")
    earlier = _history(days.where(F.col("day") <= F.lit(as_of)), as_of - dt.timedelta(days=YEAR))
    training = vectors.transform(earlier.withColumn("label", F.col("released").cast("double"))).select("features", "label")
    now = _history(days, as_of)
    chance = F.lit(0.5)
    if not training.isEmpty():
        now = LogisticRegression(regParam=1e-3).fit(training).transform(vectors.transform(now))
        chance = vector_to_array("probability")[1]
    outcome = F.col("released") if as_of <= known_until else F.lit(None).cast("boolean")
    return now.select("owner", "releases", "idle_days", chance.alias("probability"), outcome.alias("released"))
