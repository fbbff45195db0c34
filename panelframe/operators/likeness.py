"""Which countries and which policies go together: similar courses, clusters, packages."""

from __future__ import annotations

from functools import reduce
from math import ceil
from multiprocessing.pool import ThreadPool

import numpy as np
import pandas as pd
from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelframe.functions.columns import col, nan_to_null
from panelframe.operators.history import latest_levels
from panelframe.operators.rollup import rollup_by_entity
from panelframe.session import freeze, kept
from panelframe.spec import DEFAULT_SPEC, PanelSpec

#: Countries of a block; two blocks are compared in one task.
BLOCK = 500


def policy_mixes(raw: DataFrame, policies: dict[str, str], spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Each mix of policies in force at once and its number of jurisdiction-days.

    Bit i of ``mix`` stands for policy i.  There are far fewer mixes than days.
    """
    bits = [F.when(col(name) > 0, F.lit(1 << i)).otherwise(F.lit(0)).cast("bigint") for i, name in enumerate(policies.values())]
    return latest_levels(raw, policies, spec).groupBy(reduce(lambda a, b: a + b, bits).alias("mix")).agg(F.count("*").alias("days"))


def _at_least(half: str, other: str, bits: int, wanted: np.ndarray | None = None):
    """For each set of policies of one half the days on which at least these are in force;
    of the ``wanted`` sets only, if given."""

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        days = np.zeros((2,) * bits, np.int64)
        np.add.at(days.reshape(-1), rows[half].to_numpy(), rows["days"].to_numpy())
        for side in range(bits):
            without, with_it = np.moveaxis(days, side, 0) if bits > 1 else (days[:1], days[1:])
            without += with_it
        found = np.flatnonzero(days) if wanted is None else wanted[days.reshape(-1)[wanted] > 0]
        return pd.DataFrame({half: found, other: rows[other].iloc[0], "days": days.reshape(-1)[found]})

    return add


def policy_packages(raw: DataFrame, policies: dict[str, str], share: float = 0.2, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Sets of two or more policies that are all in force on at least ``share`` of the jurisdiction-days.

    Days are counted once for each mix of policies.  The counts are then added up to those of
    all smaller sets, first over one half of the policies, then over the other, so the work
    after the first count depends on the number of policies only.  ``lift`` compares a set's
    share with that of independent policies.
    """
    names = list(policies.values())
    mixes = freeze(policy_mixes(raw, policies, spec))
    has = lambda i: F.col("mix").bitwiseAND(F.lit(1 << i).cast("bigint")) != 0
    total, *alone = mixes.agg(*[F.coalesce(F.sum(days), F.lit(0)) for days in (
        F.col("days"), *[F.when(has(i), F.col("days")) for i in range(len(names))])]).first()
    least = share * total * (1 - 1e-12)  # rounding loses no set
    often = [i for i, days in enumerate(alone) if days >= least]
    halves = {"low": often[:len(often) // 2], "high": often[len(often) // 2:]}
    place = lambda half: reduce(lambda a, b: a + b, [F.when(has(i), F.lit(1 << at)).otherwise(F.lit(0)) for at, i in enumerate(halves[half])], F.lit(0))
    counts = mixes.groupBy(*[place(half).cast("bigint").alias(half) for half in halves]).agg(F.sum("days").alias("days"))
    counts, wanted = freeze(counts), {}
    for half in halves:  # a set is only frequent if its policies of either half are; of those sets there are few
        own = counts.groupBy(half).agg(F.sum("days").alias("days")).toPandas()
        own = _at_least(half, "all", len(halves[half]))(own.assign(all=0)) if total else own
        wanted[half] = own.loc[own["days"] >= least, half].to_numpy(np.int64)
    for half, other in (("high", "low"), ("low", "high")):
        counts = counts.groupBy(other).applyInPandas(
            _at_least(half, other, len(halves[half]), wanted[half]), f"{half} bigint, {other} bigint, days bigint")
    member = {i: F.col(half).bitwiseAND(F.lit(1 << at).cast("bigint")) != 0 for half, of in halves.items() for at, i in enumerate(of)}
    chance = reduce(lambda product, i: product * F.when(member[i], F.lit(alone[i] / max(total, 1))).otherwise(1.0), often, F.lit(1.0))
    sets = counts.where(F.col("days") >= least).select(
        F.array_compact(F.array(*[F.when(member[i], F.lit(names[i])) for i in often]).cast("array<string>")).alias("items"),
        "days", (F.col("days") / F.lit(float(total))).alias("share"), chance.alias("chance"))
    return sets.where(F.size("items") > 1).select(
        F.array_join("items", "+").alias("policies"), F.size("items").alias("size"), "days", "share", (F.col("share") / F.col("chance")).alias("lift"))


def _nearest(first_day: int, days: int, best: int, least_days: int):
    """The nearest countries of one block for each country of another."""

    def matrix(rows: pd.DataFrame) -> np.ndarray:
        out = np.full((len(rows), days), np.nan)
        for i, (at, values) in enumerate(zip(rows["days"], rows["values"])):
            out[i, np.asarray(at) - first_day] = values
        return out

    def compare(asking: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        others = others.sort_values("country").reset_index(drop=True)
        codes, courses, found = others["country"].to_numpy(), matrix(others), []
        for code, course in zip(asking["country"], matrix(asking)):
            gap = (courses - course) ** 2
            common = (~np.isnan(gap)).sum(axis=1)
            fits = np.flatnonzero((common >= least_days) & (codes != code))
            distance = np.sqrt(np.nansum(gap[fits], axis=1) / common[fits])
            for i in np.argsort(distance, kind="stable")[:best]:
                found.append((code, codes[fits[i]], distance[i], common[fits[i]]))
        return pd.DataFrame(found, columns=["country", "similar", "distance", "common_days"])

    return compare


def similar_countries(raw: DataFrame, measure: str = "StringencyIndex_Average", best: int = 5, least_days: int = 365,
                      spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """For each country the ``best`` others whose daily mean of ``measure`` ran most alike.

    The distance is the root mean square difference over common days, of which there
    must be ``least_days``.  A country's course is one row of at most a value for each
    day.  Courses are compared block by block, and each block keeps only its nearest.
    """
    rows = latest_levels(raw.withColumn(measure, nan_to_null(col(measure))), {measure: "value"}, spec)
    daily = rows.groupBy(col(spec.entity).alias("country"), F.unix_date(col(spec.date)).alias("day")).agg(F.avg("value").alias("value"))
    courses = freeze(daily.where("value is not null").groupBy("country").agg(F.collect_list(F.struct("day", "value")).alias("course"))
                     .select("country", F.col("course.day").alias("days"), F.col("course.value").alias("values")))
    n, first, last = courses.agg(F.count("*"), F.min(F.array_min("days")), F.max(F.array_max("days"))).first()
    blocks = max(ceil(n / BLOCK), 1)
    courses = courses.withColumn("own", F.pmod(F.xxhash64("country"), F.lit(blocks)).cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    asking = courses.withColumn("other", every).groupBy("own", "other")
    others = courses.withColumnRenamed("own", "other").withColumn("own", every).groupBy("own", "other")
    near = asking.cogroup(others).applyInPandas(_nearest(first or 0, (last or 0) - (first or 0) + 1, best, least_days),
                                                "country string, similar string, distance double, common_days int")
    rank = F.row_number().over(Window.partitionBy("country").orderBy("distance", "similar"))
    return near.withColumn("rank", rank).where(F.col("rank") <= best).select(
        F.col("country").alias(spec.entity), "rank", "similar", "distance", "common_days")


def country_clusters(clean: DataFrame, k: int = 5, starts: int = 20, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """K-means clusters of the countries by their standardised mean measures.

    The best of several starts counts.  Clusters are numbered by falling size, equal
    ones by their smallest country.
    """
    totals = rollup_by_entity(clean.withColumn("_rows", F.lit(1)), spec)  # one pass over the panel
    names = [c for c in totals.columns if c not in (spec.entity, "_rows")]
    means = freeze(totals.select(spec.entity, *[(col(c) / F.col("_rows")).alias(c) for c in names]))
    stats = means.agg(*[f(col(c)).alias(f"{kind}{i}") for i, c in enumerate(names)
                        for kind, f in (("mean", F.avg), ("sd", F.stddev_pop), ("lo", F.min), ("hi", F.max))]).first()
    scaled = [F.lit(0.0) if stats[f"lo{i}"] == stats[f"hi{i}"] else (col(c) - stats[f"mean{i}"]) / stats[f"sd{i}"] for i, c in enumerate(names)]
    points = means.select(spec.entity, *[x.alias(f"x{i}") for i, x in enumerate(scaled)])
    points = VectorAssembler(inputCols=[f"x{i}" for i in range(len(names))], outputCol="features").transform(points).select(spec.entity, "features")
    with kept() as keep:
        points = keep(points)
        different = points.select("features").distinct().limit(k).count()
        if different < 2:
            return freeze(points.select(spec.entity, F.lit(0).alias("cluster"), F.lit(0.0).alias("distance")))
        fit = inheritable_thread_target(points.sparkSession)(lambda seed: KMeans(k=different, seed=seed, maxIter=200, tol=0.0).fit(points))
        with ThreadPool(min(starts, 8)) as pool:  # small jobs, which the cluster runs side by side
            models = pool.map(fit, range(starts))
        whole = [m for m in models if min(m.summary.clusterSizes) > 0 and len(m.clusterCenters()) == different]
        model = min(whole or models, key=lambda m: m.summary.trainingCost)
        found = model.transform(points).withColumn("x", vector_to_array("features"))
        centre = reduce(lambda rest, i: rest.when(F.col("prediction") == i, F.array(*map(F.lit, model.clusterCenters()[i].tolist()))),
                        range(1, different), F.when(F.col("prediction") == 0, F.array(*map(F.lit, model.clusterCenters()[0].tolist()))))
        squares = F.zip_with("x", centre, lambda a, b: (a - b) * (a - b))
        found = freeze(found.select(spec.entity, "prediction", F.sqrt(F.aggregate(squares, F.lit(0.0), lambda s, x: s + x)).alias("distance")))
    sizes = found.groupBy("prediction").agg(F.count("*").alias("n"), F.min(spec.entity).alias("least"))
    order = (F.row_number().over(Window.orderBy(F.desc("n"), "least")) - 1).alias("cluster")  # one row for each cluster
    return found.join(F.broadcast(sizes.select("prediction", order)), "prediction").select(spec.entity, "cluster", "distance")
