"""Count tables of degree demand.

``located`` stands for postings with the columns of ``selection.with_city``. There are few cities
and labels, and some are very common, so every table is aggregated before any window sees it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobatlas import defaults
from jobatlas.functions import dates
from jobatlas.functions.degrees import degree_color, degree_rank
from jobatlas.operators import selection, skew
from jobatlas.sources.scratch import materialize

CITY = "closest_city"
LABEL = "degree_classification"
ALL = "(all)"


def degree_city_counts(located: DataFrame) -> DataFrame:
    """The ``count`` of postings per title, city and label; absent combinations get no row."""
    return located.groupBy("title", CITY, LABEL).count()


def degree_city_summary(located: DataFrame) -> DataFrame:
    """``degree_city_counts`` with each city's ``total`` and the chart order of cities and labels."""
    return (
        degree_city_counts(located)
        .repartition("title")
        .withColumn("total", F.sum("count").over(Window.partitionBy("title", CITY)))
        .withColumn(
            "city_rank",
            F.dense_rank().over(Window.partitionBy("title").orderBy("total", CITY)),
        )
        .withColumn("degree_rank", degree_rank(F.col(LABEL)))
    )


def bar_series(located: DataFrame, include_others: bool = False) -> DataFrame:
    """One stacked-bar series per title and degree: its ``cities`` in chart order and their ``counts``."""
    summary = degree_city_summary(
        located if include_others else selection.filter_inside_metros(located)
    )
    series = (
        summary.filter(F.col("degree_rank").isNotNull())
        .groupBy("title", LABEL, "degree_rank")
        .agg(
            F.sort_array(F.collect_list(F.struct("city_rank", CITY, "count"))).alias(
                "bars"
            )
        )
    )
    return series.select(
        "title",
        LABEL,
        F.row_number()
        .over(Window.partitionBy("title").orderBy("degree_rank"))
        .alias("series_rank"),
        degree_color(F.col(LABEL)).alias("color"),
        F.col("bars")[CITY].alias("cities"),
        F.col("bars")["count"].alias("counts"),
    )


def with_city_totals(located: DataFrame) -> DataFrame:
    """Put on each posting its city's ``total`` of labelled postings and those with the ``same_degree``."""
    # Wrapping the label in an array lets postings without one match too.
    keyed = located.withColumn("label_key", F.array(LABEL))
    counts = (
        keyed.groupBy(CITY, "label_key")
        .agg(F.count(LABEL).alias("same_degree"))
        .withColumn("total", F.sum("same_degree").over(Window.partitionBy(CITY)))
        .withColumn("same_degree", F.nullif("same_degree", F.lit(0)))
    )
    # Once written, the counts have a known size, which lets them be broadcast if it is small.
    return skew.salted_join(
        keyed, materialize(counts), [CITY, "label_key"], ["jobkey"], "left"
    ).drop("label_key")


def demand_rollup(located: DataFrame) -> DataFrame:
    """Postings and companies for every subset of title, city and label; '(all)' marks the rest.

    Each on-topic posting is listed once per title and once without, so plain sums count it once
    at every level and no level has to deduplicate keys.
    """
    titles = F.col("titles")
    per_company = (
        selection.filter_labelled(located)
        .withColumn("titles", selection.relevant_titles())
        .withColumn(
            "title",
            F.explode(
                F.when(F.size(titles) > 0, F.concat(titles, F.array(F.lit(None))))
            ),
        )
        .groupBy("title", CITY, LABEL, "company")
        .count()
    )
    levels = [("title", CITY, LABEL), ("title", CITY), ("title", LABEL), ("title",)]
    return (
        per_company.groupingSets(levels, "title", CITY, LABEL)
        .agg(
            F.grouping_id().alias("level"),
            F.sum("count").alias("n_postings"),
            F.count_distinct("company").alias("n_companies"),
        )
        .withColumn(
            "rolled_up",
            (F.col("title").isNull().cast("int") * 4 + F.col("level")).cast("int"),
        )
        .fillna(ALL, ["title", CITY, LABEL])
        .select("rolled_up", "title", CITY, LABEL, "n_postings", "n_companies")
    )


def weekly_trend(relevant: DataFrame) -> DataFrame:
    """Each label's share of a title's postings per UTC week, and over that week and the three before."""
    counts = relevant.groupBy(
        "title", dates.week_number(F.col("post_date")).alias("week"), LABEL
    ).agg(F.count("*").alias("n_postings"))

    def recent(weeks: int, *keys: str) -> Column:
        return F.sum("n_postings").over(
            Window.partitionBy(*keys).orderBy("week").rangeBetween(1 - weeks, 0)
        )

    return counts.select(
        "title",
        dates.week_start(F.col("week")).alias("week_start"),
        LABEL,
        "n_postings",
        (F.col("n_postings") / recent(1, "title")).alias("share"),
        (recent(4, "title", LABEL) / recent(4, "title")).alias("share_4_weeks"),
    )


def graduate_share(located: DataFrame) -> DataFrame:
    """Per title and city, the graduate share of known degrees and its ``quotient`` to the title's overall."""
    counts = (
        located.filter(F.col(LABEL).isin(*defaults.KNOWN_DEGREES))
        .groupBy("title", CITY)
        .agg(F.count("*").alias("n_known"), _count_graduate())
        .withColumn("graduate_share", F.col("n_graduate") / F.col("n_known"))
    )
    title = Window.partitionBy("title")
    overall = F.sum("n_graduate").over(title) / F.sum("n_known").over(title)
    return counts.withColumn("quotient", F.try_divide("graduate_share", overall))


def radius_sensitivity(
    postings: DataFrame,
    metros: DataFrame,
    radii: Sequence[float] = (0.25, 0.5, 1.0, 2.0),
) -> DataFrame:
    """Labelled postings per city and label for several radii.

    The nearest metro does not depend on the radius, so postings are located and counted once, by
    the smallest radius that reaches them, and only the counts are repeated per radius.
    """
    radii = sorted({float(radius) for radius in radii})
    reached_at = F.coalesce(
        *(F.when(F.col("distance") < radius, radius) for radius in radii)
    )
    city = F.when(F.col("reached_at") <= F.col("radius"), F.col(CITY)).otherwise(
        defaults.OTHERS
    )
    return (
        selection.with_closest_city(
            selection.filter_labelled(postings), metros, radii[-1]
        )
        .groupBy(CITY, LABEL, reached_at.alias("reached_at"))
        .count()
        .withColumn("radius", F.explode(F.lit(radii)))
        .groupBy("radius", city.alias(CITY), LABEL)
        .agg(F.sum("count").alias("n_postings"))
    )


def top_employers(located: DataFrame, k: int = 10) -> DataFrame:
    """Per city, the ``k`` companies with most graduate-level postings and their ``share`` of them."""
    companies = (
        selection.filter_finished(located)
        .filter(F.col("company").isNotNull())
        .groupBy(CITY, "company")
        .agg(F.count("*").alias("n_postings"), _count_graduate())
        .filter("n_graduate > 0")
    )
    totals = companies.groupBy(CITY).agg(F.sum("n_graduate").alias("in_city"))
    top = skew.top_k_per_group(companies, [CITY], [F.desc("n_graduate"), "company"], k)
    return top.join(totals, CITY).select(
        CITY,
        "place",
        "company",
        "n_postings",
        "n_graduate",
        (F.col("n_graduate") / F.col("in_city")).alias("share"),
    )


def _count_graduate() -> Column:
    return F.count_if(F.col(LABEL).isin(*defaults.GRADUATE_DEGREES)).alias("n_graduate")
