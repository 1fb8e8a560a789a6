"""Statistics jobs: the reports behind the statistics page and the leaderboards."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tastemap.operators import audience, fair_ratings, prices, sketches, stats
from tastemap.plans.catalog import DumpCatalog, catalog_for
from tastemap.session import scratch_path


def product_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return catalog_for(spark, source_dir).product_stats()


def dataset_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return stats.dataset_summary(catalog_for(spark, source_dir).prepared())


def rating_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return stats.rating_distribution(catalog_for(spark, source_dir).prepared())


def price_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    return stats.price_histogram(catalog_for(spark, source_dir).prepared())


def price_density(spark: SparkSession, source_dir: str) -> DataFrame:
    return stats.price_density(catalog_for(spark, source_dir).prepared())


def user_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    return stats.user_activity(catalog_for(spark, source_dir).prepared())


def price_vs_rating(spark: SparkSession, source_dir: str) -> DataFrame:
    return stats.price_vs_rating(catalog_for(spark, source_dir).product_stats())


def top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return stats.top_products(catalog_for(spark, source_dir).product_stats(), 10)


def most_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return stats.most_active_users(stats.user_activity(catalog_for(spark, source_dir).prepared()), 10)


def approx_dataset_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return sketches.approx_dataset_summary(catalog_for(spark, source_dir).prepared())


def approx_most_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return sketches.approx_most_active_users(catalog_for(spark, source_dir).prepared(), 10)


def approx_price_density(spark: SparkSession, source_dir: str) -> DataFrame:
    return sketches.approx_price_density(catalog_for(spark, source_dir).prepared())


def monthly_product_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ratings per product and month, to see which products' ratings fall."""
    return stats.monthly_ratings(catalog_for(spark, source_dir).prepared())


def audience_by_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reviews, users, new users and products per month, per year and in total."""
    cat = catalog_for(spark, source_dir)
    bitmaps = cat.derived("audience_bitmaps", lambda: audience.monthly_bitmaps(
        cat.prepared(), cat.user_index(), cat.product_index()))
    return audience.audience_by_period(bitmaps)


def fair_product_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product ratings corrected for harsh or generous reviewers and for few reviews."""
    cat = catalog_for(spark, source_dir)
    ratings = cat.interactions().withColumn("score", F.col("confidence") * 5)
    fair = fair_ratings.product_offsets(ratings).join(cat.product_index(), "product_idx")
    return cat.product_stats().join(fair, "productId").select(
        "productId", "title", "review_count", "avg_score", "fair_score")


def repair_product_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean prices without misread ones; their reviews go to table ``misread_prices``."""
    cat = catalog_for(spark, source_dir)
    judged = cat.derived("judged_prices", lambda: prices.judged_prices(cat.prepared()))
    kept = cat.classified_reviews().filter(F.col("outcome") == "kept")
    cat.derived("misread_prices", lambda: prices.misread_reviews(kept, judged))
    return prices.repaired_prices(judged)


def _sections(prepared: DataFrame, product_stats: DataFrame) -> dict[str, DataFrame]:
    """Every section of the statistics page, from one prepared table."""
    return {
        "dataset_summary": stats.dataset_summary(prepared),
        "rating_distribution": stats.rating_distribution(prepared),
        "price_histogram": stats.price_histogram(prepared),
        "price_density": stats.price_density(prepared),
        "top_products": stats.top_products(product_stats, 10),
        "most_active_users": stats.most_active_users(stats.user_activity(prepared), 10),
        "price_vs_rating": stats.price_vs_rating(product_stats),
    }


def write_statistics_report(prepared: DataFrame, product_stats: DataFrame, folder: str) -> DataFrame:
    """Write every section of the statistics page under ``folder``.

    Returns one row per section: (section, rows, path). All sections read the
    same written prepared table, so they describe the same data.
    """
    spark = prepared.sparkSession
    totals = None
    for name, section in _sections(prepared, product_stats).items():
        path = f"{folder.rstrip('/')}/{name}"
        section.write.mode("overwrite").parquet(path)
        part = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("section"), "rows", F.lit(path).alias("path")
        )
        totals = part if totals is None else totals.unionByName(part)
    return totals


def _measures(name: str, section: DataFrame) -> DataFrame:
    """One row per result row and number of a section."""
    if name == "rating_distribution":  # one row per distinct rating
        section = section.withColumn(
            "rank", F.row_number().over(Window.orderBy("score")))

    def named(names: tuple[str, ...], default: object) -> tuple[list[str], Column]:
        found = [c for c in section.columns if c in names]
        return found, F.coalesce(*found, F.lit(default))

    places, position = named(("bin", "point", "rank"), 0)
    items, item = named(("productId", "userId"), "")
    titles, title = named(("title",), "")
    numbers = [c for c in section.columns if c not in {*places, *items, *titles}]
    values = F.explode(F.array(*[
        F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value"))
        for c in numbers
    ]))
    return section.select(
        F.lit(name).alias("section"), position.cast("int").alias("position"),
        item.alias("item"), title.alias("title"), values.alias("m"),
    ).select("section", "position", "item", "title", "m.measure", "m.value")


def statistics_from_dumps(spark: SparkSession, folder: str) -> DataFrame:
    """The statistics page of a folder of CSV review dumps, as one written table."""
    cat = DumpCatalog(spark, folder, scratch_path(spark, "dump-catalog"))
    parts = [_measures(*x) for x in _sections(cat.prepared(), cat.product_stats()).items()]
    return cat.derived("statistics", lambda: reduce(DataFrame.unionByName, parts))


def review_statistics_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The statistics page as one job; returns the section index."""
    cat = catalog_for(spark, source_dir)
    return write_statistics_report(cat.prepared(), cat.product_stats(), cat.path("statistics_report"))
