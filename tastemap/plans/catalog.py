"""Tables derived once per input folder and shared by every job.

Preparing reviews, computing product statistics, fitting title vectors or the
factor model are each done once and written under the session's shared
checkpoint folder; later jobs read the written tables. Writing (rather than
caching) keeps the result safe when executors are lost and cuts lineage, so
downstream plans start from a Parquet scan with pushed-down filters.
"""

from __future__ import annotations

import os
import threading
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.ml.recommendation import ALSModel

from tastemap.operators import cleaning, collaborative, ids, similarity, stats
from tastemap.session import scratch_path
from tastemap.sources import dumps
from tastemap.sources.tables import read_table

_LOCK = threading.RLock()
_CATALOGS: dict[tuple[str, str], "ReviewCatalog"] = {}


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS"))


@dataclass
class FactorModel:
    """A fitted factor model with the users and products that it knows."""

    als: ALSModel
    users: DataFrame
    products: DataFrame

    def save(self, folder: str) -> None:
        """Write the model under ``folder``, replacing an earlier one."""
        self.als.write().overwrite().save(f"{folder}/als")
        self.users.write.mode("overwrite").parquet(f"{folder}/users")
        self.products.write.mode("overwrite").parquet(f"{folder}/products")


def load_model(spark: SparkSession, folder: str) -> FactorModel | None:
    """The model that an earlier run saved under ``folder``, if there is one."""
    if not _exists(spark, f"{folder}/products"):
        return None
    return FactorModel(
        ALSModel.load(f"{folder}/als"),
        spark.read.parquet(f"{folder}/users"),
        spark.read.parquet(f"{folder}/products"),
    )


class ReviewCatalog:
    """Derived tables of one input folder, written under ``workspace``."""

    def __init__(self, spark: SparkSession, source_dir: str, workspace: str):
        self.spark = spark
        self.source_dir = source_dir
        self.workspace = workspace.rstrip("/")
        self._frames: dict[str, DataFrame] = {}
        self._objects: dict[str, object] = {}

    # raw tables -----------------------------------------------------------
    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.source_dir, name)

    def path(self, name: str) -> str:
        return f"{self.workspace}/{name}"

    def derived(self, name: str, build: Callable[[], DataFrame], partition_by=None) -> DataFrame:
        """Build ``name`` once, write it as Parquet, and return a reader of it."""
        with _LOCK:
            if name in self._frames:
                return self._frames[name]
            path = self.path(name)
            reader = self.spark.read
            if not _exists(self.spark, path):
                built = build()
                reader = reader.schema(built.schema)  # a table without rows has no files
                writer = built.write.mode("overwrite")
                if partition_by:
                    writer = writer.partitionBy(*partition_by)
                writer.parquet(path)
            frame = reader.parquet(path)
            self._frames[name] = frame
            return frame

    def cached_object(self, name: str, build: Callable[[], object]) -> object:
        with _LOCK:
            if name not in self._objects:
                self._objects[name] = build()
            return self._objects[name]

    def raw_reviews(self) -> DataFrame:
        """The raw reviews, in file order by ``row_seq``."""
        return self.table("reviews")

    # derived tables -------------------------------------------------------
    def classified_reviews(self) -> DataFrame:
        """Every review with its preparation outcome, partitioned by outcome."""
        return self.derived(
            "reviews_classified",
            lambda: cleaning.classify_reviews(self.raw_reviews()),
            partition_by=["outcome"],
        )

    def prepared(self) -> DataFrame:
        """The prepared reviews table (outcome 'kept')."""
        return (
            self.classified_reviews()
            .filter(F.col("outcome") == "kept")
            .select("row_seq", *cleaning.PREPARED_COLUMNS)
        )

    def rejected(self) -> DataFrame:
        """The quarantine table next to the prepared reviews."""
        return (
            self.classified_reviews()
            .filter(F.col("outcome") != "kept")
            .select(
                "row_seq",
                F.col("outcome").alias("reason"),
                F.col("raw_productId").alias("productId"),
                F.col("raw_userId").alias("userId"),
                F.col("raw_price").alias("price"),
                F.col("raw_score").alias("score"),
            )
        )

    def product_stats(self) -> DataFrame:
        return self.derived("product_stats", lambda: stats.product_stats(self.prepared()))

    def stop_words(self) -> DataFrame:
        return self.table("stop_words")

    def user_index(self) -> DataFrame:
        return self.derived(
            "user_first_seen_index",
            lambda: ids.first_seen_index(self.prepared(), "userId", "user_idx"),
        )

    def product_index(self) -> DataFrame:
        return self.derived(
            "product_first_seen_index",
            lambda: ids.first_seen_index(self.prepared(), "productId", "product_idx"),
        )

    def interactions(self) -> DataFrame:
        return self.derived(
            "interactions",
            lambda: collaborative.interactions(
                self.prepared(), self.user_index(), self.product_index()
            ),
        )

    def title_terms(self) -> DataFrame:
        return self.derived(
            "title_terms", lambda: similarity.title_terms(self.product_stats(), self.stop_words())
        )

    def title_vocabulary(self) -> DataFrame:
        return self.derived(
            "title_vocabulary",
            lambda: similarity.title_vocabulary(self.product_stats(), self.title_terms()),
        )

    def title_tfidf(self) -> DataFrame:
        """Unit TF-IDF title vectors, fitted once and shared by similarity jobs."""
        return self.derived(
            "title_tfidf",
            lambda: similarity.title_tfidf(self.title_terms(), self.title_vocabulary()),
        )

    def als_model(self):
        """The factor model: fitted once, saved, and loaded for every job."""

        def build():
            path = self.path("als_model")
            model = collaborative.train_als(self.interactions())
            model.write().overwrite().save(path)
            return ALSModel.load(path)

        return self.cached_object("als_model", build)

    def factor_model(self) -> FactorModel | None:
        """The factor model with its indexes; none without interactions."""
        if self.interactions().isEmpty():
            return None
        return FactorModel(self.als_model(), self.user_index(), self.product_index())


class DumpCatalog(ReviewCatalog):
    """Derived tables of a folder of CSV review dumps, bound by header name."""

    def raw_reviews(self) -> DataFrame:
        lines = self.derived(
            "dump_lines", lambda: dumps.read_dump_lines(self.spark, self.source_dir))
        return dumps.read_reviews_lenient(lines).withColumnRenamed("line_id", "row_seq")


def catalog_for(spark: SparkSession, source_dir: str) -> ReviewCatalog:
    """The catalog of ``source_dir`` for this Spark application (one per run)."""
    key = (spark.sparkContext.applicationId, os.path.abspath(source_dir))
    with _LOCK:
        found = _CATALOGS.get(key)
        if found is None:
            found = ReviewCatalog(spark, source_dir, scratch_path(spark, "catalog"))
            _CATALOGS[key] = found
        return found
