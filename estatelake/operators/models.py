"""Learned models on listing attributes, trained and applied with Spark ML."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import vector_to_array
from pyspark.ml.feature import HashingTF, OneHotEncoder, StringIndexer, Tokenizer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelake.functions.codes import subtype_code
from estatelake.operators.ordered import exact_median
from estatelake.sources.documents import conform_documents
from estatelake.specs import SUBTYPE_COLUMN, SUBTYPE_LABELS

PRICE_NUMERIC = ("size", "rooms", "toilets", "floors", "width", "length", "latitude", "longitude")


def price_training_rows(clean: DataFrame) -> DataFrame:
    """Sale listings, one per list_id, with price and size above 0 and label price / size / 1e6."""
    rows = clean.where((F.col("type") == "s") & (F.col("price") > 0) & (F.col("size") > 0)).dropDuplicates(["list_id"])
    return rows.select(
        "list_id", "date",
        *[F.col(c) for c in ("kind", "area_name", "ward_name")],
        F.coalesce(subtype_code(F.col("kind")), F.lit(0)).cast("string").alias("subtype"),
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in PRICE_NUMERIC],
        (F.col("price") / F.col("size") / 1e6).alias("actual"),
        F.lit(1).alias("_all"),
    )


PRICE_LEVELS = (("kind", "subtype", "area_name", "ward_name"), ("kind", "area_name", "ward_name"), ("kind", "area_name"),
                ("kind",), ("_all",))


class PlaceMedianPriceModel:
    """Price per m2 as the training median of the most specific place level with data.

    Levels, most specific first: (kind, subtype, district, ward), (kind,
    district, ward), (kind, district), kind, and all training rows, so every
    row gets a prediction.  Fitting is one exact-median aggregation per level; scoring is three
    left joins and a coalesce, so both scale with the listings.
    """

    def __init__(self, medians: dict[tuple[str, ...], DataFrame]):
        self.medians = medians

    @classmethod
    def fit(cls, train: DataFrame) -> "PlaceMedianPriceModel":
        medians = {}
        for i, level in enumerate(PRICE_LEVELS):
            medians[level] = exact_median(train, list(level), "actual", f"m{i}", None)
        return cls(medians)

    def predict(self, rows: DataFrame) -> DataFrame:
        out = rows
        for i, level in enumerate(PRICE_LEVELS):
            out = out.join(self.medians[level], list(level), "left")
        pred = F.coalesce(*[F.col(f"m{i}") for i in range(len(PRICE_LEVELS))])
        return out.select("list_id", "actual", pred.alias("predicted")).where(F.col("predicted").isNotNull())

    def save(self, path: str) -> None:
        for i, level in enumerate(PRICE_LEVELS):
            self.medians[level].write.mode("overwrite").parquet(f"{path}/level_{i}")

    @classmethod
    def load(cls, spark, path: str) -> "PlaceMedianPriceModel":
        return cls({level: spark.read.parquet(f"{path}/level_{i}") for i, level in enumerate(PRICE_LEVELS)})


def price_per_m2_model(clean: DataFrame, cutoff: str = "2024-10-01") -> tuple[PlaceMedianPriceModel, DataFrame]:
    """Train on sale listings dated before ``cutoff``; predict price per m2 for the others."""
    rows = price_training_rows(clean)
    train = rows.where(F.col("date") < cutoff)
    test = rows.where(~(F.col("date") < cutoff))
    model = PlaceMedianPriceModel.fit(train)
    return model, model.predict(test)


def _finite(number: Column) -> Column:
    """The number as a double; 0 where it is NULL, NaN or infinite."""
    value = number.cast("double")
    return F.when(F.abs(value) < float("inf"), value).otherwise(0.0)


def likeliest_subtype(kind: Column, probabilities: Column) -> Column:
    """The likeliest of the kind's own codes (ties: smallest), as a struct ``p, less`` with ``less`` the negated code."""
    best = None
    for k, labels in SUBTYPE_LABELS.items():
        codes = [F.struct(F.coalesce(F.get(probabilities, F.lit(c)), F.lit(0.0)).alias("p"), F.lit(-c).alias("less"))
                 for c in labels]
        best = (best if best is not None else F).when(kind == k, F.array_max(F.array(*codes)))
    return best


def subtype_rows(raw: DataFrame) -> DataFrame:
    """Raw documents with their kind's subtype code (NULL when missing or outside the kind's codes)."""
    fields = [(c, "int") for c in sorted(set(SUBTYPE_COLUMN.values()))] + [
        ("subject", "string"), ("body", "string"), ("size", "double"), ("price_million_per_m2", "double"),
        ("rooms", "int"), ("toilets", "int"), ("floors", "int"), ("width", "double"), ("length", "double"),
        ("area", "int")]
    docs = conform_documents(raw.select("doc_id", "deal", "kind", "doc"), fields, with_bad_number=False)
    code = subtype_code(F.col("kind"))
    valid = None
    for k, labels in SUBTYPE_LABELS.items():
        cond = (F.col("kind") == k) & code.isin(*labels)
        valid = cond if valid is None else (valid | cond)
    return docs.select(
        "doc_id", "deal", "kind",
        F.when(valid, code).alias("subtype"),
        F.concat_ws(" ", F.coalesce("subject", F.lit("")), F.coalesce("body", F.lit(""))).alias("text"),
        *[_finite(F.col(c)).alias(c)
          for c in ("size", "price_million_per_m2", "rooms", "toilets", "floors", "width", "length")],
        F.coalesce(F.col("area").cast("string"), F.lit("none")).alias("area"),
    )


def subtype_pipeline() -> Pipeline:
    """Words of subject and body (hashed), kind, district and sizes -> multinomial logistic regression."""
    return Pipeline(stages=[
        Tokenizer(inputCol="text", outputCol="words"),
        HashingTF(inputCol="words", outputCol="tf", numFeatures=1 << 14),
        StringIndexer(inputCol="kind", outputCol="kind_ix", handleInvalid="keep"),
        StringIndexer(inputCol="area", outputCol="area_ix", handleInvalid="keep"),
        OneHotEncoder(inputCols=["kind_ix", "area_ix"], outputCols=["kind_oh", "area_oh"], handleInvalid="keep"),
        VectorAssembler(inputCols=["tf", "kind_oh", "area_oh", "size", "price_million_per_m2", "rooms", "toilets",
                                   "floors", "width", "length"], outputCol="features", handleInvalid="keep"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=60, regParam=0.01, family="multinomial"),
    ])


def subtype_imputation(raw: DataFrame, holdout: float = 0.2, seed: int = 11) -> DataFrame:
    """Predicted subtype codes for raw documents, with held-out evaluation against the feed mode.

    Documents with a known code are split by a hash of doc_id into training and
    held-out rows.  Output: doc_id, deal, kind, known subtype (NULL where
    missing), predicted subtype, its probability, and ``split`` (train,
    holdout or missing).
    """
    rows = subtype_rows(raw)
    u = F.xxhash64(F.lit(seed), "doc_id").bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53))
    rows = rows.withColumn("split", F.when(F.col("subtype").isNull(), "missing").when(u < holdout, "holdout")
                           .otherwise("train"))
    train = rows.where(F.col("split") == "train").withColumn("label", F.col("subtype").cast("double"))
    model = subtype_pipeline().fit(train)
    scored = model.transform(rows).withColumn("_best", likeliest_subtype(F.col("kind"), vector_to_array("probability")))
    return scored.select("doc_id", "deal", "kind", "subtype", (-F.col("_best.less")).alias("predicted_subtype"),
                         F.col("_best.p").alias("probability"), "split")


def location_clusters(clean: DataFrame, k: int = 40, seed: int = 5) -> DataFrame:
    """K-means micro-areas on listing coordinates, with the wards and districts each one spans.

    Rows at (0, 0) are left out.  Output per cluster: centre, listings, distinct
    wards and districts, and mean price per m2 of rows priced above 0.
    """
    rows = clean.where(~((F.col("latitude") == 0) & (F.col("longitude") == 0))).select(
        "list_id", "area_name", "ward_name", "price_million_per_m2", "latitude", "longitude")
    feats = VectorAssembler(inputCols=["latitude", "longitude"], outputCol="features").transform(rows)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(feats)
    assigned = model.transform(feats)
    return assigned.groupBy("cluster").agg(
        F.avg("latitude").alias("center_lat"), F.avg("longitude").alias("center_lon"),
        F.count(F.lit(1)).alias("listings"),
        F.count_distinct("area_name", "ward_name").alias("wards"),
        F.count_distinct("area_name").alias("districts"),
        F.avg(F.when(F.col("price_million_per_m2") > 0, F.col("price_million_per_m2"))).alias("mean_price_per_m2"),
    ).select(F.col("cluster").cast("int").alias("cluster_id"), "center_lat", "center_lon", "listings", "wards",
             "districts", "mean_price_per_m2")
