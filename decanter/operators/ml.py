"""Models over sale lines, built from MLlib estimators and DataFrame aggregates.

* :func:`location_clusters` groups known sale points into ``k`` regions with
  MLlib k-means, run on the distinct points weighted by their line counts.
* :func:`train_label_model` learns the category label from the words and
  letter groups of category names, trained on the outside labeller's labels
  with multinomial naive Bayes: one aggregation pass over the training rows,
  and wrong labels in the feed only dilute the counts of the right ones.
* :func:`monthly_forecast` takes each city's median month, months without sales included.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, IndexToString, NGram, RegexTokenizer, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decanter.functions import values as V
from decanter.functions.rules import LABELS
from decanter.functions.text import WORD_PATTERN
from decanter.session import checkpoint_root

# --- regional clusters -----------------------------------------------------


def location_clusters(points: DataFrame, k: int = 8, seed: int = 42, max_iter: int = 40) -> tuple[DataFrame, DataFrame]:
    """Cluster (longitude, latitude) points.

    Lines that share a point (sales of one store) are first reduced to one
    row per distinct point with its line count as weight; weighted k-means
    on that set has the same objective as on every line. The weighted set
    is checkpointed once, so the iterations never re-read the raw lines.
    Returns ``(assigned, centres)``: every point with its ``cluster``, and
    one row per cluster with its centre and number of lines.
    """
    checkpoint_root(points.sparkSession)
    weighted = (
        points.groupBy("longitude", "latitude")
        .agg(F.count(F.lit(1)).cast("double").alias("weight"))
        .orderBy("longitude", "latitude")
        .checkpoint()
    )
    assembler = VectorAssembler(inputCols=["longitude", "latitude"], outputCol="features")
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="cluster", weightCol="weight").fit(
        assembler.transform(weighted)
    )
    assigned = model.transform(assembler.transform(points)).drop("features")
    centres = [(i, float(c[0]), float(c[1])) for i, c in enumerate(model.clusterCenters())]
    centre_df = points.sparkSession.createDataFrame(centres, "cluster int, centre_longitude double, centre_latitude double")
    sizes = model.transform(assembler.transform(weighted)).groupBy("cluster").agg(F.sum("weight").cast("bigint").alias("n_points"))
    return assigned, centre_df.join(sizes, "cluster", "left").fillna(0, ["n_points"])


# --- label classifier ------------------------------------------------------


def clean_labels(labels: DataFrame) -> DataFrame:
    """Map feed labels onto the known label names, ignoring case and outer spaces.

    Lines whose label is none of the names (empty or unknown text) are left
    out; a wrong but well-formed label stays and counts as noise.
    """
    names = F.create_map(*[x for name in LABELS for x in (F.lit(name.lower()), F.lit(name))])
    key = F.lower(F.trim(F.col("label")))
    return labels.withColumn("label", names[key]).where(F.col("label").isNotNull())


def label_pipeline(num_features: int = 1 << 16) -> Pipeline:
    """Words (case kept) and four-letter groups of the category name -> label index."""
    words = RegexTokenizer(inputCol="category_name", outputCol="_words", pattern=WORD_PATTERN, gaps=False, toLowercase=False)
    letters = RegexTokenizer(inputCol="category_name", outputCol="_letters", pattern=".", gaps=False, toLowercase=False)
    grams = NGram(n=4, inputCol="_letters", outputCol="_grams")
    both = SQLTransformer(statement="SELECT *, concat(_words, _grams) AS _tokens FROM __THIS__")
    tf = HashingTF(inputCol="_tokens", outputCol="features", numFeatures=num_features)
    nb = NaiveBayes(featuresCol="features", labelCol="_y", weightCol="weight", predictionCol="_p", modelType="multinomial", smoothing=1.0)
    return Pipeline(stages=[words, letters, grams, both, tf, nb])


def latest_pairs(sales: DataFrame, labels: DataFrame) -> DataFrame:
    """(invoice, category_name, label) of invoices with a sale line and a known label, the latest of each."""

    def latest(rows: DataFrame, column: str) -> DataFrame:
        return rows.groupBy("invoice").agg(F.max_by(column, F.struct("arrived_at", "line_id")).alias(column))

    return latest(sales, "category_name").join(latest(clean_labels(labels), "label"), "invoice")


def held_out_predictions(pairs: DataFrame, fold: int = 5) -> DataFrame:
    """(invoice, label, predicted) of the invoices whose CRC-32 is divisible by ``fold``.

    The model learns from the other invoices only. Training rows and predictions are
    distinct category names, so equal names get equal predictions.
    """
    held_out = F.crc32(F.col("invoice").cast("binary")) % fold == 0
    checkpoint_root(pairs.sparkSession)
    pairs = pairs.checkpoint()
    training = pairs.where(~held_out).groupBy("category_name", "label").agg(F.count(F.lit(1)).alias("weight"))
    model = train_label_model(training)
    asked = pairs.where(held_out)
    names = predict_labels(model, asked.select("category_name").distinct()).select("category_name", F.col("label").alias("predicted"))
    return asked.join(names, "category_name").select("invoice", "label", "predicted")


def accuracy(predictions: DataFrame) -> DataFrame:
    """Share of right predictions per label, and over all of them where label is null."""
    right = F.avg((F.col("label") == F.col("predicted")).cast("double"))
    return predictions.rollup("label").agg(F.count(F.lit(1)).alias("n"), right.alias("accuracy"))


@dataclass(frozen=True)
class LabelModel:
    """A fitted feature-and-classifier pipeline and the label of each class index."""

    pipeline: PipelineModel
    labels: tuple[str, ...]


def train_label_model(training: DataFrame) -> LabelModel:
    """Fit on (category_name, label) rows with an optional ``weight`` (default 1)."""
    weight = F.col("weight") if "weight" in training.columns else F.lit(1.0)
    rows = training.select("category_name", "label", weight.cast("double").alias("weight"))
    indexer = StringIndexer(inputCol="label", outputCol="_y").fit(rows)
    return LabelModel(label_pipeline().fit(indexer.transform(rows)), tuple(indexer.labels))


def predict_labels(model: LabelModel, rows: DataFrame) -> DataFrame:
    """Add ``label`` predicted from ``category_name``."""
    scored = model.pipeline.transform(rows)
    named = IndexToString(inputCol="_p", outputCol="label", labels=list(model.labels)).transform(scored)
    return named.drop("_words", "_letters", "_grams", "_tokens", "features", "rawPrediction", "probability", "_p")


# --- forecast --------------------------------------------------------------


def monthly_forecast(totals: DataFrame) -> DataFrame:
    """Each city's total for the month after the feed's last one, from (city, year_month, total).

    The forecast is the median of the city's months since its first sale, and months
    without a sale count as zero. It thus follows how often a city sells as well as
    how much: a city that sells in fewer than half of its months gets zero, and the
    few very large months don't carry the others away. The median also has the
    smallest mean error that a single number can have over the months it is taken from.
    """
    checkpoint_root(totals.sparkSession)
    month = V.month_number(F.to_date(F.concat("year_month", F.lit("-01"))))
    known = totals.select("city", month.alias("month"), F.col("total").cast("double").alias("total")).checkpoint()
    last = known.agg(F.max("month").alias("last"))  # one row
    cities = known.groupBy("city").agg(
        F.min("month").alias("first"), F.collect_list("total").alias("sold"), F.max_by("total", "month").alias("last_total")
    )
    n = F.col("last") - F.col("first") + 1
    every = F.array_sort(F.concat(F.col("sold"), F.array_repeat(F.lit(0.0), (n - F.size("sold")).cast("int"))))
    middle = (F.element_at("every", F.floor((n + 1) / 2).cast("int")) + F.element_at("every", F.floor((n + 2) / 2).cast("int"))) / 2
    return (
        cities.join(F.broadcast(last))
        .withColumn("every", every)
        .select("city", V.month_name(F.col("last") + 1).alias("forecast_month"), middle.alias("forecast"), n.cast("long").alias("n_months"), F.size("sold").cast("long").alias("n_months_sold"), "last_total")
    )
