"""Learning from the pair statistics: a collocation classifier and word vectors.

Both are Spark ML estimators over DataFrames built from the pipeline's
tables, so training data is never gathered on one machine.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from collocate.functions.score import llr_score, valid_table
from collocate.operators.ranking import rank_all

PAIR = ["lang", "w1", "w2"]
FEATURES = ["log_c12", "log_c1", "log_c2", "pmi", "log1p_llr", "max_log1p_llr",
            "decades_scored", "scored"]


def pooled_pair_features(stats: DataFrame) -> DataFrame:
    """Per (lang, w1, w2): count and score features over all its decades.

    ``stats`` holds complete pair statistics per decade (c12, c1, c2, n).
    Counts are pooled over decades and scored again; the best decade score
    and the number of decades with a valid table are added.
    """
    per_decade = stats.withColumn("llr", F.when(valid_table(), llr_score()))
    pooled = (per_decade.groupBy(*PAIR)
              .agg(F.sum("c12").alias("c12"), F.sum("c1").alias("c1"), F.sum("c2").alias("c2"),
                   F.sum("n").alias("n"), F.max("llr").alias("max_llr"),
                   F.count("llr").alias("decades_scored")))
    llr = F.when(valid_table(), llr_score())
    return pooled.select(
        *PAIR,
        F.log1p(F.col("c12").cast("double")).alias("log_c12"),
        F.log1p(F.col("c1").cast("double")).alias("log_c1"),
        F.log1p(F.col("c2").cast("double")).alias("log_c2"),
        F.coalesce(F.log(F.try_divide(F.col("c12").cast("double") * F.col("n").cast("double"),
                                      F.col("c1").cast("double") * F.col("c2").cast("double"))),
                   F.lit(0.0)).alias("pmi"),
        F.coalesce(F.log1p(llr), F.lit(0.0)).alias("log1p_llr"),
        F.coalesce(F.log1p(F.col("max_llr")), F.lit(0.0)).alias("max_log1p_llr"),
        F.col("decades_scored").cast("double").alias("decades_scored"),
        F.lit(1.0).alias("scored"))


def labeled_examples(labels: DataFrame, features: DataFrame) -> DataFrame:
    """Judged pairs with a label, their features (zeros when never counted) and
    a fixed train/test split drawn from a hash of the pair."""
    known = labels.where(F.col("label").isNotNull()).select(*PAIR, "label")
    joined = known.join(features, PAIR, "left").fillna(0.0, subset=FEATURES)
    bucket = F.pmod(F.xxhash64(*PAIR), F.lit(5))
    return joined.withColumn("split", F.when(bucket == 0, F.lit("test")).otherwise(F.lit("train")))


def train_classifier(examples: DataFrame, reg: float = 0.01):
    """Fit scaler + logistic regression on the training split; returns the stages."""
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="raw_features")
    train = assembler.transform(examples.where(F.col("split") == "train"))
    scaler = StandardScaler(inputCol="raw_features", outputCol="features",
                            withMean=True, withStd=True).fit(train)
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg,
                               maxIter=200).fit(scaler.transform(train)
                                                .withColumn("label", F.col("label").cast("double")))
    return assembler, scaler, model


def classify_pairs(examples: DataFrame, reg: float = 0.01) -> DataFrame:
    """Train on the training split and predict every judged pair.

    Returns lang, w1, w2, label, split, probability (of being a collocation)
    and prediction.
    """
    assembler, scaler, model = train_classifier(examples, reg)
    scored = model.transform(scaler.transform(assembler.transform(examples)))
    return scored.select(*PAIR, "label", "split",
                         F.get(vector_to_array(F.col("probability")), 1).alias("probability"),
                         F.col("prediction").cast("int").alias("prediction"))


def ppmi_pairs(bigrams: DataFrame, unigrams: DataFrame, totals: DataFrame) -> DataFrame:
    """Positive pointwise mutual information of pairs pooled over decades."""
    pairs = bigrams.groupBy(*PAIR).agg(F.sum("c12").alias("c12"))
    words = unigrams.groupBy("lang", "word").agg(F.sum("c").alias("c"))
    n = totals.groupBy("lang").agg(F.sum("n").alias("n"))
    first = words.select("lang", F.col("word").alias("w1"), F.col("c").alias("c1"))
    second = words.select("lang", F.col("word").alias("w2"), F.col("c").alias("c2"))
    joined = pairs.join(first, ["lang", "w1"]).join(second, ["lang", "w2"]).join(n, "lang")
    pmi = F.log(F.col("c12").cast("double") * F.col("n").cast("double")
                / (F.col("c1").cast("double") * F.col("c2").cast("double")))
    return joined.select(*PAIR, "c12", pmi.alias("pmi")).where(F.col("pmi") > 0)


def word_vectors(ppmi: DataFrame, rank: int = 16, iterations: int = 10,
                 reg: float = 0.05, seed: int = 7) -> DataFrame:
    """Dense vectors per (lang, word) by factorizing the PPMI matrix with ALS.

    Word ids are numbered with ``rank_all`` (no vocabulary on the driver).  A
    word's vector is its first-word factor concatenated with its second-word
    factor, so words with similar left and right contexts end up close.
    """
    vocab = (ppmi.select("lang", F.col("w1").alias("word"))
             .union(ppmi.select("lang", F.col("w2").alias("word"))).distinct())
    ids = (rank_all(vocab, [], ["lang", "word"], "id")
           .withColumn("id", F.col("id").cast("int")))  # the factorization takes 32-bit ids
    left = ids.select("lang", F.col("word").alias("w1"), F.col("id").alias("u"))
    right = ids.select("lang", F.col("word").alias("w2"), F.col("id").alias("i"))
    ratings = ppmi.join(left, ["lang", "w1"]).join(right, ["lang", "w2"])
    als = ALS(rank=rank, maxIter=iterations, regParam=reg, userCol="u", itemCol="i",
              ratingCol="pmi", nonnegative=False, seed=seed, coldStartStrategy="drop")
    model = als.fit(ratings)
    users = model.userFactors.select(F.col("id").alias("u"), F.col("features").alias("f1"))
    items = model.itemFactors.select(F.col("id").alias("i"), F.col("features").alias("f2"))
    zeros = F.array_repeat(F.lit(0.0).cast("float"), rank)
    vectors = (ids.join(users, ids["id"] == users["u"], "left")
               .join(items, ids["id"] == items["i"], "left")
               .select("lang", "word", F.concat(F.coalesce("f1", zeros), F.coalesce("f2", zeros))
                       .cast("array<double>").alias("vector")))
    return vectors
