"""A regression model of a protein's expression level from its sequence and physical
properties, trained on proteins with measured metrics and used to score the rest.

Features are computed with Spark expressions: sequence length, the fraction of each of
the twenty standard amino acids, molecular weight, isoelectric point and the structure
type. A random forest regressor (trees grown in parallel) is fitted on a random 80% of
labelled proteins;
the other 20% give the held-out error reported with every prediction.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaylake.functions.text import normalize_label, normalize_sequence
from assaylake.operators.ordering import materialize

#: The twenty standard amino acids, by one-letter code.
AMINO_ACIDS = "ACDEFGHIKLMNPQRSTVWY"


def protein_features(proteins: DataFrame) -> DataFrame:
    """Numeric features per protein row (expects sequence, weight, pI and structure type)."""
    # A column of its own, so that it is worked out once and not for every amino acid.
    proteins = proteins.withColumn("_seq", normalize_sequence("sequence"))
    seq = F.col("_seq")
    length = F.coalesce(F.length(seq), F.lit(0)).cast("double")
    cols = [
        F.col("protein_id"),
        length.alias("seq_length"),
        *[
            F.when(length > 0, (length - F.length(F.replace(seq, F.lit(aa), F.lit("")))) / length)
            .otherwise(F.lit(0.0))
            .alias(f"frac_{aa}")
            for aa in AMINO_ACIDS
        ],
        F.col("molecular_weight_da").cast("double").alias("molecular_weight_da"),
        F.col("theoretical_pi").cast("double").alias("theoretical_pi"),
        F.coalesce(normalize_label("structure_type"), F.lit("unknown")).alias("structure"),
    ]
    extra = [c for c in proteins.columns if c == "label"]
    return proteins.select(*cols, *extra)


FEATURES = ["seq_length", *[f"frac_{aa}" for aa in AMINO_ACIDS], "weight_f", "pi_f", "structure_vec"]


def train_and_score(proteins: DataFrame, label: str = "expression_level_mg_L", seed: int = 11, num_trees: int = 40) -> DataFrame:
    """Fit on labelled rows, score every row; returns predictions with held-out RMSE and R²."""
    lab = F.col(label)
    # Every pipeline stage passes over the features; compute them once.
    data = materialize(
        protein_features(
            proteins.withColumn("label", F.when(lab.isNotNull() & ~F.isnan(lab) & ~lab.isin(float("inf"), float("-inf")), lab))
        )
    )
    labelled = data.where(F.col("label").isNotNull())
    train, holdout = labelled.randomSplit([0.8, 0.2], seed=seed)
    pipeline = Pipeline(
        stages=[
            Imputer(inputCols=["molecular_weight_da", "theoretical_pi"], outputCols=["weight_f", "pi_f"], strategy="median"),
            StringIndexer(inputCol="structure", outputCol="structure_idx", handleInvalid="keep"),
            OneHotEncoder(inputCols=["structure_idx"], outputCols=["structure_vec"], handleInvalid="keep"),
            VectorAssembler(inputCols=FEATURES, outputCol="features"),
            RandomForestRegressor(featuresCol="features", labelCol="label", numTrees=num_trees, maxDepth=8, seed=seed),
        ]
    )
    model = pipeline.fit(train)
    scored_holdout = model.transform(holdout)
    ev = RegressionEvaluator(labelCol="label", predictionCol="prediction")
    rmse = ev.setMetricName("rmse").evaluate(scored_holdout) if not holdout.isEmpty() else None
    r2 = ev.setMetricName("r2").evaluate(scored_holdout) if not holdout.isEmpty() else None
    holdout_ids = holdout.select("protein_id", F.lit(True).alias("_held"))
    train_ids = train.select("protein_id", F.lit(True).alias("_train"))
    scored = model.transform(data).join(holdout_ids, "protein_id", "left").join(train_ids, "protein_id", "left")
    split = F.when(F.col("_held").isNotNull(), "holdout").when(F.col("_train").isNotNull(), "train").otherwise("unlabelled")
    return scored.select(
        "protein_id",
        F.col("label").alias("expression_level"),
        F.col("prediction").alias("predicted_expression_level"),
        split.alias("split"),
        F.lit(rmse).cast("double").alias("holdout_rmse"),
        F.lit(r2).cast("double").alias("holdout_r2"),
    )
