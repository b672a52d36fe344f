"""Split users and turn the user table into model vectors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import MinMaxScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.functions import id_bucket
from churnkit.spec import FEATURE_COLUMNS


def split_users(users: DataFrame, seed: int = 42, train_below: int = 80,
                folds: int = 3, key: str = "userId", method: str = "hash") -> DataFrame:
    """Add ``bucket`` (0-99), ``split`` ('train'/'test') and ``fold`` (bucket mod ``folds``).

    With ``method="hash"`` the bucket hashes the id with the seed, so the split
    is stable across runs, partitionings and row orders, and a user never
    changes sides when other users are added.  ``method="random"`` draws the
    bucket from ``rand(seed)`` instead, which, like ``randomSplit``, depends on
    how the rows are partitioned.  Neither is stratified by label.
    """
    if method == "hash":
        b = id_bucket(key, seed)
    elif method == "random":
        b = F.floor(F.rand(seed) * 100).cast("int")
    else:
        raise ValueError(f"unknown split method {method!r}")
    return (users.withColumn("bucket", b)
            .withColumn("split", F.when(F.col("bucket") < train_below, "train").otherwise("test"))
            .withColumn("fold", (F.col("bucket") % folds).cast("int")))


def assembler(columns: Sequence[str] = FEATURE_COLUMNS, output: str = "features_vec") -> VectorAssembler:
    return VectorAssembler(inputCols=list(columns), outputCol=output, handleInvalid="error")


def scaler(input_col: str = "features_vec", output: str = "features") -> MinMaxScaler:
    """Min-max scaling to [0, 1] fit on the rows it is fit on; a constant feature gives 0.5."""
    return MinMaxScaler(inputCol=input_col, outputCol=output)


def assemble_features(users: DataFrame, columns: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """``userId, label, features``: the zero-filled features as an array of doubles."""
    vec = assembler(columns).transform(users)
    return vec.select("userId", F.col("label").cast("int"),
                      vector_to_array("features_vec").alias("features"))


def scale_features(split: DataFrame, columns: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """Scale each feature by the train users' min and max; test values are not clipped."""
    vec = assembler(columns).transform(split)
    model = scaler().fit(vec.where(F.col("split") == "train"))
    return model.transform(vec).select(
        "userId", "split", F.col("label").cast("int"),
        vector_to_array("features").alias("scaled"))


def stable_layout(df: DataFrame, partitions: int, key: str = "userId") -> DataFrame:
    """Hash-partition by id and sort within partitions.

    Seeded tree ensembles sample rows per partition in row order, so a fixed
    layout makes a seeded fit repeatable whatever the input files look like.
    """
    return df.repartition(partitions, key).sortWithinPartitions(key)
