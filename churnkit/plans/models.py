"""Churn model jobs: split, vectors, scaling, training, cross-validation,
tuning, evaluation, explanation, segmentation and scoring.

The user table comes from the same fused aggregation as the feature job.  It
is laid out deterministically (hash partitions sorted by id) and cached while
several fits reuse it, then released.  Models and held-out predictions are
saved as new runs in the job workspace.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.ml import evaluation, explanation, preparation, training
from churnkit.operators import features
from churnkit.plans.users import forecast_features, user_labels, user_spine
from churnkit.plans.workspace import latest_run, log_version, new_run, register_run, write_table
from churnkit.sources import read_events
from churnkit.spec import FEATURE_COLUMNS


# Users per partition of the model input; a user row is a few numbers.
USERS_PER_PARTITION = 100_000


def _partitions(users: DataFrame) -> int:
    """Partitions for the model input: one per ``USERS_PER_PARTITION`` users.

    Derived from the data alone, so the layout, and with it every seeded fit,
    repeats from run to run in any session."""
    return max(1, -(-users.count() // USERS_PER_PARTITION))


def model_users(spark: SparkSession, tables_dir: str, users: DataFrame | None = None) -> DataFrame:
    """Zero-filled user table with split and fold, in a stable layout."""
    if users is None:
        users = features.user_features(read_events(spark, tables_dir), fill=True)
    users = write_table(spark, tables_dir, "model_input", preparation.split_users(users))
    return preparation.stable_layout(users, _partitions(users))


def _save_model(spark: SparkSession, tables_dir: str, name: str, model: PipelineModel) -> str:
    path = new_run(spark, tables_dir, f"model_{name}")
    model.write().save(path)
    register_run(spark, tables_dir, f"model_{name}", path)
    return path


def load_model(spark: SparkSession, tables_dir: str, name: str) -> PipelineModel | None:
    path = latest_run(spark, tables_dir, f"model_{name}")
    return PipelineModel.load(path) if path else None


def split_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stable 80/20 split of users with three folds (md5 bucket seeded by 42)."""
    users = user_spine(spark, tables_dir)
    return preparation.split_users(users).select("userId", "bucket", "split", "fold")


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six zero-filled features per user as one array, with the label."""
    users = features.user_features(read_events(spark, tables_dir), fill=True)
    return preparation.assemble_features(users)


def scale_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features min-max scaled by the training users."""
    users = features.user_features(read_events(spark, tables_dir), fill=True)
    return preparation.scale_features(preparation.split_users(users))


def _train_and_score(spark: SparkSession, tables_dir: str, name: str,
                     make: Callable[[], object], scale: bool = True,
                     users: DataFrame | None = None) -> DataFrame:
    data = model_users(spark, tables_dir, users).persist()
    try:
        model = training.fit(data.where(F.col("split") == "train"), make(), scale)
        run = f"{name}-{log_version(spark, tables_dir)}"
        _save_model(spark, tables_dir, run, model)
        scored = training.score(model, data.where(F.col("split") == "test"))
        return write_table(spark, tables_dir, f"predictions_{run}", scored)
    finally:
        data.unpersist()


def train_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit logistic regression on train users, save it, score the test users."""
    return _train_and_score(spark, tables_dir, "logistic", training.logistic)


def train_random_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the 50-tree random forest on train users, save it, score the test users."""
    return _train_and_score(spark, tables_dir, "random_forest", training.random_forest)


def train_gbt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit gradient-boosted trees on train users, save them, score the test users."""
    return _train_and_score(spark, tables_dir, "gbt", training.gbt)


def train_naive_bayes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit multinomial naive Bayes on unscaled features, score the test users."""
    return _train_and_score(spark, tables_dir, "naive_bayes", training.naive_bayes, scale=False)


_TRAIN_JOBS = {"logistic": train_logistic, "random_forest": train_random_forest, "gbt": train_gbt}


def _latest_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out predictions of each compared model, from its latest training run on the log as it is."""
    parts, version = [], log_version(spark, tables_dir)
    for name, job in _TRAIN_JOBS.items():
        path = latest_run(spark, tables_dir, f"predictions_{name}-{version}")
        pred = spark.read.parquet(path) if path else job(spark, tables_dir)
        parts.append(pred.select(F.lit(name).alias("model"), "userId", "label", "prediction"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def classification_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy and weighted / per-class precision, recall and F1 of each model."""
    return evaluation.classification_metrics(_latest_predictions(spark, tables_dir), ["model"])


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label x prediction counts of each model on the test users."""
    return evaluation.confusion_matrix(_latest_predictions(spark, tables_dir), ["model"])


def feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Importance and rank of the six features in the evaluated random forest."""
    run = f"random_forest-{log_version(spark, tables_dir)}"
    model = load_model(spark, tables_dir, run)
    if model is None:
        train_random_forest(spark, tables_dir)
        model = load_model(spark, tables_dir, run)
    rows = training.feature_importance(model)
    return spark.createDataFrame(rows, "feature string, importance double, rank int")


def majority_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of predicting that nobody churns on the test users."""
    users = preparation.split_users(user_labels(spark, tables_dir))
    return evaluation.majority_baseline(users.where(F.col("split") == "test"))


def cross_validate_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model and fold: fit and evaluation user counts and weighted F1."""
    data = model_users(spark, tables_dir).persist()
    try:
        train = data.where(F.col("split") == "train")
        rows = []
        for name, make in training.MODELS.items():
            for r in training.cross_validate(train, make):
                rows.append((name, r.fold, r.n_fit_users, r.n_eval_users, r.f1))
    finally:
        data.unpersist()
    return spark.createDataFrame(
        rows, "model string, fold int, n_fit_users bigint, n_eval_users bigint, f1 double")


def train_churn_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-validate, refit and compare the three models; save the best.

    Writes the comparison table and each model's held-out predictions, and
    saves the model with the highest held-out weighted F1 (ties to the earlier
    name) together with its scaling as the selected churn model.
    """
    data = model_users(spark, tables_dir).persist()
    try:
        train = data.where(F.col("split") == "train")
        test = data.where(F.col("split") == "test")
        n_train, n_test = train.count(), test.count()
        rows, models, version = [], {}, log_version(spark, tables_dir)
        for name, make in training.MODELS.items():
            cv = training.mean_f1(training.cross_validate(train, make))
            model = training.fit(train, make())
            scored = training.score(model, test)
            run = f"{name}-{version}"
            _save_model(spark, tables_dir, run, model)
            write_table(spark, tables_dir, f"predictions_{run}", scored)
            test_f1 = evaluation.classification_metrics(scored).collect()[0]["weighted_f1"]
            rows.append([name, cv, test_f1, n_train, n_test])
            models[name] = model
    finally:
        data.unpersist()
    best = None
    for r in rows:
        if r[2] is not None and (best is None or r[2] > best[2]):
            best = r
    best_name = best[0] if best else rows[0][0]
    _save_model(spark, tables_dir, "selected", models[best_name])
    table = spark.createDataFrame(
        [(r[0], r[1], r[2], r[3], r[4], r[0] == best_name) for r in rows],
        "model string, cv_f1 double, test_f1 double, n_train bigint, n_test bigint, selected boolean")
    return write_table(spark, tables_dir, "model_comparison", table)


def _selected_model(spark: SparkSession, tables_dir: str) -> PipelineModel:
    """The saved selected churn model, trained now if there is none yet."""
    model = load_model(spark, tables_dir, "selected")
    if model is None:
        train_churn_models(spark, tables_dir)
        model = load_model(spark, tables_dir, "selected")
    return model


def score_user_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every user with the saved selected churn model; written as the scores table."""
    model = _selected_model(spark, tables_dir)
    users = features.user_features(read_events(spark, tables_dir), fill=True)
    return write_table(spark, tables_dir, "churn_scores", training.score(model, users))


def explain_user_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each feature raises or lowers every user's churn probability; written as the explanations table.

    A feature's usual value is its mean over the training users.
    """
    model = _selected_model(spark, tables_dir)
    users = write_table(spark, tables_dir, "explained_users", preparation.split_users(features.user_features(read_events(spark, tables_dir), fill=True)))
    means = users.where("split = 'train'").agg(*(F.coalesce(F.avg(c), F.lit(0.0)).alias(c) for c in FEATURE_COLUMNS)).first().asDict()
    return write_table(spark, tables_dir, "score_explanations", explanation.explain_scores(model, users, means))


def _grid_search(spark: SparkSession, tables_dir: str, name: str, classifier, param, values) -> list[tuple]:
    """Cross-validate one parameter's candidates, refit the best, score it on test users."""
    grid = ParamGridBuilder().addGrid(param, list(values)).build()
    data = model_users(spark, tables_dir).persist()
    try:
        train = data.where(F.col("split") == "train")
        test = data.where(F.col("split") == "test")
        cv_model = training.grid_search(train, classifier, grid, parallelism=len(grid))
        best_i = max(range(len(grid)), key=lambda i: (cv_model.avgMetrics[i], -i))
        _save_model(spark, tables_dir, name, cv_model.bestModel)
        test_f1 = evaluation.classification_metrics(
            training.score(cv_model.bestModel, test)).collect()[0]["weighted_f1"]
    finally:
        data.unpersist()
    return [(v, float(cv_model.avgMetrics[i]), i == best_i, test_f1 if i == best_i else None)
            for i, v in enumerate(values)]


def tune_logistic_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pick the logistic regression penalty (0 or 0.1) by cross-validated weighted F1."""
    lr = training.logistic()
    rows = _grid_search(spark, tables_dir, "logistic_tuned", lr, lr.regParam, (0.0, 0.1))
    return spark.createDataFrame(rows, "reg_param double, cv_f1 double, best boolean, test_f1 double")


def tune_random_forest_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pick the random forest bin count (16 or 32) by cross-validated weighted F1."""
    rf = training.random_forest()
    rows = _grid_search(spark, tables_dir, "random_forest_tuned", rf, rf.maxBins, (16, 32))
    return spark.createDataFrame(rows, "max_bins int, cv_f1 double, best boolean, test_f1 double")


def select_model_on_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Choose the model on a validation set (buckets 60-79); report its untouched test F1."""
    data = model_users(spark, tables_dir).persist()
    try:
        b = F.col("bucket")
        train, val, test = data.where(b < 60), data.where((b >= 60) & (b < 80)), data.where(b >= 80)
        n_train, n_val, n_test = train.count(), val.count(), test.count()
        rows = []
        for name, make in training.MODELS.items():
            model = training.fit(train, make())
            val_f1 = evaluation.classification_metrics(training.score(model, val)).collect()[0]["weighted_f1"]
            test_f1 = evaluation.classification_metrics(training.score(model, test)).collect()[0]["weighted_f1"]
            rows.append([name, val_f1, test_f1])
    finally:
        data.unpersist()
    best = None
    for r in rows:
        if r[1] is not None and (best is None or r[1] > best[1]):
            best = r
    best_name = best[0] if best else None
    return spark.createDataFrame(
        [(r[0], r[1], r[2], r[0] == best_name, n_train, n_val, n_test) for r in rows],
        "model string, val_f1 double, test_f1 double, selected boolean, "
        "n_train bigint, n_val bigint, n_test bigint")


def segment_users(spark: SparkSession, tables_dir: str, k: int = 4) -> DataFrame:
    """Four behavioural segments by k-means over the train-scaled features of all users."""
    users = features.user_features(read_events(spark, tables_dir), fill=True)
    split = write_table(spark, tables_dir, "segment_input", preparation.split_users(users))
    split = preparation.stable_layout(split, _partitions(split))
    vec = preparation.assembler().transform(split)
    scaled = preparation.scaler().fit(vec.where(F.col("split") == "train")).transform(vec).persist()
    try:
        km = KMeans(featuresCol="features", predictionCol="segment", k=k, maxIter=20, seed=42,
                    tol=0.0).fit(scaled)
        out = km.transform(scaled).select("userId", F.col("segment").cast("int"),
                                          F.col("label").cast("int"))
        return write_table(spark, tables_dir, "user_segments", out)
    finally:
        scaled.unpersist()


def forecast_churn_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Random forest on leak-free cutoff features, predicting later cancellations."""
    users = forecast_features(read_events(spark, tables_dir))
    return _train_and_score(spark, tables_dir, "forecast_random_forest", training.random_forest,
                            users=users)
