"""Queries that train individual classifiers on the phones table."""

from contextlib import suppress

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tiercast.layout import DEFAULT_SEED, PHONE_LAYOUT
from tiercast.models import (
    Classifier,
    KernelSvm,
    LogisticRegression,
    NearestMean,
    RandomForest,
    SparkMLClassifier,
)
from tiercast.models.forest_model import importance_rank
from tiercast.models.grouped import fit_per_group
from tiercast.models.logistic import MULTINOMIAL, fit_together
from tiercast.models.training import NoTrainingRows, training_set
from tiercast.operators.split import IS_TRAINING
from tiercast.queries.inputs import PHONE_KEY, read_split_phones, read_usable_phones
from tiercast.storage.scratch import new_temp_path
from tiercast.storage.tables import read_table, create_local_df, overwrite_table

BASELINE_TREE_DEPTH = 8

_BINARY_COEFFICIENTS_SCHEMA = (
    "feature string, feature_mean double, feature_scale double, weight double, intercept double, objective double, "
    "n_rows bigint, n_positive bigint"
)


def logistic_regression(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a logistic regression with standardised features on the training split, and score both splits."""
    return _fit_and_predict(read_split_phones(spark, sf_dir), MULTINOMIAL)


def random_forest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a 300-tree random forest on the training split, and score both splits."""
    return _fit_and_predict(read_split_phones(spark, sf_dir), RandomForest())


def rbf_svm(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit an RBF-kernel SVM on the training split, and score both splits."""
    return _fit_and_predict(read_split_phones(spark, sf_dir), KernelSvm())


def logistic_coefficients(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a logistic regression on all usable phones and return its scaling, weights, intercepts and objective."""
    with training_set(
        read_usable_phones(spark, sf_dir), PHONE_LAYOUT.features, PHONE_LAYOUT.target
    ) as training:
        (fit,) = fit_together(training, [MULTINOMIAL])
    return fit.model.coefficients(spark, PHONE_LAYOUT.target).withColumn(
        "objective", lit(fit.objective)
    )


def two_class_logistic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one-vs-rest coefficients for the highest price range, or no rows unless both classes are present."""
    phones = read_usable_phones(spark, sf_dir).withColumn(
        "is_dearest", col(PHONE_LAYOUT.target) == max(PHONE_LAYOUT.classes)
    )
    with suppress(NoTrainingRows), training_set(
        phones, PHONE_LAYOUT.features, "is_dearest"
    ) as training:
        if len(training.classes) == 2:
            (fit,) = fit_together(training, [LogisticRegression()])
            weights = (
                fit.model.coefficients(spark, "is_dearest")
                .filter("is_dearest")
                .drop("is_dearest")
            )
            fit_stats = {
                "objective": fit.objective,
                "n_rows": training.n_rows,
                "n_positive": training.class_sizes()[1],
            }
            result_df = weights.withColumns(
                {name: lit(value) for name, value in fit_stats.items()}
            )
            return result_df.to(StructType.fromDDL(_BINARY_COEFFICIENTS_SCHEMA))
    return create_local_df(spark, [], _BINARY_COEFFICIENTS_SCHEMA)


def forest_importance_rank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the features by the random forest's impurity-based feature importance."""
    train_df = read_split_phones(spark, sf_dir).filter(IS_TRAINING)
    return importance_rank(
        spark, RandomForest().fit(train_df, PHONE_LAYOUT.features, PHONE_LAYOUT.target)
    )


def custom_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the requests with a nearest-centroid classifier, using the same interface as the default candidates."""
    classifier = NearestMean()
    requests = read_table(spark, sf_dir, "phone_requests")
    try:
        scored = classifier.fit(
            read_usable_phones(spark, sf_dir),
            PHONE_LAYOUT.features,
            PHONE_LAYOUT.target,
        ).predict(requests)
    except NoTrainingRows:
        scored = requests.withColumn("predicted", lit(None).cast("bigint"))
    return scored.select(
        "id",
        lit(classifier.name).alias("model_name"),
        col("predicted").alias(PHONE_LAYOUT.target),
    )


def mllib_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit an MLlib decision tree through the common interface as a random forest baseline, and score both splits."""
    tree = DecisionTreeClassifier(maxDepth=BASELINE_TREE_DEPTH, seed=DEFAULT_SEED)
    return _fit_and_predict(
        read_split_phones(spark, sf_dir), SparkMLClassifier("decision_tree", tree)
    )


def logistic_per_maker(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit and save one logistic regression per maker, and return each model's training metrics."""
    models = fit_per_group(
        read_usable_phones(spark, sf_dir),
        "maker",
        PHONE_LAYOUT.features,
        PHONE_LAYOUT.target,
    )
    saved_df = overwrite_table(models, f"{new_temp_path(spark, 'maker-models')}/models")
    return saved_df.selectExpr(
        "maker",
        "n_rows",
        "bigint(size(classes)) AS n_classes",
        "objective",
        "train_accuracy",
    )


def _fit_and_predict(split_df: DataFrame, classifier: Classifier) -> DataFrame:
    model = classifier.fit(
        split_df.filter(IS_TRAINING), PHONE_LAYOUT.features, PHONE_LAYOUT.target
    )
    return model.predict(split_df).selectExpr(
        *PHONE_KEY, "split", f"{PHONE_LAYOUT.target} AS actual", "predicted"
    )
