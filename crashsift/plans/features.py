"""Feature engineering jobs: encoding, scaling, dataset splits and cross-validation folds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashsift.functions.values import level_at
from crashsift.learning.features import (
    CLASSIFIER_FEATURES,
    CLUSTER_FEATURES,
    COORDINATES,
)
from crashsift.operators.encoding import (
    MAX_VOCABULARY_VALUES,
    indicator_columns,
    fit_vocabularies,
    one_hot_encode,
)
from crashsift.operators.scaling import Scaler, fit_scaler, fit_out_of_fold_scalers
from crashsift.operators.selection import (
    column_named,
    columns_derived_from,
    select_required,
)
from crashsift.operators.splitting import (
    NUM_FOLDS,
    TRAIN,
    assign_stratified_folds,
    random_split,
)
from crashsift.operators.summaries import column_summary
from crashsift.plans.inputs import read_clean_reports, read_model_inputs
from crashsift.rules import COLLISION_TYPES, DEFAULT_RULES, SEED, StudyRules
from crashsift.session import cached, create_small_dataframe
from crashsift.sources.outputs import OutputFolder
from crashsift.sources.tables import read_reports


def prepare_classifier_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rules: StudyRules = DEFAULT_RULES,
) -> DataFrame:
    """Build the classifier table from raw reports: seven features and seven one-hot targets.

    Writes ``classifier_table`` and ``classifier_columns``, which lists the feature and target
    names in order. The hour is included for readability but is not a feature.
    """
    targets = indicator_columns("collision_type", COLLISION_TYPES, prefix="type")
    encoded_features = [name for name in CLASSIFIER_FEATURES if name not in COORDINATES]
    column_roles = [
        (role, position, name)
        for role, names in (("feature", CLASSIFIER_FEATURES), ("target", targets))
        for position, name in enumerate(names)
    ]
    df = read_model_inputs(spark, data_dir, rules).withColumns(targets)
    tables = {
        "classifier_table": df.select(
            "row_id", *COORDINATES, "hour", *encoded_features, *targets
        ),
        "classifier_columns": create_small_dataframe(
            spark, column_roles, "role string, position int, name string"
        ),
    }
    output = OutputFolder(spark, output_dir, "prepare_classifier_table")
    return output.write_all(tables)["classifier_table"]


def one_hot_categories(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    max_values: int = MAX_VOCABULARY_VALUES,
) -> DataFrame:
    """One-hot encode severity and collision type using vocabularies fitted on the input.

    The ordered indicator names are stored in each column's metadata and, if ``output_dir`` is set,
    written to the ``flag_names`` table. Raises if there are more than ``max_values`` indicators.
    """
    columns = ["severity", "collision_type"]
    reports_df = select_required(read_reports(spark, data_dir), ["row_id", *columns])
    encoded_df = one_hot_encode(
        reports_df, fit_vocabularies(reports_df, columns, max_values)
    )
    if output_dir:
        names = [
            (field.name, field.metadata["names"]) for field in encoded_df.schema[1:]
        ]
        names_df = create_small_dataframe(
            spark, names, "column_name string, names array<string>"
        )
        OutputFolder(spark, output_dir, "one_hot_categories").write(
            "flag_names", names_df
        )
    return encoded_df


def select_model_columns(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    features: tuple[str, ...] = (*COORDINATES, "hour_sin", "hour_cos", "severity"),
    targets: tuple[str, ...] = ("collision_type",),
    rules: StudyRules = DEFAULT_RULES,
) -> DataFrame:
    """One-hot encode the study table into named columns and select features and targets by name.

    A name matches a column exactly or as a prefix followed by an underscore, so ``severity``
    selects the indicator for each observed severity. Writes ``feature_table`` and ``target_table``,
    and returns each selected column's role, position and mean (null for string columns).
    """
    categorical_columns = ["collision_type", "severity"]
    passthrough_columns = ["datetime_pst", *COORDINATES, "hour", "hour_sin", "hour_cos"]
    output = OutputFolder(spark, output_dir, "select_model_columns")
    with cached(
        read_model_inputs(spark, data_dir, rules).select(
            "row_id", *passthrough_columns, *categorical_columns
        )
    ) as df:
        encoded_df = one_hot_encode(
            df, fit_vocabularies(df, categorical_columns), wide=True
        )
        columns_by_table = {
            f"{role}_table": map(
                column_named, columns_derived_from(encoded_df.drop("row_id"), names)
            )
            for role, names in (("feature", features), ("target", targets))
        }
        tables = {
            name: encoded_df.select("row_id", *columns)
            for name, columns in columns_by_table.items()
        }
        tables = output.write_all(tables)
    feature_means_df = _column_means(tables["feature_table"], "feature")
    return feature_means_df.union(_column_means(tables["target_table"], "target"))


def cluster_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rules: StudyRules = DEFAULT_RULES,
) -> DataFrame:
    """Build clustering features: standardized coordinates and year, cyclic hour, one-hot severity.

    The fitted means and standard deviations are stored in the scaled columns' metadata and, if
    ``output_dir`` is set, written to the ``scaling`` table.
    """
    df = read_model_inputs(spark, data_dir, rules)
    scaler = fit_scaler(df, [*COORDINATES, "year"])
    _write_scaler(spark, scaler, output_dir, "cluster_features")
    features = (*CLUSTER_FEATURES, "year")
    return df.select(
        "row_id", *(scaler.apply(f) if f in scaler.means else f for f in features)
    )


def feature_summary(
    spark: SparkSession, data_dir: str, *, rules: StudyRules = DEFAULT_RULES
) -> DataFrame:
    """Profile the clustering features before fitting: mean, stddev, min, max and missing values."""
    features_df = cluster_features(spark, data_dir, rules=rules).drop("row_id")
    return column_summary(features_df, features_df.columns).drop("filled_rows")


def split_accidents(
    spark: SparkSession,
    data_dir: str,
    *,
    seed: int = SEED,
    rules: StudyRules = DEFAULT_RULES,
) -> DataFrame:
    """Randomly split the clean accidents into reproducible train, validation and test sets.

    Sizes are exact: 20% of the rows for test, 20% of the remainder for validation, and the rest
    for training.
    """
    df = read_clean_reports(spark, data_dir, rules).select("row_id", "collision_type")
    with cached(df.select("row_id")) as row_ids_df:
        split = random_split(row_ids_df, seed=seed)
    return split.apply(df)


def stratified_folds(
    spark: SparkSession,
    data_dir: str,
    *,
    folds: int = NUM_FOLDS,
    seed: int = SEED,
    rules: StudyRules = DEFAULT_RULES,
) -> DataFrame:
    """Randomly assign the clean accidents to folds, stratified by collision type."""
    df = read_clean_reports(spark, data_dir, rules).select("row_id", "collision_type")
    with cached(df) as cached_df:
        fold_assignment = assign_stratified_folds(cached_df, folds=folds, seed=seed)
    return fold_assignment.apply(df)


def scale_by_training_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    seed: int = SEED,
    rules: StudyRules = DEFAULT_RULES,
) -> DataFrame:
    """Standardize coordinates, fitting the scaler on the training split only to avoid data leakage.

    The fitted parameters are stored as described in `cluster_features`.
    """
    df = read_clean_reports(spark, data_dir, rules).select("row_id", *COORDINATES)
    with cached(df) as cached_df:
        df = random_split(cached_df, seed=seed).apply(cached_df)
        scaler = fit_scaler(df.filter(F.col("split") == TRAIN), COORDINATES)
    _write_scaler(spark, scaler, output_dir, "scale_by_training_split")
    return df.select("row_id", "split", *COORDINATES, *map(scaler.apply, COORDINATES))


def scale_by_fold(
    spark: SparkSession,
    data_dir: str,
    *,
    folds: int = NUM_FOLDS,
    seed: int = SEED,
    rules: StudyRules = DEFAULT_RULES,
) -> DataFrame:
    """Standardize coordinates once per held-out fold, fitting each scaler on the other folds."""
    df = read_clean_reports(spark, data_dir, rules).select(
        "row_id", "collision_type", *COORDINATES
    )
    with cached(df) as cached_df:
        fold_assignment = assign_stratified_folds(cached_df, folds=folds, seed=seed)
        df = fold_assignment.apply(cached_df)
        scalers = fit_out_of_fold_scalers(
            df, COORDINATES, "fold", fold_assignment.sizes
        )
    scaled_columns = (
        F.array(*(scaler.apply(axis) for scaler in scalers)).alias(f"{axis}_scaled")
        for axis in COORDINATES
    )
    return df.select("row_id", "fold", *COORDINATES, *scaled_columns)


def _column_means(df: DataFrame, role: str) -> DataFrame:
    dtypes = dict(df.drop("row_id").dtypes)
    means = (
        F.lit(None) if dtype == "string" else F.avg(column_named(name))
        for name, dtype in dtypes.items()
    )
    return (
        df.groupBy(F.lit(role).alias("role"))
        .agg(F.array(*means).cast("array<double>").alias("means"))
        .select("role", F.posexplode("means").alias("place", "mean"))
        .select(
            "role",
            level_at("place", list(dtypes)).cast("string").alias("column_name"),
            (F.col("place") + 1).alias("position"),
            "mean",
        )
    )


def _write_scaler(
    spark: SparkSession, scaler: Scaler, output_dir: str | None, job: str
) -> None:
    if output_dir:
        OutputFolder(spark, output_dir, job).write("scaling", scaler.to_frame(spark))
