"""Streaming jobs. Each returns its output table once the stream has caught up.

When rerun with the same ``output_dir``, a job processes only new files. Duplicates and corrections
may arrive years late, so no watermark is set: results never depend on arrival order or batch
boundaries, at the cost of one small RocksDB state entry per ID.
Continuously updated tables are published as versioned snapshots; read them with `read_table`.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashsift.functions.times import parse_validated_timestamp
from crashsift.functions.values import percent
from crashsift.learning.classifiers import NETWORK, score
from crashsift.learning.clusters import assign_clusters
from crashsift.operators import metrics, validation
from crashsift.operators.encoding import with_model_features
from crashsift.operators.selection import exclude_label
from crashsift.operators.versions import REPORT_ID, feed_versions
from crashsift.plans.inputs import CLEAN_COLUMNS
from crashsift.rules import COLLISION_TYPES, DEFAULT_RULES, HOURS, StudyRules
from crashsift.session import create_small_dataframe
from crashsift.sources.models import read_classifiers, read_cluster_models
from crashsift.sources.outputs import OutputFolder
from crashsift.sources.tables import stream_table
from crashsift.streaming import sinks
from crashsift.streaming.corrections import count_changes
from crashsift.streaming.deliveries import deduplicate_stream
from crashsift.streaming.sinks import AVAILABLE_NOW, TriggerConfig

# A message is late when it is sent more than this many hours after its accident.
LATE_AFTER_HOURS = 168


def stream_clean_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
    rules: StudyRules = DEFAULT_RULES,
) -> DataFrame:
    """Validate and clean incoming report messages, emitting each exactly once.

    Appends clean rows to ``clean_messages`` and invalid rows, with their error code, to ``faulty_messages``.
    """
    feed = _read_report_feed(spark, data_dir, pace)
    columns = ("message_id", "sent_at", REPORT_ID, *CLEAN_COLUMNS)
    clean_messages = validation.clean_rows(feed, rules).select(*columns)
    streams = {
        "clean_messages": deduplicate_stream(clean_messages),
        "faulty_messages": deduplicate_stream(validation.faulty_rows(feed, rules)),
    }
    output = OutputFolder(spark, output_dir, "stream_clean_reports")
    return sinks.append_streams(output, streams, pace)["clean_messages"]


def stream_daily_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
    rules: StudyRules = DEFAULT_RULES,
) -> DataFrame:
    """Count the feed's validation errors, unstated types, clean messages and late reports per day.

    Keeps ``daily_audit`` up to date.
    """
    deadline = parse_validated_timestamp("datetime_pst") + F.make_dt_interval(
        hours=F.lit(LATE_AFTER_HOURS)
    )
    is_unstated = F.col("collision_type") == rules.unstated
    valid_category = F.when(is_unstated, "unstated").otherwise("clean")
    messages = validation.with_validation_error(
        _read_report_feed(spark, data_dir, pace), rules
    ).select(
        "message_id",
        F.col("sent_at").cast("date").alias("sent_date"),
        F.coalesce("fault", valid_category).alias("kind"),
        F.when(F.isnull("fault"), F.col("sent_at") > deadline).alias("is_late"),
    )
    categories = (*validation.ERROR_CODES, "unstated", "clean")
    by_day = deduplicate_stream(messages).groupBy("sent_date")
    daily_counts = by_day.agg(
        F.count("*").alias("messages"),
        *(
            F.count_if(F.col("kind") == category).alias(category)
            for category in categories
        ),
        F.count_if("is_late").alias("late"),
    )
    output = OutputFolder(spark, output_dir, "stream_daily_audit")
    return sinks.publish_aggregate(output, "daily_audit", daily_counts, pace)


def stream_hourly_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
    rules: StudyRules = DEFAULT_RULES,
) -> DataFrame:
    """Maintain accident counts by hour and collision type as reports and corrections arrive.

    Keeps ``hourly_counts`` up to date, with all 24 hours for each of the seven types.
    """
    keys = ["hour", "collision_type"]
    combinations = [
        (hour, collision_type) for hour in HOURS for collision_type in COLLISION_TYPES
    ]
    grid = create_small_dataframe(
        spark, combinations, "hour int, collision_type string"
    )
    return sinks.publish_running_counts(
        OutputFolder(spark, output_dir, "stream_hourly_counts"),
        "hourly_counts",
        count_changes(_read_report_versions(spark, data_dir, pace, rules), keys),
        pace,
        keys=keys,
        present=lambda counts: grid.join(counts, keys, "left").fillna(0, ["accidents"]),
    )


def stream_cluster_mix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    models_dir: str | None = None,
    k: int = 2,
    pace: TriggerConfig = AVAILABLE_NOW,
    rules: StudyRules = DEFAULT_RULES,
) -> DataFrame:
    """Assign incoming reports to a saved model's clusters and track each cluster's type distribution.

    Keeps ``cluster_mix`` up to date. The counts are model-specific, so each model needs its own
    output folder.
    """
    models = read_cluster_models(spark, models_dir or data_dir, k)
    output = OutputFolder(spark, output_dir, "stream_cluster_mix")
    output.progress.pin(
        "cluster model", repr([(m.space, m.centres.tolist()) for m in models])
    )
    keys = ["cluster", "collision_type"]
    assigned = assign_clusters(
        with_model_features(_read_report_versions(spark, data_dir, pace, rules)), models
    )
    deltas = count_changes(assigned, keys)
    to_distribution = partial(_compute_cluster_distribution, rules=rules)
    return sinks.publish_running_counts(
        output, "cluster_mix", deltas, pace, keys=keys, present=to_distribution
    )


def stream_type_suggestions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    models_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    rules: StudyRules = DEFAULT_RULES,
) -> DataFrame:
    """Use each saved neural network to predict a type for incoming reports whose type is unstated.

    Appends to ``type_suggestions``.
    """
    models = read_classifiers(spark, models_dir or data_dir, [NETWORK])
    unstated_reports = (
        validation.filter_valid_rows(_read_report_feed(spark, data_dir, pace), rules)
        .filter(F.col("collision_type") == rules.unstated)
        .select("message_id", REPORT_ID, "x", "y", "hour", "severity")
    )
    suggestions = (
        score(with_model_features(deduplicate_stream(unstated_reports)), models)
        .withColumnRenamed("predicted_type", "suggested_type")
        .select("message_id", "model_name", REPORT_ID, "suggested_type", "confidence")
    )
    output = OutputFolder(spark, output_dir, "stream_type_suggestions")
    return sinks.append_streams(output, {"type_suggestions": suggestions}, pace)[
        "type_suggestions"
    ]


def stream_model_accuracy(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Track each classifier's monthly accuracy and loss as its scores arrive.

    Keeps ``monthly_accuracy`` up to date.
    """
    scores = stream_table(spark, data_dir, "submitted_scores", pace.files_per_batch)
    month_start = F.trunc(F.col("scored_at").cast("date"), "month").alias("month_start")
    keys = ["model_name", "row_id"]
    valid_scores = metrics.filter_valid_scores(scores).select(
        *keys, month_start, "is_right", "loss"
    )
    by_month = deduplicate_stream(valid_scores, keys).groupBy(
        "model_name", "month_start"
    )
    monthly_metrics = by_month.agg(*metrics.accuracy_and_loss())
    output = OutputFolder(spark, output_dir, "stream_model_accuracy")
    return sinks.publish_aggregate(output, "monthly_accuracy", monthly_metrics, pace)


def _read_report_feed(
    spark: SparkSession, data_dir: str, pace: TriggerConfig
) -> DataFrame:
    return stream_table(spark, data_dir, "report_feed", pace.files_per_batch)


def _read_report_versions(
    spark: SparkSession, data_dir: str, pace: TriggerConfig, rules: StudyRules
) -> DataFrame:
    rules.require_study_labels()
    versions = feed_versions(_read_report_feed(spark, data_dir, pace), rules)
    return versions.withColumn("hour", F.hour("occurred_at"))


def _compute_cluster_distribution(counts: DataFrame, rules: StudyRules) -> DataFrame:
    share = percent("accidents", F.sum("accidents").over(Window.partitionBy("cluster")))
    labelled_counts = exclude_label(counts, label=rules.unstated)
    return labelled_counts.filter(F.col("accidents") > 0).withColumn("percent", share)
