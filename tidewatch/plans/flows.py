"""Jobs over the raw network-flow export: cleaning, features, quality and saved-model scoring.

Every job takes the folder holding the tables and returns a DataFrame.  Flow
features arrive as text; they are cleaned by one projection
(:func:`tidewatch.operators.cleaning.clean_flows`), which keeps every row,
repeated rows included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.functions.arrays import minmax_scale_array
from tidewatch.functions.text import (
    benign_flag,
    fill_missing,
    fill_missing_label,
    parse_number,
    strip_spaces,
    value_class_of_trimmed,
)
from tidewatch.operators import classification as clf
from tidewatch.operators import features as feat
from tidewatch.operators import inference as inf
from tidewatch.operators import scoring as sc
from tidewatch.operators.cleaning import FLOW_FEATURES, clean_flows, clean_table
from tidewatch.operators.incidents import with_incidents
from tidewatch.sources.models import Autoencoder, load_model
from tidewatch.sources.tables import broadcast_if_small, materialise, read_table, spread, with_one_row
from tidewatch.workspace import new_work_dir

FLOW_MODEL = "flows-tiny-v1"


def flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flow_records")


# --- cleaning, step by step -----------------------------------------------------

def trim_flow_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature and label text with surrounding spaces removed; tabs and inner spaces kept."""
    return flows(spark, data_dir).select(
        "flow_id", *[strip_spaces(c).alias(c) for c in FLOW_FEATURES + ["label"]])


def fill_missing_flow_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trimmed labels with null or NaN replaced by the text 0."""
    return flows(spark, data_dir).select(
        "flow_id", F.col("label").alias("raw_label"), fill_missing_label("label").alias("label"))


def binarize_flow_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benign flag: 1 only for a label that trims to exactly BENIGN."""
    return flows(spark, data_dir).select(
        "flow_id", F.col("label").alias("raw_label"), benign_flag("label").alias("is_benign"))


def cast_flow_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty features read as doubles; malformed text gives null."""
    return flows(spark, data_dir).select("flow_id", *[parse_number(c).alias(c) for c in FLOW_FEATURES])


def fill_missing_flow_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features as doubles with null and NaN replaced by 0; infinities kept."""
    return flows(spark, data_dir).select(
        "flow_id", *[fill_missing(parse_number(c)).alias(c) for c in FLOW_FEATURES])


def replace_infinite_flow_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully cleaned features: missing values 0, infinities +-1e10, other values kept."""
    return clean_table(flows(spark, data_dir), FLOW_FEATURES, keep=("flow_id",))


def clean_flow_records(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the export (no row dropped) and write it as a new Parquet table; returns the written table."""
    out_dir = out_dir or new_work_dir(spark, "clean_flow_records")
    clean_flows(flows(spark, data_dir)).write.parquet(out_dir)
    return spark.read.parquet(out_dir)


# --- features --------------------------------------------------------------------

def assemble_flow_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cleaned flow's twenty features as one array, table order."""
    return clean_flows(flows(spark, data_dir)).select(
        "flow_id", "label", F.array(*FLOW_FEATURES).alias("features"))


def flow_feature_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum and maximum of every cleaned feature, in one aggregate pass."""
    return feat.feature_ranges(clean_flows(flows(spark, data_dir)), FLOW_FEATURES)


def scaled_flows(spark: SparkSession, data_dir: str, keep=("flow_id",)) -> tuple[DataFrame, feat.MinMaxScaler]:
    clean = clean_flows(flows(spark, data_dir), keep=tuple(keep))
    scaler = feat.fit_minmax(clean, FLOW_FEATURES)
    return feat.apply_minmax(clean, scaler, "scaled").select(*keep, "scaled"), scaler


def scale_flow_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features scaled to [0, 1] by their own minimum and maximum over the table."""
    return scaled_flows(spark, data_dir)[0]


def flow_model(spark: SparkSession, data_dir: str, model_id: str = FLOW_MODEL) -> Autoencoder:
    return load_model(read_table(spark, data_dir, "model_specs"), read_table(spark, data_dir, "model_tensors"),
                      model_id)


def model_inputs(clean: DataFrame, model: Autoencoder, out: str = "scaled") -> DataFrame:
    """Cleaned features in the model's feature order, scaled by its saved scaler (no clipping)."""
    cols = [F.col(c) for c in model.feature_names]
    if model.scaler_min is None:
        return clean.withColumn(out, F.array(*cols))
    return clean.withColumn(out, minmax_scale_array(cols, model.scaler_min, model.scaler_max))


def scale_flows_with_saved_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features scaled by the minimum and maximum saved with the flow model."""
    model = flow_model(spark, data_dir)
    return model_inputs(clean_flows(flows(spark, data_dir), keep=("flow_id",)), model).select("flow_id", "scaled")


def assign_flow_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten training clients from a hash of each row's stored values."""
    raw = flows(spark, data_dir)
    return feat.assign_clients(raw, 10).select("flow_id", "client_id")


def enrolled_sensor_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flows per enrolled sensor that was in service at the flow's start."""
    return enrolled_client_flows(spark, data_dir, summary=True)


def enrolled_client_flows(spark: SparkSession, data_dir: str, summary: bool = False) -> DataFrame:
    """Flows of enrolled, in-service sensors (``summary``: one row per enrolled sensor)."""
    sensors = read_table(spark, data_dir, "sensors").filter("enrolled")
    s = broadcast_if_small(sensors.select(F.col("sensor_id").alias("s_id"), "installed_at", "retired_at"))
    f = flows(spark, data_dir).filter(F.col("sensor_id").isNotNull())
    joined = f.join(s, (f["sensor_id"] == s["s_id"]) & (s["installed_at"] <= f["start_time"])
                    & (s["retired_at"].isNull() | (s["retired_at"] > f["start_time"])), "inner") \
        .drop("s_id", "installed_at", "retired_at")
    if not summary:
        return joined
    per = joined.groupBy("sensor_id").agg(F.count(F.lit(1)).alias("n_flows"),
                                         F.min("start_time").alias("first_start"),
                                         F.max("start_time").alias("last_start"))
    return sensors.select("sensor_id", "site").join(per, "sensor_id", "left").select(
        "sensor_id", "site", F.coalesce("n_flows", F.lit(0)).cast("long").alias("n_flows"),
        "first_start", "last_start")


# --- label balance and quality ---------------------------------------------------

def flow_label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per trimmed label, with the benign flag and share of the table."""
    per = flows(spark, data_dir).groupBy(strip_spaces("label").alias("label_text")) \
        .agg(F.count(F.lit(1)).alias("n_rows"))
    total = per.agg(F.sum("n_rows").alias("_total"))
    return with_one_row(per, total).select(
        "label_text", F.when(F.col("label_text") == "BENIGN", 1).otherwise(0).alias("is_benign"),
        "n_rows", (F.col("n_rows") / F.col("_total")).alias("share"))


VALUE_CLASSES = ["null", "empty", "nan", "pos_inf", "neg_inf", "not_number", "valid"]


def flow_value_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature, counts of each value class and of padded values, before any cleaning.

    Each value is classified once in a projection; one aggregate pass then
    counts all 20 x 8 classes, and the one-row result becomes one row per feature.
    """
    raw = spread(flows(spark, data_dir).select(*FLOW_FEATURES))
    trimmed = raw.select(*[strip_spaces(c).alias(f"t{i}") for i, c in enumerate(FLOW_FEATURES)],
                         *[F.col(c).alias(f"r{i}") for i, c in enumerate(FLOW_FEATURES)])
    classes = trimmed.select(*[value_class_of_trimmed(F.col(f"t{i}")).alias(f"k{i}") for i in range(len(FLOW_FEATURES))],
                             *[(F.col(f"r{i}") != F.col(f"t{i}")).alias(f"p{i}") for i in range(len(FLOW_FEATURES))])
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for i in range(len(FLOW_FEATURES)):
        aggs += [F.count_if(F.col(f"k{i}") == F.lit(k)).alias(f"{k}_{i}") for k in VALUE_CLASSES]
        aggs.append(F.count_if(F.col(f"p{i}")).alias(f"padded_{i}"))
    wide = classes.agg(*aggs)
    entries = [F.struct(F.lit(c).alias("feature"), F.col("n_rows"),
                        *[F.col(f"{k}_{i}").alias(f"n_{k}") for k in VALUE_CLASSES],
                        F.col(f"padded_{i}").alias("n_padded"))
               for i, c in enumerate(FLOW_FEATURES)]
    return wide.select(F.inline(F.array(*entries)))


def late_arrival_report(spark: SparkSession, data_dir: str, late_after_minutes: int = 10) -> DataFrame:
    """Per sensor: flows, flows ingested more than ``late_after_minutes`` after they started, and the worst delay.

    Shows how much a streaming window with that allowed lateness would drop,
    per sensor (null sensor one group), before any stream runs.
    """
    f = flows(spark, data_dir).select("sensor_id", "start_time", "ingested_at")
    delay = F.unix_micros("ingested_at") - F.unix_micros("start_time")
    late = delay > F.lit(late_after_minutes * 60 * 1_000_000)
    return f.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(late).alias("n_late"),
        (F.max(delay) / F.lit(1e6)).alias("max_delay_seconds")) \
        .withColumn("late_share", F.col("n_late") / F.col("n_rows"))


def duplicate_flow_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor: rows, distinct flows, exact repeated rows and re-sent flows (same flow, later arrival).

    Two aggregates: one per (flow_id, ingested_at) to count copies, one per
    flow_id to count arrivals; both pre-aggregate before their shuffle, so a
    hot sensor or flow never lands whole in one task.
    """
    f = flows(spark, data_dir).select("flow_id", "sensor_id", "ingested_at")
    per_arrival = f.groupBy("sensor_id", "flow_id", "ingested_at").agg(F.count(F.lit(1)).alias("copies"))
    per_flow = per_arrival.groupBy("sensor_id", "flow_id").agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("arrivals"),
        F.sum(F.col("copies") - 1).alias("extra_copies"))
    return per_flow.groupBy("sensor_id").agg(
        F.sum("rows").cast("long").alias("n_rows"), F.count(F.lit(1)).alias("n_flows"),
        F.sum("extra_copies").cast("long").alias("n_exact_repeats"),
        F.sum(F.col("arrivals") - 1).cast("long").alias("n_resent"))


# --- classification ----------------------------------------------------------------

def flow_intrusion_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit benign-versus-attack logistic regression on all cleaned flows and score the same flows."""
    clean = materialise(clean_flows(flows(spark, data_dir), keep=()))
    model = clf.fit_logistic(clean, FLOW_FEATURES, "label")
    scored = clf.predict_logistic(clean, model, FLOW_FEATURES)
    acc = clf.accuracy(scored.withColumn("_b", F.col("label")), "label", "prediction")
    benign = clean.agg(F.count_if(F.col("label") == 1).alias("n_benign"))
    return with_one_row(acc, benign).select("n_rows", "n_benign", "n_correct", "accuracy")


# --- saved-model scoring -----------------------------------------------------------

def scored_flows(spark: SparkSession, data_dir: str, keep=("flow_id", "sensor_id", "start_time"),
                 with_label: bool = False) -> DataFrame:
    """Cleaned flows with their reconstruction error under the saved flow model."""
    model = flow_model(spark, data_dir)
    clean = clean_flows(spread(flows(spark, data_dir)), keep=tuple(keep))
    x = model_inputs(clean, model)
    cols = list(keep) + (["label"] if with_label else [])
    return x.select(*cols, inf.error_column(x, model, "scaled").alias("error"))


def encode_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-value latent code of every cleaned flow."""
    model = flow_model(spark, data_dir)
    x = model_inputs(clean_flows(flows(spark, data_dir), keep=("flow_id",)), model)
    return inf.encode(x, model, "scaled", "code").select("flow_id", "code")


def decode_flow_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flow vectors rebuilt from latent codes by the decoding layers."""
    model = flow_model(spark, data_dir)
    coded = inf.encode(model_inputs(clean_flows(flows(spark, data_dir), keep=("flow_id",)), model),
                       model, "scaled", "code")
    return inf.decode(coded, model, "code", "decoded").select("flow_id", "decoded")


def reconstruct_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model inputs and their full reconstruction."""
    model = flow_model(spark, data_dir)
    x = model_inputs(clean_flows(flows(spark, data_dir), keep=("flow_id",)), model)
    return inf.reconstruct(x, model, "scaled", "reconstruction").select("flow_id", "scaled", "reconstruction")


def flow_reconstruction_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each flow's mean squared reconstruction error."""
    return scored_flows(spark, data_dir)


def mean_flow_reconstruction_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table-wide mean of the row errors."""
    return scored_flows(spark, data_dir, keep=()).agg(F.count(F.lit(1)).alias("n_rows"), F.avg("error").alias("mse"))


def flow_error_percentile_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 95th percentile of all row errors."""
    errors = materialise(scored_flows(spark, data_dir, keep=()))
    return sc.exact_percentile(errors, "error", 0.95)


def flagged_flows(spark: SparkSession, data_dir: str, keep=("flow_id",), with_label: bool = False) -> DataFrame:
    """Row errors with a flag above the table-wide exact 95th percentile."""
    errors = materialise(scored_flows(spark, data_dir, keep=keep, with_label=with_label))
    return sc.flag_by_percentile(errors, "error", 0.95)


def flag_flows_by_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each flow's error and its percentile flag."""
    return flagged_flows(spark, data_dir).select("flow_id", "error", "flag")


def flow_detection_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agreement of percentile flags with benign labels, literal and as anomaly = attack."""
    f = flagged_flows(spark, data_dir, keep=(), with_label=True)
    return f.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg((F.col("flag") == F.col("label")).cast("double")).alias("literal_accuracy"),
        F.avg((F.col("flag") == (1 - F.col("label"))).cast("double")).alias("accuracy"))


def flag_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts of percentile flags against attack labels."""
    f = flagged_flows(spark, data_dir, keep=(), with_label=True)
    return sc.confusion_counts(f, "flag", "label")


def anomaly_rate_by_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged flows per sensor (table-wide threshold), with the sensor's site."""
    f = flagged_flows(spark, data_dir, keep=("sensor_id",))
    per = f.groupBy("sensor_id").agg(F.count(F.lit(1)).alias("n_rows"), F.sum("flag").cast("long").alias("n_flagged"))
    sites = broadcast_if_small(read_table(spark, data_dir, "sensors").select("sensor_id", "site"))
    return per.join(sites, "sensor_id", "left").select(
        "sensor_id", "site", "n_rows", "n_flagged", (F.col("n_flagged") / F.col("n_rows")).alias("flag_rate"))


def flagged_flows_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flows and flagged flows per UTC hour of flow start."""
    f = flagged_flows(spark, data_dir, keep=("start_time",))
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("start_time") / 3600) * 3600)
    return f.groupBy(hour.alias("hour")).agg(F.count(F.lit(1)).alias("n_rows"),
                                             F.sum("flag").cast("long").alias("n_flagged")) \
        .withColumn("flag_rate", F.col("n_flagged") / F.col("n_rows"))


def flagged_flow_incidents(spark: SparkSession, data_dir: str, gap_minutes: int = 10) -> DataFrame:
    """Bursts of flagged flows per sensor, for review as one incident each.

    A flagged flow that starts at most ``gap_minutes`` after the sensor's flagged
    flow before it belongs to the same incident.  Copies and re-sent flows count once.
    """
    scored = flagged_flows(spark, data_dir, keep=("flow_id", "sensor_id", "start_time", "dst_ip"))
    flagged = materialise(scored.filter("flag = 1").drop("flag"), "flagged-flows")
    return with_incidents(flagged, "sensor_id", "start_time", gap_minutes * 60, "first_start") \
        .groupBy("sensor_id", "first_start").agg(
            F.max("start_time").alias("last_start"), F.countDistinct("flow_id").alias("n_flows"),
            F.countDistinct("dst_ip").alias("n_targets"), F.max("error").alias("max_error"))


def per_sensor_error_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor's exact 95th-percentile error and the flows above it."""
    errors = materialise(scored_flows(spark, data_dir, keep=("sensor_id",)))
    th = materialise(sc.exact_percentile(errors, "error", 0.95, groups=["sensor_id"]))
    f = sc.flag_by_percentile(errors, "error", 0.95, groups=["sensor_id"], thresholds=th)
    above = f.groupBy("sensor_id").agg(F.sum("flag").cast("long").alias("n_above"))
    return sc.join_on_groups(th, above, ["sensor_id"], broadcast=False).select(
        "sensor_id", "n_rows", "threshold", "n_above")


def top_anomalous_flows(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` flows with the largest error (ties by flow_id, then ingested_at)."""
    model = flow_model(spark, data_dir)
    raw = flows(spark, data_dir)
    cleaned = clean_flows(raw.withColumnRenamed("label", "raw_label").withColumn("label", F.col("raw_label")),
                          keep=("flow_id", "sensor_id", "start_time", "ingested_at", "raw_label"))
    x = model_inputs(cleaned, model)
    scored = x.select("flow_id", "sensor_id", "start_time", "ingested_at", "raw_label",
                      inf.error_column(x, model, "scaled").alias("error"))
    order = [F.col("error").desc(), F.col("flow_id").asc(), F.col("ingested_at").asc()]
    # Each partition keeps its own top k before the merge, so only k rows per task move.
    top = scored.orderBy(*order).limit(k)
    # Numbering the k listed rows needs one ordered pass over at most k rows.
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).alias("rank"), "flow_id", "sensor_id", "start_time",
                      F.col("raw_label").alias("label"), "error")


def attack_detection_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trimmed label: flows and the share flagged by the table-wide percentile threshold.

    Shows which attack types the saved model separates from benign traffic;
    null labels form one group.
    """
    model = flow_model(spark, data_dir)
    raw = flows(spark, data_dir).withColumn("label_text", strip_spaces("label"))
    x = model_inputs(clean_flows(raw, keep=("label_text",)), model)
    errors = materialise(x.select("label_text", inf.error_column(x, model, "scaled").alias("error")))
    f = sc.flag_by_percentile(errors, "error", 0.95)
    return f.groupBy("label_text").agg(F.count(F.lit(1)).alias("n_rows"),
                                       F.sum("flag").cast("long").alias("n_flagged"),
                                       F.avg("error").alias("mean_error")) \
        .withColumn("flag_rate", F.col("n_flagged") / F.col("n_rows"))


def approx_flow_error_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """95th-percentile error within 1 % rank error; the same answer on every run."""
    errors = materialise(scored_flows(spark, data_dir, keep=()))
    q = sc.rank_quantiles(errors, "error", [0.95])
    return q.select("n_rows", F.col("q95").alias("threshold"))


def approx_per_sensor_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 95th and 99th percentile error per sensor within 1 % rank error."""
    errors = materialise(scored_flows(spark, data_dir, keep=("sensor_id",)))
    q = sc.rank_quantiles(errors, "error", [0.5, 0.95, 0.99], groups=["sensor_id"])
    return q.select("sensor_id", "n_rows", F.col("q50").alias("p50"), F.col("q95").alias("p95"),
                    F.col("q99").alias("p99"))


# --- the same results stated as DuckDB SQL, checked against the jobs by the tests ---

_SQL_NUMBER = "'[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|Infinity|-Infinity|NaN'"


def _sql_parse(c: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({c}), {_SQL_NUMBER}) THEN TRY_CAST(trim({c}) AS DOUBLE) END"


def _sql_fill(c: str) -> str:
    p = _sql_parse(c)
    return f"CASE WHEN ({p}) IS NULL OR isnan({p}) THEN 0.0 ELSE {p} END"


def _sql_clean(c: str) -> str:
    f = _sql_fill(c)
    return f"CASE WHEN ({f}) = 'Infinity'::DOUBLE THEN 1e10 WHEN ({f}) = '-Infinity'::DOUBLE THEN -1e10 ELSE {f} END"


_SQL_BENIGN = "CASE WHEN trim(label) = 'BENIGN' THEN 1 ELSE 0 END"

TRIM_FLOW_VALUES_SQL = ("SELECT flow_id, " + ", ".join(f"trim({c}) AS {c}" for c in FLOW_FEATURES + ["label"])
                        + " FROM flow_records")

FILL_MISSING_FLOW_LABELS_SQL = """
SELECT flow_id, label AS raw_label,
       CASE WHEN label IS NULL OR lower(trim(label)) = 'nan' THEN '0' ELSE trim(label) END AS label
FROM flow_records
"""

BINARIZE_FLOW_LABELS_SQL = f"SELECT flow_id, label AS raw_label, {_SQL_BENIGN} AS is_benign FROM flow_records"

CAST_FLOW_FEATURES_SQL = ("SELECT flow_id, " + ", ".join(f"{_sql_parse(c)} AS {c}" for c in FLOW_FEATURES)
                          + " FROM flow_records")

FILL_MISSING_FLOW_FEATURES_SQL = ("SELECT flow_id, " + ", ".join(f"{_sql_fill(c)} AS {c}" for c in FLOW_FEATURES)
                                  + " FROM flow_records")

REPLACE_INFINITE_FLOW_FEATURES_SQL = ("SELECT flow_id, " + ", ".join(f"{_sql_clean(c)} AS {c}" for c in FLOW_FEATURES)
                                      + " FROM flow_records")

CLEAN_FLOW_RECORDS_SQL = ("SELECT flow_id, sensor_id, start_time, "
                          + ", ".join(f"{_sql_clean(c)} AS {c}" for c in FLOW_FEATURES)
                          + f", {_SQL_BENIGN} AS label FROM flow_records")

ASSEMBLE_FLOW_FEATURE_VECTORS_SQL = (f"SELECT flow_id, {_SQL_BENIGN} AS label, ["
                                     + ", ".join(_sql_clean(c) for c in FLOW_FEATURES)
                                     + "] AS features FROM flow_records")

FLOW_FEATURE_RANGES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS feature, {i + 1} AS position, min({_sql_clean(c)}) AS min_value, "
    f"max({_sql_clean(c)}) AS max_value FROM flow_records" for i, c in enumerate(FLOW_FEATURES))

FLOW_LABEL_BALANCE_SQL = """
SELECT trim(label) AS label_text,
       CASE WHEN trim(label) = 'BENIGN' THEN 1 ELSE 0 END AS is_benign,
       count(*) AS n_rows,
       count(*) / (SELECT count(*) FROM flow_records) AS share
FROM flow_records GROUP BY trim(label)
"""


def _sql_class(c: str) -> str:
    t = f"trim({c})"
    return (f"CASE WHEN {c} IS NULL THEN 'null' WHEN {t} = '' THEN 'empty' WHEN {t} = 'NaN' THEN 'nan' "
            f"WHEN {t} = 'Infinity' THEN 'pos_inf' WHEN {t} = '-Infinity' THEN 'neg_inf' "
            f"WHEN NOT regexp_full_match({t}, {_SQL_NUMBER}) THEN 'not_number' ELSE 'valid' END")


FLOW_VALUE_QUALITY_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS feature, count(*) AS n_rows, "
    + ", ".join(f"count(*) FILTER (WHERE {_sql_class(c)} = '{k}') AS n_{k}" for k in VALUE_CLASSES)
    + f", count(*) FILTER (WHERE {c} <> trim({c})) AS n_padded FROM flow_records" for c in FLOW_FEATURES)

ENROLLED_SENSOR_CLIENTS_SQL = """
SELECT s.sensor_id, s.site, count(f.flow_id) AS n_flows,
       min(f.start_time) AS first_start, max(f.start_time) AS last_start
FROM sensors s
LEFT JOIN flow_records f
  ON f.sensor_id = s.sensor_id AND s.installed_at <= f.start_time
 AND (s.retired_at IS NULL OR s.retired_at > f.start_time)
WHERE s.enrolled
GROUP BY s.sensor_id, s.site
"""

LATE_ARRIVAL_REPORT_SQL = """
SELECT sensor_id, count(*) AS n_rows,
       count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(start_time) > 600000000) AS n_late,
       max(epoch_us(ingested_at) - epoch_us(start_time)) / 1e6 AS max_delay_seconds,
       count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(start_time) > 600000000) / count(*) AS late_share
FROM flow_records GROUP BY sensor_id
"""

DUPLICATE_FLOW_REPORT_SQL = """
WITH a AS (SELECT sensor_id, flow_id, ingested_at, count(*) AS copies FROM flow_records GROUP BY ALL),
     f AS (SELECT sensor_id, flow_id, sum(copies) AS rows, count(*) AS arrivals, sum(copies - 1) AS extra
           FROM a GROUP BY ALL)
SELECT sensor_id, CAST(sum(rows) AS BIGINT) AS n_rows, count(*) AS n_flows, CAST(sum(extra) AS BIGINT) AS n_exact_repeats,
       CAST(sum(arrivals - 1) AS BIGINT) AS n_resent
FROM f GROUP BY sensor_id
"""


# Saved small flow model in DuckDB SQL: scale by the saved bounds, then every weighted layer as
# list lambdas (kernel [in, out] row-major), giving scaled, code, rec and error per flow.
def _sql_dense(h: str, k: str, b: str, n_in: int, n_out: int, act: str) -> str:
    z = f"list_transform(range({n_out}), lambda j: list_sum(list_transform(range({n_in}), " \
        f"lambda i: {h}[i + 1] * {k}[i * {n_out} + j + 1])) + {b}[j + 1])"
    if act == "relu":
        return f"list_transform({z}, lambda v: greatest(v, 0.0))"
    if act == "sigmoid":
        return f"list_transform({z}, lambda v: CASE WHEN v >= 0 THEN 1.0 / (1.0 + exp(-v)) ELSE exp(v) / (1.0 + exp(v)) END)"
    return z


_SQL_TINY_ERRORS = f"""
WITH w AS (
  SELECT {", ".join(f"first(values) FILTER (WHERE tensor = {t}) AS {'k' if t % 2 == 0 else 'b'}{t // 2}" for t in range(8))}
  FROM model_tensors WHERE model_id = 'flows-tiny-v1' AND client_id IS NULL
), spec AS (
  SELECT scaler_min AS lo, scaler_max AS hi FROM model_specs WHERE model_id = 'flows-tiny-v1'
), x AS (
  SELECT flow_id, sensor_id, start_time, ingested_at, dst_ip, label AS raw_label, {_SQL_BENIGN} AS label,
         [{", ".join(_sql_clean(c) for c in FLOW_FEATURES)}] AS raw
  FROM flow_records
), s AS (
  SELECT x.*, list_transform(range(20), lambda i: CASE WHEN spec.hi[i + 1] = spec.lo[i + 1] THEN 0.5
         ELSE (raw[i + 1] - spec.lo[i + 1]) / (spec.hi[i + 1] - spec.lo[i + 1]) END) AS scaled
  FROM x, spec
), l1 AS (SELECT s.*, w.*, {_sql_dense("scaled", "k0", "b0", 20, 8, "relu")} AS h1 FROM s, w
), l2 AS (SELECT l1.*, {_sql_dense("h1", "k1", "b1", 8, 4, "relu")} AS code FROM l1
), l3 AS (SELECT l2.*, {_sql_dense("code", "k2", "b2", 4, 8, "relu")} AS h3 FROM l2
), l4 AS (SELECT l3.*, {_sql_dense("h3", "k3", "b3", 8, 20, "sigmoid")} AS rec FROM l3
), err AS (
  SELECT l4.*, list_sum(list_transform(range(20), lambda i: (scaled[i + 1] - rec[i + 1]) ** 2)) / 20.0 AS error
  FROM l4
), th AS (SELECT quantile_cont(error, 0.95) AS threshold FROM err
), flagged AS (SELECT err.*, CASE WHEN error > th.threshold THEN 1 ELSE 0 END AS flag FROM err, th)
"""

ENCODE_FLOWS_SQL = _SQL_TINY_ERRORS + "SELECT flow_id, code FROM err"
DECODE_FLOW_CODES_SQL = _SQL_TINY_ERRORS + "SELECT flow_id, rec AS decoded FROM err"
RECONSTRUCT_FLOWS_SQL = _SQL_TINY_ERRORS + "SELECT flow_id, scaled, rec AS reconstruction FROM err"
FLOW_RECONSTRUCTION_ERRORS_SQL = _SQL_TINY_ERRORS + "SELECT flow_id, sensor_id, start_time, error FROM err"
MEAN_FLOW_RECONSTRUCTION_ERROR_SQL = _SQL_TINY_ERRORS + "SELECT count(*) AS n_rows, avg(error) AS mse FROM err"
FLOW_ERROR_PERCENTILE_THRESHOLD_SQL = _SQL_TINY_ERRORS + \
    "SELECT count(*) AS n_rows, quantile_cont(error, 0.95) AS threshold FROM err"
FLAG_FLOWS_BY_PERCENTILE_SQL = _SQL_TINY_ERRORS + "SELECT flow_id, error, flag FROM flagged"
FLOW_DETECTION_ACCURACY_SQL = _SQL_TINY_ERRORS + """
SELECT count(*) AS n_rows, avg(CASE WHEN flag = label THEN 1.0 ELSE 0.0 END) AS literal_accuracy,
       avg(CASE WHEN flag = 1 - label THEN 1.0 ELSE 0.0 END) AS accuracy
FROM flagged"""
FLAG_CONFUSION_COUNTS_SQL = _SQL_TINY_ERRORS + """
SELECT count(*) FILTER (WHERE flag = 1 AND label = 0) AS tp, count(*) FILTER (WHERE flag = 1 AND label = 1) AS fp,
       count(*) FILTER (WHERE flag = 0 AND label = 0) AS fn, count(*) FILTER (WHERE flag = 0 AND label = 1) AS tn,
       CAST(count(*) FILTER (WHERE flag = 1 AND label = 0) AS DOUBLE) / nullif(count(*) FILTER (WHERE flag = 1), 0)
         AS precision,
       CAST(count(*) FILTER (WHERE flag = 1 AND label = 0) AS DOUBLE) / nullif(count(*) FILTER (WHERE label = 0), 0)
         AS recall
FROM flagged"""
ANOMALY_RATE_BY_SENSOR_SQL = _SQL_TINY_ERRORS + """
SELECT f.sensor_id, any_value(s.site) AS site, count(*) AS n_rows, sum(f.flag) AS n_flagged,
       sum(f.flag) / count(*) AS flag_rate
FROM flagged f LEFT JOIN sensors s ON s.sensor_id = f.sensor_id
GROUP BY f.sensor_id"""
FLAGGED_FLOWS_BY_HOUR_SQL = _SQL_TINY_ERRORS + """
SELECT to_timestamp(floor(epoch(start_time) / 3600) * 3600) AS hour, count(*) AS n_rows, sum(flag) AS n_flagged,
       sum(flag) / count(*) AS flag_rate
FROM flagged GROUP BY 1"""
FLAGGED_FLOW_INCIDENTS_SQL = _SQL_TINY_ERRORS + """
, gaps AS (
  SELECT *, CASE WHEN start_time <= lag(start_time) OVER (PARTITION BY sensor_id ORDER BY start_time)
                                    + INTERVAL 10 MINUTE THEN 0 ELSE 1 END AS begins
  FROM flagged WHERE flag = 1
), numbered AS (
  SELECT *, sum(begins) OVER (PARTITION BY sensor_id ORDER BY start_time) AS incident FROM gaps
)
SELECT sensor_id, min(start_time) AS first_start, max(start_time) AS last_start, count(DISTINCT flow_id) AS n_flows,
       count(DISTINCT dst_ip) AS n_targets, max(error) AS max_error
FROM numbered GROUP BY sensor_id, incident"""
PER_SENSOR_ERROR_THRESHOLDS_SQL = _SQL_TINY_ERRORS + """
, t AS (SELECT sensor_id, count(*) AS n_rows, quantile_cont(error, 0.95) AS threshold FROM err GROUP BY sensor_id)
SELECT t.sensor_id, t.n_rows, t.threshold, count(*) FILTER (WHERE e.error > t.threshold) AS n_above
FROM t JOIN err e ON e.sensor_id IS NOT DISTINCT FROM t.sensor_id
GROUP BY t.sensor_id, t.n_rows, t.threshold"""
TOP_ANOMALOUS_FLOWS_SQL = _SQL_TINY_ERRORS + """
SELECT CAST(row_number() OVER (ORDER BY error DESC, flow_id, ingested_at) AS INTEGER) AS rank,
       flow_id, sensor_id, start_time, raw_label AS label, error
FROM err ORDER BY error DESC, flow_id, ingested_at LIMIT 100"""
SCALE_FLOWS_WITH_SAVED_SCALER_SQL = _SQL_TINY_ERRORS + "SELECT flow_id, scaled FROM s"
SCALE_FLOW_FEATURES_SQL = f"""
WITH x AS (SELECT flow_id, [{", ".join(_sql_clean(c) for c in FLOW_FEATURES)}] AS raw FROM flow_records),
r2 AS (SELECT {", ".join(f"min(raw[{i + 1}]) AS lo{i}, max(raw[{i + 1}]) AS hi{i}" for i in range(20))} FROM x)
SELECT flow_id, [{", ".join(f"CASE WHEN hi{i} = lo{i} THEN 0.5 ELSE (raw[{i + 1}] - lo{i}) / (hi{i} - lo{i}) END"
                            for i in range(20))}] AS scaled
FROM x, r2
"""
ATTACK_DETECTION_BY_LABEL_SQL = _SQL_TINY_ERRORS + """
SELECT trim(raw_label) AS label_text, count(*) AS n_rows, sum(flag) AS n_flagged, avg(error) AS mean_error,
       sum(flag) / count(*) AS flag_rate
FROM flagged GROUP BY trim(raw_label)"""
