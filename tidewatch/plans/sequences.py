"""Training the three-branch 1-D convolutional network on 64-step flow traces, and scoring traces with it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.operators import inference as inf
from tidewatch.operators.sequence_training import fit_sequence_classifier, read_classifier, save_classifier
from tidewatch.sources.tables import read_table
from tidewatch.workspace import new_work_dir

STEPS = 64
TEST_FROM = "2026-03-08T00:00:00Z"


def complete_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traces of exactly 64 steps, none of them null."""
    complete = (F.size("steps") == STEPS) & ~F.exists("steps", lambda v: v.isNull())
    return read_table(spark, data_dir, "flow_sequences").filter(F.coalesce(complete, F.lit(False)))


def flow_sequence_cnn_scoring(spark: SparkSession, data_dir: str, weights=None) -> DataFrame:
    """Twelve class probabilities and the arg-max class for every complete 64-step trace.

    ``weights`` are those of a trained network (see :func:`flow_sequence_cnn_training`);
    without them the deterministic stand-in weights are used.
    """
    complete = complete_traces(spark, data_dir)
    udf = inf.cnn_udf(complete, weights or inf.cnn_stand_in_weights(STEPS), STEPS)
    scored = complete.select("seq_id", udf(F.col("steps")).alias("_s"))
    return scored.select("seq_id", "_s.probabilities", "_s.predicted_class")


def flow_sequence_cnn_training(spark: SparkSession, data_dir: str, out_dir: str | None = None, epochs: int = 10,
                               seed: int = 0) -> DataFrame:
    """Train the network on the traces up to 7 March 2026 and report how well it classifies the later ones.

    The weights and the class of each output are saved under ``out_dir``.  One row per
    class: training and test traces, test traces given the class, and those that truly have it.
    """
    usable = complete_traces(spark, data_dir).filter(F.col("traffic_class").isNotNull())
    usable = usable.select("steps", "traffic_class", F.coalesce(
        F.col("captured_at") < F.to_timestamp(F.lit(TEST_FROM)), F.lit(False)).alias("early"))
    # A handful of classes, each with an output of its own.
    classes = [r[0] for r in usable.select("traffic_class").distinct().orderBy("traffic_class").collect()]
    model, _ = fit_sequence_classifier(usable.filter("early"), "steps", "traffic_class", classes, STEPS,
                                       epochs=epochs, seed=seed)
    out_dir = out_dir or new_work_dir(spark, "sequence-classifier")
    save_classifier(spark, model, out_dir)
    model = read_classifier(spark, out_dir)

    late = usable.filter(~F.col("early"))
    scored = late.select("traffic_class", inf.cnn_udf(late, model.weights, STEPS)("steps").alias("scored"))
    tested = scored.groupBy("traffic_class", model.likeliest(F.col("scored.probabilities")).alias("predicted")).agg(
        F.count(F.lit(1)).alias("n"))
    parts = [
        usable.filter("early").groupBy("traffic_class").agg(F.count(F.lit(1)).alias("n_train")),
        tested.select("traffic_class", F.col("n").alias("n_test"),
                      F.when(F.col("predicted") == F.col("traffic_class"), F.col("n")).alias("n_correct")),
        tested.select(F.col("predicted").alias("traffic_class"), F.col("n").alias("n_predicted"))]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return rows.groupBy("traffic_class").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c)
                                               for c in ("n_train", "n_test", "n_predicted", "n_correct")])
