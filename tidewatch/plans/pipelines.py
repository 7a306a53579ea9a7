"""End-to-end pipelines over any DataFrame, composed from the operators.

Each function takes DataFrames rather than table folders, so it serves any
export with the same shape: a clinical table, a flow export with its own
feature names, an image table.  The table-specific jobs in the sibling
modules fix names and constants on top of the same operators.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.arrays import reshape_vector, squared_error_mean
from tidewatch.operators import classification as clf
from tidewatch.operators import features as feat
from tidewatch.operators import inference as inf
from tidewatch.operators import scoring as sc
from tidewatch.operators import training as tr
from tidewatch.operators.cleaning import cast_double, clean_table, strip_column_names
from tidewatch.sources.models import Autoencoder, new_autoencoder, read_saved_model, save_model
from tidewatch.sources.tables import materialise, with_one_row


def classify_table(df: DataFrame, features: Sequence[str], label: str, max_iter: int = 100):
    """Read features and label as numbers, fit logistic regression, score the same rows.

    Returns (model, scored rows, one-row accuracy table).  A row with a missing
    feature fails the fit, as MLlib's assembler does; clean first to avoid it.
    """
    typed = cast_double(feat.select_features(df, include=list(features) + [label]), list(features) + [label])
    typed = materialise(typed)
    model = clf.fit_logistic(typed, features, label, max_iter)
    scored = clf.predict_logistic(typed, model, features)
    return model, scored, clf.accuracy(scored, label, "prediction")


def classify_flows(df: DataFrame, label: str = "Label", positive: str = "BENIGN", max_iter: int = 100):
    """Clean a raw flow export (every column but the label is a feature) and classify benign traffic.

    Returns (model, scored rows, one-row accuracy table).
    """
    named = strip_column_names(df)
    features = [c for c in named.columns if c != label]
    clean = materialise(clean_table(named, features, label=label, positive=positive))
    model = clf.fit_logistic(clean, features, label, max_iter)
    scored = clf.predict_logistic(clean, model, features)
    return model, scored, clf.accuracy(scored, label, "prediction")


def detect_anomalies(df: DataFrame, label: str = "Label", preset: str = "deep_sigmoid", q: float = 0.95,
                     epochs: int = 50, batch_size: int = 256, seed: int = 0, positive: str = "BENIGN"):
    """Clean, min-max scale, train an autoencoder on all rows, flag the worst ``1 - q`` share.

    Returns (model, flagged rows with error and flag, one-row summary: n_rows,
    mean_error, threshold, n_flagged and accuracy of flag = 1 - benign label).
    """
    named = strip_column_names(df)
    features = [c for c in named.columns if c != label]
    clean = clean_table(named, features, label=label, positive=positive)
    scaler = feat.fit_minmax(clean, features)
    x = feat.apply_minmax(clean, scaler, "_x")
    template = new_autoencoder("anomaly", preset, features, seed, list(scaler.mins), list(scaler.maxs))
    model, _ = tr.fit_autoencoder(x, "_x", template, epochs=epochs, batch_size=batch_size, seed=seed)
    errors = materialise(x.select(label, inf.error_column(x, model, "_x").alias("error")))
    th = materialise(sc.exact_percentile(errors, "error", q))
    flagged = sc.flag_by_percentile(errors, "error", q, thresholds=th)
    summary = flagged.agg(F.count(F.lit(1)).alias("n_rows"), F.avg("error").alias("mean_error"),
                          F.sum("flag").cast("long").alias("n_flagged"),
                          F.avg((F.col("flag") == (1 - F.col(label))).cast("double")).alias("accuracy"))
    return model, flagged, with_one_row(summary, th.select("threshold"))


def train_and_save(df: DataFrame, path: str, client: str | None = None, n_clients: int = 10,
                   preset: str = "deep_linear", rounds: int = 1, local_epochs: int = 1, seed: int = 0,
                   features: Sequence[str] | None = None, weighted: bool = False):
    """Clean every column, split rows among clients, train by federated averaging, evaluate and save.

    Without ``client`` the rows are hashed into ``n_clients`` clients.  Returns
    (model, history of rounds); the model is written to ``path``.
    """
    named = strip_column_names(df)
    feats = list(features) if features is not None else [c for c in named.columns if c != client]
    keep = [client] if client else []
    clean = clean_table(named, feats, keep=keep)
    if client is None:
        clean = feat.assign_clients(clean, n_clients, feats)
        client = "client_id"
    x = clean.withColumn("_x", F.array(*feats))
    template = new_autoencoder("federated", preset, feats, seed)
    save_model(df.sparkSession, template, f"{path}/initial")
    weights, history = tr.fit_federated(x, "_x", client, template, rounds, local_epochs, seed=seed,
                                        weighted=weighted)
    model = template.with_weights(weights)
    save_model(df.sparkSession, model, f"{path}/merged")
    return model, history


def evaluate_saved(df: DataFrame, path: str, label: str, threshold: float | None = None,
                   keep: Sequence[str] = ()):
    """Load a saved model, clean rows as in training, flag each row above the threshold, score the flags.

    The threshold defaults to the one saved with the model.  Returns (scored
    rows, one-row summary: n_rows, mean_error, n_flagged, accuracy of flag = label).
    """
    model = read_saved_model(df.sparkSession, path)
    t = threshold if threshold is not None else model.threshold
    cols = list(dict.fromkeys(list(keep) + list(model.feature_names) + [label]))
    clean = clean_table(strip_column_names(df), [c for c in cols if c not in keep], keep=keep)
    x = clean.withColumn("_x", F.array(*model.feature_names))
    scored = sc.flag_by_threshold(x.withColumn("error", inf.error_column(x, model, "_x")), "error", t)
    summary = scored.agg(F.count(F.lit(1)).alias("n_rows"), F.avg("error").alias("mean_error"),
                         F.sum("flag").cast("long").alias("n_flagged"),
                         F.avg((F.col("flag") == F.col(label)).cast("double")).alias("accuracy"))
    return scored.drop("_x"), summary


def compress_images(train: DataFrame, test: DataFrame, col: str, key: str, side: int = 28,
                    preset: str = "image", epochs: int = 5, batch_size: int = 1028, seed: int = 0):
    """Train an image autoencoder on ``train`` and code and rebuild every image of ``test``.

    Images must be ``side`` rows of ``side`` values (0-255).  Returns (model,
    per-epoch history (epoch, loss, val_loss), test rows with code,
    reconstruction as an image and error).
    """
    def vectors(images: DataFrame) -> DataFrame:
        flat = feat.flatten_images(images, col, "_flat")
        return flat.withColumn("_x", F.transform("_flat", lambda v: v.cast("double") / F.lit(255.0)))

    names = [f"px_{r}_{c}" for r in range(side) for c in range(side)]
    template = new_autoencoder("images", preset, names, seed)
    xt = vectors(train).select("_x")
    xv = materialise(vectors(test).select(key, "_x"))
    model, history = tr.validation_history(xt, xv, "_x", template, epochs, batch_size, seed)
    coded = inf.decode(inf.encode(xv, model, "_x", "code"), model, "code", "_rec")
    out = coded.select(key, "code", reshape_vector("_rec", side, side).alias("reconstruction"),
                       squared_error_mean("_x", "_rec").alias("error"))
    return model, history, out


__all__ = ["classify_table", "classify_flows", "detect_anomalies", "train_and_save", "evaluate_saved",
           "compress_images", "Autoencoder"]
