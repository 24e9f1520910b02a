"""Composite jobs: a full audit run, the compliance report, the dashboard refresh, delivery merges.

Each job writes its results keyed by run_id under an output folder given by
the caller (by default a fresh folder under the shared checkpoint folder), and
returns a DataFrame describing what it did.
"""

from __future__ import annotations

import datetime as dt
import os
import traceback
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantaudit import schema as S
from plantaudit.functions.columns import among
from plantaudit.operators import documents as DO
from plantaudit.operators import drift as D
from plantaudit.operators import equity as E
from plantaudit.operators import forest as FO
from plantaudit.operators import ingest as IN
from plantaudit.operators import lime as LI
from plantaudit.operators import mllib as ML
from plantaudit.operators import oversight as OV
from plantaudit.operators import sampling as SA
from plantaudit.operators.features import prepare_features
from plantaudit.session import cut_lineage, fresh_folder
from plantaudit.sources import store
from plantaudit.sources.tables import read_oversight_source, read_run_documents, table_path

CLASS_NAMES = ["No Failure", "Failure"]
STAGES = ["prepare", "train", "lime", "shap", "drift", "equity"]


class AuditFailed(RuntimeError):
    """The prepare or train stage failed, so the run was aborted."""


def _doc(spark: SparkSession, run_id: int, kind: str, body: DataFrame, written_at: dt.datetime) -> DataFrame:
    """One run_documents row from a one-row frame holding column ``body``."""
    return body.select(
        F.lit(None).cast("long").alias("doc_id"), F.lit(int(run_id)).cast("long").alias("run_id"),
        F.lit(kind).alias("kind"), F.lit(written_at).cast("timestamp").alias("written_at"), "body")


def _metrics_doc(model, scored_test: DataFrame, sizes: dict, as_of: str) -> DataFrame:
    imp = model.featureImportances.toArray().tolist()
    fi = F.create_map(*[x for f, v in zip(S.FEATURES, imp) for x in (F.lit(f), F.lit(float(v)))])
    acc = scored_test.agg(F.avg((F.col("prediction") == F.col("failure")).cast("double")).alias("accuracy"))
    return acc.select(F.to_json(F.struct(
        F.coalesce("accuracy", F.lit(0.0)).alias("accuracy"), F.lit(sizes["train"]).alias("train_size"),
        F.lit(sizes["test"]).alias("test_size"), F.lit(sizes["train"] + sizes["test"]).alias("dataset_size"),
        fi.alias("feature_importance"), F.lit(as_of).alias("timestamp"))).alias("body"))


def _lime_doc(expl: DataFrame, examples: DataFrame) -> DataFrame:
    per = expl.join(examples.select("reading_id", "sample_type"), "reading_id").groupBy(
        "reading_id", "sample_type").agg(
        F.sort_array(F.collect_list(F.struct(F.abs("weight").alias("_k"), F.col("condition").alias("feature"),
                                             F.col("weight").alias("importance"))), asc=False).alias("terms"),
        F.first("failure_prob").alias("p"))
    items = per.select(F.struct(
        F.col("sample_type"), F.col("reading_id").alias("sample_index"),
        F.transform("terms", lambda t: F.struct(t["feature"].alias("feature"), t["importance"].alias("importance")))
        .alias("explanations"),
        F.struct((F.lit(1.0) - F.col("p")).alias("no_failure_prob"), F.col("p").alias("failure_prob"))
        .alias("prediction")).alias("x"))
    return items.agg(F.collect_list("x").alias("xs")).select(F.to_json(F.struct(
        F.array(*[F.lit(f) for f in S.FEATURES]).alias("feature_names"),
        F.array(*[F.lit(c) for c in CLASS_NAMES]).alias("class_names"),
        (F.size("xs") > 0).alias("lime_available"), F.col("xs").alias("explanations"))).alias("body"))


def _shap_doc(wide_test: DataFrame, wide_examples: DataFrame, examples: DataFrame, base: float) -> DataFrame:
    gi = wide_test.agg(*[F.avg(F.abs(F.col(f"phi_{f}"))).alias(f) for f in S.FEATURES])
    total = sum((F.col(f) for f in S.FEATURES), F.lit(0.0))
    gi_map = F.create_map(*[x for f in S.FEATURES for x in (F.lit(f), F.when(total > 0, F.col(f) / total)
                                                            .otherwise(F.lit(0.0)))])
    ex = wide_examples.join(examples.select("reading_id", "sample_type"), "reading_id").select(F.struct(
        "sample_type", F.col("reading_id").alias("sample_index"), F.lit(base).alias("base_value"),
        F.struct((F.lit(1.0) - F.col("failure_prob")).alias("no_failure_prob"),
                 F.col("failure_prob").alias("failure_prob")).alias("prediction"),
        F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f"phi_{f}").alias("shap_value"),
                           F.col(f).alias("feature_value")) for f in S.FEATURES]).alias("feature_contributions"),
    ).alias("x")).agg(F.collect_list("x").alias("xs"))
    return gi.select(gi_map.alias("gi")).crossJoin(ex).select(F.to_json(F.struct(
        F.array(*[F.lit(f) for f in S.FEATURES]).alias("feature_names"),
        F.array(*[F.lit(c) for c in CLASS_NAMES]).alias("class_names"),
        F.lit(True).alias("shap_available"), F.col("gi").alias("global_importance"),
        F.col("xs").alias("explanations"))).alias("body"))


def _drift_doc(report: DataFrame) -> DataFrame:
    cols = ["feature", "drift_detected", "p_value", "ks_statistic", "train_mean", "test_mean", "train_std",
            "test_std", "error", "note"]
    pos = F.array_position(F.array(*[F.lit(f) for f in S.FEATURES]), F.col("feature"))

    def text(c: str):
        if c == "drift_detected":
            return F.when(F.col(c), "True").otherwise("False")
        return F.coalesce(F.col(c).cast("string"), F.lit(""))

    lines = report.select(pos.alias("pos"), F.concat_ws(",", *[text(c) for c in cols]).alias("line"))
    return lines.agg(F.sort_array(F.collect_list(F.struct("pos", "line"))).alias("ls")).select(
        F.concat(F.lit(",".join(cols) + "\n"), F.array_join(F.transform("ls", lambda x: x["line"]), "\n"))
        .alias("body"))


def _fairness_doc(scored: DataFrame, as_of: str) -> DataFrame:
    return E.equity_report(scored).select(F.to_json(F.struct(
        "bias_detected", "overall_accuracy", "overall_precision", "overall_recall", "overall_f1",
        "demographic_parity", F.lit(as_of).alias("timestamp"), "by_type", "fnr_analysis")).alias("body"))


def audit_run(spark: SparkSession, root: str, run_id: int = 1, out_root: str | None = None,
              as_of: str | None = None) -> DataFrame:
    """Prepare, split, train, evaluate, explain, test drift and audit equity for one run.

    A failure in prepare or train aborts the run (raised as ``AuditFailed``
    after the status table is written); the four analyses fail independently.
    Results are written as run documents under ``out_root/documents``
    partitioned by run_id, the model under ``out_root/models/run_id=<id>``, and
    the stage table under ``out_root/stages``. Returns the stage table.
    """
    out_root = out_root or fresh_folder(spark, "audit")
    as_of = as_of or dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S")
    status: list[tuple[str, str, str | None]] = []
    docs: list[DataFrame] = []
    ctx: dict = {}

    def stage(name, fn):
        try:
            fn()
            status.append((name, "ok", None))
            return True
        except Exception as exc:
            status.append((name, "failed", f"{type(exc).__name__}: {exc}"))
            traceback.print_exc()
            return False

    def prepare():
        clean = IN.clean_readings(spark.read.parquet(table_path(root, "readings")), validate=True)
        ctx["prepared"] = cut_lineage(prepare_features(clean))

    def train():
        split = cut_lineage(SA.stratified_split(ctx["prepared"]))
        train_rows = split.where(F.col("split") == "train")
        test_rows = split.where(F.col("split") == "test")
        sizes = {"train": train_rows.count(), "test": test_rows.count()}
        if sizes["train"] < 10:
            raise ValueError(f"only {sizes['train']} training rows")
        model = ML.train_forest(SA.balanced_weights(train_rows))
        path = store.run_path(out_root, "models", run_id)
        model.write().overwrite().save(path)
        ML.mllib_node_table(spark, path).coalesce(1).write.parquet(os.path.join(path, "nodes"))
        ctx.update(split=split, model=model, path=path, test=test_rows, train=train_rows)
        scored_test = ML.score_mllib(model, test_rows)
        docs.append(cut_lineage(_doc(spark, run_id, "model_metrics", _metrics_doc(model, scored_test, sizes, as_of),
                         dt.datetime.now())))
        ctx["forest"] = FO.compile_forest(FO.load_nodes(ML.mllib_node_table(spark, path)))
        ctx["examples"] = SA.first_per_class(test_rows).select(
            "reading_id", F.when(F.col("failure") == 1, "failure").otherwise("non_failure").alias("sample_type"))

    def lime():
        bins = cut_lineage(LI.quartile_bins(ctx["train"]))
        rows = ctx["test"].join(ctx["examples"].select("reading_id"), "reading_id", "left_semi")
        nb = LI.neighbours(rows, bins)
        coef = LI.solve_ridge(LI.gram_sums(FO.score(nb, ctx["forest"])))
        expl = coef.join(LI.row_conditions(rows, bins), ["reading_id", "feature"])
        docs.append(cut_lineage(_doc(spark, run_id, "lime_meta", _lime_doc(expl, ctx["examples"]), dt.datetime.now())))

    def shap():
        cf = ctx["forest"]
        wide_test = FO.tree_shap_wide(ctx["test"], cf)
        rows = ctx["test"].join(ctx["examples"].select("reading_id"), "reading_id", "left_semi")
        wide_ex = FO.tree_shap_wide(rows, cf)
        nodes = ML.mllib_node_table(spark, ctx["path"])
        base = FO.shap_base_value(nodes).where(F.col("class_label") == 1).first()["base_value"]
        docs.append(cut_lineage(_doc(spark, run_id, "shap_meta", _shap_doc(wide_test, wide_ex, ctx["examples"], base),
                         dt.datetime.now())))

    def drift():
        split = ctx["split"]
        report = D.drift_report_sided(split, S.FEATURES, F.col("split") == "train")
        docs.append(cut_lineage(_doc(spark, run_id, "drift_report", _drift_doc(report), dt.datetime.now())))

    def equity():
        scored = FO.score(ctx["prepared"], ctx["forest"])
        docs.append(cut_lineage(_doc(spark, run_id, "fairness_report", _fairness_doc(scored, as_of), dt.datetime.now())))

    ok = stage("prepare", prepare) and stage("train", train)
    if ok:
        for name, fn in (("lime", lime), ("shap", shap), ("drift", drift), ("equity", equity)):
            stage(name, fn)
        all_docs = docs[0]
        for d in docs[1:]:
            all_docs = all_docs.unionByName(d)
        store.write_run_table(all_docs.drop("run_id"), out_root, "documents", run_id)
    else:
        for name in STAGES[len(status):]:
            status.append((name, "failed", "not run: an earlier stage failed"))
    table = spark.createDataFrame(status, "stage string, status string, error string")
    store.write_run_table(table, out_root, "stages", run_id)
    if not ok:
        raise AuditFailed(f"run {run_id}: " + "; ".join(f"{s}: {e}" for s, st, e in status if st == "failed"))
    return spark.read.parquet(store.run_path(out_root, "stages", run_id)).select("stage", "status", "error")


def run_documents_with(spark: SparkSession, root: str, out_root: str | None) -> DataFrame:
    """The stored run documents plus those written by audit runs under ``out_root``.

    A run written by an audit replaces every stored document of that run_id.
    """
    docs = read_run_documents(spark, root)
    if out_root is None or not store.exists(spark, os.path.join(out_root, "documents")):
        return docs
    new = store.read_run_table(spark, out_root, "documents").select(
        "doc_id", F.col("run_id").cast("long"), "kind", "written_at", "body")
    new_runs = new.select("run_id").distinct()
    base = docs.join(new_runs, "run_id", "left_anti")
    max_id = docs.agg(F.coalesce(F.max("doc_id"), F.lit(0)).alias("m"))
    new = new.crossJoin(max_id).withColumn(
        "doc_id", F.col("m") + F.xxhash64("run_id", "kind").bitwiseAND(F.lit((1 << 40) - 1)) + 1).drop("m")
    return base.unionByName(new.select(*docs.columns))


def compliance_report(spark: SparkSession, root: str, out_root: str | None = None,
                      as_of: str = "2026-07-01T00:00:00+00:00", audit_root: str | None = None) -> DataFrame:
    """Summaries of every run from its saved documents; writes the report's section tables.

    Missing, empty or corrupt documents never fail the job. Returns the summary section.
    """
    out_root = out_root or fresh_folder(spark, "report")
    docs = run_documents_with(spark, root, audit_root)
    cur = cut_lineage(DO.current_documents(docs))
    sections = {
        "top_features": DO.top_features(cur),
        "importance_sum_check": DO.importance_sum_check(cur),
        "top_contributions": DO.top_contributions(cur),
        "equity_table": DO.equity_table(cur),
        "drift_preview": DO.drift_preview(cur),
        "explainability_status": DO.explainability_status(docs, cur),
        "summary": DO.run_summary(docs, cur, as_of),
    }
    for name, df in sections.items():
        df.write.mode("overwrite").partitionBy("run_id").parquet(os.path.join(out_root, name))
    log = OV.normalise_log(read_oversight_source(spark, root))
    OV.earliest(log, 3).write.mode("overwrite").parquet(os.path.join(out_root, "oversight_summary"))
    return spark.read.parquet(os.path.join(out_root, "summary")).select(
        F.col("run_id").cast("bigint").alias("run_id"), "test_accuracy", "full_accuracy", "precision", "recall", "f1_score", "drift", "equity",
        "demographic_parity", "explainability", "timestamp")


def dashboard_refresh(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Rebuild the monitoring tables over all runs as one new version of the dashboard data.

    All four tables are written into a staging folder, which is then renamed
    to ``v=<time>-<id>`` in one step; readers take the newest complete version,
    so a refresh is never seen half-written. Returns the health table.
    """
    out_root = out_root or fresh_folder(spark, "dashboard")
    docs = read_run_documents(spark, root)
    cur = cut_lineage(DO.current_documents(docs))
    version = f"v={dt.datetime.now(dt.timezone.utc).strftime('%Y%m%d%H%M%S%f')}-{uuid.uuid4().hex[:8]}"
    staging = os.path.join(out_root, "_staging", version)
    tables = {
        "run_health": DO.run_health(docs, cur),
        "result_completeness": DO.result_completeness(docs, cur),
        "run_scorecard": DO.run_scorecard(cur),
        "segment_comparison": DO.segment_comparison(cur),
    }
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(os.path.join(staging, name))
    fs_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    src = fs_path(staging)
    fs = src.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    dst = fs_path(os.path.join(out_root, version))
    if not fs.rename(src, dst):
        raise OSError(f"could not publish dashboard version {version}")
    return spark.read.parquet(os.path.join(out_root, version, "run_health")).select(
        "run_id", "model", "explainability", "drift", "fairness")


def latest_dashboard(spark: SparkSession, out_root: str, table: str) -> DataFrame:
    """Read a table of the newest published dashboard version."""
    fs_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    p = fs_path(out_root)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    versions = sorted(s.getPath().getName() for s in fs.listStatus(p) if s.getPath().getName().startswith("v="))
    if not versions:
        raise FileNotFoundError(f"no dashboard version under {out_root}")
    return spark.read.parquet(os.path.join(out_root, versions[-1], table))


def run_all(spark: SparkSession, root: str, run_id: int | None = None, out_root: str | None = None,
            as_of: str = "2026-07-01T00:00:00+00:00") -> DataFrame:
    """Audit a new run, then rebuild the compliance report over all runs; the new run's summary row.

    Raises ``AuditFailed`` (no report is built) when the audit's prepare or
    train stage fails.
    """
    out_root = out_root or fresh_folder(spark, "runs")
    if run_id is None:
        stored = read_run_documents(spark, root).agg(F.coalesce(F.max("run_id"), F.lit(0)).alias("m")).first()["m"]
        run_id = max([int(stored), *store.model_versions(spark, out_root)]) + 1
    audit_run(spark, root, run_id, out_root)
    summary = compliance_report(spark, root, os.path.join(out_root, "report"), as_of, audit_root=out_root)
    return summary.where(F.col("run_id") == run_id)


def merge_deliveries(spark: SparkSession, source: DataFrame, target: str, dates_per_merge: int = 31) -> DataFrame:
    """Merge deliveries (one per UTC date of received_at) into the curated table, in date order.

    The curated table at ``target/table`` is partitioned by day of ts. A merge
    rewrites only the days its rows fall in: existing rows of those days whose
    reading_id is delivered again are replaced by the delivered row; new ids
    are inserted. Rows without a time have a day, or a delivery, of their own. Applied delivery dates are recorded in ``target/applied``
    after each merge commits, so a restart resumes after the last recorded
    delivery, and re-applying a delivery leaves the table unchanged. When
    catching up, consecutive pending deliveries are merged together (up to
    ``dates_per_merge`` at a time); since each merge replaces rows by key and
    redelivered copies are identical, the result equals applying them one by
    one.
    """
    table = os.path.join(target, "table")
    applied_path = os.path.join(target, "applied")
    norm = IN.normalise_readings(source).withColumn("delivery", F.to_date("received_at"))
    all_dates = [r["delivery"] for r in norm.select("delivery").distinct().orderBy("delivery").collect()]
    done = set()
    if store.exists(spark, applied_path):
        done = {r["delivery"] for r in spark.read.parquet(applied_path).collect()}
    pending = [d for d in all_dates if d not in done]
    for i in range(0, len(pending), dates_per_merge):
        batch = pending[i:i + dates_per_merge]
        delivered = norm.where(among("delivery", batch)).drop("delivery") \
            .dropDuplicates(["reading_id"]).withColumn("day", F.to_date("ts"))
        delivered = cut_lineage(delivered)
        days = [r["day"] for r in delivered.select("day").distinct().collect()]
        if store.exists(spark, table):
            existing = spark.read.parquet(table).where(among("day", days))
            kept = existing.join(delivered.select("reading_id"), "reading_id", "left_anti")
            merged = cut_lineage(kept.unionByName(delivered.select(*kept.columns)))
        else:
            merged = delivered
        merged.repartitionByRange("day", "reading_id").write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy("day").parquet(table)
        spark.createDataFrame([(d,) for d in batch], "delivery date").write.mode("append").parquet(applied_path)
    return spark.read.parquet(table).drop("day")


def upsert_readings(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    target = target or fresh_folder(spark, "curated")
    out = merge_deliveries(spark, spark.read.parquet(table_path(root, "readings")), target)
    return out.select(*[f.name for f in S.READINGS.fields])
