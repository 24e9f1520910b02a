"""Result documents written by audit runs, and the report and monitoring tables built on them.

Runs write JSON documents (model_metrics, lime_meta, shap_meta,
fairness_report) and a headered CSV (drift_report). A run may lack any kind,
write a kind twice (the later write replaces the earlier), or leave a
truncated or empty file. Everything here is keyed by run_id, so one call
summarises every run at once; missing or broken documents never fail a query,
they show as absent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantaudit import schema as S
from plantaudit.functions.columns import band, fixed, percent_text

JSON_KINDS = ["model_metrics", "lime_meta", "shap_meta", "fairness_report"]
CORRUPT = "_corrupt_record"
JSON_OPTIONS = {"columnNameOfCorruptRecord": CORRUPT, "mode": "PERMISSIVE", "allowNonNumericNumbers": "true"}

_RATE_FIELDS = ["accuracy", "precision", "recall", "f1_score", "actual_failure_rate", "predicted_failure_rate",
                "false_positive_rate", "false_negative_rate"]

SCHEMAS = {
    "model_metrics": "accuracy double, train_size long, test_size long, dataset_size long, "
                     "feature_importance map<string,double>, timestamp string",
    "lime_meta": "feature_names array<string>, class_names array<string>, lime_available boolean, "
                 "explanations array<struct<sample_type:string, sample_index:long, "
                 "explanations:array<struct<feature:string, importance:double>>, "
                 "prediction:struct<no_failure_prob:double, failure_prob:double>>>",
    "shap_meta": "feature_names array<string>, class_names array<string>, shap_available boolean, "
                 "global_importance map<string,double>, "
                 "explanations array<struct<sample_type:string, sample_index:long, base_value:double, "
                 "prediction:struct<no_failure_prob:double, failure_prob:double>, "
                 "feature_contributions:array<struct<feature:string, shap_value:double, "
                 "feature_value:double>>>>",
    "fairness_report": "bias_detected boolean, overall_accuracy double, overall_precision double, "
                       "overall_recall double, overall_f1 double, demographic_parity double, timestamp string, "
                       "by_type map<string,struct<" + ", ".join(f"{f}:double" for f in _RATE_FIELDS)
                       + ", sample_size:long, expected_proportion:double, actual_proportion:double, "
                       "bias_score:double>>",
}


def _json_valid(body: Column) -> Column:
    """True when the text parses as one JSON object (bare Infinity and NaN allowed as numbers)."""
    probe = F.from_json(body, f"_probe string, {CORRUPT} string", JSON_OPTIONS)
    # As the only item of an array, the text can have nothing before or after its object.
    numbers = F.regexp_replace(body, r"-?\b(Infinity|NaN)\b", "0")
    alone = F.try_parse_json(F.concat(F.lit("["), numbers, F.lit("]")))
    one = alone.isNotNull() & F.try_variant_get(alone, "$[1]", "variant").isNull() & body.rlike(r"^\s*\{")
    return F.coalesce(probe.isNotNull() & probe[CORRUPT].isNull() & one, F.lit(False))


def _csv_lines(body: Column) -> Column:
    return F.split(body, r"\r?\n")


def _csv_fields(line: Column) -> Column:
    """The fields of a line; commas in double quotes don't part fields, and a doubled quote is one quote."""
    parts = F.split(line, r',(?=(?:[^"]*"[^"]*")*[^"]*$)')
    return F.transform(parts, lambda x: F.when(
        x.rlike(r'^".*"$'), F.replace(F.regexp_extract(x, r'^"(.*)"$', 1), F.lit('""'), F.lit('"'))).otherwise(x))


def _csv_data_lines(body: Column) -> Column:
    lines = _csv_lines(body)
    return F.filter(F.slice(lines, 2, F.greatest(F.size(lines) - 1, F.lit(0))), lambda l: F.trim(l) != "")


def _csv_valid(body: Column) -> Column:
    """A header naming ``feature``, and as many fields on every later non-empty line."""
    header = _csv_fields(F.element_at(_csv_lines(body), 1))
    n = F.size(header)
    rows_ok = F.forall(_csv_data_lines(body), lambda l: F.size(_csv_fields(l)) == n)
    return body.isNotNull() & F.coalesce(F.array_contains(header, "feature") & rows_ok, F.lit(False))


def body_valid(kind: Column, body: Column) -> Column:
    """Whether a result file of this kind is readable: a CSV table for the drift report, else one JSON object."""
    return F.when(kind == "drift_report", _csv_valid(body)).otherwise(_json_valid(body))


def current_documents(docs: DataFrame) -> DataFrame:
    """The latest write of each (run_id, kind), ties to the larger doc_id, with a validity flag."""
    latest = docs.groupBy("run_id", "kind").agg(
        F.max_by(F.struct("doc_id", "written_at", "body"), F.struct("written_at", "doc_id")).alias("d")
    ).select("run_id", "kind", "d.doc_id", "d.written_at", "d.body")
    return latest.withColumn("valid", body_valid(F.col("kind"), F.col("body")))


def load_run_documents(docs: DataFrame) -> DataFrame:
    return current_documents(docs).select("run_id", "kind", "doc_id", "written_at", "valid")


def parsed(current: DataFrame, kind: str) -> DataFrame:
    """(run_id, doc) for valid current documents of one JSON kind."""
    return current.where((F.col("kind") == kind) & F.col("valid")).select(
        "run_id", F.from_json("body", SCHEMAS[kind], JSON_OPTIONS).alias("doc"))


def drift_rows(current: DataFrame) -> DataFrame:
    """(run_id, row_no, fields map) for each data row of valid current drift tables, in file order."""
    d = current.where((F.col("kind") == "drift_report") & F.col("valid"))
    header = _csv_fields(F.element_at(_csv_lines(F.col("body")), 1))
    return d.select("run_id", header.alias("header"), F.posexplode(_csv_data_lines(F.col("body"))).alias("i", "line")) \
        .select("run_id", (F.col("i") + 1).cast("int").alias("row_no"),
                F.map_from_arrays("header", _csv_fields(F.col("line"))).alias("fields"))


def drift_counts(current: DataFrame) -> DataFrame:
    """(run_id, drifted, rows) per valid drift table; drifted counts rows whose flag reads True."""
    r = drift_rows(current)
    flag = F.lower(F.trim(F.col("fields")["drift_detected"])) == "true"
    tables = current.where((F.col("kind") == "drift_report") & F.col("valid")).select("run_id")
    per = r.groupBy("run_id").agg(F.count_if(flag).alias("drifted"), F.count(F.lit(1)).alias("rows"))
    return tables.join(per, "run_id", "left").select(
        "run_id", F.coalesce("drifted", F.lit(0)).alias("drifted"), F.coalesce("rows", F.lit(0)).alias("rows"))


def runs(docs: DataFrame) -> DataFrame:
    return docs.select("run_id").distinct()


# ---- importance rankings ---------------------------------------------------------------

def importance_entries(current: DataFrame) -> DataFrame:
    """(run_id, source, pos, feature, importance) from stored impurity and SHAP importances."""
    imp = parsed(current, "model_metrics").select(
        "run_id", F.lit("impurity").alias("source"),
        F.posexplode(F.map_entries(F.col("doc.feature_importance"))).alias("pos", "e"))
    shp = parsed(current, "shap_meta").select(
        "run_id", F.lit("shap").alias("source"),
        F.posexplode(F.map_entries(F.col("doc.global_importance"))).alias("pos", "e"))
    return imp.unionByName(shp).select("run_id", "source", "pos", F.col("e.key").alias("feature"),
                                       F.col("e.value").alias("importance"))


def top_features(current: DataFrame, k: int = 5) -> DataFrame:
    e = importance_entries(current)
    w = Window.partitionBy("run_id", "source").orderBy(F.desc_nulls_last("importance"), F.asc("pos"))
    return e.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k) \
        .select("run_id", "source", "rank", "feature", "importance")


def importance_sum_check(current: DataFrame, tolerance: float = 0.01) -> DataFrame:
    e = importance_entries(current)
    return e.groupBy("run_id", "source").agg(
        F.count(F.lit(1)).alias("entries"), F.sum("importance").alias("total")
    ).select("run_id", "source", "entries", "total", (F.abs(F.col("total") - 1) > tolerance).alias("off"))


def top_contributions(current: DataFrame, k: int = 5) -> DataFrame:
    lime = parsed(current, "lime_meta").select("run_id", F.lit("lime").alias("source"),
                                                F.explode("doc.explanations").alias("x")) \
        .select("run_id", "source", F.upper(F.col("x.sample_type")).alias("sample_type"),
                F.posexplode(F.transform("x.explanations",
                                         lambda t: F.struct(t["feature"].alias("feature"),
                                                            t["importance"].alias("value")))).alias("pos", "t"))
    shap = parsed(current, "shap_meta").select("run_id", F.lit("shap").alias("source"),
                                                F.explode("doc.explanations").alias("x")) \
        .select("run_id", "source", F.upper(F.col("x.sample_type")).alias("sample_type"),
                F.posexplode(F.transform("x.feature_contributions",
                                         lambda t: F.struct(t["feature"].alias("feature"),
                                                            t["shap_value"].alias("value")))).alias("pos", "t"))
    terms = lime.unionByName(shap).select("run_id", "source", "sample_type", "pos", "t.feature", "t.value")
    w = Window.partitionBy("run_id", "source", "sample_type").orderBy(F.desc_nulls_last(F.abs("value")), "pos")
    return terms.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k) \
        .select("run_id", "source", "sample_type", "rank", "feature", "value")


# ---- explainability, equity and drift views ----------------------------------------------

def explainability_status(docs: DataFrame, current: DataFrame) -> DataFrame:
    lime = parsed(current, "lime_meta").select(
        "run_id", F.lit(True).alias("lime_present"),
        F.coalesce(F.size("doc.explanations"), F.lit(0)).alias("lime_explanations"),
        F.col("doc.feature_names").alias("lime_names"))
    shap = parsed(current, "shap_meta").select(
        "run_id", F.lit(True).alias("shap_present"),
        F.coalesce(F.size("doc.explanations"), F.lit(0)).alias("shap_explanations"),
        F.coalesce(F.col("doc.shap_available"), F.lit(False)).alias("shap_flag"),
        F.coalesce(F.size("doc.global_importance"), F.lit(0)).alias("gi"),
        F.col("doc.feature_names").alias("shap_names"))
    j = runs(docs).join(lime, "run_id", "left").join(shap, "run_id", "left")
    lime_ok = F.coalesce(F.col("lime_present") & (F.col("lime_explanations") > 0), F.lit(False))
    shap_ok = F.coalesce(F.col("shap_present") & (F.col("shap_flag") | (F.col("shap_explanations") > 0)
                                                  | (F.col("gi") > 0)), F.lit(False))
    status = (F.when(lime_ok & shap_ok, "LIME + SHAP ✅").when(lime_ok, "LIME only ✅")
              .when(shap_ok, "SHAP only ✅").otherwise("Missing ⚠️"))
    feature_count = F.coalesce(
        F.when(F.col("lime_names").isNotNull(), F.size("lime_names")),
        F.when(F.col("shap_names").isNotNull(), F.size("shap_names")), F.lit(0))
    return j.select("run_id", lime_ok.alias("lime_ok"), shap_ok.alias("shap_ok"), status.alias("status"),
                    F.coalesce("lime_explanations", F.lit(0)).cast("int").alias("lime_explanations"),
                    F.coalesce("shap_explanations", F.lit(0)).cast("int").alias("shap_explanations"),
                    feature_count.cast("int").alias("feature_count"))


def by_type_rows(current: DataFrame) -> DataFrame:
    """(run_id, machine_type, m) for each entry of each valid fairness report's per-type map."""
    return parsed(current, "fairness_report").select("run_id", F.explode("doc.by_type").alias("machine_type", "m"))


def equity_table(current: DataFrame) -> DataFrame:
    t = by_type_rows(current)
    known = F.array_position(F.array(*[F.lit(v) for v in S.TYPE_ORDER]), F.col("machine_type"))
    w = Window.partitionBy("run_id", F.when(known > 0, 0).otherwise(1)).orderBy(F.col("machine_type").cast("binary"))
    position = F.when(known > 0, known).otherwise(F.lit(len(S.TYPE_ORDER)) + F.row_number().over(w))
    return t.select("run_id", position.cast("int").alias("position"), "machine_type",
                    *[percent_text(F.coalesce(F.col("m")[f], F.lit(0.0))).alias(f) for f in _RATE_FIELDS])


def segment_comparison(current: DataFrame) -> DataFrame:
    t = by_type_rows(current)
    return t.select("run_id", "machine_type", *[F.coalesce(F.col("m")[f], F.lit(0.0)).alias(f) for f in
                                                ["accuracy", "precision", "recall", "f1_score", "false_negative_rate"]])


def drift_preview(current: DataFrame, n: int = 10) -> DataFrame:
    r = drift_rows(current).where(F.col("row_no") <= n)
    p = F.trim(F.col("fields")["p_value"])
    shown = F.when(p.isNull() | (p == ""), F.lit("N/A")).otherwise(fixed(p.try_cast("double"), 4))
    return r.select("run_id", "row_no", F.col("fields")["feature"].alias("feature"),
                    F.col("fields")["drift_detected"].alias("drift_detected"), shown.alias("p_value"))


# ---- run-level summaries --------------------------------------------------------------

def run_summary(docs: DataFrame, current: DataFrame, as_of: str = "2026-07-01T00:00:00+00:00") -> DataFrame:
    m = parsed(current, "model_metrics").select("run_id", F.col("doc.accuracy").alias("acc"), F.lit(1).alias("_m"))
    f = parsed(current, "fairness_report").select(
        "run_id", F.lit(1).alias("_f"), F.col("doc.overall_accuracy").alias("oa"),
        F.col("doc.overall_precision").alias("op"), F.col("doc.overall_recall").alias("orc"),
        F.col("doc.overall_f1").alias("of1"), F.col("doc.demographic_parity").alias("dp"),
        F.col("doc.bias_detected").alias("bias"))
    d = drift_counts(current)
    ex = explainability_status(docs, current).select("run_id", "status")
    j = runs(docs).join(m, "run_id", "left").join(f, "run_id", "left").join(d, "run_id", "left") \
        .join(ex, "run_id", "left")

    def pct(present: str, c: str) -> Column:
        return F.when(F.col(present).isNull(), F.lit("N/A")).otherwise(percent_text(F.coalesce(F.col(c), F.lit(0.0))))

    drift = F.when(F.coalesce(F.col("rows"), F.lit(0)) == 0, F.lit("N/A (0/0 features)")).otherwise(
        F.format_string("%s%% (%d/%d features)", fixed(F.col("drifted") * 100.0 / F.col("rows"), 1),
                        F.col("drifted"), F.col("rows")))
    equity = F.when(F.col("_f").isNull(), F.lit("N/A")).when(F.coalesce(F.col("bias"), F.lit(False)),
                                                             F.lit("Bias Detected ⚠️")).otherwise("No major bias ✅")
    return j.select(
        "run_id", pct("_m", "acc").alias("test_accuracy"), pct("_f", "oa").alias("full_accuracy"),
        pct("_f", "op").alias("precision"), pct("_f", "orc").alias("recall"), pct("_f", "of1").alias("f1_score"),
        drift.alias("drift"), equity.alias("equity"), pct("_f", "dp").alias("demographic_parity"),
        F.col("status").alias("explainability"), F.lit(as_of).alias("timestamp"),
    )


def run_health(docs: DataFrame, current: DataFrame) -> DataFrame:
    m = parsed(current, "model_metrics").select("run_id", F.lit(1).alias("_m"))
    lime = parsed(current, "lime_meta").select("run_id", (F.coalesce(F.size("doc.explanations"), F.lit(0)) > 0)
                                               .alias("lime_ok"))
    shap = parsed(current, "shap_meta").select("run_id", F.coalesce(F.col("doc.shap_available"), F.lit(False))
                                               .alias("shap_ok"))
    f = parsed(current, "fairness_report").select("run_id", F.lit(1).alias("_f"),
                                                  F.coalesce(F.col("doc.bias_detected"), F.lit(False)).alias("bias"))
    d = drift_counts(current)
    j = runs(docs).join(m, "run_id", "left").join(lime, "run_id", "left").join(shap, "run_id", "left") \
        .join(f, "run_id", "left").join(d, "run_id", "left")
    lo, so = F.coalesce("lime_ok", F.lit(False)), F.coalesce("shap_ok", F.lit(False))
    explain = F.when(lo & so, "full").when(lo | so, "partial").otherwise("none")
    drift = (F.when(F.coalesce(F.col("rows"), F.lit(0)) == 0, "unavailable")
             .when(F.col("drifted") == 0, "none").otherwise(F.col("drifted").cast("string")))
    fair = F.when(F.col("_f").isNull(), "unavailable").when(F.col("bias"), "biased").otherwise("fair")
    return j.select("run_id", F.when(F.col("_m").isNotNull(), "available").otherwise("missing").alias("model"),
                    explain.alias("explainability"), drift.alias("drift"), fair.alias("fairness"))


def result_completeness(docs: DataFrame, current: DataFrame) -> DataFrame:
    spark = docs.sparkSession
    kinds = spark.createDataFrame([(k,) for k in S.RESULT_KINDS], "kind string")
    grid = runs(docs).crossJoin(F.broadcast(kinds))
    j = grid.join(current.select("run_id", "kind", "valid"), ["run_id", "kind"], "left")
    state = F.when(F.col("valid").isNull(), "absent").when(F.col("valid"), "ok").otherwise("broken")
    ok_core = F.max(F.when(F.col("kind").isin("model_metrics", "fairness_report") & (state == "ok"), 1)
                    .otherwise(0)).over(Window.partitionBy("run_id"))
    return j.select("run_id", "kind", state.alias("state"), (ok_core == 1).alias("usable"))


def _utc(ts_text: Column) -> Column:
    return F.coalesce(F.try_to_timestamp(ts_text), F.try_to_timestamp(ts_text, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSS")))


def run_scorecard(current: DataFrame) -> DataFrame:
    m = parsed(current, "model_metrics").select("run_id", F.lit(1).alias("_m"), "doc.accuracy", "doc.train_size",
                                                "doc.test_size", F.col("doc.timestamp").alias("mts"))
    f = parsed(current, "fairness_report").select(
        "run_id", F.lit(1).alias("_f"), F.col("doc.overall_precision").alias("p"),
        F.col("doc.overall_recall").alias("r"), F.col("doc.overall_f1").alias("f1"),
        F.col("doc.bias_detected").alias("bias"), F.col("doc.demographic_parity").alias("dp"),
        F.col("doc.timestamp").alias("fts"))
    j = m.join(f, "run_id", "full")
    z = F.lit(0.0)
    return j.select(
        "run_id", F.coalesce("accuracy", z).alias("test_accuracy"), F.coalesce("p", z).alias("precision"),
        F.coalesce("r", z).alias("recall"), F.coalesce("f1", z).alias("f1"),
        F.coalesce("train_size", F.lit(0)).cast("long").alias("train_size"),
        F.coalesce("test_size", F.lit(0)).cast("long").alias("test_size"),
        F.coalesce("bias", F.lit(False)).alias("bias_detected"), F.coalesce("dp", z).alias("demographic_parity"),
        F.coalesce(_utc(F.col("mts")), _utc(F.col("fts"))).alias("trained_at"),
    )


def retrain_due(current: DataFrame, as_of: str = "2026-07-01 00:00:00", months: int = 3,
                max_drift_pct: float = 30.0) -> DataFrame:
    """Retrain when ``months`` calendar months have passed since training, or drift exceeds the limit."""
    m = parsed(current, "model_metrics").select("run_id", _utc(F.col("doc.timestamp")).alias("trained_at"))
    d = drift_counts(current).select("run_id", F.try_divide(F.col("drifted") * 100.0, F.col("rows").cast("double"))
                                     .alias("drift_pct"))
    j = m.join(d, "run_id")
    as_of_ts = F.to_timestamp(F.lit(as_of))
    by_age = F.coalesce(as_of_ts >= F.col("trained_at") + F.make_interval(F.lit(0), F.lit(months)), F.lit(False))
    by_drift = F.coalesce(F.col("drift_pct") > max_drift_pct, F.lit(False))
    return j.select("run_id", "trained_at", "drift_pct", by_age.alias("by_age"), by_drift.alias("by_drift"),
                    (by_age | by_drift).alias("retrain_due"))


def parity_band_by_run(current: DataFrame) -> DataFrame:
    f = parsed(current, "fairness_report").select("run_id", F.coalesce(F.col("doc.demographic_parity"), F.lit(0.0))
                                                  .alias("parity"))
    return f.select("run_id", "parity", band(F.col("parity")).alias("band"))

