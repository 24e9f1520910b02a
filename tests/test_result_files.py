"""Result folders are imported whole, whatever is missing or broken in them."""

from plantaudit.operators.documents import current_documents, run_summary
from plantaudit.sources.result_files import import_result_folders, problems
from plantaudit.sources.store import read_run_table

# Made up for the test: results of two runs, one cut off, one with bytes that are no text.
FILES = {
    "4/model_metrics.json": b'{"accuracy": 0.5,\r\n "timestamp": "\xc3\xa9"}\n', "4/lime_meta.json": b'{"lime_available": tr',
    "4/drift_report.csv": b"feature,drift_detected\ntorque_nm,True\n", "4/shap_meta.json": b"", "4/notes.txt": b"x",
    "5/fairness_report.json": b'{"a": "\xff"}', "6/notes.txt": b"x", "old/model_metrics.json": b"{}",
}


def test_folders_become_run_history(spark, tmp_path):
    for name, content in FILES.items():
        path = tmp_path / "results" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    history = str(tmp_path / "history")
    for _ in range(2):  # importing again changes nothing
        found = {(r["run_id"], r["kind"]): r for r in import_result_folders(spark, str(tmp_path / "results"), history).collect()}
        docs = read_run_table(spark, history, "documents")
        assert len(found) == 15 and docs.count() == 5 and problems(spark, history).count() == 13
    states = {k: r["state"] for k, r in found.items() if r["state"] != "missing"}
    assert states == {(4, "model_metrics"): "ok", (4, "lime_meta"): "broken", (4, "drift_report"): "ok", (4, "shap_meta"): "empty",
                      (5, "fairness_report"): "broken"}
    whole = found[4, "model_metrics"]
    assert whole["body"].encode() == FILES["4/model_metrics.json"] and whole["size_bytes"] == len(FILES["4/model_metrics.json"])
    assert found[4, "shap_meta"]["body"] is None and found[4, "shap_meta"]["size_bytes"] == 0
    summary = {r["run_id"]: r for r in run_summary(docs, current_documents(docs)).collect()}
    assert summary[4]["test_accuracy"] == "50.00%" and summary[4]["drift"] == "100.0% (1/1 features)" and summary[5]["test_accuracy"] == "N/A"
