"""The corpus pipeline, stage by stage, over the smallest data set."""

import re

import corpus_pipeline
from complaintlake.llm.stages import stored
from complaintlake.llm.tables import documents


def test_each_stage_takes_effect_and_passes_its_documents_on(spark, small_dir):
    docs = documents(spark, small_dir)
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stored(spark, stage(spark, docs, small_dir), f"pipeline-test-{name}")
        if name != "packing":
            assert docs.columns == columns
            kept[name] = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert len(kept["quality"]) < documents(spark, small_dir).count()

    # Of equal texts, the smallest id stays.
    first = {}
    for doc_id, text in sorted(kept["quality"].items()):
        first.setdefault(re.sub(r"[ \t-\r]+", " ", text or ""), doc_id)
    assert kept["exact_copies"].keys() == set(first.values())
    assert kept["near_copies"].keys() <= kept["exact_copies"].keys()

    # Redaction keeps every document and changes only secrets.
    assert kept["secrets"].keys() == kept["near_copies"].keys()
    for doc_id, text in kept["secrets"].items():
        assert text == kept["near_copies"][doc_id] or "[secret]" in text

    # Each document that arrived is packed.
    assert {r["doc_id"] for r in docs.select("doc_id").distinct().collect()} == kept["secrets"].keys()
