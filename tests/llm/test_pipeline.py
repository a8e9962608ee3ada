"""Stages of the corpus pipeline."""

import corpus_pipeline


def test_one_row_of_each_near_duplicate_class_stays(spark):
    text = lambda name: " ".join(f"{name}{k}" for k in range(80))
    rows = [(None, text("a")), (None, text("b")), (7, text("c")), (7, text("c")), (7, text("d")), (3, text("e")), (None, text("e")), (2, text("e"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.without_near_duplicates(spark, docs, "").collect()
    expected = [(None, text("a")), (None, text("b")), (7, text("c")), (7, text("d")), (2, text("e"))]
    assert sorted(map(tuple, left), key=str) == sorted(expected, key=str)


def test_stages_leave_columns_of_the_same_names_alone(spark, tmp_path):
    """Made-up documents, of which one is abusive, one too short and one a copy, with columns that the jobs use themselves."""
    spelled = lambda n: str(n).translate(str.maketrans("0123456789", "abcdefghij"))
    text = lambda name: " ".join(f"{name}x{spelled(k)}" for k in range(80))
    texts = [text(f"w{spelled(i)}") for i in range(40)]
    texts[1], texts[2], texts[3] = "too short", texts[4], None
    texts += [text(f"v{spelled(i)}") + " blorg snarf" * 5 for i in range(20)]
    texts[5] += " mail me at somebody@example.org"
    own = ["toxic", "severity", "kept", "repeated_lines", "spans", "text_key", "_row", "component_id"]
    schema = f"doc_id long, text string, source string, {', '.join(f'{c} string' for c in own)}"
    docs = spark.createDataFrame([(i, t, "site", *(f"{c} {i}" for c in own)) for i, t in enumerate(texts)], schema)
    spark.createDataFrame([(i, int(i >= 40)) for i in range(60)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "source", *own], name
        rows = docs.collect()
        assert all(r[c] == f"{c} {r.doc_id}" for r in rows for c in own), name
        kept.append({r.doc_id for r in rows})
    assert kept == [set(range(40)), set(range(40)) - {1, 3}, set(range(40)) - {1, 3, 4}, set(range(40)) - {1, 3, 4}]
    assert next(r.text for r in rows if r.doc_id == 5).endswith("mail me at [EMAIL]")
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} == kept[-1]
