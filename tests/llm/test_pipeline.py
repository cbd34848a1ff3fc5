"""The corpus pipeline on made-up documents: each stage's decision takes effect, clean ones stay."""

from __future__ import annotations

import corpus_pipeline
from demandgap.session import keep


def test_stages_keep_clean_documents(spark, prose, tmp_path):
    passage = " ".join(f"question{i}" for i in range(12))
    texts = [f"{text}\nShared footer line" for text in prose[:60]]
    toxic = {i: f"{prose[i]} grumblefax {texts[i + 1]}" for i in range(0, 60, 5)}
    rows = [(i, toxic.get(i, text)) for i, text in enumerate(texts)]
    rows += [(i + 1000, toxic.get(i, text)) for i, text in rows if i % 2]
    rows += [(2000, f"{passage} " + " ".join(f"filler{i * i}" for i in range(60))), (2001, None), (2002, "")]
    docs = spark.createDataFrame([(i, text, "en", "s", len(text or "")) for i, text in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 1000 in toxic)) for i, _ in rows if i < 2000], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = keep(stage(spark, docs, str(tmp_path)), "stage")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept[name] = {row.doc_id: row.text for row in docs.collect()}
    clean = {i for i in range(60) if i not in toxic}
    assert clean | {2000, 2001, 2002} <= set(kept["toxicity"])
    assert not set(toxic) & set(kept["toxicity"])
    assert not any("footer" in (text or "") for text in kept["line dedup"].values())
    assert len(kept["near duplicates"]) <= len(clean) + 2
    assert 2000 in kept["near duplicates"]
    assert 2000 not in kept["decontamination"]
    packed = {row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").distinct().collect()}
    assert packed == set(kept["decontamination"])


def test_stages_take_odd_rows(spark, prose, tmp_path):
    """Nulls in every column, repeated rows, a further column, and no rows at all."""
    columns = "doc_id long, text string, lang string, source string, n_chars long, score string"
    passage = " ".join(f"question{i}" for i in range(12))
    rows = [(i, text, "en", "s", len(text), "x") for i, text in enumerate(prose[:12])]
    rows += [rows[3], (20, None, None, None, None, None), (21, "", "en", None, 0, None), (None, prose[30], None, "s", None, "x"), (None, passage, None, None, None, None)]
    spark.createDataFrame([(0, 1), (1, None), (None, 1), (2, 0), (3, 0), (4, 0)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, passage), (None, None), (2, "")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    found = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = keep(stage(spark, spark.createDataFrame(rows, columns), str(tmp_path)), "stage")
        assert docs.columns == [column.split()[0] for column in columns.split(", ")]
        found[name] = sorted(((row.doc_id, row.text) for row in docs.collect()), key=str)
        assert stage(spark, spark.createDataFrame([], columns), str(tmp_path)).count() == 0
    every = sorted(((row[0], row[1]) for row in rows), key=str)
    assert set(every) - set(found["toxicity"]) <= {(0, prose[0])}
    assert found["line dedup"] == sorted(((i, text or "") for i, text in every), key=str)
    assert found["near duplicates"] == [row for row in every if row[0] != 21]
    assert found["decontamination"] == [row for row in every if row[1] != passage]
    packed = corpus_pipeline.pack(spark, spark.createDataFrame(rows, columns), str(tmp_path))
    assert packed.where("start = 0").count() == len(rows)
    assert corpus_pipeline.pack(spark, spark.createDataFrame([], columns), str(tmp_path)).count() == 0
