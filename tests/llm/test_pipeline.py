"""The stages of the corpus pipeline over small tables.  All texts, insults included, are made up for the tests."""

import random

import corpus_pipeline
from pyspark.sql import functions as F

CLASHING = "_doc_id string, _copy string, _removed string, _winnow string, doc_id bigint, text string, copy string, gone string"


def texts(n, seed):
    r = random.Random(seed)
    letters = "abcdefghijklmnoprstuvw"
    return [" ".join("".join(r.choices(letters, k=r.randint(3, 8))) for _ in range(60)) for _ in range(n)]


def test_all_stages_keep_clean_documents_and_foreign_columns(spark, tmp_path):
    clean, insults = texts(60, 1), [t + " you idiot and clown, stupid trash" for t in texts(40, 2)]
    item = texts(1, 3)[0]
    passage = "\n".join(texts(4, 4))
    rows = dict(enumerate([*clean, *insults], 1)) | {201: clean[0], 202: f"{texts(1, 5)[0]} {item}", 203: f"{texts(1, 6)[0]}\n{passage}", 204: f"{texts(1, 7)[0]}\n{passage}", 205: None, 206: ""}
    docs = spark.createDataFrame([("a", "b", "c", "d", i, t, "e", "f") for i, t in rows.items()] + [("a", "b", "c", "d", 2, clean[1], "e", "f")], CLASHING)
    folder = str(tmp_path)
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(60 < i <= 100)) for i in range(1, 101)], "doc_id bigint, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("q1", item), ("q2", None), ("q3", "")], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")

    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, corpus_pipeline.stored(stage(spark, docs, folder), name)
        assert docs.columns == before.columns and stage(spark, docs.limit(0), folder).count() == 0
        assert docs.where("_doc_id <> 'a' OR _copy <> 'b' OR _removed <> 'c' OR _winnow <> 'd' OR copy <> 'e' OR gone <> 'f'").count() == 0
    kept = {r.doc_id: r.text for r in docs.select("doc_id", "text").collect()}
    assert docs.count() == len(kept) and set(kept) == {*range(1, 61), 203, 204, 205}
    assert all(kept[i] == clean[i - 1] for i in range(1, 61)) and kept[203] == rows[203] and kept[204] == texts(1, 7)[0]
    encoded = corpus_pipeline.encode(spark, docs, folder)
    assert encoded.count() == len(kept) and encoded.where(F.size("ids") == 0).count() == 1
