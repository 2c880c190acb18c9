"""The whole corpus pipeline on odd rows, stage by stage."""

import zlib

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from triset.llm.packing import default_tokenizer

GOOD, BAD = "plain words about rivers hills and towns", "buy now $$$ !!! click here %%%"


def write_tables(spark, folder):
    """Documents made up for the test: good and bad ones, copies, a shared passage, nulls and a text without words."""
    def text(i, kind):
        return " ".join(f"{word} {kind}{i}x{n}" for n, word in enumerate(((GOOD if kind == "g" else BAD) + " ").split() * 8))
    shared = " ".join(f"shared{n}" for n in range(60))
    rows = [(i, text(i, "g"), f"s{i % 3}") for i in range(120)] + [(200 + i, text(i, "b"), "s1") for i in range(80)]
    rows += [(300 + i, text(i, "g"), "s0") for i in range(10)]  # copies
    rows += [(400 + i, text(500 + i, "g") + " " + shared, "s2") for i in range(5)]
    rows += [(500, None, "s0"), (501, "", None), (502, " \n ", "s1"), (503, text(900, "g"), None), (None, text(901, "g"), "s1")]
    docs = [(d, t, "en", s, None if t is None else len(t)) for d, t, s in rows]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").repartition(4).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, 0) for i in range(80)] + [(200 + i, 0, 0) for i in range(60)] + [(None, 1, 0), (3, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


def test_each_stage_and_the_whole(spark, scratch):
    write_tables(spark, scratch)
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    columns, after = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        after[name] = docs.collect()
        if name != "packing":
            assert docs.columns == columns

    good = {r.doc_id for r in after["quality"]}
    assert {*range(120), *range(300, 310), *range(400, 405), 503, None} <= good and not good & {*range(200, 280)}
    distinct = {r.doc_id for r in after["near duplicates"]}
    assert distinct & {*range(10), *range(300, 310)} == {*range(10)} and {*range(10, 120), *range(400, 405), 503, None} <= distinct
    passages = {r.doc_id: r.text for r in after["repeated passages"]}
    assert passages.keys() == distinct and not any("shared" in (t or "") for t in passages.values())
    assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in after["repeated passages"])
    whole = sum(len((t or "").split()) for t in passages.values())
    assert abs(sum(len(r.text.split()) for r in after["source mix"]) - whole) < 1000

    model, packed = Tokenizer.from_file(default_tokenizer()), after["packing"]
    ids = [np.array([*model.encode(r.text, add_special_tokens=False).ids, 1], "<u4") for r in after["source mix"]]
    assert sorted(r.ids_crc32 for r in packed) == sorted(zlib.crc32(i[at : at + 4096].tobytes()) for i in ids for at in range(0, len(i), 4096))
    assert len(corpus_pipeline.run(spark, scratch).collect()) == len(packed)
