"""The whole pipeline over a small corpus; texts, labels and benchmark items are made up."""

import random

import pytest

import corpus_pipeline
from quarry.llm.packing import WordIds, default_tokenizer


@pytest.fixture
def corpus(spark, tmp_path):
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(500)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    item = prose(30)
    texts = {i: prose(40) for i in range(60)} | {60: None, 61: ""}
    toxic = {i: f"you stupid idiot, shut up you {rng.choice(words)} idiot! {prose(15)}" for i in range(100, 140)}
    near = texts[5].split()
    near[20] = "changed"
    special = {200: f"{prose(20)} {item} {prose(20)}", 201: " ".join(near), 202: f"{texts[7]}\n{prose(25)}"}
    texts |= toxic | special
    rows = [(i, text, "en", "web", len(text or "")) for i, text in texts.items()]
    save = lambda rows, schema, name: spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    save(rows, "doc_id long, text string, lang string, source string, n_chars long", "documents")
    save([(i, 1, int(i in toxic)) for i in texts if i < 130], "doc_id long, quality int, toxic int", "labels")
    save([("b1", item)], "item_id string, text string", "benchmark")
    return str(tmp_path), texts, toxic


def test_pipeline_packs_what_every_stage_kept(spark, corpus):
    root, texts, toxic = corpus
    packed = corpus_pipeline.run(spark, root).collect()
    # 200 repeats the benchmark, 201 is nearly 5; 202 only loses the line that it shares with 7.
    kept = set(texts) - set(toxic) - {200, 201}
    assert {row.doc_id for row in packed} == kept
    final = {i: texts[i] for i in kept} | {202: texts[202].split("\n")[1]}
    ids = dict(zip(final, WordIds(default_tokenizer()).encode(final.values()), strict=True))
    assert {row.doc_id: row.length for row in packed} == {i: len(found) // 4 for i, found in ids.items()}
    assert all(row.offset + row.length <= 2048 for row in packed)


def test_packing_leaves_no_words_in_memory(spark, corpus):
    from quarry.llm.packing import pack_documents, word_ids

    root, _, _ = corpus
    pack_documents(spark.read.parquet(f"{root}/documents.parquet"), default_tokenizer()).collect()
    sizes = spark.range(16).repartition(4).mapInPandas(
        lambda batches: (batch.assign(id=len(word_ids(default_tokenizer()).known)) for batch in batches), "id long")
    assert {row.id for row in sizes.collect()} == {0}
