import random

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import documents, odd_texts, prose


def test_stages_pass_documents_on(spark, tmp_path):
    rng = random.Random(1)
    texts = {i: prose(rng, 200) for i in range(100, 160)}
    texts |= {i + 100: texts[i] for i in range(100, 110)}
    texts[300] = "### ".join(["bad"] * 100)
    texts[301] = prose(rng, 100) + " token=ABCDEFGHIJKLMNOP0123 " + prose(rng, 100)  # an invented credential
    docs = documents(spark, [*texts.items(), *odd_texts(), (150, texts[150])])
    spark.createDataFrame([(i, int(i != 300)) for i in (101, 102, 300)], "doc_id long, quality int") \
         .write.parquet(f"{tmp_path}/labels.parquet")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stage(spark, docs, str(tmp_path)).cache()
        kept[name] = docs.count()
        if stage is not corpus_pipeline.STAGES[-1][1]:
            assert docs.dtypes == before.dtypes
            assert {r["kept"] for r in docs.collect()} == {"own"}
        if name == "near-duplicates":
            ids = sorted(r["doc_id"] for r in docs.collect())
            assert ids == [4, *range(100, 160), 301]
        if name == "secrets":
            text = docs.filter("doc_id = 301").first()["text"]
            assert "[secret]" in text and "ABCDEFGHIJKLMNOP" not in text
    assert kept["quality rules"] == 60 + 10 + 1 + 1 + 1
    tokens = lambda packed: packed.agg(F.sum("length")).first()[0]
    assert tokens(corpus_pipeline.run(spark, str(tmp_path))) == tokens(docs)
    assert corpus_pipeline.STAGES[0][1](spark, before.limit(0), str(tmp_path)).count() == 0
