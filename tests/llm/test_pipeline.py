import corpus_pipeline
from threadpulse.llm.frames import stored


def test_stages_take_effect(spark, data_root):
    folder = f"{data_root}/odd"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stored(stage(spark, docs, folder), "test-stage")
        assert out.columns == docs.columns
        kept.append(out.count())
        docs = out
    assert spark.read.parquet(f"{folder}/documents.parquet").count() > kept[0] > kept[1] == kept[2] > 0
    assert docs.filter("text like '%<email>%'").count() and not docs.filter("text rlike '[a-z]@mail[0-9]'").count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.selectExpr("explode(doc_ids) d").distinct().count() == docs.filter("text <> ''").select("doc_id").distinct().count()
