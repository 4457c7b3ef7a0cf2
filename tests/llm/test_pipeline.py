import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_documents(spark):
    draw = random.Random(12)
    prose = lambda n: " ".join("".join(draw.choice("abcdefghijk") for _ in range(5)) for _ in range(n))
    texts = {i: prose(120) for i in range(60)}
    texts |= {60: texts[3], 61: texts[3].replace(texts[3][:5], "other", 1), 62: "too short", 63: "again and " * 80, 64: None,
              65: prose(60) + " password=made0up1for2test " + prose(60)}
    return spark.createDataFrame([(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in texts.items()], SCHEMA)


def test_stages_take_effect(spark, tmp_path):
    docs = made_up_documents(spark)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    seen = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, str(tmp_path))
        assert after.columns == docs.columns
        docs = corpus_pipeline.materialize(after, "test-stage")
        seen[name] = {r.doc_id: r for r in docs.collect()}
    assert set(seen["quality rules"]) == {*range(62), 65}
    assert set(seen["near copies"]) == {*range(60), 65}
    assert "made0up1for2test" not in seen["secrets"][65].text and seen["secrets"][65].n_chars == len(seen["secrets"][65].text)
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns == ["doc_id", "n_tokens", "ids"]
    assert sorted(r.doc_id for r in result.collect()) == sorted(r.doc_id for r in docs.collect())


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "")
        assert docs.count() == 0
