"""The corpus pipeline on a small table made up for this test."""

import random

import corpus_pipeline


def test_stages_keep_clean_documents_and_act_on_the_others(spark, tmp_path):
    rng = random.Random(7)
    common = {"en": "the and of to was with his that house water".split(), "de": "der und die das ist nicht mit haus wasser ein".split()}

    def text(lang, n=60):
        return " ".join(rng.choice(common[lang]) + rng.choice(["", "", f" {rng.choice('bcdfg')}{rng.randint(10, 99)}x"]) for _ in range(n))

    passage = "one rare passage of exactly twelve words that nobody else would write"
    rows = [(i, text(lang), lang) for i, lang in enumerate(["en", "de"] * 20)]
    copy = rows[0][1]
    rows += [(50, copy, "en"), (None, f"{text('en')} {passage} {text('en')}", "en"), (1, text("en"), None), (51, None, "en"), (52, "½ 12 !", "en"),
             (53, f"{text('en')} Mail: made.up@example.org", "en")]
    table = [(i, t, lang, "made up", t and len(t)) for i, t, lang in rows]
    docs = spark.createDataFrame(table, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    left = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = corpus_pipeline.materialize(stage(spark, left, str(tmp_path)), name)
        assert left.columns == docs.columns
    got = left.collect()
    assert sorted(r.doc_id for r in got) == sorted([*range(40), 1, 53])
    private = next(r for r in got if r.doc_id == 53)
    assert "made.up" not in private.text and private.n_chars == len(private.text)
    assert {r.text for r in got if r.doc_id != 53} == {t for i, t, _ in rows if i is not None and (i < 40)}
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert sorted(r.doc_id for r in packed.where("piece = 0").collect()) == sorted(r.doc_id for r in got)
