"""Language shares of mixed texts, and accuracy on held-out documents."""

from tallyfeed.llm import language_mixture as L

EN = "the weather was fine and we walked along the river to see the old bridge with our friends "
DE = "das wetter war schön und wir gingen mit unseren freunden den fluss entlang zur alten brücke "
ES = "hacía buen tiempo y caminamos junto al río para ver el puente viejo con nuestros amigos "


def test_mixtures_and_odd_rows(spark):
    rows = [(i, t * 20, l, "x") for i, (t, l) in enumerate([(EN, "en"), (DE, "de"), (ES, "es"), (EN, None)])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, languages string")
    model = L.fit_language_model(docs)
    assert model.languages == ["de", "en", "es"]
    texts = [EN, EN * 3 + DE * 3, (EN + DE + ES) * 2, None, "", "123 !?", "x", DE * 3000, EN + "brücke"]
    shares = L.mixtures(texts, model)
    assert shares[0][1] > 0.99 and (shares[0] > 0).sum() == 1
    assert 0.35 < shares[1][0] < 0.65 and shares[1][2] == 0
    assert (shares[2] > 0.2).all()
    assert not shares[3:6].any() and abs(shares[6].sum() - 1) < 1e-9
    assert shares[7][0] > 0.99 and (shares[8] > 0).sum() == 1
    found = docs.select(L.languages_column(docs.text, model).alias("found")).collect()
    assert [r.found[0].lang for r in found] == ["en", "de", "es", "en"]


def test_without_any_known_language(spark):
    docs = spark.createDataFrame([(1, "a", None)], "doc_id long, text string, lang string")
    assert L.mixtures(["a", None], L.fit_language_model(docs)).shape == (2, 0)


def test_accuracy_on_held_out_documents(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        docs = spark.read.parquet(f"{folder}/documents.parquet")
        found = L.run_language_mixture(spark, folder)
        assert found.count() == docs.count()
        rows = found.where("held_out").join(docs, "doc_id").where("lang is not null and text is not null").collect()
        assert sum(r.lang == r.lang_pred for r in rows) >= 0.95 * len(rows)
