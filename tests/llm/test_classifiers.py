"""Both trained models are held against documents they did not learn from."""

from pyspark.sql import functions as F

from fleetlake.llm import jobs, language_id, quality_classifier


def test_language_accuracy_on_held_out_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    found = jobs.languages(spark, folder).filter("held_out").join(jobs.table(spark, folder, "documents"), "doc_id")
    right, total, score = found.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int")), F.count("*"),
                                    F.avg("score")).first()
    assert total > 150 and right > 0.97
    assert abs(score - right) < 0.06


def test_language_of_odd_rows(spark):
    rows = [(i, "the cat and the dog " * 3 if i % 2 else "le chat et le chien " * 3, "en" if i % 2 else "fr", 0) for i in range(40)]
    rows += [(50, None, "en", 0), (51, "", None, 0), (52, "12 34 _ ́!", "fr", 0), (53, "le " * 50000, None, 0), (54, "½ ² ①", "en", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, present int")
    found = {r.doc_id: (r.lang_pred, r.score) for r in language_id.identify(docs, language_id.train(docs)).collect()}
    assert len(found) == 45 and all(0 <= s <= 1 for _, s in found.values())
    assert [found[i][0] for i in (0, 1, 50, 51, 52, 53, 54)] == ["fr", "en", "und", "und", "und", "fr", "und"]
    none = docs.filter("false")
    assert language_id.identify(none, language_id.train(none)).count() == 0
    assert {r.lang_pred for r in language_id.identify(docs, language_id.train(none)).collect()} == {"und"}


def test_quality_ranks_held_out_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    found = jobs.quality_scores(spark, folder).filter("held_out").join(jobs.table(spark, folder, "labels"), "doc_id").toPandas()
    good, bad = found.score[found.quality == 1], found.score[found.quality == 0]
    assert len(bad) > 50
    assert (good.to_numpy()[:, None] > bad.to_numpy()).mean() > 0.97
    assert ((found.predicted == found.quality).mean()) > 0.95


def test_quality_of_odd_rows(spark):
    rows = [(i, "Plain words make a text. " * 5, 1) for i in range(30)] + [(i, "#$ %& " * 9, 1) for i in range(30, 60)]
    rows += [(70, None, 1), (71, "", 1), (72, "x", 1), (73, "word " * 60000, 1), (5, None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int")
    model = quality_classifier.train(docs, spark.createDataFrame([(i,) for i in range(0, 30, 2)], "doc_id long"))
    found = quality_classifier.score_quality(docs, model).collect()
    assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found)
    score = {r.doc_id: r.score for r in found}
    assert score[1] > 0.5 > score[31]
    none = docs.filter("false")
    assert quality_classifier.score_quality(none, quality_classifier.train(none, none)).count() == 0
