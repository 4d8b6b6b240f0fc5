"""Models without anything to learn from, and keys inside long words."""

from odd_rows import PROSE, documents
from pyspark.sql import functions as F

from agora.llm import language, personal_data, quality_model



def test_nothing_to_learn_from(spark):
    docs = documents(spark, PROSE)
    elsewhere = spark.createDataFrame([(99, 1)], "doc_id long, quality int")
    for labels in (elsewhere, elsewhere.limit(0)):
        model = quality_model.learn(docs, labels, F.lit(True))
        assert {r.score for r in quality_model.score_quality(docs, model).collect()} == {0.5}
        assert quality_model.score_quality(docs.limit(0), model).count() == 0
    for texts in (docs.limit(0), docs.withColumn("lang", F.lit(None).cast("string"))):
        model = language.learn(texts, F.lit(True))
        assert {(r.lang_pred, r.score) for r in language.identify(docs, model).collect()} == {("und", 0.0)}
        assert language.identify(docs.limit(0), model).count() == 0


def test_keys_late_in_long_words(spark):
    key = "a4c123b1612dd272d1371c17149d4395"  # made up for this test
    fields = ",".join(f'"field{i}":"value{i}"' for i in range(40))
    texts = [f'{{{fields},"token":"{key}"}}', f"https://example.com/list?page=2&{'x' * 90}=1&key={key}"]
    found = personal_data.find_personal_data(documents(spark, texts), personal_data.learn()).orderBy("doc_id").collect()
    for text, row in zip(texts, found):
        start = text.index(key)
        assert f"secret:{start}:{start + len(key)}" in row.spans.split(",")
