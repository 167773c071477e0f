"""Languages on held-out texts that are made of each language's letters and words."""

import random

from brewscope.llm import language_id

# Frequent words of three languages.
WORDS = {
    "en": "the of and to in is that it was for on are with as his they at be this have from".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch".split(),
    "fr": "de la le et les des en un du une que est pour qui dans a par plus pas au sur ne".split(),
}


def test_held_out_texts(spark):
    rng = random.Random(1)
    rows = []
    for i in range(600):
        lang = rng.choice(list(WORDS))
        rows.append((i, " ".join(rng.choices(WORDS[lang], k=rng.randint(8, 80))), lang, 0.5))
    rows += [(1000, None, "en", 0.1), (1001, "12 ++ ½", "en", 0.1), (1002, "", None, 0.1), (1003, "the " * 400_000, None, 0.1), rows[1]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double")
    model = language_id.learn(docs.where(~language_id.held_out()))
    assert model[0] == ["de", "en", "fr"]
    out = language_id.predict(docs, *model).withColumn("held_out", language_id.held_out()).collect()
    assert len(out) == len(rows) and all(0 <= r.score <= 1 for r in out)
    by_id = {r.doc_id: r for r in out}
    assert [by_id[i].lang_pred for i in (1000, 1001, 1002, 1003)] == ["und", "und", "und", "en"]
    unseen = [r for r in out if r.held_out and r.doc_id < 1000]
    right = sum(r.lang_pred == rows[r.doc_id][2] for r in unseen)
    assert len(unseen) > 100 and right >= 0.98 * len(unseen)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(2**60 + 1, "some text", None), (None, "x", None)], "doc_id long, text string, lang string")
    found = language_id.predict(docs, *language_id.learn(docs)).collect()
    assert [(r.doc_id, r.lang_pred) for r in found] == [(2**60 + 1, "und"), (None, "und")]
    assert language_id.predict(docs.limit(0), *language_id.learn(docs)).count() == 0
