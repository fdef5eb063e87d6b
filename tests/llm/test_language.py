import math
import random
from collections import Counter

import numpy as np

from fareweek.llm.language import ORDER, characters, identified, kneser_ney, trained
from tests.llm.texts import DOCS, odd_documents

SYLLABLES = {"aa": "ba do ki lu me".split(), "bb": "zar tox quil vem dre".split(), "cc": "ли но ва те ру".split()}


def made_up_text(lang, seed, words=40):
    """Words of a language made up for the test."""
    pick = random.Random(f"{lang}{seed}")
    return " ".join("".join(pick.choices(SYLLABLES[lang], k=pick.randint(1, 3))) for _ in range(words)).capitalize() + "."


def test_held_out_accuracy(spark):
    train = [(lang, made_up_text(lang, i)) for lang in SYLLABLES for i in range(60)]
    models = trained(spark.createDataFrame([*train, (None, "x y"), ("aa", None)], "lang string, text string"))
    assert models.languages == sorted(SYLLABLES)
    rows = [(i, made_up_text(lang, 1000 + i, 6), lang, lang, i) for i, lang in enumerate(list(SYLLABLES) * 30)]
    got = identified(spark.createDataFrame(rows, DOCS), models).collect()
    assert sum(r.lang_pred == r.lang for r in got) >= 89
    assert all(0 <= r.score <= 1 for r in got)
    noise = identified(spark.createDataFrame([(0, "xxwvw qqjx ggwwp " * 9, None, None, 0)], DOCS), models).first()
    assert noise.lang_pred in SYLLABLES and not noise.fits


def test_odd_rows(spark):
    models = trained(spark.createDataFrame([("aa", "ba do ki"), ("bb", "zar")], "lang string, text string"))
    docs = odd_documents(spark)
    got = identified(docs, models).collect()
    assert len(got) == docs.count()
    assert {r.doc_id for r in got if r.lang_pred == "und"} == {0, 1, 2}
    assert identified(spark.createDataFrame([], DOCS), models).count() == 0


def test_probabilities_add_up_to_one():
    texts = {"aa": "ba baba do baba do", "bb": "do do re"}
    grams = {k: Counter((" " * (ORDER - 1) + v)[i : i + ORDER] for i in range(len(v))) for k, v in texts.items()}
    models = kneser_ney(grams)
    letters = [*"badore "]
    for context in ("   ", "aba", "o d", "rrr"):
        codes = [np.array([ord(c) for c in context + x], np.uint32) for x in letters]
        total = np.zeros(2)
        for c in codes:
            both = [models.cross_entropies(c[:n], np.array([0])) * n for n in (len(c), len(c) - 1)]
            total += np.exp(both[1] - both[0])[0]
        assert (total < 1 + 1e-4).all() and (total > 0.8).all()
    assert math.isclose(len(characters("Hé, 12 you")), len(" hé you "))
