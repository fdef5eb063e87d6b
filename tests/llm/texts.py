"""Small documents made up for the tests, odd ones included."""

from __future__ import annotations

import os
import random

DOCS = "doc_id long, text string, lang string, source string, before long"


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def prose(seed: int, words: int) -> str:
    """Made-up prose of about 400 different words."""
    pick = random.Random(seed)
    return " ".join(pick.choice("ba de ki lo mu na po ri su te".split()) + pick.choice("ban den kin lor mus nat pol rin sut ter".split()) * pick.randint(1, 4) for _ in range(words))


def odd_documents(spark):
    """Null, empty, long, accented and repeated texts, null and repeated ids, clashing columns."""
    texts = [
        None,
        "",
        "  \t\n ",
        "one",
        "The the THE, the. THE... (The)",
        "H̱a Été Été İstanbul ΣΑΣ don't 12,5 你好 <|ENDOFTEXT|> <|endoftext|>x",
        "no break space\x1cseparator\x85next",
        prose(1, 9000),
        prose(2, 300),
        prose(2, 300),
        prose(2, 299) + " changed",
    ]
    rows = [(i, text, "en", None if i % 3 else "s", 7) for i, text in enumerate(texts)]
    rows += [(None, "no id", None, None, None), (8, prose(2, 300), "en", None, 7), (3, "another text with the same id", None, "s", 0)]
    return spark.createDataFrame(rows, DOCS).repartition(3)
