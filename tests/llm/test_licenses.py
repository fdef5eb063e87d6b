import random
import re

from fareweek.llm.licenses import KNOWN_TEXTS, PASSAGE_WORDS, SPELLINGS, known_licenses, license_matches, license_texts
from tests.llm.texts import DOCS, odd_documents, prose

MIT = next(text for name, text in KNOWN_TEXTS if name == "MIT" and len(text) > 500)


def test_whole_texts_and_lines_in_any_spelling(spark):
    docs = [
        (1, "Copyright (c) 2020 A. Person\n\n" + MIT.replace("sublicense", "sublicence").upper()),
        (2, " ".join(MIT.split())),
        (3, MIT + "And one more condition."),
        (4, "A story.\n * LICENCED under the Apache Licence, version 2.0!\nThe end."),
        (5, "Released under the MIT License"),
        (6, "It was released under the MIT License."),
        (7, "© 2020 Someone"),
        (8, MIT[:-9] + "Softwares"),
    ]
    found = license_matches(spark.createDataFrame(docs, "doc_id long, text string"), known_licenses(spark)).collect()
    assert sorted((r.doc_id, r.scope, r.line_no, r.license) for r in found) == [
        (1, "document", None, "MIT"),
        (2, "document", None, "MIT"),
        (3, "passage", None, "MIT"),
        (4, "line", 1, "Apache-2.0"),
        (5, "document", None, "MIT"),
    ]


def canonical(text):
    lines = [line.lower() for line in text.split("\n")]
    kept = [line for line in lines if not re.match(r"[\s*#/;-]*(copyright\W*(c\)|\d{4}|year|yyyy|©)|\(c\)\W*(\d{4}|copyright)|©)", line)]
    words = " ".join(re.findall(r"[^\W_]+", "\n".join(kept)))
    for spelling in sorted(SPELLINGS, key=len, reverse=True):
        words = re.sub(rf"\b{spelling}\b", SPELLINGS[spelling], words)
    return words


def rewrapped(text, pick):
    """The text as a comment, with other line ends."""
    words = text.split()
    ends = sorted(pick.sample(range(1, len(words)), len(words) // 12))
    return "\n".join(" * " + " ".join(words[a:b]) for a, b in zip([0, *ends], [*ends, len(words)], strict=True))


def test_every_long_text_is_found_inside_documents_as_by_plain_search(spark):
    pick = random.Random(3)
    texts = license_texts()
    long_texts = [text for _, text in texts if len(canonical(text).split()) >= PASSAGE_WORDS]
    docs = [prose(i, 50) + "\nCopyright (c) 2021 A. Person\n" + rewrapped(text, pick) + "\n\n" + prose(-i, 30) for i, text in enumerate(long_texts)]
    docs += ["\n".join(docs[:3]), docs[0] + "\n" + docs[0], docs[1].replace("conditions", "terms"), prose(7, 400)]
    forms = {(name, canonical(text)) for name, text in texts}
    want = []
    for i, text in enumerate(docs):
        form = f" {canonical(text)} "
        for name, known in forms:
            if len(known.split()) >= PASSAGE_WORDS:
                want += [(i, name)] * len(re.findall(f"(?= {known} )", form))
    found = license_matches(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"), known_licenses(spark))
    assert sorted((r.doc_id, r.license) for r in found.filter("scope = 'passage'").collect()) == sorted(want)
    assert {i for i, _ in want} >= set(range(len(long_texts)))
    licenses = {name for _, name in want}
    assert licenses >= {"Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "CC0-1.0", "GPL-2.0", "GPL-3.0", "ISC", "LGPL-3.0", "MIT", "MPL-2.0"}


def test_odd_rows(spark):
    known = known_licenses(spark, [("X", "one"), ("none", "..."), ("Y", "ONE")])
    assert {r.license for r in license_matches(odd_documents(spark), known).collect()} == {"X", "Y"}
    assert license_matches(spark.createDataFrame([], DOCS), known).count() == 0
    assert license_matches(odd_documents(spark), known.limit(0)).count() == 0
