import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from fareweek.llm.sentence_pieces import piece_encoder, with_decoded_text, with_piece_ids
from tests.llm.texts import DOCS, odd_documents, prose


def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=model_path())


def test_ids_and_texts_are_those_of_the_library(spark, library):
    docs = odd_documents(spark)
    encoded = with_piece_ids(docs, model_path())
    assert encoded.columns == ["doc_id", "lang", "source", "before", "ids"]
    want = sorted((str(d.doc_id), library.encode(d.text or "", add_eos=True)) for d in docs.collect())
    assert sorted((str(r.doc_id), r.ids) for r in encoded.collect()) == want
    decoded = with_decoded_text(encoded, model_path()).collect()
    assert sorted(r.text for r in decoded) == sorted(library.decode(ids) for _, ids in want)


def test_empty_table_and_null_ids(spark):
    assert with_decoded_text(with_piece_ids(spark.createDataFrame([], DOCS), model_path()), model_path()).count() == 0
    assert with_decoded_text(spark.createDataFrame([(1, None)], "a int, ids array<int>"), model_path()).first().text == ""


def test_random_texts_of_all_kinds(library):
    """Made-up texts of pieces, parts of pieces, blanks and rare characters in any order."""
    encoder, pick = piece_encoder(model_path()), random.Random(3)
    parts = [*encoder.ids, " ", "  ", "     ", "\n", "\t", "\0", "▁", "𝒳", "é", "é", "<s>", "</s>", "<0x41>", "ss", "aaaa", "----", "the"]
    for _ in range(6000):
        text = "".join(pick.choice(parts)[pick.randint(0, 1) :] if pick.random() < 0.7 else pick.choice("etaoin shrdlu,.") for _ in range(pick.randint(1, 12)))
        ids = encoder.encode(text)
        assert memoryview(ids).cast("I").tolist() == library.encode(text), repr(text)


def test_long_words_and_long_blanks(library):
    encoder = piece_encoder(model_path())
    for text in (prose(4, 3000).replace(" ", ""), " " * 3001, "a" * 5000, "x" + " " * 77 + "y", "\n" * 500, "=" * 999):
        assert memoryview(encoder.encode(text)).cast("I").tolist() == library.encode(text)
        assert all(len(word) <= encoder.words.longest for word in encoder.words)
