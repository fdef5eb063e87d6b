import struct
from collections import Counter, defaultdict

from tokenizers import Tokenizer

from fareweek.llm.packing import pack
from fareweek.llm.words import word_encoder
from tests.llm.texts import DOCS, odd_documents, tokenizer_path


def expected_ids(text, end_id):
    ids = Tokenizer.from_file(tokenizer_path()).encode(text or "", add_special_tokens=False).ids
    return tuple(ids) + (end_id,)


def unpacked(ids):
    return struct.unpack(f"<{len(ids) // 4}I", ids)


def test_pieces_hold_every_id_once_without_gaps(spark):
    docs = odd_documents(spark)
    pieces = pack(docs, tokenizer_path(), sequence_length=64, end_id=1).collect()
    sequences = defaultdict(list)
    for p in pieces:
        assert p.length == len(unpacked(p.ids)) and 0 < p.length <= 64
        sequences[p.sequence_id].append((p.offset, p.length))
    assert sorted(sequences) == list(range(len(sequences)))
    for number, parts in sequences.items():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end = offset + length
        assert end == 64 or number == max(sequences)

    whole = sorted(pieces, key=lambda p: (p.sequence_id, p.offset))
    texts, open_ids = Counter(), ()
    for p in whole:
        assert p.start == len(open_ids)
        open_ids += unpacked(p.ids)
        if len(open_ids) == p.doc_tokens:
            texts[(p.doc_id, open_ids)] += 1
            open_ids = ()
    assert not open_ids
    assert texts == Counter((d.doc_id, expected_ids(d.text, 1)) for d in docs.collect())


def test_empty_table(spark):
    assert pack(spark.createDataFrame([], DOCS), tokenizer_path()).count() == 0


def test_forgetting_words_changes_no_ids():
    encoder = type(word_encoder(tokenizer_path()))(Tokenizer.from_file(tokenizer_path()), limit=3)
    text = "alpha, beta. gamma delta alpha beta, alpha"
    assert unpacked(encoder.encode(text.encode())) == expected_ids(text, 1)[:-1]


def test_long_words_are_encoded_but_not_remembered():
    encoder = type(word_encoder(tokenizer_path()))(Tokenizer.from_file(tokenizer_path()))
    words = [f"{i:05d}" * 400 for i in range(300)]
    for word in words:
        assert unpacked(encoder.encode(f"a {word}".encode())) == expected_ids(f"a {word}", 1)[:-1]
    assert list(encoder) == [b"a"]
