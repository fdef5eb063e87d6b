"""SentencePiece ids of whole texts, and texts of ids.

The models meant here merge pairs of pieces, the best-scored pair first. Text is not encoded by
replaying those merges. A row of pieces is the result of merging exactly if each two neighbours stay
apart when merged alone. So the encoder takes the longest piece at each place (found by an
Aho-Corasick automaton), checks it against the piece before, tries shorter ones where they do not fit,
and steps back where none does, marking places that cannot be reached so that each fails only once.
"""

from __future__ import annotations

import re
from functools import lru_cache
from heapq import heapify, heappop, heappush

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from fareweek.llm.words import slices

#: Stands for a space in pieces.
SPACE = "▁"
#: Words with the spaces before them, line ends, and spaces before those or at the end.
WORDS = re.compile(" *[^ \n]+| +|\n")
#: Characters that are searched for pieces at a time.
WINDOW = 128


class Remembered(dict):
    """Results of ``make`` by key, for keys of at most ``longest`` items.

    When there are ``limit`` of them, remembering starts afresh, so memory stays bounded.
    """

    def __init__(self, make, limit: int, longest: int):
        super().__init__()
        self.make, self.limit, self.longest = make, limit, longest

    def __missing__(self, key):
        result = self.make(key)
        if len(key) <= self.longest:
            if len(self) >= self.limit:
                self.clear()
            self[key] = result
        return result


class PieceEncoder:
    """Encodes texts as ``model`` does; the model must merge pairs and leave characters as they are."""

    def __init__(self, model: SentencePieceProcessor):
        self.model = model
        usable = [i for i in range(model.piece_size()) if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i))]
        self.ids = {model.id_to_piece(i): i for i in usable}
        self.order = {piece: -model.get_score(i) for piece, i in self.ids.items()}
        self.inside = {piece[i : i + 2] for piece in self.ids for i in range(len(piece) - 1)}
        single = [order for piece, order in self.order.items() if SPACE * 2 not in piece and len(piece) > 1]
        if (
            model.normalize("ﬁ  Á ").replace(SPACE, " ") != " ﬁ  Á "
            or len(set(single)) < len(single)
            or any(pair[1] == SPACE != pair[0] or "\n" in pair for pair in self.inside)
            or any(character not in self.ids for pair in self.inside for character in pair)
        ):
            raise ValueError("the model changes characters, has pieces of equal score or has pieces that go beyond a word")
        self.longest = max(map(len, self.ids))
        self.automaton = ahocorasick.Automaton()
        reached = [piece for piece in self.ids if self.merged(piece) == [piece]]
        for piece in reached:
            self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        whole = set(reached)
        self.shorter = {piece: next((piece[:n] for n in range(len(piece) - 1, 0, -1) if piece[:n] in whole), None) for piece in whole}
        self.known = {piece for piece in whole if len(piece) == 1}
        known = re.escape("".join(self.known).replace(SPACE, " "))
        self.parts = re.compile(f"[{known}]+|[^{known}]")
        self.packed = {piece: np.array(i, "<u4").tobytes() for piece, i in self.ids.items()}
        self.fits = Remembered(lambda pair: self.merged(pair[0] + pair[1]) == [*pair], 500_000, 2)
        self.words = Remembered(self.word_ids, 500_000, 48)

    def merged(self, text: str) -> list[str]:
        """The pieces of ``text`` by merging its characters: best score first, then leftmost."""
        size, before = [1] * len(text), list(range(-1, len(text)))
        waiting = [(self.order[text[i : i + 2]], i, 2) for i in range(len(text) - 1) if text[i : i + 2] in self.order]
        heapify(waiting)
        while waiting:
            _, left, length = heappop(waiting)
            right, end = left + size[left], left + length
            if not size[left] or right >= end or right + size[right] != end:
                continue  # one of the two has been merged since
            size[left], size[right], before[end] = length, 0, left
            for start, stop in ((before[left], end), (left, end + size[end] if end < len(text) else 0)):
                if start >= 0 and stop - start <= self.longest and (order := self.order.get(text[start:stop])) is not None and stop:
                    heappush(waiting, (order, start, stop - start))
        return [text[i : i + n] for i, n in enumerate(size) if n]

    def pieces(self, text: str) -> list[str]:
        """The pieces of a text whose characters are all pieces themselves."""
        fits, shorter, longest_in, end = self.fits, self.shorter, self.automaton.iter_long, len(text)
        found, at, last, failed = [], 0, None, bytearray(end + 1)
        while at < end:
            # The longest piece at the end of a window may be longer in the text: there a new one starts.
            piece, edge = None, end if at + WINDOW >= end else at + WINDOW - self.longest
            for _, piece in longest_in(text[at : at + WINDOW]):
                if at > edge or failed[at + len(piece)] or (last and not fits[last, piece]):
                    break
                found.append(piece)
                at += len(piece)
                last = piece
            else:
                continue
            if at > edge:
                continue
            while not (piece := shorter[piece]) or failed[at + len(piece)] or (last and not fits[last, piece]):
                if not piece:  # nothing fits here, so the piece before must be shorter
                    failed[at] = 1
                    piece = found.pop()
                    at -= len(piece)
                    last = found[-1] if found else None
            found.append(piece)
            at += len(piece)
            last = piece
        return found

    def word_ids(self, word: str) -> bytes:
        """Ids of a word with the spaces before it, as little-endian unsigned 32-bit integers."""
        own = word.replace(" ", SPACE)
        if own[-1] in ".," and len(own) > 1 and own[-2:] not in self.inside:  # few words, many marks after them
            return self.words[word[:-1]] + self.words[word[-1]]
        if own.startswith(SPACE * 2):  # pieces of spaces may have equal scores, which takes merging
            return b"".join(map(self.piece_ids, self.merged(own)))
        if self.known.issuperset(own):
            return b"".join(map(self.packed.__getitem__, self.pieces(own)))
        if len(own) == 1:
            return self.piece_ids(own)
        return b"".join(map(self.words.__getitem__, self.parts.findall(word)))

    def piece_ids(self, piece: str) -> bytes:
        """The id of a piece; a character that is no piece gives the ids of its bytes."""
        if piece in self.packed:
            return self.packed[piece]
        return np.array([self.model.piece_to_id(f"<0x{byte:02X}>") for byte in piece.encode()], "<u4").tobytes()

    def encode(self, text: str | None) -> bytes:
        """Ids of a text; a null or empty one has none."""
        if not text:
            return b""
        return b"".join(map(self.words.__getitem__, WORDS.findall(" " + text.replace(SPACE, " "))))


@lru_cache(maxsize=2)
def piece_encoder(path: str) -> PieceEncoder:
    """The encoder of the model file at ``path``, kept for all tasks of a worker process."""
    return PieceEncoder(SentencePieceProcessor(model_file=path))


def with_piece_ids(docs: DataFrame, model: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """``docs`` with ``ids``, an array of the ids of the whole ``text`` and the end id, in its place.

    ``model`` is the path of a SentencePiece model, present on every machine. The ids are those of the
    library's own ``encode``. A null text counts as empty: it has the end id alone. Every row is
    treated by itself, repeated ones too. A column that is already named ``ids`` is replaced.
    """

    def of(batches):
        encoder = piece_encoder(model)
        end = np.array([encoder.model.eos_id()], "<u4").tobytes()
        for batch in batches:
            for rows in slices(batch):
                found = [encoder.encode(x) + end for x in rows.column(0).to_pylist()]
                offsets = np.cumsum([0, *map(len, found)]) // 4
                values = pa.array(np.frombuffer(b"".join(found), "<i4"))
                yield pa.RecordBatch.from_arrays([rows.column(1), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)], ["own", ids])

    return _replaced(docs, text, ids, of, "array<int>")


def with_decoded_text(table: DataFrame, model: str, ids: str = "ids", text: str = "text") -> DataFrame:
    """``table`` with ``text``, what ``model`` decodes the array ``ids`` to, in its place.

    Null or empty ``ids`` give an empty text. A column that is already named ``text`` is replaced.
    """

    def of(batches):
        library = piece_encoder(model).model
        for batch in batches:
            for rows in slices(batch):
                found = [library.decode(x) if x else "" for x in rows.column(0).to_pylist()]
                yield pa.RecordBatch.from_arrays([rows.column(1), pa.array(found, pa.string())], ["own", text])

    return _replaced(table, ids, text, of, "string")


def _replaced(table: DataFrame, old: str, new: str, of, kind: str) -> DataFrame:
    """``table`` with column ``old`` turned into ``new`` by ``of``, which gets it beside all others."""
    others = F.struct(F.lit(0).alias("_"), *[c for c in table.columns if c not in (old, new)])
    rows = table.select(F.col(old).alias("old"), others.alias("own"))
    made = rows.mapInArrow(of, f"own {rows.schema['own'].dataType.simpleString()}, `{new}` {kind}")
    return made.select("own.*", new).drop("_")
