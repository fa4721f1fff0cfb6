"""SentencePiece encoding and decoding of texts of any length.

Gives the pieces that the library gives for a BPE model. Such a sequence is known
by its neighbours: every two adjacent pieces, encoded alone, give themselves again,
and no other sequence over the text has that property. So each pair of pieces
scores 0 or minus infinity, and the one sequence that scores 0 is looked for.

No piece reaches past a space that follows a word, so words are solved apart and
remembered. A long stretch without such a space is cut into chunks. At each cut
lie some pieces that may cover it, the boundary states. A chunk gives a matrix of
the scores from every state at its begin to every state at its end. Matrices
combine associatively under (max, +), in a scan that fixes all boundary states;
then each chunk is traced on its own.
"""

from __future__ import annotations

import functools
import re
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from streamtables.llm.batches import slices, texts_of

CHUNK = 4096  # characters
SPACE = "▁"
APART = "\uE000"  # a character for private use, in no piece
EDGE = -1  # stands before the first piece, and for characters without a piece
WORD_SPACE = re.compile("(?<=[^ ]) ")
REMEMBERED_BYTES = 48 << 20  # for words used lately, and as much for those used before
REMEMBERED_PAIRS = 1 << 20
LONG_WORD = 64  # characters
MORE = -2
State = tuple[int, int, int]  # where a piece begins and ends, and its id


class Pieces:
    """The pieces of a model, and which of them may stand side by side."""

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        every, model = range(self.model.vocab_size()), self.model
        self.names = [model.id_to_piece(i) for i in every]
        self.byte_ids = {int(self.names[i][3:5], 16): i for i in every if model.is_byte(i)}
        self.id_bytes = {i: b for b, i in self.byte_ids.items()}
        self.ids = {self.names[i]: i for i in every if not (
            model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))}
        self.reach = max(map(len, self.ids))
        # Every beginning of a piece, with the id of the piece that it is or MORE.
        self.begun = {p[:k]: MORE for p in self.ids for k in range(1, len(p))} | self.ids
        # Whether a space can only begin a piece, or follow other spaces.
        self.spaces_lead = all(SPACE not in piece.lstrip(SPACE) for piece in self.ids)
        self.lead = len(model.encode(APART))
        self.pairs: dict[int, bool] = {}
        self.words: dict[str, bytes] = {}  # solved words used lately, and those used before
        self.older: dict[str, bytes] = {}
        self.held = 0

    def fit(self, left: int, right: int) -> bool:
        """Whether two pieces, encoded as one text, give themselves again."""
        key = left << 32 | right
        found = self.pairs.get(key)
        if found is None:
            if len(self.pairs) >= REMEMBERED_PAIRS:
                self.pairs.clear()
            text = (self.names[left] if left != EDGE else "") + self.names[right]
            want = [left, right] if left != EDGE else [right]
            # The library puts a space before a text; no piece joins it to the text behind APART.
            ids = self.model.encode(APART + text.replace(SPACE, " "))
            found = self.pairs[key] = ids[self.lead:] == want
        return found

    def at(self, text: str, begin: int) -> list[tuple[int, int]]:
        """End and id of every piece that begins at a place; one character without a piece has EDGE."""
        found = [] if text[begin] in self.ids else [(begin + 1, EDGE)]
        for end in range(begin + 1, len(text) + 1):
            piece = self.begun.get(text[begin:end])
            if piece is None:
                break
            if piece != MORE:
                found.append((end, piece))
        return found


@functools.lru_cache(maxsize=1)
def pieces_of(path: str) -> Pieces:
    return Pieces(path)


def trace(model: Pieces, text: str, entry: State, leave: State | None = None) -> list[State]:
    """The pieces after ``entry``, up to and with ``leave``; without it, to the end of the text.

    Only one sequence of fitting pieces leads there. Long pieces are tried first; where
    none fits, the last one is given up for good.
    """
    stop, pairs = leave[1] if leave else len(text), model.pairs.get
    path, dead = [entry], set()
    choices = [model.at(text, entry[1])]
    while True:
        begin, left = path[-1][1], path[-1][2]
        if not choices[-1]:
            choices.pop()
            dead.add(path.pop()[1:])
            continue
        end, piece = choices[-1].pop()
        if piece != EDGE:
            fits = pairs(left << 32 | piece)
            if not (fits or fits is None and model.fit(left, piece)):
                continue
        if end < stop:
            if not dead or (end, piece) not in dead:
                path.append((begin, end, piece))
                choices.append(model.at(text, end))
        elif end == stop and (leave is None or leave == (begin, end, piece)):
            return [*path[1:], (begin, end, piece)]


def states(model: Pieces, text: str, place: int) -> list[State]:
    """All pieces that end at a place or reach over it."""
    return [(begin, end, piece) for begin in range(max(0, place - model.reach), place)
            for end, piece in model.at(text, begin) if end >= place]


def transfer(model: Pieces, text: str, entries: list[State], exits: list[State], stop: int) -> np.ndarray:
    """Whether fitting pieces lead from each entry of a chunk to each exit at its end ``stop``."""
    # For each place and the piece that ends there, the entries that lead to it, one bit each.
    reached: dict[int, dict[int, int]] = defaultdict(dict)
    for i, (_, end, piece) in enumerate(entries):
        reached[end][piece] = reached[end].get(piece, 0) | 1 << i
    found = dict.fromkeys(exits, 0)
    for begin in range(min(end for _, end, _ in entries), stop):
        here = reached.pop(begin, None)
        for end, piece in model.at(text, begin) if here else ():
            sources = 0
            for left, bits in here.items():
                if piece == EDGE or model.fit(left, piece):
                    sources |= bits
            if end >= stop:
                found[begin, end, piece] |= sources
            elif sources:
                reached[end][piece] = reached[end].get(piece, 0) | sources
    return np.array([[found[e] >> i & 1 for e in exits] for i in range(len(entries))], bool)


def scan(matrices: np.ndarray) -> np.ndarray:
    """All prefix products of matrices of 0 (false) and 1 (true), in a logarithmic number of steps.

    With scores of minus infinity and 0 in their place, this is their (max, +) product.
    """
    out, step = matrices.astype(np.float32), 1
    while step < len(out):
        out[step:] = out[:-step] @ out[step:] > 0
        step *= 2
    return out > 0


def solve(model: Pieces, text: str, chunk: int = CHUNK) -> list[State]:
    """The pieces of a text in which spaces are written as in pieces."""
    start = (0, 0, EDGE)
    if len(text) <= 2 * chunk:
        return trace(model, text, start) if text else []
    places = [*range(chunk, len(text) - model.reach, chunk), len(text)]
    lines = [[start], *(states(model, text, place) for place in places)]
    size = max(map(len, lines))
    matrices = np.zeros((len(places), size, size), bool)
    for k, place in enumerate(places):
        matrices[k, :len(lines[k]), :len(lines[k + 1])] = transfer(
            model, text, lines[k], lines[k + 1], place)
    forward = scan(matrices)[:, 0]  # from the start of the text to each state
    chosen = [lines[-1][int(forward[-1].argmax())]]
    at = int(forward[-1].argmax())
    for k in range(len(places) - 1, 0, -1):
        at = int((forward[k - 1] & matrices[k, :, at]).argmax())
        chosen.append(lines[k][at])
    route = [start, *chosen[::-1]]
    return [piece for entry, leave in zip(route, route[1:]) for piece in trace(model, text, entry, leave)]


def _ids(model: Pieces, word: str) -> bytes:
    """Piece ids of a word and the space before it; characters without a piece become byte pieces."""
    text = SPACE + word.replace(" ", SPACE)
    out = array("I")
    for begin, _, piece in solve(model, text):
        if piece == EDGE:
            out.extend(model.byte_ids[b] for b in text[begin].encode("utf-8", "replace"))
        else:
            out.append(piece)
    return out.tobytes()


def encode(model: Pieces, text: str) -> bytes:
    """Piece ids of a text as little-endian unsigned 32-bit integers; an empty text has none.

    The character that stands for a space in pieces counts as a space, as in the library.
    """
    out, text = [], text.replace(SPACE, " ")
    for word in [] if not text else WORD_SPACE.split(text) if model.spaces_lead else [text]:
        ids = model.words.get(word)
        if ids is None:
            ids = model.older.get(word) or _ids(model, word)
            if len(word) <= LONG_WORD:
                model.words[word] = ids
                model.held += 200 + 2 * len(word) + len(ids)
                if model.held > REMEMBERED_BYTES:
                    model.words, model.older, model.held = {}, model.words, 0
        out.append(ids)
    return b"".join(out)


def decode(model: Pieces, ids: Iterable[int]) -> str:
    """The text of some piece ids, without the space put before it."""
    out = b"".join([bytes([model.id_bytes[i]]) if i in model.id_bytes else model.names[i].encode()
                    for i in ids])
    return out.decode("utf-8", "replace").replace(SPACE, " ")[1:]


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """doc_id and ids (little-endian unsigned 32-bit) of every document; null texts have none."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = (t.decode("utf-8", "replace") for t in batch.column("text").to_pylist())
            yield pa.record_batch([batch.column("doc_id"), pa.array(
                [encode(pieces_of(model_file), t) for t in texts], pa.binary())], ["doc_id", "ids"])

    return texts_of(docs).mapInArrow(run, "doc_id long, ids binary")


def decode_documents(encoded: DataFrame, model_file: str) -> DataFrame:
    """``encoded`` (doc_id, ids) with the text of its ids."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([*batch.columns, pa.array(
                [decode(pieces_of(model_file), array("I", ids)) for ids in batch.column("ids").to_pylist()],
                pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids binary, text string")
