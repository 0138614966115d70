"""SentencePiece encoding and decoding as a weighted finite-state transducer.

A model file is compiled once per Python worker into three parts that are
composed with each text: the normaliser (space escaping and the leading
space), the pieces, and the byte fallback for characters without a piece.
The encoding is the path of least total weight (tropical semiring).

* Unigram models: an arc weighs minus the score of its piece.
* BPE models: the arcs of neighbouring pieces weigh 0 when merging would
  leave exactly these two pieces, and infinity otherwise.  The merge order
  decides every such pair on its own, so the only path of finite weight is
  the BPE encoding.

No piece runs over the border before a space, so a text is cut there and each
distinct word is searched once per worker (a bounded cache).

Odd rows: a null text gives null, an empty text an empty list.  Ties between
paths go to the one found first.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SPACE = "▁"
CACHED_WORDS = 200_000
_INFINITY = float("inf")


class ModelParts(NamedTuple):
    """Settings of a model file that decide how it encodes."""

    is_bpe: bool
    charsmap: bytes
    add_dummy_prefix: bool
    remove_extra_spaces: bool


def _fields(message: bytes):
    """Field numbers and values of a protocol-buffer message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        key = varint()
        if key & 7 == 0:
            yield key >> 3, varint()
        else:
            size = {1: 8, 5: 4}.get(key & 7) or varint()
            yield key >> 3, message[at:at + size]
            at += size


def model_parts(proto: bytes) -> ModelParts:
    """Read model type and normaliser settings (fields 2 and 3 of a model file)."""
    parts = dict(f for f in _fields(proto) if f[0] in (2, 3))
    trainer, normalizer = dict(_fields(parts.get(2, b""))), dict(_fields(parts.get(3, b"")))
    return ModelParts(trainer.get(3, 1) == 2, normalizer.get(2, b""), bool(normalizer.get(3, 1)),
                      bool(normalizer.get(4, 1)))


class RecentWords(dict):
    """What words are encoded as, or ids decoded to; those not met again while the cache fills up once go."""

    def __init__(self, encode):
        super().__init__()
        self.encode, self.older = encode, {}

    def __missing__(self, word: str) -> bytes:
        known = self.older.get(word)
        if known is None:
            known = self.encode(word)
        if len(word) < 256:
            if len(self) >= CACHED_WORDS:
                self.older = dict(self)
                self.clear()
            self[word] = known
        return known


class PieceTransducer:
    """A compiled model; ``encode`` composes it with one text."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.parts = model_parts(model.serialized_model_proto())
        if self.parts.charsmap:
            raise ValueError("models with a character map are not supported; use one with the identity normaliser")
        self.ids, self.scores, self.byte_ids, self.bytes_of = {}, {}, {}, {}
        self.unknown = model.unk_id()
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.bytes_of[i] = bytes([int(piece[3:5], 16)])
            elif model.is_control(i) or model.is_unknown(i):
                self.bytes_of[i] = b" \xe2\x81\x87 " if model.is_unknown(i) else b""
            else:
                self.bytes_of[i] = piece.replace(SPACE, " ").encode()
                if not model.is_unused(i):
                    self.ids[piece] = i
                    self.scores[piece] = model.get_score(i)
        # Every beginning of a piece, and whether it is a piece itself.
        self.beginnings = {piece[:n]: piece[:n] in self.ids for piece in self.ids for n in range(1, len(piece) + 1)}
        # The next shorter piece that a piece begins with; a lone character always is one.
        self.shorter = {piece: next((piece[:n] for n in range(len(piece) - 1, 1, -1) if piece[:n] in self.ids), piece[0])
                        for piece in self.ids if len(piece) > 1}
        self.codes = {piece: i.to_bytes(4, "little") for piece, i in self.ids.items()}
        self.words = self.word_pattern()
        self.unknown_weight = 10 - min(self.scores.values(), default=0)
        self.spines: dict[str, tuple | None] = {}
        self.followers: dict[str, dict[str, bool]] = {}
        self.n_pairs = 0
        self.paths, self.decoded = RecentWords(self.encode_word), RecentWords(self.decoded_word)

    def word_pattern(self) -> re.Pattern:
        """What to search on its own: runs between borders that no piece crosses."""
        crossed = " ".join(self.ids)
        if re.search(f"[^{SPACE} ]{SPACE}", crossed):
            return re.compile(".+", re.DOTALL)
        # Letters stand alone if no piece joins one with a digit or a mark (superscripts count as marks).
        letter, other = r"[^\W\d_²³¹]", f"(?![{SPACE} ])[\\W\\d_²³¹]"
        if re.search(f"{letter}{other}|{other}{letter}", crossed):
            return re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+", re.DOTALL)
        return re.compile(f"{SPACE}*{letter}+|{SPACE}*(?:{other})+|(?:{SPACE}| )+", re.DOTALL)

    def normalize(self, text: str) -> str:
        """Escape spaces and add the leading one."""
        if self.parts.remove_extra_spaces:
            text = re.sub(" +", " ", text.strip(" "))
        return ((SPACE if self.parts.add_dummy_prefix else "") + text.replace(" ", SPACE)) if text else ""

    def merged(self, text: str) -> list[str]:
        """The pieces left after merging by best score, leftmost first."""
        parts = list(text)
        while len(parts) > 1:
            score, at = max((self.scores.get(a + b, -_INFINITY), -i)
                            for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
            if score == -_INFINITY:
                break
            parts[-at:2 - at] = [parts[-at] + parts[1 - at]]
        return parts

    def edges(self, piece: str) -> tuple[list[tuple[str, float]], list[tuple[str, float]]] | None:
        """What stands at the left and the right edge of a piece while it is merged.

        Each entry is a part and the score of the merge that takes it up.
        None if merging the characters never gives the whole piece.
        """
        if piece not in self.spines:
            parts, left, right = list(piece), [], []
            while len(parts) > 1:
                score, at = max((self.scores.get(a + b, -_INFINITY), -i)
                                for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
                if score == -_INFINITY:
                    break
                if at == 0:
                    left.append((parts[0], score))
                if 2 - at == len(parts):
                    right.append((parts[-1], score))
                parts[-at:2 - at] = [parts[-at] + parts[1 - at]]
            end = (piece, -_INFINITY)
            self.spines[piece] = ([*left, end], [*right, end]) if len(parts) == 1 else None
        return self.spines[piece]

    def follows(self, first: str, second: str) -> bool:
        """Whether merging leaves ``first`` and ``second`` side by side.

        Their border survives if at each step the parts beside it are taken
        up by merges inside the two pieces before they could merge together.
        """
        known = self.followers.get(first, {}).get(second)
        if known is None:
            known = False
            if (a := self.edges(first)) and (b := self.edges(second)):
                i = j = 0
                while True:
                    (x, inside_first), (y, inside_second) = a[1][i], b[0][j]
                    across = self.scores.get(x + y, -_INFINITY)
                    if across > inside_first and across >= inside_second:
                        break
                    if inside_first == inside_second == -_INFINITY:
                        known = True
                        break
                    if inside_first >= inside_second:
                        i += 1
                    else:
                        j += 1
            if self.n_pairs > 2 * CACHED_WORDS:
                self.followers, self.n_pairs = {}, 0
            self.followers.setdefault(first, {})[second] = known
            self.n_pairs += 1
        return known

    def arcs(self, word: str, start: int) -> list[str]:
        """Pieces that begin at ``start``, longest last; a lone character always is one."""
        found = [word[start]]
        for end in range(start + 2, len(word) + 1):
            piece = word[start:end]
            is_piece = self.beginnings.get(piece)
            if is_piece:
                found.append(piece)
            elif is_piece is None:
                break
        return found

    def finite_path(self, word: str) -> list[str]:
        """The path of a BPE model whose arcs all weigh 0, searched longest piece first.

        Weights are 0 or infinite, so the first complete path is the shortest;
        an arc that led nowhere is not tried again.
        """
        path, at, previous, dead = [], 0, "", set()
        beginnings, shorter, length = self.beginnings, self.shorter, len(word)
        piece = None
        while at < length:
            if piece is None:  # the longest piece from here on
                piece = word[at]
                for end in range(at + 2, length + 1):
                    longer = word[at:end]
                    is_piece = beginnings.get(longer)
                    if is_piece:
                        piece = longer
                    elif is_piece is None:
                        break
            if previous:
                known = self.followers.get(previous, {})
                while piece:
                    follows = known.get(piece)
                    if follows is None:
                        follows = self.follows(previous, piece)
                    if follows and not (dead and (at, piece) in dead):
                        break
                    piece = shorter.get(piece, "")
            if piece:
                path.append(piece)
                at += len(piece)
                previous, piece = piece, None
            else:
                if not path:  # equal scores leave no such path; merge directly
                    return self.merged(word)
                last = path.pop()
                at -= len(last)
                dead.add((at, last))
                previous, piece = path[-1] if path else "", shorter.get(last, "")
        return path

    def shortest_path(self, word: str) -> list[str]:
        """Pieces on the path of least weight."""
        if self.parts.is_bpe:
            return self.finite_path(word)
        best: list[tuple[float, str]] = [(0.0, "")] + [(_INFINITY, "")] * len(word)
        for start in range(len(word)):
            for piece in self.arcs(word, start):
                weight = best[start][0] - self.scores.get(piece, -self.unknown_weight)
                if weight < best[start + len(piece)][0]:
                    best[start + len(piece)] = weight, piece
        path, at = [], len(word)
        while at:
            path.append(best[at][1])
            at -= len(best[at][1])
        return path[::-1]

    def encode_word(self, word: str) -> bytes:
        """The ids of one word as little-endian 32-bit numbers."""
        return b"".join([self.codes.get(piece) or self.fallback(piece) for piece in self.shortest_path(word)])

    def fallback(self, character: str) -> bytes:
        """The ids of a character without a piece: its bytes, or the unknown piece."""
        ids = [self.byte_ids[b] for b in character.encode()] if self.byte_ids else [self.unknown]
        return np.array(ids, "<i4").tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian 32-bit numbers."""
        return b"".join(map(self.paths.__getitem__, self.words.findall(self.normalize(text))))

    def decoded_word(self, ids: bytes) -> bytes:
        """The bytes that the ids of one word stand for."""
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<i4").tolist()))

    def encode_checked(self, text: str) -> tuple[bytes, bool]:
        """The ids of a text, and whether decoding them gives it back; each different word is decoded once."""
        paths = list(map(self.paths.__getitem__, self.words.findall(self.normalize(text))))
        decoded = b"".join(map(self.decoded.__getitem__, paths))
        return b"".join(paths), decoded[bool(self.parts.add_dummy_prefix and decoded[:1] == b" "):] == text.encode()

    def decode(self, ids) -> str:
        """The text of a list of ids, without the leading space that encoding adds."""
        text = b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if self.parts.add_dummy_prefix and text[:1] == " " else text


_COMPILED: dict[str, PieceTransducer] = {}


def _compiled(name: str) -> PieceTransducer:
    """This worker's transducer for a model file shipped with the job."""
    if name not in _COMPILED:
        _COMPILED[name] = PieceTransducer(SparkFiles.get(name))
    return _COMPILED[name]


def ship_model(spark: SparkSession, model_file: str) -> str:
    """Send a model file to every executor and return the name to encode with."""
    spark.sparkContext.addFile(model_file)
    return re.split(r"[/\\]", model_file)[-1]


def _id_lists(paths: list[bytes | None]) -> pa.Array:
    sizes = np.array([0 if p is None else len(p) // 4 for p in paths], np.int64)
    offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
    values = pa.array(np.frombuffer(b"".join(p or b"" for p in paths), "<i4"))
    return pa.ListArray.from_arrays(offsets, values, mask=pa.array([p is None for p in paths], pa.bool_()))


def encode_pieces(text: Column | str, model: str) -> Column:
    """Piece ids (``array<int>``) of each text, under a model shipped by ``ship_model``."""

    @F.arrow_udf("array<int>")
    def encoded(texts: pa.Array) -> pa.Array:
        transducer = _compiled(model)
        return _id_lists([None if t is None else transducer.encode(t) for t in texts.to_pylist()])

    return encoded(text)


def encode_and_check(text: Column | str, model: str) -> Column:
    """A struct of ``piece_ids`` and ``round_trip``: whether decoding the ids gives the text back."""

    @F.arrow_udf("piece_ids array<int>, round_trip boolean")
    def encoded(texts: pa.Array) -> pa.Array:
        transducer = _compiled(model)
        found = [(None, True) if t is None else transducer.encode_checked(t) for t in texts.to_pylist()]
        return pa.StructArray.from_arrays([_id_lists([ids for ids, _ in found]), pa.array([same for _, same in found], pa.bool_())],
                                          ["piece_ids", "round_trip"])

    return encoded(text)


def decode_pieces(ids: Column | str, model: str) -> Column:
    """Texts of lists of piece ids, the inverse of ``encode_pieces``."""

    @F.arrow_udf("string")
    def decoded(lists: pa.Array) -> pa.Array:
        transducer = _compiled(model)
        ids, ends = lists.values.to_numpy(), lists.offsets.to_pylist()
        return pa.array([transducer.decode(ids[start:end].tolist()) if valid else None for start, end, valid
                         in zip(ends, ends[1:], lists.is_valid().to_pylist(), strict=False)], pa.string())

    return decoded(ids)
