"""SentencePiece encoding by a single Viterbi pass over an Aho-Corasick automaton, and decoding.

The automaton reads a text's bytes once. At each position its output links list every piece
that ends there, and each relaxes the best score of a segmentation up to that position. The
result is the segmentation with the highest sum of piece scores. For a model trained by
merging pairs these scores are the ranks of the merges; its own encoder applies the merges one
by one instead and may cut some words differently, while both decode to the same text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from menulytics.llm.texts import blocks, utf8

_SPACE = "▁"  # stands for a space in pieces
_MARK = _SPACE.encode()
_LONG = 64
_NONE = -1


class PieceCodec:
    """Encodes and decodes with the pieces of a SentencePiece model.

    A space is added before each text and taken away again on decoding. Characters that no
    piece covers, and the character that stands for a space, are spelled in byte pieces.
    """

    def __init__(self, pieces: Sequence[str], scores: Sequence[float], byte_ids: Sequence[int], special: Sequence[int]):
        """byte_ids: the ids of the pieces of bytes 0 to 255; special: ids that stand for no text."""
        self.pieces, self.scores, self.byte_ids = list(pieces), list(scores), list(byte_ids)
        self.special = set(special) | set(byte_ids)

    @classmethod
    def load(cls, model_file: str) -> PieceCodec:
        model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        pieces = [model.id_to_piece(i) for i in ids]
        return cls(
            pieces,
            [model.get_score(i) for i in ids],
            [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)],
            [i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_unused(i)],
        )

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k in ("pieces", "scores", "byte_ids", "special")}

    @cached_property
    def _cuts(self) -> tuple[bool, bool]:
        """Whether texts can be cut before spaces and around line ends without cutting a piece."""
        text = [p for i, p in enumerate(self.pieces) if i not in self.special]
        return not any(_SPACE in p.lstrip(_SPACE) for p in text), not any("\n" in p for p in text)

    @cached_property
    def _automaton(self) -> tuple[np.ndarray, ...]:
        """step: the next node for each node and byte class; classes: the class of each byte;
        piece, size, score of the piece that ends at a node; more: the next node down the output
        links that ends a piece, 0 if there is none."""
        children: list[dict[int, int]] = [{}]
        piece, size = [_NONE], [0]
        for i, text in enumerate(self.pieces):
            if i in self.special:
                continue
            node, spelled = 0, text.encode()
            for byte in spelled:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                    piece.append(_NONE)
                    size.append(0)
                node = children[node][byte]
            if piece[node] == _NONE or self.scores[i] > self.scores[piece[node]]:
                piece[node], size[node] = i, len(spelled)
        classes = np.zeros(256, np.int64)
        used = sorted({b for c in children for b in c})
        classes[used] = np.arange(1, len(used) + 1)
        step = np.zeros((len(children), len(used) + 1), np.min_scalar_type(len(children)))
        fail, more = [0] * len(children), np.zeros(len(children), np.int32)
        queue = [0]
        for node in queue:  # grows while it is read: shorter prefixes come first
            if node:
                step[node] = step[fail[node]]
                more[node] = fail[node] if piece[fail[node]] != _NONE else more[fail[node]]
            for byte, child in children[node].items():
                fail[child] = int(step[node, classes[byte]]) if node else 0
                queue.append(child)
            for byte, child in children[node].items():
                step[node, classes[byte]] = child
        score = np.array([self.scores[p] if p != _NONE else 0.0 for p in piece])
        return step, classes, np.array(piece, np.int32), np.array(size, np.int32), score, more

    @cached_property
    def _unknown(self) -> float:
        """The score of a character that no piece covers."""
        return min(self.scores) - 10

    @cached_property
    def _ends(self) -> list[list]:
        return [x.tolist() for x in self._automaton[2:]]

    def _encode_long(self, spelled: bytes) -> tuple[int, ...]:
        """The best segmentation of one string."""
        step, classes = self._automaton[:2]
        piece, size, score, more = self._ends
        unknown = self._unknown
        best, back = [0.0] + [-np.inf] * len(spelled), [(_NONE, 0)] * (len(spelled) + 1)
        node, start = 0, 0
        for end, byte in enumerate(spelled, 1):
            node = int(step[node, classes[byte]])
            out = node if piece[node] != _NONE else more[node]
            while out:
                value = best[end - size[out]] + score[out]
                if value > best[end]:
                    best[end], back[end] = value, (piece[out], size[out])
                out = more[out]
            if end == len(spelled) or spelled[end] & 0xC0 != 0x80:  # a character ends here
                if best[end] == -np.inf:
                    best[end] = best[start] + unknown
                    back[start + 1 : end + 1] = [(self.byte_ids[b], 1) for b in spelled[start:end]]
                start = end
        ids: list[int] = []
        while end:
            ids.append(back[end][0])
            end -= back[end][1]
        return tuple(reversed(ids))

    def _encode_short(self, spelled: Sequence[bytes]) -> list[list[int]]:
        """The best segmentations of many strings."""
        lengths = np.array([len(s) for s in spelled])
        data = np.frombuffer(b"".join(spelled), np.uint8)
        ids, first, counts = self._segment_all(data, np.cumsum(lengths) - lengths, lengths)
        return [ids[start : start + n].tolist() for start, n in zip(first, counts)]

    def _segment_all(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, at_once: int = 4096
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of the pieces of many strings in ``data``, and where those of each string start
        and how many they are. Strings of similar length are taken together, so that what is kept
        for each of their bytes stays small."""
        order = np.argsort(-lengths, kind="stable")
        n_long = int((lengths > _LONG).sum())
        ids, counts = [np.zeros(0, np.int32)], np.zeros(len(lengths), np.int64)
        for k in order[:n_long]:
            ids.append(np.array(self._encode_long(data[starts[k] : starts[k] + lengths[k]].tobytes()), np.int32))
            counts[k] = len(ids[-1])
        closed = np.append(data, np.uint8(0))
        for place in range(n_long, len(order), at_once):
            chosen = order[place : place + at_once]
            found, counts[chosen] = self._segment(closed, starts[chosen], lengths[chosen])
            ids.append(found)
        first = np.empty_like(counts)
        first[order] = np.cumsum(counts[order]) - counts[order]
        return np.concatenate(ids), first, counts

    def _segment(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all strings' pieces, and how many each string has. Longer strings come first,
        and all advance by one byte at a time."""
        step, classes, piece, size, score, more = self._automaton
        unknown, byte_ids = self._unknown, np.array(self.byte_ids)
        n, longest = len(lengths), int(lengths[0])
        rows = data[np.minimum(starts + np.arange(longest + 1)[:, None], len(data) - 1)]
        # One row for each number of bytes read, one column for each string.
        best = np.full((longest + 1) * n, -np.inf)
        best[:n] = 0
        back, width = np.full((longest + 1) * n, _NONE, np.int32), np.zeros((longest + 1) * n, np.int32)
        node, start = np.zeros(n, np.int64), np.zeros(n, np.int64)
        for end in range(1, longest + 1):
            m = int(np.searchsorted(-lengths, -end, side="right"))  # strings that are long enough
            here, byte = end * n, rows[end - 1, :m]
            node = step[node[:m], classes[byte]]
            out = np.where(piece[node] != _NONE, node, more[node])
            at = np.flatnonzero(out)
            out = out[at]
            while len(at):
                value = best[(end - size[out]) * n + at] + score[out]
                better = np.flatnonzero(value > best[here + at])
                won, chosen = here + at[better], out[better]
                best[won], back[won], width[won] = value[better], piece[chosen], size[chosen]
                out = more[out]
                left = np.flatnonzero(out)
                at, out = at[left], out[left]
            closed = (rows[end, :m] & 0xC0) != 0x80
            bare = np.flatnonzero(closed & np.isneginf(best[here : here + m]))
            best[here + bare] = best[start[bare] * n + bare] + unknown
            for place in range(end, max(end - 4, 0), -1):  # a character has four bytes at most
                bare = bare[start[bare] < place]
                back[place * n + bare], width[place * n + bare] = byte_ids[rows[place - 1, bare]], 1
            start[:m][closed] = end
        ends, at, steps = lengths.copy(), np.arange(n), []
        while len(at):
            place = ends[at] * n + at
            steps.append(np.full(n, _NONE, np.int32))
            steps[-1][at] = back[place]
            ends[at] -= width[place]
            at = at[ends[at] > 0]
        ids = np.array(steps[::-1]).T
        known = ids != _NONE
        return ids[known], known.sum(axis=1)

    def _chunks(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Where texts fall apart into parts that no piece crosses, as places in their bytes: before
        a word's spaces, if the model has no piece with a space after another character, around
        line ends, if none has those, and around the character that stands for a space."""
        spaces, lines = self._cuts
        cut = np.zeros(len(data) + 4, bool)
        cut[offsets[:-1]] = True
        if spaces:
            blank = data == ord(" ")
            cut[1 : len(data)] |= blank[1:] & ~blank[:-1]
        if lines:
            ends = np.flatnonzero(data == ord("\n"))
            cut[ends] = cut[ends + 1] = True
        marks = np.flatnonzero(data == _MARK[0])
        marks = marks[marks < len(data) - 2]
        marks = marks[(data[marks + 1] == _MARK[1]) & (data[marks + 2] == _MARK[2])]
        cut[marks] = cut[marks + 3] = True
        return np.flatnonzero(cut[: len(data)])

    def encode_all(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the pieces of all texts, and where those of each text start; one more value
        closes the last text. A null counts as an empty text."""
        data, offsets = utf8(pc.binary_join_element_wise("", pc.fill_null(texts, ""), " "))
        starts = self._chunks(data, offsets)
        if not len(starts):
            return np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)
        places = pa.py_buffer(np.append(starts, len(data)))
        chunks = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, places, pa.py_buffer(data)])
        chunks = chunks.dictionary_encode()
        spelled = pc.replace_substring(chunks.dictionary, " ", _SPACE)
        _, places, letters = spelled.buffers()
        places = np.frombuffer(places, np.int64)[: len(spelled) + 1]
        ids, first, counts = self._segment_all(np.frombuffer(letters, np.uint8), places[:-1], np.diff(places))
        mark = pc.index(chunks.dictionary, pa.scalar(_MARK, pa.large_binary())).as_py()
        if mark >= 0:  # the character itself, not a space
            first[mark], counts[mark] = len(ids), len(_MARK)
            ids = np.append(ids, np.array([self.byte_ids[b] for b in _MARK], np.int32))
        each = chunks.indices.to_numpy()
        ends = np.concatenate([[0], np.cumsum(counts[each])])
        return ids[_ranges(first[each], counts[each])], ends[np.searchsorted(starts, offsets)]

    def encode(self, texts: Sequence[str]) -> list[list[int]]:
        """The ids of each text's pieces."""
        ids, offsets = self.encode_all(pa.array(texts, pa.string()))
        return [ids[start:end].tolist() for start, end in pairwise(offsets)]

    @cached_property
    def _spelled(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The bytes that all pieces stand for, and where those of each piece start and how many they are."""
        out = [b"" if i in self.special else p.replace(_SPACE, " ").encode() for i, p in enumerate(self.pieces)]
        for byte, i in enumerate(self.byte_ids):
            out[i] = bytes([byte])
        sizes = np.array([len(s) for s in out])
        return np.frombuffer(b"".join(out), np.uint8), np.cumsum(sizes) - sizes, sizes

    def decode_all(self, ids: np.ndarray, offsets: np.ndarray) -> list[bytes]:
        """The bytes of each text whose pieces lie between two offsets, without the added space."""
        data, starts, sizes = self._spelled
        ends = np.concatenate([[0], np.cumsum(sizes[ids])])[offsets]
        spelled = data[_ranges(starts[ids], sizes[ids])].tobytes()
        return [spelled[start + 1 : end] for start, end in pairwise(ends.tolist())]

    def decode(self, ids: Iterable[int]) -> str:
        ids = np.array(list(ids), np.int64)
        return self.decode_all(ids, np.array([0, len(ids)]))[0].decode(errors="replace")


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The whole numbers of many ranges, one range after the other."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


def encode_pieces(
    docs: DataFrame, codec: PieceCodec, keep: list[str], text: str = "text", block_bytes: int = 1 << 20
) -> DataFrame:
    """Return row (a struct of the columns ``keep``), pieces (the ids) and round_trip for every row.

    ``round_trip`` says whether the pieces decode to exactly the text. A null text has null
    pieces and a null round_trip, an empty one has the piece of the added space. Repeated rows
    each get their result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(codec)  # as large as the vocabulary

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = shared.value
        for block in blocks(batches, "text", block_bytes):
            texts = block.column("text")
            ids, offsets = codec.encode_all(texts)
            decoded = codec.decode_all(ids, offsets)
            same = [None if t is None else d == t for t, d in zip(texts.cast(pa.binary()).to_pylist(), decoded)]
            pieces = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids), mask=texts.is_null())
            yield pa.RecordBatch.from_arrays(
                [block.column("row"), pieces, pa.array(same, pa.bool_())], ["row", "pieces", "round_trip"]
            )

    rows = docs.select(F.struct(*[docs[c] for c in keep]).alias("row"), F.col(text).alias("text"))
    schema = rows.select("row").schema.add("pieces", rows.select(F.array(F.lit(1))).schema[0].dataType)
    return rows.mapInArrow(encode, schema.add("round_trip", "boolean"))
