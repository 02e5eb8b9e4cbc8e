"""Subword pieces by the best-scoring segmentation, and back to text.

A text is the sequence of pieces whose log scores add up highest (Viterbi over
a unigram model).  Pieces are looked up in a double-array trie of their UTF-8
bytes.  A character that no piece covers becomes its bytes.  In the vocabulary a
space is written as a marker; here the trie holds real spaces instead, so text
needs no rewriting, and a marker character that a text itself contains goes
through bytes and comes back as it was.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.arrowtext import cut_places, ragged_take, run_memory, runs, text_bytes, text_slices

MARKER = "▁"
SPACE = 32
UNKNOWN_PENALTY = 10.0
# Length of a UTF-8 character by its first byte.
CHAR_BYTES = np.ones(256, np.int64)
CHAR_BYTES[0xC0:0xE0], CHAR_BYTES[0xE0:0xF0], CHAR_BYTES[0xF0:] = 2, 3, 4


def double_array(keys: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``base``, ``check`` and ``value`` of a trie of ``keys``; a key's value is its place in the list.

    Node t has a child for byte c if check[base[t] + c] == t.
    """
    children: list[dict[int, int]] = [{}]
    ends = {}
    for i, key in enumerate(keys):
        node = 0
        for c in key:
            if c not in children[node]:
                children[node][c] = len(children)
                children.append({})
            node = children[node][c]
        ends.setdefault(node, i)
    room = 4 * len(children) + 1024
    used = bytearray(room)
    used[0] = 1
    place, base = {0: 0}, np.zeros(room, np.int32)
    check, value = np.full(room, -1, np.int32), np.full(room, -1, np.int32)
    at, front = {}, 0
    for node in sorted(range(len(children)), key=lambda n: -len(children[n])):
        codes = sorted(children[node])
        if not codes:
            break
        # Nodes with many children come first; single ones fill the gaps that are left.
        spot = used.find(0, max(codes[0], front if len(codes) > 1 else 0))
        tries = 0
        while any(used[spot - codes[0] + c] for c in codes):
            spot, tries = used.find(0, spot + 1), tries + 1
        front = max(front, spot - 256) if tries > 50 else front
        at[node] = spot - codes[0]
        for c in codes:
            used[at[node] + c] = 1
            place[children[node][c]] = at[node] + c
    for node, start in at.items():
        base[place[node]] = start
        for c in children[node]:
            check[start + c] = place[node]
    for node, i in ends.items():
        value[place[node]] = i
    size = max(place.values()) + 257
    return base[:size], check[:size], value[:size]


@dataclass
class PieceModel:
    """A vocabulary with log scores; ids 0 to 255 of ``byte_ids`` stand for single bytes."""

    ids: np.ndarray
    scores: np.ndarray
    pieces: list[bytes]
    byte_ids: np.ndarray
    vocabulary: int

    def __post_init__(self) -> None:
        if any(b" " in p.lstrip(b" ") for p in self.pieces):
            raise ValueError("a piece has a space behind other characters")
        self.base, self.check, self.value = double_array(self.pieces)
        self.unknown = float(self.scores.min()) - UNKNOWN_PENALTY
        spelled = [b""] * self.vocabulary
        for i, p in zip(self.ids.tolist(), self.pieces, strict=True):
            spelled[i] = p
        for b, i in enumerate(self.byte_ids.tolist()):
            spelled[i] = bytes([b])
        self.letters = np.frombuffer(b"".join(spelled), np.uint8)
        self.letter_at = np.concatenate(([0], np.cumsum([len(p) for p in spelled])))
        self.name = hashlib.sha256(self.letters.tobytes() + self.letter_at.tobytes() + self.scores.tobytes()).hexdigest()

    @classmethod
    def from_file(cls, path: str) -> PieceModel:
        """Read a ``sentencepiece`` model with byte pieces.

        A model made by merging has ranks for scores.  They become log scores by
        Zipf's law: the piece of rank r is taken to be 1 / (r + 1) as frequent as
        the first.
        """
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        every = range(model.get_piece_size())
        ids = np.array([i for i in every if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))])
        scores = np.array([model.get_score(i) for i in ids.tolist()])
        if len(ids) and (scores == np.round(scores)).all():
            odds = 1 / (1 - scores)
            scores = np.log(odds / odds.sum())
        pieces = [model.id_to_piece(i).replace(MARKER, " ").encode() for i in ids.tolist()]
        return cls(ids, scores, pieces, np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]), len(every))

    def _segment(self, data: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of each run ``data[cuts[i]:cuts[i + 1]]`` and how many there are; all runs advance together."""
        length = np.diff(cuts)
        node = cuts[:-1] + np.arange(len(length))
        best = np.full(len(data) + len(length), -np.inf)
        back = np.zeros(len(best), np.int64)
        piece = np.full(len(best), -1, np.int64)
        best[node] = 0
        longest_first = np.argsort(-length, kind="stable")
        longer = np.searchsorted(-length[longest_first], -np.arange(int(length.max(initial=0)) + 1), side="left")
        for step in range(len(longer) - 1):
            run = longest_first[:longer[step]]
            run = run[best[node[run] + step] > -np.inf]
            start, left, here = cuts[run] + step, length[run] - step, node[run] + step
            char = np.minimum(CHAR_BYTES[data[start]], left)
            covered = np.zeros(len(run), bool)
            alive, state, depth = np.arange(len(run)), np.zeros(len(run), np.int64), 0
            while len(alive):
                to = self.base[state] + data[start[alive] + depth]
                found = self.check[to] == state
                alive, state, depth = alive[found], to[found].astype(np.int64), depth + 1
                key = self.value[state]
                whole = key >= 0
                self._offer(best, back, piece, here[alive[whole]], depth, self.scores[key[whole]], key[whole])
                covered[alive[whole & (char[alive] == depth)]] = True
                going = left[alive] > depth
                alive, state = alive[going], state[going]
            bare = ~covered
            self._offer(best, back, piece, here[bare], char[bare], self.unknown, -1)
        return self._trace(data, cuts, length, node, back, piece)

    @staticmethod
    def _offer(best, back, piece, source, size, score, key) -> None:
        """Reach ``source + size`` by a piece if that is better than before."""
        total, to = best[source] + score, source + size
        better = total > best[to]
        to = to[better]
        best[to] = total[better]
        back[to] = size[better] if isinstance(size, np.ndarray) else size
        piece[to] = key[better] if isinstance(key, np.ndarray) else key

    def _trace(self, data, cuts, length, node, back, piece) -> tuple[np.ndarray, np.ndarray]:
        """Walk all runs back from their ends and write the pieces in order; a bare character gives its bytes."""
        run, at = np.arange(len(length)), length.copy()
        runs_seen, ends, keys, sizes = [], [], [], []
        while len(run := run[at[run] > 0]):
            here = node[run] + at[run]
            runs_seen.append(run)
            ends.append(at[run])
            keys.append(piece[here])
            sizes.append(back[here])
            at[run] -= back[here]
        if not runs_seen:
            return np.zeros(0, np.int32), np.zeros(len(length), np.int64)
        run, end, key, size = (np.concatenate(x) for x in (runs_seen, ends, keys, sizes))
        bare = key < 0
        each = np.where(bare, size, 1)
        order = np.argsort(cuts[run] + end, kind="stable")
        run, end, key, size, bare, each = (x[order] for x in (run, end, key, size, bare, each))
        place = np.cumsum(each) - each
        out = np.empty(int(each.sum()), np.int32)
        out[place[~bare]] = self.ids[key[~bare]]
        for k in range(4):
            more = bare & (size > k)
            out[place[more] + k] = self.byte_ids[data[cuts[run[more]] + end[more] - size[more] + k]]
        return out, np.bincount(run, each, len(length)).astype(np.int64)

    def _learn(self, new: list[bytes]) -> list[bytes]:
        ids, count = self._segment(*text_bytes(pa.array(new, pa.large_binary())))
        at = np.concatenate(([0], np.cumsum(count))) * 4
        whole = ids.tobytes()
        return [whole[a:b] for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True)]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All texts' piece ids in one array, and each text's number of ids.

        A space is put before each text that is not empty.  No piece goes on
        after a space that follows other characters, so texts are cut there and
        every distinct run is segmented once.
        """
        texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
        lead = pc.if_else(pc.greater(pc.binary_length(texts), 0), pa.scalar(b" ", pa.large_binary()), pa.scalar(b"", pa.large_binary()))
        data, offsets = text_bytes(pc.binary_join_element_wise(lead, texts, pa.scalar(b"", pa.large_binary())))
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(texts), np.int64)
        space = data == SPACE
        cuts = cut_places(space[1:] & ~space[:-1], offsets)
        coded = runs(data, cuts).dictionary_encode()
        each = run_memory(self.name).recall(coded.dictionary, self._learn)
        at = np.concatenate(([0], np.cumsum(np.fromiter(map(len, each), np.int64, len(each))))) // 4
        ids, length = ragged_take(np.frombuffer(b"".join(each), np.int32), at, coded.indices.to_numpy())
        total = np.concatenate(([0], np.cumsum(length)))
        return ids, np.diff(total[np.searchsorted(cuts, offsets)])

    def decode(self, ids: np.ndarray, count: np.ndarray) -> pa.Array:
        """The texts of consecutive runs of ``count`` ids each, as bytes."""
        data, length = ragged_take(self.letters, self.letter_at, ids)
        at = np.concatenate(([0], np.cumsum(length)))[np.concatenate(([0], np.cumsum(count)))]
        kept = np.ones(len(data), bool)
        kept[at[:-1][np.diff(at) > 0]] = False
        return runs(data[kept], at - np.concatenate(([0], np.cumsum(np.diff(at) > 0))))


def encode_pieces(docs: DataFrame, model: PieceModel) -> DataFrame:
    """(doc_id, pieces, restored) of every row of ``docs``; a null or empty text has no pieces.

    ``restored`` says whether the pieces, decoded again, are the text byte by byte.
    """
    def encode(batches):
        for batch in text_slices(batches, limit=1 << 20):
            text = pc.fill_null(batch.column("text").cast(pa.large_binary()), b"")
            ids, count = model.encode(text)
            at = np.concatenate(([0], np.cumsum(count))).astype(np.int32)
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "pieces": pa.ListArray.from_arrays(at, pa.array(ids, pa.int32())),
                                              "restored": pc.equal(text, model.decode(ids, count))})

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, pieces array<int>, restored boolean")


def decode_pieces(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """(doc_id, text) of every row of ``encoded`` (doc_id, pieces); null pieces spell an empty text."""
    def decode(batches):
        for batch in batches:
            lists = batch.column("pieces")
            count = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False).astype(np.int64)
            part = max(1, int(batch.num_rows * (1 << 20) / max(1, count.sum())))
            for start in range(0, batch.num_rows, part):
                ids = pc.list_flatten(lists.slice(start, part)).to_numpy(zero_copy_only=False)
                text = model.decode(ids, count[start:start + part]).cast(pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id").slice(start, part), "text": text})

    return encoded.select("doc_id", "pieces").mapInArrow(decode, "doc_id long, text string")


def piece_round_trip(docs: DataFrame, model: PieceModel) -> DataFrame:
    """(doc_id, pieces, n_pieces, restored): the pieces, and whether they give the text back byte by byte."""
    return encode_pieces(docs, model).select("doc_id", "pieces", F.size("pieces").alias("n_pieces"), "restored")
