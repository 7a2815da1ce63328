"""Byte-pair pieces of a SentencePiece model: encoding, decoding and counting."""

from __future__ import annotations

import codecs
import re
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2

from slotbreak.llm.common import map_batches, text_of, text_slices

SPACE = "▁"
#: A pre-token: spaces and what follows up to the next space. No piece has a space after another character.
PRE_TOKEN = re.compile(" +[^ ]*")
NO_RANK = np.iinfo(np.int64).max
#: Pre-tokens kept with their ids in each Python worker; beyond that they are encoded again.
KEPT_WORDS = 250_000
NORMAL, UNKNOWN, CONTROL, BYTE, BPE = 1, 2, 3, 6, 2

codecs.register_error("each_byte", lambda e: ("�", e.start + 1))


class BpeModel:
    """Tables of a byte-pair model with byte fallback, from the bytes of its ``.model`` file."""

    def __init__(self, data: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(data)
        normal, pieces = proto.normalizer_spec, proto.pieces
        if (proto.trainer_spec.model_type != BPE or not proto.trainer_spec.byte_fallback or normal.precompiled_charsmap
                or normal.remove_extra_whitespaces or not normal.add_dummy_prefix
                or any(p.type not in (NORMAL, UNKNOWN, CONTROL, BYTE) or SPACE in p.piece.lstrip(SPACE) or "\n" in p.piece for p in pieces)):
            raise ValueError("only byte-pair models with byte fallback, unchanged text, spaces in front and lone line ends are supported")
        ids = {p.piece: i for i, p in enumerate(pieces) if p.type == NORMAL}
        self.byte_ids = np.zeros(256, np.int32)
        self.surface = []
        self.unknown = proto.trainer_spec.unk_id
        for i, p in enumerate(pieces):
            if p.type == BYTE:
                self.byte_ids[int(p.piece[3:5], 16)] = i
            self.surface.append(bytes([int(p.piece[3:5], 16)]) if p.type == BYTE else b"" if p.type == CONTROL
                                else proto.trainer_spec.unk_surface.encode() if p.type == UNKNOWN
                                else p.piece.replace(SPACE, " ").encode())
        self.n_pieces = len(pieces)
        chars = sorted({c for p in ids for c in p})
        symbols = ids | {c: self.n_pieces + i for i, c in enumerate(chars) if c not in ids}
        self.chars = np.array([ord(c) for c in chars], np.uint32)
        self.char_symbols = np.array([symbols[c] for c in chars], np.int64)
        self.char_of = {symbols[c]: c for c in chars}
        self.width = len(symbols) + self.n_pieces
        ranks = {s: r for r, s in enumerate(sorted({p.score for p in pieces if p.type == NORMAL}, reverse=True))}
        pairs = sorted((symbols[p[:k]] * self.width + symbols[p[k:]], ranks[pieces[i].score], i)
                       for p, i in ids.items() for k in range(1, len(p)) if p[:k] in symbols and p[k:] in symbols)
        self.pair_keys, self.pair_ranks, self.pair_ids = np.array(pairs, np.int64).reshape(-1, 3).T.copy()
        made = np.unique(np.stack([self.pair_ranks, self.pair_ids]), axis=1)[0]
        #: Ranks that several pieces share (runs of spaces): a merge can make a pair of the same rank.
        self.shared_ranks = np.zeros(len(ranks) + 1, bool)
        self.shared_ranks[made[1:][made[1:] == made[:-1]]] = True
        self.longest_space = max((len(p) for p in ids if set(p) == {SPACE}), default=0)
        self.space_id = ids.get(SPACE * self.longest_space)
        self.known: dict[str, bytes] = {}

    def _looked_up(self, symbols: np.ndarray, word: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged symbol of the pairs that start at ``places``; no rank where there is no such piece."""
        left, right = symbols[places], symbols[places + 1]
        keys = left * self.width + right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        paired = (self.pair_keys[at] == keys) & (word[places] == word[places + 1]) & (left >= 0) & (right >= 0)
        return np.where(paired, self.pair_ranks[at], NO_RANK), self.pair_ids[at]

    def _merged(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge until no pair is left; symbols of each word, in order, with the word's number.

        In each round every word merges its pairs of least rank. Only pairs beside a merge are looked up
        again, and words without pairs leave the arrays.
        """
        done, rank, made = [], np.full(len(symbols), NO_RANK), np.zeros(len(symbols), np.int64)
        rank[:-1], made[:-1] = self._looked_up(symbols, word, np.arange(len(symbols) - 1)) if len(symbols) else ([], [])
        while len(symbols):
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            lengths = np.diff(np.append(starts, len(word)))
            least = np.minimum.reduceat(rank, starts)
            if (least == NO_RANK).any():
                ended = np.repeat(least == NO_RANK, lengths)
                done.append((symbols[ended], word[ended]))
                symbols, word, rank, made = symbols[~ended], word[~ended], rank[~ended], made[~ended]
                lengths, least = lengths[least != NO_RANK], least[least != NO_RANK]
                if not len(symbols):
                    break
            chosen = np.flatnonzero(rank == np.repeat(least, lengths))
            # Of overlapping pairs of one rank every other one merges, from the left.
            if len(chosen) > 1 and (chosen[1:] == chosen[:-1] + 1).any():
                run = np.append(True, chosen[1:] != chosen[:-1] + 1)
                first = np.maximum.accumulate(np.where(run, chosen, 0))
                chosen = chosen[(chosen - first) % 2 == 0]
            if (tied := self.shared_ranks[rank[chosen]]).any():  # one at a time, as the merged piece may pair at the same rank
                chosen = chosen[~tied | np.append(True, word[chosen[1:]] != word[chosen[:-1]])]
            symbols[chosen] = made[chosen]
            kept = np.ones(len(symbols), bool)
            kept[chosen + 1] = False
            moved = np.cumsum(kept) - 1
            symbols, word, rank, made = symbols[kept], word[kept], rank[kept], made[kept]
            chosen = moved[chosen]
            rank[-1] = NO_RANK
            beside = np.concatenate([chosen[chosen < len(symbols) - 1], chosen[chosen > 0] - 1])
            rank[chosen] = NO_RANK
            rank[beside], made[beside] = self._looked_up(symbols, word, beside)
        if not done:
            return symbols, word
        symbols, word = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(word, kind="stable")
        return symbols[order], word[order]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each pre-token, given as by ``pre_tokens``, as little-endian 32-bit numbers."""
        tails, heads = [w if w.startswith("\n") else SPACE + w for w in words], {}
        for i, w in enumerate(words):
            if w.startswith(" "):
                # A long run of spaces falls into longest pieces from the left; only its end can join the word.
                blocks = max(0, len(w) - len(w.lstrip(" ")) - 2 * self.longest_space) // max(1, self.longest_space)
                heads[i] = np.full(blocks, self.space_id, "<i4").tobytes() if blocks else b""
                tails[i] = SPACE + w[blocks * self.longest_space:].replace(" ", SPACE)
        points = np.frombuffer("".join(tails).encode("utf-32-le"), np.uint32)
        word = np.repeat(np.arange(len(tails)), [len(t) for t in tails])
        at = np.minimum(np.searchsorted(self.chars, points), len(self.chars) - 1)
        symbols, word = self._merged(np.where(self.chars[at] == points, self.char_symbols[at], -1 - points.astype(np.int64)), word)
        plain = (symbols >= 0) & (symbols < self.n_pieces)
        if not plain.all():  # characters without a piece of their own become their bytes
            spelled = [self.byte_ids[list((chr(-1 - s) if s < 0 else self.char_of[s]).encode())] for s in symbols[~plain].tolist()]
            counts = np.ones(len(symbols), np.int64)
            counts[~plain] = [len(x) for x in spelled]
            word, out = np.repeat(word, counts), np.repeat(symbols, counts)
            out[np.repeat(~plain, counts)] = np.concatenate(spelled)
            symbols = out
        data, ends = symbols.astype("<i4").tobytes(), np.cumsum(np.bincount(word, minlength=len(words))) * 4
        out = [data[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist())]
        for i, head in heads.items():
            out[i] = head + out[i]
        return out

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit numbers; distinct pre-tokens are merged once."""
        split = [pre_tokens(t) for t in texts]
        if len(self.known) > KEPT_WORDS:
            self.known.clear()
        if fresh := list({w for words in split for w in words}.difference(self.known)):
            self.known.update(zip(fresh, self.encode_words(fresh)))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``: the added first space goes, bytes that are no UTF-8 become U+FFFD each."""
        text = b"".join(map(self.surface.__getitem__, ids)).decode("utf-8", "each_byte")
        return text[1:] if text.startswith(" ") and next(i for i in ids if self.surface[i]) != self.unknown else text


def pre_tokens(text: str) -> list[str]:
    """The pre-tokens of a text, which together make up the whole text.

    They start at spaces and at line ends, which no piece crosses. The first space is left out; those that
    start with a line end have none.
    """
    if not text:
        return []
    text = text.replace(SPACE, " ")
    if "  " in text or text[0] == " ":
        return [x for w in PRE_TOKEN.findall(" " + text) for x in (["", w[1:]] if w[1:2] == "\n" else [w[1:]])]
    return text.replace("\n", " \n").split(" ")


@lru_cache(maxsize=2)
def model_of(data: bytes) -> BpeModel:
    """The tables of a model, built once in each process."""
    return BpeModel(data)


def read_model(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def _encoded(model, batches):
    for batch in text_slices(batches, 2 << 20):
        bpe = model_of(model.value)
        ids = [np.frombuffer(x, np.int32) for x in bpe.encode(batch.column(1).to_pylist())]
        offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.empty(0, np.int32), *ids])))
        yield pa.record_batch([batch.column(0), lists, pa.array([bpe.decode(x.tolist()) for x in ids], pa.string())],
                              ["doc_id", "ids", "decoded"])


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """Return (doc_id, ids, decoded) for every row of ``docs`` (doc_id, text).

    ``ids`` are those of the SentencePiece library without begin or end marks, ``decoded`` is the text made
    from them again. Null texts count as empty and have no ids; repeated rows come back repeated.
    """
    model = docs.sparkSession.sparkContext.broadcast(read_model(model_path))
    return map_batches(docs.select("doc_id", text_of(docs).alias("text")), partial(_encoded, model),
                       f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>, decoded string")
