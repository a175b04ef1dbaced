"""SentencePiece encoding and decoding with an Aho-Corasick automaton.

The automaton holds every piece of the vocabulary. One pass over a text reports
the pieces that end at each position (its output links); each relaxes the best
score of its end from that of its start, so the best segmentation is known when
the pass ends. Characters without a piece fall back to their UTF-8 bytes.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from portpulse.llm.buffers import extended, slices

SPACE = "▁"
CACHED_WORDS = 300_000


@dataclass
class PieceModel:
    """A vocabulary: pieces with spaces as spaces, their scores and ids, and the
    ids of the 256 byte pieces."""

    pieces: list[tuple[str, float, int]]
    byte_ids: list[int]
    _automaton: object = field(default=None, repr=False)
    _cache: dict = field(default_factory=dict, repr=False)

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Read a SentencePiece model file that has byte pieces."""
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        special = [i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)]
        normal = sorted(set(ids) - set(special))
        byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if not all(map(model.is_byte, byte_ids)):
            raise ValueError(f"{path} has no byte pieces, so it cannot encode every text")
        return cls([(model.id_to_piece(i).replace(SPACE, " "), model.get_score(i), i) for i in normal], byte_ids)

    def __getstate__(self) -> dict:
        return {"pieces": self.pieces, "byte_ids": self.byte_ids, "_automaton": None, "_cache": {}}


    def _prepare(self) -> None:
        import ahocorasick

        self._automaton = ahocorasick.Automaton()
        for piece, score, i in self.pieces:
            self._automaton.add_word(piece, (len(piece), score, i))
        self._automaton.make_automaton()
        self._fallback = min((s for _, s, _ in self.pieces), default=0.0) - 10
        # No piece goes past a break, so the parts between breaks are independent.
        lines = not any("\n" in p for p, _, _ in self.pieces)
        inner = any(re.search("[^ ] ", p) for p, _, _ in self.pieces)
        self._parts = re.compile("(?s).+" if inner else r"\n| +[^ \n]*|[^ \n]+" if lines else "(?s) +[^ ]*|[^ ]+").findall
        self._bytes = {i: p.encode() for p, _, i in self.pieces} | {i: bytes([b]) for b, i in enumerate(self.byte_ids)}

    def _segment(self, part: str) -> array:
        n = len(part)
        best, came = [0.0] + [-np.inf] * n, [None] * (n + 1)
        at = 0
        for end, (length, score, piece) in self._automaton.iter(part):
            end += 1
            while at < end - 1:  # positions now final: let a lone character in
                at += 1
                self._fall_back(best, came, at)
            start = end - length
            if best[start] + score > best[end]:
                best[end], came[end] = best[start] + score, (start, piece)
        while at < n:
            at += 1
            self._fall_back(best, came, at)
        out = []
        while n:
            start, piece = came[n]
            out += [self.byte_ids[b] for b in reversed(part[start].encode())] if piece < 0 else [piece]
            n = start
        return array("i", reversed(out))

    def _fall_back(self, best: list, came: list, end: int) -> None:
        if best[end - 1] + self._fallback > best[end]:
            best[end], came[end] = best[end - 1] + self._fallback, (end - 1, -1)

    def encode(self, text: str) -> array:
        """The ids of the best-scoring segmentation, a space put before the text.
        Among equal scores the piece found first, the longest, stays."""
        if self._automaton is None:
            self._prepare()
        parts, cache = self._parts(" " + text), self._cache
        try:
            return array("i", b"".join(map(cache.__getitem__, parts)))
        except KeyError:
            if len(cache) > CACHED_WORDS:
                cache.clear()
        own = {part: cache.get(part) or self._segment(part).tobytes() for part in set(parts)}
        cache.update((part, ids) for part, ids in own.items() if len(part) <= 64)
        return array("i", b"".join(map(own.__getitem__, parts)))

    def decode(self, ids: list[int]) -> str:
        """The text that ``encode`` turned into these ids."""
        if self._automaton is None:
            self._prepare()
        return b"".join(map(self._bytes.__getitem__, ids)).decode(errors="replace")[1:]


def encode_documents(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``piece_ids`` to the documents. A null text has null ids; an empty one
    has the id of the space before it. An older ``piece_ids`` column is replaced."""
    docs = docs.drop("piece_ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            flat, ends, texts = array("i"), [0], batch.column("text").to_pylist()
            for text in texts:
                if text is not None:
                    flat.extend(model.encode(text))
                ends.append(len(flat))
            nulls = pa.array([t is None for t in texts])
            ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(flat, np.int32), pa.int32()), mask=nulls)
            yield pa.RecordBatch.from_arrays([*batch.columns, ids], [*batch.schema.names, "piece_ids"])

    return docs.mapInArrow(run, extended(docs.schema, piece_ids="array<int>"))


def decode_documents(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``decoded``, the text that ``piece_ids`` stand for; null ids, null text. An
    older ``decoded`` column is replaced."""
    encoded = encoded.drop("decoded")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("piece_ids")
            texts = [model.decode(i.values.to_numpy().tolist()) if i.is_valid else None for i in ids]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "decoded"])

    return encoded.mapInArrow(run, extended(encoded.schema, decoded="string"))
