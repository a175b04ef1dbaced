"""Aligning the tokens that two tokenizers make of the same text.

Both token sequences tile the same bytes. An as-of merge finds, for the start of
every token, the token of the other side that covers it; done in both directions
this gives every pair of overlapping tokens. Where both sides start a token at
one byte, a new group begins: the smallest runs of tokens that stand for the
same bytes.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from portpulse.llm.buffers import extended, slices
from portpulse.llm.frequent import join_counted
from portpulse.llm.storage import stored

SPACE = "▁"
#: Parts of texts whose tokens a Python worker remembers for each side; as many
#: older ones are kept until the next such number has been met.
CACHED_PARTS = 100_000
CACHED_LENGTH = 64
#: Bytes of text aligned at a time.
SLICE_BYTES = 1 << 19

#: How byte-level vocabularies of this kind split a text before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

ALIGNED = (
    "struct<n_a:bigint,n_b:bigint,n_groups:bigint,n_links:bigint,groups:string,link_a:array<int>,link_b:array<int>>"
)


def _byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: printable
    bytes as themselves, the others as the characters from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


class _Side:
    """One tokenizer: token bytes by id, and the ids of text parts.

    A part is text between single spaces, its space before it. Neither kind of
    vocabulary has tokens that go on past such a space, so parts are encoded on
    their own and remembered.
    """

    token_bytes: list[bytes]

    def __init__(self) -> None:
        self.lengths = np.array([len(b) for b in self.token_bytes], np.int64)
        self.names = np.array([[f"{i}{end}" for i in range(len(self.token_bytes))] for end in ",|;"], object)
        self._known: dict[str, bytes | None] = {}
        self._older: dict[str, bytes | None] = {}

    def _encode(self, parts: list[str]) -> list[bytes]:
        """The ids of each part, 4 bytes each."""
        raise NotImplementedError

    def _text(self, ids: bytes) -> bytes:
        return b"".join(map(self.token_bytes.__getitem__, np.frombuffer(ids, np.int32).tolist()))

    def _learn(self, parts: list[str]) -> None:
        """Remember the ids of new parts; None for a part that they do not restore."""
        encoded = self._encode(parts)
        if self._text(b"".join(encoded)) != "".join(f" {part}" for part in parts).encode():
            encoded = [ids if self._text(ids) == b" " + part.encode() else None for part, ids in zip(parts, encoded, strict=True)]
        self._known.update(zip(parts, encoded, strict=True))

    def ids(self, texts: list[list[str]]) -> list[np.ndarray | None]:
        """Token ids of texts in parts; None if their bytes are not the text's."""
        if len(self._known) > CACHED_PARTS:
            self._older, self._known = self._known, {}
        known, older = self._known, self._older
        missing = [part for part in set().union(*texts) if part not in known]
        known.update((part, older[part]) for part in missing if part in older)
        new = [part for part in missing if part not in known]
        self._learn(new)
        out = []
        for parts in texts:
            try:
                out.append(np.frombuffer(b"".join(map(known.__getitem__, parts)), np.int32))
            except TypeError:
                out.append(None)
        for part in new:
            if len(part) > CACHED_LENGTH:
                del known[part]
        return out


class _ByteLevel(_Side):
    def __init__(self, definition: bytes) -> None:
        import tiktoken

        model, letters = json.loads(definition)["model"], _byte_letters()
        tokens = {token: i for token, i in model["vocab"].items() if letters.keys() >= set(token)}
        merged = [tokens["".join(pair.split(" ") if isinstance(pair, str) else pair)] for pair in model["merges"]]
        if merged != sorted(merged):
            raise ValueError("the vocabulary does not number its tokens in merge order")
        self.token_bytes = [b""] * (max(model["vocab"].values()) + 1)
        for token, i in tokens.items():
            self.token_bytes[i] = bytes(letters[c] for c in token)
        special = set(model["vocab"].values()) - set(tokens.values())
        ranks = {b: i for i, b in enumerate(self.token_bytes) if b and i not in special}
        self._encoding = tiktoken.Encoding("byte level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        super().__init__()

    def _encode(self, parts: list[str]) -> list[bytes]:
        # Parts without blanks at their ends are encoded in one go, as one text.
        clean = [bool(p) and not p[0].isspace() and not p[-1].isspace() for p in parts]
        some = [part for part, is_clean in zip(parts, clean, strict=True) if is_clean]
        ids = np.array(self._encoding.encode_ordinary("".join(f" {part}" for part in some)), np.int32)
        at = np.cumsum([0, *(len(part.encode()) + 1 for part in some)])
        cuts = (4 * np.searchsorted(np.cumsum(self.lengths[ids]), at, "right")).tolist()
        raw, bounds = ids.tobytes(), iter(zip(cuts[:-1], cuts[1:], strict=True))
        return [
            raw[slice(*next(bounds))] if is_clean else array("i", self._encoding.encode_ordinary(" " + part)).tobytes()
            for part, is_clean in zip(parts, clean, strict=True)
        ]


class _Pieces(_Side):
    def __init__(self, definition: bytes) -> None:
        import sentencepiece

        self._model = sentencepiece.SentencePieceProcessor(model_proto=definition)
        self.token_bytes = [
            bytes([int(piece[3:5], 16)]) if self._model.is_byte(i) else piece.replace(SPACE, " ").encode()
            for i, piece in enumerate(self._model.id_to_piece(list(range(self._model.get_piece_size()))))
        ]
        if any(re.search(rf"[^{SPACE}]{SPACE}", self._model.id_to_piece(i)) for i in range(len(self.token_bytes))):
            raise ValueError("the model has pieces that go on past a space")
        super().__init__()

    def _encode(self, parts: list[str]) -> list[bytes]:
        return [array("i", ids).tobytes() for ids in self._model.encode(parts, num_threads=1)]


@dataclass(frozen=True)
class Tokenizers:
    """The contents of the two definition files, so that tasks need no files."""

    byte_level: bytes
    pieces: bytes

    @classmethod
    def load(cls, byte_level: str, pieces: str) -> Tokenizers:
        """Read a byte-level BPE (``tokenizers`` JSON) and a SentencePiece model."""
        with open(byte_level, "rb") as one, open(pieces, "rb") as two:
            return cls(one.read(), two.read())


@lru_cache(maxsize=2)
def _sides(tokenizers: Tokenizers) -> tuple[_Side, _Side]:
    """Built once per Python worker."""
    return _ByteLevel(tokenizers.byte_level), _Pieces(tokenizers.pieces)


_cut = re.compile(r" (?<=\S )(?=\S)").split


def _tokens(side: _Side, ids: list[np.ndarray], docs: np.ndarray) -> pd.DataFrame:
    """``doc, start, at``: the tokens of a batch, starts counted through all of it."""
    ends = np.cumsum(side.lengths[np.concatenate(ids)]) if ids else np.zeros(0, np.int64)
    starts = np.r_[np.int64(0), ends[:-1]] if len(ends) else ends
    return pd.DataFrame({"doc": docs, "start": starts, "at": np.arange(len(ends))})


def overlaps(a: pd.DataFrame, b: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pairs of overlapping tokens as positions in ``a`` and in ``b``, in text
    order, and whether both tokens of a pair start at the same byte."""
    forth = pd.merge_asof(a, b, on="start", by="doc", suffixes=("_a", "_b"))
    back = pd.merge_asof(b, a, on="start", by="doc", suffixes=("_b", "_a"))
    start_a, start_b = a["start"].to_numpy(), b["start"].to_numpy()
    at_a, at_b = forth["at_a"].to_numpy(), forth["at_b"].to_numpy()
    same = start_a == start_b[at_b]
    # A pair that starts together is found in both directions; keep it once.
    inner = start_a[back["at_a"].to_numpy()] < start_b
    found = np.concatenate([start_a, start_b[inner]])
    order = np.argsort(found, kind="stable")
    return (
        np.concatenate([at_a, back["at_a"].to_numpy()[inner]])[order],
        np.concatenate([at_b, back["at_b"].to_numpy()[inner]])[order],
        np.concatenate([same, np.zeros(int(inner.sum()), bool)])[order],
    )


def _align(texts: list[str | None], one: _Side, two: _Side) -> pa.StructArray:
    parts = [_cut(text) if text else [] for text in texts]
    found = list(zip(one.ids(parts), two.ids(parts), strict=True))
    nothing = np.zeros(0, np.int32)
    ids_a = [nothing if a is None or b is None else a for a, b in found]
    ids_b = [nothing if a is None or b is None else b for a, b in found]
    n_a, n_b = (np.array([len(i) for i in ids], np.int64) for ids in (ids_a, ids_b))
    docs = np.arange(len(texts))
    a, b = _tokens(one, ids_a, np.repeat(docs, n_a)), _tokens(two, ids_b, np.repeat(docs, n_b))
    all_a, all_b = np.concatenate(ids_a), np.concatenate(ids_b)
    at_a, at_b, same = overlaps(a, b)
    link_doc = a["doc"].to_numpy()[at_a]

    # First token of each group on both sides; the groups of a document follow each other.
    first_a, first_b = at_a[same], at_b[same]
    next_a, next_b = np.r_[first_a[1:], len(all_a)], np.r_[first_b[1:], len(all_b)]
    group_a, group_b = np.repeat(np.arange(len(first_a)), next_a - first_a), np.repeat(np.arange(len(first_b)), next_b - first_b)
    end_a, end_b = np.zeros(len(all_a), np.int8), np.zeros(len(all_b), np.int8)
    end_a[next_a - 1], end_b[next_b - 1] = 1, 2
    written = np.empty(len(all_a) + len(all_b), object)
    written[np.arange(len(all_a)) + first_b[group_a]] = one.names[end_a, all_a]
    written[np.arange(len(all_b)) + next_a[group_b]] = two.names[end_b, all_b]
    ends = np.r_[0, np.cumsum(n_a + n_b)]
    groups = ["".join(written[s:e])[:-1] for s, e in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]

    n_links = np.bincount(link_doc, minlength=len(texts))
    n_groups = np.bincount(link_doc[same], minlength=len(texts))
    offsets = pa.array(np.r_[0, np.cumsum(n_links)].astype(np.int32))
    links = [pa.ListArray.from_arrays(offsets, pa.array(ids[at])) for ids, at in ((all_a, at_a), (all_b, at_b))]
    columns = [*map(pa.array, (n_a, n_b, n_groups, n_links)), pa.array(groups, pa.string()), *links]
    return pa.StructArray.from_arrays(columns, ["n_a", "n_b", "n_groups", "n_links", "groups", "link_a", "link_b"])


def align_documents(docs: DataFrame, tokenizers: Tokenizers) -> DataFrame:
    """Add ``aligned`` to the documents; an older column of that name is replaced.

    ``a`` is the byte-level side, ``b`` the other; both read a space before the
    text. ``groups`` writes the ids as ``a1,a2|b1;a3|b2,b3``; ``link_a`` and
    ``link_b`` hold the two ids of each overlapping pair. A text that is null or
    empty, or that one side does not restore byte by byte (the pieces' mark for
    a space in the text, for example), has no tokens: zeros and empty values.
    """
    docs = docs.drop("aligned")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most=SLICE_BYTES):
            aligned = _align(batch.column(batch.schema.get_field_index("text")).to_pylist(), *_sides(tokenizers))
            yield pa.RecordBatch.from_arrays([*batch.columns, aligned], [*batch.schema.names, "aligned"])

    return docs.mapInArrow(run, extended(docs.schema, aligned=ALIGNED))


def link_support(aligned: DataFrame) -> DataFrame:
    """Replace the columns ``link_a`` and ``link_b`` by how well they are supported.

    A pair of ids counts as often as it is linked in all rows. ``count_sum`` adds
    up the counts of a row's links; ``n_best`` is how many of them link their
    ``b`` id with the ``a`` id that it is linked with most, ties included. Rows
    without links get zeros.
    """
    rows = stored(aligned.withColumn("__row", F.monotonically_increasing_id()), "links")
    links = rows.select("__row", F.explode(F.arrays_zip("link_a", "link_b")).alias("link")).select("__row", "link.*")
    pairs = links.groupBy("link_a", "link_b").agg(F.count(F.lit(1)).alias("n"))
    # At most one row per id of the other side.
    highest = F.max("n").over(Window.partitionBy("link_b"))
    pairs = stored(pairs.withColumn("best", F.when(F.col("n") == highest, 1).otherwise(0)), "link-counts")
    total = pairs.agg(F.sum("n")).first()[0] or 0
    sums = join_counted(links, pairs, ["link_a", "link_b"], "n", total).groupBy("__row").agg(
        F.sum("best").alias("__best"), F.sum("n").alias("__sum")
    )
    support = {"n_best": F.coalesce("__best", F.lit(0)), "count_sum": F.coalesce("__sum", F.lit(0))}
    return rows.drop("link_a", "link_b").join(sums, "__row", "left").withColumns(support).drop("__row", "__best", "__sum")
