"""Secrets in texts: fixed patterns, and a small convolutional network over
characters for what the patterns miss.

Every long token is a candidate. The network reads all of it and the text on both
sides in overlapping windows, of which the highest score counts. It is trained on labelled findings; half of them are shown without their
surroundings, so that a key counts as one wherever it stands. What the patterns
leave of a run of characters is a candidate of its own, so a second secret in it is
found too. The threshold comes from the scores
of all labelled findings that the network was not fitted on: it finds ``RECALL``
of the secrets with as few false ones as possible, halfway down to the next false one.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portpulse.llm.buffers import extended, slices
from portpulse.llm.storage import stored

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
KINDS = ["assign", "access", "hex", "model"]

#: Characters read on each side of a candidate, in a window, and from one window
#: to the next; and training findings per class.
BEFORE, WINDOW, STEP = 16, 64, 24
#: A window shows a secret if it has so many characters of it, or all.
SHOWN = 20
SAMPLE = 3000
RECALL = 0.98
#: Scores are counted in steps of 1 / STEPS on the logistic scale, up to +-FAR.
STEPS, FAR = 50, 20
_FILTERS, _REACH, _WIDTH = 24, 5, 8


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of the pattern matches, in order."""
    found = []
    if "=" in text or ":" in text:
        found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    return sorted(found + [(m.start(), 2, m.end()) for m in HEX.finditer(text)])


def _candidates(text: str) -> list[tuple[int, int]]:
    return [m.span() for m in CANDIDATE.finditer(text)]


def _windows(text: str, start: int, end: int) -> list[tuple[int, bytes]]:
    """Windows over a candidate and its surroundings, each with the place it
    begins at; one byte a character, padded by NULs."""
    places = range(start - BEFORE, max(end + BEFORE - WINDOW + STEP, start - BEFORE + 1), STEP)
    return [(at, ("\0" * -at + text[max(0, at) : at + WINDOW]).ljust(WINDOW, "\0").encode("latin-1", "replace")) for at in places]


def _blanked(text: str, spans: list[tuple[int, int, int]]) -> str:
    """The text with NULs in place of the spans, which are in order."""
    parts, at = [], 0
    for start, _, end in spans:
        if end > at:
            start = max(start, at)
            parts += [text[at:start], "\0" * (end - start)]
            at = end
    return "".join([*parts, text[at:]])


def _met(spans: list[tuple[int, int, int]], ranges: Iterable[tuple[int, int]]) -> Iterator[list[tuple[int, int, int]]]:
    """For each range the spans that it meets; both are in order and are walked together."""
    ahead, met = 0, []
    for start, end in ranges:
        while ahead < len(spans) and spans[ahead][0] < end:
            met.append(spans[ahead])
            ahead += 1
        met = [s for s in met if s[2] > start]
        yield met


def _labelled(text: str) -> Iterator[tuple[bytes, bool]]:
    """Windows over all candidates, and whether they show a pattern's finding that
    meets the candidate. Windows with a scrap of one are left out."""
    spans, found = pattern_spans(text), _candidates(text)
    for (a, b), near in zip(found, _met(spans, found), strict=True):
        windows = _windows(text, a, b)
        for (at, window), met in zip(windows, _met(near, [(at, at + WINDOW) for at, _ in windows]), strict=True):
            shown = any(min(e, at + WINDOW) - max(s, at) >= min(e - s, SHOWN) for s, _, e in met)
            if shown or not met:
                yield window, shown


def _unexplained(text: str, spans: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, list[tuple[int, bytes]]]]:
    """Candidates that no pattern explains, or what the patterns leave of them, with
    their windows. Beside such a rest the windows do not show what was found."""
    rest = _blanked(text, spans)
    for a, b in _candidates(rest):
        cut = "\0" in rest[max(a - 1, 0) : b + 1]
        yield a, b, _windows(rest if cut else text, a, b)


def _chance(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-logits))


@dataclass
class SecretModel:
    """A network of one convolution, and the threshold on its calibrated score."""

    letters: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    scale: tuple[float, float] = (1.0, 0.0)
    threshold: float = 0.5

    def _forward(self, windows: np.ndarray) -> tuple:
        seen = self.letters[windows]
        patches = np.lib.stride_tricks.sliding_window_view(seen, _REACH, axis=1).reshape(len(windows), WINDOW - _REACH + 1, -1)
        hidden = np.maximum(patches @ self.filters + self.bias, 0)
        pooled = np.concatenate([hidden.max(axis=1), hidden.mean(axis=1), np.ones((len(windows), 1), np.float32)], axis=1)
        return patches, hidden, pooled, pooled @ self.out

    def logits(self, windows: np.ndarray) -> np.ndarray:
        """Calibrated scores of the windows on the logistic scale."""
        raw = np.concatenate([self._forward(windows[k : k + 512])[3] for k in range(0, len(windows), 512)] or [np.zeros(0)])
        return self.scale[0] * raw + self.scale[1]

    def scores(self, windows: np.ndarray) -> np.ndarray:
        """Calibrated probabilities that the windows hold a secret."""
        return _chance(self.logits(windows))

    def fit(self, windows: np.ndarray, labels: np.ndarray, epochs: int = 12, rate: float = 0.01) -> None:
        rng = np.random.default_rng(0)
        names = ["letters", "filters", "bias", "out"]
        first, second = ({k: np.zeros_like(getattr(self, k)) for k in names} for _ in range(2))
        step = 0
        for _ in range(epochs):
            order = rng.permutation(len(windows))
            for at in range(0, len(order), 64):
                own = windows[order[at : at + 64]].copy()
                bare = rng.random(len(own)) < 0.5
                own[bare, :BEFORE] = 0
                patches, hidden, pooled, logit = self._forward(own)
                error = (1 / (1 + np.exp(-logit)) - labels[order[at : at + 64]]) / len(own)
                to_pooled = error[:, None] * self.out[None]
                to_hidden = np.repeat(to_pooled[:, None, _FILTERS : 2 * _FILTERS] / hidden.shape[1], hidden.shape[1], axis=1)
                top = hidden.argmax(axis=1)
                to_hidden[np.arange(len(own))[:, None], top, np.arange(_FILTERS)] += to_pooled[:, :_FILTERS]
                to_hidden *= hidden > 0
                to_patches = (to_hidden @ self.filters.T).reshape(len(own), -1, _WIDTH, _REACH)
                to_letters = np.zeros_like(self.letters)
                for k in range(_REACH):
                    np.add.at(to_letters, own[:, k : k + to_patches.shape[1]], to_patches[..., k])
                slopes = {
                    "letters": to_letters, "filters": np.tensordot(patches, to_hidden, ([0, 1], [0, 1])),
                    "bias": to_hidden.sum(axis=(0, 1)), "out": pooled.T @ error,
                }
                step += 1
                for k, slope in slopes.items():
                    first[k] = 0.9 * first[k] + 0.1 * slope
                    second[k] = 0.999 * second[k] + 0.001 * slope**2
                    move = first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
                    setattr(self, k, (getattr(self, k) - rate * move).astype(np.float32))

    def calibrate(self, windows: np.ndarray, labels: np.ndarray) -> None:
        """Fit the logistic scale by Newton steps."""
        self.scale = (1.0, 0.0)
        x = np.c_[np.clip(self.logits(windows), -FAR, FAR), np.ones(len(windows))]
        w = np.array([1.0, 0.0])
        for _ in range(20):
            p = _chance(np.clip(x @ w, -30, 30))
            curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2)
            w -= np.linalg.solve(curve, x.T @ (p - labels) + 1e-2 * (w - [1.0, 0.0]))
        self.scale = (float(w[0]), float(w[1]))

    def set_threshold(self, true: np.ndarray, false: np.ndarray) -> None:
        """Set the threshold from how many secrets and other windows have each
        score, counted from the lowest step to the highest."""
        above = true[::-1].cumsum()[::-1]
        top = int(np.flatnonzero(above >= RECALL * true.sum())[-1])
        wrong = np.flatnonzero(false[:top])
        below = _chance((wrong[-1] + 1) / STEPS - FAR) if len(wrong) else 0.0
        self.threshold = float(_chance(top / STEPS - FAR) + below) / 2


def labelled_findings(docs: DataFrame) -> DataFrame:
    """``window, secret``: all windows over the documents' candidates, labelled by
    whether they show a pattern's finding."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = [row for text in batch.column("text").to_pylist() if text for row in _labelled(text)]
            windows, secret = zip(*rows, strict=True) if rows else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(windows, pa.binary()), pa.array(secret, pa.bool_())], ["window", "secret"])

    return docs.select("text").mapInArrow(run, "window binary, secret boolean")


def _score_counts(findings: DataFrame, model: SecretModel, fitted: frozenset[bytes]) -> np.ndarray:
    """How many findings of each class have each score, without those fitted on."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 2 * FAR * STEPS + 1), np.int64)
        for batch in batches:
            rows = [(w, s) for w, s in zip(batch.column("window").to_pylist(), batch.column("secret").to_pylist(), strict=True) if w not in fitted]
            if rows:
                logits = model.logits(np.frombuffer(b"".join(w for w, _ in rows), np.uint8).reshape(-1, WINDOW))
                steps = np.floor((np.clip(logits, -FAR, FAR) + FAR) * STEPS).astype(int)
                np.add.at(counts, (np.array([int(s) for _, s in rows]), steps), 1)
        secret, step = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(secret, pa.int32()), pa.array(step, pa.int32()), pa.array(counts[secret, step])], ["secret", "step", "n"])

    counts = np.zeros((2, 2 * FAR * STEPS + 1), np.int64)
    for row in findings.mapInArrow(run, "secret int, step int, n long").groupBy("secret", "step").agg(F.sum("n").alias("n")).collect():
        counts[row.secret, row.step] = row.n
    return counts


def train_secret_model(findings: DataFrame, sample: int = SAMPLE) -> SecretModel | None:
    """Fit on at most ``sample`` distinct findings of each class, those with the
    smallest hash, of which a quarter only calibrates. The threshold is set on all
    findings that were not fitted on. None if a class is missing."""
    findings = stored(findings, "labelled-findings")
    parts = []
    for secret in (True, False):
        rows = findings.where(F.col("secret") == secret).select("window").distinct().orderBy(F.xxhash64("window"), "window").limit(sample).collect()
        parts.append(np.frombuffer(b"".join(r.window for r in rows), np.uint8).reshape(-1, WINDOW))
    if min(map(len, parts)) < 4:
        return None
    windows, labels = np.concatenate(parts), np.repeat([1.0, 0.0], [len(p) for p in parts])
    rng = np.random.default_rng(1)

    def start(*shape: int) -> np.ndarray:
        return rng.normal(0, 0.2, shape).astype(np.float32)

    model = SecretModel(start(256, _WIDTH), start(_WIDTH * _REACH, _FILTERS), np.zeros(_FILTERS, np.float32), start(2 * _FILTERS + 1))
    held = np.concatenate([np.arange(len(p)) % 4 == 0 for p in parts])
    model.fit(windows[~held], labels[~held])
    model.calibrate(windows[held], labels[held])
    false, true = _score_counts(findings, model, frozenset(w.tobytes() for w in windows[~held]))
    model.set_threshold(true, false)
    return model


def find_secrets(docs: DataFrame, model: SecretModel | None) -> DataFrame:
    """Add ``secrets`` to the documents: an array of ``(kind, start, end)`` in
    code points, ordered by start, then kind.

    Kinds are ``assign``, ``access`` and ``hex`` for the patterns, and ``model``
    for candidates, or what the patterns leave of them, that only the network
    finds. Null and empty texts have none;
    an older ``secrets`` column is replaced.
    """
    docs = docs.drop("secrets")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            spans, places, firsts, windows = [], [], [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                spans.append(pattern_spans(text) if text else [])
                if model and text:
                    for a, b, seen in _unexplained(text, spans[row]):
                        places.append((row, a, b))
                        firsts.append(len(windows))
                        windows += [window for _, window in seen]
            if windows:
                scores = model.scores(np.frombuffer(b"".join(windows), np.uint8).reshape(-1, WINDOW))
                for k in np.flatnonzero(np.maximum.reduceat(scores, firsts) >= model.threshold):
                    row, a, b = places[k]
                    spans[row].append((a, 3, b))
            out = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in sorted(s)] for s in spans]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out, kind)], [*batch.schema.names, "secrets"])

    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    return docs.mapInArrow(run, extended(docs.schema, secrets="array<struct<kind:string,start:int,end:int>>"))
