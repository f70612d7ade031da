"""Language identification by a linear-chain conditional random field.

Every word gets a language: hashed affix, n-gram and whole-word features give
each language a score, learned transitions say how rarely a text switches,
and forward-backward turns both into probabilities.  A text's language is the
one with the largest mean probability over all of its words.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.memory import frugal

UNDETERMINED = "und"

# Hashed feature weights per language.
FEATURES = 1 << 16

# Words per chain; longer texts are labelled chain by chain.
CHAIN = 64

# The training sample: texts per language and characters of each.
SAMPLE_TEXTS = 250
SAMPLE_CHARS = 2000

_WORD = regex.compile(r"\p{L}+")


class WordFeatures:
    """Hashed features of lower-case words, over the bytes of ``<word>``.

    ``grams`` has the bigram and trigram at each byte, ``affixes`` the word
    itself and its first and last one to three bytes; ``scores`` sums a
    weight for each of them.
    """

    def __init__(self, words: Sequence[str]):
        framed = "".join(f"<{w}>" for w in words).encode()
        text = np.frombuffer(framed + b"\0\0", np.uint8).astype(np.uint32)
        self.first, last = np.flatnonzero(text == ord("<")), np.flatnonzero(text == ord(">"))
        two = text[:-2] << 8 | text[1:-1]
        self.grams = np.stack([_hashed(two, 0), _hashed(two << 8 | text[2:], 1)], axis=1)
        affixes = [np.fromiter(map(zlib.crc32, framed[1:-1].split(b"><")), np.uint32, len(words))]
        for ends, step in ((self.first, 1), (last, -1)):
            code = np.zeros(len(words), np.uint32)
            for k in (1, 2, 3):
                code = code << 8 | text[np.clip(ends + k * step, self.first, last)]
                affixes.append(_hashed(code, 2 * k + (step > 0)))
        self.affixes = np.stack(affixes, axis=1) % FEATURES

    def scores(self, weights: np.ndarray) -> np.ndarray:
        grams = weights[self.grams[:, 0]] + weights[self.grams[:, 1]]
        return np.clip(np.add.reduceat(grams, self.first) + weights[self.affixes].sum(axis=1), -20, 20)

    def gradient(self, by_word: np.ndarray) -> np.ndarray:
        """The sum over all words of ``by_word``, at each of their features."""
        sizes = np.diff([*self.first, len(self.grams)])
        total = np.empty((FEATURES, by_word.shape[1]))
        for k, values in enumerate(by_word.T):
            total[:, k] = np.bincount(self.affixes.ravel(), np.repeat(values, self.affixes.shape[1]), FEATURES)
            total[:, k] += np.bincount(self.grams.ravel(), np.repeat(values, 2 * sizes), FEATURES)
        return total


def _hashed(codes: np.ndarray, kind: int) -> np.ndarray:
    codes = (codes + np.uint32(kind * 0x3C6EF35F & 0xFFFFFFFF)) * np.uint32(0x9E3779B1)
    return (codes ^ codes >> np.uint32(15)) % FEATURES


class WordScores(dict):
    """Row numbers of words in a growing table of scores, one column per language."""

    def __init__(self, weights: np.ndarray, limit: int = 100_000):
        super().__init__()
        self.weights, self.limit = weights, limit
        self.table = np.empty((0, weights.shape[1]), np.float32)

    def learn(self, words: set[str]) -> None:
        if len(self) > self.limit:
            self.clear()
            self.table = self.table[:0]
        new = [w for w in words if w not in self]
        if new:
            scores = np.exp(WordFeatures(new).scores(self.weights))
            self.update(zip(new, range(len(self), len(self) + len(new))))
            self.table = np.concatenate([self.table, scores / scores.max(axis=1, keepdims=True)])


def _chains(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Step and chain of each word when texts of these lengths are cut into chains."""
    per_text = -(-lengths // CHAIN)
    place = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    first = np.repeat(np.cumsum(per_text) - per_text, lengths)
    return place % CHAIN, first + place // CHAIN, int(per_text.sum())


def forward_backward(
    scores: np.ndarray, real: np.ndarray, moves: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Word probabilities, expected transitions and log-likelihood of all chains at once.

    ``scores`` is (step, chain, language), ``real`` marks the steps that hold
    a word (the first ones of each chain), ``moves`` are transition weights.
    """
    steps = len(scores)
    ahead, back, total = np.empty_like(scores), np.ones_like(scores), 0.0
    state = np.ones_like(scores[0])
    for t in range(steps):
        state = scores[t] * (state @ moves if t else state)
        norm = state.sum(axis=1, keepdims=True)
        total += float(np.log(norm[real[t], 0]).sum())
        ahead[t] = state = state / norm
    for t in range(steps - 2, -1, -1):
        state = (scores[t + 1] * back[t + 1]) @ moves.T
        back[t] = np.where(real[t + 1][:, None], state / state.sum(axis=1, keepdims=True), 1)
    both = ahead * back
    both /= both.sum(axis=2, keepdims=True)
    expected = np.zeros_like(moves)
    for t in range(1, steps):
        pairs = ahead[t - 1][:, :, None] * moves * (scores[t] * back[t])[:, None, :]
        expected += (pairs / pairs.sum(axis=(1, 2), keepdims=True))[real[t]].sum(axis=0)
    return both, expected, total


def word_probabilities(scores: np.ndarray, real: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """The word probabilities of ``forward_backward`` alone."""
    ahead, state = np.empty_like(scores), None
    for t, score in enumerate(scores):
        state = score if state is None else score * (state @ moves)
        ahead[t] = state = state / state.sum(axis=1, keepdims=True)
    back = np.ones_like(scores[0])
    for t in range(len(scores) - 2, -1, -1):
        back = (scores[t + 1] * back) @ moves.T
        back = np.where(real[t + 1][:, None], back / back.sum(axis=1, keepdims=True), 1)
        ahead[t] *= back
    return ahead / ahead.sum(axis=2, keepdims=True)


class LanguageModel:
    """A trained field: feature weights and transition weights over named languages."""

    def __init__(self, languages: list[str], weights: np.ndarray, moves: np.ndarray):
        self.languages, self.weights, self.moves = languages, weights, moves
        self.words = WordScores(weights)

    def __reduce__(self):
        return LanguageModel, (self.languages, self.weights, self.moves)

    def _probabilities(self, texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """A row of language probabilities per word of all texts, and the texts' lengths."""
        self.words.learn(set().union(*texts))
        lengths = np.array([len(t) for t in texts])
        rows = np.fromiter(map(self.words.__getitem__, chain.from_iterable(texts)), np.int64, int(lengths.sum()))
        step, place, chains = _chains(lengths)
        scores = np.ones((min(CHAIN, int(lengths.max(initial=1))), chains, len(self.languages)), np.float32)
        real = np.zeros(scores.shape[:2], bool)
        scores[step, place], real[step, place] = self.words.table[rows], True
        return word_probabilities(scores, real, self.moves)[step, place], lengths

    def label_words(self, text: str) -> list[tuple[str, str]]:
        """Each word of a text with its most probable language."""
        words = _WORD.findall(text)
        if not words:
            return []
        best = self._probabilities([[w.lower() for w in words]])[0].argmax(axis=1)
        return [(w, self.languages[b]) for w, b in zip(words, best)]

    def identify(self, texts: Sequence[str | None], block_words: int = 200_000) -> tuple[list[str], np.ndarray]:
        """The language of each text and its mean probability; 'und' and 0 without letters."""
        names, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
        block, places, n = [], [], 0
        for i, text in enumerate(texts):
            if text and (words := _WORD.findall(text.lower())):
                block.append(words)
                places.append(i)
                n += len(words)
            if block and (n >= block_words or i == len(texts) - 1):
                each, lengths = self._probabilities(block)
                mean = np.add.reduceat(each, np.cumsum(lengths) - lengths, dtype=np.float64) / lengths[:, None]
                for place, best in zip(places, mean.argmax(axis=1)):
                    names[place] = self.languages[best]
                scores[places] = np.clip(mean.max(axis=1), 0, 1)
                block, places, n = [], [], 0
        return names, scores


def fit(texts: Sequence[str], labels: Sequence[str], steps: int = 40, rate: float = 0.3, seed: int = 11) -> LanguageModel:
    """Train on labelled passages.

    Passages are cut into runs that are dealt out in random order, so chains
    switch language at known words, as code-switched text does.  Without any
    word to learn from, all languages are equally likely; without labels, the
    only one is 'und'.
    """
    languages = sorted(set(labels)) or [UNDETERMINED]
    rng = np.random.default_rng(seed)
    runs = []
    for text, label in zip(texts, labels):
        words, at = _WORD.findall(text.lower()), 0
        while at < len(words):
            size = int(rng.integers(4, CHAIN))
            runs.append((words[at : at + size], languages.index(label)))
            at += size
    runs = [runs[i] for i in rng.permutation(len(runs))]
    stream = [w for words, _ in runs for w in words]
    if not stream:
        n = len(languages)
        return LanguageModel(languages, np.zeros((FEATURES, n), np.float32), np.ones((n, n), np.float32))
    truth = np.repeat([label for _, label in runs], [len(words) for words, _ in runs])
    types = {w: i for i, w in enumerate(dict.fromkeys(stream))}
    rows = np.array([types[w] for w in stream])
    features = WordFeatures(list(types))

    step, place, chains = _chains(np.array([len(stream)]))
    real = np.zeros((CHAIN, chains), bool)
    real[step, place] = True
    n = len(languages)
    seen = np.zeros((n, n))
    inside = step[1:] > 0
    np.add.at(seen, (truth[:-1][inside], truth[1:][inside]), 1)
    weights, moves = np.zeros((FEATURES, n), np.float32), np.zeros((n, n))
    squares = [np.full_like(weights, 1e-8), np.full_like(moves, 1e-8)]
    target = np.eye(n)[truth]
    for _ in range(steps):
        raw = features.scores(weights)
        scores = np.ones((CHAIN, chains, n))
        scores[step, place] = np.exp(raw - raw.max(axis=1, keepdims=True))[rows]
        each, expected, _ = forward_backward(scores, real, np.exp(moves))
        miss = target - each[step, place]
        by_type = np.stack([np.bincount(rows, miss[:, k], len(types)) for k in range(n)], axis=1)
        slopes = [
            features.gradient(by_type) / len(stream) - 1e-6 * weights,
            (seen - expected) / len(stream) - 1e-4 * moves,
        ]
        for values, slope, square in zip((weights, moves), slopes, squares):
            square += slope**2
            values += (rate * slope / np.sqrt(square)).astype(values.dtype)
    return LanguageModel(languages, weights, np.exp(moves).astype(np.float32))


def training_sample(
    docs: DataFrame,
    texts_per_language: int = SAMPLE_TEXTS,
    chars: int = SAMPLE_CHARS,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
) -> pd.DataFrame:
    """A bounded sample: passages of ``chars`` characters from some texts of each language.

    Texts are chosen, and each passage placed, by a hash of the id.  Rows
    without text or language are left out.
    """
    pick = F.xxhash64(F.col(id_column).cast("string"))
    spare = F.greatest(F.length(text_column) - chars, F.lit(0))
    rows = docs.where(F.col(language_column).isNotNull() & F.col(text_column).isNotNull()).select(
        F.col(language_column).alias("language"),
        F.substr(F.col(text_column), (F.pmod(pick, spare + 1) + 1).cast("int"), F.lit(chars)).alias("passage"),
        pick.alias("pick"),
    )
    chosen = F.row_number().over(Window.partitionBy("language").orderBy("pick", "passage"))
    return rows.withColumn("n", chosen).where(F.col("n") <= texts_per_language).orderBy("language", "n").toPandas()


def identify(docs: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row, from its text alone.

    Null texts and texts without letters get 'und' and 0.  Columns of those
    names that the table already has are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("language string, score double")
    @frugal
    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            languages, scores = shared.value.identify(list(batch))
            yield pd.DataFrame({"language": languages, "score": scores})

    # Marked as if it could vary, so a later filter on its result doesn't run it again.
    guessed = docs.withColumn("lang_pred", predict.asNondeterministic()(F.col(text_column)))
    return guessed.withColumns({"score": F.col("lang_pred.score"), "lang_pred": F.col("lang_pred.language")})
