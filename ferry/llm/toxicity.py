"""Toxic spans by a linear-chain conditional random field.

Each word of a document is either toxic or not; the field scores a labelling by the
features of the toxic words and by how labels follow each other.  Training labels exist
for documents only, so words are labelled first: a word is toxic in a toxic document if
such documents hold it far more often than others do.  Words are counted over all labelled
documents; the field learns from short windows around the words found, rare ones included.  A document's score is a logistic
function of the forward-backward marginals of its words; the words with a marginal
of a half or more are its offending spans.
"""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.llm.storage import free_name, stored, table

# Documents of each label that the field is trained on, and how many should hold each toxic word: rare ones get more.
TOXIC_SAMPLE = 4000
CLEAN_SAMPLE = 8000
WORD_SAMPLE = 30
# How many times the share of other documents the share of toxic ones must be that holds a toxic word.
FAR_MORE = 4
# Labels that a broadcast may hold.
BROADCAST_IDS = 2_000_000
WEIGHTS = 1 << 20
WINDOW = 32
# Words whose scores a task remembers, and words scored at a time.
REMEMBERED = 400_000
BLOCK = 1 << 21
SPANS = "array<struct<start:int,end:int>>"


OUTER = ".,;:!?\"'()[]{}*&%$#|<>-_/\\"


def _plain(word: str) -> str:
    return word.strip(OUTER).lower()


def word_features(word: str) -> list[int]:
    """Hashed features of one word without outer punctuation: any word, itself, its beginnings and its ends."""
    plain = _plain(word)
    sizes = range(4, min(8, len(plain)))
    parts = ["", "=" + plain, *("^" + plain[:k] for k in sizes), *("$" + plain[-k:] for k in sizes)]
    return [zlib.crc32(p.encode("utf-8", "replace")) % WEIGHTS for p in parts]


class PlainWords(dict):
    """Remembers each word without outer punctuation, in lower case."""

    def __missing__(self, word: str) -> str:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = plain = _plain(word)
        return plain


@dataclass
class ToxicityModel:
    """Feature weights, the odds that labels follow each other, and the logistic function of a document."""

    weights: np.ndarray
    follow: np.ndarray
    document: np.ndarray

    def scorer(self) -> WordScores:
        return WordScores(self.weights)


class WordScores(dict):
    """Remembers the score of each word that it is asked for."""

    def __init__(self, weights: np.ndarray):
        super().__init__()
        self.weights = weights.tolist()

    def __missing__(self, word: str) -> float:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = score = sum(map(self.weights.__getitem__, word_features(word)))
        return score

    def of(self, text: str | None) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, (text or "").split()), float)


def marginals(scores: np.ndarray, follow: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The probability that each word is toxic, by the forward-backward algorithm.

    ``scores`` holds one document a row, padded to the longest; ``follow[i, j]`` is the score of label j
    after label i.  Both passes carry the odds of the two labels, so nothing over- or underflows.
    """
    t = np.exp(follow)
    odds = np.exp(np.clip(scores, -30, 30)).T.copy()
    steps = len(odds)
    ahead = np.empty_like(odds)
    before = np.ones(odds.shape[1])
    for i in range(steps):
        ahead[i] = before = odds[i] * (before if i == 0 else (t[0, 1] + t[1, 1] * before) / (t[0, 0] + t[1, 0] * before))
    after = np.ones(odds.shape[1])
    for i in range(steps - 1, -1, -1):
        if i < steps - 1:
            seen = odds[i + 1] * after
            after = np.where(lengths > i + 1, (t[1, 0] + t[1, 1] * seen) / (t[0, 0] + t[0, 1] * seen), 1.0)
        ahead[i] *= after
    chance = (ahead / (1 + ahead)).T
    return np.where(np.arange(steps) < lengths[:, None], chance, 0.0)


def _by_length(scores: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Places, padded scores and lengths of groups of documents of similar length."""
    lengths = np.array([len(s) for s in scores])
    order, at = np.argsort(lengths, kind="stable")[::-1], 0
    while at < len(order) and (longest := lengths[order[at]]):
        group = order[at:at + max(1, BLOCK // int(longest))]
        group = group[lengths[group] > longest // 2]
        padded = np.zeros((len(group), longest))
        for row, i in enumerate(group):
            padded[row, :lengths[i]] = scores[i]
        yield group, padded, lengths[group]
        at += len(group)


def _document_facts(scores: list[np.ndarray], follow: np.ndarray) -> tuple[np.ndarray, dict[int, np.ndarray]]:
    """What the logistic function of a document sees, and the places of its toxic words."""
    facts, found = np.tile([1.0, math.log(0.01), 0.0, 0.0], (len(scores), 1)), {}
    for group, padded, lengths in _by_length(scores):
        chance = marginals(padded, follow, lengths)
        total, most = chance.sum(axis=1), chance.max(axis=1)
        facts[group, 1], facts[group, 2] = np.log(total + 0.01), most
        facts[group, 3] = np.log((total + 0.01) / (lengths + 20.0)) + 7.6
        for row in np.flatnonzero(most >= 0.5):
            found[int(group[row])] = np.flatnonzero(chance[row] >= 0.5)
    return facts, found


def word_counts(known: DataFrame) -> DataFrame:
    """How many toxic (``bad``) and other (``good``) documents hold each word; the null word counts all documents.

    ``known`` has the columns ``words``, a text, and ``is_toxic``.
    """
    schema = "word string, bad long, good long"

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        plain, bad, good = PlainWords(), Counter(), Counter()
        for batch in batches:
            for text, is_toxic in zip(batch["words"], batch["is_toxic"], strict=True):
                (bad if is_toxic else good).update({None, *map(plain.__getitem__, set(text.split()))})
                if len(bad) + len(good) >= REMEMBERED:
                    yield rows(bad, good)
                    bad, good = Counter(), Counter()
        yield rows(bad, good)

    def rows(bad: Counter, good: Counter) -> pd.DataFrame:
        words = [*(bad.keys() | good.keys())]
        return pd.DataFrame({"word": pd.Series(words, dtype=object), "bad": [bad[w] for w in words], "good": [good[w] for w in words]})

    return (known.select("words", "is_toxic").mapInPandas(count, schema)
            .groupBy("word").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")))


def toxic_words(counts: DataFrame, n_bad: int, n_good: int) -> dict[str, tuple[int, int]]:
    """Words that toxic documents hold far more often than the rest (a log-likelihood ratio test), with their counts."""
    counts = counts.where(F.col("word").isNotNull())
    kinds = counts.agg(F.count_if(F.col("bad") > 0), F.count_if(F.col("good") > 0)).first()
    least = 2 * math.log(sum(kinds) + 1) + 5
    a, b = F.col("bad"), F.col("good")
    expected = (a + b) * F.lit(n_bad / (n_bad + n_good))
    part = lambda k, mean: F.when(k > 0, k * F.log(k / mean)).otherwise(0.0)
    found = counts.where((a / n_bad > FAR_MORE * b / n_good) & (2 * (part(a, expected) + part(b, a + b - expected)) > least))
    return {r.word: (r.bad, r.good) for r in found.collect()}


def windows_around(known: DataFrame, rates: dict[str, float], part: dict[bool, float]) -> DataFrame:
    """Training windows (``words``, ``is_toxic``) from anywhere in the texts of ``known``.

    A document whose ``place`` is below the part of its label gives one window anywhere.  An occurrence of each
    word in ``rates`` gets a window, or stands in one, if the place is below that part times the word's rate.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        plain = PlainWords()
        for batch in batches:
            out = []
            for text, is_toxic, place in zip(batch["words"], batch["is_toxic"], batch["place"], strict=True):
                words, own, starts = text.split(), part[bool(is_toxic)], set()
                wanted = {p for p in map(plain.__getitem__, set(words)) if p in rates and place < own * rates[p]}
                rng = random.Random(place) if wanted or place < own else None
                if wanted:
                    spots = defaultdict(list)
                    for i, p in enumerate(map(plain.__getitem__, words)):
                        if p in wanted:
                            spots[p].append(i)
                    for found in spots.values():
                        spot = rng.choice(found)
                        if not any(s <= spot < s + WINDOW for s in starts):
                            starts.add(max(0, spot - WINDOW // 2))
                if words and place < own:
                    starts.add(rng.randrange(max(1, len(words) - WINDOW + 1)))
                out += [(" ".join(words[s:s + WINDOW]), is_toxic) for s in starts]
            yield pd.DataFrame(out, columns=["words", "is_toxic"])

    return known.select("words", "is_toxic", "place").mapInPandas(cut, "words string, is_toxic boolean")


def fit_field(windows: list[list[str]], labels: list[list[bool]], seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Feature weights and the odds that labels follow each other, from windows with a label for each word."""
    rng, follow = np.random.default_rng(seed), np.zeros((2, 2))
    features = {w: word_features(w) for part in windows for w in part}
    rows = {w: i for i, w in enumerate(features)}
    widest = max(map(len, features.values()))
    grid = np.array([f + [WEIGHTS] * (widest - len(f)) for f in features.values()])  # the last weight stays 0
    weights = np.zeros(WEIGHTS + 1)
    squares, follow_squares = np.full(WEIGHTS + 1, 1e-6), np.full((2, 2), 1e-6)
    ids, marks = np.zeros((len(windows), WINDOW), np.int64), np.zeros((len(windows), WINDOW))
    lengths = np.array([len(p) for p in windows])
    for i, (part, marked) in enumerate(zip(windows, labels, strict=True)):
        ids[i, :len(part)], marks[i, :len(part)] = [rows[w] for w in part], marked
    for _ in range(6):
        for batch in np.array_split(rng.permutation(len(windows)), len(windows) // 256 + 1):
            own, gold, size = ids[batch], marks[batch], lengths[batch]
            inside = np.arange(WINDOW) < size[:, None]
            chance = marginals(weights[grid[own]].sum(axis=2), follow, size)
            slope = np.bincount(grid[own].ravel(), np.repeat(((chance - gold) * inside).ravel(), widest), WEIGHTS + 1)
            slope = slope / len(batch) + 1e-5 * weights
            slope[WEIGHTS] = 0
            squares += slope ** 2
            weights -= 0.3 * slope / np.sqrt(squares)
            # Neighbouring labels, taken as independent given the text: exact where words decide.
            pairs = lambda p: np.einsum("nti,ntj->ij", np.stack([1 - p, p], 2)[:, :-1] * inside[:, 1:, None],
                                        np.stack([1 - p, p], 2)[:, 1:])
            slope = (pairs(chance) - pairs(gold)) / len(batch) + 1e-3 * follow
            slope[0, 0] = 0
            follow_squares += slope ** 2
            follow -= 0.1 * slope / np.sqrt(follow_squares)
    return weights[:WEIGHTS].astype(np.float32), follow


def fit_document(facts: np.ndarray, gold: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The logistic function of a document from facts, labels and what each document counts for."""
    def loss(document: np.ndarray) -> float:
        odds = facts @ document
        return float((counts * (np.logaddexp(0, odds) - gold * odds)).sum() + 5e-3 * document @ document)

    document = np.zeros(4)
    now = loss(document)
    for _ in range(100):  # Newton's method; steps that overshoot are halved
        chance = 1 / (1 + np.exp(-np.clip(facts @ document, -30, 30)))
        slope = facts.T @ (counts * (chance - gold)) + 1e-2 * document
        bend = (facts * (counts * chance * (1 - chance))[:, None]).T @ facts + 1e-2 * np.eye(4)
        step, before = np.linalg.solve(bend, slope), now
        while (now := loss(document - step)) > before and np.abs(step).max() > 1e-9:
            step /= 2
        document = document - step
        if before - now < 1e-9 * max(before, 1):
            break
    return document


def train(docs: DataFrame, labels: DataFrame, toxic_sample: int = TOXIC_SAMPLE, clean_sample: int = CLEAN_SAMPLE,
          id_col: str = "doc_id", text_col: str = "text") -> ToxicityModel:
    """Trains on the documents that ``labels`` (``doc_id``, ``toxic``) covers.

    Words are counted in all of them.  The field learns from windows of about ``toxic_sample`` and ``clean_sample``
    documents, chosen by a hash of the id, and of more documents around words that these hold too seldom.  The driver receives
    windows and a few numbers for each document, no texts.  Rows with a null id, text or label teach nothing.
    """
    marks = labels.select(F.col("doc_id").alias("marked"), (F.col("toxic") == 1).alias("is_toxic")).dropna().distinct()
    marks = F.broadcast(marks) if marks.count() <= BROADCAST_IDS else marks
    known = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("words")).dropna().join(marks, F.col("id") == F.col("marked"))
             .select("words", "is_toxic", (F.pmod(F.xxhash64("marked"), F.lit(1_000_000_007)) / 1_000_000_007).alias("place")))
    counts = stored(word_counts(known))
    n_bad, n_good = next(((r.bad, r.good) for r in counts.where("word IS NULL").collect()), (0, 0))
    if not n_bad or not n_good:  # nothing to tell apart
        weights = np.zeros(WEIGHTS)
        weights[word_features("")[0]] = -10
        return ToxicityModel(weights, np.zeros((2, 2)), np.array([10.0 if n_bad else -10.0, 0, 0, 0]))

    part = {True: min(1.0, toxic_sample / n_bad), False: min(1.0, clean_sample / n_good)}
    most = 1 / max(part.values())  # a higher rate would change the odds between the labels
    listed = toxic_words(counts, n_bad, n_good)
    rates = {w: min(most, max(1.0, WORD_SAMPLE / (a * part[True] + b * part[False]))) for w, (a, b) in listed.items()}
    rows = sorted((r.words, r.is_toxic) for r in windows_around(known, rates, part).collect())
    windows = [words.split() for words, _ in rows]
    marked = [[is_toxic and _plain(w) in listed for w in ws] for ws, (_, is_toxic) in zip(windows, rows, strict=True)]
    weights, follow = fit_field(windows, marked) if windows else (np.zeros(WEIGHTS, np.float32), np.zeros((2, 2)))

    @F.pandas_udf("array<double>")
    def facts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scores = WordScores(weights)
        for texts in batches:
            yield pd.Series([*_document_facts([scores.of(t) for t in texts], follow)[0]])

    sample = known.where(F.col("place") < F.when(F.col("is_toxic"), part[True]).otherwise(part[False]))
    seen = sorted((r.facts, r.is_toxic) for r in sample.select(facts("words").alias("facts"), "is_toxic").collect())
    gold = np.array([is_toxic for _, is_toxic in seen], float)
    document = fit_document(np.array([f for f, _ in seen]).reshape(-1, 4), gold, np.where(gold > 0, 1 / part[True], 1 / part[False]))
    return ToxicityModel(weights, follow, document)


def judged(text: Column, model: ToxicityModel) -> Column:
    """A struct of the document's ``score`` and the ``spans`` (code points, end exclusive) of its toxic words."""

    @F.pandas_udf(f"score double, spans {SPANS}")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = model.scorer()
        for texts in batches:
            scores = [known.of(t) for t in texts]
            facts, found = _document_facts(scores, model.follow)
            chance = 1 / (1 + np.exp(-np.clip(facts @ model.document, -30, 30)))
            spans = [_offsets(t, found[i]) if i in found else [] for i, t in enumerate(texts)]
            yield pd.DataFrame({"score": chance, "spans": spans})

    return judge(text)


def _offsets(text: str, places: np.ndarray) -> list[dict[str, int]]:
    """Where the words at these places stand in the text."""
    spans, at, words = [], 0, text.split()
    wanted = set(places.tolist())
    for i, word in enumerate(words[:int(places[-1]) + 1]):
        at = text.index(word, at)
        if i in wanted:
            spans.append({"start": at, "end": at + len(word)})
        at += len(word)
    return spans


def score_documents(docs: DataFrame, model: ToxicityModel, text_col: str = "text", name: str = "toxicity") -> DataFrame:
    """``docs`` with a struct column of ``score`` and ``spans``; its name gets underscores if it is taken.

    Null, empty and blank texts get the score of a text without a toxic word and no spans.
    """
    return docs.withColumn(free_name(docs, name), judged(F.col(text_col), model))


def held_out(id_col: str = "doc_id") -> Column:
    """True for the fifth of the documents that training never sees."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))


def toxic_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity score, decision and toxic spans of every document, with a model trained on the labelled ones."""
    docs = table(spark, source_dir, "documents")
    model = train(docs.where(~held_out()), table(spark, source_dir, "labels"))
    scored = score_documents(docs.select("doc_id", "text"), model).withColumn("held_out", held_out())
    return scored.select("doc_id", "held_out", "toxicity.score", (F.col("toxicity.score") >= 0.5).cast("int").alias("predicted"),
                         "toxicity.spans")
