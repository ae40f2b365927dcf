"""Language identification by sparse multinomial logistic regression.

A text is its character n-grams of one to three characters, hashed, weighted by frequency and
inverse document frequency.  Weights are trained online by following the regularised leader with an
elastic-net penalty, which leaves most of them at zero; a temperature then makes the
probabilities match how often the model is right on labelled texts it did not train on.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.llm.storage import table

BITS = 16
ORDERS = 3
UNKNOWN = "und"
# Bounds of the training sample: documents over all languages, and characters of one of them.
SAMPLE = 8000
LONGEST_SAMPLED = 100_000
# Characters hashed at a time, which bounds the memory that a long text needs.
BLOCK = 1 << 20
LEARNING_RATE, L1, L2, EPOCHS, SCALE = 0.5, 0.02, 0.5, 2, 30.0


def ngrams(text: str) -> Iterator[np.ndarray]:
    """Hashed n-grams of a text in blocks; all that isn't a letter of some script counts as a space."""
    text = text.lower()
    for at in range(0, len(text), BLOCK):
        c = np.frombuffer(text[at:at + BLOCK + ORDERS - 1].encode("utf-32-le", "replace"), "<u4")
        c = np.where((c < 97) | (c > 122) & (c < 170), np.uint32(32), c)
        mixed, keep = np.zeros(len(c), np.uint32), min(BLOCK, len(text) - at)
        for n in range(ORDERS):
            mixed = (mixed[:len(c) - n] ^ c[n:]) * np.uint32(0x9E3779B1) + np.uint32(n + 1)
            if len(mixed):
                yield (mixed[:keep] ^ mixed[:keep] >> np.uint32(15)) * np.uint32(0x85EBCA77) >> np.uint32(32 - BITS)


@dataclass
class LanguageModel:
    """``weights[g]`` adds to the score of each language for one n-gram of a text, by its share."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def scores(self, text: str) -> np.ndarray:
        total, count = np.zeros(len(self.languages)), 0
        for grams in ngrams(text):
            found = np.bincount(grams, minlength=1 << BITS) if len(grams) > 1 << BITS else None
            total += self.weights[grams].sum(axis=0, dtype=np.float64) if found is None else found @ self.weights
            count += len(grams)
        return self.bias + total / max(count, 1)

    def probabilities(self, text: str) -> np.ndarray:
        return softmax(self.scores(text) / self.temperature)


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def document_frequencies(docs: DataFrame, text_col: str = "text") -> tuple[np.ndarray, int]:
    """In how many documents each hashed n-gram occurs, over the whole table, and how many documents have text.

    Every task sends one number an n-gram, 2^16 at most, and sums of these come to the driver.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, total = np.zeros(1 << BITS, np.int64), 0
        for batch in batches:
            for text in batch["text"]:
                seen = np.zeros(1 << BITS, bool)
                for grams in ngrams(text):
                    seen[grams] = True
                found[np.flatnonzero(seen)] += 1
                total += 1
        used = np.flatnonzero(found)
        yield pd.DataFrame({"gram": np.append(used, -1), "docs": np.append(found[used], total)})

    texts = docs.select(F.col(text_col).alias("text")).where("text is not null")
    rows = texts.mapInPandas(count, "gram int, docs long").groupBy("gram").agg(F.sum("docs").alias("docs")).collect()
    result = np.zeros((1 << BITS) + 1, np.int64)
    for gram, n in rows:
        result[gram] = n
    return result[:-1], int(result[-1])


def fit(texts: list[str], labels: list[str], idf: np.ndarray, seed: int = 3) -> LanguageModel:
    """Trains on four fifths of the texts and sets the temperature on the rest."""
    languages = sorted(set(labels))
    order = np.random.default_rng(seed).permutation(len(texts))
    tuned, trained = order[:len(order) // 5], order[len(order) // 5:]
    if len(languages) < 2:
        return LanguageModel(languages, np.zeros((1 << BITS, len(languages)), np.float32), np.zeros(len(languages)))
    gold = np.eye(len(languages))[[languages.index(x) for x in labels]]
    # The follow-the-regularised-leader state; row 2^BITS is the bias.
    z, n = np.zeros(((1 << BITS) + 1, len(languages))), np.zeros(((1 << BITS) + 1, len(languages)))

    def leader(rows: np.ndarray | slice) -> np.ndarray:
        pull = np.sign(z[rows]) * np.maximum(np.abs(z[rows]) - L1, 0)
        return -pull / ((1 + np.sqrt(n[rows])) / LEARNING_RATE + L2)

    for _ in range(EPOCHS):
        for i in trained:
            counts = np.bincount(np.concatenate([*ngrams(texts[i]), np.zeros(0, np.int64)]).astype(np.int64), minlength=1 << BITS)
            rows = np.flatnonzero(counts)
            x = np.append(SCALE * idf[rows] * counts[rows] / max(counts.sum(), 1), 1.0)
            rows = np.append(rows, 1 << BITS)
            w = leader(rows)
            slope = x[:, None] * (softmax(x @ w) - gold[i])
            grown = n[rows] + slope ** 2
            z[rows] += slope - (np.sqrt(grown) - np.sqrt(n[rows])) / LEARNING_RATE * w
            n[rows] = grown
    w = leader(slice(None))
    model = LanguageModel(languages, (SCALE * idf[:, None] * w[:-1]).astype(np.float32), w[-1])
    if len(tuned):
        scores, right = np.array([model.scores(texts[i]) for i in tuned]), gold[tuned] > 0
        loss = lambda t: -np.log(softmax(scores / t)[right] + 1e-12).mean()
        model.temperature = min(np.geomspace(0.02, 20, 120), key=loss)
    return model


def train(docs: DataFrame, sample: int = SAMPLE, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Trains on the documents with text and language.

    Document frequencies come from all of them, weights from about ``sample`` documents of up to ``LONGEST_SAMPLED``
    characters, as many different ones of each language where it has them, chosen by a hash of the text.
    """
    known = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    # Copies of a text share its hash, so they are counted and taken once.
    sizes = {r.lang: max(r.different, 1) for r in known.groupBy("lang").agg(F.approx_count_distinct(F.xxhash64("text")).alias("different")).collect()}
    if not sizes:
        return LanguageModel([], np.zeros((1 << BITS, 0), np.float32), np.zeros(0))
    frequency, total = document_frequencies(known)
    idf = np.log((1 + total) / (1 + frequency)) + 0.1
    part = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, sample / len(sizes) / n))])
    place = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1e6
    rows = known.where((F.length("text") <= LONGEST_SAMPLED) & (place < part[F.col("lang")])).distinct().collect()
    rows.sort()
    return fit([r.text for r in rows], [r.lang for r in rows], idf)


def identified(text: Column, model: LanguageModel) -> Column:
    """A struct of the language (``lang``) and its calibrated probability (``score``).

    A null text and one without a letter are ``und`` with score 0.
    """

    @F.pandas_udf("lang string, score double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text in texts:
                chance = model.probabilities(text) if text is not None and model.languages else None
                rows.append((UNKNOWN, 0.0) if chance is None else (model.languages[chance.argmax()], float(chance.max())))
            yield pd.DataFrame(rows, columns=["lang", "score"])

    return identify(F.when(text.rlike(r"\p{L}"), text))


def held_out(id_col: str = "doc_id") -> Column:
    """True for the third of the documents that training never sees."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document of the folder, with a model trained on two thirds of them."""
    docs = table(spark, source_dir, "documents")
    model = train(docs.where(~held_out()))
    return (docs.select("doc_id", held_out().alias("held_out"), identified(F.col("text"), model).alias("l"))
            .select("doc_id", "held_out", F.col("l.lang").alias("lang_pred"), "l.score"))
