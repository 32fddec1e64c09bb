"""Toxicity by multiple-instance learning: sentence scores trained from labels of whole documents.

A document counts as toxic if at least one of its sentences is. Each sentence gets a probability from its
words, and the document's is their noisy-or: one minus the product of all chances to be harmless. Training
on document labels alone therefore teaches the model which sentences are to blame, and it can name them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.llm.texts import documents, each, map_texts, utf8

#: Rows a model is fitted on at most, and the longest text among them in bytes: they go to the driver.
TRAIN_DOCS = 6_000
TRAIN_BYTES = 20_000
#: Documents that must hold a feature before it gets a weight.
MIN_DOCS = 4
#: Log-odds that a sentence without telling words is toxic. Fixed, so that length alone condemns no text.
QUIET = -11.0
STEPS = 300
RATE = 0.1
#: How strongly weights are drawn to where the counts of their feature put them.
TETHER = 1e-3
#: Standard errors taken off a feature's log-odds before they count as evidence, and the weight that each unit left gives.
ERRORS = 3.0
EVIDENCE = 3.0

#: Leading bytes of a word that count as features beside the word itself, so that its other forms are known too.
STEMS = (4, 5, 6)

#: Keeps letters, digits and all bytes beyond ASCII, in lower case; ends of sentences become line feeds.
PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 or c == 39
              else 10 if c in b".!?\n" else 32 for c in range(256))


def traits(word: bytes) -> list[bytes]:
    """A word's features: itself, and its longer stems, marked by a star."""
    return [word, *(word[:n] + b"*" for n in STEMS if len(word) >= n)]


class WordWeights(dict):
    """The summed weight of each word's features, worked out once for each word; emptied when full."""

    def __init__(self, weights: dict[bytes, float], most: int = 300_000):
        super().__init__()
        self.weights, self.most = weights, most

    def __missing__(self, word: bytes) -> float:
        if len(self) >= self.most:
            self.clear()
        self[word] = total = sum(self.weights.get(x, 0.0) for x in traits(word))
        return total


@dataclass(frozen=True)
class SentenceModel:
    """Weights of telling features, and the chance that a text is toxic for reasons no sentence shows."""

    weights: dict[bytes, float]
    leak: float
    quiet: float = QUIET

    def scorer(self) -> Callable[[bytes], tuple[float, list[str]]]:
        """A function from a text to its probability to be toxic and the sentences that more likely are than not."""
        weight = WordWeights(self.weights).__getitem__
        plain_sentence = -np.log1p(np.exp(self.quiet))

        def score(text: bytes) -> tuple[float, list[str]]:
            log, at, blamed = np.log1p(-self.leak), 0, []
            for sentence in text.translate(PLAIN).split(b"\n"):
                if total := sum(map(weight, sentence.split())):
                    harmless = -np.logaddexp(0.0, self.quiet + total)
                    log += harmless
                    if harmless < -np.log(2):
                        blamed.append(text[at : at + len(sentence)].decode("utf-8", "replace").strip())
                elif sentence:
                    log += plain_sentence
                at += len(sentence) + 1
            return float(-np.expm1(log)), blamed

        return score


def fit(texts: list[bytes], toxic: list[int], steps: int = STEPS, rate: float = RATE, tether: float = TETHER,
        min_docs: int = MIN_DOCS, quiet: float = QUIET) -> SentenceModel:
    """Fit a model to labelled texts by proximal gradient steps on the likelihood of the noisy-or.

    Words start from the log-odds of documents that hold them, so that the first steps already single out
    sentences. Toxic words often stand together, where one of them explains the label and the others would get no weight.
    Each weight is therefore drawn to what the counts of its feature prove alone, which is nothing for most. Without a toxic or without a harmless text the model knows the smoothed share only.
    """
    y = np.array(toxic, float)
    leak = (y.sum() + 0.5) / (len(y) + 1) if len(y) else 0.5
    # Each word is held once, as a number with its features; a text is the numbers of its words, by sentence.
    number: dict[bytes, int] = defaultdict(lambda: len(number))
    plain = [[np.fromiter(map(number.__getitem__, s.split()), np.int32) for s in text.translate(PLAIN).split(b"\n")] for text in texts]
    feature: dict[bytes, int] = defaultdict(lambda: len(feature))
    features = [[feature[x] for x in traits(word)] for word in number]
    counts, bad = np.zeros(len(feature)), np.zeros(len(feature))
    for doc, label in zip(plain, toxic, strict=True):
        held = list({f for word in np.unique(np.concatenate(doc)).tolist() for f in features[word]})
        counts[held] += 1
        bad[held] += label
    positives, negatives = y.sum(), len(y) - y.sum()
    if not positives or not negatives:
        return SentenceModel({}, float(min(leak, 0.99)), quiet)
    odds = np.log((bad + 0.5) / (positives + 1)) - np.log((counts - bad + 0.5) / (negatives + 1))
    error = np.sqrt(1 / (bad + 0.5) + 1 / (counts - bad + 0.5))
    # A feature is a candidate if its odds stand out by over two standard errors.
    chosen = np.flatnonzero((counts >= min_docs) & (odds > 2 * error))
    proven = EVIDENCE * np.maximum(odds - ERRORS * error, 0.0)[chosen]
    place = {f: i for i, f in enumerate(chosen.tolist())}
    telling = [[place[f] for f in some if f in place] for some in features]
    doc_of, word_of, sentence_of, n = [], [], [], 0
    for d, doc in enumerate(plain):
        for sentence in doc:
            if ids := [f for word in sentence.tolist() for f in telling[word]]:
                word_of += ids
                sentence_of += [n] * len(ids)
                doc_of.append(d)
                n += 1
    word, sentence, doc = (np.array(x, np.int64) for x in (word_of, sentence_of, doc_of))
    names = list(feature)
    words, w = [names[f] for f in chosen], odds[chosen] - quiet / 2
    bias, mean, square = np.log(leak / (1 - leak)) - 1.0, np.zeros(len(w) + 1), np.zeros(len(w) + 1)
    for step in range(1, steps + 1):
        z = quiet + np.bincount(sentence, w[word], n)
        leaked = 1 / (1 + np.exp(-bias))
        log = np.log1p(-leaked) - np.bincount(doc, np.logaddexp(0, z), len(y))
        chance = np.clip(-np.expm1(log), 1e-9, 1)
        pull = np.where(y > 0, -(1 - chance) / chance, 1.0)  # of the loss, on each sum of logs
        p = 1 / (1 + np.exp(-z))
        slope = np.append(np.bincount(word, (pull[doc] * p)[sentence], len(w)), (pull * leaked).sum()) / len(y)
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        # No step exceeds the rate by much, however flat the loss has become.
        scale = rate / (np.sqrt(square / (1 - 0.99**step)) + tether)
        move = scale * mean / (1 - 0.9**step)
        bias -= move[-1]
        away = w - move[:-1] - proven
        w = np.maximum(proven + np.sign(away) * np.maximum(np.abs(away) - scale[:-1] * tether, 0.0), 0.0)
    kept = {x: float(v) for x, v in zip(words, w, strict=True) if v > 0}
    return SentenceModel(kept, float(1 / (1 + np.exp(-bias))), quiet)


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", usable: Column | None = None,
          most: int = TRAIN_DOCS, longest: int = TRAIN_BYTES) -> SentenceModel:
    """Fit a model to at most ``most`` labelled documents of up to ``longest`` bytes, chosen by a hash of their id.

    ``usable`` limits the labels that may be seen. Unlabelled rows and rows without id are not used; of an id
    with several labels, the largest counts.
    """
    seen = labels.where(usable) if usable is not None else labels
    chosen = (seen.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.max(label).cast("int").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    texts = docs.select("doc_id", utf8().alias("text")).where(F.length("text") <= longest)
    rows = texts.join(F.broadcast(chosen), "doc_id").select("text", "label").limit(most).collect()
    return fit([bytes(r.text) for r in rows], [r.label for r in rows])


def toxic_sentences(docs: DataFrame, model: SentenceModel, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep``, ``score`` (0 to 1) and ``sentences``, the offending ones, for every whole text.

    A null or empty text gets the model's base chance and no sentences. Every row of ``docs`` gives a row;
    only ``keep`` and ``text`` are read.
    """
    return map_texts(documents(docs, keep), {"score": "double", "sentences": "array<string>"},
                     lambda: each(model.scorer()))
