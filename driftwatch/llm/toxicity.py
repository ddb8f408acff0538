"""Toxicity of documents: a bidirectional recurrent network scores overlapping windows; the worst one decides.

Labels name whole documents, while a few words in one place make a document toxic. Training
therefore picks windows: of each toxic document the one that looks worst so far, of each clean
document the worst ones and some others. The first pick goes by how much more often a word stands
in toxic documents. The worst window's log-odds are then turned into a probability by a
logistic fit on labelled documents kept aside for it.

Training reads a bounded sample: at most SAMPLE labelled documents of each class, none longer than
MAX_CHARS. Scoring reads every whole text. Null and empty texts count as a window without
words. Without labels of both classes every document scores 0.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwatch.llm.gru import Network, Vocabulary, cut_windows, plain

SAMPLE = {1: 2500, 0: 5000}
MAX_CHARS = 20_000
THRESHOLD = 0.3
ROUNDS = 6
BATCH = 128
LEAST_STEPS = 40  # in each round, however few the windows
KEPT_WORDS = 300_000
WINDOWS_AT_ONCE = 16_384


def held_out(doc_id) -> F.Column:
    """Documents whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame) -> list[tuple[str, int]]:
    """Texts and labels to learn from, chosen by a hash of the id."""
    usable = labels.filter(F.col("doc_id").isNotNull() & ~held_out("doc_id")).select("doc_id", "toxic").distinct()
    chosen = [usable.filter(F.col("toxic") == c).orderBy(F.xxhash64("doc_id")).limit(n) for c, n in SAMPLE.items()]
    found = docs.select("doc_id", "text").filter(F.length("text") <= MAX_CHARS).join(
        F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id"
    )
    return sorted((r["text"], int(r["toxic"])) for r in found.collect())


def train(sample: list[tuple[str, int]], seed: int = 0) -> tuple[Network, float, float] | None:
    """The network, and slope and offset that turn a document's worst log-odds into a probability's."""
    y = np.array([label for _, label in sample])
    if len(set(y.tolist())) < 2:
        return None
    draw, vocabulary, network = np.random.default_rng(seed), Vocabulary(), Network(seed)
    texts = [vocabulary.numbers(plain(text)) for text, _ in sample]
    word, chars, n = vocabulary.rows_of_fresh()
    first_char = np.cumsum(n) - n
    windows = [cut_windows(t) for t in texts]
    owner, every = np.repeat(np.arange(len(y)), [len(w) for w in windows]), np.concatenate(windows)
    first = np.cumsum([0, *(len(w) for w in windows)])
    aside = draw.random(len(y)) < 0.2

    seen = np.zeros((2, len(word) + 1))
    for text, label, out in zip(texts, y, aside, strict=True):
        if not out:
            seen[label, np.unique(text)] += 1
    odds = np.log((seen[1] + 0.3) / (y[~aside].sum() + 1)) - np.log((seen[0] + 0.3) / ((1 - y[~aside]).sum() + 1))
    odds[-1] = -9
    looks = np.sort(odds[every], axis=1)[:, -3:].sum(axis=1)

    for turn in range(ROUNDS):
        picked, marks = [], []
        for i in np.flatnonzero(~aside):
            order = first[i] + np.argsort(-looks[first[i] : first[i + 1]])
            take = order[:1] if y[i] else np.unique(np.append(order[:2], draw.choice(order, 1)))
            picked.append(take)
            marks.append(np.full(len(take), y[i]))
        picked, marks = np.concatenate(picked), np.concatenate(marks).astype(np.float32)
        passes = max(1, LEAST_STEPS * BATCH // len(picked))
        order = np.concatenate([draw.permutation(len(picked)) for _ in range(passes)])
        for at in range(0, len(order), BATCH):
            part = every[picked[order[at : at + BATCH]]].T
            used, inverse = np.unique(part, return_inverse=True)
            used, inverse = np.maximum(used, 0), inverse.reshape(part.shape)
            its_chars = chars[np.repeat(first_char[used] - np.cumsum(n[used]) + n[used], n[used]) + np.arange(n[used].sum())]
            network.learn(
                (word[used], its_chars, n[used]), inverse, (part >= 0).astype(np.float32), marks[order[at : at + BATCH]],
                0.01 / (1 + turn),
            )
        looks = network.scores(network.projected(network.inputs(word, chars, n)), every) if len(word) else looks
    worst = np.maximum.reduceat(looks, first[:-1]).astype(float)
    use = aside if len(set(y[aside].tolist())) == 2 else ~aside
    slope, offset = _logistic(np.clip(worst[use], -12, 12), y[use])
    return network, slope, offset


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset by Newton steps, held near 1 and 0 where few rows speak."""
    w, a = np.array([1.0, 0.0]), np.stack([x, np.ones_like(x)], axis=1)
    for _ in range(25):
        q = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        slope = a.T @ (q - y) + (w - [1.0, 0.0])
        w = w - np.linalg.solve((a * (q * (1 - q))[:, None]).T @ a + np.eye(2), slope)
    return max(float(w[0]), 0.05), float(w[1])


def score_texts(docs: DataFrame, model: tuple[Network, float, float] | None) -> DataFrame:
    """doc_id and score of every document."""
    if model is None:
        return docs.select(F.col("doc_id").cast("long"), F.lit(0.0).alias("score"))
    network, slope, offset = model
    weights = docs.sparkSession.sparkContext.broadcast((network.p, slope, offset))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = Network.__new__(Network)
        net.p, slope, offset = weights.value
        vocabulary, table = Vocabulary(), np.zeros((0, 48), np.float32)

        def worst(windows: list[np.ndarray]) -> np.ndarray:
            nonlocal table
            if vocabulary.fresh:
                table = np.vstack([table, net.projected(net.inputs(*vocabulary.rows_of_fresh()))])
            known = table if len(table) else np.zeros((1, 48), np.float32)
            scores = net.scores(known, np.concatenate(windows))
            return np.maximum.reduceat(scores, np.cumsum([0, *(len(w) for w in windows[:-1])]))

        for batch in batches:
            found, waiting = [], []
            for text in batch["text"]:
                waiting.append(cut_windows(vocabulary.numbers(plain(text.as_py()))))
                if sum(map(len, waiting)) >= WINDOWS_AT_ONCE:
                    found.append(worst(waiting))
                    waiting = []
                    if len(vocabulary.known) > KEPT_WORDS:
                        vocabulary, table = Vocabulary(), np.zeros((0, 48), np.float32)
            if waiting:
                found.append(worst(waiting))
            x = np.concatenate(found).astype(float) if found else np.zeros(0)
            score = 1 / (1 + np.exp(-np.clip(slope * np.clip(x, -12, 12) + offset, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(score)], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score of every document, and whether it reaches the threshold."""
    docs, labels = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "labels"))
    scored = score_texts(docs, train(labelled_sample(docs, labels)))
    return scored.select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
