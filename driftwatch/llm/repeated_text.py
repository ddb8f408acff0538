"""Remove passages that an earlier document already has, by suffix automata over shards of reference text.

A passage counts from LENGTH words on. A document loses each word that lies in a LENGTH-word
window which a document with a smaller id also holds; the windows of the input decide, not what
is left.

To send every document past an automaton of every shard would cost the square of the corpus. Here
every window has an anchor instead: the smallest, in a random order, of its runs of ANCHOR words.
Equal windows have equal anchors, and neighbouring windows mostly share one, so a text falls into
short fragments by anchor. Anchors that only one text holds are dropped at once. The other
fragments go to the shard of their anchor, each different fragment once, with the smallest id that holds
it. A shard builds a suffix automaton of its fragments, whose states know the smallest id below
them, and streams the fragments through it. An anchor in more than FREQUENT texts could flood a
shard with its many surroundings, so its fragments are single windows, spread by the whole window.

Words are compared by 32-bit hashes within one anchor. Null and blank texts have no words. A
null id counts as larger than all others; rows that repeat an id don't take words from each other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwatch.llm.words import WordHasher, free_name, sequence_hashes
from driftwatch.session import fresh_work_dir

LENGTH = 13
ANCHOR = 5
FREQUENT = 1000
SHARD_FRAGMENTS = 10_000
WORDS_AT_ONCE = 2_000_000
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
NO_ID = (1 << 63) - 1


def anchors(hashed: np.ndarray) -> np.ndarray:
    """The anchor of every window of a text, from its words' hashes."""
    runs = sequence_hashes(hashed, ANCHOR)
    width, done = LENGTH - ANCHOR + 1, 1
    while done < width:
        step = min(done, width - done)
        runs = np.minimum(runs[: len(runs) - step], runs[step:]) if len(runs) > step else runs[:0]
        done += step
    return runs


class SuffixAutomaton:
    """All substrings of the sequences added, each state with the smallest id that holds its strings."""

    def __init__(self) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link, self.size, self.first = [-1], [0], [NO_ID]

    def _state(self, following: dict[int, int], link: int, size: int, first: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.size.append(size)
        self.first.append(first)
        return len(self.next) - 1

    def _split(self, at: int, word: int) -> int:
        """The state for the strings that end in `word` after `at`, cut off from longer ones if need be."""
        old = self.next[at][word]
        if self.size[old] == self.size[at] + 1:
            return old
        new = self._state(self.next[old].copy(), self.link[old], self.size[at] + 1, NO_ID)
        self.link[old] = new
        while at != -1 and self.next[at].get(word) == old:
            self.next[at][word] = new
            at = self.link[at]
        return new

    def add(self, sequence: list[int], owner: int) -> None:
        at = 0
        for word in sequence:
            if word in self.next[at]:
                at = self._split(at, word)
            else:
                new, back = self._state({}, 0, self.size[at] + 1, NO_ID), at
                while back != -1 and word not in self.next[back]:
                    self.next[back][word] = new
                    back = self.link[back]
                if back != -1:
                    self.link[new] = self._split(back, word)
                at = new
            if owner < self.first[at]:
                self.first[at] = owner

    def finish(self) -> None:
        """Strings of a state end wherever those of the states linked to it end."""
        for state in sorted(range(1, len(self.size)), key=self.size.__getitem__, reverse=True):
            self.first[self.link[state]] = min(self.first[self.link[state]], self.first[state])

    def owners(self, sequence: list[int], length: int) -> list[int]:
        """For each window of `length` words, the smallest id that holds it, from the longest match at its end."""
        out, at, matched = [], 0, 0
        for i, word in enumerate(sequence):
            while at and word not in self.next[at]:
                at = self.link[at]
                matched = self.size[at]
            if word in self.next[at]:
                at, matched = self.next[at][word], matched + 1
            while self.size[self.link[at]] >= length:
                at = self.link[at]
                matched = self.size[at]
            if i >= length - 1:
                out.append(self.first[at] if matched >= length else NO_ID)
        return out


def _text_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(anchor, row) for the different anchors of each text."""
    hasher = WordHasher()
    for batch in batches:
        found = [np.unique(anchors(hasher((t.as_py() or "").encode("utf-8", "replace")))) for t in batch["text"]]
        rows = np.repeat(batch["row"].to_numpy(), [len(f) for f in found])
        every = np.concatenate(found).view(np.int64) if found else np.zeros(0, np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(every), pa.array(rows)], ["anchor", "row"])


def _items(lists: pa.ListArray) -> tuple[np.ndarray, pa.Array]:
    """Where each list begins and ends among the items of all lists; a null list has none."""
    ends = np.append(0, np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)))
    return ends, lists.flatten()


def _joined_runs(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of every run, one run after the other."""
    before = np.cumsum(length) - length
    return np.repeat(start - before, length) + np.arange(length.sum())


def _fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(row, id, start, anchor, words) for the runs of windows whose anchor other texts have too."""
    hasher = WordHasher()

    def packed() -> pa.RecordBatch:
        """What has gathered, as one batch."""
        row, own_id, start, key, length, words = (np.concatenate(column) for column in zip(*gathered, strict=True))
        ends = np.append(0, np.cumsum(length * 4)).astype(np.int32)
        data = pa.BinaryArray.from_buffers(pa.binary(), len(start), [None, pa.py_buffer(ends), pa.py_buffer(words)])
        columns = [pa.array(row), pa.array(own_id), pa.array(start.astype(np.int32)), pa.array(key.view(np.int64)), data]
        return pa.RecordBatch.from_arrays(columns, ["row", "id", "start", "anchor", "words"])

    for batch in batches:
        rows, ids = batch["row"].to_numpy(), batch["id"].to_numpy()
        (shared_at, shared), (frequent_at, frequent) = _items(batch["shared"]), _items(batch["frequent"])
        shared, frequent = shared.to_numpy().view(np.uint64), frequent.to_numpy().view(np.uint64)
        gathered, waiting = [], 0
        for i, text in enumerate(batch["text"]):
            hashed = hasher((text.as_py() or "").encode("utf-8", "replace"))
            own = anchors(hashed)
            alone = np.isin(own, frequent[frequent_at[i] : frequent_at[i + 1]])
            cut = np.flatnonzero(np.append(True, own[1:] != own[:-1]) | alone)
            end = np.append(cut[1:], len(own))
            wanted = np.isin(own[cut], shared[shared_at[i] : shared_at[i + 1]])
            start, end, alone = cut[wanted], end[wanted], alone[cut[wanted]]
            key = own[start]
            if alone.any():
                key[alone] = sequence_hashes(hashed, LENGTH)[start[alone]]
            length = end - start + LENGTH - 1
            words = hashed.astype(np.uint32)[_joined_runs(start, length)]
            gathered.append((np.full(len(start), rows[i]), np.full(len(start), ids[i]), start, key, length, words))
            waiting += len(words)
            if waiting > WORDS_AT_ONCE:
                yield packed()
                gathered, waiting = [], 0
        if gathered:
            yield packed()


def _shard_owners(shard: pd.DataFrame) -> pd.DataFrame:
    automaton = SuffixAutomaton()
    sequences = [np.frombuffer(w, np.uint32).tolist() for w in shard["words"]]
    for sequence, owner in zip(sequences, shard["first"], strict=True):
        automaton.add(sequence, owner)
    automaton.finish()
    owners = [automaton.owners(sequence, LENGTH) for sequence in sequences]
    earlier = [min(o) < last for o, last in zip(owners, shard["last"], strict=True)]
    return pd.DataFrame({"fragment": shard["fragment"], "owners": owners})[earlier]


def kept_parts(data: bytes, windows: np.ndarray, hasher: WordHasher) -> tuple[int, int, list[bytes]]:
    """Number of words, number of words in the given windows, and the text between these."""
    start, end = hasher.bounds(data)
    if not len(windows):
        return len(start), 0, [data]
    change = np.zeros(len(start) + 1, np.int64)
    change[windows] += 1
    change[windows + LENGTH] -= 1
    gone = np.cumsum(change[:-1]) > 0
    edge = np.flatnonzero(np.diff(gone, prepend=False, append=False))
    first, last = start[edge[::2]].tolist(), end[edge[1::2] - 1].tolist()
    return len(start), int(gone.sum()), [data[a:b] for a, b in zip([0, *last], [*first, len(data)], strict=True)]


def _keyed(docs: DataFrame, row: str = "row", own: str = "id") -> DataFrame:
    """Adds a key of id and text, and the id that counts, under the names given."""
    return docs.withColumns({
        own: F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)), row: F.xxhash64(F.col("doc_id").cast("long"), "text")
    })


def _stored(frame: DataFrame, name: str) -> DataFrame:
    """The frame written as a table in the shared work folder and read back.

    Spark keeps shuffle files until the driver next collects garbage; those of a step that is
    written are dropped at once, so the steps' files don't add up.
    """
    spark = frame.sparkSession
    path = f"{fresh_work_dir(spark, name)}/table"
    before = spark.conf.get(DROP_SHUFFLES)
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        frame.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(DROP_SHUFFLES, before)
    return spark.read.schema(frame.schema).parquet(path)


def repeated_spans(docs: DataFrame) -> DataFrame:
    """row (the key of id and text) and spans (start, owners) of the texts that repeat another one."""
    keyed = _keyed(docs.select("doc_id", "text"))
    pairs = keyed.select("text", "row").mapInArrow(_text_anchors, "anchor long, row long")
    shared = pairs.groupBy("anchor").count().filter("count > 1")
    frequent = F.when(F.col("count") > FREQUENT, F.col("anchor"))
    lists = pairs.join(shared, "anchor").groupBy("row").agg(
        F.collect_set("anchor").alias("shared"), F.collect_set(frequent).alias("frequent")
    )
    found = _stored(
        keyed.join(lists, "row").select("row", "id", "text", "shared", "frequent").mapInArrow(
            _fragments, "row long, id long, start int, anchor long, words binary"
        ).withColumn("fragment", F.xxhash64("anchor", "words")),
        "fragments",
    )
    different = found.groupBy("anchor", "fragment", "words").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    shards = max(1, found.count() // SHARD_FRAGMENTS)
    owners = different.withColumn("shard", F.pmod("anchor", F.lit(shards))).groupBy("shard").applyInPandas(
        _shard_owners, "fragment long, owners array<long>"
    )
    spans = found.select("row", "id", "start", "fragment").join(owners, "fragment").filter(
        F.array_min("owners") < F.col("id")
    ).groupBy("row").agg(F.collect_set(F.struct("start", "owners")).alias("spans"))
    return _stored(spans, "repeats")


def _kept(batch: pa.RecordBatch, own: str, spans: str) -> Iterator[tuple[int, int, list[bytes]]]:
    """`kept_parts` of each text, without the windows that a smaller id holds."""
    hasher = WordHasher()
    span_at, found = _items(batch[spans])
    window_at, owners = _items(found.field("owners"))
    windows = _joined_runs(found.field("start").to_numpy(), np.diff(window_at))
    text_at, owners, ids = window_at[span_at], owners.to_numpy(), batch[own].to_numpy()
    for i, text in enumerate(batch["text"]):
        here = slice(text_at[i], text_at[i + 1])
        yield kept_parts((text.as_py() or "").encode("utf-8", "replace"), windows[here][owners[here] < ids[i]], hasher)


def repeat_digests(docs: DataFrame) -> DataFrame:
    """Per document: its words, the words removed, and a digest of those kept, joined by single spaces."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (n, gone, hashlib.sha256(b" ".join(b" ".join(parts).split())).hexdigest())
                for n, gone, parts in _kept(batch, "id", "spans")
            ]
            columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate((pa.int64(), pa.int64(), pa.string()))]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], names)

    names = ["doc_id", "n_words", "n_removed", "kept_sha256"]
    rows = _keyed(docs.select(F.col("doc_id").cast("long"), "text")).join(repeated_spans(docs), "row", "left")
    return rows.select("doc_id", "text", "id", "spans").mapInArrow(
        run, "doc_id long, n_words long, n_removed long, kept_sha256 string"
    )


def drop_repeats(docs: DataFrame) -> DataFrame:
    """The documents without repeated passages; columns as they came. A null text stays null."""
    row, own, spans = (free_name(docs, n) for n in ("row", "id", "spans"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [
                b"".join([*(p.rstrip(b" \t") for p in parts[:-1]), parts[-1]]).decode() if gone else text.as_py()
                for text, (_, gone, parts) in zip(batch["text"], _kept(batch, own, spans), strict=True)
            ]
            text = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays([text if c == "text" else batch[c] for c in names], names)

    names = docs.columns
    found = repeated_spans(docs).toDF(row, spans)
    return _keyed(docs, row, own).join(found, row, "left").mapInArrow(run, docs.schema)


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document lie in passages of 13 words or more that an earlier document has."""
    return repeat_digests(spark.read.parquet(f"{sf_dir}/documents.parquet"))
