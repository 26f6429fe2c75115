"""Language-model scores by prediction by partial matching.

The model predicts each byte from the five before it. Where a context has
not seen a byte, it escapes to the next shorter one, which leaves out the
bytes that the longer context would have given (symbol exclusion). Escape
probabilities follow method C: the number of distinct followers over all
followers plus that number. Counts come from all training documents.

Beside it stands a plain word model with add-one smoothing. Contexts and
vocabulary grow with the corpus and are never sent whole: each task deals its
documents into blocks as it reads them, and each block gets the counts of just the words, and the
probabilities of just the runs of bytes, that it holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthlake.llm.bytes_np import _IS_SPACE, _LOWER, encoded_slices
from hearthlake.session import materialize, ship_package

# Bytes of context.
ORDER = 5
# The end of a text and what stands before its start; UTF-8 has neither byte.
_END, _BEFORE = b"\xff", b"\xfe"
# Characters of text in a block; a block is scored by one task.
BLOCK_CHARS = 32_000_000
# Texts (rows packed into one value), words or runs of a block.
BLOCKS = "block bigint, texts binary, word binary, run bigint, n bigint"
# Runs and words found in slices of a block are added to its own when there are so many.
MERGED_RUNS = 500_000
# Stands for the end of a text in the word counts; no word can be a line break.
END_WORD = b"\n"


def byte_runs(blobs: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The run of six bytes that ends at each byte and end of the texts, as a
    number, and where each text's runs end."""
    before = _BEFORE * ORDER
    data = np.frombuffer(before + (_END + before).join(blobs) + _END, np.uint8)
    runs = data.astype(np.int64)
    for back in range(1, ORDER + 1):
        runs[back:] += data[:-back].astype(np.int64) << (8 * back)
    return runs[data != _BEFORE[0]], np.cumsum([len(b) + 1 for b in blobs])


def tokens(blobs: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """The words of the texts, each text's followed by :data:`END_WORD`, and
    where each text's tokens end."""
    data = np.frombuffer(END_WORD.join(blobs) + END_WORD, np.uint8)
    blank = _IS_SPACE[data]
    closing = np.zeros(len(data), bool)
    closing[np.cumsum([len(b) + 1 for b in blobs]) - 1] = True
    kept = ~blank | closing
    last = kept & (closing | np.append(blank[1:], True))
    offsets = np.concatenate([[0], np.cumsum(kept)[last]]).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data[kept])])
    return words, np.cumsum(last)[closing]


def values_of(wanted: np.ndarray, keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The value of each wanted key, all of which are among the sorted ``keys``."""
    # Keys looked up once each and in order are found several times as fast.
    order = np.argsort(wanted)
    ordered = wanted[order]
    first = np.diff(ordered, prepend=-1) != 0
    found = np.empty(len(wanted), values.dtype)
    found[order] = values[np.searchsorted(keys, ordered[first])][np.cumsum(first) - 1]
    return found


def code_lengths(runs: np.ndarray, counts: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """log10 probability of the last byte of each distinct run after the others.

    ``counts`` says how often each run occurred. With a run, all that occurred
    with the same two bytes before the last must be given. ``pairs`` counts
    how often each byte (column) followed each other one (row).
    """
    byte, last = runs & 255, runs >> 8 & 255
    single = pairs.sum(axis=0)
    chance, escape = np.zeros(len(runs)), np.ones(len(runs))
    # Of the next longer context: its followers, and per run a function that
    # adds up what these followers have in the present context.
    longer, add_up = np.zeros(len(runs)), lambda own: np.zeros(len(runs))
    for order in range(ORDER, -1, -1):
        if order > 1:
            keys, first, at = np.unique(runs & ((1 << 8 * (order + 1)) - 1), return_index=True, return_inverse=True)
            seen = np.bincount(at, counts)
            context = np.cumsum(np.diff(keys >> 8, prepend=-1) != 0) - 1
            own, group = seen[at], context[at]
            total, distinct = np.bincount(context, seen)[group], np.bincount(context, seen > 0)[group]
            following = lambda shorter, c=context, f=first, s=seen, g=group: np.bincount(c, np.where(s > 0, shorter[f], 0))[g]
        elif order == 1:
            own, total, distinct = pairs[last, byte], pairs.sum(axis=1)[last], (pairs > 0).sum(axis=1)[last]
            following = lambda shorter: ((pairs > 0) @ single)[last]
        else:
            own, total, distinct = single[byte], single.sum(), (single > 0).sum()
        new = distinct - longer
        whole = np.maximum(total - add_up(own) + new, 1)
        chance = np.where((chance == 0) & (own > 0), escape * own / whole, chance)
        escape = np.where(new > 0, escape * new / whole, escape)
        longer, add_up = distinct, following
    chance = np.where(chance == 0, escape / max(256 - (single > 0).sum(), 1), chance)
    return np.log10(np.maximum(chance, 1e-30))


def _run_logs(counts: DataFrame) -> DataFrame:
    """(run, log) for every distinct run in the rows (run, n)."""
    totals = materialize(counts.groupBy("run").agg(F.sum("n").alias("n")))
    pairs = np.zeros((256, 256))
    for row in totals.groupBy(F.col("run").bitwiseAND(0xFFFF).alias("pair")).agg(F.sum("n").alias("n")).collect():
        pairs[row.pair >> 8, row.pair & 255] = row.n
    shared = counts.sparkSession.sparkContext.broadcast(pairs)

    def logs(part: pd.DataFrame) -> pd.DataFrame:
        runs = part["run"].to_numpy(np.int64)
        return pd.DataFrame({"run": runs, "log": code_lengths(runs, part["n"].to_numpy(float), shared.value).astype(np.float32)})

    near = F.shiftright("run", 8).bitwiseAND(0xFFFF)
    return totals.groupBy(near.alias("near")).applyInPandas(logs, "run bigint, log float")


class _Counts:
    """Words and runs of a block of texts, with how often those to learn from have them."""

    def __init__(self):
        self.chars = 0
        self.words, self.seen = pa.array([], pa.binary()), np.zeros(0, np.int64)
        self.new_words: list[tuple[pa.Array, np.ndarray]] = []
        self.runs, self.times = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.new: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, blobs: list[bytes], learned: bool) -> None:
        words, seen = tokens(blobs)[0].value_counts().flatten()
        self.new_words.append((words, seen.to_numpy() * int(learned)))
        if sum(len(words) for words, _ in self.new_words) > max(len(self.words), MERGED_RUNS):
            self.merge_words()
        runs, times = np.unique(byte_runs(blobs)[0], return_counts=True)
        self.new.append((runs, times * int(learned)))
        if sum(len(runs) for runs, _ in self.new) > max(len(self.runs), MERGED_RUNS):
            self.merge_runs()

    def merge_words(self) -> None:
        words = pa.concat_arrays([self.words, *[words for words, _ in self.new_words]]).dictionary_encode()
        seen = np.concatenate([self.seen, *[seen for _, seen in self.new_words]])
        sums = np.bincount(words.indices.to_numpy(), seen, len(words.dictionary)).astype(np.int64)
        self.words, self.seen, self.new_words = words.dictionary, sums, []
        pa.default_memory_pool().release_unused()

    def merge_runs(self) -> None:
        runs = np.concatenate([self.runs, *[runs for runs, _ in self.new]])
        times = np.concatenate([self.times, *[times for _, times in self.new]])
        order = np.argsort(runs, kind="stable")
        runs = runs[order]
        first = np.flatnonzero(np.diff(runs, prepend=-1))
        self.runs, self.times, self.new = runs[first], np.add.reduceat(times[order], first), []


def _block_rows(block: int, **columns: pa.Array) -> pa.RecordBatch:
    """Rows of :data:`BLOCKS`, null in the columns that are not given."""
    size = len(next(iter(columns.values())))
    kinds = {"texts": pa.binary(), "word": pa.binary(), "run": pa.int64(), "n": pa.int64()}
    arrays = [columns[c] if c in columns else pa.nulls(size, kind) for c, kind in kinds.items()]
    return pa.record_batch([pa.array(np.full(size, block, np.int64)), *arrays], names=["block", *kinds])


def _into_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deal the texts of a task into blocks: their rows, some together as one
    compressed value, and the counts of each block."""
    block = TaskContext.get().partitionId() << 32
    counts = _Counts()

    def counted() -> Iterator[pa.RecordBatch]:
        counts.merge_words()
        counts.merge_runs()
        yield _block_rows(block, word=counts.words, n=pa.array(counts.seen))
        yield _block_rows(block, run=pa.array(counts.runs), n=pa.array(counts.times))
        pa.default_memory_pool().release_unused()

    for batch in batches:
        start = 0
        for blobs in encoded_slices(text.as_py() for text in batch.column("text")):
            rows = batch.slice(start, len(blobs))
            start += len(blobs)
            yield _block_rows(block, texts=pa.array([_packed(rows)], pa.binary()))
            blobs = [b.translate(_LOWER) for b in blobs]
            flags = rows.column("learned").to_pylist()
            for learned in set(flags):
                counts.add([b for b, flag in zip(blobs, flags) if flag == learned], learned)
            counts.chars += pc.sum(pc.utf8_length(rows.column("text"))).as_py() + len(rows)
            if counts.chars >= BLOCK_CHARS:
                yield from counted()
                block, counts = block + 1, _Counts()
    if counts.chars:
        yield from counted()


def _packed(rows: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(rows)
    return sink.getvalue().to_pybytes()


def score_texts(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Word counts and both log10 probabilities for every row of ``docs``.

    Returns the id, ``learned`` (whether the models saw the row, as ``learn``
    says; null: not), ``n_tokens``, ``n_known``, ``train_tokens``,
    ``base_score`` and ``score``. A-Z are read as a-z; a text's end counts as
    one token. A null text is an empty one. Equal rows get equal results.
    """
    ship_package(docs.sparkSession)
    own = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"), F.coalesce(learn, F.lit(False)).alias("learned"))
    blocks = materialize(own.mapInArrow(_into_blocks, BLOCKS))
    runs = blocks.where("run is not null")
    # The runs grow with the corpus, so they are never broadcast.
    logs = runs.select("block", "run").join(_run_logs(runs.select("run", "n")).hint("merge"), "run")

    # One row per word and block: a common word has as many rows as there are blocks.
    word = Window.partitionBy("word")
    vocabulary = materialize(
        blocks.where("word is not null").select(
            "block", "word", "n", F.sum("n").over(word).alias("seen"), (F.min("block").over(word) == F.col("block")).alias("first")
        )
    )
    sums = vocabulary.agg(F.sum("n").alias("n"), F.sum(F.when(F.col("first") & (F.col("seen") > 0), 1)).alias("v")).first()
    train_tokens, distinct = sums.n or 0, sums.v or 0
    below = np.log10(train_tokens + distinct + 1)

    def score(part: pa.Table, given: pa.Table) -> pa.Table:
        known = given.select(["word", "value"]).filter(pc.is_valid(given["word"]))
        runs = given.select(["run", "value"]).filter(pc.is_valid(given["run"]))
        run = runs["run"].to_numpy()
        order = np.argsort(run)
        run, run_log = run[order], runs["value"].to_numpy()[order]
        vocabulary = known["word"].combine_chunks()
        seen = known["value"].to_numpy().astype(np.int64)
        del known, runs, order
        logs = np.log10(seen + 1) - below
        scored, held_words = [], []
        for packed in part["texts"]:
            rows = pa.ipc.open_stream(packed.as_buffer()).read_all()
            blobs = [t.encode("utf-8", "replace").translate(_LOWER) for t in rows["text"].to_pylist()]
            words, word_ends = tokens(blobs)
            held_words.append((words.dictionary_encode(), word_ends))
            held, run_ends = byte_runs(blobs)
            sums = np.add.reduceat(values_of(held, run, run_log), np.concatenate([[0], run_ends[:-1]]))
            scored.append(rows.select(["id", "learned"]).append_column("score", pa.array(sums)))
        del run, run_log
        pa.default_memory_pool().release_unused()
        # One lookup for the whole block, since each reads the block's whole vocabulary.
        found = pc.index_in(pa.concat_arrays([words.dictionary for words, _ in held_words]), value_set=vocabulary).to_numpy()
        counted, start = [], 0
        for words, word_ends in held_words:
            at = found[start:start + len(words.dictionary)][words.indices.to_numpy()]
            start += len(words.dictionary)
            counted += [(len(own), int((seen[own] > 0).sum()), float(logs[own].sum())) for own in np.split(at, word_ends[:-1])]
        n_tokens, n_known, base = zip(*counted)
        # Python workers outlive their tasks, and so would the memory that Arrow keeps.
        del found, held_words, vocabulary
        pa.default_memory_pool().release_unused()
        table = pa.concat_tables(scored)
        return pa.table({
            "id": table["id"], "learned": table["learned"],
            "n_tokens": pa.array(n_tokens, pa.int64()), "n_known": pa.array(n_known, pa.int64()),
            "base_score": pa.array(base, pa.float64()), "score": table["score"],
        })

    kind = own.schema["id"].dataType.simpleString()
    given = vocabulary.select("block", "word", F.lit(None).cast("bigint").alias("run"), F.col("seen").cast("double").alias("value")).unionByName(
        logs.select("block", F.lit(None).cast("binary").alias("word"), "run", F.col("log").cast("double").alias("value"))
    )
    texts = blocks.where("texts is not null").select("block", "texts")
    scored = texts.groupBy("block").cogroup(given.groupBy("block")).applyInArrow(
        score, f"id {kind}, learned boolean, n_tokens bigint, n_known bigint, base_score double, score double"
    )
    return scored.select(
        F.col("id").alias(id_col), "learned", "n_tokens", "n_known", F.lit(train_tokens).cast("bigint").alias("train_tokens"), "base_score", "score"
    )
