"""An n-gram language model over words, trained and applied as Spark jobs.

Probabilities are smoothed by absolute discounting with interpolation: a run of two
or three words that occurs at least twice in training gets its count less a
discount, and what that leaves of its history goes to the next shorter run.

The model grows with the data, so it is never held in one place.  Documents lie in
blocks, and a block gets the counts of just the words and runs in it.  It sends their
keys, in order, to cells that hold a range of all keys each; a cell adds up what the
blocks sent and answers every block in the order of its keys, so that no key travels
back.  Keys are hashes, evenly spread whatever the text, and as long as the number of
tokens needs for one run in 16 million to be taken for another.

From the answers a block builds a backoff automaton.  Its states are histories; an arc
reads a word with its log-probability, and the failure arc of a state leads to the next
shorter history with the weight of that step.  Each text runs through it once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from surplus_spark.llm.text import compressed, decompressed, slices
from surplus_spark.session import new_work_dir

BLOCK_CHARS = 2_000_000
# A cell adds up as many keys as this many blocks have.
CELL_BLOCKS = 2
# The end of a text counts as a token; no word has a capital of A-Z.
END = "END"
# Bits of a key beyond those that number all runs.
SPARE_BITS = 24
DISCOUNT = 0.75
# Counts and their sums less discounts are multiples of this.
UNIT = 0.25
# Tokens that the automaton reads one by one, while it reads all such stretches of a block at once.
STRETCH = 64
LEAST_RUN = 2
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BLOCK = "block long, tokens long, docs array<struct<doc_id: {id}, learned: boolean, tokens: long>>, words binary, codes binary"
SENT = "cell long, block long, keys binary, numbers binary"
ANSWER = "block long, cell long, sums binary, first binary, words long, tokens double"
SCORED = "doc_id {id}, learned boolean, n_tokens long, n_known long, base_score double, score double"


def run_keys(history: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Even keys of runs, from those of their histories and last words."""
    mixed = history * np.uint64(0x9E3779B97F4A7C15) + word
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
    return (mixed ^ (mixed >> np.uint64(31))) & ~np.uint64(1)


def coded(texts: pa.Array) -> tuple[bytes, np.ndarray, np.ndarray]:
    """The different words with A-Z in lower case, one a line, the number of each token's word, and tokens per text."""
    ended = pc.binary_join_element_wise(pc.ascii_lower(texts), END, " ")
    split = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(ended))
    found = split.flatten().dictionary_encode()
    sizes = pc.list_value_length(split).to_numpy().astype(np.int64)
    words = pa.ListArray.from_arrays(pa.array([0, len(found.dictionary)], pa.int32()), found.dictionary)
    return pc.binary_join(words, "\n")[0].as_buffer().to_pybytes(), found.indices.to_numpy().astype(np.uint32), sizes


def ranked(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different keys in order, and the place of each key among them.

    Sorting numbers is much faster than sorting their places, so the places are put
    into the last bits of the keys.  If that mixes up two keys, they are sorted anew.
    """
    unused = np.uint64(64 - int(keys.max(initial=0)).bit_length())
    last = np.uint64((1 << len(keys).bit_length()) - 1)
    order = (np.sort(keys << unused & ~last | np.arange(len(keys), dtype=np.uint64)) & last).astype(np.int64)
    ordered = keys[order]
    if (ordered[1:] < ordered[:-1]).any():
        return np.unique(keys, return_inverse=True)
    new = np.ones(len(keys), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    at = np.empty(len(keys), np.int64)
    at[order] = np.cumsum(new) - 1
    return ordered[new], at


class Block:
    """The words and runs of some texts.

    ``keys`` has each different one once, in order.  ``one``, ``two`` and ``three``
    are the places in it of the word at each token, and of the runs of two and
    three that end there; ``has_two`` and ``has_three`` say where the text has them.
    """

    def __init__(self, words: bytes, codes: np.ndarray, lengths: np.ndarray, bits: int = 64) -> None:
        self.lengths = lengths
        self.starts = np.cumsum(self.lengths) - self.lengths
        # Keys of words are odd, and those of runs even.
        word = np.fromiter(map(xxh64_intdigest, words.split(b"\n")), np.uint64)[codes] | np.uint64(1)
        place = np.arange(len(word)) - np.repeat(self.starts, self.lengths)
        self.has_two, self.has_three = place > 0, place > 1
        two = run_keys(np.roll(word, 1), word)
        three = run_keys(np.roll(two, 1), word)
        every = np.concatenate([word, two[self.has_two], three[self.has_three]])
        self.keys, at = ranked(every >> np.uint64(64 - bits) & ~np.uint64(1) | every & np.uint64(1))
        at = at.astype(np.int32)
        self.one, self.two, self.three = at[:len(word)], np.zeros(len(word), np.int32), np.zeros(len(word), np.int32)
        self.two[self.has_two] = at[len(word):len(word) + self.has_two.sum()]
        self.three[self.has_three] = at[len(at) - self.has_three.sum():]

    def steps(self) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For the different runs of two and of three: a token that ends the run, its place and that of its history."""
        found = []
        for has, run, history in ((self.has_two, self.two, self.one), (self.has_three, self.three, self.two)):
            token = np.full(len(self.keys), -1)
            ends = np.flatnonzero(has)
            token[run[ends]] = ends
            different = np.flatnonzero(token >= 0)
            at = token[different]
            found.append((at, different, history[at - 1]))
        return found

    def learned(self, learns: np.ndarray) -> np.ndarray:
        """How often the texts to learn from have each key."""
        token = np.repeat(learns, self.lengths)
        places = [self.one[token], self.two[token & self.has_two], self.three[token & self.has_three]]
        return np.bincount(np.concatenate(places), minlength=len(self.keys)).astype(np.float64)

    def histories(self, counts: np.ndarray) -> np.ndarray:
        """Places of the keys that stand before a word here and may have runs in the model."""
        before = np.zeros(len(self.keys), bool)
        for _, _, history in self.steps():
            before[history] = True
        return np.flatnonzero(before & (counts >= LEAST_RUN))

    def given(self, counts: np.ndarray, first: np.ndarray) -> np.ndarray:
        """For each key, the discounted counts of the runs after it, of those that ``first`` marks."""
        total = np.zeros(len(self.keys))
        for _, run, history in self.steps():
            kept = first[run] & (counts[run] >= LEAST_RUN)
            total += np.bincount(history[kept], counts[run[kept]] - DISCOUNT, len(total))
        return total


class BackoffAutomaton:
    """States for the histories of a block that have runs in the model, and arcs for those runs.

    State 0 is the empty history, with an arc for every word of the block.  ``arcs`` has
    the state and word of each arc in order, ``leads`` its next state and ``chances`` its
    log-probability.  ``shorter`` and ``passed`` have each state's failure arc: the
    next shorter history and the logarithm of what is left for it.
    """

    def __init__(self, block: Block, counts: np.ndarray, given: np.ndarray, norm: float) -> None:
        self.block = block
        state = given > 0
        names = np.where(state, np.cumsum(state), 0)
        passed = 1 - given / np.maximum(counts, 1)
        words = np.flatnonzero(np.bincount(block.one, minlength=len(given)))
        chance = np.zeros(len(given))
        chance[words] = (counts[words] + 1) / norm
        after, shorter = names.copy(), np.zeros(len(given), np.int64)
        arcs = [(np.zeros(len(words), np.int64), words, words)]
        for size, (at, run, history) in enumerate(block.steps(), 1):
            word = block.one[at]
            # The run without its first word: its last word, or the last two.
            rest = word if size == 1 else block.two[at]
            own = np.where(counts[run] >= LEAST_RUN, counts[run] - DISCOUNT, 0) / np.maximum(counts[history], 1)
            chance[run] = own + np.where(state[history], passed[history], 1) * chance[rest]
            # No history is longer than two words.
            after[run] = np.where((names[run] > 0) & (size == 1), names[run], after[rest])
            shorter[run] = names[rest]
            kept = (counts[run] >= LEAST_RUN) & state[history]
            arcs.append((names[history[kept]], word[kept], run[kept]))
        states, words, runs = map(np.concatenate, zip(*arcs))
        arcs = states << 32 | words
        order = np.argsort(arcs)
        runs = runs[order]
        self.arcs, self.leads, self.chances = arcs[order], after[runs], np.log10(chance[runs])
        self.shorter, self.passed = np.append(0, shorter[state]), np.append(0.0, np.log10(passed[state]))

    def _arc(self, state: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The arc of each state and word, and whether there is one."""
        wanted = state << 32 | word
        arc = np.minimum(np.searchsorted(self.arcs, wanted), len(self.arcs) - 1)
        return arc, self.arcs[arc] == wanted

    def read(self) -> np.ndarray:
        """Log10 probability of every token, read from left to right.

        No state has more than two words, so a stretch of tokens that is read from two
        tokens before it gets the same states as in a reading of the whole text.
        """
        words = np.pad(self.block.one.astype(np.int64), (2, STRETCH), "edge")
        begins = np.zeros(len(words), bool)
        begins[self.block.starts + 2] = True
        found = np.zeros(len(words))
        at = np.arange(0, len(self.block.one), STRETCH)
        state = np.zeros(len(at), np.int64)
        for _ in range(STRETCH + 2):
            state[begins[at]] = 0
            word, total = words[at], np.zeros(len(at))
            arc, known = self._arc(state, word)
            fails = np.flatnonzero(~known)
            while len(fails):
                total[fails] += self.passed[state[fails]]
                state[fails] = self.shorter[state[fails]]
                arc[fails], known = self._arc(state[fails], word[fails])
                fails = fails[~known]
            # The two tokens before a stretch are written again at the end of the stretch before.
            found[at] = total + self.chances[arc]
            state = self.leads[arc]
            at += 1
        return found[2:len(self.block.one) + 2]


def dealt(block: int, keys: np.ndarray, numbers: np.ndarray, cells: int, bits: int) -> pd.DataFrame:
    """One row per cell with the part of the ordered ``keys`` in its range."""
    cell = (keys >> np.uint64(bits - 32)) * np.uint64(cells) >> np.uint64(32)
    to, start = np.unique(cell, return_index=True)
    ends = [*start[1:], len(keys)]
    return pd.DataFrame({
        "cell": to.astype(np.int64), "block": block, "keys": [packed_keys(keys[i:j]) for i, j in zip(start, ends)],
        "numbers": [packed_numbers(numbers[i:j]) for i, j in zip(start, ends)]})


def planes(values: np.ndarray) -> np.ndarray:
    """All first bytes before all second ones, and so on; the last are mostly zero."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T)


def from_planes(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(decompressed(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


def packed_keys(keys: np.ndarray) -> bytes:
    """Ordered keys by their differences."""
    return compressed(planes(np.diff(keys, prepend=np.uint64(0))))


def unpacked_keys(data: bytes) -> np.ndarray:
    return np.cumsum(from_planes(data, np.uint64), dtype=np.uint64)


def packed_numbers(numbers: np.ndarray) -> bytes:
    """Counts, discounted or not, as whole numbers of ``UNIT``."""
    return compressed(planes((numbers / UNIT).astype(np.uint64)))


def unpacked_numbers(data: bytes) -> np.ndarray:
    return from_planes(data, np.uint64) * UNIT


def add_up(rows: pd.DataFrame) -> pd.DataFrame:
    """For each block, the sums over all blocks of the numbers sent with its keys.

    ``first`` marks each key that is frequent enough for the model in one block.  ``words`` and ``tokens`` count the
    different words with a sum and add up their sums, once per cell.
    """
    parts = [unpacked_keys(k) for k in rows["keys"]]
    ends = np.cumsum([len(p) for p in parts])
    different, at = ranked(np.concatenate(parts))
    sums = np.bincount(at, np.concatenate([unpacked_numbers(n) for n in rows["numbers"]]), len(different))
    one = np.empty(len(different), np.int64)
    one[at] = np.arange(len(at))
    first = (one[at] == np.arange(len(at))) & (sums[at] >= LEAST_RUN)
    spans = list(zip([0, *ends[:-1]], ends))
    word = (different & np.uint64(1)) > 0
    once = np.arange(len(rows)) == 0
    return pd.DataFrame({
        "block": rows["block"], "cell": rows["cell"], "sums": [packed_numbers(sums[at[i:j]]) for i, j in spans],
        "first": [compressed(np.packbits(first[i:j])) for i, j in spans],
        "words": once * int((sums[word] > 0).sum()), "tokens": once * sums[word].sum()})


def _answer(rows: pd.DataFrame, step: int) -> tuple[np.ndarray, np.ndarray]:
    """Sums and marks of one step, in the order of the keys that were sent."""
    own = rows[rows["step"] == step].sort_values("cell")
    sums = [unpacked_numbers(s) for s in own["sums"]]
    first = [np.unpackbits(decompressed(f, np.uint8), count=len(s)).astype(bool) for f, s in zip(own["first"], sums)]
    return np.concatenate([*sums, np.zeros(0)]), np.concatenate([*first, np.zeros(0, bool)])


def _written(df: DataFrame, name: str) -> DataFrame:
    """The rows as a table in the shared folder, without the shuffle files that led to them."""
    spark, path = df.sparkSession, new_work_dir(df.sparkSession, name)
    before = spark.conf.get(CLEANUP, "false")
    spark.conf.set(CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(CLEANUP, before)
    return spark.read.parquet(path)


def _summed(sent: DataFrame, step: int) -> DataFrame:
    """The answers of all cells, written once."""
    return _written(sent.groupBy("cell").applyInPandas(add_up, ANSWER), "run-counts").withColumn("step", F.lit(step))


def _coded_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as numbers of their words, a row for each block."""
    number = 0
    for part in slices(batches, BLOCK_CHARS):
        words, codes, sizes = coded(part.column(1))
        docs = pa.StructArray.from_arrays([part.column(0), part.column(2), pa.array(sizes)], names=["doc_id", "learned", "tokens"])
        yield pa.RecordBatch.from_arrays(
            [pa.array([(TaskContext.get().partitionId() << 32) + number]), pa.array([len(codes)]), pa.ListArray.from_arrays(pa.array([0, len(docs)], pa.int32()), docs),
             pa.array([pa.Codec("zstd", 9).compress(words, asbytes=True)], pa.binary()), pa.array([compressed(planes(codes))], pa.binary())],
            names=["block", "tokens", "docs", "words", "codes"])
        number += 1


def _opened(row: pd.Series, bits: int) -> tuple[pd.DataFrame, Block]:
    docs = pd.DataFrame(list(row["docs"]), columns=["doc_id", "learned", "tokens"])
    return docs, Block(decompressed(row["words"], np.uint8).tobytes(), from_planes(row["codes"], np.uint32), docs["tokens"].to_numpy(np.int64), bits)


def score_documents(docs: DataFrame, learns: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Train on the rows where ``learns`` holds, and score all rows.

    Per row: ``doc_id``, ``learned``, ``n_tokens`` (words and the end), ``n_known``
    (those seen in training), ``base_score`` (log10 probability by single words
    with add-one smoothing), ``score`` (the model's) and ``train_tokens``.  A null
    ``learns`` counts as false, and a null or empty text is its end alone.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                        F.coalesce(learns, F.lit(False)).alias("learned"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    blocks = _written(texts.mapInArrow(_coded_blocks, BLOCK.format(id=id_type)), "coded-texts")
    n_blocks, n_tokens = blocks.agg(F.count("*"), F.coalesce(F.sum("tokens"), F.lit(0))).first()
    cells = -(-n_blocks // CELL_BLOCKS) or 1
    # A token ends one run of two words and one of three at most.
    bits = min(max((2 * n_tokens).bit_length() + SPARE_BITS, 32), 64)

    def send_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, row in (row for rows in batches for row in rows.iterrows()):
            docs, block = _opened(row, bits)
            yield dealt(row["block"], block.keys, block.learned(docs["learned"].to_numpy(bool)), cells, bits)

    def send_given(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        _, block = _opened(rows.iloc[0], bits)
        counts, first = _answer(answers, 1)
        # A history of a run in the model is as frequent as the run, so none is left out here.
        at = block.histories(counts)
        return dealt(rows["block"].iloc[0], block.keys[at], block.given(counts, first)[at], cells, bits)

    def score(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        docs, block = _opened(rows.iloc[0], bits)
        counts, _ = _answer(answers, 1)
        given = np.zeros(len(counts))
        given[block.histories(counts)] = _answer(answers, 2)[0]
        known = counts[block.one]
        return pd.DataFrame({
            "doc_id": docs["doc_id"], "learned": docs["learned"], "n_tokens": block.lengths,
            "n_known": np.add.reduceat((known > 0).astype(np.int64), block.starts),
            "base_score": np.add.reduceat(np.log10((known + 1) / norm), block.starts),
            "score": np.add.reduceat(BackoffAutomaton(block, counts, given, norm).read(), block.starts)})

    def with_answers(answers: DataFrame, use: Callable, schema: str) -> DataFrame:
        parts = answers.select("block", "step", "cell", "sums", "first").groupBy("block")
        return blocks.groupBy("block").cogroup(parts).applyInPandas(use, schema)

    counts = _summed(blocks.mapInPandas(send_counts, SENT), 1)
    different, total = counts.agg(F.coalesce(F.sum("words"), F.lit(0)), F.coalesce(F.sum("tokens"), F.lit(0.0))).first()
    norm = total + different + 1
    given = _summed(with_answers(counts, send_given, SENT), 2)
    scored = with_answers(counts.unionByName(given), score, SCORED.format(id=id_type))
    return scored.withColumn("train_tokens", F.lit(int(total)).cast("long"))
