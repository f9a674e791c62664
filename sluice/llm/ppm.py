"""Language-model scores by partial matching: a trie of byte contexts with escapes and symbol exclusion.

Context counts of all texts are summed by Spark, and each distinct context with its
byte is scored once. Common ones are then looked up in every task, all others by a
join, so scores don't depend on how many are common. A byte is coded in
the longest known context; where the context never saw it, an escape (method C:
one count for each distinct symbol) leads to the next shorter one, which leaves
out the symbols that the longer context would have coded. Because shorter
contexts count everything that longer ones do, what an escape leaves out
depends on the longer context alone and is summed beforehand.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.batches import raw_texts, sliced

ORDER = 5  # bytes of context
SHORT = 2  # bytes of the contexts that every task knows
EMPTY = np.uint64(2**64 - 1)


def plain(text: bytes) -> bytes:
    """Lower-cased A-Z, one space between words."""
    return b" ".join(text.lower().split())


def grams(text: bytes) -> np.ndarray:
    """Each byte of the text and its end, with the ``ORDER`` bytes before it, as one number."""
    one = np.frombuffer(bytes(ORDER) + text + b"\0", np.uint8).astype(np.uint64)
    two = one[:-1] << np.uint64(8) | one[1:]
    four = two[:-2] << np.uint64(16) | two[2:]
    return four[:-2] << np.uint64(16) | two[4:]


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sums of their counts (one or several columns)."""
    keys = np.concatenate([k for k, _ in parts])
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], np.concatenate([n for _, n in parts])[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.empty(0, np.int64)
    return keys[starts], np.add.reduceat(counts, starts) if len(keys) else counts


def gram_counts(docs: DataFrame, learned: Column, text_col: str = "text", held: int = 3_000_000) -> DataFrame:
    """``gram``, ``n`` (in texts where ``learned`` holds) and ``seen`` (in all); a task adds up what it can hold before anything is shuffled."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out():
            return pa.RecordBatch.from_arrays([pa.array(x) for x in (total[0].view(np.int64), *total[1].T)], ["gram", "n", "seen"])

        nothing = (np.empty(0, np.uint64), np.empty((0, 2), np.int64))
        total = nothing
        for batch in sliced(batches):
            for kind, part in enumerate((batch.filter(pc.invert(batch.column("learned"))), batch.filter(batch.column("learned")))):
                if part.num_rows:
                    keys, counts = np.unique(np.concatenate([grams(plain(x)) for x in raw_texts(part)]), return_counts=True)
                    total = _merged([total, (keys, np.column_stack((counts * kind, counts)))])
            if len(total[0]) > held:
                yield out()
                total = nothing
        yield out()

    rows = docs.select(F.col(text_col).alias("text"), F.coalesce(learned, F.lit(False)).alias("learned"))
    return rows.mapInArrow(run, "gram long, n long, seen long").groupBy("gram").agg(F.sum("n").alias("n"), F.sum("seen").alias("seen"))


def _last(keys: np.ndarray, size: int) -> np.ndarray:
    """The last ``size`` bytes of each gram."""
    return keys & np.uint64(256**size - 1)


class ContextTrie:
    """Log10 probabilities of bytes in context, from the counts of all grams that share their last bytes.

    ``shorter`` is the trie of the contexts below ``shortest`` bytes, if there are any.
    """

    def __init__(self, keys: np.ndarray, counts: np.ndarray, longest: int = ORDER, shortest: int = 0, shorter: ContextTrie | None = None):
        self.levels: list[tuple[int, dict[str, np.ndarray]]] = []
        for order in range(longest, shortest - 1, -1):
            keys, counts = _merged([(_last(keys, order + 1), counts)])
            heads = np.flatnonzero(np.append(True, np.diff(keys >> np.uint64(8)) != 0)) if len(keys) else np.empty(0, np.int64)
            level = {"grams": keys, "n": counts, "contexts": keys[heads] >> np.uint64(8), "distinct": np.diff(np.append(heads, len(keys)))}
            level["total"] = np.add.reduceat(counts, heads) if len(keys) else counts
            self.levels.append((order, level))
        self.levels += shorter.levels if shorter else []
        for (_, longer), (order, level) in list(zip(self.levels, self.levels[1:]))[: longest - shortest + 1]:
            # counts in the shorter context of the symbols that each longer one has seen
            shared = level["n"][np.searchsorted(level["grams"], _last(longer["grams"], order + 1))]
            ends = np.cumsum(longer["distinct"])
            sums = np.append(0, np.cumsum(shared))
            longer["excluded"] = sums[ends] - sums[ends - longer["distinct"]]

    def log10(self, keys: np.ndarray) -> np.ndarray:
        """Log10 probability of each gram's last byte after the bytes before it."""
        out, live, longer = np.zeros(len(keys)), np.arange(len(keys)), np.full(len(keys), -1)
        above: dict[str, np.ndarray] = {}
        for order, level in self.levels:
            if not len(live) or not len(level["grams"]):
                continue
            key = _last(keys[live], order + 1)
            at = np.minimum(np.searchsorted(level["contexts"], key >> np.uint64(8)), len(level["contexts"]) - 1)
            known = level["contexts"][at] == key >> np.uint64(8)
            total, distinct = level["total"][at], level["distinct"][at]
            if above:
                came = longer >= 0
                total = total - np.where(came, above["excluded"][longer], 0)
                distinct = distinct - np.where(came, above["distinct"][longer], 0)
            gram = np.minimum(np.searchsorted(level["grams"], key), len(level["grams"]) - 1)
            coded = known & (level["grams"][gram] == key)
            whole = np.maximum(total + distinct, 1)
            out[live[coded]] += np.log10(level["n"][gram[coded]] / whole[coded])
            escapes = known & ~coded & (distinct > 0)
            out[live[escapes]] += np.log10(distinct[escapes] / whole[escapes])
            live, longer, above = live[~coded], np.where(known, at, -1)[~coded], level
        unseen = 256 - len(self.levels[-1][1]["grams"])
        out[live] -= np.log10(max(unseen, 1))
        return out


def _whole_contexts(batches: Iterator[pa.RecordBatch], rows: int = 1 << 20) -> Iterator[pa.Table]:
    """The rows, ordered by ``context``, in tables of about ``rows`` that never part a context."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(x.num_rows for x in held) >= rows:
            table = pa.Table.from_batches(held)
            context = table.column("context").to_numpy()
            cut = int(np.searchsorted(context, context[-1]))
            if cut:
                yield table.slice(0, cut)
            held = table.slice(cut).to_batches()
    if held:
        yield pa.Table.from_batches(held)


def gram_scores(counts: DataFrame) -> DataFrame:
    """``gram``, ``seen`` and the ``score`` of each counted gram, its log10 probability under the grams with ``n`` > 0.

    Contexts of up to ``SHORT`` bytes can't be more than 256 to that power, so every
    task gets them. Longer ones end in the same bytes as the contexts they escape
    to, and lie together in one part of the table, at most 256 to the power of
    ``ORDER + 1 - (SHORT + 1)`` grams for each ending.
    """
    ending = F.col("gram").bitwiseAND(256 ** (SHORT + 1) - 1)
    short = counts.where("n > 0").groupBy(ending.alias("gram")).agg(F.sum("n").alias("n")).toArrow()
    shared = counts.sparkSession.sparkContext.broadcast((short["gram"].to_numpy().view(np.uint64), short["n"].to_numpy()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shorter = ContextTrie(*shared.value, longest=SHORT)
        for table in _whole_contexts(batches):
            keys, n = table.column("gram").to_numpy().view(np.uint64), table.column("n").to_numpy()
            trie = ContextTrie(keys[n > 0], n[n > 0], ORDER, SHORT + 1, shorter)
            scores = pa.array(trie.log10(keys).astype(np.float32))
            yield from pa.table({"gram": table.column("gram"), "seen": table.column("seen"), "score": scores}).to_batches()

    context = F.shiftright("gram", 8).bitwiseAND(256 ** (SHORT + 1) - 1)
    ordered = counts.withColumn("context", context).repartition("context").sortWithinPartitions("context")
    return ordered.mapInArrow(run, "gram long, seen long, score float")


def _least_seen(scores: DataFrame, most: int) -> int:
    """How often a gram must have been seen to be among at most ``most`` common ones."""
    sizes = scores.groupBy("seen").count().orderBy(F.desc("seen")).toArrow()
    fits = np.cumsum(sizes["count"].to_numpy()) <= most
    return int(sizes["seen"].to_numpy()[fits].min()) if fits.any() else 2**62


class GramTable:
    """Scores of common grams, looked up many at a time."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.bits = max(int(2 * len(keys)).bit_length(), 4)
        self.keys = np.full(1 << self.bits, EMPTY)
        self.values = np.zeros(1 << self.bits, np.float32)
        slots = self._slots(keys)
        while len(keys):
            free = self.keys[slots] == EMPTY
            self.keys[slots[free]] = keys[free]
            mine = self.keys[slots] == keys
            self.values[slots[mine]] = values[mine]
            keys, values, slots = keys[~mine], values[~mine], (slots[~mine] + 1) & ((1 << self.bits) - 1)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, keys: np.ndarray) -> tuple[float, np.ndarray]:
        """The sum of the scores found, and the grams that aren't here."""
        slots = self._slots(keys)
        found = self.keys[slots]
        total = self.values[slots][found == keys].sum(dtype=np.float64)
        missing = [keys[found == EMPTY]]
        open_ = (found != keys) & (found != EMPTY)
        keys, slots = keys[open_], slots[open_]
        while len(keys):
            slots = (slots + 1) & ((1 << self.bits) - 1)
            found = self.keys[slots]
            total += self.values[slots][found == keys].sum(dtype=np.float64)
            missing.append(keys[found == EMPTY])
            open_ = (found != keys) & (found != EMPTY)
            keys, slots = keys[open_], slots[open_]
        return float(total), np.concatenate(missing)


def word_counts(docs: DataFrame, text_col: str = "text", held: int = 300_000) -> DataFrame:
    """``word`` and ``n`` over all texts; the empty word stands for the end of a text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out():
            return pa.RecordBatch.from_arrays([pa.array(list(total), pa.binary()).cast(pa.string()), pa.array(list(total.values()), pa.int64())], ["word", "n"])

        total: Counter[bytes] = Counter()
        for batch in sliced(batches, slice_bytes=1 << 20):
            for text in raw_texts(batch):
                total.update(text.lower().split())
            total[b""] += batch.num_rows
            if len(total) > held:
                yield out()
                total.clear()
        yield out()

    return docs.select(F.col(text_col).alias("text")).mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def score(docs: DataFrame, learned: Column, id_col: str = "doc_id", text_col: str = "text", common_grams: int = 4_000_000, common_words: int = 100_000) -> DataFrame:
    """Score every text with models learned from the rows where ``learned`` holds.

    Returns ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (tokens
    seen in training), ``train_tokens``, ``base_score`` (log10 probability under
    add-one word counts) and ``score`` (under the byte-context trie). The
    ``common_words`` most frequent words and at most ``common_grams`` contexts with
    their byte are looked up in each task, all others by a join. Null
    texts are empty and have the end only. Ids are expected to be unique: rows
    that share one are added up.
    """
    spark = docs.sparkSession
    train = docs.where(learned)
    scores = gram_scores(gram_counts(docs, learned, text_col).checkpoint()).checkpoint()
    common_gram = F.col("seen") >= _least_seen(scores, common_grams)
    found = scores.where(common_gram).toArrow()
    shared = spark.sparkContext.broadcast((found["gram"].to_numpy().view(np.uint64), found["score"].to_numpy()))
    words = word_counts(train, text_col).checkpoint()
    train_tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    top = words.orderBy(F.desc("n"), "word").limit(common_words).toArrow()
    common = spark.sparkContext.broadcast(dict(zip(top["word"].cast(pa.binary()).to_pylist(), top["n"].to_pylist())))
    names = ["doc_id", "word", "n_tokens", "n_known", "part", "score", "times"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, known = GramTable(*shared.value), common.value
        for batch in sliced(batches, slice_bytes=1 << 20):
            rows: list[tuple] = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), raw_texts(batch)):
                tokens = [*text.lower().split(), b""]
                counts = list(map(known.get, tokens))
                rare = [w for w, n in zip(tokens, counts) if n is None]
                seen = np.array([n for n in counts if n is not None], np.float64)
                score, rare_grams = table.find(grams(plain(text)))
                # A blank before the id: no word looks like this, and no two documents meet in the join.
                rows.append((doc_id, b" %d" % (doc_id or 0), len(tokens), int((seen > 0).sum()), float(np.log10(seen + 1).sum()), score, 0))
                rows += [(doc_id, w, 0, 0, 0.0, 0.0, 0) for w in rare]
                rows += [(doc_id, b" #%d" % gram, 0, 0, 0.0, 0.0, n) for gram, n in zip(*(x.tolist() for x in np.unique(rare_grams, return_counts=True)))]
            columns = [pa.array(x, t) for x, t in zip(zip(*rows), (pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.int64()))]
            columns[1] = columns[1].cast(pa.string())
            yield pa.RecordBatch.from_arrays(columns, names)

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    parts = rows.mapInArrow(run, "doc_id long, word string, n_tokens long, n_known long, part double, score double, times long")
    rare_grams = scores.where(~common_gram).select(F.concat(F.lit(" #"), F.col("gram").cast("string")).alias("word"), F.lit(None).cast("long").alias("n"), F.col("score").alias("gram_score"))
    rare = parts.join(words.withColumn("gram_score", F.lit(None).cast("float")).unionByName(rare_grams), "word", "left")
    sums = rare.groupBy("doc_id").agg(
        F.sum("n_tokens").alias("n_tokens"),
        (F.sum("n_known") + F.count("n")).alias("n_known"),
        (F.sum("part") + F.sum(F.log10(F.coalesce("n", F.lit(0)) + 1))).alias("sum"),
        (F.sum("score") + F.sum(F.col("times") * F.coalesce("gram_score", F.lit(0)))).alias("score"),
    )
    share = np.log10(float(train_tokens + distinct + 1))
    return sums.select("doc_id", "n_tokens", "n_known", F.lit(train_tokens).cast("long").alias("train_tokens"), (F.col("sum") - F.col("n_tokens") * share).alias("base_score"), "score")
