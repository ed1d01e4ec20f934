"""Scores documents by masked pseudo-likelihood under a bidirectional window network.

The network predicts every token of a text from the two tokens on either side.  The
logarithms of these probabilities add up to the document's score.  Every word of the
vocabulary has a vector of its own as context and another one as target.  A word is
predicted in two steps, first its class and then the word within the class, both from
the hidden layer.  Words outside the vocabulary form one more class, in which a word has
its share of the corpus counts; these counts stay in a table that is joined to the scored
words.  Only a word that was never counted is spelled out.

Counts cover all documents, and training covers every token.  It is data-parallel: each
task fits the network to its documents, and the vectors are averaged, weighted by how
often a task met their word.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import land
from ..tables import load
from .words import BARE, split_words, text_groups

VOCABULARY = 16_384  # at most 65,534, since codes are stored in two bytes
CODE = np.dtype("<u2")
SIDES = (0, 1, 3, 4)  # places of the context in a window of five tokens
REACH = 2
WIDTH = 16  # of all vectors: hidden units, a constant 1 for the bias and a 0
BLOCK = 16_384
CACHED = 512  # rows of chances that fit the processor's cache
TEXTS = 512  # read at once, to bound a task's memory unless one text is longer
LIMIT = np.array([2.0] * (WIDTH - 2) + [20.0, 1.0], "f4")  # of output weights and biases; keeps exp within range
PART = 4096  # vectors moved together when networks are averaged
LETTER_COST = math.log(40)  # of spelling an unknown word, per character and for its end


def first_of_each(ordered: np.ndarray) -> np.ndarray:
    """Places where a new value starts."""
    return np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))


class Vocabulary:
    """The most frequent words by falling count; ``rare`` (``word, n``) has all others, ``rest`` in total.

    A word's code is its rank.  Class ``c`` holds the ranks from ``4 c^2`` up to the next class, so
    frequent words share a class with few others.  The last class is for words outside the vocabulary.
    """

    def __init__(self, counted: list[tuple[str, int]], rest: int, rare: DataFrame):
        self.rest, self.rare = rest, rare
        self.index = {word: i for i, (word, _) in enumerate(counted)}
        self.size = self.unknown = len(counted)
        self.edge = self.size + 1
        classes = (np.sqrt(np.arange(self.size)) / 2).astype(np.int64)
        self.n_classes = int(classes[-1]) + 1 if self.size else 0
        self.classes = np.append(classes, self.n_classes)
        self.borders = np.searchsorted(self.classes, np.arange(self.n_classes + 1))
        counts = np.array([n for _, n in counted] + [rest], float)
        totals = np.bincount(self.classes, counts)
        self.class_logs = np.log((totals + 1) / (totals.sum() + totals.size))
        self.word_logs = np.log(counts[:-1] / totals[classes])

    def __getstate__(self) -> dict:
        return self.__dict__ | {"rare": None}  # tasks can't use a table


def count_words(docs: DataFrame) -> DataFrame:
    """``word, n`` over all documents."""

    def count(batches):
        for batch in batches:
            for _, group in text_groups(batch.column("text").to_pylist()):
                words = split_words([t.lower() for t in group], BARE)
                n = np.bincount(words.codes, minlength=len(words.vocabulary))
                used = np.flatnonzero(n)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([words.vocabulary[i] for i in used], pa.string()), pa.array(n[used])], ["word", "n"])

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def learn_vocabulary(docs: DataFrame, size: int = VOCABULARY) -> Vocabulary:
    counts = land(count_words(docs), "word-counts")
    total = counts.agg(F.sum("n")).first()[0] or 0
    top = [(r["word"], r["n"]) for r in counts.orderBy(F.desc("n"), "word").limit(size).collect()]
    rare = counts.limit(0)
    if len(top) == size:
        word, n = top[-1]
        rare = counts.where((F.col("n") < n) | (F.col("n") == n) & (F.col("word") > word))
    return Vocabulary(top, total - sum(n for _, n in top), rare)


def encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``row, doc_id, codes, outside`` of every whole text: its words' codes, and its words outside the vocabulary."""

    def encode(batches):
        for batch in batches:
            for start, group in text_groups(batch.column("text").to_pylist()):
                words = split_words([t.lower() for t in group], BARE)
                known = np.fromiter(
                    (vocabulary.index.get(w, vocabulary.unknown) for w in words.vocabulary), CODE, len(words.vocabulary))
                codes = known[words.codes]
                rare = np.flatnonzero(codes == vocabulary.unknown)
                names = [words.vocabulary[c] for c in words.codes[rare]]
                cuts = np.searchsorted(rare, words.rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row").slice(start, len(group)), batch.column("doc_id").slice(start, len(group)),
                     pa.array([codes[a:b].tobytes() for a, b in zip(words.rows, words.rows[1:])], pa.binary()),
                     pa.array([names[a:b] for a, b in zip(cuts, cuts[1:])], pa.list_(pa.string()))],
                    ["row", "doc_id", "codes", "outside"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return land(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(
        encode, f"row long, doc_id {id_type}, codes binary, outside array<string>"), "encoded-texts")


class WindowNetwork:
    """One hidden layer over the vectors on both sides of a masked token.

    ``vectors`` stacks everything that is learned: a context vector per code, a target vector per
    word, one per class, and the weights of the four sides.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        rng = np.random.default_rng(3)
        borders = np.cumsum([vocabulary.size + 2, vocabulary.size, vocabulary.n_classes + 1, len(SIDES)])
        self.vectors = np.zeros((borders[-1], WIDTH), "f4")
        self.context, self.words, self.classes, self.sides = np.split(self.vectors, borders[:-1])  # views
        self.context[:] = 0.3 * rng.standard_normal(self.context.shape)
        self.sides[:, :-2] = rng.standard_normal((len(SIDES), WIDTH - 2))
        for targets, logs in ((self.words, vocabulary.word_logs), (self.classes, vocabulary.class_logs)):
            targets[:, -2], targets[:, -1] = logs, 1

    def __getstate__(self) -> dict:
        return {"vocabulary": self.vocabulary, "vectors": self.vectors}

    def __setstate__(self, state: dict) -> None:
        self.__init__(state["vocabulary"])
        self.vectors[:] = state["vectors"]

    def line_up(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Codes of all texts in one line with two edges around each; the places where texts start, and the line's end."""
        sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64) // CODE.itemsize
        starts = np.concatenate(([0], np.cumsum(sizes))) + REACH * np.arange(1, sizes.size + 2)
        line = np.full(starts[-1], self.vocabulary.edge, CODE)
        places = np.arange(sizes.sum()) + np.repeat(REACH * np.arange(1, sizes.size + 1), sizes)
        line[places] = np.frombuffer(b"".join(texts.to_pylist()), CODE)
        return line, starts

    @staticmethod
    def choose(hidden: np.ndarray, targets: np.ndarray, there: np.ndarray, learn: bool):
        """Log-probability of the targets ``there``; to learn, also the mean target vector of each row and
        the sum of the hidden rows that each target expects."""
        found, mean, expected = np.empty(there.size, "f4"), np.empty_like(hidden), np.zeros_like(targets)
        for first in range(0, there.size, CACHED):
            some = slice(first, first + CACHED)
            chances = hidden[some] @ targets.T
            np.exp(chances, out=chances)
            total = chances @ targets[:, -1]  # the last column of all targets is 1
            found[some] = chances[np.arange(total.size), there[some]] / total
            if learn:
                mean[some] = chances @ targets / total[:, None]
                expected += chances.T @ (hidden[some] / total[:, None])
        return np.log(found), mean, expected

    def predict(self, part: np.ndarray, rate: float = 0.0) -> np.ndarray:
        """Log-probabilities of all tokens of ``part`` but the two at either end, 0 for edges.

        With a ``rate``, the network then takes one step of gradient descent on them.
        """
        book, learn, n = self.vocabulary, rate > 0, part.size - 2 * REACH
        logs = np.zeros(n)
        seen = self.context.take(part, axis=0)
        inner = sum(self.sides[k] * seen[at:at + n] for k, at in enumerate(SIDES))
        order = np.argsort(part[REACH:REACH + n], kind="stable")
        codes = part[REACH:REACH + n][order]
        codes = codes[:np.searchsorted(codes, book.edge)]
        order = order[:codes.size]
        if not codes.size:
            return logs
        hidden = np.tanh(inner.take(order, axis=0))
        hidden[:, -2:] = 1, 0
        classes = book.classes[codes]
        found, slope, expected = self.choose(hidden, self.classes, classes, learn)
        if learn:
            slope -= self.classes[classes]
            first = first_of_each(classes)
            expected[classes[first]] -= np.add.reduceat(hidden, first, axis=0)
            self.classes -= rate / codes.size * expected
            np.clip(self.classes, -LIMIT, LIMIT, out=self.classes)
        cuts = np.searchsorted(codes, book.borders)
        for c in np.flatnonzero(np.diff(cuts)):
            mine, words = slice(cuts[c], cuts[c + 1]), self.words[book.borders[c]:book.borders[c + 1]]
            there = codes[mine].astype(np.int64) - book.borders[c]
            more, mean, expected = self.choose(hidden[mine], words, there, learn)
            found[mine] += more
            if learn:
                slope[mine] += mean - words[there]
                first = first_of_each(there)
                expected[there[first]] -= np.add.reduceat(hidden[mine], first, axis=0)
                words -= rate / 30 / math.sqrt(there.size) * expected
                np.clip(words, -LIMIT, LIMIT, out=words)
        logs[order] = found
        if learn:
            self.learn_context(part, seen, order, slope * (1 - hidden ** 2), rate)
        return logs

    def learn_context(self, part: np.ndarray, seen: np.ndarray, order: np.ndarray, slope: np.ndarray, rate: float) -> None:
        """Carry the slopes of the hidden layer back to the context vectors and the sides."""
        slope[:, -2:] = 0
        n = part.size - 2 * REACH
        inner = np.zeros((n, WIDTH), "f4")
        inner[order] = slope
        back = np.zeros((part.size, WIDTH), "f4")
        for k, at in enumerate(SIDES):
            back[at:at + n] += self.sides[k] * inner
            self.sides[k] -= rate / n * np.einsum("ij,ij->j", inner, seen[at:at + n])
        order = np.argsort(part, kind="stable")
        codes = part[order]
        first = first_of_each(codes)
        times = np.diff(np.append(first, codes.size))
        self.context[codes[first]] -= np.add.reduceat(back.take(order, axis=0), first, axis=0) / (10 * np.sqrt(times))[:, None]

    def read(self, line: np.ndarray, rate: float = 0.0) -> np.ndarray:
        """``predict`` for a whole line, block by block; the result has a value for each of its places."""
        logs = [np.zeros(REACH)]
        for first in range(0, line.size - 2 * REACH, BLOCK):
            logs.append(self.predict(line[first:first + BLOCK + 2 * REACH], rate))
        return np.concatenate(logs + [np.zeros(REACH)])


def few_texts(batches):
    return (batch.slice(first, TEXTS) for batch in batches for first in range(0, batch.num_rows, TEXTS))


def sum_parts(batches):
    """Sums of ``weights`` and ``values`` per ``part``, each a packed array."""
    sums = {}
    for batch in batches:
        for row in batch.to_pylist():
            new = np.frombuffer(row["weights"]), np.frombuffer(row["values"], "f4").astype(float)
            old = sums.get(row["part"], (0, 0))
            sums[row["part"]] = old[0] + new[0], old[1] + new[1]
    yield pa.RecordBatch.from_pylist(
        [{"part": part, "weights": w.tobytes(), "values": v.astype("f4").tobytes()} for part, (w, v) in sums.items()],
        pa.schema([("part", pa.int32()), ("weights", pa.binary()), ("values", pa.binary())]))


def learn_network(encoded: DataFrame, vocabulary: Vocabulary, rate: float = 4.0) -> WindowNetwork:
    """Average of the networks that the tasks fit to all their documents; a vector counts as often as its word occurred."""
    network = WindowNetwork(vocabulary)

    def fit(batches):
        seen = np.zeros(vocabulary.size + 2)
        for batch in few_texts(batches):
            line, _ = network.line_up(batch.column("codes"))
            network.read(line, rate)
            seen += np.bincount(line, minlength=seen.size)
        tokens = seen[:-1].sum()
        weights = np.concatenate((seen, seen[:vocabulary.size], np.full(vocabulary.n_classes + 1 + len(SIDES), tokens)))
        sums = [{"part": i, "weights": weights[a:a + PART].tobytes(),
                 "values": (network.vectors[a:a + PART] * weights[a:a + PART, None]).astype("f4").tobytes()}
                for i, a in enumerate(range(0, weights.size, PART))] if tokens else []
        yield pa.RecordBatch.from_pylist(
            sums, pa.schema([("part", pa.int32()), ("weights", pa.binary()), ("values", pa.binary())]))

    kind = "part int, weights binary, values binary"
    fitted = encoded.select("codes").mapInArrow(fit, kind).repartition("part").mapInArrow(sum_parts, kind)
    for row in fitted.collect():  # one row per part of the network, whatever the number of documents
        weights = np.frombuffer(row["weights"])
        met = np.flatnonzero(weights)
        values = np.frombuffer(row["values"], "f4").reshape(-1, WIDTH)
        network.vectors[row["part"] * PART + met] = values[met] / weights[met, None]
    return network


def score_documents(encoded: DataFrame, vocabulary: Vocabulary, network: WindowNetwork) -> DataFrame:
    """``doc_id, n_tokens, log_likelihood, mean_log_likelihood`` of every text of ``encode_documents``.

    Null texts and texts without a token have no tokens, a sum of 0 and a null mean.
    Repeated rows stay repeated, other columns are dropped, and an empty table gives an
    empty result.
    """

    def score(batches):
        for batch in few_texts(batches):
            line, starts = network.line_up(batch.column("codes"))
            total = np.concatenate(([0], np.cumsum(network.read(line))))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("doc_id"), pa.array(np.diff(starts) - REACH),
                 pa.array(total[starts[1:] - REACH] - total[starts[:-1]])],
                ["row", "doc_id", "n_tokens", "known"])

    id_type = encoded.schema["doc_id"].dataType.simpleString()
    scored = encoded.select("row", "doc_id", "codes").mapInArrow(score, f"row long, doc_id {id_type}, n_tokens long, known double")
    share = F.coalesce(F.log("n") - math.log(max(vocabulary.rest, 1)), -LETTER_COST * (F.length("word") + 1))
    others = (encoded.select("row", F.explode("outside").alias("word")).join(vocabulary.rare, "word", "left")
              .groupBy("row").agg(F.sum(share).alias("others")))
    total = F.col("known") + F.coalesce("others", F.lit(0.0))
    return scored.join(others, "row", "left").select(
        "doc_id", "n_tokens", total.alias("log_likelihood"),
        F.when(F.col("n_tokens") > 0, total / F.col("n_tokens")).alias("mean_log_likelihood"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pseudo-likelihood of the ``documents`` table under a network learned from it."""
    docs = load(spark, tables_dir, "documents")
    vocabulary = learn_vocabulary(docs)
    encoded = encode_documents(docs, vocabulary)
    return score_documents(encoded, vocabulary, learn_network(encoded, vocabulary))
