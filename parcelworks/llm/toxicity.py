"""Toxicity scores from a weighted finite-state grammar over clauses.

Five small transducers read a sentence word by word. The insult transducer
maps word beginnings to weights learned from labelled documents; target,
threat, negation and reported-speech transducers follow closed word lists.
Composed, they keep the state of the clause so far, so order matters: a
negation or a report verb changes what comes after it, and a threat counts
when its target follows. A report verb also covers the clauses after it in its
sentence, as in "she wrote: you fool". A document's score is a logistic
function of the summed insults and threats by the state they were met in; its
factors are fitted on the same labelled documents.

Training reads a bounded sample: at most ``MAX_LABELLED`` labelled documents,
picked by a hash of their id. Scoring reads every text whole.

Defined results: missing and empty texts have no clauses and get the score of
a text without matches; labels without a document, or null, are ignored; with
labels of one kind only, or none, every score is that share (0 without
labels).
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelworks.functions.workers import ship_by_value
from parcelworks.llm.texts import byte_slices, read_table, text_of

MAX_LABELLED = 20_000
THRESHOLD = 0.3
# A word beginning is kept if its log odds are this high, exceed this many standard errors, and rest on this many documents.
LEAST_WEIGHT, CERTAINTY, LEAST_DOCUMENTS, MAX_TERMS = 3.0, 3.0, 4, 5_000
STEM_SIZES = (4, 5, 6, 7)
SENTENCE = re.compile(r"[^.!?;\n]+")
STEP = re.compile(r"[^\W\d_]+|[,:]")
WORD = re.compile(r"[^\W\d_]+")
# Closed word lists of the context transducers, in English, German, French and Spanish.
TARGETS = "you your yours u he she they them du dich dir ihr euch tu te toi vous usted ustedes tú vosotros"
THREATS = "kill hurt destroy beat burn shoot töten umbringen schlagen tuer frapper brûler matar golpear quemar"
NEGATIONS = "not never isn't aren't wasn't nicht kein keine nie jamais aucun nunca jamás tampoco"
REPORTS = "said says wrote called quoted reported sagte schrieb nannte écrit disait appelé dijo escribió llamó"
PLAIN, AIMED, DENIED, REPORTED, THREAT = range(5)  # what a sum counts: insults by state, then open threats


WORD_CLASSES = {
    word: word_class
    for word_class, words in (("target", TARGETS), ("threat", THREATS), ("negation", NEGATIONS), ("report", REPORTS))
    for word in words.split()
}


@dataclass
class Grammar:
    """Insult weights by word beginning, and the factors of the document score."""

    insults: dict[str, float]
    factors: list[float]

    def clause_weights(self, text: str) -> list[float]:
        """Insult weights summed by the state they were met in, then the number of threats."""
        sums = [0.0] * 5
        low, done = text.lower(), 0
        for last, size in self._matcher().iter(low):
            start = last + 1 - size
            if start < done or (start and low[start - 1].isalpha()):
                continue
            begin = max(low.rfind(mark, done, start) for mark in ".!?;\n") + 1 or done
            sentence = SENTENCE.match(low, begin)
            done = sentence.end()
            for output, weight in self._read(sentence.group()):
                sums[output] += weight
        return sums

    def _read(self, sentence: str) -> Iterator[tuple[int, float]]:
        """Run the composed transducers over one sentence."""
        reported = denied = aimed = threatened = False
        for step in STEP.findall(sentence):
            if step in ",:":
                denied = aimed = threatened = False
                continue
            word_class = WORD_CLASSES.get(step)
            if word_class == "report":
                reported = True
            elif word_class == "negation":
                denied = True
            elif word_class == "threat":
                threatened = not (denied or reported)
            elif word_class == "target":
                aimed = True
                if threatened:
                    threatened = False
                    yield THREAT, 1.0
            for size in (len(step), *reversed(STEM_SIZES)):
                if weight := self.insults.get(step[:size]):
                    yield REPORTED if reported else DENIED if denied else AIMED if aimed else PLAIN, weight
                    break

    def _matcher(self):
        """Finds the beginnings of insults and threats, so that only their sentences are read."""
        if not hasattr(self, "_automaton"):
            import ahocorasick

            self._automaton = ahocorasick.Automaton()
            for stem in {*self.insults, *THREATS.split()}:
                self._automaton.add_word(stem, len(stem))
            self._automaton.make_automaton()
        return self._automaton

    def score(self, text: str) -> float:
        return _logistic(self.factors, _features(self.clause_weights(text)))


def _features(weights: list[float]) -> list[float]:
    from math import log1p

    return [1.0, log1p(sum(weights[:THREAT])), *(log1p(w) for w in weights[1:])]


def _logistic(factors: list[float], features: list[float]) -> float:
    from math import exp

    return 1 / (1 + exp(-max(-30.0, min(30.0, sum(a * b for a, b in zip(factors, features))))))


def _fit_factors(rows: list[tuple[int, list[float]]], penalty: float = 1.0) -> list[float]:
    """Ridge logistic regression by Newton steps; the constant is not penalised."""
    import numpy as np

    x, y = np.array([r[1] for r in rows]), np.array([r[0] for r in rows], float)
    ridge = np.diag([1e-6] + [penalty] * (x.shape[1] - 1))
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w = w + np.linalg.solve((x * (p * (1 - p) + 1e-9)[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ w)
    return w.tolist()


def _stem_counts(batches):
    """Documents of each label that hold each word beginning."""
    from collections import Counter

    import pyarrow as pa

    for part in byte_slices(batches, "text"):
        counts = {0: Counter(), 1: Counter()}
        for text, toxic in zip(part.column("text").to_pylist(), part.column("toxic").to_pylist()):
            words = set(WORD.findall(text.lower()))
            stems = {word[:n] for word in words for n in STEM_SIZES if len(word) >= n}
            counts[toxic].update(stems | {w for w in words if len(w) > 2})
        for toxic, found in counts.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(found), pa.string()), pa.array([toxic] * len(found), pa.int32()), pa.array(list(found.values()), pa.int64())],
                ["stem", "toxic", "n"],
            )


def learn_grammar(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> Grammar:
    """Learn insult weights and score factors from labelled documents (``toxic`` 0 or 1)."""
    known = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    texts = docs.select("doc_id", text_of(docs).alias("text")).join(chosen, "doc_id").select("text", "toxic").distinct()
    texts = texts.persist()
    try:
        sizes = {r.toxic: r["count"] for r in texts.groupBy("toxic").count().collect()}
        toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
        if not toxic or not clean:
            return Grammar({}, [30.0 if toxic else -30.0, 0, 0, 0, 0, 0])
        a, b = F.sum(F.col("n") * F.col("toxic")), F.sum(F.col("n") * (1 - F.col("toxic")))
        odds = F.log((F.col("a") + 0.5) / (toxic + 1)) - F.log((F.col("b") + 0.5) / (clean + 1))
        error = F.sqrt(1 / (F.col("a") + 0.5) + 1 / (F.col("b") + 0.5))
        terms = (
            texts.mapInArrow(_stem_counts, "stem string, toxic int, n long")
            .groupBy("stem")
            .agg(a.alias("a"), b.alias("b"))
            .where(F.col("a") >= LEAST_DOCUMENTS)
            .select("stem", odds.alias("weight"), (odds / error).alias("certainty"))
            .where((F.col("certainty") >= CERTAINTY) & (F.col("weight") >= LEAST_WEIGHT))
            .orderBy(F.desc("certainty"), "stem")
            .limit(MAX_TERMS)
        )
        grammar = Grammar({r.stem: r.weight for r in terms.collect()}, [])

        def features(batches):
            import pyarrow as pa

            for part in byte_slices(batches, "text"):
                rows = [_features(grammar.clause_weights(t)) for t in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("toxic"), pa.array(rows, pa.list_(pa.float64()))], ["toxic", "features"])

        rows = texts.mapInArrow(features, "toxic int, features array<double>").collect()
        return Grammar(grammar.insults, _fit_factors([(r.toxic, r.features) for r in sorted(rows)]))
    finally:
        texts.unpersist()


def score_texts(docs: DataFrame, grammar: Grammar) -> DataFrame:
    """Each document's toxicity score from 0 to 1."""

    def run(batches):
        import pyarrow as pa

        for part in byte_slices(batches, "text"):
            scores = [grammar.score(text) for text in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select("doc_id", text_of(docs).alias("text")).mapInArrow(run, "doc_id long, score double")


def _held_out(doc_id):
    return F.crc32(doc_id.cast("string")) % 4 == 2


def training_labels(labels: DataFrame) -> DataFrame:
    """The labels used for learning; a fixed quarter of the ids is held out for measuring."""
    return labels.where(~_held_out(F.col("doc_id")))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents scored below ``threshold``, with all their columns."""
    scores = score_texts(docs, learn_grammar(docs, training_labels(labels)))
    return docs.join(scores.where(F.col("score") >= threshold).select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    scores = score_texts(docs, learn_grammar(docs, training_labels(labels)))
    return scores.select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


ship_by_value(__name__)
