"""Toxicity scores from a weighted finite-state grammar over clauses.

Words map to symbols: insult, threat, target, negation, report or other.  The
insults and their weights are stems learned from labelled documents; the other
classes are closed lists.  In each clause a cascade of transducers rewrites
the symbols: a report marks what follows as somebody else's words, a negation
weakens insults shortly after it, a target next to an insult or threat aims
it.  A document is scored by the weights of its matched clauses by kind.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.llm.columns import on_numbered_columns
from hirelens.llm.runs import Pretokens, blocks, hashed_words, pieces, shingles
from hirelens.llm.samples import fit_logistic, labelled_sample

#: Labelled documents that a model learns from, at most.
SAMPLE_ROWS = 8000

#: Stems in the learned lexicon, at most, and their lengths in characters.
LEXICON_SIZE = 2000
STEM_LENGTHS = (4, 5, 6, 7, 8, 10, 12)

#: A stem needs this share of the toxic documents (and four of them), and to be
#: this many times as frequent there as in the others.
LEAST_SHARE, LEAST_RATIO = 0.015, 8.0

#: Closed word classes in English, German, French and Spanish.
TARGETS = """you your yours yourself u he she him her they them these those people
du dich dir dein deine ihr euch euer sie er ihn ihm leute
tu te toi ton ta vous votre vos il elle ils elles lui eux gens
tú ti usted ustedes vosotros él ella ellos ellas gente""".split()
THREATS = """kill hurt beat burn shoot stab destroy punish die hang crush
töten schlagen verbrennen erschießen vernichten sterben hängen
tuer frapper brûler détruire crever mourir pendre
matar golpear quemar destruir morir colgar""".split()
NEGATIONS = """not no never neither nor without isn aren wasn don doesn didn won
nicht kein keine nie niemals ohne
pas jamais aucun aucune sans
nunca jamás ningún ninguna sin""".split()
REPORTS = """said says say wrote writes called calls claimed claims reported quoted according
sagte sagt schrieb nannte behauptete laut
dit disait écrit appelé selon
dijo dice escribió llamó según""".split()

#: Text handled at once, which bounds a worker's memory.
BLOCK_BYTES = 1 << 22

CLAUSE_END = r"[.!?;:\n]"

#: Symbols of the words, then those that transducers make of them.
OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT, END, GAP = "wiktnr. "
NEGATED, REPORTED, AIMED, AIMED_THREAT = "xqaK"
KINDS = (INSULT, AIMED, NEGATED, REPORTED, AIMED_THREAT)


class Transducer(NamedTuple):
    """Arcs {(state, symbol): (next state, output)}; a symbol without an arc
    passes unchanged and leaves the state as it is.  State 0 is the start."""

    arcs: dict[tuple[int, str], tuple[int, str]]

    def run(self, symbols: str) -> str:
        state, output = 0, []
        for symbol in symbols:
            state, symbol = self.arcs.get((state, symbol), (state, symbol))
            output.append(symbol)
        return "".join(output)


def grammar(negated_words: int = 3) -> list[Transducer]:
    """The cascade, first to last."""
    reported = Transducer({(0, REPORT): (1, REPORT), (1, INSULT): (1, REPORTED), (1, THREAT): (1, OTHER)})
    arcs = {(s, NEGATION): (negated_words, NEGATION) for s in range(negated_words + 1)}
    for left in range(1, negated_words + 1):
        arcs |= {(left, OTHER): (left - 1, OTHER), (left, TARGET): (left - 1, TARGET),
                 (left, INSULT): (left, NEGATED), (left, THREAT): (left, OTHER)}
    aimed = Transducer({(0, TARGET): (1, TARGET), (1, INSULT): (1, AIMED), (1, THREAT): (1, AIMED_THREAT),
                        (0, THREAT): (2, THREAT), (2, TARGET): (1, AIMED_THREAT)})
    return [reported, Transducer(arcs), aimed]


class Lexicon(NamedTuple):
    stems: pa.StringArray
    weights: np.ndarray


@functools.cache
def _closed_classes() -> tuple[pa.StringArray, np.ndarray]:
    symbols = {w: s for words, s in ((TARGETS, TARGET), (REPORTS, REPORT), (NEGATIONS, NEGATION), (THREATS, THREAT)) for w in words}
    return pa.array(list(symbols)), np.frombuffer("".join(symbols.values()).encode(), np.uint8)


def _stems(words: pa.StringArray) -> Iterator[pa.StringArray]:
    """The words' beginnings by length, then the whole words with their ends
    marked; null where a word is too short."""
    sizes = pc.utf8_length(words)
    for n in STEM_LENGTHS:
        yield pc.if_else(pc.greater_equal(sizes, n), pc.utf8_slice_codeunits(words, 0, n), pa.scalar(None, pa.string()))
    yield pc.if_else(pc.greater_equal(sizes, 3), pc.binary_join_element_wise(words, "$", ""), pa.scalar(None, pa.string()))


def _symbols(split: Pretokens, lexicon: Lexicon) -> tuple[np.ndarray, np.ndarray]:
    """Symbol and insult weight of each distinct word or gap."""
    distinct = split.distinct
    weights = np.zeros(len(distinct))
    padded = np.append(lexicon.weights, 0.0)
    for stems in _stems(distinct):
        found = pc.fill_null(pc.index_in(stems, value_set=lexicon.stems, skip_nulls=True), len(lexicon.weights))
        weights = np.maximum(weights, padded[found.to_numpy(zero_copy_only=False)])
    words, kinds = _closed_classes()
    closed = pc.fill_null(pc.index_in(distinct, value_set=words), len(words)).to_numpy(zero_copy_only=False)
    is_word = pc.match_substring_regex(distinct, r"^[\p{L}\p{N}\p{M}]").to_numpy(zero_copy_only=False)
    ends = pc.match_substring_regex(distinct, CLAUSE_END).to_numpy(zero_copy_only=False)
    symbols = np.where(is_word, ord(OTHER), np.where(ends, ord(END), ord(GAP))).astype(np.uint8)
    symbols = np.where(closed < len(words), np.append(kinds, 0)[closed], symbols).astype(np.uint8)
    symbols[weights > 0] = ord(INSULT)
    return symbols, weights


def clause_features(texts: pa.StringArray, lexicon: Lexicon) -> np.ndarray:
    """Per text: for each kind of match the logarithm of its summed weight,
    then that of all matches, and their weight for each hundred words."""
    parts = [_block_features(texts.slice(a, b - a), lexicon) for a, b in blocks(texts, BLOCK_BYTES)]
    return np.concatenate(parts) if parts else np.zeros((0, len(KINDS) + 2))


def _block_features(texts: pa.StringArray, lexicon: Lexicon) -> np.ndarray:
    split = pieces(pc.utf8_lower(texts))
    sums = np.zeros((len(texts), len(KINDS)))
    if len(split.codes):
        of_piece, weight_of = _symbols(split, lexicon)
        symbols, weights = of_piece[split.codes], weight_of[split.codes]
        starts = np.zeros(len(symbols) + 1, bool)
        starts[split.offsets] = True
        starts[1:] |= symbols == ord(END)
        edges = np.flatnonzero(starts)
        marked = np.flatnonzero((symbols == ord(INSULT)) | (symbols == ord(THREAT)))
        cascade = grammar()
        for clause in np.unique(np.searchsorted(edges, marked, "right") - 1):
            a, b = edges[clause], edges[clause + 1]
            kept = np.flatnonzero((symbols[a:b] != ord(GAP)) & (symbols[a:b] != ord(END))) + a
            matched = symbols[kept].tobytes().decode()
            for transducer in cascade:
                matched = transducer.run(matched)
            row = np.searchsorted(split.offsets, a, "right") - 1
            for place, symbol in zip(kept, matched):
                if symbol in KINDS:
                    sums[row, KINDS.index(symbol)] += weights[place] or 1.0
    words = np.maximum(np.diff(split.offsets) / 2, 20)
    total = sums.sum(1)
    return np.column_stack((np.log1p(sums), np.log1p(total), np.minimum(100 * total / words, 30) / 10))


def learn_lexicon(sample: DataFrame, size: int = LEXICON_SIZE) -> Lexicon:
    """Stems that tell toxic documents from others, with their log ratio of
    document frequencies.  Near copies, which share the smallest hash of their
    word pairs, count as one document."""

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(x, y - x) for b in batches for x, y in blocks(b.column(0), BLOCK_BYTES)):
            hashes, offsets = shingles(hashed_words(batch.column(0)), 2)
            filled = np.flatnonzero(np.diff(offsets))
            if len(filled):
                least = np.minimum.reduceat(hashes, offsets[:-1][filled])
                rows = batch.take(pa.array(filled))
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(least.view(np.int64))], ["text", "label", "least"])

    def stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(x, y - x) for b in batches for x, y in blocks(b.column(0), BLOCK_BYTES)):
            split = pieces(pc.utf8_lower(batch.column(0)))
            labels = batch.column(1).to_numpy(zero_copy_only=False)
            rows = np.repeat(np.arange(len(batch)), np.diff(split.offsets))
            for column in _stems(split.distinct):
                coded = column.dictionary_encode()
                codes = pc.fill_null(coded.indices, -1).to_numpy(zero_copy_only=False)[split.codes]
                seen = codes >= 0
                pairs = np.unique(rows[seen] * np.int64(len(coded.dictionary) + 1) + codes[seen])
                owner, codes = np.divmod(pairs, len(coded.dictionary) + 1)
                for label in (0, 1):
                    counts = np.bincount(codes[labels[owner] == label], minlength=len(coded.dictionary))
                    used = np.flatnonzero(counts)
                    yield pa.RecordBatch.from_arrays(
                        [coded.dictionary.take(pa.array(used)), pa.array(np.full(len(used), label, np.int32)),
                         pa.array(counts[used], pa.int64())], ["stem", "label", "n"])

    single = (sample.mapInArrow(keyed, "text string, label int, least bigint")
              .groupBy("least", "label").agg(F.min("text").alias("text")).select("text", "label"))
    sizes = {r["label"]: r["n"] for r in single.groupBy("label").agg(F.count("*").alias("n")).collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    counted = (single.mapInArrow(stems, "stem string, label int, n bigint").groupBy("stem")
               .agg(F.sum(F.when(F.col("label") == 1, F.col("n")).otherwise(0)).alias("toxic"),
                    F.sum(F.when(F.col("label") == 0, F.col("n")).otherwise(0)).alias("clean")))
    ratio = (F.col("toxic") + 0.5) / (toxic + 1) / ((F.col("clean") + 0.5) / (clean + 1))
    rows = (counted.where(F.col("toxic") >= max(4, LEAST_SHARE * toxic)).withColumn("ratio", ratio)
            .where(F.col("ratio") >= LEAST_RATIO).orderBy(F.desc(F.col("toxic") * F.log("ratio")), "stem").limit(size).collect())
    return Lexicon(pa.array([r["stem"] for r in rows], pa.string()), np.log([r["ratio"] for r in rows]))


class ToxicityModel(NamedTuple):
    lexicon: Lexicon
    weights: np.ndarray

    def scores(self, texts: pa.StringArray) -> np.ndarray:
        features = clause_features(texts, self.lexicon)
        return 1 / (1 + np.exp(-(features @ self.weights[:-1] + self.weights[-1])))


def learn_toxicity(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", sample_rows: int = SAMPLE_ROWS,
                   id_col: str = "doc_id", text_col: str = "text") -> ToxicityModel:
    """Learn the insult lexicon and the weights of the kinds of matches from
    at most ``sample_rows`` labelled documents.  Without any toxic document
    the lexicon is empty and every text scores alike."""
    sample = labelled_sample(docs, labels, label_col, sample_rows, id_col, text_col)
    lexicon = learn_lexicon(sample)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = clause_features(batch.column(0), lexicon)
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.array(list(features), pa.list_(pa.float64()))], ["label", "features"])

    rows = sample.mapInArrow(measure, "label int, features array<double>").toPandas()
    features = np.array(rows["features"].tolist()).reshape(len(rows), len(KINDS) + 2)
    return ToxicityModel(lexicon, fit_logistic(features, rows["label"].to_numpy(float)))


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, ``score`` (0 to 1, higher is more toxic) and
    ``predicted`` (1 from ``threshold`` on).  Null and empty texts score as
    texts without any match; repeated rows are kept; other columns are not
    read."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(shared.value.scores(batch.column(1)))], ["id", "score"])

    source = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    scored = source.mapInArrow(score, f"id {source.schema['id'].dataType.simpleString()}, score double")
    return scored.select(F.col("id").alias(id_col), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, as they are."""
    return on_numbered_columns(docs, functools.partial(_drop_toxic, model=model, threshold=threshold), text_col=text_col)


def _drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float, text_col: str) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            clean = shared.value.scores(batch.column(0)) < threshold
            yield batch.select(batch.schema.names[1:]).filter(pa.array(clean))

    return docs.select(F.coalesce(F.col(text_col), F.lit("")).alias("_text"), *docs.columns).mapInArrow(keep, docs.schema)
