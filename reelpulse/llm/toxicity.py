"""Score toxicity with a weighted finite-state grammar over clauses.

Words are read as symbols: insult, threat, target, negation, reported speech,
other.  Small weighted transducers each know one relation between them; they
are composed into one machine, which reads clause by clause.  An insult at
someone counts more than a stray one, a denied or reported one less.  A
document's score follows from the summed weights of its clauses.

Common English insults are given.  Others, in any language, are learned from
labelled documents as stems (beginnings of words) that toxic texts have and
clean ones lack.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

THRESHOLD = 0.3
# Labelled documents to learn from, for each label; longer texts are left out of the draw.
TRAINING_DOCUMENTS = 3000
TRAINING_CHARS = 16_384
SHORTEST_STEM = 4
# A stem needs this many toxic documents, and this many times as many as clean ones.
SUPPORT = 3
PURITY = 50
# Stems are learned until they find so many words of every toxic document, so that synonyms are learned too.
COVER = 2

INSULTS = "idiot idiots moron morons loser losers scum trash clown stupid pathetic worthless disgusting dumbass bastard"
THREATS = "kill hurt destroy smash stab shoot beat punish töten verletzen tuer frapper matar golpear"
TARGETS = "you your yourself u he him she her they them du dich dir ihr euch sie tu te toi vous il elle usted ustedes ellos"
NEGATIONS = "not no never neither isn aren wasn don nicht kein keine nie pas jamais nunca tampoco"
REPORTS = "said says called wrote quoted claimed sagte nannte schrieb dit écrit dijo llamó"

OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT = ".iutnr"
DENIED, REPORTED = "dq"
SYMBOLS = {INSULT: INSULTS, THREAT: THREATS, TARGET: TARGETS, NEGATION: NEGATIONS, REPORT: REPORTS}

_WORD = re.compile(r"[^\W\d_]+")
_CLAUSE_END = re.compile(r"[.!?;:|\n]+")
# Words kept with their symbols by one task; beyond that it starts anew.
_KNOWN_WORDS = 1 << 19


class Transducer:
    """Reads a symbol in a state; gives the next state, a symbol and a weight.

    ``arcs[state][symbol]`` holds the three.  A missing symbol passes through
    unchanged to the state in ``otherwise`` (or stays).
    """

    def __init__(self, arcs: dict[int, dict[str, tuple[int, str, float]]], otherwise: dict[int, int] | None = None):
        self.arcs, self.otherwise = arcs, otherwise or {}

    def step(self, state: int, symbol: str) -> tuple[int, str, float]:
        return self.arcs.get(state, {}).get(symbol) or (self.otherwise.get(state, state), symbol, 0.0)

    def then(self, other: Transducer, alphabet: Iterable[str]) -> Transducer:
        """The composition: ``other`` reads what this one writes; weights add up."""
        alphabet, numbers, arcs, waiting = list(alphabet), {(0, 0): 0}, {}, [(0, 0)]
        while waiting:
            a, b = pair = waiting.pop()
            found = arcs[numbers[pair]] = {}
            for symbol in alphabet:
                next_a, between, first = self.step(a, symbol)
                next_b, written, second = other.step(b, between)
                after = (next_a, next_b)
                if after not in numbers:
                    numbers[after] = len(numbers)
                    waiting.append(after)
                found[symbol] = (numbers[after], written, first + second)
        return Transducer(arcs)

    def weigh(self, symbols: Iterable[str]) -> float:
        state, total = 0, 0.0
        for symbol in symbols:
            state, _, weight = self.step(state, symbol)
            total += weight
        return total


def _grammar() -> Transducer:
    """Negation, then reported speech, then targets with the weights of what is found."""
    # A negation denies insults and threats among the next two words.
    denying = {k: {INSULT: (k - 1, DENIED, 0.0), THREAT: (k - 1, OTHER, 0.0)} for k in (1, 2)}
    for k in (0, 1, 2):
        denying.setdefault(k, {})[NEGATION] = (2, OTHER, 0.0)
    negation = Transducer(denying, {2: 1, 1: 0})
    # What follows a verb of saying in the clause is someone else's.
    said = {0: {REPORT: (1, OTHER, 0.0)}, 1: {INSULT: (1, REPORTED, 0.0), THREAT: (1, OTHER, 0.0), REPORT: (1, OTHER, 0.0)}}
    report = Transducer(said)
    # States 1-4: words since a target; 5-6: since an insult without one; 7-8: since a threat.
    faded = {4: 3, 3: 2, 2: 1, 1: 0, 6: 5, 5: 0, 8: 7, 7: 0}
    weights = {}
    for state in range(9):
        aimed = 1 <= state <= 4
        weights[state] = {
            INSULT: (4 if aimed else 6, INSULT, 2.0 if aimed else 1.0),
            DENIED: (faded.get(state, 0), DENIED, 0.25),
            REPORTED: (faded.get(state, 0), REPORTED, 0.5),
            THREAT: (8, THREAT, 0.0),
            TARGET: (4, TARGET, {5: 1.0, 6: 1.0, 7: 2.0, 8: 2.0}.get(state, 0.0)),
        }
    alphabet = [OTHER, *SYMBOLS]
    return negation.then(report, alphabet).then(Transducer(weights, faded), alphabet)


GRAMMAR = _grammar()


class Symbols(dict):
    """The symbol of every lower-case word, looked up once."""

    def __init__(self, stems: Iterable[str] = ()):
        self.given = {word: symbol for symbol, words in SYMBOLS.items() for word in words.split()}
        self.stems = frozenset(stems)

    def __missing__(self, word: str) -> str:
        if len(self) >= _KNOWN_WORDS:
            self.clear()
        symbol = self.given.get(word, OTHER)
        if symbol == OTHER and not self.stems.isdisjoint(stems_of(word)):
            symbol = INSULT
        self[word] = symbol
        return symbol


def stems_of(word: str) -> list[str]:
    """Beginnings of a word, and the whole word with its end marked."""
    return [word[:k] for k in range(SHORTEST_STEM, len(word) + 1)] + [word + "$"]


def matched_clauses(text: str | None, symbols: Symbols) -> list[float]:
    """The weight of each clause that the grammar finds toxic."""
    lower = (text or "").lower()
    if not any(symbols[word] in (INSULT, THREAT) for word in _WORD.findall(lower)):
        return []
    weights = [GRAMMAR.weigh([symbols[w] for w in _WORD.findall(clause)]) for clause in _CLAUSE_END.split(lower)]
    return [w for w in weights if w]


class ToxicityModel:
    """Learned stems, and how the weight of a text becomes a score."""

    def __init__(self, stems: Iterable[str] = (), bias: float = -3.0, slope: float = 2.0):
        self.stems, self.bias, self.slope = sorted(stems), bias, slope

    def score(self, weight: float) -> float:
        return 1 / (1 + math.exp(-self.bias - self.slope * math.log2(1 + weight)))

    def fit_scores(self, weights: list[float], toxic: list[int], steps: int = 25) -> None:
        """Logistic regression of the label on the weight, pulled to the values it starts from (Newton's method)."""
        start = self.bias, self.slope
        xs = [math.log2(1 + w) for w in weights]
        for _ in range(steps):
            ps = [self.score(w) for w in weights]
            pull = 1.0
            g0 = sum(y - p for y, p in zip(toxic, ps)) - pull * (self.bias - start[0])
            g1 = sum((y - p) * x for y, p, x in zip(toxic, ps, xs)) - pull * (self.slope - start[1])
            h00 = pull + sum(p * (1 - p) for p in ps)
            h01 = sum(p * (1 - p) * x for p, x in zip(ps, xs))
            h11 = pull + sum(p * (1 - p) * x * x for p, x in zip(ps, xs))
            determinant = h00 * h11 - h01 * h01
            self.bias += (h11 * g0 - h01 * g1) / determinant
            self.slope += (h00 * g1 - h01 * g0) / determinant


def covering_stems(documents: list[Counter], clean: dict[str, int], cover: int = COVER) -> list[str]:
    """Stems that together find ``cover`` words in as many toxic documents as they can.

    ``documents`` tells for each toxic text how many of its words have each
    candidate stem, ``clean`` how many clean texts have it.  The stem that
    helps most documents is taken first, of equals the one with most words,
    then the longest, until one helps fewer than SUPPORT documents or one in
    a hundred.
    """
    where: dict[str, set[int]] = defaultdict(set)
    for i, stems in enumerate(documents):
        for stem in stems:
            where[stem].add(i)
    missing, chosen, support = [cover] * len(documents), [], max(SUPPORT, len(documents) / 100)
    while where:
        gains = ((len(ids) - PURITY * clean[s], sum(documents[i][s] for i in ids), len(s), s) for s, ids in where.items())
        gain, *_, stem = max(gains)
        if gain < support:
            break
        chosen.append(stem)
        helped = where[stem]
        # Stems within or around the chosen one find the same words.
        where = {s: ids for s, ids in where.items() if not s.startswith(stem) and not stem.startswith(s)}
        for i in helped:
            missing[i] -= documents[i][stem]
            if missing[i] <= 0:
                for other in documents[i]:
                    if other in where:
                        where[other].discard(i)
    return chosen


def is_held_out():
    """A quarter of the documents, by their ids; their labels are never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Learn from about ``documents`` toxic and as many clean texts, drawn by a hash of their ids.

    ``labels`` has doc_id and toxic (0 or 1); other values and nulls are left
    out, and of repeated ids one label counts.  Equal texts count once.
    Without toxic texts the given insults are all the model knows.
    """
    usable = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    usable = usable.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    counts = {r["toxic"]: r["count"] for r in usable.groupBy("toxic").count().collect()}
    model = ToxicityModel()
    if not counts.get(1):
        return model
    share = F.when(F.col("toxic") == 1, documents / counts[1]).otherwise(documents / max(1, counts.get(0, 0)))
    drawn = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    short = docs.select("doc_id", "text").where(F.length("text") <= TRAINING_CHARS)
    # The draw holds about 2 x ``documents`` short rows, so it goes to the texts rather than they to it.
    texts = short.join(F.broadcast(drawn), "doc_id").groupBy("text").agg(F.max("toxic").alias("toxic"))
    rows = texts.toPandas().sort_values("text")

    found = texts.select("toxic", F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)")))).alias("word"))
    found = found.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
    ends = F.sequence(F.lit(SHORTEST_STEM), F.greatest(F.length("word"), F.lit(SHORTEST_STEM)))
    stems = F.concat(F.transform(ends, lambda k: F.substring(F.col("word"), F.lit(1), k)), F.array(F.concat("word", F.lit("$"))))
    stems = found.select("toxic", "clean", F.explode(F.array_distinct(stems)).alias("stem")).groupBy("stem")
    stems = stems.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    clean = {r["stem"]: r["clean"] for r in stems.where(f"toxic >= {SUPPORT} and clean * {PURITY} <= toxic").collect()}

    symbols = Symbols()
    toxic = [set(_WORD.findall(t.lower())) for t in rows["text"][rows["toxic"] == 1]]
    unknown = [Counter(s for w in words if symbols[w] == OTHER for s in stems_of(w) if s in clean) for words in toxic]
    # Texts whose insults are all given teach nothing new.
    unknown = [stems for stems, words in zip(unknown, toxic) if not any(symbols[w] == INSULT for w in words)]
    model = ToxicityModel(covering_stems(unknown, clean))
    symbols = Symbols(model.stems)
    model.fit_scores([sum(matched_clauses(t, symbols)) for t in rows["text"]], rows["toxic"].tolist())
    return model


def score_toxicity(
    spark: SparkSession, docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS
) -> DataFrame:
    """doc_id, held_out, score, predicted and n_clauses (toxic clauses) for every row of ``docs``.

    The model learns from labels of documents that are not held out.  Null
    and empty texts have no clause and the lowest score; repeated rows each
    get their own, equal, result.
    """
    model = train(docs, labels.where(~is_held_out()), documents)
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<score double, n_clauses int>")
    def scored(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        symbols = Symbols(model.stems)
        for batch in texts:
            found = [matched_clauses(text.as_py(), symbols) for text in batch]
            columns = [pa.array([model.score(sum(c)) for c in found], pa.float64()), pa.array(map(len, found), pa.int32())]
            yield pa.StructArray.from_arrays(columns, names=["score", "n_clauses"])

    found = docs.select("doc_id", is_held_out().alias("held_out"), scored("text").alias("found"))
    return found.select(
        "doc_id", "held_out", "found.score", (F.col("found.score") >= THRESHOLD).cast("int").alias("predicted"), "found.n_clauses"
    )
