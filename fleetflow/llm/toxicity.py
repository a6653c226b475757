"""Toxicity from clauses that match a weighted pattern grammar.

Words become symbols: insult, threat, target (whom it is aimed at), negation
and reported speech.  Three small finite-state transducers read the symbols of
a clause: the first marks what a negation governs, the second what somebody
else is quoted as saying, the third joins an insult or threat with its target.
They are composed into one, which turns a clause into the pattern it matches,
such as a threat against somebody or a negated insult.  A text's score is a
logistic sum of its patterns' weights.

Insults that no list has are learned from labels: word beginnings that keep
turning up in toxic documents without a match, and hardly ever in others, join
the lexicon.  The weights start from the values below and are fitted on the
same bounded sample of labelled documents.  Documents are scored where they are read and never
shuffled.  Null and empty texts match nothing and get the base score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetflow.llm import arrays

#: Words by symbol, in English, German, French and Spanish.
LEXICON = {
    "insult": """idiot idiots moron morons stupid dumb fool loser losers scum trash garbage pathetic worthless
        disgusting clown clowns filthy vermin ugly bastard bitch asshole jerk retard imbecile coward parasite pig freak
        dummkopf trottel abschaum arschloch dreckig widerlich wertlos versager depp schwein
        imbécile crétin ordure salaud connard minable dégoûtant raclure débile
        idiota imbécil estúpido estúpida basura asqueroso escoria patético inútil cabrón""",
    "threat": """kill murder hurt stab shoot strangle destroy beat burn punish hang smash
        töten umbringen schlagen erschießen vernichten tuer frapper brûler écraser matar golpear quemar disparar""",
    "target": """you your yours yourself u ur him her them they he she these those people everyone
        du dich dein euch ihr sie ihn tu te toi ton vous votre eux ti tú tus usted ustedes ellos""",
    "negation": """not no never isn aren wasn don doesn didn won cannot without nobody nothing
        nicht kein keine nie niemals ne pas jamais aucun sin nunca jamás""",
    "report": """said says say told called calls claimed claims wrote reported quoted alleged according
        sagte nannte schrieb behauptete dit appelé écrit dijo llamó escribió""",
}
#: Patterns of a clause and the weights they have before labels are seen.
PATTERNS = {
    "insult": 3.0,
    "insult+target": 4.5,
    "threat": 0.0,
    "threat+target": 4.0,
    "negated insult": 0.5,
    "negated threat": -0.5,
    "reported insult": 0.5,
    "reported threat": 0.5,
}
#: How firmly a weight is held at its first value, in labelled documents.
PRIOR_STRENGTH = 1.0
BASE_WEIGHT = -3.0

#: Lengths in bytes of the word beginnings that can be learned as insults.
STEM_BYTES = (4, 5, 6)
#: A learned beginning explains this many more toxic documents, at least.
MIN_SUPPORT = 3
#: At most this part of the documents with a learned beginning may be harmless.
MAX_HARMLESS = 0.05

_CLAUSE_ENDS = np.isin(np.arange(256), np.frombuffer(b".!?;\n", np.uint8))


@dataclass(frozen=True)
class Transducer:
    """Arcs (state, symbol) to (state, written symbol); a symbol without an arc is passed on."""

    arcs: dict[tuple, tuple]
    start: object = 0

    def step(self, state, symbol):
        return self.arcs.get((state, symbol), (state, symbol))

    def compose(self, after: Transducer, symbols: set[str]) -> Transducer:
        """One transducer that does what this and then ``after`` would do."""
        start, arcs = (self.start, after.start), {}
        open_states, seen = [start], {start}
        while open_states:
            one, two = state = open_states.pop()
            for symbol in symbols:
                next_one, middle = self.step(one, symbol)
                next_two, written = after.step(two, middle)
                arcs[state, symbol] = (found := (next_one, next_two)), written
                if found not in seen:
                    seen.add(found)
                    open_states.append(found)
        return Transducer(arcs, start)


def _negation() -> Transducer:
    """A negation governs the next insult or threat of its clause."""
    arcs = {(0, "negation"): (1, None)}
    for kind in ("insult", "threat"):
        arcs[1, kind] = (0, f"negated {kind}")
    return Transducer(arcs)


def _reporting() -> Transducer:
    """What follows a verb of saying is somebody else's."""
    arcs = {(0, "report"): (1, None)}
    for kind in ("insult", "threat"):
        arcs[1, kind] = (1, f"reported {kind}")
        arcs[1, f"negated {kind}"] = (1, f"reported {kind}")
    return Transducer(arcs)


def _aiming() -> Transducer:
    """Join an insult or a threat with a target before or after it."""
    arcs = {(0, "target"): ("target", None)}
    for kind in ("insult", "threat"):
        arcs[0, kind] = (kind, kind)
        arcs["target", kind] = ("target", f"{kind}+target")
        arcs[kind, "target"] = ("target", f"{kind}+target")
    return Transducer(arcs)


@cache
def grammar() -> Transducer:
    symbols = set(LEXICON)
    return _negation().compose(_reporting(), symbols).compose(_aiming(), symbols)


@cache
def _symbols() -> tuple[np.ndarray, np.ndarray, list[str]]:
    names = list(LEXICON)
    pairs = [(w, k) for k, name in enumerate(names) for w in LEXICON[name].split()]
    hashes = arrays.split_words(pa.array([w for w, _ in pairs])).hashes
    order = np.argsort(hashes)
    return hashes[order], np.array([k for _, k in pairs])[order], names


#: The pattern that counts where a clause matches several, strongest first.
_STRENGTH = ["threat+target", "insult+target", "insult", "reported threat", "reported insult", "negated insult", "threat", "negated threat"]


def clause_pattern(symbols: list[str]) -> str | None:
    """The strongest pattern in a clause's symbols."""
    machine, written = grammar(), set()
    state = machine.start
    for symbol in symbols:
        state, out = machine.step(state, symbol)
        written.add(out)
    return next((p for p in _STRENGTH if p in written), None)


def _stems(texts: pa.Array, words: arrays.Words) -> list[np.ndarray]:
    """Hashes of each word's first bytes, one array for each length."""
    raw = arrays.LOWER[arrays.flat(texts)[0]]
    return [arrays.hash_spans(raw, words.start, np.minimum(words.end, words.start + n)) for n in STEM_BYTES]


def match(texts: pa.Array, learned: np.ndarray) -> np.ndarray:
    """How many clauses of each text match each pattern; ``learned``: sorted hashes of more insults."""
    hashes, kinds, names = _symbols()
    raw, bounds = arrays.flat(texts)
    words = arrays.split_words(texts, arrays.ALPHANUMERIC)
    at = np.minimum(np.searchsorted(hashes, words.hashes), len(hashes) - 1)
    kind = np.where(hashes[at] == words.hashes, kinds[at], -1)
    if len(learned):
        for stems in _stems(texts, words):
            near = np.minimum(np.searchsorted(learned, stems), len(learned) - 1)
            kind[(learned[near] == stems) & (kind < 0)] = names.index("insult")
    known = np.flatnonzero(kind >= 0)
    kind, owner = kind[known], words.owner[known]
    clause = np.cumsum(_CLAUSE_ENDS[raw])[words.start[known]] + owner if len(known) else known
    # Only clauses with an insult or a threat can match.
    strong = np.unique(clause[kind <= names.index("threat")])
    kept = np.isin(clause, strong)
    kind, owner, clause = kind[kept], owner[kept], clause[kept]
    found = np.zeros((len(texts), len(PATTERNS)))
    columns = {p: k for k, p in enumerate(PATTERNS)}
    cuts = np.flatnonzero(np.diff(clause, prepend=-1)) if len(clause) else []
    for begin, end in zip(cuts, [*cuts[1:], len(clause)]):
        pattern = clause_pattern([names[k] for k in kind[begin:end]])
        if pattern:
            found[owner[begin], columns[pattern]] += 1
    return found


def fit(counts: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Base weight and pattern weights by logistic regression, held towards their first values."""
    first = np.array([BASE_WEIGHT, *PATTERNS.values()])
    x, weights = np.column_stack([np.ones(len(counts)), np.log2(1 + counts)]), first.copy()
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - labels) + PRIOR_STRENGTH * (weights - first)
        bend = (x * (p * (1 - p))[:, None]).T @ x + PRIOR_STRENGTH * np.eye(len(first))
        step = np.linalg.solve(bend, slope)
        weights = weights - np.clip(step, -1, 1)
        if np.abs(step).max() < 1e-6:
            break
    return weights


@dataclass(frozen=True)
class Model:
    """Pattern weights, and sorted hashes of the word beginnings learned as insults."""

    weights: np.ndarray
    learned: np.ndarray


def _by_text(documents: DataFrame, other: str, types: str, output) -> DataFrame:
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.chunks(batches):
            yield pa.RecordBatch.from_arrays([batch.column(other), output(batch.column("text"))], [other, "result"])

    return documents.select(other, "text").mapInArrow(apply, types)


def _stem_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Every different beginning in each text, and the text it is in."""
    words = arrays.split_words(texts, arrays.ALPHANUMERIC)
    found, owner = np.concatenate(_stems(texts, words)), np.tile(words.owner, len(STEM_BYTES))
    order = np.lexsort((found, owner))
    found, owner = found[order], owner[order]
    fresh = np.ones(len(found), bool)
    fresh[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
    return found[fresh], owner[fresh]


def learn_insults(labelled: DataFrame) -> np.ndarray:
    """Beginnings that explain toxic documents without a match, chosen one by one by what they add."""
    none = np.zeros(0, np.uint64)

    def unexplained(texts: pa.Array) -> pa.Array:
        open_ones = match(texts, none)[:, :2].sum(axis=1) == 0
        found, owner = _stem_sets(texts)
        kept = open_ones[owner]
        return arrays.lists(found[kept].view(np.int64), np.searchsorted(owner[kept], np.arange(len(texts) + 1)))

    toxic = [r[0] for r in _by_text(labelled.where("label = 1"), "label", "label int, result array<bigint>", unexplained).select("result").collect()]
    toxic = [np.array(x, np.int64).view(np.uint64) for x in toxic if x]
    if not toxic:
        return none
    candidates, support = np.unique(np.concatenate(toxic), return_counts=True)
    candidates = candidates[support >= MIN_SUPPORT]
    if not len(candidates):
        return none

    def among_harmless(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(candidates), np.int64)
        for batch in arrays.chunks(batches):
            found, _ = _stem_sets(batch.column("text"))
            at = np.minimum(np.searchsorted(candidates, found), len(candidates) - 1)
            total += np.bincount(at[candidates[at] == found], minlength=len(candidates))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["at", "n"])

    harmless = np.zeros(len(candidates), np.int64)
    counted = labelled.where("label = 0").select("text").mapInArrow(among_harmless, "at bigint, n bigint")
    for at, n in counted.groupBy("at").agg(F.sum("n")).collect():
        harmless[at] = n
    places = [np.flatnonzero(np.isin(candidates, x, assume_unique=True)) for x in toxic]
    total = np.bincount(np.concatenate(places), minlength=len(candidates))
    usable, chosen = harmless <= MAX_HARMLESS * total, []
    while places:
        adds = np.where(usable, np.bincount(np.concatenate(places), minlength=len(candidates)), 0)
        best = int(np.argmax(adds - harmless))
        if adds[best] < MIN_SUPPORT:
            break
        chosen.append(candidates[best])
        places = [x for x in places if best not in x]
    return np.sort(np.array(chosen, np.uint64))


def train(labelled: DataFrame) -> Model:
    """Learn insults and fit the weights on labelled texts (text, label 0 or 1)."""
    learned = learn_insults(labelled)
    as_lists = lambda t: arrays.lists(match(t, learned).ravel(), np.arange(len(t) + 1) * len(PATTERNS))
    rows = _by_text(labelled, "label", "label int, result array<double>", as_lists).collect()
    counts = np.array([r["result"] for r in rows], float).reshape(len(rows), len(PATTERNS))
    return Model(fit(counts, np.array([r["label"] for r in rows], float)), learned)


def score(documents: DataFrame, model: Model) -> DataFrame:
    """doc_id and score (0 to 1, higher is more toxic) of every document."""

    def probability(texts: pa.Array) -> pa.Array:
        total = model.weights[0] + np.log2(1 + match(texts, model.learned)) @ model.weights[1:]
        return pa.array(1 / (1 + np.exp(-np.clip(total, -30, 30))))

    return _by_text(documents, "doc_id", "doc_id bigint, result double", probability).select(
        "doc_id", F.col("result").alias("score")
    )
