"""Toxicity by a weighted grammar over clauses.

A first automaton reads words and marks those that matter: insults, threats,
the people they may be aimed at, negations and verbs of reported speech. Three
transducers, composed into one machine, then rewrite the marks of each clause:
a negated insult ("not an idiot") and a reported one ("he called her an
idiot") count little, one aimed at somebody more, and a threat needs somebody
to be threatened. A text is judged by the summed scores of its clauses, in all
and against its length.

Labelled texts add stems of insults that the word lists lack, weigh all of
them, and fit how scores become a probability.
"""

from __future__ import annotations

from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.columns import add_columns, hashed_sample, held_out
from salesmart.llm.text import Texts, slices, words
from salesmart.session import shared_dir

INSULT, THREAT, TARGET, NEGATION, REPORT, GAP, END = "itynr_."

#: Common words of English, German, French and Spanish by kind; insults and threats match all words that begin so.
WORDS = {
    INSULT: """idiot moron imbecil stupid dumbass scum loser trash garbage worthless pathetic disgusting clown jerk bastard
        asshole dimwit halfwit airhead lowlife parasit vermin filthy repulsive braindead
        dummkopf trottel vollidiot abschaum arschloch wertlos widerlich erbärmlich schwachkopf
        imbécile crétin connard abruti salaud minable dégoûtant débile
        idiota imbécil estúpid cabrón escoria patétic asqueros gilipollas""",
    THREAT: "kill murder strangle stab shoot töte erschieß erwürge tuer étrangler égorger matar estrangular apuñalar",
    TARGET: """you your yourself he she him her they them these those du dich dir ihr euch sie ihn ihm
        tu toi te vous il elle lui ils elles tú te ti usted ustedes él ella ellos ellas""",
    NEGATION: "not no never isn aren wasn don doesn nicht kein keine keinen nie niemals pas jamais aucun nunca jamás ningún",
    REPORT: """said says say wrote writes called calls quoted claimed reported sagte schrieb nannte behauptete
        dit disait écrit appelé traité dijo dice escribió llamó""",
}
STEMS = (INSULT, THREAT)

#: What an insult counts, by what the grammar makes of it.
PLAIN, AIMED, AIMED_LATER, NEGATED, REPORTED, THREATENED = "iabmqT"
WEIGHTS = {PLAIN: 1.0, AIMED: 1.5, AIMED_LATER: 0.5, NEGATED: 0.1, REPORTED: 0.25, THREATENED: 2.0}

#: Words between two marks that part them, and the share of a text that makes a word dense in it.
REACH = 3
DENSE = 0.01
_QUOTES = "“”„‘’‚«»‹›¿¡…–—"
_BREAKS = np.isin(np.arange(256), list(b".;:!?\n\r"))

Rules = dict[tuple[int, str], tuple[int, str]]
#: (state, mark) to (next state, what it becomes); a mark without a rule passes and leaves the state.
NEGATIONS: Rules = {(0, NEGATION): (1, ""), (1, NEGATION): (1, ""), (1, INSULT): (0, NEGATED), (1, THREAT): (0, ""), (1, GAP): (0, GAP), (1, END): (0, END)}
REPORTS: Rules = {(0, REPORT): (1, ""), (1, REPORT): (1, ""), (1, INSULT): (1, REPORTED), (1, THREAT): (1, ""), (1, END): (0, END)}
AIMS: Rules = {
    (0, TARGET): (1, ""), (0, INSULT): (2, PLAIN), (0, THREAT): (3, ""), (0, GAP): (0, ""), (0, END): (0, ""),
    (1, TARGET): (1, ""), (1, INSULT): (1, AIMED), (1, THREAT): (3, ""), (1, GAP): (0, ""), (1, END): (0, ""),
    (2, TARGET): (1, AIMED_LATER), (2, INSULT): (2, PLAIN), (2, THREAT): (3, ""), (2, GAP): (0, ""), (2, END): (0, ""),
    (3, TARGET): (1, THREATENED), (3, INSULT): (2, PLAIN), (3, THREAT): (3, ""), (3, GAP): (0, ""), (3, END): (0, ""),
}


def compose(first: Rules, second: Rules, marks: str) -> Rules:
    """One machine that does what ``second`` makes of the output of ``first``, for every mark in ``marks``."""
    states, rules = [(0, 0)], {}
    for number, (a, b) in enumerate(states):  # grows while it is read
        for mark in marks:
            next_a, between = first.get((a, mark), (a, mark))
            next_b, out = b, ""
            for passed in between:
                next_b, more = second.get((next_b, passed), (next_b, passed))
                out += more
            if (next_a, next_b) not in states:
                states.append((next_a, next_b))
            rules[number, mark] = states.index((next_a, next_b)), out
    return rules


MARKS = INSULT + THREAT + TARGET + NEGATION + REPORT + GAP + END
GRAMMAR = {k: (state, sum(WEIGHTS[x] for x in out)) for k, (state, out) in compose(compose(NEGATIONS, REPORTS, MARKS), AIMS, MARKS).items()}


class Matcher:
    """A finite automaton over the bytes of words; key k is found where its state is reached. Byte 0 ends a word."""

    def __init__(self, keys: list[bytes]):
        steps: list[dict[int, int]] = [{}, {}]  # state 0 is dead, 1 the start
        ends = {}
        for number, key in enumerate(keys):
            state = 1
            for byte in key:
                if byte not in steps[state]:
                    steps[state][byte] = len(steps)
                    steps.append({})
                state = steps[state][byte]
            ends[state] = number
        self.next = np.zeros((len(steps), 256), np.int32)
        self.key = np.full(len(steps), -1)
        for state, to in enumerate(steps):
            self.next[state, list(to)] = list(to.values())
        self.key[list(ends)] = list(ends.values())

    def find(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(word, key) of every key that a word begins with, shorter keys first."""
        word, state, at = np.arange(len(starts)), np.ones(len(starts), np.int32), starts
        found = [(np.zeros(0, int), np.zeros(0, int))]
        while len(word):
            over = at >= ends[word]
            state = self.next[state, np.where(over, 0, data[np.minimum(at, len(data) - 1)])]
            key = self.key[state]
            found.append((word[key >= 0], key[key >= 0]))
            on = (state > 0) & ~over
            word, state, at = word[on], state[on], at[on] + 1
        return np.concatenate([w for w, _ in found]), np.concatenate([k for _, k in found])


class ToxicityModel(NamedTuple):
    keys: dict[bytes, tuple[str, float]]
    """Mark and weight of each word (ending with a zero byte) or stem."""
    bias: float
    slopes: np.ndarray


def _seeds() -> dict[bytes, tuple[str, float]]:
    return {(w if mark in STEMS else w + "\0").encode(): (mark, 1.0) for mark, listed in WORDS.items() for w in listed.split()}


def _prepared(text: Column) -> Column:
    return F.translate(F.lower(text), _QUOTES, " " * len(_QUOTES))


def clause_scores(texts: Texts, matcher: Matcher, keys: list[tuple[str, float]]) -> tuple[np.ndarray, np.ndarray]:
    """For each text the sum of its clauses' scores, and its words."""
    found = words(texts)
    n = np.diff(found.bounds)
    word, key = matcher.find(texts.data, found.starts, found.ends)
    longest = np.full(len(found.starts), -1)
    longest[word] = key  # a longer key comes later
    word = np.flatnonzero(longest >= 0)
    row = found.rows()[word]
    clause = np.searchsorted(np.flatnonzero(_BREAKS[texts.data]), found.starts[word]) + row
    harmful = np.array([mark in STEMS for mark, _ in keys], bool)[longest[word]]
    here = np.isin(clause, clause[harmful])
    totals, state, last, place = np.zeros(len(n)), 0, -1, 0
    for w, r, c, k in zip(word[here].tolist(), row[here].tolist(), clause[here].tolist(), longest[word[here]].tolist(), strict=True):
        if c != last:
            state, last = GRAMMAR[state, END][0], c
        elif w - place > REACH + 1:
            state = GRAMMAR[state, GAP][0]
        place = w
        mark, weight = keys[k]
        state, score = GRAMMAR[state, mark]
        totals[r] += weight * score
    return totals, n


def _features(totals: np.ndarray, n: np.ndarray) -> np.ndarray:
    return np.column_stack([np.log1p(totals), np.log1p(100 * totals / np.maximum(n, 1))])


def _dense_stems(text: str) -> list[str]:
    """Beginnings, of three letters or more, that a hundredth of the text's words share."""
    (part,) = slices(pa.array([text]), limit=1 << 40)
    found, data = words(part), part.data.tobytes().lower()
    stems: Counter = Counter()
    for word, n in Counter(data[s:e].decode(errors="ignore") for s, e in zip(found.starts.tolist(), found.ends.tolist(), strict=True)).items():
        for size in range(3, min(len(word), 12) + 1):
            stems[word[:size]] += n
    return [s for s, n in stems.items() if n >= DENSE * len(found.starts)]


def choose_stems(stems: list[bytes], dense: np.ndarray, toxic: np.ndarray, known: np.ndarray, least: float = 3.0, ratio: float = 10.0) -> list[int]:
    """Columns of ``dense`` (texts by stems) that mark toxic texts, best first; of equally good stems the longest.

    A text in which a chosen stem is dense counts half as much for the next
    ones, and a ``known`` text not at all. No chosen stem begins another.
    """
    clean = (dense[~toxic].sum(0) + 1) / ((~toxic).sum() + 1)
    marked, weight, chosen = dense[toxic], np.where(known[toxic], 0.0, 1.0), []
    free, length = np.ones(len(stems), bool), np.array([len(s) for s in stems])
    while free.any():
        count = weight @ marked
        odds = count / max(toxic.sum(), 1) / clean
        gain = np.where(free & (count >= least) & (odds >= ratio), count * np.log(np.maximum(odds, 1)) + length * 1e-6, 0)
        best = int(gain.argmax())
        if not gain[best]:
            break
        chosen.append(best)
        weight[marked[:, best]] /= 2
        free &= [not s.startswith(stems[best]) and not stems[best].startswith(s) for s in stems]
    return chosen


def _fit(x: np.ndarray, y: np.ndarray, start: np.ndarray, pull: float = 0.02) -> np.ndarray:
    """Logistic regression by Newton's method, held near ``start``."""
    x, w = np.column_stack([np.ones(len(x)), x]), start.copy()
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + pull * np.eye(x.shape[1]), x.T @ (p - y) + pull * (w - start))
        w -= np.clip(step, -2, 2)
    return w


#: Bias and slopes without labels: about three insults in two hundred words make an even chance.
START = np.array([-4.0, 0.5, 3.5])


def train(documents: DataFrame, labels: DataFrame, rows: int = 5000) -> ToxicityModel:
    """Learn from documents (doc_id, text) whose labels (doc_id, toxic 0 or 1) are not held out.

    About ``rows`` labelled documents are used, chosen by hashed ids. Without
    any, the word lists and fixed coefficients remain.
    """
    shared_dir(documents.sparkSession)
    known = labels.filter(F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    sample = documents.select("doc_id", _prepared(F.col("text")).alias("text")).join(F.broadcast(hashed_sample(known, "doc_id", rows)), "doc_id")
    # copies would pass for many texts with the same words
    sample = sample.filter("text is not null").select("text", "toxic").distinct().checkpoint()

    seeds = _seeds()

    def scored(keys: dict[bytes, tuple[str, float]]) -> list:
        matcher = Matcher(list(keys))

        def compute(text):
            found = [clause_scores(part, matcher, list(keys.values())) for part in slices(text)]
            return [pa.array(np.concatenate([np.zeros(0), *[f[k] for f in found]]).astype(float)) for k in (0, 1)]

        return add_columns(sample, [F.col("text")], "total double, words double", compute)

    plain = scored(seeds).filter("toxic = 1 and total < 0.01 * words").select("text")
    found = add_columns(plain, [F.col("text")], "stems array<string>", lambda text: [pa.array([_dense_stems(t) for t in text.to_pylist()], pa.list_(pa.string()))])
    counted = found.select(F.explode("stems").alias("stem")).groupBy("stem").count().filter("count >= 3")
    stems = sorted(r.stem.encode() for r in counted.select("stem").collect())
    candidates = [*stems, *[k for k, (mark, _) in seeds.items() if mark in STEMS and k not in stems]]
    matcher = Matcher(candidates)

    def dense(text):
        out = []
        for part in slices(text):
            found = words(part)
            word, key = matcher.find(part.data, found.starts, found.ends)
            pairs, n = np.unique(found.rows()[word] * len(candidates) + key, return_counts=True)
            row, key = np.divmod(pairs, len(candidates))
            much = n >= DENSE * np.diff(found.bounds)[row]
            out += [k.astype(np.int32) for k in np.split(key[much], np.searchsorted(row[much], np.arange(1, part.hi - part.lo)))]
        return [pa.array(out, pa.list_(pa.int32()))]

    examples = add_columns(sample, [F.col("text")], "dense array<int>", dense).select("toxic", "dense").collect()
    if not examples:
        return ToxicityModel(seeds, START[0], START[1:])
    toxic = np.array([r.toxic == 1 for r in examples])
    table = np.zeros((len(examples), len(candidates)), bool)
    for i, r in enumerate(examples):
        table[i, r.dense] = True
    listed = np.array([seeds.get(k, ("",))[0] in STEMS for k in candidates])
    chosen = [k for k in choose_stems(candidates, table, toxic, table[:, listed].any(1)) if not listed[k]]

    # what is as common in clean texts as in toxic ones weighs nothing
    shares = [(table[side].sum(0) + prior) / (side.sum() + 1) for side, prior in ((~toxic, 0.1), (toxic, 1.0))]
    weights = np.clip(1 - shares[0] / shares[1], 0, 1)
    keys = dict(seeds)
    keys |= {candidates[k]: (seeds.get(candidates[k], (INSULT,))[0], float(weights[k])) for k in [*chosen, *np.flatnonzero(listed)]}
    got = np.array([(r.toxic, r.total, r.words) for r in scored(keys).select("toxic", "total", "words").collect()], float)
    fitted = _fit(_features(got[:, 1], got[:, 2]), got[:, 0], START)
    return ToxicityModel(keys, float(fitted[0]), fitted[1:])


def score(documents: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """``documents`` with score (0 to 1, higher is more toxic) and predicted (1 from ``threshold``); null texts count as empty."""
    shared = documents.sparkSession.sparkContext.broadcast((Matcher(list(model.keys)), list(model.keys.values()), model.bias, model.slopes))

    def compute(text):
        matcher, keys, bias, slopes = shared.value
        raw = [bias + _features(*clause_scores(part, matcher, keys)) @ slopes for part in slices(text)]
        scores = 1 / (1 + np.exp(-np.clip(np.concatenate([np.zeros(0), *raw]), -30, 30)))
        return [pa.array(scores), pa.array((scores >= threshold).astype(np.int32))]

    return add_columns(documents, [_prepared(F.col("text"))], "score double, predicted int", compute)
