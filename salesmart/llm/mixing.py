"""Mixing domains to target weights with soft membership.

A naive Bayes classifier, learned from labelled texts, gives each document a
share in every domain. Nonnegative rates (how often a document is to be
used) are then fitted so that the expected tokens of each domain,
sum of rate x tokens x share, match the targets. The fit is a projected
gradient descent on the squared misses, scaled by how much the domains overlap:
every step is one grouped sum over the documents, and only one number per
domain returns to the driver (one per pair of domains before the first step).
"""

from __future__ import annotations

import logging
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.columns import add_columns, hashed_sample
from salesmart.llm.text import slices, word_counts, words
from salesmart.session import let_workers_import, shared_dir

BUCKETS = 4096
ROWS = 512
#: Steps in which the fit has to come a hundredth nearer to its targets.
PATIENCE = 10
_LOG = logging.getLogger(__name__)


class DomainModel(NamedTuple):
    domains: list[str]
    weights: np.ndarray
    """Logarithm of each hashed word's share, by bucket and domain."""


def train(labelled: DataFrame, rows: int = 4000) -> DomainModel:
    """Learn from labelled texts (doc_id, text, domain), about ``rows`` of them chosen by hashed ids."""
    let_workers_import(labelled.sparkSession)
    labelled = labelled.filter(F.col("text").isNotNull() & F.col("domain").isNotNull())
    sample = hashed_sample(labelled, "doc_id", rows).select("text", F.col("domain").cast("string").alias("domain"))

    def counts(batches):
        for batch in batches:
            domain = np.array(batch.column(1).to_pylist(), object)
            for part in slices(batch.column(0), rows=ROWS):
                found = word_counts(words(part), BUCKETS)
                for name in sorted(set(domain[part.lo : part.hi])):
                    total = found[domain[part.lo : part.hi] == name].sum(0)
                    at = np.flatnonzero(total)
                    yield pa.RecordBatch.from_arrays([pa.array([name] * len(at)), pa.array(at), pa.array(total[at].astype(float))], names=["domain", "bucket", "n"])

    found = sample.mapInArrow(counts, "domain string, bucket long, n double").groupBy("domain", "bucket").agg(F.sum("n").alias("n")).collect()
    domains = sorted({r.domain for r in found})
    table = np.ones((BUCKETS, len(domains)))
    for r in found:
        table[r.bucket, domains.index(r.domain)] += r.n
    return DomainModel(domains, np.log(table / table.sum(0)).astype(np.float32))


def memberships(documents: DataFrame, model: DomainModel, evidence: float = 20.0) -> DataFrame:
    """``documents`` with domain_shares (in the order of model.domains, adding up to 1) and n_words.

    A text counts as much as ``evidence`` words at most, so that mixed texts
    keep a share in each of their domains. A text without words has equal shares.
    Where there was nothing to learn domains from, shares are empty lists.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def compute(text):
        model = shared.value
        shares, sizes = [], []
        for part in slices(text, rows=ROWS):
            counts = word_counts(words(part), BUCKETS)
            n = counts.sum(1, dtype=np.float64)
            if not model.domains:
                shares.append(np.zeros((len(n), 0)))
                sizes.append(n.astype(np.int64))
                continue
            logs = (counts @ model.weights) * (np.minimum(n, evidence) / np.maximum(n, 1))[:, None]
            p = np.exp(logs - logs.max(1, keepdims=True))
            shares.append(np.round(p / p.sum(1, keepdims=True), 3))
            sizes.append(n.astype(np.int64))
        flat = np.concatenate([*shares, np.zeros((0, len(model.domains)))])
        flat = flat / np.maximum(flat.sum(1, keepdims=True), 1e-9)
        lists = pa.ListArray.from_arrays(pa.array((np.arange(len(flat) + 1) * len(model.domains)).astype(np.int32)), pa.array(flat.ravel()))
        return [lists, pa.array(np.concatenate([*sizes, np.zeros(0, np.int64)]))]

    return add_columns(documents, [F.col("text")], "domain_shares array<double>, n_words long", compute)


def smoothed_targets(totals: np.ndarray, power: float = 0.7) -> np.ndarray:
    """Shares proportional to the present ones to a power: below 1, small domains gain."""
    raised = np.asarray(totals, float) ** power
    return raised / raised.sum() if raised.sum() else raised


def _rate(shares: Column, steps: list[np.ndarray], least: float) -> Column:
    """A document's rate after gradient steps: it starts at 1 and never falls under ``least``."""
    rate = F.lit(1.0)
    if not steps:
        return rate
    moves = F.array(*[F.array(*[F.lit(float(x)) for x in g]) for g in steps])

    def move(gradient: Column) -> Column:
        return F.aggregate(F.zip_with(shares, gradient, lambda p, x: p * x), F.lit(0.0), lambda a, b: a + b)

    return F.aggregate(moves, rate, lambda r, g: F.greatest(F.lit(float(least)), r - move(g)))


def fitted_rate(
    members: DataFrame, targets: np.ndarray | None = None, least: float = 0.0, tolerance: float = 1e-3, size: str = "n_words"
) -> Column:
    """Expected uses of a document, from its domain_shares, fitted to all ``members`` (with domain_shares and ``size``).

    ``size`` names the column that domains are measured by: n_tokens of
    token_counts for shares of tokens, which differ from shares of words where
    languages do. ``targets`` are the wanted shares of the domains, scaled so that no domain
    needs a mean rate under ``least``; by default those of smoothed_targets.
    The fit ends within ``tolerance`` of the targets, or once ``PATIENCE`` steps
    bring it no nearer; it then logs what is missing. Without domains all rates are 1.
    """
    shared_dir(members.sparkSession)
    # documents with equal shares get equal rates, so each profile is fitted once
    profiles = members.groupBy("domain_shares").agg(F.sum(size).cast("double").alias("tokens")).checkpoint(eager=True)
    width = profiles.select(F.max(F.size("domain_shares"))).first()[0] or 0

    def totals(done: list[np.ndarray]) -> np.ndarray:
        weight = _rate(F.col("domain_shares"), done, least) * F.col("tokens")
        row = profiles.agg(*[F.coalesce(F.sum(weight * F.col("domain_shares")[k]), F.lit(0.0)) for k in range(width)]).first()
        return np.array(row, float)

    def overlaps() -> np.ndarray:
        """Tokens that each pair of domains has in common."""
        products = F.flatten(F.transform("domain_shares", lambda x: F.transform("domain_shares", lambda y: x * y * F.col("tokens"))))
        sums = profiles.select(F.posexplode(products).alias("pair", "n")).groupBy("pair").agg(F.sum("n").alias("n")).collect()
        return np.array([r.n for r in sorted(sums)]).reshape(width, width)

    done: list[np.ndarray] = []
    if width and (now := totals(done)).sum():
        wanted = smoothed_targets(now) if targets is None else np.asarray(targets, float) / np.sum(targets)
        size = now.sum() if not least else least * max(a / b for a, b in zip(now, wanted, strict=True) if b > 0)
        wanted = wanted * size
        scale = np.linalg.pinv(overlaps(), rcond=1e-6, hermitian=True)
        misses = [np.abs(now - wanted).max() / size]
        while misses[-1] > tolerance and not (len(misses) > PATIENCE and misses[-1] > 0.99 * misses[-1 - PATIENCE]):
            done.append(scale @ (now - wanted))
            now = totals(done)
            misses.append(np.abs(now - wanted).max() / size)
        if misses[-1] > tolerance:
            _LOG.warning("the domains miss their targets by up to %.2g of all tokens", misses[-1])
    return _rate(F.col("domain_shares"), done, least)


def fit_rates(members: DataFrame, *args, **options) -> DataFrame:
    """``members`` with rate, the expected uses of each document; further arguments as for fitted_rate."""
    return members.withColumn("rate", fitted_rate(members, *args, **options))


def draw(members: DataFrame, key: Column, seed: int = 1) -> DataFrame:
    """Each document as often as its rate says: the whole part always, the rest by a hash of its key."""
    chance = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1_000_000)) / 1_000_000
    copies = (F.floor("rate") + (chance < F.col("rate") - F.floor("rate")).cast("long")).cast("int")
    return members.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), copies))).drop("_copy")
