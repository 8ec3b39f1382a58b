"""Choose how often to use each document, so that the corpus has the wanted share of every domain."""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moraflow.session import checkpoint_dir

BUCKETS = 8192
#: A word bucket tells domains apart if its frequency differs from the average by this factor, seen this often.
FACTOR, SEEN = 3.0, 20


def _buckets(text: Column) -> Column:
    """The bucket of every word and punctuation mark, from 0; none for a null text."""
    words = F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+|[^\p{L}\p{N}\s]"), F.lit(0))
    found = F.transform(words, lambda word: F.pmod(F.xxhash64(word), F.lit(BUCKETS)).cast("int"))
    return F.coalesce(found, F.array().cast("array<int>"))


@dataclass
class DomainModel:
    """Log weight of each word bucket for each domain against the average, and of the domain itself."""

    domains: list[str]
    priors: list[float]
    weights: list[list[float]]

    def scores(self, buckets: Column) -> list[Column]:
        def score(prior: float, weights: list[float]) -> Column:
            table = F.from_json(F.lit(json.dumps(weights)), "array<double>")
            return F.aggregate(buckets, F.lit(prior), lambda total, at: total + F.get(table, at))

        return [score(prior, weights) for prior, weights in zip(self.priors, self.weights, strict=True)]


def learn_domains(labelled: DataFrame, most_documents: int = 20_000) -> DomainModel:
    """Fit a naive Bayes classifier to rows with ``doc_id``, ``text`` and ``domain``.

    About ``most_documents`` rows are read, chosen by a hash of their id.  Words
    count in 8,192 buckets; those that tell no domain apart count as one word.
    Copies of a text count once.
    """
    labelled = labelled.where("domain is not null and text is not null")
    share = min(1.0, most_documents / max(1, labelled.count()))
    sample = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000).select("domain", _buckets(F.col("text")).alias("buckets"))
    sample = sample.distinct()
    sizes = dict(sample.groupBy("domain").count().collect())
    domains = sorted(sizes)
    counts = {domain: [0.0] * BUCKETS for domain in domains}
    for domain, bucket, count in sample.select("domain", F.explode("buckets").alias("bucket")).groupBy("domain", "bucket").count().collect():
        counts[domain][bucket] = float(count)
    totals = {domain: sum(counts[domain]) + 1 for domain in domains}
    average = [sum(counts[d][b] / totals[d] for d in domains) / max(1, len(domains)) for b in range(BUCKETS)]
    ratio = {d: [(counts[d][b] + SEEN * 0.1) / (average[b] * totals[d] + SEEN * 0.1) for b in range(BUCKETS)] for d in domains}
    telling = [
        sum(counts[d][b] for d in domains) >= SEEN and any(max(ratio[d][b], 1 / ratio[d][b]) >= FACTOR for d in domains)
        for b in range(BUCKETS)
    ]
    rest = sum(a for a, t in zip(average, telling, strict=True) if not t) or 1.0
    weights = []
    for domain in domains:
        own = sum(c for c, t in zip(counts[domain], telling, strict=True) if not t) / totals[domain]
        other = math.log(max(own, 1e-9) / rest)
        weights.append([round(math.log(r) if t else other, 4) for r, t in zip(ratio[domain], telling, strict=True)])
    whole = sum(sizes.values())
    return DomainModel(domains, [math.log(sizes[d] / whole) for d in domains], weights)


def memberships(docs: DataFrame, model: DomainModel) -> DataFrame:
    """``doc_id``, ``tokens`` (words and punctuation marks) and ``shares``, the probability of each domain in the model's order."""
    scored = docs.select("doc_id", _buckets(F.col("text")).alias("buckets"))
    scored = scored.select("doc_id", F.size("buckets").alias("tokens"), F.array(*model.scores(F.col("buckets"))).alias("scores"))
    raised = F.transform("scores", lambda score: F.exp(score - F.array_max("scores")))
    scored = scored.select("doc_id", "tokens", raised.alias("raised"))
    whole = F.aggregate("raised", F.lit(0.0), lambda total, x: total + x)
    return scored.select("doc_id", "tokens", whole.alias("whole"), "raised").select(
        "doc_id", "tokens", F.transform("raised", lambda x: x / F.col("whole")).alias("shares")
    )


def fit_rates(members: DataFrame, wanted: list[float], tolerance: float = 0.01, rounds: int = 25) -> Column:
    """A column of nonnegative document rates whose expected tokens per domain come closest to ``wanted``.

    Projected gradient steps on the squared relative errors of the domain
    totals.  All rates begin at 1.  One step needs only the totals under the
    rates so far, so a round is one aggregation, and a rate is a formula of the
    document's own shares.
    """
    domains = range(len(wanted))
    rate = F.lit(1.0)
    scale = None
    for _ in range(rounds):
        totals = members.agg(*[F.sum(rate * F.col("tokens") * F.col("shares")[d]) for d in domains]).first()
        totals = [float(t or 0) for t in totals]
        scale = scale or [max(t, 1.0) for t in totals]
        errors = [(t - w) / s for t, w, s in zip(totals, wanted, scale, strict=True)]
        if max(map(abs, errors), default=0) <= tolerance:
            break
        step = sum((F.col("shares")[d] * errors[d] for d in domains), F.lit(0.0))
        rate = F.greatest(F.lit(0.0), rate - step)
    return rate


def mix(docs: DataFrame, labelled: DataFrame, weights: dict[str, float], repeat: bool = False) -> DataFrame:
    """How often to use each document for a corpus with the given weights of its domains.

    ``labelled`` (``doc_id``, ``domain``) names the domain of some documents; a
    classifier learned from these gives every document a probability for each
    domain.  The rates then make the expected number of tokens of every domain
    proportional to ``weights``, with as many as there are of the scarcest domain.  A domain without a weight is not wanted.
    With ``repeat`` there are instead as many as it takes to use every wanted
    domain whole, so documents of scarce domains are used several times.

    Returns one row per document: ``doc_id``, ``tokens``, ``shares`` (domain to
    probability) and ``rate``.  A null or empty text has no tokens and keeps the
    rate that its shares give.  Without labelled documents every rate is 1.
    Rows without a doc_id are left out.
    """
    checkpoint_dir(docs.sparkSession)
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    domains = labelled.where("doc_id is not null").groupBy("doc_id").agg(F.min("domain").alias("domain"))
    model = learn_domains(docs.join(domains, "doc_id"))
    if not model.domains:
        none = F.create_map().cast("map<string,double>")
        return docs.select("doc_id", F.size(_buckets(F.col("text"))).alias("tokens"), none.alias("shares"), F.lit(1.0).alias("rate"))
    members = memberships(docs, model).checkpoint()
    totals = members.agg(*[F.sum(F.col("tokens") * F.col("shares")[d]) for d in range(len(model.domains))]).first()
    have = {domain: float(total or 0) for domain, total in zip(model.domains, totals, strict=True)}
    allowed = [have[domain] / weight for domain, weight in weights.items() if weight > 0 and have.get(domain)]
    tokens = (max if repeat else min)(allowed, default=0.0)
    wanted = [weights.get(domain, 0.0) * tokens for domain in model.domains]
    rate = fit_rates(members, wanted)
    names = F.array(*map(F.lit, model.domains))
    return members.select("doc_id", "tokens", F.map_from_arrays(names, "shares").alias("shares"), rate.alias("rate"))


def uses(rate: Column, key: Column, slack: float = 0.1) -> Column:
    """A whole number of uses that averages to the rate, the same for the same key in every run.

    A rate within ``slack`` of a whole number is that number.
    """
    draw = F.pmod(F.xxhash64(F.lit("uses"), key), F.lit(1 << 30)) / (1 << 30)
    return F.when(F.abs(rate - F.round(rate)) <= slack, F.round(rate)).otherwise(F.floor(rate + draw)).cast("int")
