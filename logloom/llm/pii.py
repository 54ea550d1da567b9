"""Personal data in text by weak supervision.

Patterns find candidates: e-mail and IP addresses, payment cards, phone
numbers, and secrets such as access tokens.  Candidates that keep to the strict
form of their kind are always personal data; secrets have no such form.  On all others, and on looser spellings, three labelers vote: a
regular-expression check of the form, lists of known values (gazetteers), and
the words before the candidate.  Expectation-maximisation estimates from their
agreement how reliable each vote is, and a logistic span classifier is trained
on the resulting probabilities.

Everything that touches documents is built from Spark's own expressions.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Callable, Iterable

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.llm.common import literal_table, text_or_empty

# The kinds that have a strict form, and all kinds.
KINDS = ("email", "ip", "card", "phone")
ALL_KINDS = (*KINDS, "secret")
_LOCAL, _HOST = "[A-Za-z0-9._%+-]", "[A-Za-z0-9-]"
# Patterns by name: kind, and the pattern in a form that takes linear time on
# any text.  The four named like their kind find every candidate of the strict
# forms.  Secrets come first, since their digits may pass for a card.
_SECRET = "[A-Za-z0-9+/_-]"
_PATTERNS = {
    "secret": ("secret", rf"(?<![@A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?=[0-9+/_-]*+[A-Za-z]){_SECRET}{{16,}}+(?!@)"),
    "email": ("email", rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@{_HOST}++(?:\.{_HOST}++)++"),
    "ip": ("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    "card": ("card", r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){11,}+"),
    "phone": ("phone", r"\+[0-9][\x20().0-9-]+[0-9]"),
    "spelled_email": ("email", rf"(?<!{_LOCAL}){_LOCAL}{{1,64}}+ ?[(\[]at[)\]] ?{_HOST}{{1,63}}+"
                               rf"(?: ?(?:\.|[(\[]dot[)\]]) ?{_HOST}{{1,63}}+){{1,8}}+"),
    "plain_phone": ("phone", r"(?<![0-9+.-])(?<!\+[0-9]{1,3}[\x20-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[.-][0-9]{4}(?![0-9.-])"),
}
# What a text must hold before a pattern is tried at all.
_NEEDS = {"email": "@", "phone": "+", "spelled_email": "at"}
_BEFORE = 40
_KNOWN = {
    "email": r"(?i)[.)\] ](com|org|net|edu|gov|info|io|eu|uk|de|fr|es|it|nl)$",
    "ip": r"^(?!0|10\.|127\.|169\.254\.|192\.168\.|22[4-9]\.|2[3-5][0-9]\.)",
    "card": r"^(4|5[1-5]|2[2-7]|3[47]|6011|65)",
    # First letters that issuers give their tokens, and hexadecimal keys of the usual lengths.
    "secret": r"^(AKIA|ASIA|AIza|gh[opsu]_|github_pat_|glpat-|xox[abp]-|sk[-_]|eyJ)|^([0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{64})$",
    "phone": r"^\+?\(?(1|2[07]|3[0-469]|4[0-9]|5[1-8]|6[0-6]|7|8[1246]|9[0-58]|[2-9][0-9]{2}\))",
}
_CUES = {
    "email": r"(?i)(mail|contact|write to|reach|kontakt|correo|courriel)",
    "ip": r"(?i)(\bip\b|address|client|host|adresse|direcci)",
    "card": r"(?i)(card|visa|master|amex|credit|karte|carte|tarjeta)",
    "phone": r"(?i)(phone|tel|call|mobile|fax|cell|anruf|appel|llam)",
    # A name for secrets with a value assigned to it.
    "secret": r"(?i)(token|secret|passw|pwd|key|credential|bearer|auth)[a-z_-]*[\x22']?\s*(=|:|\s)[=>]?\s*[\x22'`]?$",
}
_COUNTER_CUES = dict.fromkeys(KINDS, r"(?i)(version|order|invoice|isbn|token|serial|part no|build|\bid\b)[^\n]{0,12}$")
_COUNTER_CUES["secret"] = r"(?i)(commit|revision|checksum|digest|hash|md5|sha-?[0-9]+|uuid|https?:)[^\n]{0,12}$"
_VOTES = ("form", "known", "context")
_YES, _NO, _ABSTAINS = 1, 0, 2


def _luhn(digits: Column) -> Column:
    """Whether the digits pass the check sum of payment cards."""
    def value(at: Column) -> Column:
        digit = F.substring(digits, -at, F.lit(1)).cast("int")
        doubled = digit * 2
        return F.when(at % 2 == 1, digit).otherwise(doubled - F.when(doubled > 9, 9).otherwise(0))
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda total, at: total + value(at)) % 10 == 0


def _strict(name: str, value: Column) -> Column:
    """Whether a match keeps to the strict form of its kind."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    if name == "email":
        return F.lit(True)
    if name == "ip":
        return F.forall(F.split(value, r"\."), lambda part: part.rlike("^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"))
    if name == "card":
        return F.when(F.length(digits).between(12, 19), _luhn(digits)).otherwise(False)
    if name == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(False)


def _looks_random(value: Column) -> Column:
    """Whether letters and digits are mixed as in generated keys: many digits, no long stretch of small letters."""
    digits = F.length(F.regexp_replace(value, "[^0-9]", ""))
    return (digits * 10 >= F.length(value)) & ~value.rlike("[a-z]{8}")


def _running(numbers: str, combine: Callable[[Column, Column], Column]) -> Column:
    """All numbers before each place combined, from 0 on, in blocks so that long arrays stay cheap."""
    block = 256
    add = lambda sums, n: F.array_append(sums, combine(F.element_at(sums, -1), n))
    blocks = F.transform(F.sequence(F.lit(0), F.greatest(F.floor((F.size(numbers) - 1) / block), F.lit(0)).cast("int")),
                         lambda i: F.aggregate(F.slice(F.col(numbers), i * block + 1, F.lit(block)),
                                               F.array(F.lit(0).cast("bigint")), add))
    starts = F.aggregate(blocks, F.array(F.lit(0).cast("bigint")), lambda sums, b: add(sums, F.element_at(b, -1)))
    return F.flatten(F.zip_with(blocks, F.slice(starts, F.lit(1), F.size(starts) - 1), lambda b, start: F.transform(
        F.slice(b, F.lit(1), F.size(b) - 1), lambda n: combine(n, start))))


def with_candidates(df: DataFrame, text: str, names: Iterable[str] = tuple(_PATTERNS)) -> DataFrame:
    """Adds, for each of the named patterns, columns ``<name>_gaps`` and ``<name>_found``.

    The gaps are the texts between matches; a match has value, strict, and the
    votes of the labelers.  Without matches both are null.
    """
    names, every = list(names), {}
    for name in names:
        every[name] = F.regexp_extract_all(F.col(text), F.lit(_PATTERNS[name][1]), F.lit(0))
        if name in _NEEDS:
            every[name] = F.when(F.contains(F.col(text), F.lit(_NEEDS[name])), every[name])
    df = df.withColumns({f"{name}_all": found for name, found in every.items()})
    df = df.withColumns({f"{name}_gaps": F.when(F.size(f"{name}_all") > 0, F.split(F.col(text), _PATTERNS[name][1], -1))
                         for name in names})

    def judged(name: str, kind: str, value: Column, gap: Column) -> Column:
        before = F.substring(gap, -_BEFORE, _BEFORE)
        strict = _strict(name, value)
        loose = name not in ALL_KINDS
        formed = _looks_random(value) if name == "secret" else strict
        return F.struct(
            value.alias("value"), strict.alias("strict"),
            (F.lit(_ABSTAINS) if loose else F.when(formed, _YES).otherwise(_NO)).alias("form"),
            F.when(value.rlike(_KNOWN[kind]), _YES).otherwise(_NO).alias("known"),
            F.when(before.rlike(_COUNTER_CUES[kind]), _NO).when(before.rlike(_CUES[kind]), _YES)
            .otherwise(_ABSTAINS).alias("context"))

    return df.withColumns({f"{name}_found": F.when(F.col(f"{name}_gaps").isNotNull(), F.zip_with(
        f"{name}_all", F.slice(f"{name}_gaps", F.lit(1), F.size(f"{name}_all")),
        lambda value, gap: judged(name, _PATTERNS[name][0], value, gap))) for name in names}).drop(
        *[f"{name}_all" for name in names])


def estimate_truth(votes: dict[tuple[int, ...], int], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """The chance that a candidate is personal data, for each combination of votes.

    ``votes`` counts candidates per combination.  Starts from the majority and
    then estimates in turn how often each labeler votes how on true and false
    candidates, and how likely each combination is to be true.
    """
    chance = {v: (v.count(_YES) + 1.0) / (v.count(_YES) + v.count(_NO) + 2.0) for v in votes}
    for _ in range(rounds):
        mass = {True: sum(n * chance[v] for v, n in votes.items()), False: sum(n * (1 - chance[v]) for v, n in votes.items())}
        said = {}
        for labeler in range(len(_VOTES)):
            for truth in (True, False):
                for vote in (_YES, _NO, _ABSTAINS):
                    held = sum(n * (chance[v] if truth else 1 - chance[v]) for v, n in votes.items() if v[labeler] == vote)
                    # Labelers are taken to be right more often than not.
                    prior = 4.0 if (vote == _YES) == truth and vote != _ABSTAINS else 1.0
                    said[labeler, truth, vote] = (held + prior) / (mass[truth] + 6.0)
        for v in votes:
            odds = {t: (mass[t] + 1.0) * math.prod(said[i, t, vote] for i, vote in enumerate(v)) for t in mass}
            chance[v] = odds[True] / (odds[True] + odds[False])
    return chance


def _inputs(candidate: Column, kind: Column) -> list[Column]:
    """What the span classifier sees: each labeler's vote and the kind, as 0 or 1."""
    return [(candidate[labeler] == vote).cast("double") for labeler in _VOTES for vote in (_YES, _NO)] + [
        (kind == k).cast("double") for k in ALL_KINDS]


class SpanModel:
    """A linear classifier of candidates."""

    def __init__(self, weights: list[float], base: float):
        self.weights, self.base = weights, base

    def accepts(self, candidate: Column, kind: str, threshold: float = 0.9) -> Column:
        score = F.lit(self.base)
        for weight, value in zip(self.weights, _inputs(candidate, F.lit(kind))):
            score = score + weight * value
        return candidate["strict"] | (score > math.log(threshold / (1 - threshold)))


def train_span_model(docs: DataFrame, text_column: str = "text") -> SpanModel:
    """Learns from all candidates in ``docs``, without any labels.

    Candidates are counted per kind and combination of votes, so that however
    many there are, the model is fitted to a few dozen rows.  Without
    candidates the model accepts strict forms only.
    """
    found = with_candidates(docs.select(text_or_empty(text_column).alias("text")), "text")
    each = F.concat(*[F.coalesce(F.transform(f"{name}_found", lambda c: F.struct(
        F.lit(kind).alias("kind"), *[c[v].alias(v) for v in _VOTES])), F.array()) for name, (kind, _) in _PATTERNS.items()])
    counts = found.select(F.explode(each).alias("c")).groupBy("c").count().select("c.*", "count").collect()
    if not counts:
        return SpanModel([0.0] * (2 * len(_VOTES) + len(ALL_KINDS)), -10.0)
    votes: dict[tuple[int, ...], int] = {}
    for r in counts:
        combination = tuple(r[v] for v in _VOTES)
        votes[combination] = votes.get(combination, 0) + r["count"]
    chance = estimate_truth(votes)
    rows = []
    for r in counts:
        true = chance[tuple(r[v] for v in _VOTES)]
        for label, weight in ((1.0, true), (0.0, 1 - true)):
            rows.append({"kind": r["kind"], **{v: r[v] for v in _VOTES}, "label": label,
                         "weight": max(weight, 1e-6) * r["count"]})
    table = literal_table(docs.sparkSession, rows, "kind string, " + ", ".join(f"{v} int" for v in _VOTES)
                          + ", label double, weight double")
    inputs = array_to_vector(F.array(*_inputs(F.struct(*_VOTES), F.col("kind"))))
    model = LogisticRegression(weightCol="weight", regParam=0.001, maxIter=30, standardization=False).fit(
        table.select("label", "weight", inputs.alias("features")))
    return SpanModel([float(w) for w in model.coefficients], float(model.intercept))


def find_personal_data(docs: DataFrame, model: SpanModel, id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """Spans of personal data in every document.

    Returns doc_id, strict and spans: arrays of kind, start and end (in
    characters, end exclusive), ordered by start and kind.  ``strict`` has the
    matches of the strict forms only, ``spans`` also secrets, and what else the
    model adds where it overlaps none of the strict matches.  Null and empty texts have no spans; repeated
    rows are returned as often as they occur; other columns are ignored.
    """
    df = with_candidates(docs.select(F.col(id_column).alias("doc_id"), text_or_empty(text_column).alias("text")), "text")
    nothing = F.array().cast("array<struct<start:bigint,kind:int,end:bigint,strict:boolean>>")
    df = df.withColumns({f"{name}_steps": F.zip_with(
        F.slice(f"{name}_gaps", F.lit(1), F.size(f"{name}_found")), f"{name}_found",
        lambda gap, c: (F.length(gap) + F.length(c["value"])).cast("bigint")) for name in _PATTERNS})
    df = df.withColumns({f"{name}_before": F.when(F.col(f"{name}_steps").isNotNull(), _running(f"{name}_steps", operator.add))
                         for name in _PATTERNS})

    def spans(name: str, kind: str) -> Column:
        accepted = F.filter(F.transform(f"{name}_found", lambda c, i: F.struct(
            (F.get(f"{name}_before", i) + F.length(F.get(f"{name}_gaps", i))).alias("start"),
            F.lit(ALL_KINDS.index(kind)).alias("kind"),
            (F.get(f"{name}_before", i) + F.get(f"{name}_steps", i)).alias("end"),
            F.when(model.accepts(c, kind), c["strict"]).alias("strict"))), lambda s: s["strict"].isNotNull())
        return F.coalesce(accepted, nothing)

    df = df.withColumns({f"{name}_spans": spans(name, kind) for name, (kind, _) in _PATTERNS.items()})
    every = df.select("doc_id", F.concat(*[F.col(f"{name}_spans") for name in _PATTERNS]).alias("every"))
    split = every.select("doc_id", F.array_sort(F.filter("every", lambda s: s["strict"])).alias("strict"),
                         F.filter("every", lambda s: ~s["strict"]).alias("added"))
    # In the order of strict starts and added ends, an added span overlaps a strict one before it that ends after its start.
    places = F.array_sort(F.concat(
        F.transform("strict", lambda s: F.struct(s["start"].alias("at"), F.lit(1).alias("order"), s["end"].alias("reach"), s.alias("span"))),
        F.transform("added", lambda a: F.struct(a["end"].alias("at"), F.lit(0).alias("order"), F.lit(0).cast("bigint").alias("reach"), a.alias("span")))))
    split = split.withColumn("places", F.when(F.size("added") > 0, places))
    split = split.withColumn("reaches", F.transform("places", lambda p: p["reach"]))
    split = split.withColumn("reached", F.when(F.col("places").isNotNull(), _running("reaches", F.greatest)))
    free = F.zip_with("places", "reached", lambda p, reached: F.when((p["order"] == 0) & (
        (reached <= p["span"]["start"]) | (p["span"]["kind"] == ALL_KINDS.index("secret"))), p["span"]))
    apart = F.coalesce(F.array_compact(free), nothing)
    named = lambda spans: F.transform(spans, lambda s: F.struct(
        F.element_at(F.array(*map(F.lit, ALL_KINDS)), s["kind"] + 1).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return split.select("doc_id", named(F.col("strict")).alias("strict"),
                        named(F.array_sort(F.concat("strict", apart))).alias("spans"))


def redact(docs: DataFrame, model: SpanModel, text_column: str = "text") -> DataFrame:
    """``docs`` with all personal data in the text replaced by its kind, such as ``<email>``.

    A null text stays null; all other columns stay as they are.
    """
    df = docs.select(F.struct("*").alias("row"), F.col(text_column).alias("text"))
    for name, (kind, _) in _PATTERNS.items():
        # Each kind is replaced in the text that the kinds before it have left.
        df = with_candidates(df, "text", [name])
        parts = F.zip_with(
            F.slice(f"{name}_gaps", F.lit(1), F.size(f"{name}_found")), f"{name}_found",
            lambda gap, c: F.concat(gap, F.when(model.accepts(c, kind), f"<{kind}>").otherwise(c["value"])))
        replaced = F.concat(F.array_join(parts, ""), F.element_at(f"{name}_gaps", -1))
        df = df.withColumn("text", F.when(F.col(f"{name}_found").isNotNull(), replaced).otherwise(F.col("text"))).drop(
            f"{name}_gaps", f"{name}_found")
    return df.select(*[F.col("text").alias(c) if c == text_column else F.col("row")[c].alias(c) for c in docs.columns])
