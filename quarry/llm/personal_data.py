"""Personal data: exact patterns, and boosted trees that judge looser candidates.

Two generators of high recall find places that may hold an e-mail address or a number. Inside them, the
exact patterns with their checks give the base spans, which always count. A place with a base span of its
kind is an example of personal data; one that fails a check (parts over 255, a wrong check digit, too few or
too many digits) is a counterexample. All others are open, such as a telephone number without its country
code or an address written with "(at)". For each kind, boosted trees learn from the format and context of the
examples and counterexamples, and a threshold is set on documents that they were not fitted on. Open places
that reach it are added.

All work on texts is done by Spark's built-in functions, in time that grows with the text. The trees are
fitted on counts of equal feature rows, whose number is bounded by the features' ranges, and applied as
column expressions.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import stored
from quarry.tables import table

KINDS = ("email", "ip", "card", "phone")
_LOCAL = r"[A-Za-z0-9._%+-]"
# Possessive quantifiers and starts at the edge of a run keep the time linear in the text.
EMAIL = rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
# Whole words with a letter at each end, next to no character that an exact address could go on with.
LOOSE_EMAIL = (rf"(?<![A-Za-z0-9._%+@-])[A-Za-z]{_LOCAL}*+ ?(?:@|[(\[]at[)\]]) ?[A-Za-z0-9-]++"
               r"(?:(?:\.| ?[(\[]dot[)\]] ?)[A-Za-z0-9-]++)++(?<=[A-Za-z])(?![_%+@]|\.[._%+@])")
NUMBERS = r"[0-9+][0-9+(). -]*+"
PATTERNS = {
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])*+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
CUES = r"(?i)(tel|phone|call|fax|mobile|mail|contact|card|visa|account|ip|host|server)\W*$"
ROUNDS, RATE, PRECISION = 20, 0.3, 0.95
FEATURES = ("groups", "first", "last", "bracket", "cue", "edge")
HELD_OUT = 5  # one document in so many sets the thresholds
FAILED, HIT, OPEN = 0, 1, 2
BLOCK = 128


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)``, with ``value`` computed once."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def _running(lengths: Column) -> Column:
    """For each of ``lengths`` the sum of those before it. Each step copies the sums so far, so it is for short arrays."""
    return F.aggregate(lengths, F.struct(F.lit(0).alias("sum"), F.array().cast("array<int>").alias("all")), lambda f, n: F.struct(
        (f["sum"] + n).alias("sum"), F.concat(f["all"], F.array(f["sum"])).alias("all")), lambda f: f["all"])


def located(text: Column, pattern: str) -> Column:
    """Matches of ``pattern`` in order, as structs of ``start`` (in code points), ``value``, ``before`` (up to 16 characters
    between the match and the one before it) and ``after`` (the next character). Starts are summed up within blocks of matches."""
    def part(gaps: Column) -> Column:
        return F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda value, i: F.struct(
            F.length(F.get(gaps, i)).alias("gap"), (F.length(F.get(gaps, i)) + F.length(value)).alias("length"), value.alias("value"),
            F.right(F.get(gaps, i), F.lit(16)).alias("before"), F.left(F.get(gaps, i + 1), F.lit(1)).alias("after")))

    def cut(parts: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.floor(F.size(parts) / BLOCK).cast("int")), lambda k: F.slice(parts, k * BLOCK + 1, F.lit(BLOCK)))

    def place(blocks: Column) -> Column:
        sums = _running(F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), lambda n, p: n + p["length"])))
        return F.flatten(F.zip_with(blocks, sums, lambda block, offset: F.zip_with(
            block, _running(F.transform(block, lambda p: p["length"])), lambda p, at: F.struct(
                (offset + at + p["gap"]).alias("start"), p["value"].alias("value"), p["before"].alias("before"), p["after"].alias("after")))))

    return _let(_let(_let(F.split(text, pattern, -1), part), cut), place)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    def worth(digit: Column, i: Column) -> Column:
        number = digit.cast("int")
        return F.when(i % 2 == 0, number).when(number > 4, number * 2 - 9).otherwise(number * 2)

    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), worth), F.lit(0), lambda a, b: a + b) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = _digits(value)
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.regexp_replace(part, "^0+(?=[0-9])", "").rlike("^([0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return F.when(F.length(digits).between(12, 19), _luhn(digits)).otherwise(False)
    return F.length(digits).between(9, 15)


def _span(kind: int | Column, start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), (F.lit(kind) if isinstance(kind, int) else kind).cast("int").alias("kind"), end.alias("end"))


def _inside(place: Column) -> Column:
    """The base spans of all kinds but e-mail inside a number place."""
    def of_kind(k: int, kind: str) -> Column:
        matches = F.filter(located(place["value"], PATTERNS[kind]), lambda m: _valid(kind, m["value"]))
        return F.transform(matches, lambda m: _span(k, place["start"] + m["start"], place["start"] + m["start"] + F.length(m["value"])))

    return F.concat(*[of_kind(k, kind) for k, kind in enumerate(KINDS) if k])


def _candidate(place: Column, value: Column, kind: Column, state: Column) -> Column:
    """A place's span, kind, features and state. A country code set apart is left out of the features, so numbers with and without one look alike."""
    groups = F.regexp_extract_all(F.regexp_replace(value, r"^\+[0-9]{1,3}[^0-9]+", ""), F.lit("[0-9]+"), F.lit(0))
    size = lambda group: F.least(F.coalesce(F.length(group), F.lit(0)), F.lit(6))
    features = {
        "groups": F.least(F.size(groups), F.lit(6)), "first": size(F.get(groups, F.lit(0))), "last": size(F.try_element_at(groups, F.lit(-1))),
        "bracket": F.contains(value, F.lit(")")), "cue": place["before"].rlike(CUES), "edge": place["before"].rlike(r"(^|[\s(])$")}
    return F.struct(place["start"].alias("start"), (place["start"] + F.length(value)).alias("end"), kind.alias("kind"),
                    *[features[f].cast("int").alias(f) for f in FEATURES], state.cast("int").alias("state"))


def _email_candidate(place: Column) -> Column:
    value = place["value"]
    digits_of_a_number = (F.length(_digits(value)) >= 9) | value.rlike(r"[0-9]\.[0-9]")
    state = (F.when(value.rlike(rf"^{_LOCAL}+@[A-Za-z0-9.-]+$"), HIT).when(digits_of_a_number, None)
             .when(value.rlike(r"[^A-Za-z0-9-][A-Za-z]{2,}$"), OPEN).otherwise(FAILED))
    return _candidate(place, value, F.lit(0), state)


def _number_candidate(place: Column) -> Column:
    """An open number overlaps no base span: there is none inside, and no e-mail address reaches into it from either side."""
    value = F.regexp_replace(place["value"], "[^0-9]+$", "")
    count = F.length(_digits(value))
    kind = F.when(value.rlike(r"^[0-9]+(\.[0-9]+){3}$"), 1).when((count >= 12) & ~value.startswith("+"), 2).otherwise(3)
    alone = (~place["before"].rlike(r"(@[A-Za-z0-9.-]*|^[A-Za-z0-9.-]+)$")
             & (~place["after"].rlike("[A-Za-z_%@]") | place["value"].rlike("[ ()][^0-9]*$")))
    state = (F.when(F.exists(place["spans"], lambda s: s["kind"] == kind), HIT).when(F.size(place["spans"]) > 0, None)
             .when((kind < 3) | ~count.between(9, 15), FAILED).when(alone, OPEN))
    return _candidate(place, value, kind, state)


Tree = tuple[str, int, float, float]


def boost(rows: Sequence[dict]) -> list[Tree]:
    """Trees of one split each, (feature, limit, value up to it, value beyond), fitted to ``rows`` of
    features with ``n`` places, ``hits`` of them examples, by Newton steps on the logistic loss."""
    scores, trees = [0.0] * len(rows), []
    for _ in range(ROUNDS if rows else 0):
        p = [1 / (1 + math.exp(-s)) for s in scores]
        slope = [r["hits"] - r["n"] * q for r, q in zip(rows, p, strict=True)]
        bend = [r["n"] * q * (1 - q) for r, q in zip(rows, p, strict=True)]
        all_slope, all_bend = sum(slope), sum(bend)
        best: tuple[float, Tree] | None = None
        for feature in FEATURES:
            by_value: dict[int, list[float]] = {}
            for r, a, b in zip(rows, slope, bend, strict=True):
                total = by_value.setdefault(r[feature], [0.0, 0.0])
                total[0] += a
                total[1] += b
            low = [0.0, 0.0]
            for value in sorted(by_value):
                low = [low[0] + by_value[value][0], low[1] + by_value[value][1]]
                high = [all_slope - low[0], all_bend - low[1]]
                gain = low[0] ** 2 / (low[1] + 1) + high[0] ** 2 / (high[1] + 1)
                if best is None or gain > best[0]:
                    best = gain, (feature, value, RATE * low[0] / (low[1] + 1), RATE * high[0] / (high[1] + 1))
        trees.append(best[1])
        scores = [s + _leaf(best[1], r) for s, r in zip(scores, rows, strict=True)]
    return trees


def _leaf(tree: Tree, row: dict) -> float:
    return tree[2] if row[tree[0]] <= tree[1] else tree[3]


def threshold(rows: Sequence[dict], trees: Sequence[Tree]) -> float:
    """The lowest score of a held-out example from which on at least PRECISION of the held-out places are examples."""
    scored: dict[float, list[int]] = {}
    for r in rows:
        total = scored.setdefault(sum(_leaf(t, r) for t in trees), [0, 0])
        total[0] += r["held_hits"]
        total[1] += r["held_n"]
    limit, hits, n = math.inf, 0, 0
    for score in sorted(scored, reverse=True):
        hits, n = hits + scored[score][0], n + scored[score][1]
        if scored[score][0] and hits >= PRECISION * n:
            limit = score
    return limit


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``base`` and ``spans``, arrays of structs ``start``, ``kind``
    (position in KINDS) and ``end``, in code points with the end exclusive. ``spans`` has the base spans
    and the added candidates, which overlap none of them.

    A null text is empty and has no spans. Repeated rows give equal rows; an empty table gives none; other
    columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    none = F.array().cast("array<struct<start:int,value:string,before:string,after:string>>")
    has_at = F.contains(text, F.lit("@"))
    places = stored(docs.select(
        F.col(id_col).alias("doc_id"), F.when(has_at, located(text, EMAIL)).otherwise(none).alias("emails"),
        F.when(has_at | text.rlike(r"[(\[]at[)\]]"), located(text, LOOSE_EMAIL)).otherwise(none).alias("loose"),
        F.when(text.rlike("[0-9]"), F.filter(located(text, NUMBERS), lambda p: F.length(p["value"]) >= 7)).otherwise(none).alias("numbers"),
    ), "personal-data-places")
    numbers = F.transform("numbers", lambda p: F.struct(p["start"].alias("start"), p["value"].alias("value"), p["before"].alias("before"),
                                                        p["after"].alias("after"), _inside(p).alias("spans")))
    emails = F.transform("emails", lambda m: _span(0, m["start"], m["start"] + F.length(m["value"])))
    long_numbers = F.filter("numbers", lambda p: F.length(_digits(p["value"])) >= 7)
    judged = stored(places.withColumn("numbers", numbers).select(
        "doc_id", F.array_sort(F.concat(emails, F.flatten(F.transform("numbers", lambda p: p["spans"])))).alias("base"),
        F.filter(F.concat(F.transform("loose", _email_candidate), F.transform(long_numbers, _number_candidate)),
                 lambda c: c["state"].isNotNull()).alias("candidates")), "personal-data-candidates")

    held = F.pmod(F.xxhash64("doc_id"), F.lit(HELD_OUT)) == 0
    hit = F.col("state") == HIT
    rows = [r.asDict() for r in judged.select(held.alias("held"), F.explode("candidates").alias("c")).select("held", "c.*").where(F.col("state") != OPEN)
            .groupBy("kind", *FEATURES).agg(F.count_if(~F.col("held")).alias("n"), F.count_if(~F.col("held") & hit).alias("hits"),
                                            F.count_if("held").alias("held_n"), F.count_if(F.col("held") & hit).alias("held_hits"))
            .orderBy("kind", *FEATURES).collect()]
    by_kind = [[r for r in rows if r["kind"] == kind] for kind in range(len(KINDS))]
    trees = [boost(own) for own in by_kind]
    limits = [threshold(own, fitted) for own, fitted in zip(by_kind, trees, strict=True)]

    def reaches(c: Column, kind: int) -> Column:
        score = reduce(lambda a, b: a + b, [F.when(c[f] <= v, F.lit(low)).otherwise(F.lit(high)) for f, v, low, high in trees[kind]], F.lit(0.0))
        return (c["kind"] == kind) & (score >= limits[kind] - 1e-9)

    chosen = lambda c: (c["state"] == OPEN) & (reaches(c, 0) | reaches(c, 3))
    added = F.transform(F.filter("candidates", chosen), lambda c: _span(c["kind"], c["start"], c["end"]))
    return judged.select("doc_id", "base", F.array_sort(F.concat("base", added)).alias("spans"))


def _joined(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in all documents: counts of the base spans by kind, their digest, and all spans as text."""
    found = personal_data(table(spark, tables, "documents"))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{kind}") for k, kind in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(_joined(F.col("base")), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"))
