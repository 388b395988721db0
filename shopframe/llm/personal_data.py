"""Personal data in texts: strict patterns, and further spans found by weak supervision.

Several labelers (format, gazetteer, context, variety) vote on candidate spans.
Expectation-maximisation estimates how reliable each labeler is without any
labelled text, and a logistic classifier trained on its verdicts decides.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import product
from math import prod

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopframe.llm.storage import materialise

#: Strict kinds in their order of report. Possessive runs that begin where a run begins keep long texts linear.
_EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD = r"[0-9]++(?:[\x20-][0-9]++)*+"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: Given names that speak for a person's name, and propose one before a capitalised word.
_GIVEN_NAMES = ("Anna|Anne|Antonio|Carlos|Carmen|Charles|Claire|Daniel|David|Elena|Elizabeth|Emma|Hans|James|Jean|Jennifer|John|José|Juan|Julia|"
                "Karl|Laura|Linda|Louis|Lucas|Luis|Maria|Marie|Mary|Michael|Patricia|Paul|Peter|Pierre|Robert|Sarah|Sophie|Susan|Thomas|William")
_NAMED = rf"(?=[A-Z])(?<!\p{{L}})(?:{_GIVEN_NAMES})\x20\p{{Lu}}[\p{{L}}'’-]*\p{{L}}"
#: Further candidates: quoted credentials of any length, national phone, identity and bank account numbers, and titled or listed names.
_FURTHER = (r"(?<=[=:]\x20?[\"'])[^\"'\s]{16,}+(?=[\"'])"
            r"|(?<![0-9+().-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[.-][0-9]{4}(?![0-9-])"
            r"|(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"
            r"|\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){3,7}\b"
            r"|\b(?:Mr|Mrs|Ms|Dr|Herr|Frau|Mme|Sr|Sra)\.?\x20[A-Z]\p{Ll}+(?:\x20[A-Z]\p{Ll}+)?\b"
            rf"|{_NAMED}")
#: Words before a span that speak for and against personal data.
_CUES = r"(?i)\b(token|secret|password|passwd|api.?key|credential|ssn|social security|iban|account|phone|tel|call|mobile|contact|telefon|konto|teléfono)\b"
_OTHER_CUES = r"(?i)\b(isbn|order|invoice|version|page|item|sku|checksum|commit|sha1|sha256|md5|bestellung|facture|factura)\b"
#: Characters before a span that the context labeler reads.
_CONTEXT = 40
#: Matches that are placed together.
_BLOCK = 128
LABELERS = ("format", "gazetteer", "context", "variety")
_SPAN = "array<struct<start:int,end:int,found:string,before:string>>"


def _spans(text: str, pattern: str, likely: Column) -> Column:
    """Leftmost non-overlapping matches with their place in code points and the characters before them.

    Matches are placed in blocks, each after the summed length of the blocks before it:
    one growing array for all of them would be copied for every match.
    """
    found = F.regexp_extract_all(F.col(text), F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)

    def size(pair: Column) -> Column:
        return F.length(pair["gap"]) + F.length(pair["found"])

    def place(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["found"])
        span = F.struct(begin.alias("start"), end.alias("end"), pair["found"].alias("found"), F.right(pair["gap"], F.lit(_CONTEXT)).alias("before"))
        return F.struct(end.alias("at"), F.array_append(state["spans"], span).alias("spans"))

    def place_all(blocks: Column) -> Column:
        lengths = F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), lambda total, pair: total + size(pair)))
        starts = F.aggregate(lengths, F.array(F.lit(0)), lambda ends, n: F.array_append(ends, F.element_at(ends, -1) + n))
        return F.flatten(F.zip_with(blocks, F.slice(starts, F.lit(1), F.size(blocks)), lambda block, at: F.aggregate(
            block, F.struct(at.alias("at"), F.array().cast(_SPAN).alias("spans")), place)["spans"]))

    def in_blocks(pairs: Column) -> Column:
        numbers = F.when(F.size(pairs) > 0, F.sequence(F.lit(0), F.floor((F.size(pairs) - 1) / _BLOCK).cast("int")))
        return F.transform(numbers, lambda i: F.slice(pairs, i * _BLOCK + 1, F.lit(_BLOCK)))

    pairs = F.zip_with(F.slice(between, F.lit(1), F.size(found)), found, lambda gap, one: F.struct(gap.alias("gap"), one.alias("found")))
    return F.coalesce(F.when(likely, _once(_once(pairs, in_blocks), place_all)), F.array().cast(_SPAN))


def _once(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then`` of a value that is worked out once, however often ``then`` uses it."""
    return F.transform(F.array(value), then)[0]


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _is_card(found: Column) -> Column:
    """13 to 19 digits whose Luhn sum is a multiple of ten."""
    digits = _digits(found)
    values = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    total = F.aggregate(values, F.lit(0), lambda a, b: a + F.coalesce(b, F.lit(0)))
    return F.length(digits).between(13, 19) & F.when(F.length(digits) <= 19, total % 10 == 0)


def _is_ip(found: Column) -> Column:
    """Every part is at most 255; leading zeros do not count."""
    parts = F.transform(F.split(found, r"\."), lambda p: F.regexp_replace(p, "^0+", ""))
    return F.forall(parts, lambda p: (F.length(p) < 3) | ((F.length(p) == 3) & (p <= "255")))


def strict_spans(text: str) -> dict[str, Column]:
    """Spans of the strict kinds in column ``text``, which must not be null; matches that fail their check are dropped."""
    digit = F.col(text).rlike("[0-9]")
    return {
        "email": _spans(text, _EMAIL, F.contains(F.col(text), F.lit("@"))),
        "ip": F.filter(_spans(text, _IP, digit & F.col(text).rlike(r"[0-9]\.[0-9]")), lambda s: _is_ip(s["found"])),
        "card": F.filter(_spans(text, _CARD, digit), lambda s: _is_card(s["found"])),
        "phone": F.filter(_spans(text, _PHONE, F.contains(F.col(text), F.lit("+"))), lambda s: F.length(_digits(s["found"])).between(9, 15)),
    }


def _kind(found: Column) -> Column:
    return (F.when(found.rlike(r"^\(?[0-9]{3}\)?[ .-][0-9]{3}[.-][0-9]{4}$"), "phone").when(found.rlike("^[0-9]{3}-[0-9]{2}-[0-9]{4}$"), "identity")
            .when(found.rlike("^[A-Z]{2}[0-9]{2}[ A-Z0-9]+$"), "account").when(found.rlike(r"^\p{L}+\.? [\p{L}'’-]+( \p{L}+)?$"), "person").otherwise("secret"))


def _votes(kind: Column, found: Column, before: Column) -> list[Column]:
    """Each labeler's vote on a candidate: 1 for personal data, -1 against, 0 for no opinion."""
    shape = (F.when(kind == "phone", F.when(_digits(found).rlike("^[2-9][0-9]{2}[2-9]"), 1).otherwise(-1))
             .when(kind == "identity", F.when(found.rlike("^(000|666|9)|-00-|-0000$"), -1).otherwise(1))
             .when(kind == "account", F.when(F.length(F.replace(found, F.lit(" "))).between(15, 34), 1).otherwise(-1))
             .when(kind == "secret", F.when(found.rlike("[0-9]") & found.rlike("[A-Za-z]") & ~found.rlike("^https?:|[/]{2}"), 1).otherwise(-1)).otherwise(0))
    listed = F.when((kind == "person") & found.rlike(rf"(?<!\p{{L}})({_GIVEN_NAMES})(?!\p{{L}})"), 1).otherwise(0)
    context = F.when(before.rlike(_CUES), 1).when(before.rlike(_OTHER_CUES), -1).otherwise(0)
    different = F.size(F.array_distinct(F.split(found, "")))
    variety = F.when(kind == "person", 0).when(different >= F.least(F.lit(8), F.length(found) / 2), 1).otherwise(-1)
    return [v.cast("int") for v in (shape, listed, context, variety)]


def labeler_reliability(patterns: dict[tuple[int, ...], int], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """Probability that candidates with these votes are personal data, by expectation-maximisation.

    Each labeler has unknown chances of each vote on true and on false
    candidates. They start from labelers that are right more often than wrong, which also
    act as a few earlier observations, so that rare votes stay sane.
    """
    votes = (-1, 0, 1)
    prior = {True: {-1: 0.5, 0: 2.0, 1: 4.0}, False: {-1: 4.0, 0: 2.0, 1: 0.5}}
    chance = {y: [{v: prior[y][v] / 6.5 for v in votes} for _ in LABELERS] for y in (True, False)}
    share, belief = 0.5, {}
    for _ in range(rounds):
        for pattern in patterns:
            yes, no = (w * prod(c[v] for c, v in zip(chance[y], pattern)) for y, w in ((True, share), (False, 1 - share)))
            belief[pattern] = yes / (yes + no)
        weight = {y: {p: n * (belief[p] if y else 1 - belief[p]) for p, n in patterns.items()} for y in (True, False)}
        share = (sum(weight[True].values()) + 2) / (sum(patterns.values()) + 4)
        chance = {y: [{v: (prior[y][v] + sum(w for p, w in weight[y].items() if p[j] == v)) / (6.5 + sum(weight[y].values())) for v in votes}
                      for j in range(len(LABELERS))] for y in (True, False)}
    return belief


def _train_classifier(candidates: DataFrame) -> Column:
    """Fit the span classifier on all candidates' votes; returns its decision over columns ``votes``."""
    rows = candidates.groupBy("votes").agg(F.count("*").alias("n")).collect()  # at most 3 ** len(LABELERS) patterns
    belief = labeler_reliability({tuple(r["votes"]): r.n for r in rows})
    if not belief:
        return F.lit(False)
    training = [(float(y), r.n * (belief[p] if y else 1 - belief[p]), [float(v == s) for v, s in product(p, (-1, 1))])
                for r in rows for p in [tuple(r["votes"])] for y in (0, 1)]
    frame = candidates.sparkSession.createDataFrame(training, "label double, weight double, votes array<double>").coalesce(1)
    fitted = LogisticRegression(weightCol="weight", regParam=1e-3).fit(frame.withColumn("features", array_to_vector("votes")))
    signs = [(j, s) for j in range(len(LABELERS)) for s in (-1, 1)]
    score = sum((F.when(F.col("votes")[j] == s, float(c)).otherwise(0.0) for (j, s), c in zip(signs, fitted.coefficients)), F.lit(float(fitted.intercept)))
    return score > 0


def _ranked(spans: Column, rank: int, kind: str) -> Column:
    return F.transform(spans, lambda s: F.struct(F.lit(rank).alias("rank"), s["start"].alias("start"), s["end"].alias("end"),
                                                 F.lit(kind).alias("kind"), F.lit(True).alias("strict")))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in every whole text.

    Returns ``doc_id`` and ``spans``, an array of (``rank``, ``start``, ``end``, ``kind``,
    ``strict``) sorted by kind and place, in code points, end exclusive. The strict kinds
    email, ip, card and phone come from fixed patterns and always stay. Further spans
    (phone, account, identity, person, secret) are those that the trained classifier
    accepts and that overlap no strict one. A null or empty text has none; rows that
    repeat an id stay apart.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    strict = strict_spans("text")
    listed = F.concat(*[_ranked(spans, rank, kind) for rank, (kind, spans) in enumerate(strict.items())])
    further = _spans("text", _FURTHER, F.col("text").rlike(rf"[0-9\"']|\b(Mr|Mrs|Ms|Dr|Herr|Frau|Mme|Sr|Sra)\b|{_NAMED}"))
    found = materialise(rows.select("doc_id", listed.alias("strict"), further.alias("further"))
                        .withColumn("row", F.monotonically_increasing_id()), "personal-data")
    apart = ~F.exists("strict", lambda s: (s["start"] < F.col("one.end")) & (s["end"] > F.col("one.start")))
    candidates = (found.select("row", "strict", F.explode("further").alias("one")).where(apart)
                  .select("row", "one", _kind(F.col("one.found")).alias("kind"))
                  .withColumn("votes", F.array(*_votes(F.col("kind"), F.col("one.found"), F.col("one.before")))))
    ranks = F.array_position(F.lit(["email", "ip", "card", "phone", "account", "identity", "person", "secret"]), F.col("kind")).cast("int") - 1
    accepted = (candidates.where(_train_classifier(candidates))
                .groupBy("row").agg(F.collect_list(F.struct(ranks.alias("rank"), F.col("one.start").alias("start"), F.col("one.end").alias("end"),
                                                            "kind", F.lit(False).alias("strict"))).alias("more")))
    return found.join(accepted, "row", "left").select(
        "doc_id", F.sort_array(F.when(F.col("more").isNull(), F.col("strict")).otherwise(F.concat("strict", "more"))).alias("spans"))


def personal_data_digests(docs: DataFrame) -> DataFrame:
    """Per text: counts of the strict kinds, a digest of the strict spans, and all spans as text."""
    def line(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    strict = F.filter("spans", lambda s: s["strict"])
    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["strict"] & (s["kind"] == kind))).cast("long").alias(f"n_{kind}")

    counts = map(count, ("email", "ip", "card", "phone"))
    return find_personal_data(docs).select("doc_id", *counts, F.sha2(line(strict), 256).alias("base_sha256"), line(F.col("spans")).alias("spans"))
