"""Personal data: e-mail addresses, IP addresses, card numbers and phone numbers.

Strict patterns with validation give the base spans. Beyond them, permissive
generators propose further, overlapping candidates (obfuscated addresses,
numbers with unusual separators), which boosted trees score by format and
context. The trees learn from validated spans, as they stand and rewritten in their
own context into the forms that the strict patterns miss. Candidates that the strict
patterns don't cover count as negative cases only if their format or context speaks
against them; the others are left out, as they may be what is looked for. Everything
runs as DataFrame expressions and Spark ML inside the JVM.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.execution import materialize
from ledgerline.llm.common import text_key, text_or_empty

KINDS = ("email", "ip", "card", "phone")

# Possessive groups and the look-behind change no match: they keep very long runs
# of letters or digits from being scanned again from each of their characters.
LOCAL_PART = "A-Za-z0-9._%+-"
BASE = {
    "email": rf"(?:(?<![{LOCAL_PART}])|\G)[{LOCAL_PART}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

# High-recall generators: wider forms of the same kinds.
PROPOSED = {
    "email": rf"(?i)(?<![{LOCAL_PART}])[{LOCAL_PART}]{{1,64}}\s?(?:@|\(at\)|\[at\])\s?[a-z0-9-]{{1,63}}"
    r"(?:(?:\.|\s\.\s|\s?(?:\(dot\)|\[dot\])\s?)[a-z0-9-]{1,63}){1,8}",
    "ip": r"(?<![0-9])[0-9]{1,3}(?:(?:\.|\s\.\s|\s?(?:\[\.\]|\(dot\)|\[dot\])\s?)[0-9]{1,3}){3}(?![0-9])",
    "card": r"(?<![0-9])[0-9](?:[\x20._/-]{0,2}[0-9]){12,18}(?![0-9])",
    "phone": r"(?<![0-9])(?:\+|00|\()?[0-9](?:[\x20()./-]{0,2}[0-9]){7,14}(?![0-9])",
}
# How validated spans are rewritten: for each form, patterns and what replaces them, in order.
REWRITTEN = {
    "email": [
        [("@", " (at) ")], [("@", "(at)"), (r"\.(?=[^.]*$)", "(dot)")], [("@", " [at] "), (r"\.(?=[^.]*$)", " [dot] ")], [("@", " @ ")],
    ],
    "ip": [[(r"\.", "[.]")], [(r"\.", " . ")], [(r"\.", " [.] ")], [(r"\.", "(dot)")]],
    "card": [[("[^0-9]", ""), ("([0-9]{4})(?=[0-9])", f"$1{mark}")] for mark in (".", "_", "/", "  ")],
    "phone": [
        [(r"^\+", "")], [(r"^\+", "00")], [(r"^\+", ""), (r"[\x20-]", ".")], [(r"^\+[0-9]{1,3}[\x20.-]", "")],
    ],
}
CONTEXT = {
    "cue_mail": r"(?i)mail|contact|write",
    "cue_call": r"(?i)\b(?:tel|phone|call|fax|mobile|whatsapp)",
    "cue_card": r"(?i)\b(?:card|visa|master|amex|pay)",
    "cue_host": r"(?i)\b(?:ip|host|server|addr)",
}
CONTEXT_CHARS = 24
FEATURES = [
    "kind", "n_chars", "n_digits", "n_marks", "n_spaces", "n_at", "n_dots", "has_plus", "luhn", "octets",
    "named_end", "mixed_marks", "letter_before", "letter_after", *CONTEXT,
]


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, r"[^0-9]", "")


def _valid(kind: str, match: Column) -> Column:
    n = F.length(_digits(match))
    if kind == "ip":
        return match.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$")
    if kind == "card":
        return n.between(14, 19) & F.call_function("luhn_check", _digits(match))
    return n.between(10, 15) if kind == "phone" else F.lit(True)


def _spans(text: Column, pattern: str, kind: str) -> Column:
    """All leftmost, non-overlapping matches as an array of (start, end, kind, match).

    Offsets are code points. They follow from the lengths of the matches and of
    the text between them; texts without a match skip that work.
    """
    empty = "array<struct<start:int,end:int,kind:string,match:string>>"
    between = F.split(text, pattern, -1)
    pairs = F.arrays_zip(between.alias("b"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("m"))

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.char_length(pair["b"])
        end = start + F.coalesce(F.char_length(pair["m"]), F.lit(0))
        span = F.struct(start.alias("start"), end.alias("end"), F.lit(kind).alias("kind"), pair["m"].alias("match"))
        return F.struct(end.alias("at"), F.array_append(state["found"], span).alias("found"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(empty).alias("found"))
    found = F.aggregate(pairs, start, add, lambda s: s["found"])
    return F.when(text.rlike(pattern), F.filter(found, lambda s: s["match"].isNotNull())).otherwise(
        F.array().cast(empty)
    )


def base_spans(text: Column) -> dict[str, Column]:
    """The validated spans of each kind."""

    def validated(kind: str) -> Column:
        return F.filter(_spans(text, BASE[kind], kind), lambda s: _valid(kind, s["match"]))

    return {kind: validated(kind) for kind in KINDS}


def _candidates(texts: DataFrame) -> DataFrame:
    """One row per proposed span of each text, with its features.

    ``texts`` has _key, _text and _base (the validated spans).
    """
    proposed = F.flatten(F.array(*[_spans(F.col("_text"), PROPOSED[k], k) for k in KINDS]))
    rows = texts.select("_key", "_text", "_base", F.explode(proposed).alias("_s")).select(
        "_key", "_base", "_s.*",
        F.expr(f"substring(_text, greatest(1, _s.start - {CONTEXT_CHARS - 1}), least(_s.start, {CONTEXT_CHARS}))").alias("_before"),
        F.expr("substring(_text, _s.end + 1, 1)").alias("_after"),
    )
    digits, match = _digits(F.col("match")), F.col("match")
    marks = F.regexp_replace(match, r"[A-Za-z0-9\s]", "")

    def flag(c: Column) -> Column:
        return F.coalesce(c, F.lit(False)).cast("double")

    def number(c: Column) -> Column:
        return c.cast("double")

    features = {
        "kind_id": number(F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))),
        "n_chars": number(F.length(match)),
        "n_digits": number(F.length(digits)),
        "n_marks": number(F.length(marks)),
        "n_spaces": number(F.length(F.regexp_replace(match, r"\S", ""))),
        "n_at": number(F.length(F.regexp_replace(match, "[^@]", ""))),
        "n_dots": number(F.length(F.regexp_replace(match, "[^.]", ""))),
        "has_plus": flag(match.startswith("+")),
        "luhn": flag(F.call_function("luhn_check", digits)),
        "octets": flag(_valid("ip", F.regexp_replace(F.regexp_replace(match, r"[\s\[\]()]", ""), "dot", "."))),
        "named_end": flag(match.rlike(r"[A-Za-z]{2}$")),
        "mixed_marks": number(F.size(F.array_distinct(F.split(marks, "")))),
        "letter_before": flag(F.col("_before").rlike(r"[\p{L}_]$")),
        "letter_after": flag(F.col("_after").rlike(r"^[\p{L}_]")),
        **{name: flag(F.col("_before").rlike(cue)) for name, cue in CONTEXT.items()},
    }
    covered = F.exists("_base", lambda b: (b["start"] < F.col("end")) & (b["end"] > F.col("start")))
    same = F.exists(
        "_base", lambda b: (b["kind"] == F.col("kind")) & (b["start"] == F.col("start")) & (b["end"] == F.col("end"))
    )
    return rows.withColumns(features).withColumns({"label": same.cast("double"), "_covered": covered})


def _rewritten(texts: DataFrame) -> DataFrame:
    """A short text for each validated span: the span in another form, between its neighbours."""
    span = F.col("_s")

    def form(steps: list[tuple[str, str]]) -> Column:
        return reduce(lambda text, step: F.regexp_replace(text, *step), steps, span["match"])

    choice = F.pmod(F.xxhash64(span["match"], F.col("_key")), F.lit(4)).cast("int") + 1
    forms = F.coalesce(*[
        F.when(span["kind"] == kind, F.element_at(F.array(*map(form, ways)), choice)) for kind, ways in REWRITTEN.items()
    ])
    parts = texts.select("_key", "_text", F.explode("_base").alias("_s")).select(
        "_key",
        F.expr(f"substring(_text, greatest(1, _s.start - {CONTEXT_CHARS - 1}), least(_s.start, {CONTEXT_CHARS}))").alias("_left"),
        forms.alias("_form"),
        F.expr(f"substring(_text, _s.end + 1, {CONTEXT_CHARS})").alias("_right"),
        F.col("_s.kind").alias("_kind"),
    )
    start = F.char_length("_left")
    made = F.struct(
        start.alias("start"), (start + F.char_length("_form")).alias("end"), F.col("_kind").alias("kind"), F.col("_form").alias("match")
    )
    return parts.select("_key", F.concat("_left", "_form", "_right").alias("_text"), F.array(made).alias("_base"))


def training_cases(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Labelled candidates: those at validated spans, at rewritten ones, and unlikely others."""
    signs = {"email": "named_end", "ip": "octets", "card": "luhn", "phone": "cue_call"}
    unlikely = reduce(lambda a, b: a | b, [(F.col("kind") == kind) & (F.col(sign) == 0) for kind, sign in signs.items()])
    return candidates.filter(F.col("_covered") | unlikely).unionByName(_candidates(_rewritten(texts)).filter("_covered"))


def _feature_columns() -> list[str]:
    return ["kind_id", *FEATURES[1:]]


def fit_span_scorer(candidates: DataFrame, precision: float = 0.99) -> tuple[GBTClassificationModel | None, float]:
    """Boosted trees and the score from which a candidate is redacted.

    The trees learn from two thirds of all candidates, chosen by a hash. The
    threshold is the lowest score at which the share of true spans among the
    other third reaches ``precision``. Candidates with equal features count as
    one case that carries their number as its weight. Without both kinds of
    cases there is no model.
    """
    held_out = F.pmod(F.xxhash64("_key", "start", "end", "kind"), F.lit(3)) == 0
    cases = candidates.groupBy(held_out.alias("_held"), "label", *_feature_columns()).agg(
        F.count(F.lit(1)).cast("double").alias("weight")
    )
    cases = materialize(cases, "span-cases")
    vectors = VectorAssembler(inputCols=_feature_columns(), outputCol="features")
    train = vectors.transform(cases.filter(~F.col("_held"))).select("label", "features", "weight")
    if train.select(F.count_distinct("label")).first()[0] < 2:
        return None, 1.0
    model = GBTClassifier(maxIter=12, maxDepth=4, stepSize=0.3, seed=1, weightCol="weight").fit(train)
    held = model.transform(vectors.transform(cases.filter("_held"))).select(
        "label", "weight", F.round(vector_to_array("probability")[1], 3).alias("score")
    )
    steps = held.groupBy("score").agg(F.sum(F.col("label") * F.col("weight")).alias("hits"), F.sum("weight").alias("n"))
    down = Window.orderBy(F.desc("score"))  # at most 1001 distinct scores
    good = steps.select("score", (F.sum("hits").over(down) / F.sum("n").over(down)).alias("p")).filter(
        F.col("p") >= precision
    )
    threshold = good.agg(F.min("score")).first()[0]
    return model, 1.0 if threshold is None else max(0.5, threshold)


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: base_spans and spans, arrays of (start, end, kind, match).

    ``spans`` holds the base spans and the candidates that the trees accept outside
    of them, both in order of start and kind. Null and empty texts have no spans.
    Repeated rows each get a row; other columns are ignored.
    """
    text = text_or_empty(text_col)
    rows = docs.select(F.col(id_col), text.alias("_text"))
    found = base_spans(F.col("_text"))
    base = rows.select(id_col, text_key(F.col("_text")).alias("_key"), F.concat(*found.values()).alias("_base"))
    maybe = reduce(lambda a, b: a | b, [F.col("_text").rlike(p) for p in PROPOSED.values()])
    texts = rows.filter(maybe).select(
        text_key(F.col("_text")).alias("_key"), "_text", F.concat(*found.values()).alias("_base")
    )
    candidates = materialize(_candidates(texts), "span-candidates")
    model, threshold = fit_span_scorer(training_cases(texts, candidates))
    base = base.withColumn("_base", _ordered(F.col("_base")))
    if model is None:
        return base.select(id_col, F.col("_base").alias("base_spans"), F.col("_base").alias("spans"))
    vectors = VectorAssembler(inputCols=_feature_columns(), outputCol="features")
    accepted = (
        model.transform(vectors.transform(candidates.filter(~F.col("_covered"))))
        .filter(vector_to_array("probability")[1] >= threshold)
        .groupBy("_key")
        .agg(F.collect_set(F.struct("start", "end", "kind", "match")).alias("_more"))
    )
    return base.join(accepted, "_key", "left").select(
        id_col,
        F.col("_base").alias("base_spans"),
        F.when(F.col("_more").isNull(), F.col("_base"))
        .otherwise(_ordered(F.concat(F.col("_base"), F.coalesce("_more", F.col("_base")))))
        .alias("spans"),
    )


def _ordered(spans: Column) -> Column:
    """By start, then in the order of KINDS, then by end."""
    order = F.array(*map(F.lit, KINDS))
    keyed = F.transform(spans, lambda s: F.struct(s["start"], F.array_position(order, s["kind"]), s["end"], s.alias("s")))
    return F.transform(F.array_sort(keyed), lambda k: k["s"])


def span_list(spans: Column) -> Column:
    """kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; overlaps merge into the first."""
    step = F.aggregate(
        spans,
        F.struct(F.lit("").alias("out"), F.lit(0).alias("at")),
        lambda a, s: F.when(
            s["start"] >= a["at"],
            F.struct(
                F.concat(a["out"], F.substring(text, a["at"] + 1, s["start"] - a["at"]), F.lit("["), s["kind"], F.lit("]")).alias("out"),
                s["end"].alias("at"),
            ),
        ).otherwise(F.struct(a["out"].alias("out"), F.greatest(a["at"], s["end"]).alias("at"))),
    )
    return F.concat(step["out"], F.substring(text, step["at"] + 1, F.char_length(text)))
