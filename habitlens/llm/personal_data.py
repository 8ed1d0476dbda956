"""Finding and masking personal data and secrets, in DataFrame operations.

Four kinds have a fixed form: mail addresses, IP addresses, card numbers and phone
numbers. Secrets have none. Whatever is assigned to a word like "password" is one, and so
is a string with the prefix of a known kind of key. Beyond those, a generous pattern
proposes every long unbroken string and every bare word after such a word and a colon, and
boosted trees judge them by their make-up. They learn from the strings known to be secrets
but don't see the word before them, so they also find secrets without one.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "secret")
_SPAN = "array<struct<start:int,stop:int,value:string,before:string>>"
# Each pattern starts only where no earlier start could match, so long strings take linear time.
_EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
_CARD = r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){13,18}+(?![ -]?[0-9])"
_PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
_STRING = r"(?<![A-Za-z0-9_+/-])[A-Za-z0-9_+/-]{16,}+(?![A-Za-z0-9_+/-])"
_KEYWORD = r"(?i)(?:password|passwd|secret|token|api.?key|access.?key)[\"' \t]*+[=:][\"' \t]*+"
# All between quotes, or up to white space without the punctuation that ends a sentence.
_ASSIGNED = _KEYWORD + r"""(?:(?<=")[^"\n]++(?=")|(?<=')[^'\n]++(?=')|[^\s"']*[^\s"'.,;:!?)\]}])"""
_PREFIX = r"^(AKIA|ASIA|ghp_|xox[bp]-|sk-)"
_FEATURES = {
    "length": "length(c.value)", "digits": "length(regexp_replace(c.value, '[^0-9]', '')) / length(c.value)",
    "upper": "length(regexp_replace(c.value, '[^A-Z]', '')) / length(c.value)", "lower": "length(regexp_replace(c.value, '[^a-z]', '')) / length(c.value)",
    "digit_runs": "size(split(c.value, '[0-9]+')) - 1", "after_word": "int(c.before RLIKE '[A-Za-z0-9][^A-Za-z0-9]*$')"}


def _matches(text: Column, pattern: str, needs: Column) -> Column:
    """All matches with their place in code points and up to 24 characters before each."""
    pair = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda p, m: F.struct(p.alias("p"), m.alias("m")))

    def add(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["p"])
        stop = start + F.coalesce(F.length(x["m"]), F.lit(0))
        span = F.struct(start.alias("start"), stop.alias("stop"), x["m"].alias("value"), F.right(x["p"], F.lit(24)).alias("before"))
        return F.struct(stop.alias("at"), F.when(x["m"].isNull(), state["out"]).otherwise(F.concat(state["out"], F.array(span))).alias("out"))

    none = F.array().cast(_SPAN)
    return F.when(needs, F.aggregate(pair, F.struct(F.lit(0).alias("at"), none.alias("out")), add, lambda s: s["out"])).otherwise(none)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the check digit fits: from the right, every second digit is doubled and its digits added."""
    doubled = F.translate(digits, "0123456789", "0246813579")
    place = F.sequence(F.lit(1), F.length(digits))
    total = F.aggregate(place, F.lit(0), lambda s, i: s + F.when((F.length(digits) - i) % 2 == 1, F.substr(doubled, i, F.lit(1))).otherwise(F.substr(digits, i, F.lit(1))).cast("int"))
    return total % 10 == 0


def fixed_spans(text: Column) -> dict[str, Column]:
    """The spans of each kind that has a fixed form."""
    digit = text.rlike("[0-9]")
    part = lambda p: F.length(F.regexp_replace(p, "^0+(?=.)", "")).between(1, 3) & (F.lpad(F.regexp_replace(p, "^0+(?=.)", ""), 3, "0") <= "255")
    return {"email": _matches(text, _EMAIL, text.contains("@")),
            "ip": F.filter(_matches(text, _IP, digit), lambda s: F.forall(F.split(s["value"], r"\."), part)),
            "card": F.filter(_matches(text, _CARD, digit), lambda s: _luhn(_digits(s["value"]))),
            "phone": F.filter(_matches(text, _PHONE, text.contains("+")), lambda s: F.length(_digits(s["value"])).between(10, 15))}


def _candidates(text: Column) -> Column:
    return _matches(text, _STRING, text.rlike("[A-Za-z0-9_+/-]{16}"))


def _assigned(text: Column) -> Column:
    """What follows a keyword, of any length and make-up. ``plain`` marks a bare word after a colon, as in prose or a type hint."""
    def value(s: Column) -> Column:
        sign = F.regexp_extract(s["value"], "^" + _KEYWORD, 0)
        own = F.substr(s["value"], F.length(sign) + 1, F.length(s["value"]))
        return F.struct((s["start"] + F.length(sign)).alias("start"), s["stop"].alias("stop"), own.alias("value"), F.right(sign, F.lit(24)).alias("before"),
                        (sign.rlike(r":[ \t]*$") & own.rlike(r"^\p{L}+$")).alias("plain"))

    return F.transform(_matches(text, _ASSIGNED, text.rlike(_KEYWORD)), value)


def _tree_sql(node) -> str:
    """A regression tree as nested conditions on the fields of ``f``."""
    if node.numDescendants() == 0:
        return f"{node.prediction()!r}D"
    split = node.split()
    return f"IF(f.{list(_FEATURES)[split.featureIndex()]} <= {split.threshold()!r}D, {_tree_sql(node.leftChild())}, {_tree_sql(node.rightChild())})"


def train(docs: DataFrame, precision: float = 0.95) -> str | None:
    """Fit boosted trees to the long strings of all documents, known secrets and others.

    Strings of the same make-up are counted together, so what is left to learn from stays small.
    Returns an SQL condition on a candidate's features ``f``: its probability of being a
    secret reaches the lowest threshold that has this precision on the half of the strings
    that is kept from the trees. None if there are no secrets or no other strings.
    """
    known = F.col("c.before").rlike(_KEYWORD + "$") | F.col("c.value").rlike(_PREFIX)
    strings = docs.select(F.explode(_candidates(F.col("text").cast("string"))).alias("c"))
    # All copies of a string fall into the same half.
    fit = F.pmod(F.xxhash64("c.value"), F.lit(2)) == 0
    rows = strings.select(known.cast("double").alias("label"), fit.alias("fit"), *[F.expr(f"double({sql})").alias(name) for name, sql in _FEATURES.items()]) \
        .groupBy("label", "fit", *_FEATURES).agg(F.count("*").cast("double").alias("times")).persist()
    try:
        if rows.where("fit").select("label").distinct().count() < 2:
            return None
        table = VectorAssembler(inputCols=list(_FEATURES), outputCol="features").transform(rows.where("fit"))
        model = GBTClassifier(maxIter=8, maxDepth=3, seed=5, weightCol="times").fit(table.select("label", "features", "times"))
        margin = " + ".join(f"{w!r}D * {_tree_sql(t._java_obj.rootNode())}" for w, t in zip(model.treeWeights, model.trees))
        score = f"(1 / (1 + exp(-2 * ({margin}))))"
        seen = rows.where("NOT fit").select(F.struct(*_FEATURES).alias("f"), "label", "times").selectExpr(f"round({score}, 3) AS score", "label", "times").groupBy("score").agg(
            F.sum(F.col("label") * F.col("times")).alias("good"), F.sum("times").alias("n")).collect()
    finally:
        rows.unpersist()
    good = total = 0
    threshold = 0.5
    for row in sorted(seen, key=lambda r: -r.score):
        good, total = good + row.good, total + row.n
        if good >= precision * total and row.score > 0.05:
            threshold = row.score
    return f"{score} >= {threshold - 0.0005!r}D"


def find_spans(docs: DataFrame, secret: str | None) -> DataFrame:
    """Add ``spans`` to ``docs``: kind, start and stop (code points, end exclusive), in order.

    ``secret`` is what ``train`` returned; without it, only secrets with a keyword or a known
    prefix are found, and no bare words after a colon. Those may overlap spans of fixed form, as these may each other; other
    secrets that do are left out. NULL and empty texts have no spans. Other columns are kept; a column named spans is replaced.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    docs = docs.drop("spans")
    ranked = lambda spans, kind: F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"), s["stop"].alias("stop")))
    shape = lambda spans, known: F.expr(f"transform({spans}, c -> struct(c.start, c.stop, {known} AS known, " + ", ".join(f"double({sql}) AS {name}" for name, sql in _FEATURES.items()) + "))")
    found = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.concat(*[ranked(spans, kind) for kind, spans in fixed_spans(text).items()]).alias("fixed"),
                        _assigned(text).alias("assigned"), _candidates(text).alias("strings"))
    found = found.withColumn("assigned", shape("assigned", "NOT c.plain")).withColumn("strings", shape("strings", f"c.value RLIKE '{_PREFIX}'"))
    found = found.withColumn("assigned", F.expr(f"filter(assigned, f -> f.known OR {secret or 'false'})"))
    apart = "NOT exists({}, b -> b.start < f.stop AND f.start < b.stop)"
    free = F.expr(f"filter(strings, f -> {apart.format('assigned')} AND (f.known OR {secret or 'false'} AND {apart.format('fixed')}))")
    named = F.transform(F.array_sort(F.concat("fixed", ranked(F.col("assigned"), "secret"), ranked(free, "secret"))), lambda s: F.struct(
        F.element_at(F.array(*map(F.lit, KINDS)), s["rank"] + 1).alias("kind"), s["start"].alias("start"), s["stop"].alias("stop")))
    return found.select("row.*", named.alias("spans"))


def mask(docs: DataFrame) -> DataFrame:
    """Replace each of ``spans`` in ``text`` by its kind in square brackets; overlapping ones count as the first."""
    zero = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))

    def add(s: Column, x: Column) -> Column:
        piece = F.concat(F.substr(F.col("text"), s["at"] + 1, x["start"] - s["at"]), F.lit("["), F.upper(x["kind"]), F.lit("]"))
        return F.when(x["start"] < s["at"], F.struct(F.greatest(s["at"], x["stop"]).alias("at"), s["out"].alias("out"))).otherwise(
            F.struct(x["stop"].alias("at"), F.concat(s["out"], F.array(piece)).alias("out")))

    masked = F.aggregate("spans", zero, add, lambda s: F.concat(F.array_join(s["out"], ""), F.substr(F.col("text"), s["at"] + 1, F.length("text"))))
    return docs.withColumn("text", F.when(F.size("spans") > 0, masked).otherwise(F.col("text")))
