"""Personal data: fixed formats, and further spans that boosted trees select.

Wide generators propose every address-like, number-like and secret-like span of a text. A
gradient-boosted classifier scores each proposal by its shape and what stands around it.

Nobody labels the proposals, so evidence that the shape does not show stands in. Positive
are those that a validated format covers, with what makes the format strict taken away (the
plus of a phone number, the sign of an address), and secrets behind a word such as "token"
or "password". Negative are those that fail a check: card numbers with a wrong checksum,
network addresses out of range, numbers too short or too long for any format, addresses
without a domain, keys made of plain words. All others are what the trees are for. The
threshold is calibrated on all proposals kept out of the fit, so that it accepts few of
the negatives. The fitted trees are applied as one SQL expression.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newslens.llm.staging import Staged

#: Formats in the order in which spans with one start are listed. Possessive repeats find the
#: same matches as greedy ones here, in linear time on any text.
EMAIL = (r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"(?<![0-9])[0-9](?:[\x20-]?+[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

ADDRESS_LIKE = r"(?:(?<![^\s@,;<>()\"'])|\G)[^\s@,;<>()\"']++@[^\s@,;<>()\"']++"
NUMBER_LIKE = r"(?<![0-9])[+(]?[0-9](?:[\x20().-]{0,2}+[0-9]){5,}+"

#: Addresses that spell out their signs, as in "joe (at) mail (dot) com".
SPELLED_ADDRESS = (r"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]++\x20?[(\[]at[)\]]\x20?[a-z0-9-]++"
                   r"(?:(?:\.|\x20?[(\[]dot[)\]]\x20?)[a-z0-9-]++)++")
#: Long runs of letters and digits mixed.
SECRET_LIKE = r"(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]*+[0-9])(?=[0-9_+/-]*+[A-Za-z])[A-Za-z0-9_+/-]{20,}+"
_NAMES_SECRET = r"(?i)(?:token|key|secret|passwo?r?d|pwd|auth)[^A-Za-z0-9]{0,4}$"

KINDS = ("email", "ip", "card", "phone", "address", "number", "secret")

#: Proposals that the trees are fitted on, drawn by hash.
FIT_PROPOSALS = 20_000


def find_spans(text: Column, pattern: str, needs: Column) -> Column:
    """Leftmost, non-overlapping matches: ``start``, ``end`` (code points), ``match``, ``before``, ``after``.

    Texts where ``needs`` is false are not searched.
    """
    none = F.array().cast("array<struct<start:int,end:int,match:string,before:string,after:string>>")

    def place(parts: Column) -> Column:
        between = parts["between"]

        def add(s: Column, m: Column) -> Column:
            piece = F.get(between, F.size(s["spans"]))
            start = s["at"] + F.length(piece)
            span = F.struct(start.alias("start"), (start + F.length(m)).alias("end"), m.alias("match"),
                            F.right(piece, F.lit(12)).alias("before"),
                            F.left(F.get(between, F.size(s["spans"]) + 1), F.lit(1)).alias("after"))
            return F.struct((start + F.length(m)).alias("at"), F.concat(s["spans"], F.array(span)).alias("spans"))

        return F.aggregate(parts["matches"], F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda s: s["spans"])

    parts = F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("matches"), F.split(text, pattern).alias("between"))
    return F.when(needs, F.transform(F.array(parts), place)[0]).otherwise(none)


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _valid_ip(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda part: F.coalesce(part.try_cast("bigint") <= 255, F.lit(False)))


def _valid_card(match: Column) -> Column:
    return F.length(_digits(match)).between(14, 19) & F.call_function("luhn_check", _digits(match))


def _valid_phone(match: Column) -> Column:
    return F.length(_digits(match)).between(10, 15)


def _features(x: Column, kind: int) -> Column:
    """Shape of a proposal and its surroundings, as numbers."""
    # written like its strict form, and without the sign that only the strict form needs
    match = F.regexp_replace(F.regexp_replace(F.regexp_replace(
        x["match"], r"(?i)\x20?[(\[]at[)\]]\x20?", "@"), r"(?i)\x20?[(\[]dot[)\]]\x20?", "."), r"^\+", "")
    before, after, length = x["before"], x["after"], F.length(match)

    def without(pattern: str) -> Column:
        return length - F.length(F.regexp_replace(match, pattern, ""))

    counts = [length, *map(without, ("[0-9]", r"\.", r"[\x20-]", "[()]", "[a-z]{8,}"))]
    flags = [before.rlike(r"[A-Za-z]$"), after.rlike("[A-Za-z]"), match.rlike(r"@.+\.[A-Za-z]{2,}$")]
    return F.array(F.lit(float(kind)), *(c.cast("double") for c in counts), *(f.cast("double") for f in flags))


def _evidence(x: Column, kind: int) -> Column:
    """1 for a secret that the text names, 0 for a proposal that fails a check, else null."""
    match, digits = x["match"], F.length(_digits(x["match"]))
    if kind == KINDS.index("secret"):
        return F.when(match.rlike("[a-z]{8,}"), 0).when(x["before"].rlike(_NAMES_SECRET), 1)
    if kind == KINDS.index("address"):
        return F.when(~match.rlike(r"\.|dot"), 0)
    quad = match.rlike(r"^[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+$")
    return F.when((digits < 10) | (digits > 19) | (quad & ~_valid_ip(match)) | ((digits > 15) & ~_valid_card(match)), 0)


def _plain(spans: Column, kind: int, valid: Callable[[Column], Column] | None = None) -> Column:
    spans = F.filter(spans, lambda x: valid(x["match"])) if valid else spans
    return F.transform(spans, lambda x: F.struct(x["start"].alias("start"), F.lit(kind).alias("kind"), x["end"].alias("end")))


def scan(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without its text, plus ``base`` (validated spans) and ``proposals``."""
    body = F.coalesce(F.col(text), F.lit(""))
    has_at, has_digit = body.contains("@"), body.rlike("[0-9]")
    base = F.concat(
        _plain(find_spans(body, EMAIL, has_at), 0),
        _plain(find_spans(body, IP, has_digit & body.contains(".")), 1, _valid_ip),
        _plain(find_spans(body, CARD, has_digit), 2, _valid_card),
        _plain(find_spans(body, PHONE, has_digit & body.contains("+")), 3, _valid_phone))

    def proposed(pattern: str, kind: int, needs: Column) -> Column:
        return F.transform(find_spans(body, pattern, needs), lambda x: F.struct(
            x["start"].alias("start"), F.lit(kind).alias("kind"), x["end"].alias("end"), _features(x, kind).alias("features"),
            _evidence(x, kind).cast("double").alias("evidence")))

    kept = [c for c in docs.columns if c not in (text, "base", "proposals", "more", "spans")]
    return docs.select(*kept, F.array_sort(base).alias("base"),
                       F.concat(proposed(ADDRESS_LIKE, 4, has_at), proposed(SPELLED_ADDRESS, 4, body.rlike(r"(?i)[(\[]at[)\]]")),
                                proposed(NUMBER_LIKE, 5, has_digit), proposed(SECRET_LIKE, 6, has_digit)).alias("proposals"))


def _overlaps(span: Column, others: Column) -> Column:
    return F.exists(others, lambda o: (o["start"] < span["end"]) & (span["start"] < o["end"]))


def _tree(node, features: Column) -> Column:
    """A fitted regression tree as nested conditions."""
    if node.subtreeDepth() == 0:
        return F.lit(float(node.prediction()))
    split = node.split()
    return F.when(F.get(features, F.lit(split.featureIndex())) <= split.threshold(), _tree(node.leftChild(), features)).otherwise(
        _tree(node.rightChild(), features))


def fit_selection(scanned: DataFrame, false_share: float = 0.01, seed: int = 0) -> Callable[[Column], Column] | None:
    """A condition on a proposal's features, or None where there is nothing to learn from.

    Of all negative proposals kept out of the fit, at most ``false_share`` meet it.
    """
    # rows and places give an order that reruns repeat
    row = [F.col(f"`{f.name}`") for f in scanned.schema if isinstance(f.dataType, T.AtomicType)]
    label = F.when(_overlaps(F.col("x"), F.col("base")), 1.0).otherwise(F.col("x.evidence"))
    rows = (scanned.select("base", F.xxhash64(F.lit(seed), *row).alias("row"), F.explode("proposals").alias("x"))
            .select(F.col("x.features").alias("features"), label.alias("label"), F.xxhash64("row", "x.start", "x.features").alias("order"))
            .filter("label is not null"))
    # the rows that the trees see, a bounded number
    fitted = Staged(rows.filter("order % 2 = 0").orderBy("order").limit(FIT_PROPOSALS).withColumn("vector", array_to_vector("features")), "proposals").read()
    if fitted.select("label").distinct().count() < 2:
        return None
    model = GBTClassifier(featuresCol="vector", labelCol="label", maxIter=10, maxDepth=3, seed=seed).fit(fitted)

    def margin(features: Column) -> Column:
        total = F.lit(0.0)
        for tree, weight in zip(model.trees, model.treeWeights):
            total = total + F.lit(float(weight)) * _tree(tree._java_obj.rootNode(), features)
        return total

    negatives = rows.filter("order % 2 <> 0 and label = 0").select(margin(F.col("features")).alias("m"))
    threshold = max(0.0, negatives.agg(F.percentile_approx("m", 1 - false_share, 10_000)).first()[0] or 0.0)
    return lambda features: margin(features) > threshold


def select_spans(scanned: DataFrame, accepted: Callable[[Column], Column] | None) -> DataFrame:
    """``scanned`` with ``spans``: all of ``base``, and accepted proposals that overlap none of it."""
    if accepted is None:
        return scanned.withColumn("spans", F.col("base")).drop("proposals")
    more = F.filter("proposals", lambda x: accepted(x["features"]) & ~_overlaps(x, F.col("base")))
    plain = F.transform(more, lambda x: F.struct(x["start"].alias("start"), x["kind"].alias("kind"), x["end"].alias("end")))
    # of accepted spans that overlap, the longest stays
    apart = F.filter("more", lambda x: ~F.exists("more", lambda o: (o["start"] < x["end"]) & (x["start"] < o["end"])
                                                 & (o["end"] - o["start"] > x["end"] - x["start"])))
    return (scanned.withColumn("more", plain).withColumn("spans", F.array_sort(F.concat("base", F.array_distinct(apart))))
            .drop("proposals", "more"))


def describe(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"], x["end"])), ",")


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without its text, plus ``base`` and ``spans``: arrays of ``start``, ``kind``
    (place in ``KINDS``) and ``end``, in code points, end exclusive, in order.

    Null and empty texts have no spans; rows are judged one by one, so repeated rows are
    alike. Columns of ``docs`` with the result's names are replaced.
    """
    scanned = Staged(scan(docs, text), "proposed-spans").read()
    return select_spans(scanned, fit_selection(scanned))
