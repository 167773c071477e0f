"""Find and redact personal data with DataFrame operations only.

Four kinds have a fixed format and are decided by it: e-mail addresses, IP addresses,
payment cards and phone numbers. Everything else, such as passwords, access tokens and
identity numbers, is proposed by generators that accept far too much and may overlap;
boosted trees over the candidate's format and the text before it then select what to
redact, from a threshold that is calibrated on examples held back from the fit.

A pattern's hits and the text between them give every hit's position as a running sum
of lengths. Only hits are shuffled, never texts.
"""

from __future__ import annotations

import random
from functools import cache

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brewscope.llm.boosted_trees import Node, calibrated_threshold, fit_trees, score_column, scores
from brewscope.llm.tables import read_documents

KINDS = ["email", "ip", "card", "phone", "secret"]
FIXED = 4
# A run of characters that may start a match is entered at its first character, or where
# the last match ended; possessive repeats keep long runs linear.
_EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD = r"[0-9](?:[\x20-]?[0-9])++"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_TOKEN = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{8,}+"
_ASSIGNED = r"(?<=[=:])[\x20]?[\"']?[^\x20\x09-\x0D\"']{6,}+"
# Account and identity numbers in groups, as they are printed.
_GROUPS = (
    r"(?<![A-Za-z0-9])(?:[A-Z]{2}[0-9]{2}(?:\x20[A-Z0-9]{4}(?![A-Za-z0-9])){2,7}+(?:\x20(?=[A-Z]{0,2}[0-9])[A-Z0-9]{1,3}(?![A-Za-z0-9]))?"
    r"|[0-9]{3}\x20[0-9]{2}\x20[0-9]{4}(?![A-Za-z0-9])|[0-9]{2,6}(?:\x20[0-9]{2,6}(?![A-Za-z0-9]))++)"
)
# Phone numbers without a country code.
_NATIONAL = r"(?<![A-Za-z0-9+.-])(?:\([0-9]{2,5}\)[\x20-]?|0[0-9]{1,4}[\x20/-]|[0-9]{3}[\x20.-](?=[0-9]{3}[\x20.-][0-9]{4}))[0-9]{3,8}(?:[\x20.-][0-9]{2,5}){0,3}(?![A-Za-z0-9])"
_SAYS = r"(?i:password|passwd|pwd|passphrase|passcode|pin|secret|token|key)\x20(?i:is|was):?\x20"
_SAID = rf"(?<={_SAYS})[\"']?[^\x20\x09-\x0D\"']{{3,}}[^\x20\x09-\x0D\"'.,;:!?)]"
_IP6 = r"(?<![A-Za-z0-9:.])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![A-Za-z0-9:])|(?<![A-Za-z0-9:.])(?=[0-9A-Fa-f:]*[0-9])(?:[0-9A-Fa-f]{1,4}:){1,6}(?::[0-9A-Fa-f]{1,4}){1,6}(?![A-Za-z0-9:])"
_PATTERNS = [(0, _EMAIL), (1, _IP), (2, _CARD), (3, _PHONE), (4, _TOKEN), (5, _ASSIGNED), (6, _GROUPS), (7, _NATIONAL), (8, _SAID), (9, _IP6)]
# Generators whose hits may start with a blank or quote that is not part of the value.
_QUOTED = (5, 8)
_KEYWORD = r"(?i)(?:pass|pwd|token|secret|key|ssn|social|iban|account|passport|tax)[A-Za-z_ ]{0,12}[\"'\x20:=#]{1,5}$"
_CONTEXT = 32
FEATURES = ["f_length", "f_digits", "f_upper", "f_lower", "f_marks", "f_distinct", "f_switches", "f_keyword", "f_assigned", "f_blanks", "f_area", "f_beyond_hex", "f_colons"]
MIN_PRECISION = 0.99


def _count(column: str, pattern: str) -> Column:
    return F.regexp_count(column, F.lit(pattern)).cast("double")


def with_features(candidates: DataFrame) -> DataFrame:
    """Add what the trees look at to candidates with `hit` and the text `before` it."""
    return candidates.withColumns(
        {
            "f_length": F.length("hit").cast("double"),
            "f_digits": _count("hit", "[0-9]"),
            "f_upper": _count("hit", "[A-Z]"),
            "f_lower": _count("hit", "[a-z]"),
            "f_marks": _count("hit", "[^A-Za-z0-9]"),
            "f_distinct": F.size(F.array_distinct(F.split("hit", ""))).cast("double"),
            "f_switches": _count("hit", "[0-9][A-Za-z]|[A-Za-z](?=[0-9])"),
            "f_beyond_hex": _count("hit", "[G-Zg-z]"),
            "f_colons": _count("hit", ":"),
            "f_keyword": F.col("before").rlike(_KEYWORD).cast("double"),
            "f_blanks": _count("hit", "\\x20"),
            "f_area": F.col("hit").rlike(r"^(?:\([0-9]+\)|0[0-9]+[\x20/-]|[0-9]{3}[\x20.-][0-9]{3}[\x20.-][0-9]{4}$)").cast("double"),
            "f_assigned": F.col("before").rlike("[=:]\\s?[\"']?$").cast("double"),
        }
    )


def made_up_examples(rows: int = 4500, seed: int = 11) -> list[tuple[str, str, bool]]:
    """(text before, candidate, whether to redact it): invented for the fit, none is real."""
    rng = random.Random(seed)
    pick = lambda letters, n: "".join(rng.choice(letters) for _ in range(n))
    upper, lower, digit, hexa = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789", "0123456789abcdef"
    word = lambda: pick(lower, rng.randint(3, 9))
    prose = lambda: f"{word()} {word()} "
    says = lambda: prose() + rng.choice(["my password is ", "the password was ", "pwd is ", "secret key is "])
    secret = [
        lambda: (prose() + rng.choice(["password=", "passwd: ", "pwd=", "my password is "]), pick(lower + upper + digit, rng.randint(8, 20)) + pick(digit, 1)),
        lambda: (prose() + rng.choice(["password=", "secret="]), pick(hexa, 18)),
        lambda: (prose() + rng.choice(['token = "', "api_key='", "secret_key: ", "token="]), pick(hexa, rng.choice([32, 40, 64]))),
        lambda: (prose(), "AKIA" + pick(upper + digit, 16)),
        lambda: (prose(), pick(lower + upper + digit, rng.randint(28, 44)) + pick(digit, 2)),
        lambda: (prose() + rng.choice(["ssn ", "SSN: ", "social security number "]), f"{pick(digit, 3)}-{pick(digit, 2)}-{pick(digit, 4)}"),
        lambda: (prose() + rng.choice(["", "IBAN ", "account "]), pick(upper, 2) + pick(digit, rng.randint(16, 22))),
        lambda: (
            prose() + rng.choice(["", "IBAN ", "account "]),
            f"{pick(upper, 2)}{pick(digit, 2)} {pick(rng.choice([upper, digit]), 4)} " + " ".join(pick(digit, 4) for _ in range(rng.randint(2, 5))) + rng.choice(["", " " + pick(digit, 2)]),
        ),
        lambda: (prose() + rng.choice(["ssn ", "SSN: ", "social security number "]), f"{pick(digit, 3)} {pick(digit, 2)} {pick(digit, 4)}"),
        lambda: (says(), word() + pick(digit, rng.randint(1, 4))),
        lambda: (prose() + rng.choice(["", "call ", "phone: "]), f"({pick(digit, 3)}) {pick(digit, 3)}-{pick(digit, 4)}"),
        lambda: (prose() + rng.choice(["", "call ", "phone: "]), rng.choice(["-", ".", " "]).join([pick(digit, 3), pick(digit, 3), pick(digit, 4)])),
        lambda: (prose() + rng.choice(["", "call ", "phone: "]), f"0{pick(digit, rng.randint(2, 3))}{rng.choice(' /-')}{pick(digit, rng.randint(6, 8))}"),
        lambda: (prose() + rng.choice(["", "from ", "address: "]), ":".join(pick(hexa, rng.randint(1, 4)) for _ in range(8))),
        lambda: (prose() + rng.choice(["", "from ", "address: "]), f"{pick(hexa, 4)}:{pick(hexa, rng.randint(2, 4))}::{pick(hexa, rng.randint(1, 4))}"),
    ]
    harmless = [
        lambda: (prose() + rng.choice(["", "commit ", "revision "]), pick(hexa, rng.choice([10, 12, 40, 64]))),
        lambda: (prose() + rng.choice(["", "id ", "uuid: "]), "-".join(pick(hexa, n) for n in (8, 4, 4, 4, 12))),
        lambda: (prose(), f"20{pick(digit, 2)}-{rng.randint(10, 12)}-{rng.randint(10, 28)}"),
        lambda: (prose() + rng.choice(["", "number ", "order: ", "= "]), pick(digit, rng.randint(8, 19))),
        lambda: (prose(), word() + pick(digit, rng.randint(1, 4)) + word()),
        lambda: (prose(), "".join(word() + pick(digit, rng.randint(1, 2)) for _ in range(rng.randint(1, 3)))),
        lambda: (prose(), f"{word()}-{word()}-{pick(digit, rng.randint(1, 4))}"),
        lambda: (prose() + rng.choice(["", "see "]), f"{word()}/{word()}/{pick(digit, 4)}"),
        lambda: (prose(), f"{pick(upper, 3)}-{pick(digit, 4)}-{pick(digit, 4)}"),
        lambda: (prose() + rng.choice(["note: ", "x=", "as follows: "]), word() + word()),
        lambda: (prose() + "key: ", word() + word()),
        lambda: (prose() + "https:", f"//{word()}.example/{word()}{pick(digit, 2)}"),
        lambda: (prose(), f"{pick(digit, 4)}-{pick(digit, 4)}"),
        lambda: (prose(), pick(upper, 6) + pick(digit, 2) + "--"),
        lambda: (says(), word() + rng.choice(["", word()])),
        lambda: (prose(), " ".join([pick("123456789", 2)] + [pick(digit, 3) for _ in range(rng.randint(1, 3))])),
        lambda: (prose(), " ".join(pick(digit, rng.choice([2, 4])) for _ in range(rng.randint(2, 6)))),
        lambda: (prose(), f"({rng.choice(['19', '20'])}{pick(digit, 2)}) {pick(digit, 3)}"),
    ]
    out = []
    for i in range(rows):
        before, hit = rng.choice(secret if i % 2 else harmless)()
        out.append((before[-_CONTEXT:], hit, bool(i % 2)))
    return out


@cache
def _model(spark: SparkSession) -> tuple[tuple[Node, ...], float]:
    examples = spark.createDataFrame(made_up_examples(), "before string, hit string, redact boolean")
    rows = with_features(examples).toPandas()
    y = rows["redact"].to_numpy()
    x = {f: rows[f].to_numpy() for f in FEATURES}
    held = np.arange(len(y)) % 3 == 0
    trees = fit_trees({f: v[~held] for f, v in x.items()}, y[~held])
    return tuple(trees), calibrated_threshold(scores(trees, {f: v[held] for f, v in x.items()}), y[held], MIN_PRECISION)


def _hits(generator: int, pattern: str, worth: Column) -> Column:
    """Every hit of a pattern with the length of the text since the last one."""
    gaps, hits = F.split("body", pattern, -1), F.regexp_extract_all("body", F.lit(pattern), F.lit(0))
    found = F.transform(
        F.arrays_zip(gaps.alias("gap"), hits.alias("hit")),
        lambda z, i: F.struct(
            F.lit(generator).alias("generator"),
            i.alias("i"),
            F.length(z["gap"]).alias("gap"),
            F.right(z["gap"], F.lit(_CONTEXT)).alias("before"),
            z["hit"].alias("hit"),
        ),
    )
    return F.when(worth, F.filter(found, lambda z: z["hit"].isNotNull())).otherwise(F.array().cast("array<struct<generator:int,i:int,gap:int,before:string,hit:string>>"))


def _valid(digits: Column) -> Column:
    """Whether a hit of a fixed kind is what it looks like; true for candidates."""
    parts = F.split("hit", "\\.")
    small = F.forall(parts, lambda p: F.coalesce(p.try_cast("int") <= 255, F.lit(False)))
    return (
        F.when(F.col("generator") == 1, small)
        .when(F.col("generator") == 2, F.when(F.length(digits).between(12, 19), F.call_function("luhn_check", digits)).otherwise(False))
        .when(F.col("generator") == 3, F.length(digits).between(9, 15))
        .otherwise(True)
    )


def find_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, text_key, spans) for every row of `docs` (doc_id, text).

    spans holds (start, kind_no, end) in order, positions in code points and the end
    exclusive; kind_no counts in `KINDS`. Spans of the fixed kinds may overlap each
    other; selected candidates overlap nothing. text_key is a hash of the text. A null
    text counts as empty and has no spans. Repeated rows come back repeated.
    """
    trees, threshold = _model(docs.sparkSession)
    body = docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.coalesce("text", F.lit("")).alias("body")
    )
    digit, at = F.col("body").rlike("[0-9]"), F.contains("body", F.lit("@"))
    assigned = F.col("body").rlike("[=:]")
    worth = {0: at, 1: digit, 2: digit, 3: digit & F.contains("body", F.lit("+")), 4: digit, 5: assigned, 6: digit, 7: digit}
    worth |= {8: F.col("body").rlike(_SAYS), 9: F.col("body").rlike("[0-9A-Fa-f]::?[0-9A-Fa-f]")}
    hits = F.concat(*(_hits(n, p, worth[n]) for n, p in _PATTERNS))
    rows = (
        body.select("row", "doc_id", F.xxhash64("body").alias("text_key"), F.explode_outer(hits).alias("h"))
        .select("row", "doc_id", "text_key", "h.*")
        .repartition("row")
    )
    running = Window.partitionBy("row", "generator").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    placed = rows.withColumn("end", F.sum(F.col("gap") + F.length("hit")).over(running)).withColumn(
        "start", F.col("end") - F.length("hit")
    )
    # An assigned value is proposed with the blank and quote before it; they are not part of it.
    lead = F.when(F.col("generator").isin(*_QUOTED), F.length("hit") - F.length(F.regexp_replace("hit", "^\\x20?[\"']?", ""))).otherwise(0)
    placed = placed.withColumn("lead", lead).withColumns(
        {
            "before": F.right(F.concat("before", F.expr("substring(hit, 1, lead)")), F.lit(_CONTEXT)),
            "hit": F.expr("substring(hit, lead + 1)"),
            "start": F.col("start") + F.col("lead"),
        }
    )
    valid = _valid(F.regexp_replace("hit", "[^0-9]", ""))
    scored = with_features(placed.withColumn("valid", valid)).withColumn(
        "chosen", F.when(F.col("generator") < FIXED, F.col("valid")).otherwise(score_column(list(trees)) >= threshold)
    )
    fixed, other = F.col("chosen") & (F.col("generator") < FIXED), F.col("chosen") & (F.col("generator") >= FIXED)
    upto = Window.partitionBy("row").orderBy("start").rangeBetween(Window.unboundedPreceding, 0)
    onward = Window.partitionBy("row").orderBy("start").rangeBetween(0, Window.unboundedFollowing)
    earlier = Window.partitionBy("row").orderBy("start", F.desc("end"), "generator").rowsBetween(Window.unboundedPreceding, -1)
    free = (
        (F.coalesce(F.max(F.when(fixed, F.col("end"))).over(upto), F.lit(0)) <= F.col("start"))
        & (F.coalesce(F.min(F.when(fixed, F.col("start"))).over(onward), F.col("end")) >= F.col("end"))
        & (F.coalesce(F.max(F.when(other, F.col("end"))).over(earlier), F.lit(0)) <= F.col("start"))
    )
    span = F.struct(
        F.col("start").cast("long").alias("start"),
        F.least("generator", F.lit(FIXED)).alias("kind_no"),
        F.col("end").cast("long").alias("end"),
    )
    return (
        scored.withColumn("free", free)
        .groupBy("row", "doc_id", "text_key")
        .agg(F.sort_array(F.collect_list(F.when(fixed | (other & F.col("free")), span))).alias("spans"))
        .drop("row")
    )


def _kind(span: Column) -> Column:
    return F.element_at(F.array(*map(F.lit, KINDS)), span["kind_no"] + 1)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", _kind(s), s["start"], s["end"])), ",")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of personal data in every document."""
    found = find_spans(read_documents(spark, folder))
    count = lambda n: F.size(F.filter("spans", lambda s: s["kind_no"] == n)).cast("long")
    return found.select(
        "doc_id",
        *(count(n).alias(f"n_{KINDS[n]}") for n in range(FIXED)),
        F.sha2(_listed(F.filter("spans", lambda s: s["kind_no"] < FIXED)), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )


def redact(docs: DataFrame) -> DataFrame:
    """`docs` with every span of personal data replaced by its kind, such as `<EMAIL>`.

    Where spans overlap, each leaves its mark and none of their text stays. n_chars, if
    there, is counted anew; all other columns and rows stay as they are.
    """
    # Every pattern needs one of these characters or words; texts without them are not shuffled.
    likely = F.coalesce(F.col("text").rlike(f"[0-9@=:]|{_SAYS}"), F.lit(False))
    some = docs.where(likely)
    spans = find_spans(some).where(F.size("spans") > 0).dropDuplicates(["doc_id", "text_key"])
    spans = spans.select(F.col("doc_id").alias("span_doc"), "text_key", F.col("spans").alias("found_spans"))
    # All columns travel as one, so that their names cannot clash with those of the spans.
    joined = some.select(F.struct("*").alias("doc")).join(
        spans, F.col("doc.doc_id").eqNullSafe(F.col("span_doc")) & (F.xxhash64("doc.text") == F.col("text_key")), "left"
    )
    text, found = F.col("doc.text"), F.col("found_spans")
    ends = F.transform(found, lambda s: s["end"])

    def marked(s: Column, i: Column) -> Column:
        """The text since the furthest end so far, and the span's mark."""
        done = F.when(i > 0, F.array_max(F.slice(ends, F.lit(1), i))).otherwise(F.lit(0))
        gap = F.greatest(s["start"] - done, F.lit(0))
        return F.concat(F.substr(text, (done + 1).cast("int"), gap.cast("int")), F.lit("<"), F.upper(_kind(s)), F.lit(">"))

    tail = F.substr(text, (F.array_max(ends) + 1).cast("int"))
    clean = F.when(found.isNull(), text).otherwise(F.concat(F.array_join(F.transform(found, marked), ""), tail))
    changed = {"text": clean}
    if "n_chars" in docs.columns:
        n_chars = F.when(found.isNull(), F.col("doc.n_chars")).otherwise(F.length(clean))
        changed["n_chars"] = n_chars.cast(docs.schema["n_chars"].dataType)
    columns = [changed.get(c, F.col("doc")[c]).alias(c) for c in docs.columns]
    return joined.select(*columns).unionByName(docs.where(~likely))
